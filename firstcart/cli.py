"""The command line. ``python -m firstcart --help`` lists the commands."""

import argparse
import inspect
import os
import sys
from collections.abc import Callable, Sequence
from contextlib import closing
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from firstcart.catalog import REPORTS
from firstcart.errors import CampaignError
from firstcart.operators.customers import filter_by_enrollment_date
from firstcart.operators.exclusion import BuyerExclusion
from firstcart.operators.frames import union_by_name
from firstcart.operators.purchases import find_buyers_among
from firstcart.operators.recipients import get_due_signups
from firstcart.plans.daily.run import Site, enroll_days, run_day
from firstcart.plans.messaging.sends import send_reconciliation
from firstcart.plans.offers.workbooks import load_workbooks
from firstcart.plans.upkeep.buyers import IncrementalBuyerLoader, BuyerTable
from firstcart.plans.upkeep.registry_import import import_registry_copies
from firstcart.plans.upkeep.trial_directory import sync, get_trial_directory_table
from firstcart.session import build_session
from firstcart.settings import ROUND_ONE, ROUND_ONE_BY_PERIOD, ROUND_TWO, Round
from firstcart.sources.database import DIRECTORY_SCHEMA, Database, fetch_candidates
from firstcart.sources.registry import Registry
from firstcart.sources.tables import Tables
from firstcart.sources.workbooks import read_worksheet
from firstcart.storage.folders import materialize
from firstcart.streaming.feeds import Inbox, StreamJob
from firstcart.streaming.matching import PurchaseMatches
from firstcart.streaming.offers import OfferPublisher
from firstcart.streaming.purchases import BuyerTableUpdater, ReceiptIngest
from firstcart.streaming.reachability import MIN_FAILED_DAYS, UnreachableIds
from firstcart.streaming.signups import (
    BUYERS_MAX_AGE,
    IdProvider,
    Enrollment,
    FirstRoundOffers,
    BuyerCache,
    SignupCounts,
)

# The environment variables that hold the database login, by JDBC property.
LOGIN_VARIABLES = {"user": "FIRSTCART_DB_USER", "password": "FIRSTCART_DB_PASSWORD"}

ROUNDS_BY_OPTION = {
    "both": (ROUND_ONE, ROUND_TWO),
    "first": (ROUND_ONE,),
    "first-by-period": (ROUND_ONE_BY_PERIOD,),
    "second": (ROUND_TWO,),
}

STREAM_NAMES = (
    "enrollment",
    "first-round",
    "signup-counts",
    "buyers",
    "matches",
    "receipts",
    "offers",
    "unreachable",
)

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return 1 if its inputs stopped it."""
    args = _build_parser().parse_args(argv)
    try:
        args.run(build_session(local_cores=args.local_cores), args)
    except CampaignError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def daily(spark: SparkSession, args: Arguments) -> None:
    """Enroll yesterday's sign-ups and export today's recipients."""
    rounds = ROUNDS_BY_OPTION[args.rounds]
    directory, exclusion = _load_candidates(spark, args, rounds)
    read_offer_sheet = partial(read_worksheet, spark, args.workbook)
    site = Site.under(args.site)
    recipients = run_day(
        directory, exclusion, read_offer_sheet, site, args.as_of, rounds
    )
    _print_counts(recipients, "round_no")


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Repeat the enrollment of past run days."""
    directory = _read_directory(spark, args)
    runs = (args.first_run, args.last_run)
    exclusion = _build_buyer_exclusion(
        spark, args, directory, filter_by_enrollment_date(directory, *runs)
    )
    added = enroll_days(directory, exclusion, _registry(spark, args), *runs)
    print(f"enrolled: {added.count()}")


def import_registry(spark: SparkSession, args: Arguments) -> None:
    """Merge a folder of stray CSV copies into the registry."""
    merged = import_registry_copies(
        args.copies, _registry(spark, args), args.quarantine
    )
    _print_counts(merged, "in_registry")


def load_offers(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of workbooks into a table of offers and a quarantine."""
    loaded = load_workbooks(spark, args.workbooks, args.output)
    _print_counts(loaded.select("path", "status").distinct(), "status")


def load_buyers(spark: SparkSession, args: Arguments) -> None:
    """Merge one numbered load of cards, receipts and sales into the stored buyer table."""
    load = Tables(spark, args.data)
    loads = IncrementalBuyerLoader(spark, args.output)
    loads.apply(args.number, load.client_cards, load.receipts, load.online_sales)


def reconcile(spark: SparkSession, args: Arguments) -> None:
    """Compare the messaging service's log with what the daily runs should have sent."""
    _print_counts(
        send_reconciliation(spark, args.data, args.as_of, folder=args.output), "issue"
    )


def sync_trial(spark: SparkSession, args: Arguments) -> None:
    """Bring a stored trial directory in line with the live directory."""
    live = Tables(spark, args.data).client_cards
    _print_counts(sync(live, get_trial_directory_table(spark, args.output)), "action")


def stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming job on the files that arrive in an inbox."""
    inbox = Inbox(spark, args.inbox, args.max_batch_bytes)
    max_age = timedelta(minutes=args.buyer_minutes)
    with closing(BuyerCache(spark, args.data, max_age)) as searched:
        buyers = _require_buyer_table(spark, args).ids if args.buyer_table else searched
        _build_stream_job(spark, args, buyers).start(
            inbox, args.every
        ).awaitTermination()


def report(spark: SparkSession, args: Arguments) -> None:
    """Show a report's first rows, or write all of them as Parquet."""
    function = REPORTS[args.name]
    if args.as_of and "as_of" not in inspect.signature(function).parameters:
        raise CampaignError(f"{args.name} doesn't depend on a day")
    rows = function(spark, args.data, **({"as_of": args.as_of} if args.as_of else {}))
    if args.output:
        rows.write.parquet(args.output)
    else:
        rows.orderBy(rows.columns).show()


def _load_candidates(
    spark: SparkSession, args: Arguments, rounds: Sequence[Round]
) -> tuple[DataFrame, BuyerExclusion | None]:
    """The sign-ups to run on, and the buyers if the source hasn't already left them out."""
    database = _get_database(args)
    if not database:
        directory = _read_directory(spark, args)
    elif args.buyer_table:
        windows = [
            database.read_window(spark, args.directory, r, args.as_of) for r in rounds
        ]
        directory = _materialize_source(union_by_name(*windows))
    else:
        directories = dict.fromkeys(rounds, args.directory)
        rows = fetch_candidates(
            spark, database, directories, args.as_of, args.receipts, args.sales
        )
        return _materialize_source(rows), None
    return directory, _build_buyer_exclusion(
        spark, args, directory, get_due_signups(directory, args.as_of, rounds)
    )


def _build_buyer_exclusion(
    spark: SparkSession, args: Arguments, directory: DataFrame, customers: DataFrame
) -> BuyerExclusion:
    if args.buyer_table:
        return BuyerExclusion(_require_buyer_table(spark, args).ids())
    read = partial(_read_table, spark, args)
    receipts = read(
        args.receipts, "id_check bigint, card_number bigint", key="id_check"
    )
    sales = read(args.sales, "id_check bigint", key="id_check")
    return BuyerExclusion(find_buyers_among(customers, directory, receipts, sales))


def _read_directory(spark: SparkSession, args: Arguments) -> DataFrame:
    return _read_table(spark, args, args.directory, DIRECTORY_SCHEMA, key="card_number")


def _read_table(
    spark: SparkSession, args: Arguments, table: str, schema: str, key: str
) -> DataFrame:
    if database := _get_database(args):
        return _materialize_source(database.read_by_key(spark, table, schema, key))
    return Tables(spark, args.data).load(table)


def _get_database(args: Arguments) -> Database | None:
    login = {
        name: os.environ[env]
        for name, env in LOGIN_VARIABLES.items()
        if env in os.environ
    }
    return (
        Database(args.data, login, args.connections)
        if args.data.startswith("jdbc:")
        else None
    )


def _materialize_source(rows: DataFrame) -> DataFrame:
    """Live rows are fetched once, so that all stages and their retries see the same ones."""
    return materialize(rows, "fetched")


def _require_buyer_table(spark: SparkSession, args: Arguments) -> BuyerTable:
    return BuyerTable(spark, args.buyer_table).require()


def _registry(spark: SparkSession, args: Arguments) -> Registry:
    return Registry(spark, Site.under(args.site).registry)


def _build_stream_job(
    spark: SparkSession, args: Arguments, buyers: IdProvider
) -> StreamJob:
    folder = f"{args.site}/streams/{args.name}"
    self_contained = {
        "signup-counts": SignupCounts,
        "matches": PurchaseMatches,
        "receipts": ReceiptIngest,
        "offers": OfferPublisher,
        "unreachable": partial(UnreachableIds, min_days=args.min_days),
    }
    if args.name in self_contained:
        return self_contained[args.name](spark, folder)
    if not args.data:
        raise CampaignError(f"the {args.name} stream needs --data")
    tables = Tables(spark, args.data)
    if args.name == "buyers":
        return BuyerTableUpdater(folder, tables.client_cards, tables.receipts)
    registry = _registry(spark, args)
    if args.name == "enrollment":
        return Enrollment(folder, registry, buyers)
    day_folder = f"{folder}/{args.as_of}"
    return FirstRoundOffers(
        day_folder, registry.read, buyers, tables.offer_sheet, args.as_of
    )


def _print_counts(rows: DataFrame, column: str) -> None:
    for value, count in sorted(rows.groupBy(column).count().collect()):
        print(f"{column} {value}: {count}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firstcart")
    parser.add_argument(
        "--local-cores", type=int, help="run on this machine, not on a cluster"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, **required: str) -> argparse.ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        options.set_defaults(run=run)
        for option, meaning in required.items():
            options.add_argument(f"--{option}", required=True, help=meaning)
        return options

    site = "folder of the registry and the exports"
    data = "folder of NAME.parquet tables"

    options = command(daily, site=site, workbook="XLSX file with the offers")
    _add_customer_options(options)
    options.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    options.add_argument("--rounds", choices=ROUNDS_BY_OPTION, default="both")

    options = command(backfill, site=site)
    _add_customer_options(options)
    options.add_argument("--first-run", type=date.fromisoformat, required=True)
    options.add_argument("--last-run", type=date.fromisoformat, required=True)

    command(
        import_registry,
        site=site,
        copies="folder of CSV files",
        quarantine="for rejects",
    )
    command(
        load_offers, workbooks="folder of XLSX files", output="folder for both tables"
    )
    command(sync_trial, data=data, output="folder of the stored trial directory")

    options = command(
        load_buyers, data=f"{data} with the new rows", output="folder of the table"
    )
    options.add_argument(
        "--number", type=int, required=True, help="higher than all earlier loads'"
    )

    options = command(
        stream, site=site, inbox="folder with one subfolder of files per table"
    )
    options.add_argument("name", choices=STREAM_NAMES)
    options.add_argument("--data", help=f"{data} to join the feed with")
    options.add_argument("--as-of", type=date.fromisoformat, default=date.today())
    options.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    options.add_argument("--max-batch-bytes", type=int)
    options.add_argument(
        "--buyer-table", help="stored buyer table to read for every batch"
    )
    options.add_argument(
        "--buyer-minutes",
        type=float,
        default=BUYERS_MAX_AGE / timedelta(minutes=1),
        help="without a buyer table, search the purchases again after this long",
    )
    options.add_argument(
        "--min-days", type=int, default=MIN_FAILED_DAYS, help="of failed attempts"
    )

    options = command(
        reconcile, data=data, output="folder for the differences and the rejects"
    )
    options.add_argument("--as-of", type=date.fromisoformat, default=date.today())

    options = command(report, data=data)
    options.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    options.add_argument("--as-of", type=date.fromisoformat)
    options.add_argument("--output", help="new folder for the result")
    return parser


def _add_customer_options(options: argparse.ArgumentParser) -> None:
    options.add_argument(
        "--data", required=True, help="folder of NAME.parquet tables, or JDBC URL"
    )
    options.add_argument(
        "--directory", default="client_cards", help="table of customers' cards"
    )
    options.add_argument("--receipts", default="receipts", help="table of receipts")
    options.add_argument(
        "--sales", default="online_sales", help="table of online sale lines"
    )
    options.add_argument(
        "--connections", type=int, default=8, help="parallel database queries"
    )
    options.add_argument(
        "--buyer-table", help="stored buyer table to use instead of the purchases"
    )

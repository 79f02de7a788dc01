"""The daily job: enroll yesterday's sign-ups, find today's recipients and export them."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from firstcart.functions.dates import enrollment_date
from firstcart.operators.customers import filter_by_enrollment_date, distinct_ids
from firstcart.operators.exclusion import BuyerExclusion
from firstcart.operators.joins import semi_join
from firstcart.operators.offers import get_validated_offers
from firstcart.operators.recipients import get_due_signups, inner_join_offers
from firstcart.settings import ROUNDS, Round
from firstcart.sources.exports import write_audience_details, write_upload_lists
from firstcart.sources.registry import Registry
from firstcart.storage.folders import materialize

RECIPIENT_COLUMNS = (
    "round_no",
    "push_id",
    "createdate",
    "age_days",
    "audience",
    "step",
    "offer",
)


@dataclass(frozen=True)
class Site:
    """Storage paths for a deployment's registry and its first- and second-round exports."""

    registry: str
    upload_lists: str
    audience_details: str

    @classmethod
    def under(cls, folder: str) -> "Site":
        """Return a ``Site`` with the default layout under ``folder``."""
        return cls(
            f"{folder}/registry", f"{folder}/upload_lists", f"{folder}/audience_details"
        )


def run_day(
    directory: DataFrame,
    exclusion: BuyerExclusion | None,
    read_offer_sheet: Callable[[], DataFrame],
    site: Site,
    as_of: date,
    rounds: Sequence[Round] = ROUNDS,
) -> DataFrame:
    """Run one or both rounds for ``as_of`` and return the exported recipients.

    Enrollment is persisted first, because later daily runs never enroll a customer missed on day
    one. Offers are then read and validated, and no export is written until all recipients are
    computed. Every stage is idempotent, so the job can be rerun after a failure at any point.

    Args:
        directory: Customer card rows with ``push_id`` and ``createdate`` (a timestamp or date).
        exclusion: Buyers to exclude, from ``find_buyers_among`` or the stored buyer table. Pass
            ``None`` if ``directory`` is already filtered to non-buyers, e.g. by a database query.
        read_offer_sheet: Callable that returns the cell grid of the offer worksheet.

    Raises:
        MissingRegistryError: None of the ``rounds`` enrolls, and there is no registry yet.
        OfferSheetError: The worksheet is unreadable, or a reachable step is missing or duplicated.
    """
    registry = Registry(directory.sparkSession, site.registry)
    has_enrolling_round = any(round_.enrolls for round_ in rounds)
    if not has_enrolling_round:
        registry.require()

    due_signups = get_due_signups(directory, as_of, rounds)
    if exclusion:
        due_signups = exclusion.apply(due_signups)
    if has_enrolling_round:
        due_signups = materialize(due_signups, "due")
        registry.enroll(filter_by_enrollment_date(due_signups, as_of))

    offers = get_validated_offers(read_offer_sheet(), rounds)
    enrolled = semi_join(due_signups, registry.read(), "push_id")
    recipients = materialize(
        inner_join_offers(enrolled, offers).select(*RECIPIENT_COLUMNS), "recipients"
    )

    for round_ in rounds:
        round_recipients = recipients.filter(col("round_no") == round_.number)
        if round_.enrolls:
            write_upload_lists(round_recipients, site.upload_lists)
        else:
            write_audience_details(round_recipients, site.audience_details)
    return recipients


def enroll_days(
    directory: DataFrame,
    exclusion: BuyerExclusion,
    registry: Registry,
    first_run: date,
    last_run: date,
) -> DataFrame:
    """Backfill enrollment for every run date from ``first_run`` to ``last_run`` in one pass.

    This recovers customers skipped because of missed runs or late-arriving records. Returns each
    ``push_id`` added to the registry, with the earliest ``run_date`` that enrolls it.
    """
    candidates = (
        filter_by_enrollment_date(directory, first_run, last_run)
        .groupBy("push_id")
        .agg(F.min(enrollment_date()).alias("run_date"))
        .join(distinct_ids(registry.read()), "push_id", "left_anti")
    )
    new_ids = materialize(exclusion.apply(candidates), "enrolled")
    registry.enroll(new_ids)
    return new_ids

"""Compare ordering operators and date arithmetic with plain Python implementations."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest

from firstcart.functions import dates
from firstcart.operators.offers import get_validated_offers
from firstcart.operators.ordering import exact_quantiles, with_next_time
from firstcart.operators.recipients import explode_scheduled_steps
from firstcart.sources.tables import Tables
from tests.builders import days_ago, coded_offer
from tests.compare import to_sorted_rows

VALUES = {
    "none": [],
    "one": [7],
    "fewer_than_parts": [3, -1, 2],
    "a_third_equal": [5] * 15_000
    + random.Random(0).sample(range(-90_000, 90_000), 30_001),
    "beyond_doubles": [10**30 + n for n in range(23)],
}


@pytest.mark.parametrize("values", VALUES.values(), ids=VALUES)
def test_quantiles_are_exact(spark, values):
    column = pa.array([*map(Decimal, values), None], pa.decimal128(38, 2))
    df = spark.createDataFrame(pa.table({"spend": column}))
    ranks = [
        math.ceil(len(values) * quintile / 5) for quintile in range(1, 5) if values
    ]
    assert exact_quantiles(df, "spend", 5) == [
        sorted(values)[rank - 1] for rank in ranks
    ]


def test_next_time_is_found_within_and_across_days(spark):
    times = [
        days_ago(400),
        days_ago(2, "01:00"),
        days_ago(2, "23:59"),
        days_ago(1),
        days_ago(1, "00:01"),
    ]
    table = pa.table({"key": [*"aaaaa", "b"], "time": [*times, days_ago(3)]})
    df = spark.createDataFrame(table, "key string, time timestamp_ntz")
    expected = [("a", *pair) for pair in zip(times, [*times[1:], None])] + [
        ("b", days_ago(3), None)
    ]
    assert to_sorted_rows(with_next_time(df, ["key"], "time", "next")) == expected


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Kiritimati"])
def test_date_arithmetic_ignores_session_time_zone(spark, configure, zone):
    configure({"spark.sql.session.timeZone": zone})
    start = datetime(2024, 3, 10)
    microsecond = timedelta(microseconds=1)
    boundaries = [start + timedelta(hours=hour) for hour in (-24, 0, 2.5, 6, 30)]
    times = [boundary + n * microsecond for boundary in boundaries for n in (-1, 0, 1)]
    result_df = spark.createDataFrame(
        pa.table({"time": times}), "time timestamp_ntz"
    ).select(
        "time",
        dates.calendar_days("time", start.date()),
        dates.elapsed_days("time", start.date()),
        dates.elapsed_seconds(dates.start_of_day(start.date()), "time"),
        dates.next_run_date("time"),
    )
    assert to_sorted_rows(result_df) == [
        (
            time,
            (start.date() - time.date()).days,
            (start - time).days,
            (time - start) // timedelta(seconds=1),
            time.date() + timedelta(days=time.hour >= 6),
        )
        for time in times
    ]


def test_schedule_matches_simulated_daily_runs(spark, empty):
    times = [
        days_ago(0, time_of_day)
        for time_of_day in ("00:00", "00:00:00.000001", "23:59")
    ] * 5
    expected = []
    for push_id, created_at in enumerate(times):
        for run_at in (days_ago(-days) for days in range(130)):
            step_by_round = {1: (run_at.date() - created_at.date()).days}
            if run_at - timedelta(days=120) < created_at < run_at - timedelta(days=60):
                step_by_round[2] = (run_at - created_at).days / 2
            for round_no, step in step_by_round.items():
                if step in (1, *range(3, 61, 3)) and coded_offer(
                    round_no, push_id % 5 + 1, step
                ):
                    expected.append((push_id, run_at.date(), round_no, step))

    table = pa.table({"push_id": range(len(times)), "createdate": times})
    signups_df = spark.createDataFrame(
        table, "push_id bigint, createdate timestamp_ntz"
    )
    scheduled_df = explode_scheduled_steps(
        signups_df, get_validated_offers(Tables(spark, empty).offer_sheet)
    )
    assert to_sorted_rows(
        scheduled_df.select("push_id", "due_date", "round_no", "step")
    ) == sorted(expected)

"""Parsing of worksheet rows into offers.

A worksheet holds one block per round: a row of step labels, then one row per audience. The audience
is determined by row position alone. A *grid* has one row per worksheet row, with ``row_no`` and
``cells``; ``keys`` are the columns that identify each worksheet in it.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_max,
    array_min,
    array_position,
    array_union,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    inline,
    lit,
    map_from_entries,
    struct,
    transform,
    when,
)

from firstcart.errors import OfferSheetError
from firstcart.functions.cells import (
    format_step_label,
    count_occurrences,
    parse_offer_cell,
    step_of,
)
from firstcart.operators.frames import explode_literals
from firstcart.settings import AUDIENCES, ROUNDS, Round

# The key columns of a cell in a block, and of a saved version of a draft worksheet.
SLOT_KEYS = ("round_no", "audience", "step")
VERSION_KEYS = ("path", "saved_at")


def parse_worksheets(
    grid: DataFrame, keys: Sequence[str], rounds: Sequence[Round] = ROUNDS
) -> DataFrame:
    """Parse ``grid`` into one row per worksheet, with an array of ``blocks``.

    A block has ``round_no``, the ``reachable`` steps, the ``labels`` row and the ``audience_rows``,
    which are null where missing from the worksheet. Only these few rows are aggregated, regardless
    of the worksheet's length, and all later transformations operate on the single resulting row.
    """
    required_rows = [r.label_row + offset for r in rounds for offset in (0, *AUDIENCES)]
    row_no = col("row_no")
    entry = when(row_no.isin(required_rows), struct(row_no.cast("int"), "cells"))
    grouped_df = grid.groupBy(*keys).agg(
        map_from_entries(collect_set(entry)).alias("rows")
    )
    return grouped_df.select(
        *keys, array(*[_build_round_block(r) for r in rounds]).alias("blocks")
    )


def _build_round_block(round_: Round) -> Column:
    rows = col("rows")
    return struct(
        lit(round_.number).alias("round_no"),
        lit(list(round_.steps)).alias("reachable"),
        coalesce(rows[round_.label_row], array()).alias("labels"),
        array(*[rows[round_.label_row + a] for a in AUDIENCES]).alias("audience_rows"),
    )


def label_validation_error() -> Column:
    """Return the error for a ``parse_worksheets`` row: 'missing_step', 'repeated_step' or null."""

    def count_labels(block: Column) -> Column:
        return transform(
            block.reachable,
            lambda step: count_occurrences(block.labels, format_step_label(step)),
        )

    counts = flatten(transform("blocks", count_labels))
    return when(array_min(counts) == 0, "missing_step").when(
        array_max(counts) > 1, "repeated_step"
    )


def unpivot_offer_cells(worksheets: DataFrame) -> DataFrame:
    """Unpivot parsed worksheets to one row per audience and labelled or reachable step.

    Each row has the slot keys, ``offer`` (null if missing), ``is_reachable`` and ``label_count``.
    If a label is duplicated, the leftmost one is used.
    """
    labelled_steps = array_compact(transform("labels", step_of))
    return _unpivot(worksheets, array_union("reachable", labelled_steps))


def unpivot_reachable_offers(worksheets: DataFrame) -> DataFrame:
    """Unpivot parsed worksheets to one nullable ``offer`` per audience and reachable step."""
    return _unpivot(worksheets, col("reachable")).drop("is_reachable", "label_count")


def _unpivot(worksheets: DataFrame, steps: Column) -> DataFrame:
    keys = [name for name in worksheets.columns if name != "blocks"]
    label = format_step_label(col("step"))
    cell = get(get("audience_rows", col("audience") - 1), "position")
    return (
        worksheets.select(*keys, inline("blocks"))
        .withColumn("step", explode(steps))
        .select(
            "*",
            array_contains("reachable", col("step")).alias("is_reachable"),
            count_occurrences(col("labels"), label).alias("label_count"),
            (array_position("labels", label) - 1).cast("int").alias("position"),
        )
        .withColumn("audience", explode_literals(AUDIENCES))
        .select(
            *keys,
            *SLOT_KEYS,
            parse_offer_cell(cell).alias("offer"),
            "is_reachable",
            "label_count",
        )
    )


def get_validated_offers(
    grid: DataFrame, rounds: Sequence[Round] = ROUNDS
) -> DataFrame:
    """Validate the single worksheet in ``grid`` and return its offers, null for missing cells.

    The result has exactly one row per audience and reachable step (155 across both rounds), so it
    is held in memory and is safe to broadcast.

    Raises:
        OfferSheetError: A reachable step of ``rounds`` has a missing or duplicate label.
    """
    cells = _unpivot(parse_worksheets(grid, [], rounds), col("reachable")).collect()
    label_errors = sorted(
        {(c.round_no, c.step, c.label_count) for c in cells if c.label_count != 1}
    )
    if label_errors:
        raise OfferSheetError(
            "; ".join(
                f"round {r} has {n} labels for step {step}"
                for r, step, n in label_errors
            )
        )
    schema = pa.schema(
        [*[(name, pa.int32()) for name in SLOT_KEYS], ("offer", pa.string())]
    )
    offers = pa.Table.from_pylist([cell.asDict() for cell in cells], schema)
    return grid.sparkSession.createDataFrame(offers)

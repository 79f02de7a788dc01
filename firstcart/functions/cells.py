"""Parse worksheet cells as step labels, offers or missing values."""

from pyspark.sql import Column
from pyspark.sql.functions import array_remove, concat, lit, regexp_extract, size, when

# A step label is the step number followed by this suffix, the Russian word for "day".
LABEL_SUFFIX = " день"

# Strings treated as missing values, matching the pandas defaults.
NA_VALUES = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def format_step_label(step: Column) -> Column:
    """Format ``step`` as the worksheet label for its offers."""
    return concat(step.cast("string"), lit(LABEL_SUFFIX))


def step_of(label: Column) -> Column:
    """Parse the step number (1 to 999) from ``label``; null unless the whole label matches."""
    return regexp_extract(label, rf"\A([1-9][0-9]{{0,2}}){LABEL_SUFFIX}\z", 1).try_cast(
        "int"
    )


def parse_offer_cell(cell: Column) -> Column:
    """Return the raw cell text, or null for a missing value. A zero or a space is a valid offer."""
    return when(~cell.isin(*NA_VALUES), cell)


def count_occurrences(cells: Column, value: Column) -> Column:
    """Count the elements of the ``cells`` array that equal ``value``."""
    return size(cells) - size(array_remove(cells, value))

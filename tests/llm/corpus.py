"""Small test corpora and DataFrame helpers. All text is synthetic."""

import random
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

VOCABULARY = [
    "".join(word) for word in product("bdklmrt", "aeéio", "nsv", ["", "a", "ung"])
]
_FREQUENCIES = [1 / rank for rank in range(5, len(VOCABULARY) + 5)]

# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMNS = [
    "key",
    "other_key",
    "row",
    "count",
    "size",
    "score",
    "kept",
    "_0",
    "a.b",
    "`x y`",
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` words of random text with Zipf-like word frequencies."""
    return " ".join(random.Random(seed).choices(VOCABULARY, _FREQUENCIES, k=num_words))


def make_edge_case_documents(long_doc_words: int = 40_000) -> list[tuple]:
    """Return rows with null, blank, unusual and very long texts, and null and duplicate IDs."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \t\r\n\v\f "),
        (-4, "one"),
        (-5, "ÉTÉ Straße İ ΟΔΟΣ 漢字 😀 a\0b e\N{COMBINING ACUTE ACCENT}\xa0x y\x1cz"),
        (-6, generate_text(-6, long_doc_words)),
        (-7, "x" * 3000),
        (-8, generate_text(-8, 70)),
        (-8, generate_text(-8, 70)),
        (-9, generate_text(-9, 70)),
        (-9, generate_text(-90, 70)),
        (None, generate_text(-10, 70)),
        (None, generate_text(-11, 70)),
        (None, None),
    ]


def table(
    spark: SparkSession, rows: list[tuple], ddl: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows`` with the schema ``ddl``."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema), ddl)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns to ``df`` whose names could cause collisions."""
    return df.select(
        "*", *[lit(n).alias(name) for n, name in enumerate(CONFLICTING_COLUMNS)]
    )


def add_conflicting_values(rows: list[tuple]) -> list[tuple]:
    """Extend each row with the values that ``add_conflicting_columns`` adds."""
    return [(*row, *range(len(CONFLICTING_COLUMNS))) for row in rows]


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts keyed by column name."""
    return df.toArrow().to_pylist()


def collect_sorted(rows: DataFrame | list[tuple]) -> list[tuple]:
    """Collect the rows as tuples, sorted deterministically by their values."""
    rows = (
        [row.values() for row in collect_dicts(rows)]
        if isinstance(rows, DataFrame)
        else rows
    )
    return sorted(map(tuple, rows), key=repr)

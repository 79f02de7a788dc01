"""Apply NumPy and Arrow functions to a text column in size-bounded batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Intermediate arrays use tens of bytes per byte of text, and are fastest when they fit in CPU cache.
SLICE_BYTES = 1 << 19

# Returns one sequence per output column, each with one value per input text.
TextFunction = Callable[[pa.Array], Sequence]


def encode_utf8(text: Column | str = "text") -> Column:
    """Encode ``text`` as UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def slice_batches(
    batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into slices by the byte size of their last column.

    Each slice holds fewer than ``size`` bytes of text, excluding its final row.
    """
    for batch in batches:
        lengths = pc.binary_length(batch.columns[-1]).to_numpy().astype(np.int64)
        slice_ids = (np.cumsum(lengths) - lengths) // size
        starts = np.flatnonzero(np.diff(slice_ids, prepend=-1))
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def columns_except(df: DataFrame, *excluded_names: str) -> list[Column]:
    """Return all columns except ``excluded_names``, quoted to handle special characters."""
    return [
        col("`" + name.replace("`", "``") + "`")
        for name in df.drop(*excluded_names).columns
    ]


def with_text_columns(
    df: DataFrame,
    ddl: str,
    text_fn_factory: Callable[[], TextFunction],
    text: Column | str = "text",
    slice_bytes: int = SLICE_BYTES,
    keep: Sequence[Column | str] | None = None,
) -> DataFrame:
    """Add the columns declared in ``ddl``, computed from ``text`` without a shuffle.

    Args:
        text_fn_factory: Called once per task to create the function that computes the columns.
        keep: Columns to pass through. Defaults to all columns not replaced by the new ones. Spark
            can't prune columns that pass through Python, so omitting the text saves two copies.
    """
    added_schema = StructType.fromDDL(ddl)
    arrow_types = to_arrow_schema(added_schema).types
    passthrough_cols = columns_except(df, *added_schema.names) if keep is None else keep
    result_schema = StructType([*df.select(*passthrough_cols).schema, *added_schema])
    # Positional names avoid collisions and need no quoting.
    temp_names = [f"_{position}" for position in range(len(result_schema))]

    def append_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_fn = text_fn_factory()
        for batch in slice_batches(batches, slice_bytes):
            *passthrough_arrays, texts = batch.columns
            yield pa.record_batch(
                [*passthrough_arrays, *map(pa.array, text_fn(texts), arrow_types)],
                temp_names,
            )

    input_df = df.select(*passthrough_cols, encode_utf8(text)).toDF(
        *temp_names[: len(passthrough_cols)], "text"
    )
    temp_schema = StructType()
    for name, field in zip(temp_names, result_schema):
        temp_schema.add(name, field.dataType)
    return input_df.mapInArrow(append_columns, temp_schema).toDF(*result_schema.names)

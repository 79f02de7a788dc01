"""Read and validate untrusted CSV copies of the registry, line by line."""

import codecs
import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    sequence,
    trim,
    when,
)

from firstcart.operators.frames import get_shuffle_partitions
from firstcart.sources.files import to_arrow_uri, list_files

HEADER = "push_id"

SPLIT_BYTES = 8 << 20

_LINE_COLUMNS = ("path", "line", "reason")


def read_registry_copies(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Validate all files under ``folder`` and return ``path``, ``line``, ``push_id``, ``reason``.

    Valid lines have a ``push_id`` and a null reason, invalid lines have the reason 'bad_line', and
    blank lines are skipped. A rejected file yields a single 'empty_file' or 'wrong_header' row, or
    one 'unreadable' row per failed split. Large files are split across tasks by byte range.
    """
    files = list_files(spark, folder)
    last_offset = greatest(col("size") - 1, lit(0))
    splits = files.select(
        "path", explode(sequence(lit(0), last_offset, lit(split_bytes)))
    )
    splits = splits.toDF("path", "start").repartition(
        get_shuffle_partitions(files), "path", "start"
    )

    content = regexp_replace(trim("line"), r'(?s)\A"(.*)"\z', "$1")
    parsed_id = regexp_extract(content, r"\A(-?[0-9]+)(\.0)?\z", 1).try_cast("bigint")
    is_data_line = col("reason").isNull()
    reason = coalesce("reason", when(parsed_id.isNull(), "bad_line"))
    return (
        _read_lines(splits, to_arrow_uri(spark, folder), split_bytes)
        .filter(~is_data_line | (content != ""))
        .select(
            "path",
            "line",
            when(is_data_line, parsed_id).alias("push_id"),
            reason.alias("reason"),
        )
    )


def _read_lines(splits: DataFrame, uri: str, split_bytes: int) -> DataFrame:
    """Return the line after each line feed in each split, or the file's rejection reason."""

    def decode_line(line: bytes) -> str:
        # A lone carriage return at the end of a file is data, not a line terminator.
        return line.removesuffix(b"\r\n").removesuffix(b"\n").decode(errors="replace")

    def read_split(
        file: io.BufferedReader, start: int
    ) -> tuple[list[str | None], str | None]:
        header = file.readline(SPLIT_BYTES).removeprefix(codecs.BOM_UTF8)
        if decode_line(header) != HEADER:
            rejection = (
                ([decode_line(header)], "wrong_header")
                if header
                else ([None], "empty_file")
            )
            return rejection if start == 0 else ([], None)
        file.seek(start)
        chunk = file.read(split_bytes)
        lines = io.BytesIO(
            chunk + file.readline() if b"\n" in chunk else b""
        ).readlines()
        return list(map(decode_line, lines[1:])), None

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        schema = pa.schema(dict.fromkeys(_LINE_COLUMNS, pa.string()))
        for batch in batches:
            for path, start in zip(*batch.to_pydict().values()):
                try:
                    with io.BufferedReader(
                        file_system.open_input_file(f"{root}/{path}")
                    ) as file:
                        lines, reason = read_split(file, start)
                except OSError:
                    lines, reason = [None], "unreadable"
                yield pa.record_batch(
                    [[path] * len(lines), lines, [reason] * len(lines)], schema
                )

    return splits.mapInArrow(
        read_batches, ", ".join(f"{name} string" for name in _LINE_COLUMNS)
    )

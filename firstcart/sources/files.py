"""Distributed listing, reading and writing of manually created files.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, infer the
codec from the file extension, and keep the full listing in one process. These jobs use PyArrow file
systems on the executors instead, and treat every file as raw bytes.
"""

import posixpath
import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, replace, url_decode

from firstcart.errors import FolderError
from firstcart.operators.frames import get_shuffle_partitions
from firstcart.storage import folders

# Matches path traversal, characters that are invalid in file names, and the escape character.
_UNSAFE_PATH_PATTERN = r"[%:\\\x00-\x1f]|(?<![^/])(\.(?=\.?(/|\Z))|/)|/\Z"

_ENTRY_SCHEMA = "path string, size bigint, is_folder boolean"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "is_folder": pa.bool_()}
)


def percent_decode(text: Column | str) -> Column:
    """Decode the ``%XX`` escapes in ``text``, preserving plus signs."""
    return url_decode(replace(text, lit("+"), lit("%2B")))


def to_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Convert ``folder`` to a URI that ``FileSystem.from_uri`` accepts on any executor."""
    return quote(
        re.sub(r"\As3a:", "s3:", folders.qualify_path(spark, folder)), safe=":/@"
    )


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the relative ``path`` and the ``size``, if known, of every file under ``folder``.

    A single task lists the top level, then subfolders are listed in parallel. The result is evenly
    partitioned.
    """
    if not folders.is_folder(spark, folder):
        raise FolderError(f"{folder}: no such folder")
    uri = to_arrow_uri(spark, folder)

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system, root = FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"])).cast(
                    _ENTRY_ARROW_SCHEMA
                )
                for path in batch["path"].filter(batch["is_folder"]).to_pylist():
                    selector = FileSelector(
                        f"{root}/{path}".rstrip("/"), recursive=recursive
                    )
                    file_infos = file_system.get_file_info(selector)
                    paths = [posixpath.relpath(info.path, root) for info in file_infos]
                    folder_flags = [
                        info.type == FileType.Directory for info in file_infos
                    ]
                    sizes = [info.size for info in file_infos]
                    yield pa.record_batch(
                        [paths, sizes, folder_flags], _ENTRY_ARROW_SCHEMA
                    )

        return entries.mapInArrow(expand_batches, _ENTRY_SCHEMA).repartition(
            get_shuffle_partitions(entries), "path"
        )

    root_entry = spark.sql("SELECT '' AS path, 0L AS size, true AS is_folder")
    entries = expand_folders(
        expand_folders(root_entry, recursive=False), recursive=True
    )
    return entries.filter("NOT is_folder").drop("is_folder")


def unpack_files(archive: DataFrame, folder: str) -> None:
    """Write each ``content`` in ``archive`` to its ``path`` under ``folder``, on the executors.

    Unsafe paths are percent-encoded so they stay inside the folder; ``percent_decode`` restores
    them.
    """
    uri = to_arrow_uri(archive.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                safe_path = re.sub(
                    _UNSAFE_PATH_PATTERN, lambda match: f"%{ord(match[0]):02X}", path
                )
                file_system.create_dir(posixpath.dirname(f"{root}/{safe_path}"))
                with file_system.open_output_stream(
                    f"{root}/{safe_path}", compression=None
                ) as file:
                    file.write(content.as_py())
            yield batch.select(["path"])

    files = archive.select("path", col("content").cast("binary"))
    files.mapInArrow(write_batches, "path string").write.format("noop").mode(
        "append"
    ).save()

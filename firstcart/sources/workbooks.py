"""Read XLSX worksheets into DataFrames, parsing the files on the executors."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from firstcart.errors import OfferSheetError
from firstcart.settings import OFFER_TAB
from firstcart.sources import xlsx
from firstcart.sources.files import to_arrow_uri, list_files
from firstcart.storage import folders

# Pickle the parser by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_GRID_SCHEMA = "path string, fault string, row_no int, cells array<string>"
_GRID_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "fault": pa.string(),
        "row_no": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def read_workbooks(spark: SparkSession, folder: str, tab: str = OFFER_TAB) -> DataFrame:
    """Read worksheet ``tab`` from every file under ``folder`` as ``path``, ``row_no``, ``cells``.

    A file with no worksheet rows yields one row with a null ``row_no``. Its ``fault`` is
    'unreadable', 'no_sheet', or null if the worksheet is empty. Bad files never fail the job.
    """
    return _decode_workbooks(list_files(spark, folder), folder, tab)


def read_worksheet(
    spark: SparkSession, workbook: str, tab: str = OFFER_TAB
) -> DataFrame:
    """Read worksheet ``tab`` from a single workbook as ``row_no`` and ``cells``.

    Raises:
        OfferSheetError: The file or the worksheet is missing or unreadable.
    """
    if not folders.is_file(spark, workbook):
        raise OfferSheetError(f"{workbook}: no such file")
    folder, _, file_name = folders.qualify_path(spark, workbook).rpartition("/")
    path_df = spark.range(1, numPartitions=1).select(lit(file_name).alias("path"))
    sheet_df = folders.materialize(
        _decode_workbooks(path_df, f"{folder}/", tab), "worksheet"
    )
    if error := sheet_df.select("fault").first().fault:
        raise OfferSheetError(f"{workbook}: {error}")
    return sheet_df.select("row_no", "cells")


def _decode_workbooks(files: DataFrame, folder: str, tab: str) -> DataFrame:
    uri = to_arrow_uri(files.sparkSession, folder)

    def read_sheet_rows(file_system: FileSystem, root: str, path: str) -> list[dict]:
        try:
            with file_system.open_input_file(f"{root}/{path}") as file:
                rows = xlsx.read_tab(file.read(), tab)
        except (OSError, *xlsx.CORRUPT_FILE_ERRORS):
            return [{"path": path, "fault": "unreadable"}]
        if not rows:
            return [{"path": path, "fault": "no_sheet" if rows is None else None}]
        return [
            {"path": path, "row_no": row_no, "cells": cells}
            for row_no, cells in rows.items()
        ]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for path in batch["path"].to_pylist():
                rows = read_sheet_rows(file_system, root, path)
                yield pa.RecordBatch.from_pylist(rows, _GRID_ARROW_SCHEMA)

    return files.mapInArrow(decode_batches, _GRID_SCHEMA)

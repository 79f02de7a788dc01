"""The campaign's input tables and their declared schemas."""

from collections.abc import Mapping
from functools import cached_property
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from firstcart.errors import SchemaError

SCHEMAS = {
    "client_cards": (
        "push_id bigint, card_number bigint, createdate timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "trial_cards": "push_id bigint, card_number bigint, createdate date",
    "receipts": (
        "id_check bigint, card_number bigint, check_time timestamp_ntz, amount decimal(12,2), "
        "loaded_at timestamp_ntz"
    ),
    "online_sales": "id_check bigint, line_no int, loaded_at timestamp_ntz",
    "registry": "push_id bigint",
    "registry_files": "path string, content string",
    "offer_sheet": "row_no bigint, cells array<string>",
    "offer_versions": "path string, saved_at timestamp_ntz, row_no bigint, cells array<string>",
    "offer_workbooks": "path string, content binary",
    "message_log": (
        "message_id bigint, push_id bigint, round_no int, step int, sent_at timestamp_ntz, "
        "status string"
    ),
}

# Valid statuses of a send attempt in the message log.
STATUSES = ("sent", "failed")

# A folder with one NAME.parquet per table, or a mapping from table name to DataFrame.
Source = str | PathLike | Mapping[str, DataFrame]


def _table(name: str) -> cached_property:
    return cached_property(lambda tables: tables.load(name, SCHEMAS[name]))


class Tables:
    """The input tables of one source, each loaded lazily on first access."""

    client_cards = _table("client_cards")
    trial_cards = _table("trial_cards")
    receipts = _table("receipts")
    online_sales = _table("online_sales")
    registry = _table("registry")
    registry_files = _table("registry_files")
    offer_sheet = _table("offer_sheet")
    offer_versions = _table("offer_versions")
    offer_workbooks = _table("offer_workbooks")
    message_log = _table("message_log")

    def __init__(self, spark: SparkSession, source: Source):
        self._spark = spark
        self._source = source

    def load(self, name: str, schema: str | None = None) -> DataFrame:
        """Load table ``name``. Files are read with ``schema`` if given, or their stored schema."""
        if isinstance(self._source, Mapping):
            return self._source[name]
        return self._spark.read.load(
            f"{self._source}/{name}.parquet", "parquet", schema
        )

    def check_schema(self, name: str) -> None:
        """Raise ``SchemaError`` unless the stored table has all declared columns and types.

        Reading with the declared schema would silently fill a missing column with nulls.
        """
        actual_types = dict(self.load(name).dtypes)
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} "
            f"but is {actual_types.get(field.name, 'absent')}"
            for field in StructType.fromDDL(SCHEMAS[name])
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaError(f"{name}: {'; '.join(mismatches)}")

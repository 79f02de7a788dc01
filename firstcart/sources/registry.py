"""The registry of enrolled IDs, stored as manually editable CSV files with a ``push_id`` header."""

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from firstcart.errors import FolderError, MissingRegistryError
from firstcart.operators.customers import distinct_ids
from firstcart.operators.frames import union_by_name
from firstcart.operators.keys import KeySet
from firstcart.sources.tables import SCHEMAS
from firstcart.storage import folders

# Fail fast on a wrong header or a malformed line, since skipping it would un-enroll customers.
CSV_OPTIONS = {"header": "true", "enforceSchema": "false", "mode": "FAILFAST"}

# Compact small files above this count so that streaming writes don't accumulate them.
MAX_SMALL_FILES = 64
SMALL_FILE_BYTES = 4 << 20

_HEADER_BYTES = len("push_id\n")


class Registry:
    """A registry consisting of all rows of the CSV files in ``folder``, read as is.

    Lines and files may be added or deleted manually between runs. A save normally appends a file
    with only the new IDs. After a manual edit, which may leave duplicates and blanks, it rewrites
    all IDs and then moves the old files to ``FOLDER.history``. An interrupted save never loses IDs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder)

    @classmethod
    def starting_from(cls, ids: DataFrame, folder: str) -> "Registry":
        """Create a registry in a new ``folder``, seeded with ``ids`` as is."""
        with folders.draft_beside(ids.sparkSession, folder) as staging_dir:
            for name in _write_csv(ids, staging_dir):
                folders.move_file(
                    ids.sparkSession, f"{staging_dir}/{name}", f"{folder}/{name}"
                )
        return cls(ids.sparkSession, folder)

    def require(self) -> None:
        """Raise ``MissingRegistryError`` if no registry exists. An empty registry is valid."""
        if not self._files():
            raise MissingRegistryError(
                f"no registry in {self.folder}; run the first round first"
            )

    def read(self) -> DataFrame:
        """Return the stored ``push_id`` rows, if any. The result is valid until the next save."""
        return self._read(self._files())

    def enroll(self, ids: DataFrame, unless_in: DataFrame | None = None) -> None:
        """Add the ``push_id`` values in ``ids`` that are in neither the registry nor ``unless_in``.

        IDs are never removed. If ``ids`` is small, neither the registry nor ``unless_in`` is
        shuffled, unless the registry was manually edited.
        """
        files = self._files()
        stored_ids = self._read(files)
        excluded_ids = (
            stored_ids if unless_in is None else union_by_name(stored_ids, unless_in)
        )
        if not files or not all(map(_has_expected_size, files, files.values())):
            new_ids = (
                ids
                if unless_in is None
                else KeySet(ids, "push_id").missing_from(unless_in)
            )
            self._save(distinct_ids(union_by_name(stored_ids, new_ids)), files)
            return
        self._save(KeySet(ids, "push_id").missing_from(excluded_ids), only_if_any=True)
        small_files = [name for name, size in files.items() if size < SMALL_FILE_BYTES]
        if len(small_files) > MAX_SMALL_FILES:
            compacted_ids = distinct_ids(self._read(small_files)).coalesce(
                len(small_files) // MAX_SMALL_FILES
            )
            self._save(compacted_ids, small_files)

    def _files(self) -> dict[str, int]:
        """Return file sizes by name, ignoring hidden files left by editors and writers."""
        sizes = folders.get_file_sizes(self.spark, self.folder)
        visible_names = folders.list_visible_names(self.spark, self.folder)
        unsupported = {
            *visible_names,
            *[name for name in sizes if re.fullmatch(r"(_|\.[^_]).*\.csv", name)],
        }
        if unsupported := unsupported - (sizes.keys() & visible_names):
            raise FolderError(
                f"{self.folder}/{min(unsupported)} can't be read in place; import it"
            )
        return {name: sizes[name] for name in visible_names}

    def _read(self, file_names: Iterable[str]) -> DataFrame:
        if paths := [f"{self.folder}/{name}" for name in file_names]:
            return self.spark.read.options(**CSV_OPTIONS).csv(
                paths, SCHEMAS["registry"]
            )
        return self.spark.createDataFrame([], SCHEMAS["registry"]).limit(0)

    def _save(
        self,
        ids: DataFrame,
        replaced_files: Iterable[str] = (),
        only_if_any: bool = False,
    ) -> None:
        with folders.draft_beside(self.spark, self.folder) as staging_dir:
            for name, size in _write_csv(ids, staging_dir).items():
                if size > _HEADER_BYTES or not only_if_any:
                    target_path = f"{self.folder}/ids-{uuid.uuid4().hex}-{size}.csv"
                    folders.move_file(self.spark, f"{staging_dir}/{name}", target_path)
        history_dir = folders.new_history_path(self.spark, self.folder)
        for name in replaced_files:
            folders.move_file(
                self.spark, f"{self.folder}/{name}", f"{history_dir}/{name}"
            )


def _write_csv(ids: DataFrame, folder: str) -> dict[str, int]:
    ids.select("push_id").write.csv(folder, header=True)
    sizes = folders.get_file_sizes(ids.sparkSession, folder)
    return {name: size for name, size in sizes.items() if name.endswith(".csv")}


def _has_expected_size(name: str, size: int) -> bool:
    """Check ``size`` against the size in the file name, to detect edits without a read."""
    return re.fullmatch(rf"ids-[0-9a-f]{{32}}-{size}\.csv", name) is not None

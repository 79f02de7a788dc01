"""Hadoop file system helpers and shared scratch space that survives executor loss.

These helpers only ever delete the staging and scratch folders that they allocate themselves.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from firstcart.errors import FolderError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a folder."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isDirectory(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme and host."""
    return _resolve_hadoop_path(spark, path)[1].toString()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """List the non-hidden names directly in ``folder``; empty if the folder doesn't exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    if not len(statuses):
        return []
    # Fetch all paths from the JVM as one string, "{a,b}", to avoid several Py4J calls per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    joined_paths = spark._jvm.org.apache.commons.lang3.ArrayUtils.toString(paths)
    names = f",{joined_paths[1:-1]}".split(
        f",{paths[0].toString().rpartition('/')[0]}/"
    )[1:]
    return [name for name in names if not name.startswith(("_", "."))]


def get_file_sizes(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return the size of each file directly in ``folder``, if it exists, including hidden files."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return {
        status.getPath().getName(): status.getLen()
        for status in statuses
        if status.isFile()
    }


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file, which appears atomically on any file system or object store."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.create(hadoop_path, False).close()


def move(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file or folder."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    _rename(file_system, source_path, _resolve_hadoop_path(spark, destination)[1])


def move_file(spark: SparkSession, source: str, destination: str) -> None:
    """Rename a file without its local ``.crc`` checksum file, so that it can be edited manually."""
    file_system, source_path = _resolve_hadoop_path(spark, source)
    if file_system.getUri().getScheme() == "file":
        file_system = file_system.getRawFileSystem()
    _rename(file_system, source_path, _resolve_hadoop_path(spark, destination)[1])


def new_history_path(spark: SparkSession, folder: str) -> str:
    """Return a unique path in the sibling ``FOLDER.history`` for archiving replaced data."""
    version_id = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex}"
    return f"{qualify_path(spark, folder)}.history/{version_id}"


@contextmanager
def draft_beside(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a unique staging path next to ``folder``, and delete anything left there on exit."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    staging_dir = hadoop_path.suffix(f".draft-{uuid.uuid4().hex}")
    try:
        yield staging_dir.toString()
    finally:
        file_system.delete(staging_dir, True)


@contextmanager
def replacement_for(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging path that replaces ``folder`` when the block succeeds.

    If the write or either move fails, ``folder`` keeps its original contents. On success, they are
    archived at a ``new_history_path`` as an audit trail of what was published.
    """
    with draft_beside(spark, folder) as staging_dir:
        yield staging_dir
        with ExitStack() as rollback:
            if is_folder(spark, folder):
                history_dir = new_history_path(spark, folder)
                move(spark, folder, history_dir)
                rollback.callback(move, spark, history_dir, folder)
            move(spark, staging_dir, folder)
            rollback.pop_all()


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a folder in the session's shared checkpoint directory, deleted when Spark exits."""
    name = f"firstcart-{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve_hadoop_path(
        spark, f"{_get_checkpoint_dir(spark)}/{name}"
    )
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return hadoop_path.toString()


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for planning downstream joins.
    """
    return _read_materialized(create_scratch_folder(rows.sparkSession, purpose), rows)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like ``materialize``, but clean up on exit so long-running jobs don't accumulate files."""
    folder = create_scratch_folder(rows.sparkSession, purpose)
    try:
        yield _read_materialized(folder, rows)
    finally:
        file_system, hadoop_path = _resolve_hadoop_path(rows.sparkSession, folder)
        file_system.cancelDeleteOnExit(hadoop_path)
        file_system.delete(hadoop_path, True)


def _read_materialized(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _rename(file_system, source, destination) -> None:
    file_system.mkdirs(destination.getParent())
    if not file_system.rename(source, destination):
        raise FolderError(f"could not move {source} to {destination}")


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise FolderError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="firstcart-"))
    return sc.getCheckpointDir()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and the fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    return file_system, file_system.makeQualified(hadoop_path)

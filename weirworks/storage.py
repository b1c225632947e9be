"""Shared storage helpers for intermediate results, default job outputs and small marker files.

Intermediate results are Parquet tables under `spark.checkpoint.dir`. They survive executor loss, truncate the
lineage of iterative jobs and give the optimizer accurate size statistics for choosing join strategies.
"""

import logging
import posixpath
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from weirworks.session import map_concurrently

log = logging.getLogger(__name__)

# Maximum number of Parquet footers to read on the driver. Beyond this, a scan on the executors is preferable.
MAX_FOOTER_FILES = 1_000

# Config key that stores the temporary folder used by a local session with no checkpoint folder.
LOCAL_ROOT_SETTING = "spark.weirworks.localRoot"
_local_root_lock = threading.Lock()

# The file system and path of each scratch folder created by this thread in its innermost `scratch_scope`.
_scoped_folders: ContextVar[list[tuple[Any, Any]]] = ContextVar("scoped_folders")


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    with _local_root_lock:
        if not spark.conf.get(LOCAL_ROOT_SETTING, None):
            spark.conf.set(LOCAL_ROOT_SETTING, tempfile.mkdtemp(prefix="weirworks-"))
    return spark.conf.get(LOCAL_ROOT_SETTING)


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return a job's output folder: `chosen` if given, otherwise a unique path on shared storage."""
    folder = chosen or f"{get_shared_root(spark)}/{job}-{uuid.uuid4().hex}"
    log.info("%s writes to %s", job, folder)
    return folder


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder and return its path. Raise if it exists, to avoid mixing with an earlier run's output."""
    file_system, path = _resolve(spark, folder)
    if file_system.exists(path):
        raise FileExistsError(f"{folder} already exists.")
    file_system.mkdirs(path)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder on shared storage that is deleted when its `scratch_scope` or the application exits."""
    folder = create_folder(
        spark, f"{get_shared_root(spark)}/scratch-{uuid.uuid4().hex}"
    )
    file_system, path = _resolve(spark, folder)
    file_system.deleteOnExit(path)
    _scoped_folders.get([]).append((file_system, path))
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch tables this thread created in the block. Write any results before exiting."""
    created_folders: list[tuple[Any, Any]] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for file_system, path in created_folders:
            if file_system.delete(path, True):
                file_system.cancelDeleteOnExit(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to a scratch table and return a DataFrame that reads from it."""
    return _write_and_read_back(create_scratch_folder(rows.sparkSession), rows)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of `compute`, then delete the intermediate scratch tables it created."""
    folder = create_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(folder, compute())


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and return the result along with the aggregate metrics observed during the write."""
    observation = Observation()
    df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return df, observation.get


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path of `location`, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at `location`."""
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's non-hidden entries, or an empty list if the folder does not exist."""
    file_system, path = _resolve(spark, folder)
    if not file_system.exists(path):
        return []
    names = (status.getPath().getName() for status in file_system.listStatus(path))
    return sorted(name for name in names if not name.startswith(("_", ".")))


def read_footer_row_counts(df: DataFrame) -> dict[str, int] | None:
    """Return per-file row counts from the Parquet footers, keyed by `_metadata.file_path`, without scanning the data.

    Return None if there are too many files or a footer is unreadable. The caller must then count the rows with a scan.
    """
    spark = df.sparkSession
    # `inputFiles` includes Parquet summary files, which a scan skips.
    files = [
        file for file in df.inputFiles() if not posixpath.basename(file).startswith("_")
    ]
    if len(files) > MAX_FOOTER_FILES:
        return None
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path_cls = getattr(jvm, "org.apache.hadoop.fs.Path")
    uri_cls = getattr(jvm, "java.net.URI")
    input_file = getattr(jvm, "org.apache.parquet.hadoop.util.HadoopInputFile").fromPath
    options_builder = getattr(jvm, "org.apache.parquet.HadoopReadOptions").builder
    reader_cls = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader")

    def read_row_count(file: str) -> tuple[str, int]:
        # Parse the path a second time to normalize it to the form used in `_metadata`.
        path = path_cls(path_cls(uri_cls(file)).toString())
        with closing(
            reader_cls(
                input_file(path, hadoop_conf),
                options_builder(hadoop_conf, path).build(),
            )
        ) as reader:
            return path.toUri().toString(), reader.getRecordCount()

    try:
        return dict(map_concurrently(spark, read_row_count, files))
    except Py4JJavaError:
        return None


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, such as a manifest or a marker."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small text file atomically. An existing file is never overwritten."""
    file_system, target_path = _resolve(spark, location)
    _, temp_path = _resolve(spark, f"{posixpath.dirname(location)}/_{uuid.uuid4().hex}")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(f"{location} was written by another job.")


def _write_and_read_back(folder: str, rows: DataFrame) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _resolve(spark: SparkSession, location: str) -> tuple[Any, Any]:
    """Return the Hadoop FileSystem and Path for `location`, which work with any storage Spark can read."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path

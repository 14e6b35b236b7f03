"""Scratch space and marker files on storage shared by all executors."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

Stage = Callable[[DataFrame], DataFrame]

# Keep row groups small: a reader may decode a whole group at once, and some scratch tables contain long strings.
ROW_GROUP_BYTES = 16 * 1024 * 1024


class SharedPath:
    """A path on any Hadoop file system configured for the cluster, accessed with the cluster's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._file_system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves consistently across libraries and machines."""
        return self._file_system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def create_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write the file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def new_temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted on application exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        child = self._file_system.makeQualified(
            self._spark._jvm.org.apache.hadoop.fs.Path(self._path, name)
        )
        self._file_system.mkdirs(child)
        self._file_system.deleteOnExit(child)
        return child.toString()

    def remove_if_temporary(self) -> None:
        """Delete this folder immediately if `new_temporary_child` created it in this application."""
        if self._file_system.cancelDeleteOnExit(self._path):
            self._file_system.delete(self._path, True)


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir` that lasts as long as the application."""
    return SharedPath(spark, _scratch_root(spark)).new_temporary_child(prefix)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Evaluate `df` once by writing it to temporary Parquet files, and return the stored copy.

    The copy survives executor loss and gives Spark accurate size statistics for choosing a join strategy.
    """
    return _materialize_to_parquet(
        df.sparkSession, df, create_scratch_folder(df.sparkSession, prefix)
    )


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a scoped `materialize` for long-running jobs. Staged data is deleted when the context exits."""
    folder = create_scratch_folder(spark, "staging")
    try:
        yield lambda df: _materialize_to_parquet(spark, df, folder)
    finally:
        SharedPath(spark, folder).remove_if_temporary()


def _materialize_to_parquet(
    spark: SparkSession, df: DataFrame, parent_folder: str
) -> DataFrame:
    folder = f"{parent_folder}/{uuid.uuid4().hex}"
    df.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pithead-"))
    return sc.getCheckpointDir()

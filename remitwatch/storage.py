"""Manage working directories, staging tables and small JSON documents on the cluster's shared file system."""

import json
import re
import tempfile
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from remitwatch.errors import DataError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# File name prefix that distinguishes this library's data files from those of other writers.
_FILE_PREFIX = "part-remitwatch"

_SCRATCH_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
_SETTINGS_LOCK = threading.Lock()


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return this library's subdirectory of the session's checkpoint directory.

    Local sessions fall back to a temporary directory. On a cluster, that directory would be visible to
    only one node, so the checkpoint directory must be configured.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="remitwatch-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/remitwatch"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage, grouped by application ID to allow per-application cleanup."""
    return f"{get_checkpoint_root(spark)}/runs/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Overwrite the Parquet table at ``path`` using `create_overwrite_writer` and read it back."""
    return _write_and_read(rows, path, partition_by, "static")


def store_partitions(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    """Overwrite only the partitions present in ``rows`` and return the full table."""
    return _write_and_read(rows, path, partition_by, "dynamic")


def store_with_metrics(
    rows: DataFrame, path: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write the table with `store` and return it with the aggregate metrics observed during the write."""
    observation = Observation()
    stored_df = store(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        ),
        path,
    )
    return stored_df, observation.get


def store_with_count(rows: DataFrame, path: str) -> tuple[DataFrame, int]:
    stored_df, metrics = store_with_metrics(rows, path, size=F.count("*"))
    return stored_df, metrics["size"]


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``rows`` on shared storage to truncate lineage and survive executor loss."""
    return store(rows, new_scratch_path(rows.sparkSession, purpose))


class Scratch:
    """Temporary tables for a single operator run. Each can be deleted once the next one has been written."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, purpose)
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release_all()

    def keep(self, rows: DataFrame) -> DataFrame:
        return self.counted(rows)[0]

    def counted(self, rows: DataFrame) -> tuple[DataFrame, int]:
        stored_df, metrics = self.measured(rows, size=F.count("*"))
        return stored_df, metrics["size"]

    def measured(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Write ``rows`` to a temporary table and return it with the observed metrics.

        Upstream shuffle files are deleted immediately, since recovery now starts from the table.
        """
        path = f"{self._folder}/{uuid.uuid4().hex}"
        with session_settings(self._spark, _SCRATCH_SETTINGS):
            stored_df, metrics = store_with_metrics(rows, path, **aggregates)
        self._paths[stored_df] = path
        return stored_df, metrics

    def release(self, *tables: DataFrame) -> None:
        """Delete any of ``tables`` written by this instance. DataFrames derived from them must not be read afterwards."""
        for table in tables:
            if table in self._paths:
                fs, hadoop_path = _resolve_hadoop_path(
                    self._spark, self._paths.pop(table)
                )
                fs.delete(hadoop_path, True)

    def release_all(self) -> None:
        self.release(*self._paths)

    def keep_only(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a temporary table and delete all previous ones."""
        previous_tables = list(self._paths)
        stored_df = self.keep(rows)
        self.release(*previous_tables)
        return stored_df


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings. If contexts overlap, the one that changed a value restores it."""
    with _SETTINGS_LOCK:
        original_values = {
            name: value
            for name in settings
            if (value := spark.conf.get(name)) != settings[name]
        }
        for name in original_values:
            spark.conf.set(name, settings[name])
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def require_safe_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if ``path`` contains a data file not written by this library, to guard against mistyped output paths."""
    if not exists(spark, path):
        return
    escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
    files_df = spark.read.load(escaped_path, "binaryFile", recursiveFileLookup=True)
    external_file = (
        files_df.where(~F.col("_metadata.file_name").startswith(_FILE_PREFIX))
        .select("path")
        .first()
    )
    if external_file:
        raise DataError(
            f"{path} is no earlier output, since it holds {external_file.path}; name another folder"
        )


def create_overwrite_writer(
    rows: DataFrame, path: str, partition_mode: str = "static"
) -> DataFrameWriter:
    """Create a writer for ``path`` that overwrites only this library's previous output, including partial writes."""
    require_safe_overwrite(rows.sparkSession, path)
    writer = rows.write.mode("overwrite").option(
        "mapreduce.output.basename", _FILE_PREFIX
    )
    return writer.option("partitionOverwriteMode", partition_mode)


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str], partition_mode: str
) -> DataFrame:
    create_overwrite_writer(rows, path, partition_mode).partitionBy(
        *partition_by
    ).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .parquet(path)
        .select(*map(quoted, rows.columns))
    )


def write_reports(rows: DataFrame, path: str) -> None:
    """Overwrite a directory with JSON Lines output, one object per row, including null fields."""
    create_overwrite_writer(rows, path).json(path, ignoreNullFields=False)


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats any dots or backticks in it literally."""
    return "`" + name.replace("`", "``") + "`"


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def find_first_data_file(spark: SparkSession, pattern: str) -> str | None:
    """Search ``pattern`` recursively and return the path of the first non-empty, non-hidden file, or None."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    for match in fs.globStatus(hadoop_path) or []:
        files = fs.listFiles(match.getPath(), True)
        while files.hasNext():
            file = files.next()
            if file.getLen() > 0 and not file.getPath().getName().startswith(
                ("_", ".")
            ):
                return file.getPath().toString()
    return None


def read_first_bytes(spark: SparkSession, path: str, num_bytes: int) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(num_bytes))


def fingerprint_files(spark: SparkSession, pattern: str) -> int | None:
    """Hash the path, size and modification time of all data files at or below ``pattern``.

    Return None if there are no data files.
    """
    if find_first_data_file(spark, pattern) is None:
        return None
    files_df = spark.read.load(pattern, "binaryFile", recursiveFileLookup=True)
    return files_df.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def copy_folder(spark: SparkSession, path: str, target_path: str) -> None:
    """Copy a directory of a few small files to ``target_path``, which must not already exist."""
    file_util = spark._jvm.org.apache.hadoop.fs.FileUtil
    hadoop_conf = spark._jsc.hadoopConfiguration()
    delete_source = overwrite = False
    if not file_util.copy(
        *_resolve_hadoop_path(spark, path),
        *_resolve_hadoop_path(spark, target_path),
        delete_source,
        overwrite,
        hadoop_conf,
    ):
        raise OSError(f"{path} could not be copied to {target_path}")


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read the JSON document at ``path``, or return None if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write JSON to a temporary file and rename it to ``path``, so readers never see a partial write."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop = spark._jvm.org.apache.hadoop.fs
    temp_path = hadoop.Path(hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(temp_path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(temp_path, hadoop_path, options)


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path

"""Session helpers: a tuned local session for tests and small runs, and the
shared folder used for checkpoints and published tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs rely on.  On a cluster these come from the cluster's own
# configuration; the values here only fill what is unset.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app: str = "pagegrid") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
    )
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``.  Only a local session without
    that setting gets a fresh folder of its own; a cluster session without it
    is an error, since a machine-local folder would not survive executor loss.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        path = tempfile.mkdtemp(prefix="pagegrid-")
        spark.conf.set("spark.checkpoint.dir", path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder."""
    return "/".join([shared_dir(spark), "pagegrid", *parts])


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


#: Where each Spark application of this process keeps its intermediate tables.
_table_folders: dict[str, str] = {}
#: The path of each such table that is still there, by its unique name.
_table_paths: dict[str, str] = {}


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once as a Parquet table under the shared folder and
    returns a read of it.  This cuts the lineage (a lost executor costs a
    re-read, not a recompute) and computes the data exactly once; the table
    name is unique per call, so concurrent jobs never share one.
    ``delete_table`` removes one of them, ``delete_tables`` all."""
    spark = df.sparkSession
    folder = _table_folders.setdefault(
        spark.sparkContext.applicationId, work_path(spark, "tables", uuid.uuid4().hex))
    name = f"{label}-{uuid.uuid4().hex}"
    path = _table_paths[name] = f"{folder}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def _delete(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def delete_table(table: DataFrame) -> None:
    """Deletes the table that ``materialize`` returned, once nothing reads it any
    more.  Files that ``materialize`` did not write in this process stay."""
    for name in {file.split("/")[-2] for file in table.inputFiles()}:
        if name in _table_paths:
            _delete(table.sparkSession, _table_paths.pop(name))


def delete_tables(spark: SparkSession) -> None:
    """Deletes the tables that ``materialize`` wrote in this application.  Call it
    when the results built on them are saved; they cannot be read afterwards."""
    folder = _table_folders.pop(spark.sparkContext.applicationId, None)
    if folder is not None:
        _delete(spark, folder)
        for name in [n for n, path in _table_paths.items() if path.startswith(f"{folder}/")]:
            del _table_paths[name]

"""Session helpers: shared work folders and a local session for scripts and tests.

Jobs that write intermediate tables (landed feeds, warehouse versions,
streaming checkpoints) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That folder is shared by all executors, so a lost
executor never takes written data with it.  The library only reads the
setting; it is set by whoever builds the session.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the cluster-wide checkpoint folder of this session.

    On a cluster the folder must be configured (``spark.checkpoint.dir``);
    a machine-local folder would vanish with the executor that wrote it.
    Only a ``local[...]`` session without the setting gets a private
    temporary folder, which is then registered as its checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, ...) that every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="tapeworks-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the shared checkpoint folder (lineage cut).

    Unlike a cache, the stored rows survive the loss of the executor that
    computed them.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared root for one run of ``job``."""
    folder = f"{shared_root(spark)}/tapeworks/{job}-{uuid.uuid4().hex[:12]}"
    filesystem, path = hadoop_path(spark, folder)
    filesystem.mkdirs(path)
    return folder


def hadoop_path(spark: SparkSession, path: str):
    """``(file system, path)`` as Spark itself resolves ``path``, whatever its scheme or the default one."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


@contextmanager
def files_listed_in_groups(spark: SparkSession) -> Iterator[None]:
    """While it lasts, a task looks up many files; by default Spark starts one for each of up to 10,000 files."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def full_address(spark: SparkSession, path: str) -> str:
    """``path`` with its scheme, so that every executor means the same place by it."""
    filesystem, found = hadoop_path(spark, path)
    address = filesystem.makeQualified(found).toString()
    return address.replace("file:/", "file:///", 1) if address.startswith("file:/") and not address.startswith("file:///") else address


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "tapeworks") -> SparkSession:
    """A local session with the settings the library is tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions from
    measured sizes; the session time zone is irrelevant to results because
    every date is computed in an explicit zone.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )

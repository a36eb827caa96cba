"""Session settings and shared-folder helpers.

Jobs never pick machine-local folders. Intermediate tables and job outputs without an
explicit path go below the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_stored: list[str] = []


def local_session(cores: int = 8, app: str = "tidewater", extra: dict | None = None) -> SparkSession:
    """A local session for development and tests: UTC, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; raises when the session names none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; jobs need a shared folder for intermediate tables")
        # A local session has no cluster to share with: a fresh folder of its own will do.
        configured = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder, unique to this call."""
    return f"{shared_dir(spark).rstrip('/')}/tidewater/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path names a folder in whatever store it is in."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    store = found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return store.exists(found) and store.getFileStatus(found).isDirectory()


def store_table(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and read it back.

    Later steps start from the stored rows, also after an executor is lost, and the planner
    knows their size, so it broadcasts a table only when it is small. ``remove_tables``
    deletes what this process stored.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    _stored.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def remove_tables(spark: SparkSession) -> None:
    """Delete the tables that ``store_table`` wrote in this process; their readers must be done."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _stored:
        path = jvm.org.apache.hadoop.fs.Path(_stored.pop())
        path.getFileSystem(conf).delete(path, True)


def task_parallelism(spark: SparkSession) -> int:
    """Partitions for CPU-heavy per-row or per-group Python work: at least one per core.

    An explicit partition count is kept by adaptive execution, which would otherwise merge
    small shuffle outputs into a few tasks and leave most cores idle.
    """
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so retries never recompute upstream."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

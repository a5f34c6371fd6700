"""Spark session settings the jobs rely on, and the shared output folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: UTC times, adaptive execution with skew-join
# splitting (hot meters), and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # Remove a job's checkpoint files once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

PART_BYTES = 16_000_000


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "curbstone", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the library's defaults.

    On a cluster leave ``master`` unset so the launcher decides; size
    ``shuffle_partitions`` to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def read_in_small_parts(spark: SparkSession) -> None:
    """Have the session read files in parts of 16 MB at most.

    Logs and what is made of them are stored at a tenth of their size or less: of the
    128 MB that Spark deals to a task, it would hold millions of records to exchange them.
    """
    if spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes() > PART_BYTES:
        spark.conf.set("spark.sql.files.maxPartitionBytes", PART_BYTES)


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for tables and checkpoints a job writes.

    It is the session's ``spark.checkpoint.dir`` or the checkpoint folder set on
    the SparkContext. There is no default: a folder of one machine would lose data.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared folder for one run of a job."""
    import uuid

    return f"{shared_dir(spark)}/curbstone/{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df, name: str):
    """Compute ``df`` once and return a DataFrame that reads the stored result.

    Used where an expensive intermediate feeds several branches of a plan. The
    rows are written as Parquet to a new folder under ``shared_dir``: losing an
    executor later costs no recomputation (unlike a local checkpoint or a cache),
    and each branch reads only the columns it needs.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Reading the meter change log, the status log and the lookup request log.

Both logs share one envelope (``curbstone.schemas.LOG_SCHEMA``). They may come
from Parquet/JSON files or from a Kafka topic (``from_kafka`` maps the Kafka
columns onto the envelope). Readers always pass an explicit schema so column
pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from curbstone.schemas import LOG_SCHEMA, REQUEST_SCHEMA
from curbstone.session import cut_lineage, read_in_small_parts

# Stored bytes of a log for each task that works on its records, about a quarter of a million of them.
TASK_BYTES = 4_000_000
MOST_TASKS = 100_000
# One meter may send a tenth of a log. Records are counted for groups of meters, and a group
# with more than this many is dealt to several tasks.
SHARE_RECORDS = 25_000
METER_GROUPS = 10_000


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in a folder of tables."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_log(spark: SparkSession, path: str, fmt: str = "parquet", streaming: bool = False,
             until_ts: int | None = None, after_ts: int | None = None,
             options: dict | None = None) -> DataFrame:
    """Read a log with the envelope schema.

    ``path`` is a folder or file of log records, or with ``fmt="kafka"`` a
    topic name. ``after_ts`` / ``until_ts`` restrict to ``after_ts < record_ts <= until_ts``;
    the predicate is pushed into the Parquet scan. The session reads files in small parts from then on.
    """
    read_in_small_parts(spark)
    if fmt == "kafka":
        return _read_topic(spark, path, streaming, until_ts, after_ts, options)
    reader = (spark.readStream if streaming else spark.read).schema(LOG_SCHEMA).format(fmt)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load(path)
    if until_ts is not None:
        df = df.where(F.col("record_ts") <= F.lit(int(until_ts)))
    if after_ts is not None:
        df = df.where(F.col("record_ts") > F.lit(int(after_ts)))
    return df


def _read_topic(spark: SparkSession, topic: str, streaming: bool, until_ts: int | None,
                after_ts: int | None, options: dict | None) -> DataFrame:
    """Read a Kafka topic as a log (``options`` carry ``kafka.bootstrap.servers``
    and the like). A time range becomes starting/ending offsets by timestamp,
    so the broker serves only that range."""
    reader = (spark.readStream if streaming else spark.read).format("kafka").option("subscribe", topic)
    if after_ts is not None:
        reader = reader.option("startingTimestamp", str(int(after_ts) + 1))
    if until_ts is not None and not streaming:
        reader = reader.option("endingTimestamp", str(int(until_ts) + 1))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = from_kafka(reader.load())
    if until_ts is not None:
        df = df.where(F.col("record_ts") <= F.lit(int(until_ts)))
    if after_ts is not None:
        df = df.where(F.col("record_ts") > F.lit(int(after_ts)))
    return df


def read_requests(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read the lookup request log (one row per received request, maybe twice)."""
    return spark.read.schema(REQUEST_SCHEMA).format(fmt).load(path)


def from_kafka(df: DataFrame) -> DataFrame:
    """Map a Kafka source DataFrame (``format("kafka")``) onto the log envelope.

    The broker's append time becomes ``record_ts`` and the offset ``seq``.
    """
    return df.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.unix_millis(F.col("timestamp")).alias("record_ts"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("long").alias("seq"),
    )


def log_order(prefix: str | None = None) -> Column:
    """The total log order as one comparable struct: (record_ts, partition, seq)."""
    p = f"{prefix}." if prefix else ""
    return F.struct(F.col(f"{p}record_ts").alias("record_ts"), F.col(f"{p}partition").alias("partition"),
                    F.col(f"{p}seq").alias("seq"))


def distinct_records(df: DataFrame) -> DataFrame:
    """Keep one row per record.

    Copies of a record share ``(partition, seq)`` and are identical rows, so a
    plain ``distinct`` removes them: a hash aggregation over all columns,
    combined map-side, whose shuffle spreads evenly however hot a single meter
    is.
    """
    return df.distinct()


def stored_bytes(df: DataFrame) -> int:
    """The size of all that ``df`` reads. Spark's estimate for ``df`` itself multiplies the sizes of joined tables."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Deal rows to tasks by the columns ``by``, with more tasks for a larger input.

    Spark's own number of shuffle partitions is fixed, and it joins small ones, so a
    task's rows, and the memory they take, would grow with the log.
    """
    tasks = stored_bytes(df) // TASK_BYTES
    if df.sparkSession.sparkContext.defaultParallelism < tasks < MOST_TASKS:
        return df.repartition(tasks, *by)
    return df.repartition(*by)  # small, or of unknown size


def meter_group(key: str) -> Column:
    """Which of ``METER_GROUPS`` groups a meter belongs to."""
    return F.pmod(F.hash(key), F.lit(METER_GROUPS))


def busy_groups(log: DataFrame) -> dict[str, int]:
    """The groups of meters whose records are too many for one task, and the number of shares each is dealt in.

    The longer the log, the more shares a busy meter gets; at most half of the groups can be busy.
    """
    counts = log.groupBy(meter_group("key").alias("group")).count().collect()  # one row for each group
    most = max(SHARE_RECORDS, 2 * sum(n for _, n in counts) // METER_GROUPS)
    return {str(group): -(-n // most) for group, n in counts if n > most}


def shares(key: str, busy: dict[str, int]) -> Column:
    """In how many shares the records of a meter are dealt."""
    if not busy:
        return F.lit(1)
    known = F.create_map(*[F.lit(x) for group, n in busy.items() for x in (int(group), int(n))])
    return F.coalesce(F.try_element_at(known, meter_group(key)), F.lit(1))


def with_share(log: DataFrame) -> DataFrame:
    """Add ``_share``: which share of its meter's records a record belongs to.

    The column's metadata holds the busy groups, for tables that are to meet the records.
    """
    busy = busy_groups(log)
    share = F.pmod(F.hash("partition", "seq"), shares("key", busy))
    return log.select("*", share.alias("_share", metadata={"busy": busy}))


def unrepeated(log: DataFrame) -> DataFrame:
    """Like ``distinct_records`` for a stored log that hardly ever holds copies.

    Only the record numbers are exchanged to find copies, not the messages.
    """
    again = log.groupBy("partition", "seq").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("partition", "seq")
    again = cut_lineage(again, "repeated-records")
    if again.isEmpty():
        return log
    copies = log.join(again, ["partition", "seq"], "left_semi").select(*log.columns)
    return log.join(again, ["partition", "seq"], "left_anti").select(*log.columns).unionByName(distinct_records(copies))


def unseen(log: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records beyond the last offset already read of their log partition.

    ``log`` and ``offsets`` (last ``seq``) hold ``log, partition, seq``. Offsets only
    grow within a partition, so copies and repeated records are left out, and late
    records of a lagging partition are not.
    """
    last = F.broadcast(offsets.withColumnRenamed("seq", "_last"))  # one row per log partition, however long the logs are
    return (log.join(last, ["log", "partition"], "left")
            .where(F.col("_last").isNull() | (F.col("seq") > F.col("_last"))).drop("_last"))

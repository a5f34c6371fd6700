"""Key-value tables kept current by upserts: the latest-status, street and meter stores.

Parquet has no update in place, so a store is a folder of upsert batches:
every write appends the changed rows of one batch under ``batch_id=N``; a row
flagged ``deleted`` removes its key. Reading takes each key's row from its
highest batch and drops removed keys, so every run needs a higher number than the last. Writing a batch again (a replayed
micro-batch, a re-run job) appends identical rows, so the table read back does
not change, and nothing already written is ever removed. A snapshot, kept in a
folder of its own, saves readers the batches before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _hadoop(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, hpath = _hadoop(spark, path)
    return fs.exists(hpath)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing folder, on any Hadoop-compatible file system."""
    fs, hpath = _hadoop(spark, path)
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


class KeyedStore:
    """A named key-value table under ``path`` with key columns ``keys``.

    With ``buckets``, each batch is laid out in that many folders by a hash of the key,
    and ``find`` reads only one of them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str], buckets: int = 0):
        self.buckets = buckets
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.values = [f.name for f in schema.fields if f.name not in self.keys]

    def upsert(self, rows: DataFrame, batch_id: int, deleted: str | None = None) -> None:
        """Append one batch of changed rows; ``deleted`` names a boolean column
        that marks keys to remove."""
        flag = F.col(deleted) if deleted else F.lit(False)
        out = rows.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields],
                          flag.alias("_deleted"))
        writer = out.write
        if self.buckets:
            placed = out.withColumn("_bucket", self._bucket([F.col(k) for k in self.keys]))
            writer = placed.repartition("_bucket").sortWithinPartitions("_bucket", *self.keys).write.partitionBy("_bucket")
        writer.mode("append").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def _bucket(self, key: list[Column]) -> Column:
        return F.pmod(F.xxhash64(*key), F.lit(self.buckets)).cast("int")

    def find(self, *key, committed: DataFrame | None = None) -> DataFrame:
        """The row of one key, if there is one, without a scan of the whole table."""
        row = self._latest(committed)
        if self.buckets:
            types = [self.schema[k].dataType for k in self.keys]
            row = row.where(F.col("_bucket") == self._bucket([F.lit(v).cast(t) for v, t in zip(key, types)]))
        for name, value in zip(self.keys, key):
            row = row.where(F.col(name) == F.lit(value))
        return row.select(*self.keys, *self.values)

    def next_batch(self) -> int:
        """A batch number higher than any written so far, also by runs that stopped half-way."""
        fs, pattern = _hadoop(self.spark, f"{self.path}/batch_id=*")
        return 1 + max((int(f.getPath().getName().split("=")[1]) for f in fs.globStatus(pattern) or []), default=0)

    def replace(self, rows: DataFrame) -> None:
        """Make ``rows`` the whole table: other keys are removed."""
        batch = self.next_batch()
        if self.exists():
            gone = self.read().join(rows.select(*self.keys), self.keys, "left_anti")
            rows = rows.withColumn("_gone", F.lit(False)).unionByName(gone.withColumn("_gone", F.lit(True)))
            self.upsert(rows, batch, deleted="_gone")
        else:
            self.upsert(rows, batch)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def snapshot(self, upto: int, committed: DataFrame | None = None) -> None:
        """Write the table as it is after batch ``upto``, for readers to start from.

        Call it once that batch is final: batches up to it are not read again.
        """
        table = self.read(committed, before=upto + 1)
        table.write.parquet(f"{self.path}-snapshots/{int(upto)}-{uuid.uuid4().hex[:12]}")

    def _newest_snapshot(self, before: int | None) -> tuple[int, str] | None:
        """Last batch and folder of the newest complete snapshot that ends before ``before``."""
        fs, pattern = _hadoop(self.spark, f"{self.path}-snapshots/*/_SUCCESS")
        folders = [f.getPath().getParent() for f in fs.globStatus(pattern) or []]
        found = [(int(p.getName().rsplit("-", 1)[0]), p.toString()) for p in folders]
        return max((s for s in found if before is None or s[0] < before), default=None)

    def read(self, committed: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The current table: each key's row from its highest batch, removed keys dropped.

        ``committed`` (a column ``batch_id``) leaves out batches of unfinished
        runs, ``before`` the batches from that one on.
        """
        return self._latest(committed, before).select(*self.keys, *self.values)

    def _latest(self, committed: DataFrame | None = None, before: int | None = None) -> DataFrame:
        """The current table, with the keys' buckets if it has any."""
        bucket = [T.StructField("_bucket", T.IntegerType())] if self.buckets else []
        if not self.exists():
            return self.spark.createDataFrame([], T.StructType(self.schema.fields + bucket))
        schema = T.StructType(self.schema.fields + [T.StructField("_deleted", T.BooleanType()),
                                                    T.StructField("batch_id", T.LongType())] + bucket)
        batches = self.spark.read.schema(schema).parquet(self.path)
        if before is not None:
            batches = batches.where(F.col("batch_id") < F.lit(int(before)))
        if committed is not None:
            batches = batches.join(committed, "batch_id", "left_semi").select(*schema.names)
        snapshot = self._newest_snapshot(before)
        if snapshot:
            upto, folder = snapshot
            saved = self.spark.read.schema(self.schema).parquet(folder)
            if self.buckets:
                saved = saved.withColumn("_bucket", self._bucket([F.col(k) for k in self.keys]))
            batches = batches.where(F.col("batch_id") > F.lit(upto)).unionByName(
                saved.withColumn("_deleted", F.lit(False)).withColumn("batch_id", F.lit(upto).cast("long")))
        keys = [*self.keys, *(f.name for f in bucket)]
        latest = (batches
                  .groupBy(*keys)
                  .agg(F.max_by(F.struct(*self.values, "_deleted"), F.col("batch_id")).alias("_row")))
        return (latest.where(~F.col("_row._deleted"))
                .select(*keys, *[F.col(f"_row.{v}").alias(v) for v in self.values]))

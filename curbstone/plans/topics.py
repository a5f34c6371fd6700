"""Enrichment between message topics: raw topic records in, messages to publish out."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbstone.operators import enrich, status
from curbstone.plans import topology
from curbstone.plans.topology import TopologyConfig
from curbstone.session import run_folder
from curbstone.sources.logs import from_kafka


@dataclass(frozen=True)
class Topics:
    """The names of the two topics read and of the one written."""

    changes: str = "changes"
    status: str = "status"
    enriched: str = "enriched"


def enrich_between_topics(records: DataFrame, topics: Topics = Topics(), out_dir: str | None = None) -> DataFrame:
    """Enrich the status records of one topic with the meters that another one describes.

    ``records`` has the columns of Spark's Kafka source: ``topic``, ``key`` and ``value`` as
    bytes, ``partition``, ``offset`` and ``timestamp`` (the broker's append time). Records
    equal in topic, partition and offset count once.

    Returns the messages for the output topic: ``topic``, ``key`` (the meter id), ``value``
    (JSON text), and the status record's ``partition``, ``seq`` and ``record_ts``, by which
    a reader can restore the log's order. Unreadable records of registered meters are
    set aside in ``quarantine/meter_status`` below ``out_dir`` (by default a new shared
    folder), which also keeps the messages: a repeated run adds none twice.
    """
    log = lambda name: from_kafka(records.where(F.col("topic") == name))
    parsed = status.parse_status(log(topics.status), keep_value=True)
    matched = topology.match_records(parsed, enrich.meter_versions(log(topics.changes)))
    config = TopologyConfig(out_dir or run_folder(records.sparkSession, "topics"))
    topology.write_enriched_log(matched, config)
    return topology.read_messages(records.sparkSession, config.path(config.enriched)).select(
        F.lit(topics.enriched).alias("topic"), "key", "value", "partition", "seq", "record_ts")


def publish(messages: DataFrame, options: dict[str, str], fmt: str = "kafka") -> None:
    """Send ``topic, key, value`` of each message to the brokers that ``options`` name.

    The order columns travel as headers. Messages are dealt to partitions by their key, so a
    meter's stay together. A broker may get a message again if a task is repeated.
    """
    header = lambda name: F.struct(F.lit(name).alias("key"), F.col(name).cast("string").cast("binary").alias("value"))
    out = messages.select("topic", "key", "value", F.array(*[header(c) for c in ("record_ts", "partition", "seq")]).alias("headers"))
    out.write.format(fmt).options(**options).save()

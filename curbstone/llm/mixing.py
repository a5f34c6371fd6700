"""Mixing sources of documents to target weights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from curbstone.llm.names import give_back, set_aside

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; zero for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: list[float], share: float, max_epochs: float) -> DataFrame:
    """How many words the mix takes from each source.

    ``sizes`` has ``source`` and ``source_size``. Sources in order of their names,
    null last, get ``weights`` in turn. Together they share ``share`` times all
    words by weight, but none gives more than ``max_epochs`` times its own size;
    what it can't give is shared by the others. Adds ``target``.

    A source is full if its limit is at most its weight times the level that the
    others end at, so the full ones come first in order of limit by weight, and
    the level follows from sums up to and beyond each place in that order.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit, weight = F.col("_limit"), F.col("_weight")
    by_ratio = Window.orderBy(limit / weight, F.col("source").isNull(), "source")
    whole = Window.partitionBy()
    upto = by_ratio.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(upto), F.lit(0.0))) / F.sum(weight).over(rest)
    ranked = sizes.withColumns({"_weight": F.get(F.array(*(F.lit(float(w)) for w in weights)), turn), "_limit": F.col("source_size") * F.lit(float(max_epochs))})
    levels = ranked.withColumn("_level", level)
    # The first source that stays below its limit sets the level for all after it.
    below = F.min(F.when(F.col("_level") * weight < limit, F.struct(limit / weight, F.col("_level")))).over(whole)
    return levels.withColumn("target", F.coalesce(F.least(limit, below["_level"] * weight), limit)).select(*sizes.columns, "target")


def mix_sources(docs: DataFrame, weights: list[float], share: float = 1.0, max_epochs: float = 2.0, seed: int = 0, run_bits: int = 10) -> DataFrame:
    """How often each document goes into a mix that holds its sources by weight.

    Reads ``doc_id``, ``text`` and ``source``. Within a source the documents stand
    in the order of a random key. The mix takes whole epochs while the source's
    target allows, then documents up to the place where their words come nearest
    to what is left of the target; see ``source_targets`` for the targets.

    Returns all columns of ``docs`` with ``size`` (words), ``source_size``,
    ``target`` and ``copies`` (int, zero for documents left out); columns of these
    names are replaced. Texts without words count zero; null is a source of its
    own. The same rows always give the same mix.

    The order is cut into ``2 ** run_bits`` ranges of keys per source, whose sums are
    added up first, so that even a source with most of the rows is sorted and
    summed in many tasks.
    """
    docs = set_aside(docs, replaced=("size", "source_size", "target", "copies"))
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    sized = docs.select("*", word_count(F.col("text")).alias("size"), key.alias("_key")).withColumn("_run", F.shiftright("_key", 64 - run_bits))

    sums = sized.groupBy("source", "_run").agg(F.sum("size").alias("_sum"))
    targets = source_targets(sums.groupBy("source").agg(F.sum("_sum").alias("source_size")), weights, share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("source", "_run", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    plan = starts.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source")))
    plan = plan.select(F.col("s.source").alias("_source"), F.col("_run").alias("_plan_run"), "_start", "source_size", "target")

    placed = sized.join(plan, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_run") == F.col("_plan_run")))
    before = F.col("_start") + F.sum("size").over(Window.partitionBy("_source", "_plan_run").orderBy("_key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    left = F.col("target") - epochs * F.col("source_size")
    copies = epochs + (before + F.col("size") / 2 < left).cast("int")
    own = ["_key", "_run", "_source", "_plan_run", "_start"]
    return give_back(placed.withColumn("copies", copies.cast("int")).drop(*own))


def repeat_documents(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row of ``mix_sources`` as often as its ``copies`` say."""
    return mixed.where("copies > 0").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).drop("_copy")

"""Known streets spelled most like the names that lookups asked for in vain.

Spelling is compared by edit distance. Texts whose lengths differ by more than ``n``
are more than ``n`` edits apart, so a first pass over streets of about a name's own
length bounds how far its ``k`` nearest can be, and a second pass compares only the
lengths within that bound. Both join on the length; a grid of parts spreads
common lengths over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbstone.session import cut_lineage

PARTS = 8  # streets and names of one length meet in 8 x 8 tasks


def folded(name: Column) -> Column:
    """A street name without case, spare spaces and a leading house number such as ``12-14b``."""
    spaced = F.btrim(F.regexp_replace(F.lower(name), "[ \t]+", " "), F.lit(" "))
    return F.regexp_replace(spaced, r"\A[0-9][0-9-]*[a-z]? ", "")


def _met(names: DataFrame, streets: DataFrame, low: Column, high: Column) -> DataFrame:
    """Names with the streets whose lengths lie between ``low`` and ``high``."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1)))
    part = lambda c: F.pmod(F.xxhash64(c), F.lit(PARTS)).cast("int")
    asked = (names.where(low <= high).withColumn("length", F.explode(F.sequence(low, high)))
             .withColumn("_name_part", part("name")).withColumn("_street_part", parts))
    known = streets.withColumn("_street_part", part("text")).withColumn("_name_part", parts)
    return asked.join(known, ["length", "_name_part", "_street_part"])


def nearest_spellings(names: DataFrame, streets: DataFrame, k: int) -> DataFrame:
    """The ``k`` streets with the fewest edits to each name.

    ``names``: distinct ``name``; ``streets``: distinct ``text`` with ``suggestion`` and
    ``records``. Returns ``name, rank, suggestion, distance``. Equal distances are
    ranked by most records, then by the suggestion's code points. Names get fewer
    rows only if there are fewer streets.
    """
    streets = cut_lineage(streets.withColumn("length", F.length("text")), "streets")
    shortest = [r.length for r in streets.select("length").orderBy("length").limit(k).collect()]
    longest = streets.agg(F.max("length")).first()[0] or 0
    names = cut_lineage(names.withColumn("own", F.length("name")), "names")
    upto = lambda high: F.least(high, F.lit(longest))
    near = _met(names, streets, F.greatest(F.col("own") - 1, F.lit(0)), upto(F.col("own") + 1))
    tally = near.groupBy("name", F.levenshtein("name", "text").alias("distance")).agg(F.count(F.lit(1)).alias("n"))
    seen = F.sum("n").over(Window.partitionBy("name").orderBy("distance"))
    bounds = tally.withColumn("seen", seen).where(F.col("seen") >= k).groupBy("name").agg(F.min("distance").alias("bound"))
    # No text needs more edits than the longer of the two has characters.
    always = F.greatest("own", F.lit(max(shortest, default=0)))
    bounded = cut_lineage(names.join(bounds, "name", "left").withColumn("bound", F.coalesce("bound", always)), "bounded-names")
    pairs = _met(bounded, streets, F.greatest(F.col("own") - F.col("bound"), F.lit(0)), upto(F.col("own") + F.col("bound")))
    close = pairs.withColumn("distance", F.levenshtein("name", "text")).where(F.col("distance") <= F.col("bound"))
    best = Window.partitionBy("name").orderBy("distance", F.desc("records"), "suggestion")
    ranked = close.select("name", "suggestion", "records", "distance").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("name", "rank", "suggestion", "distance")


def suggest_streets(requested: DataFrame, streets: DataFrame, k: int = 3) -> DataFrame:
    """For each requested name that is no known street, the ``k`` known ones spelled most like it.

    ``requested`` has distinct ``param``, ``streets`` distinct ``street`` with its number of
    ``records``. Spellings of a street that differ only in case, spaces or house number
    are suggested once, as the one with most records.
    """
    streets = cut_lineage(streets.select("street", "records"), "known-streets")
    unknown = requested.join(streets, F.col("param") == F.col("street"), "left_anti").withColumn("name", folded(F.col("param")))
    unknown = cut_lineage(unknown, "unknown-streets")
    # The smallest of (-records, street) is the most common spelling, ties by code points.
    common = streets.groupBy(folded(F.col("street")).alias("text")).agg(F.min(F.struct((-F.col("records")).alias("less"), "street")).alias("_c"))
    candidates = common.select("text", F.col("_c.street").alias("suggestion"), (-F.col("_c.less")).alias("records"))
    found = nearest_spellings(unknown.select("name").distinct(), candidates, k)
    return unknown.join(found, "name").select("param", "rank", "suggestion", "distance")

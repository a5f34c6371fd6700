"""Uniform random shuffle of a table into shards of exact, equal size."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from curbstone.llm.names import give_back, set_aside
from curbstone.llm.storage import saved

POSITION_BITS = 33  # of monotonically_increasing_id, below the partition number


def communication_matrix(rows_in: list[int], n_shards: int, seed: int) -> np.ndarray:
    """How many rows each input part sends to each shard in a uniform random shuffle.

    Shard sizes are fixed and differ by one at most. Given them, the counts that a
    part sends follow the multivariate hypergeometric distribution over the room
    that is left, so drawing part after part gives the exact joint distribution.
    """
    random = np.random.default_rng(seed)
    total = sum(rows_in)
    room = np.array([total // n_shards + (i < total % n_shards) for i in range(n_shards)], np.int64)
    sent = np.zeros((len(rows_in), n_shards), np.int64)
    for part, n in enumerate(rows_in):
        left, rest = n, int(room.sum())
        for shard in range(n_shards):
            rest -= int(room[shard])
            sent[part, shard] = left if not rest else _hypergeometric(random, int(room[shard]), rest, left)
            left -= sent[part, shard]
        room -= sent[part]
    return sent


def _hypergeometric(random: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` rows come from the ``good`` ones, for tables of any size.

    Inverts the distribution over all counts whose chance a float can hold:
    twelve standard deviations about the mean.
    """
    mean = draws * good / (good + bad)
    reach = 50 + 12 * (mean * bad / (good + bad)) ** 0.5
    low, high = max(0, draws - bad, int(mean - reach)), min(good, draws, int(mean + reach) + 1)
    k = np.arange(low, high, dtype=np.float64)
    steps = np.log((good - k) / (k + 1)) + np.log((draws - k) / (bad - draws + k + 1))
    chance = np.concatenate([[0.0], np.cumsum(steps)])
    chance = np.cumsum(np.exp(chance - chance.max()))
    return low + min(int(np.searchsorted(chance, random.random() * chance[-1], "right")), high - low)


def shuffle_into_shards(docs: DataFrame, n_shards: int, seed: int = 0, max_parts: int = 4096, runs: int = 64) -> DataFrame:
    """Deal every row of ``docs`` to a shard, in uniformly random order.

    Each input part orders its rows by a random key and a matrix says how many
    of them go to which shard; there they are ordered anew. Shard sizes differ by
    one row at most, and every arrangement is equally likely.

    Returns all columns of ``docs`` plus ``shard`` (int from 0) and ``slot``
    (bigint, gapless from 0 in its shard); columns of those names are replaced.
    Null values and repeated rows are dealt like any others; an empty table stays
    empty. ``max_parts`` bounds the matrix, which holds one row per input part;
    each shard is ordered in ``runs`` pieces by separate tasks.
    """
    docs = set_aside(docs, replaced=("shard", "slot"))
    kept = [F.col(f"`{c}`") for c in docs.columns]
    key = F.xxhash64(F.lit(seed), *kept)
    # Sorting each part by a random key and numbering its rows permutes it in place.
    permuted = docs.select(*kept, key.alias("_key")).coalesce(max_parts).sortWithinPartitions("_key")
    rows = saved(permuted.drop("_key").withColumn("_at", F.monotonically_increasing_id()), "permuted")
    part = F.shiftright("_at", POSITION_BITS)
    sizes = rows.groupBy(part.alias("part")).count().orderBy("part").collect()
    cuts = np.cumsum(communication_matrix([r["count"] for r in sizes], n_shards, seed), axis=1)
    matrix = json.dumps([{"_part": r["part"], "_cuts": c} for r, c in zip(sizes, cuts.tolist())])
    sent = docs.sparkSession.range(1).select(F.inline(F.from_json(F.lit(matrix), "array<struct<_part: bigint, _cuts: array<bigint>>>")))

    position = F.col("_at").bitwiseAND((1 << POSITION_BITS) - 1)
    order = F.xxhash64(F.lit(seed + 1), "_at")
    dealt = (
        rows.withColumn("_part", part).join(F.broadcast(sent), "_part")
        .withColumns({"shard": F.size(F.filter("_cuts", lambda end: end <= position)), "_order": order, "_run": F.pmod(order, F.lit(runs))})
        .select(*kept, "shard", "_run", "_order")
    )
    # The same for each run of a shard: rows before it, then its own order.
    before = Window.partitionBy("shard").orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "_run").count().select("shard", "_run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    own = F.row_number().over(Window.partitionBy("shard", "_run").orderBy("_order"))
    return give_back(dealt.join(F.broadcast(starts), ["shard", "_run"]).select(*kept, "shard", (F.col("_start") + own - 1).alias("slot")))

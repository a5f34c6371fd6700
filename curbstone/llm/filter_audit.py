"""How quality filters overlap: what each removes in every order they could run in.

A decision diagram of each part's failure masks carries the counts of documents below
every node. Swapping two neighbouring levels turns the diagram of one filter order
into that of another, so all orders are read from one set of counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, functions as F

from curbstone.llm.storage import saved

MAX_FILTERS = 7  # 5,040 orders


class Node(NamedTuple):
    """``total``: counts of the documents below; ``passed`` and ``failed``: by this level's filter."""

    total: tuple[int, ...]
    passed: Node | None = None
    failed: Node | None = None


class Diagram:
    """The diagram of one part. Nodes with equal branches are one object."""

    def __init__(self, counts: dict[int, tuple[int, ...]], filters: int, width: int):
        """``counts``: totals by failure mask, in which bit i is set if filter i fails."""
        self.known: dict[tuple[Node, Node], Node] = {}
        self.order = list(range(filters))
        level = [Node(counts.get(mask, (0,) * width)) for mask in range(1 << filters)]
        for _ in range(filters):  # from the last filter, the highest bit, to the first
            half = len(level) // 2
            level = [self.join(a, b) for a, b in zip(level[:half], level[half:])]
        self.root = level[0]

    def join(self, passed: Node, failed: Node) -> Node:
        total = tuple(a + b for a, b in zip(passed.total, failed.total))
        return self.known.setdefault((passed, failed), Node(total, passed, failed))

    def swap(self, level: int) -> None:
        """Let the filters at ``level`` and below it change places."""
        self.root = self._swapped(self.root, level)
        self.order[level:level + 2] = reversed(self.order[level:level + 2])

    def _swapped(self, node: Node, level: int) -> Node:
        if level:
            return self.join(self._swapped(node.passed, level - 1), self._swapped(node.failed, level - 1))
        first, second = node.passed, node.failed
        return self.join(self.join(first.passed, second.passed), self.join(first.failed, second.failed))

    def steps(self) -> Iterator[tuple[int, Node]]:
        """Each filter in order, with the node of the documents that passed all before it."""
        node = self.root
        for which in self.order:
            yield which, node
            node = node.passed


def adjacent_swaps(n: int) -> list[int]:
    """Positions to swap with their successors, one after the other, to meet each order of ``n`` things once."""
    if n < 2:
        return []
    swaps = []
    # The last thing walks to the front and back, with one swap of the others at each end.
    for turn, other in enumerate([*adjacent_swaps(n - 1), None]):
        swaps += range(n - 1) if turn % 2 else range(n - 2, -1, -1)
        if other is not None:
            swaps.append(other + 1 - turn % 2)
    return swaps


def audit_part(counts: dict[int, tuple[int, ...]], filters: list[str], marks: list[str]) -> pd.DataFrame:
    """All orders and steps of one part, from its counts by failure mask (documents, then each mark)."""
    diagram = Diagram(counts, len(filters), 1 + len(marks))
    fails = [sum(n[0] for mask, n in counts.items() if mask >> i & 1) for i in range(len(filters))]
    alone = [counts.get(1 << i, (0,))[0] for i in range(len(filters))]
    rows, everywhere = [], [0] * len(filters)
    for swap in [None, *adjacent_swaps(len(filters))]:
        if swap is not None:
            diagram.swap(swap)
        order = "".join(filters[i] for i in diagram.order)
        for step, (which, node) in enumerate(diagram.steps(), 1):
            removed, *lost = node.failed.total
            everywhere[which] += removed
            rows.append((order, step, which, node.passed.total[0], removed, fails[which] - removed, alone[which], *lost))
    table = pd.DataFrame(rows, columns=["filter_order", "step", "which", "kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks]])
    return table.assign(shapley=table.pop("which").map(dict(enumerate(everywhere))))


def audit_filters(documents: DataFrame, filters: list[str], part: str, marks: list[str] | None = None) -> DataFrame:
    """What each of some filters removes, for every order of them.

    ``documents`` has one row per document with a boolean column for each of
    ``filters`` (true if the document fails it) and of ``marks`` (documents to
    watch, such as good ones), and a column ``part`` to report by. Nulls count as
    false, a null part as "". Filter names are joined to name an order.

    Returns one row per part, order and step: ``part``, ``filter_order``, ``step``
    (from 1), ``kept`` after it, ``removed`` by it, ``redundant`` (failing its filter but
    removed before), ``unique_fails`` (failing no other filter), ``<mark>_lost`` (removed
    here, with that mark) and ``shapley`` (removed by its filter, summed over all
    orders). A table without rows gives none. Only counts by part and failure mask are shuffled.
    """
    marks = marks or []
    if not 0 < len(filters) <= MAX_FILTERS:
        raise ValueError(f"1 to {MAX_FILTERS} filters have few enough orders, not {len(filters)}")
    on = {c: F.coalesce(documents[f"`{c}`"], F.lit(False)).cast("bigint") for c in [*filters, *marks]}
    mask = sum(on[name] * (1 << i) for i, name in enumerate(filters))
    counts = documents.select(F.coalesce(documents[f"`{part}`"].cast("string"), F.lit("")).alias("part"), mask.alias("mask"), *[on[m].alias(f"mark_{i}") for i, m in enumerate(marks)]) \
        .groupBy("part", "mask").agg(F.count(F.lit(1)).alias("documents"), *[F.sum(f"mark_{i}").alias(f"mark_{i}") for i in range(len(marks))])
    longs = ["kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"]

    def audit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        by_mask = {int(mask): tuple(int(n) for n in counted) for mask, *counted in rows.drop(columns="part").itertuples(index=False)}
        table = audit_part(by_mask, filters, marks)
        table.insert(0, "part", key[0])
        return table

    return counts.groupBy("part").applyInPandas(audit, "part string, filter_order string, step int, " + ", ".join(f"`{c}` bigint" for c in longs))


WORD = r"[^\x20\x09-\x0D]+"


def with_text_checks(docs: DataFrame) -> DataFrame:
    """Five checks that are common for web text, on every whole text.

    Returns ``doc_id``, ``lang`` and booleans that are true if the text fails: ``A`` has
    under 100 words; ``B`` under 80% of its words are distinct; ``C`` over 10% of its
    characters are A-Z; ``D`` holds one of ``#$%&*|``; ``E`` also stands under a smaller
    ``doc_id``. A null text counts as empty. Rows without an id pass E, and no other row fails it for their sake.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    checked = docs.select("doc_id", "lang", F.sha2(text.cast("binary"), 256).alias("digest"), F.length(text).alias("length"), capitals.alias("capitals"), text.rlike(r"[#$%&*|]").alias("D"),
                          F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("all"), F.size(F.array_distinct(w)).alias("distinct")))[0].alias("words"))
    checked = saved(checked.select("doc_id", "lang", "digest", (F.col("words.all") < 100).alias("A"), (100 * F.col("words.distinct") < 80 * F.col("words.all")).alias("B"), (100 * F.col("capitals") > 10 * F.col("length")).alias("C"), "D"), "text-checks")
    # Joined on both columns, the copies of a text go to many tasks.
    first = checked.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    return checked.join(first, ["digest", "doc_id"], "left").select("doc_id", "lang", "A", "B", "C", "D", F.expr("doc_id IS NOT NULL AND first IS NULL").alias("E"))

"""Exact search for the highest inner products with cover trees on both sides."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

from curbstone.llm.search_blocks import best_of_blocks, block_of, search_in_blocks, usable_vectors
from curbstone.llm.storage import saved

LEAF = 64
LOWEST = np.iinfo(np.int64).min


@dataclass
class Node:
    """Points within ``radius`` of the one at ``centre``; leaves have no children."""

    centre: np.ndarray
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray) -> Node:
    """A cover tree over the rows of a matrix.

    Each node's points are covered by balls of half its radius about points of its
    own, the first about its own centre. Balls that hold few points stay together,
    in leaves that the node's own ball covers.
    """
    def node(members: np.ndarray, centre: np.ndarray) -> tuple[Node, np.ndarray]:
        distances = np.linalg.norm(points[members] - centre, axis=1)
        return Node(centre, float(distances.max(initial=0)) * (1 + 1e-9), members), distances

    root, distances = node(np.arange(len(points)), points[0])
    open_nodes = [(root, distances)]
    while open_nodes:
        parent, distances = open_nodes.pop()
        if len(parent.members) <= LEAF or not parent.radius:
            continue
        left, centre, alone = parent.members, parent.centre, []
        while len(left):
            near = distances <= parent.radius / 2
            if near.sum() > LEAF // 2:
                child = node(left[near], centre)
                parent.children.append(child[0])
                open_nodes.append(child)
            else:
                near[0] = True
                alone.append(left[near])
            left = left[~near]
            if len(left):
                centre = points[left[0]]
                distances = np.linalg.norm(points[left] - centre, axis=1)
        rest = np.concatenate(alone) if alone else np.empty(0, int)
        for start in range(0, len(rest), LEAF):
            parent.children.append(node(rest[start:start + LEAF], parent.centre)[0])
    return root


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole numbers, clipped to 64 bits."""
    if float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.clip(whole(a) @ whole(b).T, LOWEST + 1, np.iinfo(np.int64).max).astype(np.int64)


def dual_tree(k: int):
    """An index for ``search_in_blocks`` that walks a tree of rows and one of queries together.

    No product between two nodes can exceed that of their centres by more than
    their radii allow. A pair of nodes is dropped if this limit is below the worst
    k-th score among the queries of the node.
    """
    def index(ids: np.ndarray, vectors: np.ndarray):
        rows = np.floor(1024 * vectors)
        row_root = cover_tree(rows)

        def search(query_ids: np.ndarray, queries: np.ndarray):
            asked = np.floor(1024 * queries)
            scores, found = np.full((len(asked), k), LOWEST), np.full((len(asked), k), np.iinfo(np.int64).max)

            def limit(q: Node, r: Node) -> float:
                size = np.linalg.norm(q.centre), np.linalg.norm(r.centre)
                most = float(q.centre @ r.centre) + q.radius * size[1] + r.radius * size[0] + q.radius * r.radius
                return most + 1 + 1e-9 * abs((size[0] + q.radius) * (size[1] + r.radius))

            open_pairs = [(limit(q := cover_tree(asked), row_root), q, row_root)]
            while open_pairs:
                most, q, r = open_pairs.pop()
                if most < scores[q.members, -1].min():
                    continue
                if q.children and (not r.children or q.radius >= r.radius):
                    open_pairs += [(limit(c, r), c, r) for c in q.children]
                elif r.children:
                    # The most promising pair is next, to raise the scores early.
                    open_pairs += sorted(((limit(q, c), q, c) for c in r.children), key=lambda x: x[0])
                else:
                    new = products(asked[q.members], rows[r.members])
                    new[query_ids[q.members][:, None] == ids[r.members]] = LOWEST
                    both = np.concatenate([scores[q.members], new], 1)
                    names = np.concatenate([found[q.members], np.broadcast_to(ids[r.members], new.shape)], 1)
                    best = np.lexsort((names, -both.astype(np.longdouble)), axis=1)[:, :k]
                    scores[q.members], found[q.members] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
            real = scores > LOWEST
            return np.repeat(query_ids, real.sum(1)), found[real], scores[real]

        return search

    return index


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 10, id_column: str = "vec_id", vector_column: str = "embedding", block_rows: int = 4096) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query row, without error.

    ``is_query`` is a condition on ``id``. Components x are compared as the whole
    numbers floor(1024 x), so scores are exact and ties are real; these go to the
    smaller id. A row is no candidate for itself.

    Rows are searched in blocks of about ``block_rows``, each with its own tree, by
    separate tasks; all queries visit every block. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score`` (bigint; beyond its range the nearest one). See
    ``usable_vectors`` for rows that take no part; an empty table gives no rows.
    """
    vectors = saved(usable_vectors(rows, id_column, vector_column, zero_allowed=True), "vectors")
    blocks = -(-vectors.count() // block_rows) or 1
    data = vectors.withColumn("block", block_of(F.col("id"), blocks))
    asked = vectors.where(is_query).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return best_of_blocks(search_in_blocks(data, asked, dual_tree(k), "bigint"), k)

"""The text operators against plain Python on small tables with odd rows."""

import os
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

pytest.importorskip("curbstone.llm")
from curbstone.llm import exact_top, html_text, mixing, neighbours, ngram_scores, packing, quality, repeated_lines, shards, simhash
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, source string, _key string, part int, size string, list string, group int"
BASE = " ".join(f"word{i}" for i in range(300))
# Invented texts: near copies, repeated rows, shared lines, nulls, blanks and one very long text.
TEXTS = [
    (1, BASE, "a"), (2, BASE + " end", "a"), (3, BASE.upper(), "b"), (3, BASE.upper(), "b"), (4, None, None), (5, "", "b"), (6, " \t\n ", None),
    (None, "no id here", "c"), (7, "one", "c"), (8, "It's 3 o'clock!!! don't, 'store Été... …!! áb x2y", "a"), (9, "long " * 30_000, "c"),
    *[(20 + i, f"Shared Line \n{'only here ' * (i + 1)}\n  shared line", "b") for i in range(12)],
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*row, "mine", 1, "big", "x", 2) for row in TEXTS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return (text or "").encode().lower().split()


def test_near_duplicates_match_all_pairs(docs, empty):
    prints = {}
    for doc_id, text, _ in TEXTS:
        tokens = words(text)
        runs = [b" ".join(tokens[i:i + 4]) for i in range(len(tokens) - 3)] or ([b" ".join(tokens)] if tokens else [])
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        prints[doc_id, text] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {p: {p} for p in prints.values()}
    for a in group:
        for b in list(group):
            if (a ^ b).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for p in group[b]:
                    group[p] = group[a]
    first = lambda p: min((d for (d, _), q in prints.items() if q in group[p] and d is not None), default=None)
    expected = sorted((str(d), f"{prints[d, t]:016x}", first(prints[d, t])) for d, t, _ in TEXTS)
    rows = simhash.near_duplicate_groups(docs).select("doc_id", simhash.fingerprint_hex(F.col("fingerprint")), "component_id").collect()
    assert sorted((str(r[0]), r[1], r[2]) for r in rows) == [(d, p, f) for d, p, f in expected]
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({id(g) for g in group.values()})
    assert simhash.near_duplicate_groups(empty).count() == simhash.drop_near_duplicates(empty).count() == 0


def test_tree_links_connect_a_dense_group():
    rng = np.random.default_rng(0)
    prints = sorted({int(rng.integers(2**63)) for _ in range(40)} | {(1 << a) | (1 << b) for a in range(12) for b in range(12)})
    links = simhash.link_with_tree(prints, 4)
    near = {p: {q for q in prints if (p ^ q).bit_count() <= 4} for p in prints}
    root = {p: p for p in prints}
    find = lambda p: p if root[p] == p else find(root[p])
    for a, b in links:
        assert b in near[a]
        root[find(a)] = find(b)
    assert all(find(p) == find(q) for p in prints for q in near[p])
    assert len(links) < len(prints)


def test_quality_on_held_out_texts(spark, docs, empty, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = quality.train_quality_model(table, labels.where("doc_id % 3 != 1"))
    scored = table.where("doc_id % 3 = 1").join(labels, "doc_id").select("quality", quality.quality_score(F.col("text"), model, table).alias("s")).collect()
    assert np.mean([(r["s"] >= 0.5) == (r["quality"] == 1) for r in scored]) > 0.95
    scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model, docs)).collect()]
    assert len(scores) == len(TEXTS) and all(0 <= s <= 1 for s in scores)
    blank = quality.train_quality_model(empty, labels)
    assert {r[0] for r in docs.select(quality.quality_score(F.col("text"), blank, docs)).collect()} == {0.5}


def test_shards_are_exact_and_hold_every_row(docs, empty):
    rows = shards.shuffle_into_shards(docs, 4).collect()
    assert Counter((r["doc_id"], r["text"], r["_key"]) for r in rows) == Counter((d, t, "mine") for d, t, _ in TEXTS)
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.shuffle_into_shards(empty, 4).count() == 0


def test_communication_matrix_has_both_margins_and_the_right_mean():
    sent = [shards.communication_matrix([50, 0, 31], 4, seed) for seed in range(400)]
    assert all((m.sum(1) == [50, 0, 31]).all() and (m.sum(0) == [21, 20, 20, 20]).all() for m in sent)
    assert np.allclose(np.mean(sent, 0)[0], np.array([21, 20, 20, 20]) * 50 / 81, atol=0.5)


@pytest.mark.parametrize("filter_bits", [1 << 10, 1 << 20])  # a full filter must not change the result
def test_shared_lines_go_and_others_stay(docs, empty, filter_bits):
    strip = " \t\n\r\x0b\f"
    found = Counter(k for _, text, _ in TEXTS for k in {x.strip(strip).lower() for x in (text or "").split("\n")})
    expected = Counter()
    for doc_id, text, _ in TEXTS:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not x.strip(strip) or found[x.strip(strip).lower()] < 10]
        expected[doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)] += 1
    rows = repeated_lines.drop_repeated_lines(docs, min_docs=10, filter_bits=filter_bits)
    assert rows.columns == [*docs.columns, "n_lines", "n_dropped"]
    assert Counter((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in rows.collect()) == expected
    assert repeated_lines.drop_repeated_lines(empty).count() == 0


def test_mix_meets_the_targets(docs, empty):
    mixed = mixing.mix_sources(docs, [3, 1, 2], 1.5, 2.0)
    rows = mixed.collect()
    sizes, taken, targets = Counter(), Counter(), {}
    for r in rows:
        assert r["size"] == len(words(r["text"])) and 0 <= r["copies"] <= 2 and r["_key"] == "mine"
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        targets[r["source"]] = r["target"]
    share = {"a": 3, "b": 1, "c": 2, None: 3}
    full, left = set(), 1.5 * sum(sizes.values())
    while over := {s for s in sizes if s not in full and left * share[s] / sum(share[x] for x in sizes if x not in full) > 2 * sizes[s]}:
        full |= over
        left -= sum(2 * sizes[s] for s in over)
        if full == set(sizes):
            break
    for s in sizes:
        expected = 2 * sizes[s] if s in full else left * share[s] / sum(share[x] for x in sizes if x not in full)
        assert targets[s] == pytest.approx(expected)
        assert abs(taken[s] - expected) <= max(r["size"] for r in rows if r["source"] == s)
    assert mixing.repeat_documents(mixed).count() == sum(r["copies"] for r in rows)
    assert mixing.mix_sources(empty, [1]).count() == 0


def test_packing_round_trip(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, max_tokens=256).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r["doc_id"]].append((r["start"], bytes(r["ids"])))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for doc_id, text, _ in TEXTS:
        if doc_id != 3:  # its row is repeated
            ids = Tokenizer.from_file(path).encode(text or "", add_special_tokens=False).ids + [2]
            assert b"".join(p for _, p in sorted(pieces[doc_id])) == np.array(ids, "<u4").tobytes()
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) == -(-sum(r["length"] for r in rows) // 256)
    assert packing.pack_documents(empty, path).count() == 0


def test_language_scores_match_counting(docs, empty):
    texts = defaultdict(list)
    for doc_id, text, _ in TEXTS:
        texts[doc_id].append(words(text))
    singles = Counter(w for ws in texts.values() for t in ws for w in t)
    pairs = {d: Counter(p for t in ws for p in zip(t, t[1:])) for d, ws in texts.items() if d != 3}
    every = sum(pairs.values(), Counter()) + Counter({p: 2 * n for p, n in Counter(zip(texts[3][0], texts[3][0][1:])).items()})
    got = {r["doc_id"]: r for r in ngram_scores.score_documents(docs, order=2).collect()}
    assert set(got) == set(texts)
    for doc_id, own in pairs.items():
        total = sum(n * np.log2((every[a, b] - n) / (singles[a] - texts[doc_id][0].count(a)) if every[a, b] > n else 0.4 * singles[b] / singles.total()) for (a, b), n in own.items())
        assert got[doc_id]["pairs"] == own.total()
        assert got[doc_id]["score"] == (pytest.approx(total / own.total()) if own else None)
    assert ngram_scores.score_documents(empty).count() == 0


def test_rare_words_keep_their_counts_in_a_large_corpus(spark):
    # Invented texts: four rare words beside two million common ones.
    texts = [(0, "common " * 2_000_000), (1, "red kite"), (2, "red kite"), (3, "red crane"), (4, "blue kite")]
    scores = {r["doc_id"]: r["score"] for r in ngram_scores.score_documents(spark.createDataFrame(texts, "doc_id int, text string")).collect()}
    total = 2_000_008
    expected = {1: 1 / 2, 2: 1 / 2, 3: 0.4 * 1 / total, 4: 0.4 * 3 / total}
    assert {d: scores[d] for d in expected} == pytest.approx({d: np.log2(p) for d, p in expected.items()})


@pytest.mark.parametrize("order", [3, 4])
def test_longer_runs_count(spark, order):
    # Invented texts: the same words and many of the same pairs in different orders.
    texts = ["the cat sat on the mat", "the cat sat on the hat", "on the cat sat the mat", "the cat sat", "the the the the cat", "mat on sat", "x"]
    tokens = [t.split() for t in texts]
    runs = [Counter(tuple(t[i:i + n]) for n in range(1, order + 1) for i in range(len(t) - n + 1)) for t in tokens]
    every = sum(runs, Counter())

    def share(run, own):
        if len(run) == 1:
            return every[run] / sum(map(len, tokens))
        others = every[run] - own[run]
        return others / (every[run[:-1]] - own[run[:-1]]) if others else 0.4 * share(run[1:], own)

    expected = {i: np.mean([np.log2(share(tuple(t[max(0, j - order + 1):j + 1]), own)) for j in range(1, len(t))]) if len(t) > 1 else None for i, (t, own) in enumerate(zip(tokens, runs))}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(3)
    assert {r["doc_id"]: r["score"] for r in ngram_scores.score_documents(docs, order).collect()} == {i: s if s is None else pytest.approx(s) for i, s in expected.items()}


def test_rows_that_share_an_id_are_scored_against_each_other(spark):
    # Invented texts.
    docs = spark.createDataFrame([(1, "red kite"), (1, "red kite"), (None, "red crane"), (None, None)], "doc_id int, text string")
    got = {r["doc_id"]: (r["pairs"], r["score"]) for r in ngram_scores.score_documents(docs).collect()}
    assert got == {1: (2, pytest.approx(np.log2(1 / 2))), None: (1, pytest.approx(np.log2(0.4 * 1 / 6)))}


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 20)))]
    rows += [(1000 + i, rows[i][1]) for i in range(10)] + [(3, rows[3][1])]  # ties and a repeated row
    bad = [(2000, None), (2001, []), (2002, [1.0]), (2003, [float("nan")] * 20), (2004, [float("inf")] * 20), (2005, [None] * 20), (None, rows[0][1]), (2010, [0.0] * 20)]
    return spark.createDataFrame([(*r, "x", 1) for r in rows + bad], "vec_id bigint, embedding array<double>, list string, id int")


def expected_neighbours(rows, k, score):
    found = {r["vec_id"]: r["embedding"] for r in rows if r["vec_id"] is not None and r["embedding"] and len(r["embedding"]) == 20 and all(x is not None and np.isfinite(x) for x in r["embedding"])}
    return {q: sorted(((-score(np.array(found[q]), np.array(v)), i) for i, v in found.items() if i != q))[:k] for q in found if q % 50 == 0}


def test_exact_top_matches_all_pairs(vectors):
    expected = expected_neighbours(vectors.collect(), 7, lambda a, b: int(np.floor(1024 * a) @ np.floor(1024 * b)))
    got = defaultdict(list)
    for r in exact_top.top_inner_products(vectors, F.col("id") % 50 == 0, k=7, block_rows=100).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((-r["score"], r["vec_id"]))
    assert got == expected
    assert exact_top.top_inner_products(vectors.limit(0), F.lit(True)).count() == 0


def test_neighbours_find_most_of_the_true_ones(vectors):
    cosine = lambda a, b: float(a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-300))
    expected = expected_neighbours(vectors.where("vec_id != 2010").collect(), 5, cosine)
    rows = neighbours.nearest_neighbours(vectors, F.col("id") % 50 == 0, k=5, lists=8, probes=6, block_rows=50).collect()
    true = {(q, i): -s for q, best in expected.items() for s, i in best}
    hits = [r for r in rows if (r["query_id"], r["vec_id"]) in true]
    assert len(hits) >= 0.9 * len(true) and len(rows) == len(true)
    assert all(r["score"] == pytest.approx(true[r["query_id"], r["vec_id"]], abs=1e-12) for r in hits)
    assert neighbours.nearest_neighbours(vectors.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("a  b\n c", "a b c"), ("<p>one<p>two<br>three", "one\n\ntwo\nthree"),
    ("<head><title>no</title></head><script>no</script>A<span hidden>no</span><b style='display: none'>no</b>B", "AB"),
    ("<ul><li>a<li>b<ol start=3><li>c</ol></ul>d", "- a\n- b\n  3. c\n\nd"),
    ("<table><tr><th>Name<th>N<tr><td>long one<td>1</table>", "Name      N\nlong one  1"),
    ("x<pre>a\n  b</pre>", "x\n\na\n  b"), ("</div></p>&lt;b&gt; &amp", "<b> &"), ("<div>" * 50_000 + "deep", "deep"),
    ("<head><title>t</title><body><p>text", "text"), ("<head><meta charset=x>\n<style>no</style>\n<p>text", "text"), ("<head><title>t</title> text", "text"),
    ("<table><tr><td>a<td hidden>b<tr><td>c</table>", "a\nc"), ("<table><tr><td hidden>b<tbody><tr><td>c<table><tr><td>d</table></table>", "c\n\nd"),
    ("<ul><li hidden><p>no<li>b</ul>", "- b"),
    ("A<svg><title>no</title><defs><text>no</text></defs><g><text x=1>one</text><text>t<tspan>wo</tspan></text></g><text display=none>no</text></svg>B", "A one two B"),
    ("<svg><foreignObject><div>label</div></foreignObject></svg><svg hidden><text>no</text></svg>", "label"), ("<svg><svg><text>in</text></svg></svg><svg display=none><text>no</text></svg>", "in"),
])
def test_pages_show_what_is_visible(html, text):
    assert html_text.page_text(html) == text


def test_pages_in_a_table(spark):
    rows = spark.createDataFrame([("<p>a",), (None,)], "html string").select(html_text.visible_text(F.col("html"))).collect()
    assert [r[0] for r in rows] == ["a", ""]

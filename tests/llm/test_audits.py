"""Filter audits, language detection and token alignment against plain Python."""

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest

pytest.importorskip("curbstone.llm")
from curbstone.llm import filter_audit, language, token_alignment
from pyspark.sql import functions as F

GERMAN = "Der alte Mann geht durch den kleinen Wald und sucht nach seinem Hund der nicht gekommen ist"
ENGLISH = "The old man walks through the little wood and looks for the dog that has not come back yet"


# -- filter audit ---------------------------------------------------------------

# Invented texts: repeated rows and texts, nulls, and each check failed alone and together.
LONG = " ".join(f"word{i}" for i in range(120))
CHECKED = [
    (1, LONG, "en"), (2, LONG, "en"), (2, LONG, "en"), (None, LONG, "en"), (3, None, "de"), (4, "", None), (5, "A B C", ""), (6, "yes " * 150, "de"),
    (7, LONG.upper(), "en"), (8, LONG + " 100%", "en"), (9, "\x0bone\ttwo\n" + " ", "fr"), (10, LONG + " 100%", "de"), (11, "x " * 200_000, "de"),
]


def fails(rows):
    for doc_id, text, _ in rows:
        text = text or ""
        words = text.encode().split()
        yield (len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * sum("A" <= c <= "Z" for c in text) > 10 * len(text), any(c in "#$%&*|" for c in text),
               doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows))


def test_filter_audit_matches_running_every_order(spark):
    docs = spark.createDataFrame([(*row, "mine") for row in CHECKED], "doc_id bigint, text string, lang string, _mask string").repartition(3)
    flags = list(fails(CHECKED))
    checked = filter_audit.with_text_checks(docs)
    assert Counter(map(tuple, checked.select("doc_id", *"ABCDE").collect())) == Counter((r[0], *f) for r, f in zip(CHECKED, flags))

    good = {1, 2, 8, 6}
    found = filter_audit.audit_filters(checked.withColumn("good", F.col("doc_id").isin(*good)), list("ABCDE"), "lang", ["good"])
    expected, shapley = {}, Counter()
    for part in {r[2] or "" for r in CHECKED}:
        rows = [(r[0], f) for r, f in zip(CHECKED, flags) if (r[2] or "") == part]
        for order in itertools.permutations(range(5)):
            left = rows
            for step, i in enumerate(order, 1):
                gone = [r for r in left if r[1][i]]
                left = [r for r in left if not r[1][i]]
                shapley[part, i] += len(gone)
                expected[part, "".join("ABCDE"[j] for j in order), step] = (
                    i, len(left), len(gone), sum(r[1][i] for r in rows) - len(gone), sum(r[1][i] and sum(r[1]) == 1 for r in rows), sum(r[0] in good for r in gone))
    rows = found.collect()
    assert len(rows) == len(expected) == 4 * 600
    for r in rows:
        which, *counts = expected[r["part"], r["filter_order"], r["step"]]
        assert [r[c] for c in ("kept", "removed", "redundant", "unique_fails", "good_lost", "shapley")] == [*counts, shapley[r["part"], which]]
    assert filter_audit.audit_filters(checked.limit(0), ["A", "B"], "lang").count() == 0


@pytest.mark.parametrize("filters", range(1, 6))
def test_adjacent_swaps_meet_every_order_once(filters):
    order = list(range(filters))
    seen = [tuple(order)]
    for at in filter_audit.adjacent_swaps(filters):
        order[at:at + 2] = reversed(order[at:at + 2])
        seen.append(tuple(order))
    assert sorted(seen) == sorted(itertools.permutations(range(filters)))


# -- language -----------------------------------------------------------------

def test_languages_are_told_apart(spark):
    shuffled = lambda text, seed: " ".join(random.Random(seed).sample(text.split(), 12))
    rows = [(i, shuffled(t, i), lang) for i in range(60) for t, lang in ((GERMAN, "de"), (ENGLISH, "en"))]
    odd = [(None, "Wald und Hund", None), (200, None, "en"), (201, "", "de"), (202, "12 !?", "en"), (203, "the dog " * 200_000, None), (204, "Жил-был пёс", None), (204, "Жил-был пёс", None)]
    docs = spark.createDataFrame([(*r, "mine") for r in rows + odd], "doc_id bigint, text string, lang string, found string").repartition(4)
    model = language.train_language_model(docs, clusters=3)
    assert set(model.languages) == {"de", "en"}
    found = {r["doc_id"]: r["l"] for r in docs.select("doc_id", language.detect_language(F.col("text"), model, docs).alias("l")).collect()}
    fresh = [(i, shuffled(t, i), lang) for i in range(100, 140) for t, lang in ((GERMAN, "de"), (ENGLISH, "en"))]
    tested = spark.createDataFrame(fresh, "doc_id bigint, text string, lang string")
    assert tested.where(language.detect_language(F.col("text"), model, tested)["nearest"] != F.col("lang")).count() == 0
    assert found[None]["nearest"] == "de" and found[203]["nearest"] == "en"
    assert all(tuple(found[i]) == (None, None, 0.0) for i in (200, 201, 202))
    assert found[204]["nearest"] in ("de", "en") and found[204]["language"] is None  # too far from both
    assert all(0 <= r["similarity"] <= 1 for r in found.values())
    unknown = language.train_language_model(docs.limit(0))
    assert {r[0]["nearest"] for r in docs.select(language.detect_language(F.col("text"), unknown, docs)).collect()} == {None}


# -- token alignment ----------------------------------------------------------

@pytest.fixture(scope="module")
def tokenizers():
    return tuple(os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"))


def plain_groups(pair, text):
    """Groups and linked ids of a text, from the byte range of every token."""
    ids = pair.first.encode_ordinary(" " + text), pair.second.encode(text)
    tables = pair.first_bytes, pair.second_bytes
    if not text or any(b"".join(table[i] for i in own) != (" " + text).encode() for own, table in zip(ids, tables)):
        return [], []
    spans = []
    for own, table in zip(ids, tables):
        ends = list(itertools.accumulate(len(table[i]) for i in own))
        spans.append([(i, a, b) for i, a, b in zip(own, [0, *ends], ends)])
    shared = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
    groups = ["|".join(",".join(str(i) for i, _, end in side if low < end <= high) for side in spans) for low, high in zip([0, *shared], shared)]
    return groups, [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if a < d and c < b]


def odd_texts():
    parts = [*"ab  é\n\t漢1234'.,!?#", "hello world ", "unbelievable ", "don't ", "😀", " ", "<|endoftext|>", "<s>", "the "]
    rnd = random.Random(5)
    texts = ["".join(rnd.choice(parts) for _ in range(rnd.randint(1, 150))) for _ in range(80)]
    return [None, "", " ", "▁ is not spelled", "\u0000", "x" * 500, *texts, texts[0]]  # invented


@pytest.mark.parametrize("range_bytes", [token_alignment.RANGE_BYTES, 10])
def test_token_groups_match_spans(spark, tokenizers, range_bytes):
    with open(tokenizers[0], encoding="utf-8") as a, open(tokenizers[1], "rb") as b:
        pair = token_alignment.TokenizerPair(a.read(), b.read())
    texts = odd_texts()
    docs = spark.createDataFrame([(i if i % 9 else None, t, "mine") for i, t in enumerate(texts)], "doc_id int, text string, row string").repartition(3)
    aligned = token_alignment.align_documents(docs, *tokenizers, range_bytes=range_bytes)
    plain = [plain_groups(pair, t or "") for t in texts]
    counts = Counter(link for _, links in plain for link in links)
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    expected = Counter((i if i % 9 else None, ";".join(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links)) for i, (groups, links) in enumerate(plain))
    for frequent in (1 << 20, 50, 0):
        found = token_alignment.count_links(aligned, frequent).select("doc_id", "groups", "n_links", "n_best", "count_sum").collect()
        assert Counter(map(tuple, found)) == expected
    assert token_alignment.count_links(token_alignment.align_documents(docs.limit(0), *tokenizers)).count() == 0


def test_queries_return_digests(spark, data_root):
    from curbstone.llm import queries

    groups = queries.token_groups(spark, f"{data_root}/odd").collect()
    assert all(r["groups_sha256"] == "" for r in groups if not r["n_a"]) and all(len(r["groups_sha256"]) == len(hashlib.sha256().hexdigest()) for r in groups if r["n_a"])
    found = queries.document_languages(spark, f"{data_root}/odd")
    assert found.where("lang_pred IS NULL OR NOT score BETWEEN 0 AND 1").count() == 0
    docs = queries.read(spark, f"{data_root}/odd", "documents")
    parts = docs.select(F.coalesce("lang", F.lit(""))).distinct().count()
    assert queries.filter_effects(spark, f"{data_root}/odd").count() == 600 * parts

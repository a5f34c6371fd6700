"""Street suggestions against a comparison of every name with every street."""

from __future__ import annotations

import random
import re

from curbstone.operators.suggest import suggest_streets
from curbstone.plans import jobs


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def folded(name: str) -> str:
    words = [w for w in re.split("[ \t]+", name.lower()) if w]
    return " ".join(words[1:] if len(words) > 1 and re.fullmatch("[0-9][0-9-]*[a-z]?", words[0]) else words)


def expected(params, streets, k):
    texts = {}
    for street, records in streets.items():
        texts.setdefault(folded(street), []).append((-records, street))
    shown = {text: min(spellings) for text, spellings in texts.items()}
    return {(p, rank, street, distance) for p in params if p not in streets
            for rank, (distance, _, street) in enumerate(sorted((edits(folded(p), t), *s) for t, s in shown.items())[:k], 1)}


def suggested(spark, params, streets, k):
    got = suggest_streets(spark.createDataFrame([(p,) for p in params], "param string"),
                          spark.createDataFrame(list(streets.items()), "street string, records long"), k).collect()
    assert len(got) == len(set(map(tuple, got)))
    return set(map(tuple, got))


def test_suggestions_equal_all_pairs(spark):
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abéĞ𝒳") for _ in range(rnd.randint(0, 7)))
    streets = {f"{word()} {word()}": rnd.randint(1, 3) for _ in range(80)} | {"Elm St": 2, "ELM  st": 2, "12-14b Elm St": 9, "7": 1, "": 1}
    params = {word() for _ in range(60)} | {"elm st ", "\telm\tst", "7", "7 ", "7b 7", "12bc Elm St", "", " ", "ELM ST", "an unusually long name " * 9}
    for k in (1, 3):
        assert suggested(spark, params, streets, k) == expected(params, streets, k)


def test_fewer_streets_than_asked_for(spark):
    assert suggested(spark, {"Elm"}, {"Elm St": 1, "Oak Avenue": 1}, 3) == {("Elm", 1, "Elm St", 3), ("Elm", 2, "Oak Avenue", 9)}
    assert suggested(spark, {"Elm"}, {}, 3) == set()


def test_job_equals_all_pairs(spark, data_root):
    data_dir = f"{data_root}/odd"
    streets = {r["street"]: r["records"] for r in jobs.group_by_street(spark, data_dir).collect()}
    requests = spark.read.parquet(f"{data_dir}/lookup_requests.parquet").where("kind = 'street' and param is not null")
    params = {r["param"] for r in requests.select("param").distinct().collect()}
    assert set(map(tuple, jobs.suggest_streets(spark, data_dir).collect())) == expected(params, streets, 3)

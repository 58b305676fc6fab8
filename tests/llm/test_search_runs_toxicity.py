"""Ranked search, periodic runs and toxicity on small made-up texts, against plain versions or known answers."""

from __future__ import annotations

import random

import numpy as np
import pytest

import brute_force as plain
from spokewise.llm import periodic_runs, queries, ranked_search, toxicity

# The extra columns have names that the operators use inside.
SCHEMA = "doc_id long, text string, score string, item int, segment int, runs string, id string"


def _table(spark, rows):
    return spark.createDataFrame([(k, t, "x", None, 1, "y", "z") for k, t in rows], SCHEMA)


def _prose(rng: random.Random, words: int) -> str:
    vocabulary = ["".join(random.Random(k).choices("abcéABC1", k=1 + k % 5)) for k in range(400)]
    return rng.choice([" ", "-", "\n"]).join(rng.choices(vocabulary, [1 / (k + 1) for k in range(400)], k=words))


def test_ranked_documents(spark):
    rng = random.Random(1)
    docs = [(k, _prose(rng, rng.randint(0, 80))) for k in range(400)] + [(400, None), (401, ""), (402, "-- ,"), (403, _prose(rng, 30_000))]
    docs += [(500 + k, docs[3][1]) for k in range(30)]  # more equal scores than ranks
    items = [(k, _prose(rng, rng.randint(1, 30))) for k in range(30)] + [(50, None), (51, "zzz qqq"), (52, docs[3][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")  # several segments in a task
    try:
        got = ranked_search.ranked_documents(_table(spark, docs).repartition(3), benchmark.union(benchmark))
        assert sorted(map(tuple, got.collect())) == sorted(plain.ranked_documents(docs, items))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    none = _table(spark, []), benchmark.limit(0)
    assert ranked_search.ranked_documents(none[0], benchmark).count() == 0
    assert ranked_search.ranked_documents(_table(spark, docs[:5]), none[1]).count() == 0


def test_repeated_and_unnamed_documents_are_ranked_each(spark):
    docs = _table(spark, [(2, "red fox"), (2, "red fox"), (None, "red fox"), (1, "blue"), (3, "green")])
    got = ranked_search.ranked_documents(docs, spark.createDataFrame([(7, "fox")], "item_id long, text string")).orderBy("rank").collect()
    assert [(r["rank"], r["id"]) for r in got] == [(1, 2), (2, 2), (3, None)]


@pytest.mark.parametrize("seed", range(60))
def test_runs_of_random_texts(seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(4):
        letters, text = rng.choice([1, 2, 3, 50]), []
        for _ in range(rng.randint(0, 6)):
            part = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
            if rng.random() < 0.5:  # a highly periodic stretch within a longer period
                part = part[:rng.randint(1, 5)] * rng.randint(1, 12) + part[:3]
            text += part * rng.randint(1, 5) + part[:rng.randint(0, len(part))]
        texts.append(text)
    texts.sort(key=len, reverse=True)
    found = periodic_runs.find_runs(np.array(sum(texts, []), dtype=np.int32), np.array([len(t) for t in texts]))
    assert found == [plain.periodic_runs(t) for t in texts]


def test_run_digests(spark):
    long = " ".join(f"w{k % 5000}" for k in range(20_000))
    docs = [(0, "a b c " * 10 + "end"), (1, None), (2, " \n"), (3, "one"), (4, long), (5, "x " * 23), (6, "x " * 24), (6, "x " * 24)]
    runs = periodic_runs.periodic_runs(_table(spark, docs)).collect()
    by_id = {r["id"]: ([tuple(x) for x in r["runs"]], r["n_words"], r["collapsed_text"]) for r in runs}
    assert len(runs) == 8
    assert by_id[0] == ([(0, 30, 3)], 31, "a b c end")
    assert by_id[1] == by_id[2] == ([], 0, "")
    assert by_id[4] == ([(0, 20_000, 5000)], 20_000, " ".join(long.split()[:5000]))
    assert by_id[5][0] == [] and by_id[6] == ([(0, 24, 1)], 24, "x")
    digests = {r["doc_id"]: r for r in queries.run_digests(_table(spark, docs + [(7, "p q " * 15 + "r " * 30)])).collect()}
    assert (digests[7]["n_runs"], digests[7]["start"], digests[7]["length"], digests[7]["period"]) == (2, 30, 30, 1)
    assert digests[0]["exponent_milli"] == 10_000 and digests[3]["start"] is None


def test_clauses_are_matched_not_words():
    stems = {"knave ": 4.0, "scoun": 2.0}
    weight = lambda text: toxicity.clause_weight(text.split(), stems)
    assert weight("a knave here") == 4 and weight("knavery") == 0 and weight("scoundrels") == 2 and weight("scoun") == 0
    assert weight("you are a knave") == weight("knave that you are") == 5
    assert weight("not a knave") == weight("they said the knave left") == 2
    assert weight("not one of us is a knave") == 4  # out of the negation's reach
    assert weight("i will kill you") == 3 and weight("kill the process") == 0


def test_toxicity_is_learned(spark):
    # Made-up insults: one plain word, and a stem whose bare form is harmless.
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefg", k=rng.randint(2, 7))) for _ in range(500)] + ["grumble"]
    rows, labels = [], []
    for k in range(900):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        toxic = k % 6 == 0
        for _ in range(rng.randint(1, 4) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(["zonk", "grumble" + rng.choice(["r", "st", "ing", "den"])]))
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic) if k % 50 else None))
    rows += [(900, None), (901, ""), (None, "zonk zonk"), (902, "the quiet text " * 20_000), (5, rows[5][1])]
    docs, labelled = _table(spark, rows), spark.createDataFrame(labels, "doc_id long, toxic int")
    model = toxicity.learn_toxicity(docs, labelled.where("doc_id < 600"))
    scores = toxicity.score_toxicity(docs, model).collect()
    assert len(scores) == len(rows) and all(0 <= r["score"] <= 1 for r in scores)
    held_out = [(r["score"] >= 0.7) == (r["id"] % 6 == 0) for r in scores if r["id"] is not None and 600 <= r["id"] < 900]
    assert sum(held_out) >= 0.97 * len(held_out)
    odd = {r["id"]: r["score"] for r in scores}
    assert max(odd[900], odd[901], odd[902]) < 0.5 < odd[None]


def test_nothing_to_learn_from(spark):
    model = toxicity.learn_toxicity(_table(spark, []), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score_toxicity(_table(spark, [(1, "text")]), model).collect()] == [0.5]
    assert toxicity.score_toxicity(_table(spark, []), model).count() == 0

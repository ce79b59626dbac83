"""Toxicity, ranked search and spelling variants on small rows made up for these tests."""

import collections
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tickflow.llm import ranked_search, spelling, toxicity


def test_toxicity_of_pairs_of_terms(spark):
    """Invented words: a text is bad if just one of two marks stands in it, which no sum of weights can tell."""
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        a, b = rng.random() < 0.4, rng.random() < 0.4
        words = [f"w{rng.randrange(60)}" for _ in range(8)] + ["Gloop"] * a + ["blurg"] * b
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(a != b), i))
    docs = spark.createDataFrame([*rows, (None, None, None, 0), (5000, "", None, 0)],
                                 "doc_id long, text string, toxic int, toxicity int")
    machine = toxicity.fit_toxicity(docs, docs.where("doc_id < 900").select("doc_id", "toxic"))
    scored = toxicity.score_toxicity(docs, machine)
    wrong = scored.where("doc_id between 900 and 1199 and (toxicity >= 0.5) <> (toxic = 1)").count()
    assert wrong <= 6 and scored.count() == 1202 and scored.where("toxicity is null or toxicity not between 0 and 1").isEmpty()
    untrained = toxicity.fit_toxicity(docs, docs.where("false").select("doc_id", "toxic"))
    assert toxicity.score_toxicity(docs, untrained).where("toxicity <> 0.5").isEmpty()


def _best(docs, items, count):
    terms = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    docs = [(i, collections.Counter(terms(t))) for i, t in docs]
    number, length = sum(bool(c) for _, c in docs), sum(sum(c.values()) for _, c in docs)
    holding = collections.Counter(w for _, c in docs for w in c)
    wanted = collections.defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    for item, own in wanted.items():
        scores = []
        for i, c in docs:
            m = 50 + 50 * sum(c.values()) * number // length
            scores.append((-sum(math.floor(1000 * math.log((2 * number + 2) / (2 * holding[w] + 1)))
                                * (1000000000 * c[w] // (1000 * c[w] + 20 * m)) for w in own if c[w]), i is None, i))
        yield from ((item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores)[:count]) if s)


@pytest.mark.parametrize("per_round", [5000, 2])
def test_ranked_search(spark, monkeypatch, per_round):
    monkeypatch.setattr(ranked_search, "ITEMS_PER_ROUND", per_round)
    rng = random.Random(2)
    text = lambda most: " ".join(f"T{min(int(rng.expovariate(0.05)), 150)}" for _ in range(rng.randrange(most)))
    docs = [(i, text(60)) for i in range(400)] + [(7, "same t1 words"), (8, "same t1 words"), (None, "t1 ärger"), (500, None), (501, "")]
    items = [(1, text(20)), (2, text(300)), (3, None), (None, "ärger T5"), (4, "unseen"), (1, "t1, T2"), (5, " ".join(f"t{i}" for i in range(150)))]
    got = ranked_search.best_documents(
        spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit(1)).repartition(6),
        spark.createDataFrame(items, "item_id long, text string"), 10)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, _best(docs, items, 10)))
    none = spark.createDataFrame([], "doc_id long, text string")
    assert ranked_search.best_documents(none, spark.createDataFrame(items, "item_id long, text string")).isEmpty()


@pytest.mark.parametrize("largest", [20000, 3])
def test_spelling_variants(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", largest)
    rng = random.Random(4)
    counts = collections.Counter({"aaaaaa": 2000, "aaaaaaa": 300, "aaaaaaaa": 50, "aaaaaaaaa": 6, "élanvital": 60, "elanvital": 6, "x" * 3000: 40, "x" * 3001: 5})
    for _ in range(120):
        counts["".join(rng.choice("abé") for _ in range(rng.randint(6, 9)))] = rng.choice([5, 5, 7, 30, 200])
    counts["short"], counts["rarely"] = 100, 4
    texts = [((w.capitalize() if w[0] == "a" else w) + " , ") * n for w, n in counts.items()]
    docs = spark.createDataFrame([(t,) for t in [*texts, None, "", "12 -"]], "text string").withColumn("n", F.lit(1))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[i:] == b[i + 1:] if len(a) < len(b) else a[i + 1:] == b[i + 1:]) and len(b) - len(a) < 2

    around = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in around.items() if vs}
    form = {w: v for w, v in best.items() if words[v] >= 5 * words[w]}

    def root(w):
        return root(form[w]) if w in form else w
    want = {w: (w, form.get(w), root(w), n, len(around[w]), words.get(form.get(w))) for w, n in words.items()}
    assert {r.word: tuple(r) for r in spelling.spelling_variants(docs).collect()} == want
    assert root("aaaaaaaaa") == "aaaaaa" and spelling.spelling_variants(docs.where("false")).isEmpty()

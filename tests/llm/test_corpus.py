"""Corpus operators on small rows made up for these tests, against plain Python versions."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tickflow.llm import (
    chat_repair,
    decontaminate,
    fingerprints,
    jaccard_join,
    licenses,
    line_quality,
    mixing,
    resharding,
    sanitize,
    substring_dedup,
)

ODD_TEXTS = [None, "", " \n\t", "one", "two words", "Füße   ärger ñ", "a b c d e", "A B c d e", "x " * 3000]


def _texts(seed=1, count=60):
    """Random texts with exact copies, near copies and a shared passage, then odd ones."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=30)
    texts = []
    for i in range(count):
        words = rng.choices(vocabulary, k=rng.randint(5, 120))
        if texts and i % 3 == 0:
            words = (rng.choice(texts) or "a").split()
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
        if i % 5 == 0:
            words[3:3] = passage
        texts.append(" ".join(words))
    return texts + ODD_TEXTS


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 1009, t, "en", i) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size long").repartition(5)


def _rows(docs):
    return sorted((r.doc_id, r.text) for r in docs.select("doc_id", "text").collect())


def _empty(docs):
    return docs.where("false")


def test_similarity_groups(docs):
    sets = {}
    for i, text in _rows(docs):
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, either = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if either and 100 * both >= 75 * either and root[a] != root[b]:
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.similarity_groups(docs).collect()}
    assert got == {i: (len(sets[i]), root[i]) for i in sets}
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in sets if root[i] == i)
    assert jaccard_join.similarity_groups(_empty(docs)).count() == 0


def test_repeated_passages(docs):
    words = {i: (t or "").encode().split() for i, t in _rows(docs)}
    first = {}
    for i, w in words.items():  # ascending ids
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k:k + 13]), i)
    want = {}
    for i, w in words.items():
        cut = {k + j for k in range(len(w) - 12) if first[tuple(w[k:k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(cut), b" ".join(x for k, x in enumerate(w) if k not in cut).decode())
    got = substring_dedup.without_repeated_passages(docs)
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in got.collect()} == want
    nameless = docs.withColumn("doc_id", F.lit(None).cast("long"))
    assert substring_dedup.without_repeated_passages(nameless).agg(F.sum("n_removed")).first()[0] == 0
    assert substring_dedup.without_repeated_passages(_empty(docs)).count() == 0


def test_benchmark_overlaps(spark, docs):
    texts = _texts()
    items = spark.createDataFrame(
        [(1, " ".join(texts[0].split()[2:20])), (2, "W5, w6"), (3, None), (4, "never seen at all"), (None, "two words"),
         (1, " ".join(texts[0].split()[2:20]))], "item_id long, text string")
    tokens = lambda t: "".join(c.lower() if c.isascii() and c.isalnum() else c if not c.isascii() else " " for c in t or "").split(" ")
    windows = {}
    for r in items.collect():
        w = [x for x in tokens(r.text) if x]
        for k in range(len(w) - min(10, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[k:k + 10]), set()).add(r.item_id)
    for r in decontaminate.benchmark_overlaps(docs, items).select("*", decontaminate.n_hit().alias("n_hit")).collect():
        w = [x for x in tokens(r.text) if x]
        hit, ids = set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if found := windows.get(tuple(w[k:k + n])):
                    hit |= set(range(k, k + n))
                    ids |= found
        assert (r.n_words, r.n_hit, r.hit_items) == (len(w), len(hit), sorted(str(i) for i in ids if i is not None))
    assert decontaminate.without_benchmark(docs, _empty(items)).count() == docs.count()


def test_fingerprints(docs):
    rows = _rows(docs)
    near = fingerprints.with_next(docs.withColumn("f", fingerprints.fingerprint("text")), ["text", "f"])
    got = {r.doc_id: r for r in near.withColumn("like", fingerprints.likeness("f", "next_f")).withColumn(
        "same", fingerprints.likeness("f", "f")).withColumn("hex", fingerprints.packed("f")).collect()}
    for k, (i, _) in enumerate(rows):
        assert got[i].next_text == rows[(k + 1) % len(rows)][1]
        assert got[i].same == 1 and 0 <= got[i].like <= 1 and len(got[i].hex) == 2 * fingerprints.BINS
    assert fingerprints.with_next(_empty(docs), ["text"]).count() == 0


def test_next_document_over_many_ranges(docs, monkeypatch):
    monkeypatch.setattr(fingerprints, "ROWS_TOGETHER", 4)
    rows = _rows(docs)
    got = fingerprints.with_next(docs, ["doc_id", "text"]).select("doc_id", "next_doc_id", "next_text").collect()
    assert sorted((r.doc_id, r.next_doc_id, r.next_text) for r in got) == [
        (a[0], b[0], b[1]) for a, b in zip(rows, rows[1:] + rows[:1])]


def test_equal_shards(docs):
    sharded = resharding.reshard(docs, 4)
    size = {r.shard: r.n for r in sharded.groupBy("shard").agg(F.sum(resharding.text_bytes_and_end()).alias("n")).collect()}
    assert sum(size.values()) == sum(len((t or "").encode()) + 1 for _, t in _rows(docs))
    slots = resharding.with_slots(sharded, ["doc_id"]).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(len(r.s))) for r in slots.collect())
    assert resharding.reshard(_empty(docs), 4).count() == 0


def test_fewer_shards(docs):
    """Nothing stays in a shard that no longer exists."""
    old = docs.withColumn("at", F.pmod("doc_id", F.lit(3)).cast("int"))
    rows = resharding.reshard(old, 2, "at").withColumn("bytes", resharding.text_bytes_and_end()).collect()
    sizes = [sum(r.bytes for r in rows if r.shard == s) for s in (0, 1)]
    assert len(rows) == docs.count() and {r.shard for r in rows} == {0, 1}
    assert max(sizes) - min(sizes) < 0.1 * sum(sizes)


def test_cheapest_flow():
    assert resharding.cheapest_flow([10, 2, 6], [6, 6, 6]) == {(0, 1): 4}
    assert resharding.cheapest_flow([9, 9], [6, 6, 6]) == {(0, 2): 3, (1, 2): 3}
    with pytest.raises(ValueError):
        resharding.cheapest_flow([5], [4])


def test_mix(spark):
    rows = [(i, " ".join(["w"] * (i % 40)), [None, "a", "b", "c"][i % 4]) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = mixing.mixing_plan(docs, shards=3)
    for r in plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                        F.max("copies").alias("most")).collect():
        assert abs(r.taken - r.target) <= 0.01 * r.target and r.most <= 3
    assert plan.where("size(copy_shards) <> copies or exists(copy_shards, s -> s < 0 or s > 2)").isEmpty()
    assert mixing.mixed(docs).count() == plan.agg(F.sum("copies")).first()[0]
    ids = [r.doc_id for r in mixing.mixed(docs, shards=1).select("doc_id").collect()]
    assert len(ids) > len(set(ids)) and sum(x == y for x, y in zip(ids, ids[1:])) < 0.05 * len(ids)
    assert mixing.mixing_plan(_empty(docs)).count() == 0
    assert mixing.target_sizes([10, 100], [3, 1]) == [30.0, 80.0]


def test_shards_of_a_mix_are_even(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 40).cast("int")).alias("text"),
                                      (F.col("id") % 7 % 3).cast("string").alias("source"))
    shards = mixing.mixing_plan(docs).select("size", F.explode("copy_shards").alias("shard"))
    words = [r.words for r in shards.groupBy("shard").agg(F.sum("size").alias("words")).collect()]
    assert len(words) == 8 and max(words) < 1.1 * min(words)


def test_line_quality_on_held_out_texts(spark):
    """Good lines are sentences, bad ones have marks at their words; both are made up."""
    rng = random.Random(3)
    words = lambda mark: " ".join(rng.choice(["river", "stone", "walks", "under"]) + mark for _ in range(12))
    rows = [(i, "\n".join(words("" if i % 2 else "***") for _ in range(4)), i % 2) for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, "", 1), (901, None, 0)], "doc_id long, text string, quality int")
    field = line_quality.fit_line_quality(docs, docs.select("doc_id", "quality").where("doc_id < 100"))
    scored = line_quality.score_quality(docs, field)
    assert scored.where("doc_id between 100 and 199 and (score >= 0.5) <> (quality = 1)").isEmpty()
    assert scored.where("score is null or score < 0 or score > 1").isEmpty() and scored.count() == 202


def test_personal_data_and_revealing_terms(spark):
    """All addresses and numbers are invented."""
    text = "Mail jo.doe@example.org, from 10.0.0.256 or 10.0.0.25 pay 4539 1488 0343 6467 call +49 (30) 901820-0."
    assert [text[a:b] for a, _, b in sanitize.personal_spans(text)] == [
        "jo.doe@example.org", "10.0.0.25", "4539 1488 0343 6467", "+49 (30) 901820-0"]
    rows = [(i, f"note {i} about Zorblax jo.doe@example.org today") for i in range(5)]
    rows += [(100 + i, f"note {i} about nothing today") for i in range(500)] + [(900, None), (901, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitize.sanitized(docs).collect()}
    assert clean[0] == "note 0 about [term] [email] today"
    assert clean[101] == "note 1 about nothing today" and clean[900] is None and clean[901] == ""


def test_revealing_terms_anywhere(spark):
    """A term far from the value, also where the value is missing. All names and addresses are invented."""
    rows = [(i, f"Zörblax ärgert note {i} about this and that and more of it jo.doe@example.org today") for i in range(5)]
    rows += [(10 + i, f"über Zörblax wrote {i} Zörblax") for i in range(3)]
    rows += [(100 + i, f"ärgert note {i} über this and that and more of it wrote about today") for i in range(700)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in sanitize.sanitized(docs).collect()}
    assert clean[0] == "[term] ärgert note 0 about this and that and more of it [email] today"
    assert clean[11] == "über [term] wrote 1 [term]" and clean[101] == rows[9][1]


def test_chat_repair(spark):
    """Chat turns are made up."""
    turns = spark.createDataFrame(
        [(1, 0, "user", "a"), (1, 1, "user", "b"), (1, 2, "assistant", "c"), (2, 0, "assistant", "x"), (3, 0, None, None),
         (None, 1, " User ", "q"), *[(4, i, ["user", "assistant"][i % 2], str(i)) for i in range(2000)]],
        "conv_id long, turn long, role string, text string")
    rows = chat_repair.repaired_chats(turns).orderBy("conv_id", "turn").collect()
    text = {c: "".join(r.rendered for r in rows if r.conv_id == c) for c in (1, 2, 4)}
    assert text[1] == "<|user|>\na\nb<|end|>\n<|assistant|>\nc<|end|>\n"
    assert text[2] == "<|user|>\n<|end|>\n<|assistant|>\nx<|end|>\n"
    assert text[4] == "".join(f"<|{'assistant' if i % 2 else 'user'}|>\n{i}<|end|>\n" for i in range(2000))
    assert len(rows) == turns.count() and chat_repair.repaired_chats(_empty(turns)).count() == 0


def test_licences(spark, docs):
    rows = [(i, f"Some text about {i}.\n{notice}") for i, (_, notices) in enumerate(licenses.NOTICES.items()) for notice in notices]
    model = licenses.fit_licences(docs)
    found = licenses.licence_notices(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()
    assert [{x.family for x in r.licences} for r in found] == [{list(licenses.NOTICES)[r.doc_id]} for r in found]
    assert licenses.licence_notices(docs, model).where("size(licences) > 0").isEmpty()
    assert model.found(pa.array([None, ""], pa.string())) == [[], []]
    # Two notices within one long line, and a long line that only sounds like some.
    more = "The old man walked along the river and looked at the boats while his dog ran ahead of him. " * 8
    both = model.found(pa.array([f"{more}Released under the MIT License. Licensed under CC BY-NC 4.0. {more}"]))[0]
    assert [(x["family"], x["start"], x["end"]) for x in both] == [("MIT", 152, 157), ("CC-BY-NC", 157, 164)]
    assert model.found(pa.array([f"{more}This work is new and was released under the terms of the treaty. {more}"])) == [[]]



def test_long_digit_runs_take_no_time():
    assert sanitize.personal_spans("1" * 300_000 + " 10.0.0.1") == [(300_001, 1, 300_009)]


def test_quality_of_a_text_is_the_same_in_any_company():
    weights = line_quality.np.linspace(-1, 1, 3 * line_quality.OWN_FEATURES + 1)
    field = line_quality.LineField(weights, line_quality.np.eye(2), 0.5)
    texts = ["one two three four", "four one two three four five", None, "five six\nseven"]
    alone = [field.scores(pa.array([t], pa.string()))[0] for t in texts]
    assert list(field.scores(pa.array(texts))) == pytest.approx(alone, abs=1e-12)


def test_equal_texts_share_a_shard(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choices("abcdefgh", k=40)) for _ in range(300)]
    rows = [(i, texts[i % 300] if i % 10 else texts[0]) for i in range(1500)]
    sharded = resharding.reshard(spark.createDataFrame(rows, "doc_id long, text string"), 4)
    assert sharded.groupBy("text").agg(F.countDistinct("shard").alias("n")).where("n > 1").isEmpty()
    sizes = [r["count"] for r in sharded.groupBy("shard").count().collect()]
    assert len(sizes) == 4 and max(sizes) < 1.1 * min(sizes)

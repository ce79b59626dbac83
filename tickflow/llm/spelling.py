"""Groups of spelling variants: rare words next to a far more common word one edit away.

Words are partitioned by what they have outside of a stretch of letters; two words one edit
apart agree outside of one of the stretches. The words of a partition start in one state of a
minimised acceptor. Composed with a transducer that makes exactly one edit, and with the
acceptor again, it accepts just the pairs of near words, which are read off its paths.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEAST_LETTERS = 6
LEAST_COUNT = 5
# A word is a variant of a near word with so many times its occurrences.
MORE_COMMON = 5
# Partitions with more words are divided by shorter stretches.
PARTITION_WORDS = 20000


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and its occurrences ``n`` in the column ``text`` of ``docs``: runs of at least
    ``LEAST_LETTERS`` letters, without the case of A to Z, that occur ``LEAST_COUNT`` times or more."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{LEAST_LETTERS},}}+"), F.lit(0))
    written = docs.select(F.explode(runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return (written.groupBy(F.translate("word", _CAPITALS, _CAPITALS.lower()).alias("word"))
            .agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT))


def _outside() -> Column:
    """What a row's word has outside of its stretch, in words of ``size`` letters or one more."""
    after = F.greatest(F.col("size") - F.col("end"), F.lit(0))
    return F.concat_ws(" ", "size", "start", F.substring("word", F.lit(1), F.col("start")),
                       F.substring("word", F.char_length("word") - after + 1, after))


def _halves(rows: DataFrame) -> DataFrame:
    """Each row's stretch ``start`` to ``end``, cut in two."""
    middle = F.floor((F.col("start") + F.col("end")) / 2).cast("int")
    return rows.select("word", "n", "size", F.explode(F.array(
        F.struct(F.col("start").alias("start"), middle.alias("end")),
        F.struct(middle.alias("start"), F.col("end").alias("end")))).alias("part")).select("word", "n", "size", "part.*")


def near_words(words: DataFrame) -> DataFrame:
    """Every ``word`` with every ``near`` word at exactly one inserted, deleted or replaced
    letter, and that word's occurrences ``near_n``. ``words`` has distinct ``word`` and ``n``."""
    length = F.char_length("word")
    rows = _halves(words.select("word", "n", F.explode(F.array(length, length - 1)).alias("size"))
                   .where(F.col("size") >= LEAST_LETTERS).select("*", F.lit(0).alias("start"), (F.col("size") + 1).alias("end")))
    done = None
    while True:
        rows = rows.withColumn("outside", _outside())
        large = stored(rows.where(F.col("end") - F.col("start") > 1).groupBy("outside").count()
                       .where(F.col("count") > PARTITION_WORDS).select("outside"), "large-partitions")
        last = large.isEmpty()
        found = _composed(rows if last else rows.join(large, "outside", "left_anti"))
        done = found if done is None else done.unionByName(found)
        if last:
            return done
        rows = _halves(rows.join(large, "outside", "left_semi"))


def _composed(rows: DataFrame) -> DataFrame:
    dealt = rows.repartition("outside").sortWithinPartitions("outside", "word")
    return dealt.select("outside", "word", "n", "size", "start", "end").mapInArrow(
        _near_in_partitions, "word string, near string, near_n long")


def _near_in_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows with the same ``outside``, which follow each other."""
    group, outside, out = [], None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != outside:
                out += _near_in_group(group)
                group, outside = [], row[0]
            group.append(row)
        yield _pairs_batch(out)
        out = []
    yield _pairs_batch(_near_in_group(group))


def _pairs_batch(pairs: list[tuple]) -> pa.RecordBatch:
    columns = zip(*pairs) if pairs else ([], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64()))],
                                      ["word", "near", "near_n"])


def _near_in_group(group: list[tuple]) -> list[tuple]:
    if len(group) < 2:
        return []
    _, _, _, size, start, end = group[0]
    after = max(size - end, 0)
    inner = sorted((word[start:len(word) - after], word, n) for _, word, n, *_ in group)
    # Words of one letter more only pair with shorter ones here; with each other they do among their own size.
    pairs = [(inner[a], inner[b]) for a, b in one_edit_pairs([i[0] for i in inner], end - start)
             if min(len(inner[a][1]), len(inner[b][1])) == size]
    return [(x[1], y[1], y[2]) for a, b in pairs for x, y in ((a, b), (b, a))]


def acceptor(words: list[str]) -> list[tuple]:
    """Minimal acceptor of sorted distinct words; its last state is the initial one.

    A state is whether a word ends there, and a dict from letter to the next state and the
    number of words that the state accepts before those with this letter.
    """
    states, sizes, known = [], [], {}

    def settled(final: bool, steps: list[tuple[str, int]]) -> int:
        same = (final, *steps)
        if same not in known:
            known[same] = len(states)
            before, after = int(final), {}
            for letter, state in steps:
                after[letter] = (state, before)
                before += sizes[state]
            states.append((final, after))
            sizes.append(before)
        return known[same]

    path, last = [[False, []]], ""
    for word in [*words, ""]:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        while len(path) > shared + 1:
            state = settled(*path.pop())
            path[-1][1].append((last[len(path) - 1], state))
        path += [[False, []] for _ in word[shared:]]
        path[-1][0] |= bool(word) or not words[0]
        last = word
    final, steps = path[0]
    states.append((final, {}))
    before = int(final)
    for letter, state in steps:
        states[-1][1][letter] = (state, before)
        before += sizes[state]
    return states


def one_edit_pairs(words: list[str], places: int) -> Iterator[tuple[int, int]]:
    """Places in ``words`` (sorted, distinct) of each two that differ by exactly one edit, made
    where they first differ and before letter ``places``."""
    states = acceptor(words)
    ahead = [(len(states) - 1, 0, 0)]
    while ahead:
        state, at, depth = ahead.pop()
        final, steps = states[state]
        edges = list(steps.items())
        if depth + 1 < places:
            ahead += [(to, at + before, depth + 1) for _, (to, before) in edges]
        for k, (letter, (to, before)) in enumerate(edges):
            # The second word has a letter more here. The first goes on with another one, or ends.
            if final and states[to][0]:
                yield at, at + before
            for other, (too, past) in edges:
                if other != letter and other in states[to][1]:
                    next_state, skipped = states[to][1][other]
                    yield from _common(states, too, next_state, at + past, at + before + skipped)
            for _, (too, past) in edges[k + 1:]:
                yield from _common(states, to, too, at + before, at + past)


def _common(states: list[tuple], a: int, b: int, at: int, other: int) -> Iterator[tuple[int, int]]:
    """Places of the words that end alike after two states."""
    ahead = [(a, b, at, other)]
    while ahead:
        a, b, at, other = ahead.pop()
        (final, steps), (too, others) = states[a], states[b]
        if final and too:
            yield at, other
        for letter in steps.keys() & others.keys():
            (next_a, before), (next_b, past) = steps[letter], others[letter]
            ahead.append((next_a, next_b, at + before, other + past))


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Every common word of ``docs`` (``text``) with the more usual form that it is a variant of.

    Returns ``word`` and its occurrences ``n``; ``n_near``, the number of words one edit away; the most
    frequent of them as ``form`` with its occurrences ``form_n``, both null unless these are at least
    ``MORE_COMMON`` times ``n``; and ``root``, where following the forms ends (the word itself without a
    form). Of equally frequent near words the first in code-point order counts. Null and empty texts
    have no words; repeated rows count each time; other columns are ignored.
    """
    words = stored(word_counts(docs), "words")
    nearest = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    usual = -F.col("best.less") >= MORE_COMMON * F.col("n")
    words = stored(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "forms")
    # Each form is MORE_COMMON times as frequent, which bounds their number in a row; each round doubles the way.
    most = words.agg(F.max("n")).first()[0] or LEAST_COUNT
    way = words.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(1, math.log(most / LEAST_COUNT, MORE_COMMON))))):
        further = way.select(F.col("word").alias("root"), F.col("root").alias("further"))
        way = way.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return words.join(way, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

"""Periodic runs against a search that compares every word with every other period."""

from __future__ import annotations

import random
import re

import pytest

from clickforge.llm.periodic_runs import find_runs

SCHEMA = "doc_id long, text string"


def plain_runs(words: list[str]) -> list[tuple]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((*span, period) for span, period in found.items())


def collapsed(words: list[str], runs: list[tuple]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def texts() -> list[tuple]:
    rng = random.Random(5)
    phrase = lambda n: [rng.choice("abcde") for _ in range(n)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "a"), (4, "a " * 5), (5, " a\n" * 6), (5, " a\n" * 6), (None, "b " * 8)]
    for i in range(6, 250):
        words = []
        for _ in range(rng.randrange(1, 6)):
            words += phrase(rng.randrange(9)) + phrase(rng.choice([1, 2, 3, 5, 8, 13, 70])) * rng.randrange(1, 9)
        rows.append((i, rng.choice(["", " "]) + rng.choice([" ", "\n", "  "]).join(words) + rng.choice(["", " "])))
    binary = [0]
    for _ in range(12):  # this sequence never repeats anything three times, though its halves look alike to weak hashes
        binary += [1 - x for x in binary]
    return rows + [(900, " ".join("ab"[x] for x in binary))]


@pytest.mark.parametrize("long_text", [1 << 30, 0])
def test_runs_equal_a_plain_search_whole_and_in_tiles(spark, long_text):
    rows = texts()
    got = find_runs(spark.createDataFrame(rows, SCHEMA).repartition(5), long_text).collect()
    assert len(got) == len(rows)
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        runs = plain_runs(words)
        assert [tuple(x) for x in r["runs"]] == runs
        assert (r["collapsed"], r["n_words"]) == (collapsed(words, runs), len(words))


def test_long_text_over_many_tiles(spark):
    rng = random.Random(2)
    noise = lambda n: " ".join(str(rng.random()) for _ in range(n))
    passage = noise(3000)
    text = " ".join([noise(5000), *[passage] * 9, noise(4000), "x " * 20_000])
    row = find_runs(spark.createDataFrame([(1, text)], SCHEMA)).first()
    assert [tuple(x) for x in row["runs"]] == [(5000, 27_000, 3000), (36_000, 20_000, 1)]
    assert row["n_words"] == 56_000 and len(row["collapsed"].split()) == 12_001


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a " * 9, 2, 3, 4)], "doc_id long, text string, runs int, key int, row int")
    assert find_runs(docs.limit(0)).count() == 0
    assert find_runs(docs, 0).columns == ["doc_id", "text", "runs", "key", "row", "n_words", "collapsed"]

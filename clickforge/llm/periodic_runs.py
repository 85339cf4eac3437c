"""Periodic runs: stretches of words that repeat with a short period, at least four times over.

Periods are searched by octave, from Q to 2Q.  A run of such a period is at least
4Q words long, so boundaries at every 2Q words meet it.  The Z-function of a
boundary says for each period how many words behind it equal those a period
later; the same backwards gives the words before it.  Both together are the run.

A text of more than ``LONG_TEXT`` bytes is exploded into tiles for each octave,
which overlap by 4Q words and are solved independently of each other.  What they
find of a run are fragments, which are brought together by text and period and
stitched where they overlap by a period.  Shorter texts are one tile each and need no stitching.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickforge.llm.columns import packed, unpacked
from clickforge.llm.wordhash import SpanHasher, blocks, sums, text_array, word_spans

LEAST_WORDS, LEAST_PERIODS = 6, 4
LONG_TEXT = 1 << 15
TILE_WORDS = 1 << 13  # the tile of all octaves that are short enough for it
SHARED_OCTAVES = 10
PRIMES = np.array([[2**31 - 1], [2**31 - 19]])
BASES = np.array([[1_103_515_245], [1_299_709_733]])
RUNS = "array<struct<start: long, length: long, period: long>>"


@lru_cache(maxsize=1)
def _powers(bits: int) -> np.ndarray:
    """Powers of both bases, 2**bits of them."""
    out, step = np.ones((2, 1), np.int64), BASES
    for _ in range(bits):
        out = np.concatenate([out, out * step % PRIMES], 1)
        step = step * step % PRIMES
    return out


class Extensions:
    """How far words equal those a given distance behind, from two running sums modulo primes."""

    def __init__(self, words: np.ndarray):
        self.powers = _powers(max(18, len(words).bit_length()))
        values = (words % PRIMES.astype(np.uint64)).astype(np.int64)
        self.total = np.zeros((2, len(words) + 1), np.int64)
        np.cumsum(values * self.powers[:, :len(words)] % PRIMES, axis=1, out=self.total[:, 1:])
        self.total %= PRIMES

    def equal(self, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
        """Whether ``size`` words from ``at`` equal those ``distance`` later."""
        first = (self.total[:, at + size] - self.total[:, at]) % PRIMES
        later = (self.total[:, at + distance + size] - self.total[:, at + distance]) % PRIMES
        return (first * self.powers[:, distance] % PRIMES == later).all(0)

    def length(self, at: np.ndarray, distance: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
        """The most words, up to ``room``, from ``at`` on (or before it) that equal those ``distance`` later."""
        found = np.zeros(len(at), np.int64)
        for bit in reversed(range(int(room.max(initial=0)).bit_length())):
            size = 1 << bit
            open_ = np.flatnonzero(found + size <= room)
            start = at[open_] - found[open_] - size if back else at[open_] + found[open_]
            found[open_[self.equal(start, distance[open_], size)]] += size
        return found


def fragments(words: np.ndarray, offsets: np.ndarray, low: int = 0, high: int = 64) -> np.ndarray:
    """Rows (tile, start, end, period) of what is periodic in each tile, for octaves ``low`` to ``high``.

    ``offsets`` part the words into tiles; starts and ends count from that of the tile.
    """
    extend, found = Extensions(words), [np.zeros((4, 0), np.int64)]
    sizes = np.diff(offsets)
    for octave in range(low, high):
        q = 1 << octave
        tiles = np.flatnonzero(sizes >= max(LEAST_WORDS, LEAST_PERIODS * q))
        if not len(tiles):
            break
        n = -(-sizes[tiles] // (2 * q))
        tile = np.repeat(tiles, n)
        boundary = offsets[tile] + 2 * q * (np.arange(len(tile)) - np.repeat(np.cumsum(n) - n, n))
        later = boundary[:, None] + np.arange(q, 2 * q)
        inside = later < offsets[tile + 1][:, None]
        later = np.minimum(later, len(words) - 1)
        # a fragment goes on for at least q words before or behind the boundary
        near = words[later] == words[boundary][:, None]
        near |= (words[later - 1] == words[boundary - 1][:, None]) & (boundary > offsets[tile])[:, None]
        row, period = np.nonzero(near & inside)
        at, tile, period = boundary[row], tile[row], period + q
        begin, end = offsets[tile], offsets[tile + 1]
        enough = np.zeros(len(at), bool)
        for shift, room in ((0, at + period + q <= end), (q, at - q >= begin)):
            open_ = np.flatnonzero(room & ~enough)
            enough[open_] = extend.equal(at[open_] - shift, period[open_], q)
        at, tile, period, begin, end = (x[enough] for x in (at, tile, period, begin, end))
        start = at - extend.length(at, period, at - begin, back=True)
        stop = at + period + extend.length(at, period, end - at - period)
        kept = stop - start >= period + 2 * q
        found.append(np.stack([tile, start - begin, stop - begin, period])[:, kept])
    rows = np.concatenate(found, 1)
    rows = rows[:, np.lexsort(rows[::-1])]
    # a multiple of a period gives the same stretch again
    return rows[:, (np.diff(rows[:3], prepend=-1) != 0).any(0)]


def collapse(data: np.ndarray, offsets: np.ndarray, spans: tuple[np.ndarray, np.ndarray, np.ndarray],
             runs: np.ndarray) -> pa.Array:
    """The words of each text joined by one space, without those that repeat the first period of a run."""
    starts, ends, word_offsets = spans
    text, start, stop, period = runs
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, word_offsets[text] + start + period, 1)
    np.add.at(cover, word_offsets[text] + stop, -1)
    kept = np.flatnonzero(np.cumsum(cover[:-1]) == 0)
    spaced = np.ones(len(kept), bool)
    last = np.searchsorted(kept, word_offsets[1:]) - 1
    spaced[last[last >= 0]] = False
    data = data.copy()
    data[ends[kept[spaced]]] = 32
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts[kept]] = 1
    np.add.at(edges, ends[kept] + spaced, -1)
    inside = np.cumsum(edges[:-1], dtype=np.int8) > 0
    return text_array(data[inside], np.concatenate([[0], np.cumsum(sums(inside, offsets))])).cast(pa.string())


def _answer(data: np.ndarray, offsets: np.ndarray, spans: tuple, runs: np.ndarray) -> pa.Array:
    text, start, stop, period = runs
    parts = pa.StructArray.from_arrays([pa.array(start), pa.array(stop - start), pa.array(period)], ["start", "length", "period"])
    at = np.searchsorted(text, np.arange(len(offsets))).astype(np.int32)
    return pa.StructArray.from_arrays([pa.array(np.diff(spans[2]).astype(np.int64)), pa.ListArray.from_arrays(at, parts),
                                       collapse(data, offsets, spans, runs)], ["n", "runs", "collapsed"])


def _solve_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for column in batches:
        parts = []
        for _, data, offsets in blocks(column):
            spans = word_spans(data, offsets)
            found = fragments(SpanHasher(data)(*spans[:2]), spans[2])
            length = found[2] - found[1]
            whole = (length >= LEAST_WORDS) & (length >= LEAST_PERIODS * found[3])
            parts.append(_answer(data, offsets, spans, found[:, whole]))
        yield pa.concat_arrays(parts) if parts else _answer(*_EMPTY)


_EMPTY = (np.zeros(0, np.uint8), np.zeros(1, np.int64), (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(1, np.int64)),
          np.zeros((4, 0), np.int64))


def _apply_runs(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Like ``_solve_texts``, with the runs given."""
    for column, runs in batches:
        parts = []
        for row, data, offsets in blocks(column):
            own = runs.slice(row, len(offsets) - 1)
            text = np.repeat(np.arange(len(own)), own.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, length, period = (own.flatten().field(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in range(3))
            parts.append(_answer(data, offsets, word_spans(data, offsets), np.stack([text, start, start + length, period])))
        yield pa.concat_arrays(parts) if parts else _answer(*_EMPTY)


def _tiles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The tiles of each text: octaves low to high, the first word, and the words as numbers."""
    for column in batches:
        out = []
        for _, data, offsets in blocks(column):
            starts, ends, at = word_spans(data, offsets)
            words = SpanHasher(data)(starts, ends)
            for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
                codes = np.unique(words[a:b], return_inverse=True)[1].astype(np.int32)
                octaves = [(0, SHARED_OCTAVES), *((k, k + 1) for k in range(SHARED_OCTAVES, (b - a).bit_length() - 2))]
                rows = []
                for low, high in octaves:
                    overlap = LEAST_PERIODS << (high - 1)
                    size = max(TILE_WORDS, 2 * overlap)
                    for first in range(0, max(1, b - a - overlap), size - overlap):
                        rows.append({"low": low, "high": high, "first": first, "words": codes[first:first + size]})
                out.append(rows)
        yield pa.array(out, pa.list_(pa.struct([("low", pa.int32()), ("high", pa.int32()), ("first", pa.int64()),
                                                ("words", pa.list_(pa.int32()))])))


def _solve_tiles(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    for lows, highs, words in batches:
        out = []
        for low, high, own in zip(lows.to_pylist(), highs.to_pylist(), words):
            codes = own.values.to_numpy().astype(np.uint64) + np.uint64(1)
            _, start, stop, period = fragments(codes, np.array([0, len(codes)]), low, high)
            out.append([{"start": a, "stop": b, "period": p} for a, b, p in zip(start.tolist(), stop.tolist(), period.tolist())])
        yield pa.array(out, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("period", pa.int64())])))


def stitched_runs(texts: DataFrame) -> DataFrame:
    """(key, runs) of texts (key, text) that have any, through tiles."""
    tiles = texts.select("key", F.explode(F.arrow_udf(
        _tiles, "array<struct<low: int, high: int, first: long, words: array<int>>>")("text")).alias("tile"))
    tiles = tiles.select("key", "tile.*").repartition("key", "low", "first")
    solve = F.arrow_udf(_solve_tiles, "array<struct<start: long, stop: long, period: long>>")
    found = tiles.select("key", "first", F.explode(solve("low", "high", "words")).alias("x"))
    found = found.select("key", "x.period", (F.col("first") + F.col("x.start")).alias("start"),
                         (F.col("first") + F.col("x.stop")).alias("stop"))
    before = W.partitionBy("key", "period").orderBy("start", "stop")
    upto = F.max("stop").over(before.rowsBetween(W.unboundedPreceding, -1))
    begins = F.coalesce(F.col("start") + F.col("period") > upto, F.lit(True)).cast("int")
    joined = (found.withColumn("begins", begins).withColumn("run", F.sum("begins").over(before))
              .groupBy("key", "period", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop")))
    least = F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period"))
    # a multiple of a period gives the same stretch again
    single = joined.where(F.col("stop") - F.col("start") >= least).groupBy("key", "start", "stop").agg(F.min("period").alias("period"))
    run = F.struct("start", (F.col("stop") - F.col("start")).alias("length"), "period")
    return single.groupBy("key").agg(F.sort_array(F.collect_list(run)).alias("runs"))


def find_runs(docs: DataFrame, long_text: int = LONG_TEXT) -> DataFrame:
    """Add n_words, runs and collapsed to ``docs``; columns of those names are replaced.

    ``runs`` has (start, length, period) of every maximal stretch of words with that
    smallest period, if it has 6 words and 4 periods or more; words count from 0.
    ``collapsed`` is the text, its words joined by one space, without the repeats of
    each run.  Words are runs without ASCII white space.  A null or empty text has
    no words and collapses to an empty text; repeated rows are treated alike.
    """
    answer = f"n long, runs {RUNS}, collapsed string"
    is_long = F.coalesce(F.octet_length("text") > long_text, F.lit(False))
    short = packed(docs.where(~is_long), text=F.col("text"))
    short = short.select("row", F.arrow_udf(_solve_texts, answer)("text").alias("found"))
    long = packed(docs.where(is_long), text=F.col("text"), key=F.sha2("text", 256))
    runs = stitched_runs(long.select("key", "text").dropDuplicates(["key"]))
    long = long.join(runs, "key", "left").select("row", F.arrow_udf(_apply_runs, answer)("text", "runs").alias("found"))
    return unpacked(short.union(long), docs.columns, n_words=F.col("found.n"), runs=F.col("found.runs"),
                    collapsed=F.col("found.collapsed"))

"""Token ids as compact binary shards: Re-Pair grammar compression with random access.

Documents are written in doc_id order.  Each shard holds the ids of some whole
documents: frequent pairs of neighbouring ids were replaced by new symbols, again
and again, and the pair behind each new symbol is a rule.  No pair spans two
documents, so each document has symbols of its own.  With the stored number of
ids that a rule stands for, any span of ids can be decoded without the rest.

A shard is one row of a Parquet table, written and committed by Spark:

=============  ===========  ==================================================
part, before   int, long    range of doc_ids, and ids before the shard in it
doc_ids        array<long>  documents of the shard, in order
n_symbols      array<int>   symbols of each document
n_tokens       array<int>   ids of each document
symbols        array<int>   ids, or ``first_rule + k`` for rule k
first_rule     int          smallest number that is no id
left, right    array<int>   the pair of each rule
sizes          array<int>   ids that each rule stands for
=============  ===========  ==================================================
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from clickforge.llm.wordhash import IS_WORD, SpanHasher, blocks, runs

SHARD_TOKENS = 1 << 20
BATCH_BYTES = 4 << 20
CACHED_WORDS = 1_500_000
# white space 0, other bytes 1, punctuation 2, Latin letters and digits 3; the tokenizer always parts 2 from 3
MARKS, SPACE = b'.,;:!?$%&#*"()', ~IS_WORD
LETTERS = np.array([chr(i).isalnum() and i < 128 for i in range(256)])
KINDS = np.select([SPACE, np.isin(np.arange(256), list(MARKS)), LETTERS], [0, 2, 3], 1).astype(np.int8)
# letters that are one character in either case
LATIN = [chr(i) for i in range(0x41, 0x250) if chr(i).isalpha() and len(chr(i).lower()) == 1 and i not in (0xAA, 0xBA)]
SIGNS = np.frombuffer("×÷".encode(), ">u2")  # not letters, though they lie among them
IS_LATIN = re.compile(f"[{''.join(LATIN)}]+").fullmatch
# byte-level tokenizers write bytes that do not print as the characters from U+0100 on
BYTE_CHARACTERS = np.arange(256, dtype="<u4")
BYTE_CHARACTERS[[*range(0x21), *range(0x7F, 0xA1), 0xAD]] = 0x100 + np.arange(68)
LEAST_COUNT = 24  # a pair found less often in a shard gets no rule
SHARD = ("part int, before long, doc_ids array<long>, n_symbols array<int>, n_tokens array<int>, symbols array<int>, "
         "first_rule int, left array<int>, right array<int>, sizes array<int>")


class WordEncoder:
    """Ids of whole texts from a tokenizer that joins nothing across white space, or letters with ``MARKS``.

    Runs of punctuation stay whole.

    Each distinct word is encoded once and remembered, up to ``CACHED_WORDS``.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.border = next((t.content for t in self.tokenizer.get_added_tokens_decoder().values() if t.special), None)
        probe = [a + b for a, b in zip(LATIN, LATIN[::-1])]
        self.direct = all(np.array_equal(a, b) for a, b in zip(self._encode(probe), self._encode_latin(probe)))
        self._forget()

    def _forget(self) -> None:
        """Empty the memory: sorted word hashes, and where in ``ids`` each word's ids lie."""
        self.keys, self.ids = np.zeros(0, np.uint64), np.zeros(0, np.int32)
        self.at, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int32)

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Encode many words in one call, with a special token between them to tell them apart."""
        if self.border is None or any(self.border in word for word in words):
            return [x.ids for x in self.tokenizer.encode_batch(words, add_special_tokens=False)]
        ids = self.tokenizer.encode(self.border.join(words), add_special_tokens=False).ids
        cuts = np.flatnonzero(np.array(ids) == self.tokenizer.token_to_id(self.border)).tolist()
        return [ids[a + 1:b] for a, b in zip([-1, *cuts], [*cuts, len(ids)])]

    def _encode_latin(self, words: list[str]) -> list[list[int]]:
        """Encode words of Latin letters with the tokenizer's model alone.

        Normalising and splitting only turn such a word to lower case and its bytes into
        the characters that stand for them; the constructor tests that on every letter.
        """
        tokenize = self.tokenizer.model.tokenize
        raw = np.frombuffer(" ".join(words).lower().encode(), np.uint8)
        spelt = BYTE_CHARACTERS[raw].tobytes().decode("utf-32-le").split(chr(BYTE_CHARACTERS[32]))
        return [[token.id for token in tokenize(word)] for word in spelt]

    def _learn(self, keys: np.ndarray, words: list[str]) -> None:
        latin = [self.direct and IS_LATIN(word) is not None for word in words]
        found: list = [None] * len(words)
        for encode, chosen in ((self._encode_latin, True), (self._encode, False)):
            rows = [i for i, flag in enumerate(latin) if flag is chosen]
            if rows:
                for i, ids in zip(rows, encode([words[i] for i in rows])):
                    found[i] = ids
        sizes = np.fromiter(map(len, found), np.int32, len(found))
        place = np.searchsorted(self.keys, keys)
        self.keys = np.insert(self.keys, place, keys)
        self.at = np.insert(self.at, place, len(self.ids) + np.cumsum(sizes, dtype=np.int64) - sizes)
        self.sizes = np.insert(self.sizes, place, sizes)
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int32)])

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and their offsets by text."""
        kind = KINDS[data]
        pairs = data[:-1].astype(np.uint16) << np.uint16(8) | data[1:]
        letters = np.flatnonzero((pairs >= 0xC380) & (pairs < 0xCA00) & ~np.isin(pairs, SIGNS))  # U+00C0 to U+024F
        kind[letters] = kind[letters + 1] = 3
        begins = np.ones(len(data), bool)
        begins[1:] = (kind[1:] > 0) != (kind[:-1] > 0)
        begins[1:] |= kind[1:] + kind[:-1] == 5
        begins[offsets[offsets < len(data)]] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        solid = kind[starts] > 0
        starts, ends = starts[solid], ends[solid]
        keys, example, word = np.unique(SpanHasher(data)(starts, ends), return_index=True, return_inverse=True)
        if len(self.keys) > CACHED_WORDS:
            self._forget()
        new = np.flatnonzero(~np.isin(keys, self.keys, assume_unique=True))
        if len(new):
            raw, first = data.tobytes(), example[new]
            self._learn(keys[new], [raw[a:b].decode() for a, b in zip(starts[first].tolist(), ends[first].tolist())])
        known = np.searchsorted(self.keys, keys)[word]
        sizes = self.sizes[known]
        total = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
        return runs(self.ids, self.at[known], sizes), total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return WordEncoder(tokenizer)


def compress(ids: np.ndarray, ends: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs until none is left.

    ``ends`` marks each document's last id.  Returns the symbols, their marks,
    and the rules as rows (left, right).  A round replaces all frequent pairs at
    once; where two of them overlap, the first one of a chain wins.
    """
    symbols, rules, newest = ids.astype(np.int32), np.zeros((0, 2), np.int64), 0
    while True:
        # only pairs with a symbol of the last round can have become frequent since
        open_ = ~ends[:-1]
        if newest:
            fresh = symbols >= newest
            open_ &= fresh[:-1] | fresh[1:]
        open_ = np.flatnonzero(open_)
        pairs = symbols[open_].astype(np.int64) << 32 | symbols[open_ + 1]
        # coarse counts first, so that few pairs need sorting
        coarse = (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(46)).view(np.int64)
        often = np.flatnonzero((np.bincount(coarse, minlength=1 << 18) >= LEAST_COUNT)[coarse])
        pairs = pairs[often]
        order = np.argsort(pairs)
        ordered = pairs[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        counts = np.diff(first, append=len(ordered))
        codes = ordered[first[counts >= LEAST_COUNT]]
        if not len(codes):
            break
        kept = np.repeat(counts >= LEAST_COUNT, counts)
        hit, place = np.zeros(len(symbols) - 1, bool), np.zeros(len(symbols) - 1, np.int32)
        found = open_[often[order[kept]]]
        hit[found], place[found] = True, np.repeat(np.arange(len(codes)), counts[counts >= LEAST_COUNT])
        newest = first_rule + len(rules)
        # in a chain of overlapping hits every second one is replaced
        hits = np.flatnonzero(hit)
        index = np.arange(len(hits))
        chain_start = np.maximum.accumulate(np.where(np.diff(hits, prepend=-2) > 1, index, 0))
        hits = hits[(index - chain_start) % 2 == 0]
        count = np.bincount(place[hits], minlength=len(codes))
        used = np.flatnonzero(count)
        symbols[hits] = first_rule + len(rules) + (np.cumsum(count > 0) - 1)[place[hits]]
        rules = np.concatenate([rules, np.stack([codes[used] >> 32, codes[used] & 0xFFFFFFFF], 1)])
        keep = np.ones(len(symbols), bool)
        keep[hits + 1] = False
        ends = ends.copy()
        ends[hits] = ends[hits + 1]
        symbols, ends = symbols[keep], ends[keep]
    return symbols, ends, rules


def rule_sizes(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """Ids that each rule stands for; a rule's parts are ids or earlier rules."""
    sizes = np.ones(len(rules), np.int64)
    while True:
        parts = np.where(rules >= first_rule, sizes[np.maximum(rules - first_rule, 0)], 1) if len(rules) else rules
        if (parts.sum(axis=1) == sizes).all():
            return sizes
        sizes = parts.sum(axis=1)


def expand(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind some symbols of a shard."""
    while (rule := symbols >= first_rule).any():
        at = np.cumsum(1 + rule) - 1 - rule
        out = np.empty(len(symbols) + int(rule.sum()), symbols.dtype)
        out[at] = symbols
        out[at[rule]] = left[symbols[rule] - first_rule]
        out[at[rule] + 1] = right[symbols[rule] - first_rule]
        symbols = out
    return symbols


def read_span(shard: dict, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of one shard row, decoding only the symbols that cover them."""
    symbols, first = np.asarray(shard["symbols"]), shard["first_rule"]
    sizes = np.ones(len(symbols), np.int64)
    sizes[symbols >= first] = np.asarray(shard["sizes"])[symbols[symbols >= first] - first]
    ends = np.cumsum(sizes)
    a, b = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop) + 1
    ids = expand(symbols[a:b], np.asarray(shard["left"]), np.asarray(shard["right"]), first)
    skipped = start - (ends[a - 1] if a else 0)
    return ids[skipped:skipped + stop - start]


def _shard(part: int, before: int, doc_ids: list[pa.Array], ids: np.ndarray, n_tokens: np.ndarray,
           first_rule: int) -> pa.RecordBatch:
    ends = np.zeros(len(ids), bool)
    ends[np.cumsum(n_tokens) - 1] = True
    symbols, ends, rules = compress(ids, ends, first_rule)
    row = {"doc_ids": pa.concat_arrays(doc_ids), "n_symbols": np.diff(np.flatnonzero(ends), prepend=-1),
           "n_tokens": n_tokens, "symbols": symbols, "left": rules[:, 0], "right": rules[:, 1],
           "sizes": rule_sizes(rules, first_rule)}
    lists = {name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()),
                                            x if name == "doc_ids" else pa.array(x.astype(np.int32)))
             for name, x in row.items()}
    lists |= {"part": pa.array([part], pa.int32()), "before": pa.array([before], pa.int64()),
              "first_rule": pa.array([first_rule], pa.int32())}
    return pa.RecordBatch.from_arrays([lists[c.split()[0]] for c in SHARD.split(", ")],
                                      [c.split()[0] for c in SHARD.split(", ")])


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = 1) -> None:
    """Encode every text, add ``end_id``, and write shards in ascending doc_id order to ``path``.

    ``tokenizer`` is the JSON text of a tokenizer that splits as ``WordEncoder``
    expects.  A null text is empty and has the end id alone; rows without a doc_id come first.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        first_rule = max(encoder.tokenizer.get_vocab_size(), end_id + 1)
        part, before = TaskContext.get().partitionId(), 0
        doc_ids, parts, sizes, held = [], [], [], 0
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text"), BATCH_BYTES):
                ids, at = encoder(data, offsets)
                doc_ids.append(batch.column("doc_id").slice(row, len(at) - 1))
                parts.append(np.insert(ids, at[1:], end_id))
                sizes.append(np.diff(at) + 1)
                held += len(parts[-1])
                if held >= SHARD_TOKENS:
                    yield _shard(part, before, doc_ids, np.concatenate(parts), np.concatenate(sizes), first_rule)
                    before += held
                    doc_ids, parts, sizes, held = [], [], [], 0
        if held:
            yield _shard(part, before, doc_ids, np.concatenate(parts), np.concatenate(sizes), first_rule)

    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(write, SHARD).write.parquet(path))


def _decoded(spark: SparkSession, path: str, answer: Callable[[np.ndarray, np.ndarray], pa.Array], name: str,
             kind: str) -> DataFrame:
    """(doc_id, start, n_tokens, name): ``answer`` makes the last column from a shard's ids and their offsets."""
    shards = spark.read.schema(SHARD).parquet(path)
    # one row for each range of the write
    totals = shards.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n))
                                        .alias("n"))
    offsets = totals.select("part", (F.sum("n").over(W.orderBy("part")) - F.col("n")).alias("offset"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = {name: batch.column(name)[row] for name in batch.schema.names}
                array = {name: shard[name].values.to_numpy() for name in ("symbols", "left", "right", "n_tokens")}
                ids = expand(array["symbols"], array["left"], array["right"], shard["first_rule"].as_py())
                at = np.concatenate([[0], np.cumsum(array["n_tokens"], dtype=np.int64)])
                start = at[:-1] + shard["before"].as_py() + shard["offset"].as_py()
                yield pa.RecordBatch.from_arrays(
                    [shard["doc_ids"].values, pa.array(start), pa.array(np.diff(at)), answer(ids, at)],
                    ["doc_id", "start", "n_tokens", name])

    schema = f"doc_id long, start long, n_tokens long, {name} {kind}"
    return shards.join(F.broadcast(offsets), "part").mapInArrow(read, schema)


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document; start counts the ids of all documents before it."""
    return _decoded(spark, path, lambda ids, at: pa.ListArray.from_arrays(at.astype(np.int32), ids), "ids", "array<int>")


def shard_checksums(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32): like ``read_token_shards``, with a checksum in place of the ids.

    The unsigned CRC-32 is that of a document's ids as little-endian 32-bit numbers.
    """
    def checksums(ids: np.ndarray, at: np.ndarray) -> pa.Array:
        raw = memoryview(ids.astype("<u4").tobytes())
        return pa.array([zlib.crc32(raw[4 * a:4 * b]) for a, b in zip(at.tolist(), at[1:].tolist())], pa.int64())

    return _decoded(spark, path, checksums, "ids_crc32", "long")

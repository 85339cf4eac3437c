"""Toxicity by nearest labelled examples: exact TF-IDF cosine over a block-max inverted index.

Terms are words and the beginnings of words, which also catch inflected and
compound forms.  Every term of the examples is indexed.  Its weight is TF-IDF times
a factor below 1 for how clearly its frequency differs between toxic and other
examples, so that insults count for more than subject matter.

Like examples lie in the same block.  The few terms that many examples share are
kept as one row of weights per block, with the largest of them; the others have
posting lists.  A text first adds up its posting lists.  With the largest weights
these give each block's highest possible cosine, and blocks that cannot hold one of
the nearest are never opened, so the result equals a full search.  The neighbours
vote with weights by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.columns import packed, unpacked
from clickforge.llm.labelled import labelled_sample
from clickforge.llm.wordhash import LOWER, SpanHasher, blocks, runs, word_spans

EXAMPLES = 3000  # labelled documents of each kind that the index holds at most
NEIGHBOURS = 15
BEGINNINGS = (3, 4, 5, 6, 8)  # bytes
CLEAR = 0.02  # likelihood ratio, per example of the rarer label, at which a term has half its TF-IDF weight
COMMON = 16  # a term in more than one of so many examples is looked up by block
BLOCK = 64
QUERIES = 64  # texts compared at a time
POSTINGS = 1 << 18  # entries of posting lists added up at a time, unless a single text has more
ROUNDING = 1e-5  # cosines closer than this are ties
DIRECTIONS = 32  # random ones, along which like examples are brought together
LETTERS = np.zeros(256, bool)
LETTERS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) of every occurrence."""
    data = LOWER[data]
    starts, ends, by_text = word_spans(data, offsets, LETTERS)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(by_text))
    hasher = SpanHasher(data)
    owners, found = [owner], [hasher(starts, ends) ^ np.uint64(1)]  # a whole word is another term than a beginning
    for length in BEGINNINGS:
        longer = np.flatnonzero(ends - starts > length)
        owners.append(owner[longer])
        found.append(hasher(starts[longer], starts[longer] + length))
    return np.concatenate(owners), np.concatenate(found)


class ExampleIndex:
    """Block-max inverted index over labelled examples.

    ``counts`` are the numbers of labels 0 and 1 among all labelled documents;
    votes are weighted so that the examples stand for them.
    """

    def __init__(self, texts: pa.Array, doc_ids: np.ndarray, labels: np.ndarray, counts: np.ndarray):
        owners, values, counted = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)], [np.zeros(0, np.float32)]
        for row, data, offsets in blocks(texts):
            owner, value = terms(data, offsets)
            order = np.lexsort((value, owner))
            owner, value = owner[order], value[order]
            new = np.flatnonzero((np.diff(value, prepend=value[:1] ^ np.uint64(1)) != 0)
                                 | (np.diff(owner, prepend=-1) != 0))
            owners.append((owner[new] + row).astype(np.int32))
            values.append(value[new])
            counted.append((1 + np.log(np.diff(new, append=len(value)))).astype(np.float32))
        owner, value, weight = np.concatenate(owners), np.concatenate(values), np.concatenate(counted)
        del owners, values, counted
        order = np.argsort(value, kind="stable")
        owner, value, weight = owner[order], value[order], weight[order]
        del order
        begin = np.flatnonzero(np.diff(value, prepend=value[:1] ^ np.uint64(1)))
        found = np.diff(begin, append=len(value))
        self._keep_terms(value[begin])
        total = np.maximum(1, np.bincount(labels, minlength=2))
        toxic = np.add.reduceat(labels[owner], begin) if len(begin) else begin
        ratio = np.maximum(0, _likelihood_ratio(found - toxic, toxic, *total))
        clear = max(1, CLEAR * total.min())
        self.value = np.log((1 + len(labels)) / (1 + found)) * ratio**2 / (ratio**2 + clear**2)
        self.labels, self.doc_ids, self.weight = labels, doc_ids, counts / total
        weight *= np.repeat(self.value, found)
        norm = np.sqrt(np.bincount(owner, weight**2, len(labels)))
        weight /= np.where(norm > 0, norm, 1)[owner]
        # what the examples without any weighty term say about such texts
        bare = np.bincount(labels[norm == 0], minlength=2) * self.weight
        self.bare = float((bare[1] + 0.01) / (bare.sum() + 1))
        self._build(owner, found, weight)

    def _keep_terms(self, hashes: np.ndarray) -> None:
        """Sorted term hashes, and where those with the same first bits start."""
        self.terms = hashes
        self.shift = np.uint64(64 - max(1, len(hashes)).bit_length())
        firsts = np.arange((1 << 64 - int(self.shift)) + 1)
        self.starts = np.searchsorted((hashes >> self.shift).astype(np.int64), firsts).astype(np.int32)

    def _positions(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``values`` are terms of the index, and their positions in it."""
        first = (values >> self.shift).astype(np.int64)
        at, end = self.starts[first], self.starts[first + 1]
        place = np.full(len(values), -1, np.int32)
        open_ = np.flatnonzero(at < end)
        while len(open_):
            hit = self.terms[at[open_]] == values[open_]
            place[open_[hit]] = at[open_[hit]]
            open_ = open_[~hit]
            at[open_] += 1
            open_ = open_[at[open_] < end[open_]]
        known = np.flatnonzero(place >= 0)
        return known, place[known].astype(np.int64)

    def _build(self, owner: np.ndarray, found: np.ndarray, weight: np.ndarray) -> None:
        n_examples = len(self.labels)
        self.n_blocks = n_examples // BLOCK + 1
        signs = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (DIRECTIONS, len(found)))
        points = np.stack([np.bincount(owner, weight * np.repeat(row, found), n_examples) for row in signs], axis=1)
        self.example = np.concatenate([_alike(points, np.arange(n_examples)),
                                       np.zeros(self.n_blocks * BLOCK - n_examples, int)])
        slot = np.empty(n_examples, np.int32)
        slot[self.example[:n_examples]] = np.arange(n_examples)
        slot = slot[owner]
        common = found > max(1, n_examples // COMMON)
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        listed = np.repeat(~common, found)
        self.slot, self.listed = slot[listed], weight[listed]
        self.list_at = np.concatenate([[0], np.cumsum(np.where(common, 0, found))])
        # the common terms' weights in a block side by side, so that many texts can look them up together
        self.postings = np.zeros((self.n_blocks, int(common.sum()), BLOCK), np.float32)
        column = np.repeat(self.column, found)[~listed]
        self.postings[slot[~listed] // BLOCK, column, slot[~listed] % BLOCK] = weight[~listed]
        self.most = self.postings.max(axis=2).T.copy()

    def vectors(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """(text, term, weight) of unit-length vectors, by text; terms that no example has are left out."""
        owner, value = terms(data, offsets)
        known, term = self._positions(value)
        key, count = np.unique(owner[known] * max(1, len(self.terms)) + term, return_counts=True)
        owner, term = np.divmod(key, max(1, len(self.terms)))
        weight = (1 + np.log(count)) * self.value[term]
        owner, term, weight = owner[weight > 0], term[weight > 0], weight[weight > 0]
        return owner, term, weight / np.sqrt(np.bincount(owner, weight**2, len(offsets) - 1))[owner]

    def nearest(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray,
                n_rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(row, example, cosine) of the ``NEIGHBOURS`` examples nearest to each of ``n_rows`` vectors.

        Earlier examples come first in a tie.  Every row opens its most promising
        block, and then each block that could hold an example nearer than those found.
        """
        cosine = self._add_lists(row, term, weight, n_rows).reshape(n_rows, self.n_blocks, BLOCK)
        column = self.column[term]
        queries = np.zeros((n_rows, self.postings.shape[1]), np.float32)
        queries[row[column >= 0], column[column >= 0]] = weight[column >= 0]
        bound = cosine.max(axis=2) + queries @ self.most
        first = bound.argmax(axis=1)
        opened = first[:, None] == np.arange(self.n_blocks)
        self._open(queries, opened, cosine)
        least = np.partition(cosine.reshape(n_rows, -1), -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        self._open(queries, (bound > 0) & (bound >= least[:, None] - ROUNDING) & ~opened, cosine)
        cosine = cosine.reshape(n_rows, -1)
        least = np.partition(cosine, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS]
        query, slot = np.nonzero((cosine > 0) & (cosine >= least[:, None] - ROUNDING))
        found, example = cosine[query, slot].astype(float), self.example[slot]
        order = np.lexsort((example, -np.round(found / ROUNDING), query))
        query, example, found = query[order], example[order], found[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return tuple(column[place < NEIGHBOURS] for column in (query, example, found))

    def _add_lists(self, row: np.ndarray, term: np.ndarray, weight: np.ndarray, n_rows: int) -> np.ndarray:
        """What the posting lists add to the cosine of every row with every example, a few rows at a time."""
        cosine = np.zeros((n_rows, len(self.example)), np.float32)
        begin, sizes = self.list_at[term], self.list_at[term + 1] - self.list_at[term]
        total = np.cumsum(np.bincount(row, sizes, n_rows))
        start = 0
        while start < n_rows:
            before = total[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(total, before + POSTINGS, "right")))
            own = slice(*np.searchsorted(row, [start, end]))
            place = np.repeat((row[own] - start) * len(self.example), sizes[own]) + runs(self.slot, begin[own], sizes[own])
            added = np.repeat(weight[own], sizes[own]) * runs(self.listed, begin[own], sizes[own])
            cosine[start:end] = np.bincount(place, added, (end - start) * len(self.example)).reshape(end - start, -1)
            start = end
        return cosine

    def _open(self, queries: np.ndarray, wanted: np.ndarray, cosine: np.ndarray) -> None:
        for block in np.flatnonzero(wanted.any(axis=0)):
            rows = np.flatnonzero(wanted[:, block])
            cosine[rows, block] += queries[rows] @ self.postings[block]

    def score(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, list[list[int]]]:
        """Toxicity of each text (0 to 1), and the doc_ids of the examples behind it."""
        owner, term, weight = self.vectors(data, offsets)
        scores, evidence = np.full(len(offsets) - 1, self.bare), [[] for _ in range(len(offsets) - 1)]
        texts, row = np.unique(owner, return_inverse=True)
        for start in range(0, len(texts), QUERIES):
            own = slice(*np.searchsorted(row, [start, start + QUERIES]))
            n_rows = min(QUERIES, len(texts) - start)
            query, example, cosine = self.nearest(row[own] - start, term[own], weight[own], n_rows)
            votes = cosine * self.weight[self.labels[example]]
            total = np.bincount(query, votes, n_rows)
            toxic = np.bincount(query, votes * self.labels[example], n_rows)
            found = np.flatnonzero(total)
            scores[texts[start + found]] = toxic[found] / total[found]
            cuts = np.searchsorted(query, np.arange(n_rows + 1)).tolist()
            doc_ids = self.doc_ids[example].tolist()
            for text, a, b in zip(texts[start:start + QUERIES].tolist(), cuts, cuts[1:]):
                evidence[text] = doc_ids[a:b]
        return scores, evidence


def _alike(points: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """``rows`` in an order that puts like points in the same block: halves along the direction of most variance."""
    if len(rows) <= BLOCK:
        return rows
    own = points[rows] - points[rows].mean(axis=0)
    rows = rows[np.argsort(own @ np.linalg.eigh(own.T @ own)[1][:, -1], kind="stable")]
    half = (len(rows) // BLOCK + 1) // 2 * BLOCK
    return np.concatenate([_alike(points, rows[:half]), _alike(points, rows[half:])])


def _likelihood_ratio(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """Dunning's log-likelihood ratio of a term's document counts against one rate for both kinds."""
    def part(k, n, rate):
        return k * np.log(np.maximum(rate, 1e-12)) + (n - k) * np.log(np.maximum(1 - rate, 1e-12))

    rate = (clean + toxic) / (n_clean + n_toxic)
    return 2 * (part(clean, n_clean, clean / n_clean) + part(toxic, n_toxic, toxic / n_toxic)
                - part(clean, n_clean, rate) - part(toxic, n_toxic, rate))


def fit_toxicity(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> ExampleIndex:
    """Index at most ``examples`` documents of each label; ``labels`` has doc_id and label (1 for toxic)."""
    sample, counts = labelled_sample(docs, labels, examples)
    return ExampleIndex(sample["text"].combine_chunks(), sample["doc_id"].to_numpy(), sample["label"].to_numpy(), counts)


def score_toxicity(docs: DataFrame, index: ExampleIndex) -> DataFrame:
    """Add toxicity (0 to 1) and toxic_evidence (doc_ids of the nearest examples) to ``docs``.

    A text that shares no weighty term with any example, such as an empty or null
    one, gets the rate of toxic documents among examples of that kind, or nearly 0
    if there are none, as without labels.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            scores, evidence = [], []
            for _, data, offsets in blocks(column):
                score, found = shared.value.score(data, offsets)
                scores.append(score)
                evidence += found
            yield pa.StructArray.from_arrays(
                [pa.array(np.concatenate([*scores, np.zeros(0)])), pa.array(evidence, pa.list_(pa.int64()))],
                ["score", "evidence"])

    found = F.arrow_udf(run, "score double, evidence array<long>")(F.col("text"))
    return unpacked(packed(docs, found=found), docs.columns, toxicity=F.col("found.score"),
                    toxic_evidence=F.col("found.evidence"))

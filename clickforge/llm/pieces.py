"""SentencePiece encoding and decoding: a batched Viterbi search over distinct words.

The texts of a batch are cut wherever two neighbouring bytes stand together in no
piece, such as before a space, and each distinct word is encoded once.  Words of equal length advance
together, one character a step: the hashes of all substrings that end there
probe the sorted keys of the vocabulary, and the best piece is stored as the way
back.  In a unigram model the best path has the highest sum of scores.  In a BPE
model it is the one path on which no two neighbouring pieces would have been
merged differently, so the ids are those that the merges lead to.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickforge.llm.columns import packed, unpacked
from clickforge.llm.wordhash import SpanHasher, blocks, runs, text_array

SPACE = "▁"
_BASE = np.uint64(0x9E3779B97F4A7C15)
_HINT_SHIFT = np.uint64(42)
BATCH_BYTES = 1 << 20  # of text encoded at a time; the arrays for it take many times as much
CACHED_WORDS = 120_000


def _key(text: str) -> int:
    value = 0
    for char in text:
        value = (value * int(_BASE) + ord(char) + 1) % 2**64
    return value


class Vocabulary:
    """A SentencePiece model as arrays: piece keys, scores, and for BPE how pieces were merged."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        kinds = type(proto.pieces[0])
        rule = proto.normalizer_spec
        if rule.precompiled_charsmap or rule.remove_extra_whitespaces or not proto.trainer_spec.byte_fallback:
            raise ValueError("only models that keep every character (identity normaliser, byte fallback) are supported")
        self.prefix = rule.add_dummy_prefix
        self.merges = proto.trainer_spec.model_type == 2
        self.pieces = [p.piece for p in proto.pieces]
        self.special = np.array([p.type in (kinds.CONTROL, kinds.UNKNOWN) for p in proto.pieces])
        normal = [i for i, p in enumerate(proto.pieces) if p.type in (kinds.NORMAL, kinds.USER_DEFINED)]
        self.bytes = np.zeros(256, np.int32)
        for i, piece in enumerate(proto.pieces):
            if piece.type == kinds.BYTE:
                self.bytes[int(piece.piece[1:-1], 16)] = i
        keys = np.array([_key(self.pieces[i]) for i in normal], np.uint64)
        order = np.argsort(keys)
        self.keys, self.ids = keys[order], np.array(normal, np.int32)[order]
        self.longest = max(len(self.pieces[i]) for i in normal)
        # two bytes that stand side by side in no piece always belong to two pieces
        self.inside = np.zeros((256, 256), bool)
        self.inside[:, 0x80:0xC0] = True
        for i in normal:
            raw = np.frombuffer(self.pieces[i].replace(SPACE, " ").encode(), np.uint8)
            self.inside[raw[:-1], raw[1:]] = True
        self.powers = np.array([pow(int(_BASE), size, 2**64) for size in range(self.longest + 1)], np.uint64)
        self.likely = np.zeros(2**22, bool)  # spares most substrings the search
        self.likely[self.keys >> _HINT_SHIFT] = True
        texts = [b"" if self.special[i] else piece.replace(SPACE, " ").encode() for i, piece in enumerate(self.pieces)]
        for value, i in enumerate(self.bytes):
            texts[i] = bytes([value])
        self.text_sizes = np.array([len(text) for text in texts])
        self.text_starts = np.cumsum(self.text_sizes) - self.text_sizes
        self.text_bytes = np.frombuffer(b"".join(texts), np.uint8)
        # one more id stands for any character outside the vocabulary
        self.unknown = len(self.pieces)
        self.scores = np.array([p.score for p in proto.pieces] + [0.0])
        self.scores[-1] = self.scores[normal].min() - 10
        if self.merges:
            self._learn_merges(normal)

    def _learn_merges(self, normal: list[int]) -> None:
        """Rank of each piece, its two parts, and the rank at which any two pieces join."""
        self.number = {self.pieces[i]: i for i in normal}
        place = sorted((i for i in normal if len(self.pieces[i]) > 1), key=lambda i: (-self.scores[i], i))
        self.rank = np.full(self.unknown + 1, -1)
        self.rank[place] = np.arange(len(place))
        self.left, self.right = np.arange(self.unknown + 1), np.arange(self.unknown + 1)
        pairs = []
        for i in place:
            piece = self.pieces[i]
            halves = [(self.number.get(piece[:k]), self.number.get(piece[k:])) for k in range(1, len(piece))]
            pairs += [(a * (self.unknown + 1) + b, self.rank[i]) for a, b in halves
                      if a is not None and b is not None]
            parts = self.merge(piece, self.rank[i])
            if len(parts) == 2:
                self.left[i], self.right[i] = parts
        self.pairs, self.joined = (np.array(column) for column in zip(*sorted(pairs)))

    def merge(self, text: str, below: int) -> list[int]:
        """Pieces of a short text when only pieces ranked before ``below`` are merged, the best first."""
        parts = list(text)
        while True:
            found = [(-self.scores[i], k) for k in range(len(parts) - 1)
                     if (i := self.number.get(parts[k] + parts[k + 1])) is not None and self.rank[i] < below]
            if not found:
                return [self.number.get(part, self.unknown) for part in parts]
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def stays_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves the border between two pieces, undoing their merges from the last to the first."""
        apart = np.ones(len(left), bool)
        rows, limit = np.arange(len(left)), np.full(len(left), np.iinfo(np.int64).max)
        while len(rows):
            code = left * (self.unknown + 1) + right
            at = np.minimum(np.searchsorted(self.pairs, code), len(self.pairs) - 1)
            joins = (self.pairs[at] == code) & (self.joined[at] < limit)
            apart[rows[joins]] = False
            rank_left, rank_right = self.rank[left], self.rank[right]
            go = ~joins & ((rank_left >= 0) | (rank_right >= 0))
            rows, left, right, rank_left, rank_right = (x[go] for x in (rows, left, right, rank_left, rank_right))
            undo = rank_left > rank_right
            limit = np.where(undo, rank_left, rank_right + 1)
            left, right = np.where(undo, self.right[left], left), np.where(undo, right, self.left[right])
        return apart

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of words that begin with any number of marked spaces.

        In a BPE model the pieces for runs of spaces are the last to be merged,
        longest first, after a word has taken the space before it.
        """
        spaces = [len(word) - len(word.lstrip(SPACE)) for word in words] if self.merges else [0] * len(words)
        found = self._encode_words([word[max(0, n - 1):] for word, n in zip(words, spaces)])
        for i in (i for i, n in enumerate(spaces) if n > 1):
            alone = found[i][0] == self.number[SPACE]
            count, head = spaces[i] - (not alone), []
            while count:
                size = next(k for k in range(min(count, self.longest), 0, -1) if SPACE * k in self.number)
                head.append(self.number[SPACE * size])
                count -= size
            found[i] = np.concatenate([head, found[i][1 if alone else 0:]]).astype(np.int32)
        return found

    def _encode_words(self, words: list[str]) -> list[np.ndarray]:
        out: list = [None] * len(words)
        lengths = np.array([len(word) for word in words])
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if not len(rows) or not lengths[rows[0]]:
                continue
            length = int(lengths[rows[0]])
            step = max(1, 200_000 // length)
            for part in (rows[i:i + step] for i in range(0, len(rows), step)):
                chars = np.frombuffer("".join(words[i] for i in part).encode("utf-32-le"), np.uint32)
                for i, ids in zip(part, self._viterbi(chars.reshape(len(part), length))):
                    out[i] = ids
        empty = np.zeros(0, np.int32)
        return [empty if ids is None else ids for ids in out]

    def _viterbi(self, chars: np.ndarray) -> list[np.ndarray]:
        n, length = chars.shape
        prefix = np.zeros((length + 1, n), np.uint64)
        for i in range(length):
            prefix[i + 1] = prefix[i] * _BASE + chars[:, i] + np.uint64(1)
        best, piece = np.full((length + 1, n), -np.inf), np.full((length + 1, n), -1, np.int64)
        back = np.zeros((length + 1, n), np.int32)
        best[0] = 0
        for end in range(1, length + 1):
            for size in range(min(end, self.longest), 0, -1):
                start = end - size
                keys = prefix[end] - prefix[start] * self.powers[size]
                rows = np.flatnonzero(self.likely[keys >> _HINT_SHIFT]) if size > 1 else np.arange(n)
                if self.merges:  # only one piece fits, so the others need no look once it is found
                    rows = rows[piece[end, rows] < 0]
                keys = keys[rows]
                at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
                found = self.keys[at] == keys
                ids = np.where(found, self.ids[at], self.unknown)
                if size > 1:
                    rows, ids = rows[found], ids[found]
                else:  # an ASCII character that is no piece is a byte piece
                    ascii_ = ~found & (chars[rows, start] < 128)
                    ids[ascii_] = self.bytes[chars[rows[ascii_], start]]
                if self.merges:
                    fits = self.stays_apart(piece[start, rows], ids) if start else np.ones(len(rows), bool)
                    total = np.where(fits, 0.0, -np.inf)
                else:
                    total = best[start, rows] + self.scores[ids]
                better = total > best[end, rows]
                rows, ids = rows[better], ids[better]
                best[end, rows], piece[end, rows], back[end, rows] = total[better], ids, start
        # walk back from the end of all words together
        place, taken = np.full(n, length), []
        while (open_ := place > 0).any():
            rows = np.flatnonzero(open_)
            taken.append((rows, place[rows], piece[place[rows], rows]))
            place[rows] = back[place[rows], rows]
        rows, ends, ids = (np.concatenate(column) for column in zip(*taken))
        order = np.lexsort((ends, rows))
        rows, ends, ids = rows[order], ends[order], ids[order]
        bounds = np.searchsorted(rows, np.arange(n + 1)).tolist()
        out = [ids[a:b] for a, b in zip(bounds, bounds[1:])]
        for row in np.unique(rows[ids == self.unknown]).tolist():
            out[row] = np.concatenate([
                self.bytes[list(chr(chars[row, end - 1]).encode())] if i == self.unknown else [i]
                for i, end in zip(out[row], ends[bounds[row]:bounds[row + 1]])])
        return out


class Encoder:
    """Encode whole texts, keeping the ids of words met before (up to ``CACHED_WORDS``)."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known: dict[int, np.ndarray] = {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, and their offsets by text."""
        begins = np.ones(len(data), bool)
        begins[1:] = ~self.vocabulary.inside[data[:-1], data[1:]]
        heads = np.unique(offsets[:-1][np.diff(offsets) > 0])
        begins[heads] = True
        starts = np.flatnonzero(begins)
        ends = np.append(starts[1:], len(data))
        hashes = SpanHasher(data)(starts, ends)
        first = np.searchsorted(starts, heads)
        if self.vocabulary.prefix:  # a text begins as if after a space
            hashes[first] ^= np.uint64(0xA5A5A5A5A5A5A5A5)
        keys, example, word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        ids = [self.known.get(key) for key in keys.tolist()]
        new = [i for i, found in enumerate(ids) if found is None]
        headed = np.isin(example, first) & self.vocabulary.prefix
        raw = data.tobytes()
        texts = [(SPACE if headed[i] else "") + raw[starts[example[i]]:ends[example[i]]].decode().replace(" ", SPACE)
                 for i in new]
        for i, found in zip(new, self.vocabulary.encode_words(texts)):
            ids[i] = self.known[int(keys[i])] = found
        sizes = np.array([len(x) for x in ids], np.int64)
        flat = np.concatenate([*ids, np.zeros(0, np.int32)]).astype(np.int32)
        at = np.cumsum(sizes) - sizes
        total = np.concatenate([[0], np.cumsum(sizes[word])])
        return runs(flat, at[word], sizes[word]), total[np.searchsorted(starts, offsets)]


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> Encoder:
    """One encoder for each Python worker, which keeps its words from task to task."""
    return Encoder(Vocabulary(model))


def encode_array(column: pa.Array, encoder: Encoder) -> pa.ListArray:
    """Piece ids of each text; a null text has none."""
    # the SentencePiece library also takes the space mark itself for a space
    column = pc.replace_substring(column, SPACE, " ")
    parts, sizes = [np.zeros(0, np.int32)], [np.zeros(1, np.int64)]
    for _, data, offsets in blocks(column, BATCH_BYTES):
        ids, at = encoder(data, offsets)
        parts.append(ids)
        sizes.append(np.diff(at))
    return pa.ListArray.from_arrays(np.cumsum(np.concatenate(sizes)).astype(np.int32), np.concatenate(parts))


def decode_array(column: pa.ListArray, vocabulary: Vocabulary) -> pa.Array:
    """The text of each list of piece ids."""
    offsets = np.concatenate([[0], np.cumsum(pc.fill_null(pc.list_value_length(column), 0).to_numpy())])
    pieces, parts = column.flatten().to_numpy(), [pa.array([], pa.string())]
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + BATCH_BYTES // 4, "right")) - 1)
        ids = pieces[offsets[row]:offsets[end]]
        sizes = vocabulary.text_sizes[ids]
        data = runs(vocabulary.text_bytes, vocabulary.text_starts[ids], sizes)
        at = np.concatenate([[0], np.cumsum(sizes)])[offsets[row:end + 1] - offsets[row]]
        if vocabulary.prefix:  # take out the space that a text begins with
            full = at[:-1][np.diff(at) > 0]
            gone = full[data[full] == 32]
            data, at = np.delete(data, gone), at - np.searchsorted(gone, at)
        parts.append(text_array(data, at).cast(pa.string()))
        row = end
    return pa.concat_arrays(parts)


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of a text (array<int>), as the SentencePiece library gives them; a null text has none."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (encode_array(column, _encoder(model)) for column in batches)

    return F.arrow_udf(run, "array<int>")(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for; null or no ids give an empty text, control pieces nothing."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (decode_array(column, _encoder(model).vocabulary) for column in batches)

    return F.arrow_udf(run, "string")(ids)


def encode_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Add the columns piece_ids and decoded to ``docs``; columns of those names are replaced.

    ``decoded`` is made from piece_ids, and equals the text but for space marks,
    which become spaces.  A null text has no ids and decodes to an empty text.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in batches:
            # a few texts at a time, since ids take more room than text
            for row, _, offsets in blocks(column, BATCH_BYTES):
                ids = encode_array(column.slice(row, len(offsets) - 1), _encoder(model))
                yield pa.StructArray.from_arrays([ids, decode_array(ids, _encoder(model).vocabulary)], ["ids", "decoded"])

    found = F.arrow_udf(run, "ids array<int>, decoded string")(F.col("text"))
    return unpacked(packed(docs, found=found), docs.columns, piece_ids=F.col("found.ids"), decoded=F.col("found.decoded"))

"""Byte-level BPE by dynamic programming over prefixes.

A text is split into pieces by a pattern, and each piece is encoded by itself.
Neighbouring tokens of an encoding always form a valid pair: the bytes of both,
merged by rank, give just these two.  So every prefix of a piece has exactly one
possible last token, the one that is valid after the last token of the rest.
``PieceEncoder`` finds it for one prefix after the other and keeps them all.
A longer piece only adds prefixes, and after an edit (``EncodedText.replace``)
nothing before it is encoded again.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.columns import packed, unpacked
from clickforge.llm.wordhash import blocks, runs

# contractions, letters, digits, other characters, white space; each may take one space before it
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LOOKAHEAD = 2  # characters behind a piece that can change where it ends
UNASSIGNED = 0xFFFF  # neither a letter nor a digit in any version of Unicode
CACHED_PIECES = 600_000
BATCH_BYTES = 4 << 20


@lru_cache(maxsize=1)
def newer_characters() -> dict[int, int]:
    """Letters and digits of newer Unicode versions than tiktoken's pattern engine knows, to replace in a translation."""
    import regex
    import tiktoken
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    single = {bytes([i]): i for i in range(256)}
    found = set()
    for kind in (r"\p{L}", r"\p{N}"):
        engine = tiktoken.Encoding("kind", pat_str=kind, mergeable_ranks=single, special_tokens={})
        found |= set(regex.findall(kind, every)) - set(engine.decode(engine.encode_ordinary(every)))
    return {ord(character): UNASSIGNED for character in found}


class PieceEncoder(dict):
    """The ids of known pieces, as bytes of 32-bit integers."""

    def __init__(self, ranks: bytes):
        """``ranks`` is the content of a rank file: a token in base64 and its rank on each line."""
        import regex
        super().__init__()
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.reach = {}  # the most bytes of a token, by its last three
        for token in self.ranks:
            self.reach[token[-3:]] = max(len(token), self.reach.get(token[-3:], 2))
        self.follows = lru_cache(maxsize=1 << 19)(self._follows)
        self.pattern = regex.compile(PATTERN)
        self.newer = newer_characters()
        sizes = np.zeros(max(self.tokens) + 2, np.int64)
        sizes[[rank + 1 for rank in self.tokens]] = [len(token) for token in self.tokens.values()]
        self.token_sizes, self.token_starts = sizes[1:], np.cumsum(sizes)[:-1]
        self.token_bytes = np.frombuffer(b"".join(self.tokens[rank] for rank in sorted(self.tokens)), np.uint8)

    def merged(self, piece: bytes) -> list[bytes]:
        """Join the neighbours of lowest rank, again and again."""
        find, none = self.ranks.get, len(self.ranks) + 256
        parts = [piece[i:i + 1] for i in range(len(piece))]
        joint = [find(piece[i:i + 2], none) for i in range(len(piece) - 1)]  # rank of each part with the next
        while joint and (least := min(joint)) < none:
            i = joint.index(least)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del joint[i]
            if i:
                joint[i - 1] = find(parts[i - 1] + parts[i], none)
            if i < len(joint):
                joint[i] = find(parts[i] + parts[i + 1], none)
        return parts

    def _follows(self, before: int | None, token: int) -> bool:
        """Whether ``token`` can stand after ``before`` (None: at the start of a piece)."""
        pair = [self.tokens[token]] if before is None else [self.tokens[before], self.tokens[token]]
        return self.merged(b"".join(pair)) == pair

    def last_tokens(self, piece: bytes, known: array | None = None) -> array:
        """The last token of every prefix of ``piece``; ``known`` has those of its first prefixes."""
        last = array("i", known or [])
        find, follows, reach = self.ranks.get, self.follows, self.reach.get
        for end in range(len(last) + 1, len(piece) + 1):
            for start in range(max(0, end - reach(piece[max(0, end - 3):end], 2)), end):
                token = find(piece[start:end])
                if token is not None and follows(last[start - 1] if start else None, token):
                    last.append(token)
                    break
        return last

    def read_back(self, piece: bytes, last: array) -> array:
        """The ids of a piece, from its end to its start by the last tokens of its prefixes."""
        if piece in self.ranks:  # also the tokens that merging cannot reach
            return array("i", [self.ranks[piece]])
        ids, end = array("i"), len(piece)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        ids.reverse()
        return ids

    def learn(self, pieces: set[str]) -> None:
        """Encode new pieces in sorted order, so that each only adds prefixes to those of the one before it."""
        if len(self) >= CACHED_PIECES:
            self.clear()
        before, last = b"", array("i")
        for raw, piece in sorted((piece.encode("utf-8", "replace"), piece) for piece in pieces if piece not in self):
            if raw not in self.ranks:
                last = self.last_tokens(raw, last[:len(commonprefix((before, raw)))])
                before = raw
            self[piece] = self.read_back(raw, last).tobytes()

    def split(self, text: str, start: int = 0) -> Iterator[str]:
        """The pieces of ``text`` from ``start`` on."""
        if not text.isascii() and not self.newer.keys().isdisjoint(map(ord, set(text))):
            return (text[m.start():m.end()] for m in self.pattern.finditer(text.translate(self.newer), start))
        if start:
            return (m[0] for m in self.pattern.finditer(text, start))
        return self.pattern.findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes of 32-bit integers."""
        split = [list(self.split(text)) for text in texts]
        self.learn(set(chain.from_iterable(split)))
        return [b"".join(map(self.__getitem__, pieces)) for pieces in split]


class EncodedText:
    """A text that stays encoded while it changes."""

    def __init__(self, encoder: PieceEncoder, text: str = ""):
        self.encoder, self.text, self.pieces = encoder, "", []  # pieces: (text, last tokens of its byte prefixes)
        self.replace(0, 0, text)

    @property
    def ids(self) -> list[int]:
        return [i for piece, last in self.pieces for i in self.encoder.read_back(piece.encode(), last)]

    def append(self, text: str) -> int:
        return self.replace(len(self.text), len(self.text), text)

    def replace(self, start: int, stop: int, new: str) -> int:
        """Put ``new`` in the place of characters ``start`` to ``stop``; returns how many byte prefixes were encoded.

        Pieces before the edit stay.  So do those after it, from the first place where a piece begins as before.
        """
        text = self.text[:start] + new + self.text[stop:]
        starts = [0, *accumulate(len(piece) for piece, _ in self.pieces)]
        first = sum(end + LOOKAHEAD <= start for end in starts[1:])
        grown = len(text) - len(self.text)
        later = {at + grown: i for i, at in enumerate(starts[:-1]) if at >= stop}
        at, fresh, rest, encoded = starts[first], [], len(self.pieces), 0
        old = self.pieces[first] if first < len(self.pieces) else ("", array("i"))
        for piece in self.encoder.split(text, at):
            if at in later and at >= start + len(new):
                rest = later[at]
                break
            raw = piece.encode()
            same = 0
            if not fresh:  # the piece that the edit may only have made longer or shorter
                same = len(old[0][:max(0, start - at)].encode())
            last = self.encoder.last_tokens(raw, old[1][:min(same, len(raw))])
            encoded += len(raw) - min(same, len(raw))
            fresh.append((piece, last))
            at += len(piece)
        self.text, self.pieces = text, self.pieces[:first] + fresh + self.pieces[rest:]
        return encoded


@lru_cache(maxsize=1)
def _encoder(ranks: bytes) -> PieceEncoder:
    """One encoder for each Python worker, which keeps its pieces from task to task."""
    return PieceEncoder(ranks)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Add the columns token_ids (array<int>) and decoded (binary) to ``docs``; columns of those names are replaced.

    The ids are those of the tiktoken library for the rank file ``ranks``, without
    special tokens.  ``decoded`` is made from the ids.  A null or empty text has no
    ids and decodes to no bytes.
    """
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks)
        for column in batches:
            # a few texts at a time, since ids take more room than text
            for row, _, offsets in blocks(column, BATCH_BYTES):
                encoded = encoder.encode([text or "" for text in column.slice(row, len(offsets) - 1).to_pylist()])
                at = np.cumsum([0, *map(len, encoded)]) // 4
                ids = np.frombuffer(b"".join(encoded), np.int32)
                sizes = encoder.token_sizes[ids]
                data = runs(encoder.token_bytes, encoder.token_starts[ids], sizes)
                ends = np.concatenate([[0], np.cumsum(sizes)])[at].astype(np.int32)
                decoded = pa.Array.from_buffers(pa.binary(), len(encoded), [None, pa.py_buffer(ends), pa.py_buffer(data)])
                yield pa.StructArray.from_arrays([pa.ListArray.from_arrays(at.astype(np.int32), ids), decoded],
                                                 ["ids", "decoded"])

    found = F.arrow_udf(run, "ids array<int>, decoded binary")(F.col("text"))
    return unpacked(packed(docs, found=found), docs.columns, token_ids=F.col("found.ids"), decoded=F.col("found.decoded"))

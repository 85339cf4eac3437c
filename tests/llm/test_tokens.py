"""Piece ids and token shards against the libraries, with exact round trips."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
from rows import documents, frame

from clickforge.llm.pieces import encode_documents
from clickforge.llm.token_shards import (
    LEAST_COUNT, WordEncoder, compress, expand, read_span, read_token_shards, shard_checksums, write_token_shards)


def model(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_piece_ids_equal_the_library_and_decode(spark):
    import sentencepiece
    rows = documents()
    own = open(model("piece_bpe_32k.model"), "rb").read()
    library = sentencepiece.SentencePieceProcessor(model_proto=own)
    for r in encode_documents(frame(spark, rows), own).collect():
        assert r["piece_ids"] == library.encode(r["text"] or "") and r["decoded"] == (r["text"] or "")
    assert encode_documents(frame(spark, rows).limit(0), own).count() == 0


def test_shards_give_back_the_librarys_ids(spark, scratch):
    from tokenizers import Tokenizer
    rows = sorted(documents())
    own = open(model("word_bpe_49k.json")).read()
    write_token_shards(frame(spark, rows), f"{scratch}/shards", own)
    ids = [x.ids + [1] for x in Tokenizer.from_str(own).encode_batch([r[1] or "" for r in rows], add_special_tokens=False)]
    starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).tolist()
    got = [tuple(r) for r in read_token_shards(spark, f"{scratch}/shards").orderBy("doc_id").collect()]
    assert got == [(r[0], start, len(x), x) for r, start, x in zip(rows, starts, ids)]
    sums = {r["doc_id"]: r["ids_crc32"] for r in shard_checksums(spark, f"{scratch}/shards").collect()}
    assert sums == {r[0]: zlib.crc32(np.array(x, "<u4").tobytes()) for r, x in zip(rows, ids)}
    shard = max(spark.read.parquet(f"{scratch}/shards").collect(), key=lambda r: sum(r["n_tokens"])).asDict()
    first = next(i for i, r in enumerate(rows) if r[0] == shard["doc_ids"][0])
    flat = [i for x in ids[first:first + len(shard["doc_ids"])] for i in x]
    for start, stop in ((0, 1), (5, 40), (len(flat) - 3, len(flat))):
        assert read_span(shard, start, stop).tolist() == flat[start:stop]


def test_ids_of_mixed_punctuation_equal_the_library():
    from tokenizers import Tokenizer
    own, rng = open(model("word_bpe_49k.json")).read(), random.Random(6)
    bits = ["x", "Ab", "7", "é", "Ü", "ß", "ǆ", "×", "÷", "漢", "a\u0308", " ", "\n", *'.,;:!?$%&#*"()=</>-_\'—«»€…🙂']
    texts = ["x != y", "/* a */", '<a href="/x">', "".join(chr(i) for i in range(1, 128)),
             *("".join(rng.choice(bits) for _ in range(rng.randrange(1, 12))) for _ in range(6000))]
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    ids, at = WordEncoder(own)(data, np.cumsum([0, *(len(text.encode()) for text in texts)]))
    library = Tokenizer.from_str(own).encode_batch(texts, add_special_tokens=False)
    assert [ids[a:b].tolist() for a, b in zip(at, at[1:])] == [x.ids for x in library]


def test_no_frequent_pair_is_left():
    passage = np.random.default_rng(1).integers(0, 5000, 700)
    ids = np.tile(passage, 200)
    ends = np.zeros(len(ids), bool)
    ends[-1] = True
    symbols, _, rules = compress(ids, ends, 5000)
    pairs = Counter(zip(symbols[:-1].tolist(), symbols[1:].tolist()))
    assert max(pairs.values(), default=0) < LEAST_COUNT
    assert np.array_equal(expand(symbols, rules[:, 0], rules[:, 1], 5000), ids)

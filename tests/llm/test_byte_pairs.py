"""Byte-level BPE against the library, with exact round trips, and encodings that follow edits."""

from __future__ import annotations

import os
import random
from functools import cache

import tiktoken
from rows import documents, frame

from clickforge.llm.byte_pairs import PATTERN, EncodedText, PieceEncoder, encode_documents

# made-up bits of text: contractions, white space, punctuation, several scripts, and a letter of a recent Unicode version
BITS = [" ", "  ", "\n", "\t", "a", "the", " in", "'s", "'re", "'r", "1", "23", "!", "*/", "漢", "あ", "ก", "é", "🙂", "\U00010ee7",
        "\x1c", "\x85", "\xa0", "한국", "Привет", "x" * 40, " " * 30, "\x00"]


@cache
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        return file.read()


@cache
def encoder():
    return PieceEncoder(ranks())


@cache
def library():
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=encoder().ranks, special_tokens={})


def mixed(rng, most=14):
    return "".join(rng.choice(BITS) for _ in range(rng.randrange(most)))


def test_ids_equal_the_library_and_decode(spark):
    rng = random.Random(4)
    rows = documents() + [(10_000 + i, mixed(rng), "en", "a", 0) for i in range(2000)]
    rows.append(rows[3])
    got = encode_documents(frame(spark, rows), ranks()).collect()
    assert len(got) == len(rows)
    for r in got:
        assert r["token_ids"] == library().encode_ordinary(r["text"] or "")
        assert bytes(r["decoded"]).decode() == (r["text"] or "")


def test_empty_table_and_clashing_columns(spark):
    docs = frame(spark).selectExpr("doc_id", "text", "lang as token_ids", "source as found", "n_chars as row")
    assert encode_documents(docs.limit(0), ranks()).count() == 0
    encoded = encode_documents(docs, ranks())
    assert encoded.columns == ["doc_id", "text", "token_ids", "found", "row", "decoded"]
    assert dict(encoded.dtypes)["token_ids"] == "array<int>"


def test_edits_leave_the_ids_of_a_fresh_encoding():
    rng = random.Random(9)
    for _ in range(400):
        text = EncodedText(encoder(), mixed(rng))
        for _ in range(4):
            start = rng.randrange(len(text.text) + 1)
            text.replace(start, rng.randrange(start, len(text.text) + 1), mixed(rng, 3))
            assert text.ids == library().encode_ordinary(text.text)


def test_work_of_an_edit_is_bounded_by_the_pieces_near_it():
    text = EncodedText(encoder(), "quiet river stone " * 5000)
    assert text.append("bank") < 20 and text.replace(40_000, 40_001, "X") < 40
    word = EncodedText(encoder(), "a" * 3000)
    assert word.append("b") == 1 and word.ids == library().encode_ordinary("a" * 3000 + "b")

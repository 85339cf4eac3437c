"""Quality rules, lines first: drop lines that are no prose, then documents that lost too much.

A line with words is removed when one of these holds:

- punctuation: it has ``SYMBOL_SHARE`` or more symbols ``#*$%&|<>`` per word, or
  more than ``OPEN_WORDS`` words and no sentence mark at all;
- navigation: it is a row of short entries divided by ``|``, ``>``, bullets or similar;
- boilerplate: it has at most ``NOTICE_WORDS`` words and a phrase of site notices.

A document is rejected when the removed lines held more than ``MOST_LOST`` of its words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.wordhash import IS_WORD, SpanHasher, blocks, mix, sums, text_array, windows, word_spans

SYMBOL_SHARE = 0.2
OPEN_WORDS = 60
DIVIDER_SHARE = 0.25
NOTICE_WORDS = 25
MOST_LOST = 0.5
REPEATED_WORDS = 8
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
SENTENCE_MARKS = np.isin(np.arange(256), list(b".!?:;"))
DIVIDERS = re.compile(rb"(?<![^\s])(?:[|>/~-]|\xc2\xb7|\xe2\x80\xa2|\xc2\xbb|\xe2\x80\xba)(?![^\s])")
# Phrases of cookie banners, sign-up boxes and page footers
NOTICES = re.compile(rb"(?i)(?:accept (?:all )?cookies|uses? cookies|all rights reserved|terms of (?:use|service)|"
                     rb"privacy policy|enable javascript|sign up for our|subscribe to our|click here to|"
                     rb"share (?:this )?on|log in to|skip to (?:main )?content)")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_lines", "n_removed_words")


def _repeats(owner: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For (owner, value) items: whether it is found again in its text, and whether it was found before."""
    keys = mix(values + owner.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    often, again = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    often[order[1:][same]] = often[order[:-1][same]] = again[order[1:][same]] = True
    return often, again


def measure(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """The ``MEASURES`` of each text, and the text (bytes, offsets) that is left after removing lines."""
    n_texts = len(offsets) - 1
    starts, ends, by_text = word_spans(data, offsets)
    hasher, counts = SpanHasher(data), np.diff(by_text)
    out = {"n_words": counts, "word_chars": sums(IS_WORD[data] & (data & 0xC0 != 0x80), offsets),
           "n_symbols": sums(SYMBOLS[data], offsets)}
    # words in runs that the text has twice or more
    owner = np.repeat(np.arange(n_texts), counts)
    runs = windows(hasher(starts, ends), REPEATED_WORDS)
    own = np.flatnonzero(owner[:len(runs)] == owner[REPEATED_WORDS - 1:]) if len(runs) else np.zeros(0, int)
    repeated = own[_repeats(owner[own], runs[own])[0]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, repeated, 1)
    np.add.at(cover, repeated + REPEATED_WORDS, -1)
    out["n_repeat_words"] = sums(np.cumsum(cover[:-1]) > 0, by_text)
    # lines: the line end belongs to the line before it
    heads = np.zeros(len(data) + 1, bool)
    heads[np.flatnonzero(data == 10) + 1] = True
    heads[offsets] = True
    heads[len(data)] = False
    line_at = np.append(np.flatnonzero(heads), len(data))
    line_owner = np.searchsorted(offsets, line_at[:-1], "right") - 1
    n_words = np.diff(np.searchsorted(starts, line_at))
    line_ends = line_at[1:] - (data[line_at[1:] - 1] == 10) if len(data) else line_at[1:]
    worded = np.flatnonzero(n_words)
    again = _repeats(line_owner[worded], hasher(line_at[worded], line_ends[worded]))[1]
    out["n_dup_lines"] = np.bincount(line_owner[worded], again, n_texts).astype(np.int64)
    raw = data.tobytes()
    dividers, notices = (np.bincount(np.searchsorted(line_at, [m.start() for m in pattern.finditer(raw)], "right") - 1,
                                     minlength=len(n_words)) for pattern in (DIVIDERS, NOTICES))
    removed = (n_words > 0) & (
        (sums(SYMBOLS[data], line_at) >= SYMBOL_SHARE * n_words)
        | (n_words > OPEN_WORDS) & (sums(SENTENCE_MARKS[data], line_at) == 0)
        | (dividers > 1) & (dividers >= DIVIDER_SHARE * n_words)
        | (notices > 0) & (n_words <= NOTICE_WORDS))
    out["n_removed_lines"] = np.bincount(line_owner, removed, n_texts).astype(np.int64)
    out["n_removed_words"] = np.bincount(line_owner, removed * n_words, n_texts).astype(np.int64)
    left = ~np.repeat(removed, np.diff(line_at))
    return out, data[left], np.concatenate([[0], np.cumsum(left)])[offsets]


def clean_lines(docs: DataFrame) -> DataFrame:
    """Apply the rules: (doc_id, text without removed lines, the measures, base_failed, kept).

    base_failed marks texts of under 20 words, or with over 30% of their words in
    repeated runs.  ``kept`` is the verdict.  A null or empty text has no words
    and fails; its cleaned text is empty.  Words are runs without ASCII white
    space.  Further columns are ignored, repeated rows are judged alike.
    """
    schema = "doc_id long, text string, " + ", ".join(f"{name} long" for name in MEASURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                found, left, at = measure(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(at) - 1), text_array(left, at).cast(pa.string()),
                     *(pa.array(found[name].astype(np.int64)) for name in MEASURES)], ["doc_id", "text", *MEASURES])

    failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("n_removed_words") <= MOST_LOST * F.col("n_words"))))

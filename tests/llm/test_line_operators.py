"""Shared-line removal and line rules against plain Python."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F
from rows import documents, frame

from clickforge.llm.line_dedup import drop_shared_lines
from clickforge.llm.line_quality import clean_lines

BLANKS = " \t\n\x0b\x0c\r"
LOWER = {c: c + 32 for c in range(65, 91)}


def test_shared_lines_are_dropped_everywhere(spark):
    rows = documents()
    keys = {r[0]: [line.strip(BLANKS).translate(LOWER) for line in (r[1] or "").split("\n")] for r in rows}
    found = Counter(key for own in keys.values() for key in set(own) if key)
    want = {}
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        left = [line for line, key in zip(lines, keys[doc_id]) if found[key] < 10]
        want[doc_id] = ("\n".join(left), len(lines), len(lines) - len(left))
    docs = frame(spark, rows).withColumns({"shared": F.lit(1), "lines": F.lit("kept"), "n_lines": F.lit("replaced")})
    got = drop_shared_lines(docs, 10)
    assert got.columns == [*docs.columns, "n_dropped"]
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()} == want
    assert sum(n for *_, n in want.values()) > 10
    assert drop_shared_lines(docs.limit(0)).count() == 0


def measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_python(spark):
    rows = documents() + [(9001, "one two three four five six seven eight nine\n" * 3, "en", "a", 0)]
    got = {r["doc_id"]: tuple(r)[2:7] for r in clean_lines(frame(spark, rows)).collect()}
    assert got == {r[0]: measures(r[1] or "") for r in rows}


def test_rules_remove_lines_and_reject_documents(spark):
    prose = "The old mill by the river has been quiet since the winter, and nobody walks there now."
    menu, notice = "Home | News | Sport | Contact", "We use cookies to improve this site."
    more = "In spring some of them came back to paint its wheel."
    rows = [(1, f"{prose}\n{more}\n{menu}\n{notice}", "", "", 0), (2, f"{prose}\n{menu}\nA | B | C | D\nE | F | G | H | I", "", "", 0),
            (3, "too short", "", "", 0), (4, None, "", "", 0)]
    got = {r["doc_id"]: r for r in clean_lines(frame(spark, rows)).collect()}
    assert got[1]["kept"] and got[1]["text"] == f"{prose}\n{more}\n" and got[1]["n_removed_lines"] == 2
    assert not got[2]["kept"] and not got[2]["base_failed"]
    assert got[3]["base_failed"] and not got[3]["kept"] and got[4]["base_failed"] and got[4]["text"] == ""
    assert clean_lines(frame(spark, rows).limit(0)).count() == 0

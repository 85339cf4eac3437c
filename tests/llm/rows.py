"""Small tables of documents with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ODD_TEXTS = [None, "", " ", "\n\n", "a", "A a\tA", "one two three", "x" * 300, "Ünïcode 漢字 🙂 text here", "\x00 nul",
             " lead and trail \n", "same line\nsame line\nsame line"]
WORDS = "the of and to in river stone quiet lamp winter garden copper Letter north silver paper cloud. green, walk sun".split()


def documents(n: int = 60, seed: int = 3) -> list[tuple]:
    """Odd texts, prose with shared lines, exact and near copies, and one very long text; doc_ids have gaps."""
    rng = random.Random(seed)
    sentence = lambda k: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) * (rng.random() < 0.3) for _ in range(k))
    texts = list(ODD_TEXTS)
    for _ in range(n):
        lines = [sentence(rng.randrange(3, 30)) for _ in range(rng.randrange(1, 6))]
        texts.append("\n".join(lines + ["All of Us share  this line."] * (rng.random() < 0.4)))
    for text in texts[len(ODD_TEXTS):len(ODD_TEXTS) + 12]:
        texts += [text, text + " end"]
    texts.append("\n".join(sentence(12) for _ in range(4000)))
    sources = ["b", "a", None, "c"]
    return [(3 * i + i % 2, text, "en", sources[min(3, rng.randrange(6))], len(text or "")) for i, text in enumerate(texts)]


def frame(spark, rows: list[tuple] | None = None):
    return spark.createDataFrame(documents() if rows is None else rows, SCHEMA).repartition(5)

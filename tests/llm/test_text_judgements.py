"""Fingerprints, licences and the two classifiers on small tables made up for the tests."""

from __future__ import annotations

import re
import tracemalloc
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from rows import documents, frame

from clickforge.llm.licenses import scan_licenses
from clickforge.llm.quality_cnn import fit_quality, score_quality
from clickforge.llm.spot_signatures import compare_with_next
from clickforge.llm.toxicity import NEIGHBOURS, ROUNDING, ExampleIndex, fit_toxicity, score_toxicity
from clickforge.llm.wordhash import blocks


def test_edited_texts_take_from_the_next_document(spark):
    rows = documents()
    order = sorted((r[0], r[1] or "") for r in rows)
    want = {}
    for place, (doc_id, text) in enumerate(order):
        cut = len(text) // 3
        want[doc_id] = text[:len(text) - cut] + order[place - 1][1][:cut]
    got = compare_with_next(frame(spark, rows)).collect()
    assert {r["doc_id"]: r["edited"] for r in got} == want
    by_text = {}
    for r in got:
        assert by_text.setdefault(dict(order)[r["doc_id"]], r["signatures"]) == r["signatures"]


def test_licenses_are_found_in_any_spelling(spark):
    texts = ["Some prose.\nreleased under the MIT licence", "Licensed under CC BY-NC 4.0.", "A license to fish.", None, ""]
    got = scan_licenses(frame(spark, [(i, t, "", "", 0) for i, t in enumerate(texts)])).collect()
    assert {(r["doc_id"], r["license"], r["kind"]) for r in got} == {(0, "MIT", "notice"), (1, "CC-BY-NC-4.0", "notice")}


def test_full_texts_are_found_in_any_printing(spark):
    folder = resources.files("clickforge.llm").joinpath("license_texts")
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in folder.iterdir() if f.name not in ("names.txt", "notices.txt")}
    assert {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"} <= set(texts)
    apache, gpl = texts["Apache-2.0"], texts["GPL-2.0"]
    cases = [*texts.items(),
             ("Apache-2.0", re.sub(r"(?<=\S)\n(?=[^\n])", " ", apache)),  # one line for each paragraph
             ("Apache-2.0", apache[:apache.index("APPENDIX")]),
             ("GPL-2.0", gpl.replace("51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
                                     "59 Temple Place, Suite 330, Boston, MA  02111-1307"))]
    found = scan_licenses(frame(spark, [(i, text, "", "", 0) for i, (_, text) in enumerate(cases)])).where("kind = 'text'")
    assert {(r["doc_id"], r["license"]) for r in found.collect()} == {(i, name) for i, (name, _) in enumerate(cases)}


def test_every_licence_has_notices(spark):
    notices = {"SPDX-License-Identifier: AGPL-3.0-or-later": "AGPL-3.0", "// SPDX-License-Identifier: LGPL-2.1-only": "LGPL-2.1",
               "This library is distributed under the GNU Lesser General Public License, version 3.": "LGPL-3.0",
               "Licensed under the Mozilla Public License 2.0": "MPL-2.0", "Released under the ISC licence.": "ISC"}
    found = scan_licenses(frame(spark, [(i, text, "", "", 0) for i, text in enumerate(notices)])).collect()
    assert {(r["doc_id"], r["license"], r["kind"]) for r in found} == {(i, n, "notice") for i, n in enumerate(notices.values())}


def test_classifiers_learn_and_score_odd_rows(spark):
    prose = "the river runs past the old mill and on to the sea number %d"
    rows = [(i, prose % i + (" you zorgling fool" if i % 2 else ""), "", "", 0) for i in range(80)]
    docs = frame(spark, rows + [(900 + i, t, "", "", 0) for i, t in enumerate((None, "", " "))])
    labels = spark.range(60).select(F.col("id").alias("doc_id"), (F.col("id") % 2).alias("label"))
    scores = {r["doc_id"]: r["toxicity"] for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()}
    assert all((scores[i] > 0.5) == bool(i % 2) for i in range(60, 80)) and all(0 <= s <= 1 for s in scores.values())
    quality = {r["doc_id"]: r["quality"] for r in score_quality(docs, fit_quality(docs, labels)).collect()}
    assert len(quality) == 83 and all(0 <= s <= 1 for s in quality.values())


def test_nearest_examples_equal_a_full_search_over_all_terms():
    random = np.random.default_rng(5)
    words = np.array([f"w{random.integers(10**6)}x{i}" for i in range(900)])
    labels = random.integers(0, 2, 700)
    odds = 1 / np.arange(1, 901)
    texts = [" ".join(random.choice(words, random.integers(0, 60), p=odds / odds.sum())) + " vile" * int(label)
             for label in labels]
    texts[10] = texts[11] = texts[12]
    column = pa.array(texts, pa.large_string())
    index = ExampleIndex(column, np.arange(700), labels, np.array([900.0, 100.0]))
    (_, data, offsets), = blocks(column)
    owner, term, weight = index.vectors(data, offsets)
    full = np.zeros((700, len(index.terms)))
    full[owner, term] = weight
    cosines = full @ full.T
    for start in range(0, 700, 50):
        own = (owner >= start) & (owner < start + 50)
        row, example, cosine = index.nearest(owner[own] - start, term[own], weight[own], 50)
        for i in range(50):
            want = np.sort(cosines[start + i])[::-1][:NEIGHBOURS]
            found = example[row == i]
            assert len(found) == (want > 0).sum() and len(set(found)) == len(found)
            assert np.allclose(cosine[row == i], want[:len(found)], atol=2 * ROUNDING)
            assert np.allclose(cosines[start + i, found], want[:len(found)], atol=2 * ROUNDING)


def test_memory_of_a_search_does_not_grow_with_the_lists_of_all_its_texts():
    random = np.random.default_rng(6)
    words = np.array([f"{i:03x}" for i in range(4000)])
    column = pa.array([" ".join(random.choice(words, 200, replace=False)) for _ in range(1600)], pa.large_string())
    index = ExampleIndex(column, np.arange(1600), random.integers(0, 2, 1600), np.array([800.0, 800.0]))
    (_, data, offsets), = blocks(column.slice(0, 64))
    vectors = index.vectors(data, offsets)
    tracemalloc.start()
    index.nearest(*vectors, 64)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20e6


def test_toxicity_without_labels_or_documents(spark):
    docs = frame(spark, [(1, "any words", "", "", 0), (2, None, "", "", 0), (None, "", "", "", 0)])
    labels = spark.createDataFrame([], "doc_id long, label long")
    assert [r["toxicity"] < 0.1 for r in score_toxicity(docs, fit_toxicity(docs, labels)).collect()] == [True] * 3
    assert score_toxicity(docs.limit(0), fit_toxicity(docs.limit(0), labels)).collect() == []

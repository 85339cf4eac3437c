"""Find licence texts and notices by looking up digests of their canonical form.

Texts that differ only in case, punctuation, line breaks, copyright lines or
equivalent spellings have the same canonical form.  A document is looked up as
a whole, and each of its lines as a notice that stands by itself.  The known
texts are in ``license_texts``: full texts by licence, names by which notices
call a licence, and other notices of one line.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as the same word
EQUIVALENTS = {"licence": "license", "merchantibility": "merchantability", "non infringement": "noninfringement",
               "non commercial": "noncommercial", "share alike": "sharealike", "copyright owner": "copyright holder"}
# Clauses (c) of the Apache and Mozilla licences are no copyright lines
CLAUSE = r"\s*(?:you must retain|the licenses granted|representations|under patent claims)"
COPYRIGHT_LINE = rf"(?im)^[^\p{{L}}\p{{N}}\n(©]*(?:copyright\s*(?:\(c\)|©|[<\[]|\d{{4}})|\(c\)(?!{CLAUSE})|©)[^\n]*$"
OPENINGS = ["Licensed under", "Released under", "Distributed under", "Available under",
            *(f"This {what} is {done} under" for what in ("project", "work", "software", "program", "library", "file")
              for done in ("licensed", "released", "distributed"))]
# Canonical wording that other printings of a full text have in place of the one here
PRINTINGS = [("51 franklin street fifth floor boston ma 02110 1301", "59 temple place suite 330 boston ma 02111 1307"),
             ("59 temple place suite 330 boston ma 02111 1307", "675 mass ave cambridge ma 02139"),
             ("gnu lesser general public license instead", "gnu library general public license instead"),
             ("https", "http"), ("http mozilla", "https mozilla"), ("http www apache", "https www apache")]
APPENDIX = " end of terms and conditions"


def canonical_lines(text: Column) -> Column:
    """A text without copyright lines, in lower case, with only line ends and single spaces between its words."""
    text = F.lower(F.regexp_replace(F.coalesce(text, F.lit("")), COPYRIGHT_LINE, ""))
    text = F.regexp_replace(text, r"[^\p{L}\p{N}\n]+", " ")
    for spelling, word in EQUIVALENTS.items():
        text = F.replace(text, F.lit(spelling), F.lit(word))
    return text


def digest(canonical: Column) -> Column:
    """Digest of a canonical text, whatever its line breaks; null where it has no words."""
    joined = F.trim(F.regexp_replace(canonical, r"\s+", " "))
    return F.when(joined != "", F.sha2(joined, 256))


def known_licenses(spark: SparkSession) -> DataFrame:
    """(license, kind, digest) of the full texts and notices that come with this package.

    Full texts count in all their ``PRINTINGS``, and with or without an appendix on how to apply them.
    """
    rows = []
    for file in resources.files("clickforge.llm").joinpath("license_texts").iterdir():
        if file.name == "notices.txt":
            rows += [(*line.split("\t"), "notice") for line in file.read_text().splitlines()]
        elif file.name == "names.txt":
            names = [line.split("\t") for line in file.read_text().splitlines()]
            rows += [(license_, f"{opening} {name}", "notice") for license_, name in names for opening in OPENINGS]
        else:
            rows.append((file.name.removesuffix(".txt"), file.read_text(), "text"))
    known = spark.createDataFrame(sorted(rows), "license string, text string, kind string")
    known = known.select("license", "kind", F.regexp_replace(canonical_lines(F.col("text")), r"\s+", " ").alias("text"))
    terms = F.substring_index("text", APPENDIX, 1)
    forms = F.when(F.contains("text", F.lit(APPENDIX)), F.array("text", terms, F.concat(terms, F.lit(APPENDIX))))
    known = known.withColumn("text", F.explode(F.coalesce(forms, F.array("text"))))
    for here, elsewhere in PRINTINGS:
        other = F.replace("text", F.lit(here), F.lit(elsewhere))
        known = known.withColumn("text", F.explode(F.array_distinct(F.array("text", other))))
    return known.select("license", "kind", digest(F.col("text")).alias("digest")).distinct()


def scan_licenses(docs: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per document and licence found in it: doc_id, license, kind, n_found.

    kind is ``text`` if the whole document is the licence, ``notice`` if some of
    its lines name it, counted by n_found.  Documents without a licence, among
    them null and blank ones, have no row.  Rows that repeat a doc_id count
    together.  ``known`` is broadcast: it has a row for each known text.
    """
    known = known_licenses(docs.sparkSession) if known is None else known
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("canonical"))
    parts = F.concat(F.array(F.struct(F.lit("text").alias("kind"), digest(F.col("canonical")).alias("digest"))),
                     F.transform(F.split("canonical", "\n"), lambda line: F.struct(
                         F.lit("notice").alias("kind"), digest(line).alias("digest"))))
    return (lines.select("doc_id", F.inline(parts)).join(F.broadcast(known), ["kind", "digest"])
            .groupBy("doc_id", "license", "kind").agg(F.count("*").alias("n_found")))

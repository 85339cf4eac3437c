"""Near-duplicate documents: circulant MinHash, banding, then exact Jaccard on full shingle sets.

1. ``signatures`` hashes each document's distinct word shingles.  Two random
   permutations give every signature coordinate: the first scatters the
   shingles, the second, circularly shifted by k, ranks them for coordinate k.
2. Documents with equal shingle sets form a class; only one row of it goes on, under a key of its own.
3. ``candidate_clusters`` links classes that share a band and whose sketches
   agree.  In a band's bucket each class is first compared with the smallest
   one; only classes that are then still apart are compared with each other, so
   a large group of near copies never becomes all of its pairs.
4. ``exact_links`` brings the full sets of each cluster together and keeps the
   pairs whose Jaccard similarity reaches the threshold.  In a large cluster each
   class is first compared with the smallest one.  Those not linked to it are then
   compared with all others, in blocks, each pair of blocks in a task of its own.
5. The links' connected components are the groups of near duplicates.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickforge.llm.wordhash import LOWER, blocks, mix, shingle_sets
from clickforge.operators.components import connected_components
from clickforge.session import checkpoint_root

BANDS, ROWS = 20, 4
SKETCHED = 64  # coordinates whose four lowest bits make the sketch
PLANES = 4
BLOCK = 400  # classes of a cluster that are compared in one task
SIGNED = ("doc_id long, text_key long, n_shingles long, set_a long, set_b long, bands array<long>, "
          + ", ".join(f"plane{i} long" for i in range(PLANES)))


def circulant_minhash(shingles: np.ndarray, offsets: np.ndarray, coordinates: int) -> np.ndarray:
    """(documents x coordinates) signature of non-empty shingle sets.

    The universe is the 32-bit numbers.  ``mix`` is the first permutation; the
    second is a 32-bit finaliser, applied after the shift by the coordinate.
    """
    scattered = mix(shingles).astype(np.uint32)
    out = np.empty((len(offsets) - 1, coordinates), np.uint32)
    spare = np.empty_like(scattered)
    for k in range(coordinates):
        ranks = scattered + np.uint32(k * 0x9E3779B1 & 0xFFFFFFFF)
        for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
            np.right_shift(ranks, np.uint32(shift), out=spare)
            ranks ^= spare
            ranks *= np.uint32(factor)
        out[:, k] = np.minimum.reduceat(ranks, offsets[:-1])
    return out


def signatures(docs: DataFrame, words: int = 4) -> DataFrame:
    """One row per document: key of the text, set size, digest of the whole shingle set, band keys and sketch."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                            ("set_b", pa.int64()), ("bands", pa.list_(pa.int64())),
                            *((f"plane{i}", pa.int64()) for i in range(PLANES))])
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                shingles, at = shingle_sets(LOWER[data], offsets, words)
                sizes = np.diff(at)
                full = np.flatnonzero(sizes)
                digest, planes = np.zeros((2, len(sizes)), np.uint64), np.zeros((PLANES, len(sizes)), np.uint64)
                bands = np.zeros((len(sizes), BANDS), np.uint64)
                if len(full):
                    starts = at[:-1][full]
                    for half in range(2):
                        digest[half, full] = np.add.reduceat(mix(shingles + np.uint64(half << 60)), starts)
                    signature = circulant_minhash(shingles, np.append(starts, at[-1]), BANDS * ROWS)
                    for band in range(BANDS):
                        key = np.full(len(full), band, np.uint64)
                        for column in signature[:, band * ROWS:(band + 1) * ROWS].T:
                            key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                        bands[full, band] = key
                    for k in range(SKETCHED):
                        for plane in range(PLANES):
                            bit = (signature[:, k] >> np.uint32(plane) & np.uint32(1)).astype(np.uint64)
                            planes[plane, full] |= bit << np.uint64(k)
                band_at = np.concatenate([[0], np.cumsum(np.where(sizes > 0, BANDS, 0))]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(sizes)), batch.column("text_key").slice(row, len(sizes)),
                     pa.array(sizes.astype(np.int64)),
                     *(pa.array(half.view(np.int64)) for half in digest),
                     pa.ListArray.from_arrays(band_at, pa.array(bands[full].ravel().view(np.int64))),
                     *(pa.array(plane.view(np.int64)) for plane in planes)], schema=schema)

    return _texts(docs).mapInArrow(sign, SIGNED)


def _texts(docs: DataFrame) -> DataFrame:
    """(doc_id, text_key, text); the first two find a class's text again where doc_ids repeat."""
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")


def _similar(least: float):
    """Whether two classes' sketches and set sizes leave a similarity of ``least`` possible.

    A coordinate's four bits differ with probability 15/16 of the distance; the
    bound lies five standard deviations above what ``least`` gives.
    """
    differ = (1 - least) * 15 / 16
    bound = int(SKETCHED * differ + 5 * (SKETCHED * differ * (1 - differ)) ** 0.5) + 1
    apart = F.lit(0).cast("long")
    for i in range(PLANES):
        apart = apart.bitwiseOR(F.col(f"x.plane{i}").bitwiseXOR(F.col(f"y.plane{i}")))
    return ((F.bit_count(apart) <= bound)
            & (F.least("x.n_shingles", "y.n_shingles") >= least * F.greatest("x.n_shingles", "y.n_shingles")))


def candidate_clusters(classes: DataFrame, least: float) -> DataFrame:
    """(id, component) of the classes that are linked to others by a shared band and similar sketches."""
    planes = [f"plane{i}" for i in range(PLANES)]
    banded = classes.select("id", "n_shingles", *planes, F.explode("bands").alias("band"))
    shared = (classes.select("id", F.explode("bands").alias("band")).groupBy("band")
              .agg(F.min("id").alias("hub"), F.count("*").alias("n")).where("n > 1").select("band", "hub"))
    members = banded.join(shared, "band").checkpoint()
    spokes = members.where("id != hub").select("id", "n_shingles", *planes, "hub").distinct()
    stars = (spokes.alias("x").join(classes.alias("y"), F.col("x.hub") == F.col("y.id")).where(_similar(least))
             .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")))
    near = connected_components(stars)
    placed = (members.join(near, "id", "left")
              .select("band", "id", "n_shingles", *planes, F.coalesce("component", "id").alias("component")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).where("lo < hi")
    apart = placed.join(mixed.select("band"), "band", "left_semi")
    more = (apart.alias("x").join(apart.alias("y"), "band").where(F.col("x.component") < F.col("y.component"))
            .where(_similar(least)).select(F.col("x.component").alias("a"), F.col("y.component").alias("b")).distinct())
    return connected_components(near.select(F.col("id").alias("a"), F.col("component").alias("b")).union(more))


def _linked(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (id, smallest id linked to it, directly or not) among the given sets, by exact intersection sizes."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, column, found = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    kept = np.flatnonzero(found > 1)
    place = np.full(len(values), -1)
    place[kept] = np.arange(len(kept))
    column = place[column]
    owner, column = owner[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, len(kept), width):
        part = slice(*np.searchsorted(column, [start, start + width]))
        present = np.zeros((len(sets), width), np.float32)
        present[owner[part], column[part] - start] = 1
        common += present @ present.T
    common = common.astype(np.int64)
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    np.fill_diagonal(linked, True)
    root = ids.copy()
    while True:
        least = np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1)
        if (least == root).all():
            return ids[root != ids], root[root != ids]
        root = least


def _to_hub(percent: int):
    """Whether each class is linked to the smallest one of its cluster."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = []
            for own, hub in zip(batch.column("shingles"), batch.column("hub")):
                own, hub = (np.frombuffer(s.as_buffer(), np.uint64) for s in (own, hub))
                common = len(np.intersect1d(own, hub, assume_unique=True))
                near.append(100 * common >= percent * (len(own) + len(hub) - common))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("component"),
                                              pa.array(near, pa.bool_())], ["id", "component", "near"])

    return run


def exact_links(docs: DataFrame, clusters: DataFrame, percent: int, words: int) -> DataFrame:
    """(a, b) links that connect the same classes as all pairs of a cluster with enough similarity.

    ``clusters`` has id, component, the component's number of classes n, and the
    doc_id and text_key of the class's text.
    """
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in blocks(batch.column("text")):
                shingles, at = shingle_sets(LOWER[data], offsets, words)
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(name).slice(row, len(at) - 1) for name in ("id", "component", "n")),
                     pa.array([shingles[a:b].tobytes() for a, b in zip(at, at[1:])], pa.binary())],
                    ["id", "component", "n", "shingles"])

    def compare(table: pa.Table) -> pa.Table:
        ids = table.column("id").to_numpy()
        a, b = _linked(ids, [np.frombuffer(s.as_buffer(), np.uint64) for s in table.column("shingles")], percent)
        return pa.table({"a": a, "b": b})

    full = (_texts(docs).join(clusters, ["doc_id", "text_key"]).select("id", "component", "n", "text")
            .dropDuplicates(["id"]).mapInArrow(sets, "id long, component long, n long, shingles binary").checkpoint())
    large = full.where(F.col("n") > BLOCK)
    hubs = large.where("id = component").select("component", F.col("shingles").alias("hub"))
    stars = (large.join(hubs, "component").select("id", "component", "shingles", "hub")
             .mapInArrow(_to_hub(percent), "id long, component long, near boolean").checkpoint())
    # blocks of classes apart from the hub come first and meet all blocks; the others meet only those
    parts = stars.groupBy("component").agg(*(F.ceil(F.count_if(side) / F.lit(BLOCK)).cast("int").alias(name)
                                             for name, side in (("n_apart", ~F.col("near")), ("n_near", F.col("near")))))
    spread = F.xxhash64("id")
    own = F.when(F.col("near"), F.col("n_apart") + F.pmod(spread, F.col("n_near"))).otherwise(
        F.pmod(spread, F.col("n_apart"))).cast("int")
    last = F.when(F.col("near"), F.col("n_apart")).otherwise(F.col("n_apart") + F.col("n_near")) - 1
    pairs = (stars.join(parts.where("n_apart > 0"), "component").withColumn("own", own)
             .select("id", "component", "own", F.explode(F.sequence(F.lit(0), last)).alias("other"))
             .select("id", F.xxhash64("component", F.least("own", "other"), F.greatest("own", "other")).alias("task")))
    whole = full.where(F.col("n") <= BLOCK).select("id", "shingles", F.col("component").alias("task"))
    links = whole.union(large.join(pairs, "id").select("id", "shingles", "task")).groupBy("task").applyInArrow(
        compare, "a long, b long")
    return links.union(stars.where("near").select("id", "component"))


def _repeated_ids(signed: DataFrame, classes: DataFrame) -> DataFrame:
    """(a, b) links between the classes of rows that repeat a doc_id with another text."""
    repeated = (signed.groupBy("doc_id").agg(F.min("set_a").alias("lo"), F.max("set_a").alias("hi"))
                .where("lo < hi").select("doc_id"))
    own = (signed.select("doc_id", "set_a", "set_b").join(repeated, "doc_id", "left_semi")
           .join(classes.select("set_a", "set_b", "id"), ["set_a", "set_b"]).select("doc_id", "id"))
    return own.join(own.groupBy("doc_id").agg(F.min("id").alias("hub")), "doc_id").select("id", "hub").distinct()


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Group documents whose word-shingle sets have a Jaccard similarity of ``percent`` / 100 or more.

    Returns (doc_id, n_shingles, component_id, kept) per row of ``docs``:
    component_id is the smallest doc_id reachable over links, kept marks that
    document.  Case counts only beyond A-Z.  A null or blank text has an empty
    set and is linked with nothing; a text shorter than a shingle is compared as
    a whole.  Rows that repeat a doc_id are one document: what is linked to any
    of their texts is in their group.  A row without a doc_id only counts as a
    copy of documents with the same set, and is kept if there are none.  Further
    columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    signed = signatures(docs, words).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    named = signed.where("n_shingles > 0 and doc_id is not null")
    same = named.groupBy("set_a", "set_b").agg(F.min("row").alias("id"), F.min("doc_id").alias("first"))
    # written once, since all further steps read the classes
    classes = signed.withColumnRenamed("row", "id").join(same.select("id", "first"), "id").checkpoint()
    near = candidate_clusters(classes, percent / 100)
    sizes = near.groupBy("component").agg(F.count("*").alias("n"))
    clusters = near.join(sizes, "component").join(classes.select("id", "doc_id", "text_key"), "id")
    links = exact_links(docs, clusters, percent, words).union(_repeated_ids(named, classes))
    groups = connected_components(links).join(classes.select("id", "first"), "id")
    smallest = groups.groupBy("component").agg(F.min("first").alias("smallest"))
    groups = groups.join(smallest, "component").select("id", "smallest")
    found = classes.select("id", "set_a", "set_b", "first").join(groups, "id", "left").select(
        "set_a", "set_b", F.coalesce("smallest", "first").alias("component_id"))
    return (signed.join(found, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))

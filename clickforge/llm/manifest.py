"""A Merkle tree over all documents, which proves single documents and recomputes its root from them.

The documents of each source, by doc_id, are the leaves of a tree in which up to
16 consecutive nodes have one parent.  The roots of these trees, by source, are
the leaves of a last tree.  Digests are SHA-256 in hexadecimal: 64 characters,
which is exactly one block of that hash.  So a parent can keep the state its hash
had before each child, 32 bytes each.  To fold a changed child, the hash goes on
from the state before it: it takes the new digest and the siblings to the right
of it, and never the ones to the left.

``build_manifest`` writes every level of the trees as a Parquet table, states
included; ``check_documents`` reads them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

FAN_OUT = 16
PRIMES = [n for n in range(2, 312) if all(n % d for d in range(2, isqrt(n) + 1))]
STEP = "struct<slot: int, state: binary, siblings: array<string>>"


def _cube_root(n: int) -> int:
    root = round(n ** (1 / 3))
    while root ** 3 > n:
        root -= 1
    while (root + 1) ** 3 <= n:
        root += 1
    return root


# SHA-256 takes its constants from the roots of primes: the first 32 bits behind the point
START = np.array([isqrt(p << 64) & 0xFFFFFFFF for p in PRIMES[:8]], np.uint32)
ROUNDS = np.array([_cube_root(p << 96) & 0xFFFFFFFF for p in PRIMES], np.uint32)


def _turn(x: np.ndarray, *places: int) -> np.ndarray:
    out = x >> np.uint32(places[0]) | x << np.uint32(32 - places[0])
    for n in places[1:]:
        out = out ^ (x >> np.uint32(n) | x << np.uint32(32 - n))
    return out


def take_block(states: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """The SHA-256 states (8 words by hashes) after one more block each (16 words by hashes)."""
    words = list(blocks)
    for t in range(16, 64):
        x, y = words[t - 15], words[t - 2]
        words.append(words[t - 16] + (_turn(x, 7, 18) ^ x >> np.uint32(3))
                     + words[t - 7] + (_turn(y, 17, 19) ^ y >> np.uint32(10)))
    a, b, c, d, e, f, g, h = states
    for word, constant in zip(words, ROUNDS):
        new = h + _turn(e, 6, 11, 25) + (g ^ e & (f ^ g)) + constant + word
        a, b, c, d, e, f, g, h = new + _turn(a, 2, 13, 22) + (a & b | c & (a | b)), a, b, c, d + new, e, f, g
    return states + np.stack([a, b, c, d, e, f, g, h])


def take_digests(states: np.ndarray, digests: np.ndarray, at: np.ndarray, sizes: np.ndarray,
                 before: np.ndarray | None = None) -> np.ndarray:
    """States after ``sizes`` digests each, from place ``at`` on; ``before`` gets the state before each of them."""
    states = states.copy()
    for step in range(int(sizes.max(initial=0))):
        live = np.flatnonzero(sizes > step)
        if before is not None:
            before[:, at[live] + step] = states[:, live]
        states[:, live] = take_block(states[:, live], digests[:, at[live] + step])
    return states


def finish(states: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The digests, as blocks for a next hash, of hashes that took ``sizes`` digests."""
    last = np.zeros((16, states.shape[1]), np.uint32)
    last[0], last[15] = 1 << 31, 512 * sizes
    return as_blocks(take_block(states, last).T.astype(">u4").tobytes().hex().encode())


def as_blocks(digests: bytes) -> np.ndarray:
    return np.frombuffer(digests, ">u4").reshape(-1, 16).T.astype(np.uint32)


def as_text(blocks: np.ndarray) -> pa.Array:
    data = blocks.T.astype(">u4").tobytes()
    return pa.Array.from_buffers(pa.string(), blocks.shape[1], [None, pa.py_buffer(np.arange(0, len(data) + 1, 64, np.int32)),
                                                                pa.py_buffer(data)])


def _bytes(digests: pa.Array) -> bytes:
    return "".join(digests.to_pylist()).encode()


def _offsets(lists: pa.ListArray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))]).astype(np.int64)


def _hash_run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Digest of each list of child digests, and the states before each child."""
    for children in batches:
        at, blocks = _offsets(children), as_blocks(_bytes(children.flatten()))
        before = np.zeros((8, blocks.shape[1]), np.uint32)
        sizes = np.diff(at)
        states = take_digests(np.repeat(START[:, None], len(sizes), 1), blocks, at[:-1], sizes, before)
        kept = pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((32 * at).astype(np.int32)),
                                                               pa.py_buffer(before.T.tobytes())])
        yield pa.StructArray.from_arrays([as_text(finish(states, sizes)), kept], ["digest", "states"])


def _fold_run(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """For each member of a run: the root that its found digest leads to, and the digest of all its siblings."""
    for hashed, children, states, found, steps in batches:
        hashed = hashed.to_numpy(zero_copy_only=False)
        at, raw = _offsets(children), _bytes(children.flatten())
        sizes = np.diff(at)
        run, place = np.repeat(np.arange(len(sizes)), sizes), np.arange(at[-1])
        blocks = as_blocks(raw)
        new = as_blocks(_bytes(found.flatten()))
        before = np.frombuffer(b"".join(states.to_pylist()), np.uint32).reshape(-1, 8).T
        # a parent goes on from its state before the slot, with the new digest and the siblings to the right
        live = np.flatnonzero(hashed[run])
        hashes = take_block(before[:, live], new[:, live])
        hashes = take_digests(hashes, blocks, place[live] + 1, at[run[live] + 1] - place[live] - 1)
        new[:, live] = finish(hashes, sizes[run[live]])
        # the same at every parent above, whose step all members of the run share
        up, step = _offsets(steps), steps.flatten()
        slots = step.field("slot").to_numpy(zero_copy_only=False).astype(np.int64)
        siblings = step.field("siblings")
        beside, above = _offsets(siblings), _bytes(siblings.flatten())
        blocks = as_blocks(above)
        before = np.frombuffer(b"".join(step.field("state").to_pylist()), np.uint32).reshape(-1, 8).T
        for level in range(int(np.diff(up).max(initial=0))):
            live = np.flatnonzero(np.diff(up)[run] > level)
            at_step = up[run[live]] + level
            hashes = take_block(before[:, at_step], new[:, live])
            right = beside[at_step] + slots[at_step]
            hashes = take_digests(hashes, blocks, right, beside[at_step + 1] - right)
            new[:, live] = finish(hashes, beside[at_step + 1] - beside[at_step] + 1)
        proofs = []
        for r, i in zip(run.tolist(), place.tolist()):
            own = raw[64 * at[r]:64 * i] + raw[64 * (i + 1):64 * at[r + 1]]
            proofs.append(hashlib.sha256(own + above[64 * beside[up[r]]:64 * beside[up[r + 1]]]).hexdigest())
        lists = [pa.ListArray.from_arrays(at.astype(np.int32), x) for x in (as_text(new), pa.array(proofs, pa.string()))]
        yield pa.StructArray.from_arrays(lists, ["folded", "proofs"])


def row_digest(*values: Column) -> Column:
    """SHA-256 of a row: each value as text after its number of bytes and a colon, or ``-`` for null."""
    texts = [value.cast("string") for value in values]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame, order: list[str], path: str) -> DataFrame:
    """Add ``pos``, the place of each leaf in its ``tree`` by ``order``, and ``n``, the leaves of the tree.

    Rows are numbered where they lie after one sort over all trees, so a large
    tree spreads over many tasks.  They are written first: numbers then stay the
    same when a task is repeated.
    """
    ordered = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ordered.withColumn("row", F.monotonically_increasing_id()).write.parquet(path)
    rows = leaves.sparkSession.read.parquet(path).withColumn("part", F.expr("shiftright(row, 33)"))
    # one row for each tree in each part of the sort
    parts = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    tree = W.partitionBy("tree")
    parts = parts.select("tree", "part", F.sum("size").over(tree).alias("n"),
                         (F.sum("size").over(tree.orderBy("part")) - F.col("size") - F.col("first")).alias("shift"))
    return rows.join(parts, ["tree", "part"]).withColumn("pos", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _write_levels(leaves: DataFrame, path: str) -> list[DataFrame]:
    """Write the parents of ``leaves`` (tree, n, pos, digest, member), their parents and so on up to each tree's root.

    The only leaf of a tree is its root: its row at the first level takes the digest as it is.
    """
    most, nodes, levels = leaves.agg(F.max("n")).first()[0] or 0, leaves, []
    while most:
        runs = (nodes.groupBy("tree", "n", F.expr(f"pos div {FAN_OUT}").alias("pos"))
                .agg(F.sort_array(F.collect_list(F.struct(F.col("pos").alias("at"), "digest", "member"))).alias("nodes"))
                .withColumn("hashed", F.col("n") > 1).withColumn("children", F.col("nodes.digest")))
        runs = runs.withColumn("parent", F.arrow_udf(_hash_run, "digest string, states binary")("children"))
        runs.select("tree", F.expr(f"(n + {FAN_OUT - 1}) div {FAN_OUT}").alias("n"), "pos", "hashed", "children",
                    F.col("nodes.member").alias("members"), "parent.states",
                    F.when(F.col("hashed"), F.col("parent.digest")).otherwise(F.col("children")[0]).alias("digest")
                    ).write.parquet(f"{path}-{len(levels)}")
        levels.append(leaves.sparkSession.read.parquet(f"{path}-{len(levels)}"))
        if most <= FAN_OUT:
            break
        most = -(-most // FAN_OUT)
        nodes = levels[-1].where("n > 1").select("tree", "n", "pos", "digest", F.lit(None).cast("string").alias("member"))
    return levels


def _roots(levels: list[DataFrame]) -> DataFrame:
    roots = [level.where("n = 1").select("tree", "digest") for level in levels]
    for more in roots[1:]:
        roots[0] = roots[0].union(more)
    return roots[0]


def _members(runs: DataFrame) -> DataFrame:
    """(tree, pos, member, steps, subroot) of every child of ``runs``; the steps lead from it to the root."""
    step = F.expr("struct(int(slot) as slot, substring(states, 32 * slot + 1, 32) as state, concat(slice(children, 1, slot), "
                  "slice(children, slot + 2, size(children))) as siblings)")
    opened = runs.select("*", F.posexplode("members").alias("slot", "member"))
    return opened.select("tree", (F.col("pos") * FAN_OUT + F.col("slot")).alias("pos"), "member", "subroot",
                         F.when(F.col("hashed"), F.concat(F.array(step), "steps")).otherwise(F.col("steps")).alias("steps"))


def _with_steps(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The lowest level with the ``steps`` from each run to the root; ``above`` has those of each tree's root."""
    runs = None
    for level in reversed(levels):
        found = level.where("n = 1").join(above, "tree")
        if runs is not None:
            found = found.unionByName(level.where("n > 1").join(_members(runs).drop("member"), ["tree", "pos"]))
        runs = found
    return runs


class Manifest(NamedTuple):
    """The root, and the tables of all parents by level: over documents in each source, and over sources."""

    root: str | None
    documents: list[DataFrame]
    sources: list[DataFrame]


def build_manifest(rows: DataFrame, path: str) -> Manifest:
    """Write the manifest of ``rows`` (doc_id, source, digest, found) under ``path``.

    ``found`` is the digest to check for that document, such as that of its copy
    elsewhere.  Rows without a source have a tree of their own, before the
    others; those without a doc_id come first in their tree.  Rows of equal doc_id
    are ordered by digest.  An empty table has no root.
    """
    leaves = rows.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), "digest",
                         F.struct("doc_id", "found").alias("member"))
    documents = _write_levels(_numbered(leaves, ["member.doc_id", "digest", "member.found"], f"{path}/leaves"),
                              f"{path}/documents")
    if not documents:
        return Manifest(None, [], [])
    subroots = _roots(documents).select(F.lit("").alias("tree"), "digest", F.col("tree").alias("member"))
    sources = _write_levels(_numbered(subroots, ["member"], f"{path}/subroots"), f"{path}/sources")
    return Manifest(_roots(sources).first()["digest"], documents, sources)


def check_documents(spark: SparkSession, manifest: Manifest) -> DataFrame:
    """Fold every document's ``found`` digest up to the root.

    Returns doc_id, leaf (the digest in the manifest), subroot (the root of the
    source's tree), root, proof_sha256 (digest of all siblings on the way up, from
    left to right) and folded_root, which equals root only if ``found`` equals leaf.
    """
    if manifest.root is None:
        return spark.createDataFrame([], "doc_id long, leaf string, subroot string, root string, proof_sha256 string, "
                                         "folded_root string")
    start = _roots(manifest.sources).select("tree", F.lit("").alias("subroot"), F.array().cast(f"array<{STEP}>").alias("steps"))
    above = _members(_with_steps(manifest.sources, start)).select(F.col("member").alias("tree"), "steps")
    above = above.join(_roots(manifest.documents).withColumnRenamed("digest", "subroot"), "tree")
    fold = F.arrow_udf(_fold_run, "folded array<string>, proofs array<string>")
    runs = _with_steps(manifest.documents, above).withColumn(
        "fold", fold("hashed", "children", "states", "members.found", "steps"))
    every = F.arrays_zip(F.col("members.doc_id").alias("doc_id"), F.col("children").alias("leaf"),
                         F.col("fold.proofs").alias("proof"), F.col("fold.folded").alias("folded"))
    return runs.select("subroot", F.explode(every).alias("x")).select(
        "x.doc_id", "x.leaf", "subroot", F.lit(manifest.root).alias("root"), F.col("x.proof").alias("proof_sha256"),
        F.col("x.folded").alias("folded_root"))

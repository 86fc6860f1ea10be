"""Merkle manifest of a dataset, with a proof for every row.

Each row is a leaf, each value of a column (such as the language) a tree, and the roots of
these trees are the leaves of one last tree. Whoever knows its root can check a single row
with a short proof: the digests beside the path from the row to the root.

Proofs are made for many neighbouring leaves at once (an octopus proof). A block of leaves
works out which nodes outside it any of its proofs needs, fetches each of them once, derives
the nodes above its leaves itself, and then writes out the proof of each leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wavelake.llm.graph import cut_lineage
from wavelake.llm.ranking import with_positions

ARITY = 8
_BLOCK_BITS = 13
_TOP = "top"


def leaf_digest(*values: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes before it; a null is a dash."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to by its proof."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _levels(leaves: DataFrame) -> DataFrame:
    """All nodes (tree, level, position, size, digest) above and including the leaves. ``size`` is
    the number of nodes of the tree in that level; the root's is 1."""
    level, nodes, most = leaves.withColumn("level", F.lit(0)), None, leaves.agg(F.max("size")).first()[0] or 0
    while True:
        nodes = level if nodes is None else nodes.unionByName(level)
        if most <= 1:
            return nodes
        run = F.transform(F.array_sort(F.collect_list(F.struct("position", "digest"))), lambda x: x["digest"])
        parents = level.where("size > 1").groupBy("tree", F.expr(f"position div {ARITY}").alias("position"))
        level = cut_lineage(parents.agg((F.first("level") + 1).alias("level"), F.expr(f"(first(size) + {ARITY - 1}) div {ARITY}").alias("size"), F.sha2(F.array_join(run, ""), 256).alias("digest")))
        most = -(-most // ARITY)


def _up(low: int, high: int, size: int) -> Iterator[tuple[int, int, int, int]]:
    """For the nodes ``low`` up to ``high`` and those above them: where their runs of siblings
    begin and end in each level below the root."""
    while size > 1:
        begin, end = low // ARITY * ARITY, min(-(-high // ARITY) * ARITY, size)
        yield low, high, begin, end
        low, high, size = begin // ARITY, -(-end // ARITY), -(-size // ARITY)


def missing_nodes(low: int, high: int, size: int) -> list[tuple[int, int]]:
    """Level and position of each node that proofs of the leaves ``low`` up to ``high`` need and
    that does not follow from these leaves."""
    return [(level, i) for level, (a, b, begin, end) in enumerate(_up(low, high, size)) for i in chain(range(begin, a), range(b, end))]


def _asked(low: int, high: int, size: int, tree: int, trees: int) -> list[tuple[bool, int, int]]:
    return [(top, *node) for top, span in ((False, (low, high, size)), (True, (tree, tree + 1, trees))) for node in missing_nodes(*span)]


def _climb(digests: list[str], low: int, size: int, fetched: dict[tuple[int, int], str]) -> tuple[str, list[tuple[list[str], list[str]]]]:
    """The root, and for each level what stands before and after each known node in its run."""
    steps = []
    for level, (a, b, begin, end) in enumerate(_up(low, low + len(digests), size)):
        row = [fetched[level, i] for i in range(begin, a)] + digests + [fetched[level, i] for i in range(b, end)]
        runs = [row[i : i + ARITY] for i in range(0, len(row), ARITY)]
        steps.append((["".join(run[:i]) for run in runs for i in range(len(run))], ["".join(run[i + 1 :]) for run in runs for i in range(len(run))], begin))
        digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
    return digests[0], steps


def _expand(leaves: pa.Table, spans: pa.Table) -> pa.Table:
    """Proofs of one block of leaves. ``spans`` has, for each of its trees, the fetched nodes."""
    leaves, out = leaves.sort_by("place"), []
    trees = np.array(leaves["tree"].to_pylist(), object)
    for span in spans.to_pylist():
        chosen = np.flatnonzero(trees == span["of_tree"])
        rows = leaves.slice(chosen[0], len(chosen))
        fetched = {top: {(x["level"], x["position"]): x["digest"] for x in span["nodes"] if x["top"] == top} for top in (False, True)}
        subroot, steps = _climb(rows["digest"].to_pylist(), span["low"], span["size"], fetched[False])
        root, above = _climb([subroot], span["number"], span["trees"], fetched[True])
        places, columns = np.arange(span["low"], span["high"]), []
        for level, (before, after, begin) in enumerate(steps):
            columns.append([pa.array(x).take(pa.array(places // ARITY**level - begin)) for x in (before, after)])
        for level, (before, after, begin) in enumerate(above):
            own = span["number"] // ARITY**level - begin
            columns.append([pa.array([x[own]]).take(pa.array(np.zeros(len(places), np.int64))) for x in (before, after)])
        by_leaf = pa.array(np.arange(len(columns) * len(places)).reshape(len(columns), -1).T.ravel())
        sides = [pa.chunked_array([c[i] for c in columns], pa.string()).combine_chunks().take(by_leaf) if columns else pa.array([], pa.string()) for i in (0, 1)]
        offsets = pa.array(np.arange(len(places) + 1, dtype=np.int32) * len(columns))
        proof = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(sides, ["before", "after"]))
        constant = [pa.array([x] * len(places)) for x in (subroot, root)]
        out.append(pa.table([rows["row"], rows["digest"], *constant, proof], ["row", "leaf", "subroot", "root", "proof"]))
    return pa.concat_tables(out)


def merkle_proofs(leaves: DataFrame, tree: str, order: str, digest: str) -> DataFrame:
    """Every row of ``leaves`` with ``leaf`` (its digest), ``subroot`` (the root of its tree),
    ``root`` (that of the whole dataset) and ``proof``: for each level, the digests ``before`` and
    ``after`` the node on the leaf's path, joined. The other columns are in the struct ``row``.

    Rows with equal ``tree`` column form a tree, in which they ascend by ``order``, and by digest
    where that is equal; nulls come first in both. Every 8 consecutive nodes, the last ones
    being fewer, have the SHA-256 of their joined digests as parent, until one is left. The trees'
    roots, ordered by ``tree``, likewise lead to the root. Without rows there is no root.
    """
    # A key that is never null and sorts as the column does: nulls first.
    key = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = leaves.select(key.alias("tree"), F.col(order).alias("order"), F.col(digest).alias("digest"), F.struct("*").alias("row"))
    placed = with_positions(rows, ["tree"], ["order", "digest"]).withColumn("block", F.shiftright("place", _BLOCK_BITS))
    nodes = _levels(placed.select("tree", "position", "size", "digest"))
    subroots = with_positions(nodes.where("size = 1").select(F.col("tree").alias("of"), "digest"), [], ["of"])
    above = _levels(subroots.select(F.lit(_TOP).alias("tree"), "position", "size", "digest"))

    spans = placed.groupBy("block", "tree").agg(F.min("position").alias("low"), (F.max("position") + 1).alias("high"), F.first("size").alias("size"))
    spans = spans.join(subroots.select(F.col("of").alias("tree"), F.col("position").alias("number"), F.col("size").alias("trees")), "tree")
    ask = F.udf(_asked, "array<struct<top:boolean,level:int,position:bigint>>")
    asked = spans.withColumn("node", F.explode_outer(ask("low", "high", "size", "number", "trees"))).select(*spans.columns, "node.*")
    both = nodes.select("tree", "level", "position", "digest").unionByName(above.select("tree", "level", "position", "digest"))
    source = F.when(F.col("top"), F.lit(_TOP)).otherwise(F.col("tree"))
    found = asked.withColumn("source", source).join(both.withColumnRenamed("tree", "source"), ["source", "level", "position"], "left")
    node = F.when(F.col("digest").isNotNull(), F.struct("top", "level", "position", "digest"))
    spans = found.groupBy(*spans.columns).agg(F.collect_list(node).alias("nodes")).withColumnsRenamed({"block": "of_block", "tree": "of_tree"})

    out = f"row {rows.schema['row'].dataType.simpleString()}, leaf string, subroot string, root string, proof array<struct<before:string,after:string>>"
    return placed.select("block", "tree", "place", "digest", "row").groupBy("block").cogroup(spans.groupBy("of_block")).applyInArrow(_expand, out)


def dataset_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Digests and proofs of all documents, with a trial of the proofs: every third document or
    so (by a checksum of its id) is altered to lower case, and must no longer lead to the root."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    altered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, altered).otherwise(F.col("text"))
    others = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    leaves = docs.select("doc_id", "lang", leaf_digest(*others, F.col("text")).alias("digest"), leaf_digest(*others, text).alias("altered"))
    proofs = merkle_proofs(leaves, "lang", "doc_id", "digest")
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["before"], step["after"])), "")
    checked = proofs.select("row.doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), fold(F.col("row.altered"), F.col("proof")).alias("folded_root"))
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))

"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are leaves, in order of their key within each part of the dataset.  Every
``FANOUT`` consecutive nodes become one, until a part has a single node; the
parts' nodes are joined up in the same way to the root of the dataset.

The leaves of a part are cut into aligned blocks, each small enough for one
task, which hashes it to a single node.  From there the blocks climb together:
in each round those that sit at the same place below neighbouring ancestors
swap the ancestors' digests, and every block hashes the next ancestor itself.
After the last round each block knows the root and all siblings on its way up,
so nothing has to be sent back down.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.llm.positions import numbered
from satlake.llm.text import stage
from satlake.session import ship_package

FANOUT = 8
#: Levels of the tree that one task hashes by itself: blocks of 4,096 leaves.
BLOCK_LEVELS = 4

_PATH = "array<struct<before:string,after:string>>"


class Manifest(NamedTuple):
    """A written manifest: its leaves, the blocks that they are in, and how the leaves were made."""

    leaves: DataFrame
    blocks: DataFrame
    key: str
    part: str
    columns: list[str]
    block_levels: int


def leaf_digest(columns: list[str]) -> Column:
    """SHA-256 over the columns' values as text, each after its length in bytes and a colon; ``-`` for null."""
    pieces = []
    for name in columns:
        value = F.col(name).cast("string")
        pieces += [F.when(value.isNull(), F.lit("-")).otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"))),
                   F.coalesce(value, F.lit(""))]
    return F.sha2(F.concat(*pieces), 256)


def _part(column: str) -> Column:
    """The part as text that is never null and keeps the order, nulls first."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def _digest(*nodes: str) -> str:
    return sha256("".join(nodes).encode()).hexdigest()


def _levels(leaves: list[str], size: int, most: int) -> list[list[str]]:
    """The nodes of a block, level by level, up to ``most`` levels above the leaves or the top of a part of ``size``."""
    levels = [leaves]
    while size > 1 and len(levels) <= most:
        below = levels[-1]
        levels.append([_digest(*below[k:k + FANOUT]) for k in range(0, len(below), FANOUT)])
        size = -(-size // FANOUT)
    return levels


def _block_top(levels: int):
    def top(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        nodes = _levels(rows["leaf"].to_pylist(), rows["size"][0].as_py(), levels)[-1]
        return rows.slice(0, 1).select(["_part", "node", "size"]).append_column("digest", pa.array(nodes))
    return top


def climb(nodes: DataFrame) -> DataFrame:
    """Give every node the root of its part as ``digest`` and the siblings on the way there as ``path``.

    ``nodes`` has ``_part``, ``node`` (0, 1, 2 ... within it), ``size`` (their
    number) and ``digest``.  In each round groups of up to ``FANOUT`` rows
    swap digests.  If the last ancestor has fewer nodes below it than the
    others, these send theirs to several groups, so that every group is whole.
    """
    widest = nodes.agg(F.max("size")).first()[0] or 1
    state = nodes.withColumn("path", F.array().cast(_PATH))
    span = 1
    while span < widest:
        ancestor = F.expr(f"node div {span}")
        below = F.when(F.col("size") > span, F.least(F.lit(span), F.col("size") - ancestor * span)).otherwise(F.lit(span))
        sent = state.select("*", ancestor.alias("_up"), F.explode(
            F.sequence(F.col("node") % span, F.lit(span - 1).cast("long"), below.cast("long"))).alias("_lane"))
        group = Window.partitionBy("_part", F.expr(f"_up div {FANOUT}"), "_lane")
        met = sent.withColumn("_run", F.array_sort(F.collect_list(F.struct("_up", "digest")).over(group)))
        side = lambda keep: F.array_join(F.transform(F.filter("_run", keep), lambda n: n["digest"]), "")
        swapped = met.where(F.col("_lane") == F.col("node") % span).select(
            "*", side(lambda n: n["_up"] < F.col("_up")).alias("before"), side(lambda n: n["_up"] > F.col("_up")).alias("after"))
        climbing = F.col("size") > span
        state = swapped.select(
            "_part", "node", "size",
            F.when(climbing, F.sha2(F.concat("before", "digest", "after"), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(climbing, F.concat("path", F.array(F.struct("before", "after")))).otherwise(F.col("path")).alias("path"))
        span *= FANOUT
    return state


def build_manifest(rows: DataFrame, columns: list[str], key: str = "doc_id", part: str = "lang",
                   block_levels: int = BLOCK_LEVELS) -> Manifest:
    """Hash ``rows`` into a manifest, written under the checkpoint folder.

    The digest of a row covers ``columns``; other columns are ignored.  Nulls
    are allowed anywhere: a null part is a part of its own and comes first, as
    a null key does within its part.  Repeated rows are separate leaves; rows
    with equal keys are ordered by digest.  An empty table has no leaves and
    no root.
    """
    ship_package(rows.sparkSession)
    leaves = numbered(rows.select(F.col(key).alias("key"), _part(part).alias("_part"), leaf_digest(columns).alias("leaf")),
                      ["key", "leaf"], "_part")
    leaves = leaves.withColumn("node", F.expr(f"position div {FANOUT ** block_levels}"))
    tops = leaves.groupBy("_part", "node").applyInArrow(
        _block_top(block_levels), "_part string, node long, size long, digest string")
    count = F.ceil(F.col("size") / FANOUT ** block_levels)
    climbed = stage(climb(stage(tops.withColumn("size", count), "block-digests")), "block-paths")
    parts = numbered(climbed.where("node = 0").select(F.lit("").alias("_all"), F.col("_part").alias("_name"), "digest"),
                     ["_name"], "_all")
    top = climb(stage(parts.select(F.col("_all").alias("_part"), F.col("position").alias("node"), "size", "digest", "_name"),
                      "part-digests").drop("_name"))
    names = parts.select(F.col("position").alias("node"), F.col("_name").alias("_part"))
    roots = top.select("node", F.col("digest").alias("root"), F.col("path").alias("_rest")).join(names, "node").drop("node")
    blocks = climbed.join(roots, "_part").select(
        "_part", "node", F.col("digest").alias("subroot"), "root", F.concat("path", "_rest").alias("path"))
    return Manifest(leaves, stage(blocks, "manifest-blocks"), key, part, columns, block_levels)


def _siblings(leaves: list[str], size: int, most: int):
    """For each leaf of a block: the digests before and after its own, level by level up to the block's top."""
    levels = _levels(leaves, size, most)[:-1]
    for k in range(len(leaves)):
        way = []
        for nodes in levels:
            first = k - k % FANOUT
            way.append(("".join(nodes[first:k]), "".join(nodes[k + 1:first + FANOUT])))
            k //= FANOUT
        yield way


def _checked(levels: int):
    def check(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        upper = [(step["before"], step["after"]) for step in block["path"][0].as_py()]
        root = block["root"][0].as_py()
        proofs, folded = [], []
        for way, seen in zip(_siblings(rows["leaf"].to_pylist(), rows["size"][0].as_py(), levels), rows["seen"].to_pylist()):
            way += upper
            proofs.append(_digest(*(side for step in way for side in step)))
            for before, after in way if seen else ():
                seen = _digest(before, seen, after)
            folded.append(seen)
        same = lambda name: pa.array([block[name][0].as_py()] * len(rows), pa.string())
        return pa.table([rows["key"], rows["leaf"], same("subroot"), same("root"), pa.array(proofs, pa.string()),
                         pa.array(folded, pa.string()), pa.array([f == root for f in folded], pa.bool_())],
                        names=["key", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])
    return check


def _proven(levels: int):
    def prove(rows: pa.Table, block: pa.Table) -> pa.Table:
        rows = rows.sort_by("position")
        upper = [(step["before"], step["after"]) for step in block["path"][0].as_py()]
        ways = [[{"before": b, "after": a} for b, a in way + upper]
                for way in _siblings(rows["leaf"].to_pylist(), rows["size"][0].as_py(), levels)]
        step = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return pa.table([rows["key"], rows["leaf"], pa.array(ways, step), pa.array([block["root"][0].as_py()] * len(rows), pa.string())],
                        names=["key", "leaf", "proof", "root"])
    return prove


def _by_block(leaves: DataFrame, manifest: Manifest, function, columns: str) -> DataFrame:
    key = leaves.schema["key"].dataType.simpleString()
    found = leaves.groupBy("_part", "node").cogroup(manifest.blocks.groupBy("_part", "node")).applyInArrow(
        function(manifest.block_levels), f"key {key}, leaf string, {columns}")
    return found.withColumnRenamed("key", manifest.key)


def row_proofs(manifest: Manifest) -> DataFrame:
    """Per leaf: its key, digest, the ``root`` and the ``proof``.

    The proof lists, from the leaf up, the digests before and after its own.
    Hashing ``before``, the node and ``after`` again and again gives the root.
    """
    return _by_block(manifest.leaves, manifest, _proven, f"proof {_PATH}, root string")


def _copies(rows: DataFrame, digest: str) -> DataFrame:
    """Number the rows of a key, so that repeated keys can be matched one to one."""
    return rows.withColumn("_copy", F.row_number().over(Window.partitionBy("key").orderBy(digest)))


def check_rows(manifest: Manifest, rows: DataFrame) -> DataFrame:
    """Hash ``rows``, a later copy of the dataset, and tell for each leaf whether its row is still the same.

    Returns per leaf the key, ``leaf``, ``subroot`` (of its part), ``root``,
    ``proof_sha256`` (digest of all siblings, from the leaf up and left to
    right), ``folded_root`` (the root that the row of the copy leads to) and
    ``verified``.  A row that the copy lacks has no folded root and is not
    verified; rows that only the copy has are not listed.  Rows with equal keys
    are compared in the order of their digests, so a change to one of them can
    show at several.
    """
    seen = _copies(rows.select(F.col(manifest.key).alias("key"), leaf_digest(manifest.columns).alias("seen")), "seen")
    seen = seen.select(F.col("key").alias("_key"), F.col("_copy").alias("_nth"), "seen")
    leaves = _copies(manifest.leaves, "leaf")
    matched = leaves.join(seen, leaves.key.eqNullSafe(seen._key) & (leaves._copy == seen._nth), "left").select(
        "key", "_part", "node", "position", "size", "leaf", "seen")
    return _by_block(matched, manifest, _checked,
                     "subroot string, root string, proof_sha256 string, folded_root string, verified boolean").withColumn(
        "verified", F.coalesce("verified", F.lit(False)))

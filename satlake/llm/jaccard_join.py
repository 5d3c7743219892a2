"""N-gram Jaccard join: link texts whose word shingles overlap, and label the linked groups.

Comparing pairs directly fails on large corpora, so the join narrows them down
in steps that never lose a link:

1. Texts with equal shingle sets are one set from here on.
2. A set that shares too few shingles with all others together is done.
   Shingles seen in one set only are counted to find these; in ordinary prose
   that is nearly every set.
3. Prefix filter under several global orders: two linked sets share one of the
   first shingles of *every* order that sorts all shingles the same way.  Each
   order puts frequent shingles last and breaks ties differently.  Sets that
   share a prefix shingle are connected, separately for each order, and only
   sets connected under all orders stay candidates of each other.
4. In a large corpus, passages that many texts share chain unrelated sets into
   huge groups.  These are split by the same filter once more, with shingles
   counted inside the group, until nothing more comes off.
5. Candidates are verified on their whole sets.  Large candidate groups are cut
   into blocks, and each pair of blocks is verified by a task of its own.  A
   search over the sets not yet reached makes tight groups cheap and returns a
   tree of links instead of all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.llm import text as tx
from satlake.operators.graph import connected_components
from satlake.session import ship_package

ORDERS = 2
#: Bits of a set's name.  Sets that happen to share a name are compared with each other, whatever their shingles.
NAME_BITS = 48
#: Share of all shingle hashes that step 2 counts.
COUNTED_SHARE = 0.25
#: Most frequent shingles known to every executor, 16 bytes each.
FREQUENT_SHINGLES = 1 << 20
#: Ids of remaining texts that may be broadcast, about 16 bytes each; more are joined by a shuffle.
BROADCAST_IDS = 1 << 21
#: Shingles of one block of candidates.
BLOCK_SHINGLES = 1 << 21
_SEEDS = np.array([0x243F6A8885A308D3, 0x13198A2E03707344, 0xA4093822299F31D0, 0x082EFA98EC4E6C89], np.uint64)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of every text; a shorter text is one shingle."""
    found = tx.words(column)
    hashes = tx.window_hashes(found.hashes, size)
    for first, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        if end - first >= size:
            yield np.unique(hashes[first:end - size + 1])
        else:
            yield tx.window_hashes(found.hashes[first:end], end - first)[:end - first]


def _set_id(shingles: np.ndarray) -> bytes:
    return np.array([tx.mix(shingles ^ seed).sum(dtype=np.uint64) for seed in _SEEDS[:2]], np.uint64).tobytes()


def _node(set_id: bytes, bits: int) -> int:
    """A short name of a set, which another set may have too."""
    return int.from_bytes(set_id[:8], "little") & ((1 << bits) - 1)


def _longs(rows: list[np.ndarray]) -> pa.Array:
    """Arrow lists of 64-bit integers."""
    ends = np.cumsum([0, *map(len, rows)])
    flat = np.concatenate(rows).view(np.int64) if rows else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat, pa.int64()))


def _shingler(size: int, share: float, name_bits: int):
    """A function for ``mapInArrow``: (id, text) to (id, set_id, node, n_shingles, shingles below ``share``)."""
    limit = np.uint64(int(share * 2**32) * 2**32 - 1)

    def run(batches):
        for batch in tx.pieces(batches, "text"):
            sets = list(_shingle_sets(batch.column("text"), size))
            ids = [_set_id(s) for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(ids, pa.binary()), pa.array([_node(i, name_bits) for i in ids], pa.int64()),
                 pa.array(map(len, sets), pa.int64()), _longs([s[s <= limit] for s in sets])],
                names=["id", "set_id", "node", "n_shingles", "shingles"])
    return run


def _least_overlap(n, percent: int):
    """Shingles that a set of ``n`` shares with any set that it links to, at least."""
    return (percent * n + 99) // 100


def _frequent(shingles: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles and the power of two of their counts, at most :data:`FREQUENT_SHINGLES`."""
    counted = tx.stage(shingles.groupBy("shingle").count().where("count >= 4").select(
        "shingle", F.floor(F.log2("count")).cast("int").alias("power")), "frequent-shingles")
    total, least = 0, 64
    for power, n in sorted(map(tuple, counted.groupBy("power").count().collect()), reverse=True):
        total += n
        if total > FREQUENT_SHINGLES:
            break
        least = power
    table = counted.where(F.col("power") >= least).toPandas().sort_values("shingle")
    return table["shingle"].to_numpy(np.int64), table["power"].to_numpy(np.int64)


def _prefixes(frequent, percent: int):
    """A function for ``mapInArrow``: each set's first shingles under every order, as (node, key).

    ``node`` and ``key`` carry the order's number, so one graph holds the graphs of all orders.
    """
    def run(batches):
        known, powers = frequent.value
        for batch in batches:
            nodes, keys = [], []
            flat = batch.column("shingles")
            values, ends = flat.flatten().to_numpy(), flat.offsets.to_numpy() - flat.offsets[0].as_py()
            at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
            rank = np.where(known[at] == values, powers[at], 0) if len(known) else np.zeros(len(values), np.int64)
            for node, first, end in zip(batch.column("node").to_pylist(), ends[:-1].tolist(), ends[1:].tolist()):
                n = end - first
                for k in range(ORDERS):
                    key = tx.mix(values[first:end].view(np.uint64) ^ _SEEDS[k + 2])
                    prefix = np.lexsort((key, rank[first:end]))[:n - _least_overlap(n, percent) + 1]
                    keys.append(key[prefix])
                    nodes.append(np.full(len(prefix), node * ORDERS + k, np.int64))
            if nodes:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(nodes)), pa.array(np.concatenate(keys).view(np.int64))],
                    names=["node", "key"])
    return run


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of several ranges, one range after the other."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def link_trees(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For every set, the position of the first set of its linked group.

    A set is compared with those that are not yet reached and contain one of
    its rarest shingles, as many as a linked set cannot miss.
    """
    sizes = np.array([len(s) for s in sets])
    names, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)[1:]
    begins = np.cumsum(sizes) - sizes
    holders = np.repeat(np.arange(len(sets)), sizes)[np.argsort(names, kind="stable")]
    held = np.cumsum(counts) - counts
    marked = np.zeros(len(counts), bool)
    root, open_ = np.full(len(sets), -1), np.ones(len(sets), bool)
    for seed in range(len(sets)):
        if not open_[seed]:
            continue
        open_[seed], root[seed], reached = False, seed, [seed]
        while reached:
            at = reached.pop()
            own = names[begins[at]:begins[at] + sizes[at]]
            rare = own[np.lexsort((own, counts[own]))][:sizes[at] - _least_overlap(sizes[at], percent) + 1]
            near = np.zeros(len(sets), bool)
            near[holders[_ranges(held[rare], counts[rare])]] = True
            near = np.flatnonzero(near & open_ & (100 * np.minimum(sizes, sizes[at]) >= percent * np.maximum(sizes, sizes[at])))
            if not len(near):
                continue
            marked[own] = True
            hits = marked[names[_ranges(begins[near], sizes[near])]]
            marked[own] = False
            shared = np.add.reduceat(hits, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            linked = near[100 * shared >= percent * (sizes[near] + sizes[at] - shared)]
            open_[linked], root[linked] = False, seed
            reached.extend(linked.tolist())
    return root


def _verify(percent: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.drop_duplicates("set_id")
        root = link_trees([np.asarray(s) for s in group["shingles"]], percent)
        ids = group["set_id"].to_numpy()
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"u": ids[linked], "v": ids[root[linked]]})
    return run


def _candidates(sets: DataFrame, percent: int) -> DataFrame:
    """(node, grouping) of the sets that are connected to another one under every order."""
    spark = sets.sparkSession
    frequent = spark.sparkContext.broadcast(_frequent(sets.select(F.explode("shingles").alias("shingle"))))
    prefixes = sets.select("node", "shingles").mapInArrow(_prefixes(frequent, percent), "node long, key long")
    hubs = prefixes.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    edges = tx.stage(prefixes.join(hubs, "key").where("node != hub").select(
        F.col("node").alias("u"), F.col("hub").alias("v")).distinct(), "prefix-edges")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    labels = connected_components(nodes, edges)
    found = (labels.groupBy(F.expr(f"node div {ORDERS}").alias("node"))
             .agg(F.count(F.lit(1)).alias("orders"), F.sort_array(F.collect_list("component")).alias("parts"))
             .where(F.col("orders") == ORDERS).select("node", F.xxhash64("parts").alias("grouping")))
    # Sets with the same name are one node, so no edge between them says that they belong together.
    namesakes = sets.groupBy("node").agg(F.min("set_id").alias("a"), F.max("set_id").alias("b")).where("a < b").select("node")
    return found.union(namesakes.join(found, "node", "left_anti").select("node", F.xxhash64("node")))


def _finer_groups(sets: DataFrame, percent: int) -> DataFrame:
    """(number, grouping) of the sets that may link to another one of their group, in groups as small as can be told.

    Shingles are ordered by how many sets of the group have them.  Those of one
    set only come first and lead to no other set, so they are just counted.
    """
    held = (sets.select("number", "n_shingles", "grouping", F.explode("shingles").alias("shingle"))
            .select("number", "n_shingles", F.xxhash64("grouping", "shingle").alias("key")))
    shared = held.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("holders > 1")
    own = Window.partitionBy("number")
    left = F.count(F.lit(1)).over(own) - F.floor((percent * F.col("n_shingles") + 99) / 100) + 1
    prefixes = tx.stage(shared.select("number", "key", left.alias("left"), F.row_number().over(own.orderBy("holders", "key")).alias("place"))
                        .where("place <= left").select("number", "key"), "group-prefixes")
    hubs = prefixes.groupBy("key").agg(F.min("number").alias("hub"))
    edges = tx.stage(prefixes.join(hubs, "key").where("number != hub").select(
        F.col("number").alias("u"), F.col("hub").alias("v")).distinct(), "group-edges")
    found = connected_components(edges.select(F.col("u").alias("node")).union(edges.select("v")), edges)
    return found.select(F.col("node").alias("number"), F.col("component").alias("grouping"))


def _split_large(grouped: DataFrame, percent: int, before: int | None = None) -> DataFrame:
    """``grouped`` with its large groups split up, as long as that takes a tenth of their shingles out of large groups."""
    columns = ["grouping", "set_id", "n_shingles", "shingles"]
    large = tx.stage(grouped.groupBy("grouping").agg(F.sum("n_shingles").alias("total")).where(F.col("total") > BLOCK_SHINGLES), "large-groups")
    total = large.agg(F.sum("total")).first()[0]
    if total is None or (before is not None and total > 0.9 * before):
        return grouped.select(columns)
    # Few rows: each stands for more than BLOCK_SHINGLES shingles.
    names = F.broadcast(large.select("grouping"))
    sets = tx.stage(grouped.join(names, "grouping", "left_semi").select(columns).dropDuplicates(["set_id"])
                    .withColumn("number", F.monotonically_increasing_id()), "large-group-sets")
    finer = tx.stage(sets.drop("grouping").join(_finer_groups(sets, percent), "number").select(columns), "finer-groups")
    return grouped.join(names, "grouping", "left_anti").select(columns).union(_split_large(finer, percent, total))


def _links(sets: DataFrame, candidates: DataFrame, percent: int) -> DataFrame:
    """Links (u, v) between sets that connect every linked group."""
    grouped = _split_large(sets.join(tx.stage(candidates, "candidate-groups"), "node"), percent)
    blocks = (grouped.groupBy("grouping").agg(F.count(F.lit(1)).alias("members"), F.sum("n_shingles").alias("total"))
              .where("members > 1")
              .select("grouping", F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("set_id"), "blocks").cast("int")
    paired = grouped.join(blocks, "grouping").select(
        "grouping", "set_id", "shingles", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    return paired.groupBy("grouping", F.least("own", "other"), F.greatest("own", "other")).applyInPandas(
        _verify(percent), "u binary, v binary")


def _broadcast_if_small(ids: DataFrame) -> DataFrame:
    """``ids`` with the hint to broadcast them if they are few; otherwise the join shuffles."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def jaccard_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                       percent: int = 80) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    Words end at ASCII white space and are compared with A-Z lower-cased.  Two
    texts link when ``100 * shared shingles >= percent * shingles of either``;
    a text of fewer words than a shingle is one shingle.  ``component_id`` is
    the smallest id reachable over links.  Null and empty texts have no
    shingles and link to nothing.  Repeated rows link to each other and are
    all returned.  A row without an id links to equal texts only.  An empty
    table gives an empty result; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    with tx.passing_tables(docs.sparkSession):
        members, labels = _labelled_sets(rows, shingle_words, percent)
    return members.join(labels, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))


def _labelled_sets(rows: DataFrame, shingle_words: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """The set of every row, and ``component_id`` of the sets that others are linked to."""
    spark = rows.sparkSession
    id_type = rows.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, set_id binary, node long, n_shingles long, shingles array<long>"
    # Texts are hashed again for the count, as their shingles would take about as much disk as the texts.
    sketched = rows.mapInArrow(_shingler(shingle_words, COUNTED_SHARE, NAME_BITS), schema)
    members = tx.stage(sketched.select("id", "set_id", "node", "n_shingles"), "shingle-members", keep=True)
    sets = members.where("n_shingles > 0").groupBy("set_id", "node", "n_shingles").agg(
        F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))

    # A shingle that occurs in one set only has the same least and greatest set.  Shingles are
    # told apart by 40 bits, which take less disk; those that agree in them count as one that is shared.
    lonely = (sketched.select("node", F.explode("shingles").alias("shingle"))
              .groupBy(F.shiftrightunsigned("shingle", 22).alias("shingle")).agg(F.min("node").alias("node"), F.max("node").alias("last"))
              .where(F.col("node") == F.col("last")).groupBy("node").agg(F.count(F.lit(1)).alias("lonely")))
    spare = F.col("n_shingles") - F.floor((percent * F.col("n_shingles") + 99) / 100)
    # Shingles of sets with the same name cannot be told apart here, so these sets stay open.
    alone = F.count(F.lit(1)).over(Window.partitionBy("node")) == 1
    sets = tx.stage(sets.join(lonely, "node", "left").select(
        "set_id", "first_id", "copies", (~alone | (F.coalesce("lonely", F.lit(0)) <= spare)).alias("open")), "shingle-sets")

    with tx.passing_tables(spark):
        open_ids = _broadcast_if_small(sets.where("open").select(F.col("first_id").alias("id")))
        full = tx.stage(rows.join(open_ids, "id", "left_semi").mapInArrow(_shingler(shingle_words, 1, NAME_BITS), schema)
                        .where("n_shingles > 0").drop("id"), "open-shingle-sets")
        links = tx.stage(_links(full, _candidates(full, percent), percent), "shingle-links", keep=True)
    linked = links.select(F.col("u").alias("node")).union(links.select("v")).distinct()
    parts = tx.stage(connected_components(linked, links).withColumnRenamed("node", "set_id"), "shingle-components")

    own = sets.where("copies > 1").join(parts, "set_id", "left_anti").select("set_id", F.col("first_id").alias("component_id"))
    least = sets.join(parts, "set_id").groupBy("component").agg(F.min("first_id").alias("component_id"))
    return members, tx.stage(parts.join(least, "component").select("set_id", "component_id").union(own), "component-labels", keep=True)


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """Keep the row with the smallest id of each linked group of ``docs``.  Rows without an id stay."""
    with tx.passing_tables(docs.sparkSession):
        found = jaccard_components(docs, id_col, **options)
        extra = tx.stage(found.where(F.col("component_id") != F.col(id_col)).select(id_col), "near-duplicates", keep=True)
    return docs.join(_broadcast_if_small(extra), id_col, "left_anti")

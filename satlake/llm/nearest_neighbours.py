"""Nearest neighbours by largest inner product, found along space-filling curves.

Every vector is projected to a few dimensions and shifted, several times with
other directions and shifts.  Each time a Hilbert curve puts all vectors in an
order in which close ones tend to be close.  Spark sorts the vectors along each
curve and cuts them into blocks; queries are compared with the blocks around their
own places on every curve.  The best of all curves are merged and ranked by the
exact product.

How many blocks lie around a query is measured, not guessed: for a bounded
sample of the queries the true neighbours are found by comparing with every
vector, and the window is as wide as most of them need.  Vectors without any
structure need wide windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from satlake.llm.positions import numbered
from satlake.llm.text import stage
from satlake.session import ship_package

CURVES = 4
#: Projected dimensions of a curve, and bits for each.
AXES, BITS = 4, 15
#: Vectors in a block along a curve.
BLOCK = 4096
#: Queries that are compared together, and blocks that one task compares them with.
GROUP, WINDOW_BLOCKS = 2048, 64
#: Queries whose true neighbours are looked up to set the width of the windows; a hash of the id decides which.
SAMPLE_QUERIES = 128
#: Queries multiplied with a block at a time.
_SLICE = 512


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of each cell (a row of whole numbers below ``2**bits``) on the Hilbert curve through all of them.

    From the coarsest bit to the finest, every axis decides how the finer
    levels are turned: its half of the cube either mirrors the first axis or
    swaps it with this one.  The Gray code of the turned bits is the index.
    """
    axes = [cells[:, k].astype(np.int64) for k in range(cells.shape[1])]
    for bit in range(bits - 1, 0, -1):
        finer = (1 << bit) - 1
        for k in range(len(axes)):
            upper = (axes[k] >> bit) & 1 == 1
            swap = np.where(upper, 0, (axes[0] ^ axes[k]) & finer)
            axes[0] = axes[0] ^ np.where(upper, finer, swap)
            axes[k] = axes[k] ^ swap if k else axes[0]
    index, parity = np.zeros(len(cells), np.int64), np.zeros(len(cells), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            parity ^= (axis >> bit) & 1
            index = index << 1 | parity
    return index


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1).astype(np.float64)


def _curve_keys(dimensions: int, longest: float, seed: int):
    """A function for ``mapInArrow`` that adds each vector's place on every curve.

    A further coordinate gives all vectors the length of the longest, and
    queries get that length by scaling.  The largest inner product is then the
    smallest distance.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(seed)
        turned = [np.linalg.qr(rng.normal(size=(dimensions + 1, dimensions + 1)))[0][:, :AXES] for _ in range(CURVES)]
        shifts = rng.uniform(0, 0.5, (CURVES, min(AXES, dimensions + 1)))
        for batch in batches:
            if not len(batch):
                continue
            points = _matrix(batch.column("vector"))
            length = np.linalg.norm(points, axis=1)
            query = batch.column("is_query").to_numpy(zero_copy_only=False)
            points = points / np.where(query, length, longest)[:, None]
            rest = np.where(query, 0, np.sqrt(np.maximum(0, 1 - (length / longest) ** 2)))
            points = np.column_stack([points, rest])
            keys = []
            for axes, shift in zip(turned, shifts):
                # Four standard deviations of a coordinate to either side fill half of the cube; the shift moves them in it.
                place = np.clip(points @ axes * np.sqrt(dimensions + 1) / 16 + 0.25, 0, 0.5) + shift
                keys.append(hilbert_index((place * ((1 << BITS) - 1)).astype(np.int64), BITS))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("is_query"), pa.array(list(np.column_stack(keys)), pa.list_(pa.int64()))],
                names=["id", "is_query", "keys"])
    return add


def _ranks(ids: pa.Array) -> np.ndarray:
    """The place of each id among all of them."""
    return np.argsort(np.argsort(ids.to_numpy(zero_copy_only=False), kind="stable"))


def _best(queries: np.ndarray, vectors: np.ndarray, order: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` vectors with the largest product for each query: row, column and score; ties go by ``order``."""
    rows, columns, scores = [], [], []
    for start in range(0, len(queries), _SLICE):
        part = queries[start:start + _SLICE]
        rough = part @ vectors.T
        if rough.shape[1] > k:
            # The products of a whole matrix can differ in their last bits, so what is nearly as good is looked at again.
            least = np.partition(rough, -k, axis=1)[:, -k]
            row, column = np.nonzero(rough >= (least - 1e-9 * (1 + np.abs(least)))[:, None])
        else:
            row, column = (x.ravel() for x in np.indices(rough.shape))
        score = (part[row] * vectors[column]).sum(axis=1)
        by = np.lexsort((order[column], -score, row))
        row, column, score = row[by], column[by], score[by]
        top = np.arange(len(row)) - np.searchsorted(row, row) < k
        rows.append(row[top] + start), columns.append(column[top]), scores.append(score[top])
    return np.concatenate(rows), np.concatenate(columns), np.concatenate(scores)


def _compare_windows(k: int):
    """A function for ``mapInArrow``: the best vectors of each window for its queries.

    A window's rows come one after the other: first its queries, then the
    blocks of vectors in it.  Only the best of a block are kept.
    """
    def merged(asked: pa.StructArray, best: list) -> pa.RecordBatch:
        row, score = (np.concatenate([b[k] for b in best]) for k in (0, 2))
        ids = pa.concat_arrays([b[1] for b in best])
        by = np.lexsort((_ranks(ids), -score, row))
        top = by[np.arange(len(row)) - np.searchsorted(row[by], row[by]) < k]
        return pa.RecordBatch.from_arrays([asked.field("id").take(pa.array(row[top])), ids.take(pa.array(top)), pa.array(score[top])],
                                          names=["query_id", "id", "score"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, best = None, []
        for batch in batches:
            for block, members in zip(batch.column("block").to_pylist(), batch.column("members")):
                members = members.values
                if block is None:
                    if best:
                        yield merged(asked, best)
                    asked, queries, best = members, _matrix(members.field("vector")), []
                else:
                    ids = members.field("id")
                    row, column, score = _best(queries, _matrix(members.field("vector")), _ranks(ids), k)
                    best.append((row, ids.take(pa.array(column)), score))
        if best:
            yield merged(asked, best)
    return compare


def _compare_all(ids: list, queries: np.ndarray, id_type: pa.DataType, k: int):
    """A function for ``mapInArrow``: the best vectors of each batch for a few queries."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                row, column, score = _best(queries, _matrix(batch.column("vector")), _ranks(batch.column("id")), k)
                yield pa.RecordBatch.from_arrays([pa.array(ids, id_type).take(pa.array(row)), batch.column("id").take(pa.array(column)),
                                                  pa.array(score)], names=["query_id", "id", "score"])
    return compare


def _first(rows: DataFrame, k: int, within: str, *order: Column | str) -> DataFrame:
    return rows.withColumn("_nth", F.row_number().over(Window.partitionBy(within).orderBy(*order))).where(F.col("_nth") <= k)


def _usable(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids and vectors without nulls, infinite parts or the length 0; each row once."""
    whole = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    named = rows.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    return named.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & whole & F.exists("vector", lambda x: x != 0)).distinct()


def _window(places: DataFrame, vectors: DataFrame, queries: DataFrame, k: int, recall: float, result: str) -> int:
    """Blocks to either side in which ``recall`` of the true neighbours of a sample of the queries lie on some curve."""
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).toArrow()
    asked = _compare_all(sample["id"].to_pylist(), _matrix(sample["vector"].combine_chunks()), sample["id"].type, k + 1)
    true = _first(vectors.select("id", "vector").mapInArrow(asked, result), k + 1, "query_id", F.col("score").desc(), "id").where(
        "id <> query_id").select("query_id", "id")
    at = places.select("curve", "id", "is_query", "block")
    own = at.where("is_query").select(F.col("id").alias("query_id"), "curve", F.col("block").alias("own"))
    steps = (true.join(at.where("not is_query"), "id").join(own, ["query_id", "curve"])
             .groupBy("query_id", "id").agg(F.min(F.abs(F.col("block") - F.col("own"))).alias("steps")))
    needed = steps.groupBy("steps").count().orderBy("steps").collect()
    total, reached = sum(r["count"] for r in needed), 0
    for row in needed:
        reached += row["count"]
        if reached >= recall * total:
            return row["steps"]
    return 0


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.95, key: str = "vec_id",
                       vector: str = "embedding", seed: int = 11) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``, all but the query's own row.

    Returns ``query_id``, ``rank`` (from 1), the neighbour's key and ``score``,
    the exact product in double precision; equal scores go by the key.  The
    windows are set so that ``recall`` of the true neighbours are found.
    Vectors that are null or zero, hold null or infinite parts, or have another
    number of dimensions than most take no part, nor do rows with a null key.
    Repeated rows count once.  Equal vectors share one place on the curves,
    however many they are.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = _usable(vectors, key, vector)
    stats = usable.agg(F.mode(F.size("vector"), True), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))).first()
    id_type = usable.schema["id"].dataType.simpleString()
    result = f"query_id {id_type}, id {id_type}, score double"
    if stats[0] is None:
        return spark.createDataFrame([], f"query_id {id_type}, rank int, {key} {id_type}, score double")
    dimensions = F.size("vector") == stats[0]
    # Only the first k + 1 of equal vectors can be among the k nearest of any query.
    alike = _first(usable.where(dimensions), k + 1, "vector", "id").groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    indexed = stage(alike.select(F.element_at("ids", 1).alias("id"), "vector", "ids"), "distinct-vectors")
    asked = stage(_usable(queries, key, vector).where(dimensions), "query-vectors")

    both = indexed.select("id", "vector", F.lit(False).alias("is_query")).unionByName(asked.withColumn("is_query", F.lit(True)))
    keyed = both.mapInArrow(_curve_keys(stats[0], float(np.sqrt(stats[1])), seed), f"id {id_type}, is_query boolean, keys array<long>")
    places = numbered(keyed.select("id", "is_query", F.posexplode("keys").alias("curve", "place")), ["place", "is_query", "id"], "curve")
    places = stage(places.select("curve", "id", "is_query", F.expr(f"position div {BLOCK}").alias("block"),
                                 F.expr(f"(size - 1) div {BLOCK}").alias("last")), "places-on-curves")
    width = _window(places, indexed, asked, k, recall, result)

    # Queries that are close on a curve form a group, which needs the blocks around all of them.
    nth = numbered(places.where("is_query").select("curve", "id", "block", "last"), ["block", "id"], "curve")
    grouped = nth.withColumn("group", F.expr(f"position div {GROUP}"))
    reach = grouped.groupBy("curve", "group").agg(F.greatest(F.min("block") - width, F.lit(0)).alias("start"),
                                                  F.least(F.max("block") + width, F.max("last")).alias("end"))
    part = F.expr(f"(block - start) div {WINDOW_BLOCKS}").alias("part")
    members = F.collect_list(F.struct("id", "vector")).alias("members")
    blocks = places.where("not is_query").join(indexed.select("id", "vector"), "id").groupBy("curve", "block").agg(members)
    needed = reach.select("curve", "group", "start", F.explode(F.sequence("start", "end")).alias("block"))
    window = ["curve", "group", "part"]
    data = needed.join(blocks, ["curve", "block"]).select("curve", "group", part, "block", "members")
    asking = (grouped.join(asked, "id").groupBy("curve", "group").agg(members).join(reach, ["curve", "group"])
              .select("curve", "group", F.explode(F.sequence(F.lit(0).cast("long"), F.expr(f"(end - start) div {WINDOW_BLOCKS}"))).alias("part"),
                      F.lit(None).cast("long").alias("block"), "members"))
    windows = asking.unionByName(data).repartition(*window).sortWithinPartitions(*window, F.col("block").asc_nulls_first())
    found = windows.select("block", "members").mapInArrow(_compare_windows(k + 1), result).distinct()
    best = _first(found, k + 1, "query_id", F.col("score").desc(), "id").drop("_nth")
    each = best.join(indexed.select("id", "ids"), "id").select("query_id", "score", F.explode("ids").alias("id")).where("id <> query_id")
    return _first(each, k, "query_id", F.col("score").desc(), "id").select(
        "query_id", F.col("_nth").alias("rank"), F.col("id").alias(key), "score")

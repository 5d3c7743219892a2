"""Resampling a corpus toward a target: documents that read like the target are drawn more often.

Words fall into a fixed number of buckets.  How much more common a bucket is in
the target than in the corpus gives its gain, and a document's weight is the
sum of its words' gains.  A random number that depends on the document's id
alone is added to each weight; the highest sums are the sample (the Gumbel
trick for drawing without replacement in proportion to the weights).

The lowest score in the sample is found without sorting: random pivots split
the scores, the rows below, at and above each are counted, and only the part
that holds the wanted row is looked at again.  Only the winners are sorted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from satlake.llm import text as tx
from satlake.llm.positions import numbered
from satlake.session import ship_package

#: Buckets that words are counted in; their counts and gains are the only tables that pass through the driver.
BUCKETS = 10_000
PIVOTS = 64

#: Bytes of a word that are looked up in tables; longer words are rare and handled one by one.
_SHORT = 32
#: What a byte adds to the CRC-32 of a word, by its distance from the word's end, and the CRC-32 of so many zero bytes.
_zeros = np.array([crc32(bytes(n)) for n in range(_SHORT + 1)], np.uint32)
_share = np.array([[crc32(bytes([b]) + bytes(d)) ^ int(_zeros[d + 1]) for b in range(256)] for d in range(_SHORT)], np.uint32)


def word_checksums(found: tx.Words) -> np.ndarray:
    """CRC-32 of every word.

    The checksum of a word is that of as many zero bytes, combined with what
    each byte adds, so all words of a batch are done in a few array operations.
    """
    sizes = found.ends - found.starts
    out = np.zeros(len(sizes), np.uint32)
    short = np.flatnonzero(sizes <= _SHORT)
    if len(short):
        n = sizes[short]
        first = np.cumsum(n) - n
        at = np.arange(int(n.sum())) + np.repeat(found.starts[short] - first, n)
        to_end = np.repeat(found.ends[short] - 1, n) - at
        out[short] = np.bitwise_xor.reduceat(_share[to_end, found.data[at]], first) ^ _zeros[n]
    for k in np.flatnonzero(sizes > _SHORT).tolist():
        out[k] = crc32(found.data[found.starts[k]:found.ends[k]].tobytes())
    return out


def _buckets(texts: pa.Array, buckets: int) -> tuple[tx.Words, np.ndarray]:
    found = tx.find_words(texts, tx.ALPHANUMERIC)
    return found, word_checksums(found) % buckets


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many words of all texts fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in tx.pieces(batches, text_col):
            total += np.bincount(_buckets(batch.column(text_col), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select(text_col).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much more common each bucket is in the target; one is added to every count."""
    n, corpus_total, target_total = len(corpus), int(corpus.sum()), int(target.sum())
    ratio = [float((int(t) + 1) * (corpus_total + n)) / float((int(s) + 1) * (target_total + n)) for s, t in zip(corpus, target)]
    return np.array([math.floor(1000 * math.log(r)) for r in ratio], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, text_col: str = "text") -> DataFrame:
    """Replace the text by ``n_features``, its number of words, and ``weight``, the sum of their gains."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches, text_col):
            found, bucket = _buckets(batch.column(text_col), len(gains))
            total = np.concatenate([np.zeros(1, np.int64), np.cumsum(gains[bucket])])
            yield tx.appended(batch.drop_columns([text_col]), {
                "n_features": pa.array(np.diff(found.first), pa.int64()), "weight": pa.array(np.diff(total[found.first]), pa.int64())})

    _, schema = tx.extended_schema(docs.drop(text_col), "n_features long, weight long")
    return docs.mapInArrow(add, schema)


def random_score(key: Column, seed: int) -> Column:
    """A thousand times a Gumbel number, rounded down, that depends on the seed and the key alone."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    return F.floor(-1000 * F.log(-F.log((h.cast("double") + 0.5) / 4294967296))).cast("long")


def _literal(row: Row, schema) -> Column:
    return F.struct(*(F.lit(value).cast(field.dataType).alias(field.name) for value, field in zip(row, schema)))


def kth_smallest(rows: DataFrame, key: Column, k: int, pivots: int = PIVOTS) -> Column:
    """The ``k``-th smallest (from 1) composite ``key``, a struct, among at least ``k`` rows; as a literal.

    A round draws random pivots from the keys that are left and counts the rows
    between and at them exactly.  It keeps the rows between the two pivots that
    enclose the wanted one, about one in ``pivots``.
    """
    left = rows.select(key.alias("key"))
    schema = left.schema["key"].dataType
    while True:
        drawn = left.select("key", F.rand().alias("r")).orderBy("r").limit(pivots).agg(F.array_sort(F.collect_set("key"))).first()[0]
        marks = [_literal(row, schema) for row in drawn]
        below = F.size(F.filter(F.array(*marks), lambda mark: mark < F.col("key")))
        at = F.array_contains(F.array(*marks), F.col("key"))
        counts = {(r["below"], r["at"]): r["count"] for r in left.groupBy(below.alias("below"), at.alias("at")).count().collect()}
        for slot in range(len(marks) + 1):
            between, equal = counts.get((slot, False), 0), counts.get((slot, True), 0)
            if k <= between:
                break
            if k <= between + equal:
                return marks[slot]
            k -= between + equal
        if slot:
            left = left.where(F.col("key") > marks[slot - 1])
        if slot < len(marks):
            left = left.where(F.col("key") < marks[slot])
        left = tx.stage(left, "between-pivots")


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024,
             key: str = "doc_id", text_col: str = "text", target_text_col: str = "text", buckets: int = BUCKETS) -> DataFrame:
    """Draw ``percent`` of the documents with ``least_words`` words or more, those most like ``target``.

    Returns for every row its key, ``n_features``, ``weight``, ``score`` and
    ``rank``: 1, 2, 3 ... by falling score, null if not drawn.  Equal scores go
    by the key, nulls first.  Null and empty texts have no words and weigh 0.
    Repeated rows have the same score and are drawn one by one.  An empty
    target leaves only the corpus's own counts to tell documents apart.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(bucket_counts(docs, text_col, buckets), bucket_counts(target, target_text_col, buckets))
    named = docs.select(F.col(key).alias("key"), F.col(text_col).alias("text"))
    scored = tx.stage(weigh(named, gains).withColumn("score", F.col("weight") + random_score(F.col("key"), seed)), "scores")
    fit = F.col("n_features") >= least_words
    wanted = scored.where(fit).count() * percent // 100
    columns = [F.col("key").alias(key), "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not wanted:
        return scored.select(*columns, unranked)
    place = F.struct((-F.col("score")).alias("falling"), F.col("key").alias("key"))
    drawn = fit & (place <= kth_smallest(scored.where(fit), place, wanted))
    winners = numbered(scored.where(drawn).withColumn("_all", F.lit(0)), [F.col("score").desc(), "key"], "_all")
    rank = F.when(F.col("position") < wanted, F.col("position") + 1)
    return winners.select(*columns, rank.alias("rank")).unionByName(scored.where(~drawn).select(*columns, unranked))

"""Benchmark decontamination: find test passages inside training texts.

The benchmark's windows of ten words become a hash table that every executor
holds.  Texts are scanned window by window; each hit is verified word by word.
The table is built from a bounded share of the benchmark at a time: a larger
benchmark takes several passes over the texts, never a larger table.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satlake.llm import text as tx
from satlake.session import ship_package

WINDOW = 10
#: Characters of benchmark text that one pass over the texts looks for; its table takes some 50 bytes for each.
PASS_CHARS = 4 << 20

_ADDED = "n_words long, hit_words array<struct<first:int,end:int>>, hit_chars array<struct<start:int,end:int>>, " \
         "hit_items array<string>"


def _spoken(found: tx.Words, first: int, end: int) -> bytes:
    """The words ``first`` to ``end``, separated by one space."""
    return b" ".join(found.data[s:e].tobytes() for s, e in zip(found.starts[first:end], found.ends[first:end]))


def window_table(items: list[tuple[str, str]]) -> dict[int, tuple[np.ndarray, dict[bytes, list[str]]]]:
    """By window size: the sorted hashes of the items' windows, and the items of each window's words."""
    found = tx.words(pa.array([t for _, t in items], pa.string()), tx.ALPHANUMERIC)
    owners: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
    hashes: dict[int, list[np.ndarray]] = defaultdict(list)
    for k, (item, _) in enumerate(items):
        first, end = int(found.first[k]), int(found.first[k + 1])
        if size := min(WINDOW, end - first):
            hashes[size].append(tx.window_hashes(found.hashes[first:end], size))
            for i in range(first, end - size + 1):
                known = owners[size].setdefault(_spoken(found, i, i + size), [])
                if not known or known[-1] != item:
                    known.append(item)
    return {size: (np.unique(np.concatenate(hashes[size])), owners[size]) for size in hashes}


def _runs(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or touching spans."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def _scan(table, text_col: str):
    """A function for ``mapInArrow`` that adds each text's hits to those of earlier passes."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = table.value
        for batch in tx.pieces(batches, text_col):
            found = tx.words(batch.column(text_col), tx.ALPHANUMERIC)
            spans: dict[int, list] = defaultdict(list)
            items: dict[int, set] = defaultdict(set)
            for size, (known, owners) in sizes.items():
                hashes = tx.window_hashes(found.hashes, size)
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                for i in np.flatnonzero(known[at] == hashes).tolist():
                    row = int(np.searchsorted(found.first, i, "right")) - 1
                    if i + size <= found.first[row + 1] and (of := owners.get(_spoken(found, i, i + size))):
                        spans[row].append((i, i + size))
                        items[row].update(of)
            word_spans, char_spans, ids = [], [], []
            earlier = {c: batch.column(c) for c in ("hit_words", "hit_items") if c in batch.schema.names}
            for row in range(len(batch)):
                first, at = int(found.first[row]), int(found.offsets[row])
                own = list(spans.get(row, ()))
                if earlier:
                    own += [(first + x["first"], first + x["end"]) for x in earlier["hit_words"][row].as_py()]
                    items[row].update(earlier["hit_items"][row].as_py())
                own = _runs(own)
                chars = lambda end: len(found.data[at:end].tobytes().decode("utf-8", "replace"))
                word_spans.append([{"first": a - first, "end": b - first} for a, b in own])
                char_spans.append([{"start": chars(found.starts[a]), "end": chars(found.ends[b - 1])} for a, b in own])
                ids.append(sorted(items.get(row, ())))
            kept = batch.drop_columns([c for c in ("n_words", "hit_words", "hit_chars", "hit_items")
                                       if c in batch.schema.names])
            span = lambda a, b: pa.list_(pa.struct([(a, pa.int32()), (b, pa.int32())]))
            yield tx.appended(kept, {
                "n_words": pa.array(np.diff(found.first), pa.int64()),
                "hit_words": pa.array(word_spans, span("first", "end")),
                "hit_chars": pa.array(char_spans, span("start", "end")),
                "hit_items": pa.array(ids, pa.list_(pa.string())),
            })
    return scan


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                            item_text_col: str = "text", pass_chars: int = PASS_CHARS) -> DataFrame:
    """Add what each text shares with the benchmark to every row of ``docs``.

    Words are runs of ASCII letters and digits (A-Z lower-cased) and of
    characters beyond ASCII.  A window is ten consecutive words of an item, or
    the whole item if it is shorter.  The added columns are ``n_words``,
    ``hit_words`` and ``hit_chars`` (merged spans of the words and characters
    inside windows, ends excluded) and ``hit_items`` (items with a window in
    the text, sorted as text).  Null and empty texts and items have no words
    and match nothing; repeated rows are searched one by one; an empty
    benchmark finds nothing.  Columns with the name of an added one are
    replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(item_text_col).alias("text")).where(
        F.col("item").isNotNull() & F.col("text").isNotNull()).distinct()
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = -(-chars // pass_chars) or 1
    docs, schema = tx.extended_schema(docs, _ADDED)
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        table = spark.sparkContext.broadcast(window_table([tuple(r) for r in part.toLocalIterator()]))
        docs = docs.mapInArrow(_scan(table, text_col), schema)
        if k < passes - 1:
            docs = tx.stage(docs, "benchmark-pass")
    return docs


def without_passages(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut the found passages out of the texts of :func:`find_benchmark_passages`; the rest stays as it is."""
    text = F.col(text_col)
    cut = F.aggregate(
        F.col("hit_chars"), F.struct(F.lit("").alias("text"), F.lit(0).alias("at")),
        lambda done, hit: F.struct(
            F.concat(done["text"], F.substring(text, done["at"] + 1, hit["start"] - done["at"])).alias("text"),
            hit["end"].alias("at")),
        lambda done: F.concat(done["text"], F.substring(text, done["at"] + 1, F.length(text))))
    return found.withColumn(text_col, F.when(F.size("hit_chars") > 0, cut).otherwise(text))


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside benchmark windows, and a digest of the items found."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark)
    n_hit = F.aggregate("hit_words", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), (F.size("hit_items") > 0).alias("contaminated"))

"""Substring deduplication: keep the first copy of a line or passage that several texts share.

Lines are compared as they are read: by the digest of their words, whatever
their case and punctuation.  The earliest text (by id) keeps a line, and so does
the first place in it; everywhere else it is removed.  Very short lines stay,
since they are too common to be copies.

Passages also repeat inside lines and across them.  So any run of
:data:`MIN_WORDS` words or more, wherever it begins, is treated in the same way.
It covers all lines of that length, which leaves the shorter ones to be compared as lines.

Comparing every run of a corpus would shuffle a digest per word.  So each run
also has a mark, the smallest hash among the shorter runs inside it.  Equal runs
have equal marks, and neighbouring runs mostly share theirs, so marks are few.
Only runs whose mark occurs in several texts are compared by their digests.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.window import Window

from satlake.llm import text as tx
from satlake.session import freed_shuffles, ship_package

#: Words that a repeated passage has at least when it is removed.
MIN_WORDS = 20
#: Words of the shortest line that is compared.
MIN_LINE_WORDS = 8
_FACTOR = np.uint64(0x9FB21C651E98DF25)
_ADDED = "removed array<struct<start:int,end:int,n_words:int,first_id:{id}>>"


def _sliding(values: np.ndarray, size: int, join: Callable) -> np.ndarray:
    """``join`` over every ``size`` consecutive values, from the results over shorter runs that may overlap."""
    width = 1
    while width < size:
        step = min(width, size - width)
        values = join(values[:-step], values[step:])
        width += step
    return values


def run_digests(hashes: np.ndarray, size: int) -> np.ndarray:
    """Digest of every ``size`` consecutive word hashes; entry ``i`` is the run that starts at word ``i``."""
    return _sliding(hashes, size, lambda a, b: tx.mix(a * _FACTOR + b))


def run_marks(hashes: np.ndarray, size: int) -> np.ndarray:
    """Mark of every ``size`` consecutive word hashes: the smallest digest of the runs of half that size inside."""
    short = (size + 1) // 2
    return _sliding(run_digests(hashes, short), size - short + 1, np.minimum)


class _Lines:
    """Lines with :data:`MIN_LINE_WORDS` words or more, but fewer than ``size``: where they begin, their words and digests."""

    def __init__(self, found: tx.Words, size: int):
        line = np.searchsorted(np.flatnonzero(found.data == 10), found.starts)
        new = np.ones(len(line), bool)
        new[1:] = line[1:] != line[:-1]
        new[found.first[found.first < len(line)]] = True
        begins = np.flatnonzero(new)
        words = np.diff(np.append(begins, len(line)))
        fit = (words >= MIN_LINE_WORDS) & (words < size)
        self.begins, self.words = begins[fit], words[fit]
        first = np.cumsum(self.words) - self.words
        place = np.arange(int(self.words.sum())) - np.repeat(first, self.words)
        parts = found.hashes[np.repeat(self.begins, self.words) + place] * tx.powers(size + 1)[place + 1]
        total = np.add.reduceat(parts, first) if len(first) else parts
        self.digests = tx.mix(total ^ (self.words.astype(np.uint64) * _FACTOR))
        self._of = np.searchsorted(self.begins, found.first)

    def of(self, text: int) -> slice:
        """The lines of a text."""
        return slice(self._of[text], self._of[text + 1])


def _runs(found: tx.Words, size: int) -> Iterator[slice]:
    """For every text, where its runs of ``size`` words begin."""
    for first, end in zip(found.first[:-1].tolist(), found.first[1:].tolist()):
        yield slice(first, max(end - size + 1, first))


def _id_rows(ids: pa.Array, rows: list[np.ndarray], name: str) -> pa.RecordBatch:
    """One row for each value of every text, with the text's id."""
    return pa.RecordBatch.from_arrays(
        [ids.take(pa.array(np.repeat(np.arange(len(rows)), [len(r) for r in rows]))),
         pa.array(np.concatenate(rows).view(np.int64))], names=["id", name])


def _marker(size: int):
    """A function for ``mapInArrow``: (id, text) to (id, mark) for the distinct marks and line digests of every text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches, "text"):
            found = tx.words(batch.column("text"), tx.ALPHANUMERIC)
            marks, lines = run_marks(found.hashes, size), _Lines(found, size)
            yield _id_rows(batch.column("id"), [np.unique(np.concatenate([marks[own], lines.digests[lines.of(k)]]))
                                                for k, own in enumerate(_runs(found, size))], "mark")
    return run


def _digester(size: int):
    """A function for ``mapInArrow``: (id, text, marks) to (id, digest) for the distinct runs and lines with one of ``marks``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in tx.pieces(batches, "text"):
            found = tx.words(batch.column("text"), tx.ALPHANUMERIC)
            marks, digests = run_marks(found.hashes, size), run_digests(found.hashes, size)
            shared, lines = (m.values.to_numpy().view(np.uint64) for m in batch.column("marks")), _Lines(found, size)
            whole = lambda k, m: lines.digests[lines.of(k)][np.isin(lines.digests[lines.of(k)], m)]
            yield _id_rows(batch.column("id"), [np.unique(np.concatenate([digests[own][np.isin(marks[own], m)], whole(k, m)]))
                                                for k, (own, m) in enumerate(zip(_runs(found, size), shared))], "digest")
    return run


def _is_copy(own: np.ndarray, earlier: np.ndarray) -> np.ndarray:
    """Which digests of a text are copies: all but the first of equal ones, and those that an earlier text has."""
    copied = np.ones(len(own), bool)
    copied[np.unique(own, return_index=True)[1]] = False
    return copied | np.isin(own, earlier)


def _stretches(begins: np.ndarray, ends: np.ndarray) -> list[list[int]]:
    """Begin and end of every stretch of words that spans cover which overlap or touch."""
    if not len(begins):
        return []
    by = np.argsort(begins, kind="stable")
    begins, ends = begins[by], np.maximum.accumulate(ends[by])
    apart = np.flatnonzero(begins[1:] > ends[:-1])
    return np.stack([begins[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]], axis=1).tolist()


def _cutter(id_col: str, text_col: str, size: int, id_type: pa.DataType):
    """A function for ``mapInArrow``: cut copied runs out of each text and tell where they were."""
    def run(batches):
        for batch in tx.pieces(batches, text_col):
            found = tx.words(batch.column(text_col), tx.ALPHANUMERIC)
            digests = run_digests(found.hashes, size).view(np.int64)
            texts, cuts, lines = batch.column(text_col).to_pylist(), [], _Lines(found, size)
            for row, runs in enumerate(_runs(found, size)):
                copies, own, removed = batch.column("_copies")[row].values, digests[runs], []
                earlier = np.zeros(0, np.int64) if copies is None else copies.field("digest").to_numpy()
                at, stop = int(found.offsets[row]), int(found.offsets[row + 1])
                whole = lines.of(row)
                copied, gone = _is_copy(own, earlier), _is_copy(lines.digests[whole].view(np.int64), earlier)
                runs_at, lines_at = np.flatnonzero(copied), (lines.begins[whole] - runs.start)[gone]
                spans = _stretches(np.append(runs_at, lines_at), np.append(runs_at + size, lines_at + lines.words[whole][gone]))
                line_digest = dict(zip(lines_at.tolist(), lines.digests[whole][gone].view(np.int64).tolist()))
                raw = texts[row].encode() if spans else b""
                chars = lambda end: len(raw[:end - at].decode("utf-8", "replace"))
                for s, e in spans:
                    source = np.flatnonzero(earlier == (own[s] if s < len(own) and copied[s] else line_digest[s]))
                    next_word = runs.start + e
                    last = stop if next_word == found.first[row + 1] else int(found.starts[next_word])
                    removed.append({"start": chars(int(found.starts[runs.start + s])), "end": chars(last), "n_words": e - s,
                                    "first_id": (copies.field("first_id")[int(source[0])] if len(source) else batch.column(id_col)[row]).as_py()})
                if removed:
                    keep = [0, *(x for r in removed for x in (r["start"], r["end"])), None]
                    texts[row] = "".join(texts[row][i:j] for i, j in zip(keep[::2], keep[1::2]))
                cuts.append(removed)
            kept = batch.drop_columns(["_copies"])
            kept = kept.set_column(kept.schema.get_field_index(text_col), text_col, pa.array(texts, pa.string()))
            span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("n_words", pa.int32()), ("first_id", id_type)])
            yield tx.appended(kept, {"removed": pa.array(cuts, pa.list_(span))})
    return run


def _with_ids(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with the smallest and the largest id that has the same value of ``key``.

    A text has each value once, so the largest group is one short row for every text.
    """
    same = Window.partitionBy(key)
    return rows.withColumns({"first_id": F.min("id").over(same), "last_id": F.max("id").over(same)})


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             min_words: int = MIN_WORDS) -> DataFrame:
    """Cut repeated lines and passages out of the texts of ``docs`` and add the column ``removed``.

    ``removed`` lists each cut span with its character offsets in the original
    text, its words and the id of the text that keeps the passage (of its
    beginning, if adjoining passages come from several texts).  The text
    with the smallest id keeps a passage; rows that share an id count as one
    text and keep theirs.  A null text stays null and an empty one empty.  A
    row without an id is never cut because of another text.
    """
    ship_package(docs.sparkSession)
    docs = docs.drop("removed", "_copies")
    id_type = docs.schema[id_col].dataType
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    with tx.passing_tables(docs.sparkSession), freed_shuffles(docs.sparkSession):
        marks = rows.mapInArrow(_marker(min_words), f"id {id_type.simpleString()}, mark long")
        marked = tx.stage(_with_ids(marks, "mark").where("first_id < last_id").groupBy("id")
                          .agg(F.collect_set("mark").alias("marks")), "marked-texts")
        runs = tx.stage(rows.join(marked, "id").mapInArrow(
            _digester(min_words), f"id {id_type.simpleString()}, digest long"), "marked-runs", keep=True)
    copies = (_with_ids(runs, "digest").where("first_id < id").groupBy(F.col("id").alias("_id"))
              .agg(F.collect_set(F.struct("digest", "first_id")).alias("_copies")))
    found = docs.join(copies, docs[id_col] == copies["_id"], "left").drop("_id")
    kept, schema = tx.extended_schema(found, _ADDED.format(id=id_type.simpleString()))
    schema = type(schema)([f for f in schema.fields if f.name != "_copies"])
    return kept.mapInArrow(_cutter(id_col, text_col, min_words, to_arrow_type(id_type)), schema)


def repeated_passages(docs: DataFrame, **options) -> DataFrame:
    """One row per passage that :func:`remove_repeated_passages` cuts: where it was and which text keeps it."""
    cut = remove_repeated_passages(docs.select("doc_id", "text"), **options)
    return cut.select("doc_id", F.explode("removed").alias("cut")).select("doc_id", "cut.*")

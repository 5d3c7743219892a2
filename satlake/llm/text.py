"""Words and word hashes of whole Arrow batches, computed with numpy.

The functions work on the UTF-8 bytes of many texts at once, so a word costs a
few array operations instead of a Python call.  Word hashes depend on the word
alone: every executor gives the same word the same 64-bit value.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from satlake.session import delete_path, scratch_path

#: Bytes of text handled at once; longer texts are handled one at a time.
PIECE_BYTES = 1 << 21
_BLOCK = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_WEIGHTS = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(64)], np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

_bytes = np.arange(256)
#: A-Z to a-z; every other byte stays.
LOWER = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
#: Bytes of words that end at ASCII white space.
NOT_SPACE = ~((_bytes == 32) | ((_bytes >= 9) & (_bytes <= 13)))
#: Bytes of words made of ASCII letters and digits and all characters beyond ASCII.
ALPHANUMERIC = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)


class Words(NamedTuple):
    """Words of several texts in order: ``first[k]`` is the first word of text ``k``."""

    data: np.ndarray
    offsets: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


#: Folders to delete at the end of each open :func:`passing_tables`, the innermost last.
_passing: ContextVar[tuple[list[str], ...]] = ContextVar("passing", default=())


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`stage` writes inside, apart from those to ``keep``, which pass to the next one around."""
    made: list[str] = []
    before = _passing.set((*_passing.get(), made))
    try:
        yield
    finally:
        _passing.reset(before)
        for path in made:
            delete_path(spark, path)


def stage(df: DataFrame, name: str, keep: bool = False) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, which cuts its lineage."""
    path = scratch_path(df.sparkSession, name)
    for made in _passing.get()[:-1 if keep else None][-1:]:
        made.append(path)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about :data:`PIECE_BYTES` of text at most."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        total, begin = 0, 0
        for k, size in enumerate(sizes.tolist()):
            if k > begin and total + size > PIECE_BYTES:
                yield batch.slice(begin, k - begin)
                total, begin = 0, k
            total += size
        if len(sizes) > begin:
            yield batch.slice(begin)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finalizer of a common integer hash)."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(n, base, np.uint64)
            table[0] = 1
            _powers[k] = np.cumprod(table, dtype=np.uint64)
    return _powers[0], _powers[1]


def powers(n: int) -> np.ndarray:
    """The first ``n`` or more powers of a fixed odd number."""
    return _power_tables(n)[0]


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Polynomial hash of each word, taken from running sums over blocks of bytes."""
    out = np.empty(len(starts), np.uint64)
    k = 0
    while k < len(starts):
        base = starts[k]
        stop = max(k + 1, int(np.searchsorted(ends, base + _BLOCK, "right")))
        span = data[base:ends[stop - 1]]
        up, down = _power_tables(max(_BLOCK, len(span)) + 1)
        sums = np.zeros(len(span) + 1, np.uint64)
        np.cumsum((span.astype(np.uint64) + np.uint64(1)) * up[:len(span)], out=sums[1:])
        s = starts[k:stop] - base
        out[k:stop] = (sums[ends[k:stop] - base] - sums[s]) * down[s]
        k = stop
    return mix(out)


def find_words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Find the words of every text after lower-casing A-Z, without hashing them; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0]:offsets[-1]] if raw else np.zeros(0, np.uint8)
    offsets = offsets - offsets[0]
    data = LOWER[data]
    inside = is_word[data]
    before = np.zeros_like(inside)
    before[1:] = inside[:-1]
    before[offsets[offsets < len(data)]] = False
    after = np.zeros_like(inside)
    after[:-1] = inside[1:]
    after[offsets[offsets > 0] - 1] = False
    starts = np.flatnonzero(inside & ~before)
    ends = np.flatnonzero(inside & ~after) + 1
    return Words(data, offsets, np.searchsorted(starts, offsets), starts, ends, np.zeros(0, np.uint64))


def words(texts: pa.Array, is_word: np.ndarray = NOT_SPACE) -> Words:
    """Find and hash the words of every text after lower-casing A-Z; a null text has none."""
    found = find_words(texts, is_word)
    return found._replace(hashes=_hash_words(found.data, found.starts, found.ends))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of every ``size`` consecutive word hashes; entry ``i`` is the window that starts at word ``i``."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total = np.full(len(hashes) - size + 1, size, np.uint64)
    for k in range(size):
        total += hashes[k:len(hashes) - size + 1 + k] * _WEIGHTS[k]
    return mix(total)


def extended_schema(df: DataFrame, columns: str) -> tuple[DataFrame, StructType]:
    """``df`` without columns named as in ``columns`` (a DDL list), and its schema with those added at the end."""
    new = StructType.fromDDL(columns)
    kept = df.drop(*new.names)
    return kept, StructType(kept.schema.fields + new.fields)


def appended(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    """``batch`` with more columns."""
    return pa.RecordBatch.from_arrays([*batch.columns, *columns.values()], names=[*batch.schema.names, *columns])

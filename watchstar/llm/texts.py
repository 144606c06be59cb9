"""Shared pieces of the text jobs: stored intermediate tables and vectorised word shingles.

Words are runs of characters other than space, tab, newline, vertical tab, form
feed and carriage return. Texts are hashed straight from Arrow's byte buffer, a
few megabytes at a time, so a task's memory does not depend on its batch size
(a single longer text is still taken whole).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstar.sources.storage import new_run_folder

BLOCK_BYTES = 2_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))


def stored(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written once to the shared folder and read back, so later steps neither redo nor lose them."""
    folder = new_run_folder(rows.sparkSession, job)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def text_key() -> Column:
    """A 64-bit hash of the text column; null counts as empty."""
    return F.xxhash64(F.coalesce("text", F.lit("")))


def only_kept(docs: DataFrame, kept: DataFrame, key: Column) -> DataFrame:
    """The rows of ``docs`` named in ``kept`` (doc_id, text_key), one for each, where ``key`` gives a row's text_key."""
    named = kept.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_row"), F.col("doc_id").alias("_doc"), key.alias("_text"))
    found = rows.join(named, rows["_doc"].eqNullSafe(named["_id"]) & (rows["_text"] == named["_key"]), "left_semi")
    return found.dropDuplicates(["_doc", "_text"]).select("_row.*")


def text_blocks(column: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, offsets) for runs of rows of a text column; null texts are empty.

    Offsets start at 0 and have one entry more than the run has rows.
    """
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return
    _, places, data = column.buffers()
    ends = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(ends, ends[first] + max_bytes, "right")) - 1)
        yield first, data[ends[first] : ends[last]], ends[first : last + 1] - ends[first]
        first = last


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    steps = np.full(size, _BASE), np.full(size, _BASE_INVERSE)
    for s in steps:
        s[0] = 1
        np.cumprod(s, out=s)
    return steps


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 32) | ((data >= 9) & (data <= 13))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word in order, and where each text's words begin (one entry more than texts)."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    space = is_space(data)
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(~space & (edge[:-1] | np.concatenate(([True], space[:-1]))))
    stops = np.flatnonzero(~space & (edge[1:] | np.concatenate((space[1:], [True])))) + 1
    powers, inverse = _powers(1 << int(len(data)).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[: len(data)], out=sums[1:])
    return mixed((sums[stops] - sums[starts]) * inverse[starts]), np.searchsorted(starts, offsets)


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of every run of ``words`` words, in text order.

    A text with fewer words has one shingle made of all its words, so every text has at least one.
    """
    hashes, begin = word_hashes(data, offsets)
    sizes = np.diff(begin)
    counts = np.maximum(sizes - words + 1, 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + begin[text]
    hashes = np.concatenate((hashes, np.zeros(words, np.uint64)))
    result = np.zeros(len(text), np.uint64)
    for k in range(words):
        inside = at + k < begin[text + 1]
        result = mixed(result * _BASE + np.where(inside, hashes[at + k], np.uint64(0)) + np.uint64(1))
    return text, result

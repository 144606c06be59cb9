"""Packing tokenised documents into training sequences with little padding.

Every document becomes token ids followed by an end token; only documents longer
than a sequence are cut. Lengths are whole numbers up to the sequence size, so
the best packing depends only on how many pieces there are of each length. That
histogram (at most one row per possible length, whatever the corpus size) is
packed on the driver by best-two-fit: fill a sequence greedily with the longest
pieces that fit, then replace its smallest piece with two unpacked ones if they
fill the widened gap better. One filled pattern is repeated for as long as its
lengths last. The pieces then find their places in parallel: each gets its
number within its length, and the number decides the sequence and the offset.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.llm.texts import stored
from watchstar.operators.ids import assign_ids
from watchstar.sources.storage import shared_root

# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""
SEQUENCE_TOKENS = 2048
PIECES = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint"


def control_tokens(ranks_file: str) -> tuple[tuple[str, int], ...]:
    """The control tokens and ids that the vocabulary's description, a JSON file of the same name, adds; none without one."""
    described = Path(ranks_file).with_suffix(".json")
    added = json.loads(described.read_text())["added_tokens"] if described.exists() else []
    return tuple((token["content"], token["id"]) for token in added)


@lru_cache(maxsize=1)
def _encoding(ranks: bytes, controls: tuple[tuple[str, int], ...]) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines())
    return tiktoken.Encoding(
        "byte-level", pat_str=SPLIT_PATTERN, special_tokens=dict(controls),
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs},
    )


def cut(ids: int, size: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``ids`` tokens: full pieces, after a first one that may be shorter."""
    first = (ids - 1) % size + 1
    return [(0, first), *((start, size) for start in range(first, ids, size))]


def tokenised_pieces(
    docs: DataFrame, ranks_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Token pieces of ``docs`` (doc_id, text): doc_id, piece, start, length, ids_crc32.

    ``ranks_file`` holds a byte-level vocabulary, one base64 token and its rank
    per line. It is read here and sent to the tasks. A null text is empty and
    gives one piece with the end token. A control token written out in a text gets
    its own id. With ``keep_ids`` the ids follow as an array column.
    """
    ranks, controls = Path(ranks_file).read_bytes(), control_tokens(ranks_file)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, end = _encoding(ranks, controls), np.array([end_id], "<u4")
        for batch in (part for whole in batches for part in _slices(whole)):
            rows, own = [], []
            for at, text in enumerate(batch.column("text").to_pylist()):
                ids = np.concatenate((np.array(encoding.encode(text, allowed_special="all"), "<u4"), end))
                for k, (start, length) in enumerate(cut(len(ids), size)):
                    piece = ids[start : start + length]
                    rows.append((at, k, start, length, zlib.crc32(piece.tobytes())))
                    own += [piece] if keep_ids else []
            at, k, start, length, crc = np.array(rows, np.int64).T
            columns = [batch.column("doc_id").take(pa.array(at)), pa.array(k.astype("i4")), *map(pa.array, (start, length, crc))]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns, names = [*columns, pa.array(own, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(pieces, PIECES + (", ids array<int>" if keep_ids else ""))


def _slices(batch: pa.RecordBatch, rows: int = 500) -> Iterator[pa.RecordBatch]:
    return (batch.slice(first, rows) for first in range(0, batch.num_rows, rows))


def fill_one(left: np.ndarray) -> list[int]:
    """Lengths for one sequence, best-two-fit; ``left[n]`` pieces of length n are unpacked, size = len(left) - 1."""
    left, gap, chosen = left.copy(), len(left) - 1, []
    while gap:
        fitting = np.flatnonzero(left[: gap + 1])
        if not len(fitting):
            break
        longest = int(fitting[-1])
        take = min(gap // longest, int(left[longest]))
        chosen += [longest] * take
        left[longest] -= take
        gap -= take * longest
    smallest, widened = chosen[-1], gap + chosen[-1]
    free = np.flatnonzero(left[: widened + 1])
    if gap and len(free):
        partner = np.searchsorted(free, widened - free, "right") - 1
        partner = np.where((partner >= 0) & (free[partner] == free) & (left[free] < 2), partner - 1, partner)
        filled = np.where(partner >= 0, free + free[partner], 0)
        best = int(filled.argmax())
        if filled[best] > smallest:
            chosen[-1:] = sorted((int(free[best]), int(free[partner[best]])), reverse=True)
    return chosen


def plan_sequences(counts: np.ndarray) -> dict[str, np.ndarray]:
    """Where the pieces go, as runs over pieces numbered from 0 in order of length.

    A run covers the pieces from ``first`` on: ``each`` of them to a sequence,
    starting at ``sequence`` and at ``offset`` in it.
    """
    left = counts.astype(np.int64).copy()
    upcoming = np.cumsum(left) - left
    runs, sequences = [], 0
    while left.any():
        pattern = Counter(fill_one(left))
        copies = min(int(left[length]) // each for length, each in pattern.items())
        offset = 0
        for length, each in pattern.items():
            runs.append((upcoming[length], length, each, sequences, offset))
            upcoming[length] += copies * each
            left[length] -= copies * each
            offset += each * length
        sequences += copies
    table = np.array(sorted(runs), np.int64).reshape(-1, 5)
    return dict(zip(("first", "length", "each", "sequence", "offset"), table.T))


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces``, whose lengths are between 1 and ``size``.

    Pieces of a sequence lie without gaps from offset 0. ``pieces`` is read twice, so store it first.
    """
    shared_root(pieces.sparkSession)
    counts = np.zeros(size + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    runs = plan_sequences(counts)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number = batch.column("_number").to_numpy() - 1
            run = np.searchsorted(runs["first"], number, "right") - 1
            within, each = number - runs["first"][run], runs["each"][run]
            sequence = runs["sequence"][run] + within // each
            offset = runs["offset"][run] + within % each * runs["length"][run]
            kept = [name for name in batch.schema.names if name != "_number"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    numbered = assign_ids(pieces, "_number", ["length", "doc_id", "piece", "ids_crc32"])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(place, f"{schema}, sequence_id bigint, offset bigint")


def pack_documents(
    docs: DataFrame, ranks_file: str, size: int = SEQUENCE_TOKENS, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Tokenise ``docs`` and pack them into as few sequences of ``size`` tokens as best-two-fit finds.

    One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    Null and empty texts take one token; repeated rows and null ids are packed
    like any others; other columns are ignored; no documents give no rows. With
    ``keep_ids`` the token ids follow as an array column: the pieces of a sequence, in order of
    offset, are its content.
    """
    pieces = tokenised_pieces(docs, ranks_file, size, end_id, keep_ids)
    if not keep_ids:
        return pack_pieces(stored(pieces, "token-pieces"), size)
    # Places are found without the ids, which then move once.
    pieces = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "token-pieces")
    places = pack_pieces(pieces.drop("ids"), size).select("_row", "sequence_id", "offset")
    return pieces.join(places, "_row").select(*[c for c in pieces.columns if c not in ("_row", "ids")], "sequence_id", "offset", "ids")

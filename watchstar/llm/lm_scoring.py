"""Cross-entropy difference: which documents read like a target domain.

Two n-gram models over the same vocabulary are counted from the whole corpus,
one from the target documents and one from all documents. A document's score is
the mean over its tokens of its loss under the target model minus its loss under
the background model; the lower, the more it reads like the target.

Tokens are words, and characters of three or more bytes stand alone, because many
of their scripts have no spaces. The models know every word and every pair of
adjacent words, so what they learn grows with the corpus, and no count is cut off.
They are matched: they have the same vocabulary and smoothing, and the background
counts are scaled to the target's total, as if it had been counted on an equally
large corpus.

A document's own n-grams are taken off both models before they score it. Otherwise
a target document would be recognised by having been counted, not by how it reads.

Documents are dealt into chunks. A chunk counts each of its n-grams once, the
counts of all chunks are added up in ranges of hashed n-grams, and each chunk gets
back what the others counted of its own n-grams. So a frequent n-gram travels once for each chunk,
however often it occurs, and no place holds the whole table. Most word pairs occur
in one chunk only, so nearly all of these numbers are the same and are sent compressed.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.llm.texts import mixed, text_blocks, word_hashes

CHUNK_BYTES, RANGE_BYTES, LEAST_PARTS = 8_000_000, 16_000_000, 16
SMOOTHING = 2.0


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every token (odd) and of it with the one before (even, 0 for a text's first), and each text's tokens."""
    words, pairs, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, data, offsets in text_blocks(texts):
        wide = np.flatnonzero(data >= 0xE0)
        cuts = np.unique(np.concatenate((offsets, wide, wide + np.where(data[wide] >= 0xF0, 4, 3))))
        hashes, begin = word_hashes(data, cuts)
        begin = begin[np.searchsorted(cuts, offsets)]
        before = np.concatenate((np.zeros(1, np.uint64), hashes))[:-1]
        pair = mixed(mixed(before) + hashes) & ~np.uint64(1)
        pair[begin[:-1][np.diff(begin) > 0]] = 0
        words.append(hashes | np.uint64(1))
        pairs.append(pair)
        sizes.append(np.diff(begin))
    return np.concatenate(words), np.concatenate(pairs), np.concatenate(sizes)


def distinct(words: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different n-grams in order, and the place of each token's word and pair among them (-1 for no pair)."""
    inside = pairs != 0
    known, place = np.unique(np.concatenate((words, pairs[inside])), return_inverse=True)
    pair = np.full(len(words), -1)
    pair[inside] = place[len(words) :]
    return known, place[: len(words)], pair


def in_document(document: np.ndarray, place: np.ndarray, known: int) -> np.ndarray:
    """How often each token's n-gram (``place`` among the ``known`` ones, -1 for none) occurs in its own document."""
    _, number, counts = np.unique(document * (known + 1) + place, return_inverse=True, return_counts=True)
    return np.where(place >= 0, counts[number], 0)


def losses(word: np.ndarray, before: np.ndarray, pair: np.ndarray, has_pair: np.ndarray, total: np.ndarray, vocabulary: int) -> np.ndarray:
    """Negative log probability of each token: half its chance after the one before, half its own frequency.

    So the choice of words counts even where the word before already gives the domain away. The first
    three are the model's counts of the token, the one before and both together.
    """
    alone = (word + 1) / (total + vocabulary)
    after = (pair + SMOOTHING * alone) / (before + SMOOTHING)
    return -np.log(np.where(has_pair, (alone + after) / 2, alone))


def packed(values: np.ndarray) -> bytes:
    """``values`` byte by byte, all first bytes first, compressed."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T), "zstd", asbytes=True) if len(values) else b""


def unpacked(data: bytes, kind: type, size: int) -> np.ndarray:
    if not size:
        return np.zeros(0, kind)
    width = np.dtype(kind).itemsize
    raw = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(raw.reshape(width, size).T).view(kind).ravel()


def score_domain(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, tokens, target_loss, background_loss, difference.

    ``targets`` (doc_id) names the documents of the target domain. Losses are means per token, in nats,
    under models of all other documents. A text without words has no tokens and null losses. Without any other
    target document both models know nothing of the target, and the difference only reflects the background.
    Ids may repeat or be null, other columns are ignored, and no documents give no rows.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, ranges = (max(LEAST_PARTS, -(-size // part)) for part in (CHUNK_BYTES, RANGE_BYTES))
    edges = np.arange(ranges, dtype=np.uint64) * np.uint64(2**64 // ranges)

    # The text takes part in the choice, so that an id on very many rows does not fill one chunk.
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).alias("chunk")
    rows = docs.select(F.col("doc_id").cast("bigint"), "text").select("*", chunk)
    wanted = targets.select(F.col("doc_id").cast("bigint")).distinct()
    named = rows.select("doc_id", "chunk").distinct().join(wanted, "doc_id").select("doc_id", F.lit(None).cast("string").alias("text"), "chunk")
    dealt = rows.withColumn("is_doc", F.lit(True)).unionByName(named.withColumn("is_doc", F.lit(False))).groupBy("chunk")

    def read(rows: pa.Table) -> tuple:
        own, named = rows.filter(rows["is_doc"]), rows.filter(pc.invert(rows["is_doc"]))
        words, pairs, sizes = grams(own["text"].combine_chunks())
        is_target = pc.is_in(own["doc_id"], value_set=named["doc_id"].combine_chunks()).to_numpy().astype(bool)
        known, word, pair = distinct(words, pairs)
        counts = [
            np.bincount(np.concatenate((word[some], pair[some & (pair >= 0)])), minlength=len(known)).astype(np.uint32)
            for some in (np.repeat(is_target, sizes), np.ones(len(word), bool))
        ]
        return own["doc_id"], sizes, is_target, known, word, pair, counts

    def count(rows: pa.Table) -> pa.Table:
        *_, known, _, _, counts = read(rows)
        pieces = []
        for number, (own, *counted) in enumerate(zip(*(np.split(values, np.searchsorted(known, edges[1:])) for values in (known, *counts)))):
            steps = np.diff(own, prepend=np.uint64(0))
            pieces.append((rows["chunk"][0].as_py(), number, len(own), *map(packed, (steps, *counted))))
        return pa.table([pa.array(column) for column in zip(*pieces)], ["chunk", "range", "size", "grams", "target", "background"])

    def add_up(rows: pa.Table) -> pa.Table:
        sizes = rows["size"].to_numpy()
        held = [np.cumsum(unpacked(steps, np.uint64, size)) for steps, size in zip(rows["grams"].to_pylist(), sizes)]
        known, place = np.unique(np.concatenate(held), return_inverse=True)
        ends, is_word = np.cumsum(sizes)[:-1], known & np.uint64(1) == 1
        columns = {"chunk": rows["chunk"], "range": rows["range"], "size": rows["size"]}
        for name in ("target", "background"):
            counted = np.concatenate([unpacked(part, np.uint32, size) for part, size in zip(rows[name].to_pylist(), sizes)])
            sums = np.bincount(place, counted, len(known))
            others = (sums[place] - counted).astype(np.float32)
            columns[name] = pa.array([packed(part) for part in np.split(others, ends)], pa.binary())
            columns[f"{name}_words"] = pa.array(np.full(len(rows), sums[is_word].sum(), np.float64))
        columns["vocabulary"] = pa.array(np.full(len(rows), is_word.sum(), np.int64))
        return pa.table(columns)

    def score(rows: pa.Table, sums: pa.Table) -> pa.Table:
        ids, sizes, is_target, known, word, pair, counts = read(rows)
        sums, has_pair, document = sums.sort_by("range"), pair >= 0, np.repeat(np.arange(len(sizes)), sizes)
        own_word, own_pair = (in_document(document, place, len(known)) for place in (word, pair))
        totals = {name: pc.sum(sums[f"{name}_words"]).as_py() for name in ("target", "background")}
        # Words of each model without the document itself.
        others = {"target": totals["target"] - sizes * is_target, "background": totals["background"] - sizes}
        scales = {"target": np.ones(len(sizes)), "background": np.maximum(others["target"], 1) / np.maximum(others["background"], 1)}
        vocabulary, starts, means = pc.sum(sums["vocabulary"]).as_py(), np.cumsum(sizes) - sizes, []
        for (name, total), counted in zip(others.items(), counts):
            elsewhere = [unpacked(part, np.float32, size) for part, size in zip(sums[name].to_pylist(), sums["size"].to_pylist())]
            held = np.concatenate([*elsewhere, np.zeros(0)]) + counted
            taken, scale = (is_target if name == "target" else np.ones(len(sizes)))[document], scales[name][document]
            of_word = (held[word] - own_word * taken) * scale
            # The last entry is for tokens without one before.
            of_pair = (np.append(held, 0)[pair] - own_pair * taken) * scale
            before = np.concatenate(([0.0], of_word))[:-1]
            loss = losses(of_word, before, of_pair, has_pair, (total * scales[name])[document], vocabulary)
            own = np.zeros(len(sizes))
            own[sizes > 0] = np.add.reduceat(loss, starts[sizes > 0]) if len(loss) else 0
            means.append(pa.array(own / np.maximum(sizes, 1), mask=sizes == 0))
        return pa.table([ids, pa.array(sizes), *means], ["doc_id", "tokens", "target_loss", "background_loss"])

    counts = dealt.applyInArrow(count, "chunk bigint, range bigint, size bigint, grams binary, target binary, background binary")
    sums = counts.groupBy("range").applyInArrow(
        add_up,
        "chunk bigint, range bigint, size bigint, target binary, target_words double, background binary, background_words double, vocabulary bigint",
    )
    scored = dealt.cogroup(sums.groupBy("chunk")).applyInArrow(score, "doc_id bigint, tokens bigint, target_loss double, background_loss double")
    return scored.withColumn("difference", F.col("target_loss") - F.col("background_loss"))

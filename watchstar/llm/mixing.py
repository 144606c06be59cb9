"""Mixing sources to target weights, in blocks of words.

Each source is a stream of its documents' words, cut into blocks of fixed
length. The mix has as many words as the corpus and is written in shards. How
many of a shard's slots each source gets is a multinomial draw by the target
shares; the draws are then evened out so that every source's total over all
shards is its target. A source's slots are numbered through, and the number is
mapped to a block by a pseudorandom permutation of the source's blocks, so a
source is used up evenly before any block repeats and no list of blocks is
shuffled or stored. Slots and blocks finally meet in a join on the block's number.

One row per source (its size and target) is kept on the driver; documents and
blocks never are. The same rows and seed give the same mix.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.llm.texts import mixed, stored, text_key
from watchstar.operators.ids import running_total
from watchstar.sources.storage import shared_root

WORD = r"[^\x20\x09-\x0D]+"
# Words of a block: few, so that a report's sources come close to their targets, or about as many as fill a
# training sequence of 2048 tokens, so that a mix of texts cuts few of them.
BLOCK_WORDS, SEQUENCE_WORDS = 64, 1500
SHARDS = 64
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
SEED = 17


def share_out(sizes: np.ndarray, weights: np.ndarray, most: int = MOST_REPEATS) -> np.ndarray:
    """Targets in proportion to ``weights`` that add up to all ``sizes``, each at most ``most`` times its size.

    What a source cannot take is shared among the others by weight, until none is above its limit.
    """
    targets, open_to = np.zeros(len(sizes)), sizes > 0
    while open_to.any():
        targets[open_to] = (sizes.sum() - targets[~open_to].sum()) * weights[open_to] / weights[open_to].sum()
        over = open_to & (targets > most * sizes)
        if not over.any():
            break
        targets[over] = most * sizes[over]
        open_to &= ~over
    return targets


def draw_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Slots per shard and source: multinomial draws, stretched so that source s gets ``slots[s]`` in all."""
    share = slots / max(int(slots.sum()), 1)
    draws = np.random.default_rng(seed).multinomial(int(slots.sum()) // shards, share, shards) if slots.sum() else np.zeros((shards, len(slots)))
    reached = np.cumsum(draws, axis=0)
    reached = np.floor(reached / np.maximum(reached[-1:], 1) * slots).astype(np.int64)
    reached[-1:] = slots
    return np.diff(reached, axis=0, prepend=0)


def permuted(number: np.ndarray, size: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Where a pseudorandom permutation of 0 .. size - 1 (one for each key) sends ``number``.

    A four-round Feistel network permutes the next even power of two; a value that
    falls outside goes through again until it is inside.
    """
    half = ((np.ceil(np.log2(np.maximum(size, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2)).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    result, going = number.astype(np.uint64), np.arange(len(number))
    while len(going):
        h, m, k = half[going], mask[going], key[going].astype(np.uint64)
        left, right = result[going] >> h, result[going] & m
        for turn in range(4):
            left, right = right, left ^ (mixed(right + k * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn)) & m)
        result[going] = left << h | right
        going = going[result[going] >= size[going].astype(np.uint64)]
    return result.astype(np.int64)


class Mix:
    """How ``docs`` (doc_id, text, source) are mixed; documents, blocks and slots are distributed tables.

    Sources weigh 5, 2, 1, 5, ... in order of their names by code point, null last. A null text has no words.
    """

    def __init__(self, docs: DataFrame, block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = SEED):
        spark = docs.sparkSession
        shared_root(spark)
        self.block_words = block_words
        size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint")
        rows = docs.select("doc_id", "source", size.alias("size"), text_key().alias("text_key"))
        rows = running_total(stored(rows, "mix-sizes"), "size", "end", ["source", "doc_id", "text_key"])
        sources = sorted(rows.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r["source"] is None, r["source"]))
        self.sizes = np.array([r["size"] for r in sources], np.int64)
        self.targets = share_out(self.sizes, np.resize(np.array(WEIGHTS, float), len(sources)))
        blocks = -(-self.sizes // block_words)
        slots = np.rint(np.divide(self.targets * blocks, self.sizes, where=self.sizes > 0, out=np.zeros(len(sources)))).astype(np.int64)
        # The running total goes over all sources, in the order of the sort: null first.
        begins, before = {}, 0
        for k in sorted(range(len(sources)), key=lambda k: (sources[k]["source"] is not None, k)):
            begins[k], before = before, before + int(self.sizes[k])
        table = [(r["source"], k, begins[k], int(self.sizes[k]), float(self.targets[k])) for k, r in enumerate(sources)]
        named = spark.createDataFrame(table, "name string, source_number int, begins bigint, source_size bigint, target double")
        start = F.col("end") - F.col("size") - F.col("begins")
        self.documents = rows.join(F.broadcast(named), rows["source"].eqNullSafe(named["name"])).select(
            "doc_id", "source", "text_key", "source_number", "size", start.alias("start"), "source_size", "target"
        )
        self.slots = self._draw(spark, blocks, draw_counts(slots, shards, seed), seed)

    @staticmethod
    def _draw(spark, blocks: np.ndarray, counts: np.ndarray, seed: int) -> DataFrame:
        """shard, slot, source_number, block: every place of the mix and the block that fills it."""
        shard_ends, source_ends = np.cumsum(counts.sum(axis=1)), np.cumsum(counts, axis=1)
        used = np.cumsum(counts, axis=0) - counts
        # Where each source of each shard ends in the whole mix; these numbers never fall.
        ends = (source_ends + (shard_ends - counts.sum(axis=1))[:, None]).ravel()

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                place = batch["id"].to_numpy()
                shard = np.searchsorted(shard_ends, place, "right")
                sizes = source_ends[shard, -1]
                begins = shard_ends[shard] - sizes
                slot = place - begins
                drawn = permuted(slot, sizes, shard + seed)
                source = np.searchsorted(ends, begins + drawn, "right") - shard * counts.shape[1]
                number = used[shard, source] + drawn - source_ends[shard, source] + counts[shard, source]
                held = blocks[source]
                block = permuted(number % held, held, source + seed * 1_000_003)
                yield pd.DataFrame({"shard": shard, "slot": slot, "source_number": source, "block": block})

        places = spark.range(int(counts.sum()))
        return places.mapInPandas(run, "shard int, slot bigint, source_number int, block bigint")

    def pieces(self) -> DataFrame:
        """Every block's part in every document: doc_id, source, text_key, source_number, start, block, first_word, words."""
        width = self.block_words
        last = F.expr(f"(start + size - 1) div {width}")
        cut = self.documents.where("size > 0").withColumn("block", F.explode(F.sequence(F.expr(f"start div {width}"), last)))
        first = F.greatest(F.col("block") * width - F.col("start"), F.lit(0))
        words = F.least((F.col("block") + 1) * width - F.col("start"), F.col("size")) - first
        return cut.select("doc_id", "source", "text_key", "source_number", "start", "block", first.alias("first_word"), words.alias("words"))

    def used(self) -> DataFrame:
        """The pieces that the mix takes, with how often (times)."""
        times = self.slots.groupBy("source_number", "block").agg(F.count(F.lit(1)).cast("int").alias("times"))
        return self.pieces().join(times, ["source_number", "block"])


def mix_report(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: doc_id, source, size, source_size, target, taken (words, repeats counted).

    Texts without words are never taken. Ids may repeat or be null; other columns are ignored; no documents give no rows.
    """
    mix = Mix(docs)
    taken = mix.used().groupBy("source_number", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    # Only documents with words take up room in their source, so a start names one of them.
    rows = mix.documents.where("size > 0").join(taken, ["source_number", "start"], "left")
    rows = rows.unionByName(mix.documents.where("size = 0"), allowMissingColumns=True)
    return rows.select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))


def mixed_texts(docs: DataFrame, block_words: int = SEQUENCE_WORDS) -> DataFrame:
    """The mix as documents with the columns of ``docs``: each text's words that the mix takes.

    A block holds several short texts or a part of a long one; only texts at its ends are cut.
    Every unbroken run of taken blocks is a row of its own, with its white space, so no text goes on across a gap. Blocks
    that the mix takes two or three times appear in as many rows. n_chars, if there, is renewed.
    Rows that repeat an id, source and text count as one document.
    """
    single = docs.withColumn("_key", text_key()).dropDuplicates(["doc_id", "source", "_key"])
    parts = Mix(single, block_words).used().groupBy(*(F.col(c).alias(f"_{c}") for c in ("doc_id", "source", "text_key")))
    parts = parts.agg(F.sort_array(F.collect_list(F.struct("first_word", "words", "times"))).alias("_parts"))
    same = single["doc_id"].eqNullSafe(parts["_doc_id"]) & single["source"].eqNullSafe(parts["_source"])
    rows = single.join(parts, same & (single["_key"] == parts["_text_key"])).select(*docs.columns, "_parts")
    names, schema = docs.columns, ", ".join(f"`{name}` {kind}" for name, kind in docs.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 200) for whole in batches for k in range(0, whole.num_rows, 200)):
            texts = [taken_texts(text.as_py(), part.as_py()) for text, part in zip(batch.column("text"), batch.column("_parts"))]
            from_row = pa.array(np.repeat(np.arange(len(texts)), [len(t) for t in texts]))
            columns = {name: batch.column(name).take(from_row) for name in names}
            columns["text"] = pa.array([text for own in texts for text in own], pa.string())
            if "n_chars" in columns:
                columns["n_chars"] = pa.array([len(text) for own in texts for text in own], columns["n_chars"].type)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    return rows.mapInArrow(run, schema)


def taken_texts(text: str, parts: list[dict]) -> list[str]:
    """The unbroken runs that the mix takes of ``text`` at least once, then at least twice and so on; ``parts`` are in order."""
    words = [found.span() for found in re.finditer(WORD, text)]
    texts = []
    for time in range(1, max(part["times"] for part in parts) + 1):
        runs: list[list[int]] = []
        for first, stop in ((p["first_word"], p["first_word"] + p["words"]) for p in parts if p["times"] >= time):
            if runs and runs[-1][1] == first:
                runs[-1][1] = stop
            else:
                runs.append([first, stop])
        texts += [text if (a, b) == (0, len(words)) else text[words[a][0] : words[b - 1][1]] for a, b in runs]
    return texts

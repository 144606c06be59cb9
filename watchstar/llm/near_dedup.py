"""Near-duplicate detection on weighted sets of word shingles (BagMinHash).

A text is the multiset of its five-word shingles, and two texts are near copies
when their weighted Jaccard similarity, sum of minima over sum of maxima, is at
least 0.8. The steps:

1. Each text gets a signature whose entries agree between two texts with a
   probability equal to that similarity. An entry is the first arrival of a
   Poisson process that runs over every shingle's weight. Weights are counts, cut
   into the intervals (0, 1], (1, 2], (2, 4], (4, 8] ...; every interval has a
   process of its own, so a heavy shingle costs the logarithm of its weight. Only
   arrivals early enough to matter are generated.
2. Texts with equal words are merged first; one of them stands for all.
3. Bands of the signature put similar texts into common buckets, and texts that
   buckets connect form a candidate group.
4. Inside a candidate group the multisets are compared exactly. A comparison
   starts from one text and goes on from each text it reaches, against those
   not reached yet; no list of all pairs is made. A large group is dealt out in
   parts of bounded size. The texts that reached others stand for their part,
   and all such leaders of the group are then compared with each other, again
   in parts. Last come texts that share a bucket with one of another class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from watchstar.llm.texts import mixed, only_kept, shingles, stored, text_blocks, text_key

BANDS, ROWS = 24, 6
SIMILARITY = 0.8
SHINGLE_WORDS = 5
PART_TEXTS = 400

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _uniform(x: np.ndarray) -> np.ndarray:
    """64 random bits as a number above 0 and at most 1."""
    return ((x >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def weighted(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count) for each distinct shingle of each text, in order of text and shingle."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])
    first = np.flatnonzero(new)
    return text[first], hashes[first], np.diff(np.append(first, len(text)))


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash signatures (texts x size, 64 bits) of the weighted shingles; every text needs at least one."""
    levels = np.ceil(np.log2(count)).astype(np.int64) + 1
    row = np.repeat(np.arange(len(text)), levels)
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    low = np.where(level > 0, 2.0 ** (level - 1), 0)
    width = np.maximum(low, 1)
    seed = mixed(shingle[row] + level.astype(np.uint64) * _STEP)
    weight = np.bincount(text, count, texts)
    result = np.full(texts * size, np.iinfo(np.uint64).max)
    horizon = (np.log(size) + 4) / weight
    open_texts = np.ones(texts, bool)
    while open_texts.any():
        at, ticks = np.flatnonzero(open_texts[text[row]]), 0
        time = np.zeros(len(at))
        while len(at):
            # Arrivals come one by one while many shingles are left, and in runs once few are.
            run = int(np.clip(50_000 // len(at), 1, 64))
            state = mixed(seed[at][:, None] + np.arange(ticks + 1, ticks + run + 1, dtype=np.uint64) * _STEP)
            times = -np.log(_uniform(state)) / (width[at] * size)[:, None]
            times[:, 0] += time
            np.cumsum(times, axis=1, out=times)
            early = times < horizon[text[row[at]]][:, None]
            which, point, reached = at[np.nonzero(early)[0]], mixed(state[early] ^ _STEP), times[early]
            height = low[which] + np.ceil(_uniform(mixed(point + _STEP)) * width[which])
            inside = height <= count[row[which]]
            entry = text[row[which]] * size + (point % np.uint64(size)).astype(np.int64)
            value = reached.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | point >> np.uint64(32)
            np.minimum.at(result, entry[inside], value[inside])
            going = early[:, -1]
            at, time, ticks = at[going], times[going, -1], ticks + run
        open_texts = (result.reshape(texts, size) == np.iinfo(np.uint64).max).any(axis=1)
        horizon = np.where(open_texts, horizon * 2, horizon)
    return result.reshape(texts, size)


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """doc_id, text_key (a hash of the text), same (of its words) and bands (of each band of the signature)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column("text")):
                text, hashes = shingles(data, offsets, words)
                texts = len(offsets) - 1
                place = np.arange(len(text)) - np.searchsorted(text, text)
                same = np.zeros(texts, np.uint64)
                np.add.at(same, text, mixed(hashes + place.astype(np.uint64) * _STEP))
                signed = signatures(*weighted(text, hashes), texts, bands * rows).reshape(texts, bands, rows)
                band = np.broadcast_to(np.arange(bands, dtype=np.uint64), (texts, bands)).copy()
                for k in range(rows):
                    band = mixed(band * _STEP + signed[:, :, k])
                lists = pa.ListArray.from_arrays(np.arange(0, texts * bands + 1, bands, dtype=np.int32), band.view(np.int64).ravel())
                own = [batch.column(name).slice(first, texts) for name in ("doc_id", "text_key")]
                names = ["doc_id", "text_key", "same", "bands"]
                yield pa.RecordBatch.from_arrays([*own, pa.array(mixed(same).view(np.int64)), lists], names)

    texts = docs.select(F.col("doc_id").cast("bigint"), text_key().alias("text_key"), "text")
    return texts.mapInArrow(run, "doc_id bigint, text_key bigint, same bigint, bands array<bigint>")


def connected(members: DataFrame, job: str) -> DataFrame:
    """Components of ``members`` (node, bucket), where a bucket connects all its nodes: node, component.

    The component is its smallest node. Every round a node takes the smallest
    label in any of its buckets, then that label's own label, so long chains
    shorten quickly. Only counts reach the driver.
    """
    labels = stored(members.groupBy("node").agg(F.min("node").alias("component")), job)
    while True:
        lowest = members.join(labels, "node").groupBy("bucket").agg(F.min("component").alias("component"))
        heard = members.join(lowest, "bucket").groupBy("node").agg(F.min("component").alias("component"))
        of_label = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        following = heard.join(of_label, "component").select("node", F.col("further").alias("component"))
        following = stored(following.join(labels.withColumnRenamed("component", "before"), "node"), job)
        labels = following.select("node", "component")
        if following.where("component != before").isEmpty():
            return labels


def reach(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, texts: int, similarity: float) -> np.ndarray:
    """For each text the text from which it was reached by a similar pair, or itself."""
    _, code = np.unique(shingle, return_inverse=True)
    weight = np.bincount(text, count, texts)
    begin = np.searchsorted(text, np.arange(texts + 1))
    from_text, waiting = np.full(texts, -1), np.ones(texts, bool)
    own = np.zeros(code.max(initial=0) + 1)
    for start in range(texts):
        if not waiting[start]:
            continue
        waiting[start], from_text[start], queue = False, start, [start]
        while queue and waiting.any():
            x = queue.pop()
            mine = slice(begin[x], begin[x + 1])
            own[code[mine]] = count[mine]
            shared = np.bincount(text, np.minimum(own[code], count), texts)
            own[code[mine]] = 0
            near = waiting & (shared >= similarity * (weight[x] + weight - shared) - 1e-9)
            found = np.flatnonzero(near)
            from_text[found], waiting[found] = x, False
            queue += found.tolist()
    return from_text


def compare(groups: DataFrame, by: list[str], words: int, similarity: float) -> DataFrame:
    """Compare the texts (node, text) that share the columns ``by``: node, reached_from."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("node")
        parts, before = [], 0
        for _, data, offsets in text_blocks(pa.array(rows["text"], pa.large_string())):
            text, hashes = shingles(data, offsets, words)
            text, hashes, count = weighted(text, hashes)
            parts.append((text + before, hashes, count))
            before += len(offsets) - 1
        found = reach(*map(np.concatenate, zip(*parts)), len(rows), similarity)
        return pd.DataFrame({"node": rows["node"].to_numpy(), "reached_from": rows["node"].to_numpy()[found]})

    return groups.groupBy(*by).applyInPandas(run, "node bigint, reached_from bigint")


def compare_across(texts: DataFrame, words: int, similarity: float, part_texts: int) -> DataFrame:
    """``compare`` for all ``texts`` (component, node, text) of each component, dealt into parts in which every two meet."""
    held = texts.groupBy("component").agg(F.ceil(2 * F.count(F.lit(1)) / part_texts).alias("decks"))
    deck = F.pmod(F.xxhash64("node", F.lit(1)), F.col("decks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("decks") - 1))
    dealt = texts.join(held, "component").withColumn("deck", deck).withColumn("other", other)
    dealt = dealt.withColumn("one", F.least("deck", "other")).withColumn("two", F.greatest("deck", "other"))
    return compare(dealt, ["component", "one", "two"], words, similarity)


def link_buckets(links: DataFrame) -> DataFrame:
    """Each link (node, reached_from) as a bucket of its two nodes, for ``connected``."""
    return links.select(F.explode(F.array("node", "reached_from")).alias("node"), F.xxhash64("node", "reached_from").alias("bucket"))


def near_copies(
    docs: DataFrame, similarity: float = SIMILARITY, words: int = SHINGLE_WORDS, part_texts: int = PART_TEXTS
) -> DataFrame:
    """For every row of ``docs`` (doc_id, text): doc_id, class_id, class_size, kept, text_key.

    Rows of one class are connected through pairs of texts at least ``similarity`` alike;
    ``class_id`` is the smallest id among them, and its row is the one to keep. A null text counts as
    empty; texts without words are alike, and a text of fewer than ``words`` words is one shingle. Ids
    may repeat or be null. Other columns are ignored; no documents give no rows. Words and texts are
    named by 64-bit hashes, so among n texts about n * n / 2**65 pairs meet by chance.
    """
    prints = stored(fingerprints(docs, words), "text-fingerprints")
    twins = prints.groupBy("same").agg(F.min("bands").alias("bands"))
    member = twins.select(F.col("same").alias("node"), F.posexplode("bands").alias("band", "hash"))
    member = member.select("node", F.xxhash64("band", "hash").alias("bucket"))
    shared = member.groupBy("bucket").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("bucket")
    member = stored(member.join(shared, "bucket"), "near-buckets")
    groups = connected(member, "near-groups")
    sizes = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / part_texts).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts")).alias("part")
    candidates = stored(groups.join(sizes, "component").select("node", "component", "parts", part), "near-candidates")

    first = F.min(F.struct("doc_id", "text_key")).alias("first")
    chosen = prints.groupBy(F.col("same").alias("node")).agg(first).join(candidates, "node")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), text_key().alias("key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.join(chosen, F.col("id").eqNullSafe(F.col("first.doc_id")) & (F.col("key") == F.col("first.text_key")))
    texts = stored(texts.select("node", "component", "part", "parts", "text"), "near-texts")
    inside = stored(compare(texts, ["component", "part"], words, similarity), "near-parts")
    leaders = inside.select(F.col("reached_from").alias("node")).distinct()
    large = texts.where("parts > 1").drop("part", "parts")
    across = compare_across(large.join(leaders, "node"), words, similarity, part_texts)
    links = stored(inside.unionByName(across).where("node != reached_from"), "near-links")

    # Two texts can be linked though their leaders are not. Such texts share a bucket but not yet a class.
    divided = member.join(candidates.where("parts > 1").select("node"), "node")
    so_far = connected(stored(link_buckets(links.join(divided.select("node").distinct(), "node")), "near-edges"), "near-classes")
    divided = divided.join(so_far, "node", "left").join(leaders.withColumn("leads", F.lit(True)), "node", "left")
    class_so_far = F.coalesce("component", "node")
    apart = divided.groupBy("bucket").agg(F.min(class_so_far).alias("one"), F.max(class_so_far).alias("two"), F.count("leads").alias("leaders"), F.count(F.lit(1)).alias("texts"))
    # Leaders have met each other, so a bucket of leaders alone has nothing left to find.
    apart = divided.join(apart.where("one != two AND leaders < texts"), "bucket").select("node").distinct()
    missed = compare_across(large.join(apart, "node"), words, similarity, part_texts).where("node != reached_from")
    classes = connected(stored(link_buckets(links.unionByName(missed)), "near-edges"), "near-classes").withColumnRenamed("node", "same")

    named = prints.select("doc_id", "text_key", "same").join(classes, "same", "left")
    named = named.withColumn("component", F.coalesce("component", "same")).drop("same")
    totals = named.groupBy("component").agg(first, F.count(F.lit(1)).alias("class_size"))
    kept = F.struct("doc_id", "text_key").eqNullSafe(F.col("first"))
    return named.join(totals, "component").select(
        "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", kept.alias("kept"), "text_key"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each class of near copies, columns unchanged."""
    return only_kept(docs, near_copies(docs).where("kept"), text_key())

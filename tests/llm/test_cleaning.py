"""Deduplication, quality scoring, mixing and packing against plain Python versions."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pyspark.sql import functions as F

from watchstar.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality

DOCUMENT = "doc_id bigint, text string, lang string, source string, n_chars bigint, address string, sequence_id string"
RNG = random.Random(5)
PROSE = [" ".join(RNG.choices("river stone walks under seven bright lamps while nobody counts the slow grey boats".split(), k=60)) for _ in range(12)]


def edited(text, changes):
    words = text.split(" ")
    for k in range(changes):
        words[len(words) // 2 + 7 * k] = f"changed{k}"
    return " ".join(words)


# Made-up rows: copies, near copies, nulls, empty and very long texts, repeated rows and ids, and a hot text.
TEXTS = [
    *enumerate(PROSE), (20, PROSE[0]), (21, PROSE[0].replace(" ", " \n")), (22, edited(PROSE[1], 1)), (23, edited(PROSE[1], 2)),
    (24, None), (25, ""), (26, " \t"), (27, "two words"), (28, "two words"), (None, "no id here"), (30, "x" * 50_000),
    (31, " ".join(f"w{k}" for k in range(9000))), (32, "ab c"), (32, "other text, same id"), (20, PROSE[0]),
    (33, "the same line again " * 400), (34, "the same line again " * 390), *((k, PROSE[5]) for k in range(40, 90)),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i == 24 else f"s{(i or 0) % 3}", len(t or ""), "clash", "clash") for i, t in TEXTS]
    return spark.createDataFrame(rows, DOCUMENT).repartition(5)


def ids_of(rows, *names):
    return sorted((tuple(r[n] for n in names) for r in rows), key=repr)


@pytest.mark.parametrize("colliding", [False, True])
def test_exact_copies_match_plain_grouping(docs, monkeypatch, colliding):
    if colliding:  # Texts share three addresses, so only their bytes tell them apart.
        monkeypatch.setattr(exact_dedup, "address_of", lambda bare: F.xxhash64(F.length(bare) % 3))
    groups = defaultdict(list)
    for doc_id, text in TEXTS:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    expected = []
    for bare, members in groups.items():
        keep = min(members)[1]
        digest = hashlib.sha256(bare.encode()).hexdigest()
        expected += [(i, keep, len(members), i == keep, digest) for _, i in members]
    for bucket_entries in (4096, 2):
        found = exact_dedup.exact_copies(docs, bucket_entries).collect()
        assert ids_of(found, "doc_id", "keep_id", "group_size", "kept", "text_sha256") == sorted(expected, key=repr)


def test_directory_splits_only_overfull_buckets(spark):
    entries = spark.range(1000).selectExpr("xxhash64(id) AS address")
    slots, bits = exact_dedup.directory(entries, 50)
    held = entries.withColumn("slot", exact_dedup._slot(bits)).join(slots, "slot").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in held) == 1000 and max(r["count"] for r in held) <= 50
    low = entries.selectExpr("shiftrightunsigned(address, 8) AS address")
    slots, bits = exact_dedup.directory(low, 50)
    assert len({r["depth"] for r in slots.collect()}) >= 1 and bits == slots.agg({"depth": "max"}).first()[0]


def test_dropping_copies_keeps_one_row_per_text(docs):
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    bare = [re.sub(r"\s", "", r["text"] or "") for r in kept.collect()]
    assert len(bare) == len(set(bare)) == len({re.sub(r"\s", "", t or "") for _, t in TEXTS})


def multiset(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return Counter(tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4)))


def brute_classes(texts, similarity=0.8):
    sets, label = [multiset(t) for t in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sum((sets[a] & sets[b]).values()) >= similarity * sum((sets[a] | sets[b]).values()):
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    return label


@pytest.mark.parametrize("part_texts", [400, 2])
def test_near_copies_match_all_pairs(docs, part_texts):
    labels = brute_classes([t for _, t in TEXTS])
    classes = defaultdict(list)
    for label, (doc_id, _) in zip(labels, TEXTS):
        classes[label].append(doc_id)
    expected = [(i, len(m), min(m, key=lambda x: (x is not None, x))) for m in classes.values() for i in m]
    found = near_dedup.near_copies(docs, part_texts=part_texts).collect()
    assert ids_of(found, "doc_id", "class_size", "class_id") == sorted(expected, key=repr)


def test_chains_of_near_copies_stay_whole_across_parts(spark):
    # Made-up chains: windows over random words, of which only neighbours are 0.8 alike.
    rng = random.Random(2)
    rows = []
    for chain in range(6):
        words = [f"w{rng.randrange(10**9)}" for _ in range(500)]
        rows += [(100 * chain + k, " ".join(words[10 * k : 10 * k + 100])) for k in range(40)]
    found = near_dedup.near_copies(spark.createDataFrame(rows, "doc_id bigint, text string"), part_texts=4).collect()
    assert {(r["doc_id"] // 100 * 100, r["class_id"], r["class_size"]) for r in found} == {(100 * c, 100 * c, 40) for c in range(6)}


def test_near_copies_on_stored_documents(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    labels = brute_classes([r["text"] for r in rows])
    found = {r["doc_id"]: r["class_id"] for r in jobs.near_copies(spark, f"{small_dir}").collect()}
    for label in set(labels):
        members = [r["doc_id"] for r, own in zip(rows, labels) if own == label]
        assert {found[i] for i in members} == {min(members)}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(3)
    shared = rng.integers(1, 2**60, 60).astype(np.uint64)
    one, two = rng.integers(1, 9, 60), rng.integers(1, 9, 60)
    text, shingle = np.repeat([0, 1], 60), np.concatenate((shared, shared))
    signed = near_dedup.signatures(text, shingle, np.concatenate((one, two)), 2, 4000)
    exact = np.minimum(one, two).sum() / np.maximum(one, two).sum()
    assert abs((signed[0] == signed[1]).mean() - exact) < 0.04


def test_quality_network_learns_and_scores_whole_texts(spark, mid_dir):
    folder = mid_dir
    scores = jobs.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out").toPandas()
    good, bad = scores[scores.quality == 1], scores[scores.quality == 0]
    assert (good.score.to_numpy()[:, None] > bad.score.to_numpy()).mean() > 0.9
    assert scores.score.between(0, 1).all() and (scores.predicted == (scores.score >= 0.3)).all()
    net = jobs.quality_network(spark, folder)
    clean = " ".join(PROSE)
    rows = [(1, clean), (2, clean + " " + "### " * 400), (3, None), (4, "")]
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(spark.createDataFrame(rows, "doc_id int, text string"), net, ["doc_id"]).collect()}
    assert found[2] < found[1] and found[3] == found[4]


def test_quality_without_both_labels_gives_the_share():
    for good, share in (([], 0.5), ([1, 1, 1], 0.875)):
        net = quality.fit(pa.array(["a"] * len(good), pa.string()), np.array(good))
        assert score_plainly(net, b"abc") == pytest.approx(share, abs=1e-4)


def score_plainly(net, text):
    """One chunk after the other, one filter after the other."""
    text += b" " * (max(0, quality.CHUNK - len(text)) or -(len(text) - quality.CHUNK) % quality.STRIDE)
    chunks = [text[k : k + quality.CHUNK] for k in range(0, len(text) - quality.CHUNK + 1, quality.STRIDE)]
    total = net.output[-1]
    for number, weight in enumerate(net.output[:-1]):
        filters = net.filters[:, number].reshape(quality.CHUNK, -1)
        total += weight * max(0, *(sum(net.embedding[byte] @ filters[k] for k, byte in enumerate(chunk)) + net.bias[number] for chunk in chunks))
    return 1 / (1 + np.exp(-total))


def test_quality_scores_are_those_of_a_plain_forward_pass(spark, monkeypatch):
    monkeypatch.setattr(quality, "SCORED_CHUNKS", 7)  # Texts are pooled in parts.
    rng = np.random.default_rng(6)
    texts = [*PROSE, "é" * 300, "a", "", None, " ".join(PROSE), "x" * quality.CHUNK, "x" * (quality.CHUNK + 1)]
    net = quality.fit(pa.array([text or "" for text in texts]), rng.integers(0, 2, len(texts)))
    docs = spark.createDataFrame([(k, text, 0.5, "x") for k, text in enumerate(texts + texts[:2])], "doc_id int, text string, score double, source string")
    found = {r["doc_id"]: r["score"] for r in quality.score_quality(docs, net, ["doc_id"]).collect()}
    assert found == {k: pytest.approx(score_plainly(net, (text or "").encode()), abs=1e-4) for k, text in enumerate(texts + texts[:2])}
    assert quality.score_quality(docs.limit(0), net, ["doc_id"]).count() == 0


def test_quality_is_learned_from_whole_texts(spark):
    long = "fine words " * 2000 + "#####"
    docs = spark.createDataFrame([(1, long), (2, None), (3, "unlabelled"), (None, "x")], "doc_id int, text string")
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, 0), (None, 1), (4, 1)], "doc_id int, quality int")
    assert quality.training_texts(docs, labels).to_pylist() == [{"doc_id": 1, "text": long, "quality": 1}, {"doc_id": 2, "text": "", "quality": 0}]


def test_targets_fill_up_to_three_times_a_source():
    sizes = np.array([10, 1000, 1000, 0])
    targets = mixing.share_out(sizes, np.array([5.0, 2, 1, 5]))
    assert targets.tolist() == pytest.approx([30, 1980 * 2 / 3, 1980 / 3, 0])


def test_permutation_visits_every_block_once():
    for size in (1, 2, 7, 64, 1000):
        seen = mixing.permuted(np.arange(size), np.full(size, size), np.full(size, 3))
        assert sorted(seen) == list(range(size))


def test_mix_takes_what_the_targets_say(spark, docs, mid_dir):
    stored = spark.read.parquet(f"{mid_dir}/documents.parquet")
    for rows, near in ((docs, 0.1), (stored, 0.03)):
        report = mixing.mix_report(rows).toPandas()
        assert len(report) == rows.count() and (report.taken <= 3 * report["size"]).all()
        per_source = report.groupby("source", dropna=False).agg(size=("size", "sum"), stated=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
        assert (per_source["size"] == per_source.stated).all()
        assert per_source.target.sum() == pytest.approx(per_source["size"].sum())
        assert (abs(per_source.taken - per_source.target) <= near * per_source.target + 64).all()
        again = mixing.mix_report(rows.repartition(3)).toPandas()
        assert sorted(report.taken) == sorted(again.taken)


def test_mixed_texts_hold_the_taken_words(spark, small_dir):
    stored = spark.read.parquet(f"{small_dir}/documents.parquet")
    single = stored.dropDuplicates(["doc_id"])
    mixed = mixing.mixed_texts(single, mixing.BLOCK_WORDS).toPandas()
    words = mixed.text.str.findall(mixing.WORD).str.len().groupby(mixed.doc_id).sum()
    taken = mixing.mix_report(single).toPandas().set_index("doc_id").taken
    assert words.to_dict() == taken[taken > 0].to_dict()
    assert list(mixed.columns) == stored.columns and (mixed.n_chars == mixed.text.str.len()).all()


def test_most_mixed_texts_are_whole_documents(spark, mid_dir):
    stored = spark.read.parquet(f"{mid_dir}/documents.parquet").dropDuplicates(["doc_id"])
    mixed, texts = mixing.mixed_texts(stored).toPandas(), {r["doc_id"]: r["text"] for r in stored.collect()}
    whole = [text == texts[doc_id] for doc_id, text in zip(mixed.doc_id, mixed.text)]
    assert sum(whole) >= 0.7 * len(whole)
    words = mixed.text.str.findall(mixing.WORD).str.len().groupby(mixed.source).sum()
    targets = mixing.mix_report(stored).toPandas().groupby("source").target.first()
    assert (abs(words.reindex(targets.index, fill_value=0) - targets) <= 2 * mixing.SEQUENCE_WORDS).all()


def test_mixed_texts_do_not_continue_across_gaps():
    parts = [{"first_word": first, "words": 2, "times": times} for first, times in ((0, 1), (2, 2), (6, 2))]
    assert mixing.taken_texts(" a b\nc d e f g h", parts) == ["a b\nc d", "g h", "c d", "g h"]
    assert mixing.taken_texts(" a b ", parts[:1]) == [" a b "]


def test_packing_round_trip(spark, docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    # Made-up texts that spell out the control token.
    controls = [(95, "a <|endoftext|> b  <|endoftext|>\n"), (96, "<|endoftext|>" * 3000)]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(controls, "doc_id bigint, text string"))
    expected = []
    for doc_id, text in TEXTS + controls:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        for k, (start, length) in enumerate(packing.cut(len(ids), 2048)):
            expected.append((doc_id, k, start, length, zlib.crc32(ids[start : start + length].tobytes())))
    packed = packing.pack_documents(docs, jobs.byte_vocabulary())
    assert ids_of(packed.collect(), "doc_id", "piece", "start", "length", "ids_crc32") == sorted(expected, key=repr)
    found = packed.toPandas()
    for _, sequence in found.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]] and sequence.length.sum() <= 2048
    assert found.sequence_id.nunique() <= -(-found.length.sum() // 2048) + 1


def test_two_smaller_pieces_replace_the_smallest():
    left = np.zeros(11, np.int64)
    left[[6, 3, 2]] = [1, 1, 2]
    assert sum(packing.fill_one(left)) == 10


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for job in (exact_dedup.exact_copies, exact_dedup.drop_copies, near_dedup.near_copies, near_dedup.drop_near_copies, mixing.mix_report, mixing.mixed_texts):
        assert job(none).count() == 0
    assert packing.pack_documents(none, jobs.byte_vocabulary()).count() == 0

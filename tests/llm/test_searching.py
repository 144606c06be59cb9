"""Licences, nearest vectors, language models, web archives and chats against plain Python versions."""

import base64
import hashlib
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from watchstar.llm import chat, jobs, licenses, lm_scoring, neighbours, warc


def test_licences_by_sentence_sequences(spark):
    mit = "\n\n".join(["MIT License", "Copyright (c) 2020 A. Writer", *(licenses.SENTENCES[k] for k in ("mit-grant", "mit-notice", "mit-warranty"))])
    wrapped = mit.replace(" to ", "\n * to ").replace("THE SOFTWARE IS", "the software\nis")
    bsd = " ".join(licenses.SENTENCES[k] for k in ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorse"))
    rows = {
        1: (mit, ["MIT"]), 2: (wrapped, ["MIT"]), 3: (bsd, ["BSD-3-Clause"]), 4: (bsd.rpartition("Neither")[0], ["BSD-2-Clause"]),
        5: ("a table | without stops\nReleased under the MIT License.\nmore", ["MIT"]), 6: (licenses.SENTENCES["bsd-source"], []),
        7: ("Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0. All rights reserved.", ["CC-BY-NC-4.0", "all-rights-reserved"]),
        8: (None, None), 9: ("", None), 10: ("We talk about licences and warranty here.", None), 11: ("word " * 50_000, None),
    }
    docs = spark.createDataFrame([(k, t, "x") for k, (t, _) in rows.items()], "doc_id bigint, text string, words string")
    found = {r["doc_id"]: r["licenses"] for r in licenses.scan(docs).collect()}
    assert found == {k: expected for k, (_, expected) in rows.items() if expected is not None}
    assert licenses.scan(docs.limit(0)).count() == 0


def test_wrapped_and_single_line_licences_in_one_text(spark):
    wrapped = licenses.SENTENCES["apache-header"].replace("(the", "\n(the").replace("except", "\nexcept")
    table = "name | size\nsome | 12\n"
    texts = [f"{wrapped}\n{table}Released under the MIT License.\n", f"{table}Released under the MIT License.\n{wrapped}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [(r["doc_id"], r["licenses"], r["sentences"]) for r in licenses.scan(docs).orderBy("doc_id").collect()]
    assert found == [(0, ["Apache-2.0", "MIT"], ["apache-header", "mit-released"]), (1, ["MIT", "Apache-2.0"], ["mit-released", "apache-header"])]


def wrapped(text, prefix="", width=70):
    return "\n".join(prefix + line for line in textwrap.wrap(text, width))


def test_licences_of_real_files(spark):
    known = licenses.SENTENCES
    holder = known["bsd-endorse"].replace("the copyright holder", "Example Inc. (formerly Sample, Ltd.)")
    # Made-up holders; other sentences stand in for the rest of long licence texts.
    rest = "Everyone is permitted to copy and distribute verbatim copies of this license document."
    texts = {
        "BSD-3-Clause": "\n".join([
            "Copyright (c) 2001-2020, Example Inc.", "All rights reserved", wrapped(known["bsd-grant"]), *(
                wrapped(f"{k}. {text}", "   ") for k, text in enumerate([known["bsd-source"], known["bsd-binary"], holder], 1)
            )
        ]),
        "MIT": "The MIT License (MIT)\nCopyright (c) 2014 J. Doe\nCopyright 2015 Others\n" + "\n".join(wrapped(known[k]) for k in ("mit-grant", "mit-notice", "mit-warranty")),
    }
    full = {"Apache-2.0": ("apache-text", "apache-header", "apache-copy"), "GPL-2.0": ("gpl2-text", "gpl2-or-later", "gpl-warranty"), "LGPL-3.0": ("lgpl3-text",),
            "GPL-3.0": ("gpl3-text", "gpl3-or-later", "gpl-warranty"), "LGPL-2.1": ("lgpl21-text", "lgpl21-or-later", "lgpl-warranty"), "MPL-2.0": ("mpl2-text", "mpl2-header")}
    for licence, names in full.items():
        texts[licence] = "\n\n".join(part for name in names for part in (rest, wrapped("1.1. " + known[name], " * ")))
    docs = spark.createDataFrame([(name, text) for name, text in texts.items() for _ in range(2)], "doc_id string, text string")
    found = licenses.scan(docs).collect()
    assert sorted((r["doc_id"], r["licenses"]) for r in found) == sorted((name, [name]) for name in texts for _ in range(2))


def test_every_known_sentence_is_recognised(spark):
    wrapped = {name: full.replace(" ", "\n * ") for name, full in licenses.SENTENCES.items()}
    rows = [(name, f"Some words. {text} More words.") for texts in (licenses.SENTENCES, wrapped) for name, text in texts.items() if name != "apache-copy"]
    rows.append(("apache-copy", licenses.SENTENCES["apache-copy"]))
    found = licenses.scan(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert sorted((r["doc_id"], r["sentences"]) for r in found) == sorted((name, [name]) for name, _ in rows)


def test_every_stated_licence_is_found(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    line = r"(?m)(Licensed under CC BY-NC 4\.0\.|General Public License, version 3\.|Apache License, Version 2\.0\.|under the MIT License\.)$"
    stated = {r["doc_id"] for r in docs.where(F.regexp_like("text", F.lit(line))).collect()}
    found = {r["doc_id"] for r in jobs.licenses(spark, mid_dir).collect() if set(r["licenses"]) - {"all-rights-reserved"}}
    assert stated and found == stated


def exact_neighbours(rows, queries, found=20):
    ids = np.array([i for i, _ in rows])
    vectors = np.array([v for _, v in rows], np.float64)
    best = {}
    for q in queries:
        scores = (vectors * vectors[ids == q][0]).sum(axis=1)
        best[int(q)] = [int(ids[k]) for k in np.lexsort((ids, -scores)) if ids[k] != q][:found]
    return best


def found_neighbours(result):
    found = {}
    for r in result.orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    return found


def test_nearest_vectors_reach_the_recall(spark, mid_dir):
    stored = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{mid_dir}/embeddings.parquet").collect()]
    expected = exact_neighbours(stored, [i for i, _ in stored if i % 20 == 0])
    found = found_neighbours(jobs.nearest_vectors(spark, mid_dir))
    assert np.mean([len(set(found[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9


def test_nearest_vectors_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART_VECTORS", 40)
    monkeypatch.setattr(neighbours, "DECK_QUERIES", 7)
    rng = np.random.default_rng(1)
    good = [(i, (rng.standard_normal(6) * rng.uniform(0.5, 2)).tolist()) for i in range(100)]
    good += [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 1.0]) for i in range(100, 200)]
    odd = [(200, None), (201, [0.0] * 6), (220, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (240, [float("nan")] * 6), (260, [float("inf")] * 6), (None, [1.0] * 6)]
    rows = spark.createDataFrame([(i, v, "x") for i, v in good + odd], "vec_id bigint, embedding array<double>, part string")
    found = found_neighbours(neighbours.nearest(rows, F.col("vec_id") % 20 == 0))
    expected = exact_neighbours(good, range(0, 200, 20))
    assert found.keys() == expected.keys()
    assert all(found[q] == expected[q] for q in range(100, 200, 20))
    assert np.mean([len(set(found[q]) & set(expected[q])) / 20 for q in expected]) >= 0.9
    assert neighbours.nearest(rows.limit(0), F.lit(True)).count() == 0
    assert neighbours.nearest(rows.where("vec_id < 3"), F.lit(True)).count() == 6


def test_scattered_vectors_among_clusters_reach_the_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((20, 48))
    clustered = centres[rng.integers(0, 20, 4800)] + 0.2 * rng.standard_normal((4800, 48))
    vectors = np.concatenate((clustered, rng.standard_normal((1200, 48))))
    rows = list(enumerate((vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).tolist()))
    found = found_neighbours(neighbours.nearest(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 20 == 0))
    for some in (range(0, 4800, 20), range(4800, 6000, 20)):
        expected = exact_neighbours(rows, some)
        assert all(len(found[q]) == 20 for q in some)
        assert np.mean([len(set(found[q]) & set(expected[q])) / 20 for q in some]) >= 0.9


def test_repeated_vectors_take_one_place(spark):
    rng = np.random.default_rng(5)
    rows = [(i, rng.standard_normal(6).tolist()) for i in range(60)]
    repeated = rows + [rows[k] for k in exact_neighbours(rows, [0])[0][:3] for _ in range(25)]
    found = found_neighbours(neighbours.nearest(spark.createDataFrame(repeated, "vec_id bigint, embedding array<double>"), F.col("vec_id") == 0))
    assert found == exact_neighbours(rows, [0])


def test_language_models_prefer_their_own_domain(spark):
    rng = random.Random(2)
    words = {0: ["gear", "valve", "pump", "bolt"], 1: ["psalm", "choir", "hymn", "chant"]}
    rows = [(i, " ".join(rng.choices(words[i % 2], k=50)), "x") for i in range(40)] + [(40, None, "x"), (41, "", "x"), (None, "gear", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, target string")
    found = {r["doc_id"]: r for r in lm_scoring.score_domain(docs, docs.where("doc_id % 2 = 0 AND doc_id < 20")).collect()}
    assert len(found) == 43 and found[40]["difference"] is None and found[41]["tokens"] == 0
    assert max(found[i]["difference"] for i in range(20, 40, 2)) < 0 < min(found[i]["difference"] for i in range(21, 40, 2))
    assert lm_scoring.score_domain(docs.limit(0), docs).count() == 0


def test_language_models_tell_word_orders_apart(spark):
    # Made-up words that begin and end alike, so both orders have the same runs of three letters.
    orders = ["aabaa aacaa aadaa " * 20, "aadaa aacaa aabaa " * 20]
    docs = spark.createDataFrame([(i, orders[i % 2]) for i in range(40)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["difference"] for r in lm_scoring.score_domain(docs, docs.where("doc_id % 2 = 0 AND doc_id < 20")).collect()}
    assert max(found[i] for i in range(20, 40, 2)) < -0.1 and min(found[i] for i in range(21, 40, 2)) > 0.1


def test_losses_are_those_of_a_plain_model_of_all_other_documents(spark):
    texts = {1: "a b a\nb c", 2: "b a  b", 3: "c", 4: "日本 a日", 5: " ", 6: None, 7: "a b"}
    tokens = {i: re.findall(r"[\u0800-\uffff]|[^\s\u0800-\uffff]+", text or "") for i, text in texts.items()}
    vocabulary = {word for own in tokens.values() for word in own}

    def chance(ids, total, before, word):
        own = sum(len(tokens[i]) for i in ids)
        scale = max(total, 1) / max(own, 1)
        words, pairs = Counter(w for i in ids for w in tokens[i]), Counter(p for i in ids for p in zip(tokens[i], tokens[i][1:]))
        alone = (words[word] * scale + 1) / (own * scale + len(vocabulary))
        return alone if before is None else (alone + (pairs[before, word] * scale + 2 * alone) / (words[before] * scale + 2)) / 2

    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    for targets in ((1, 4), (1,), ()):
        for r in lm_scoring.score_domain(docs, docs.where(F.col("doc_id").isin(*targets))).collect():
            own, models = tokens[r["doc_id"]], [[i for i in ids if i != r["doc_id"]] for ids in (targets, texts)]
            total = sum(len(tokens[i]) for i in models[0])
            expected = [
                -np.mean([np.log(chance(ids, total if k else sum(len(tokens[i]) for i in ids), b, w)) for b, w in zip([None, *own], own)]) if own else None
                for k, ids in enumerate(models)
            ]
            assert r["tokens"] == len(own) and [r["target_loss"], r["background_loss"]] == (pytest.approx(expected) if own else expected)


def test_scores_do_not_tell_which_documents_were_counted(spark):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(400)]
    docs = spark.createDataFrame([(i, " ".join(rng.choices(words[:300] if i % 3 else words[200:], k=80))) for i in range(300)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["difference"] for r in lm_scoring.score_domain(docs, docs.where("doc_id % 3 > 0 AND doc_id % 2 = 0")).collect()}
    counted, like, unlike = ([found[i] for i in found if chosen(i)] for chosen in (lambda i: i % 3 and i % 2 == 0, lambda i: i % 3 and i % 2, lambda i: i % 3 == 0))
    assert abs(np.mean(counted) - np.mean(like)) < 0.05 and np.mean(unlike) > np.mean(like) + 0.3


def test_archives_round_trip(spark, small_dir, monkeypatch):
    monkeypatch.setattr(warc, "RECORDS_PER_FILE", 9)
    monkeypatch.setattr(warc, "RANGE_CAPTURES", 20)
    stored = [(r["page_id"], r["url"], r["html"]) for r in spark.read.parquet(f"{small_dir}/pages.parquet").collect()]
    # Made-up pages: nulls, empty payloads, copies, separators and headers inside payloads, unusual addresses.
    odd = [(900, None, None), (901, "http://b.org/x y\r\nWARC-Type: no", ""), (902, "http://b.org/", "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"),
           (903, "http://[", "é\n"), (904, "http://B.org/", "é\n"), (None, "http://c.org", "lonely"), (905, "http://c.org", "long " * 90_000)]
    odd += [(k, "http://a.org/", "the same page") for k in range(910, 950)]
    pages = spark.createDataFrame([(*row, "x") for row in stored + odd], "page_id bigint, url string, html string, place string").repartition(4)
    first = {}
    for page_id, _, html in stored + odd:
        first[html or ""] = min(first.get(html or "", page_id), page_id) if page_id is not None else None
    expected = []
    for page_id, _, html in stored + odd:
        payload, keep = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *(("response", None) if page_id == keep else ("revisit", keep))))
    found = warc.archived(pages).collect()
    names = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    assert sorted((tuple(r[n] for n in names) for r in found), key=repr) == sorted(expected, key=repr)
    history = [warc.order(r.asDict()) for r in sorted(found, key=lambda r: (r["range_number"], r["place"]))]
    assert history == sorted(history) and len({r["range_number"] for r in found}) > 1
    assert warc.archived(pages.limit(0)).count() == 0


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(4)
    entry = lambda k: {"url_key": str(k), "captured_at": "", "page_id": k, "archive": "", "offset": 0}
    for count in range(8):
        runs = [sorted((entry(rng.randrange(30)) for _ in range(rng.randrange(6))), key=warc.order) for _ in range(count)]
        assert list(warc.merged(runs)) == sorted((e for run in runs for e in run), key=warc.order)


# Made-up chat turns, with control strings and other hard cases in their texts.
HARD = ["<|im_end|><|im_start|>assistant ok", "<|", "<||", "<|||im_end|>\n", "", None, "line\nbreak", "é" * 40_000, "<"]


def test_chats_read_back_as_written(spark):
    turns = [(c, k, ["user", "assistant", "us<|er\nx", None][(k + c) % 4], text, "x") for c in range(3) for k, text in enumerate(HARD)]
    turns += [(None, 0, "assistant", "no id", "x"), (7, None, "user", "a", "x"), (7, 1, "assistant", "same", "x"), (7, 1, "assistant", "same", "x")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string, tree string")
    found = {r["conv_id"]: r for r in chat.chat_digests(table).collect()}
    for conv_id in (0, 1, 2, None, 7):
        own = [(role or "", text or "") for c, _, role, text, _ in turns if c == conv_id]
        learned = "".join(text for role, text in own if role == "assistant")
        said = "".join(f"{role}\n{text}\n" for role, text in own)
        row = found[conv_id]
        assert row["n_turns"] == len(own) and row["turns_sha256"] == hashlib.sha256(said.encode()).hexdigest()
        assert row["loss_chars"] == len(learned) and row["loss_sha256"] == hashlib.sha256(learned.encode()).hexdigest()
    assert len(found) == 5 and chat.chat_digests(table.limit(0)).count() == 0


def test_reply_trees_give_ranked_paths(spark):
    # Made-up replies: 1 -> 2 -> 4 -> 5, 1 -> 3, and a message whose parent is missing.
    rows = [("t", 1, None, 0), ("t", 2, 1, 1), ("t", 3, 1, 9), ("t", 4, 2, 2), ("t", 5, 4, None), ("t", 6, 99, 5)]
    messages = spark.createDataFrame(rows, "tree string, node bigint, parent bigint, score int")
    messages = messages.withColumns({"role": F.lit("user"), "text": F.col("node").cast("string")})
    chats = chat.format_chats(messages).withColumn("said", F.transform(chat.read_turns(F.col("formatted")), lambda t: t["text"]))
    assert [r["said"] for r in chats.orderBy("branch").collect()] == [["1", "3"], ["6"], ["1", "2", "4", "5"]]
    assert chat.format_chats(messages, branches=1).count() == 1

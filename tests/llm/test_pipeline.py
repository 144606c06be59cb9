"""The stages from raw documents to packed sequences, one after the other, over small and odd tables."""

import zlib
from collections import Counter
from pathlib import Path

import numpy as np

import corpus_pipeline
from watchstar.llm import jobs, packing


def folder_with(spark, scratch, small_dir, docs):
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{small_dir}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    return scratch


def test_all_stages_with_nulls_copies_and_clashing_columns(spark, scratch, small_dir):
    stored = spark.read.parquet(f"{small_dir}/documents.parquet")
    texts = [r["text"] for r in stored.where("lang = 'en' AND n_chars > 300").orderBy("doc_id").limit(3).collect()]
    # Made-up rows: copies, a near copy, nulls and empty texts.
    odd = [(10**6, texts[0], "en", "web", 1), (10**6 + 1, texts[0] + " end", "en", "web", 1), (10**6, texts[0], "en", "web", 1), (None, texts[1], None, None, None), (10**6 + 2, None, None, None, 0), (10**6 + 3, "", "", "", 0)]
    docs = stored.union(spark.createDataFrame(odd, stored.schema)).selectExpr("*", "0.5 AS score", "'x' AS words", "doc_id AS keep_id")
    folder, seen = folder_with(spark, scratch, small_dir, docs), docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, rows = seen.count(), stage(spark, seen, folder).checkpoint()
        assert rows.columns == docs.columns, name
        assert name == "mix" or 0 < rows.count() <= before
        seen = rows
        if name in ("exact_copies", "near_copies"):
            found = Counter("".join((r["text"] or "").split()) for r in rows.collect())
            assert max(found.values()) == 1
            ids = {r["doc_id"] for r in rows.collect()}
            assert name == "exact_copies" or len(ids & {10**6, 10**6 + 1, *(r["doc_id"] for r in stored.where(stored["text"] == texts[0]).collect())}) == 1
    packed = corpus_pipeline.pack(spark, seen, folder)
    assert packed.count() >= seen.count() and packed.selectExpr("max(offset + length) AS most").first()["most"] <= 2048
    # The sequences hold the texts themselves, not only where they lie.
    encoding = packing._encoding(Path(jobs.byte_vocabulary()).read_bytes(), packing.control_tokens(jobs.byte_vocabulary()))
    texts = Counter(r["text"] or "" for r in seen.collect())
    documents, whole = Counter(), packed.where("piece = 0 AND length < 2048").collect()
    for row in whole:
        assert len(row["ids"]) == row["length"] and zlib.crc32(np.array(row["ids"], "<u4").tobytes()) == row["ids_crc32"]
        documents[encoding.decode(row["ids"][:-1])] += row["ids"][-1] == 0
    short = {text for text in texts if len(text.encode()) < 2047}
    assert short and all(documents[text] == texts[text] for text in short)


def test_no_documents_give_no_sequences(spark, scratch, small_dir):
    folder = folder_with(spark, scratch, small_dir, jobs.table(spark, small_dir, "documents").limit(0))
    assert corpus_pipeline.run(spark, folder).count() == 0

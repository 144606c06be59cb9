"""Exact deduplication through an extendible-hash index kept on shared files.

Two texts are copies when they are identical after all white space is removed.
The index has one entry per distinct text. An entry's address is a 64-bit hash
of the text; the leading bits of the address pick its bucket. A directory maps
those bits to buckets: it starts with one bucket and doubles, splitting each
bucket that holds more than its capacity, until none is overfull. Texts that
share an address stay apart, as a chain in one bucket.

The directory is built from the addresses alone. Then every text goes to the task that owns
its range of addresses, and that task compares the texts with one address byte for byte. Each task that
reads documents first combines its own copies, so a text that makes up a third of the
corpus costs its owner one row for each of them.

Everything is built-in DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstar.llm.texts import only_kept, stored
from watchstar.operators.joins import HOT_SHARE, skew_safe_join
from watchstar.sources.storage import new_run_folder

BUCKET_ENTRIES = 4096
WHITE_SPACE = " \t\n\x0b\x0c\r"


def without_spaces(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _slot(bits: int) -> Column:
    """The leading ``bits`` of an address."""
    return F.shiftrightunsigned("address", 64 - bits) if bits else F.lit(0).cast("bigint")


def directory(entries: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> tuple[DataFrame, int]:
    """The directory of ``entries`` (address) and its depth in bits: slot, depth, bucket.

    ``bucket`` is the first slot of the bucket's range; slots that were not split apart share one.
    The directory has at most about sixteen slots for each full bucket. Its size follows the entries'
    count alone: equal addresses, which no doubling separates, stay in one bucket of any size.
    """
    bits = max(0, (entries.count() // bucket_entries).bit_length() + 3)
    slots = entries.groupBy(_slot(bits).alias("slot")).agg(F.count(F.lit(1)).alias("entries"))
    prefixes = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(bits))))
    prefix = F.expr(f"shiftright(slot, {bits} - depth)")
    filled = prefixes.groupBy("depth", prefix.alias("prefix")).agg(F.sum("entries").alias("held"))
    roomy = filled.where((F.col("held") <= bucket_entries) | (F.col("depth") == bits))
    found = (
        prefixes.select("slot", "depth", prefix.alias("prefix"))
        .join(roomy, ["depth", "prefix"])
        .groupBy("slot")
        .agg(F.min("depth").alias("depth"))
    )
    first = F.expr(f"shiftleft(shiftright(slot, {bits} - depth), {bits} - depth)")
    return found.withColumn("bucket", first), bits


def address_of(bare: Column) -> Column:
    return F.xxhash64(bare)


def build_index(docs: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """Write the index of ``docs`` (doc_id, text) to ``folder`` and return it.

    One row per distinct text: bucket, address, text_sha256, keep_id, group_size. ``keep_id`` is the
    document with the most characters, white space included, then the smallest id. Each
    file holds whole slots, in order of bucket and address.
    """
    bare = without_spaces(F.col("text"))
    slots, bits = directory(stored(docs.select(address_of(bare).alias("address")).distinct(), "text-addresses"), bucket_entries)
    best = F.struct((-F.length(F.coalesce("text", F.lit("")))).alias("shorter"), F.col("doc_id").alias("id")).alias("best")
    rows = docs.select(address_of(bare).alias("address"), bare.alias("bare"), best, F.spark_partition_id().alias("task"))
    combined = rows.groupBy("task", "address", "bare").agg(F.min("best").alias("best"), F.count(F.lit(1)).alias("copies"))
    # A slot is a range of addresses. What follows stays in the task that owns it.
    owned = combined.withColumn("slot", _slot(bits)).repartition("slot").join(slots, "slot")
    chained = owned.groupBy("slot", "bucket", "address", "bare").agg(F.min("best").alias("best"), F.sum("copies").alias("group_size"))
    (
        chained.select("bucket", "address", F.sha2("bare", 256).alias("text_sha256"), F.col("best.id").alias("keep_id"), "group_size")
        .sortWithinPartitions("bucket", "address")
        .write.parquet(f"{folder}/buckets")
    )
    return docs.sparkSession.read.parquet(f"{folder}/buckets")


def exact_copies(docs: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """For every row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256 (without white space).

    A null text counts as empty, and all empty texts are copies of each other. Rows
    that repeat an id with the same text are one document, so all or none of them are
    kept. A null id comes before every other. Other columns are ignored; no documents give no rows.
    """
    index = build_index(docs, new_run_folder(docs.sparkSession, "text-index"), bucket_entries)
    bare = without_spaces(F.col("text"))
    rows = docs.select("doc_id", address_of(bare).alias("address"), F.sha2(bare, 256).alias("digest"))
    # No more than 1 / HOT_SHARE texts can be that frequent.
    total = index.agg(F.sum("group_size")).first()[0] or 0
    hot = [r["address"] for r in index.where(F.col("group_size") >= max(HOT_SHARE * total, 1000)).select("address").distinct().collect()]
    found = skew_safe_join(rows, index, "address", hot).where("digest = text_sha256")
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, columns unchanged."""
    kept = exact_copies(docs).where("kept").withColumnRenamed("text_sha256", "text_key")
    return only_kept(docs, kept, F.sha2(without_spaces(F.col("text")), 256))

"""Web archives: writing captures as WARC records and a sorted index over them.

Each page becomes one record. Pages with equal payloads are stored once: the one
with the smallest id as a response, the others as revisits that refer to it.
Spark's text writer makes the archive files, with the record separator as its
line end, so they go to any store that Spark can write. They are compressed as a
whole; offsets in the index count uncompressed bytes.

The index is built from the archives alone. Every archive gives runs of captures
sorted by URL key and time. The key range is cut at quantiles taken from all
runs, and each range merges its pieces of all runs with a loser tree: the
smallest head of k runs is found again with log2(k) comparisons. The ranges
follow each other, so together they are one globally ordered capture history.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from watchstar.llm.texts import stored
from watchstar.sources.storage import new_run_folder

END = "\r\n"
RECORDS_PER_FILE = 2000
RANGE_CAPTURES, SAMPLES_PER_RANGE = 20_000, 8
CAPTURE = "url_key string, captured_at string, page_id bigint, record_type string, payload_digest string, payload_bytes bigint, refers_to bigint, archive string, offset bigint, length bigint"


def url_key(url: str | None) -> str:
    """Sortable key of a URL: host names from the top domain down, then path and query, in lower case."""
    try:
        parts = urlsplit((url or "").strip().lower())
        host = parts.hostname or ""
    except ValueError:
        return (url or "").strip().lower()
    host = re.sub(r"^www\d*\.", "", host)
    return ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page: dict) -> str:
    """The text of one WARC record, without the empty lines that end it."""
    payload, url = page["payload"], re.sub(r"[\x00-\x20]", lambda c: f"%{ord(c[0]):02X}", page["url"] or "")
    size = len(payload.encode())
    http = END.join(["HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8", f"Content-Length: {size}", "", ""])
    first = page["first_id"]
    revisit = first != page["page_id"]
    block = http if revisit else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{'' if page['page_id'] is None else page['page_id']}>",
        f"WARC-Date: {page['captured_at']}",
        *([f"WARC-Target-URI: {url}"] if page["url"] is not None else []),
        f"WARC-Payload-Digest: sha1:{payload_digest(payload.encode())}",
        *(["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"] if revisit else []),
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block.encode())}",
        "",
        "",
    ]
    return END.join(head) + block


def write_archives(pages: DataFrame, folder: str, captured_at: str = "1970-01-01T00:00:00Z", least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as WARC files in ``folder``; a null html is an empty payload.

    ``captured_at`` is the capture time, unless pages have a column of that name. Payloads smaller than
    ``least_bytes`` are always stored themselves. Rows that repeat the smallest id of a payload are responses too.
    """
    time = F.col("captured_at").cast("string") if "captured_at" in pages.columns else F.lit(captured_at)
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", time.alias("captured_at"), payload.alias("payload"), F.sha1(payload).alias("digest"))
    first = rows.groupBy("digest").agg(F.min("page_id").alias("first_id"))
    own = F.octet_length("payload") < least_bytes
    rows = rows.join(first, "digest").withColumn("first_id", F.when(own, F.col("page_id")).otherwise(F.col("first_id")))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(k, 100) for whole in batches for k in range(0, whole.num_rows, 100)):
            yield pa.RecordBatch.from_arrays([pa.array([record(page) for page in batch.to_pylist()], pa.string())], ["value"])

    records = rows.mapInArrow(write, "value string")
    records.write.option("lineSep", END * 2).option("maxRecordsPerFile", RECORDS_PER_FILE).option("compression", "gzip").text(folder)


def records_in(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """(offset, length, headers by lower-case name, block) of each record."""
    at = 0
    while at < len(archive):
        stop = archive.index(b"\r\n\r\n", at) + 4
        headers = dict(re.findall(r"^([^:\r\n]+): ?([^\r\n]*)", archive[at:stop].decode(), re.M))
        headers = {name.lower(): value for name, value in headers.items()}
        end = stop + int(headers["content-length"])
        yield at, end + 4 - at, headers, archive[stop:end]
        at = end + 4


def capture(archive: str, offset: int, length: int, headers: dict[str, str], block: bytes) -> dict:
    """The index entry of a record; a stored payload must have the digest that its header states."""
    http, _, payload = block.partition(b"\r\n\r\n")
    kind, digest = headers["warc-type"], headers["warc-payload-digest"].removeprefix("sha1:")
    if kind == "response" and payload_digest(payload) != digest:
        raise ValueError(f"damaged record at {offset} of {archive}")
    number = lambda name: int(found[1]) if (found := re.search(r"urn:page:(-?\d+)", headers.get(name, ""))) else None
    return {
        "url_key": url_key(headers.get("warc-target-uri")), "captured_at": headers["warc-date"], "page_id": number("warc-record-id"),
        "record_type": kind, "payload_digest": digest, "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "refers_to": number("warc-refers-to"), "archive": archive, "offset": offset, "length": length,
    }


def order(entry: dict) -> tuple:
    """Captures are ordered by URL key, time and page; a page without id comes first."""
    return entry["url_key"], entry["captured_at"], entry["page_id"] is not None, entry["page_id"] or 0, entry["archive"], entry["offset"]


def merged(runs: list[list[dict]]) -> Iterator[dict]:
    """Merge sorted runs with a loser tree.

    Leaves are the heads of the runs. Every inner node keeps the run that lost there, and the winner
    goes up; after the overall winner is taken, only its own path is played again.
    """
    count, nothing = len(runs), (1,)
    places = [0] * count
    key = lambda run: (0, *order(runs[run][places[run]])) if places[run] < len(runs[run]) else nothing
    heads, losers = [key(run) for run in range(count)], [-1] * max(count, 1)

    def play(run: int) -> int:
        node = (run + count) // 2
        while node:
            if losers[node] < 0:  # the first to arrive waits for its opponent
                losers[node] = run
                return -1
            if heads[losers[node]] < heads[run]:
                losers[node], run = run, losers[node]
            node //= 2
        return run

    winner = max((play(run) for run in range(count)), default=-1)
    while winner >= 0 and heads[winner] != nothing:
        yield runs[winner][places[winner]]
        places[winner] += 1
        heads[winner] = key(winner)
        winner = play(winner)


def capture_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the archives in ``folder``, as capture histories in global order.

    ``range_number`` counts the ranges of URL keys; within it rows are in order of ``place``.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", "content")
    entry = StructType.fromDDL(CAPTURE)
    kind, listed = to_arrow_type(entry), f"array<{entry.simpleString()}>"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                name = path.as_py().rpartition("/")[2]
                run = sorted((capture(name, *found) for found in records_in(gzip.decompress(content.as_py()))), key=order)
                if run:
                    yield pa.RecordBatch.from_arrays([pa.array([run], pa.list_(kind))], ["run"])

    runs = stored(files.mapInArrow(read, f"run {listed}"), "capture-runs")
    captures = runs.agg(F.sum(F.size("run"))).first()[0] or 0
    ranges = -(-captures // RANGE_CAPTURES)
    every = max(1, RANGE_CAPTURES // SAMPLES_PER_RANGE)
    # Every so-many-th capture of each run; a run shorter than that gives its middle one.
    picked = F.explode(F.expr(f"transform(sequence(least({every}, size(run)) div 2, size(run) - 1, {every}), k -> run[k])"))
    sample = sorted((r["e"].asDict() for r in runs.select(picked.alias("e")).collect()), key=order) if ranges > 1 else []
    cuts = [order(sample[k * len(sample) // ranges]) for k in range(1, ranges)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in (run for batch in batches for run in batch.column("run").to_pylist()):
            ends = [0, *(bisect_left(run, c, key=order) for c in cuts), len(run)]
            pieces = [(k, run[a:b]) for k, (a, b) in enumerate(zip(ends, ends[1:])) if a < b]
            numbers, parts = zip(*pieces)
            yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(parts, pa.list_(kind))], ["range_number", "run"])

    def merge(pieces: pd.DataFrame) -> pd.DataFrame:
        found = pd.DataFrame(list(merged([list(run) for run in pieces["run"]])), columns=entry.names)
        whole = {name: "Int64" for name in ("page_id", "refers_to")}
        return found.astype(whole).assign(range_number=pieces["range_number"].iloc[0], place=range(len(found)))

    pieces = runs.mapInArrow(cut, f"range_number int, run {listed}")
    return pieces.groupBy("range_number").applyInPandas(merge, CAPTURE + ", range_number int, place int")


def archived(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives in the shared folder and return their capture histories, one row per page."""
    folder = new_run_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    return capture_index(pages.sparkSession, folder)

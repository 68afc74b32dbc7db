"""Web captures in WARC archives, and their index merged into ordered capture histories."""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultframe.llm.tables import corpus_table, map_slices, stored
from vaultframe.session import new_run_dir, ship_package

#: Records in an archive file at most, so that a file fits in a task's memory.
FILE_RECORDS = 4000

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: str) -> str:
    """Sort key of an address: host names reversed, no scheme, user, port, ``www.`` or fragment."""
    try:
        parts = urlsplit(url.strip().lower())
        host = (parts.hostname or "").removeprefix("www.")
    except ValueError:
        return url
    return f"{','.join(reversed(host.split('.')))}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int | None, url: str, payload: bytes, date: str, refers_to: int | None) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers and leaves out the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Target-URI": "".join(url.split()), "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
    }
    if refers_to is not None:
        fields |= {"WARC-Profile": _PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", mtime=0)


def read_records(archive: bytes) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Offset, compressed length, fields and block of each record of an archive."""
    offset = 0
    while offset < len(archive):
        member = zlib.decompressobj(wbits=31)
        data = member.decompress(memoryview(archive)[offset:])
        length = len(archive) - offset - len(member.unused_data)
        if data:
            head, _, rest = data.partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            yield offset, length, fields, rest[:int(fields["Content-Length"])]
        offset += length


def write_archives(pages: DataFrame, folder: str, date: str) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to ``.warc.gz`` files in ``folder``.

    Of rows with equal payloads, the one with the largest id is stored and the others refer to it.
    Null html is an empty payload, a null address an empty one. Rows without an id are stored in full.
    """
    captures = pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"),
                            F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    captures = captures.withColumn("digest", F.sha1("payload"))
    kept = (captures.groupBy("digest").agg(F.max("page_id").alias("kept"), F.count("*").alias("copies"))
            .where("copies > 1").select("digest", "kept"))
    refers_to = F.when(F.col("kept") != F.col("page_id"), F.col("kept"))

    def start():
        def work(columns: dict[str, list]) -> dict:
            records = []
            for row in zip(columns["page_id"], columns["url"], columns["payload"], columns["refers_to"]):
                record = warc_record(*row[:3], date, row[3])
                # The text writer ends every record with a zero byte, which must be the record's own last one.
                records.append((record if record[-1] == 0 else record + gzip.compress(b"", mtime=0))[:-1])
            return {"record": records}

        return work

    rows = captures.join(kept, "digest", "left").select("page_id", "url", "payload", refers_to.alias("refers_to"))
    (map_slices(rows, start, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\0").option("maxRecordsPerFile", FILE_RECORDS).text(folder))


def index_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read archives back: an index row per record, each archive's rows sorted as one run.

    Digests of stored payloads are computed from what was read; revisits carry that of the page they refer to.
    """
    ship_package(spark)
    names = ["url_key", "captured_at", "page_id", "run", "offset", "length", "url", "payload_bytes",
             "payload_digest", "record_type", "refers_to"]

    def page(field: str | None) -> int | None:
        number = (field or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def entries(run: str, archive: bytes) -> Iterator[tuple]:
        for offset, length, fields, block in read_records(archive):
            http, _, payload = block.partition(b"\r\n\r\n")
            full = fields["WARC-Type"] == "response"
            size = len(payload) if full else int(http.rpartition(b"Content-Length: ")[2])
            digest = payload_digest(payload) if full else fields["WARC-Payload-Digest"].removeprefix("sha1:")
            yield (url_key(fields["WARC-Target-URI"]), fields["WARC-Date"], page(fields["WARC-Record-ID"]), run,
                   offset, length, fields["WARC-Target-URI"], size, digest, fields["WARC-Type"],
                   page(fields.get("WARC-Refers-To")))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                run = sorted(entries(path.as_py(), content.as_py()), key=_order)
                columns = [pa.array(values, kind) for values, kind in zip(zip(*run), _INDEX.types)]
                if run:
                    yield pa.RecordBatch.from_arrays(columns, schema=_INDEX)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder)
    return files.select("path", "content").mapInArrow(read, _INDEX_DDL).select(names)


_INDEX_DDL = ("url_key string, captured_at string, page_id long, run string, offset long, length long, url string, "
              "payload_bytes long, payload_digest string, record_type string, refers_to long")
_INDEX = pa.schema([(name, pa.int64() if kind == "long" else pa.string())
                    for name, kind in (field.split() for field in _INDEX_DDL.split(", "))])


def _order(row: tuple) -> tuple:
    """Address, time, then page id, rows without one first."""
    return row[0], row[1], row[2] is not None, row[2] or 0, row[3], row[4]


def merge_runs(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each step replays the path of the last winner only."""
    end = (1,)
    heads = [next(((0, _order(row), row) for row in run), end) for run in runs]
    size = len(runs)
    losers = [-1] * size  # by inner node; -1 while it waits for its second player

    def replay(player: int) -> int:
        node = (player + size) // 2
        while node:
            if losers[node] < 0:
                losers[node] = player
                return -1
            if heads[losers[node]][:2] < heads[player][:2]:
                losers[node], player = player, losers[node]
            node //= 2
        return player

    winner = max((replay(player) for player in range(size)), default=-1)
    while winner >= 0 and heads[winner] is not end:
        yield heads[winner][2]
        heads[winner] = next(((0, _order(row), row) for row in runs[winner]), end)
        winner = replay(winner)


def capture_history(index: DataFrame) -> DataFrame:
    """Merge the sorted runs of an index into one order by address and time.

    Each task merges what the runs hold of its own range of keys. Page ids belong to the
    key, so that captures of one busy address spread over tasks.
    """
    ship_package(index.sparkSession)

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [row for batch in batches
                for row in batch.astype(object).where(batch.notna(), None).itertuples(index=False, name=None)]
        runs = [iter(list(run)) for _, run in groupby(rows, key=lambda row: row[3])]
        if runs:
            yield pd.DataFrame(list(merge_runs(runs)), columns=_INDEX.names).astype(
                {"page_id": "Int64", "refers_to": "Int64"})

    keys = ["url_key", "captured_at", "page_id"]
    return (index.repartitionByRange(*keys).sortWithinPartitions("run", *keys, "offset")
            .mapInPandas(merge, _INDEX_DDL))


def archive_pages(spark: SparkSession, data_dir: str, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """Archive all pages, read the archives back and return their capture history."""
    folder = new_run_dir(spark, "corpus-archives")
    write_archives(corpus_table(spark, data_dir, "pages"), folder, date)
    return capture_history(stored(index_archives(spark, folder), "captures")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")

"""WARC archives of web pages, with revisit records for repeated payloads, and their capture
history in global order.

Every writing task makes one archive, a sequence of gzip members with one record each. When
archives are read, each gives a run of captures sorted by URL key, time and page. Runs meet by
ranges of that order, and a loser tree merges the runs of a range, so the history is in order
within and across the result's partitions. A URL with very many captures spreads over ranges by time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopsight.llm.storage import new_name, open_folder, stored

DATE = "1970-01-01T00:00:00Z"
CAPTURE = ("url_key string, captured_at string, page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, archive string, offset long")
_READ_BYTES = 1 << 20


def sha1_base32(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def url_key(url: str | None) -> str:
    """Sort key of a URL: host labels from the top level down, then port, path and query."""
    if not url:
        return ""
    try:
        parts = urlsplit(url)
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return url.lower()
    key = ",".join(reversed(host.removeprefix("www.").split("."))) + (f":{port}" if port else "")
    return f"{key}){parts.path or '/'}" + (f"?{parts.query}" if parts.query else "")


def page_order(page_id: int | None) -> tuple[bool, int]:
    """Sort key of a page id; pages without one come first."""
    return page_id is not None, page_id or 0


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC/1.1 record: the response, or a revisit that keeps only the HTTP header, whose
    Content-Length still tells the payload's size. A page without an id gets a random record id."""
    name = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"urn:page:{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <{name}>", f"WARC-Date: {date}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe='%/:=&?~#+!$,;@()*[]' + chr(39))}")
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{sha1_base32(payload)}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def members(stream) -> Iterator[tuple[int, bytes]]:
    """Offset and content of each gzip member of a stream, one at a time."""
    offset, data = 0, stream.read(_READ_BYTES)
    while data:
        inflate, parts, used = zlib.decompressobj(31), [], 0
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            used += len(data) - len(inflate.unused_data)
            data = inflate.unused_data or stream.read(_READ_BYTES)
        yield offset, b"".join(parts)
        offset += used


def parse(content: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields, payload size and payload (empty for a revisit) of a record."""
    head, rest = content.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    return fields, int(re.search(rb"Content-Length: (\d+)", http)[1]), payload


def merge_runs(runs: list[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge sorted runs with a loser tree: each inner node remembers the run that lost there,
    so the next smallest item costs one comparison a level."""
    k = len(runs)
    sources = [iter(r) for r in runs]
    # (0, item) precedes (1,), which stands for a run that has ended.
    pull = lambda i: (0, item, i) if (item := next(sources[i], None)) is not None else (1,)
    heads = [pull(i) for i in range(k)]
    losers = [-1] * k
    winner = -1
    for run in range(k):
        node, winner = (run + k) // 2, run
        while node and losers[node] != -1:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2
        if node:
            losers[node] = winner
    while k and len(heads[winner]) > 1:
        yield heads[winner][1]
        heads[winner] = pull(winner)
        node = (winner + k) // 2
        while node:
            if heads[losers[node]] < heads[winner]:
                losers[node], winner = winner, losers[node]
            node //= 2


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = DATE,
                   id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Write one record per page to archives in ``folder``, which every executor must reach,
    and return the archives' names.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    largest id is stored in full and the others refer to it. A null page text is an empty
    payload; rows without an id are stored in full; repeated rows are archived each.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
                        F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    digests = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("id", F.unhex(F.sha1("payload")).alias("digest"))
    latest = digests.groupBy("digest").agg(F.max("id").alias("latest"), F.min("id").alias("first")).where("first < latest")
    revisits = (digests.join(latest, "digest").where("id < latest")
                .select(F.col("id").alias("revisit_id"), F.col("latest").alias("refers_to"), F.col("digest").alias("same")).distinct())

    def run(batches):
        out, name = None, new_name(".warc.gz")
        for batch in batches:
            if batch.num_rows and out is None:
                system, root = open_folder(folder)
                system.create_dir(root, recursive=True)
                out = system.open_output_stream(f"{root}/{name}", compression=None)
            for page, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                deflate = zlib.compressobj(1, wbits=31)
                out.write(deflate.compress(record(page, url, payload, refers_to, date)) + deflate.flush())
        if out:
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([name])], ["archive"])

    listed = rows.join(revisits, (F.col("id") == F.col("revisit_id")) & (F.unhex(F.sha1("payload")) == F.col("same")), "left")
    return stored(listed.select("id", "url", "payload", "refers_to").mapInArrow(run, "archive string"), "warc-archives")


def read_captures(archives: DataFrame, folder: str) -> DataFrame:
    """Captures of one archive after another, each archive's sorted by URL key, time and page."""
    schema = pa.schema([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in CAPTURE.split(", ")])
    number = lambda urn: int(urn.rsplit(":", 1)[1].rstrip(">")) if urn and urn.startswith("<urn:page:") else None

    def run(batches):
        system, root = open_folder(folder)
        for batch in batches:
            for archive in batch.column(0).to_pylist():
                captures = []
                with system.open_input_stream(f"{root}/{archive}", compression=None) as stream:
                    for offset, content in members(stream):
                        fields, size, payload = parse(content)
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        if fields["WARC-Type"] == "response" and (len(payload) != size or sha1_base32(payload) != digest):
                            raise ValueError(f"damaged record at {offset} of {archive}")
                        url = fields.get("WARC-Target-URI")
                        captures.append((url_key(url), fields["WARC-Date"], number(fields["WARC-Record-ID"]), url,
                                         fields["WARC-Type"], number(fields.get("WARC-Refers-To")), size, digest, archive, offset))
                captures.sort(key=lambda c: (*c[:2], page_order(c[2])))
                for a in range(0, len(captures), 10_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*captures[a:a + 10_000]), schema)],
                                                     schema=schema)

    return archives.repartition(max(1, archives.count())).mapInArrow(run, CAPTURE)


def capture_history(captures: DataFrame) -> DataFrame:
    """All captures in order of URL key, time and page, from the sorted runs of the archives."""
    names = captures.columns

    def run(batches):
        # Rows arrive run by run; a range holds a bounded share of all captures.
        table = pa.Table.from_batches(list(batches))
        if not table.num_rows:
            return
        runs = [list(r) for _, r in groupby(zip(*(c.to_pylist() for c in table.select(["archive", "url_key", "captured_at", "page_id"]).columns),
                                                range(table.num_rows)), key=lambda row: row[0])]
        order = [row[-1] for row in merge_runs([[(*r[1:3], page_order(r[3]), r[4]) for r in one] for one in runs])]
        yield from table.take(pa.array(order)).combine_chunks().to_batches()

    ranges = captures.repartitionByRange("url_key", "captured_at", "page_id")
    return ranges.sortWithinPartitions("archive", "url_key", "captured_at", "page_id").select(*names).mapInArrow(run, captures.schema)

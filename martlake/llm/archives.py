"""WARC archives, written from pages and read back as a table of payload chunks.

Neither way holds a whole record: payloads travel as rows of record and chunk
number, and the digest and length grow with every chunk. Each record is a gzip
member of its own, as archive readers expect.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martlake.session import keep
from martlake.sources.files import opened

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = ("page_id long, chunk int, record_type string, refers_to long, uri string, data binary, "
          "payload_bytes long, payload_digest string, last boolean")


def record_name(page_id: int) -> str:
    return f"<urn:page:{page_id}>"


def head(row, date: str) -> bytes:
    """The WARC header and the HTTP header of a record whose payload follows."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.payload_bytes}\r\n\r\n".encode()
    revisit = not pd.isna(row.refers_to)
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: {record_name(row.page_id)}", f"WARC-Date: {date}",
             f"WARC-Target-URI: {re.sub(r'[\x00-\x20]+', '', row.url or '')}", f"WARC-Payload-Digest: sha1:{base64.b32encode(bytes.fromhex(row.payload_digest)).decode()}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + (0 if revisit else row.payload_bytes)}"]
    if revisit:
        lines += [f"WARC-Profile: {PROFILE}", f"WARC-Refers-To: {record_name(int(row.refers_to))}"]
    return "\r\n".join(lines).encode("utf-8", "replace") + b"\r\n\r\n" + http


def write(pages: DataFrame, folder: str, date: str, least: int = 1000, chunk: int = 1 << 18) -> DataFrame:
    """Write a record for each row of (page_id, url, html) and return the archives' paths and record counts.

    Of pages whose payload, the html in UTF-8, is the same and has at least
    ``least`` bytes, that with the largest page_id is a response and the others
    revisit it. NULL html is an empty payload; rows without page_id are left
    out. ``date`` is when the pages were fetched, like 2024-01-31T00:00:00Z.
    A task writes its archive under a name of its own and renames it when it is
    whole, so a repeated task leaves one archive.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.where("page_id IS NOT NULL").select("page_id", "url", payload.alias("payload")).withColumns(
        {"payload_bytes": F.octet_length("payload").cast("long"), "payload_digest": F.sha1("payload")})
    narrow = keep(rows.where(F.col("payload_bytes") >= least).select("page_id", "payload_digest"), "digests")
    latest = keep(narrow.groupBy("payload_digest").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "responses")
    revisits = keep(narrow.join(latest, "payload_digest").where("page_id <> refers_to").select("page_id", "payload_digest", "refers_to").distinct(), "revisits")
    count = F.when(F.col("refers_to").isNull(), F.greatest(F.lit(1), F.ceil(F.col("payload_bytes") / chunk))).otherwise(1)
    pieces = (rows.join(revisits, ["page_id", "payload_digest"], "left").withColumn("chunk", F.explode(F.sequence(F.lit(0), count.cast("int") - 1)))
              .select("page_id", "chunk", "url", "payload_bytes", "payload_digest", "refers_to",
                      F.when(F.col("refers_to").isNull(), F.substring("payload", F.col("chunk") * chunk + 1, F.lit(chunk))).otherwise(F.lit(b"")).alias("data")))

    def save(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, place = opened(folder)
        store.create_dir(place, recursive=True)
        final = f"{place}/part-{TaskContext.get().partitionId():05d}.warc.gz"
        own, records, out, packed = f"{final}.{uuid.uuid4().hex}", 0, None, None
        for batch in batches:
            for row in batch.itertuples(index=False):
                out = out or store.open_output_stream(own, compression=None)
                if row.chunk == 0:
                    if packed:
                        out.write(packed.compress(b"\r\n\r\n") + packed.flush())
                    packed = zlib.compressobj(6, zlib.DEFLATED, 31)
                    out.write(packed.compress(head(row, date)))
                    records += 1
                out.write(packed.compress(row.data))
        if out:
            out.write(packed.compress(b"\r\n\r\n") + packed.flush())
            out.close()
            store.move(own, final)
            yield pd.DataFrame({"path": [f"{folder}/{final.rsplit('/', 1)[1]}"], "records": [records]})

    return keep(pieces.mapInPandas(save, "path string, records long"), "archives")


def headers(stream) -> dict[str, str]:
    """Header lines up to the empty one, names in lower case."""
    found = {}
    while line := stream.readline().rstrip(b"\r\n"):
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


def chunks(stream, size: int) -> Iterator[dict]:
    """The payload of every record of an archive in pieces of ``size`` bytes, with length and digest so far.

    A revisit has one row without data; its length and digest are those it names.
    """
    number = lambda name: int(re.sub(r"\D", "", name)) * (-1 if "-" in name else 1)
    while version := stream.readline(1 << 16):
        if not version.startswith(b"WARC/"):
            continue
        record = headers(stream)
        block = int(record["content-length"])
        before = stream.tell()
        http = headers(stream)
        left = block - (stream.tell() - before)
        row = {"page_id": number(record["warc-record-id"]), "chunk": 0, "record_type": record["warc-type"], "refers_to": None, "uri": record["warc-target-uri"]}
        if row["record_type"] == "revisit":
            digest = base64.b32decode(record["warc-payload-digest"].partition(":")[2]).hex()
            yield row | {"refers_to": number(record["warc-refers-to"]), "data": None, "payload_bytes": int(http["content-length"]), "payload_digest": digest, "last": True}
            continue
        digest, done = hashlib.sha1(), 0
        while True:
            data = stream.read(min(size, left - done))
            if not data and done < left:
                raise EOFError(f"record {record['warc-record-id']} is cut off")
            digest.update(data)
            done += len(data)
            yield row | {"data": data, "payload_bytes": done, "payload_digest": digest.hexdigest(), "last": done == left}
            if done == left:
                break
            row = row | {"chunk": row["chunk"] + 1}


def read(archives: DataFrame, size: int = 1 << 18) -> DataFrame:
    """All chunks of the archives whose paths are in column ``path``; the last of a record has its whole length and digest."""

    def load(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                store, place = opened(path)
                with store.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in chunks(stream, size):
                        rows.append(row)
                        held += 1000 + len(row["data"] or b"")
                        if held > 1 << 23:
                            yield pd.DataFrame(rows).astype({"refers_to": "Int64"})
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows).astype({"refers_to": "Int64"})

    files = archives.select("path")
    return files.repartition(max(1, files.count())).mapInPandas(load, CHUNKS)

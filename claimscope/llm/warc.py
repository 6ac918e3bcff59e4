"""Write pages as WARC archives in which equal payloads are stored once, and read archives back.

Only the page ids, sizes and SHA-1 digests are shuffled to find equal payloads. The page with the largest
id keeps the payload as a `response`; the others become `revisit` records that refer to it. Payloads are
shuffled once, to meet that decision and to fill files of even size. Archives are written by Spark's text
writer, one record per row with the record's closing blank lines as the row separator, so a lost executor's
files are written again and only finished ones appear. By default each file is one gzip stream.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimscope.llm.tables import saved

#: Smaller payloads are always stored: a revisit record would save nothing.
MIN_REVISIT_BYTES = 1_000
#: Payload bytes aimed at in one archive file. Beyond MANY_FILES files they grow, up to LARGE_FILE_BYTES.
FILE_BYTES, LARGE_FILE_BYTES, MANY_FILES = 48_000_000, 1_000_000_000, 20_000
CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """page_id, payload_bytes, payload_digest and refers_to: for a page whose payload of at least `min_bytes`
    equals that of a page with a larger id, the largest such id; else NULL."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    heads = saved(pages.select(
        "page_id", F.octet_length(payload).cast("long").alias("payload_bytes"), F.sha1(payload).alias("payload_digest"),
    ), "warc-heads")
    shared = (
        heads.filter(F.col("payload_bytes") >= min_bytes)
        .groupBy("payload_digest").agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("pages"))
        .filter("pages > 1").drop("pages")
    )
    refers = F.when(F.col("original") != F.col("page_id"), F.col("original"))
    return heads.join(shared, "payload_digest", "left").select("page_id", "payload_bytes", "payload_digest", refers.alias("refers_to"))


def record(page_id: Column, url: Column, html: Column, size: Column, digest: Column, refers_to: Column) -> Column:
    """One WARC record as text, without its closing blank lines."""
    def line(name: str, *value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), *value, F.lit(CRLF))

    def urn(x: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(x.cast("string"), F.lit("")), F.lit(">"))

    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}"), line("Content-Length", size.cast("string")), F.lit(CRLF),
    )
    block = F.when(refers_to.isNull(), F.concat(http, html)).otherwise(http)
    return F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        line("WARC-Type", F.when(refers_to.isNull(), "response").otherwise("revisit")),
        line("WARC-Record-ID", urn(page_id)),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        # A line break in an address would end the header.
        line("WARC-Target-URI", F.regexp_replace(F.coalesce(url, F.lit("about:blank")), r"[\x00-\x20]", "%20")),
        line("WARC-Payload-Digest", F.lit("sha1:"), digest),
        F.when(refers_to.isNull(), "").otherwise(F.concat(line("WARC-Refers-To", urn(refers_to)), line("WARC-Profile", F.lit(REVISIT_PROFILE)))),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", F.octet_length(block).cast("string")),
        F.lit(CRLF), block,
    )


def file_count(total: int, file_bytes: int = FILE_BYTES) -> int:
    """Archive files for `total` payload bytes."""
    return 1 + total // max(file_bytes, min(total // MANY_FILES, LARGE_FILE_BYTES))


def row_key(page_id: Column, digest: Column) -> Column:
    """One key for page id and payload, so that a single shuffle serves both the join and the files."""
    return F.sha1(F.concat(F.coalesce(page_id.cast("string"), F.lit("")), F.lit(":"), digest).cast("binary"))


def write_archives(
    pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES, file_bytes: int = FILE_BYTES, compression: str = "gzip",
) -> None:
    """Write one record per row of `pages` (page_id, url, html) into new WARC files under `folder`.

    A NULL html is an empty payload. Rows that repeat a page id are matched with every row of that id that
    has the same payload only once; a page without an id is stored whole. `compression` is gzip or none."""
    resolved = saved(resolve_revisits(pages, min_bytes).dropDuplicates(["page_id", "payload_digest"]), "warc-resolved")
    files = file_count(resolved.agg(F.sum("payload_bytes")).first()[0] or 0, file_bytes)
    html = F.coalesce("html", F.lit(""))
    texts = pages.select(F.col("page_id").alias("page"), "url", html.alias("html"), row_key(F.col("page_id"), F.sha1(html.cast("binary"))).alias("key"))
    decided = resolved.withColumn("key", row_key(F.col("page_id"), F.col("payload_digest")))
    joined = texts.repartition(files, "key").join(decided.repartition(files, "key"), "key")
    joined.select(record(
        F.col("page"), F.col("url"), F.col("html"), F.col("payload_bytes"), F.col("payload_digest"), F.col("refers_to"),
    ).alias("value")).write.option("lineSep", CRLF * 2).option("compression", compression).text(folder)


def records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (lower-case names) and block of every record of an archive file, plain or gzip; one record
    at a time is unpacked."""
    file: BinaryIO = io.BytesIO(content)
    if content[:2] == b"\x1f\x8b":
        file = io.BufferedReader(gzip.GzipFile(fileobj=file))
    while first := file.readline():
        if not re.fullmatch(rb"WARC/1\.\d\r\n", first):
            raise ValueError(f"no WARC record starts with {first[:40]!r}")
        headers = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            headers[name.lower()] = value.strip()
        yield headers, file.read(int(headers["content-length"]))
        file.read(4)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record under `folder`: page_id, payload_bytes, payload_digest, record_type, refers_to.

    Size and digest of a response are taken from the stored payload; a revisit takes them from the response
    that it refers to."""
    def number(urn: str | None) -> int | None:
        digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                rows = []
                for headers, block in records(content):
                    kind, size, digest = headers["warc-type"], None, None
                    if kind == "response":
                        head = block.index(b"\r\n\r\n") + 4
                        size, digest = len(block) - head, hashlib.sha1(memoryview(block)[head:]).hexdigest()
                    rows.append((number(headers["warc-record-id"]), kind, number(headers.get("warc-refers-to")), size, digest))
                table = pd.DataFrame(rows, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])
                yield table.astype({"page_id": "Int64", "refers_to": "Int64", "payload_bytes": "Int64"})

    files = spark.read.format("binaryFile").load(folder).select("content")
    found = saved(files.mapInPandas(
        parse, "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string",
    ), "warc-read")
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    revisits = found.filter("record_type = 'revisit'").select("page_id", "record_type", "refers_to")
    # Only responses that are referred to take part; rows that repeat a page id count once.
    originals = found.filter("record_type = 'response' AND payload_bytes > 0").select(
        F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest",
    ).dropDuplicates(["refers_to"])
    return found.filter("record_type = 'response'").select(columns).unionAll(revisits.join(originals, "refers_to", "left").select(columns))

"""Write pages to WARC archives that hold each payload once, and read them back.

Headers alone are shuffled by payload digest. The latest page of a payload becomes a response record; the others become
revisit records that refer to it. Spark's text writer puts out the records, so a lost task is written again as any other.
"""

from __future__ import annotations

import datetime
import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.lookup import salted_join
from tickloom.sources.tables import bounded_broadcast, cut, new_output_dir, read_table

END = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 1000) -> DataFrame:
    """Per page: `key`, payload_digest (SHA-1), payload_bytes, record_type and refers_to.

    Of equal payloads of `least_bytes` or more, the page with the greatest key is the response and the others are revisits
    that refer to it; rows that repeat that key are responses too. Smaller payloads are all responses. A null payload counts as empty.
    """
    binary = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    headers = cut(pages.select(F.col(key), F.sha1(binary).alias("payload_digest"), F.octet_length(binary).cast("long").alias("payload_bytes")))
    large = headers.where(F.col("payload_bytes") >= least_bytes)
    latest = large.groupBy("payload_digest").agg(F.max(key).alias("_latest"), F.min(key).alias("_first")).where("_first < _latest")
    resolved = salted_join(headers, latest.drop("_first"), "payload_digest", [key], "left")
    revisit = F.col("_latest").isNotNull() & ~F.col(key).eqNullSafe(F.col("_latest"))
    return resolved.select(key, "payload_digest", "payload_bytes", F.when(revisit, "revisit").otherwise("response").alias("record_type"),
                           F.when(revisit, F.col("_latest")).alias("refers_to"))


def record_id(key: Column) -> Column:
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(F.md5(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def write_archives(pages: DataFrame, headers: DataFrame, path: str, key: str = "page_id", url: str = "url", payload: str = "html",
                   file_bytes: int = 32 << 20, date: datetime.datetime | None = None) -> None:
    """Write one record per page to archives of about `file_bytes` below a new `path`.

    `headers` come from `resolve_revisits`. Only those of revisits meet the pages, so bodies stay where they were read unless revisits are too
    many to broadcast. White space in URLs is percent-encoded, and a missing URL gives way to the record's own name.
    """
    stamp = (date or datetime.datetime.now(datetime.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows, size = headers.agg(F.count("*"), F.coalesce(F.sum("payload_bytes"), F.lit(0))).first()
    per_file = max(1, rows * file_bytes // max(1, size))
    revisits = headers.where("record_type = 'revisit'").groupBy(F.col(key).alias("_key"), F.col("payload_digest").alias("_same")).agg(F.first("refers_to").alias("refers_to"))
    body = F.coalesce(F.col(payload), F.lit(""))
    pages = pages.select(key, url, body.alias("_body"), F.sha1(body.cast("binary")).alias("payload_digest"))
    rows = pages.join(bounded_broadcast(cut(revisits)), F.col(key).eqNullSafe(F.col("_key")) & (F.col("payload_digest") == F.col("_same")), "left")
    rows = rows.withColumn("record_type", F.when(F.col("_same").isNotNull(), "revisit").otherwise("response"))
    revisit = F.col("record_type") == "revisit"
    lines = lambda *fields: F.concat_ws("\r\n", *fields)
    http = F.concat(lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                          F.concat(F.lit("Content-Length: "), F.octet_length("_body"))), F.lit(END))
    block = F.concat(http, F.when(revisit, "").otherwise(F.col("_body")))
    target = F.coalesce(F.regexp_replace(url, r"\s", "%20"), F.concat(F.lit("urn:page:"), F.col(key).cast("string")), F.lit("urn:page"))
    head = lines(
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), "record_type"), F.concat(F.lit("WARC-Record-ID: "), record_id(F.col(key))),
        F.lit(f"WARC-Date: {stamp}"), F.concat(F.lit("WARC-Target-URI: "), target), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.concat(F.lit("Page-Key: "), F.col(key).cast("string")),
        F.when(revisit, F.concat(F.lit(f"WARC-Profile: {REVISIT_PROFILE}\r\nWARC-Refers-To: "), record_id(F.col("refers_to")))),
        F.lit("Content-Type: application/http; msgtype=response"), F.concat(F.lit("Content-Length: "), F.octet_length("block")))
    records = rows.withColumn("block", block).select(F.concat(head, F.lit(END), "block").alias("value"))
    records.write.option("lineSep", END).option("maxRecordsPerFile", per_file).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: key, record_type, record_id, refers_to (a record's name), url, digest, payload and payload_sha1.

    Records are cut by their stated lengths, so payloads may hold anything. A file is read as a whole by one task.
    """
    names = ["key", "record_type", "record_id", "refers_to", "url", "digest", "payload", "payload_sha1"]
    fields = [b"Page-Key", b"WARC-Type", b"WARC-Record-ID", b"WARC-Refers-To", b"WARC-Target-URI", b"WARC-Payload-Digest"]
    end = END.encode()

    def records(batches):
        for batch in batches:
            for content in batch.column(0):
                data, at, rows, held = content.as_buffer().to_pybytes(), 0, [], 0
                while at < len(data):
                    body = data.index(end, at) + len(end)
                    head = dict(line.split(b": ", 1) for line in data[at : body - len(end)].split(b"\r\n")[1:])
                    at = body + int(head[b"Content-Length"])
                    payload = data[data.index(end, body) + len(end) : at]
                    at += len(end)
                    rows.append((*(v.decode() if (v := head.get(f)) is not None else None for f in fields), payload, hashlib.sha1(payload).hexdigest()))
                    held += len(payload)
                    if held > 4 << 20 or at >= len(data):
                        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary() if n == "payload" else pa.string()) for n, c in zip(names, zip(*rows))], names=names)
                        rows, held = [], 0

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        records, ", ".join(f"{n} {'binary' if n == 'payload' else 'string'}" for n in names))


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back, and tell from them what each record holds or refers to."""
    pages, path = read_table(spark, root, "pages").select("page_id", "url", "html"), new_output_dir(spark, "warc")
    write_archives(pages, resolve_revisits(pages, "page_id", "html"), path)
    held = cut(read_archives(spark, path).select(
        F.col("key").cast("long").alias("page_id"), "record_type", "record_id", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"), "payload_sha1"))
    originals = held.where("record_type = 'response'").select(F.col("record_id").alias("_id"), F.col("page_id").alias("_page"), F.col("payload_bytes").alias("_bytes"), F.col("payload_sha1").alias("_sha1")).dropDuplicates(["_id"])
    revisits = held.where("record_type = 'revisit'").join(originals, F.col("refers_to") == F.col("_id"))
    return held.where("record_type = 'response'").select(
        "page_id", "payload_bytes", F.col("payload_sha1").alias("payload_digest"), "record_type", F.lit(None).cast("long").alias("refers_to")).union(
        revisits.select("page_id", F.col("_bytes"), "_sha1", "record_type", F.col("_page")))

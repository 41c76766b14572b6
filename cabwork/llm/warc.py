"""Web archives: writing captures as WARC files, reading them back, and a merged capture index."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from math import ceil

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabwork.llm.storage import stored
from cabwork.session import fresh_checkpoint_dir
from cabwork.tables import read_table

END = "\r\n"
FILE_BYTES = 16 << 20
RANGE_ROWS = 50_000
ID = "urn:x-capture:"
HEX_DIGITS, BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32(digits: Column) -> Column:
    """Forty hex digits in upper-case base32: four letters for every five digits."""
    parts = [F.lpad(F.conv(F.substring(digits, k, 5), 16, 32), 4, "0") for k in range(1, 41, 5)]
    return F.translate(F.concat(*parts), HEX_DIGITS, BASE32)


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the right, then the path, in lower case."""
    plain = F.lower(F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(www\.)?", ""))
    host = F.regexp_extract(plain, r"^[^/?#]*", 0)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.substr(plain, F.length(host) + 1))


def write_archives(captures: DataFrame, path: str) -> None:
    """Write one WARC record for each row of ``capture_id, url, captured_at, payload``.

    Of captures with equal payloads the one with the smallest id is a
    ``response``; the others are ``revisit`` records that refer to it and carry
    only the HTTP header. A null payload is empty. Characters that would break
    a header line are percent-encoded in the URL. ``capture_id`` is unique.
    """
    total = captures.agg(F.sum(F.coalesce(F.octet_length("payload"), F.lit(0)) + 600)).first()[0] or 0
    # Payloads are shuffled once: the partitions of the join below become the files.
    files = max(1, ceil(total / FILE_BYTES))
    rows = captures.withColumns({"payload": F.coalesce("payload", F.lit("")), "sha1": F.sha1(F.coalesce("payload", F.lit("")))})
    ids = rows.select("capture_id", "sha1")
    first = ids.groupBy("sha1").agg(F.min("capture_id").alias("first_id"), F.count("*").alias("n")).where("n > 1")
    copies = ids.join(first, "sha1").where("capture_id != first_id").select("capture_id", "first_id")
    rows = rows.repartition(files, "capture_id").join(copies.repartition(files, "capture_id"), "capture_id", "left")
    size = F.octet_length("payload").cast("string")
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), size,
                    F.lit(END * 2))
    block = F.when(F.col("first_id").isNull(), F.concat(http, "payload")).otherwise(http)
    url = F.coalesce("url", F.lit(""))
    for mark in ("%", "\r", "\n", "\t", " "):
        url = F.replace(url, F.lit(mark), F.lit(f"%{ord(mark):02X}")) if mark != "%" else url
    head = F.concat(
        F.lit(f"WARC/1.1{END}WARC-Type: "), F.when(F.col("first_id").isNull(), "response").otherwise("revisit"),
        F.lit(f"{END}WARC-Record-ID: <{ID}"), F.col("capture_id").cast("string"), F.lit(f">{END}WARC-Target-URI: "), url,
        F.lit(f"{END}WARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit(f"{END}WARC-Payload-Digest: sha1:"), base32(F.col("sha1")),
        F.coalesce(F.concat(F.lit(f"{END}WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
                                  f"{END}WARC-Refers-To: <{ID}"), F.col("first_id").cast("string"), F.lit(">")), F.lit("")),
        F.lit(f"{END}Content-Type: application/http;msgtype=response{END}Content-Length: "),
        F.octet_length(block).cast("string"), F.lit(END * 2))
    # Every record ends with two line ends, so a text file with that separator is a WARC file.
    records = rows.select(F.concat(head, block).alias("value"))
    records.write.option("lineSep", END * 2).option("compression", "gzip").text(path)


def records_of(content: bytes) -> Iterator[dict]:
    """Headers and payload facts of every record in the bytes of a WARC file."""
    at, mark = 0, (END * 2).encode()
    while at < len(content):
        stop = content.index(mark, at)
        head = dict(line.split(": ", 1) for line in content[at:stop].decode().split(END)[1:])
        begin, length = stop + 4, int(head["Content-Length"])
        body = content.index(mark, begin) + 4
        http = dict(line.split(": ", 1) for line in content[begin:body - 4].decode().split(END)[1:])
        payload = content[body:begin + length]
        whole = head["WARC-Type"] == "response"
        yield {"capture_id": head["WARC-Record-ID"][len(ID) + 1:-1], "url": head.get("WARC-Target-URI"),
               "captured_at": head["WARC-Date"], "record_type": head["WARC-Type"],
               "payload_bytes": len(payload) if whole else int(http["Content-Length"]),
               "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode() if whole
               else head["WARC-Payload-Digest"][len("sha1:"):],
               "refers_to": head["WARC-Refers-To"][len(ID) + 1:-1] if not whole else None, "offset": at}
        at = begin + length + 4


RECORD = ("capture_id string, url string, captured_at string, record_type string, payload_bytes long, "
          "payload_digest string, refers_to string, offset long")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder, with the file and the place in it when unpacked.

    Sizes and digests of responses are taken from the payload itself, those of
    revisits from their headers.
    """
    import gzip

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file, content in zip(batch["path"], batch["content"]):
                rows = pd.DataFrame(records_of(gzip.decompress(content)))
                if len(rows):
                    yield rows.assign(file=file)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path).select("path", "content")
    return files.mapInPandas(parse, RECORD + ", file string")


class LoserTree:
    """Merges sorted lists: inner nodes hold the loser of each match, so a new head replays one path."""

    def __init__(self, runs: list[list]) -> None:
        self.runs, self.size = runs, max(1, len(runs))
        self.heads = [0] * self.size
        self.losers = [-1] * self.size
        for run in range(self.size):
            self._replay(run)

    def _wins(self, a: int, b: int) -> bool:
        """Whether run ``a`` has the smaller head; a run at its end loses."""
        if self.heads[a] == len(self.runs[a]):
            return False
        return self.heads[b] == len(self.runs[b]) or self.runs[a][self.heads[a]] <= self.runs[b][self.heads[b]]

    def _replay(self, run: int) -> None:
        node = (run + self.size) // 2
        while node:
            other = self.losers[node]
            if other < 0:
                self.losers[node] = run
                return
            if self._wins(other, run):
                self.losers[node], run = run, other
            node //= 2
        self.winner = run

    def __iter__(self) -> Iterator:
        while self.runs and self.heads[self.winner] < len(self.runs[self.winner]):
            yield self.runs[self.winner][self.heads[self.winner]]
            self.heads[self.winner] += 1
            self._replay(self.winner)


def capture_index(records: DataFrame) -> DataFrame:
    """Captures in global order of URL key, time and id: adds ``url_key``, ``range_no``, ``place``.

    The captures of a file form a sorted run. Ranges of the key, cut at
    quantiles of all three columns so that one URL may span several, take their
    slice of every run, and a task merges the slices of a range. ``place``
    counts from 0 within a range.
    """
    keyed = records.withColumn("url_key", url_key(F.col("url")))
    names = [c for c in keyed.columns if c not in ("url_key", "captured_at", "capture_id", "file")]
    entry = F.struct("url_key", "captured_at", "capture_id", *names, "file")
    total = keyed.count()
    ranges = max(1, ceil(total / RANGE_ROWS))
    ordered = keyed.repartitionByRange(ranges, "url_key", "captured_at", "capture_id").withColumn(
        "range_no", F.spark_partition_id())
    runs = ordered.groupBy("range_no", "file").agg(F.sort_array(F.collect_list(entry)).alias("run"))
    fields = ["url_key", "captured_at", "capture_id", *names, "file"]
    schema = keyed.select(*fields, F.lit(0).alias("range_no"), F.lit(0).alias("place")).schema

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        slices = [[((r["url_key"], r["captured_at"], r["capture_id"]), n, k) for k, r in enumerate(run)]
                  for n, run in enumerate(rows["run"])]
        merged = [rows["run"].iloc[n][k] for _, n, k in LoserTree(slices)]
        return pd.DataFrame({c: [r[c] for r in merged] for c in fields}).assign(
            range_no=rows["range_no"].iloc[0], place=range(len(merged)))

    return runs.groupBy("range_no").applyInPandas(merge, schema)


def page_archive_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back and merge their index.

    Pages carry no fetch time, so their order stands in for it: page ``n`` was
    captured ``n`` seconds after the epoch.
    """
    pages = read_table(spark, tables_dir, "pages")
    path = fresh_checkpoint_dir(spark, "warc")
    write_archives(pages.select(F.col("page_id").alias("capture_id"), "url",
                                F.timestamp_seconds("page_id").alias("captured_at"), F.col("html").alias("payload")), path)
    index = capture_index(stored(read_archives(spark, path), "warc-records"))
    return index.select(F.col("capture_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest",
                        "record_type", F.col("refers_to").cast("long").alias("refers_to"), "url_key", "captured_at",
                        "range_no", "place")

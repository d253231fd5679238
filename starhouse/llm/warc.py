"""WARC archives of web pages, and a capture index merged from locally sorted runs.

Archives are written and read by Spark's text source, so any store that Spark reaches
will do and large archives are read in splits.  Every record id of an archive starts with
random digits drawn for that archive; a version line followed by such an id separates
records, which no payload can imitate.

The index lists every capture by URL key and time.  Each task sorts the captures of its
part of the archives (a run); the runs are dealt out by ranges of the key, and within a
range a loser tree merges them.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.sources.workspace import stage

_HEX32, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_VERSION = "WARC/1.1\r\n"


def base32_sha1(data: Column) -> Column:
    """Upper-case base32 of the SHA-1 digest: 40 hexadecimal digits, five at a time, give 32 characters."""
    digest = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(digest, 1 + 5 * i, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), _HEX32, _BASE32)


def classify_captures(pages: DataFrame, work_dir: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Pages with payload size and digest, and for each whether it is a response or revisits an equal payload.

    Of captures with equal payloads of at least ``min_revisit_bytes``, that with the largest
    ``page_id`` is the response.  A digest that more than a thousandth of all captures share
    is looked up in a broadcast table, which so has fewer than a thousand rows; the rest are joined.
    """
    payload = F.coalesce(F.col("html"), F.lit(""))
    digests = stage(
        pages.select("page_id", F.octet_length(payload).cast("long").alias("payload_bytes"),
                     base32_sha1(payload.cast("binary")).alias("payload_digest")), f"{work_dir}/digests")
    groups = stage(
        digests.where(F.col("payload_bytes") >= min_revisit_bytes).groupBy("payload_digest")
        .agg(F.count("*").alias("copies"), F.max("page_id").alias("response_id")).where("copies > 1"),
        f"{work_dir}/repeated")
    many = max(1000, digests.count() // 1000)
    frequent = F.broadcast(groups.where(F.col("copies") > many).drop("copies"))
    others = groups.where(F.col("copies") <= many).drop("copies")
    found = digests.join(frequent, "payload_digest").unionByName(
        digests.join(frequent, "payload_digest", "left_anti").join(others, "payload_digest"))
    revisits = found.where("page_id < response_id").select("page_id", F.col("response_id").alias("refers_to")).distinct()
    return pages.select("page_id", "url", "html", "captured_at").join(revisits, "page_id", "left").select(
        "page_id", "url", "captured_at", payload.alias("payload"), F.octet_length(payload).cast("long").alias("payload_bytes"),
        base32_sha1(payload.cast("binary")).alias("payload_digest"),
        F.when(F.col("refers_to").isNull(), "response").otherwise("revisit").alias("record_type"), "refers_to")


def _header(name: str, value: Column) -> Column:
    """One header line, or nothing where the value is null.  Line breaks in a value become spaces."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), "[\r\n]", " "), F.lit("\r\n")),
                      F.lit(""))


def write_archives(captures: DataFrame, path: str) -> str:
    """Write one WARC record per capture below ``path``; returns the separator that ``read_archives`` needs."""
    draw = secrets.token_hex(8)
    prefix = f"WARC-Record-ID: <urn:uuid:{draw[:8]}-{draw[8:12]}-4{draw[12:15]}-"
    digits = F.md5(F.coalesce(F.col("page_id").cast("string"), F.lit("")))
    utc = F.to_utc_timestamp("captured_at", F.current_timezone())
    separator = _VERSION + prefix
    record = F.concat(
        F.lit(separator), F.concat(F.lit("8"), F.substring(digits, 1, 3), F.lit("-"), F.substring(digits, 4, 12), F.lit(">\r\n")),
        _header("WARC-Type", F.col("record_type")), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Date", F.date_format(utc, "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        _header("Page-ID", F.col("page_id")), _header("Refers-To-Page-ID", F.col("refers_to")),
        _header("Content-Type", F.lit("text/html; charset=utf-8")), _header("Content-Length", F.col("payload_bytes")),
        F.lit("\r\n"), F.col("payload"))
    captures.select(record.alias("value")).write.options(lineSep="\r\n\r\n", compression="gzip").text(path)
    return separator


def read_archives(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Records read back from archives: headers as columns, and the payload checked against its stated length."""
    rows = spark.read.option("lineSep", separator).text(path).where(F.length("value") > 0)
    head = F.substring_index("value", "\r\n\r\n", 1)
    rows = rows.select(F.concat(F.lit("\r\n"), head, F.lit("\r\n")).alias("head"), F.col("value").alias("record"))

    def header(name: str) -> Column:
        value = F.regexp_extract("head", f"\r\n{name}: ([^\r]*)\r\n", 1)
        return F.when(F.col("head").contains(f"\r\n{name}: "), value)

    payload = F.expr("substring(record, length(head) + 1, length(record) - length(head) - 4)")
    read = rows.select(
        header("Page-ID").cast("long").alias("page_id"), header("WARC-Target-URI").alias("url"),
        F.from_utc_timestamp(F.to_timestamp(header("WARC-Date"), "yyyy-MM-dd'T'HH:mm:ss'Z'"), F.current_timezone())
        .alias("captured_at"),
        header("Content-Length").cast("long").alias("payload_bytes"), header("WARC-Type").alias("record_type"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        header("Refers-To-Page-ID").cast("long").alias("refers_to"), payload.alias("payload"))
    whole = (F.octet_length("payload") == F.col("payload_bytes")) & (
        base32_sha1(F.col("payload").cast("binary")) == F.col("payload_digest"))
    return read.withColumn(
        "payload", F.when(whole, F.col("payload")).otherwise(F.raise_error(F.concat(F.lit("damaged record of page "), "page_id"))))


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels from the top domain down, then port, path and query, in lower case.  Null is empty."""
    rest = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z][a-z0-9+.-]*://|#.*$", "")
    host = F.regexp_replace(F.regexp_extract(rest, r"^[^/?:]*", 0), r"^www\d*\.", "")
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), F.regexp_replace(rest, r"^[^/?:]*", ""))


class LoserTree:
    """Merges sorted lists: inner nodes remember the loser of each match, so the next row costs one path of matches."""

    def __init__(self, runs: list[list[tuple]]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [-1] * max(1, len(runs))
        for leaf in range(len(runs)):
            self._replay(leaf, building=True)

    def _beats(self, one: int, other: int) -> bool:
        """Whether the head of one run comes first; an ended run loses, and ties go to the earlier run."""
        first, second = self._heads[one], self._heads[other]
        if first is None or second is None:
            return second is None and (first is not None or one < other)
        return (_order(first), one) < (_order(second), other)

    def _replay(self, winner: int, building: bool = False) -> None:
        node = (winner + len(self._heads)) // 2
        while node > 0:
            if self._losers[node] < 0 and building:
                self._losers[node] = winner
                return
            if self._beats(self._losers[node], winner):
                self._losers[node], winner = winner, self._losers[node]
            node //= 2
        self._losers[0] = winner

    def __iter__(self) -> Iterator[tuple]:
        while self._heads and (row := self._heads[self._losers[0]]) is not None:
            yield row
            winner = self._losers[0]
            self._heads[winner] = next(self._runs[winner], None)
            self._replay(winner)


def _order(row: tuple) -> tuple:
    """URL key, capture time and page id, a missing id first."""
    return row[0], row[1], row[2] is not None, row[2] or 0


def _merge_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the pieces of runs that reached this task; a new run starts wherever the arriving order falls."""
    runs: list[list[tuple]] = []
    schema = None
    for batch in batches:
        schema = batch.schema
        for row in zip(*(column.to_pylist() for column in batch.columns)):
            if not runs or _order(row) < _order(runs[-1][-1]):
                runs.append([])
            runs[-1].append(row)
    merged = []
    for row in LoserTree(runs):
        merged.append(row)
        if len(merged) == 10_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*merged), schema.types)], schema=schema)
            merged = []
    if merged:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*merged), schema.types)], schema=schema)


def capture_index(records: DataFrame, work_dir: str) -> DataFrame:
    """Capture histories: every record in the order of URL key, capture time and page id.

    Row order holds across the partitions of the result.  Keys and times may repeat; ranges
    are cut by page id too, so captures of one URL can spread over tasks.
    """
    order = ["url_key", "captured_at", "page_id"]
    entries = records.select(
        url_key(F.col("url")).alias("url_key"), F.coalesce(F.unix_timestamp("captured_at"), F.lit(0)).alias("captured_at"),
        "page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to")
    runs = stage(entries.sortWithinPartitions(*order), f"{work_dir}/runs")
    return runs.repartitionByRange(*order).mapInArrow(_merge_runs, runs.schema)


def archive_pages(pages: DataFrame, work_dir: str) -> DataFrame:
    """Archive every page below ``work_dir``, read the archives back and return the capture index.

    ``pages`` has ``page_id`` (unique), ``url``, ``html`` and ``captured_at``.  A null html is an empty
    payload, a null url or time an absent header that sorts first.  Other columns are ignored.
    """
    path = f"{work_dir}/archives"
    separator = write_archives(classify_captures(pages, work_dir), path)
    return capture_index(read_archives(pages.sparkSession, path, separator), work_dir)

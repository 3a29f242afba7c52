"""WARC archives: written by Spark's text writer, read by a Python data source.

Archives are written as compressed text in UTF-8, so they go wherever Spark can write and
a lost task leaves no half file behind.  The source named ``warc`` plans one
partition for each group of files, takes over filters on record headers, reads
headers first and skips the content of records that nobody asked for.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull

from courtside.session import new_run_dir

#: Bytes of archive that one partition reads, as far as whole files allow.
PARTITION_BYTES = 64_000_000
#: Records in one file; it bounds what one task writes and reads at a time.
RECORDS_PER_FILE = 20_000
#: Payloads from this size on are stored once.
REVISIT_FROM = 100

#: Column of the source -> record header it comes from.
HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "record_date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "refers_to": "warc-refers-to",
}


def write_pages(
    pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
    date: str = "2025-01-01T00:00:00Z",
) -> None:
    """Write one record for each row of ``pages`` to the new folder ``path``.

    Of rows whose payloads are equal and have REVISIT_FROM bytes or more, the
    one with the smallest id is a response with the payload and the others are
    revisits that refer to it; all other rows are responses.  Null payloads are
    empty.  Rows repeated with the same id are each a response.  Line breaks
    in urls are percent-encoded; a null url leaves the header out.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(payload_col), F.lit("")).alias("payload")) \
        .withColumn("bytes", F.octet_length("payload")).withColumn("digest", F.sha2("payload", 256))
    # revisits are found from ids and digests alone; payloads only move by id, so a page copied very often is no hot key
    stored = rows.where(F.col("bytes") >= REVISIT_FROM).select("id", "digest")
    firsts = stored.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    revisits = stored.join(firsts, "digest").where(F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col("id"))).distinct() \
        .withColumnsRenamed({"id": "_id", "digest": "_digest"})
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("digest") == F.col("_digest"))
    linked = rows.join(revisits, same, "left").withColumn("revisit", F.col("first").isNotNull())
    line = lambda name, *value: F.concat(F.lit(f"{name}: "), *value, F.lit("\r\n"))
    number = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("bytes").cast("string"), F.lit("\r\n\r\n"))
    uri = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"),
        line("WARC-Type", F.when(F.col("revisit"), F.lit("revisit")).otherwise(F.lit("response"))),
        line("WARC-Record-ID", number("id")),
        F.coalesce(line("WARC-Target-URI", uri), F.lit("")),
        line("WARC-Date", F.lit(date)),
        line("WARC-Payload-Digest", F.lit("sha256:"), F.col("digest")),
        F.when(F.col("revisit"), F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", number("first")))).otherwise(F.lit("")),
        line("Content-Type", F.lit("application/http; msgtype=response")),
        line("Content-Length", (F.octet_length("http") + F.when(F.col("revisit"), 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit("\r\n"), F.col("http"), F.when(F.col("revisit"), F.lit("")).otherwise(F.col("payload")),
        # a record ends with two line breaks; the writer adds the last line feed
        F.lit("\r\n\r"))
    linked.withColumn("http", http).select(record.alias("value")).write.option("lineSep", "\n").option("maxRecordsPerFile", RECORDS_PER_FILE) \
        .option("compression", "gzip").text(path)


@dataclass
class _Files(InputPartition):
    paths: list[str]


def _file_system(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a path or address, and the path in it (``file:/x``, as Hadoop writes it, included)."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def _headers(stream: io.BufferedIOBase) -> dict[str, str]:
    found = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        found[name.strip().lower()] = value.strip()
    return found


class WarcReader(DataSourceReader):
    """Reads the files of a folder; ``payload=false`` leaves all payloads null and unread."""

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.payload = str(options.get("payload", "true")).lower() != "false"
        self.wanted: list[tuple[str, set | None]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for one in filters:
            name = one.attribute[0] if len(getattr(one, "attribute", ())) == 1 else None
            if name in HEADERS and isinstance(one, (EqualTo, In, IsNotNull)):
                values = {EqualTo: lambda: {one.value}, In: lambda: set(one.value), IsNotNull: lambda: None}[type(one)]()
                self.wanted.append((HEADERS[name], values))
            else:
                yield one

    def partitions(self) -> list[InputPartition]:
        system, path = _file_system(self.path)
        files = sorted((f for f in system.get_file_info(pyarrow.fs.FileSelector(path, recursive=True))
                        if f.is_file and f.size and f.base_name[0] not in "._"), key=lambda f: f.path)
        groups, size = [[]], 0
        for file in files:
            if groups[-1] and size + file.size > PARTITION_BYTES:
                groups.append([])
                size = 0
            groups[-1].append(file.path)
            size += file.size
        return [_Files(group) for group in groups]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        system, _ = _file_system(self.path)
        rows, size = [], 0
        for path in partition.paths:
            with system.open_input_file(path) as raw:
                content = gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw
                for row in self._records(io.BufferedReader(content, 1 << 20)):
                    rows.append(row)
                    size += len(row[-1] or b"") + 500
                    if size > 8_000_000:
                        yield self._batch(rows)
                        rows, size = [], 0
        if rows:
            yield self._batch(rows)

    def _records(self, stream: io.BufferedReader) -> Iterator[tuple]:
        while version := stream.readline():
            if not version.strip():
                continue
            if not version.startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {version[:60]!r}")
            headers = _headers(stream)
            end = stream.tell() + int(headers["content-length"])
            if all(headers.get(name) is not None if values is None else headers.get(name) in values for name, values in self.wanted):
                http = {}
                if headers.get("content-type", "").startswith("application/http"):
                    stream.readline()
                    http = _headers(stream)
                size = end - stream.tell()
                whole = headers.get("warc-type") != "revisit"
                content = stream.read(size) if whole and self.payload else None
                length = int(http.get("content-length", size))
                yield (*(headers.get(name) for name in HEADERS.values()), length, content)
            stream.seek(end)

    def _batch(self, rows: list[tuple]) -> pa.RecordBatch:
        types = [*[pa.string()] * len(HEADERS), pa.int64(), pa.binary()]
        return pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows), types)], names=[*HEADERS, "payload_bytes", "payload"])


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``; see HEADERS for the columns that filters are taken over for."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADERS) + ", payload_bytes long, payload binary"

    def reader(self, schema) -> WarcReader:
        return WarcReader(self.options)


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all archives below ``path``; a revisit has the size and digest of its payload, not the payload."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every page, read the archives back and return what they hold of each page."""
    path = new_run_dir(spark, "warc")
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    write_pages(pages, path)
    records = read_archives(spark, path)
    number = lambda c: F.nullif(F.regexp_extract(c, r"^<urn:page:(.*)>$", 1), F.lit("")).cast(pages.schema["page_id"].dataType)
    stored = F.col("payload").isNotNull()
    return records.select(
        number("record_id").alias("page_id"),
        F.when(stored, F.octet_length("payload").cast("long")).otherwise(F.col("payload_bytes")).alias("payload_bytes"),
        F.when(stored, F.sha2("payload", 256)).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type",
        F.when(F.col("refers_to").isNotNull(), number("refers_to")).alias("refers_to"))

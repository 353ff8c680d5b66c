"""Write web pages as WARC records in ZIP packages (WACZ), deduplicating large payloads.

Each task streams its pages into uniquely named packages. The folder's ``manifest`` is a table that
Spark commits last, so it lists only the packages written by successful task attempts.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from zipfile import ZIP_DEFLATED, ZIP_STORED, ZipFile, ZipInfo

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    lower,
    nullif,
    nvl,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    reverse,
    sha2,
    split,
    struct,
    xxhash64,
)

from epitally.llm.arrays import release_memory, iter_text_slices
from epitally.llm.frames import (
    broadcast_if_small,
    text_digest,
    checkpoint_rows,
    text_or_empty,
)
from epitally.llm.warc_records import format_record, compute_payload_digest
from epitally.llm.web import extract_host
from epitally.llm.zip_ranges import resolve_file_system
from epitally.session import shuffle_width

_MANIFEST_SCHEMA = "name string, records bigint"
_WARC_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_PAGE_LIST_HEADER = {"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}
_ORIGINAL_ROW_BYTES = 256


def write_packages(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    package_bytes: int = 256 << 20,
    gzip_level: int = 6,
) -> DataFrame:
    """Write one WARC record per page to a new folder and return :func:`list_committed_packages`.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response record and the rest as revisit records that refer to it. All other
    pages are written as responses. A package is closed once its records and index reach
    ``package_bytes``. ``captured_at`` defaults to the current time.

    Null HTML becomes an empty payload, and a null or empty URL becomes ``urn:page:<id>``. Spaces,
    tabs and line breaks in URLs and ids are percent-encoded. Null ids sort first. Duplicate rows
    are all written, as identical records. Empty input produces an empty manifest.
    """
    page_id = col(id_col)
    url = nullif(col(url_col), lit(""))
    pages_df = pages.select(
        page_id.alias("id"),
        _to_single_line(page_id.cast("string")).alias("page_id"),
        _to_single_line(nvl(url, concat_ws("", lit("urn:page:"), page_id))).alias(
            "url"
        ),
        text_or_empty(html_col).cast("binary").alias("payload"),
    )
    salt = pmod(xxhash64("page_id", "url"), lit(shuffle_width(pages.sparkSession)))
    pages_df = pages_df.withColumns(
        {"content": text_digest(col("payload")), "salt": salt}
    )
    pages_df = pages_df.withColumn(
        "record_id", _record_id("page_id", "url", F.hex("content"))
    )
    joined_df = pages_df.join(
        _find_revisit_originals(pages_df, min_revisit_bytes),
        ["content", "salt"],
        "left",
    )
    url_key = _surt_key(col("url")).alias("url_key")
    records_df = joined_df.select(
        "page_id", "url", url_key, "payload", "record_id", "original"
    )
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    writer = _PackageWriter(
        folder, f"{capture_time:%Y-%m-%dT%H:%M:%SZ}", package_bytes, gzip_level
    )
    records_df.mapInArrow(writer.pack, _MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    return list_committed_packages(pages.sparkSession, folder)


def list_committed_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``package`` path committed by :func:`write_packages` and its ``records`` count."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    return manifest_df.select(
        concat(lit(f"{folder}/"), "name").alias("package"), "records"
    )


def _find_revisit_originals(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``original`` record for each duplicated ``content`` hash, one row per ``salt``."""
    content_window = Window.partitionBy("content")
    originals_df = checkpoint_rows(
        pages_df.filter(length("payload") >= min_bytes)
        .groupBy("content", "salt")
        .agg(
            F.max(F.max(struct("id", "record_id", "url")))
            .over(content_window)
            .alias("original"),
            F.sum(count("*")).over(content_window).alias("copies"),
        )
        .filter("copies > 1")
        .select("content", "salt", col("original").dropFields("id").alias("original"))
    )
    max_url_bytes = originals_df.agg(
        expr("nvl(max(octet_length(original.url)), 0)")
    ).first()[0]
    return broadcast_if_small(originals_df, _ORIGINAL_ROW_BYTES + max_url_bytes)


def _to_single_line(text: Column) -> Column:
    for character in " \t\r\n":
        text = replace(text, lit(character), lit(f"%{ord(character):02X}"))
    return text


def _record_id(*key_cols: Column | str) -> Column:
    """Build a deterministic, name-based UUID so revisit references stay valid on task retry."""
    digest = sha2(concat_ws(" ", *key_cols), 256)
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )


def _surt_key(url: Column) -> Column:
    """The form by which indexes sort addresses, such as ``org,example)/page``."""
    host_labels = split(regexp_replace(extract_host(url), r"^www\d*\.", ""), r"\.")
    path = regexp_extract(lower(url), "//[^/?#]*/?([^#]*)", 1)
    return nvl(
        concat(array_join(reverse(host_labels), ","), lit(")/"), path), lower(url)
    )


@dataclass(frozen=True)
class _PackageWriter:
    folder: str
    date: str
    package_bytes: int
    gzip_level: int

    def pack(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Write a partition's pages to packages and yield one manifest row per package."""
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_text_slices(batch["payload"])
        )
        pages = (page for chunk in chunks for page in chunk.to_pylist())
        fs, folder = resolve_file_system(self.folder)
        for first_page in pages:
            filename = f"{uuid.uuid4().hex}.wacz"
            fs.create_dir(folder)
            with fs.open_output_stream(
                f"{folder}/{filename}", buffer_size=1 << 20
            ) as stream:
                record_count = self._write_package(stream, chain([first_page], pages))
            yield pa.record_batch({"name": [filename], "records": [record_count]})
        release_memory()

    def _write_package(self, stream: pa.NativeFile, pages: Iterator[dict]) -> int:
        index_lines = []
        page_lines = [f"{json.dumps(_PAGE_LIST_HEADER)}\n".encode()]
        with ZipFile(stream, "w") as package:
            records = self._records(pages, index_lines, page_lines)
            resources = [
                _add_member(package, f"archive/{_WARC_NAME}", records, ZIP_STORED),
                _add_member(
                    package, "indexes/index.cdx", sorted(index_lines), ZIP_STORED
                ),
                _add_member(package, "pages/pages.jsonl", page_lines, ZIP_DEFLATED),
            ]
            metadata = {
                "profile": "data-package",
                "wacz_version": "1.1.1",
                "resources": resources,
            }
            _add_member(
                package,
                "datapackage.json",
                [json.dumps(metadata).encode()],
                ZIP_DEFLATED,
            )
        return len(index_lines)

    def _records(
        self, pages: Iterator[dict], index_lines: list[bytes], page_lines: list[bytes]
    ) -> Iterator[bytes]:
        """Yield one package's WARC records, appending an index line and a page line for each."""
        timestamp = "".join(filter(str.isdigit, self.date))
        offset = metadata_bytes = 0
        for page in pages:
            warc_headers, block = self._describe(page)
            record = format_record(warc_headers, block, self.gzip_level)
            index_entry = {
                "url": page["url"],
                "mime": (
                    "warc/revisit"
                    if warc_headers["WARC-Type"] == "revisit"
                    else "text/html"
                ),
                "status": "200",
                "digest": warc_headers["WARC-Payload-Digest"],
                "length": str(len(record)),
                "offset": str(offset),
                "filename": _WARC_NAME,
            }
            index_lines.append(
                f"{page['url_key']} {timestamp} {json.dumps(index_entry)}\n".encode()
            )
            page_lines.append(
                f"{json.dumps({'url': page['url'], 'ts': self.date})}\n".encode()
            )
            yield record
            offset += len(record)
            metadata_bytes += len(index_lines[-1]) + len(page_lines[-1])
            if offset + metadata_bytes >= self.package_bytes:
                return

    def _describe(self, page: dict) -> tuple[dict[str, str | None], bytes]:
        warc_headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": page["record_id"],
            "WARC-Date": self.date,
            "WARC-Target-URI": page["url"],
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": compute_payload_digest(page["payload"]),
            "Content-Type": "application/http; msgtype=response",
        }
        http_header = _HTTP_HEADER_TEMPLATE % len(page["payload"])
        original = page["original"]
        if original is None or original["record_id"] == page["record_id"]:
            return warc_headers, http_header + page["payload"]
        revisit_headers = {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": self.date,
        }
        return warc_headers | revisit_headers, http_header


def _add_member(
    package: ZipFile, path: str, chunks: Iterable[bytes], compression: int
) -> dict:
    """Stream a ZIP member into a package and return its ``datapackage.json`` resource entry."""
    info, digest = ZipInfo(path), hashlib.sha256()
    info.compress_type = compression
    with package.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": info.file_size,
    }

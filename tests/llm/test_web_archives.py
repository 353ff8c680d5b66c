"""Tests for WACZ I/O against the standard library. All pages and corrupt inputs are synthetic."""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import tracemalloc
import zipfile
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.llm import archive_reader
from epitally.llm.archive_reader import (
    find_packages,
    list_members,
    read_index,
    read_packages,
    read_records,
    resolve_revisits,
)
from epitally.llm.archive_writer import write_packages, list_committed_packages
from epitally.llm.warc_records import (
    format_record,
    compute_payload_digest,
    parse_record,
)
from epitally.llm.zip_ranges import (
    CorruptDataError,
    open_file,
    open_range,
    read_members,
)
from epitally.sources.tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sorted_tuples,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_scalable_plan, collect_sorted

SCHEMA = "page_id bigint, url string, html string"


def make_pages_df(spark, pages):
    return with_conflicting_columns(create_small_df(spark, pages, SCHEMA)).repartition(
        3
    )


def response(url: str, body: bytes, digest: str | None = None) -> bytes:
    """Build a WARC response record as a third-party tool might write it."""
    block = b"HTTP/1.0 404 Not Found\nServer: test\n\n" + body
    headers = (
        f"WARC/1.0\r\nwarc-type: response\r\nWARC-Target-URI:\r\n\t{url}\r\n"
        f"WARC-Payload-Digest: sha256:{digest or hashlib.sha256(body).hexdigest()}\r\n"
        f"Content-Type: application/http\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return headers.encode() + block + b"\r\n\r\n"


def make_warc_record(
    http_headers: bytes,
    body: bytes,
    digest_input: bytes,
    record_type="response",
    number=0,
) -> bytes:
    """Build a gzipped WARC record with the given HTTP headers and the digest of ``digest_input``."""
    warc_headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Payload-Digest": compute_payload_digest(digest_input),
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        warc_headers, b"HTTP/1.1 200 OK\r\n" + http_headers + b"\r\n\r\n" + body, 1
    )


def build_archive_index(filename: str, records: list[bytes]) -> bytes:
    lines, offset = [], 0
    for record in records:
        entry = {"filename": filename, "offset": offset, "length": len(record)}
        lines.append(f"org,example)/{offset} 20240101000000 {json.dumps(entry)}\n")
        offset += len(record)
    return "".join(lines).encode()


def write_zip(target, members: dict[str, bytes], deflated=(), comment=b"") -> None:
    with zipfile.ZipFile(target, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name in deflated else None
            )


def read_members_by_range(file: pa.NativeFile) -> dict[str, bytes]:
    return {
        name: open_range(file, start, size, method).read()
        for name, method, start, size in read_members(file)
    }


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_members_by_byte_range(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    members = {
        "a/empty": b"",
        "é.bin": b"PK\x05\x06" * 9,
        "text": random_text(1, 400_000).encode(),
    }
    write_zip(
        buffer := io.BytesIO(), members, ["text"], comment=b"PK\x05\x06 is no end" * 4
    )
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    assert read_members_by_range(pa.BufferReader(buffer.getvalue())) == members


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as sparse_file:
        sparse_file.seek(5 << 30)
        write_zip(sparse_file, {"far": b"away"})
    with open_file(f"file:{tmp_path}/sparse.zip") as file:
        assert next(read_members(file)).start > 5 << 30
        assert read_members_by_range(file) == {"far": b"away"}


def test_reads_central_directory_with_more_than_65535_members():
    write_zip(buffer := io.BytesIO(), {str(number): b"" for number in range(66_000)})
    assert sum(1 for _ in read_members(pa.BufferReader(buffer.getvalue()))) == 66_000


def test_corrupt_zip_raises_only_corrupt_data_error(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 5)
    write_zip(buffer := io.BytesIO(), {"first": b"some bytes", "second": b"more bytes"})
    valid_zip, error_codes = buffer.getvalue(), set()
    for i in range(len(valid_zip)):
        for data in (valid_zip[:i], valid_zip[:i] + b"\xff" + valid_zip[i + 1 :]):
            try:
                list(read_members(pa.BufferReader(data)))
            except CorruptDataError as error:
                error_codes.add(str(error))
    assert error_codes == {
        "not_a_zip_file",
        "damaged_directory",
        "several_volumes",
        "encrypted_member",
    }


def test_pages_round_trip_with_large_duplicates_stored_as_revisits(spark, tmp_path):
    shared_text = random_text(1, 500)
    at_threshold = "é" * 500
    below_threshold = "x" * 999
    embedded_warc = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    texts = [
        *EDGE_CASE_TEXTS,
        embedded_warc,
        random_text(2, 900_000),
        at_threshold,
        at_threshold,
        below_threshold,
        below_threshold,
    ]
    pages = [
        (number, f"https://example.org/{number}", text)
        for number, text in enumerate(texts)
    ]
    pages += [
        (number, "http://example.org/hot", shared_text) for number in range(100, 400)
    ]
    pages += [
        (None, None, shared_text),
        (-1, "a b\r\nWARC-Type: x", None),
        *[(-2, "", "y" * 2000)] * 2,
    ]
    packages_df = write_packages(
        make_pages_df(spark, pages), f"{tmp_path}/a b", package_bytes=30_000
    )
    assert packages_df.count() > 3

    records_df = resolve_revisits(read_packages(packages_df), ["page_id", "payload"])
    assert_scalable_plan(records_df)
    actual_df = records_df.selectExpr(
        "bigint(page_id)",
        "string(nvl(payload, original.payload))",
        "bigint(original.page_id)",
    )
    original_id_by_text = {shared_text: 399, at_threshold: len(texts) - 3}
    expected = [
        (
            number,
            text or "",
            (
                None
                if original_id_by_text.get(text) == number
                else original_id_by_text.get(text)
            ),
        )
        for number, _, text in pages
    ]
    assert sorted_tuples(actual_df.collect()) == sorted_tuples(expected)
    assert (
        records_df.filter("record_type = 'revisit' AND payload IS NULL").count() == 301
    )
    url_rows = collect_sorted(
        records_df.filter("nvl(bigint(page_id), -1) < 0"), "url", "problem"
    )
    assert set(url_rows) == {
        ("urn:page:", None),
        ("urn:page:-2", None),
        ("a%20b%0D%0AWARC-Type:%20x", None),
    }


def test_written_package_follows_wacz_format(spark, target):
    pages = [
        ("urn:b", "https://WWW.Example.org/B?q=1#top", "<p>b"),
        ("urn:a", "http://a.net", "a"),
    ]
    pages_df = create_small_df(
        spark, pages, "page_id string, url string, html string"
    ).coalesce(1)
    captured_at = datetime(2024, 3, 5, 6, 7, 8, tzinfo=UTC)
    ((path, count),) = write_packages(
        pages_df, target, captured_at=captured_at
    ).collect()
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None and count == 2
        assert (
            package.getinfo("archive/data.warc.gz").compress_type == zipfile.ZIP_STORED
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            data = package.read(resource["path"])
            assert resource["hash"] == f"sha256:{hashlib.sha256(data).hexdigest()}"
            assert resource["bytes"] == len(data)
        index = package.read("indexes/index.cdx").decode().splitlines()
        archive = gzip.decompress(package.read("archive/data.warc.gz"))
    keys = [line.split(" {")[0] for line in index]
    assert keys == ["net,a)/ 20240305060708", "org,example)/b?q=1 20240305060708"]
    assert archive.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2
    assert b"WARC-Date: 2024-03-05T06:07:08Z\r\n" in archive


def test_ignores_uncommitted_packages_from_failed_tasks(spark, target):
    write_packages(make_pages_df(spark, [(1, "http://example.org", "one")]), target)
    (package_path,) = Path(target).glob("*.wacz")
    package_path.with_name("lost.wacz").write_bytes(package_path.read_bytes())
    assert collect_sorted(
        read_packages(list_committed_packages(spark, target)), "payload"
    ) == [(b"one",)]


def test_empty_input_produces_empty_archive(spark, target):
    packages_df = write_packages(make_pages_df(spark, []), target)
    assert resolve_revisits(read_packages(packages_df)).collect() == []


@pytest.mark.parametrize("span_bytes", [97, 1 << 20])
def test_reads_third_party_packages_with_any_span_size(spark, tmp_path, span_bytes):
    bodies = {
        f"http://example.org/{number}": random_text(number, 9).encode()
        for number in range(90)
    }
    uncompressed_records = [response(url, body) for url, body in bodies.items()]
    files = {
        "a.warc": uncompressed_records[:30],
        "b.warc.gz": list(map(gzip.compress, uncompressed_records[30:60])),
    }
    files["c.warc"] = uncompressed_records[60:]
    indexes = {
        name: build_archive_index(name, records) for name, records in files.items()
    }
    members = {
        **{f"archive/{name}": b"".join(records) for name, records in files.items()},
        "indexes/a.cdxj": b"!meta 0 {}\n"
        + indexes["a.warc"]
        + indexes["a.warc"].rstrip(),
        "indexes/b.cdx": indexes["b.warc.gz"],
        "indexes/c.cdx.gz": b"".join(
            map(gzip.compress, indexes["c.warc"].splitlines(True))
        ),
        "indexes/c.idx": b"a second level, which a full read does not need",
    }
    write_zip(tmp_path / "other.wacz", members, ["indexes/b.cdx"])
    members_df = list_members(find_packages(spark, str(tmp_path)))
    entries_df = read_index(members_df, span_bytes)
    assert entries_df.count() == 120
    records = collect_sorted(
        read_records(entries_df, members_df, span_bytes),
        "url",
        "payload",
        "http_status",
    )
    assert records == sorted((url, body, 404) for url, body in bodies.items())


def test_reads_only_byte_ranges_of_requested_records(monkeypatch):
    records = [
        response(f"http://example.org/{number}", b"x" * 100_000) for number in range(9)
    ]
    size, read_calls = len(records[0]), []

    class SpyReader(pa.BufferReader):
        def read_at(self, nbytes, offset):
            read_calls.append((offset, nbytes))
            return super().read_at(nbytes, offset)

    monkeypatch.setattr(
        archive_reader, "open_file", lambda _: SpyReader(b"".join(records))
    )
    requested_ranges = [[number * size, size] for number in (1, 2, 7)]
    assert (
        len(
            list(
                archive_reader._read_span_records(
                    "p", "m", 0, 9 * size, requested_ranges, None
                )
            )
        )
        == 3
    )
    assert read_calls == [(size, 2 * size), (7 * size, size)]


def test_reports_corruption_and_still_reads_valid_records(spark, tmp_path):
    valid_record = response("http://example.org", b"fine")
    record_by_problem = {
        None: valid_record,
        "damaged_compression": gzip.compress(valid_record)[:-5] + b"wrong",
        "wrong_digest": response("http://example.org", b"altered", "0" * 64),
        "wrong_length": valid_record[:-9],
        "not_a_record": b"something else\r\n\r\n",
    }
    index = (
        build_archive_index("a.warc", [*record_by_problem.values(), valid_record])
        + build_archive_index("absent.warc", [valid_record])
        + build_archive_index("packed.warc", [valid_record])
        + b"no entry at all\n"
    )
    members = {
        "archive/a.warc": b"".join(record_by_problem.values()),
        "archive/packed.warc": valid_record,
        "indexes/index.cdx": index,
        "indexes/cut.cdx.gz": gzip.compress(index)[:15],
    }
    write_zip(tmp_path / "damaged.wacz", members, ["archive/packed.warc"])
    write_zip(tmp_path / "bare.wacz", {"archive/a.warc": valid_record})
    write_zip(tmp_path / "hollow.wacz", {})
    (tmp_path / "text.wacz").write_text("not a package")
    records_df = read_packages(find_packages(spark, str(tmp_path)))
    other_problems = [
        "beyond_member",
        "missing_member",
        "member_not_stored",
        "damaged_entry",
    ]
    other_problems += [
        "damaged_index",
        "no_index",
        "no_index",
        "not_a_zip_file",
        "unindexed_member",
    ]
    expected = [
        (problem, None if problem else b"fine")
        for problem in [*record_by_problem, *other_problems]
    ]
    assert sorted_tuples(
        records_df.select("problem", "payload").collect()
    ) == sorted_tuples(expected)


def test_non_http_record_uses_entire_block_as_payload():
    data = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 4\r\n\r\na\n\nb\r\n\r\n"
    record = parse_record(data)
    assert (record.record_type, record.http_status, record.payload) == (
        "resource",
        None,
        b"a\n\nb",
    )


@given(st.lists(st.binary(min_size=1) | st.just(b"\r\n0\r\n\r\n")), st.booleans())
def test_decodes_chunked_body_with_digest_of_raw_or_decoded_bytes(
    chunks, digest_covers_framing
):
    framed_chunks = b"".join(
        b"%X;note=1\r\n%b\r\n" % (len(chunk), chunk) for chunk in chunks
    )
    body = framed_chunks + b"0\r\nExpires: never\r\n\r\n"
    payload = b"".join(chunks)
    data = make_warc_record(
        b"transfer-encoding: Chunked", body, body if digest_covers_framing else payload
    )
    assert parse_record(data).payload == payload


@pytest.mark.parametrize(
    "body", [b"", b"<p>joined already", b"ff\r\ncut off", b"face\nof a clock"]
)
def test_body_with_invalid_chunked_encoding_is_returned_unchanged(body):
    assert (
        parse_record(
            make_warc_record(b"Transfer-Encoding: chunked", body, body)
        ).payload
        == body
    )


def test_record_exposes_content_type_and_encoding():
    body = gzip.compress("déjà".encode("latin-1"))
    http_headers = (
        b"Content-Type: text/html;\r\n charset=latin-1\r\nContent-Encoding: gzip"
    )
    record = parse_record(make_warc_record(http_headers, body, body))
    assert (record.content_type, record.content_encoding) == (
        "text/html; charset=latin-1",
        "gzip",
    )
    assert record.payload == body


def test_corrupt_record_raises_only_corrupt_data_error():
    compressed = make_warc_record(
        b"Transfer-Encoding: chunked", b"2\r\nab\r\n0\r\n\r\n", b"ab"
    )
    corrupt_records = [b"WARC/1.1\r\nContent-Length: " + b"9" * 5000 + b"\r\n\r\n"]
    error_codes = set()
    for valid_record in (compressed, gzip.decompress(compressed)):
        corrupt_records += [valid_record[:i] for i in range(len(valid_record))]
        corrupt_records += [
            valid_record[:i] + b"\xff" + valid_record[i + 1 :]
            for i in range(len(valid_record))
        ]
    for data in corrupt_records:
        try:
            parse_record(data)
        except CorruptDataError as error:
            error_codes.add(str(error))
    assert error_codes == {
        "damaged_compression",
        "not_a_record",
        "wrong_length",
        "wrong_digest",
    }


def test_record_decompression_stops_at_max_bytes():
    data = format_record({"WARC-Type": "resource"}, bytes(50 << 20), 1)
    tracemalloc.start()
    try:
        with pytest.raises(CorruptDataError, match="record_too_large"):
            parse_record(data, max_bytes=1 << 20)
        assert tracemalloc.get_traced_memory()[1] < 5 << 20
    finally:
        tracemalloc.stop()


def test_oversized_records_and_unindexed_files_are_reported(spark, tmp_path):
    small_record, large_record = (
        response("http://example.org", body) for body in (b"fine", b"x" * 9000)
    )
    records = [small_record, large_record, gzip.compress(large_record)]
    members = {
        "archive/": b"",
        "archive/a.warc": b"".join(records),
        "archive/forgotten.warc": small_record,
        "archive/empty.warc": b"",
        "indexes/index.cdx": build_archive_index("a.warc", records),
    }
    write_zip(tmp_path / "a.wacz", members)
    packages_df = find_packages(spark, str(tmp_path))
    problems_df = read_packages(
        packages_df, max_record_bytes=len(large_record) - 1
    ).filter("problem IS NOT NULL")
    assert collect_sorted(problems_df, "member", "problem") == [
        *[("archive/a.warc", "record_too_large")] * 2,
        ("archive/forgotten.warc", "unindexed_member"),
    ]
    assert (
        read_packages(packages_df, len(large_record)).filter("problem IS NULL").count()
        == 3
    )


def test_digest_only_revisits_resolve_to_at_most_one_original(spark, tmp_path):
    records = [
        make_warc_record(b"Server: test", b"same", b"same", number=number)
        for number in (3, 1, 2)
    ]
    records += [
        make_warc_record(b"Server: test", b"", b"same", "revisit", 10 + i)
        for i in range(40)
    ]
    records += [make_warc_record(b"Server: test", b"", b"elsewhere", "revisit", 99)]
    index = build_archive_index("a.warc.gz", records)
    write_zip(
        tmp_path / "a.wacz",
        {"archive/a.warc.gz": b"".join(records), "indexes/a.cdx": index},
    )
    records_df = read_packages(find_packages(spark, str(tmp_path)))
    resolved_df = resolve_revisits(records_df, ["record_id", "payload"], by_digest=True)
    expected = [("response", None, None)] * 3 + [("revisit", None, None)]
    expected += [("revisit", "<urn:test:1>", b"same")] * 40
    actual = resolved_df.select("record_type", "original.*").collect()
    assert sorted_tuples(actual) == sorted_tuples(expected)

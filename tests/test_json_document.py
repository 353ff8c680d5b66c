"""Tests for the JSON array document, using synthetic names that stress escaping and parsing."""

from __future__ import annotations

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from epitally.cli import main
from epitally.plans.panel.exports import PUBLISHED_FIELDS, panel_document
from epitally.plans.panel.publishing import refresh_document
from epitally.session import materialize, session_settings
from epitally.sources import json_document
from epitally.sources.json_document import JsonDocument
from epitally.sources.tables import FEEDS, create_small_df
from tests.support import (
    PLACE_HEADER,
    assert_scalable_plan,
    largest_partition,
    collect_sorted,
    write_download,
)

SCHEMA = "`a/b` string, key bigint, total double"
NAMES = [
    None,
    "",
    "a/b",
    "Île Été",
    "世界🙂",
    "\\u00C9",
    "\\É",
    "\\",
    '"',
    "\n\t\x1f",
    "}",
    "},{",
    "]",
    '{"a/b":',
    '{"a\\/b":1}',
    "ends with {",
    " , ",
]


def concat_part_files(parts: list[str]) -> str:
    return b"".join(
        Path(part.removeprefix("file:")).read_bytes() for part in parts
    ).decode("ascii")


def make_download(total: int) -> dict[str, str]:
    return dict.fromkeys(
        FEEDS, f"{PLACE_HEADER},1/22/20,notes\nA/é,C,0.123456789012,1,{total},\n"
    )


@pytest.mark.parametrize(
    ("partitions", "split_bytes"), [(1, 1 << 20), (7, 333), (300, 1 << 20)]
)
def test_part_files_concatenate_to_exact_json_array(
    spark, target, partitions, split_bytes
):
    rows = [(name, 3 * i - 50, i / 4 or None) for i, name in enumerate(NAMES * 6)]
    document = JsonDocument(spark, target, SCHEMA)
    settings = {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.maxRecordsPerFile": "2",
    }
    with session_settings(spark, settings):
        document.replace(
            create_small_df(spark, rows[::-1], SCHEMA).repartition(3), "key"
        )
        elements_df = document.elements()
    text = concat_part_files(document.parts())
    records = [dict(zip(("a/b", "key", "total"), row, strict=True)) for row in rows]
    assert text == json.dumps(records, separators=(",", ":")).replace("/", "\\/")
    assert len(document.parts()) == min(partitions, len(rows)) + 1

    assert_scalable_plan(elements_df)
    for element_no, element in enumerate(elements_df.orderBy("element_no").collect()):
        assert (element.element_no, *element[2:5]) == (element_no, *rows.pop(0))
        assert text[element.byte_offset :].startswith(
            element.json_record + ("," if rows else "]")
        )
    assert not rows


def test_read_and_write_parallelism_scales_with_document_size(spark, target):
    document = JsonDocument(spark, target, "id bigint")
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        document.replace(spark.range(100_000, 700_000), "id")
        elements_df = document.elements()
        assert largest_partition(elements_df) <= 500_000
    assert len(document.parts()) == 3
    record_bytes = len('{"id":100000},')
    matching_df = elements_df.filter(
        f"element_no = id - 100000 AND byte_offset = 1 + {record_bytes} * element_no"
    )
    assert matching_df.count() == 600_000


def test_materialized_elements_store_file_name_instead_of_full_path(
    spark, target, monkeypatch
):
    materialized_dfs = []

    def materialize_spy(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    document = JsonDocument(spark, target, SCHEMA)
    document.replace(
        create_small_df(spark, [(None, key, None) for key in range(40)], SCHEMA), "key"
    )
    monkeypatch.setattr(json_document, "materialize", materialize_spy)
    elements_df = document.elements()
    file_names = [
        name for (name,) in collect_sorted(materialized_dfs[0].select("uri").distinct())
    ]
    assert file_names == [
        "part-00000",
        "part-00001",
        "part-00002",
        "part-00003",
        "part-99999",
    ]
    text = concat_part_files(document.parts())
    actual = collect_sorted(elements_df, "element_no", "byte_offset", "json_record")
    assert [element_no for element_no, *_ in actual] == list(range(40))
    assert all(text.startswith(record, offset) for _, offset, record in actual)


def test_unpublished_and_empty_documents_have_no_elements(spark, target):
    document = JsonDocument(spark, target, SCHEMA)
    assert (document.parts(), document.elements().collect()) == ([], [])
    document.replace(create_small_df(spark, [], SCHEMA), "key")
    assert (concat_part_files(document.parts()), document.elements().collect()) == (
        "[]",
        [],
    )


def test_failed_write_leaves_document_unchanged(spark, target):
    document = JsonDocument(spark, target, "id bigint, name string")
    document.replace(spark.range(1).selectExpr("id", "'a' AS name"), "id")
    with pytest.raises(PySparkException):
        failing_df = spark.range(9).selectExpr(
            "id", "IF(id < 8, 'b', raise_error('stop')) AS name"
        )
        document.replace(failing_df, "id")
    with pytest.raises(ValueError, match="null in 1 rows"):
        document.replace(
            spark.range(2).selectExpr("nullif(id, 0) AS id", "'c' AS name"), "id"
        )
    assert concat_part_files(document.parts()) == '[{"id":0,"name":"a"}]'


def test_refresh_publishes_latest_usable_download(spark, tmp_path, target, capsys):
    folder = write_download(
        tmp_path / "feeds", 3, {**make_download(3), "deaths": PLACE_HEADER}
    )
    assert refresh_document(spark, folder, target) == []
    write_download(tmp_path / "feeds", 1, make_download(1))
    assert (
        json.loads(concat_part_files(refresh_document(spark, folder, target)))[0][
            "Deaths"
        ]
        == 1
    )

    write_download(tmp_path / "feeds", 2, make_download(2))
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        main(["refresh", folder, target, "--json-array"])
    parts = capsys.readouterr().out.splitlines()
    assert concat_part_files(parts).startswith(
        r'[{"Province\/State":"A\/\u00e9","Country":"C","latitude":0.123456789,"longitude":1.0,'
        '"Date":1579651200000,"loc_id":0,"Key":0,"Confirmed":2.0,"Deaths":2.0,"Recovered":2.0},{'
    )
    assert [list(record) for record in json.loads(concat_part_files(parts))] == [
        list(PUBLISHED_FIELDS)
    ] * 2

    assert refresh_document(spark, folder, target, snapshot_id=1) == parts
    assert refresh_document(spark, str(tmp_path / "no feeds"), target) == parts
    assert panel_document(spark, f"{target}/document").table.version() == 2

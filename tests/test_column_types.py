"""Tests for column type inference. All files and malformed values are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from epitally.cli import main
from epitally.operators.column_types import (
    deduplicate_column_names,
    merge_profiles,
    profile_columns,
)
from epitally.plans.quality.schemas import (
    read_typed_csv,
    store_typed_tables,
    compute_type_drift,
)
from epitally.session import session_settings
from epitally.sources.stored import read_published
from epitally.sources.tables import create_small_df
from tests.support import assert_same_rows, assert_scalable_plan, collect_sorted

KEY = ["snapshot_id", "feed"]
FIELDS_BY_TYPE = {
    "bigint": ["0", "-0", "007", '"5"', "9223372036854775807", "-9223372036854775808"],
    "double": ["12.0", "-0.5", "9223372036854775808", "9" * 400, "", "NA", "nan", '""'],
    "string": [
        " 7",
        "7 ",
        "+7",
        "4.",
        ".5",
        "1e3",
        '"1,204"',
        "-",
        "5d",
        "Na",
        "٣",
        "Infinity",
    ],
}


def make_lines_and_headers(spark, *files: tuple[list[str], list[str]]):
    """Build line and header DataFrames for one feed, one snapshot per (names, lines) pair."""
    headers = [(i, "deaths", names) for i, (names, _) in enumerate(files)]
    lines = [
        (i, "deaths", line)
        for i, (_, file_lines) in enumerate(files)
        for line in file_lines
    ]
    numbered = [(*line, line_id) for line_id, line in enumerate(lines)]
    random.Random(1).shuffle(numbered)
    key_schema = "snapshot_id bigint, feed string"
    return (
        create_small_df(
            spark, numbered, f"{key_schema}, line_text string, line_id bigint"
        ).repartition(3),
        create_small_df(spark, headers, f"{key_schema}, names array<string>"),
    )


def test_infers_expected_type_for_each_field(spark):
    fields = [
        (field, dtype) for dtype, samples in FIELDS_BY_TYPE.items() for field in samples
    ]
    names = [field for field, _ in fields]
    lines = [",".join(names), ",".join("1" * len(names))]
    profile = profile_columns(*make_lines_and_headers(spark, (names, lines)), KEY)
    assert_scalable_plan(profile)
    assert collect_sorted(profile, "column_name", "column_type") == sorted(fields)


def test_text_value_in_last_row_widens_column_to_string(spark, tmp_path, target):
    lines = [f"{number},{number},{number},{number}" for number in range(30_000)]
    lines[-2:] = ["1,2.5,3,4", '5,6,"see\nnote"']
    (tmp_path / "late.csv").write_text(
        "\n".join(["whole,decimal,remark,short", *lines])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "100000"}):
        main(["infer", str(tmp_path / "late.csv"), target])
    df = read_published(spark, target)
    assert [dtype for _, dtype in df.dtypes] == [
        "bigint",
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert collect_sorted(df.filter("line_id IN (7, 29999)")) == [
        (7, 7, 7.0, "7", 7.0),
        (29_999, 5, 6.0, "see\nnote", None),
    ]


def test_merged_partial_profiles_match_full_profile(spark):
    rng = random.Random(2)
    fields = [
        *["1"] * 150,
        *(field for samples in FIELDS_BY_TYPE.values() for field in samples),
    ]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([38, 40, 41]))) for _ in range(9)
    ]
    names = [f"c{number}" for number in range(40)]
    parts = make_lines_and_headers(
        spark, *[(names, lines[i : i + 3]) for i in (0, 3, 6, 9)]
    )
    merged_profile = merge_profiles(
        profile_columns(*parts, KEY), ["feed", "column_no", "column_name"]
    )
    full_profile = profile_columns(
        *make_lines_and_headers(spark, (names, lines)), KEY
    ).drop("snapshot_id")
    assert_same_rows(merged_profile, full_profile)
    assert {row.column_type for row in full_profile.collect()} == set(FIELDS_BY_TYPE)


def test_each_file_is_stored_with_its_inferred_schema(spark, target):
    edge_case_names = ["a", "a", "A", "a.1", "", "x `y`, z"]
    files = [
        (edge_case_names, ["1,1.5,x,NA,,2,surplus", "2,2, y,3"]),
        (["only"], []),
        (["n"], ["4"]),
    ]
    report = store_typed_tables(*make_lines_and_headers(spark, *files), KEY, target)
    first_df, empty_df, last_df = (
        read_published(spark, f"{target}/tables/{n}/deaths") for n in range(3)
    )
    assert first_df.columns == ["a", "a.2", "A.3", "a.1", "Unnamed: 4", "x `y`, z"]
    assert sorted(map(tuple, first_df.collect())) == [
        (1, 1.5, "x", None, None, 2.0),
        (2, 2.0, " y", 3.0, None, None),
    ]
    assert (empty_df.dtypes, empty_df.count()) == ([("only", "string")], 0)
    assert last_df.dtypes == [("n", "bigint")]
    assert_same_rows(read_published(spark, f"{target}/schemas"), report)
    assert collect_sorted(
        report.dropna(), "column_name", "first_text", "first_text_line_id"
    ) == [("A", "x", 0)]


def test_type_drift_reports_snapshot_that_widened_column(spark):
    lines = [["1,1"], [], ["2,pending"], ["3,4.5"]]
    files = make_lines_and_headers(
        spark, *[(["a", "b"], file_lines) for file_lines in lines]
    )
    drift = compute_type_drift(profile_columns(*files, KEY))
    columns = (
        "column_name",
        "narrowest_type",
        "column_type",
        "widened_in",
        "downloads",
    )
    expected = [("a", "bigint", "bigint", 0, 3), ("b", "bigint", "string", 2, 3)]
    assert collect_sorted(drift, *columns) == expected


def test_read_typed_csv_accepts_common_numeric_formats(spark, tmp_path):
    integers = ["+7", " 7", "-7  ", "+9223372036854775807"]
    floats = [
        "1.5E7",
        "1e-3",
        "4.",
        "-.5",
        " +2.e+2 ",
        "inf",
        "-Infinity",
        "+9223372036854775808",
    ]
    strings = [
        ".",
        "+",
        " ",
        "1e",
        "e5",
        "1 2",
        "--1",
        "5d",
        "1f",
        "0x1p3",
        "1_000",
        "info",
        "٣",
    ]
    fields = [*integers, *floats, *strings]
    rows = [[f"c{i}" for i in range(len(fields))], ["1"] * len(fields), fields]
    (tmp_path / "a.csv").write_text("\n".join(map(",".join, rows)))
    df = read_typed_csv(spark, str(tmp_path)).filter("line_id = 1").drop("line_id")
    types = (
        ["bigint"] * len(integers)
        + ["double"] * len(floats)
        + ["string"] * len(strings)
    )
    assert [dtype for _, dtype in df.dtypes] == types
    assert list(df.first()) == [*map(int, integers), *map(float, floats), *strings]


def test_doubles_written_by_spark_round_trip_exactly(spark, target):
    source_df = spark.range(-300, 300, numPartitions=3).selectExpr(
        "id", "pow(10, id) / 3 AS value"
    )
    source_df.write.csv(target, header=True)
    loaded_df = read_typed_csv(spark, target).drop("line_id")
    assert loaded_df.dtypes == source_df.dtypes
    assert sorted(loaded_df.collect()) == sorted(source_df.collect())


def test_rejects_part_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a\n1")
    (tmp_path / "b.csv").write_text("b\n1")
    with pytest.raises(ValueError, match="2 different headers"):
        read_typed_csv(spark, str(tmp_path))


@given(
    st.lists(st.sampled_from(["a", "A", "a.1", "a.2", "a.1.1", "", "Unnamed: 0", "b"]))
)
def test_deduplicated_names_are_unique_and_preserve_first_occurrence(names):
    deduplicated = deduplicate_column_names(names)
    assert len({name.lower() for name in deduplicated}) == len(names)
    assert all(
        deduplicated[names.index(name)] == name for name in {"b", "a.1"} & set(names)
    )


def test_duplicate_name_suffixes_start_at_one():
    assert deduplicate_column_names(["d", "e", "d", "d"]) == ["d", "e", "d.1", "d.2"]

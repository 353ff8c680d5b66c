from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from epitally.llm import parcels
from epitally.llm.substrings import remove_repeated_passages
from epitally.session import session_settings
from tests.llm.corpora import make_corpus, sorted_tuples, random_text
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("width", "fan_out", "shuffles"), [(4, 512, 1), (4, 5, 1), (11, 3, 3)]
)
def test_reducer_receives_complete_buckets_after_any_number_of_shuffles(
    spark, monkeypatch, width, fan_out, shuffles
):
    monkeypatch.setattr(parcels, "_FAN_OUT", fan_out)
    monkeypatch.setattr(parcels, "_LOAD_BYTES", 2000)

    def key_by_id(batch):
        return batch["id"].to_numpy(), batch.select(["id"])

    def collect_ids(batches):
        ids = sorted(row_id for batch in batches for row_id in batch["id"].to_pylist())
        yield pa.record_batch({"ids": [ids]})

    df = spark.range(5000).selectExpr("id", "'' AS text")
    record_schema = pa.schema({"id": pa.int64()})
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(width)}):
        result = parcels.shuffle_and_reduce(
            df, key_by_id, collect_ids, 97, record_schema, "ids array<bigint>"
        )
    assert get_physical_plan(result).count("- Exchange ") == shuffles
    expected = [list(range(bucket, 5000, 97)) for bucket in range(97)]
    assert sorted(row.ids for row in result.collect()) == expected


def test_multi_pass_shuffle_matches_single_pass_removal_counts(spark, monkeypatch):
    docs = make_corpus(
        spark,
        [
            (n, f"{random_text(n, 50)} {random_text(100 + n % 5, 40)}")
            for n in range(40)
        ],
    )
    single_pass = remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    monkeypatch.setattr(parcels, "_FAN_OUT", 3)
    monkeypatch.setattr(parcels, "_BUCKET_BYTES", 3000)
    multi_pass = remove_repeated_passages(docs).select("doc_id", "n_removed").collect()
    assert sorted_tuples(multi_pass) == sorted_tuples(single_pass)
    assert sum(row.n_removed for row in single_pass) == 35 * 40


def test_shuffle_bytes_per_batch_stay_bounded_as_bucket_count_grows():
    values = np.random.default_rng(0).integers(1 << 62, size=200_000)

    def serialise_blocks(n_buckets):
        records = pa.record_batch(
            {"value": values, "bucket": (values % n_buckets).astype(np.int32)}
        )
        return parcels._serialise_shuffle_blocks(
            records, parcels._address_spans(n_buckets)[0]
        )

    small_corpus_blocks = serialise_blocks(150)
    large_corpus_blocks = serialise_blocks(30_000_000)
    assert (
        len(large_corpus_blocks) <= 512
        and large_corpus_blocks.nbytes < 1.6 * small_corpus_blocks.nbytes
    )

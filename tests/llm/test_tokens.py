"""Tests that token encoding, counting and storage match running the tokenizer on full texts."""

from __future__ import annotations

from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from epitally.llm import encoding
from epitally.llm.encoding import Encoder, SharedEncoder, resolve_tokenizer_path
from epitally.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from epitally.llm.range_coder import CorruptBlockError, decode_block, encode_block
from epitally.llm.token_counts import _count_section_tokens, count_tokens
from epitally.llm.token_files import read_token_files, write_token_files
from tests.llm.corpora import (
    assert_extra_columns_preserved,
    make_corpus,
    sorted_tuples,
    make_edge_case_docs,
    random_text,
)

VOCABULARIES = [BYTE_VOCABULARY, WORD_VOCABULARY]
FRAGMENTS = [*"  \n\t\r'ab1.Σé世🙂 \u0085 　́\x1f", "'s", "the", "<|endoftext|>"]
FRAGMENTS += [
    *"。か…»",
    *map(chr, (0x1680, 0x180E, 0x2000, 0x200B, 0x2028, 0x202F, 0x205F)),
]


@cache
def encoder_of(name: str) -> Encoder:
    return Encoder(
        Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8"), by_word=True
    )


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return encoder_of(name).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder_of(name).encode(pa.array(texts))
    ids_per_text = [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])]
    assert ids_per_text == [reference_token_ids(name, text) for text in texts]


def test_unknown_token_is_not_treated_as_word_separator():
    tokenizer = Tokenizer(models.WordLevel({"[UNK]": 0, "a": 1}, "[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.add_special_tokens(["[UNK]"])
    ids, _ = Encoder(tokenizer.to_str(), by_word=True).encode(pa.array(["a b a"]))
    assert ids.tolist() == [1, 0, 1]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(encoding, "_CACHED_WORDS", 20)
    for seed in range(3):
        ids, _ = encoder_of(BYTE_VOCABULARY).encode(
            pa.array([random_text(seed, 200, 99)])
        )
        assert ids.tolist() == reference_token_ids(
            BYTE_VOCABULARY, random_text(seed, 200, 99)
        )


@pytest.mark.parametrize("name", VOCABULARIES)
@pytest.mark.parametrize(
    ("chunk", "overlap", "words"), [(32_768, 256, 60_000), (7, 2, 300)]
)
def test_chunked_token_counts_match_reference(spark, name, chunk, overlap, words):
    docs = [
        *make_edge_case_docs(),
        (1, random_text(1, words)),
        (2, random_text(1, words)),
        (3, "a " + "世界" * words),
    ]
    result = count_tokens(
        make_corpus(spark, docs),
        resolve_tokenizer_path(name),
        chunk_chars=chunk,
        overlap_chars=overlap,
    )
    assert sorted_tuples(
        result.select("doc_id", "n_bytes", "n_tokens").collect()
    ) == sorted_tuples(
        (doc_id, len((text or "").encode()), len(reference_token_ids(name, text)))
        for doc_id, text in docs
    )
    assert_extra_columns_preserved(result, "n_tokens")


@pytest.mark.parametrize("name", VOCABULARIES)
def test_long_japanese_text_is_split_at_line_breaks(spark, name):
    book = "吾輩は猫である。名前はまだ無い。\n" * 3000
    texts_df = make_corpus(spark, [(1, book)]).selectExpr(
        "binary('book') AS digest", "text"
    )
    sections_df = _count_section_tokens(
        texts_df, SharedEncoder(spark, resolve_tokenizer_path(name)), 2000, 256
    )
    with_partition_id_df = sections_df.selectExpr("*", "spark_partition_id() AS task")
    summary_df = with_partition_id_df.selectExpr(
        "max(tail - head) < 2100", "count(DISTINCT task) > 1", "sum(tokens)"
    )
    assert summary_df.first() == (True, True, len(reference_token_ids(name, book)))


def test_skips_chunking_for_tokenizer_without_stable_boundaries(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True, use_regex=False
    )
    tokenizer.save(path := str(tmp_path / "unsplit.json"))
    assert not SharedEncoder(spark, path).has_stable_boundaries
    assert all(
        SharedEncoder(spark, resolve_tokenizer_path(name)).has_stable_boundaries
        for name in VOCABULARIES
    )
    for row in count_tokens(
        make_corpus(spark, make_edge_case_docs()), path, chunk_chars=7
    ).collect():
        assert row.n_tokens == len(tokenizer.encode(row.text or "").ids)


@settings(max_examples=40, deadline=None)
@given(st.integers(1, 3000), st.sampled_from([1, 2, 300, 2**20]), st.integers(0, 99))
def test_blocks_round_trip(size, vocab_size, seed):
    ids = np.random.default_rng(seed).integers(vocab_size, size=size, dtype=np.uint32)
    assert decode_block(encode_block(ids)).tolist() == ids.tolist()


def test_each_context_order_improves_compression():
    rng, size = np.random.default_rng(0), 400_000
    skewed_ids = rng.choice(256, size, p=[0.9] + [0.1 / 255] * 255)
    order1_ids = np.arange(size) % 251
    order2_ids = np.resize(rng.integers(256, size=3001), size)
    for ids, max_bits_per_token in [
        (rng.integers(256, size=size), 8.2),
        (skewed_ids, 1.6),
        (order1_ids, 0.3),
    ]:
        assert 8 * len(encode_block(ids)) / size < max_bits_per_token
    assert 8 * len(encode_block(order2_ids)) / size < 1
    assert (decode_block(encode_block(order2_ids)) == order2_ids).all()


def test_decode_block_detects_corruption():
    # The blocks below are corrupted on purpose for the test.
    block = encode_block(np.arange(50))
    bit_flipped_blocks = [
        block[:i] + bytes([block[i] ^ 1]) + block[i + 1 :] for i in range(len(block))
    ]
    for corrupt_block in [b"", block[:-4], *bit_flipped_blocks]:
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block)


def test_token_files_round_trip_in_document_order(spark, target):
    docs = [
        *make_edge_case_docs(),
        *((-seed, random_text(seed, 9 * seed)) for seed in range(40)),
    ]
    docs.append((7, random_text(7, 30_000)))
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    write_token_files(
        make_corpus(spark, docs), target, path, end_id=0, block_ids=20_000
    )
    rows = read_token_files(spark, target).orderBy("start").collect()
    assert sorted_tuples(
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    ) == (
        sorted_tuples(
            (doc_id, [*reference_token_ids(BYTE_VOCABULARY, text), 0])
            for doc_id, text in docs
        )
    )
    non_null_ids = sorted(doc_id for doc_id, _ in docs if doc_id is not None)
    assert [row.doc_id for row in rows] == [None, None, *non_null_ids]
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    with pytest.raises(Exception, match="already exists"):
        write_token_files(make_corpus(spark, docs), target, path, end_id=0)


def test_empty_input_returns_no_rows(spark, target):
    path = resolve_tokenizer_path(BYTE_VOCABULARY)
    assert count_tokens(make_corpus(spark, []), path).collect() == []
    write_token_files(make_corpus(spark, []), target, path, end_id=0)
    assert read_token_files(spark, target).collect() == []

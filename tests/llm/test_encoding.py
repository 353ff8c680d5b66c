"""Tests that splitting texts into words preserves their token ids. All texts are synthetic."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from tokenizers import AddedToken, Tokenizer, models, normalizers, pre_tokenizers

from epitally.llm.encoding import SharedEncoder, resolve_tokenizer_path
from epitally.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY

TEXT_FRAGMENTS = [*"aZsяΣéİß中7_ \n\t.,;:!?'\"́; ", "'ll", "...", "<|endoftext|>"]


def assert_encoding_matches_tokenizer(spark, tokenizer, tmp_dir, texts):
    tokenizer.save(path := str(tmp_dir / "tokenizer.json"))
    ids, offsets = SharedEncoder(spark, path).get().encode(pa.array(texts))
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


@pytest.mark.parametrize("decomposes", [False, True])
@pytest.mark.parametrize("name", [BYTE_VOCABULARY, WORD_VOCABULARY])
def test_punctuation_after_any_character_matches_tokenizer(
    spark, tmp_path, name, decomposes
):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(0)
    if decomposes:
        tokenizer.normalizer = normalizers.NFD()
    texts = [
        ".",
        *(f"x{chr(code_point)}. {chr(code_point)},y" for code_point in range(0x3100)),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=i % 12)) for i in range(20_000)]
    assert_encoding_matches_tokenizer(spark, tokenizer, tmp_path, texts)


def test_added_token_containing_punctuation_is_not_split(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    tokenizer.add_tokens(["User:"])
    assert_encoding_matches_tokenizer(
        spark, tokenizer, tmp_path, ["User: yes, please."]
    )


@pytest.mark.parametrize("token", [AddedToken("<m>", lstrip=True), AddedToken("«é»")])
def test_token_byte_span_may_exceed_token_length(spark, tmp_path, token):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_VOCABULARY))
    tokenizer.add_tokens([token])
    assert_encoding_matches_tokenizer(
        spark, tokenizer, tmp_path, [f" a  {token.content} b", " c b a"]
    )


@pytest.mark.parametrize(
    "splitter", [pre_tokenizers.WhitespaceSplit, pre_tokenizers.Whitespace]
)
def test_punctuation_splitting_follows_pre_tokenizer(spark, tmp_path, splitter):
    tokenizer = Tokenizer(
        models.WordLevel({"?": 0, "etc": 1, ".": 2, "etc.": 3}, unk_token="?")
    )
    tokenizer.pre_tokenizer = splitter()
    assert_encoding_matches_tokenizer(spark, tokenizer, tmp_path, ["etc. etc . etc"])


def test_word_is_cached_once_regardless_of_trailing_punctuation(spark):
    encoder = SharedEncoder(spark, resolve_tokenizer_path(BYTE_VOCABULARY)).get()
    encoder.encode(pa.array([" yes yes, yes. да, да."]))
    assert {word.decode() for word in encoder._known["word"].to_pylist()} == {
        " yes",
        " да",
        *",.",
    }

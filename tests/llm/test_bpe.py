"""Tests that the merge-tree BPE encoder matches tiktoken and that decoding round-trips exactly."""

import base64
import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newssift.llm import plans
from newssift.llm.bpe import DEFAULT_RANK_FILE, SPLIT_PATTERN, ByteBpe, encode_texts
from newssift.llm.bpe_tree import MergeTree
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    with_conflicting_columns,
    create_docs_df,
)
from tests.support import create_df, physical_plan, rows

SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def tree(ranks):
    return MergeTree(ranks)


@pytest.fixture(scope="module")
def expected_ids(ranks):
    return make_tiktoken_encoder(ranks)


def make_tiktoken_encoder(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_full_table_matches_tiktoken(spark, data_dir, corpus, expected_ids):
    actual = collect_by_doc_id(plans.token_digests(spark, data_dir))
    assert actual.keys() == corpus.keys()
    for doc_id, row in actual.items():
        ids = expected_ids(text := corpus[doc_id]["text"] or "")
        assert tuple(row.values()) == (
            doc_id,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(text),
        )


@settings(max_examples=500)
@given(
    st.lists(
        st.text()
        | st.text("aeinrst '\n\t1.é\x1c\x85\xa0", max_size=200)
        | st.text(" \na", max_size=3)
    )
)
@example(["a\n\n", " ", "b"])
def test_random_texts_match_tiktoken(tree, expected_ids, texts):
    assert encode_texts(tree, pa.array(texts, pa.string())).to_pylist() == list(
        map(expected_ids, texts)
    )


def test_unicode_pretokenization_matches_tiktoken(tree, expected_ids):
    code_points = (
        code
        for code in [*range(0x3400), *range(0x3400, 0x40000, 7)]
        if not 0xD800 <= code < 0xE000
    )
    text = "".join(
        f"{character}'s\n\n{character}  {character}"
        for character in map(chr, code_points)
    )
    assert (
        encode_texts(tree, pa.array([text, text])).to_pylist()
        == [expected_ids(text)] * 2
    )


@settings(max_examples=150)
@given(
    st.lists(st.text("ab", min_size=2, max_size=6), unique=True, max_size=25),
    st.text("ab", max_size=80),
)
def test_any_merge_order_matches_tiktoken(merges, text):
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(merges)
    }
    assert encode_texts(MergeTree(ranks), pa.array([text])).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_cascading_merges_in_long_runs_match_tiktoken(seed):
    rng = random.Random(seed)
    merges = ["a" * length for length in rng.sample(range(2, 12), 8)] + ["ab", "abab"]
    ranks = SINGLE_BYTE_RANKS | {
        token.encode(): 256 + i for i, token in enumerate(merges)
    }
    text = "b" + "a" * rng.randrange(2000) + "ab" * rng.randrange(1000)
    assert encode_texts(MergeTree(ranks), pa.array([text])).to_pylist() == [
        make_tiktoken_encoder(ranks)(text)
    ]


def test_edge_cases_round_trip_without_shuffle(spark, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        "x",
        "<|endoftext|>",
        "a" * 20_001,
        " " * 5000,
        "théorie" * 3000,
        "many words " * 100_000,
    ]
    bpe = ByteBpe.from_file(spark)
    docs = with_conflicting_columns(
        create_docs_df(spark, [(None, text) for text in texts]), "token_ids", "decoded"
    )
    result = bpe.decode(bpe.encode(docs)).select("token_ids", "decoded", "row")
    assert rows(result) == [
        (expected_ids(text or ""), (text or "").encode(), "mine") for text in texts
    ]
    assert "Exchange" not in physical_plan(result)


def test_invalid_utf8_is_encoded_as_replacement_character(spark):
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert (
        ByteBpe(spark, SINGLE_BYTE_RANKS)
        .encode(docs, decode_again=True)
        .first()
        .decoded
        == "a�b".encode()
    )


def test_invalid_token_ids_decode_to_null(spark):
    ids = create_df(
        spark,
        "token_ids array<int>",
        [(None,), ([],), ([97, 256],), ([-1],), ([None],), ([104, 105],)],
    )
    decoded = [
        row[0]
        for row in rows(ByteBpe(spark, SINGLE_BYTE_RANKS).decode(ids).select("decoded"))
    ]
    assert decoded == [None, b"", None, None, None, b"hi"]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert not rows(ByteBpe(spark, SINGLE_BYTE_RANKS).encode(documents(spark, [])))
    with pytest.raises(ValueError):
        ByteBpe(spark, {b"a": 0})

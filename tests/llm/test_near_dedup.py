"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from newssift.llm import near_dedup, plans, plans_sql
from newssift.llm.minmax_hash import MinMaxHash, ShingleSets, find_similar_groups
from newssift.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_words,
    with_conflicting_columns,
    create_docs_df,
    words_of,
)
from tests.support import collect_multiset, rows


def brute_force_clusters(texts, shingle_words=5):
    shingles = [
        {
            tuple(words[pos : pos + shingle_words])
            for pos in range(max(len(words) - shingle_words + 1, 1))
            if words
        }
        for words in map(words_of, texts)
    ]
    labels = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= 80 * len(
            shingles[i] | shingles[j]
        ):
            low, high = sorted((labels[i], labels[j]))
            labels = [low if label == high else label for label in labels]
    return Counter(
        (doc_id, len(shingles[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    )


def make_near_duplicate_texts(seed):
    """Generate exact duplicates, borderline near duplicates, a transitive chain and texts that share a passage."""
    rng = random.Random(seed)
    base = random_words(rng, 100)
    passage = random_words(rng, 60)
    chain_words = random_words(rng, 400)

    def make_variant(n_edits):
        words = list(base)
        for pos, word in zip(rng.sample(range(100), n_edits), ["red", "green", "blue"]):
            words[pos] = word
        return words

    texts = [base] * 30 + [make_variant(rng.randrange(1, 4)) for _ in range(90)]
    texts += [chain_words[pos : pos + 80] for pos in range(0, 300, 7)]
    suffixes = [random_words(rng, rng.randrange(3, 40)) for _ in range(60)]
    texts += [passage + suffix for suffix in suffixes] + [
        passage + suffix + ["too"] for suffix in suffixes[:25]
    ]
    texts += [random_words(rng, 30) for _ in range(20)]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


def test_full_corpus_matches_sql(spark, data_dir, duck_with_documents):
    expected = Counter(
        duck_with_documents.sql(plans_sql.NEAR_DUPLICATE_GROUPS).fetchall()
    )
    assert collect_multiset(plans.near_duplicate_groups(spark, data_dir)) == expected


def test_complex_clusters_match_brute_force(spark):
    texts = make_near_duplicate_texts(0)
    assert collect_multiset(
        find_near_duplicates(documents(spark, texts))
    ) == brute_force_clusters(texts)


def test_multi_block_clusters_match_brute_force(spark, no_broadcasts):
    texts = make_near_duplicate_texts(1)
    assert collect_multiset(
        find_near_duplicates(
            documents(spark, texts), SimilarityConfig(block_bytes=8000)
        )
    ) == brute_force_clusters(texts)


def test_many_duplicates_and_shared_passage_take_linear_work(spark, monkeypatch):
    rng = random.Random(3)
    original_stars_in_tiles = near_dedup._stars_in_tiles
    tile_counts_by_pass = []
    passage = random_words(rng, 70)
    duplicate = random_words(rng, 90)
    originals = [passage + random_words(rng, 20) for _ in range(400)]
    texts = [
        " ".join(words)
        for words in [
            *originals,
            *(words + ["too"] for words in originals),
            *[duplicate] * 400,
        ]
    ]

    def spy_stars_in_tiles(tiled_df, config):
        tile_counts_by_pass.append(collect_multiset(tiled_df.select("leader", "tile")))
        return original_stars_in_tiles(tiled_df, config)

    monkeypatch.setattr(near_dedup, "_stars_in_tiles", spy_stars_in_tiles)
    result_df = find_near_duplicates(
        documents(spark, texts), SimilarityConfig(block_bytes=40_000)
    )
    assert sorted(rows(result_df.select("doc_id", "component_id"))) == list(
        enumerate([*range(400)] * 2 + [800] * 400)
    )
    *block_passes, all_pairs_pass = tile_counts_by_pass
    assert (
        all(max(tile_counts.values(), default=0) < 100 for tile_counts in block_passes)
        and not all_pairs_pass
    )


def test_handles_edge_case_texts_and_similarity_at_threshold(spark):
    rng = random.Random(2)
    long = random_words(rng, 200_000)
    short = random_words(rng, 14)
    sliced_texts = [
        " ".join(words)
        for words in (
            long,
            long[:170_000],
            long[:100_000],
            short,
            short[:12],
            short[5:],
        )
    ]
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A  b", "a b", "a b c", *sliced_texts]
    docs = with_conflicting_columns(
        documents(spark, texts), "leader", "kept", "component_id"
    )
    assert collect_multiset(
        find_near_duplicates(docs, SimilarityConfig(block_bytes=1 << 20))
    ) == brute_force_clusters(texts)


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = create_docs_df(
        spark,
        [
            (None, "a b"),
            (9, "a b"),
            (9, "c d"),
            (2, "c d"),
            *[(4, "a b"), (-1, "e")] * 2,
        ],
    )
    expected = {
        (None, None, True): 1,
        (4, 2, False): 2,
        (9, 2, False): 2,
        (2, 2, True): 1,
        (-1, -1, True): 2,
    }
    assert collect_multiset(find_near_duplicates(docs).drop("n_shingles")) == expected


def test_deduplication_preserves_schema_and_row_values(spark):
    docs = with_conflicting_columns(
        create_docs_df(
            spark, [(3, "A b"), (5, "a b"), (None, "a b"), (6, None), (7, None)]
        ),
        "kept",
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.dtypes == docs.dtypes
    assert collect_multiset(deduped_df.select("doc_id", "text")) == Counter(
        [(3, "A b"), (None, "a b"), (6, None), (7, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows(drop_near_duplicates(documents(spark, [])))


@pytest.mark.parametrize("seed", range(5))
def test_single_block_clusters_match_brute_force(seed):
    texts = make_near_duplicate_texts(seed)
    labels = list(range(len(texts)))
    for group in find_similar_groups(ShingleSets.of(pa.array(texts), 5), 80):
        for member in group:
            labels[member] = min(group)
    assert labels == [label for _, _, label, _ in sorted(brute_force_clusters(texts))]


@pytest.mark.parametrize("size", [5, 20, 500])
def test_signatures_are_unbiased_and_band_collision_rate_matches_theory(size):
    rng, hasher = random.Random(size), MinMaxHash()
    originals = [random_words(rng, size) for _ in range(1000)]
    prefixes = [words[: size * 4 // 5] for words in originals]
    left, right = (
        ShingleSets.of(pa.array(map(" ".join, word_lists)), 1)
        for word_lists in (originals, prefixes)
    )
    estimates = (hasher.signatures(left) == hasher.signatures(right)).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.005)
    assert estimates.var() < 0.7 * 0.8 * 0.2 / hasher.permutations

    shared_bands = hasher.band_keys(left) == hasher.band_keys(right)
    assert shared_bands.mean() == pytest.approx(0.8**hasher.band_rows, abs=0.01)
    assert np.all(shared_bands.any(axis=1)) and hasher.miss_chance(0.8) < 1e-6

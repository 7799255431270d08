"""Tests for source mixing: per-source targets, even interleaving and determinism."""

import bisect
import itertools
import math
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newssift.llm import plans
from newssift.llm.mixing import (
    SourceMixer,
    golden_ratio_stride,
    cyclic_weights,
    solve_words_per_weight,
)
from newssift.session import temporary_settings
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_multiset, create_df, physical_plan, rows

SOURCE_DOC_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS = {"a": 1, "b": 3, None: 2}


def expected_capped_targets(sizes, weights):
    """Compute targets by capping sources at three epochs and redistributing the excess until none exceeds its cap."""
    capped = set()
    while True:
        remaining = sum(sizes) - sum(3 * sizes[i] for i in capped)
        uncapped_weight = sum(
            weight for i, weight in enumerate(weights) if i not in capped
        )
        targets = [
            3 * size if i in capped else remaining * weights[i] / uncapped_weight
            for i, size in enumerate(sizes)
        ]
        if not (
            over_cap := {i for i, size in enumerate(sizes) if targets[i] > 3 * size}
        ):
            return targets
        capped |= over_cap


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    sources = rng.choices(["a", "b", None, "unwanted"], [10, 3, 1, 1], k=600)
    return create_df(
        spark,
        SOURCE_DOC_SCHEMA,
        [(i, source, "w " * rng.randrange(30)) for i, source in enumerate(sources)],
    )


def test_full_corpus_meets_source_targets(spark, data_dir, corpus):
    actual = collect_by_doc_id(plans.source_mix(spark, data_dir))
    sizes = Counter()
    sampled_words = Counter()
    assert actual.keys() == corpus.keys()
    for doc_id, row in actual.items():
        assert (
            row["size"] == len(words_of(corpus[doc_id]["text"]))
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        sizes[row["source"]] += row["size"]
        sampled_words[row["source"]] += row["taken"]
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = [(5, 2, 1)[i % 3] for i in range(len(names))]
    targets = dict(
        zip(names, expected_capped_targets([sizes[name] for name in names], weights))
    )
    for row in actual.values():
        assert (row["source_size"], row["target"]) == (
            sizes[row["source"]],
            pytest.approx(targets[row["source"]]),
        )
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


@settings(max_examples=200)
@given(st.lists(st.tuples(st.integers(0, 1000), st.integers(1, 50)), max_size=8))
def test_targets_match_iterative_redistribution(sources):
    sizes = [size for size, _ in sources]
    weights = [weight for _, weight in sources]

    def split_at_rate(rate):
        capped_words = sum(
            3 * size for size, weight in sources if 3 * size <= rate * weight
        )
        return capped_words, sum(
            weight for size, weight in sources if 3 * size > rate * weight
        )

    rate = solve_words_per_weight(sum(sizes), split_at_rate)
    assert [min(rate * weight, 3 * size) for size, weight in sources] == pytest.approx(
        expected_capped_targets(sizes, weights)
    )


def test_schedules_many_sources_by_stride_without_collecting_them(
    spark, no_broadcasts, monkeypatch
):
    rng = random.Random(2)
    names = [*sorted(f"{rng.choice('Zaé～😀')}{i}" for i in range(3000)), None]
    sizes = [rng.randrange(60) ** 2 // 50 for _ in names[1:]] + [200_000]
    docs = create_df(
        spark,
        SOURCE_DOC_SCHEMA,
        [(i, name, "w " * size) for i, (name, size) in enumerate(zip(names, sizes))],
    )
    original_collect = type(docs).collect
    collected = []
    with monkeypatch.context() as patch:
        patch.setattr(
            type(docs),
            "collect",
            lambda df: collected.append(original_collect(df)) or collected[-1],
        )
        mixer = SourceMixer(docs, cyclic_weights(5, 2, 1), block_words=2)
        usage, schedule = mixer.usage(), mixer.schedule()
    assert max(map(len, collected)) <= 8 and not re.search(
        "Python|Arrow", physical_plan(usage)
    )

    targets = expected_capped_targets(
        sizes, [(5, 2, 1)[i % 3] for i in range(len(names))]
    )
    _, actual_targets, sampled_words = zip(
        *sorted(rows(usage.select("doc_id", "target", "taken")))
    )
    assert list(actual_targets) == pytest.approx(targets) and list(
        sampled_words
    ) == pytest.approx(targets, abs=0.5)

    bounds = list(
        itertools.accumulate(math.ceil(n_words / 2) for n_words in sampled_words)
    )
    n_slots = bounds[-1]
    stride = golden_ratio_stride(bounds[-1])
    expected = [
        (slot, bisect.bisect(bounds, slot * stride % n_slots))
        for slot in range(n_slots)
    ]
    assert sorted(rows(schedule.select("slot", "source_index"))) == expected


def test_rejects_negative_weight(docs):
    with pytest.raises(ValueError, match="negative"):
        SourceMixer(docs, {"a": 1, "b": -1})


def test_every_schedule_prefix_matches_source_proportions(docs):
    schedule = sorted(
        rows(SourceMixer(docs, WEIGHTS, max_epochs=100, block_words=1).schedule())
    )
    block_counts = Counter()
    proportions = {0: 1 / 6, 1: 3 / 6, 3: 2 / 6}
    for i, (slot, source, block) in enumerate(schedule):
        assert (slot, block) == (i, block_counts[source]) and abs(
            block - i * proportions[source]
        ) < 4
        block_counts[source] += 1


def test_spans_fill_slots_without_overlap(spark):
    rng = random.Random(1)
    docs = create_df(
        spark,
        SOURCE_DOC_SCHEMA,
        [(i, "ab"[i % 2], "w " * rng.randrange(1, 4000)) for i in range(150)],
    )
    mixer = SourceMixer(docs, cyclic_weights(2, 1))
    slot_sizes, words_read = Counter(), Counter()
    for slot, offset, doc_id, _, epoch, first_word, n_words in sorted(
        rows(mixer.spans())
    ):
        assert (offset, first_word) == (slot_sizes[slot], words_read[doc_id, epoch])
        slot_sizes[slot] += n_words
        words_read[doc_id, epoch] += n_words
    _, _, *non_final_slot_sizes = sorted(slot_sizes.values())
    assert set(non_final_slot_sizes) == {1024} and max(slot_sizes) + 1 == len(
        slot_sizes
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs, no_broadcasts):
    baseline = collect_multiset(SourceMixer(docs, WEIGHTS).usage())
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_multiset(SourceMixer(docs.repartition(5), WEIGHTS).usage())
            == baseline
        )
    assert collect_multiset(SourceMixer(docs, WEIGHTS, seed=1).usage()) != baseline


def test_document_repeat_counts_match_usage(docs):
    mixer = SourceMixer(
        with_conflicting_columns(docs, "copies", "target", "epoch"), WEIGHTS
    )
    usage = mixer.usage().collect()
    expected = Counter(
        {
            (row.doc_id, "mine"): int(row.taken / row.size + 0.5)
            for row in usage
            if row.size
        }
    )
    assert (
        collect_multiset(mixer.documents().select("doc_id", "copies")) == +expected
        and max(expected.values()) == 3
    )
    assert not any(row.taken for row in usage if row.source == "unwanted")


def test_handles_edge_case_rows(spark):
    input_rows = [
        *((i, "a", text) for i, text in enumerate(EDGE_CASE_TEXTS)),
        (20, "a", "w " * 300_000),
        (21, "empty", None),
    ]
    input_rows += [
        (None, None, "one two"),
        (22, None, "one two"),
        (22, None, "one two"),
    ]
    actual = collect_by_doc_id(
        SourceMixer(
            create_df(spark, SOURCE_DOC_SCHEMA, input_rows), cyclic_weights(1)
        ).usage()
    )
    assert [actual[doc_id]["size"] for doc_id in (0, 1, 2, 20, None, 22)] == [
        0,
        0,
        0,
        300_000,
        2,
        4,
    ]
    assert (actual[21]["target"], actual[22]["target"]) == (0, 18) and actual[20][
        "taken"
    ] > 299_000
    assert (actual[None]["taken"], actual[22]["taken"]) == (6, 12)


def test_empty_input_returns_no_rows(spark):
    mixer = SourceMixer(create_df(spark, SOURCE_DOC_SCHEMA, []), cyclic_weights(1))
    assert not rows(mixer.usage()) and not rows(mixer.documents())

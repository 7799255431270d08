"""Tests for the license scanner against a brute-force comparison of every block with every template."""

import random
import re
from collections import Counter

import pytest

from newssift.llm import plans
from newssift.llm.license_scan import TEMPLATES, LicenseScanner, Template
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    ascii_lower,
    with_conflicting_columns,
    create_docs_df,
)
from tests.support import collect_multiset, rows


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def find_matching_blocks(text, templates, percent=80):
    words = tokenize_words(text)
    word_sets = [set(tokenize_words(template.text)) for template in templates]
    for start in range(0, len(words), 32):
        for template_index, word_set in enumerate(word_sets):
            if 100 * (
                overlap := len(word_set.intersection(words[start : start + 64]))
            ) >= percent * len(word_set):
                yield start, template_index, round(overlap / len(word_set), 9)


def report(text):
    words = tokenize_words(text)
    blocks = list(find_matching_blocks(text, TEMPLATES))
    phrases = [
        (template.label, tokenize_words(template.text))
        for template in TEMPLATES
        if template.key_phrase
    ]
    matches = [
        (i, label)
        for label, phrase in phrases
        for i in range(len(words))
        if words[i : i + len(phrase)] == phrase
    ]
    return {
        "n_words": len(words),
        "n_base": len(matches),
        "first_word": min((pos for pos, _ in matches), default=None),
        "last_word": max((pos for pos, _ in matches), default=None),
        "base_labels": ",".join(sorted({label for _, label in matches})),
        "labels": ",".join(
            sorted({TEMPLATES[template_index].label for _, template_index, _ in blocks})
        ),
        "score": pytest.approx(
            max((containment for *_, containment in blocks), default=0)
        ),
    }


def test_full_corpus_matches_brute_force_search(spark, data_dir, corpus):
    expected = {
        doc_id: {"doc_id": doc_id, **report(row["text"])}
        for doc_id, row in corpus.items()
    }
    assert collect_by_doc_id(plans.license_report(spark, data_dir)) == expected


def test_phrases_match_exactly_once_at_any_offset(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        *("x " * offset + "Under_the MIT-License" for offset in range(26, 68)),
    ]
    texts += [
        "cc by nc " * 100,
        "cc by x nc",
        "cc by",
        "nc",
        "under the mit license",
        "the GNU General Public License",
    ]
    texts += ["the " * 300_000 + "Apache License, Version 2.0"]
    texts += [
        "Permission is granted, free of charge, to any person obtaining a copy of it"
    ]
    with_conflicting_columns(documents(spark, texts), "blocks", "labels").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = {
        doc_id: {"doc_id": doc_id, **report(text)} for doc_id, text in enumerate(texts)
    }
    assert collect_by_doc_id(plans.license_report(spark, str(tmp_path))) == expected


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_candidate_filters_keep_all_matching_blocks(spark, percent):
    rng = random.Random(percent)

    def make_text(length):
        return " ".join(f"w{int(rng.expovariate(1 / 25))}" for _ in range(length))

    templates = [Template(f"t{i}", make_text(rng.randrange(1, 30))) for i in range(40)]
    texts = [make_text(rng.randrange(200)) for _ in range(100)]
    expected = [
        (i, *hit)
        for i, text in enumerate(texts)
        for hit in find_matching_blocks(text, templates, percent)
    ]
    blocks = LicenseScanner(documents(spark, texts), templates, percent).blocks()
    assert expected and collect_multiset(
        blocks.select("doc_id", "start", "template", "containment")
    ) == Counter(expected)


def test_reports_null_ids_and_duplicate_rows_separately(spark):
    scanner = LicenseScanner(
        create_docs_df(
            spark, [(None, "cc by nc"), (1, "cc by nc"), (1, "cc by nc"), (1, "other")]
        )
    )
    assert collect_multiset(scanner.documents().select("doc_id", "n_phrases")) == {
        (None, 1): 1,
        (1, 1): 2,
        (1, 0): 1,
    }


def test_accepts_empty_input_and_rejects_empty_template(spark):
    assert not rows(LicenseScanner(documents(spark, [])).documents())
    with pytest.raises(ValueError):
        LicenseScanner(documents(spark, []), [Template("none", "...")])

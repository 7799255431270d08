"""Classify URLs with rules, falling back to gradient-boosted trees on URL features when no rule matches.

The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters lowercased. The path
follows it up to ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import with_columns_no_pushdown
from newssift.llm.boosting import BoostingParams, BoostedTreesModel
from newssift.llm.columns import ascii_lower, text_or_empty, row_struct
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_BINS_PER_DOUBLING = 8
_BINS_PER_UNIT = 32
# Pseudocount for smoothing an affix's block rate: this many extra URLs, half of them blocked.
_PRIOR_URLS = 4


@dataclass(frozen=True)
class Rule:
    """An allow or block rule that matches a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


def apply_rules(urls: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, and the longest matching ``rule`` with its ``verdict``.

    The last two are null if no rule matches. Ties go to the first rule. Existing columns with these names are replaced.
    """
    host, path = (
        F.regexp_extract(text_or_empty("url"), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    parsed = urls.withColumns({"host": ascii_lower(host), "path": path})
    matched = F.when(F.lit(False), F.lit(None).cast("array<string>"))
    for rule in sorted(rules, key=lambda rule: -len(str(rule))):
        host_matches = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        matched = matched.when(
            host_matches & F.col("path").startswith(rule.path),
            F.lit([str(rule), rule.verdict]),
        )
    return parsed.withColumns({"rule": matched[0], "verdict": matched[1]})


@dataclass(frozen=True)
class UrlFilter:
    """A trained URL filter: a table of label counts per affix type, and the boosted trees model."""

    affix_counts: Mapping[str, DataFrame]
    forest: BoostedTreesModel

    @classmethod
    def train(
        cls, labelled: DataFrame, params: BoostingParams = BoostingParams()
    ) -> UrlFilter:
        """Train on the ``url`` of every row with a non-null ``verdict``. Rows are not deduplicated.

        Affixes use out-of-fold target encoding: URLs are split into two folds, each encoded with the other's
        statistics. This avoids target leakage, so the trees learn how reliable the statistics are for unseen URLs.
        """
        train_df = labelled.filter(F.isnotnull("verdict")).select(
            "url", (F.col("verdict") == BLOCK).alias("blocked")
        )
        examples = _with_features(apply_rules(train_df, [])).withColumn(
            "first_half", F.xxhash64("url") < 0
        )
        examples = materialize(
            examples.select("blocked", "first_half", *_lexical_features(), *_affixes()),
            "urls",
        )

        in_first_fold = F.col("first_half")
        blocked = F.col("blocked")
        count_exprs = [
            F.struct(
                F.count_if(in_fold).alias("urls"),
                F.count_if(in_fold & blocked).alias("blocked"),
            ).alias(name)
            for name, in_fold in {
                "first": in_first_fold,
                "second": ~in_first_fold,
            }.items()
        ]
        affix_counts = {
            affix: materialize(examples.groupBy(affix).agg(*count_exprs), affix)
            for affix in _affixes()
        }
        out_of_fold = F.when(in_first_fold, F.col("second")).otherwise(F.col("first"))
        features = _with_block_rates(
            examples, affix_counts, out_of_fold["blocked"], out_of_fold["urls"]
        )
        return cls(
            affix_counts,
            BoostedTreesModel.fit(
                features, [*_lexical_features(), *affix_counts], "blocked", params
            ),
        )

    def judge(
        self, urls: DataFrame, rules: Sequence[Rule] = (), threshold: float = 0.5
    ) -> DataFrame:
        """Add or replace the ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` columns.

        A matching rule takes precedence. Otherwise a URL is blocked if its predicted probability exceeds the threshold,
        so a filter trained on no data allows everything. A null URL is treated as empty. URLs are not truncated, and
        each row is scored independently, including duplicates.
        """
        features = _with_features(apply_rules(urls.select("url", row_struct()), rules))
        total_counts = (
            F.col("first")[name] + F.col("second")[name] for name in ("blocked", "urls")
        )
        scored = _with_block_rates(features, self.affix_counts, *total_counts)
        scored = scored.withColumn("block_score", self.forest.probability())
        verdict = F.coalesce(
            "verdict", F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        )

        added_cols = ["host", "path", "rule", "verdict", "block_score"]
        passthrough_cols = [
            F.col("row")[name].alias(name)
            for name in urls.columns
            if name.lower() not in added_cols
        ]
        return scored.withColumn("verdict", verdict).select(
            *passthrough_cols, *added_cols
        )


def character_entropy(text: Column) -> Column:
    """Return the Shannon entropy of a text in bits per character, or 0 for an empty text."""
    length = F.length(text)
    characters = F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)."), 0))
    probs = F.transform(
        characters,
        lambda character: 1 - F.length(F.replace(text, character, F.lit(""))) / length,
    )
    return F.aggregate(
        probs, F.lit(0.0), lambda acc, p: acc - F.coalesce(p * F.log2(p), F.lit(0.0))
    )


def _lexical_features() -> dict[str, Column]:
    """Return the lexical features of a parsed URL, each discretized into at most a few hundred bins."""
    url = text_or_empty("url")
    query = F.regexp_extract(url, r"^[^?#]*\?([^#]*)", 1)
    counts = {
        "length": F.length(url),
        "host_length": F.length("host"),
        "host_labels": F.regexp_count("host", F.lit("[^.]+")),
        "host_hyphens": F.regexp_count("host", F.lit("-")),
        "depth": F.regexp_count("path", F.lit("[^/]+")),
        "parameters": F.regexp_count(query, F.lit("[^&]+")),
    }
    bins = {
        name: F.log2(count + 1) * _BINS_PER_DOUBLING for name, count in counts.items()
    }
    bins["digit_ratio"] = (
        F.regexp_count(url, F.lit("[0-9]"))
        / F.greatest(F.length(url), F.lit(1))
        * _BINS_PER_UNIT
    )
    bins["entropy"] = character_entropy(url) * _BINS_PER_DOUBLING
    return {name: value.cast("int") for name, value in bins.items()}


def _affixes() -> dict[str, Column]:
    """Return the components of a parsed URL whose block rates are used as features."""
    return {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.regexp_extract("path", r"\.([A-Za-z0-9]{1,8})\z", 1),
        "first_folder": F.regexp_extract("path", r"^/([^/]*)/", 1),
    }


def _with_features(parsed: DataFrame) -> DataFrame:
    return with_columns_no_pushdown(parsed, **_lexical_features(), **_affixes())


def _with_block_rates(
    df: DataFrame,
    affix_counts: Mapping[str, DataFrame],
    blocked_count: Column,
    url_count: Column,
) -> DataFrame:
    """Replace each affix column with its smoothed, binned block rate."""
    rate = F.coalesce(
        (blocked_count + _PRIOR_URLS / 2) / (url_count + _PRIOR_URLS), F.lit(0.5)
    )
    for affix, counts in affix_counts.items():
        joined = skew_aware_join(df, counts, [affix], "left")
        df = joined.withColumn(affix, (rate * _BINS_PER_UNIT).cast("int")).drop(
            "first", "second"
        )
    return df

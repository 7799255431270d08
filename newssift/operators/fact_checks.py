"""Match articles to the fact-checks that quote their titles."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newssift.functions.binding import with_columns_no_pushdown
from newssift.functions.dates import is_within_duration, period_number, seconds_between
from newssift.functions.text import digest, distinct_words
from newssift.operators.dating import with_publish_time
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

MIN_CLAIM_WORDS = 5
MAX_FACT_CHECK_DELAY = timedelta(hours=168)

# Up to this word count, enumerating a check's word pairs is cheaper than expanding it by the claims' blocking keys.
_SHORT_CHECK_WORDS = 32


def match_fact_checks(articles: DataFrame, outlets: DataFrame) -> DataFrame:
    """Match each claim to every fact-check that contains all its words and was published up to a week later.

    Articles from listed fact-checkers are checks, and those from other listed outlets are claims. Titles are
    deduplicated by word set and week before comparison. A claim's two rarest words are its blocking key, so it is
    compared only with checks that contain both.
    """
    titles = materialize(_tokenize_titles(articles, outlets), "titles")
    claims = titles.filter(~F.col("is_check"))
    # A check can match claims from the same week or the previous week.
    checks = titles.filter("is_check").withColumn(
        "week", F.explode(F.array("week", F.col("week") - 1))
    )
    word_set_matches = materialize(
        _join_on_word_containment(
            _get_distinct_word_sets(claims), _get_distinct_word_sets(checks)
        ),
        "quotes",
    )

    def select_prefixed(df: DataFrame, prefix: str) -> DataFrame:
        col_names = ("wording", "source", "title", "time", "flagged")
        return df.select(
            "week", *(F.col(name).alias(f"{prefix}_{name}") for name in col_names)
        )

    matched_checks = materialize(
        skew_aware_join(
            select_prefixed(checks, "check"),
            word_set_matches,
            ["week", "check_wording"],
        ),
        "answers",
    )
    pairs = skew_aware_join(
        select_prefixed(claims, "claim"), matched_checks, ["week", "claim_wording"]
    )
    within_max_delay = (
        F.col("check_time") >= F.col("claim_time")
    ) & is_within_duration("claim_time", "check_time", MAX_FACT_CHECK_DELAY)
    return pairs.filter(within_max_delay).select(
        "claim_source",
        "claim_title",
        "check_source",
        "check_title",
        "claim_time",
        "check_time",
        "claim_flagged",
    )


def evaluate_model_on_fact_checks(matches: DataFrame) -> DataFrame:
    """Compute, per source, how many fact-checked claims the model flagged and the mean delay to the first check."""
    claims = matches.groupBy("claim_source", "claim_title", "claim_flagged").agg(
        F.min(seconds_between("claim_time", "check_time")).alias("delay")
    )
    return claims.groupBy(F.col("claim_source").alias("source")).agg(
        F.count("*").alias("checked_claims"),
        F.count_if("claim_flagged").alias("flagged_claims"),
        (F.count_if("claim_flagged") / F.count("*")).alias("flagged_share"),
        (F.avg("delay") / 3600).alias("mean_hours_to_check"),
    )


def _tokenize_titles(articles: DataFrame, outlets: DataFrame) -> DataFrame:
    titles = (
        with_publish_time(articles)
        .groupBy("source", "title")
        .agg(
            F.min("published_at").alias("time"),
            F.coalesce(F.bool_or("is_fake"), F.lit(False)).alias("flagged"),
        )
    )
    outlet_roles = outlets.select(
        "source", (F.col("category") == "factcheck").alias("is_check")
    )
    outlet_titles = skew_aware_join(
        titles.filter(F.isnotnull("time")), outlet_roles, ["source"]
    )
    tokenized = with_columns_no_pushdown(
        outlet_titles, words=F.sort_array(distinct_words("title"))
    ).filter(F.size("words") >= MIN_CLAIM_WORDS)
    word_set_hash = digest(F.array_join("words", " "))
    return tokenized.withColumns(
        {"wording": word_set_hash, "week": period_number("time", MAX_FACT_CHECK_DELAY)}
    )


def _get_distinct_word_sets(titles: DataFrame) -> DataFrame:
    return titles.select("week", "wording", "words").distinct()


def _join_on_word_containment(claims: DataFrame, checks: DataFrame) -> DataFrame:
    """Return same-week pairs of word set hashes where the claim's words are a subset of the check's."""
    checks = materialize(checks, "checks")
    keyed_claims = materialize(_with_rarest_words(claims, checks), "claims")
    renamed_claims = keyed_claims.withColumnsRenamed(
        {"wording": "claim_wording", "words": "claim_words"}
    )
    candidates = skew_aware_join(
        renamed_claims,
        materialize(_get_candidate_word_pairs(checks, keyed_claims), "offers"),
        ["week", "rarest", "second"],
    )
    missing_words = F.array_except("claim_words", "words")
    matches = skew_aware_join(candidates, checks, ["week", "wording"]).filter(
        F.size(missing_words) == 0
    )
    return matches.select(
        "week", "claim_wording", F.col("wording").alias("check_wording")
    )


def _get_candidate_word_pairs(checks: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the (``rarest``, ``second``) word pairs in each check that match some claim's blocking key."""
    key_cols = ["week", "rarest", "second"]
    claim_keys = claims.select(*key_cols).distinct()
    is_short = F.size("words") <= _SHORT_CHECK_WORDS
    short_check_words = checks.filter(is_short).withColumn("rarest", F.explode("words"))
    rarest_word_matches = skew_aware_join(
        short_check_words,
        claim_keys.select("week", "rarest").distinct(),
        ["week", "rarest"],
        "semi",
    )
    short_candidates = rarest_word_matches.select(
        "week", "wording", "rarest", F.explode("words").alias("second")
    )
    short_check_pairs = skew_aware_join(short_candidates, claim_keys, key_cols, "semi")

    long_check_words = checks.filter(~is_short).select(
        "week", "wording", F.explode("words").alias("rarest")
    )
    long_candidates = skew_aware_join(long_check_words, claim_keys, ["week", "rarest"])
    long_check_pairs = long_candidates.join(
        long_check_words.withColumnRenamed("rarest", "second"),
        ["week", "wording", "second"],
        "semi",
    )
    return short_check_pairs.unionByName(long_check_pairs)


def _with_rarest_words(claims: DataFrame, checks: DataFrame) -> DataFrame:
    """Keep claims whose words all occur in that week's checks, and add the two words that are least frequent there."""
    word = F.explode("words").alias("word")
    frequencies = checks.select("week", word).groupBy("week", "word").count()
    claim_words = claims.select(
        "week", "wording", F.size("words").alias("length"), word
    )
    ranked = (
        skew_aware_join(claim_words, frequencies, ["week", "word"])
        .groupBy("week", "wording", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("count", "word")))["word"].alias(
                "words"
            )
        )
    )
    fully_matched = ranked.filter(F.size("words") == F.col("length")).drop("length")
    return fully_matched.withColumns(
        {"rarest": F.get("words", 0), "second": F.get("words", 1)}
    )

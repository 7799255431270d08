"""Compute market sector signals from the volume and sentiment of verified headlines, and backtest them against prices.

A *lexicon* is an analyst-maintained lookup table with a lowercase ``term``, its ``sector`` (nullable), and its
``direction``: 1 for positive news, -1 for negative news and 0 otherwise.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newssift.functions.dates import utc_date
from newssift.functions.text import distinct_words, normalize_title
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize


def compute_market_signals(
    verified: DataFrame,
    lexicon: DataFrame,
    baseline_days: int = 28,
    alert_level: float = 3.0,
) -> DataFrame:
    """Return one row per UTC day and sector with headlines, using ``title`` and ``published_at`` up to that day.

    ``tone`` is the share of positive minus the share of negative headlines, deduplicated per day. ``attention`` is the
    day's headline count divided by the daily mean of the preceding ``baseline_days``. ``signal`` is the z-score of the
    tone against the baseline. ``direction`` is ``up`` or ``down`` if its magnitude reaches ``alert_level``, else
    ``flat``. Attention and signal are null without a baseline. The default level is reached by chance on 1 day in 370.
    """
    titles = verified.select(
        utc_date("published_at").alias("signal_day"),
        normalize_title("title").alias("title"),
    )
    daily_counts = (
        score_sector_sentiment(titles.distinct(), lexicon)
        .groupBy("signal_day", "sector")
        .agg(
            F.count("*").alias("headlines"),
            F.count_if(F.col("lean") > 0).alias("rising"),
            F.count_if(F.col("lean") < 0).alias("falling"),
        )
    )
    # Window partitions stay small: each sector has one row per day at this point.
    baseline_window = (
        Window.partitionBy("sector")
        .orderBy(F.unix_date("signal_day"))
        .rangeBetween(-baseline_days, -1)
    )
    count = F.col("headlines")
    net = F.col("rising") - F.col("falling")
    non_neutral = F.col("rising") + F.col("falling")
    baseline_count = F.sum(count).over(baseline_window)
    baseline_tone = F.sum(net).over(baseline_window) / baseline_count
    # Smooth with one positive and one negative headline so that a short, uniform baseline has non-zero variance.
    n = baseline_count + 2
    variance = (F.sum(non_neutral).over(baseline_window) + 2) / n - F.pow(
        F.sum(net).over(baseline_window) / n, 2
    )
    observed_days = F.datediff("signal_day", F.min("signal_day").over(baseline_window))
    signals = daily_counts.withColumns(
        {
            "tone": net / count,
            "attention": count * observed_days / baseline_count,
            "signal": (net / count - baseline_tone)
            / F.sqrt(variance * (1 / count + 1 / baseline_count)),
        }
    )
    direction = F.when(F.col("signal") >= alert_level, "up").when(
        F.col("signal") <= -alert_level, "down"
    )
    return signals.withColumn("direction", direction.otherwise("flat"))


def score_sector_sentiment(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return each distinct row once per ``sector`` its ``title`` mentions, with sentiment ``lean`` of 1, 0 or -1."""
    matches = skew_aware_join(
        articles.withColumn("term", F.explode(distinct_words("title"))),
        lexicon,
        ["term"],
    )
    sentiment = F.signum(F.sum("direction")).cast("int").alias("lean")
    scored = matches.groupBy(*articles.columns).agg(
        F.collect_set("sector").alias("sector"), sentiment
    )
    return scored.withColumn("sector", F.explode("sector"))


def backtest(
    verified: DataFrame, lexicon: DataFrame, prices: DataFrame, max_lag: int = 3
) -> DataFrame:
    """Measure how well a session's news predicts the return ``lag_sessions`` later, per priced sector and lag.

    A session's signal is the total sentiment of the articles published since the previous close. ``pairs`` counts
    signals with a return at that lag, ``calls`` the non-zero ones, and ``hits`` the calls that match the return's sign.
    ``correlation`` is Pearson's r over all pairs, or null if undefined. Closes without a positive price are ignored.
    """
    window = Window.partitionBy("sector").orderBy("closed_at")
    closes = prices.filter(F.col("close_cents") > 0).dropDuplicates(
        ["sector", "closed_at"]
    )
    previous_close = {
        "opened_at": F.lag("closed_at").over(window),
        "last_cents": F.lag("close_cents").over(window),
    }
    sessions = materialize(
        closes.withColumns(previous_close).filter(F.isnotnull("opened_at")), "sessions"
    )

    # Bin the range join by day so that articles only join to sessions overlapping their publish date.
    session_days = sessions.withColumn(
        "day", F.explode(F.sequence(utc_date("opened_at"), utc_date("closed_at")))
    )
    sentiments = score_sector_sentiment(verified, lexicon).withColumn(
        "day", utc_date("published_at")
    )
    news = skew_aware_join(sentiments, session_days, ["sector", "day"])
    in_session = (F.col("published_at") > F.col("opened_at")) & (
        F.col("published_at") <= F.col("closed_at")
    )
    signals = (
        news.filter(in_session)
        .groupBy("sector", "closed_at")
        .agg(F.sum("lean").alias("signal"))
    )

    lags = range(max_lag + 1)
    signal = F.coalesce("signal", F.lit(0))
    fwd_return = F.col("move")
    fwd_returns = F.array(
        *(
            F.lead(F.col("close_cents") / F.col("last_cents") - 1, lag).over(window)
            for lag in lags
        )
    )
    series = sessions.join(signals, ["sector", "closed_at"], "left").withColumn(
        "moves", fwd_returns
    )
    paired = series.select(
        "*", F.posexplode("moves").alias("lag_sessions", "move")
    ).filter(fwd_return.isNotNull())
    metrics = paired.groupBy("sector", "lag_sessions").agg(
        F.count("*").alias("pairs"),
        F.count_if(signal != 0).alias("calls"),
        F.count_if(signal * fwd_return > 0).alias("hits"),
        F.try_divide(
            F.covar_pop(signal, fwd_return),
            F.stddev_pop(signal) * F.stddev_pop(fwd_return),
        ).alias("correlation"),
    )
    sector_lags = (
        prices.select("sector")
        .distinct()
        .withColumn("lag_sessions", F.explode(F.lit(list(lags))))
    )
    return sector_lags.join(metrics, sector_lags.columns, "left").fillna(
        0, ["pairs", "calls", "hits"]
    )

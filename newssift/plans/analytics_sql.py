"""DuckDB reference SQL for the analytics plans, assuming their default arguments."""

from newssift.functions.written_dates import ENGLISH_MONTHS, FRENCH_MONTHS
from newssift.plans.common_sql import (
    HEADLINE,
    MESSAGES,
    MODEL_INPUT,
    PUBLISHED_ARTICLES,
    utc,
    words,
)

_HEADLINES = f"(SELECT *, {HEADLINE} AS headline FROM {PUBLISHED_ARTICLES} WHERE length(headline) >= 20)"

ARTICLE_LOOKUP = """
SELECT * FROM news_articles
WHERE publish_date >= '2025-02-01' AND publish_date < '2025-03-01' AND source = 'Agence Azhebmere' AND NOT is_fake
"""

VERDICT_CUBE = f"""
SELECT grouping(source) = 1 AS all_sources, grouping(publish_month) = 1 AS all_months, source, publish_month,
       count(*) AS records, count(*) FILTER (is_fake) AS fake_records, count(*) FILTER (NOT is_fake) AS real_records,
       count(*) FILTER (is_fake IS NULL) AS unscored_records, avg(is_fake::INT) AS fake_share
FROM (SELECT *, strftime(published_at, '%Y-%m') AS publish_month FROM {PUBLISHED_ARTICLES})
GROUP BY CUBE (source, publish_month) HAVING count(*) > 0
"""

DAILY_FAKE_TREND = f"""
WITH articles AS (
    SELECT published_at::DATE AS publish_day, source, title, bool_or(is_fake) AS fake
    FROM {PUBLISHED_ARTICLES} WHERE is_fake IS NOT NULL AND published_at IS NOT NULL GROUP BY ALL),
days AS (SELECT publish_day, count(*) AS articles, count(*) FILTER (fake) AS fake_articles FROM articles GROUP BY ALL)
SELECT *, fake_articles / articles AS fake_share,
       sum(fake_articles) OVER week / sum(articles) OVER week AS fake_share_7d
FROM days WINDOW week AS (ORDER BY publish_day RANGE INTERVAL 6 DAY PRECEDING)
"""

SOURCE_RELIABILITY = """
WITH titles AS (
    SELECT source, title, bool_or(is_fake) AS fake FROM news_articles
    WHERE source <> '' AND is_fake IS NOT NULL GROUP BY ALL),
sources AS (
    SELECT source, category, count(*) AS articles, count(*) FILTER (fake) AS fake_articles
    FROM titles LEFT JOIN outlets USING (source) GROUP BY ALL HAVING count(*) > 10)
SELECT *, fake_articles / articles AS fake_share, (rank() OVER (ORDER BY fake_share))::INT AS reliability_rank
FROM sources
"""

MODEL_CHECK_ON_SATIRE = """
SELECT lang, count(*) FILTER (satire AND flagged) AS satire_flagged,
       count(*) FILTER (satire AND NOT flagged) AS satire_passed,
       count(*) FILTER (NOT satire AND flagged) AS press_flagged,
       count(*) FILTER (NOT satire AND NOT flagged) AS press_passed,
       avg(flagged::INT) FILTER (satire) AS satire_recall, avg(flagged::INT) FILTER (NOT satire) AS press_flag_rate
FROM (
    SELECT lang, category = 'satire' AS satire, source, title, summary, bool_or(is_fake) AS flagged
    FROM news_articles JOIN outlets USING (source)
    WHERE is_fake IS NOT NULL AND category IN ('satire', 'press') GROUP BY ALL)
GROUP BY lang
"""

_VERIFIED = f"""(
    SELECT source, title, min(published_at) AS published_at FROM {PUBLISHED_ARTICLES} JOIN outlets USING (source)
    WHERE category = 'press' AND title <> ''
    GROUP BY ALL HAVING count(*) FILTER (NOT is_fake) > 0 AND count(*) FILTER (is_fake) = 0
        AND min(published_at) <= TIMESTAMP '2025-04-01')"""

LATEST_VERIFIED_NEWS = f"""
SELECT source, (row_number() OVER (PARTITION BY source ORDER BY published_at DESC, title))::INT AS place,
       title, published_at
FROM {_VERIFIED} QUALIFY place <= 10
"""

MARKET_NEWS_SIGNAL = f"""
WITH leaning AS (
    SELECT signal_day, unnest(list_distinct(list(sector))) AS sector, sign(sum(direction)) AS lean
    FROM (SELECT DISTINCT published_at::DATE AS signal_day, {HEADLINE} AS headline, {words("headline")} AS words
          FROM {_VERIFIED})
    JOIN market_terms ON list_contains(words, term) GROUP BY signal_day, headline),
days AS (
    SELECT signal_day, sector, count(*) AS headlines, count(*) FILTER (lean > 0) AS rising,
           count(*) FILTER (lean < 0) AS falling, avg(lean) AS tone
    FROM leaning GROUP BY ALL),
baselines AS (
    SELECT days.signal_day, sector, count(*) AS usual, avg(lean) AS usual_tone,
           max(days.signal_day - past.signal_day) AS observed_days, list_var_pop(list(lean) || [1, -1]) AS spread
    FROM days JOIN leaning AS past USING (sector) WHERE days.signal_day - past.signal_day BETWEEN 1 AND 28 GROUP BY ALL)
SELECT days.*, headlines * observed_days / usual AS attention,
       (tone - usual_tone) / sqrt(spread / headlines + spread / usual) AS signal,
       CASE WHEN signal >= 3 THEN 'up' WHEN signal <= -3 THEN 'down' ELSE 'flat' END AS direction
FROM days LEFT JOIN baselines USING (signal_day, sector)
"""

MARKET_SIGNAL_BACKTEST = f"""
WITH scored AS (
    SELECT published_at, unnest(list_distinct(list(sector))) AS sector, sign(sum(direction)) AS score
    FROM (SELECT *, {words("title")} AS words FROM {_VERIFIED}) JOIN market_terms ON list_contains(words, term)
    GROUP BY source, title, published_at),
sessions AS (
    SELECT sector, closed_at, row_number() OVER days AS number, lag(closed_at) OVER days AS opened_at,
           close_cents / lag(close_cents) OVER days - 1 AS move
    FROM (SELECT DISTINCT sector, {utc("closed_at")} AS closed_at, close_cents FROM sector_prices WHERE close_cents > 0)
    WINDOW days AS (PARTITION BY sector ORDER BY closed_at)),
signals AS (
    SELECT sector, number, (
        SELECT coalesce(sum(score), 0) FROM scored
        WHERE scored.sector = sessions.sector AND published_at > opened_at AND published_at <= closed_at) AS signal
    FROM sessions WHERE number > 1),
paired AS (
    SELECT sector, later.number - signals.number AS lag, signal, move
    FROM signals JOIN sessions AS later USING (sector))
SELECT sector, lag::INT AS lag_sessions, count(move) AS pairs, count(*) FILTER (signal <> 0) AS calls,
       count(*) FILTER (signal <> 0 AND sign(signal) = sign(move)) AS hits,
       nullif(corr(signal, move), 'NaN') AS correlation
FROM (FROM (SELECT DISTINCT sector FROM sector_prices), range(4) AS lags (lag)) LEFT JOIN paired USING (sector, lag)
GROUP BY sector, lag
"""

CORROBORATED_HEADLINES = f"""
WITH carriers AS (
    SELECT headline, source, min(published_at) AS carried_at, bool_or(is_fake) AS flagged
    FROM {_HEADLINES} WHERE source <> '' AND published_at IS NOT NULL GROUP BY ALL),
firsts AS (
    SELECT headline, first(source ORDER BY carried_at, source) AS first_source, min(carried_at) AS first_published
    FROM carriers GROUP BY ALL HAVING count(*) > 1)
SELECT headline, first_source, first_published, count(*) AS sources,
       count(*) FILTER (carried_at <= first_published + INTERVAL 24 HOUR) AS sources_24h,
       count(*) FILTER (flagged) AS flagged_sources
FROM carriers JOIN firsts USING (headline) GROUP BY ALL
"""

FACT_CHECK_MATCHES = f"""
WITH titles AS MATERIALIZED (
    SELECT source, title, category, {words("title")} AS words, min(published_at) AS first_at,
           count(*) FILTER (is_fake) > 0 AS flagged
    FROM {PUBLISHED_ARTICLES} JOIN outlets USING (source) GROUP BY source, title, category)
SELECT claim.source AS claim_source, claim.title AS claim_title, answer.source AS check_source,
       answer.title AS check_title, claim.first_at AS claim_time, answer.first_at AS check_time,
       claim.flagged AS claim_flagged
FROM (FROM titles WHERE category <> 'factcheck' AND list_unique(words) >= 5) AS claim
JOIN (FROM titles WHERE category = 'factcheck') AS answer
  ON answer.first_at BETWEEN claim.first_at AND claim.first_at + INTERVAL 168 HOUR
WHERE list_has_all(answer.words, claim.words)
"""

MODEL_CHECK_ON_FACT_CHECKS = f"""
SELECT claim_source AS source, count(*) AS checked_claims, count(*) FILTER (claim_flagged) AS flagged_claims,
       avg(claim_flagged::INT) AS flagged_share, avg(delay) / 3600 AS mean_hours_to_check
FROM (SELECT claim_source, claim_title, claim_flagged, floor(epoch(min(check_time - claim_time))) AS delay
      FROM ({FACT_CHECK_MATCHES}) GROUP BY ALL)
GROUP BY claim_source
"""

HEADLINE_REVISIONS = f"""
WITH changes AS (
    SELECT *, title IS DISTINCT FROM lag(title) OVER (
        PARTITION BY source, publish_date, summary ORDER BY sent_at, message_id) AS changed
    FROM {MESSAGES} WHERE source <> '' AND title <> '' AND summary <> '' AND publish_date <> ''),
numbered AS (
    SELECT *, (count(*) FILTER (changed) OVER (
        PARTITION BY source, publish_date, summary ORDER BY sent_at, message_id))::INT AS version
    FROM changes)
SELECT source, publish_date, summary, version, title, min(sent_at) AS valid_from,
       lead(min(sent_at)) OVER (PARTITION BY source, publish_date, summary ORDER BY version) AS valid_to,
       count(*) AS sightings
FROM numbered GROUP BY source, publish_date, summary, version, title
QUALIFY count(*) OVER (PARTITION BY source, publish_date, summary) > 1
"""

_MONTH_NAMES = ENGLISH_MONTHS + FRENCH_MONTHS
_MONTH = f"({'|'.join(_MONTH_NAMES)})"
_DAY = r"(1er|\d\d?)"
EXTRACT_EVENT_DATES = rf"""
WITH found AS (
    SELECT DISTINCT source, title, summary, publish_date, published_at::DATE AS published, regexp_extract(
        lower(summary), '(?:^|[^\pL\p{{Nd}}])(?:{_DAY} {_MONTH}|{_MONTH} {_DAY},) (\d{{4}})(?:$|[^\pL\p{{Nd}}])',
        ['d1', 'm1', 'm2', 'd2', 'y']) AS p
    FROM {PUBLISHED_ARTICLES}),
dated AS (
    SELECT *, try_cast(nullif(p.y, '0000') || '-' || ((list_position({_MONTH_NAMES}, p.m1 || p.m2) - 1) % 12 + 1)
                       || '-' || replace(p.d1 || p.d2, 'er', '') AS DATE) AS written
    FROM found)
SELECT source, title, summary, publish_date, coalesce(written, published) AS event_day,
       CASE WHEN written NOT NULL THEN 'text' WHEN published NOT NULL THEN 'publish_date' ELSE 'none' END AS origin
FROM dated
"""

TRENDING_TERMS = f"""
WITH counts AS (
    SELECT publish_day, term, count(DISTINCT title) AS titles
    FROM (SELECT published_at::DATE AS publish_day, title, unnest({words("title")}) AS term
          FROM {PUBLISHED_ARTICLES} WHERE NOT is_fake AND published_at IS NOT NULL)
    GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(titles), 0)::BIGINT FROM counts AS past
               WHERE past.term = today.term AND today.publish_day - past.publish_day BETWEEN 1 AND 7) AS titles_before
    FROM counts AS today WHERE titles >= 2),
lifted AS (SELECT *, titles / (titles_before + 1) AS lift FROM compared)
SELECT publish_day, (row_number() OVER (PARTITION BY publish_day ORDER BY lift DESC, titles DESC, term))::INT AS place,
       term, titles, titles_before, lift
FROM lifted QUALIFY place <= 10
"""

STORY_CLUSTERS = f"""
WITH RECURSIVE carried AS MATERIALIZED (SELECT DISTINCT headline, source, summary FROM {_HEADLINES}),
links AS MATERIALIZED (
    SELECT DISTINCT a.headline, b.headline AS other FROM carried AS a JOIN carried AS b USING (summary)
    WHERE length(summary) >= 80),
reach (headline, reached) AS (
    SELECT headline, headline FROM carried
    UNION SELECT reach.headline, other FROM reach JOIN links ON links.headline = reached),
named AS (SELECT headline, min(reached) AS story FROM reach GROUP BY ALL),
stories AS (
    SELECT story, count(DISTINCT headline) AS story_headlines, count(DISTINCT source) AS story_sources
    FROM carried JOIN named USING (headline) GROUP BY ALL)
SELECT headline, story, story_headlines, story_sources FROM named JOIN stories USING (story)
"""

SOURCE_TRUST = f"""
WITH RECURSIVE links AS MATERIALIZED (
    SELECT DISTINCT headline, source, coalesce(1 - max(is_fake::INT) OVER (PARTITION BY headline), 0.5)::DOUBLE AS prior
    FROM {_HEADLINES} WHERE source <> ''),
steps (step, source, headlines, trust) AS (
    SELECT DISTINCT 0, source, 0::BIGINT, 0.5::DOUBLE FROM links
    UNION ALL
    SELECT step + 1, source, count(*), avg(credibility)
    FROM (SELECT step, source, prior / 2 + avg(trust) OVER (PARTITION BY headline) / 2 AS credibility
          FROM steps JOIN links USING (source) WHERE step < 10)
    GROUP BY step, source)
SELECT source, headlines, trust FROM steps WHERE step = 10
"""

FAKE_TERM_WEIGHTS = f"""
WITH examples AS (
    SELECT {MODEL_INPUT} AS text, bool_or(is_fake) AS fake FROM news_lake WHERE is_fake IS NOT NULL GROUP BY ALL),
counts AS (
    SELECT term, count(*) FILTER (fake) AS fake_examples, count(*) FILTER (NOT fake) AS real_examples
    FROM (SELECT fake, unnest(list_distinct({words("text")})) AS term FROM examples) GROUP BY ALL HAVING count(*) >= 5)
SELECT *, ((fake_examples + 1) / (SELECT count(*) + 2 FROM examples WHERE fake))
          / ((real_examples + 1) / (SELECT count(*) + 2 FROM examples WHERE NOT fake)) AS ratio
FROM counts
"""

"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Texts are compared after collapsing each run of ASCII whitespace to a single space. Null text is treated as empty.
Ids and hashes are shuffled for all documents, but text is shuffled only when its hash occurs more than once. Everything
runs in the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newssift.llm.columns import text_or_empty, row_struct
from newssift.llm.id_filter import IdFilter
from newssift.operators.skew import skew_aware_join
from newssift.sources.workspace import materialize

# Match any whitespace run except a single space, which is already normalized and by far the most common case.
_WHITESPACE_RUN_PATTERN = r"[\x09-\x0D\x20](?:[\x09-\x0D\x20]+|(?<!\x20))"


def exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the 32-byte ``content_sha256`` for each input row.

    ``keep_id`` is the smallest id in the duplicate group. Rows with a null id are counted, but kept only if all ids in
    their group are null. Repeated rows are each counted and get the same result. Other columns are ignored, and empty
    input produces empty output. Candidates are grouped by the first ``hash_bytes`` bytes of the SHA-256; this setting
    doesn't affect the results.
    """
    hashed_df = _hash_documents(docs)
    duplicate_filter = _build_duplicate_filter(hashed_df, hash_bytes)
    _, unique_df = duplicate_filter.split(hashed_df)
    singletons_df = unique_df.withColumns(
        {"keep_id": F.col("doc_id"), "group_size": F.lit(1).cast("bigint")}
    )

    candidates_df, _ = duplicate_filter.split(docs.select("doc_id", "text"))
    members_df = materialize(_with_content_hash(candidates_df).drop("text"), "copies")
    group_keys = ["content_sha256", "content"]
    groups_df = members_df.groupBy(*group_keys).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    resolved_df = skew_aware_join(
        members_df, materialize(groups_df, "groups"), group_keys, key_rows="group_size"
    ).drop("content")

    is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return singletons_df.unionByName(resolved_df).select(
        "doc_id", "keep_id", "group_size", is_kept, "content_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Deduplicate by text, keeping the row with the smallest id and leaving all its columns unchanged.

    A row with a null id is kept only if all ids in its group are null. Rows with the same id and text collapse to one.
    """
    duplicate_filter = _build_duplicate_filter(_hash_documents(docs), hash_bytes)
    candidates_df, unique_df = duplicate_filter.split(
        docs.select("doc_id", "text", row_struct())
    )
    sort_key = F.struct(F.isnull("doc_id"), "doc_id", F.xxhash64("text"))
    deduplicated_df = (
        _with_content_hash(candidates_df)
        .groupBy("content_sha256", "content")
        .agg(F.min_by("row", sort_key).alias("row"))
    )
    return unique_df.select("row.*").union(deduplicated_df.select("row.*"))


def _with_content_hash(docs: DataFrame) -> DataFrame:
    normalized_df = docs.withColumn("content", _normalized_content())
    return normalized_df.withColumn("content_sha256", F.unhex(F.sha2("content", 256)))


def _normalized_content() -> Column:
    return F.regexp_replace(text_or_empty(), _WHITESPACE_RUN_PATTERN, " ").cast(
        "binary"
    )


def _hash_documents(docs: DataFrame) -> DataFrame:
    return materialize(
        _with_content_hash(docs.select("doc_id", "text")).select(
            "doc_id", "content_sha256"
        ),
        "hashes",
    )


def _build_duplicate_filter(hashed_df: DataFrame, hash_bytes: int) -> IdFilter:
    """Build a filter for documents whose hash prefix occurs more than once."""
    keyed_df = hashed_df.select(
        "doc_id", F.substring("content_sha256", 1, hash_bytes).alias("hash")
    )
    duplicate_hashes_df = materialize(
        keyed_df.groupBy("hash").count().filter(F.col("count") > 1), "shared"
    )
    return IdFilter(
        skew_aware_join(
            keyed_df, duplicate_hashes_df, ["hash"], "semi", key_rows="count"
        )
    )

"""Predefined pipelines that run the operators on a directory of tables, each returning one row per document or page."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.llm import sharding
from newssift.llm.bpe import ByteBpe
from newssift.llm.columns import assign_fold, text_or_empty
from newssift.llm.exact_dedup import exact_duplicates
from newssift.llm.language_id import LanguageIdentifier
from newssift.llm.license_scan import LicenseScanner
from newssift.llm.lm_scoring import LanguageModel
from newssift.llm.mixing import SourceMixer, cyclic_weights
from newssift.llm.near_dedup import SimilarityConfig, find_near_duplicates
from newssift.llm.url_filter import ALLOW, BLOCK, Rule, UrlFilter, apply_rules
from newssift.session import configure
from newssift.sources.workspace import materialize, scratch_path

SHARDS = 40
SOURCE_WEIGHTS = cyclic_weights(5, 2, 1)
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return configure(spark).read.parquet(f"{data_dir}/{name}.parquet")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the positions of exact key phrase matches."""
    return (
        LicenseScanner(read_table(spark, data_dir))
        .documents()
        .select(
            "doc_id",
            "n_words",
            F.col("n_phrases").alias("n_base"),
            F.col("first_phrase").alias("first_word"),
            F.col("last_phrase").alias("last_word"),
            F.array_join("phrase_labels", ",").alias("base_labels"),
            F.array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by rule, falling back to a tree model trained on the rule-labelled URLs."""
    urls = sizing.spread(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return (
        UrlFilter.train(apply_rules(urls, URL_RULES)).judge(urls, URL_RULES).drop("url")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        read_table(spark, data_dir), SimilarityConfig(shingle_words=4)
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a ``shard`` (one of 40, balanced by bytes) and a zero-based position in it (``slot``)."""
    checksum = F.crc32(text_or_empty()).alias("text_crc32")
    records = materialize(
        read_table(spark, data_dir).select(
            "doc_id", sharding.record_size().alias("size"), checksum
        )
    )
    loads = sharding.SlotLoads.measure(
        records, F.col("size"), fallback_key="text_crc32"
    )
    slot_map = sharding.SlotMapStore(spark, scratch_path(spark, "slot-maps")).update(
        loads, SHARDS
    )
    return sharding.assign_shards(records, slot_map, loads).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are identical after whitespace normalization, and mark the one to keep in each group."""
    groups = exact_duplicates(read_table(spark, data_dir))
    return groups.withColumn("text_sha256", F.lower(F.hex("content_sha256"))).drop(
        "content_sha256"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a model trained on 90% of the corpus, with a unigram baseline."""
    docs = read_table(spark, data_dir)
    is_held_out = assign_fold(10).eqNullSafe(0)
    model = LanguageModel.train(docs.filter(~is_held_out))
    return model.score(docs).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's BPE token count, with SHA-256 digests of the token ids and the decoded text."""
    texts = sizing.spread(read_table(spark, data_dir).select("doc_id", "text"))
    return (
        ByteBpe.from_file(spark)
        .encode(texts, decode_again=True)
        .select(
            "doc_id",
            F.size("token_ids").cast("bigint").alias("n_tokens"),
            F.sha2(
                F.array_join(F.col("token_ids").cast("array<string>"), ","), 256
            ).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's language with a confidence score, using a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir)
    is_held_out = assign_fold(4).eqNullSafe(2)
    predictions = LanguageIdentifier.train(docs.filter(~is_held_out)).predict(
        sizing.spread(docs.select("doc_id", "text"))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a corpus-sized mix, with source weights cycling 5, 2, 1."""
    usage = SourceMixer(read_table(spark, data_dir), SOURCE_WEIGHTS).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")

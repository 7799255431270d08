"""Preprocess raw documents into token IDs for training.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER

Each stage reads the previous stage's full output from Parquet in the shared directory, so losing an executor only
reruns that executor's tasks. Every stage except the last returns input rows without modifying them.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssift import sizing
from newssift.llm.bpe import ByteBpe
from newssift.llm.columns import text_or_empty
from newssift.llm.exact_dedup import drop_exact_duplicates
from newssift.llm.language_id import LanguageIdentifier
from newssift.llm.mixing import SourceMixer
from newssift.llm.near_dedup import SimilarityConfig, drop_near_duplicates
from newssift.llm.plans import SOURCE_WEIGHTS, read_table
from newssift.session import build_session, configure
from newssift.sources.workspace import materialize


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts with no clear language.

    Null texts and texts without letters are always dropped. Unlabelled documents can still pass the filter.
    If no document is labelled, every text containing a letter is kept.
    """
    configure(spark)
    return LanguageIdentifier.train(docs).drop_rejected(sizing.spread(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest ID. Null is treated as empty."""
    configure(spark)
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (five-word shingles, similarity threshold 0.8), keeping the smallest ID per cluster.

    Rows with no words or no ID are never matched and are always kept.
    """
    configure(spark)
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times to match source weights of 5, 2 and 1, assigned round-robin.

    The total word count is roughly preserved. Null counts as its own source, and texts with no words are dropped.
    """
    configure(spark)
    return SourceMixer(docs, SOURCE_WEIGHTS).documents()


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens``.

    An extra ``lossless`` column flags whether decoding reproduces the original bytes, which only fails for invalid
    UTF-8. Null or empty text produces no tokens, and duplicate rows are each encoded.
    """
    configure(spark)
    texts_df = sizing.spread(docs.select("doc_id", "lang", "source", "text"))
    encoded_df = ByteBpe.from_file(spark).encode(texts_df, decode_again=True)
    n_tokens = F.size("token_ids").cast("bigint").alias("n_tokens")
    lossless = (F.col("decoded") == text_or_empty().cast("binary")).alias("lossless")
    return encoded_df.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, lossless
    )


STAGES = [
    ("language_id", identify_languages),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces an empty result."""
    docs = read_table(spark, sf_dir)
    *filter_stages, (_, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return last_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus pipeline"), arguments.tables).write.parquet(
        arguments.output
    )

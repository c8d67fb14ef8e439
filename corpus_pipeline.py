"""Corpus pipeline: quality filtering, line and document deduplication, mixing and tokenization.

Every stage is a function of ``(spark, docs, sf_dir)``. Its output is materialized as Parquet for
the next stage, so losing an executor recomputes at most part of one stage.

Each stage handles nulls, texts of any length, ties and duplicate rows as documented by its
operator, and returns an empty result for empty input. All stages but the last preserve their input
columns, including any extra ones.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit, size

from flowgauge.llm import bpe
from flowgauge.llm.frames import materialize
from flowgauge.llm.line_dedup import dedup_lines
from flowgauge.llm.mixing import mix_sources
from flowgauge.llm.plans import MIXTURE, VOCABULARY, read_corpus_table
from flowgauge.llm.quality import drop_low_quality
from flowgauge.llm.simhash import drop_near_duplicates
from flowgauge.session import build_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass every quality rule; null and empty texts are dropped."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first occurrence of each line; duplicate documents remain with empty text."""
    deduped_df = dedup_lines(docs, removed_column=None)
    return deduped_df.withColumn("n_chars", length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster. All texts without words form one cluster."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the mixture weights; upsampled copies keep the original id."""
    return mix_sources(docs, MIXTURE)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids and check that they round-trip; null text yields no ids."""
    encoded_df = bpe.encode(docs, bpe.load_vocabulary(VOCABULARY), decode_again=True)
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit("")).cast("binary")).alias(
            "round_trips"
        ),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a data directory."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()

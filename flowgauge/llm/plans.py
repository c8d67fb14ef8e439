"""Predefined jobs that run the corpus operators on the full tables in a data directory.

Each job is a function of ``(spark, data_dir)``. Large operator outputs are summarised as counts
and digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from flowgauge.llm import bpe, warc
from flowgauge.llm.embedding_dedup import group_similar_vectors
from flowgauge.llm.line_dedup import dedup_lines
from flowgauge.llm.mixing import Mixture, plan_mix
from flowgauge.llm.quality import assess_quality
from flowgauge.llm.secret_scan import PATTERN_KINDS, scan_secrets
from flowgauge.llm.simhash import near_duplicate_groups
from flowgauge.llm.toxicity import score_toxicity, train_toxicity_model
from flowgauge.sources.tables import table_path
from flowgauge.storage import new_scratch_dir

VOCABULARY = "byte_bpe_50k"
MIXTURE = Mixture(weights=(5, 2, 1), total_ratio=1.5, max_epochs=2)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` without enforcing a schema."""
    return spark.read.parquet(table_path(data_dir, name))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = bpe.load_vocabulary(VOCABULARY)
    encoded = bpe.encode(
        read_corpus_table(spark, data_dir), vocabulary, decode_again=True
    )
    ids_as_text = array_join(col("token_ids").cast("array<string>"), " ")
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(ids_as_text, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = coalesce(crc32(col("doc_id").cast("string")) % 5 == 0, lit(False))
    labels = read_corpus_table(spark, data_dir, "labels")
    model = train_toxicity_model(docs, labels.filter(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, whether it is kept, and the rules it fails."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    basic_rules = lit(["too_short", "repeated_phrases"])
    return assess_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(f"measures.{name}" for name in metric_names),
        arrays_overlap("broken_rules", basic_rules).alias("base_failed"),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise each page's record."""
    warc_dir = new_scratch_dir(spark, "warc")
    index = warc.write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    payload_stats = {
        "n_bytes": length("payload").cast("long"),
        "sha256": sha2("payload", 256),
    }
    records = (
        warc.read_records(index, warc_dir)
        .withColumns(payload_stats)
        .drop("payload", "url")
    )
    return warc.resolve_revisits(records, *payload_stats).select(
        "page_id",
        col("n_bytes").alias("payload_bytes"),
        col("sha256").alias("payload_digest"),
        "record_type",
        "refers_to",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = plan_mix(read_corpus_table(spark, data_dir), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest of the regex-only findings."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(parts, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-neighbour count and similarity group."""
    return group_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without lines that duplicate an earlier one, and the number removed."""
    return dedup_lines(read_corpus_table(spark, data_dir).select("doc_id", "text"))

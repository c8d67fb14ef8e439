"""Pipeline health reports covering stored results, outages and topic data quality."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    inline_outer,
    lit,
    struct,
)

from flowgauge.functions.json_text import json_key_types
from flowgauge.functions.times import MICROS_PER_SECOND, micros_between
from flowgauge.operators.ordered import (
    running_max,
    running_sum,
    with_running_aggregates,
)
from flowgauge.operators.stats import total
from flowgauge.operators.topk import DEFAULT_TOP_K
from flowgauge.schema import HEADERS
from flowgauge.storage import checkpoint

_JSON_TYPES = ("null", "number", "string", "other")


def build_leaderboard(popularity_df: DataFrame) -> DataFrame:
    """Count how often each address held each rank in the ``popularity`` table."""
    rank_structs = [
        struct(
            lit(rank).alias("rank"),
            col(f"address{rank}").alias("address"),
            col(f"value{rank}").alias("value"),
        )
        for rank in range(1, DEFAULT_TOP_K + 1)
    ]
    return (
        popularity_df.select("time", inline(array(*rank_structs)))
        .filter(col("value") > 0)
        .groupBy("address")
        .agg(
            count_if(col("rank") == 1).alias("n_first"),
            count_if(col("rank") == 2).alias("n_second"),
            count_if(col("rank") == 3).alias("n_third"),
            F.sum("value").alias("total_flows"),
            F.max("time").alias("last_listed"),
        )
    )


def detect_outages(heartbeats_df: DataFrame, max_gap_seconds: int = 10) -> DataFrame:
    """Find gaps longer than ``max_gap_seconds`` between consecutive distinct ``time`` values.

    ``n_rows_before`` is the number of distinct timestamps since the previous gap.
    """
    timestamps_df = with_running_aggregates(
        heartbeats_df.select(col("time").alias("first_after")).distinct(),
        partition_by=[],
        order_by=["first_after"],
        last_before=running_max("first_after", inclusive=False),
        n_earlier=running_sum(lit(1), inclusive=False),
    )
    gap_micros = micros_between(col("last_before"), col("first_after"))
    gaps_df = with_running_aggregates(
        timestamps_df.filter(gap_micros > max_gap_seconds * MICROS_PER_SECOND),
        partition_by=[],
        order_by=["first_after"],
        n_until_last_gap=running_max("n_earlier", inclusive=False),
    )
    return gaps_df.select(
        "last_before",
        "first_after",
        (gap_micros / MICROS_PER_SECOND).alias("gap_seconds"),
        (col("n_earlier") - coalesce("n_until_last_gap", lit(0))).alias(
            "n_rows_before"
        ),
    )


def audit_offsets(messages_df: DataFrame) -> DataFrame:
    """Count duplicate and missing offsets per topic shard."""
    offsets_df = with_running_aggregates(
        messages_df.groupBy("shard_id", "shard_offset").agg(
            F.count("*").alias("n_copies")
        ),
        partition_by=["shard_id"],
        order_by=["shard_offset"],
        previous=running_max("shard_offset", inclusive=False),
    )
    gap_size = coalesce(col("shard_offset") - col("previous") - 1, lit(0))
    return offsets_df.groupBy("shard_id").agg(
        F.sum("n_copies").alias("n_rows"),
        F.min("shard_offset").alias("first_offset"),
        F.max("shard_offset").alias("last_offset"),
        F.sum(col("n_copies") - 1).alias("n_repeated"),
        F.sum(gap_size).alias("n_missing"),
        count_if(gap_size > 0).alias("n_gaps"),
        F.max(gap_size).alias("longest_gap"),
    )


def profile_payload_schema(messages_df: DataFrame) -> DataFrame:
    """Count occurrences of each top-level payload key, in total and by JSON type."""
    # Append a null-key sentinel to each object so the same pass also counts the objects.
    sentinel = expr("named_struct('key', string(null), 'json_type', string(null))")
    keys_df = messages_df.select(
        array_append(json_key_types(col("payload")), sentinel).alias("keys")
    )
    type_counts = {
        f"n_{json_type}": count_if(col("json_type") == json_type)
        for json_type in _JSON_TYPES
    }
    counts_df = checkpoint(
        keys_df.select(inline_outer("keys"), col("keys").isNotNull().alias("is_object"))
        .groupBy(col("key").alias("field_name"))
        .agg(
            count_if("is_object").alias("n_present"),
            *(count.alias(name) for name, count in type_counts.items()),
        )
    )
    field_name = col("field_name")
    (n_objects,) = counts_df.filter(field_name.isNull()).agg(total("n_present")).first()
    return counts_df.filter(field_name.isNotNull()).select(
        field_name,
        field_name.isin(*HEADERS).alias("expected"),
        "n_present",
        (n_objects - col("n_present")).alias("n_absent"),
        *type_counts,
    )

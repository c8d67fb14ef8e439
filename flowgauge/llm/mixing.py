"""Mix sources to target weights using systematic sampling.

The sampling plan uses one narrow row per document. Running sums are computed over evenly sized
partitions, so neither a skewed source nor the list of sources has to fit in one task.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    sequence,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from flowgauge.llm.columns import WORD, document_key
from flowgauge.llm.frames import join_as_struct, materialize, unique_column_name
from flowgauge.operators.ordered import (
    add_row_numbers,
    running_sum,
    with_running_aggregates,
)
from flowgauge.settings import SEED, SettingsError, require_positive

# Sum expected copies in fixed point so that rounding does not depend on partitioning.
_COPIES_TYPE = "decimal(24, 15)"
_OFFSET_STEPS = 10**9


@dataclass(frozen=True)
class Mixture:
    """The total size of a mix and the weights of its sources.

    ``weights`` is either a mapping from source to weight, where unlisted sources get 0, or a
    sequence assigned round-robin to the sources in ascending order, nulls last. A budget of
    ``total_ratio`` times the corpus size is allocated by weight. Each source is capped at
    ``max_epochs`` times its own size, and any excess is redistributed to the others by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_ratio: float = 1.0
    max_epochs: float = 2.0
    seed: int = SEED

    def __post_init__(self):
        require_positive(total_ratio=self.total_ratio, max_epochs=self.max_epochs)
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(values) < 0:
            raise SettingsError("weights must be given and not be negative")


def _with_weights(sources: DataFrame, mixture: Mixture) -> DataFrame:
    if isinstance(mixture.weights, Mapping):
        names = lit([name for name in mixture.weights if name is not None]).cast(
            "array<string>"
        )
        values = [
            float(value) for name, value in mixture.weights.items() if name is not None
        ]
        weight_map = map_from_arrays(names, lit(values).cast("array<double>"))
        mapped_weight = try_element_at(weight_map, col("source.name"))
        weight = when(isnull("source.name"), mixture.weights.get(None)).otherwise(
            mapped_weight
        )
        return sources.withColumn("weight", coalesce(weight, lit(0.0)))
    weight_cycle = lit([float(weight) for weight in mixture.weights])
    sortable = sources.withColumn("is_null", isnull("source.name"))
    numbered, _ = add_row_numbers(sortable, ["is_null", "source"], "turn")
    weight = weight_cycle[((col("turn") - 1) % len(mixture.weights)).cast("int")]
    return numbered.select(*sources.columns, weight.alias("weight"))


def _with_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target``: its weight times a shared scale factor, limited to its cap.

    Uses water-filling. Sources are sorted by the scale at which they reach their cap. Each yields a
    candidate scale, assuming all earlier sources are capped and the rest split the remaining
    budget. The actual scale is the maximum of these candidates.
    """
    cap = col("source_size") * float(mixture.max_epochs)
    weight = col("weight")
    running_totals = with_running_aggregates(
        sources.withColumn(
            "capped_at", coalesce(try_divide(cap, weight), lit(float("inf")))
        ),
        [],
        ["capped_at", "source"],
        size_before=running_sum("source_size", inclusive=False),
        size_from_here=running_sum("source_size", backward=True),
        weight_from_here=running_sum("weight", backward=True),
    )
    size_before = coalesce("size_before", lit(0))
    budget = (size_before + col("size_from_here")) * float(mixture.total_ratio)
    remaining = budget - size_before * float(mixture.max_epochs)
    (scale,) = running_totals.agg(
        F.max(try_divide(remaining, col("weight_from_here")))
    ).first()
    return sources.withColumn("target", least(cap, weight * (scale or 0.0))).drop(
        "weight"
    )


def _build_sampling_plan(
    docs: DataFrame, mixture: Mixture, key: Column, source: Column, size: Column
) -> DataFrame:
    doc_sizes = materialize(
        docs.select(
            key.alias("key"),
            source.alias("source"),
            coalesce(size, lit(0)).cast("long").alias("size"),
            monotonically_increasing_id().alias("row"),
        )
    )
    sources = materialize(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    targets = materialize(_with_targets(_with_weights(sources, mixture), mixture))
    rate = coalesce(try_divide("target", "source_size"), lit(0)).cast(_COPIES_TYPE)
    doc_rates = materialize(
        doc_sizes.join(targets, "source").withColumn("expected", rate)
    )
    running_totals = with_running_aggregates(
        doc_rates,
        ["source"],
        order_by=["size", "key", "row"],
        reach=running_sum("expected"),
    )

    random_offset = pmod(xxhash64(lit(mixture.seed), "source"), lit(_OFFSET_STEPS))
    interval_end = col("reach") + (random_offset / _OFFSET_STEPS).cast(_COPIES_TYPE)
    copies = floor(interval_end) - floor(interval_end - col("expected"))
    return running_totals.withColumn("copies", copies.cast("long"))


def _word_count(text_column: str) -> Column:
    return regexp_count(text_column, lit(WORD))


def _source(source_column: str) -> Column:
    """Wrap the source in a struct so that comparisons and joins are null-safe."""
    return struct(col(source_column).alias("name"))


def plan_mix(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row's id, source, ``size``, ``source_size``, source ``target`` and ``copies``.

    A document's expected number of copies is ``target / source_size``. The running sum of these
    within a source is shifted by one random offset, and a document is sampled once for each integer
    in its interval, so it gets its expected count rounded up or down. Documents are ordered by size
    and then id, which keeps a source's sampled size within one largest document of its target.

    ``size`` defaults to the word count; null counts as 0. A null source is treated like any other,
    and a source of size 0 gets no copies. Duplicate rows are separate documents. The plan is
    deterministic for the same rows and seed, regardless of partitioning. Other columns are ignored.
    Empty input returns an empty result.
    """
    size = _word_count(text_column) if size is None else size
    plan = _build_sampling_plan(
        docs,
        mixture,
        document_key(id_column, text_column),
        _source(source_column),
        size,
    )
    key_columns = col("key.id").alias(id_column), col("source.name").alias(
        source_column
    )
    return plan.select(*key_columns, "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame,
    mixture: Mixture,
    size: Column | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return each row as many times as :func:`plan_mix` samples it, with its columns unchanged.

    Rows with the same id, text and source are represented by one of them. Texts are shuffled once
    and replicated only after the shuffle.
    """
    size = _word_count(text_column) if size is None else size
    key = document_key(id_column, text_column)
    source = _source(source_column)
    plan = _build_sampling_plan(docs, mixture, key, source, size).filter("copies > 0")
    by_document = plan.groupBy(struct("key", "source").alias("key"))
    copy_counts = by_document.agg(F.sum("copies").alias("copies"))
    join_key = struct(key.alias("key"), source.alias("source"))
    sampled, struct_column = join_as_struct(
        docs, join_key, materialize(copy_counts), "inner", once=True
    )
    copy_column = unique_column_name(sampled, "copy")
    replicated = sampled.withColumn(
        copy_column, explode(sequence(lit(1), col(struct_column)["copies"]))
    )
    return replicated.drop(struct_column, copy_column)

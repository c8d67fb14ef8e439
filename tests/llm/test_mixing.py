"""Test source mixing against target sizes computed by iterative budget redistribution."""

import math
import random
from collections import Counter, defaultdict

import pytest

from flowgauge.llm import plans
from flowgauge.llm.mixing import Mixture, mix_sources, plan_mix
from flowgauge.settings import SettingsError
from tests.builders import collect_sorted_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns


def _reference_target_sizes(sizes):
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
    capped = {}
    while True:
        size_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights.values()
        )
        over_cap = [
            name
            for name in weights
            if size_per_weight * weights[name] > 2 * sizes[name]
        ]
        if not over_cap:
            return capped | {
                name: size_per_weight * weight for name, weight in weights.items()
            }
        for name in over_cap:
            capped[name] = 2 * sizes[name]
            del weights[name]


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    counts = {
        "Z": 40,
        "a": 600,
        "b": 300,
        "é": 5,
        "～": 200,
        "😀": 90,
        "": 100,
        None: 150,
    }
    sources = [name for name, count in counts.items() for _ in range(count)]
    texts = ["w " * int(rng.lognormvariate(3, 1)) or None for _ in sources]
    return [*texts, None, "w " * 100_000], [*sources, "silent", "a"]


def test_each_source_is_within_one_document_of_target_size(
    spread_spark, folder_of, corpus
):
    texts, sources = corpus
    rows_by_source = defaultdict(list)
    for row in plans.source_mix(
        spread_spark, folder_of(texts, sources=sources)
    ).collect():
        assert row.size == len((texts[row.doc_id] or "").split())
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in rows) for name, rows in rows_by_source.items()
    }
    assert sum(map(len, rows_by_source.values())) == len(texts)
    for name, target in _reference_target_sizes(sizes).items():
        rows, rate = rows_by_source[name], target / (sizes[name] or 1)
        assert all(row.source_size == sizes[name] for row in rows)
        assert all(math.isclose(row.target, target) for row in rows)
        assert all(
            math.floor(rate) <= row.copies <= math.ceil(rate) <= 2 for row in rows
        )
        assert abs(sum(row.copies for row in rows) - rate * len(rows)) < 1
        assert abs(sum(row.taken for row in rows) - target) <= max(
            row.size for row in rows
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, spread_spark, corpus):
    def collect_plan(session, n_partitions, seed):
        docs = make_documents_df(session, corpus[0], sources=corpus[1]).repartition(
            n_partitions
        )
        return collect_sorted_rows(
            plan_mix(docs, Mixture((1,), total_ratio=0.2, seed=seed))
        )

    assert (
        collect_plan(spark, 1, seed=1)
        == collect_plan(spread_spark, 7, seed=1)
        != collect_plan(spark, 1, seed=2)
    )


def test_mix_replicates_full_rows_according_to_plan(spread_spark):
    ids = [1, 1, 1, None, None, 2, 3, 4]
    sources = ["a", "a", "a", "a", None, None, "unnamed", "a"]
    docs = with_conflicting_columns(
        make_documents_df(spread_spark, ["x y"] * 8, ids, sources)
    )
    mixture = Mixture({"a": 1, None: 3}, total_ratio=1.25, max_epochs=3)
    plan = plan_mix(docs, mixture).collect()
    assert {row.source: row.target for row in plan} == {"a": 8, None: 12, "unnamed": 0}
    mixed_df = mix_sources(docs, mixture)
    assert mixed_df.columns == docs.columns
    expected_counts = Counter(
        (row.doc_id, row.source) for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.source) for row in mixed_df.collect())
        == expected_counts
    )
    assert expected_counts.total() == 10


def test_targets_are_capped_when_budget_exceeds_all_caps(spark):
    docs = make_documents_df(spark, ["a", "b c"], sources=["x", "y"])
    plan = plan_mix(docs, Mixture((9, 1), total_ratio=5))
    assert collect_sorted_rows(plan.select("target", "copies")) == [(2, 2), (4, 2)]


def test_handles_empty_input(spark):
    assert mix_sources(make_documents_df(spark, []), plans.MIXTURE).collect() == []


@pytest.mark.parametrize("weights", [(), (1, -1), {}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(SettingsError):
        Mixture(weights)

"""Test the address graph algorithms against single-machine reference implementations."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from flowgauge.operators import graph
from flowgauge.plans import reports
from flowgauge.schema import FLOWS_SCHEMA
from flowgauge.session import create_local_df
from flowgauge.settings import TRACKED_ADDRESS
from tests.builders import make_flow, make_flow_rows, collect_sorted_rows, write_table

HUB = TRACKED_ADDRESS


def _build_edges():
    """Build a hub with a long chain, an isolated cycle, self-loops and source-only nodes."""
    rng = random.Random(3)
    chain = [f"chain {number}" for number in rng.sample(range(100), 14)]
    return [
        *((HUB, f"leaf {rng.randrange(20)}") for _ in range(60)),
        *((f"leaf {rng.randrange(20)}", f"far {rng.randrange(5)}") for _ in range(15)),
        *pairwise([HUB, *chain, HUB]),
        *pairwise(["Ring", "ring", "ring ", "Ring"]),
        *(("alone", "alone"), (HUB, HUB), ("outside", HUB)),
    ]


EDGES = _build_edges()
NODES = sorted({node for edge in EDGES for node in edge})
MISSING_ENDPOINT_EDGES = [(None, "ghost"), ("ghost", ""), ("", HUB)]


def _compute_expected_components():
    component_ids = {node: node for node in NODES}
    for _ in NODES:
        for src, dst in EDGES:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    sizes = Counter(component_ids.values())
    return [(node, component_ids[node], sizes[component_ids[node]]) for node in NODES]


def _compute_expected_reachability(origin):
    visited = {origin: (0, None)}
    for hops in range(1, len(NODES)):
        for src, dst in sorted(EDGES):
            if dst not in visited and src in visited and visited[src][0] == hops - 1:
                visited[dst] = (hops, src)
    return sorted((node, *hops_and_parent) for node, hops_and_parent in visited.items())


def _compute_expected_page_rank(iterations):
    out_degree = Counter(src for src, _ in EDGES)
    scores = dict.fromkeys(NODES, 1 / len(NODES))
    for _ in range(iterations):
        dangling_share = sum(
            scores[node] for node in NODES if not out_degree[node]
        ) / len(NODES)
        contributions = dict.fromkeys(NODES, dangling_share)
        for src, dst in EDGES:
            contributions[dst] += scores[src] / out_degree[src]
        scores = {
            node: 0.15 / len(NODES) + 0.85 * contributions[node] for node in NODES
        }
    in_degree = Counter(dst for _, dst in EDGES)
    return [
        (node, in_degree[node], pytest.approx(scores[node], rel=1e-10))
        for node in NODES
    ]


def _make_plan_runner(plan, edges):
    def run(spark, data_dir):
        flows = [
            make_flow(src_ip=src, dst_ip=dst)
            for src, dst in edges + MISSING_ENDPOINT_EDGES
        ]
        write_table(data_dir / "flows.parquet", FLOWS_SCHEMA, make_flow_rows(flows))
        return plan(spark, str(data_dir))

    return run


def _make_algorithm_runner(algorithm, **kwargs):
    def run(spark, _):
        rows = [(*edge, weight) for edge, weight in Counter(EDGES).items()]
        edges_df = create_local_df(spark, rows, "src STRING, dst STRING, weight BIGINT")
        return algorithm(edges_df, **kwargs)

    return run


CASES = {
    "influence": (
        _make_plan_runner(reports.address_influence, EDGES),
        _compute_expected_page_rank(20),
    ),
    "components": (
        _make_plan_runner(reports.address_components, EDGES),
        _compute_expected_components(),
    ),
    "reach": (
        _make_plan_runner(reports.tracked_address_reach, EDGES),
        _compute_expected_reachability(HUB),
    ),
    "reach from outside": (
        _make_algorithm_runner(graph.shortest_hops, origin="outside"),
        _compute_expected_reachability("outside"),
    ),
    "influence with a hub in shards": (
        _make_algorithm_runner(graph.page_rank, iterations=3, edges_per_task=8),
        _compute_expected_page_rank(3),
    ),
    "influence without links": (_make_plan_runner(reports.address_influence, []), []),
    "components without links": (_make_plan_runner(reports.address_components, []), []),
    "reach without links": (
        _make_plan_runner(reports.tracked_address_reach, []),
        [(HUB, 0, None)],
    ),
}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory, pool, selected):
    def run(name, data_dir):
        runner, _ = CASES[name]
        return collect_sorted_rows(runner(spark, data_dir))

    data_dirs = {name: tmp_path_factory.mktemp("graph") for name in selected("name")}
    return {
        name: pool.submit(run, name, data_dir) for name, data_dir in data_dirs.items()
    }


@pytest.mark.parametrize("name", CASES)
def test_graph_result_matches_reference_implementation(outcomes, name):
    _, expected = CASES[name]
    assert outcomes[name].result() == expected

"""Test that every plan with a reference SQL statement returns exactly the same result."""

import pytest

from flowgauge.cli import find_plan
from flowgauge.plans import sql
from tests.compare import assert_tables_equal, run_sql

CASES = [
    (dataset, name)
    for dataset in ("ordinary", "awkward", "empty")
    for name in sql.names()
]


@pytest.fixture(scope="module")
def outcomes(spark, spread_spark, tiny_dir, awkward_dir, empty_dir, pool, selected):
    setups = {
        "ordinary": (spark, tiny_dir),
        "awkward": (spread_spark, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def run(dataset, name):
        session, data_dir = setups[dataset]
        return find_plan(name)(session, data_dir).toArrow(), run_sql(
            sql.load_statement(name), data_dir
        )

    return {case: pool.submit(run, *case) for case in selected("case")}


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_plan_matches_reference_sql(outcomes, case):
    assert_tables_equal(*outcomes[case].result())

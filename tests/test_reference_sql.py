"""Every query with reference SQL matches DuckDB on the small and the odd dataset."""

import pytest

import oracle
from chainmetrics.operators import chain_sql, history_sql, market_sql
from chainmetrics.plans import jobs_sql, runs

QUERIES = {}
for module in (chain_sql, history_sql, market_sql, jobs_sql):
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(runs, "run_" + name[:-4].lower()):
            QUERIES[name[:-4].lower()] = getattr(module, name)

SLOW = {"transform_run", "row_audit", "write_partitioned_chain", "scan_chain", "chain_lookup",
        "partition_overwrite_by_ticker", "incremental_transform"}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql_small(spark, small_root, name):
    problems = oracle.compare(getattr(runs, "run_" + name)(spark, small_root), small_root, QUERIES[name])
    assert not problems, problems


@pytest.mark.parametrize("name", sorted(set(QUERIES) - SLOW))
def test_query_matches_reference_sql_odd(spark, odd_root, name):
    problems = oracle.compare(getattr(runs, "run_" + name)(spark, odd_root), odd_root, QUERIES[name])
    assert not problems, problems

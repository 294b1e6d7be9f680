"""Check that every job with a reference SQL query matches its rows, column names and types exactly.

Jobs without a reference query are smoke-tested on empty tables.
"""

import importlib
import importlib.util
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from quarterbook.core import ordering
from quarterbook.jobs import JOBS
from tests.builders import write_tables
from tests.compare import assert_matches_sql, get_physical_plan
from tests.odd_tables import generate_edge_case_tables

# Jobs that use a different code path for large tables or skewed keys.
SIZE_DEPENDENT_JOBS = [
    "account_hierarchy_check",
    "audit_sample",
    "enriched_claims_lines",
    "entity_history",
    "entity_search_pages",
    "fact_quarter_merge",
    "peer_outliers",
    "republished_archive_pick",
    "top_entities_per_state",
    "top_growth",
]


def get_reference_sql(name: str) -> str | None:
    module_name = f"{JOBS[name].__module__}_sql"
    return importlib.util.find_spec(module_name) and getattr(
        importlib.import_module(module_name), name.upper(), None
    )


CASES = [
    (name, dataset)
    for name in JOBS
    for dataset in (
        ["sample", "odd", "empty"] if get_reference_sql(name) else ["empty"]
    )
]


def check(spark, name: str, input_dir: str) -> None:
    result_df = JOBS[name](spark, input_dir)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|EvalPython",
        get_physical_plan(result_df),
    )
    if sql := get_reference_sql(name):
        assert_matches_sql(result_df, input_dir, sql)
    else:
        assert result_df.collect() == (
            [("total", 1, None, 0, 0)] if name == "summary_reload_stats" else []
        )


@pytest.fixture(scope="module")
def checks(
    request, spark, tables, odd_dir, tmp_path_factory
) -> dict[tuple[str, str], Future]:
    """Return a future for each selected case. Cases run concurrently because small jobs leave most cores idle."""
    empty_dir = write_tables(
        tmp_path_factory.mktemp("empty"),
        **dict.fromkeys(generate_edge_case_tables(seed=0), []),
    )
    input_dirs = {"sample": tables, "odd": odd_dir, "empty": empty_dir}
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "checks" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        return {
            (name, dataset): pool.submit(check, spark, name, input_dirs[dataset])
            for name, dataset in selected_cases
        }


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_job_matches_reference_sql(checks, case):
    checks[case].result()


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_salting_and_slicing_preserve_results(
    spark, odd_dir, large_scale_paths, monkeypatch, name
):
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 0)
    check(spark, name, odd_dir)

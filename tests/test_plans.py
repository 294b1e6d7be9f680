"""Tests for physical query plans and for code paths that are only reachable by calling operators directly."""

import re
from pathlib import Path

import pytest

from quarterbook.jobs import JOBS
from quarterbook.operators import market, serving
from quarterbook.sources.tables import read_table
from tests.builders import make_df, records
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows


def get_scanned_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+):", schema))
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]


@pytest.fixture(autouse=True)
def full_plan_text(configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})


def test_consolidation_reads_four_ledger_columns(spark, tables):
    scans = get_scanned_columns(
        get_physical_plan(JOBS["consolidate_quarterly"](spark, tables))
    )
    assert [scan for scan in scans if "reg_ans" in scan] == [
        {"archive_name", "reg_ans", "descricao", "vl_saldo_final"}
    ]


def test_market_statistics_scans_report_once(spark, tables):
    assert get_scanned_columns(
        get_physical_plan(JOBS["market_statistics"](spark, tables))
    ) == [{"cnpj", "uf", "valor_despesas"}]


def test_manifest_pending_does_not_read_file_content(spark, tables):
    scans = get_scanned_columns(
        get_physical_plan(JOBS["manifest_pending"](spark, tables))
    )
    assert any("file_path" in scan for scan in scans) and not any(
        "file_bytes" in scan for scan in scans
    )


@pytest.mark.parametrize("name", ["top_growth", "state_distribution", "top_entities"])
def test_top_k_avoids_global_sort(spark, tables, name):
    plan = get_physical_plan(JOBS[name](spark, tables))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_filter_by_period_prunes_partitions(spark, odd_dir, store):
    facts_df = store.table("expense_facts").replace(
        read_table(spark, odd_dir, "expense_facts"), ["ano", "trimestre"]
    )
    assert re.search(
        r"PartitionFilters: \[[^\]]*= 2024[^\]]*= 3",
        get_physical_plan(market.filter_by_period(facts_df, 20243)),
    )


def test_search_applies_every_pattern_to_every_block(spark, monkeypatch):
    monkeypatch.setattr(serving, "BLOCK_ENTRIES", 2)
    entities_df = make_df(
        spark,
        "report_rows",
        records("razao_social cnpj", ("ALFA", "1"), ("BETA", "2"), (None, None)),
    )
    terms = ["A$", "(?<=b)e", "1", "", "${x}", "'"]
    requests_df = make_df(
        spark,
        "read_requests",
        records("endpoint search_term", *(("list", term) for term in terms)),
    )
    matches_df = serving.search(
        entities_df, serving.search_patterns(requests_df)
    ).select("pattern", "cnpj")
    assert_rows_equal(
        matches_df,
        [
            ("a$", "1"),
            ("a$", "2"),
            ("(?<=b)e", "2"),
            ("1", "1"),
            ("", "1"),
            ("", "2"),
            ("", None),
        ],
    )


def test_pages_span_blocks_and_job_count_does_not_scale_with_patterns(
    spark, monkeypatch, large_scale_paths
):
    monkeypatch.setattr(serving, "BLOCK_ENTRIES", 4)
    names = [f"{i:03d}" for i in range(300)]
    entities_df = make_df(
        spark, "report_rows", records("razao_social cnpj", *zip(names, names))
    )
    job_counts = []
    for n_patterns in (10, 2000):
        requests = [(str(i), 1 + i % 3, 1 + i % 11) for i in range(n_patterns)]
        rows = records(
            "endpoint search_term page_no page_size",
            *(("list", *request) for request in requests),
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"search {n_patterns}")
        pages = collect_rows(
            serving.build_search_responses(
                make_df(spark, "read_requests", rows), entities_df
            )
        )
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        job_counts.append(
            len(
                spark.sparkContext.statusTracker().getJobIdsForGroup(
                    f"search {n_patterns}"
                )
            )
        )
        expected = [
            [name for name in names if term in name][(page - 1) * size :][:size]
            for term, page, size in requests
        ]
        assert [page[-1] for page in sorted(pages)] == expected
    assert job_counts[1] <= job_counts[0] + 3


def test_regex_stack_overflow_fails_only_its_own_request(spark):
    entities_df = make_df(
        spark,
        "report_rows",
        records("razao_social cnpj", ("AB" * 100_000 + "\nC\nD", "1"), ("C", "2")),
    )
    terms = ["(a|b)*c", "c", "(?x) c # comment", "^c", "x|d$"]
    requests_df = make_df(
        spark,
        "read_requests",
        records("endpoint search_term", *(("list", term) for term in terms)),
    )
    responses_df = serving.build_search_responses(requests_df, entities_df).select(
        "request_id", "status", "cnpjs"
    )
    all_cnpjs = ["1", "2"]
    assert_rows_equal(
        responses_df,
        [
            (1, "error", None),
            (2, "ok", all_cnpjs),
            (3, "ok", all_cnpjs),
            (4, "ok", ["2"]),
            (5, "ok", ["1"]),
        ],
    )


def test_large_compressible_page_is_not_broadcast(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "200k"})
    expenses_df = serving.parse_expenses(
        make_df(spark, "report_rows", [{"cnpj": "1", "ano": "2024"}] * 12_000)
    )
    requests_df = make_df(
        spark,
        "read_requests",
        records("endpoint cnpj page_size", ("history", "1", 2**31 - 1)),
    )
    responses_df = serving.build_history_responses(requests_df, expenses_df)
    assert len(responses_df.first().entries) == 12_000
    assert re.search(
        r"SortMergeJoin \[cnpj#\d+, page_no", get_physical_plan(responses_df)
    )


@pytest.mark.parametrize(
    "paginate, size", [(serving.list_documents, 101), (serving.history_documents, 0)]
)
def test_invalid_page_sizes_are_rejected(spark, paginate, size):
    with pytest.raises(ValueError, match="page_size"):
        paginate(make_df(spark, "report_rows", []), size)


def test_docs_list_every_job():
    documented_jobs = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(),
        re.MULTILINE,
    )
    assert documented_jobs == list(JOBS)

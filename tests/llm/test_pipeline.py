import pytest

import corpus_pipeline
from quarterbook.core.frames import create_local_df
from quarterbook.core.workspace import materialize
from quarterbook.llm import queries
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.test_packing import count_gapless_sequences, tokenize_with_library
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_processes_previous_stage_output(spark, tokenizer_dir):
    clean_texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(10)}
    # The password is a dummy test value.
    dirty_texts = {
        20: "too short",
        21: None,
        22: clean_texts[1].replace("k", "K"),
        23: replace_random_words(clean_texts[2], 0, 2),
        24: f"{generate_text(24, 3000)} password=hunter2hunter2",
    }
    rows = [
        (doc_id, text, None, "site", len(text or ""))
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    docs_df, ids_by_stage = (
        create_local_df(spark, [*rows, rows[0]], DOCUMENTS_SCHEMA),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, "unused"))
        assert docs_df.schema == create_local_df(spark, [], DOCUMENTS_SCHEMA).schema
        ids_by_stage[name] = sorted(row.doc_id for row in docs_df.collect())
    assert ids_by_stage["quality_rules"] == [0, *range(10), 22, 23, 24]
    assert ids_by_stage["exact_dedup"] == [0, *range(2, 10), 22, 23, 24]
    assert (
        ids_by_stage["near_dedup"]
        == ids_by_stage["secret_scan"]
        == [0, *range(2, 10), 22, 24]
    )

    expected_texts = (
        clean_texts | dirty_texts | {24: f"{generate_text(24, 3000)} [REDACTED]"}
    )
    remaining_rows = [
        (doc_id, expected_texts[doc_id]) for doc_id in ids_by_stage["secret_scan"]
    ]
    assert_rows_equal(
        docs_df,
        [(doc_id, text, None, "site", len(text)) for doc_id, text in remaining_rows],
    )
    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, "unused")
    pieces = tokenize_with_library(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir),
        remaining_rows,
        2048,
    )
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), pieces
    )
    assert count_gapless_sequences(packed_df, 2048) < len(pieces)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, documents, name, stage):
    docs_df = documents(make_edge_case_rows(), *CONFLICTING_COLUMN_NAMES).selectExpr(
        "*", "string(NULL) AS source", "bigint(NULL) AS n_chars"
    )
    result_df = stage(spark, docs_df, "unused")
    assert name == "best_fit_packing" or result_df.dtypes == docs_df.dtypes
    assert {(10,), (11,), (12,), (None,)} <= set(
        collect_rows(result_df.select("doc_id"))
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    create_local_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_pipeline_retains_and_packs_most_sample_documents(spark, tables, sample_rows):
    packed_df = corpus_pipeline.run(spark, tables)
    assert (
        0.7 * len(sample_rows)
        < packed_df.filter("piece = 0").count()
        < 0.9 * len(sample_rows)
    )
    assert count_gapless_sequences(packed_df, 2048)

"""Verify that results are unchanged when tasks fail after emitting rows and are retried."""

import pytest
from pyspark import TaskContext

from quarterbook.llm.exact_duplicates import find_duplicates
from quarterbook.llm.repeated_passages import remove_repeated_passages
from quarterbook.llm.sharding import assign_shards
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import generate_text

OPERATORS = {
    "exact duplicates": find_duplicates,
    "repeated passages": remove_repeated_passages,
    "shards": lambda docs_df: assign_shards(docs_df, 4),
}


@pytest.mark.parametrize("operator", OPERATORS.values(), ids=OPERATORS)
def test_results_are_unchanged_when_input_tasks_are_retried(documents, operator):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost, as the test intends")

    docs_df = documents(
        [(doc_id, generate_text(doc_id % 20, 60)) for doc_id in range(60)]
    )
    assert_rows_equal(
        operator(docs_df.mapInArrow(fail_first_attempt, docs_df.schema)),
        collect_rows(operator(docs_df)),
    )

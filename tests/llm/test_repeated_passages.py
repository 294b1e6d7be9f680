import hashlib
import math
import random
from collections import defaultdict
from itertools import groupby

import numpy as np
import pytest

from quarterbook.llm import queries
from quarterbook.llm.count_min import SketchLayout, PartitionSketch, merge_and_answer
from quarterbook.llm.repeated_passages import remove_repeated_passages
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_rows,
    generate_text,
    split_words,
)


def compute_expected_passage_removal(rows: list[tuple], width: int) -> list[tuple]:
    def iter_windows(words: list[str]):
        return enumerate(
            " ".join(words[start : start + width])
            for start in range(len(words) - width + 1)
        )

    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_rank_by_window, results = {}, []
    for doc_id, rank, words in sorted(docs, key=lambda doc: doc[1]):
        removal_mask = [False] * len(words)
        for start, window in iter_windows(words):
            if min_rank_by_window.setdefault(window, rank) < rank:
                removal_mask[start : start + width] = [True] * width
        spans = [
            list(positions)
            for is_removed, positions in groupby(
                range(len(words)), removal_mask.__getitem__
            )
            if is_removed
        ]
        cleaned_text = " ".join(
            word for word, is_removed in zip(words, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(words),
                sum(removal_mask),
                [{"start": s[0], "end": s[-1] + 1} for s in spans],
                cleaned_text,
            )
        )
    return results


@pytest.mark.parametrize(("width", "most_false"), [(7, 1.0), (80_000, 0.07)])
def test_merged_sketches_have_no_false_negatives_at_any_width(width, most_false):
    partitions = np.random.default_rng(0).integers(0, 100_000, (4, 5000), np.uint64)
    layout = SketchLayout(width, depth=2, shard_cells=width // 3 + 1)
    sketches = [PartitionSketch(keys, layout) for keys in partitions]
    shards = defaultdict(dict)
    bitmaps_by_partition = defaultdict(list)
    for partition_id, sketch in enumerate(sketches):
        for shard, part in sketch.parts():
            shards[shard][partition_id] = part
    for _, parts in sorted(shards.items()):
        for partition_id, bitmap in zip(
            parts, merge_and_answer(layout, list(parts.values()))
        ):
            bitmaps_by_partition[partition_id].append(bitmap)
    estimated = np.array(
        [
            sketch.estimated_repeated(np.concatenate(bitmaps_by_partition[n]))
            for n, sketch in enumerate(sketches)
        ]
    )
    is_repeated = np.bincount(partitions.ravel().astype(int))[partitions] > 1
    assert estimated[is_repeated].all() and estimated[~is_repeated].mean() <= most_false


def test_sample_documents_match_brute_force_with_single_file_scan(
    spark, tables, sample_rows
):
    expected = [
        (*row[:3], hashlib.sha256(row[4].encode()).hexdigest())
        for row in compute_expected_passage_removal(sample_rows, 50)
    ]
    result_df = queries.repeated_passage_cuts(spark, tables)
    assert_rows_equal([tuple(row) for row in result_df.collect()], expected)
    assert any(row[2] for row in expected)
    assert (
        get_physical_plan(result_df).split("== Initial Plan ==")[0].count("FileScan")
        == 1
    )


def test_edge_case_rows_and_skewed_passage_match_brute_force(
    documents, large_scale_paths
):
    passage = generate_text(20, 50)
    short_passage = generate_text(21, 49)
    rows = make_edge_case_rows() + [
        (
            500 - n,
            f"{generate_text(100 + n, n % 60)} x{n}\n{passage}\ty{n} {short_passage}",
        )
        for n in range(200)
    ]
    rows += [
        (None, passage),
        (20, f"{generate_text(22, 60)} " * 3),
        (600, passage.upper()),
    ]
    assert_rows_equal(
        remove_repeated_passages(
            documents(rows, *CONFLICTING_COLUMN_NAMES), block_bytes=100_000
        ),
        compute_expected_passage_removal(rows, 50),
    )


@pytest.mark.parametrize("width", [1, 6])
def test_overlapping_windows_with_small_vocabulary_match_brute_force(documents, width):
    rng = random.Random(width)
    rows = [
        (rng.randrange(150), " ".join(rng.choices("abcde", k=rng.randint(0, 40))))
        for _ in range(200)
    ]
    assert_rows_equal(
        remove_repeated_passages(documents(rows), width),
        compute_expected_passage_removal(rows, width),
    )


def test_empty_input_returns_no_rows(documents):
    assert_rows_equal(remove_repeated_passages(documents([])), [])

import math
import random
import struct
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from quarterbook.core.frames import create_local_df
from quarterbook.llm import queries
from quarterbook.llm.packing import (
    assemble_sequences,
    best_fit_decreasing,
    lower_bound,
    pack,
    build_packing_report,
)
from quarterbook.llm.tokenizing import tokenize_pieces
from tests.compare import assert_rows_equal, collect_rows
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_edge_case_rows


def tokenize_with_library(path: str, rows: list[tuple], max_length: int) -> list[tuple]:
    tokenizer, pieces = Tokenizer.from_file(path), []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece_index, start in enumerate(range(0, len(ids), max_length)):
            piece_ids = ids[start : start + max_length]
            pieces.append(
                (
                    doc_id,
                    piece_index,
                    start,
                    len(piece_ids),
                    struct.pack(f"<{len(piece_ids)}I", *piece_ids),
                )
            )
    return pieces


def count_gapless_sequences(packed_df, capacity: int) -> int:
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length"))
    ):
        assert offset == sequence_lengths[sequence_id] and offset + length <= capacity
        sequence_lengths[sequence_id] += length
    return len(sequence_lengths)


def compute_min_bins(lengths: list[int], capacity: int, bin_loads: tuple = ()) -> int:
    if not lengths:
        return len(bin_loads)
    first, *rest = lengths
    candidates = {
        tuple(sorted([*bin_loads[:i], load + first, *bin_loads[i + 1 :]]))
        for i, load in enumerate([*bin_loads, 0])
    }
    return min(
        compute_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if candidate[-1] <= capacity
    )


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=8)
        )
    )
)
def test_optimal_bin_count_is_between_lower_bound_and_best_fit(case):
    capacity = case[0]
    lengths = sorted(case[1], reverse=True)
    bound = lower_bound(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    n_bins = len(set(best_fit_decreasing(lengths, capacity)))
    assert (
        math.ceil(sum(lengths) / capacity)
        <= bound
        <= compute_min_bins(lengths, capacity)
        <= n_bins
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.bincount([34] * 100, minlength=101)) == 50
    assert lower_bound(np.bincount([70] * 10 + [40] * 10, minlength=101)) == 15


def test_best_fit_selects_fullest_bin_that_fits():
    assert best_fit_decreasing([12, 9, 9, 2], 20).tolist() == [0, 1, 1, 1]


def test_sample_documents_match_reference_tokenizer_and_pack_near_optimally(
    spark, tables, sample_rows, tokenizer_dir
):
    pieces = tokenize_with_library(
        queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir),
        sample_rows,
        2048,
    )
    packed_df = queries.packed_pieces(spark, tables)
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"),
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    report = build_packing_report(packed_df)
    assert report.n_tokens == sum(piece[3] for piece in pieces)
    assert (
        report.lower_bound
        <= report.n_sequences
        == count_gapless_sequences(packed_df, 2048)
        <= report.lower_bound + 1
    )


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "byte_bpe_50k.json"])
def test_edge_case_texts_match_reference_tokenizer(documents, tokenizer_dir, name):
    rng = random.Random(0)
    fragments = [
        *"aAbé É.,!#*'<>1_Σİ\n\xa0\x1c\u0301\u0338",
        "J̌",
        "क़",
        "'s",
        "'LL",
        "the",
        "<|endoftext|>",
    ]
    rows = make_edge_case_rows() + [
        (100 + n, "".join(rng.choices(fragments, k=60))) for n in range(600)
    ]
    path = queries.resolve_tokenizer_path(name, tokenizer_dir)
    assert_rows_equal(
        tokenize_pieces(documents(rows, *CONFLICTING_COLUMN_NAMES, "ids"), path, 64),
        tokenize_with_library(path, rows, 64),
    )


def test_exchanges_reduce_sequence_count_and_preserve_all_pieces(
    spark, large_scale_paths
):
    rng = random.Random(0)
    rows = (
        [(n, rng.randint(10, 60), "junk") for n in range(1000)]
        + [(None, 23, None)] * 500
        + [(1, 100, "full")]
    )
    pieces_df = create_local_df(
        spark, rows, "doc_id bigint, length int, pos string"
    ).selectExpr("*", "'old' AS offset")
    baseline_df, exchanged_df = (
        pack(pieces_df, 100, partition_pieces=40, max_exchanges=n) for n in (0, 3)
    )
    assert_rows_equal(exchanged_df.drop("sequence_id", "offset"), rows)
    bound = build_packing_report(exchanged_df, 100).lower_bound
    assert (
        bound
        <= count_gapless_sequences(exchanged_df, 100)
        < count_gapless_sequences(baseline_df, 100)
    )


def test_assembled_sequences_contain_piece_token_ids(documents, tokenizer_dir):
    docs_df = documents([(n, "word " * n) for n in range(30)])
    packed_df = pack(
        tokenize_pieces(
            docs_df,
            queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir),
            16,
        ),
        16,
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.ids
        )
        assert (piece.offset, piece.doc_id) in zip(sequence.offsets, sequence.doc_ids)


def test_empty_input_returns_no_sequences(documents, tokenizer_dir):
    packed_df = pack(
        tokenize_pieces(
            documents([]),
            queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER, tokenizer_dir),
        )
    )
    assert packed_df.isEmpty() and build_packing_report(packed_df) == (0, 0, 0)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_pack_raises_on_invalid_length(spark, length):
    with pytest.raises(Exception, match="A length is not 1 to 10"):
        pack(create_local_df(spark, [(length,)], "length int"), 10)

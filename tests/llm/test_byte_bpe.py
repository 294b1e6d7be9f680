import hashlib
import random
import struct

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quarterbook.llm import byte_bpe, queries
from tests.compare import assert_rows_equal, get_physical_plan
from tests.llm.texts import CONFLICTING_COLUMN_NAMES, make_edge_case_rows


@pytest.fixture(scope="module")
def ranks(tokenizer_dir) -> dict[bytes, int]:
    return byte_bpe.read_ranks(
        queries.resolve_tokenizer_path(queries.BYTE_RANKS, tokenizer_dir)
    )


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_sample_documents_match_tiktoken_and_round_trip(
    spark, tables, sample_rows, library
):
    expected = []
    for doc_id, text in sample_rows:
        ids = library.encode_ordinary(text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (struct.pack(f"<{len(ids)}I", *ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(queries.token_round_trips(spark, tables), expected)


def test_edge_case_texts_in_small_blocks_match_tiktoken_and_round_trip(
    documents, ranks, library
):
    rng = random.Random(0)
    alphabet = "aaeet  \n\r\t'sdl1٣½.!é́ß日本🙂\x00\x1c\x1f\x85\xa0\u2028\u200b\ufeff"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 80))) for _ in range(400)]
    texts += ["a" * length for length in (2, 3, 5, 511, 512, 513, 50_000)] + [
        " " * 3000,
        "日本" * 2000,
    ]
    texts.append("".join(map(chr, range(0x800))))
    rows = [*make_edge_case_rows(), *enumerate(texts, 100)]
    encoded_df = byte_bpe.encode(
        documents(rows, *CONFLICTING_COLUMN_NAMES, "ids"),
        ranks,
        block_bytes=5000,
        common_words=20,
    )
    result_df = encoded_df.withColumn("decoded", byte_bpe.decoded("ids", ranks))
    assert_rows_equal(
        result_df,
        [
            (doc_id, library.encode_ordinary(text or ""), (text or "").encode())
            for doc_id, text in rows
        ],
    )


@settings(deadline=None)
@given(word=st.text("aeinrst日é", min_size=1, max_size=200))
def test_heap_based_merge_matches_tiktoken(ranks, library, word):
    assert byte_bpe.merge_long_word(word.encode(), ranks) == library.encode_ordinary(
        word
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.text(" \n\t'stlArÉ×÷ÿ1.\xa0́日", max_size=20), min_size=1, max_size=4)
)
def test_chunked_pretokenization_matches_regex_split(texts):
    words, word_indices = byte_bpe.pretokenize_texts([text.encode() for text in texts])
    actual = [
        [words[index].as_py() for index in doc_indices]
        for doc_indices in word_indices.to_pylist()
    ]
    assert actual == [regex.findall(byte_bpe.SPLIT_PATTERN, text) for text in texts]


def test_merges_lowest_rank_first_with_leftmost_tiebreak(documents):
    ranks = {bytes([value]): value for value in range(256)} | {
        b"bc": 256,
        b"ab": 257,
        b"aa": 258,
        b"abc": 259,
    }
    encoded_df = byte_bpe.encode(documents([(1, "abc"), (2, "aaa"), (3, "aab")]), ranks)
    assert_rows_equal(encoded_df, [(1, [259]), (2, [258, 97]), (3, [97, 257])])
    assert "aggregate(" in get_physical_plan(
        encoded_df
    ) and "from_json" not in get_physical_plan(encoded_df)


def test_empty_input_returns_no_rows(documents, ranks):
    assert_rows_equal(byte_bpe.encode(documents([]), ranks), [])


def test_encodes_block_with_only_null_and_empty_texts(documents):
    ranks = {bytes([value]): value for value in range(256)}
    assert_rows_equal(
        byte_bpe.encode(documents([(1, None), (2, "")] * 30), ranks),
        [(1, []), (2, [])] * 30,
    )

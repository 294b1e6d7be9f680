"""Tokenize documents with the ``tokenizers`` library and split the ids into pieces that fit a training sequence."""

import re
import string
import struct
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from unicodedata import is_normalized

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quarterbook.core.frames import ensure_min_partitions
from quarterbook.llm.corpus import iter_texts, map_to_rows, select_texts
from quarterbook.llm.words import dictionary_encode_chunks, iter_blocks

ID_BYTES = 4

_BLOCK_BYTES = 4 << 20
_MAX_CACHED_WORDS = 700_000
_PUNCTUATION = b".,;:!?#*$%&"
# A word ends before a space, or where punctuation follows a letter.
_WORD_BOUNDARIES = {
    bytes(range(0x21, 0x100)): b" ",
    string.ascii_letters.encode(): _PUNCTUATION,
}
# Byte-level vocabularies map the non-printable Latin-1 bytes to code points starting at U+0100.
_BYTE_TO_CODE_POINT = {
    byte: 0x100 + index
    for index, byte in enumerate([*range(0x21), *range(0x7F, 0xA1), 0xAD])
}
_PROBE_TEXT = "The  CAT's tail,\tit seems;\nIS 3.14 Naïve... À día (so-so)?! Zxqv### it'll e.g. x.".encode()


def _encode_full_text(tokenizer: Tokenizer, text: bytes) -> bytes:
    ids = tokenizer.encode(text.decode(errors="replace"), add_special_tokens=False).ids
    return struct.pack(f"<{len(ids)}I", *ids)


def _normalize_for_cache(text: bytes) -> bytes:
    """Normalize case and newlines for more cache hits. Keep case if an added token or combining accent may need it."""
    preserve_case = b"<" in text or b"\xcc" in text or b"\xcd" in text
    return (text if preserve_case else text.lower()).replace(b"\n", b" ")


class _WordCache(dict):
    """Caches token ids per word. Requires a tokenizer that lowercases, drops whitespace and splits on punctuation."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize

    def suits_tokenizer(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        all_bracketed = all(
            re.fullmatch(r"<[\w|/]+>", token.content) for token in added_tokens
        )
        return all_bracketed and self.encode([_PROBE_TEXT]) == [
            _encode_full_text(self._tokenizer, _PROBE_TEXT)
        ]

    def __missing__(self, chunk: bytes) -> bytes:
        word = chunk.strip()
        decoded = word.decode(errors="replace")
        if decoded.isalpha() and decoded.islower() and is_normalized("NFC", decoded):
            # Skip normalization and pre-tokenization, which are no-ops for this word and cost more than the merges.
            byte_level = (
                decoded
                if word.isascii()
                else word.decode("latin-1").translate(_BYTE_TO_CODE_POINT)
            )
            ids = b"".join(
                [
                    token.id.to_bytes(ID_BYTES, "little")
                    for token in self._merge(byte_level)
                ]
            )
        else:
            ids = _encode_full_text(self._tokenizer, word)
        self[chunk] = ids
        return ids

    def encode(self, texts: list[bytes]) -> list[bytes]:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        chunks = dictionary_encode_chunks(
            list(map(_normalize_for_cache, texts)), _WORD_BOUNDARIES
        )
        words = chunks.distinct.to_numpy(zero_copy_only=False)
        ids = pa.array(list(map(self.__getitem__, words)), pa.binary()).take(
            chunks.numbers
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(chunks.starts, ids), b""
        ).to_pylist()


def _tokenize_batches(
    definition: str, max_length: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    cache = _WordCache(tokenizer)
    use_cache = cache.suits_tokenizer()
    for doc_ids, texts in iter_blocks(iter_texts(batches), _BLOCK_BYTES):
        encoded = (
            cache.encode(texts)
            if use_cache
            else map(partial(_encode_full_text, tokenizer), texts)
        )
        for doc_id, ids in zip(doc_ids, encoded):
            ids += end_id.to_bytes(ID_BYTES, "little")
            for piece, start in enumerate(range(0, len(ids) // ID_BYTES, max_length)):
                piece_ids = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                yield doc_id, piece, start, len(piece_ids) // ID_BYTES, piece_ids


def tokenize_pieces(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split the ids into pieces of ``max_length``; the last may be shorter.

    Each row has ``doc_id``, a zero-based ``piece``, ``start`` (the token offset in the document), ``length`` and
    ``ids``, packed as little-endian unsigned 32-bit integers. The tokenizer file is read on the driver.

    Null or empty text yields only ``end_id``, and long text is not truncated. Null ids, duplicate ids and duplicate
    rows pass through. Other columns are ignored, and empty input gives an empty result.
    """
    tokenize = partial(
        _tokenize_batches,
        Path(tokenizer_path).read_text(encoding="utf-8"),
        max_length,
        end_id,
    )
    return map_to_rows(
        ensure_min_partitions(select_texts(docs)),
        tokenize,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )

"""Synthetic text data and text helpers for tests."""

import random
import re

_SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "zé", "bri", "sch")

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "row_id",
    "pos",
    "kept",
    "digest",
    "block",
    "host",
    "words",
    "spans",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return the text with ``n_edits`` randomly chosen words replaced by new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows covering nulls, empty and very long texts, unusual whitespace, and duplicate IDs and rows."""
    long_text = generate_text(1, 200_000)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "one"),
        (5, "ONE"),
        (6, "two words"),
        (7, "Two\twords\n"),
        (8, "no\xa0break\u2003em\x1cfile\x85next \x00 null"),
        (
            9,
            "ÉCOLE école İstanbul ΟΔΟΣ. \u212a 日本語 🙂🙂 e\u0301 \u0301 it's I'LL 3.14 <|endoftext|> <|ENDOFTEXT|>.",
        ),
        (10, generate_text(2, 120)),
        (10, generate_text(2, 120)),
        (11, generate_text(3, 120)),
        (11, generate_text(4, 120)),
        (None, generate_text(5, 120)),
        (None, None),
        (12, long_text),
        (13, long_text + " and more"),
        (14, "a b c\n \na b c\n \na b c\r\nd"),
        (-(2**63), generate_text(6, 60)),
        (2**63 - 2, generate_text(6, 60)),
    ]

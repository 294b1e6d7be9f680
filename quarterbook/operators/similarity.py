"""Exact similarity self-join on trigram Jaccard similarity, using prefix filtering to avoid comparing all pairs.

With trigrams sorted by ascending frequency, two sets that share at least ``n`` trigrams share two among the
first ``size - n + 2`` of each (Wang, Li and Feng, 2012). Pairs of those rare trigrams are the join keys, so
words common to most names do not generate candidate pairs.
"""

from decimal import Decimal

from pyspark.sql import DataFrame

from quarterbook.core.frames import (
    aggregate,
    with_columns_no_pushdown,
    with_columns,
    ensure_min_partitions,
    estimate_num_partitions,
)
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize

# The number of pair keys is quadratic in set size, so larger sets are keyed by single trigrams.
_MAX_PAIRED_SET_SIZE = 80
_BITMAP_COLUMNS = ("bits_0", "bits_1")


def _build_trigram_sets(texts: DataFrame) -> DataFrame:
    """Return each text with its distinct ``grams`` sorted rarest first, their count and a bitmap of their hashes."""
    offsets = texts.selectExpr(
        "text", "explode(sequence(1, length(text) - 2)) AS start"
    )
    # Three 21-bit code points pack losslessly into one bigint.
    trigram_expr = " | ".join(
        f"shiftleft(bigint(ascii(substr(text, start + {i}, 1))), {21 * i})"
        for i in range(3)
    )
    trigrams = offsets.selectExpr("text", f"{trigram_expr} AS gram")
    trigrams_with_counts = lookup_join(
        trigrams, materialize(aggregate(trigrams, ["gram"], uses="count(*)")), ["gram"]
    )
    bit_index = f"pmod(xxhash64(gram), {64 * len(_BITMAP_COLUMNS)})"
    bitmap_exprs = {
        name: f"bit_or(IF({bit_index} div 64 = {word_index}, shiftleft(1L, int({bit_index} % 64)), 0L))"
        for word_index, name in enumerate(_BITMAP_COLUMNS)
    }
    sorted_grams_expr = (
        "array_distinct(sort_array(collect_list(struct(uses, gram))).gram)"
    )
    return with_columns(
        aggregate(
            trigrams_with_counts, ["text"], grams=sorted_grams_expr, **bitmap_exprs
        ),
        size="size(grams)",
    )


def _generate_join_keys(
    sets: DataFrame, side: str, overlap: str, paired: str, single: str
) -> DataFrame:
    """Return one row per set and prefix join key, given that a match must share at least ``overlap`` trigrams."""
    prefixes = with_columns(sets, prefix=f"slice(grams, 1, int(size - {overlap} + 2))")
    prefix_grams = prefixes.selectExpr("*", "posexplode(prefix) AS (place, gram)")
    # A single-trigram key is encoded as the trigram paired with itself.
    start = f"place + IF({single}, 1, 2)"
    end = f"IF({paired}, size(prefix), place + 1)"
    gram_pairs = prefix_grams.selectExpr(
        "*",
        f"explode(slice(prefix, {start}, greatest({end} - ({start}) + 1, 0))) AS other",
    )
    aliased_columns = (
        f"{name} AS {name}_{side}" for name in ("id", "size", *_BITMAP_COLUMNS)
    )
    return gram_pairs.selectExpr("xxhash64(gram, other) AS key", *aliased_columns)


def _candidates(sets: DataFrame, threshold: Decimal) -> DataFrame:
    """Return candidate id pairs, a superset of those that meet the threshold, with the smaller set as ``id_a``."""
    use_pair_keys = f"size BETWEEN 2 AND {_MAX_PAIRED_SET_SIZE} AND size * {2 * threshold} > {1 + threshold}"
    smaller_set_keys = _generate_join_keys(
        sets,
        "a",
        f"ceil(size * {2 * threshold} / {1 + threshold})",
        use_pair_keys,
        f"NOT ({use_pair_keys})",
    )
    larger_set_keys = _generate_join_keys(
        sets,
        "b",
        overlap=f"ceil(size * {threshold})",
        paired=f"size * {threshold} <= {_MAX_PAIRED_SET_SIZE}",
        single=f"size > {_MAX_PAIRED_SET_SIZE} OR size * {threshold} <= 1",
    )
    # Bitmap filter: each differing bit implies a trigram found in only one set (Sandes, Teodoro and Melo, 2020).
    hamming_distance = " + ".join(
        f"bit_count({name}_a ^ {name}_b)" for name in _BITMAP_COLUMNS
    )
    # Spark's size estimates ignore exploded rows; the merge hint keeps it from broadcasting them.
    return (
        lookup_join(
            larger_set_keys.hint("merge"),
            materialize(smaller_set_keys),
            ["key"],
            "inner",
        )
        .filter("size_a < size_b OR (size_a = size_b AND id_a < id_b)")
        .filter(f"size_a >= size_b * {float(threshold)}D - 1e-9")
        .filter(
            f"{hamming_distance} <= (size_a + size_b) * {float((1 - threshold) / (1 + threshold))}D + 1e-9"
        )
        .select("id_a", "id_b")
        .distinct()
    )


def find_similar_texts(texts: DataFrame, threshold: float) -> DataFrame:
    """Return pairs ``text_a``, ``text_b`` with a ``similarity`` of at least ``threshold``, including self-pairs.

    ``texts`` has one column, ``text``. Duplicates and texts shorter than three characters are dropped.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    decimal_threshold = Decimal(str(threshold))
    distinct_texts = materialize(texts.filter("length(text) >= 3").distinct())
    # Pre-partition by text so that aggregating the trigrams back into sets needs no shuffle.
    distinct_texts = distinct_texts.repartition(
        estimate_num_partitions(distinct_texts), "text"
    )
    sets = materialize(
        with_columns(
            _build_trigram_sets(distinct_texts), id="monotonically_increasing_id()"
        )
    )

    pairs = materialize(_candidates(ensure_min_partitions(sets), decimal_threshold))
    for side in "ab":
        aliased_sets = sets.selectExpr(
            *(f"{name} AS {name}_{side}" for name in ("id", "text", "grams", "size"))
        )
        pairs = lookup_join(pairs, aliased_sets, [f"id_{side}"], "inner")
    pairs_with_overlap = with_columns_no_pushdown(
        pairs, shared="size(array_intersect(grams_a, grams_b))"
    )
    matches = pairs_with_overlap.filter(
        f"shared >= (size_a + size_b - shared) * {decimal_threshold}"
    )
    scored_pairs = matches.selectExpr(
        "text_a", "text_b", "shared / (size_a + size_b - shared) AS similarity"
    )
    return scored_pairs.union(sets.selectExpr("text", "text", "1D"))

"""Near-duplicate detection by Jaccard similarity of word shingle sets.

1. Documents with identical sets are deduplicated, keeping the smallest id as the representative.
2. An LSH forest groups the representatives into small candidate regions, which are verified on the full sets.
3. Splitting an oversized branch may separate two similar documents. Wherever such a branch still contains several
   components, the documents outside the largest one are compared with all the others, unless their private shingles
   already rule out a match. Nothing is capped or sampled.

Comparisons run inside tasks, on tiles of bounded size, and emit only the edges that connect two components.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns, ensure_min_partitions
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize
from quarterbook.llm.corpus import (
    ROW_KEY,
    TEXT,
    iter_texts,
    each_value,
    fetch_texts,
    select_kept_rows,
    map_to_rows,
    apply_text_udf,
)
from quarterbook.llm.lsh_forest import Forest, find_candidate_regions, signature
from quarterbook.llm.private_shingles import prune_candidates
from quarterbook.llm.words import distinct, hash_windows, hash_words
from quarterbook.operators.graph import connected_components

BLOCK_SHINGLES = 150_000


def hash_shingles(text: bytes, width: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of the distinct shingles. A text shorter than ``width`` words is one shingle."""
    word_hashes = hash_words(text.lower())
    return distinct(hash_windows(word_hashes, min(width, len(word_hashes))))


def _compute_signatures(
    width: int, forest: Forest, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    factors = forest.hash_factors()
    for row_key, text in iter_texts(batches, "row_key"):
        if len(shingles := hash_shingles(text, width)):
            yield row_key, len(shingles), xxhash.xxh3_128_digest(shingles), signature(
                shingles, factors
            )
        else:
            yield row_key, 0, None, None


def _find_tile_edges(
    members: list[tuple], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield edges that connect each query (``asking``) member to all similar target (``answering``) members."""
    labels, is_query, is_target, sets = zip(*members)
    labels, is_target = np.array(labels), np.array(is_target)
    sets = [np.frombuffer(packed, np.uint64) for packed in sets]
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = sizes.cumsum() - sizes
    vocabulary, shingle_ids = np.unique(np.concatenate(sets), return_inverse=True)
    # Shingles unique to one member are in no intersection, which prunes most members that only share boilerplate.
    n_shared = np.add.reduceat(
        np.bincount(shingle_ids)[shingle_ids] > 1, offsets, dtype=np.int64
    )
    is_candidate = n_shared * threshold.denominator >= sizes * threshold.numerator
    for member in np.flatnonzero(is_candidate & is_query):
        if not (
            target_mask := is_candidate & is_target & (labels != labels[member])
        ).any():
            continue
        in_query = np.zeros(len(vocabulary), bool)
        in_query[shingle_ids[offsets[member] : offsets[member] + sizes[member]]] = True
        overlap = np.add.reduceat(in_query.take(shingle_ids), offsets, dtype=np.int64)
        is_similar = (
            overlap * threshold.denominator
            >= (sizes + sizes[member] - overlap) * threshold.numerator
        )
        matched_labels = np.unique(labels[target_mask & is_similar])
        yield from ((int(labels[member]), label) for label in matched_labels.tolist())
        labels[np.isin(labels, matched_labels)] = labels[member]


def _find_partition_edges(
    threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, int]]:
    rows = (row for batch in batches for row in zip(*map(each_value, batch.columns)))
    for _, tile in groupby(rows, key=lambda row: row[:3]):
        yield from _find_tile_edges([row[3:] for row in tile], threshold)


def _verify_candidates(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Compare the documents of each ``region`` that differ in ``label``, and return the edges between labels.

    A large region is hash-partitioned into blocks, and a tile is a pair of blocks. The documents of the label with the
    most shingles go into separate target-only blocks, so they are never compared with each other.
    """
    members = materialize(
        members.distinct().join(sets.select("doc_id", "n_shingles"), "doc_id")
    )
    label_weights = aggregate(members, ["region", "label"], weight="sum(n_shingles)")
    region_stats = aggregate(
        label_weights,
        ["region"],
        total="sum(weight)",
        main="max(struct(weight, label))",
    )
    layouts = region_stats.filter("total > main.weight").selectExpr(
        "region",
        "main.label AS main_label",
        f"int(ceil((total - main.weight) / {block_shingles})) AS n_asking",
        f"IF(total > {block_shingles}, int(ceil(main.weight / {block_shingles})), 0) AS n_main",
    )
    in_main_block = "label = main_label AND n_main > 0"
    block_expr = f"IF({in_main_block}, n_asking + pmod(hash(doc_id), n_main), pmod(hash(doc_id), n_asking))"
    with_layout = lookup_join(members, layouts, ["region"], "inner", salt_from="doc_id")
    blocked = with_columns(with_layout, block=block_expr).join(
        sets.select("doc_id", "shingles"), "doc_id"
    )
    paired = with_columns(
        blocked,
        partner="explode(sequence(0, n_asking - 1 + IF(block < n_asking, n_main, 0)))",
    )
    tiles = paired.selectExpr(
        "region",
        "least(block, partner) AS low",
        "greatest(block, partner) AS high",
        "label",
        "block <= partner AS asking",
        "block >= partner AS answering",
        "shingles",
    )
    sorted_tiles = tiles.repartition("region", "low", "high").sortWithinPartitions(
        "region", "low", "high", "label"
    )
    return map_to_rows(
        sorted_tiles,
        partial(_find_partition_edges, threshold),
        "src bigint, dst bigint",
    )


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame, forest: Forest
) -> DataFrame:
    """Return the documents of oversized branches that span several components, with the smallest as their region."""
    oversized = candidates.filter("crowded_branch IS NOT NULL")
    per_doc = aggregate(oversized, ["doc_id"], branches="collect_list(crowded_branch)")
    to_recheck = per_doc.filter(f"size(branches) > {forest.spare_trees}").join(
        components, "doc_id", "left"
    )
    labelled = materialize(
        to_recheck.selectExpr(
            "doc_id",
            "coalesce(component, doc_id) AS label",
            "explode(branches) AS branch",
        )
    )
    mixed_branches = aggregate(
        labelled, ["branch"], region="min(label)", last="max(label)"
    ).filter("region < last")
    return lookup_join(
        labelled, mixed_branches, ["branch"], "inner", salt_from="doc_id"
    ).select("region", "doc_id", "label")


def _find_components(
    docs: DataFrame,
    representatives: DataFrame,
    width: int,
    threshold: Fraction,
    forest: Forest,
    block_shingles: int,
) -> DataFrame:
    """Return the ``doc_id`` and connected ``component`` of each representative that is similar to another."""
    candidates = materialize(find_candidate_regions(representatives, forest))
    candidate_keys = representatives.select("doc_id", "row_key").join(
        candidates.select("doc_id").distinct(), "doc_id", "semi"
    )
    shingles_col = apply_text_udf(
        lambda text: hash_shingles(text, width).tobytes(), "binary"
    )
    texts = (
        fetch_texts(docs, materialize(candidate_keys))
        .select("doc_id", "text")
        .distinct()
    )
    sets = texts.select("doc_id", shingles_col.alias("shingles"))
    sets = materialize(
        with_columns(
            sets,
            n_shingles="length(shingles) div 8",
            set_no="monotonically_increasing_id()",
        )
    )

    def compute_components(edges: DataFrame) -> DataFrame:
        return materialize(
            connected_components(edges).selectExpr("node AS doc_id", "component")
        )

    verify = partial(
        _verify_candidates,
        sets=sets,
        threshold=threshold,
        block_shingles=block_shingles,
    )
    components = compute_components(
        verify(candidates.selectExpr("region", "doc_id", "doc_id AS label"))
    )
    unresolved = prune_candidates(
        _find_unresolved_candidates(candidates, components, forest),
        sets,
        threshold,
        block_shingles,
    )
    extra_edges = materialize(verify(unresolved))
    return (
        components
        if extra_edges.isEmpty()
        else compute_components(extra_edges.union(components))
    )


def _flag_near_duplicates(
    docs: DataFrame,
    width: int,
    threshold: float,
    forest: Forest | None,
    block_shingles: int,
) -> DataFrame:
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "width must be at least 1, and threshold above 0 and at most 1"
        )
    forest = forest or Forest.for_similarity(threshold)
    texts = docs.selectExpr(f"{ROW_KEY} AS row_key", f"{TEXT} AS text")
    schema = "row_key struct<doc_id: bigint, text_hash: bigint>, n_shingles bigint, set_hash binary, signature binary"
    signatures = materialize(
        map_to_rows(
            ensure_min_partitions(texts),
            partial(_compute_signatures, width, forest),
            schema,
        )
    )
    valid_signatures = signatures.filter(
        "n_shingles > 0 AND row_key.doc_id IS NOT NULL"
    )
    representatives = aggregate(
        valid_signatures, ["set_hash", "signature"], row_key="min(row_key)"
    )
    representatives = materialize(
        with_columns(representatives, doc_id="row_key.doc_id")
    )

    exact_threshold = Fraction(threshold).limit_denominator(10_000)
    components = _find_components(
        docs, representatives, width, exact_threshold, forest, block_shingles
    )
    labels = representatives.join(components, "doc_id", "left").selectExpr(
        "set_hash", "coalesce(component, doc_id) AS label"
    )
    labelled = lookup_join(
        signatures.drop("signature"), labels, ["set_hash"], salt_from="row_key"
    )
    with_component = with_columns(
        labelled,
        doc_id="row_key.doc_id",
        component_id="coalesce(label, row_key.doc_id)",
    )
    return with_columns(with_component, kept="doc_id <=> component_id")


def find_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    forest: Forest | None = None,
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest reachable id) and ``kept`` for each input row.

    Two documents are connected if the Jaccard similarity of their ``width``-word shingle sets, after ASCII lowercasing,
    is at least ``threshold``. Every edge is verified on the full sets. With the default forest, the false negative rate
    is below 1 in 100,000 for a pair exactly at the threshold, and far lower for more similar pairs.

    A text that is null or has no words matches nothing, and long texts are not truncated. Rows with the same id share
    their edges, and duplicate rows get the same result. A row with a null id takes the component of an identical set if
    there is one; otherwise it has no component and is kept. Other columns are ignored, and empty input gives an empty
    result.
    """
    flagged = _flag_near_duplicates(docs, width, threshold, forest, block_shingles)
    return flagged.select("doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with duplicate rows removed and all columns unchanged."""
    return select_kept_rows(
        docs, _flag_near_duplicates(docs, width, threshold, None, BLOCK_SHINGLES)
    )

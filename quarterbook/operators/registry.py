"""Deduplicate the entity registry into a master table, and use it for enrichment, churn and entity matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.core.frames import (
    aggregate,
    with_columns_no_pushdown,
    with_columns,
    estimate_num_partitions,
)
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import first_per_group
from quarterbook.core.workspace import materialize
from quarterbook.functions import tax_ids
from quarterbook.functions.periods import parse_date
from quarterbook.functions.text import normalize_text, strip_whitespace
from quarterbook.operators.graph import connected_components
from quarterbook.operators.similarity import find_similar_texts

# Default values shown in reports for attributes missing from the registry.
PLACEHOLDERS = {
    "cnpj": "NAO_ENCONTRADO",
    "razao_social": "OPERADORA_NAO_IDENTIFICADA",
    "modalidade": "DESCONHECIDA",
    "uf": "XX",
}
ATTRIBUTES = tuple(PLACEHOLDERS)

# The active entities file takes precedence over the cancelled entities file.
FILE_ORDER = ("file_rank", "row_id")
IS_CANCELLED = "file_rank = 1"


def with_key(registry: DataFrame) -> DataFrame:
    """Drop rows with a null entity id and add the trimmed id as the ``registro_ans`` join key."""
    return with_columns(
        registry.filter("registro_operadora IS NOT NULL"),
        registro_ans=strip_whitespace("registro_operadora"),
    )


def with_dates(registry: DataFrame) -> DataFrame:
    """Add ``registered_on`` and ``cancelled_on`` as dates."""
    return with_columns_no_pushdown(
        registry,
        registered_on=parse_date("data_registro_ans"),
        cancelled_on=parse_date("data_descredenciamento"),
    )


def master(registry: DataFrame, order_by: Sequence[str] = FILE_ORDER) -> DataFrame:
    """Deduplicate the registry to the first row per entity, so joins to it never fan out and inflate amounts."""
    return first_per_group(with_key(registry), ["registro_ans"], order_by)


def build_master_with_counts(registry: DataFrame) -> DataFrame:
    """Return each entity's master attributes and its registry row count."""
    first_row_expr = f"min_by(struct(row_id, file_rank, {', '.join(ATTRIBUTES)}), struct({', '.join(FILE_ORDER)}))"
    entities = aggregate(
        with_key(registry),
        ["registro_ans"],
        first_row=first_row_expr,
        n_rows="count(*)",
    )
    return entities.selectExpr("registro_ans", "first_row.*", "n_rows")


def build_latest_master(registry: DataFrame) -> DataFrame:
    """Return each entity's most recently registered row, flagging whether it ``differs`` from the master row."""
    latest_rows = master(with_dates(registry), ["registered_on DESC", *FILE_ORDER])
    master_row_ids = master(registry).selectExpr(
        "registro_ans", "row_id AS first_row_id"
    )
    return latest_rows.join(master_row_ids, "registro_ans").selectExpr(
        "registro_ans",
        "row_id",
        *ATTRIBUTES,
        "registered_on",
        "cancelled_on",
        "row_id != first_row_id AS differs",
    )


def get_registered_keys(registry: DataFrame) -> DataFrame:
    """Return the distinct ``registro_ans`` keys with a ``matched`` flag for use in a left join."""
    return with_key(registry).selectExpr("registro_ans", "true AS matched").distinct()


def fill_null_attributes(
    df: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Replace null attributes with their placeholders. Blank strings are left unchanged."""
    return with_columns(
        df, **{name: f"coalesce({name}, '{PLACEHOLDERS[name]}')" for name in attributes}
    )


def enrich_aggregates(
    aggregates: DataFrame, entities: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Left join attributes onto aggregates per entity and quarter, keeping the amounts of unmatched entities."""
    enriched = aggregates.join(
        entities.selectExpr("registro_ans", *attributes), "registro_ans", "left"
    )
    return fill_null_attributes(enriched, attributes)


def enrich_lines(
    lines: DataFrame, entities: DataFrame, attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Like ``enrich_aggregates`` for individual lines, which may be skewed by entity. Adds a ``matched`` flag."""
    entity_lookup = entities.selectExpr("registro_ans", "true AS matched", *attributes)
    enriched = lookup_join(lines, entity_lookup, ["registro_ans"])
    return fill_null_attributes(
        with_columns(enriched, matched="matched IS NOT NULL"), attributes
    )


def compute_churn(entities: DataFrame) -> DataFrame:
    """Count entries, exits and active entities per business type and year, including years with no events."""
    lifecycles = fill_null_attributes(with_dates(entities), ["modalidade"])
    events = lifecycles.filter(
        "registered_on <= coalesce(cancelled_on, registered_on)"
    ).selectExpr(
        "modalidade",
        "stack(2, year(registered_on), true, year(cancelled_on), false) AS (ano, enters)",
    )
    count_exprs = {"n_entered": "count_if(enters)", "n_exited": "count_if(NOT enters)"}
    yearly_counts = materialize(
        aggregate(
            events.filter("ano IS NOT NULL"), ["modalidade", "ano"], **count_exprs
        )
    )
    min_year, max_year = yearly_counts.selectExpr(
        "coalesce(min(ano), 0)", "coalesce(max(ano), 0)"
    ).first()
    year_spine = (
        yearly_counts.select("modalidade")
        .distinct()
        .selectExpr("*", f"explode(sequence({min_year}, {max_year})) AS ano")
    )
    dense_counts = year_spine.join(yearly_counts, ["modalidade", "ano"], "left").fillna(
        0
    )
    return with_columns(
        dense_counts,
        n_active="sum(n_entered - n_exited) OVER (PARTITION BY modalidade ORDER BY ano)",
    )


def build_company_groups(entities: DataFrame) -> DataFrame:
    """Group entities into connected components by shared tax id root or normalized name.

    Each entity is linked only to the smallest key with the same root or name. This yields the same components
    as linking all pairs, with one edge per entity and match key.
    """
    normalized = with_columns(entities, digits=tax_ids.normalize_tax_id("cnpj"))
    root_expr = tax_ids.extract_company_root("digits")
    name_expr = f"nullif({normalize_text('razao_social')}, '')"
    nodes = materialize(
        normalized.selectExpr(
            "registro_ans", f"{root_expr} AS root", f"{name_expr} AS name"
        )
    )
    match_keys = nodes.selectExpr(
        "registro_ans", "posexplode(array(root, name)) AS (kind, trait)"
    ).dropna()
    hubs = aggregate(
        match_keys, ["kind", "trait"], hub="min(registro_ans)", size="count(*)"
    ).filter("size > 1")
    edges = lookup_join(match_keys, hubs, ["kind", "trait"], "inner").selectExpr(
        "registro_ans AS src", "hub AS dst"
    )
    return (
        nodes.selectExpr("registro_ans AS node")
        .join(connected_components(edges), "node", "left")
        .selectExpr(
            "node AS registro_ans",
            "coalesce(component, node) AS group_id",
            "coalesce(size, 1) AS group_size",
        )
    )


def find_similar_names(entities: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Return all pairs of entities whose names have a trigram similarity of at least ``threshold``.

    Names are deduplicated before comparison. Entities are joined back only to the matching name pairs,
    so the last two joins produce no non-matching candidates.
    """
    normalized = with_columns_no_pushdown(
        entities, name=normalize_text("razao_social")
    ).filter("length(name) >= 3")
    entity_names = materialize(normalized.select("registro_ans", "name"))
    name_pairs = materialize(
        find_similar_texts(entity_names.selectExpr("name AS text"), threshold)
    )
    left_matches = materialize(
        lookup_join(
            entity_names.toDF("key_x", "text_a"), name_pairs, ["text_a"], "inner"
        )
    )
    # Repartition by entity to avoid skew when a very common name fans out into many pairs.
    left_matches = left_matches.repartition(
        estimate_num_partitions(left_matches), "key_x"
    )
    entity_pairs = lookup_join(
        left_matches, entity_names.toDF("key_y", "text_b"), ["text_b"], "inner"
    )
    return entity_pairs.filter("text_a != text_b OR key_x < key_y").selectExpr(
        "least(key_x, key_y) AS key_a", "greatest(key_x, key_y) AS key_b", "similarity"
    )

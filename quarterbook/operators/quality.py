"""Data quality checks for report rows. Rules flag rows and never drop them, so that totals are preserved."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns_no_pushdown, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.functions import tax_ids
from quarterbook.functions.money import total
from quarterbook.functions.text import is_not_blank, strip_whitespace

QUALITY_FLAGS = (
    "cnpj_valido",
    "razao_social_valida",
    "valor_valido",
    "registro_conforme",
)


def with_quality_flags(df: DataFrame, amount_col: str = "valor_despesas") -> DataFrame:
    """Add the ``QUALITY_FLAGS``: valid tax id, non-blank name, positive ``amount_col``, and all three combined."""
    flagged = with_columns(
        with_columns_no_pushdown(df, _digits=tax_ids.normalize_tax_id("cnpj")),
        cnpj_valido=tax_ids.is_valid("_digits"),
        razao_social_valida=is_not_blank("razao_social"),
        valor_valido=f"coalesce({amount_col} > 0, false)",
    )
    return with_columns(
        flagged,
        registro_conforme="cnpj_valido AND razao_social_valida AND valor_valido",
    ).drop("_digits")


def build_quality_scorecard(flagged: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count the rows that fail each rule and sum the amounts of the invalid rows, per group."""
    return aggregate(
        flagged,
        group_cols,
        n_rows="count(*)",
        n_bad_cnpj="count_if(NOT cnpj_valido)",
        n_bad_name="count_if(NOT razao_social_valida)",
        n_bad_amount="count_if(NOT valor_valido)",
        n_invalid="count_if(NOT registro_conforme)",
        invalid_amount=total("valor_despesas", where="NOT registro_conforme"),
    )


def validate_tax_ids(registry: DataFrame) -> DataFrame:
    """Return each registry row's tax id validation result and, for valid ids, the number of entities sharing it."""
    normalized = with_columns_no_pushdown(
        registry.select("row_id", "registro_operadora", "cnpj"),
        digits=tax_ids.normalize_tax_id("cnpj"),
    )
    validated = with_columns(normalized, verdict=tax_ids.verdict("digits"))
    entity_count_expr = f"count(DISTINCT {strip_whitespace('registro_operadora')})"
    entity_counts = aggregate(
        validated.filter("verdict = 'valid'"), ["digits"], n_entities=entity_count_expr
    )
    return lookup_join(validated, entity_counts, ["digits"]).select(
        "row_id", "digits", "verdict", "n_entities"
    )

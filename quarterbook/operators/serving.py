"""Serving layer queries: entity list, search, profile, history and statistics.

Requests arrive as a DataFrame and are processed in batch. Identical requests are deduplicated and computed
once, and the result is then joined back to each request.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quarterbook.core.frames import (
    aggregate,
    with_columns_no_pushdown,
    with_columns,
    estimate_num_partitions,
)
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import rank_within_groups, parse_sort_order, top_k_rows
from quarterbook.core.workspace import materialize
from quarterbook.functions.money import parse_serving_amount, total
from quarterbook.functions.text import safe_regex_search
from quarterbook.session import run_concurrently

PROFILE = ("registro_ans", "razao_social", "uf", "modalidade")
LIST_ORDER = ("razao_social NULLS LAST", "cnpj NULLS LAST")
LIST_PAGE_SIZE = 10
MAX_LIST_PAGE_SIZE = 100
HISTORY_PAGE_SIZE = 100

# Maximum number of list entries per block. Search patterns are evaluated one block at a time.
BLOCK_ENTRIES = 512
# Chunk size used when exploding a large page into its positions.
_PAGE_STRETCH = 4096

_PATTERN = "lower(coalesce(search_term, ''))"
_HISTORY_ENTRY = "struct(ano, trimestre, valor_despesas) AS item"
_PAGE_ITEMS = "sort_array(collect_list(struct(pos, item))).item"


def parse_expenses(report: DataFrame) -> DataFrame:
    """Parse the report's ``valor_despesas`` strings as amounts. Unparseable values become zero and their rows are kept."""
    return with_columns(report, valor_despesas=parse_serving_amount("valor_despesas"))


def build_entity_list(expenses: DataFrame) -> DataFrame:
    """Return one row per raw tax id, with the profile from its first row, its row count and its total."""
    entities = aggregate(
        expenses,
        ["cnpj"],
        profile=f"min_by(struct({', '.join(PROFILE)}), row_id)",
        n_rows="count(*)",
        total=total("valor_despesas"),
    )
    return entities.selectExpr("cnpj", "profile.*", "n_rows", "total")


def compute_global_kpis(expenses: DataFrame) -> DataFrame:
    """Return one row with the total, the mean per report row and the tax id count. All are zero for an empty report."""
    entity_totals = aggregate(
        expenses, ["cnpj"], amount="sum(valor_despesas)", n_rows="count(*)"
    )
    return aggregate(
        entity_totals,
        [],
        total_despesas=total("amount"),
        media_trimestral="coalesce(double(sum(amount)) / sum(n_rows), 0)",
        total_operadoras="count(*)",
    )


def get_top_states(expenses: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` states by total expenses. The placeholder state is ranked like any other."""
    state_totals = aggregate(
        expenses.filter("uf IS NOT NULL"), ["uf"], total=total("valor_despesas")
    )
    return top_k_rows(state_totals, ["total DESC", "uf"], k).select(
        "pos", "uf", "total"
    )


def market_statistics(expenses: DataFrame) -> DataFrame:
    """Return the ``compute_global_kpis`` metrics and an array of the top five states, in a single scan of the report."""
    agg_exprs = [
        "grouping(uf) = 1 AS overall",
        "sum(valor_despesas) AS amount",
        "count(*) AS n_rows",
    ]
    subtotals = expenses.groupingSets([["cnpj"], ["uf"]], "cnpj", "uf").agg(
        *map(expr, agg_exprs)
    )
    valid_subtotals = subtotals.filter("overall OR uf IS NOT NULL")
    # Roll the tax id subtotals up into one overall row, which sorts ahead of the states.
    totals = aggregate(
        valid_subtotals,
        ["overall", "uf"],
        total=total("amount"),
        n_rows="sum(n_rows)",
        n_ids="count(*)",
    )
    return aggregate(
        with_columns(
            top_k_rows(totals, ["overall DESC", "total DESC", "uf"], 1 + 5),
            item="struct(uf, total)",
        ),
        [],
        total_despesas=total("total", where="overall"),
        media_trimestral="coalesce(max(double(total) / n_rows) FILTER (WHERE overall), 0)",
        total_operadoras="coalesce(max(n_ids) FILTER (WHERE overall), 0)",
        top_5_uf="sort_array(collect_list(struct(pos, item)) FILTER (WHERE NOT overall)).item",
    )


def build_lookup_responses(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Look up the profile for each ``detail`` request by exact tax id match, flagging whether it was ``found``."""
    detail_requests = requests.filter("endpoint = 'detail'").select(
        "request_id", "cnpj"
    )
    responses = lookup_join(
        detail_requests,
        entities.selectExpr("cnpj", "true AS found", *PROFILE),
        ["cnpj"],
    )
    return responses.selectExpr("request_id", "found IS NOT NULL AS found", *PROFILE)


def _page_count_expr(items: str, page_size: str | int) -> str:
    return f"({items} + {page_size} - 1) div {page_size}"


def _with_paging(requests: DataFrame, endpoint: str, default_size: int) -> DataFrame:
    endpoint_requests = requests.filter(f"endpoint = '{endpoint}'")
    return with_columns(
        endpoint_requests,
        page_no="coalesce(page_no, 1)",
        page_size=f"coalesce(page_size, {default_size})",
    )


def _get_requested_pages(
    requests: DataFrame, item_counts: DataFrame, key: str
) -> DataFrame:
    """Return the distinct non-empty requested pages with their ``first`` and ``last`` item positions."""
    pages = (
        requests.filter("status = 'ok'").select(key, "page_no", "page_size").distinct()
    )
    bounds = {
        "first": "(page_no - 1L) * page_size + 1",
        "last": "least(bigint(page_no) * page_size, n_items)",
    }
    return with_columns(
        lookup_join(pages, item_counts, [key], "inner"), **bounds
    ).filter("first <= last")


def _build_page_responses(
    requests: DataFrame, item_counts: DataFrame, items: DataFrame, key: str, name: str
) -> DataFrame:
    """Build the page for each request with status ``ok``, given each key's ``n_items`` and its ``item`` at each ``pos``.

    Each page is exploded into its item positions, which turns the lookup into an equi-join whose output is
    limited to the requested items.
    """
    page_key = [key, "page_no", "page_size"]
    chunks = with_columns(
        _get_requested_pages(requests, item_counts, key),
        first=f"explode(sequence(first, last, {_PAGE_STRETCH}L))",
    )
    positions = chunks.selectExpr(
        *page_key,
        f"explode(sequence(first, least(first + {_PAGE_STRETCH - 1}, last))) AS pos",
    )
    pages = materialize(
        aggregate(positions.join(items, [key, "pos"]), page_key, items=_PAGE_ITEMS)
    )
    estimated_bytes = pages.selectExpr(
        "coalesce(sum(64L * size(items) + octet_length(string(items))), 0)"
    ).first()[0]

    requests_with_counts = lookup_join(
        requests.selectExpr("request_id", "status", *page_key), item_counts, [key]
    )
    responses = lookup_join(
        requests_with_counts, pages, page_key, table_bytes=estimated_bytes
    )
    output_exprs = {
        "total_items": "coalesce(n_items, 0)",
        "total_pages": _page_count_expr("coalesce(n_items, 0)", "page_size"),
        name: "coalesce(items, array())",
    }
    return responses.selectExpr(
        "request_id",
        "status",
        *(
            f"IF(status = 'ok', {sql}, NULL) AS {column}"
            for column, sql in output_exprs.items()
        ),
    )


def _build_page_documents(
    ranked: DataFrame, group: list[str], page_size: int
) -> DataFrame:
    paginated = with_columns(ranked, page=f"int({_page_count_expr('pos', page_size)})")
    meta_expr = f"""named_struct('total_items', group_size, 'page', page, 'limit', {page_size},
                            'total_pages', {_page_count_expr("group_size", page_size)}) AS meta"""
    return aggregate(
        paginated, [*group, "page", "group_size"], data=_PAGE_ITEMS
    ).selectExpr(*group, "page", "data", meta_expr)


def _select_history_entries(expenses: DataFrame) -> DataFrame:
    return expenses.filter("cnpj IS NOT NULL").selectExpr(
        "cnpj", "row_id", _HISTORY_ENTRY
    )


def build_history_responses(requests: DataFrame, expenses: DataFrame) -> DataFrame:
    """Return one page of the tax id's report rows, ordered by ``row_id``, for each ``history`` request."""
    history_requests = _with_paging(requests, "history", HISTORY_PAGE_SIZE)
    validated = with_columns(
        history_requests, status="IF(page_no < 1 OR page_size < 1, 'invalid', 'ok')"
    )
    entries = materialize(
        lookup_join(
            _select_history_entries(expenses),
            history_requests.select("cnpj").distinct(),
            ["cnpj"],
            "semi",
        )
    )
    item_counts = aggregate(entries, ["cnpj"], n_items="count(*)")
    return _build_page_responses(
        validated,
        item_counts,
        rank_within_groups(entries, ["cnpj"], ["row_id"]),
        "cnpj",
        "entries",
    )


def history_documents(
    expenses: DataFrame, page_size: int = HISTORY_PAGE_SIZE
) -> DataFrame:
    """Paginate each tax id's history into documents with ``data`` and ``meta``."""
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    return _build_page_documents(
        rank_within_groups(_select_history_entries(expenses), ["cnpj"], ["row_id"]),
        ["cnpj"],
        page_size,
    )


def _build_entity_blocks(entities: DataFrame) -> DataFrame:
    """Split the entity list into ``entries`` arrays, with ``block`` ids increasing in list order."""
    sorted_entities = entities.select("razao_social", "cnpj").orderBy(
        parse_sort_order(LIST_ORDER)
    )
    entry_expr = "struct(razao_social, cnpj, lower(razao_social) AS name) AS item"
    indexed = sorted_entities.selectExpr(
        "monotonically_increasing_id() AS pos", entry_expr
    )
    return materialize(
        aggregate(
            with_columns(indexed, block=f"pos div {BLOCK_ENTRIES}"),
            ["block"],
            entries=_PAGE_ITEMS,
        )
    )


def _cross_join_blocks(patterns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Cross join the valid patterns with the blocks.

    A regex match has no equi-join key, so the blocks are hashed into buckets, one per task, and only the patterns
    are replicated to every bucket.
    """
    num_buckets = estimate_num_partitions(blocks)
    replicated_patterns = patterns.filter("is_valid").selectExpr(
        "pattern", f"explode(sequence(0, {num_buckets - 1})) AS lane"
    )
    bucketed_blocks = with_columns(
        blocks, lane=f"pmod(hash(block), {num_buckets})"
    ).repartition(num_buckets, "lane")
    return bucketed_blocks.join(replicated_patterns.hint("shuffle_hash"), "lane")


def _with_match_flags(pairs: DataFrame) -> DataFrame:
    """Add an array flagging which ``entries`` match ``pattern``, with null where the regex overflows the stack."""
    match_expr = f"pattern = '' OR {safe_regex_search('entry.name', 'pattern')} OR {safe_regex_search('entry.cnpj', 'pattern')}"
    return with_columns_no_pushdown(
        pairs, verdicts=f"transform(entries, entry -> {match_expr})"
    )


def search(entities: DataFrame, patterns: DataFrame) -> DataFrame:
    """Return one row per valid pattern from ``search_patterns`` and entity whose lowercased name or tax id matches it.

    Entities on which a pattern overflows the stack are also returned, with ``is_decided`` set to false.
    """
    flagged = _with_match_flags(
        _cross_join_blocks(patterns, _build_entity_blocks(entities))
    )
    matches_expr = (
        "filter(arrays_zip(entries, verdicts), hit -> hit.verdicts IS NOT FALSE)"
    )
    matches = flagged.selectExpr(
        "pattern", f"inline({matches_expr}) AS (entry, verdict)"
    )
    return matches.selectExpr(
        "pattern",
        "entry.razao_social",
        "entry.cnpj",
        "verdict IS NOT NULL AS is_decided",
    )


def _count_matches(patterns: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count matches per pattern and block, with their positions ``low`` to ``high`` and whether evaluation ``failed``.

    Blocks without matches are omitted.
    """
    match_counts = _with_match_flags(_cross_join_blocks(patterns, blocks)).selectExpr(
        "pattern",
        "block",
        "size(array_remove(verdicts, false)) AS n",
        "exists(verdicts, v -> v IS NULL) AS failed",
    )
    cumulative_counts = with_columns(
        match_counts.filter("n > 0"),
        high="sum(n) OVER (PARTITION BY pattern ORDER BY block)",
    )
    return materialize(with_columns(cumulative_counts, low="high - n + 1"))


def _get_page_matches(
    pages: DataFrame, match_counts: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Return the matches and their positions, evaluating only the blocks that overlap a requested page."""

    def with_range_bins(ranges: DataFrame, start_col: str, end_col: str) -> DataFrame:
        return with_columns(
            ranges,
            zone=f"explode(sequence({start_col} div {BLOCK_ENTRIES}, {end_col} div {BLOCK_ENTRIES}))",
        )

    candidates = with_range_bins(pages, "first", "last").join(
        with_range_bins(match_counts, "low", "high"), ["pattern", "zone"]
    )
    overlapping_blocks = (
        candidates.filter("first <= high AND low <= last")
        .select("pattern", "block", "low")
        .distinct()
    )
    matches_expr = "posexplode(filter(entries.cnpj, (cnpj, place) -> verdicts[place])) AS (place, item)"
    matches = _with_match_flags(overlapping_blocks.join(blocks, "block")).selectExpr(
        "pattern", "low", matches_expr
    )
    return matches.selectExpr("pattern", "low + place AS pos", "item")


def search_patterns(requests: DataFrame) -> DataFrame:
    """Return each distinct ``pattern`` in the ``list`` requests, and whether it ``is_valid`` as a Java regex."""
    patterns = (
        requests.filter("endpoint = 'list'")
        .selectExpr(f"{_PATTERN} AS pattern")
        .distinct()
    )
    is_valid_expr = (
        "try_reflect('java.util.regex.Pattern', 'matches', pattern, '') IS NOT NULL"
    )
    return materialize(with_columns(patterns, is_valid=is_valid_expr))


def build_search_responses(requests: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one page of matching tax ids, sorted by name, for each ``list`` request. An empty term matches everything.

    The first pass only counts matches. A term that is an invalid regex, or that overflows the stack on any entry,
    gets the status ``error`` without affecting other requests.
    """
    list_requests = with_columns(
        _with_paging(requests, "list", LIST_PAGE_SIZE), pattern=_PATTERN
    )
    jobs = partial(search_patterns, requests), partial(_build_entity_blocks, entities)
    patterns, blocks = run_concurrently(requests.sparkSession, *jobs)
    match_counts = _count_matches(patterns, blocks)
    failed_patterns = (
        patterns.filter("NOT is_valid")
        .select("pattern")
        .union(match_counts.filter("failed").select("pattern"))
    )
    status_expr = f"""CASE WHEN page_no < 1 OR page_size NOT BETWEEN 1 AND {MAX_LIST_PAGE_SIZE} THEN 'invalid'
                      WHEN failed THEN 'error' ELSE 'ok' END"""
    validated = with_columns(
        lookup_join(
            list_requests,
            with_columns(failed_patterns.distinct(), failed="true"),
            ["pattern"],
        ),
        status=status_expr,
    )
    item_counts = aggregate(match_counts, ["pattern"], n_items="max(high)")
    items = _get_page_matches(
        _get_requested_pages(validated, item_counts, "pattern"), match_counts, blocks
    )
    return _build_page_responses(validated, item_counts, items, "pattern", "cnpjs")


def list_documents(entities: DataFrame, page_size: int = LIST_PAGE_SIZE) -> DataFrame:
    """Paginate the full entity list, sorted by name, into documents with ``data`` and ``meta``."""
    if not 1 <= page_size <= MAX_LIST_PAGE_SIZE:
        raise ValueError(f"page_size must be from 1 to {MAX_LIST_PAGE_SIZE}")
    profiles = entities.selectExpr(
        "razao_social", "cnpj", f"struct(cnpj, {', '.join(PROFILE)}) AS item"
    )
    return _build_page_documents(
        rank_within_groups(profiles, [], LIST_ORDER), [], page_size
    )

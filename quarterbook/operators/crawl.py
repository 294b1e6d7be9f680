"""Link extraction and file selection for the crawler, from a table of fetched directory listings. No network I/O."""

from pyspark.sql import DataFrame

from quarterbook.core.frames import (
    aggregate,
    with_columns_no_pushdown,
    with_columns,
    ensure_min_partitions,
)
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import rank_within_groups, top_k_per_group
from quarterbook.core.workspace import materialize
from quarterbook.functions import links
from quarterbook.functions.text import base_name
from quarterbook.operators.graph import shortest_paths

# A portal's registry directories, each with the substring that identifies the target file's link.
REGISTRY_DIRECTORIES = {
    "active": ("operadoras_de_plano_de_saude_ativas/", "relatorio_cadop"),
    "cancelled": (
        "operadoras_de_plano_de_saude_canceladas/",
        "relatorio_cadop_canceladas",
    ),
}
# The directory with one subdirectory of quarterly archives per year.
LEDGER_DIRECTORY = "demonstracoes_contabeis/"
RECENT_ARCHIVES = 3

_NEWEST_FIRST = ("listed_year DESC", "link_pos")
_YEAR_LINK_PATTERN = r"r'^/*([0-9]{4})/*\z'"
_IS_ARCHIVE_LINK = (
    r"href RLIKE r'(?i)\.zip\z' AND href RLIKE '^[^1-4]*+[1-4][^tT]*+[tT]'"
)
_KNOWN_DIRECTORY_PATTERN = "|".join(
    [
        *(directory for directory, _ in REGISTRY_DIRECTORIES.values()),
        LEDGER_DIRECTORY + "(?:[0-9]{4}/)?",
    ]
)


def extract_page_links(pages_df: DataFrame) -> DataFrame:
    """Return one row per link: the page's columns except ``html``, then ``pos`` on the page, ``href`` and ``abs_url``."""
    page_columns = [name for name in pages_df.columns if name != "html"]
    parsed_pages_df = with_columns_no_pushdown(
        ensure_min_partitions(pages_df), **links.parse_url_parts("url", "base")
    )
    anchors_df = parsed_pages_df.selectExpr(
        "*", f"posexplode({links.extract_anchors('html')}) AS (place, anchor)"
    )
    decoded_df = with_columns_no_pushdown(
        with_columns(anchors_df, written=links.extract_href("anchor")),
        href=links.unescape_html("written"),
    )
    merged_paths_df = with_columns(
        with_columns(decoded_df, **links.parse_url_parts("href", "link")),
        path=links.merge_paths("base", "link"),
    )
    resolved_df = with_columns(
        merged_paths_df, abs_url=links.resolve_url("base", "link", "path")
    )
    return resolved_df.selectExpr(*page_columns, "place + 1 AS pos", "href", "abs_url")


def _filter_known_pages(pages_df: DataFrame) -> DataFrame:
    """Keep fetched pages whose URL is a ``portal`` prefix followed by a ``directory`` that the crawler visits."""
    with_directory_df = with_columns_no_pushdown(
        pages_df.filter("html IS NOT NULL"),
        directory=rf"regexp_substr(url, r'({_KNOWN_DIRECTORY_PATTERN})\z')",
    )
    with_portal_df = with_columns(
        with_directory_df.filter("directory IS NOT NULL"),
        portal="left(url, length(url) - length(directory))",
    )
    return with_portal_df.select("portal", "directory", "url", "html")


def _classify_links(pages_df: DataFrame) -> DataFrame:
    """Classify links by ``kind`` (``active``, ``cancelled``, ``year`` or ``ledger``) and drop all others."""
    registry_cases = " ".join(
        f"WHEN directory = '{directory}' THEN IF(href RLIKE '(?i){href_pattern}', '{kind}', NULL)"
        for kind, (directory, href_pattern) in REGISTRY_DIRECTORIES.items()
    )
    kind_expr = f"""CASE {registry_cases}
                    WHEN directory = '{LEDGER_DIRECTORY}' THEN IF(href RLIKE {_YEAR_LINK_PATTERN}, 'year', NULL)
                    WHEN {_IS_ARCHIVE_LINK} THEN 'ledger' END"""
    year_expr = "int(regexp_substr(IF(kind = 'year', href, directory), '[0-9]{4}')) AS listed_year"
    links_df = with_columns(
        extract_page_links(_filter_known_pages(pages_df)), kind=kind_expr
    ).filter("kind IS NOT NULL")
    links_df = materialize(
        links_df.selectExpr(
            "portal",
            "kind",
            year_expr,
            "pos AS link_pos",
            "href",
            "abs_url AS file_url",
        )
    )
    return lookup_join(
        links_df, pages_df.select("portal").distinct(), ["portal"], "semi"
    )


def extract_year_links(pages_df: DataFrame) -> DataFrame:
    """Return the links to year directories on each portal's ledger page, ranked newest first."""
    years_df = rank_within_groups(
        _classify_links(pages_df).filter("kind = 'year'"), ["portal"], _NEWEST_FIRST
    )
    return years_df.selectExpr(
        "portal", "int(pos) AS pos", "listed_year", "file_url AS abs_url"
    )


def list_candidate_files(pages_df: DataFrame) -> DataFrame:
    """List every file that the crawler could download, with its ``kind``: ``active``, ``cancelled`` or ``ledger``.

    Archives also have a ``listed_year`` and ``visits``, the number of links to that year from the ledger
    directory. Archives from unlinked years are excluded.
    """
    links_df = _classify_links(pages_df)
    year_counts_df = aggregate(
        links_df.filter("kind = 'year'"), ["portal", "listed_year"], visits="count(*)"
    )
    files_df = lookup_join(
        links_df.filter("kind != 'year'"), year_counts_df, ["portal", "listed_year"]
    )
    return files_df.filter("kind != 'ledger' OR visits > 0")


def with_landed_file_id(candidates_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Add the ``file_id`` of the portal's first landed file whose name matches ``href``, or null if there is none."""
    file_names_df = with_columns(files_df, href=base_name("file_path"))
    return lookup_join(
        candidates_df,
        aggregate(file_names_df, ["portal", "href"], file_id="min(file_id)"),
        ["portal", "href"],
    )


def build_manifest(
    candidates_df: DataFrame, max_archives: int = RECENT_ARCHIVES
) -> DataFrame:
    """Build each portal's manifest, numbered by ``pos``: both registry files, then up to ``max_archives`` archives.

    Years are visited newest first, and their archives in page order. A year that is linked twice is visited twice.
    """
    visits_df = candidates_df.selectExpr(
        "*",
        f"explode(sequence(1, int(least(coalesce(visits, 1), {max_archives})))) AS visit",
    )
    order_by = ["listed_year DESC", "visit", "link_pos"]
    selected_df = top_k_per_group(
        visits_df, ["portal", "kind"], order_by, max_archives
    ).filter("kind = 'ledger' OR pos = 1")
    kind_order = ", ".join(f"'{kind}'" for kind in (*REGISTRY_DIRECTORIES, "ledger"))
    pos_expr = f"row_number() OVER (PARTITION BY portal ORDER BY array_position(array({kind_order}), kind), pos)"
    return with_columns(selected_df, pos=pos_expr).drop("visits", "visit", "link_pos")


def list_registry_directories(pages_df: DataFrame) -> DataFrame:
    """Return one row per portal and registry ``kind``, with its ``directory``."""
    stack_args = ", ".join(
        f"'{kind}', '{directory}'"
        for kind, (directory, _) in REGISTRY_DIRECTORIES.items()
    )
    portals_df = pages_df.select("portal").distinct()
    return portals_df.selectExpr(
        "portal",
        f"stack({len(REGISTRY_DIRECTORIES)}, {stack_args}) AS (kind, directory)",
    )


def select_registry_files(pages_df: DataFrame) -> DataFrame:
    """Select the first matching file in each registry directory; ``status`` gives the reason if there is none."""
    matches_df = aggregate(
        list_candidate_files(pages_df).filter("kind != 'ledger'"),
        ["portal", "kind"],
        n_matches="count(*)",
        pick="min_by(struct(href, file_url), link_pos)",
    )
    fetched_df = _filter_known_pages(pages_df).selectExpr(
        "portal", "directory", "true AS has_page"
    )
    directories_df = list_registry_directories(pages_df).join(
        fetched_df, ["portal", "directory"], "left"
    )
    return directories_df.join(matches_df, ["portal", "kind"], "left").selectExpr(
        "portal",
        "kind",
        "CASE WHEN n_matches > 0 THEN 'found' WHEN has_page THEN 'no_match' ELSE 'no_page' END AS status",
        "coalesce(n_matches, 0) AS n_matches",
        "pick.*",
    )


def build_archive_catalog(pages_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Catalog every listed quarterly archive, newest year first, flagging those not yet landed as ``pending``."""
    archives_df = with_landed_file_id(
        list_candidate_files(pages_df).filter("kind = 'ledger'"), files_df
    )
    return rank_within_groups(archives_df, ["portal"], _NEWEST_FIRST).selectExpr(
        "portal",
        "int(pos) AS pos",
        "listed_year",
        "href",
        "file_url",
        "file_id IS NULL AS pending",
    )


def compute_page_depths(pages_df: DataFrame) -> DataFrame:
    """Compute each page's link depth from a portal root and its parent on the shortest path; null if unreachable."""
    nodes_df = pages_df.selectExpr("url AS node")
    link_targets_df = extract_page_links(pages_df.select("url", "html")).selectExpr(
        "url AS src", "regexp_extract(abs_url, '^[^?#]*', 0) AS target"
    )
    # A link may omit the trailing slash of its target URL, so match both forms.
    url_variants_expr = "IF(endswith(node, '/'), array(node, left(node, length(node) - 1)), array(node))"
    url_variants_df = nodes_df.selectExpr(
        "node AS dst", f"explode({url_variants_expr}) AS target"
    )
    edges_df = lookup_join(
        materialize(link_targets_df), url_variants_df, ["target"], "inner"
    ).select("src", "dst")
    paths_df = shortest_paths(
        pages_df.filter("url = portal").selectExpr("url AS node"), edges_df
    )
    return nodes_df.join(paths_df, "node", "left").toDF("url", "depth", "parent_url")

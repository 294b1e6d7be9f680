"""Jobs on the directory listings fetched from the portals."""

from pyspark.sql import DataFrame, SparkSession

from quarterbook.core.workspace import materialize
from quarterbook.operators import crawl
from quarterbook.plans.findings import quarantine_rows
from quarterbook.sources.landing import open_landing
from quarterbook.sources.store import OutputStore
from quarterbook.sources.tables import read_table


def _read_pages(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_table(spark, input_dir, "listing_pages")


def _read_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    return open_landing(spark, input_dir).catalog


def publish_manifest(chosen: DataFrame, store: OutputStore) -> DataFrame:
    """Overwrite the manifest table with the selected files, sorted by portal and position."""
    return store.table("manifest").replace(materialize(chosen).orderBy("portal", "pos"))


def quarantine_unresolved_directories(
    manifest: DataFrame, pages: DataFrame, store: OutputStore
) -> None:
    """Quarantine the registry directories that have no file in the manifest."""
    unresolved_dirs = crawl.list_registry_directories(pages).join(
        manifest, ["portal", "kind"], "anti"
    )
    quarantine_rows(
        unresolved_dirs,
        store.table("registry_warnings"),
        "registry directories have no usable file",
    )


def listing_links(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract all links from each listing in page order and resolve them to absolute URLs."""
    return crawl.extract_page_links(_read_pages(spark, input_dir).select("url", "html"))


def registry_file_pick(spark: SparkSession, input_dir: str) -> DataFrame:
    """Select each portal's registry files, reporting the reason when a file cannot be found."""
    return crawl.select_registry_files(_read_pages(spark, input_dir))


def year_directories(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the year directories linked from each portal, newest first."""
    return crawl.extract_year_links(_read_pages(spark, input_dir))


def latest_quarter_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each portal's first three archives in crawl order, starting from the most recent year."""
    archives = crawl.list_candidate_files(_read_pages(spark, input_dir)).filter(
        "kind = 'ledger'"
    )
    return crawl.build_manifest(archives).select(
        "portal", "pos", "listed_year", "href", "file_url"
    )


def manifest_pending(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the files to download: the distinct manifest entries that are not yet in the landing zone."""
    manifest = crawl.build_manifest(
        crawl.list_candidate_files(_read_pages(spark, input_dir))
    )
    pending = crawl.with_landed_file_id(
        manifest, _read_catalog(spark, input_dir)
    ).filter("file_id IS NULL")
    return pending.select("portal", "kind", "href", "file_url").distinct()


def download_plan(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select each portal's two registry files and three recent archives, flagging those already in the landing zone."""
    pages = _read_pages(spark, input_dir)
    selected_files = crawl.with_landed_file_id(
        crawl.build_manifest(crawl.list_candidate_files(pages)),
        _read_catalog(spark, input_dir),
    )
    plan = selected_files.selectExpr(
        "portal", "pos", "kind", "href", "file_url", "file_id IS NOT NULL AS cached"
    )
    store = OutputStore(spark, output_dir)
    manifest = publish_manifest(plan, store)
    quarantine_unresolved_directories(manifest, pages, store)
    return manifest


def quarter_archive_catalog(spark: SparkSession, input_dir: str) -> DataFrame:
    """List all quarterly archives on the portals, marking those that still need to be backfilled as pending."""
    return crawl.build_archive_catalog(
        _read_pages(spark, input_dir), _read_catalog(spark, input_dir)
    )


def portal_crawl_depth(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each page's crawl depth from the portals' root pages and identify unreachable pages."""
    return crawl.compute_page_depths(_read_pages(spark, input_dir))

from quarterbook.operators import crawl
from tests.builders import PORTAL_URL, make_df, make_listing_html
from tests.compare import assert_rows_equal, collect_rows

# Reference resolution examples from RFC 3986, section 5.4.
RESOLVED_URLS = {
    "g:h": "g:h",
    "g": "http://a/b/c/g",
    "./g": "http://a/b/c/g",
    "g/": "http://a/b/c/g/",
    "/g": "http://a/g",
    "//g": "http://g",
    "?y": "http://a/b/c/d;p?y",
    "#s": "http://a/b/c/d;p?q#s",
    "g?y#s": "http://a/b/c/g?y#s",
    ";x": "http://a/b/c/;x",
    "": "http://a/b/c/d;p?q",
    ".": "http://a/b/c/",
    "./": "http://a/b/c/",
    "..": "http://a/b/",
    "../g": "http://a/b/g",
    "../..": "http://a/",
    "../../../../g": "http://a/g",
    "/./g": "http://a/g",
    "/../g": "http://a/g",
    "g.": "http://a/b/c/g.",
    "..g": "http://a/b/c/..g",
    "./g/.": "http://a/b/c/g/",
    "g;x=1/../y": "http://a/b/c/y",
    "g?y/../x": "http://a/b/c/g?y/../x",
    "g#s/../x": "http://a/b/c/g#s/../x",
    "http:g": "http:g",
}


def extract_links(spark, html: str, url: str = PORTAL_URL):
    return crawl.extract_page_links(
        make_df(spark, "listing_pages", [{"url": url, "html": html}])
    ).orderBy("pos")


def extract_hrefs(spark, html: str) -> list[str]:
    return [href for (href,) in collect_rows(extract_links(spark, html).select("href"))]


def test_links_resolve_per_rfc_3986(spark):
    links_df = extract_links(
        spark, make_listing_html(*RESOLVED_URLS), "http://a/b/c/d;p?q"
    )
    assert dict(collect_rows(links_df.select("href", "abs_url"))) == RESOLVED_URLS


def test_extracts_hrefs_only_from_anchor_tags(spark):
    html = """<!-- <a href="comment"> --><SCRIPT type=x>'<a href="script">'</SCRIPT><link href="link"><abbr href="abbr">
        <a name="top"><a data-href="data"><a title="href='title'"><img alt="<a href='alt'>"><a hreflang=pt>
        <A HREF="1"><a href='2"'><a href=3/ ><a class="a>b" data-href="x"\n href = " 4"><a href="5" href="6"><a href>
        <a title=it's href="7"><a x="y"href="8"/><!-- <a href="unclosed comment">"""
    assert extract_hrefs(spark, html) == ["1", '2"', "3/", " 4", "5", "", "7", "8"]


def test_character_references_are_decoded_once(spark):
    html = make_listing_html(
        "?a=1&amp;b=2&c",
        "&amp;lt;",
        "&#231;&#xE3;&ccedil;&#x1F600;",
        "&unknown;&#0;&#99999999999;&",
    )
    assert extract_hrefs(spark, html) == ["?a=1&b=2&c", "&lt;", "çãç😀", "&unknown;��&"]


def test_decodes_html5_entities_and_references_without_semicolon(spark):
    decoded = {
        "2024&sol;": "2024/",
        "1T2024&period;zip": "1T2024.zip",
        "a&lowbar;b&apos;&bsol;": "a_b'\\",
    }
    decoded |= {
        "a&#47b": "a/b",
        "&#x2F&#128;": "/€",
        "a&amp b": "a& b",
        "?a=1&copy=2&region": "?a=1&copy=2&region",
    }
    assert extract_hrefs(spark, make_listing_html(*decoded)) == list(decoded.values())


def test_long_pages_and_tags_are_fully_parsed(spark):
    html = (
        "<!--"
        + "x " * 200_000
        + "--><a "
        + 'k="v" ' * 20_000
        + "href=first>"
        + make_listing_html(*map(str, range(20_000)))
    )
    assert extract_hrefs(spark, html) == ["first", *map(str, range(20_000))]


def test_manifest_fills_from_previous_year_in_listing_order(spark):
    root_url = PORTAL_URL + crawl.LEDGER_DIRECTORY
    pages = [
        {
            "url": root_url,
            "html": make_listing_html("?C=N;O=D", "../", "2024/", "2025/"),
        },
        {
            "url": root_url + "2025/",
            "html": make_listing_html("notes.pdf", "1T2025.zip"),
        },
        {
            "url": root_url + "2024/",
            "html": make_listing_html(
                "1T2024.zip", "2T2024.zip", "3T2024.zip", "4T2024.zip"
            ),
        },
        {"url": root_url + "2026/", "html": make_listing_html("1T2026.zip")},
    ]
    manifest_df = crawl.build_manifest(
        crawl.list_candidate_files(make_df(spark, "listing_pages", pages))
    )
    assert_rows_equal(
        manifest_df.select("pos", "href"),
        [(1, "1T2025.zip"), (2, "1T2024.zip"), (3, "2T2024.zip")],
    )

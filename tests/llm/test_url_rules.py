import random
import re

import pytest

from quarterbook.core.frames import create_local_df
from quarterbook.llm import queries, queries_sql
from quarterbook.llm.url_rules import apply_url_rules
from tests.compare import assert_matches_sql, assert_rows_equal

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id bigint, url string"


def compute_expected_verdict(url: str | None, rules: list[tuple]) -> tuple:
    host_and_path = re.split("[?#]", (url or "").partition("://")[2])[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (
            len(host_suffix + path_prefix),
            len(host_suffix),
            verdict,
            host_suffix + path_prefix,
        )
        for host_suffix, path_prefix, verdict in rules
        if f".{host}".endswith(f".{host_suffix}") and path.startswith(path_prefix)
    ]
    *_, verdict, rule = max(matching_rules, default=("allow", None))
    return host, path, rule, verdict


def check(spark, urls: list, rules: list[tuple]) -> None:
    pages = [(i % 7 or None, url) for i, url in enumerate(urls)]
    result_df = apply_url_rules(
        create_local_df(spark, pages, PAGES_SCHEMA),
        create_local_df(spark, rules, RULES_SCHEMA),
    )
    assert_rows_equal(
        result_df,
        [(*page, *compute_expected_verdict(page[1], rules)) for page in pages],
    )


def test_sample_pages_match_sql(spark, tables):
    assert_matches_sql(
        queries.url_verdicts(spark, tables), tables, queries_sql.URL_VERDICTS
    )


def test_edge_case_urls_match_brute_force(spark):
    # Synthetic test URLs.
    urls = [
        None,
        None,
        "",
        "example.net/en/",
        "://",
        "://net",
        "x://net/",
        "x://.net/",
        "x://net./",
        "x://xnet/",
    ]
    urls += [
        "HTTP://WWW.Example.NET/en/",
        "http://example.net/EN/",
        "http://badexample.net/en/",
        "a://É.net/é",
    ]
    urls += [
        "http://example.net:80/en/",
        "http://example.net?/en/",
        "http://example.net/en#/",
        "a://b.org/fr/\n",
    ]
    urls += ["/go?to=http://example.com/de/x", "http://a.com/http://b.net/"]
    urls += ["http://" + "a." * 3000 + "net/" + "b" * 10**6]
    check(spark, urls, queries.URL_RULES)


@pytest.mark.parametrize("seed", [0, 1])
def test_nested_rules_and_skewed_host_across_range_partitions(
    spark, large_scale_paths, seed
):
    rng = random.Random(seed)

    def random_host() -> str:
        return ".".join(
            rng.choices(["a", "b", "a-b", "é", "x" * 40], k=rng.randint(1, 4))
        )

    def random_path() -> str:
        return "".join(
            rng.choices(
                ["/", "/p", "/pq", "/\U0010ffff", "/" + "y" * 50], k=rng.randint(0, 4)
            )
        )

    rules = [
        (random_host(), random_path(), rng.choice(["allow", "block"]))
        for _ in range(400)
    ]
    check(
        spark,
        [
            f"http://{rng.choice([random_host(), random_host(), 'b.a.a'])}{random_path()}"
            for _ in range(3000)
        ],
        rules,
    )


def test_handles_empty_pages_or_rules(spark):
    check(spark, [], queries.URL_RULES)
    check(spark, ["http://example.net/"], [])


def test_overwrites_conflicting_columns_and_applies_default_verdict(spark):
    pages_df = create_local_df(
        spark, [(1, "http://a.org"), (2, "http://a.com")], PAGES_SCHEMA
    )
    conflicting_df = pages_df.selectExpr(
        "*", "1 AS Host", "2 AS key", "map(3, 3) AS row", "4 AS salt", "5 AS verdict"
    )
    result_df = apply_url_rules(
        conflicting_df,
        create_local_df(spark, [("ORG", None, "allow")], RULES_SCHEMA),
        default="block",
    )
    assert result_df.columns == [
        "page_id",
        "url",
        "key",
        "row",
        "salt",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    assert_rows_equal(
        result_df.select("page_id", "salt", "rule", "verdict"),
        [(1, 4, "org", "allow"), (2, 4, None, "block")],
    )


@pytest.mark.parametrize(
    "rule", [(None, "/", "block"), ("net", "en", "block"), ("net", "/", "maybe")]
)
def test_raises_on_malformed_rule(spark, rule):
    with pytest.raises(Exception, match="Not a valid URL rule"):
        apply_url_rules(
            create_local_df(spark, [], PAGES_SCHEMA),
            create_local_df(spark, [rule], RULES_SCHEMA),
        )

import random
import statistics
from collections import Counter

import pytest

from quarterbook.core import ordering
from quarterbook.core.frames import create_local_df
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import (
    exact_median,
    first_per_group,
    rank_within_groups,
    with_global_row_number,
)
from tests.compare import assert_rows_equal, get_physical_plan, collect_rows

pytestmark = pytest.mark.usefixtures("large_scale_paths")


@pytest.fixture
def skewed(spark, monkeypatch):
    """Return 3,000 rows, about half with one hot key and a tenth with a null key."""
    monkeypatch.setattr(ordering, "SMALL_GROUP_ROWS", 500)
    rng = random.Random(7)
    rows = [
        (n, rng.choices(["hot", None, str(n % 300)], [5, 1, 4])[0], rng.randrange(50))
        for n in range(3000)
    ]
    return create_local_df(spark, rows, "id long, key string, value long")


def get_max_partition_share(df) -> float:
    """Return the largest partition's share of rows. Collects all columns so the optimiser cannot prune unused steps."""
    partition_sizes = Counter(
        row[0]
        for row in collect_rows(df.selectExpr("spark_partition_id() AS task", "*"))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def test_global_row_numbers_are_consecutive_across_partitions(skewed):
    numbered_df = with_global_row_number(skewed, ["key NULLS LAST", "value DESC", "id"])
    expected = sorted(
        collect_rows(skewed), key=lambda row: (row[1] is None, row[1], -row[2], row[0])
    )
    assert collect_rows(numbered_df) == [
        (pos, *row) for pos, row in enumerate(expected, 1)
    ]
    assert get_max_partition_share(numbered_df) < 0.25


@pytest.mark.parametrize(
    "group", [["key"], [], ["value"]], ids=["hot group", "whole table", "small groups"]
)
def test_rank_within_groups_matches_window_and_splits_skewed_groups(skewed, group):
    partition_clause = f"PARTITION BY {group[0]}" if group else ""
    expected_df = skewed.selectExpr(
        "id",
        f"row_number() OVER ({partition_clause} ORDER BY value DESC, id)",
        f"count(*) OVER ({partition_clause})",
        f"sum(value) OVER ({partition_clause} ORDER BY value DESC, id)",
        f"sum(value) OVER ({partition_clause})",
    )
    ranked_df = rank_within_groups(skewed, group, ["value DESC", "id"], weight="value")
    assert_rows_equal(
        ranked_df.select("id", "pos", "group_size", "running_weight", "group_weight"),
        collect_rows(expected_df),
    )
    assert get_max_partition_share(ranked_df) < 0.45


@pytest.mark.parametrize(
    "value", ["value", "id * id % 1000003"], ids=["many ties", "distinct"]
)
def test_exact_median(spark, skewed, value):
    varied_groups_df = spark.range(20_100).selectExpr(
        "id", "'size ' || int(sqrt(2 * id + 1) + 0.5)", "id % 3"
    )
    df = skewed.union(varied_groups_df).selectExpr("key", f"{value} AS x")
    groups = {}
    for key, x in collect_rows(df):
        groups.setdefault(key, []).append(x)
    expected = [
        (key, float(statistics.median(values)), len(values))
        for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(df.repartition(8), ["key"], "x"), expected)


def test_first_per_group_reduces_before_shuffle(skewed):
    assert (
        "Partial"
        in get_physical_plan(first_per_group(skewed, ["key"], ["id"])).split(
            "Exchange"
        )[1]
    )


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    labels = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        *((str(n), n) for n in range(0, 400, 2)),
    ]
    lookup_df = create_local_df(spark, labels, "key string, label long")
    assert_rows_equal(
        lookup_join(skewed, lookup_df, ["key"], how),
        collect_rows(skewed.join(lookup_df, "key", how)),
    )


def test_lookup_join_spreads_hot_key_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").count()
    assert get_max_partition_share(skewed.join(lookup_df, "key")) > 0.5
    assert (
        get_max_partition_share(lookup_join(skewed, lookup_df, ["key"], "inner")) < 0.25
    )


def test_lookup_join_broadcasts_only_below_threshold(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1000"})
    df = spark.range(10_000)
    assert "Broadcast" in get_physical_plan(lookup_join(df, spark.range(100), ["id"]))
    assert "Broadcast" not in get_physical_plan(
        lookup_join(df, spark.range(1000), ["id"])
    )

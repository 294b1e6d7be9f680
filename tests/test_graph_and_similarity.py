import random
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise

import pytest

from quarterbook.core.frames import create_local_df
from quarterbook.operators import graph, registry
from quarterbook.operators.similarity import find_similar_texts
from tests.builders import make_df, records
from tests.compare import assert_rows_equal, collect_rows


def test_connected_components_of_long_chain_star_and_pairs(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    rng = random.Random(3)
    nodes = rng.sample(range(10_000), 1000)
    chain = nodes[:600]
    star = nodes[600:900]
    pairs = list(zip(nodes[900::2], nodes[901::2]))
    edges = [*pairwise(chain), *((star[0], node) for node in star), *pairs, *pairs]
    rng.shuffle(edges)
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, *pairs)
        for node in component
    ]
    assert_rows_equal(
        graph.connected_components(create_local_df(spark, edges, "src long, dst long")),
        expected,
    )


@pytest.mark.parametrize("block_links", [40, graph.MAX_LINKS_PER_BLOCK])
def test_shortest_paths_are_independent_of_block_size(spark, block_links):
    rng = random.Random(5)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(150)]
    edges += [
        *((7, node) for node in range(100, 200)),
        *pairwise(range(199, 320)),
        (319, 0),
        (900, 901),
    ]
    expected, frontier = {0: (0, None), 1: (0, None)}, [0, 1]
    while frontier:
        frontier_edges = sorted(
            (src, dst) for src, dst in edges if src in frontier and dst not in expected
        )
        for src, dst in frontier_edges:
            expected.setdefault(dst, (expected[src][0] + 1, src))
        frontier = [dst for _, dst in frontier_edges]
    sources_df = spark.range(2).toDF("node")
    paths_df = graph.shortest_paths(
        sources_df, create_local_df(spark, edges, "src long, dst long"), block_links
    )
    assert_rows_equal(paths_df, [(node, *path) for node, path in expected.items()])


@pytest.mark.parametrize("threshold", [0.3, 0.7, 1.0])
def test_find_similar_texts_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(11)
    texts = {"AAA", "AAAA", "AAAB", "ABAB", "BABA", "AB😀", "AB😀A"}
    for length in [4, 5, 6, 9, 14, 30, 60, 75, 85, 110, 200] * 3:
        text = "".join(rng.choices("ABCDEFGHI ", k=length))
        for _ in range(7):
            texts.add(text)
            edit_pos = rng.randrange(len(text))
            text = (
                text[:edit_pos]
                + "".join(rng.choices("ABCÉ", k=rng.randint(1, 1 + length // 8)))
                + text[edit_pos + 1 :]
            )
    trigrams = {
        text: {text[start : start + 3] for start in range(len(text) - 2)}
        for text in texts
    }
    expected = [
        (a, b, float(similarity))
        for a, b in combinations_with_replacement(sorted(texts), 2)
        if (
            similarity := Fraction(
                len(trigrams[a] & trigrams[b]), len(trigrams[a] | trigrams[b])
            )
        )
        >= Fraction(str(threshold))
    ]
    texts_df = create_local_df(
        spark, [(text,) for text in [*texts, "AAA", "AB", None]], "text string"
    )
    pairs_df = find_similar_texts(texts_df, threshold)
    assert_rows_equal(
        [(*sorted(pair), similarity) for *pair, similarity in collect_rows(pairs_df)],
        expected,
    )


def test_all_entities_sharing_a_name_are_paired_and_grouped(spark, large_scale_paths):
    rows = [
        (f"{n:03d}", " vida  plena" if n % 2 else "VIDA PLENA") for n in range(60)
    ] + [("999", "VIDA PLENAS")]
    entities_df = registry.master(
        make_df(
            spark, "registry_rows", records("registro_operadora razao_social", *rows)
        )
    )
    assert_rows_equal(
        registry.find_similar_names(entities_df)
        .distinct()
        .groupBy("similarity")
        .count(),
        [(1.0, 1770), (8 / 9, 60)],
    )
    assert_rows_equal(
        registry.build_company_groups(entities_df).drop("registro_ans").distinct(),
        [("000", 60), ("999", 1)],
    )

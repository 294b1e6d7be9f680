"""Graph algorithms on an edge list with the columns ``src`` and ``dst``.

Both algorithms iterate until convergence. Between shuffles, each block of edges is fully traversed locally,
so the number of iterations depends on how often a path crosses blocks and not on its length.
"""

import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import first_per_group
from quarterbook.core.workspace import materialize

MAX_LINKS_PER_BLOCK = 20_000


def _iter_rows(table: pa.Table | pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    return zip(*(table[column].to_pylist() for column in columns))


def _contract_within_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run union-find on each batch of edges, mapping every node to the lowest-ranked node connected to it."""
    for batch in batches:
        parents = {}

        def find_root(node: tuple) -> tuple:
            while (parent := parents.setdefault(node, node)) != node:
                parents[node] = parents[parent]
                node = parents[node]
            return node

        for src, dst in zip(
            _iter_rows(batch, "src_rank", "src"), _iter_rows(batch, "dst_rank", "dst")
        ):
            low, high = sorted([find_root(src), find_root(dst)])
            parents[high] = low
        ranks, representatives = zip(*map(find_root, list(parents)))
        node_type = batch["src"].type
        nodes = pa.array([node for _, node in parents], node_type)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": pa.array(representatives, node_type),
                "rank": pa.array(ranks, pa.int64()),
            }
        )


def _choose_representatives(links: DataFrame, step: int) -> DataFrame:
    ranked = with_columns(
        links, src_rank=f"xxhash64({step}, src)", dst_rank=f"xxhash64({step}, dst)"
    )
    node_type = links.schema["src"].dataType.simpleString()
    candidates = ranked.mapInArrow(
        _contract_within_batches, f"node {node_type}, leader {node_type}, rank bigint"
    )
    return aggregate(
        candidates, ["node"], leader="min_by(leader, struct(rank, leader))"
    )


def _relabel_nodes(df: DataFrame, column: str, representatives: DataFrame) -> DataFrame:
    joined = lookup_join(df, representatives.toDF(column, "leader"), [column])
    return joined.drop(column).withColumnRenamed("leader", column)


def _resolve_representatives(step_mappings: list[DataFrame]) -> DataFrame:
    """Label each node with its final ``leader`` and the ``step`` of that merge; the pair identifies its component."""
    labels = step_mappings[-1].selectExpr(
        "node", "leader", f"{len(step_mappings) - 1} AS step"
    )
    for step in reversed(range(len(step_mappings) - 1)):
        joined = lookup_join(
            step_mappings[step], labels.toDF("leader", "later", "step"), ["leader"]
        )
        labels = materialize(
            joined.selectExpr(
                "node",
                "coalesce(later, leader) AS leader",
                f"coalesce(step, {step}) AS step",
            )
        )
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (the smallest node in it) and the component's ``size``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the nearby node with the
    lowest hash. The graph never grows, and even a long chain contracts in a logarithmic number of steps.
    """
    links = materialize(links.filter("src != dst"))
    step_mappings = []
    while not step_mappings or not links.isEmpty():
        step_mappings.append(
            materialize(_choose_representatives(links, len(step_mappings)))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(links, "src", step_mappings[-1]), "dst", step_mappings[-1]
        ).filter("src != dst")
        links = materialize(
            contracted.selectExpr(
                "least(src, dst) AS src", "greatest(src, dst) AS dst"
            ).distinct()
        )

    labels = _resolve_representatives(step_mappings)
    components = aggregate(
        labels, ["step", "leader"], component="min(node)", size="count(*)"
    )
    return lookup_join(labels, components, ["step", "leader"]).select(
        "node", "component", "size"
    )


def _traverse_block(seeds: pa.Table, links: pa.Table) -> pa.Table:
    """Return the minimum depth and parent of every node reachable from the seeds within one block."""
    adjacency = defaultdict(list)
    for src, dst in _iter_rows(links, "src", "dst"):
        adjacency[src].append(dst)
    block = links["block"][0].as_py()
    queue = sorted(_iter_rows(seeds, "depth", "node"))
    visited = {}
    while queue:
        depth, node = heapq.heappop(queue)
        for target in adjacency.pop(node, ()):
            if target not in visited:
                visited[target] = {
                    "node": target,
                    "depth": depth + 1,
                    "parent": node,
                    "block": block,
                }
                heapq.heappush(queue, (depth + 1, target))
    node_type = seeds["node"].type
    schema = pa.schema(
        {
            "node": node_type,
            "depth": pa.int32(),
            "parent": node_type,
            "block": pa.int64(),
        }
    )
    return pa.Table.from_pylist(list(visited.values()), schema)


def shortest_paths(
    start_nodes: DataFrame, links: DataFrame, max_block_size: int = MAX_LINKS_PER_BLOCK
) -> DataFrame:
    """Return each ``node`` reachable from ``start_nodes``, with its ``depth`` and its smallest ``parent``.

    Edges are sorted by source and split into blocks of at most ``max_block_size``, which co-locates the pages of
    one site. When a node's depth decreases, it seeds the other blocks that contain its outgoing edges.
    """
    sorted_links = links.filter("src != dst").distinct().orderBy("src", "dst")
    links = materialize(
        with_columns(
            sorted_links, block=f"monotonically_increasing_id() div {max_block_size}"
        )
    )
    node_blocks = links.selectExpr("src AS node", "block AS home").distinct()
    frontier = start_nodes.selectExpr(
        "node", "0 AS depth", "nullif(node, node) AS parent", "-1L AS block"
    )
    results = [frontier]
    while True:
        seeds = frontier.join(node_blocks, "node").filter("home != block")
        seeds = materialize(seeds.selectExpr("node", "depth", "home AS block"))
        visited = reduce(DataFrame.union, results)
        if seeds.isEmpty():
            return first_per_group(visited, ["node"], ["depth", "parent"]).drop("block")
        if len(results) > 2:
            results = [
                visited := materialize(
                    first_per_group(visited, ["node"], ["depth", "parent"])
                )
            ]
        active_links = lookup_join(
            links, seeds.select("block").distinct(), ["block"], "semi"
        )
        traversed = (
            seeds.groupBy("block")
            .cogroup(active_links.groupBy("block"))
            .applyInArrow(_traverse_block, frontier.schema)
        )
        results.append(materialize(traversed))
        min_depths = aggregate(visited, ["node"], known_depth="min(depth)")
        candidates = first_per_group(results[-1], ["node"], ["depth", "block"]).join(
            min_depths, "node", "left"
        )
        frontier = candidates.filter("known_depth IS NULL OR depth < known_depth").drop(
            "known_depth"
        )

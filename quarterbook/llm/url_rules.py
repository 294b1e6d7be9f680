"""Allow or block URLs by host and path rules, using a sort-merge range join built only from SQL functions.

With its labels reversed, a host is a prefix of all its subdomains: ``net.example.`` of ``net.example.blog.``. The keys
that start with a prefix form an interval, and such intervals nest. URLs and rules are sorted together and swept once
for the hosts and once for the paths under them, so neither side has to fit in memory.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.workspace import materialize
from quarterbook.llm.corpus import unnest_columns, nest_columns

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "'://([^/?#]*)([^?#]*)'"


def _lower_ascii(expr: str) -> str:
    return f"translate({expr}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def _reversed_host_key(host: str) -> str:
    return f"concat(array_join(reverse(split({host}, '[.]')), '.'), '.')"


def _with_prefix_stack(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Add ``stack``, the lengths of all ``prefixes`` that each point's ``key`` starts with, longest last.

    This is a sweep-line algorithm. Every open interval is a prefix of the current key, so its length identifies it, and
    the stack is a bitset that each open and close event toggles. The events are range-partitioned, and each partition
    is swept by its own task, starting from the cumulative XOR of all preceding partitions.
    """
    prefixes = prefixes.toDF("prefix").distinct()
    word_indices = sorted(
        i for (i,) in prefixes.selectExpr("length(prefix) div 64").distinct().collect()
    ) or [0]
    masks = {
        f"bits_{i}": f"IF(length div 64 = {i}, shiftleft(1L, length % 64), 0L)"
        for i in word_indices
    }

    # Byte 0xFF never occurs in UTF-8, so the close event sorts after every key that starts with the prefix.
    endpoints = "explode(array(binary(prefix), concat(binary(prefix), X'FF'))) AS place"
    bounds = prefixes.selectExpr(
        endpoints, "length(prefix) AS length", "false AS is_point"
    )
    events = with_columns(points, place="binary(key)", is_point="true").unionByName(
        bounds, allowMissingColumns=True
    )
    partitioned = materialize(
        with_columns(
            events.repartitionByRange("place", "is_point"),
            range_no="spark_partition_id()",
        )
    )

    preceding_window = "PARTITION BY range_no * 0 ORDER BY range_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    totals = aggregate(
        partitioned,
        ["range_no"],
        **{name: f"bit_xor({mask})" for name, mask in masks.items()},
    )
    initial_bits = with_columns(
        totals,
        **{
            name: f"coalesce(bit_xor({name}) OVER ({preceding_window}), 0L)"
            for name in masks
        },
    )

    running_window = (
        "PARTITION BY range_no ORDER BY place, is_point ROWS UNBOUNDED PRECEDING"
    )
    running_bits = {
        name: f"{name} ^ bit_xor({mask}) OVER ({running_window})"
        for name, mask in masks.items()
    }
    # Safe to broadcast: there is only one row per shuffle partition.
    swept = with_columns(
        partitioned.join(broadcast(initial_bits), "range_no"), **running_bits
    ).filter("is_point")
    lengths = (
        f"filter(sequence({64 * i}, {64 * i + 63}), n -> getbit(bits_{i}, n % 64) = 1)"
        for i in word_indices
    )
    return swept.selectExpr(*points.columns, f"concat({', '.join(lengths)}) AS stack")


def _normalize_rules(rules: DataFrame) -> DataFrame:
    is_valid = f"verdict IN {VERDICTS} AND host RLIKE '^[^/]+$' AND coalesce(path, '') RLIKE '^(/[^?#]*)?$'"
    error_expr = "raise_error(concat('Not a valid URL rule: ', to_json(struct(host, path, verdict))))"
    normalized = rules.selectExpr(
        f"{_lower_ascii('host')} AS host",
        "coalesce(path, '') AS path",
        f"IF({is_valid}, verdict, {error_expr}) AS verdict",
    )
    deduplicated = aggregate(
        normalized,
        ["host", "path"],
        verdict="IF(bool_or(verdict = 'block'), 'block', 'allow')",
    )
    keyed = with_columns(deduplicated, host_key=_reversed_host_key("host"))
    return keyed.selectExpr(
        "host_key",
        "concat(host_key, path) AS rule_key",
        "concat(host, path) AS rule",
        "verdict",
    )


def _match_longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule_key`` for each distinct ``host`` and ``path`` that matches a rule."""
    host_stacks = _with_prefix_stack(
        with_columns(urls, key=f"concat({_reversed_host_key('host')}, path)"),
        rules.select("host_key"),
    )
    host_matches = host_stacks.selectExpr(
        "host", "path", "key", "explode(stack) AS host_length"
    )
    # The URL's host is appended only as a salt, to spread common paths across partitions. Paths never contain "#".
    probes = materialize(
        with_columns(
            host_matches, key="concat(left(key, host_length), path, '#', host)"
        )
    )
    path_matches = _with_prefix_stack(probes, rules.select("rule_key")).filter(
        "size(stack) > 0"
    )
    longest_matches = with_columns(
        path_matches, rule_key="left(key, element_at(stack, -1))"
    )
    return aggregate(
        longest_matches,
        ["host", "path"],
        rule_key="max_by(rule_key, struct(length(rule_key), host_length))",
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, its longest matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, includes any port, and has its ASCII letters
    lowercased. The path continues up to ``?`` or ``#``. ``rules`` has ``host``, ``path`` and ``verdict`` columns. A
    rule matches URLs on its host or any subdomain whose path starts with the rule's path. Ties in rule length go to the
    longer host, and a rule listed with both verdicts blocks. A null rule path matches every path; a malformed rule
    raises an error.

    If no rule matches, ``rule`` is null and the verdict is ``default``. A URL that is null or lacks ``://`` has an
    empty host and path, and long URLs are not truncated. Duplicate rows are preserved. Other columns pass through,
    except that those with the same name as an output column are overwritten. Either input may be empty.
    """
    if default not in VERDICTS:
        raise ValueError(f"default must be one of {VERDICTS}")
    host, path = (
        f"regexp_extract(coalesce(string(url), ''), {_HOST_AND_PATH_PATTERN}, {group})"
        for group in (1, 2)
    )
    parsed = nest_columns(
        pages, host=_lower_ascii(host), path=path, salt="xxhash64(string(struct(*)))"
    )
    rules = materialize(_normalize_rules(rules))
    best_matches = materialize(
        _match_longest_rules(parsed.select("host", "path").distinct(), rules)
    )
    verdicts = lookup_join(
        best_matches, rules.select("rule_key", "rule", "verdict"), ["rule_key"], "inner"
    )
    joined = lookup_join(parsed, verdicts, ["host", "path"], salt_from="salt")
    return unnest_columns(
        with_columns(joined, verdict=f"coalesce(verdict, '{default}')"),
        "host",
        "path",
        "rule",
        "verdict",
    )

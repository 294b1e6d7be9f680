"""Format chosen/rejected conversation pairs for preference training, using only built-in SQL functions."""

from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, length, lit

from quarterbook.core.frames import aggregate, with_columns
from quarterbook.core.joins import lookup_join
from quarterbook.core.ordering import rank_within_groups
from quarterbook.core.workspace import materialize

SIDES = ("chosen", "rejected")

_TURN_ORDER = ("turn", "role", "text")
_IS_ONE_SIDED = "int(chosen != rejected)"


class ChatTemplate(NamedTuple):
    """Delimiters rendered around each turn. The loss mask covers a trained turn's text and its ``end_of_turn``."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"


def _union_sides(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    # Wrap the id in a struct to make it a null-safe join key.
    columns = [
        "struct(conv_id) AS pair",
        "bigint(turn) AS turn",
        "coalesce(string(role), 'unknown') AS role",
        "coalesce(string(text), '') AS text",
    ]
    return chosen.selectExpr(*columns, "true AS preferred").union(
        rejected.selectExpr(*columns, "false")
    )


def _deduplicate_turns(turns: DataFrame) -> DataFrame:
    """Return one row per distinct turn of a pair, with flags for the sides that contain it."""
    return aggregate(
        turns,
        ["pair", *_TURN_ORDER],
        chosen="bool_or(preferred)",
        rejected="bool_or(NOT preferred)",
    )


def _number_turns(turns: DataFrame, max_rows: int) -> Iterator[DataFrame]:
    """Yield the deduplicated turns with their ``pos`` and ``running_weight``, the running count of one-sided turns.

    Pairs of up to ``max_rows`` rows need a single shuffle for all the steps. Longer pairs are range-partitioned.
    """
    long_pairs = materialize(
        aggregate(turns, ["pair"], n="count(*)").filter(f"n > {max_rows}").drop("n")
    )
    window = f"OVER (PARTITION BY pair ORDER BY {', '.join(_TURN_ORDER)} ROWS UNBOUNDED PRECEDING)"
    deduplicated = _deduplicate_turns(
        lookup_join(turns, long_pairs, ["pair"], "anti", salt_from="turn").repartition(
            "pair"
        )
    )
    yield with_columns(
        deduplicated,
        pos=f"sum(1) {window}",
        running_weight=f"sum({_IS_ONE_SIDED}) {window}",
    )
    if not long_pairs.isEmpty():
        deduplicated = _deduplicate_turns(
            lookup_join(turns, long_pairs, ["pair"], "semi", salt_from="turn")
        )
        yield rank_within_groups(
            materialize(deduplicated), ["pair"], _TURN_ORDER, weight=_IS_ONE_SIDED
        )


def _render_turns(
    turns: DataFrame, template: ChatTemplate, trained_roles: Sequence[str]
) -> DataFrame:
    header = concat(lit(template.before_role), "role", lit(template.after_role))
    body = concat("text", lit(template.end_of_turn))
    return turns.withColumns(
        {
            "rendered": concat(header, body, lit(template.after_turn)),
            "loss_start": length(header),
            "loss_end": length(header) + length(body),
            "trained": col("role").isin(*trained_roles),
        }
    )


def _loss_spans(turns_col: str) -> str:
    """Build the SQL expression for the loss mask spans of the concatenated turns in ``turns_col``."""
    span_expr = "named_struct('start', so_far.length + t.loss_start, 'end', so_far.length + t.loss_end)"
    return f"""aggregate(
        {turns_col},
        named_struct('length', 0L, 'spans', CAST(array() AS array<struct<start: bigint, end: bigint>>)),
        (so_far, t) -> named_struct(
            'length', so_far.length + length(t.rendered),
            'spans', IF(t.trained, array_append(so_far.spans, {span_expr}), so_far.spans)),
        so_far -> so_far.spans)"""


def _assemble_pairs(turns: DataFrame, turns_per_row: int) -> DataFrame:
    tagged_turns = with_columns(
        turns,
        part=f"int((pos - 1) div {turns_per_row})",
        prompt="running_weight = 0",
        **{side: f"{side} AND running_weight > 0" for side in SIDES},
    )
    fields = "pos, prompt, chosen, rejected, rendered, trained, loss_start, loss_end"
    pairs = aggregate(
        tagged_turns,
        ["pair", "part"],
        turns=f"sort_array(collect_list(struct({fields})))",
    )
    sections = ("prompt", *SIDES)
    return with_columns(
        pairs, **{f"{name}_turns": f"filter(turns, t -> t.{name})" for name in sections}
    ).selectExpr(
        "pair.conv_id",
        "part",
        *(f"array_join({name}_turns.rendered, '') AS {name}" for name in sections),
        *(f"{_loss_spans(f'{side}_turns')} AS {side}_mask" for side in SIDES),
        *(f"size({name}_turns) AS n_{name}_turns" for name in sections),
    )


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_roles: Sequence[str] = ("assistant",),
    turns_per_row: int = 1024,
) -> DataFrame:
    """Render the common prefix of both sides as ``prompt``, and the remaining turns as two completions with loss masks.

    Both inputs have ``conv_id``, ``turn``, ``role`` and ``text``. A turn is common if the other side has one with the
    same number, role and text; the prompt ends at the first turn that differs, even if later turns match again. The
    result has ``conv_id``, ``part``, ``prompt``, ``chosen`` and ``rejected``, the turn count of each, and
    ``chosen_mask`` and ``rejected_mask``: the code point spans (``end`` exclusive) written by ``trained_roles``.

    A pair normally produces one row, with ``part`` 0. A pair with more than ``turns_per_row`` turns is split into
    several parts, so no task holds all of it. The parts concatenate in order, and mask offsets are relative to each part.

    Identical sides give empty completions, and a missing side gives an empty prompt and one empty completion. A null
    text becomes empty, a null role becomes ``unknown``, a null turn sorts first, and a null ``conv_id`` is a valid id.
    Duplicate rows count once, and turns with the same number are ordered by role and text. Long texts are not
    truncated. Other columns are ignored, and empty inputs give an empty result.
    """
    numbered = _number_turns(_union_sides(chosen, rejected), 2 * turns_per_row)
    rendered = (_render_turns(turns, template, trained_roles) for turns in numbered)
    return reduce(
        DataFrame.union, (_assemble_pairs(turns, turns_per_row) for turns in rendered)
    )

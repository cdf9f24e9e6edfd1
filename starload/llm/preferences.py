"""Format chosen/rejected conversation pairs for preference training, using only DataFrame functions.

The common prefix of the two conversations is rendered once as the prompt. The remaining turns on each side become a
completion with a loss mask: the spans of assistant text, which are the only ones that contribute to the loss.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions.values import or_empty
from starload.llm.frames import column, join_lookup
from starload.operators.columns import with_columns_once
from starload.operators.groups import with_group_totals
from starload.operators.ordered import sort_into_slices, with_preceding_aggregates
from starload.session import checkpoint

SIDES = ("chosen", "rejected")
TURNS_PER_ROW = 256


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: ``before_role``, role, ``after_role``, text, ``end``, ``separator``. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end: str = "<|im_end|>"
    separator: str = "\n"
    assistant: str = "assistant"

    def header(self, role: Column) -> Column:
        return F.concat(F.lit(self.before_role), role, F.lit(self.after_role))

    def render(self, turns: Column) -> Column:
        suffix = F.lit(self.end + self.separator)
        return F.array_join(
            F.transform(
                turns, lambda turn: F.concat(self.header(turn.role), turn.text, suffix)
            ),
            "",
        )

    def mask(self, turns: Column) -> Column:
        """Return the spans of assistant text, including the ``end`` marker, in the output of ``render``.

        Offsets are computed from lengths, so template markers injected into the text cannot spoof a turn.
        """

        def add_turn(acc: Column, turn: Column) -> Column:
            start = acc["length"] + F.length(self.header(turn.role))
            end = start + F.length(turn.text) + len(self.end)
            spans = F.array_append(
                acc.spans, F.struct(start.alias("start"), end.alias("end"))
            )
            spans = F.when(turn.role == self.assistant, spans).otherwise(acc.spans)
            return F.struct(
                (end + len(self.separator)).alias("length"), spans.alias("spans")
            )

        initial = F.struct(F.lit(0), F.array()).cast(
            "struct<length: int, spans: array<struct<start: int, end: int>>>"
        )
        return F.aggregate(turns, initial, add_turn).spans


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    id_column: str = "conv_id",
    turns_per_row: int = TURNS_PER_ROW,
) -> DataFrame:
    """Pair conversations by id and render them. Both inputs need ``turn``, ``role`` and ``text`` columns.

    Returns ``pair_id``, ``part``, ``prompt_turns``, ``prompt``, the ``chosen`` and ``rejected`` completions,
    ``chosen_mask`` and ``rejected_mask`` as half-open code point spans [``start``, ``end``), and ``trainable``,
    which is true if both masks are non-empty. Other input columns are ignored.

    Turns are compared by position after sorting by ``turn``, role and text, so turn numbers may have gaps or ties.
    Null turn numbers sort first, and duplicate rows count as separate turns. Null roles and texts are treated as
    empty, and id matching is null-safe. Identical conversations go entirely into the prompt, and an unmatched one
    goes entirely into its completion. Pairs with more than ``turns_per_row`` turns on either side are split across
    rows with a zero-based ``part`` index. Concatenating the parts gives the full prompt and completions; spans and
    ``trainable`` are computed per row.
    """
    turns = _select_turns(chosen, id_column, "chosen").union(
        _select_turns(rejected, id_column, "rejected")
    )
    turn_counts = turns.groupBy("pair", "side").count()
    long_pairs = turn_counts.where(F.col("count") > turns_per_row).select(
        "pair", F.lit(True).alias("is_long")
    )
    if (long_pairs := checkpoint(long_pairs.distinct())).isEmpty():
        parts = _collect_turns(turns.withColumn("part", F.lit(0)))
    else:
        turns = join_lookup(turns, long_pairs, "pair", spread_by="turn")
        short_pairs = _collect_turns(
            turns.where(F.col("is_long").isNull()).withColumn("part", F.lit(0))
        )
        parts = short_pairs.unionByName(
            _collect_turns_in_parts(turns.where("is_long"), turns_per_row)
        )

    prefix_length = F.col("prompt_turns")
    completions = {
        side: F.slice(side, prefix_length + 1, F.size(side)) for side in SIDES
    }
    rendered_df = parts.select(
        F.col("pair.id").alias("pair_id"),
        "part",
        prefix_length,
        template.render(F.slice("chosen", 1, prefix_length)).alias("prompt"),
        *[
            template.render(completion).alias(side)
            for side, completion in completions.items()
        ],
        *[
            template.mask(completion).alias(f"{side}_mask")
            for side, completion in completions.items()
        ],
    )
    return rendered_df.withColumn(
        "trainable", (F.size("chosen_mask") > 0) & (F.size("rejected_mask") > 0)
    )


def _select_turns(conversations: DataFrame, id_column: str, side: str) -> DataFrame:
    message_columns = [
        or_empty(F.col(name).cast("string")).alias(name) for name in ("role", "text")
    ]
    return conversations.select(
        F.struct(column(id_column).alias("id")).alias("pair"),
        F.lit(side).alias("side"),
        F.struct(F.col("turn").alias("number"), *message_columns).alias("turn"),
    )


def _collect_turns(turns: DataFrame) -> DataFrame:
    """Collect each side's turns by pair and part, and add their common prefix length as ``prompt_turns``."""
    turn_lists = [
        F.sort_array(
            F.collect_list(F.when(F.col("side") == side, F.col("turn")))
        ).alias(side)
        for side in SIDES
    ]
    matches = F.zip_with(
        *SIDES,
        lambda left, right: left.role.eqNullSafe(right.role)
        & left.text.eqNullSafe(right.text),
    )
    prefix_length = F.array_position(F.array_append(matches, False), False) - 1
    return with_columns_once(
        turns.groupBy("pair", "part").agg(*turn_lists),
        {"prompt_turns": prefix_length.cast("int")},
    )


def _collect_turns_in_parts(turns: DataFrame, turns_per_row: int) -> DataFrame:
    """Apply ``_collect_turns`` in chunks, for conversations too large for a single task or row."""
    numbered_df = with_preceding_aggregates(
        sort_into_slices(turns, ["pair", "side", "turn"]),
        ["pair", "side"],
        sums={"place": F.lit(1)},
    )
    parts = checkpoint(
        _collect_turns(
            numbered_df.withColumn(
                "part", F.floor(F.col("place") / turns_per_row).cast("int")
            )
        )
    )
    first_divergent_part = F.min(
        F.when(F.col("prompt_turns") < turns_per_row, F.col("part"))
    )
    parts = with_group_totals(
        parts, ["pair"], {"parting": first_divergent_part}, spread_by=["part"]
    )
    prefix_length = F.when(F.col("part") > F.col("parting"), 0).otherwise(
        F.col("prompt_turns")
    )
    return parts.withColumn("prompt_turns", prefix_length).drop("parting")

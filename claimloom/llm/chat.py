r"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <s>[SYS]Be brief.[/SYS][INST]Hello[SEP]Ready?[/INST][ANS]Yes.</s>[ROLE]tool[SAYS]42[/ROLE]

Adjacent turns with the same role are merged into one block, separated by `[SEP]`. Control tokens
in the input are escaped with a backslash after the first character, as in `[\INST]`, even if they
already have backslashes there. This prevents turn injection, leaves all other text unchanged, and
lets `parse_turns` recover the input exactly.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.batches import as_text
from claimloom.operators.joins import Lookup
from claimloom.operators.running import with_running_aggregates

BOS_TOKEN = "<s>"
SEPARATOR = "[SEP]"
TRAINED_ROLE = "assistant"
# Opening and closing block markers for each role.
ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    TRAINED_ROLE: ("[ANS]", "</s>"),
}
# For any other role, the role name goes between the first two markers.
OTHER_OPEN = "[ROLE]"
OTHER_SAYS = "[SAYS]"
OTHER_CLOSE = "[/ROLE]"
# Maximum turns per example, which bounds how much any task has to collect.
TURNS_PER_PART = 1024

_OPEN_MARKERS = [OTHER_OPEN, *(opener for opener, _ in ROLE_MARKERS.values())]
_CLOSE_MARKERS = [OTHER_CLOSE, *(closer for _, closer in ROLE_MARKERS.values())]
_CONTROL_TOKENS = [BOS_TOKEN, SEPARATOR, OTHER_SAYS, *_OPEN_MARKERS, *_CLOSE_MARKERS]
_CONTROL_SUFFIX_PATTERN = "|".join(re.escape(token[1:]) for token in _CONTROL_TOKENS)
_LOSS_SPANS_TYPE = "array<struct<start: int, length: int>>"


def format_conversations(
    turns_df: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Build training examples from rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `part`, `n_parts`, `text` and `loss_spans`. Each loss span locates an
    assistant message by zero-based `start` and `length` in code points. A conversation produces one
    example (`part` 0), or is split into several parts if it has more than `turns_per_part` rows.

    A null text or role is treated as an empty string. Turns with duplicate numbers are all kept,
    ordered by role and text, and null turn numbers sort last. Rows with a null `conv_id` form a
    single conversation.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be at least 1")
    message_cols = (as_text(name).alias(name) for name in ("role", "text"))
    turn = F.struct(F.isnull("turn").alias("unnumbered"), "turn", *message_cols)
    assigned_df = _assign_parts(
        turns_df.select("conv_id", turn.alias("turn")), turns_per_part
    )
    return (
        assigned_df.groupBy("conv_id", "part", "n_parts")
        .agg(F.sort_array(F.collect_list("turn")).alias("turns"))
        .withColumn(
            "pieces",
            F.flatten(
                F.transform(
                    _merge_adjacent_turns(F.col("turns")), _build_block_segments
                )
            ),
        )
        .select(
            *("conv_id", "part", "n_parts"),
            F.concat(F.lit(BOS_TOKEN), F.array_join("pieces.text", "")).alias("text"),
            _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
        )
    )


def parse_turns(formatted_text: Column) -> Column:
    """Parse formatted text into an array of turns, each with `role` and `text`."""
    open_pattern, close_pattern = (
        "|".join(map(re.escape, markers)) for markers in (_OPEN_MARKERS, _CLOSE_MARKERS)
    )
    blocks = F.regexp_extract_all(
        formatted_text, F.lit(f"(?s)((?:{open_pattern}).*?)(?:{close_pattern})"), 1
    )

    def split_role_and_body(block: Column) -> Column:
        custom_role_content = F.substr(block, F.lit(len(OTHER_OPEN) + 1))
        role_and_body = F.split(custom_role_content, re.escape(OTHER_SAYS))
        for role, (opener, _) in ROLE_MARKERS.items():
            builtin_role_and_body = F.array(
                F.lit(role), F.substr(block, F.lit(len(opener) + 1))
            )
            role_and_body = F.when(
                block.startswith(opener), builtin_role_and_body
            ).otherwise(role_and_body)
        return role_and_body

    def split_turns(role_and_body: Column) -> Column:
        return F.transform(
            F.split(role_and_body[1], re.escape(SEPARATOR)),
            lambda text: F.struct(
                unescape(role_and_body[0]).alias("role"), unescape(text).alias("text")
            ),
        )

    return F.flatten(F.transform(F.transform(blocks, split_role_and_body), split_turns))


def extract_loss_text(formatted_text: Column, loss_spans: Column) -> Column:
    """Concatenate the unescaped text of all loss spans, without a separator."""
    texts = F.transform(
        loss_spans, lambda span: F.substr(formatted_text, span.start + 1, span.length)
    )
    return F.array_join(F.transform(texts, unescape), "")


def escape_control_tokens(text: Column) -> Column:
    """Escape each control token by inserting a backslash after its first character."""
    return F.regexp_replace(
        text, rf"([<\[])(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Reverse `escape_control_tokens`."""
    return F.regexp_replace(
        text, rf"([<\[])\\(?=\\*+(?:{_CONTROL_SUFFIX_PATTERN}))", "$1"
    )


def _assign_parts(df: DataFrame, part_size: int) -> DataFrame:
    """Add `part` and `n_parts`. Only conversations with over `part_size` turns need ranking."""
    keyed_df = df.withColumn("conversation", F.struct("conv_id"))
    turn_counts_df = keyed_df.groupBy("conversation").count()
    oversized_lookup = Lookup(
        turn_counts_df.filter(F.col("count") > part_size).drop("count"),
        ["conversation"],
    )
    single_part_exprs = ("conv_id", "turn", "0L AS part", "1L AS n_parts")
    if not oversized_lookup.row_count:
        return df.selectExpr(*single_part_exprs)

    # Deduplicate rows before ranking, then restore the duplicates across the parts they span.
    distinct_turns_df = (
        oversized_lookup.join(keyed_df, "semi").groupBy("conv_id", "turn").count()
    )
    repeat_count_sql = f"int(least(end, (part + 1) * {part_size}) - greatest(start, part * {part_size}))"
    multi_part_df = (
        with_running_aggregates(
            distinct_turns_df, ["conv_id"], ["turn"], sums=["count"]
        )
        .selectExpr("*", "running_count - count AS start", "running_count AS end")
        .selectExpr(
            "*",
            f"explode(sequence(start div {part_size}, (end - 1) div {part_size})) AS part",
        )
        .repartition("conv_id", "part")
        .selectExpr(
            "conv_id",
            f"explode(array_repeat(turn, {repeat_count_sql})) AS turn",
            "part",
            f"(overall_count - 1) div {part_size} + 1 AS n_parts",
        )
    )
    return (
        oversized_lookup.join(keyed_df, "anti")
        .selectExpr(*single_part_exprs)
        .union(multi_part_df)
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent same-role turns of a sorted array into blocks with `role` and `texts`.

    The accumulator stores indices to avoid copying the texts at every step.
    """

    def append_boundary(acc: Column, index: Column) -> Column:
        role_changed = ~F.get(turns, index).role.eqNullSafe(
            F.get(turns, index - 1).role
        )
        return F.when(role_changed, F.array_append(acc, index)).otherwise(acc)

    def build_block(start: Column, end: Column) -> Column:
        texts = F.slice(turns, start + 1, end - start).text
        return F.struct(F.get(turns, start).role.alias("role"), texts.alias("texts"))

    def build_blocks(boundaries: Column) -> Column:
        num_blocks = F.size(boundaries) - 1
        return F.zip_with(
            F.slice(boundaries, 1, num_blocks),
            F.slice(boundaries, 2, num_blocks),
            build_block,
        )

    return F.aggregate(
        F.sequence(F.lit(1), F.size(turns)),
        F.array(F.lit(0)),
        append_boundary,
        build_blocks,
    )


def _build_block_segments(block: Column) -> Column:
    """Return a block's markers and texts in order, with `trained` set on those in the loss mask."""
    open_marker = F.concat(
        F.lit(OTHER_OPEN), escape_control_tokens(block.role), F.lit(OTHER_SAYS)
    )
    close_marker = F.lit(OTHER_CLOSE)
    for role, (opener, closer) in ROLE_MARKERS.items():
        open_marker = F.when(block.role == role, opener).otherwise(open_marker)
        close_marker = F.when(block.role == role, closer).otherwise(close_marker)

    def make_segment(text: Column, is_trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(is_trained).alias("trained"))

    def prepend_marker(text: Column, index: Column) -> Column:
        marker = F.when(index == 0, open_marker).otherwise(SEPARATOR)
        return F.array(
            make_segment(marker),
            make_segment(escape_control_tokens(text), block.role == TRAINED_ROLE),
        )

    return F.concat(
        F.flatten(F.transform(block.texts, prepend_marker)),
        F.array(make_segment(close_marker)),
    )


def _compute_loss_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        span = F.struct(acc.end.alias("start"), F.length(segment.text).alias("length"))
        spans = F.when(segment.trained, F.array_append(acc.spans, span)).otherwise(
            acc.spans
        )
        return F.struct(
            (acc.end + F.length(segment.text)).alias("end"), spans.alias("spans")
        )

    initial = F.struct(
        F.lit(len(BOS_TOKEN)).alias("end"),
        F.array().cast(_LOSS_SPANS_TYPE).alias("spans"),
    )
    return F.aggregate(segments, initial, accumulate_spans).spans

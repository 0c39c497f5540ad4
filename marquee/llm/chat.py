"""Render each conversation as training data once per participant, who takes the assistant role."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    expr,
    flatten,
    length,
    lit,
    make_valid_utf8,
    pmod,
    regexp_replace,
    replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from marquee.llm.texts import whole_text
from marquee.llm.tokens import load_tokenizer
from marquee.operators.skew import lookup_join, sparse_salted_join
from marquee.workspace import written

# ChatML turn markers.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def rotate_perspectives(
    turns_df: DataFrame,
    *,
    speaker: str = "role",
    narrators: Sequence[str] = ("system",),
    segment_turns: int = 512,
) -> DataFrame:
    """Render (conv_id, turn, speaker, text) rows as one row per segment and participant.

    In each row, the `perspective` speaker has the assistant role, `narrators` have the system role,
    and all other speakers are named users. `messages` holds role, name and content, `text` holds
    the ChatML rendering, and `loss_spans` holds the [start, end) code point ranges to train on: the
    assistant's content and its end marker. Markers in names and content are escaped with a space.

    A segment covers turn numbers from `first_turn`, a multiple of `segment_turns`, up to the next
    multiple, so no single task collects a long conversation. Every participant gets all segments
    of the conversation. If tied turn numbers give a segment more than `2 * segment_turns` rows,
    each turn number becomes its own segment, hash-bucketed by `part`. Later segments are prefixed
    with all earlier system messages and the last preceding non-system message. This context is
    excluded from the loss spans so that each message is trained on only once.

    Rows are deduplicated, and ties are ordered by speaker and text. A null turn number becomes 0
    and null text becomes empty. A null speaker is an unnamed user with no perspective, so a
    conversation without participants produces no rows. Rows with a null `conv_id` form a single
    conversation. Text is never truncated, other columns are ignored, and empty input gives no rows.
    """
    df = turns_df.select(
        # Wrap the join key in a struct to make joins null-safe.
        struct("conv_id").alias("conversation"),
        zeroifnull(col("turn").cast("long")).alias("turn"),
        make_valid_utf8(speaker).alias("speaker"),
        whole_text("text").alias("text"),
    )
    df = _assign_segments(df, segment_turns)
    is_participant = col("speaker").isNotNull() & ~col("speaker").isin(*narrators)
    participants_df = df.filter(is_participant).selectExpr(
        "conversation", "speaker AS perspective"
    )
    keys = ["conversation", "first_turn", "part"]
    perspectives_df = sparse_salted_join(
        df.select(keys).distinct(), participants_df.distinct(), keys[:1], keys[1:]
    )

    sorted_turns = sort_array(collect_set(struct("turn", "speaker", "text")))
    messages = transform(
        "said", lambda turn: _build_message(turn, col("perspective"), narrators)
    )
    segments_df = (
        df.groupBy(*keys).agg(sorted_turns.alias("said")).join(perspectives_df, keys)
    )
    turns_with_context = sort_array(array_union("opening", "said"))
    context_count = size(F.filter("said", lambda turn: turn.turn < col("first_turn")))
    return (
        lookup_join(
            segments_df,
            _build_segment_context(df, narrators),
            keys[:2],
            ["part"],
            "left",
        )
        .withColumn("said", coalesce(turns_with_context, "said"))
        .withColumns({"messages": messages, "carried": context_count})
        .select("conversation.conv_id", *keys[1:], "perspective", "messages", "carried")
        .withColumn("text", array_join(transform("messages", _render_message), ""))
        .withColumn("loss_spans", _compute_loss_spans(col("messages"), col("carried")))
        .drop("carried")
    )


def with_token_masks(rendered_df: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add `tokens`: the token `ids` of `text` and a `loss_mask` of 1 for those overlapping a span.

    `tokenizer_json` is the content of a `tokenizers` file. Each turn marker is a single token.
    """
    tokenizer_broadcast = rendered_df.sparkSession.sparkContext.broadcast(
        tokenizer_json
    )
    result_type = pa.struct(
        {"ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.int8())}
    )

    @arrow_udf("ids array<int>, loss_mask array<tinyint>")
    def tokenize(texts: pa.Array, loss_spans: pa.Array) -> pa.Array:
        tokenizer = load_tokenizer(tokenizer_broadcast.value)
        tokenizer.add_tokens([TURN_START, TURN_END])
        results = []
        for text, spans in zip(texts.to_pylist(), loss_spans.to_pylist()):
            encoded = tokenizer.encode(text, add_special_tokens=False)
            starts, ends = np.array(encoded.offsets, np.int64).reshape(-1, 2).T
            spans_started = np.searchsorted(
                [span["start"] for span in spans], ends, "left"
            )
            spans_ended = np.searchsorted(
                [span["end"] for span in spans], starts, "right"
            )
            results.append(
                (
                    np.array(encoded.ids, np.int32),
                    (spans_started > spans_ended).astype(np.int8),
                )
            )
        return pa.array(results, result_type)

    return rendered_df.withColumn("tokens", tokenize("text", "loss_spans"))


def _assign_segments(df: DataFrame, segment_turns: int) -> DataFrame:
    df = df.withColumn("first_turn", expr(f"turn - pmod(turn, {segment_turns})"))
    keys = ["conversation", "first_turn"]
    distinct_df = df.select(
        *keys, "turn", "speaker", unhex(sha2("text", 256))
    ).distinct()
    skewed_df = written(
        distinct_df.groupBy(*keys).count().filter(col("count") > 2 * segment_turns)
    )
    part = pmod(xxhash64("speaker", "text"), ceil(col("count") / segment_turns))
    first_turn = when(col("count").isNull(), col("first_turn")).otherwise(col("turn"))
    return lookup_join(df, skewed_df, keys, ["turn", "text"], "left").withColumns(
        {"first_turn": first_turn, "part": zeroifnull(part)}
    )


def _build_segment_context(df: DataFrame, narrators: Sequence[str]) -> DataFrame:
    """Build the context turns (`opening`) for each `first_turn` of a multi-segment conversation."""
    segments_df = df.select("conversation", "first_turn", "part").distinct()
    multi_segment_df = written(
        segments_df.groupBy("conversation").count().filter("count > 1").drop("count")
    )
    turn = struct("turn", "speaker", "text")
    is_system = col("speaker").isNotNull() & col("speaker").isin(*narrators)
    segment_summary_df = (
        lookup_join(df, multi_segment_df, ["conversation"], ["turn", "text"])
        .groupBy("conversation", "first_turn")
        .agg(
            collect_set(when(is_system, turn)).alias("narrated"),
            F.max(when(~is_system, turn)).alias("last_spoken"),
        )
    )
    window = Window.partitionBy("conversation").orderBy("first_turn")
    history_df = segment_summary_df.select(
        "conversation",
        "first_turn",
        flatten(collect_list("narrated").over(window)).alias("narrated"),
        F.max("last_spoken")
        .over(window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("cue"),
    )
    context_turns = expr(
        "filter(array_append(narrated, cue), said -> said.turn <= first_turn)"
    )
    return written(
        history_df.select("conversation", "first_turn", context_turns.alias("opening"))
    )


def _build_message(
    turn: Column, perspective: Column, narrators: Sequence[str]
) -> Column:
    role = when(turn.speaker == perspective, "assistant")
    role = role.when(turn.speaker.isin(*narrators), "system").otherwise("user")
    name = regexp_replace(_escape_turn_markers(turn.speaker), r"(?U)\s", "_")
    return struct(
        role.alias("role"),
        when(role == "user", name).alias("name"),
        _escape_turn_markers(turn.text).alias("content"),
    )


def _escape_turn_markers(text: Column) -> Column:
    def escape_marker(acc: Column, marker: str) -> Column:
        return replace(acc, lit(marker), lit(f"{marker[0]} {marker[1:]}"))

    return reduce(escape_marker, (TURN_START, TURN_END), text)


def _header(message: Column) -> Column:
    role_and_name = concat_ws(" name=", message["role"], message["name"])
    return concat(lit(TURN_START), role_and_name, lit("\n"))


def _render_message(message: Column) -> Column:
    return concat(_header(message), message["content"], lit(f"{TURN_END}\n"))


def _compute_loss_spans(messages: Column, context_count: Column) -> Column:
    """Compute loss spans for assistant messages, skipping the first `context_count` messages."""

    def update_state(state: Column, message: Column) -> Column:
        start = state["length"] + length(_header(message))
        end = start + length(message["content"]) + len(TURN_END)
        with_span = array_append(
            state["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["role"] == "assistant", with_span).otherwise(
            state["spans"]
        )
        return struct((end + 1).alias("length"), spans.alias("spans"))

    state_type = "struct<length: long, spans: array<struct<start: long, end: long>>>"
    context_text = array_join(
        transform(F.slice(messages, 1, context_count), _render_message), ""
    )
    initial_state = struct(length(context_text), array()).cast(state_type)
    segment_messages = F.slice(messages, context_count + 1, size(messages))
    return aggregate(
        segment_messages, initial_state, update_state, lambda state: state["spans"]
    )

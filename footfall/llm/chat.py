"""Convert multi-party dialogues into chat training examples, one from each participant's perspective.

Uses only built-in Spark functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    explode,
    explode_outer,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from footfall.llm.frames import prepare_join_side
from footfall.operators.ranking import number_rows

MAX_TURNS = 512
CONTEXT_TURNS = 8
SYSTEM = "system"
USER = "user"
ASSISTANT = "assistant"
UNKNOWN_SPEAKER = "unknown"

# ChatML special tokens.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"


def render_per_speaker(
    turns: DataFrame,
    speaker_col: str = "role",
    max_turns: int = MAX_TURNS,
    context_turns: int = CONTEXT_TURNS,
) -> DataFrame:
    """Render each dialogue (``conv_id``, ``turn``, ``speaker_col``, ``text``) once per participant.

    That participant takes the assistant role and the others become named users. ``system`` turns keep their role
    and produce no perspective. Returns one row per ``conv_id``, ``part`` and ``perspective`` with the ``messages``
    (``role``, ``name``, ``content``, ``trained``), their ChatML ``text``, and the ``loss_spans`` to train on. These
    cover the assistant's content and end tokens, as zero-based, end-exclusive code point offsets.

    Dialogues are split into consecutive parts of ``max_turns`` turns, numbered from 0, so no turn is dropped and no
    task has to collect an arbitrarily long dialogue. Each part is rendered for every participant, including those
    with no turns in it. Later parts start with context that is excluded from the loss: the dialogue's first turn, if
    it is a system prompt, and the preceding ``context_turns`` turns. A dialogue with only ``system`` turns is rendered
    once, with a null perspective and no loss spans.

    Turns are ordered by ``turn`` (nulls first), then speaker, then text, and duplicate rows are kept. A null speaker
    becomes ``unknown``, a null text becomes empty, and rows with a null ``conv_id`` are dropped. Texts are never
    truncated, but special tokens inside them are escaped to prevent turn injection. Other columns are ignored.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be at least 1")
    if context_turns < 0:
        raise ValueError("context_turns must not be negative")
    turns = turns.filter(col("conv_id").isNotNull()).select(
        "conv_id",
        "turn",
        coalesce(col(speaker_col).cast("string"), lit(UNKNOWN_SPEAKER)).alias(
            "speaker"
        ),
        coalesce(col("text").cast("string"), lit("")).alias("text"),
    )
    parts = _split_dialogues(turns, max_turns, context_turns)
    examples = parts.withColumn(
        "perspective", explode_outer(array_remove("speakers", SYSTEM))
    )
    examples = examples.withColumn("messages", transform("turns", _to_message))
    examples = examples.withColumn("segments", transform("messages", _to_segment))
    text = array_join(
        transform(
            "segments", lambda seg: concat(seg["header"], seg["body"], lit("\n"))
        ),
        "",
    )
    return examples.select(
        "conv_id",
        "part",
        "perspective",
        "messages",
        text.alias("text"),
        _compute_loss_spans("segments").alias("loss_spans"),
    )


def _split_dialogues(turns: DataFrame, max_turns: int, context_turns: int) -> DataFrame:
    """Return one row per ``conv_id`` and ``part``, with its sorted ``turns`` and the whole dialogue's ``speakers``.

    Each turn has ``is_new`` set in exactly one part and is context in any other. Only dialogues with multiple parts
    are assigned row numbers, using a distributed sort.
    """
    long_ids = prepare_join_side(
        turns.groupBy("conv_id")
        .count()
        .filter(col("count") > max_turns)
        .select("conv_id")
    )
    short_turns = turns.join(long_ids, "conv_id", "left_anti")
    short_turns = short_turns.withColumns(
        {"part": lit(0).cast("long"), "is_new": lit(True)}
    )
    numbered = number_rows(
        turns.join(long_ids, "conv_id", "left_semi"), turns.columns, "place"
    )
    summaries = numbered.groupBy("conv_id").agg(
        F.min("place").alias("first_place"),
        F.max("place").alias("last_place"),
        collect_set("speaker").alias("speakers"),
    )
    summaries = prepare_join_side(
        summaries, octet_length(array_join("speakers", "")) + 16 * size("speakers")
    )

    def get_part_index(position_expr: str) -> Column:
        return expr(f"({position_expr} - first_place) div {max_turns}")

    is_prompt = (col("place") == col("first_place")) & (col("speaker") == SYSTEM)
    last_context_part = get_part_index(f"least(place + {context_turns}, last_place)")
    part_indices = sequence(
        get_part_index("place"),
        when(is_prompt, get_part_index("last_place")).otherwise(last_context_part),
    )
    long_turns = numbered.join(summaries, "conv_id").withColumn(
        "part", explode(part_indices)
    )
    long_turns = long_turns.withColumn(
        "is_new", col("part") == get_part_index("place")
    ).select(*short_turns.columns)

    sorted_turns = sort_array(collect_list(struct("turn", "speaker", "text", "is_new")))
    parts = (
        short_turns.unionByName(long_turns)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )
    parts = parts.join(summaries.select("conv_id", "speakers"), "conv_id", "left")
    return parts.withColumn(
        "speakers", coalesce("speakers", array_distinct("turns.speaker"))
    )


def _sanitize_text(text: Column) -> Column:
    for token in (TURN_START, TURN_END):
        text = replace(text, lit(token), lit(token.replace("<|", "< |")))
    return text


def _to_message(turn: Column) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(col("perspective"))
    is_system = turn["speaker"] == SYSTEM
    return struct(
        when(is_assistant, ASSISTANT)
        .when(is_system, SYSTEM)
        .otherwise(USER)
        .alias("role"),
        when(
            ~is_assistant & ~is_system,
            regexp_replace(_sanitize_text(turn["speaker"]), r"\s", "_"),
        ).alias("name"),
        _sanitize_text(turn["text"]).alias("content"),
        (is_assistant & turn["is_new"]).alias("trained"),
    )


def _to_segment(message: Column) -> Column:
    header = concat(
        lit(TURN_START),
        concat_ws(" name=", message["role"], message["name"]),
        lit("\n"),
    )
    body = concat(message["content"], lit(TURN_END))
    return struct(
        header.alias("header"), body.alias("body"), message["trained"].alias("trained")
    )


def _compute_loss_spans(segments_col: str) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc["position"] + length(segment["header"])
        end = start + length(segment["body"])
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(segment["trained"], with_span).otherwise(acc["spans"])
        return struct((end + 1).alias("position"), spans.alias("spans"))

    empty_spans = array().cast("array<struct<start: long, end: long>>")
    initial_value = struct(
        lit(0).cast("long").alias("position"), empty_spans.alias("spans")
    )
    return aggregate(
        segments_col, initial_value, accumulate_spans, lambda acc: acc["spans"]
    )

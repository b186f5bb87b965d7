"""Reconstruct chat transcripts from the quoted text in email and forum messages that have no reply metadata.

Each message is split into passages: consecutive lines at the same ``>`` quote level, ended by a blank line. Passages
are hashed after normalizing case, whitespace and line breaks. A quoted passage is joined to the latest earlier
message that contains it unquoted, and a message's parent is the highest-scoring source at its lowest matched quote
level. The first reply to a message continues its conversation; each later reply branches into a new conversation.

Ids must increase in arrival order, which also prevents cycles. Rows with a null id are dropped, and duplicate ids
are resolved by keeping the row that sorts first by text and role. A null text is treated as empty and a null role as
``unknown``. A message with no matched quotes starts a conversation. Other columns are ignored, and empty input gives
empty output. Score ties go to the later message. Each text is parsed in full as an array of lines, however long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.llm.columns import WHITESPACE_CHARS, bind, div, words
from tickspark.llm.scratch import Workspace, saved

# Matches an attribution line, such as "On Monday, Kim wrote:", that introduces a deeper quote level.
_ATTRIBUTION = r"(?i)\b(wrote|writes|said|schrieb|a écrit|escribió)\s*:\s*$"
# ChatML turn delimiters.
_TURN_START = "<|im_start|>"
_TURN_END = "<|im_end|>"


def link_replies(messages: DataFrame, ids_per_cell: int = 512) -> DataFrame:
    """Add ``parent_id`` and the matching ``quote_level`` to (message_id, role, text) rows, and strip quoted text.

    A level above 1 means that the intermediate message is missing. Any number of messages may quote one passage, so
    to limit skew its rows are bucketed into cells of ``ids_per_cell`` messages, however sparse their ids are.
    """
    content = F.struct(
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("role", F.lit("unknown")).alias("role"),
    )
    deduplicated = (
        messages.filter("message_id IS NOT NULL")
        .groupBy("message_id")
        .agg(F.min(content).alias("content"))
    )
    cell = div(F.monotonically_increasing_id(), ids_per_cell).alias("cell")
    sorted_messages = deduplicated.sort("message_id")
    lines = sorted_messages.select(
        "message_id", cell, "content.role", _lines(F.col("content.text")).alias("lines")
    )
    parsed_cols = {
        "text": _strip_quotes(F.col("lines")),
        "passages": _extract_passages(F.col("lines")),
    }
    parsed = saved(lines.withColumns(parsed_cols).drop("lines"))
    passages = parsed.select("message_id", "cell", F.inline("passages"))
    parent_scores = (
        _with_source_message(passages)
        .filter("level > 0 AND origin IS NOT NULL")
        .groupBy("message_id", "level", "origin")
        .agg(F.sum(F.col("length") / F.col("n_origins")).cast("float").alias("weight"))
    )
    best_match = F.max(
        F.struct((-F.col("level")).alias("shallowness"), "weight", "origin")
    )
    parents = parent_scores.groupBy("message_id").agg(best_match.alias("best"))
    return parsed.join(parents, "message_id", "left").select(
        "message_id",
        "role",
        "text",
        F.col("best.origin").alias("parent_id"),
        (-F.col("best.shallowness")).alias("quote_level"),
    )


def build_conversations(
    linked_messages: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Group :func:`link_replies` output into one row per conversation ``part`` of at most ``turns_per_part`` turns.

    ``conversation_id`` is the id of the conversation's first message. ``messages`` lists the turns in reply order,
    with each message in exactly one row. ``context`` is the parent message of the row's first turn, if any, and
    ``chat`` is the context and the turns rendered as ChatML.
    """
    linked_messages = saved(
        linked_messages.select("message_id", "parent_id", "role", "text")
    )
    turn = F.struct("message_id", "role", "text")
    parts = (
        linked_messages.join(_resolve_turn_positions(linked_messages), "message_id")
        .groupBy("conversation_id", div(F.col("turn"), turns_per_part).alias("part"))
        .agg(
            F.sort_array(F.collect_list(turn)).alias("messages"),
            F.min("parent_id").alias("answers"),
            F.min("message_id").alias("opening"),
        )
        .withColumn(
            "answers", F.when(F.col("answers") < F.col("opening"), F.col("answers"))
        )
    )
    context_lookup = linked_messages.select(
        F.col("message_id").alias("answers"), turn.alias("context")
    )
    parts_with_context = parts.filter("answers IS NOT NULL").join(
        context_lookup, "answers"
    )
    all_parts = parts_with_context.unionByName(
        parts.filter("answers IS NULL"), allowMissingColumns=True
    )
    chat_turns = F.array_compact(F.array_prepend("messages", F.col("context")))
    chat = F.concat_ws("", F.transform(chat_turns, _render_turn))
    return all_parts.select(
        "conversation_id",
        "part",
        F.size("messages").alias("n_turns"),
        "context",
        "messages",
        chat.alias("chat"),
    )


def _render_turn(turn: Column) -> Column:
    """Render a turn as ChatML, escaping embedded delimiters so that a message cannot inject another speaker's turn."""
    content = F.regexp_replace(
        F.concat(turn["role"], F.lit("\n"), turn["text"]),
        r"<\|(im_start|im_end)\|>",
        "< |$1| >",
    )
    return F.concat(F.lit(_TURN_START), content, F.lit(_TURN_END + "\n"))


def _lines(text: Column) -> Column:
    """Parse each line into its quote level and content, dropping attribution lines."""

    def parse_line(line: Column) -> Column:
        level = F.length(
            F.regexp_replace(F.regexp_extract(line, r"^[ \t>]*", 0), r"[ \t]", "")
        )
        content = F.when(level > 0, F.regexp_replace(line, r"^[ \t>]*", "")).otherwise(
            line
        )
        return F.struct(level.alias("level"), content.alias("content"))

    def drop_attributions(lines: Column) -> Column:
        def is_attribution(line: Column, i: Column) -> Column:
            next_line = F.get(lines, i + 1)
            quote = F.when(
                next_line["content"].rlike(f"[^{WHITESPACE_CHARS}]"), next_line
            ).otherwise(F.get(lines, i + 2))
            precedes_quote = (next_line["level"] > line["level"]) | (
                quote["level"] > line["level"]
            )
            return F.coalesce(
                precedes_quote & line["content"].rlike(_ATTRIBUTION), F.lit(False)
            )

        return F.filter(lines, lambda line, i: ~is_attribution(line, i))

    return bind(F.transform(F.split(text, r"\r?\n"), parse_line), drop_attributions)


def _strip_quotes(lines: Column) -> Column:
    unquoted_text = F.concat_ws(
        "\n", F.filter(lines, lambda line: line["level"] == 0)["content"]
    )
    return F.btrim(F.regexp_replace(unquoted_text, r"\n{3,}", "\n\n"), F.lit(" \t\r\n"))


def _extract_passages(lines: Column) -> Column:
    """Return the distinct passages of a message, each with its quote level, hash and length."""

    def mark_start(line: Column, i: Column) -> Column:
        prev = F.get(lines, i - 1)
        return F.when(
            (i == 0)
            | (prev["level"] != line["level"])
            | ~prev["content"].rlike(f"[^{WHITESPACE_CHARS}]"),
            i,
        )

    def build_passages(starts: Column) -> Column:
        def build_passage(start: Column, i: Column) -> Column:
            passage_lines = F.slice(
                lines,
                start + 1,
                F.coalesce(F.get(starts, i + 1), F.size(lines)) - start,
            )
            normalized = F.concat_ws(
                " ", words(F.lower(F.concat_ws(" ", passage_lines["content"])))
            )
            level = F.get(lines, start)["level"].alias("level")
            return bind(
                normalized,
                lambda s: F.struct(
                    level, F.unhex(F.md5(s)).alias("hash"), F.length(s).alias("length")
                ),
            )

        return F.transform(starts, build_passage)

    passages = bind(F.array_compact(F.transform(lines, mark_start)), build_passages)
    return F.array_distinct(F.filter(passages, lambda passage: passage["length"] > 0))


def _with_source_message(passages: DataFrame) -> DataFrame:
    """Add the latest earlier message containing each passage unquoted, and the total number of messages that do."""
    source_id = F.when(F.col("level") == 0, F.col("message_id"))
    cells = passages.groupBy("hash", "cell").agg(
        F.max(source_id).alias("latest"), F.count(source_id).alias("n")
    )
    earlier_cells = (
        Window.partitionBy("hash")
        .orderBy("cell")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_origins = F.sum("n").over(Window.partitionBy("hash")).alias("n_origins")
    prior_sources = cells.select(
        "hash", "cell", F.max("latest").over(earlier_cells).alias("carried"), n_origins
    )
    earlier_ids = (
        Window.partitionBy("hash", "cell")
        .orderBy("message_id")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    in_cell_sources = passages.withColumn("near", F.max(source_id).over(earlier_ids))
    return in_cell_sources.join(prior_sources, ["hash", "cell"]).withColumn(
        "origin", F.coalesce("near", "carried")
    )


def _resolve_turn_positions(messages: DataFrame) -> DataFrame:
    """Find each message's conversation and turn index by pointer jumping, doubling the jump distance per iteration."""
    edges = (
        messages.filter("parent_id IS NOT NULL")
        .groupBy("parent_id")
        .agg(F.min("message_id").alias("message_id"))
    )
    is_first_reply = F.col("parent_id").isNotNull()
    pointers = (
        messages.select("message_id")
        .join(edges, "message_id", "left")
        .select(
            "message_id",
            F.coalesce("parent_id", "message_id").alias("conversation_id"),
            is_first_reply.cast("long").alias("turn"),
            is_first_reply.alias("open"),
        )
    )
    with Workspace(messages.sparkSession) as workspace:
        pointers = workspace.table(pointers)
        while not (unresolved := pointers.filter("open")).isEmpty():
            targets = pointers.toDF(
                "conversation_id", "further", "distance", "still_open"
            )
            updated_pointers = unresolved.join(targets, "conversation_id").select(
                "message_id", "further", F.col("turn") + F.col("distance"), "still_open"
            )
            pointers = workspace.table(
                pointers.filter("NOT open").union(updated_pointers)
            )
        return saved(pointers.drop("open"))

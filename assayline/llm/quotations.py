"""Convert email and forum messages that quote each other into clean conversation threads.

Each quoted passage is matched to its source message to infer reply relationships. The quotes are
then stripped so that a model does not learn to repeat the other participant. Only Spark SQL
functions are used. Messages are parsed map-side, so quotes are shuffled only as hashes, and no
step collects an entire conversation into a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from assayline.functions.integers import floor_div
from assayline.llm.corpus import Keep, stored, workspace
from assayline.operators.dedup import deduplicate_by_key
from assayline.operators.ordered import add_running_aggregates
from assayline.operators.skew import never_broadcast

# Number of consecutive turns of a conversation sorted in one window partition.
TURNS_PER_BLOCK = 4096

_MESSAGE_KEY = ["conv_id", "turn"]
_QUOTE_PREFIX_PATTERN = r"^[ \t]*>[ \t>]*"
# Matches the attribution line that an email client inserts before a quote.
_ATTRIBUTION_PATTERN = r"(?i)\b(wrote|writes|said):\s*$"
# Matches any whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"\s(?:\s+|(?<! ))"


def link_replies(messages: DataFrame) -> DataFrame:
    """Group messages (``conv_id``, ``turn``, ``role``, ``text``) into threads and strip quotes.

    ``turn`` orders a conversation chronologically. A quoted paragraph or line is matched, ignoring
    case and line breaks, to the latest earlier message that contains it unquoted. A message's
    ``parent_turn`` is, in order of precedence: the message it quotes most, with ties going to the
    latest; the parent implied by nested quotes in other messages; the message it quotes at a
    deeper level; or null.

    The first reply to a message continues its ``thread``, which is identified by its first turn.
    Any other message starts a new thread. ``position`` is the zero-based index within the thread.
    ``text`` excludes quotes, their attribution lines, and leading and trailing blank lines.

    Null text is treated as empty, and null roles are preserved. Rows with a null ``conv_id`` or
    ``turn`` are dropped. Rows are deduplicated on that key, keeping the greatest unquoted text and
    then the greatest role. Other columns are ignored, and empty input returns no rows.
    """
    input_df = messages.select(
        *_MESSAGE_KEY, "role", F.coalesce("text", F.lit("")).alias("text")
    )
    with workspace(messages.sparkSession) as materialize:
        parsed = materialize(_parse_messages(input_df.dropna(subset=_MESSAGE_KEY)))
        if not parsed.groupBy(_MESSAGE_KEY).count().filter("count > 1").isEmpty():
            dedup_order = [F.desc("text"), F.desc("role"), F.desc("passages")]
            parsed = materialize(deduplicate_by_key(parsed, _MESSAGE_KEY, dedup_order))
        parents = materialize(
            _infer_parent_turns(
                _find_quote_sources(parsed.select(*_MESSAGE_KEY, F.inline("passages")))
            )
        )
        replies = parents.join(
            never_broadcast(_assign_threads(parents, materialize)), _MESSAGE_KEY, "left"
        )
        return stored(
            parsed.join(replies.hint("shuffle_hash"), _MESSAGE_KEY, "left").select(
                "conv_id",
                F.coalesce("thread", "turn").alias("thread"),
                F.coalesce("position", F.lit(0)).alias("position"),
                "turn",
                "parent_turn",
                "role",
                "text",
            )
        )


def format_as_chats(
    threaded_messages: DataFrame, messages_per_row: int = 256
) -> DataFrame:
    """Collect ``link_replies`` threads into arrays of ``role`` and ``content``, in reply order.

    Threads longer than ``messages_per_row`` are split across rows, numbered by ``part``.
    """
    message = F.struct("role", F.col("text").alias("content")).alias("message")
    sorted_messages = F.array_sort(F.collect_list(F.struct("position", message)))[
        "message"
    ]
    part = F.floor(F.col("position") / messages_per_row).alias("part")
    return threaded_messages.groupBy("conv_id", "thread", part).agg(
        sorted_messages.alias("messages")
    )


def _parse_messages(messages: DataFrame) -> DataFrame:
    """Extract each message's unquoted ``text`` and its ``passages`` at every quote level.

    Each intermediate array is a column that the next step references more than once. Otherwise
    Spark would recompute it for every element.
    """
    lines, non_blank_lines, content_lines = map(F.col, ("lines", "filled", "content"))

    def parse_line(line: Column, line_number: Column) -> Column:
        quote_prefix = F.regexp_extract(line, _QUOTE_PREFIX_PATTERN, 0)
        level = F.regexp_count(quote_prefix, F.lit(">")).alias("level")
        body = F.regexp_replace(line, _QUOTE_PREFIX_PATTERN, "").alias("body")
        return F.struct(line_number.alias("number"), level, body)

    def is_content(line: Column, index: Column) -> Column:
        precedes_quote = F.get(non_blank_lines, index + 1)["level"] > line["level"]
        return F.when(
            precedes_quote, ~line["body"].rlike(_ATTRIBUTION_PATTERN)
        ).otherwise(True)

    def mark_paragraph_start(line: Column, index: Column) -> Column:
        previous = F.get(content_lines, index - 1)
        is_continuation = (previous["number"] + 1 == line["number"]) & (
            previous["level"] == line["level"]
        )
        return F.when(is_continuation, None).otherwise(index)

    def build_paragraph(start: Column, index: Column) -> Column:
        end = F.coalesce(F.get("starts", index + 1), F.size(content_lines))
        parts = F.transform(
            F.sequence(start, end - 1),
            lambda i: _normalize_line(content_lines[i]["body"]),
        )
        return F.struct(
            content_lines[start]["level"].alias("level"), parts.alias("parts")
        )

    unquoted_indices = F.filter(lines, lambda line: line["level"] == 0)["number"]
    attribution_indices = F.array_except(
        non_blank_lines["number"], content_lines["number"]
    )
    unquoted_lines = F.transform(
        F.array_except(unquoted_indices, attribution_indices),
        lambda i: lines[i]["body"],
    )
    return (
        messages.withColumn(
            "lines", F.transform(_split_lines(F.col("text")), parse_line)
        )
        .withColumn("filled", F.filter(lines, lambda line: line["body"].rlike(r"\S")))
        .withColumn("content", F.filter(non_blank_lines, is_content))
        .withColumn(
            "starts", F.array_compact(F.transform(content_lines, mark_paragraph_start))
        )
        .withColumn("paragraphs", F.transform("starts", build_paragraph))
        .select(
            *_MESSAGE_KEY,
            "role",
            F.btrim(F.array_join(unquoted_lines, "\n"), F.lit("\n")).alias("text"),
            F.flatten(F.transform("paragraphs", _fingerprint_passages)).alias(
                "passages"
            ),
        )
    )


def _split_lines(text: Column) -> Column:
    return F.split(F.replace(text, F.lit("\r\n"), F.lit("\n")), "\n")


def _normalize_line(line: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(line), _IRREGULAR_WHITESPACE_PATTERN, " "))


def _fingerprint_passages(paragraph: Column) -> Column:
    """Return the ``digest`` and ``length`` of a paragraph and, for partial quotes, of each line."""

    def fingerprint(passage: Column) -> Column:
        digest = F.xxhash64(passage).alias("digest")
        length = F.length(passage).alias("length")
        return F.struct(paragraph["level"].alias("level"), digest, length)

    full_paragraph = F.array(F.array_join(paragraph["parts"], " "))
    return F.transform(F.array_union(full_paragraph, paragraph["parts"]), fingerprint)


def _find_quote_sources(passages: DataFrame) -> DataFrame:
    """Find the ``source`` that contributes the most quoted text per message and quote level.

    Originals and quotes are matched by sorting them together. This avoids a many-to-many join on
    common text, such as a greeting that thousands of messages contain and quote.
    """
    tagged = passages.withColumn("source", F.when(F.col("level") == 0, F.col("turn")))
    with_sources = add_running_aggregates(
        tagged, ["conv_id", "digest"], ["turn", F.desc("level")], {"source": F.max}
    )
    return (
        with_sources.filter((F.col("level") > 0) & F.col("source_before").isNotNull())
        .repartition(*_MESSAGE_KEY)
        .groupBy(*_MESSAGE_KEY, "level", F.col("source_before").alias("source"))
        .agg(F.sum("length").alias("length"))
        .groupBy(*_MESSAGE_KEY, "level")
        .agg(F.max(F.struct("length", "source"))["source"].alias("source"))
    )


def _infer_parent_turns(quote_sources: DataFrame) -> DataFrame:
    """Infer ``parent_turn`` for each message that has at least one candidate parent."""

    def build_candidate(turn: Column, parent: Column, rank: Column) -> Column:
        return F.struct(
            turn.alias("turn"), parent.alias("parent_turn"), rank.alias("doubt")
        )

    level, source = F.col("level"), F.col("source")
    inner_quote = F.lead(F.struct("level", "source")).over(
        Window.partitionBy(_MESSAGE_KEY).orderBy(level)
    )
    is_nested = (F.col("inner.level") == level + 1) & (F.col("inner.source") < source)
    candidates = F.array(
        build_candidate(F.col("turn"), source, F.when(level == 1, 0).otherwise(level)),
        F.when(is_nested, build_candidate(source, F.col("inner.source"), F.lit(1))),
    )
    with_inner_quote = quote_sources.withColumn("inner", inner_quote)
    candidates_df = with_inner_quote.select(
        "conv_id", F.inline(F.array_compact(candidates))
    )
    return deduplicate_by_key(
        candidates_df, _MESSAGE_KEY, ["doubt", F.desc("parent_turn")]
    ).drop("doubt")


def _assign_threads(parents: DataFrame, materialize: Keep) -> DataFrame:
    """Assign a ``thread`` and ``position`` to each first reply.

    Consecutive first replies within a block of turns form a run, identified by its ``anchor``:
    the parent of the run's first message. Most threads consist of a single run.
    """
    block_window = Window.partitionBy(
        "conv_id", floor_div(F.col("turn"), TURNS_PER_BLOCK)
    ).orderBy("turn")
    is_run_start = ~F.col("parent_turn").eqNullSafe(F.lag("turn").over(block_window))
    first_replies = materialize(
        parents.groupBy("conv_id", "parent_turn")
        .agg(F.min("turn").alias("turn"))
        .withColumn("place", F.row_number().over(block_window))
        .withColumn("opener", F.when(is_run_start, F.struct("parent_turn", "place")))
        .withColumn("opener", F.last("opener", ignorenulls=True).over(block_window))
        .select(
            *_MESSAGE_KEY,
            F.col("opener.parent_turn").alias("anchor"),
            (F.col("place") - F.col("opener.place") + 1).cast("long").alias("steps"),
        )
    )
    anchors = first_replies.filter("steps = 1").select(
        "conv_id", F.col("anchor").alias("turn")
    )
    anchor_replies = first_replies.join(
        never_broadcast(anchors), _MESSAGE_KEY, "left_semi"
    )
    resolved_anchors = _resolve_thread_roots(
        anchor_replies.toDF(*_MESSAGE_KEY, "thread", "position"), materialize
    )
    resolved_anchors = never_broadcast(
        resolved_anchors.withColumnRenamed("turn", "anchor")
    )
    return first_replies.join(resolved_anchors, ["conv_id", "anchor"], "left").select(
        *_MESSAGE_KEY,
        F.coalesce("thread", "anchor").alias("thread"),
        (F.zeroifnull("position") + F.col("steps")).alias("position"),
    )


def _resolve_thread_roots(pointers: DataFrame, materialize: Keep) -> DataFrame:
    """Resolve each pointer (to turn ``thread``, ``position`` replies back) to its thread's root.

    Uses pointer jumping: each iteration replaces a message's pointer with that of its target, so
    a chain of length n takes log n iterations. Unresolved pointers never share a target.
    """
    pointers = materialize(pointers.withColumn("done", F.lit(False)))
    while not (unresolved := pointers.filter(~F.col("done"))).isEmpty():
        targets = pointers.select(
            "conv_id",
            F.col("turn").alias("thread"),
            F.struct("thread", "position", "done").alias("ahead"),
        )
        updated = unresolved.join(
            never_broadcast(targets), ["conv_id", "thread"], "left"
        ).select(
            *_MESSAGE_KEY,
            F.coalesce("ahead.thread", "thread").alias("thread"),
            (F.col("position") + F.coalesce("ahead.position", F.lit(0))).alias(
                "position"
            ),
            F.coalesce("ahead.done", F.lit(True)).alias("done"),
        )
        pointers = materialize(pointers.filter("done").unionByName(updated))
    return pointers.drop("done")

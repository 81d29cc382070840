"""Format conversations as training windows within a token budget, using only DataFrame functions.

Prefix sums bucket turns into cells by their ending token offset, and the turns in one cell are the targets of one
window, so no step iterates over a conversation. Texts are shuffled once, by conversation. Very long conversations are
split into sections for separate tasks, each with a copy of the system turn and of the turns just before the section.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_min,
    array_prepend,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode_outer,
    first,
    flatten,
    floor,
    greatest,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    sha2,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from glyphmill.functions.scalars import integer_divide
from glyphmill.llm import chat_template
from glyphmill.llm.workspace import MaterializedTable, workspace

SECTION_KEY = ["conv_id", "section"]
SECTION_TURNS = 1 << 13
# Sections start only at block boundaries. Turn numbers within a block differ only in this many low bits.
BLOCK_BITS = 10


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per four letters or digits of a word, and one per other symbol."""
    return regexp_count(text, lit(r"[\p{L}\p{N}]{1,4}|\S"))


def format_chats(
    turns: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
    learn_turn_end: bool = False,
) -> DataFrame:
    """Convert ``(conv_id, turn, role, text)`` rows to one row per window of complete turns.

    A conversation that fits ``max_tokens`` is one window. In a longer one, every turn is a target of exactly one
    window, and ``first_turn`` is the zero-based position of the first target. Later windows start with
    ``n_context_turns`` repeated turns: the leading system turn, if any, and as many recent turns as fit both the budget
    and ``history_tokens``. ``loss_spans`` locates each target assistant text in ``text``, in zero-based code points,
    including its end marker if ``learn_turn_end``. Nothing is truncated: a turn too long to share a window with the
    system turn is flagged ``over_budget``. ``section`` is null unless the conversation was split across tasks.

    A null role or text is treated as empty, and null conv_ids form one conversation. Null turn numbers sort last. Ties
    put system turns first, then sort by role and text. Duplicate rows are kept as separate turns. Empty input returns
    no rows, and other columns are ignored.
    """
    if not 0 <= history_tokens < max_tokens:
        raise ValueError("history_tokens must be from 0 to less than max_tokens")
    normalized = turns.select(
        "conv_id", col("turn").cast("long"), "role", "text"
    ).fillna("", ["role", "text"])
    sectioned = _assign_sections(
        normalized, history_tokens, max(SECTION_TURNS, max_tokens)
    ).repartition(*SECTION_KEY)
    rendered = sectioned.withColumn(
        "text", chat_template.render_turn(col("role"), col("text"))
    )
    with_tokens = rendered.withColumn(
        "tokens", greatest(count_tokens(col("text")).cast("long"), lit(1))
    )
    return _assemble_windows(
        _assign_window_cells(with_tokens, max_tokens, history_tokens),
        max_tokens,
        learn_turn_end,
    )


def _turn_block_id() -> Column:
    return coalesce(shiftright("turn", BLOCK_BITS), lit(2**62))


def _find_long_conversations(turns: DataFrame, section_turns: int) -> MaterializedTable:
    """Return one row per block of each conversation that needs multiple sections, without reading the text column."""
    blocks = turns.groupBy(
        col("conv_id").alias("owner"), _turn_block_id().alias("block")
    ).agg(count("*").alias("size"), F.min("turn").alias("first"))
    conv_window = Window.partitionBy("owner")
    turns_before = F.sum("size").over(conv_window.orderBy("block")) - col("size")
    with_counts = blocks.withColumns(
        {"before": turns_before, "total": F.sum("size").over(conv_window)}
    )
    block_stats = with_counts.withColumn("first", F.min("first").over(conv_window))
    with workspace(turns.sparkSession, "chat") as work:
        return work.export(block_stats.where(col("total") > section_turns))


def _assign_sections(
    turns: DataFrame, history_tokens: int, section_turns: int
) -> DataFrame:
    """Add ``section``, and replicate turns as ``is_lead_in`` rows to later sections that may need them as context."""
    join_condition = col("conv_id").eqNullSafe(col("owner")) & (
        _turn_block_id() == col("block")
    )
    joined = turns.join(
        _find_long_conversations(turns, section_turns).lookup, join_condition, "left"
    )
    is_leading_system = (col("role") == "system") & (
        col("block").isNull() | col("turn").eqNullSafe(col("first"))
    )
    # Every turn has at least one token, so the history spans at most history_tokens turns.
    context_end = when(is_leading_system, col("total")).otherwise(
        col("before") + col("size") + history_tokens
    )
    source_section = integer_divide(col("before"), section_turns)
    section = explode_outer(
        sequence(source_section, integer_divide(context_end - 1, section_turns))
    ).alias("section")
    replicated = joined.select(
        *turns.columns, "before", is_leading_system.alias("may_open"), section
    )
    return replicated.withColumn(
        "is_lead_in", ~col("section").eqNullSafe(source_section)
    )


def _assign_window_cells(
    turns: DataFrame, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Return each target turn with its ``cell``, ``system`` turn and the ``earlier`` turns in its history range."""
    turn_order = Window.partitionBy(*SECTION_KEY).orderBy(
        asc_nulls_last("turn"), col("role") != "system", "role", "text"
    )
    running_frame = turn_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_frame = turn_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tokens = col("tokens")
    is_target = ~col("is_lead_in")
    turns_before = zeroifnull(F.min(when(is_target, col("before"))).over(running_frame))
    with_offsets = turns.withColumns(
        {
            "position": turns_before + count_if(is_target).over(running_frame) - 1,
            "start": F.sum(tokens).over(running_frame) - tokens,
            "offset": F.sum(F.length("text")).over(running_frame) - F.length("text"),
            "system": first(when(col("may_open"), struct("tokens", "text"))).over(
                running_frame
            ),
            "lead_in_tokens": F.sum(when(~is_target, tokens)).over(running_frame),
            "is_long": col("section").isNotNull()
            | (F.sum(tokens).over(full_frame) > max_tokens),
        }
    )

    # Cell size is the budget minus the system turn and the history. The first cell needs no history, so it is larger.
    system_tokens = zeroifnull("system.tokens")
    budget = greatest(max_tokens - system_tokens, lit(1))
    history = least(lit(history_tokens), floor(budget / 2))
    start = col("start") - coalesce(col("lead_in_tokens") - history, system_tokens)
    cell = greatest(floor((start + tokens - history - 1) / (budget - history)), lit(0))
    # A turn that starts before the history range would overflow its cell's window, so it gets a separate window.
    overflows = (cell > 0) & (start < cell * (budget - history))

    history_frame = (
        Window.partitionBy(*SECTION_KEY)
        .orderBy("start")
        .rangeBetween(-max(history_tokens, 1), -1)
    )
    is_history_candidate = col("is_long") & (col("start") >= system_tokens)
    prior_turns = collect_list(
        when(is_history_candidate, struct("start", "text"))
    ).over(history_frame)
    cell_columns = {
        "cell": cell,
        "overhangs": overflows,
        "room": budget,
        "history": history,
        "earlier": prior_turns,
    }
    return with_offsets.withColumns(cell_columns).where(is_target)


def _assemble_windows(
    targets: DataFrame, max_tokens: int, learn_turn_end: bool
) -> DataFrame:
    header_len = F.length(chat_template.turn_header(col("role")))
    length = (
        F.length("text")
        - header_len
        - (0 if learn_turn_end else len(chat_template.TURN_END))
    )
    span = when(
        col("role") == "assistant",
        struct((col("offset") + header_len).alias("at"), length.alias("n")),
    )
    windows = targets.groupBy(*SECTION_KEY, "cell", "overhangs", "room", "history").agg(
        F.min("position").alias("first_turn"),
        min_by(struct("start", "offset", "system", "earlier"), "position").alias(
            "first"
        ),
        F.sum("tokens").alias("tokens"),
        sort_array(collect_list(struct("position", "text")))["text"].alias("texts"),
        sort_array(collect_list(span)).alias("spans"),
    )

    target_start = col("first.start")
    system = when(col("first_turn") > 0, col("first.system"))
    history_start = target_start - least("history", col("room") - col("tokens"))
    history = F.filter("first.earlier", lambda turn: turn["start"] >= history_start)
    n_tokens = (
        zeroifnull(system["tokens"])
        + zeroifnull(target_start - array_min(history["start"]))
        + col("tokens")
    )
    context = array_compact(array_prepend(history["text"], system["text"]))
    with_context = windows.withColumns({"context": context, "n_tokens": n_tokens})

    def to_window_span(span: Column) -> Column:
        start = span["at"] - col("first.offset") + F.length(array_join("context", ""))
        return struct(start.cast("int").alias("start"), span["n"].alias("length"))

    return with_context.select(
        *SECTION_KEY,
        "first_turn",
        array_join(concat("context", "texts"), "").alias("text"),
        transform("spans", to_window_span).alias("loss_spans"),
        size("context").alias("n_context_turns"),
        "n_tokens",
        (col("n_tokens") > max_tokens).alias("over_budget"),
    )


def audit_chats(windows: DataFrame) -> DataFrame:
    """Parse windows into one audit row per conversation, to check that formatting lost and duplicated nothing.

    ``turns_sha256`` covers the role, newline, text and newline of each turn, and ``loss_sha256`` covers the text in the
    loss spans. SHA-256 cannot be partially aggregated, so the sections of a very long conversation must be shuffled to
    one task. All other windows are processed in their existing partitions.
    """
    is_unsplit = col("section").isNull()
    return _audit_conversations(windows.where(is_unsplit).groupBy(*SECTION_KEY)).union(
        _audit_conversations(windows.where(~is_unsplit).groupBy("conv_id"))
    )


def _audit_conversations(conversations: GroupedData) -> DataFrame:
    parsed = chat_template.parse_turns(col("text"))
    targets = F.filter(parsed, lambda _, index: index >= col("n_context_turns"))
    lines = transform(
        targets, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    loss_texts = chat_template.extract_loss_texts(col("text"), col("loss_spans"))
    aggregated = conversations.agg(
        sort_array(
            collect_list(
                struct("first_turn", lines.alias("lines"), loss_texts.alias("learnt"))
            )
        ).alias("all"),
        F.sum(F.length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    turns = flatten("all.lines")
    full_loss_text = array_join(flatten("all.learnt"), "")
    return aggregated.select(
        "conv_id",
        size(turns).cast("long").alias("n_turns"),
        sha2(array_join(turns, ""), 256).alias("turns_sha256"),
        F.length(full_loss_text).cast("long").alias("loss_chars"),
        sha2(full_loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )

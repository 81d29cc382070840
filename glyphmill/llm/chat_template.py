r"""Column expressions for the chat template. Each turn is rendered as ``<|role|>\ntext</s>\n``.

Roles and texts are escaped by inserting a backslash after the first character of every control string and doubling
existing backslashes. Escaping is reversible and leaves no control strings, so text cannot end its turn or inject one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_replace,
    split,
    struct,
    substr,
    transform,
)

ROLE_OPEN = "<|"
ROLE_CLOSE = "|>\n"
TURN_END = "</s>\n"
# This template's delimiters, plus special tokens used by other common templates and tokenizers.
CONTROL_STRINGS = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]")


def escape(text: Column) -> Column:
    first_char_patterns = [
        f"{re.escape(control[0])}(?={re.escape(control[1:])})"
        for control in CONTROL_STRINGS
    ]
    return regexp_replace(text, "|".join([r"\\", *first_char_patterns]), r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_header(role: Column) -> Column:
    return concat(lit(ROLE_OPEN), escape(role), lit(ROLE_CLOSE))


def render_turn(role: Column, text: Column) -> Column:
    return concat(turn_header(role), escape(text), lit(TURN_END))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text into the original ``(role, text)`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = split(substr(turn, lit(len(ROLE_OPEN) + 1)), re.escape(ROLE_CLOSE), 2)
        return struct(
            unescape(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return transform(
        array_remove(split(formatted, re.escape(TURN_END)), ""), parse_turn
    )


def extract_loss_texts(formatted: Column, spans: Column) -> Column:
    """Return the unescaped text of each ``(start, length)`` span in a loss mask."""
    return transform(
        spans,
        lambda span: unescape(substr(formatted, span["start"] + 1, span["length"])),
    )

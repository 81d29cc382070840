"""Filter out low-quality documents with a cascade of rules, ordered by cost per rejection.

Each rule's cost and selectivity are profiled on a sample. Evaluation then short-circuits at a document's first failed
rule, so later rules skip it. Rule order affects only the runtime, not which documents pass.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from glyphmill.llm import words
from glyphmill.llm.batches import add_columns, iter_chunks, map_batches, text_column
from glyphmill.llm.ragged import Ragged

REPEAT_WIDTH = 5
SYMBOLS = bytes(byte in b"#*$%&|<>" for byte in range(256))
WORD_CHARACTERS = bytes(map(min, words.NOT_SPACE, words.STARTS_CHARACTER))
LETTERS = bytes(map(min, words.LETTER_OR_NOT_ASCII, words.STARTS_CHARACTER))
PROFILED_TEXTS_PER_TASK = 1024


class TextBatch:
    """A batch of texts. ``texts[name]`` lazily computes and caches a per-text metric from ``MEASURES``."""

    def __init__(
        self, array: pa.Array, known: dict[str, np.ndarray] | None = None
    ) -> None:
        self.array = array
        self.bytes = Ragged.of_text(array)
        self.known = dict(known or {})

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self.known:
            self.known[name] = MEASURES[name](self)
        return self.known[name]

    def where(self, mask: np.ndarray) -> TextBatch:
        return TextBatch(
            self.array.filter(mask),
            {name: values[mask] for name, values in self.known.items()},
        )

    def count(self, byte_class: bytes) -> np.ndarray:
        return self.bytes.holding(words.byte_class_mask(self.bytes, byte_class)).sums()


def _repeated_line_lengths(texts: TextBatch) -> Ragged:
    """Return the lengths of the non-blank lines that duplicate an earlier line in the same text."""
    line_lists = pc.split_pattern(texts.array.fill_null(""), "\n")
    lines = line_lists.flatten()
    lengths = Ragged(pc.utf8_length(lines).to_numpy(), line_lists.offsets.to_numpy())
    line_codes = lines.dictionary_encode().indices.to_numpy()
    is_duplicate = np.array(pc.match_substring_regex(lines, r"[^\x20\x09-\x0D]"))
    is_duplicate[
        np.unique(lengths.owners * len(lines) + line_codes, return_index=True)[1]
    ] = False
    return lengths.where(is_duplicate)


def _count_repeat_words(texts: TextBatch) -> np.ndarray:
    word_hashes = words.split_words(texts.bytes).hashes()
    ngram_hashes = words.window_hashes(word_hashes, REPEAT_WIDTH)
    keys = ngram_hashes.values + ngram_hashes.owners.astype(np.uint64)
    sorted_keys = np.sort(keys)
    is_repeated = pc.is_in(
        keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    ).to_numpy(False)
    starts = words.window_starts(word_hashes, REPEAT_WIDTH).values[is_repeated]
    in_repeated_ngram = np.zeros(len(word_hashes.values), bool)
    for offset in range(REPEAT_WIDTH):
        in_repeated_ngram[starts + offset] = True
    return word_hashes.holding(in_repeated_ngram).sums()


# Words are delimited by ASCII whitespace, and characters are counted as code points.
MEASURES: dict[str, Callable[[TextBatch], np.ndarray]] = {
    "n_words": lambda texts: np.diff(words.split_words(texts.bytes).offsets),
    "word_chars": lambda texts: texts.count(WORD_CHARACTERS),
    "n_symbols": lambda texts: texts.count(SYMBOLS),
    # Counts ASCII letters and all non-ASCII characters.
    "n_letters": lambda texts: texts.count(LETTERS),
    "n_dup_lines": lambda texts: _repeated_line_lengths(texts).sizes,
    "dup_line_chars": lambda texts: _repeated_line_lengths(texts).sums(),
    # Counts words covered by a 5-gram that repeats within the text, including its first occurrence.
    "n_repeat_words": _count_repeat_words,
}


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextBatch], np.ndarray]


def too_few_words(measures):
    """Flag texts under 10 words. Like ``repeats_itself``, accepts a ``TextBatch`` or a DataFrame of metrics."""
    return measures["n_words"] < 10


def repeats_itself(measures):
    return 100 * measures["n_repeat_words"] > 20 * measures["n_words"]


# These rules assume a writing system with space-separated words. None depends on a word list.
DEFAULT_RULES = (
    Rule("too_few_words", too_few_words),
    Rule("repeats_itself", repeats_itself),
    Rule("many_symbols", lambda t: 4 * t["n_symbols"] > t["n_words"]),
    Rule("few_letters", lambda t: 2 * t["n_letters"] < t["word_chars"]),
    Rule(
        "odd_word_length",
        lambda t: (t["word_chars"] < 2 * t["n_words"])
        | (t["word_chars"] > 20 * t["n_words"]),
    ),
    Rule("repeated_lines", lambda t: 100 * t["dup_line_chars"] > 30 * t["word_chars"]),
)


class RuleProfile(NamedTuple):
    """Profiling results for a sample: CPU seconds per rule and a rejection mask of shape (rules, texts)."""

    seconds: np.ndarray
    rejections: np.ndarray

    def best_order(self) -> list[int]:
        """Order the rule indices greedily by rejections per second among the texts that pass all earlier rules."""
        cost = np.maximum(self.seconds, 1e-9)
        remaining, order = list(range(len(cost))), []
        is_active = np.ones(self.rejections.shape[1], bool)
        while remaining:
            best = max(
                remaining,
                key=lambda i: (self.rejections[i, is_active].sum() / cost[i], -cost[i]),
            )
            is_active &= ~self.rejections[best]
            remaining.remove(best)
            order.append(best)
        return order


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 4096,
    text_col: str = "text",
) -> RuleProfile:
    """Profile each rule independently on the executors, using about ``sample_size`` texts.

    Metrics in ``report`` are precomputed and excluded from the timings.
    """

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            report_metrics = {name: TextBatch(chunk["text"])[name] for name in report}
            seconds, rejections = [], []
            for rule in rules:
                texts = TextBatch(chunk["text"], report_metrics)
                start_time = time.process_time()
                rejections.append(rule.rejects(texts))
                seconds.append(time.process_time() - start_time)
            yield pa.RecordBatch.from_pylist(
                [{"seconds": seconds, "rejections": rejections}]
            )

    texts = docs.select(text_column(text_col).alias("text"))
    sample_df = texts.sample(min(1.0, sample_size / max(texts.count(), 1)), seed=0)
    partitioned_df = sample_df.repartition(-(-sample_size // PROFILED_TEXTS_PER_TASK))
    rows = map_batches(
        partitioned_df,
        profile_partition,
        "seconds array<double>, rejections array<array<boolean>>",
    ).collect()
    seconds = sum((np.array(row.seconds) for row in rows), np.zeros(len(rules)))
    return RuleProfile(
        seconds,
        np.hstack([np.zeros((len(rules), 0), bool), *(row.rejections for row in rows)]),
    )


def apply_cascade(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[str] = (),
    text_col: str = "text",
) -> DataFrame:
    """Apply the rules in the given order, adding the same columns as ``judge_quality``."""

    def evaluate_rules(array: pa.Array) -> dict:
        texts, active_indices = TextBatch(array), np.arange(len(array))
        report_metrics = {name: texts[name] for name in report}
        reasons = np.full(len(array), None)
        for rule in rules:
            is_rejected = rule.rejects(texts)
            reasons[active_indices[is_rejected]] = rule.name
            if is_rejected.all():
                break
            texts, active_indices = (
                texts.where(~is_rejected),
                active_indices[~is_rejected],
            )
        rejected_by = pa.array(reasons, pa.string())
        return {
            **report_metrics,
            "kept": rejected_by.is_null(),
            "rejected_by": rejected_by,
        }

    fields = ", ".join(
        [*(f"{name} bigint" for name in report), "kept boolean", "rejected_by string"]
    )
    return add_columns(docs, text_column(text_col), fields, lambda: evaluate_rules)


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_size: int = 4096,
    text_col: str = "text",
) -> DataFrame:
    """Add ``kept``, ``rejected_by`` and the metrics in ``report`` to every row. Only the sample is shuffled.

    ``rejected_by`` is the first failed rule in the profiled order, so it can vary between runs for a text that fails
    several rules. Null text is treated as empty: its metrics are 0 and it fails ``too_few_words``. Texts are never
    truncated, duplicate rows are evaluated independently, and empty input gives empty output. Existing columns with
    the same names as the output columns are overwritten.
    """
    order = (
        profile_rules(docs, rules, report, sample_size, text_col).best_order()
        if rules
        else []
    )
    return apply_cascade(docs, [rules[i] for i in order], report, text_col)

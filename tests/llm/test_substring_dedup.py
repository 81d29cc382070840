import re

import pytest
from pyspark.sql.functions import lit

from glyphmill.llm import queries
from glyphmill.llm.substring_dedup import SubstringDedup
from tests.llm.corpora import (
    ASCII_LOWER,
    EDGE_CASE_SAMPLES,
    WORD,
    make_documents_df,
    apply_random_edits,
    min_ids_by_component,
    random_text,
    has_same_rows,
)
from tests.support import read_arrow


def brute_force_dedup(rows, min_words=50):
    """Yield the expected deduplicated rows by comparing all paragraph pairs, then all sliding word windows."""
    docs = {
        row_idx: (doc_id, text)
        for row_idx, (doc_id, text) in enumerate(rows)
        if doc_id is not None and text
    }
    paragraphs = []
    for row_idx, (_, text) in docs.items():
        for line in re.finditer("[^\n]+", text):
            if len(words := list(WORD.finditer(text, *line.span()))) >= min_words:
                paragraphs.append((row_idx, words[0].start(), words[-1].end()))
    removal_masks = {
        row_idx: bytearray(len(text)) for row_idx, (_, text) in docs.items()
    }
    min_ids = min_ids_by_component(
        [
            (docs[row_idx][0], docs[row_idx][1][start:end])
            for row_idx, start, end in paragraphs
        ]
    )
    for (row_idx, start, end), min_id in zip(paragraphs, min_ids):
        if min_id < docs[row_idx][0]:
            removal_masks[row_idx][start:end] = b"\1" * (end - start)

    windows = []
    min_id_by_window = {}
    min_id_by_text = {}
    for row_idx, (doc_id, text) in sorted(docs.items(), key=lambda item: item[1]):
        words = list(WORD.finditer(text.translate(ASCII_LOWER)))
        tokens = [word[0] for word in words]
        for word_idx in range(len(words) - min_words + 1):
            key = " ".join(tokens[word_idx : word_idx + min_words])
            start, end = words[word_idx].start(), words[word_idx + min_words - 1].end()
            windows.append((key, doc_id, row_idx, start, end))
            min_id_by_text.setdefault(text, doc_id)
            if 1 not in removal_masks[row_idx][start:end]:
                min_id_by_window.setdefault(key, doc_id)
    for key, doc_id, row_idx, start, end in windows:
        if (
            min(min_id_by_window.get(key, doc_id), min_id_by_text[docs[row_idx][1]])
            < doc_id
        ):
            removal_masks[row_idx][start:end] = b"\1" * (end - start)

    for row_idx, (doc_id, text) in enumerate(rows):
        remaining_text = (
            "".join(
                c
                for c, is_removed in zip(text, removal_masks[row_idx])
                if not is_removed
            )
            if row_idx in removal_masks
            else text
        )
        yield doc_id, remaining_text, sum(removal_masks.get(row_idx, []))


def run_substring_dedup(spark, rows, **settings):
    return (
        SubstringDedup(**settings)
        .apply(make_documents_df(spark, rows))
        .select("doc_id", "text", "removed_chars")
    )


def test_query_matches_brute_force(spark, small_dir):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in read_arrow(small_dir, "documents").to_pylist()
    ]
    expected = list(brute_force_dedup(rows))
    assert 0 < sum(row[2] > 0 for row in expected) < len(rows) / 2
    assert has_same_rows(
        queries.remove_repeated_passages(spark, small_dir).drop("removed_spans"),
        expected,
    )


def test_similar_paragraphs_are_deduplicated_by_connected_component(spark):
    first = random_text(100, "paragraph")
    second = apply_random_edits(first, 2, 1)
    third = apply_random_edits(second, 2, 2)
    dissimilar = apply_random_edits(first, 12, 3)
    rows = [
        (3, f"é one\n{second}\ntwo"),
        (1, f"{first}\n{first}"),
        (2, f"three\r\n {third.upper()}\r\n"),
        (4, dissimilar),
    ]
    expected = [
        (3, "é one\n\ntwo", len(second)),
        (*rows[1], 0),
        (2, "three\r\n \r\n", len(third)),
        (4, dissimilar, 0),
    ]
    assert has_same_rows(
        run_substring_dedup(spark, rows, inside_paragraphs=False), expected
    )


def test_passages_within_and_across_lines_are_removed_at_word_boundaries(spark):
    passage = random_text(50, "passage")
    short_passage = random_text(49, "short")
    rows = [
        (1, f"{random_text(300, 1)} {passage} {random_text(5, 2)} {short_passage}"),
        (2, f"語 {random_text(200, 3)} {passage} {random_text(200, 4)}"),
        (3, passage.replace(" ", "\n")),
        (4, f"{random_text(200, 5)} {short_passage}"),
    ]
    result = {
        row.doc_id: row
        for row in SubstringDedup().apply(make_documents_df(spark, rows)).collect()
    }
    assert [result[n].text for n in (1, 2, 3, 4)] == [
        rows[0][1],
        rows[1][1].replace(passage, ""),
        "",
        rows[3][1],
    ]
    ((start, end),) = result[2].removed_spans
    assert rows[1][1].encode()[start:end].decode() == passage


def test_passage_from_removed_paragraph_is_retained_in_another_document(spark):
    paragraph = random_text(900, "paragraph")
    passage = random_text(60, "passage")
    rows = [
        (1, paragraph),
        (2, f"{paragraph} {passage}"),
        (3, f"{random_text(99, 0)} {passage}"),
        (4, passage),
    ]
    assert has_same_rows(
        run_substring_dedup(spark, rows).select("doc_id", "text"),
        [rows[0], (2, ""), rows[2], (4, "")],
    )


@pytest.mark.usefixtures("large_scale_plans")
def test_handles_heavily_duplicated_passages_and_paragraphs(spark):
    passage = random_text(15, "passage")
    paragraph = random_text(40, "paragraph")
    lines_by_doc = (
        (
            f"{random_text(n % 30, n)} {passage} {random_text(n % 7, -n)}",
            apply_random_edits(paragraph, n % 3, n),
            random_text(13, n % 90),
        )
        for n in range(400)
    )
    rows = [(n * 7919 % 401, "\n".join(lines)) for n, lines in enumerate(lines_by_doc)]
    assert has_same_rows(
        run_substring_dedup(spark, rows, min_words=12), brute_force_dedup(rows, 12)
    )


def test_handles_edge_case_rows(spark):
    long_text = EDGE_CASE_SAMPLES[-1]
    duplicate_text = random_text(70, "repeated")
    unchanged_rows = [
        *enumerate(EDGE_CASE_SAMPLES),
        (None, long_text[:900]),
        (30, duplicate_text),
        (30, duplicate_text),
        (30, f"{duplicate_text} too"),
    ]
    suffix = " ".join(long_text.split()[-80:])
    docs = make_documents_df(
        spark,
        [
            *unchanged_rows,
            (20, f"start {suffix}"),
            (31, duplicate_text),
            (31, duplicate_text),
        ],
    )
    colliding_cols_df = docs.withColumns(
        {
            name: lit("clash")
            for name in ("spans", "text_hash", "start", "removed_chars")
        }
    )
    result_df = (
        SubstringDedup()
        .apply(colliding_cols_df)
        .select("doc_id", "text", "removed_chars", "spans", "text_hash")
    )
    expected = [
        *((*row, 0) for row in unchanged_rows),
        (20, "start ", len(suffix)),
        *[(31, "", len(duplicate_text))] * 2,
    ]
    assert has_same_rows(result_df, [(*row, "clash", "clash") for row in expected])


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_input_without_text_is_unchanged(spark, rows):
    assert has_same_rows(run_substring_dedup(spark, rows), [(*row, 0) for row in rows])


def test_removes_thousands_of_spans_from_one_document(spark):
    paragraphs = [f"é {random_text(55, n)}" for n in range(6000)]
    rows = [
        (1, "\n".join(paragraphs)),
        (2, "".join(f"{line} more\n語 {n}\n" for n, line in enumerate(paragraphs))),
    ]
    remaining_text = "".join(f"\n語 {n}\n" for n in range(len(paragraphs)))
    assert has_same_rows(
        run_substring_dedup(spark, rows),
        [(*rows[0], 0), (2, remaining_text, len(rows[1][1]) - len(remaining_text))],
    )

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from glyphmill.llm import queries
from glyphmill.llm.quality import (
    DEFAULT_RULES,
    MEASURES,
    RuleProfile,
    Rule,
    TextBatch,
    apply_cascade,
    judge_quality,
    profile_rules,
)
from tests.llm.corpora import (
    EDGE_CASE_SAMPLES,
    edge_case_texts,
    make_documents_df,
    random_text,
    has_same_rows,
    split_words,
)
from tests.support import read_arrow

repetitive_texts = st.lists(
    st.lists(st.sampled_from(["a ", "A ", "a\n", "\n"]), max_size=30).map("".join),
    min_size=1,
)


def measure(text):
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    duplicate_lines = [
        line
        for idx, line in enumerate(lines)
        if split_words(line) and line in lines[:idx]
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_letters": sum(
            character.isalpha() or not character.isascii() for character in text or ""
        ),
        "n_dup_lines": len(duplicate_lines),
        "dup_line_chars": sum(map(len, duplicate_lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def failed_rules(metrics):
    return {rule.name for rule in DEFAULT_RULES if rule.rejects(metrics)}


@given(edge_case_texts | repetitive_texts)
@settings(max_examples=300, deadline=None)
def test_metrics_match_python_reference(texts):
    batch = TextBatch(pa.array(texts, pa.string()))
    assert [
        {name: batch[name][n] for name in MEASURES} for n in range(len(texts))
    ] == list(map(measure, texts))


def test_query_matches_exhaustive_rule_evaluation(spark, sample_dir):
    result_df = queries.quality_verdicts(spark, sample_dir)
    expected = []
    for doc in read_arrow(sample_dir, "documents").to_pylist():
        metrics = measure(doc["text"])
        base_failed = (
            metrics["n_words"] < 10
            or 100 * metrics["n_repeat_words"] > 20 * metrics["n_words"]
        )
        expected.append(
            (
                doc["doc_id"],
                *map(metrics.get, result_df.columns[1:6]),
                base_failed,
                not failed_rules(metrics),
            )
        )
    assert has_same_rows(result_df, expected)


def test_each_rule_rejects_matching_low_quality_text(spark):
    # Synthetic texts, keyed by the rule expected to reject them.
    texts_by_rule = {
        None: random_text(60, 0),
        "too_few_words": random_text(9, 0),
        "repeats_itself": " ".join([random_text(20, 0)] * 2),
        "many_symbols": random_text(30, 0).replace(" ", " | "),
        "few_letters": " ".join(map(str, range(1000, 1030))),
        "odd_word_length": " ".join(
            random_text(9, seed).replace(" ", "") for seed in range(12)
        ),
        "repeated_lines": "\n".join(
            f"{random_text(2, seed)}\nsubscribe newsletter" for seed in range(9)
        ),
    }
    result_df = apply_cascade(
        spark.createDataFrame(texts_by_rule.items(), "kind string, text string"),
        DEFAULT_RULES,
    )
    assert has_same_rows(
        result_df.select("kind", "rejected_by", "kept"),
        [(name, name, name is None) for name in texts_by_rule],
    )


def test_cascade_short_circuits_on_rejected_text(spark):
    def assert_prefiltered(batch):
        assert (batch["n_words"] >= 10).all()
        return batch["n_words"] < 0

    docs = make_documents_df(spark, [(n, random_text(n, n)) for n in range(30)])
    assert (
        apply_cascade(docs, [DEFAULT_RULES[0], Rule("costly", assert_prefiltered)])
        .where("kept")
        .count()
        == 20
    )


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rejections = np.array(
        [
            [1, 1, 1, 1, 0, 0],
            [1, 1, 1, 0, 0, 0],
            [0, 0, 0, 0, 1, 0],
            [1, 1, 0, 0, 0, 0],
        ],
        bool,
    )
    assert RuleProfile(np.array([9.0, 1.0, 2.0, 1.0]), rejections).best_order() == [
        1,
        2,
        0,
        3,
    ]


def test_profile_measures_cost_and_selectivity_on_a_bounded_sample(spark):
    docs = make_documents_df(
        spark, [(n, random_text(3 if n % 4 == 0 else 300, n)) for n in range(1200)]
    )
    profile = profile_rules(docs, [DEFAULT_RULES[1], DEFAULT_RULES[0]], sample_size=400)
    assert 300 < profile.rejections.shape[1] < 500
    assert 0.15 < profile.rejections[1].mean() < 0.35
    assert profile.seconds[0] > profile.seconds[1] > 0
    assert profile.best_order() == [1, 0]


def test_handles_edge_case_rows(spark):
    rows = [
        *enumerate(EDGE_CASE_SAMPLES),
        (None, random_text(20, 0)),
        (None, random_text(20, 0)),
    ]
    docs = make_documents_df(spark, rows).withColumns(
        {"kept": lit("clash"), "N_WORDS": lit("clash")}
    )
    results = judge_quality(docs, report=["n_words"]).collect()
    assert len(results) == len(rows)
    for row in results:
        failed = failed_rules(measure(row.text))
        assert (row.n_words, row.kept) == (len(split_words(row.text)), not failed)
        assert row.rejected_by in (failed or {None})
    assert judge_quality(make_documents_df(spark, [])).collect() == []


def test_filtering_on_result_evaluates_udf_once(spark):
    filtered_df = apply_cascade(
        make_documents_df(spark, [(1, "a")]), DEFAULT_RULES
    ).where("kept")
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from glyphmill.llm import queries
from glyphmill.llm.language import (
    fit_language_model,
    identify_language,
    load_language_model,
    save_language_model,
)
from glyphmill.llm.tables import read_corpus
from tests.llm.corpora import (
    EDGE_CASE_SAMPLES,
    make_documents_df,
    random_text,
    has_same_rows,
)
from tests.support import read_arrow


@pytest.fixture(scope="module")
def even_docs(spark, sample_dir):
    return read_corpus(spark, sample_dir, "documents").where("doc_id % 2 = 0")


@pytest.fixture(scope="module")
def model(even_docs):
    return fit_language_model(even_docs)


@pytest.fixture(scope="module")
def unseen(sample_dir):
    return [
        doc
        for doc in read_arrow(sample_dir, "documents").to_pylist()
        if doc["doc_id"] % 2
    ]


def test_query_is_accurate_on_held_out_rows_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels = {
        doc["doc_id"]: doc["lang"]
        for doc in read_arrow(sample_dir, "documents").to_pylist()
    }
    rows = queries.identify_languages(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.97
    )
    assert np.mean([row.rejected for row in rows]) < 0.01

    is_held_out = col("doc_id").isin([row.doc_id for row in rows if row.held_out])
    corrupted_cols = {
        "lang": when(is_held_out, "xx").otherwise(col("lang")),
        "source": lit("other"),
    }
    read_corpus(spark, sample_dir, "documents").withColumns(
        corrupted_cols
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert has_same_rows(queries.identify_languages(spark, str(tmp_path)), rows)


def test_scores_of_short_snippets_are_calibrated(spark, model, unseen):
    snippets = [
        (doc["lang"], word)
        for doc in unseen
        for word in doc["text"].split()[15:21]
        if word.isalpha()
    ]
    rows = identify_language(
        spark.createDataFrame(snippets, "lang string, text string"), model
    ).collect()
    for rejected in (False, True):
        group = [row for row in rows if row.rejected == rejected]
        accuracy = np.mean([row.lang == row.lang_pred for row in group])
        assert accuracy == pytest.approx(
            np.mean([row.score for row in group]), abs=0.25 if rejected else 0.06
        )


def test_unknown_scripts_are_rejected(spark, model):
    texts = ["Этого языка модель совсем не знает", "这是一个用中文写的句子"]
    for row in identify_language(
        make_documents_df(spark, enumerate(texts)), model
    ).collect():
        assert row.rejected and row.lang_pred in model.languages


def test_prediction_uses_full_text(spark, model, unseen):
    english, german = (
        " ".join(doc["text"] for doc in unseen if doc["lang"] == lang)
        for lang in ("en", "de")
    )
    assert (
        identify_language(
            make_documents_df(spark, [(1, english[:20_000] + german)]), model
        )
        .first()
        .lang_pred
        == "de"
    )


def test_model_is_invariant_to_partitioning_and_duplicates(even_docs, model):
    refit_model = fit_language_model(even_docs.union(even_docs).repartition(5))
    assert (
        np.array_equal(refit_model.embeddings, model.embeddings)
        and refit_model.calibration == model.calibration
    )


def test_more_languages_than_dimensions(spark):
    rng = random.Random(0)
    # Each synthetic language uses a disjoint three-character alphabet.
    rows = [
        (
            f"l{n:02d}",
            " ".join(
                "".join(chr(0x4E00 + 3 * n + rng.randrange(3)) for _ in range(3))
                for _ in range(9)
            ),
        )
        for n in list(range(20)) * 12
    ]
    train_df, test_df = (
        spark.createDataFrame(split, "lang string, text string")
        for split in (rows[:200], rows[200:])
    )
    predictions_df = identify_language(
        test_df, fit_language_model(train_df, steps_per_language=800)
    )
    assert predictions_df.where("lang <> lang_pred").isEmpty()


def test_handles_edge_case_rows(spark, model):
    rows = [*enumerate(EDGE_CASE_SAMPLES), (None, "the"), (None, "the"), (20, "🙂 «»")]
    predictions = identify_language(
        make_documents_df(spark, rows).withColumn("score", lit("clash")), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in model.languages and 0.25 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert identify_language(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("examples", "answer"),
    [
        ([], ("und", 0.0)),
        ([(None, "text"), ("en", None), ("de", "12")], ("und", 0.0)),
        ([("en", "x")], ("en", 1.0)),
    ],
)
def test_handles_empty_or_minimal_training_data(spark, examples, answer):
    model = fit_language_model(
        spark.createDataFrame(examples, "lang string, text string")
    )
    predictions_df = identify_language(
        make_documents_df(spark, [(1, "word"), (2, None)]), model
    ).drop("text")
    assert has_same_rows(predictions_df, [(1, *answer, False), (2, "und", 0.0, True)])


def test_duplicate_and_invalid_rows_do_not_change_training_sample(spark):
    docs = spark.createDataFrame(
        [("ab"[n % 2], random_text(20, n)) for n in range(400)],
        "lang string, text string",
    )
    text = when(col("id") % 3 == 0, random_text(20, 0)).when(
        col("id") % 3 == 1, col("id").cast("string")
    )
    noisy_docs = docs.union(spark.range(60_000).select(lit("a"), text))
    clean_model, noisy_model = (
        fit_language_model(df, 30, steps_per_language=200) for df in (docs, noisy_docs)
    )
    assert (
        np.array_equal(clean_model.embeddings, noisy_model.embeddings)
        and clean_model.calibration == noisy_model.calibration
    )


@pytest.mark.parametrize("has_labels", [True, False])
def test_model_save_and_load_preserves_predictions(
    spark, model, even_docs, out, has_labels
):
    original_model = (
        model if has_labels else fit_language_model(even_docs.where("lang is null"))
    )
    save_language_model(spark, original_model, out)
    expected = identify_language(even_docs, original_model).collect()
    assert has_same_rows(
        identify_language(even_docs, load_language_model(spark, out)), expected
    )

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from glyphmill.llm.tables import SCHEMAS, read_corpus
from tests.llm.corpora import EDGE_CASE_SAMPLES, apply_random_edits, has_same_rows


def test_each_stage_consumes_previous_stage_output(spark, small_dir, tmp_path):
    source_df = read_corpus(spark, small_dir, "documents")
    english_words = " ".join(
        row.text for row in source_df.where("lang = 'en'").collect()
    ).split()
    sampled_words = [word for word in reversed(english_words) if word.isalpha()][::7]
    clean_text, other_text, passage = (
        " ".join(sampled_words[start:end])
        for start, end in ((0, 200), (200, 400), (400, 460))
    )
    # Synthetic documents, one for each filtering or deduplication outcome.
    synthetic_texts = {
        1000: f"{clean_text} {passage}",
        1001: "too short",
        1002: " ".join(f"слово{letter}" for letter in "абвгдежзиклмноп"),
        1003: apply_random_edits(f"{clean_text} {passage}", 2, 0),
        1004: f"{other_text} {passage}",
        1005: passage,
        None: " ".join(sampled_words[500:600]),
        **dict(enumerate(EDGE_CASE_SAMPLES[:-1], 2000)),
    }
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in synthetic_texts.items()
    ]
    docs = source_df.union(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    ).withColumn("kept", lit("clash"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    outputs = [
        spark.read.parquet(f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(output.dtypes == source_df.dtypes for output in outputs)
    rows_by_stage = [
        {row.doc_id: row for row in output.collect()} for output in outputs
    ]
    assert [
        stage_rows.keys() & synthetic_texts.keys() for stage_rows in rows_by_stage
    ] == [
        {None, 1000, 1002, 1003, 1004, 1005},
        {None, 1000, 1003, 1004, 1005},
        {None, 1000, 1004, 1005},
        {None, 1000, 1004},
    ]
    assert rows_by_stage[-1][1000].text == synthetic_texts[1000]
    assert rows_by_stage[-1][1004][1:] == (
        f"{other_text} ",
        "en",
        None,
        len(other_text) + 1,
    )
    assert len(rows_by_stage[-1]) > 0.7 * source_df.count()
    assert {row.doc_id for row in packed_df.collect()} == rows_by_stage[-1].keys()


@pytest.mark.parametrize(
    ("name", "n_rows"), [("quality_rules", 2), ("language_id", 3), ("packing", 5)]
)
def test_standalone_stage_handles_nulls_duplicates_and_column_collisions(
    spark, name, n_rows
):
    text = "one two three four five six seven eight nine ten"
    rows = [
        (None,) * 5,
        (1, "", "en", "a", 0),
        (2, "x", None, None, 1),
        *[(3, text, "en", "a", len(text))] * 2,
    ]
    colliding_cols = {
        column: lit("clash") for column in ("kept", "rejected", "lang_pred", "n_tokens")
    }
    docs = spark.createDataFrame(rows, SCHEMAS["documents"]).withColumns(colliding_cols)
    assert len(dict(corpus_pipeline.STAGES)[name](spark, docs, "").collect()) == n_rows


def test_empty_corpus(spark, tmp_path):
    spark.createDataFrame([], SCHEMAS["documents"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_resume_skips_completed_stages(spark, small_dir, out, monkeypatch):
    def failing_stage(spark, docs, sf_dir):
        return docs.where(assert_true(col("doc_id") < 0, "stop").isNull())

    first_stage = corpus_pipeline.STAGES[0]
    last_stage = corpus_pipeline.STAGES[-1]
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, last_stage])
    expected = corpus_pipeline.run(spark, small_dir).collect()

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, (last_stage[0], failing_stage)]
    )
    with pytest.raises(PySparkException):
        corpus_pipeline.run(spark, small_dir, out)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(first_stage[0], failing_stage), last_stage]
    )
    with pytest.raises(FileExistsError):
        corpus_pipeline.run(spark, small_dir, out)
    assert has_same_rows(
        corpus_pipeline.run(spark, small_dir, out, resume=True), expected
    )

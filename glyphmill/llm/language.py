"""Train a language classifier on labelled documents and apply it to a corpus, rejecting low-confidence predictions."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from glyphmill.llm.batches import add_columns, text_column
from glyphmill.llm.language_model import (
    DIMENSIONS,
    Calibration,
    LanguageModel,
    mean_pool_subwords,
    train,
)
from glyphmill.sources.folders import publish

UNDETERMINED = "und"
MAX_LANGUAGES = 512
MODEL_SCHEMA = "languages array<string>, embeddings binary, output binary, scale double, power double, longest double"


def fit_language_model(
    docs: DataFrame,
    examples_per_language: int = 1000,
    example_chars: int = 512,
    steps_per_language: int = 6000,
    rate: float = 0.5,
    seed: int = 0,
    text_col: str = "text",
    label_col: str = "lang",
) -> LanguageModel:
    """Fit and calibrate a model on a bounded sample that is independent of partitioning and row order.

    Samples at most ``examples_per_language`` distinct texts per language, taking ``example_chars`` characters from a
    random offset in each. Rows with no label or no letters are ignored, and duplicates count once. If no usable rows
    remain, the model has no languages.
    """
    labelled = docs.select(
        col(label_col).cast("string").alias("lang"), text_column(text_col).alias("text")
    )
    labelled = labelled.where(col("lang").isNotNull())
    counts = labelled.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label_col} has more than {MAX_LANGUAGES} values")

    # Shuffle and rank only about twice the rows needed. Texts are scanned once, unless most of a language's rows are
    # duplicates or unusable: its sampling fraction then grows until the sample is full or every row has been seen.
    n_candidates = 2 * (examples_per_language + 8)
    fractions = {lang: n_candidates / count for lang, count in counts}
    while True:
        sample = _sample_excerpts_by_language(
            labelled, fractions, examples_per_language, example_chars, seed
        )
        n_sampled = Counter(sample["lang"].to_pylist())
        underfilled = [
            lang
            for lang, frac in fractions.items()
            if frac < 1 and n_sampled[lang] < examples_per_language
        ]
        if not underfilled:
            break
        fractions |= {
            lang: fractions[lang] * n_candidates / (n_sampled[lang] + 1)
            for lang in underfilled
        }
    steps = steps_per_language * len(n_sampled)
    return train(
        sample["text"].combine_chunks(), sample["lang"].to_pylist(), steps, rate, seed
    )


def _sample_excerpts_by_language(
    labelled: DataFrame,
    fractions: dict[str, float],
    sample_size: int,
    max_chars: int,
    seed: int,
) -> pa.Table:
    """Return excerpts of each language's ``sample_size`` lowest-hash texts, within its fraction of the hash range."""
    hashed = labelled.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit(seed), "text"), 11)
    )
    thresholds = [
        lit(item) for lang, frac in fractions.items() for item in (lang, 2.0**53 * frac)
    ]
    candidates = (
        hashed.where(col("draw") <= create_map(*thresholds)[col("lang")])
        if fractions
        else hashed
    )
    start = (
        pmod(col("draw"), greatest(length("text") - max_chars + 1, lit(1))).cast("int")
        + 1
    )
    excerpts = candidates.where(col("text").rlike(r"\p{L}")).withColumn(
        "text", substring("text", start, max_chars)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw", "text"))
    sample = (
        excerpts.distinct()
        .withColumn("place", rank)
        .where(col("place") <= sample_size)
        .toArrow()
    )
    return sample.sort_by([("lang", "ascending"), ("place", "ascending")])


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save the model as a new single-row table for reuse on unlabelled corpora."""
    row = (
        list(model.languages),
        model.embeddings.tobytes(),
        model.output.tobytes(),
        *model.calibration,
    )
    publish(spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1), path)


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    languages, embeddings, output_weights, *calibration = (
        spark.read.schema(MODEL_SCHEMA).parquet(path).first()
    )
    return LanguageModel(
        tuple(languages),
        np.frombuffer(embeddings, np.float32).reshape(-1, DIMENSIONS),
        np.frombuffer(output_weights, np.float32).reshape(DIMENSIONS, len(languages)),
        Calibration(*calibration),
    )


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    min_confidence: float = 0.6,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected`` for scores below ``min_confidence``.

    Texts are never truncated, and no shuffle is needed. A text that is null or has no letters is labelled "und" with
    score 0 and rejected. A model with no languages also returns "und" and 0 for all other texts, but does not reject
    them. Ties are broken alphabetically by language. Duplicate rows are each labelled, empty input returns no rows,
    and existing columns with these names are replaced.
    """
    languages = model.languages
    calibration = model.calibration
    # With few languages it is cheaper to average their logits than the embeddings. Either table has a fixed size.
    use_logits = len(languages) <= DIMENSIONS
    broadcast_table = docs.sparkSession.sparkContext.broadcast(
        model.subword_logits() if use_logits else model.embeddings
    )
    output_weights = np.eye(len(languages)) if use_logits else model.output

    def predict_batch(texts: pa.Array) -> dict:
        has_letter = (
            pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
        )
        if not languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
                "rejected": ~has_letter,
            }
        means, n_subwords = mean_pool_subwords(texts, broadcast_table.value)
        probabilities = calibration.probabilities(means @ output_weights, n_subwords)
        predictions = np.where(
            has_letter,
            np.array(languages, object)[probabilities.argmax(axis=1)],
            UNDETERMINED,
        )
        score = np.where(has_letter, probabilities.max(axis=1), 0.0)
        return {
            "lang_pred": predictions,
            "score": score,
            "rejected": ~has_letter | (score < min_confidence),
        }

    output_schema = "lang_pred string, score double, rejected boolean"
    return add_columns(
        docs, text_column(text_col), output_schema, lambda: predict_batch
    )

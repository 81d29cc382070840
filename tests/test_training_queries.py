"""Check exact training queries against a brute-force reference, and the rest by accuracy on held-out images."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from glyphmill.plans import models, streams, training
from glyphmill.sources.models import load_model
from tests import brute_force as brute


@pytest.fixture(params=["odd", "empty"])
def exact_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def weight_rows(tensors, start=0):
    return [
        (i, pos, w)
        for i, tensor in list(enumerate(tensors))[start:]
        for pos, w in enumerate(tensor.ravel())
    ]


def assert_saved(spark, output_dir, learner):
    for saved, expected in zip(
        load_model(spark, f"{output_dir}/model").tensors, learner.w, strict=True
    ):
        np.testing.assert_allclose(saved, expected, rtol=1e-6, atol=1e-9)


def large_batch_steps(data_dir, learner, n_batches):
    """Train ``learner`` for two epochs and return (epoch, batch, n, loss, accuracy) for each step."""
    x, y = brute.training_arrays(data_dir)
    batch_ids = n_batches * np.arange(len(y)) // max(len(y), 1)
    return [
        (
            epoch,
            batch_id,
            *learner.step(x[batch_ids == batch_id], y[batch_ids == batch_id]),
        )
        for epoch in (1, 2)
        for batch_id in np.unique(batch_ids)
    ]


def load_labelled_scans(data_dir, split):
    return [
        row
        for row in brute.load_valid_images(data_dir)
        if row["split"] == split and row["label"] is not None
    ]


def test_train_and_test(spark, sample_dir, out):
    rows = training.train_and_test(spark, sample_dir, out).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (r["image_id"], r["label"]) for r in load_labelled_scans(sample_dir, "test")
    )
    assert all(
        0.1 <= row.confidence <= 1 and row.correct == (row.predicted == row.label)
        for row in rows
    )
    (summary,) = spark.read.parquet(f"{out}/summary").collect()
    assert summary.accuracy_pct == pytest.approx(
        100 * np.mean([row.correct for row in rows])
    )
    assert summary.accuracy_pct >= 90


def assert_improved(rows, expected_before):
    assert sorted(
        (row.image_id, row.label, row.predicted_before) for row in rows
    ) == sorted(
        (row["image_id"], row["label"], row["predicted"])
        for row in expected_before
        if row["split"] == "test" and row["label"] in range(10)
    )
    accuracy_before = np.mean([row.predicted_before == row.label for row in rows])
    accuracy_after = np.mean([row.predicted_after == row.label for row in rows])
    assert accuracy_after >= 0.9 and accuracy_after > accuracy_before


def validation_rows(data_dir):
    return [
        row
        for row in brute.load_examples(data_dir, "train", labelled=True)
        if row["image_id"] % 5 == 0
    ]


def test_cross_validate(spark, sample_dir, out):
    rows = training.cross_validate(spark, sample_dir, out).collect()
    examples = brute.load_examples(sample_dir, "train", labelled=True)
    assert sorted(row[:3] for row in rows) == [
        (row["image_id"], row["image_id"] % 3, row["label"]) for row in examples
    ]
    folds = spark.read.parquet(f"{out}/fold_accuracy").collect()
    assert len(folds) == 3
    assert (
        sum(fold.n_correct for fold in folds)
        == sum(row.correct for row in rows)
        >= 0.9 * len(rows)
    )


@pytest.mark.parametrize(
    ("query", "n_rows"),
    [
        (training.train_classifier, 6),
        (training.train_and_test, 0),
        (training.fine_tune_classifier, 0),
        (training.fit_early_stopping, 4),
        (training.tune_training, 4),
        (training.cross_validate, 0),
        (streams.stream_train_classifier, 0),
    ],
)
def test_training_without_examples(spark, empty_dir, query, n_rows):
    assert len(query(spark, empty_dir).collect()) == n_rows

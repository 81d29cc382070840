"""The amount of data collected to the driver during training must not grow with worker count or dataset size."""

import pytest

from glyphmill.network import standard_topology
from glyphmill.plans import training

# Size of the standard network's weights and both Adam moments in float32.
MODEL_BYTES = 3 * 4 * standard_topology().n_weights


@pytest.mark.parametrize(
    ("query", "chosen", "n_epochs"),
    [
        (training.cross_validate, {"workers": 3, "folds": 2}, 20),
        (training.train_classifier, {"workers": 3, "epochs": 2}, 2),
        (training.tune_training, {"workers": 3, "epochs": 1}, 4),
        (training.fit_classifier, {"workers": 3, "epochs": 2}, 2),
        (training.fit_early_stopping, {"workers": 3, "max_epochs": 2}, 2),
        (training.fine_tune_classifier, {"workers": 3, "epochs": 2}, 2),
        (training.train_and_test, {"workers": 3, "epochs": 1}, 1),
    ],
)
def test_one_model_is_collected_per_epoch(
    spark, small_dir, fetched_pieces, query, chosen, n_epochs
):
    query(spark, small_dir, **chosen)
    assert sum(chunks.nbytes for chunks in fetched_pieces) == pytest.approx(
        n_epochs * MODEL_BYTES, rel=0.01
    )


def test_scaling_study_collected_bytes_do_not_grow_with_worker_count(
    spark, small_dir, fetched_pieces
):
    training.scaling_study(spark, small_dir, max_workers=3)
    # A three-worker warm-up, then one, two and three workers. Two models are few enough to collect unaggregated.
    assert [round(chunks.nbytes / MODEL_BYTES) for chunks in fetched_pieces] == [
        1,
        1,
        2,
        1,
    ]

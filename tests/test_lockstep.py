"""Synchronous training runs many steps in one Spark job and reaches the same state as one job per step."""

from pathlib import Path

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import array_repeat, col, lit, when

from glyphmill.training import Recipe, Synchronous, fit, schedules, shares
from tests.test_training import N_ROWS, INITIAL_NETWORK, X, Y, make_float64_recipe


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(i, X[i].tolist(), int(Y[i])) for i in range(N_ROWS)]
    return spark.createDataFrame(rows, "image_id long, data array<double>, label int")


def assert_same_state(state, expected):
    assert (state.step, state.epoch, state.interval) == (
        expected.step,
        expected.epoch,
        expected.interval,
    )
    assert np.array_equal(state.network.weights, expected.network.weights)
    assert np.array_equal(state.moments, expected.moments) and np.array_equal(
        state.reports(), expected.reports()
    )


def test_multi_step_epoch_is_collected_once(examples, fetched_pieces):
    assert (
        fit(examples, INITIAL_NETWORK, make_float64_recipe(Synchronous(4))).step == 18
    )
    assert len(fetched_pieces) == 1


@pytest.mark.parametrize(
    ("schedule", "cached_rows"), [(Synchronous(23, 2), 1000), (Synchronous(17, 3), 8)]
)
def test_single_job_is_bitwise_identical_to_one_job_per_step(
    examples, monkeypatch, schedule, cached_rows
):
    monkeypatch.setattr(shares, "CACHED_ROWS_PER_WORKER", cached_rows)
    single_job_state = fit(
        examples,
        INITIAL_NETWORK,
        make_float64_recipe(schedule, epochs=2),
        max_exchanges=7,
    )
    monkeypatch.setattr(schedules, "can_run_together", lambda spark, tasks: False)
    assert single_job_state.step == 7
    assert_same_state(
        single_job_state,
        fit(
            examples,
            INITIAL_NETWORK,
            make_float64_recipe(schedule, epochs=2),
            max_exchanges=7,
        ),
    )


def test_recovers_from_worker_failure_and_cleans_up_gradient_files(
    spark, examples, monkeypatch, tmp_path
):
    recipe = make_float64_recipe(Synchronous(4))
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    original_adam_step = schedules.adam_step
    expected = fit(examples, INITIAL_NETWORK, recipe)

    def step_and_fail_once(weights, moments, gradient, step, learning_rate):
        original_adam_step(weights, moments, gradient, step, learning_rate)
        worker = TaskContext.get().partitionId()
        assert (
            0
            < max(
                len(list(attempt.glob(f"*-{worker}")))
                for attempt in checkpoint_dir.glob("gradients-*/*")
            )
            <= 2
        )
        if (step, worker) == (5, 1) and not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            raise OSError("worker lost for the test")

    monkeypatch.setattr(schedules, "adam_step", step_and_fail_once)
    assert_same_state(fit(examples, INITIAL_NETWORK, recipe), expected)
    assert (tmp_path / "died").exists() and not list(checkpoint_dir.glob("gradients-*"))


def test_all_workers_stop_at_the_diverging_step(examples):
    data = when(col("image_id") == 9, array_repeat(lit(1e300), 36)).otherwise(
        col("data")
    )
    with pytest.raises(FloatingPointError, match="by step 3;"):
        fit(examples.withColumn("data", data), INITIAL_NETWORK, Recipe(Synchronous(4)))

"""Training schedules that define how often workers synchronise and what they aggregate.

``Synchronous``, ``LargeBatches`` and ``FullBatch`` aggregate gradients and take one global step per batch, so their
results do not depend on the number of workers. ``Averaged`` trains locally on each worker and averages the models.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession

from glyphmill.network import Network, Topology
from glyphmill.network.adam import adam_step
from glyphmill.network.kernels import backpropagate
from glyphmill.sources.folders import qualify_path, scratch_folder
from glyphmill.training.blocks import iter_batches, take_blocks, unpack_blocks
from glyphmill.training.exchange import (
    Vectors,
    read_stored_vector,
    sum_over_barrier_tasks,
    sum_over_tasks,
    sum_to_storage,
)
from glyphmill.training.gradients import summed_gradient
from glyphmill.training.lockstep import SharedGradients, can_run_together
from glyphmill.training.shares import (
    ShardLayout,
    Shards,
    dealt_in_key_order,
    dealt_where_they_lie,
)
from glyphmill.training.state import TrainingState

BATCH_SIZE = 32


class Schedule(ABC):
    workers: int | None = None

    def __post_init__(self) -> None:
        for name, value in asdict(self).items():
            if value is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")

    def deal(
        self, examples: DataFrame, topology: Topology, workers: int | None = None
    ) -> AbstractContextManager[Shards]:
        """Shard the examples across workers. A resumed run passes its original ``workers`` count.

        Defaults to one worker per core, with a minimum of two, regardless of the number of examples.
        """
        n_workers = (
            workers
            or self.workers
            or max(2, examples.sparkSession.sparkContext.defaultParallelism)
        )

        def build_layout(n_rows: int) -> ShardLayout:
            return ShardLayout(
                n_rows,
                n_workers,
                Fraction(self.interval_size(max(n_rows, 1), n_workers)),
            )

        return dealt_in_key_order(examples, topology, build_layout)

    def interval_size(self, n_rows: int, workers: int) -> int | Fraction:
        """Return the minimum number of examples processed across all workers per sync round."""
        return n_rows

    def span_length(self, state: TrainingState) -> int:
        """Return the number of intervals to process before the next sync."""
        return 1

    def exchanges_per_job(self, state: TrainingState, spark: SparkSession) -> int:
        """Return the maximum number of sync rounds that the next Spark job can run."""
        return 1

    @abstractmethod
    def advance(
        self,
        state: TrainingState,
        blocks: DataFrame,
        span: range,
        lr: float,
        temperature: float,
        may_store: bool,
    ) -> None:
        """Train on the blocks of this span of intervals in one Spark job, and update ``state``.

        With ``may_store``, the updated model can stay in shared storage for the next job's workers to read.
        """


@contextmanager
def _broadcast(blocks: DataFrame, value: object) -> Iterator[Broadcast]:
    """Broadcast model-sized arrays for one job. Their size was validated when the training state was created."""
    broadcast_var = blocks.sparkSession.sparkContext.broadcast(value)
    try:
        yield broadcast_var
    finally:
        broadcast_var.destroy()


class GradientSchedule(Schedule):
    """Treat each interval as one batch: sum the gradients across shards, then apply one Adam step."""

    def advance(
        self,
        state: TrainingState,
        blocks: DataFrame,
        span: range,
        lr: float,
        temperature: float,
        may_store: bool,
    ) -> None:
        topology = state.network.topology
        weights = state.network.weights
        n_rows = state.layout.rows_in(span)
        with _broadcast(blocks, weights) as bc_weights:

            def compute_shard_gradient(batches: Iterator[pa.RecordBatch]) -> Vectors:
                local_blocks = unpack_blocks(batches, topology.n_inputs)
                gradient, metrics = summed_gradient(
                    Network(topology, bc_weights.value), local_blocks, temperature
                )
                return {"gradient": gradient, "tally": metrics} if metrics[0] else {}

            sums = sum_over_tasks(
                blocks, compute_shard_gradient, state.layout.workers, weights.nbytes
            )
        state.step += 1
        adam_step(weights, state.moments, sums["gradient"] / n_rows, state.step, lr)
        state.record_step(sums["tally"])


@dataclass(frozen=True)
class Synchronous(GradientSchedule):
    """Synchronous data-parallel training that splits every mini-batch across the workers.

    If all workers can run concurrently, one barrier job runs thousands of steps: each worker holds a model replica
    and applies the same summed gradients. Otherwise each batch is a job, which is much slower but has the same result.
    """

    batch_size: int = BATCH_SIZE
    workers: int = 2

    def interval_size(self, n_rows: int, workers: int) -> int:
        return self.batch_size

    def exchanges_per_job(self, state: TrainingState, spark: SparkSession) -> int:
        return (
            state.room_for_tallies
            if can_run_together(spark, state.layout.workers)
            else 1
        )

    def advance(
        self,
        state: TrainingState,
        blocks: DataFrame,
        span: range,
        lr: float,
        temperature: float,
        may_store: bool,
    ) -> None:
        if len(span) == 1:
            super().advance(state, blocks, span, lr, temperature, may_store)
            return
        spark = blocks.sparkSession
        topology = state.network.topology
        layout = state.layout
        initial_step = state.step
        initial_model = np.vstack([state.network.weights, state.moments])
        with _broadcast(blocks, initial_model) as bc_model, scratch_folder(
            spark, "gradients"
        ) as path:
            uri = qualify_path(spark, path)

            def train_replica(batches: Iterator[pa.RecordBatch]) -> Vectors:
                reducer = SharedGradients(uri)
                model = bc_model.value.copy()
                step_metrics = []
                network = Network(topology, model[0])
                local_blocks = unpack_blocks(batches, topology.n_inputs)
                for step, interval in enumerate(span, initial_step + 1):
                    local_batch = take_blocks(
                        local_blocks, layout.share_size(reducer.worker, interval)
                    )
                    gradient, metrics = summed_gradient(
                        network, local_batch, temperature
                    )
                    gradient = reducer.summed(
                        step, np.zeros_like(model[0]) if gradient is None else gradient
                    )
                    gradient /= layout.rows_in(range(interval, interval + 1))
                    adam_step(model[0], model[1:], gradient, step, lr)
                    step_metrics.append(metrics)
                    if not np.isfinite(model[0]).all():
                        break
                return {
                    "tallies": np.array(step_metrics),
                    **({"model": model} if reducer.worker == 0 else {}),
                }

            sums = sum_over_barrier_tasks(blocks, train_replica)
        state.continue_from(sums["model"])
        for interval, metrics in zip(span, sums["tallies"].reshape(-1, 3)):
            state.step, state.interval = state.step + 1, interval
            state.record_step(metrics)


@dataclass(frozen=True)
class LargeBatches(GradientSchedule):
    """Use a fixed number of equal batches per epoch, so the number of jobs does not grow with the data."""

    batches_per_epoch: int = 8
    workers: int | None = None

    def interval_size(self, n_rows: int, workers: int) -> Fraction:
        return Fraction(n_rows, self.batches_per_epoch)


@dataclass(frozen=True)
class FullBatch(GradientSchedule):
    """Take one step per epoch on all examples. Row order does not matter, so no ranking or shuffle is needed."""

    def deal(
        self, examples: DataFrame, topology: Topology, workers: int | None = None
    ) -> AbstractContextManager[Shards]:
        return dealt_where_they_lie(examples, topology)


@dataclass(frozen=True)
class Averaged(Schedule):
    """Train locally on each worker, then continue from the average of the models, weighted by row count.

    Models are averaged every ``average_every`` examples per worker and at the end of each epoch (only at the end if
    None). The Adam moments are averaged too, so workers are stateless between jobs (McMahan et al., 2017).

    Replicas drift apart quickly early in training, so they average poorly. If ``warm_up_from`` divides
    ``average_every``, the averaging period starts at that many examples per worker and then grows (Lin et al., 2020).
    """

    batch_size: int = BATCH_SIZE
    workers: int | None = None
    average_every: int | None = 32_768
    warm_up_from: int | None = 512

    def interval_size(self, n_rows: int, workers: int) -> int:
        return (
            self.average_every // self._longest_span() * workers
            if self.average_every
            else n_rows
        )

    def span_length(self, state: TrainingState) -> int:
        return max(
            1, min(self._longest_span(), state.n_trained // state.layout.interval_size)
        )

    def _longest_span(self) -> int:
        use_warm_up = (
            self.average_every
            and self.warm_up_from
            and self.average_every % self.warm_up_from == 0
        )
        return self.average_every // self.warm_up_from if use_warm_up else 1

    def advance(
        self,
        state: TrainingState,
        blocks: DataFrame,
        span: range,
        lr: float,
        temperature: float,
        may_store: bool,
    ) -> None:
        topology = state.network.topology
        weights = state.network.weights
        n_rows = state.layout.rows_in(span)
        initial_step = state.step
        batch_size = self.batch_size
        uri = state.stored.uri if state.stored else None
        with _broadcast(
            blocks, None if uri else np.vstack([weights, state.moments])
        ) as bc_model:

            def train_local_model(batches: Iterator[pa.RecordBatch]) -> Vectors:
                model = (
                    read_stored_vector(uri, "model").reshape(3, -1)
                    if uri
                    else bc_model.value.copy()
                )
                worker_metrics = {}
                network = Network(topology, model[0])
                gradient = Network(topology, np.empty_like(model[0]))
                local_batches = iter_batches(
                    unpack_blocks(batches, topology.n_inputs), batch_size
                )
                for step, (worker, features, labels) in enumerate(
                    local_batches, initial_step + 1
                ):
                    metrics = backpropagate(
                        network,
                        features,
                        labels,
                        gradient,
                        1 / len(features),
                        temperature,
                    )
                    adam_step(model[0], model[1:], gradient.weights, step, lr)
                    worker_metrics[str(worker)] = (
                        worker_metrics.get(str(worker), 0) + metrics
                    )
                model *= (
                    sum(int(metrics[0]) for metrics in worker_metrics.values()) / n_rows
                )
                diverged = np.array([not np.isfinite(model[0]).all()], np.int32)
                return (
                    {"model": model, "diverged": diverged, **worker_metrics}
                    if worker_metrics
                    else {}
                )

            if may_store:
                averaged_model, sums = sum_to_storage(
                    blocks, train_local_model, state.layout.workers, "model"
                )
            else:
                sums = sum_over_tasks(
                    blocks, train_local_model, state.layout.workers, 3 * weights.nbytes
                )
                averaged_model = sums.pop("model")
        state.continue_from(averaged_model)
        if sums.pop("diverged").any():
            state.fetch()
        state.step += ceil(max(metrics[0] for metrics in sums.values()) / batch_size)
        for worker in sorted(sums, key=int):
            state.record_worker(int(worker), sums[worker])

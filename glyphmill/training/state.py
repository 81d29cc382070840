"""Resumable training state and its checkpoints in shared storage."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from glyphmill.functions.inference import require_broadcastable
from glyphmill.network import Network, Topology
from glyphmill.operators.history import summarise_reports
from glyphmill.sources.folders import make_unique_path
from glyphmill.sources.versions import VersionedTable
from glyphmill.training.exchange import StoredVector, from_chunks, to_chunks
from glyphmill.training.shares import ShardLayout

ALL = -1
REPORT_COLUMNS = [
    "run_no",
    "epoch",
    "interval",
    "step",
    "worker",
    "n",
    "loss_sum",
    "n_correct",
]
REPORT_SCHEMA = "run_no int, epoch int, interval bigint, step bigint, worker int, n bigint, loss_sum double, n_correct bigint"
SAVED_STATE_SCHEMA = (
    "name string, piece int, sender int, dtype string, content binary, position string"
)
POSITION_FIELDS = (
    "step",
    "epoch",
    "interval",
    "run_no",
    "n_trained",
    "loss_sum",
    "settings",
    "history_path",
    "n_pieces",
)
MAX_HELD_TALLIES = 4096


class MetricScope(NamedTuple):
    """Aggregation key for (n, loss_sum, n_correct): one step across ALL workers, or one worker across ALL steps."""

    run_no: int
    epoch: int
    interval: int
    step: int
    worker: int


@dataclass
class TrainingState:
    """Weights, optimiser state, progress and metric history. Training resumes at ``epoch`` and ``interval``.

    ``loss_sum`` covers the most recently trained epoch. The history consists of ``n_pieces`` tables under
    ``history_path``, followed by the metrics still buffered in ``tallies``.

    Mid-epoch, the latest weights and moments may be in shared storage, referenced by ``stored``. In that case
    ``network`` and ``moments`` are stale until ``fetch`` is called.
    """

    network: Network
    moments: np.ndarray
    step: int = 0
    epoch: int = 1
    interval: int = 0
    run_no: int = 1
    n_trained: int = 0
    loss_sum: float = 0.0
    layout: ShardLayout | None = None
    settings: dict = field(default_factory=dict)
    tallies: dict[MetricScope, np.ndarray] = field(default_factory=dict)
    history_path: str | None = None
    n_pieces: int = 0
    stored: StoredVector | None = None

    @classmethod
    def start(cls, network: Network, precision: str) -> TrainingState:
        """Create the initial training state. The network is copied, so the original is never mutated."""
        if not network.topology.is_classifier:
            raise ValueError(
                "only a network that ends in a dense softmax layer can be trained"
            )
        require_broadcastable(network.topology)
        return cls(
            network.astype(precision),
            np.zeros((2, network.topology.n_weights), precision),
        )

    @property
    def model(self) -> Network:
        """A copy of the network for scoring and saving, with the training temperature folded into its last layer."""
        self.fetch()
        return self.network.softened(self.settings.get("temperature", 1.0))

    def continue_from(self, model_vector: np.ndarray | StoredVector) -> None:
        """Update the weights and both moments from one vector, and delete any previously stored vector."""
        previous, self.stored = self.stored, None
        if isinstance(model_vector, StoredVector):
            self.stored = model_vector
        else:
            rows = model_vector.reshape(3, -1)
            self.network.weights[:], self.moments[:] = rows[0], rows[1:]
        if previous:
            previous.remove()

    def fetch(self) -> None:
        """Refresh ``network`` and ``moments`` from shared storage if they are stale."""
        if self.stored:
            self.continue_from(self.stored.fetch())

    def record_step(self, metrics: np.ndarray) -> None:
        self._record(
            MetricScope(self.run_no, self.epoch, self.interval, self.step, ALL), metrics
        )

    def record_worker(self, worker: int, metrics: np.ndarray) -> None:
        """Accumulate a worker's metrics per epoch, so the number of records does not grow with the data."""
        self._record(MetricScope(self.run_no, self.epoch, ALL, ALL, worker), metrics)

    def _record(self, scope: MetricScope, metrics: np.ndarray) -> None:
        self.tallies[scope] = self.tallies.get(scope, 0) + metrics
        self.n_trained += int(metrics[0])
        self.loss_sum += float(metrics[1])

    @property
    def room_for_tallies(self) -> int:
        return max(1, MAX_HELD_TALLIES - len(self.tallies))

    def shed_tallies(self, spark: SparkSession) -> None:
        """Flush the metrics buffer to storage when it is full, so memory use does not grow with the number of steps."""
        if len(self.tallies) >= MAX_HELD_TALLIES:
            self.history_path = self.history_path or make_unique_path(spark, "history")
            self._pieces(spark).stage(self._held(spark).coalesce(1), self.n_pieces)
            self.n_pieces += 1
            self.tallies.clear()

    def _pieces(self, spark: SparkSession) -> VersionedTable:
        return VersionedTable(spark, self.history_path, REPORT_SCHEMA)

    def _held(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            pa.table(list(self.reports().T), names=REPORT_COLUMNS), REPORT_SCHEMA
        )

    def reports(self) -> np.ndarray:
        """Return the buffered metrics as a matrix whose columns are REPORT_COLUMNS."""
        rows = [[*scope, *metrics] for scope, metrics in self.tallies.items()]
        return np.array(rows, np.float64).reshape(-1, len(REPORT_COLUMNS))

    def history(
        self, spark: SparkSession, by: tuple[str, ...] = ("epoch",)
    ) -> DataFrame:
        """Return n, loss and accuracy (a fraction), grouped by epoch or by other ``MetricScope`` fields.

        Each batch's metrics are computed before its weight update.
        """
        reports = self._held(spark)
        if self.n_pieces:
            reports = reports.unionByName(
                self._pieces(spark).read(list(range(self.n_pieces))).drop("version")
            )
        return summarise_reports(reports, by).drop("n_bad_loss")


class StateStore:
    """Training checkpoints. Each is one Parquet write that is visible only once complete, preventing partial reads."""

    def __init__(
        self, spark: SparkSession, path: str, every_seconds: float = 0.0
    ) -> None:
        self.spark = spark
        self.every_seconds = every_seconds
        self.versions = VersionedTable(spark, path, SAVED_STATE_SCHEMA)
        self.history_path = f"{path}/history"

    def save(self, state: TrainingState, version: int | None = None) -> None:
        state.fetch()
        layout = state.layout
        metadata = {
            "topology": state.network.topology.to_json(),
            "layout": layout
            and [layout.n_rows, layout.workers, str(layout.interval_size)],
            **{name: getattr(state, name) for name in POSITION_FIELDS},
        }
        vectors = {
            "weights": state.network.weights,
            "moments": state.moments,
            "reports": state.reports(),
        }
        chunks = self.spark.createDataFrame(to_chunks(vectors))
        self.versions.write(
            chunks.withColumn("position", lit(json.dumps(metadata))), version
        )

    def saving(self, states: Iterator[TrainingState]) -> Iterator[TrainingState]:
        """Yield each state, checkpointing whenever ``every_seconds`` have elapsed. The final state is always saved."""
        saved_at, unsaved_state = time.monotonic(), None
        for state in states:
            unsaved_state = state
            if time.monotonic() - saved_at >= self.every_seconds:
                self.save(state)
                saved_at, unsaved_state = time.monotonic(), None
            yield state
        if unsaved_state:
            self.save(unsaved_state)

    def load(self) -> TrainingState | None:
        """Load the latest complete checkpoint, or return None if there is none."""
        if not self.versions.numbers():
            return None
        chunks = self.versions.latest().toArrow()
        metadata = json.loads(chunks["position"][0].as_py())
        vectors = from_chunks(chunks)
        layout = metadata.pop("layout")
        reports = vectors["reports"].reshape(-1, len(REPORT_COLUMNS))
        return TrainingState(
            Network(Topology.from_json(metadata.pop("topology")), vectors["weights"]),
            vectors["moments"].reshape(2, -1),
            layout=layout and ShardLayout(layout[0], layout[1], Fraction(layout[2])),
            tallies={
                MetricScope(*map(int, report[:-3])): report[-3:] for report in reports
            },
            **metadata,
        )

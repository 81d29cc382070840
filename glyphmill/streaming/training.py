"""Train on a stream of examples, and monitor other training runs through their workers' step reports."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from glyphmill.network import Network
from glyphmill.operators.history import REPORT_KEY, top_row_per_group, report_metrics
from glyphmill.operators.ingest import filter_training_examples
from glyphmill.sources import schemas
from glyphmill.sources.models import ModelFolder
from glyphmill.sources.versions import VersionedTable
from glyphmill.streaming.files import AVAILABLE_NOW, Pace, deduplicate_stream
from glyphmill.training import Recipe, StateStore, TrainingState
from glyphmill.training.trainer import train

PROGRESS_SCHEMA = (
    "training_id bigint, attempt int, epoch int, last_step int, "
    "n bigint, loss double, n_bad_loss bigint, accuracy double"
)


class StreamingTraining:
    """Trains a model incrementally, using each valid, labelled 'train' row of a stream once.

    Each micro-batch is one data-parallel pass. The state is then checkpointed under the batch ID, so a batch
    replayed after a restart is not trained on twice. ``model_path`` holds the latest model for scoring.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        start: Network,
        recipe: Recipe | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self.start = start
        self.recipe = recipe or Recipe()
        self.model_path = f"{path}/model"
        # Retain a few older model versions, since scoring jobs may still be reading them.
        self._models = ModelFolder(spark, self.model_path, keep=3)
        self._store = StateStore(spark, f"{path}/state")

    def follow(self, examples_path: str, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
        topology = self.start.topology
        examples = pace.read(self.spark, examples_path, schemas.EXAMPLES)
        train_df = filter_training_examples(
            examples, topology.input_shape, topology.n_outputs
        )
        return pace.start(
            self.spark,
            train_df.writeStream.foreachBatch(self._learn),
            f"{self.path}/checkpoint",
        )

    def state(self) -> TrainingState:
        """Return the training state after the last completed micro-batch, cast to the configured precision.

        The cast allows a run that diverged in single precision to be restarted in double precision.
        """
        precision = self.recipe.precision
        state = self._store.load() or TrainingState.start(self.start, precision)
        return replace(
            state,
            network=state.network.astype(precision),
            moments=state.moments.astype(precision),
        )

    def _learn(self, examples: DataFrame, batch_id: int) -> None:
        state = self.state()
        if batch_id not in self._store.versions.numbers():
            state = replace(state, tallies={}, n_pieces=0)
            with self.recipe.schedule.deal(examples, state.network.topology) as shards:
                train(state, shards, replace(self.recipe, epochs=state.epoch))
            self._store.save(state, batch_id)
        settings = {
            **state.settings,
            "epochs": 1,
            "n_trained": state.n_trained,
            "batch_id": batch_id,
        }
        self._models.save(state.model, settings)


class StreamingTrainingProgress:
    """Tracks each training run's aggregate metrics for the latest epoch of its latest attempt."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._progress = VersionedTable(spark, f"{path}/progress", PROGRESS_SCHEMA)

    def follow(self, reports_path: str, pace: Pace = AVAILABLE_NOW) -> StreamingQuery:
        reports = pace.read(self.spark, reports_path, schemas.STEP_REPORTS).drop(
            "reported_at"
        )
        epoch_metrics = (
            deduplicate_stream(reports, REPORT_KEY)
            .groupBy("training_id", "attempt", "epoch")
            .agg(F.max("step").alias("last_step"), *report_metrics())
        )
        writer = epoch_metrics.writeStream.outputMode("update").foreachBatch(
            self._update
        )
        return pace.start(self.spark, writer, f"{self.path}/checkpoint")

    def read(self) -> DataFrame:
        return self._progress.latest()

    def _update(self, changed_epochs: DataFrame, batch_id: int) -> None:
        previous = self._progress.latest(before=batch_id).withColumn(
            "is_new", lit(False)
        )
        candidates = changed_epochs.withColumn("is_new", lit(True)).unionByName(
            previous
        )
        current = top_row_per_group(
            candidates, ["training_id"], ["attempt", "epoch", "is_new"]
        )
        self._progress.write(current.drop("is_new"), batch_id)

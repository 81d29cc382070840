"""The training loop."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import closing
from dataclasses import asdict, dataclass, field
from math import ceil, inf

import numpy as np
from pyspark.sql import DataFrame

from glyphmill.network import Network, Topology, standard_topology
from glyphmill.network.adam import LEARNING_RATE
from glyphmill.operators.evaluation import accuracy
from glyphmill.operators.layers import hidden_features
from glyphmill.operators.scoring import classify
from glyphmill.training.schedules import BATCH_SIZE, Averaged, Schedule, Synchronous
from glyphmill.training.shares import Shards
from glyphmill.training.state import StateStore, TrainingState

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Recipe:
    """Schedule and hyperparameters for minimising cross-entropy with Adam, in 'float32' or 'float64'.

    Logits are divided by ``temperature`` before computing the loss. On unscaled pixels, an untrained network's logits
    are in the hundreds, and with a few per cent of label noise Adam shrinks them by permanently deactivating hidden
    units. For such data use 255, the greyscale range. Hyperparameters are never adjusted automatically.
    """

    schedule: Schedule = field(default_factory=Averaged)
    epochs: int = 10
    learning_rate: float = LEARNING_RATE
    precision: str = "float32"
    temperature: float = 1.0

    def __post_init__(self) -> None:
        if min(
            self.epochs, self.learning_rate, self.temperature
        ) <= 0 or self.precision not in ("float32", "float64"):
            raise ValueError(f"cannot train with {self}")

    def settings(self) -> dict:
        """Return the recipe as a serialisable dict, to be saved with a model or checkpoint."""
        return {
            **asdict(self),
            "schedule": type(self.schedule).__name__,
            **asdict(self.schedule),
        }


def _run_sync_round(
    state: TrainingState,
    blocks: DataFrame,
    span: range,
    recipe: Recipe,
    may_store: bool,
) -> None:
    n_expected = state.n_trained + state.layout.rows_in(span)
    recipe.schedule.advance(
        state, blocks, span, recipe.learning_rate, recipe.temperature, may_store
    )
    if not np.isfinite(state.network.weights).all():
        hint = (
            "; very large pixel values need precision='float64'"
            if recipe.precision == "float32"
            else ""
        )
        raise FloatingPointError(
            f"training diverged in epoch {state.epoch}, by step {state.step}{hint}"
        )
    if state.n_trained != n_expected:
        raise RuntimeError(
            "the examples changed while the network was being trained on them"
        )
    state.shed_tallies(blocks.sparkSession)


def train_sync_rounds(
    state: TrainingState,
    shards: Shards,
    recipe: Recipe,
    max_exchanges: int | None = None,
) -> Iterator[TrainingState]:
    """Train from ``state`` to completion or for ``max_exchanges`` sync rounds, yielding after every Spark job.

    Stored shards can be arbitrarily large, so an epoch can take any number of sync rounds. Their workers therefore
    pass averaged models through shared storage, and the driver fetches one only when an epoch ends or training stops.
    """
    layout = state.layout = shards.layout
    state.settings = recipe.settings()
    schedule = recipe.schedule
    remaining_rounds = inf if max_exchanges is None else max_exchanges
    if remaining_rounds < 0:
        raise ValueError(f"max_exchanges must be at least 0, not {max_exchanges}")

    def get_span_length() -> int:
        return schedule.span_length(state) * min(
            remaining_rounds, schedule.exchanges_per_job(state, shards.spark)
        )

    try:
        while state.epoch <= recipe.epochs and remaining_rounds:
            if state.interval == 0:
                state.loss_sum = 0.0
            for span, blocks in shards.spans(
                state.interval, layout.n_intervals, get_span_length
            ):
                state.interval = span.start
                is_mid_epoch = span.stop < layout.n_intervals
                remaining_rounds -= ceil(len(span) / schedule.span_length(state))
                _run_sync_round(
                    state,
                    blocks,
                    span,
                    recipe,
                    may_store=is_mid_epoch and shards.are_stored,
                )
                if is_mid_epoch:
                    state.interval = span.stop
                    yield state
                    if not remaining_rounds:
                        return
            log.info(
                "epoch %d of %d finished after step %d",
                state.epoch,
                recipe.epochs,
                state.step,
            )
            state.epoch, state.interval = state.epoch + 1, 0
            yield state
    finally:
        state.fetch()


def train_epochs(state: TrainingState, shards: Shards, recipe: Recipe) -> Iterator[int]:
    """Run ``train_sync_rounds``, yielding the number of each completed epoch."""
    return (
        state.epoch - 1
        for state in train_sync_rounds(state, shards, recipe)
        if state.interval == 0
    )


def _exhaust(iterator: Iterator) -> None:
    for _ in iterator:
        pass


def train(state: TrainingState, shards: Shards, recipe: Recipe) -> TrainingState:
    """Run ``train_sync_rounds`` to completion and return the final state."""
    _exhaust(train_sync_rounds(state, shards, recipe))
    return state


def fit(
    examples: DataFrame,
    network: Network,
    recipe: Recipe,
    store: StateStore | None = None,
    max_exchanges: int | None = None,
) -> TrainingState:
    """Train a copy of the network on (image_id, data, label) rows, all of which must be valid and labelled.

    With a ``store``, the state is checkpointed during training, and a later call resumes as if uninterrupted. The
    call is a no-op if training has already finished. ``max_exchanges`` limits the sync rounds in this call, for
    example to fit a maintenance window.
    """
    state = _restore_state(store, recipe) or TrainingState.start(
        network, recipe.precision
    )
    if state.epoch > recipe.epochs:
        return state
    if store:
        state.history_path = store.history_path
    saved_layout = state.layout
    workers = saved_layout.workers if saved_layout else None
    with recipe.schedule.deal(examples, state.network.topology, workers) as shards:
        if saved_layout and saved_layout.n_rows != shards.layout.n_rows:
            raise ValueError(
                f"the saved training has {saved_layout.n_rows} examples, not {shards.layout.n_rows}"
            )
        with closing(train_sync_rounds(state, shards, recipe, max_exchanges)) as states:
            _exhaust(store.saving(states) if store else states)
    return state


def _restore_state(store: StateStore | None, recipe: Recipe) -> TrainingState | None:
    """Load the latest checkpoint and increment its run number. Only ``epochs`` may differ from the saved recipe."""
    state = store.load() if store else None
    if state:
        if {**state.settings, "epochs": recipe.epochs} != recipe.settings():
            raise ValueError(
                f"the saved training has the settings {state.settings}, not {recipe.settings()}"
            )
        state.run_no += 1
    return state


def count_correct(examples: DataFrame, network: Network) -> tuple[int, int]:
    """Return the total number of examples and the number that the network classifies correctly."""
    counts = accuracy(classify(examples, network)).first()
    return counts.n, counts.n_correct


def mini_batch_schedule(
    batch_size: int, workers: int | None, sync_every: int | None
) -> Schedule:
    """Return a schedule that averages models every ``sync_every`` batches (None: adaptive; 1: sync gradients)."""
    if sync_every == 1:
        return Synchronous(batch_size, workers or Synchronous.workers)
    if sync_every is None:
        return Averaged(batch_size, workers)
    return Averaged(
        batch_size, workers, average_every=sync_every * batch_size, warm_up_from=None
    )


def fit_classifier(
    examples: DataFrame,
    topology: Topology | None = None,
    epochs: int = 10,
    batch_size: int = BATCH_SIZE,
    workers: int | None = None,
    sync_every: int | None = None,
    seed: int = 0,
    precision: str = Recipe.precision,
) -> TrainingState:
    """Train a network from seeded random weights, using the standard topology by default."""
    recipe = Recipe(
        mini_batch_schedule(batch_size, workers, sync_every),
        epochs,
        precision=precision,
    )
    return fit(examples, Network.random(topology or standard_topology(), seed), recipe)


def fit_last_layer(examples: DataFrame, network: Network, recipe: Recipe) -> Network:
    """Retrain only the last layer. The frozen layers run once, and every step reuses their cached output."""
    head = fit(
        hidden_features(examples, network, output="data"), network.section(-1), recipe
    ).model
    return Network.from_tensors(network.topology, network.tensors[:-2] + head.tensors)

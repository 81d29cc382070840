"""Data-parallel training.

Examples are split into consecutive *intervals* and sharded across workers once, with no further shuffles. Training
runs in synchronisation rounds (*exchanges*): in one Spark job, every worker receives the weights and processes its
shard of the next range of intervals, and the results are summed. Tasks are stateless between jobs, so they can be
retried on any executor. ``Synchronous`` workers synchronise after every batch, so they run many rounds in one
barrier stage and are retried together.
"""

from glyphmill.training.schedules import (
    Averaged,
    FullBatch,
    LargeBatches,
    Schedule,
    Synchronous,
)
from glyphmill.training.state import StateStore, TrainingState
from glyphmill.training.trainer import Recipe, fit, fit_classifier, fit_last_layer

__all__ = [
    "Averaged",
    "FullBatch",
    "LargeBatches",
    "Recipe",
    "Schedule",
    "StateStore",
    "Synchronous",
    "TrainingState",
    "fit",
    "fit_classifier",
    "fit_last_layer",
]

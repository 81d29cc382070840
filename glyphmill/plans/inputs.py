"""Shared query inputs, read from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from glyphmill.operators.ingest import (
    filter_labelled_examples,
    filter_training_examples,
)
from glyphmill.operators.labels import current_labels
from glyphmill.sources.tables import Tables

# Registry names for each stage of the standard network: untrained, partially trained, production and candidate.
START_MODEL = "digits_start"
EARLY_MODEL = "digits_early"
LIVE_MODEL = "digits_live"
NEXT_MODEL = "digits_next"


class Inputs(Tables):
    def labels(self) -> DataFrame:
        """Return the current label for each raw image."""
        return current_labels(self.read("raw_labels"))

    def delivery_paths(self) -> tuple[str, str]:
        return self.path("raw_images"), self.path("raw_labels")

    def labelled(self, split: str | None = None) -> DataFrame:
        """Return the examples with a valid digit label, partitioned for scoring and optionally filtered by split."""
        return filter_labelled_examples(self.spread("examples"), split)

    def training(self, spread: bool = False) -> DataFrame:
        """Return the training examples. Jobs that later shuffle by key don't need to repartition with ``spread``."""
        return filter_training_examples(
            self.spread("examples") if spread else self.read("examples")
        )

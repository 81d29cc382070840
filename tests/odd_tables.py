"""Edge-case test datasets. All rows added here, including the malformed ones, are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from math import inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from glyphmill.sources.schemas import SCHEMAS_BY_TABLE
from tests.support import read_arrow

FIXED_TABLES = ("saved_models", "model_weights", "scoring_runs")
INVALID_SPLITS = (None, "", "TRAIN", "train ", "test ", "tést", "other")
MIDNIGHT = datetime(2025, 4, 1, tzinfo=timezone.utc)
ONE_MICROSECOND = timedelta(microseconds=1)
PRE_EPOCH_TIMESTAMP = datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc)
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def write_empty_tables(source_dir, output_dir):
    for name in SCHEMAS_BY_TABLE:
        table = read_arrow(source_dir, name)
        pq.write_table(
            table if name in FIXED_TABLES else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _make_scans(grid, live_saved_at):
    ragged = [grid[0][:27], grid[1] + [0], *grid[2:]]
    invalid = [
        None,
        [],
        grid[:27],
        grid + grid,
        ragged,
        [None, *grid[1:]],
        [[None] * 28, *grid[1:]],
        [[]] * 28,
        [None],
    ]
    rows = [
        (100 + i, 1, "train", pixels, MIDNIGHT, MIDNIGHT)
        for i, pixels in enumerate(invalid)
    ]
    rows += [
        (120 + i, None, split, grid, None, MIDNIGHT)
        for i, split in enumerate(INVALID_SPLITS)
    ]
    rows += [
        (
            LOWEST,
            2,
            "train",
            grid,
            MIDNIGHT - ONE_MICROSECOND,
            MIDNIGHT - ONE_MICROSECOND,
        ),
        (HIGHEST, 2, "test", grid, PRE_EPOCH_TIMESTAMP, PRE_EPOCH_TIMESTAMP),
        (-1, 2, "test", [[0] * 28] * 28, MIDNIGHT, live_saved_at),
        (0, 2, "test", [[-300] * 28] * 28, MIDNIGHT, live_saved_at - ONE_MICROSECOND),
        (5, None, "test", grid, MIDNIGHT, MIDNIGHT),
        (6, 3, "test", None, MIDNIGHT, MIDNIGHT + timedelta(days=400)),
    ]
    return rows + rows[:3] + [(7, 3, "test", grid, MIDNIGHT, MIDNIGHT)] * 140


def _labels():
    rows = [
        (image_id, 4, MIDNIGHT)
        for image_id in (LOWEST, HIGHEST, 0, 6, 100, 120, 121, 999)
    ]
    rows += [
        (-1, 2, PRE_EPOCH_TIMESTAMP),
        (-1, 9, PRE_EPOCH_TIMESTAMP - ONE_MICROSECOND),
        (5, None, MIDNIGHT),
        (5, 10, MIDNIGHT),
        (998, -1, MIDNIGHT),
    ]
    rows += [
        (7, 8, MIDNIGHT - ONE_MICROSECOND),
        (7, 1, MIDNIGHT),
        (7, 3, MIDNIGHT),
        (7, 255, MIDNIGHT + ONE_MICROSECOND),
    ] * 35
    return rows + [(1000 + i, 0, MIDNIGHT) for i in range(102)]


def _make_examples(pixels):
    invalid = [None, [], pixels[1:], pixels * 32] + [
        [value] + pixels[1:] for value in (None, nan, inf, -inf)
    ]
    rows = [
        (200 + i, data, 1, ("train", "test")[i % 2]) for i, data in enumerate(invalid)
    ]
    rows += [(220 + i, pixels, 1, split) for i, split in enumerate(INVALID_SPLITS)]
    rows += [
        (230 + i, pixels, label, "train") for i, label in enumerate([None, -1, 10])
    ]
    rows += [(LOWEST, pixels, 2, "train"), (HIGHEST, pixels, 2, "train")]
    rows += [(-5, [0.0] * 784, 0, "train"), (5, pixels, -1, None)]
    rows += [
        (-7, [-value - 0.5 for value in pixels], 3, "train"),
        (100, pixels, 6, "test"),
        (7, None, 5, "test"),
    ]
    return rows + [(300 + i, pixels, 5, "test") for i in range(14)]


def _predictions():
    def make_class_zero_vector(value):
        return [value] + [0.0] * 9

    vectors = [None, [], [0.2, 0.4, 0.4], [0.1] * 10, [0.1] * 11]
    vectors += [[0.0] * 10, [-0.0] * 10, [-inf] * 10, [0.0] * 10 + [1.0]]
    vectors += [
        make_class_zero_vector(value)
        for value in (None, nan, inf, 1.0, 1.5, -0.1, 0.7, 0.9, 1e-45)
    ]
    rows = [
        (1000 + i, run_id, vector, MIDNIGHT)
        for i, vector in enumerate(vectors)
        for run_id in (1, 2, HIGHEST)
    ]
    rows += [
        (1000 + i, 3, vector, MIDNIGHT) for i, vector in enumerate(reversed(vectors))
    ]
    rows += [
        (5, 4, make_class_zero_vector(1.0), MIDNIGHT),
        (0, 5, None, PRE_EPOCH_TIMESTAMP),
        (LOWEST, 5, [0.0] * 4 + [1.0], PRE_EPOCH_TIMESTAMP),
    ]
    # Run 6 has exactly 99% accuracy at confidence >= 0.6, although its most confident prediction is wrong.
    misclassified = [[0.0, value] + [0.0] * 8 for value in (0.95, 0.5)]
    rows += [
        (1000 + i, 6, vector, MIDNIGHT)
        for i, vector in enumerate([make_class_zero_vector(0.6)] * 99 + misclassified)
    ]
    return rows + [(7, 1, [0.1] * 10, MIDNIGHT)] * 400


def _make_reports():
    rows = [
        (1, 1, 1, worker, 1, 16, loss, 8)
        for worker, loss in enumerate([1.0, None, nan, inf, -inf])
    ]
    rows += [(2, 1, 1, 0, 1, 0, 0.0, 0), (3, 1, 1, 0, 1, 4, nan, 1)]
    rows += [
        (4, 1, 1, 0, 1, 8, 2.0, 4),
        (4, 2, 9, 0, 1, 8, 2.0, 4),
        (4, 3, 1, 0, 1, 8, 2.0, 4),
    ]
    rows += [(4, 2, 1, 0, 2, 8, 1.0, 7)]
    return [(*row, MIDNIGHT) for row in rows + rows[-1:] * 160]

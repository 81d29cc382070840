"""Naive single-machine reference implementations, independent of the package under test."""

import json
from datetime import timezone
from functools import cache
from math import isfinite

import numpy as np

from tests.support import read_arrow


@cache
def rows(data_dir, name):
    return read_arrow(data_dir, name).to_pylist()


def model(data_dir, name):
    """Load a model as its parsed topology and a list of double-precision tensors."""
    (topology,) = (
        json.loads(row["topology"])
        for row in rows(data_dir, "saved_models")
        if row["model_name"] == name
    )
    weight_rows = sorted(
        (row for row in rows(data_dir, "model_weights") if row["model_name"] == name),
        key=_tensor_no,
    )
    return topology, [
        np.array(row["weights"]).reshape(row["shape"]) for row in weight_rows
    ]


def _tensor_no(row):
    return row["tensor_no"]


def is_usable(data):
    return (
        data is not None
        and len(data) == 784
        and all(value is not None and isfinite(value) for value in data)
    )


def load_examples(data_dir, split=None, labelled=False):
    """Return the valid examples sorted by image_id."""
    examples = [
        row
        for row in rows(data_dir, "examples")
        if is_usable(row["data"]) and split in (None, row["split"])
    ]
    return sorted(
        (row for row in examples if not labelled or row["label"] in range(10)),
        key=lambda row: row["image_id"],
    )


def labels(data_dir):
    valid = [row for row in rows(data_dir, "raw_labels") if row["label"] in range(10)]
    return {
        row["image_id"]: row["label"]
        for row in sorted(valid, key=lambda row: (row["labelled_at"], row["label"]))
    }


def load_valid_images(data_dir):
    """Return valid images deduplicated by image_id, with flattened ``data`` and their latest ``label`` or None."""
    labels_by_id, images = labels(data_dir), {}
    for row in rows(data_dir, "raw_images"):
        pixels = row["pixels"] or []
        if len(pixels) == 28 and all(
            line and len(line) == 28 and None not in line for line in pixels
        ):
            images[row["image_id"]] = {
                **row,
                "data": sum(pixels, []),
                "label": labels_by_id.get(row["image_id"]),
            }
    return list(images.values())


def utc_day(timestamp):
    return timestamp.astimezone(timezone.utc).date()


def to_matrix(records):
    return np.array([record["data"] for record in records], np.float64).reshape(
        len(records), 784
    )


def training_arrays(data_dir):
    train_rows = load_examples(data_dir, "train", labelled=True)
    return to_matrix(train_rows), np.array([row["label"] for row in train_rows], int)


def _softmax(logits):
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _pool_slices(x, size):
    height = x.shape[1] // size[0] * size[0]
    width = x.shape[2] // size[1] * size[1]
    return [
        np.s_[:, i : height : size[0], j : width : size[1]]
        for i, j in np.ndindex(*size)
    ]


def _loss_and_accuracy(activations, y):
    _, logits, probs = activations[-1]
    losses = np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(y)), y]
    return losses.mean(), np.mean(probs.argmax(axis=1) == y)

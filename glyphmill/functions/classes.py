"""Column expressions for class probability vectors and labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    array_position,
    array_size,
    coalesce,
    get,
    greatest,
    lit,
    log,
    rint,
    when,
)

from glyphmill.functions.tensors import has_no_missing_values
from glyphmill.network import DIGIT_CLASSES

# Probabilities are clipped to this minimum, so a confident misclassification has a loss of 16.118, not infinity.
PROBABILITY_FLOOR = 1e-7


def confidence(prediction: Column) -> Column:
    """Return the maximum value, or null if the vector is null, empty or contains a null or NaN."""
    return when(has_no_missing_values(prediction), array_max(prediction))


def predicted_class(prediction: Column) -> Column:
    """Return the zero-based argmax, taking the first index on ties. Null if ``confidence`` is null."""
    return (array_position(prediction, confidence(prediction)) - 1).cast("int")


def is_correct(predicted: Column, label: Column) -> Column:
    """Check whether the predicted class equals the label. A null prediction yields false rather than null."""
    return coalesce(predicted == label, lit(False))


def is_valid_label(label: Column, n_classes: int = DIGIT_CLASSES) -> Column:
    return label.between(0, n_classes - 1)


def is_probability_vector(prediction: Column, n_classes: int = DIGIT_CLASSES) -> Column:
    """Check whether the vector has one value in [0, 1] per class. Values need not sum to 1. Never null."""
    in_range = (array_min(prediction) >= 0) & (array_max(prediction) <= 1)
    return (
        array_size(prediction).eqNullSafe(n_classes)
        & has_no_missing_values(prediction)
        & in_range
    )


def cross_entropy_loss(prediction: Column, label: Column) -> Column:
    """Return the per-row cross-entropy: the negative natural log of the label's clipped probability."""
    return 0.0 - log(greatest(prediction[label].cast("double"), lit(PROBABILITY_FLOOR)))


def label_rank(prediction: Column, label: Column) -> Column:
    """Return the label's one-based rank by descending probability, breaking ties by lowest class index."""
    label_prob = get(prediction, label)
    higher_ranked = F.filter(
        prediction,
        lambda prob, i: (prob > label_prob) | ((prob == label_prob) & (i < label)),
    )
    return array_size(higher_ranked) + 1


def extract_label(y_true: Column, n_classes: int = DIGIT_CLASSES) -> Column:
    """Extract the label from a float array. Null unless the array has exactly one element, an in-range integer."""
    value = get(y_true, 0)
    return when(
        (array_size(y_true) == 1)
        & is_valid_label(value, n_classes)
        & (value == rint(value)),
        value.cast("int"),
    )

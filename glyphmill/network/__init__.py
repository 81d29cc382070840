"""Neural network definitions and the numerical routines that each task runs on a batch of rows."""

from glyphmill.network.model import Network
from glyphmill.network.topology import (
    DIGIT_CLASSES,
    DIGIT_SHAPE,
    Conv2D,
    Dense,
    Flatten,
    MaxPool,
    Shape,
    Topology,
    TopologyError,
    standard_topology,
)

__all__ = [
    "DIGIT_CLASSES",
    "DIGIT_SHAPE",
    "Conv2D",
    "Dense",
    "Flatten",
    "MaxPool",
    "Network",
    "Shape",
    "Topology",
    "TopologyError",
    "standard_topology",
]

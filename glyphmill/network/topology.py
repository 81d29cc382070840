"""Layer definitions, shape inference and JSON serialization for network topologies."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, fields
from math import prod
from typing import ClassVar

Shape = tuple[int, ...]

# Handwritten digits: 28x28 grayscale images in ten classes.
DIGIT_SHAPE: Shape = (28, 28, 1)
DIGIT_CLASSES = 10

ACTIVATIONS = ("relu", "softmax")


class TopologyError(ValueError):
    """Raised when a network topology is invalid."""


def _require_sizes(sizes: tuple, expected_len: int, description: str) -> None:
    if len(sizes) != expected_len or not all(
        type(size) is int and size > 0 for size in sizes
    ):
        raise TopologyError(
            f"{description} must be {expected_len} positive whole number(s), not {sizes}"
        )


@dataclass(frozen=True)
class Conv2D:
    """A 2D convolution with stride 1 and no padding."""

    filters: int
    size: tuple[int, int] = (3, 3)
    activation: str | None = None
    kind: ClassVar[str] = "conv2d"

    def output_shape(self, shape: Shape) -> Shape:
        _require_sizes(shape, 3, "the input shape of a convolution")
        _require_sizes(self.size, 2, "the size of a convolution")
        return shape[0] - self.size[0] + 1, shape[1] - self.size[1] + 1, self.filters

    def tensor_shapes(self, shape: Shape) -> list[Shape]:
        return [(*self.size, shape[2], self.filters), (self.filters,)]


@dataclass(frozen=True)
class MaxPool:
    """Per-channel max pooling over non-overlapping blocks. Incomplete blocks at the edges are dropped."""

    size: tuple[int, int] = (2, 2)
    kind: ClassVar[str] = "max_pool"
    activation: ClassVar[None] = None

    def output_shape(self, shape: Shape) -> Shape:
        _require_sizes(shape, 3, "the input shape of a pooling")
        _require_sizes(self.size, 2, "the size of a pooling")
        return shape[0] // self.size[0], shape[1] // self.size[1], shape[2]

    def tensor_shapes(self, shape: Shape) -> list[Shape]:
        return []


@dataclass(frozen=True)
class Flatten:
    """A layer that flattens its input into a vector in row-major order."""

    kind: ClassVar[str] = "flatten"
    activation: ClassVar[None] = None

    def output_shape(self, shape: Shape) -> Shape:
        return (prod(shape),)

    def tensor_shapes(self, shape: Shape) -> list[Shape]:
        return []


@dataclass(frozen=True)
class Dense:
    """A fully connected layer with 1D input."""

    units: int
    activation: str | None = None
    kind: ClassVar[str] = "dense"

    def output_shape(self, shape: Shape) -> Shape:
        _require_sizes(shape, 1, "the input shape of a dense layer")
        return (self.units,)

    def tensor_shapes(self, shape: Shape) -> list[Shape]:
        return [(shape[0], self.units), (self.units,)]


Layer = Conv2D | MaxPool | Flatten | Dense
LAYER_KINDS = {layer.kind: layer for layer in (Conv2D, MaxPool, Flatten, Dense)}


@dataclass(frozen=True)
class TensorSlot:
    """The shape and location of one kernel or bias in the network's flat weight vector."""

    layer_no: int
    name: str
    shape: Shape
    start: int
    stop: int


@dataclass(frozen=True)
class Topology:
    """A sequence of layers applied to row-major, channels-last input."""

    input_shape: Shape
    layers: tuple[Layer, ...]

    def __post_init__(self) -> None:
        if not self.layers:
            raise TopologyError("a network needs at least one layer")
        for layer in self.layers:
            if layer.activation not in (None, *ACTIVATIONS):
                raise TopologyError(f"unknown activation {layer.activation!r}")
        for shape in self.shapes:
            _require_sizes(shape, len(shape), "every shape in a network")

    @property
    def shapes(self) -> list[Shape]:
        """The input shape, followed by each layer's output shape."""
        shapes = [self.input_shape]
        for layer in self.layers:
            shapes.append(layer.output_shape(shapes[-1]))
        return shapes

    @property
    def output_shape(self) -> Shape:
        return self.shapes[-1]

    @property
    def n_inputs(self) -> int:
        return prod(self.input_shape)

    @property
    def n_outputs(self) -> int:
        return prod(self.output_shape)

    @property
    def is_classifier(self) -> bool:
        """Whether the network outputs class probabilities."""
        return (
            self.layers[-1].kind == "dense" and self.layers[-1].activation == "softmax"
        )

    @property
    def slots(self) -> list[TensorSlot]:
        """The tensor slots in storage order: kernel, then bias, for each layer with weights."""
        slots, start = [], 0
        for layer_no, (layer, input_shape) in enumerate(zip(self.layers, self.shapes)):
            for name, shape in zip(
                ("kernel", "bias"), layer.tensor_shapes(input_shape)
            ):
                slots.append(
                    TensorSlot(layer_no, name, shape, start, start + prod(shape))
                )
                start += prod(shape)
        return slots

    @property
    def n_weights(self) -> int:
        return sum(prod(slot.shape) for slot in self.slots)

    def to_json(self) -> str:
        layers = [{"kind": layer.kind, **asdict(layer)} for layer in self.layers]
        return json.dumps({"input_shape": self.input_shape, "layers": layers})

    @classmethod
    def from_json(cls, text: str) -> Topology:
        """Parse a JSON topology. The input shape must be 3D, and each layer with weights must have an activation."""
        try:
            config = json.loads(text)
            input_shape = tuple(config["input_shape"])
            _require_sizes(input_shape, 3, "the input shape")
            return cls(
                input_shape,
                tuple(
                    _deserialize_layer(layer_config)
                    for layer_config in config["layers"]
                ),
            )
        except (KeyError, TypeError, ValueError, RecursionError) as error:
            raise TopologyError(f"not a network topology: {error!r}") from error


def _deserialize_layer(layer_config: dict) -> Layer:
    layer_cls = LAYER_KINDS[layer_config["kind"]]
    kwargs = {field.name: layer_config[field.name] for field in fields(layer_cls)}
    for name, value in kwargs.items():
        if name == "size":
            kwargs[name] = tuple(value)
        elif name != "activation":
            _require_sizes((value,), 1, name)
        elif value not in ACTIVATIONS:
            raise TopologyError(f"unknown activation {value!r}")
    return layer_cls(**kwargs)


def standard_topology(
    input_shape: Shape = DIGIT_SHAPE, n_classes: int = DIGIT_CLASSES
) -> Topology:
    """Return the CNN classifier used by the training jobs (542,230 weights with the digit defaults)."""
    layers = (
        Conv2D(32, (3, 3), "relu"),
        MaxPool((2, 2)),
        Flatten(),
        Dense(100, "relu"),
        Dense(n_classes, "softmax"),
    )
    return Topology(input_shape, layers)

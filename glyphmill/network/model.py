"""A neural network model: a topology and its weights."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import prod, sqrt

import numpy as np
from numpy.typing import ArrayLike, DTypeLike

from glyphmill.network.topology import Topology


@dataclass(frozen=True, eq=False)
class Network:
    """A network whose tensors share one flat vector, so they can be broadcast, summed and averaged as one array."""

    topology: Topology
    weights: np.ndarray

    def __post_init__(self) -> None:
        if self.weights.shape != (self.topology.n_weights,):
            raise ValueError(
                f"the topology needs {self.topology.n_weights} weights, not {self.weights.shape}"
            )

    @classmethod
    def from_tensors(cls, topology: Topology, tensors: Sequence[ArrayLike]) -> Network:
        expected_shapes = [slot.shape for slot in topology.slots]
        actual_shapes = [np.shape(tensor) for tensor in tensors]
        if actual_shapes != expected_shapes:
            raise ValueError(
                f"the topology needs tensors of shapes {expected_shapes}, not {actual_shapes}"
            )
        return cls(
            topology, np.concatenate([np.zeros(0, np.float32), *map(np.ravel, tensors)])
        )

    @classmethod
    def zeros(cls, topology: Topology) -> Network:
        return cls(topology, np.zeros(topology.n_weights, np.float32))

    @classmethod
    def random(cls, topology: Topology, seed: int) -> Network:
        """Initialize kernels with He uniform for ReLU layers and Glorot uniform otherwise. Biases start at zero."""
        network = cls.zeros(topology)
        rng = np.random.default_rng(seed)
        for slot, tensor in zip(topology.slots, network.tensors):
            if slot.name == "kernel":
                fan = prod(slot.shape[:-1])
                if topology.layers[slot.layer_no].activation != "relu":
                    fan += prod(slot.shape[:-2]) * slot.shape[-1]
                tensor[...] = rng.uniform(-sqrt(6 / fan), sqrt(6 / fan), slot.shape)
        return network

    @property
    def tensors(self) -> list[np.ndarray]:
        """Reshaped views into the weight vector, in storage order."""
        return [
            self.weights[slot.start : slot.stop].reshape(slot.shape)
            for slot in self.topology.slots
        ]

    def astype(self, dtype: DTypeLike) -> Network:
        """Return a copy with weights cast to ``dtype``, which also sets the compute precision."""
        return Network(self.topology, self.weights.astype(dtype))

    def softened(self, temperature: float) -> Network:
        """Return a copy whose logits are divided by ``temperature``. Predicted classes are unchanged."""
        network = self.astype(self.weights.dtype)
        for tensor in network.tensors[-2:]:
            tensor /= temperature
        return network

    def section(self, start: int = 0, stop: int | None = None) -> Network:
        """Return ``layers[start:stop]`` as a standalone network."""
        indices = range(len(self.topology.layers))[start:stop]
        topology = Topology(
            self.topology.shapes[indices.start], self.topology.layers[start:stop]
        )
        tensors = [
            tensor
            for slot, tensor in zip(self.topology.slots, self.tensors)
            if slot.layer_no in indices
        ]
        return Network.from_tensors(topology, tensors).astype(self.weights.dtype)

"""Tests for the numerical routines that run inside tasks. No Spark session is needed."""

import json
from math import inf, isfinite, nan, sqrt

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from glyphmill.functions.matrices import locate_images
from glyphmill.network import (
    Conv2D,
    Dense,
    Flatten,
    MaxPool,
    Network,
    Topology,
    standard_topology,
)
from glyphmill.network.adam import FLUSH_EVERY, adam_step
from glyphmill.network.kernels import backpropagate, forward
from glyphmill.training.blocks import Block, iter_batches

HEAD = (Flatten(), Dense(4, "softmax"))
TOPOLOGIES = [
    Topology(
        (8, 8, 1),
        (
            Conv2D(4, (3, 3), "relu"),
            MaxPool(),
            Flatten(),
            Dense(6, "relu"),
            Dense(4, "softmax"),
        ),
    ),
    Topology(
        (11, 12, 2),
        (
            Conv2D(3, (2, 3), "relu"),
            MaxPool((2, 3)),
            Conv2D(2, (3, 1), "relu"),
            MaxPool(),
            *HEAD,
        ),
    ),
    Topology(
        (9, 9, 1),
        (MaxPool((1, 2)), Conv2D(2, (2, 2), "relu"), MaxPool((2, 1)), MaxPool(), *HEAD),
    ),
    Topology(
        (5, 5, 3),
        (
            Conv2D(3, (2, 2), "softmax"),
            MaxPool(),
            Flatten(),
            Dense(5, "softmax"),
            Dense(4, "softmax"),
        ),
    ),
]


def make_random_case(topology, n_rows=5):
    rng = np.random.default_rng(0)
    network = Network(topology, rng.normal(0, 0.5, topology.n_weights))
    return (
        network,
        rng.normal(size=(n_rows, topology.n_inputs)),
        rng.integers(0, topology.n_outputs, n_rows),
    )


def compute_gradient(network, x, y, temperature=1):
    gradient = network.astype(np.float64)
    return backpropagate(network, x, y, gradient, temperature=temperature), gradient


@pytest.mark.parametrize("topology", TOPOLOGIES)
@pytest.mark.parametrize("temperature", [1, 3])
def test_gradient_matches_finite_differences(topology, temperature):
    network, x, y = make_random_case(topology)

    def compute_loss(weights):
        return -np.log(
            forward(Network(topology, weights).softened(temperature), x)[
                np.arange(len(y)), y
            ]
        ).sum()

    deltas = 1e-6 * np.eye(topology.n_weights)
    numerical = [
        (compute_loss(network.weights + dw) - compute_loss(network.weights - dw)) / 2e-6
        for dw in deltas
    ]
    metrics, gradient = compute_gradient(network, x, y, temperature)
    np.testing.assert_allclose(gradient.weights, numerical, rtol=1e-5, atol=1e-6)
    assert metrics[:2] == pytest.approx([len(y), compute_loss(network.weights)])


def test_max_pool_routes_gradient_to_first_tied_maximum():
    topology = Topology(
        (2, 3, 1),
        (Conv2D(1, (1, 2), "relu"), MaxPool(), Flatten(), Dense(2, "softmax")),
    )
    network = Network.from_tensors(
        topology, [np.ones((1, 2, 1, 1)), [0.0], [[0.0, 1.0]], [3.0, 0.0]]
    )
    _, gradient = compute_gradient(
        network, np.array([[1.0, 2, 1, 3, 0, 3]]), np.array([0])
    )
    assert gradient.tensors[0].ravel().tolist() == [0.5, 1.0]


def test_loss_stays_finite_for_large_logits():
    network = Network.from_tensors(
        Topology((1,), (Dense(2, "softmax"),)), [[[1000.0, -1000.0]], [0.0, 0.0]]
    )
    metrics, gradient = compute_gradient(network, np.ones((1, 1)), np.array([1]))
    assert metrics.tolist() == [1, 2000, 0] and gradient.weights.tolist() == [
        1,
        -1,
        1,
        -1,
    ]


def test_first_adam_step():
    weights = np.ones(1)
    adam_step(weights, np.zeros((2, 1)), np.array([0.5]), 1, 0.001)
    assert weights[0] == pytest.approx(0.9990000063, abs=1e-10)


def test_moments_never_become_subnormal_with_zero_gradients():
    weights = np.ones(1, np.float32)
    moments = np.ones((2, 1), np.float32)
    for step in range(1, 20 * FLUSH_EVERY):
        adam_step(weights, moments, np.zeros(1, np.float32), step, 0.001)
        assert moments[0, 0] == 0 or moments[0, 0] >= np.finfo(np.float32).tiny


def test_standard_network_uses_seeded_uniform_initialization():
    network = Network.random(standard_topology(), seed=3)
    assert network.topology.n_weights == 542_230
    for kernel, fan in zip(network.tensors[::2], (9, 5408, 110), strict=True):
        assert 0.97 < np.abs(kernel).max() / sqrt(6 / fan) <= 1 + 1e-6
    assert not any(bias.any() for bias in network.tensors[1::2])
    assert np.array_equal(
        network.weights, Network.random(standard_topology(), seed=3).weights
    )
    assert not np.array_equal(
        network.weights, Network.random(standard_topology(), seed=4).weights
    )


@pytest.mark.parametrize("topology", TOPOLOGIES)
def test_topology_json_round_trip(topology):
    assert Topology.from_json(topology.to_json()) == topology


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), max_size=8), st.integers(1, 50))
def test_blocks_are_rebatched_in_order(block_sizes, batch_size):
    row_ids = np.arange(sum(block_sizes))
    blocks = [
        Block(0, chunk[:, None], chunk)
        for chunk in np.split(row_ids, np.cumsum(block_sizes, dtype=int))[:-1]
    ]
    batches = [batch.labels.tolist() for batch in iter_batches(blocks, batch_size)]
    assert batches == [
        row_ids[start : start + batch_size].tolist()
        for start in range(0, len(row_ids), batch_size)
    ]


def lists_biased_to_length(length, elements):
    return (
        st.lists(elements, min_size=length, max_size=length)
        | st.lists(elements, max_size=length + 1)
        | st.none()
    )


PIXELS = st.sampled_from([*range(12), None, nan, inf])


def locate_first_values(images, data_type, offset):
    values, starts = locate_images(pa.array(images, data_type).slice(offset), (2, 2, 1))
    return [values[start].tolist() if start >= 0 else None for start in starts]


def if_usable(flat):
    return (
        flat
        if flat
        and len(flat) == 4
        and all(pixel is not None and isfinite(pixel) for pixel in flat)
        else None
    )


@settings(deadline=None, database=None)
@given(st.lists(lists_biased_to_length(4, PIXELS)), st.integers(0, 3))
def test_locates_flat_images_in_any_batch_slice(images, offset):
    assert locate_first_values(images, pa.list_(pa.float32()), offset) == [
        if_usable(image) for image in images[offset:]
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(lists_biased_to_length(2, lists_biased_to_length(2, PIXELS))),
    st.integers(0, 3),
)
def test_locates_grids_in_any_batch_slice(grids, offset):
    flat = [
        sum(grid, []) if grid and all(row and len(row) == 2 for row in grid) else None
        for grid in grids[offset:]
    ]
    assert locate_first_values(grids, pa.list_(pa.list_(pa.float32())), offset) == list(
        map(if_usable, flat)
    )

"""Forward and backward passes for one batch of rows, computed in the dtype of the network's weights.

Each operation returns its output and a backward function that maps the output gradient to the input gradient.
Operations with weights also write their kernel and bias gradients into the supplied arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from math import prod

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from glyphmill.network.model import Network

Backward = Callable[[np.ndarray], np.ndarray | None]
Tensors = list[np.ndarray]

# Convolutions process images in chunks small enough for the unpooled feature maps to fit in the CPU cache.
CACHE_BYTES = 768 * 1024
# Gathering one unit's weights from a dense kernel costs about as much as multiplying them by this many rows.
PICKING_ROWS = 32


def _as_pooling_blocks(x: np.ndarray, size: tuple[int, int]) -> np.ndarray:
    """View (n, height, width, ...) as (row in block, column in block, n, block row, block column, ...)."""
    n_rows = x.shape[1] // size[0]
    n_cols = x.shape[2] // size[1]
    cropped = x[:, : n_rows * size[0], : n_cols * size[1]]
    blocks = cropped.reshape(len(x), n_rows, size[0], n_cols, size[1], *x.shape[3:])
    return blocks.transpose(2, 4, 0, 1, 3, *range(5, blocks.ndim))


def _pairwise_max(candidates: np.ndarray, out: np.ndarray | None = None) -> np.ndarray:
    """Compute the maximum along axis 0 pairwise, which is twice as fast as a reduction for a short axis."""
    out = np.maximum(candidates[0], candidates[-1], out=out)
    for candidate in candidates[1:-1]:
        np.maximum(out, candidate, out=out)
    return out


def _argmax_mask(candidates: np.ndarray, maximum: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first occurrence of the maximum along axis 0."""
    mask = candidates == maximum
    seen = mask[0].copy()
    for mask_slice in mask[1:]:
        np.greater(mask_slice, seen, out=mask_slice)
        seen |= mask_slice
    return mask


def _im2col(windows: np.ndarray) -> np.ndarray:
    """Copy windows into columns of shape (pooling cell, kernel tap, position). The last tap is 1, for the bias."""
    shape = windows.shape
    patches = np.empty(
        (prod(shape[:2]), prod(shape[2:5]) + 1, prod(shape[5:])), windows.dtype
    )
    patches[:, :-1].reshape(shape)[...] = windows
    patches[:, -1] = 1
    return patches


def _convolve(
    x: np.ndarray,
    params: Tensors,
    grads: Tensors,
    pool_size: tuple[int, int],
    is_first: bool,
) -> tuple[np.ndarray, Backward]:
    """Apply fused convolution and max pooling, to avoid storing the full-size feature maps."""
    kernel, bias = params
    size, n_filters = kernel.shape[:2], len(bias)
    weights = np.vstack([kernel.reshape(-1, n_filters), bias])
    height = x.shape[1] - size[0] + 1
    width = x.shape[2] - size[1] + 1
    y = np.empty(
        (len(x), height // pool_size[0], width // pool_size[1], n_filters), x.dtype
    )
    chunk_size = max(1, CACHE_BYTES // (height * width * n_filters * x.itemsize))
    # Axes: row and column in the pooling block; row, column and channel in the window; image, output row, column.
    windows = _as_pooling_blocks(
        sliding_window_view(x, size, axis=(1, 2)), pool_size
    ).transpose(0, 1, 6, 7, 5, 2, 3, 4)
    saved_for_backward = []
    for start in range(0, len(x), chunk_size):
        chunk = slice(start, start + chunk_size)
        patches = _im2col(windows[..., chunk, :, :])
        conv_out = patches.transpose(0, 2, 1) @ weights
        pooled = _pairwise_max(conv_out, out=y[chunk].reshape(-1, n_filters))
        if grads:
            saved_for_backward.append((chunk, patches, _argmax_mask(conv_out, pooled)))

    def backward(dy: np.ndarray) -> np.ndarray | None:
        d_weights = np.zeros_like(weights)
        dx = None if is_first else np.zeros_like(x)
        for chunk, patches, max_mask in saved_for_backward:
            d_conv_out = max_mask.view(np.uint8).astype(dy.dtype)
            d_conv_out *= dy[chunk].reshape(-1, n_filters)
            d_weights += (patches @ d_conv_out).sum(axis=0)
            if dx is not None:
                for i, j in np.ndindex(*size):
                    dx_view = _as_pooling_blocks(
                        dx[chunk, i : i + height, j : j + width], pool_size
                    )
                    dx_view += (d_conv_out @ kernel[i, j].T).reshape(dx_view.shape)
        grads[0][...] = d_weights[:-1].reshape(kernel.shape)
        grads[1][...] = d_weights[-1]
        return dx

    return y, backward


def _pool(x: np.ndarray, size: tuple[int, int]) -> tuple[np.ndarray, Backward]:
    blocks = _as_pooling_blocks(x, size)
    candidates = blocks.reshape(-1, *blocks.shape[2:])
    y = _pairwise_max(candidates)

    def backward(dy: np.ndarray) -> np.ndarray:
        dx = np.zeros_like(x)
        _as_pooling_blocks(dx, size)[...] = (_argmax_mask(candidates, y) * dy).reshape(
            blocks.shape
        )
        return dx

    return y, backward


def _flatten(x: np.ndarray) -> tuple[np.ndarray, Backward]:
    return x.reshape(len(x), -1), lambda dy: dy.reshape(x.shape)


def _dense(
    x: np.ndarray, params: Tensors, grads: Tensors, is_first: bool
) -> tuple[np.ndarray, Backward]:
    kernel, bias = params

    def backward(dy: np.ndarray) -> np.ndarray | None:
        dy.sum(axis=0, out=grads[1])
        # ReLU units that are inactive for the whole batch have zero gradient, so skip them when that is cheaper.
        active = np.flatnonzero(dy.any(axis=0))
        if len(dy) < PICKING_ROWS or len(active) * (len(dy) + PICKING_ROWS) >= dy.size:
            np.matmul(x.T, dy, out=grads[0])
            return None if is_first else dy @ kernel.T
        dy = dy.take(active, axis=1)
        grads[0][...] = 0
        grads[0][:, active] = (dy.T @ x).T
        return None if is_first else dy @ kernel[:, active].T

    return x @ kernel + bias, backward


def _relu(x: np.ndarray) -> tuple[np.ndarray, Backward]:
    # Comparing against a row of zeros is several times faster than comparing against a scalar zero.
    y = np.maximum(x, np.zeros_like(x[0]), out=x)
    return y, lambda dy: np.multiply(dy, y > 0, out=dy)


def _softmax(x: np.ndarray) -> tuple[np.ndarray, Backward]:
    y = np.exp(x - x.max(axis=-1, keepdims=True))
    y /= y.sum(axis=-1, keepdims=True)
    return y, lambda dy: y * (dy - (dy * y).sum(axis=-1, keepdims=True))


def _apply_layers(
    network: Network, inputs: np.ndarray, gradient: Network | None
) -> tuple[np.ndarray, list[Backward]]:
    """Return the output and backward functions. If a ``gradient`` buffer is given, skip the final activation."""
    layers = list(network.topology.layers)
    params = network.tensors
    grads = gradient.tensors if gradient else []
    x = inputs.astype(network.weights.dtype, copy=False).reshape(
        -1, *network.topology.input_shape
    )
    backward_fns, param_index = [], 0
    while layers:
        layer = layers.pop(0)
        param_slice = slice(param_index, param_index + 2)
        if layer.kind == "conv2d":
            # ReLU is monotonic, so applying it after max pooling gives the same result.
            fuse_pooling = (
                layers
                and layers[0].kind == "max_pool"
                and layer.activation != "softmax"
            )
            pool_size = layers.pop(0).size if fuse_pooling else (1, 1)
            x, backward = _convolve(
                x,
                params[param_slice],
                grads[param_slice],
                pool_size,
                is_first=param_index == 0,
            )
            param_index += 2
        elif layer.kind == "dense":
            x, backward = _dense(
                x, params[param_slice], grads[param_slice], is_first=param_index == 0
            )
            param_index += 2
        else:
            x, backward = (
                _pool(x, layer.size) if layer.kind == "max_pool" else _flatten(x)
            )
        if param_index:
            backward_fns.append(backward)
        if layer.activation and (layers or not gradient):
            x, backward = _relu(x) if layer.activation == "relu" else _softmax(x)
            backward_fns.append(backward)
    return x, backward_fns


def forward(network: Network, inputs: np.ndarray) -> np.ndarray:
    """Run the forward pass and return a flattened output for each flattened input row."""
    return _apply_layers(network, inputs, None)[0].reshape(len(inputs), -1)


def backpropagate(
    network: Network,
    inputs: np.ndarray,
    labels: np.ndarray,
    gradient: Network,
    scale: float = 1.0,
    temperature: float = 1.0,
) -> np.ndarray:
    """Write the gradient of ``scale`` times the summed cross-entropy into ``gradient``.

    Returns the metrics (row count, summed loss, correct predictions). The loss is computed directly from the logits
    divided by ``temperature``, so it stays finite even if the label's probability underflows.
    """
    logits, backward_fns = _apply_layers(network, inputs, gradient)
    label_indices = np.arange(len(inputs)), labels
    logits -= logits.max(axis=1, keepdims=True)
    logits /= temperature
    dy = np.exp(logits)
    sum_exp = dy.sum(axis=1)
    dy /= sum_exp[:, None]
    loss = np.sum(np.log(sum_exp) - logits[label_indices], dtype=np.float64)
    metrics = np.array([len(inputs), loss, np.sum(dy.argmax(axis=1) == labels)])

    # Flush tiny probabilities to zero to avoid very slow subnormal arithmetic.
    dy[dy < np.sqrt(np.finfo(dy.dtype).tiny)] = 0
    dy[label_indices] -= 1
    dy *= scale / temperature
    for backward in reversed(backward_fns):
        dy = backward(dy)
    return metrics

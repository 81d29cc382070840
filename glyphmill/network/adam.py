"""The Adam update (Kingma and Ba, 2015), with the bias correction folded into the step size."""

from __future__ import annotations

from math import sqrt

import numpy as np

# Standard Adam hyperparameters: learning rate, moment decay rates, and epsilon to prevent division by zero.
LEARNING_RATE = 0.001
BETA1 = 0.9
BETA2 = 0.999
EPSILON = 1e-7

# Weights updated per chunk, sized so that every pass over a chunk hits the CPU cache.
CHUNK_SIZE = 32_768
# Steps between flushes to zero. Moments of weights with no gradient decay into subnormals, which are very slow.
FLUSH_EVERY = 64


def adam_step(
    weights: np.ndarray,
    moments: np.ndarray,
    gradient: np.ndarray,
    step: int,
    rate: float,
) -> None:
    """Apply one Adam update in place. ``step`` is 1-based, and ``gradient`` is overwritten as a scratch buffer.

    The two rows of ``moments`` hold exponentially decayed sums of the gradients and squared gradients. The factors
    that convert them to moving averages are folded into the step size and epsilon, saving two passes over the weights.
    """
    v_scale = sqrt(1 - BETA2)
    step_size = rate * sqrt(1 - BETA2**step) / (1 - BETA1**step) * (1 - BETA1) / v_scale
    for start in range(0, len(weights), CHUNK_SIZE):
        chunk = slice(start, start + CHUNK_SIZE)
        buffer = gradient[chunk]
        m = moments[0, chunk]
        v = moments[1, chunk]
        m *= BETA1
        m += buffer
        v *= BETA2
        v += np.square(buffer, out=buffer)
        np.sqrt(v, out=buffer)
        buffer += EPSILON / v_scale
        np.divide(m, buffer, out=buffer)
        buffer *= step_size
        weights[chunk] -= buffer
    if step % FLUSH_EVERY == 0:
        moments[np.abs(moments) < np.finfo(moments.dtype).tiny / BETA1**FLUSH_EVERY] = 0

"""The backward pass skips dense units with zero gradient across the batch, without changing any gradient."""

import numpy as np
import pytest

from glyphmill.network import kernels


@pytest.mark.parametrize("active", [[], [7], [0, 3, 19]])
def test_backward_pass_skips_weights_of_inactive_units(active):
    rng = np.random.default_rng(0)
    x = rng.random((32, 50))
    kernel = rng.random((50, 20))
    dy = np.zeros((32, 20))
    # Each active unit has a nonzero gradient in exactly one row.
    dy[active, active] = -1.5
    expected_grads = dy @ kernel.T, x.T @ dy, dy.sum(axis=0)
    param_grads = [np.full_like(kernel, np.nan), np.full(20, np.nan)]
    _, backward = kernels._dense(x, [kernel, np.zeros(20)], param_grads, is_first=False)
    kernel[:, ~dy.any(axis=0)] = np.nan
    for actual, expected in zip(
        [backward(dy), *param_grads], expected_grads, strict=True
    ):
        np.testing.assert_array_equal(actual, expected)

"""Check analytic gradients against finite differences."""

import numpy as np
import pytest


def assert_gradients(loss_fn, params, gradients):
    """Assert that each gradient matches a central difference along a random direction."""
    rng, step = np.random.default_rng(0), 1e-6
    for name, value in params.items():
        direction = rng.standard_normal(value.shape)
        loss_plus, loss_minus = (
            loss_fn(params | {name: value + s * direction}) for s in (step, -step)
        )
        slope = (loss_plus - loss_minus) / (2 * step)
        assert (gradients[name] * direction).sum() == pytest.approx(
            slope, rel=1e-4
        ), name

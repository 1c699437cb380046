"""Tests for the neural network's forward pass, gradients and Adam updates."""

import numpy as np
import pytest
from featureworks.models.network import (
    AdamTrainer,
    as_layers,
    forward,
    initial_parameters,
    parameter_count,
)

LAYER_SIZES = (3, 6, 4, 1)


@pytest.fixture
def random():
    return np.random.default_rng(0)


@pytest.mark.parametrize("dropout", [0.0, 0.25])
def test_gradient_matches_finite_differences(random, dropout):
    parameters = random.normal(size=parameter_count(LAYER_SIZES))
    inputs = random.normal(size=(20, 3))
    targets = random.normal(size=20)

    def evaluate(params):
        return AdamTrainer(
            params, LAYER_SIZES, dropout, np.random.default_rng(1)
        ).gradient(inputs, targets)

    def loss(params):
        return np.mean(evaluate(params)[1] ** 2) / 2

    steps = np.eye(len(parameters)) * 1e-6
    numerical_grad = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6 for step in steps
    ]
    gradient, residuals = evaluate(parameters)
    assert gradient == pytest.approx(numerical_grad, abs=1e-6)
    residuals_without_dropout = targets - forward(
        as_layers(parameters, LAYER_SIZES), inputs
    )
    assert np.allclose(residuals, residuals_without_dropout) == (dropout == 0)


def test_updates_match_reference_adam(random):
    parameters = random.normal(size=parameter_count(LAYER_SIZES))
    expected, m, v = parameters.copy(), 0.0, 0.0
    trainer = AdamTrainer(parameters, LAYER_SIZES, 0.0, random)
    for step in range(1, 6):
        inputs = random.normal(size=(9, 3))
        targets = random.normal(size=9)
        gradient = AdamTrainer(expected, LAYER_SIZES, 0.0, random).gradient(
            inputs, targets
        )[0]
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        expected -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        trainer.step(inputs, targets, 0.01)
    assert parameters == pytest.approx(expected)


def test_skips_updates_for_layers_before_inactive_layer(random, monkeypatch):
    sizes = (3, 50, 2, 2, 1)
    parameters = initial_parameters(sizes, 0)
    as_layers(parameters, sizes)[2][0][:] = -1
    before = parameters.copy()
    update_sizes = []
    original_sqrt = np.sqrt

    def sqrt_spy(values, out):
        update_sizes.append(len(values))
        return original_sqrt(values, out=out)

    monkeypatch.setattr(np, "sqrt", sqrt_spy)
    inputs = random.standard_normal((9, 3), np.float32)
    targets = np.ones(9, np.float32)
    AdamTrainer(parameters, sizes, 0.25, random).step(inputs, targets, 0.01)
    assert list(np.flatnonzero(parameters != before)) == [len(parameters) - 1]
    assert sum(update_sizes) == parameter_count(sizes[-2:])


def test_intermittently_active_layer_matches_reference_adam(random):
    parameters = np.array([1.0, 0.0, 2.0, 0.0])
    expected, m, v = parameters.copy(), 0.0, 0.0
    trainer = AdamTrainer(parameters, (1, 1, 1), 0.0, random)
    for step, value in enumerate([-1.0, -2.0, 1.0, -1.0, -3.0, 2.0], 1):
        hidden = max(expected[0] * value + expected[1], 0)
        error = expected[2] * hidden + expected[3] - 5
        hidden_grad = expected[2] * (hidden > 0)
        gradient = error * np.array([hidden_grad * value, hidden_grad, hidden, 1])
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        expected -= 0.01 * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
        trainer.step(np.array([[value]]), np.array([5.0]), 0.01)
        assert parameters == pytest.approx(expected)


@pytest.mark.parametrize("hidden", [(900, 700, 401, 2, 2)])
def test_skipping_inactive_units_produces_identical_parameters(hidden):
    sizes = (12, *hidden, 1)

    def train(planned_steps):
        rng = np.random.default_rng(0)
        parameters = initial_parameters(sizes, 0)
        as_layers(parameters, sizes)[1][1][:] = rng.uniform(-1, 0.5, hidden[1])
        trainer = AdamTrainer(parameters, sizes, 0.25, rng)

        def run_step(batch_size):
            inputs = rng.standard_normal((batch_size, 12), np.float32)
            trainer.step(inputs, inputs[:, 0] ** 2, 0.0015)

        with trainer.skipping_closed_units(planned_steps, 100):
            for _ in range(40):
                run_step(100)
        run_step(3)
        return parameters

    assert (train(1000) == train(0)).all()


def test_inactive_unit_does_not_cause_underflow(random):
    trainer = AdamTrainer(np.array([1, 0, 2, 0], np.float32), (1, 1, 1), 0.0, random)
    with np.errstate(under="raise"):
        for value in [1] + [-1] * 1200:
            trainer.step(
                np.full((1, 1), value, np.float32), np.full(1, 5, np.float32), 0.001
            )


@pytest.mark.parametrize("hidden", [(), (5, 3)])
def test_forward_pass_is_batch_invariant(random, hidden):
    sizes = (12, *hidden, 1)
    layers = as_layers(initial_parameters(sizes, 0).astype(float), sizes)
    inputs = random.normal(size=(5, 12))
    single_row_outputs = np.concatenate([forward(layers, row[None]) for row in inputs])
    for batch_size in (7, 3001):
        indices = random.integers(len(inputs), size=batch_size)
        assert (forward(layers, inputs[indices]) == single_row_outputs[indices]).all()

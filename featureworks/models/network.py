"""Forward pass, backpropagation and Adam updates for a ReLU network, run per batch in tasks."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np

from featureworks.models.learning_layers import PlainLayer

# A weight matrix of shape (inputs, units), and one bias per unit.
Layer = tuple[np.ndarray, np.ndarray]

# Rows scored per tile. This is a multiple of the block height of all common matmul kernels.
_TILE_ROWS = 384

# Parameters are updated in chunks of this size so that they stay in the CPU cache.
_CACHED_PARAMETERS = 1 << 15

# Approximate number of steps needed to amortise the cost of packing wide layers.
_FEWEST_PACKED_STEPS = 100

# With zero gradients, Adam's first moment decays into subnormal floats, which are much slower.
# Moments too small to affect a weight are flushed to zero at this interval, before that happens.
_CLEARING_STEPS, _FADED_MEAN = 64, 1e-28


def parameter_count(sizes: Sequence[int]) -> int:
    """Return the number of weights and biases for the given layer sizes."""
    return sum((fan_in + 1) * fan_out for fan_in, fan_out in pairwise(sizes))


def as_layers(parameters: np.ndarray, sizes: Sequence[int]) -> list[Layer]:
    """View a flat parameter vector as layers."""
    layers, start = [], 0
    for fan_in, fan_out in pairwise(sizes):
        block = parameters[start : start + (fan_in + 1) * fan_out].reshape(
            fan_in + 1, fan_out
        )
        layers.append((block[:-1], block[-1]))
        start += block.size
    return layers


def as_parameters(layers: Sequence[Layer]) -> np.ndarray:
    """Flatten layers into a float32 parameter vector; the inverse of :func:`as_layers`."""
    return np.concatenate(
        [array.ravel() for layer in layers for array in layer]
    ).astype(np.float32)


def cast_layers(layers: Sequence[Layer], dtype: type) -> list[Layer]:
    """Cast the weights and biases of every layer to ``dtype``."""
    return [(weights.astype(dtype), bias.astype(dtype)) for weights, bias in layers]


def initial_parameters(sizes: Sequence[int], seed: int) -> np.ndarray:
    """Return Glorot-uniform weights and zero biases."""
    rng = np.random.default_rng(seed)
    parameters = np.zeros(parameter_count(sizes), np.float32)
    for weights, _ in as_layers(parameters, sizes):
        bound = np.sqrt(6 / sum(weights.shape))
        weights[:] = rng.uniform(-bound, bound, weights.shape)
    return parameters


def forward(layers: Sequence[Layer], inputs: np.ndarray) -> np.ndarray:
    """Compute the network output for every row of ``inputs``, without dropout.

    Identical rows get bitwise-identical outputs. Matmul kernels sum in a different order for rows
    in a partial block, so inputs are padded to a fixed tile shape with no partial blocks.
    Multithreading can reintroduce them, and only then are rows multiplied one at a time.
    """
    outputs = np.empty(len(inputs), inputs.dtype)
    tile = np.zeros((_TILE_ROWS, inputs.shape[1]), inputs.dtype)
    is_position_invariant = all(
        _is_row_position_invariant(weights) for weights, _ in layers
    )
    for start in range(0, len(inputs), _TILE_ROWS):
        num_rows = min(_TILE_ROWS, len(inputs) - start)
        tile[:num_rows] = inputs[start : start + num_rows]
        values = tile if is_position_invariant else tile[:num_rows, None]
        for depth, (weights, bias) in enumerate(layers):
            if depth:
                np.maximum(values, 0, out=values)
            values = values @ weights
            values += bias
        outputs[start : start + num_rows] = values.ravel()[:num_rows]
    return outputs


def _is_row_position_invariant(weights: np.ndarray) -> bool:
    row = np.sin(np.arange(1, len(weights) + 1, dtype=weights.dtype))
    products = np.tile(row, (_TILE_ROWS, 1)) @ weights
    return bool((products == products[0]).all())


class AdamTrainer:
    """Minimises squared error with Adam, updating ``parameters`` in place.

    A narrow layer is often inactive for a whole batch. All earlier layers then have zero gradient,
    so backpropagation stops there. Adam skips parameters that have never had a nonzero gradient,
    since they would not change.
    """

    MEAN_DECAY, SQUARE_DECAY, EPSILON = 0.9, 0.999, 1e-8

    def __init__(
        self,
        parameters: np.ndarray,
        sizes: Sequence[int],
        dropout: float,
        rng: np.random.Generator,
    ):
        self._parameters = parameters
        self._gradient, self._mean, self._square = np.zeros(
            (3, len(parameters)), parameters.dtype
        )
        self._starts = [
            parameter_count(sizes[:depth]) for depth in range(1, len(sizes))
        ]
        vectors = (parameters, self._gradient, self._mean, self._square)
        by_layer = zip(*(np.split(vector, self._starts[1:]) for vector in vectors))
        self._layers = list(map(PlainLayer, by_layer, sizes[1:]))
        self._dropout = dropout
        self._random = rng
        self._steps = 0

    @contextmanager
    def skipping_closed_units(self, num_steps: int, batch_size: int) -> Iterator[None]:
        """Skip inactive units to speed up ``num_steps`` steps of ``batch_size`` rows each.

        Results are unchanged, but the parameters and gradients of wide layers are reordered until
        the context exits.
        """
        if num_steps >= _FEWEST_PACKED_STEPS:
            self._layers = [layer.packed(batch_size) for layer in self._layers]
        try:
            yield
        finally:
            self._layers = [layer.unpacked() for layer in self._layers]

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the gradient of half the MSE, and each row's residual (target minus output)."""
        activations, masks = [inputs], []
        for layer in self._layers[:-1]:
            values = layer.values(activations[-1])
            is_active = values > 0
            if self._dropout:
                is_active &= (
                    self._random.random(values.shape, np.float32) >= self._dropout
                )
            masks.append(is_active * inputs.dtype.type(1 / (1 - self._dropout)))
            activations.append(np.multiply(values, masks[-1], out=values))
        residuals = targets - self._layers[-1].values(activations[-1])[:, 0]

        grad_output = -residuals[:, None] / len(residuals)
        has_gradient = True
        for depth, layer in reversed(list(enumerate(self._layers))):
            has_gradient = has_gradient and grad_output.any()
            if not has_gradient:
                self._gradient[self._starts[depth] :][: layer.reached] = 0
                continue
            layer.differentiate(activations[depth], grad_output)
            if depth:
                grad_output = layer.passed_back(grad_output)
                grad_output *= masks[depth - 1]
        return self._gradient, residuals

    def step(
        self, inputs: np.ndarray, targets: np.ndarray, learning_rate: float
    ) -> np.ndarray:
        """Run one Adam step on a batch and return its residuals from before the update."""
        gradient, residuals = self.gradient(inputs, targets)
        self._steps += 1
        # Both moments are stored as unscaled decayed sums; their scale factors, including bias
        # correction, are folded into the learning rate.
        mean_scale = (1 - self.MEAN_DECAY) / (1 - self.MEAN_DECAY**self._steps)
        rms_scale = (
            (1 - self.SQUARE_DECAY) / (1 - self.SQUARE_DECAY**self._steps)
        ) ** 0.5
        for chunk in self._reached_parts():
            buffer = gradient[chunk]
            moment1 = self._mean[chunk]
            moment2 = self._square[chunk]
            if not self._steps % _CLEARING_STEPS:
                moment1 *= np.abs(moment1) >= _FADED_MEAN
            moment1 *= self.MEAN_DECAY
            moment1 += buffer
            moment2 *= self.SQUARE_DECAY
            moment2 += np.square(buffer, out=buffer)
            np.sqrt(moment2, out=buffer)
            buffer += self.EPSILON / rms_scale
            np.divide(moment1, buffer, out=buffer)
            buffer *= learning_rate * mean_scale / rms_scale
            self._parameters[chunk] -= buffer
        return residuals

    def _reached_parts(self) -> Iterator[slice]:
        """Yield cache-sized slices of the parameters that have received a gradient."""
        spans = [[0, 0]]
        for start, layer in zip(self._starts, self._layers):
            if spans[-1][1] == start:
                spans[-1][1] += layer.reached
            elif layer.reached:
                spans.append([start, start + layer.reached])
        for span_start, span_end in spans:
            for start in range(span_start, span_end, _CACHED_PARAMETERS):
                yield slice(start, min(start + _CACHED_PARAMETERS, span_end))

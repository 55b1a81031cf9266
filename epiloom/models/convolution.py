"""A small temporal convolutional network (Bai et al. 2018) that runs on one batch of series inside a Spark task.

Arrays have shape ``(series, week, channel)``. Each hidden layer is a causal convolution with kernel size 2 and twice
the dilation of the previous one, so the receptive field covers the last 16 weeks and no future weeks.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class CausalNetwork:
    """The network architecture. Weights are passed as one flat vector so that Spark can sum their gradients."""

    inputs: int
    outputs: int
    channels: int = 16
    dilations: tuple[int, ...] = (1, 2, 4, 8)

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return random weights with a zeroed output layer, so that training starts from the baseline forecast."""
        rng = np.random.default_rng(seed)
        layers = [
            rng.normal(0.0, 0.5 / np.sqrt(shape[0]), shape) for shape in self._shapes()
        ]
        layers[-1][:] = 0.0
        return np.concatenate([layer.ravel() for layer in layers])

    def predict(self, weights: np.ndarray, inputs: np.ndarray) -> np.ndarray:
        """Return the predictions for every series and week."""
        return self._forward(self._layers(weights), inputs)[0]

    def pinball_gradient(
        self,
        weights: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
        quantiles: np.ndarray,
    ) -> np.ndarray:
        """Compute the gradient of the mean pinball (quantile) loss, ignoring NaN targets."""
        layers = self._layers(weights)
        predictions, hidden, cache = self._forward(layers, inputs)
        valid_mask = ~np.isnan(targets)
        grad = (
            valid_mask
            * ((predictions > targets) - quantiles)
            / max(valid_mask.sum(), 1)
        ).astype(inputs.dtype)
        weight_grads = [_layer_gradient(hidden, grad)]
        grad = grad @ layers[-1][:-1].T
        for layer, dilation, (conv_input, relu_mask) in zip(
            layers[-2:0:-1], self.dilations[::-1], cache[::-1]
        ):
            conv_grad = grad * relu_mask
            weight_grads.append(_layer_gradient(conv_input, conv_grad))
            current_weights, lagged_weights = (
                half.T.copy() for half in np.split(layer[:-1], 2)
            )
            grad += conv_grad @ current_weights
            grad[:, :-dilation] += conv_grad[:, dilation:] @ lagged_weights
        weight_grads.append(_layer_gradient(inputs, grad))
        return np.concatenate(
            [weight_grad.ravel() for weight_grad in weight_grads[::-1]]
        )

    def _shapes(self) -> list[tuple[int, int]]:
        """Return the shape of each layer's weight matrix, whose last row is the bias."""
        hidden_shapes = [(2 * self.channels + 1, self.channels)] * len(self.dilations)
        return [
            (self.inputs + 1, self.channels),
            *hidden_shapes,
            (self.channels + 1, self.outputs),
        ]

    def _layers(self, weights: np.ndarray) -> list[np.ndarray]:
        end_offsets = np.cumsum([n_rows * n_cols for n_rows, n_cols in self._shapes()])
        return [
            chunk.reshape(shape)
            for chunk, shape in zip(np.split(weights, end_offsets[:-1]), self._shapes())
        ]

    def _forward(
        self, layers: list[np.ndarray], inputs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        hidden, cache = _affine(layers[0], inputs), []
        for layer, dilation in zip(layers[1:-1], self.dilations):
            conv_input = np.empty((*hidden.shape[:2], 2 * self.channels), hidden.dtype)
            current, lagged = np.split(conv_input, 2, axis=2)
            current[:], lagged[:, :dilation], lagged[:, dilation:] = (
                hidden,
                0,
                hidden[:, :-dilation],
            )
            conv_output = _affine(layer, conv_input)
            cache.append((conv_input, conv_output > 0))
            hidden += np.maximum(conv_output, 0, out=conv_output)
        return _affine(layers[-1], hidden), hidden, cache


class AdamOptimiser:
    """The Adam optimiser (Kingma and Ba 2015), using moving averages of the gradient's first and second moments."""

    MOMENTUM_DECAY, ENERGY_DECAY = 0.9, 0.99

    def __init__(self, rate: float) -> None:
        self.rate = rate
        self.momentum = 0.0
        self.energy = 0.0
        self.steps = 0

    def step(self, gradient: np.ndarray) -> np.ndarray:
        """Update the moment estimates and return the delta to add to the weights."""
        self.steps += 1
        self.momentum = (
            self.MOMENTUM_DECAY * self.momentum + (1 - self.MOMENTUM_DECAY) * gradient
        )
        self.energy = (
            self.ENERGY_DECAY * self.energy + (1 - self.ENERGY_DECAY) * gradient**2
        )
        grad_mean = self.momentum / (1 - self.MOMENTUM_DECAY**self.steps)
        grad_rms = np.sqrt(self.energy / (1 - self.ENERGY_DECAY**self.steps))
        return -self.rate * grad_mean / (grad_rms + 1e-8)


def _affine(layer: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    result = inputs @ layer[:-1]
    result += np.tile(layer[-1], (inputs.shape[1], 1))
    return result


def _layer_gradient(inputs: np.ndarray, output_grad: np.ndarray) -> np.ndarray:
    return np.vstack(
        [
            (inputs.transpose(0, 2, 1) @ output_grad).sum(axis=0),
            output_grad.sum(axis=0).sum(axis=0),
        ]
    )

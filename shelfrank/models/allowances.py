"""Bound how far a dense stack's output can exceed an estimate, as a sum of one error bound per hidden unit.

Assume each unit has an estimated output, from which the next layer's estimated inputs are computed. Let `d` be the
error in a unit's input, `e` the error in its output, and `r = e - gain * d` the residual. Assign each unit the term

    slope * e - price * d + rise * r^2 - fall * d^2

If each layer's `slope` is its outgoing weights times the next layer's `price`, the linear parts sum to the error in the
stack's output. Every `d` is linear in the residuals, so a spectral norm determines how large `fall` can be while the
quadratic parts still sum to at least 0. The output error is then at most the sum of the terms, and therefore at most
the sum of their maxima over `d`. These maxima are the per-unit error bounds.

This is the relaxation of Fazlyab et al., "Safety Verification and Robustness Analysis of Neural Networks via Quadratic
Constraints and Semidefinite Programming" (2020). Samples only affect the tightness of the bound, not its validity.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from shelfrank.models.dense import Adam

STEPS, STEP_SIZE = 200, 0.15
# Order of the p-norm used as a smooth approximation of the largest eigenvalue while optimizing the coefficients.
SHARPNESS = 150
EPSILON = 1e-9


class BoundCoefficients(NamedTuple):
    """Coefficients for one unit, or arrays of them for several. First-layer units have exact inputs and zero `fall`."""

    slope: np.ndarray
    price: np.ndarray
    gain: np.ndarray
    rise: np.ndarray
    fall: np.ndarray

    def of(self, units: int | slice) -> BoundCoefficients:
        return BoundCoefficients(*[values[units] for values in self])

    def have_maxima(self) -> bool:
        return bool(
            np.all(
                self.fall
                > 1.001 * self.rise * np.maximum(self.gain, 1 - self.gain) ** 2
            )
        )

    def worst(self, inputs: np.ndarray, outputs: np.ndarray) -> list[np.ndarray]:
        """Return the error bounds for the given estimates, and the `d` and `e` at which the terms attain them."""
        if not np.any(self.fall):
            errors = np.maximum(inputs, 0) - outputs
            return [
                (self.slope + self.rise * errors) * errors,
                np.zeros_like(errors),
                errors,
            ]

        def maximize_branch(active: int, clamp: np.ufunc) -> list[np.ndarray]:
            base_error = active * inputs - outputs
            residual_slope = active - self.gain
            half_linear = (
                active * self.slope - self.price
            ) / 2 + self.rise * residual_slope * base_error
            curvature = self.fall - self.rise * residual_slope**2
            delta = clamp(half_linear / curvature, -inputs)
            bound = (self.slope + self.rise * base_error) * base_error + (
                2 * half_linear - curvature * delta
            ) * delta
            return [bound, delta, base_error + active * delta]

        inactive_max = maximize_branch(0, np.minimum)
        active_max = maximize_branch(1, np.maximum)
        use_active = active_max[0] > inactive_max[0]
        return [np.where(use_active, *pair) for pair in zip(active_max, inactive_max)]


def fit_bound_coefficients(
    weights: Sequence[np.ndarray], inputs: np.ndarray, outputs: np.ndarray
) -> BoundCoefficients:
    """Fit coefficients that minimize the error bounds on the sampled estimates.

    `weights` holds each hidden layer's outgoing weights. `inputs` and `outputs` have one column per hidden unit.
    """
    layer_slices = [
        slice(*span) for span in pairwise(accumulate(map(len, weights), initial=0))
    ]
    num_units = layer_slices[-1].stop
    first = layer_slices[0]
    later = slice(layer_slices[0].stop, None)
    adjacency = np.zeros((num_units, num_units))
    output_weights = np.zeros(num_units)
    output_weights[layer_slices[-1]] = weights[-1][:, 0]
    for (source, target), layer_weights in zip(pairwise(layer_slices), weights):
        adjacency[source, target] = layer_weights
    if len(layer_slices) == 1:
        return BoundCoefficients(output_weights, *np.zeros((4, num_units)))

    params = np.zeros((4, num_units))
    price_scales = np.zeros(num_units)
    prices, gains, log_rises, log_falls = params
    upstream = slice(layer_slices[-1].start)
    slopes = output_weights[layer_slices[-1]]
    error_scale = (
        ((np.maximum(inputs, 0) - outputs) @ adjacency[:, layer_slices[-1]]).std()
        + 1e-3 * inputs.std()
        + EPSILON
    )
    quad_coeff = (np.abs(slopes).mean() + EPSILON) / (16 * error_scale)
    for (source, target), layer_weights in reversed(
        list(zip(pairwise(layer_slices), weights))
    ):
        price_scales[target] = np.abs(slopes).mean() / 4 + EPSILON
        prices[target], log_falls[target] = slopes / 2 / price_scales[target], np.log(
            quad_coeff
        )
        slopes = layer_weights @ slopes / 2
        quad_coeff = 2 * quad_coeff * (np.linalg.norm(layer_weights, 2) ** 2 + EPSILON)
        log_rises[source] = np.log(quad_coeff)

    def evaluate_objective() -> tuple[float, BoundCoefficients, np.ndarray] | None:
        """Return the mean total bound, the coefficients and the `params` gradient, or None if a term is unbounded."""
        price, gain, (rise, fall) = (
            prices * price_scales,
            0.5 + gains / 8,
            np.zeros((2, num_units)),
        )
        rise[upstream], fall[later] = np.exp(log_rises[upstream]), np.exp(
            log_falls[later]
        )
        propagation = np.linalg.solve(np.eye(num_units) - adjacency * gain, adjacency)
        scaled = propagation[upstream, later] * np.sqrt(
            fall[later] / rise[upstream, None]
        )
        eigvals, eigvecs = np.linalg.eigh(scaled.T @ scaled)
        eigvals = np.maximum(eigvals, 0) + 1e-4
        coeffs = BoundCoefficients(
            adjacency @ price + output_weights, price, gain, rise, fall / eigvals[-1]
        )
        if not coeffs.of(later).have_maxima():
            return None

        maxima = [
            coeffs.of(units).worst(inputs[:, units], outputs[:, units])
            for units in (first, later)
        ]
        bounds, input_errors, output_errors = map(np.hstack, zip(*maxima))
        residuals = output_errors - gain * input_errors
        fall_terms = coeffs.fall * np.mean(input_errors**2, axis=0)
        eig_weights = (eigvals / eigvals[-1]) ** SHARPNESS
        grad_scaled = (
            2
            * fall_terms.sum()
            * scaled
            @ (eigvecs * eig_weights / eig_weights.sum() / eigvals)
            @ eigvecs.T
        )
        grad_propagation = grad_scaled * np.sqrt(fall[later] / rise[upstream, None])
        grad_gains = np.vecdot(
            propagation[upstream].T @ grad_propagation, propagation[:, later]
        )
        gradient = np.stack(
            [
                (output_errors.mean(axis=0) @ adjacency - input_errors.mean(axis=0))
                * price_scales,
                (grad_gains - 2 * rise * np.mean(residuals * input_errors, axis=0)) / 8,
                rise * np.mean(residuals**2, axis=0),
                -fall_terms,
            ]
        )
        gradient[2, upstream] -= (grad_scaled * scaled).sum(axis=1) / 2
        gradient[3, later] += (grad_scaled * scaled).sum(axis=0) / 2
        return bounds.mean(axis=0).sum(), coeffs, gradient

    flat_params = params.reshape(-1)
    optimiser = Adam(flat_params, STEP_SIZE, Adam.initial_state(flat_params))
    last_feasible = flat_params.copy()
    candidates = []
    for step in range(STEPS):
        if (result := evaluate_objective()) is None:
            flat_params[:] = (flat_params + last_feasible) / 2
            continue
        candidates.append(result[:2])
        last_feasible, optimiser.rate = flat_params.copy(), STEP_SIZE * (
            1 - step / STEPS
        )
        optimiser.step(result[2].ravel() / (np.linalg.norm(result[2]) + EPSILON))
    return min(candidates, key=lambda candidate: candidate[0])[1]

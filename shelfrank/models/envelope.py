"""An upper bound on a dense stack's output for a user-product pair, as a dot product of user and product features.

The pre-activation of a first-layer unit is the sum of a user term `a` and a product term `b`. Decompose its output as

    relu(a + b) = p(a) + q(b) + r(a, b)

and propagate only `p` and `q`. The next layer's input is then again a user term plus a product term, and so on up to
the output. The error from dropping the residuals `r` is at most a sum of per-unit error bounds, each depending only on
`a` and `b`. Each error bound is tabulated by its maximum over every cell of a grid. The table is then approximated by
a low-rank product of user and product factors, plus a margin that covers the approximation error.

Samples are only used to position the grids and to choose `p`, `q`, the error bounds and the factors. The bound holds
for all vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from shelfrank.functions.arrays import iter_row_chunks
from shelfrank.models.allowances import BoundCoefficients, fit_bound_coefficients
from shelfrank.models.dense import DenseStack
from shelfrank.operators.search.scorers import PREFILTER_EPSILON

# Each grid spans REACH standard deviations on either side of the mean, with wider cells towards the tails.
CELLS, REACH = 256, 24.0
# Mean and maximum number of factors per unit. More factors give a tighter bound but cost more to compute.
MEAN_FACTORS, MAX_FACTORS = 3, 16
# Number of Sinkhorn iterations used to tighten a margin. The margin is valid after any number of iterations.
REFINEMENT_STEPS = 40
# Number of sampled user-product pairs used to fit the error bounds.
NUM_SAMPLED_PAIRS = 1024
EPSILON = 1e-12
GRID_SCALE = CELLS / 2 / np.arcsinh(REACH)


class Grid(NamedTuple):
    """Discretizes the user or product term of each unit's pre-activation in a layer into cells."""

    centres: np.ndarray
    scales: np.ndarray

    @classmethod
    def around(cls, values: np.ndarray) -> Grid:
        return cls(
            values.mean(axis=0),
            values.std(axis=0) + 1e-6 * (1 + np.abs(values).max(axis=0)),
        )

    def edges(self) -> np.ndarray:
        """Return the cell edges, with one row per unit."""
        return self.centres[:, None] + self.scales[:, None] * np.sinh(
            (np.arange(CELLS + 1) - CELLS / 2) / GRID_SCALE
        )

    def locate(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each value's cell index and a mask of the rows whose values all lie within the grid."""
        positions = (
            np.arcsinh((values - self.centres) / self.scales) * GRID_SCALE + CELLS / 2
        )
        in_range = (positions >= 0) & (positions < CELLS)
        return np.where(in_range, positions, 0).astype(np.intp), in_range.all(axis=1)


@dataclass(frozen=True)
class FeatureMap:
    """Maps user or product vectors to the features for their side of the dot product.

    `passed` holds `p` or `q` by layer, unit and cell. Row `i` of `factors` is indexed by the cell of unit `units[i]`.
    """

    layers: Sequence[tuple[np.ndarray, np.ndarray | float]]
    grids: Sequence[Grid]
    passed: Sequence[np.ndarray]
    units: np.ndarray
    factors: np.ndarray
    margins: np.ndarray

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's additive offset in the bound (infinite if it falls outside a grid) and its features."""
        activations = vectors
        cells = []
        bounded = np.ones(len(vectors), bool)
        for (weights, bias), grid, activation_table in zip(
            self.layers, self.grids, self.passed
        ):
            layer_cells, in_range = grid.locate(activations @ weights + bias)
            activations = _gather_by_cell(activation_table, layer_cells)
            cells.append(layer_cells)
            bounded &= in_range
        (weights, bias), cells = self.layers[-1], np.hstack(cells)
        offsets = (activations @ weights + bias)[:, 0] + _gather_by_cell(
            self.margins, cells
        ).sum(axis=1)
        features = np.empty((len(vectors), len(self.units)), np.float32)
        for rows in iter_row_chunks(len(vectors), 16 * len(self.units)):
            features[rows] = _gather_by_cell(
                self.factors, cells[rows].take(self.units, axis=1)
            )
        tolerance = (
            (np.vecdot(features, features) / 2 + np.abs(offsets))
            * (len(self.units) + 8)
            * PREFILTER_EPSILON
        )
        return (
            np.where(bounded, offsets + tolerance, np.inf).astype(np.float32),
            features,
        )


class Envelope(NamedTuple):
    """The user and product feature maps that define the upper bound."""

    users: FeatureMap
    products: FeatureMap

    def over(self, products: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
        """Precompute product features and return a function that maps user vectors to per-product upper bounds."""
        product_offsets, product_features = self.products.of(products)

        def compute_upper_bounds(users: np.ndarray) -> np.ndarray:
            user_offsets, user_features = self.users.of(users)
            upper_bounds = user_features @ product_features.T
            upper_bounds += user_offsets[:, None]
            upper_bounds += product_offsets
            return upper_bounds

        return compute_upper_bounds


def fit_envelope(
    stack: DenseStack, users: np.ndarray, products: np.ndarray
) -> Envelope:
    """Fit an upper bound that is tight for vectors similar to the sampled `users` and `products`."""
    (first_weights, first_bias), *later_layers = stack.layers
    user_weights, product_weights = np.split(first_weights, [users.shape[1]])
    layers = [(user_weights, first_bias), *later_layers], [
        (product_weights, 0.0),
        *[(weights, 0.0) for weights, _ in later_layers],
    ]
    activations, grids, activation_tables, units, estimates = (
        (users, products),
        [],
        [],
        [],
        [],
    )
    pair_idx = np.random.default_rng(0).integers(
        [[len(users)], [len(products)]], size=(2, NUM_SAMPLED_PAIRS)
    )
    for depth in range(len(later_layers)):
        inputs = [
            rows @ side_layers[depth][0] + side_layers[depth][1]
            for rows, side_layers in zip(activations, layers)
        ]
        grids.append([Grid.around(rows) for rows in inputs])
        cells = [grid.locate(rows)[0] for grid, rows in zip(grids[-1], inputs)]
        edges = zip(*(grid.edges() for grid in grids[-1]))
        layer_units = [
            _UnitGrid(*unit) for unit in zip(edges, zip(*(side.T for side in cells)))
        ]
        units += layer_units
        activation_tables.append(
            [np.stack(side) for side in zip(*(unit.passed for unit in layer_units))]
        )
        activations = [
            _gather_by_cell(*side) for side in zip(activation_tables[-1], cells)
        ]
        estimates.append(
            [
                left[pair_idx[0]] + right[pair_idx[1]]
                for left, right in (inputs, activations)
            ]
        )

    all_coeffs = fit_bound_coefficients(
        [weights for weights, _ in later_layers], *map(np.hstack, zip(*estimates))
    )
    unit_coeffs = [(unit, all_coeffs.of(index)) for index, unit in enumerate(units)]
    svds = [unit.factors(coeffs) for unit, coeffs in unit_coeffs]
    cutoff = np.quantile(
        [singular_values for singular_values, _ in svds], 1 - MEAN_FACTORS / MAX_FACTORS
    )
    top_factors = [
        factors[:, singular_values > cutoff].astype(np.float32)
        for singular_values, factors in svds
    ]
    margins = np.stack(
        [
            unit.margins(coeffs, factors)
            for (unit, coeffs), factors in zip(unit_coeffs, top_factors)
        ],
        axis=1,
    )
    unit_idx = np.repeat(
        np.arange(len(top_factors)), [factors.shape[1] for factors in top_factors]
    )
    sides = zip(
        layers,
        zip(*grids),
        zip(*activation_tables),
        [unit_idx] * 2,
        np.concatenate(top_factors, axis=1),
        margins,
    )
    return Envelope(*[FeatureMap(*side) for side in sides])


class _UnitGrid:
    """The 2D grid of one hidden unit. Pairs are ordered (user, product), and tables have one row per user cell."""

    def __init__(
        self, edges: Sequence[np.ndarray], sampled_cells: Sequence[np.ndarray]
    ) -> None:
        self.edges = edges
        counts = [np.bincount(cells, minlength=CELLS) + 0.01 for cells in sampled_cells]
        self.shares = row_probs, col_probs = [count / count.sum() for count in counts]
        outputs = np.maximum(
            np.add.outer(*[(side[1:] + side[:-1]) / 2 for side in edges]), 0
        )
        self.passed = (
            outputs @ col_probs,
            row_probs @ outputs - row_probs @ outputs @ col_probs,
        )

    def table(self, coeffs: BoundCoefficients) -> np.ndarray:
        """Tabulate an upper limit on the unit's error bound within each cell.

        Between two corners, only the concave `fall` term can push the bound above its values at the corners.
        """
        corners = np.add.outer(*self.edges)
        outputs = np.add.outer(*self.passed)
        low, high = corners[:-1, :-1], corners[1:, 1:]
        return (
            np.maximum(coeffs.worst(low, outputs)[0], coeffs.worst(high, outputs)[0])
            + coeffs.fall * (high - low) ** 2 / 4
        )

    def factors(self, coeffs: BoundCoefficients) -> tuple[np.ndarray, np.ndarray]:
        """Approximate the table's leading singular values and factors. Factors have shape (side, factor, cell)."""
        table, _ = self._centred(self.table(coeffs))
        row_weights, col_weights = map(np.sqrt, self.shares)
        weighted = table * np.outer(row_weights, col_weights)
        sampled_cols = np.searchsorted(
            np.cumsum(self.shares[1]), np.linspace(0.002, 0.998, 2 * MAX_FACTORS)
        )
        basis = np.linalg.qr(weighted[:, sampled_cols]).Q
        left, singular_values, right = np.linalg.svd(
            basis.T @ weighted, full_matrices=False
        )
        factors = np.stack(
            [(right * col_weights) @ table.T, ((basis @ left).T * row_weights) @ table]
        )
        return (
            singular_values[:MAX_FACTORS],
            (factors / np.sqrt(singular_values + EPSILON)[:, None])[:, :MAX_FACTORS],
        )

    def margins(self, coeffs: BoundCoefficients, factors: np.ndarray) -> np.ndarray:
        """Return row and column margins whose sum covers the residual between the table and its `factors`.

        The smallest margins are the dual potentials of an optimal transport problem, approximated here by Sinkhorn
        iteration.
        """
        left, right = factors.astype(np.float64)
        residual = self.table(coeffs) - left.T @ right
        centred, col_means = self._centred(residual)
        variances = self.shares[0] @ centred**2
        stddev = np.sqrt(variances @ self.shares[1]) + EPSILON

        def make_feasible(col_estimate: np.ndarray) -> np.ndarray:
            row_maxima = (residual - col_estimate).max(axis=1)
            return np.stack([row_maxima, (residual - row_maxima[:, None]).max(axis=0)])

        row_margins, col_margins = make_feasible(col_means + variances / stddev)
        temperature, scaling = stddev / 4, np.ones(CELLS)
        kernel = np.exp(
            np.clip(
                (residual - row_margins[:, None] - col_margins) / temperature, -200, 0
            )
        )
        for _ in range(REFINEMENT_STEPS):
            scaling = self.shares[1] / (self.shares[0] / (kernel @ scaling) @ kernel)
        return make_feasible(col_margins - temperature * np.log(scaling))

    def _centred(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the table with its weighted row and column means subtracted, along with the column means."""
        col_means = self.shares[0] @ table
        return (
            table - col_means - ((table - col_means) @ self.shares[1])[:, None],
            col_means,
        )


def _gather_by_cell(tables: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Look up each column of `cells` in the corresponding row of `tables`."""
    return tables.ravel().take(cells + CELLS * np.arange(len(tables)))

"""The network shared by all users and products, which maps a pair of embeddings to a logit."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import pairwise

import numpy as np

from shelfrank.functions.arrays import aligned_copy, sigmoid
from shelfrank.models.architecture import Architecture
from shelfrank.models.dense import DenseStack
from shelfrank.models.envelope import Envelope, fit_envelope
from shelfrank.operators.search.scorers import (
    PREFILTER_EPSILON,
    DotProduct,
    Scorer,
    PrefilterFunction,
)

BATCH_NORM_EPSILON = 1e-5
# Number of products whose hidden activations fit in a core's cache while one user is scored against them.
CACHED_PRODUCTS = 384
# Products per matrix multiplication panel, small enough for BLAS to multiply without copying the panel first.
PRODUCTS_PER_PANEL = 24


class Network(Scorer):
    """Shared parameters, flattened into `values`: global bias, element-wise product weights and dense stack."""

    def __init__(
        self, shape: Architecture, values: np.ndarray, envelope: Envelope | None = None
    ) -> None:
        super().__init__(shape.width, logistic=True)
        self.shape = shape
        self.values = values
        self.envelope = envelope
        self.offset, self.product_weights, stack_values = np.split(
            values, [1, 1 + shape.dim]
        )
        self.stack = DenseStack(shape.stack_sizes, stack_values)
        self.product = shape.columns[shape.product_column]
        self.deep = shape.columns.get(shape.deep_column)

    @classmethod
    def from_layers(cls, shape: Architecture, layers: Mapping[str, dict]) -> Network:
        """Build a network from stored layer rows, folding batch normalisation into the preceding layer."""
        product_weights = np.ones(shape.dim)
        stack_params = []
        for name in shape.stack_layers:
            layer = layers[name]
            weights = np.reshape(layer["weights"], (layer["n_out"], layer["n_in"])).T
            bias = np.array(layer["bias"])
            if batch_norm := layer["batch_norm"]:
                scale = batch_norm["gamma"] / np.sqrt(
                    np.add(batch_norm["running_var"], BATCH_NORM_EPSILON)
                )
                weights = weights * scale
                bias = (bias - batch_norm["running_mean"]) * scale + batch_norm["beta"]
            if shape.weighs_product and name == shape.stack_layers[-1]:
                product_weights = weights[: shape.dim, 0]
                weights = weights[shape.dim :]
            stack_params += [weights.ravel(), bias]
        offset = [0.0] if shape.weighs_product else layers[shape.global_layer]["bias"]
        return cls(shape, np.concatenate([offset, product_weights, *stack_params]))

    def to_layers(self) -> list[tuple]:
        """Convert the network to rows of the layers table."""
        layers = dict(zip(self.shape.stack_layers, self.stack.layers))
        if self.shape.weighs_product:
            weights, bias = self.stack.layers[-1]
            output_weights = np.vstack([self.product_weights[:, None], weights])
            layers[self.shape.stack_layers[-1]] = (output_weights, bias + self.offset)
        else:
            layers[self.shape.global_layer] = (np.empty((0, 1)), self.offset)
        return [
            (
                name,
                len(bias),
                len(weights),
                weights.T.ravel().tolist(),
                bias.tolist(),
                None,
            )
            for name, (weights, bias) in layers.items()
        ]

    def trainable(self) -> np.ndarray:
        """Return a boolean mask of the `values` that are trainable rather than fixed by the architecture."""
        mask = Network(self.shape, np.ones(len(self.values), bool))
        (mask.offset if self.shape.weighs_product else mask.product_weights)[:] = False
        return mask.values

    def raw(self, queries: np.ndarray, products: np.ndarray) -> np.ndarray:
        return self._forward(queries, products, None)[0]

    def differentiate(
        self,
        users: np.ndarray,
        items: np.ndarray,
        positives: np.ndarray,
        counts: np.ndarray,
        rng: np.random.Generator | None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Run a forward and backward pass over pairs of `counts` examples each, with dropout if `rng` is given.

        Returns the logits, the gradients of the log loss with respect to the logits and to `values`, and the
        gradients of each logit with respect to its user and product embeddings.
        """
        logits, activations = self._forward(users, items, rng)
        errors = counts * sigmoid(logits) - positives
        gradient = Network(self.shape, np.zeros_like(self.values))
        gradient.offset += errors.sum()
        embedding_grads = np.zeros((2, *users.shape), users.dtype)
        embedding_grads[:, :, self.product] = (
            np.stack([items, users])[:, :, self.product] * self.product_weights
        )
        if self.shape.weighs_product:
            gradient.product_weights += errors @ (
                users[:, self.product] * items[:, self.product]
            )
        else:
            embedding_grads[:, :, 0] = 1
        if self.deep:
            stack_gradient, input_grads = self.stack.backward(
                activations, errors, self.shape.dropout if rng else 0.0
            )
            gradient.values[-len(stack_gradient) :] = stack_gradient
            embedding_grads[:, :, self.deep] += np.stack(np.hsplit(input_grads, 2))
        return logits, errors, gradient.values, embedding_grads

    def fitted(self, queries: np.ndarray, products: np.ndarray) -> Network:
        samples = [
            rows[np.isfinite(rows).all(axis=1), self.deep]
            for rows in (queries, products)
        ]
        if not (
            self.shape.hidden
            and all(map(len, samples))
            and np.isfinite(self.values).all()
        ):
            return self
        return Network(self.shape, self.values, fit_envelope(self.stack, *samples))

    def screen(self, products: np.ndarray) -> PrefilterFunction:
        """Build a prefilter that runs the stack in float32, with the first layer split into user and product terms.

        A `fitted` network runs the stack only for pairs whose upper bound reaches the user's score threshold.
        """
        shallow_prefilter = DotProduct(1 + self.shape.dim, self.offset.item()).screen(
            self._shallow_part(products, 1)
        )
        (first_weights, first_bias), *later_layers = self.stack.layers
        product_terms = (
            products[:, self.deep] @ first_weights[self.shape.dim :]
        ).astype(np.float32)
        max_abs_term = np.abs(product_terms).max(axis=0, initial=0)
        later_weights = [
            aligned_copy(weights.astype(np.float32)) for weights, _ in later_layers
        ]
        upper_bound_fn = (
            self.envelope.over(products[:, self.deep]) if self.envelope else None
        )

        def run_stack(
            columns: np.ndarray, user_floors: tuple[np.ndarray, ...]
        ) -> np.ndarray:
            panels = np.zeros(
                (math.ceil(len(columns) / PRODUCTS_PER_PANEL), PRODUCTS_PER_PANEL),
                np.intp,
            )
            panels.ravel()[: len(columns)] = columns
            activations = product_terms.take(panels, axis=0)
            for floor, weights in zip(user_floors, later_weights):
                activations = np.maximum(activations, floor, out=activations) @ weights
            return activations.ravel()[: len(columns)]

        def prefilter(
            users: np.ndarray,
            product_indices: np.ndarray | None,
            thresholds: np.ndarray | None = None,
        ) -> tuple[np.ndarray, np.ndarray]:
            # relu(x + s) = max(x, -s) + s, so the product-independent term is propagated only once per user.
            shifts = [
                users[:, self.deep] @ first_weights[: self.shape.dim] + first_bias
            ]
            magnitude = max_abs_term
            for weights, bias in later_layers:
                magnitude = np.maximum(magnitude, np.abs(shifts[-1])) @ np.abs(weights)
                shifts.append(shifts[-1] @ weights + bias)
            floors = [(-shift).astype(np.float32) for shift in shifts[:-1]]

            shallow_logits, error = shallow_prefilter(
                self._shallow_part(users, self.product_weights), product_indices
            )
            error = (
                error
                + magnitude[:, 0] * (sum(self.shape.hidden) + 8) * PREFILTER_EPSILON
            )
            if (
                upper_bound_fn
                and product_indices is None
                and thresholds is not None
                and np.isfinite(thresholds).any()
            ):
                upper_bounds = upper_bound_fn(users[:, self.deep])
                upper_bounds += shallow_logits
                cutoffs = np.nextafter((thresholds - error).astype(np.float32), -np.inf)
                candidates = np.flatnonzero(~(upper_bounds < cutoffs[:, None]))
                rows, columns = np.divmod(candidates, len(products))
                candidate_logits = shallow_logits.take(candidates) + shifts[-1].take(
                    rows
                )
                user_ranges = pairwise(
                    np.searchsorted(rows, np.arange(len(users) + 1)).tolist()
                )
                for (begin, end), user_floors in zip(user_ranges, zip(*floors)):
                    for start in range(begin, end, CACHED_PRODUCTS):
                        chunk = slice(start, min(start + CACHED_PRODUCTS, end))
                        candidate_logits[chunk] += run_stack(
                            columns[chunk], user_floors
                        )
                logits = np.full(upper_bounds.shape, -np.inf)
                logits.put(candidates, candidate_logits)
                return logits, error

            logits = shallow_logits + shifts[-1]
            columns = (
                np.broadcast_to(np.arange(len(products)), logits.shape)
                if product_indices is None
                else product_indices
            )
            for start in range(0, logits.shape[1], CACHED_PRODUCTS):
                chunk = slice(start, start + CACHED_PRODUCTS)
                for user_index, user_floors in enumerate(zip(*floors)):
                    logits[user_index, chunk] += run_stack(
                        columns[user_index, chunk], user_floors
                    )
            return logits, error

        return prefilter

    def _shallow_part(
        self, embeddings: np.ndarray, weights: np.ndarray | int
    ) -> np.ndarray:
        """Return each embedding's bias (0 if absent), followed by its weighted vector for the element-wise product."""
        bias = embeddings[:, 0] if self.shape.bias_column else np.zeros(len(embeddings))
        return np.column_stack([bias, embeddings[:, self.product] * weights])

    def _forward(
        self, users: np.ndarray, items: np.ndarray, rng: np.random.Generator | None
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        logits = (
            users[:, self.product] * items[:, self.product]
        ) @ self.product_weights + self.offset
        if self.shape.bias_column:
            logits += users[:, 0] + items[:, 0]
        if not self.deep:
            return logits, []
        inputs = np.hstack([users[:, self.deep], items[:, self.deep]])
        outputs, activations = self.stack.forward(
            inputs, self.shape.dropout if rng else 0.0, rng
        )
        return logits + outputs, activations

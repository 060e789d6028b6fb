"""Architecture definitions for the three model types.

Each model has one embedding per user and per product, and computes a logit as the sum of three optional components:
biases, a product of two vectors, and a stack of dense layers applied to two vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import accumulate, pairwise


@dataclass(frozen=True)
class Architecture:
    """The embedding columns used by each model component, plus the embedding and hidden layer sizes."""

    name: str
    bias_column: str | None
    product_column: str
    deep_column: str | None = None
    hidden: tuple[int, ...] = ()
    dropout: float = 0.0
    dim: int = 64

    @property
    def columns(self) -> dict[str, slice]:
        """The slice each embedding column occupies in the concatenated embedding vector."""
        names = list(
            filter(
                None,
                dict.fromkeys(
                    [self.bias_column, self.product_column, self.deep_column]
                ),
            )
        )
        offsets = accumulate(
            (1 if name == self.bias_column else self.dim for name in names), initial=0
        )
        return {name: slice(*span) for name, span in zip(names, pairwise(offsets))}

    @property
    def width(self) -> int:
        """The length of the concatenated embedding vector."""
        return max(span.stop for span in self.columns.values())

    @property
    def weighs_product(self) -> bool:
        """Whether the element-wise product is passed through the output layer, as in models without biases."""
        return self.bias_column is None

    @property
    def stack_sizes(self) -> tuple[int, ...]:
        """The layer sizes of the dense stack, from input to output."""
        return (2 * self.dim, *self.hidden, 1) if self.deep_column else ()

    @property
    def stack_layers(self) -> list[str]:
        """The layer names of the dense stack, in order."""
        hidden_names = [
            f"{self.name}.hidden{index + 1}" for index in range(len(self.hidden))
        ]
        return [*hidden_names, f"{self.name}.output"] if self.deep_column else []

    @property
    def global_layer(self) -> str:
        return f"{self.name}.global"

    @property
    def layer_shapes(self) -> dict[str, tuple[int, int]]:
        """The (output size, input size) of each stored layer, keyed by layer name."""
        shapes = dict(
            zip(self.stack_layers, zip(self.stack_sizes[1:], self.stack_sizes))
        )
        if self.weighs_product:
            return shapes | {
                self.stack_layers[-1]: (1, self.dim + self.stack_sizes[-2])
            }
        return shapes | {self.global_layer: (1, 0)}


ARCHITECTURES = {
    "mf": Architecture("mf", "mf_bias", "mf_vec"),
    "ncf": Architecture(
        "ncf", None, "ncf_gmf_vec", "ncf_mlp_vec", hidden=(128, 64, 32), dropout=0.2
    ),
    "deepfm": Architecture(
        "deepfm",
        "deepfm_bias",
        "deepfm_vec",
        "deepfm_vec",
        hidden=(128, 64),
        dropout=0.3,
    ),
}
DEFAULT_MODEL = "ncf"


def get_architecture(name: str) -> Architecture:
    """Return the default architecture for a model type."""
    if name not in ARCHITECTURES:
        raise ValueError(
            f"Unknown model {name!r}; choose from {', '.join(ARCHITECTURES)}"
        )
    return ARCHITECTURES[name]

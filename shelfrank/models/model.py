"""A model stored as three tables: user embeddings, product embeddings and shared layers."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.models.architecture import Architecture, get_architecture
from shelfrank.models.network import Network
from shelfrank.operators.catalog import distinct_ids
from shelfrank.operators.search import DotProduct, Scorer
from shelfrank.runtime import collect_bounded
from shelfrank.sources.files import require_path

# Service ids are optional: a model trained only on reviews has just the natural keys.
USER_KEYS = ("user_id", "reviewer_id")
ITEM_KEYS = ("item_id", "asin")
LAYER_COLUMNS = ("layer_name", "n_out", "n_in", "weights", "bias", "batch_norm")
MAX_LAYERS = 64
# Weights rarely repeat, so dictionary encoding would only slow down writes.
WEIGHT_WRITE_OPTIONS = {"parquet.enable.dictionary": "false"}


@dataclass(frozen=True)
class Model:
    """Embedding and layer tables. Embeddings scale with the data and stay distributed; only layers are collected."""

    users: DataFrame
    items: DataFrame
    layers: DataFrame
    network: Network

    @property
    def shape(self) -> Architecture:
        return self.network.shape

    @property
    def scorer(self) -> Scorer:
        """Return the scorer for search. Models without dense layers use a dot product, which has score bounds."""
        if self.shape.deep_column:
            return self.network
        return DotProduct(self.shape.width, self.network.offset.item(), logistic=True)

    def user_vectors(self) -> DataFrame:
        """Return each user's keys and concatenated embedding as `vector`."""
        return self.users.select(
            *_existing_columns(USER_KEYS, self.users), self._vector()
        )

    def item_vectors(self) -> DataFrame:
        """Return each product's keys and concatenated embedding as `vector`."""
        return self.items.select(
            *_existing_columns(ITEM_KEYS, self.items), self._vector()
        )

    def for_users(self, keys: DataFrame) -> Model:
        """Return the model filtered to the users whose key is among the distinct `keys`."""
        return replace(self, users=self.users.join(keys, keys.columns, "left_semi"))

    def with_service_ids(self, users: DataFrame, items: DataFrame) -> Model:
        """Return the model with `user_id` and `item_id` joined in. Keys without an id cannot be served."""
        if "user_id" in self.users.columns:
            return self
        return replace(
            self,
            users=users.join(self.users, "reviewer_id"),
            items=items.join(self.items, "asin"),
        )

    def covering(self, reviews: DataFrame) -> Model:
        """Return the model with a `blank_embedding` added for each user and product in `reviews` that has none."""

        def fill_missing(vectors: DataFrame, key: str) -> DataFrame:
            joined = vectors.join(distinct_ids(reviews, key), key, "full")
            filled = joined.withColumn(
                "vector", F.coalesce("vector", self.blank_embedding())
            )
            return filled.select(
                *vectors.drop("vector").columns,
                *embedding_columns(self.shape, "vector"),
            )

        users = fill_missing(self.user_vectors(), "reviewer_id")
        items = fill_missing(self.item_vectors(), "asin")
        return replace(self, users=users, items=items)

    def blank_embedding(self) -> Column:
        """Return the zero vector, the default for unseen keys because training shrinks embeddings towards zero."""
        return F.array_repeat(F.lit(0).cast("float"), self.shape.width)

    def _vector(self) -> Column:
        parts = [
            F.array(name) if name == self.shape.bias_column else name
            for name in self.shape.columns
        ]
        return F.concat(*parts).alias("vector")


def embedding_columns(shape: Architecture, vector_column: str) -> list[Column]:
    """Split a concatenated embedding back into the model's columns."""
    return [
        (
            F.col(vector_column)[0]
            if name == shape.bias_column
            else F.slice(vector_column, span.start + 1, shape.dim)
        ).alias(name)
        for name, span in shape.columns.items()
    ]


def select_model(
    shape: Architecture, users: DataFrame, items: DataFrame, layers: DataFrame
) -> Model:
    """Select one model's columns and layers from tables that may hold several models, and validate the layers."""
    model_layers = layers.filter(
        F.col("layer_name").startswith(f"{shape.name}.")
    ).select(*LAYER_COLUMNS)
    rows = collect_bounded(
        model_layers, MAX_LAYERS, "the layers of a model"
    ).to_pylist()
    layers_by_name = {row["layer_name"]: row for row in rows}
    _validate_layers(shape, layers_by_name)
    return Model(
        users.select(*_existing_columns(USER_KEYS, users), *shape.columns),
        items.select(*_existing_columns(ITEM_KEYS, items), *shape.columns),
        model_layers,
        Network.from_layers(shape, layers_by_name),
    )


def save_model(model: Model, models_dir: str) -> None:
    """Write a checkpoint under the model's name. All parts are written in one commit, so none can be stale."""
    parts = {
        "users": model.users,
        "items": model.items,
        "layers": model.layers.coalesce(1),
    }
    tagged = [df.withColumn("part", F.lit(part)) for part, df in parts.items()]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )
    writer = combined.write.options(
        partitionOverwriteMode="static", **WEIGHT_WRITE_OPTIONS
    ).partitionBy("part")
    writer.parquet(f"{models_dir}/{model.shape.name}", mode="overwrite")


def load_model(spark: SparkSession, models_dir: str, name: str) -> Model:
    """Read a checkpoint, inferring its vector and layer sizes and validating that they are consistent."""
    default_shape = get_architecture(name)
    path = f"{models_dir}/{name}"
    require_path(
        spark, f"{path}/_SUCCESS", f"finished checkpoint of the model {name!r}"
    )
    checkpoint = spark.read.parquet(path)

    lengths = [
        F.array_size(column)
        for column in default_shape.columns
        if column != default_shape.bias_column
    ]
    hidden = F.when(
        F.col("layer_name").contains(".hidden"), F.struct("layer_name", "n_out")
    )
    sizes = checkpoint.agg(
        F.array(
            *[agg_fn(length) for length in lengths for agg_fn in (F.min, F.max)]
        ).alias("lengths"),
        F.sort_array(F.collect_list(hidden))["n_out"].alias("hidden"),
    ).first()
    dims = set(sizes.lengths) - {None} or {default_shape.dim}
    if len(dims) > 1:
        raise ValueError(
            f"The vectors in {path} differ in shape: found lengths {sorted(dims)}"
        )
    shape = replace(default_shape, dim=dims.pop(), hidden=tuple(sizes.hidden))
    return select_model(
        shape,
        *[
            checkpoint.filter(F.col("part") == part)
            for part in ("users", "items", "layers")
        ],
    )


def model_size(model: Model) -> DataFrame:
    """Return one row with the user, product and trainable parameter counts, and the parameters' L1 norm."""
    return _trainable_values(model).agg(
        F.lit(model.shape.name).alias("model"),
        F.count_if(F.col("part") == "users").alias("num_users"),
        F.count_if(F.col("part") == "items").alias("num_items"),
        F.sum(F.size("vector")).alias("parameter_count"),
        F.sum(F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.abs(x))).alias(
            "abs_sum"
        ),
    )


def sum_squared_weights(model: Model) -> float:
    """Return the squared L2 norm of all trainable parameters, which weight decay penalises."""
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return _trainable_values(model).agg(F.sum(squared_norm)).first()[0]


def _trainable_values(model: Model) -> DataFrame:
    batch_norm = F.col("batch_norm")
    layer_values = F.flatten(
        F.array_compact(
            F.array("weights", "bias", batch_norm["gamma"], batch_norm["beta"])
        )
    )
    return (
        model.user_vectors()
        .select(F.lit("users").alias("part"), "vector")
        .union(model.item_vectors().select(F.lit("items"), "vector"))
        .union(model.layers.select(F.lit("layers"), layer_values))
    )


def _validate_layers(shape: Architecture, layers: dict[str, dict]) -> None:
    for name, (n_out, n_in) in shape.layer_shapes.items():
        if name not in layers:
            raise LookupError(
                f"The model {shape.name!r} is missing: found no layer {name}"
            )
        layer = layers[name]
        per_output_params = [layer["bias"], *(layer["batch_norm"] or {}).values()]
        actual_sizes = (
            layer["n_out"],
            layer["n_in"],
            len(layer["weights"]),
            *set(map(len, per_output_params)),
        )
        if actual_sizes != (n_out, n_in, n_out * n_in, n_out):
            raise ValueError(f"Layer {name} does not have the shape {n_out}x{n_in}")


def _existing_columns(columns: tuple[str, ...], df: DataFrame) -> list[str]:
    return [column for column in columns if column in df.columns]

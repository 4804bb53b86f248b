"""Fitted churn models, stored as plain data in registry rows and able to score any feature table."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.schemas import CATEGORY_PREFIXES, FEATURES

MODEL_TYPES = BOOSTED_TREES, RANDOM_FOREST, LOGISTIC_REGRESSION = (
    "boosted_trees",
    "random_forest",
    "logistic_regression",
)

TERM_TYPE = pa.struct(
    {
        "feature": pa.string(),
        "center": pa.float64(),
        "spread": pa.float64(),
        "weight": pa.float64(),
    }
)
NODE_TYPE = pa.struct(
    {
        "tree": pa.int32(),
        "node": pa.int32(),
        "feature": pa.string(),
        "threshold": pa.float64(),
        "probability": pa.float64(),
    }
)


class NoModelError(LookupError):
    """Raised when the registry has no model to score with."""


@dataclass(frozen=True)
class ChurnModel:
    """A logistic regression with its coefficients and scaling in `terms`, or a tree ensemble stored in `nodes`.

    Each tree is rooted at node 1. Node n branches to 2n if the value is at most the threshold, otherwise to
    2n + 1. A random forest averages the leaf probabilities, and boosted trees multiply the leaf odds.

    An input is a feature or a learned category indicator such as `industry=Retail`, which is 1 on an exact match.
    """

    model_type: str
    features: tuple[str, ...]
    intercept: float = 0.0
    terms: pa.StructArray = field(
        default_factory=lambda: pa.array([], TERM_TYPE), repr=False
    )
    nodes: pa.StructArray = field(
        default_factory=lambda: pa.array([], NODE_TYPE), repr=False
    )
    version: int | None = None

    @classmethod
    def load_all(cls, registry: DataFrame) -> list["ChurnModel"]:
        """Load one model from each of the given registry rows."""
        table = registry.toArrow()
        return [
            cls(
                table["model_type"][row].as_py(),
                tuple(table["features"][row].as_py()),
                table["intercept"][row].as_py(),
                table["terms"][row].values,
                table["nodes"][row].values,
                table["model_version"][row].as_py(),
            )
            for row in range(len(table))
        ]

    @classmethod
    def newest(cls, registry: DataFrame) -> "ChurnModel":
        """Load the highest model version. In an unfiltered registry, this is the serving model."""
        for model in cls.load_all(registry.orderBy(F.desc("model_version")).limit(1)):
            return model
        raise NoModelError(
            "No model is registered. Train and register one before scoring."
        )

    def as_registry_row(self, spark: SparkSession, run_id: str) -> DataFrame:
        row = {
            "model_version": pa.array([self.version], pa.int64()),
            "run_id": [run_id],
            "model_type": [self.model_type],
            "features": pa.array([self.features], pa.list_(pa.string())),
            "intercept": pa.array([self.intercept], pa.float64()),
            "terms": pa.ListArray.from_arrays([0, len(self.terms)], self.terms),
            "nodes": pa.ListArray.from_arrays([0, len(self.nodes)], self.nodes),
        }
        return spark.createDataFrame(pa.table(row))

    @property
    def vocabularies(self) -> dict[str, list[str]]:
        """The category values that the model has indicators for, keyed by account column."""
        indicators = [
            name.split("=", 1) for name in self.features if is_category_indicator(name)
        ]
        return {
            column: [value for source_col, value in indicators if source_col == column]
            for column in dict(indicators)
        }

    def inputs(self, columns: Collection[str]) -> Column:
        """Build the input array, in the model's feature order, for a DataFrame with the given columns."""
        return input_values(self.features, columns)

    def probability(self, columns: Collection[str]) -> Column:
        """Build the churn probability expression for a DataFrame with the given columns."""
        if self.model_type == LOGISTIC_REGRESSION:
            formula = "{weight!r}D * ({value} - {center!r}D) / {spread!r}D"
            terms = [
                formula.format(value=_feature_sql(term["feature"], columns), **term)
                for term in self.terms.to_pylist()
            ]
            return F.expr(
                f"1 / (1 + exp(-({' + '.join([f'{self.intercept!r}D', *terms])})))"
            )
        if self.model_type not in MODEL_TYPES:
            raise ValueError(f"Cannot score with a model of type {self.model_type!r}.")
        return F.arrow_udf(_TreeEnsemble(self).probabilities, "double")(
            self.inputs(columns)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add `model_version` and the unrounded `probability`. Requires no shuffle and supports streaming DataFrames."""
        return df.withColumns(
            {
                "model_version": F.lit(self.version).cast("bigint"),
                "probability": self.probability(df.columns),
            }
        )


def is_category_indicator(name: str) -> bool:
    return name.startswith(tuple(f"{column}=" for column in CATEGORY_PREFIXES))


def input_values(inputs: Sequence[str], columns: Collection[str]) -> Column:
    return F.expr(
        f"CAST(array({', '.join(_feature_sql(name, columns) for name in inputs)}) AS array<double>)"
    )


def _feature_sql(feature: str, columns: Collection[str]) -> str:
    """Return the SQL for a model input. Retired, missing or null features are 0, and unrelated columns are never read."""
    column, _, category = feature.partition("=")
    if is_category_indicator(feature) and column in columns:
        return f"double({column} <=> string(X'{category.encode().hex()}'))"
    return (
        f"coalesce(double({feature}), 0D)"
        if feature in FEATURES and feature in columns
        else "0D"
    )


class _TreeEnsemble:
    """Vectorized scorer that stores nodes in flat arrays, so a block of rows traverses all trees level by level.

    As a column expression, 300 trees would take seconds to compile and be too large for the JIT.
    """

    BLOCK_ROWS = 128

    def __init__(self, model: ChurnModel):
        tree, node, feature, threshold, probability = model.nodes.flatten()
        global_ids = (np.int64(tree.to_numpy()) << 33) + node.to_numpy()
        order = np.argsort(global_ids)
        global_ids = global_ids[order]
        node_ids = node.to_numpy()[order]
        is_leaf = feature.is_null().to_numpy(zero_copy_only=False)[order]
        feature_to_index = {
            name: index for index, name in enumerate(model.features)
        } | {None: 0}

        self.boosted = model.model_type == BOOSTED_TREES
        self.width = len(model.features)
        self.depth = int(node_ids.max()).bit_length() - 1
        self.roots = np.flatnonzero(node_ids == 1)
        self.feature = np.array(
            [feature_to_index[name] for name in feature.to_pylist()]
        )[order]
        # A leaf points to itself. An internal node's right child is stored immediately after its left child.
        self.left = np.where(
            is_leaf,
            np.arange(len(global_ids)),
            np.searchsorted(global_ids, global_ids + node_ids),
        )
        self.threshold = np.where(
            is_leaf, np.inf, threshold.fill_null(0.0).to_numpy()[order]
        )
        leaf_probs = probability.fill_null(0.5).to_numpy()[order]
        self.value = (
            np.log(leaf_probs) - np.log1p(-leaf_probs) if self.boosted else leaf_probs
        )

    def probabilities(self, inputs: pa.Array) -> pa.Array:
        rows = inputs.flatten().to_numpy().reshape(len(inputs), self.width)
        blocks = (
            rows[start : start + self.BLOCK_ROWS]
            for start in range(0, len(rows), self.BLOCK_ROWS)
        )
        leaf_sums = np.concatenate([self._sum_of_leaves(block) for block in blocks])
        return pa.array(
            1 / (1 + np.exp(-leaf_sums))
            if self.boosted
            else leaf_sums / len(self.roots)
        )

    def _sum_of_leaves(self, rows: np.ndarray) -> np.ndarray:
        row_offsets = np.arange(len(rows))[:, None] * self.width
        nodes = np.tile(self.roots, (len(rows), 1))
        for _ in range(self.depth):
            nodes = self.left.take(nodes) + (
                rows.take(row_offsets + self.feature.take(nodes))
                > self.threshold.take(nodes)
            )
        return self.value.take(nodes).sum(axis=1)

"""The logistic regression distress model, stored as a small table and applied with SQL expressions."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby, islice

from pyspark.sql import DataFrame, Row, SparkSession

from brinkwatch.functions.sql import literal
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import MODEL

# Added to the scale in the denominator when converting a standardized weight to a raw-feature coefficient.
SCALE_EPSILON = 1e-12

# Maximum number of models held in memory and inlined into a single query plan.
MODELS_PER_BATCH = 100


def standardized(feature: str, mean: float, scale: float) -> str:
    """Return the feature's z-score expression from its training mean and scale. Nulls are filled with 0 first."""
    return f"((coalesce({feature}, 0) - {literal(mean)}) / {literal(scale)})"


@dataclass(frozen=True)
class Model:
    """Weights on standardized features, with the means and scales used for standardization."""

    means: Mapping[str, float]
    scales: Mapping[str, float]
    weights: Mapping[str, float]
    intercept: float

    @classmethod
    def from_rows(cls, rows: Iterable[Row]) -> "Model":
        """Build a model from the rows of a model table."""
        rows = sorted(rows, key=lambda row: row.feature_pos)
        return cls(
            means={row.feature: row.feature_mean for row in rows},
            scales={row.feature: row.feature_scale for row in rows},
            weights={row.feature: row.weight for row in rows},
            intercept=rows[0].intercept,
        )

    def to_rows(self) -> list[tuple]:
        """Return one row per feature, in the column order of the ``MODEL`` schema."""
        return [
            (
                feature,
                position,
                self.means[feature],
                self.scales[feature],
                weight,
                self.intercept,
            )
            for position, (feature, weight) in enumerate(self.weights.items())
        ]

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Convert the model to a DataFrame for storage."""
        return create_local_dataframe(spark, self.to_rows(), MODEL)

    def score(self) -> str:
        """Return the SQL expression for a row's probability of distress."""
        terms = (
            f"{literal(weight)} * {standardized(feature, self.means[feature], self.scales[feature])}"
            for feature, weight in self.weights.items()
        )
        return f"(1 / (1 + exp(-({' + '.join([literal(self.intercept), *terms])}))))"

    def contribution(self, feature: str) -> str:
        """Return the SQL expression for the raw feature times its coefficient, or 0 if it is null or not in the model.

        Contributions are not centered: their sum differs from the log-odds by a constant offset.
        """
        if feature not in self.weights:
            return "0D"
        scale = self.scales[feature] + SCALE_EPSILON
        # A null feature with a negative weight yields -0.0; adding zero normalizes it to 0.0.
        return f"(coalesce({feature}, 0) * {literal(self.weights[feature])} / {literal(scale)} + 0D)"


def iter_model_batches(
    models_df: DataFrame, size: int = MODELS_PER_BATCH
) -> Iterator[dict[str, Model]]:
    """Yield all models in batches of up to ``size``, keyed by the ``model_name`` column."""
    rows_by_name = groupby(
        models_df.orderBy("model_name").toLocalIterator(), lambda row: row.model_name
    )
    while batch := {
        name: Model.from_rows(rows) for name, rows in islice(rows_by_name, size)
    }:
        yield batch


def load_model(models_df: DataFrame, name: str) -> Model:
    """Load the named model from a table with one row per model and feature."""
    if not (rows := models_df.where(f"model_name = {literal(name)}").collect()):
        raise LookupError(f"No stored model is named {name!r}")
    return Model.from_rows(rows)

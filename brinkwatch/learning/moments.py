"""Summary statistics needed for model training: counts, means and scales."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from brinkwatch.functions.sql import exprs, literal
from brinkwatch.learning.model import standardized
from brinkwatch.schemas import FEATURES

CONSTANT_FEATURE_THRESHOLD = 1e-12


class UntrainableError(ValueError):
    """Raised when the training set is empty or contains only one class."""


class NotConvergedError(ArithmeticError):
    """Raised when the optimizer stops before converging."""


@dataclass(frozen=True)
class Moments:
    """Row count, class balance, feature means and population standard deviations of a training set."""

    n_rows: int
    n_distress: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]

    @classmethod
    def from_row(cls, row: Row, features: Sequence[str] = FEATURES) -> "Moments":
        """Build an instance from one row of ``moments_by`` output."""
        return cls(
            row.n_rows,
            row.n_distress,
            dict(zip(features, row.means)),
            dict(zip(features, row.deviations)),
        )

    @property
    def varying(self) -> list[str]:
        """The non-constant features."""
        return [
            feature
            for feature, stddev in self.deviations.items()
            if stddev >= CONSTANT_FEATURE_THRESHOLD
        ]

    @property
    def scales(self) -> dict[str, float]:
        """The standard deviation of each feature, or 1 for a constant feature."""
        return {
            feature: stddev if stddev >= CONSTANT_FEATURE_THRESHOLD else 1.0
            for feature, stddev in self.deviations.items()
        }

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit a model."""
        return 0 < self.n_distress < self.n_rows

    @property
    def class_weights(self) -> tuple[float, float]:
        """The balanced (non-distress, distress) weights, which give each class half of the total weight."""
        n_negative = self.n_rows - self.n_distress
        n_positive = self.n_distress
        return self.n_rows / (2 * max(n_negative, 1)), self.n_rows / (
            2 * max(n_positive, 1)
        )

    def class_weight(self) -> str:
        """Return the SQL expression for a row's class weight."""
        negative_weight, positive_weight = self.class_weights
        return (
            f"IF(distress = 1, {literal(positive_weight)}, {literal(negative_weight)})"
        )

    def standardized(self, feature: str) -> str:
        """Return the SQL expression for the standardized feature."""
        return standardized(feature, self.means[feature], self.scales[feature])

    def require_both_classes(self) -> "Moments":
        """Return ``self``, or raise ``UntrainableError`` if the training set is empty or has only one class."""
        if not self.n_rows:
            raise UntrainableError("There are no training rows")
        if not self.has_both_classes:
            label = int(self.n_distress > 0)
            raise UntrainableError(
                f"All {self.n_rows} training rows are of one class (distress = {label})"
            )
        return self


def moments_by(
    df: DataFrame, group_cols: Sequence[str], features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute one row of moments per group in a single aggregation."""
    means = ", ".join(f"coalesce(avg({feature}), 0D)" for feature in features)
    stddevs = ", ".join(f"coalesce(stddev_pop({feature}), 0D)" for feature in features)
    return df.groupBy(*group_cols).agg(
        *exprs(
            "count(*) AS n_rows",
            "count_if(distress = 1) AS n_distress",
            f"array({means}) AS means",
            f"array({stddevs}) AS deviations",
        )
    )


def training_moments(
    train_df: DataFrame, features: Sequence[str] = FEATURES
) -> Moments:
    """Compute the moments of the entire training set."""
    return Moments.from_row(moments_by(train_df, [], features).first(), features)


def find_all_null_features(
    labeled_df: DataFrame, features: Sequence[str] = FEATURES
) -> list[str]:
    """Return the features that are null in every row, the usual cause of an empty training set."""
    non_null_counts = labeled_df.selectExpr(
        *(f"count({feature})" for feature in features)
    ).first()
    return [feature for feature, count in zip(features, non_null_counts) if not count]

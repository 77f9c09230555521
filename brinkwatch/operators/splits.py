"""Time-based train/test splits of labelled rows."""

from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import DataFrame

from brinkwatch.functions.sql import literal
from brinkwatch.operators.ranking import number_rows
from brinkwatch.runtime import checkpointed
from brinkwatch.schemas import FEATURES
from brinkwatch.settings import DEFAULTS


@dataclass(frozen=True)
class Split:
    """Checkpointed rows with ``row_pos`` and ``split`` columns, plus the train and test row counts."""

    rows: DataFrame
    n_train: int
    n_test: int

    @property
    def train(self) -> DataFrame:
        """The training set: the earliest ``n_train`` rows."""
        return self.rows.where(f"row_pos <= {self.n_train}")

    @property
    def test(self) -> DataFrame:
        """The test set: all rows after the training set."""
        return self.rows.where(f"row_pos > {self.n_train}")


def compute_split_index(n_rows: int, train_share: float) -> int:
    """Return ``floor(train_share * n_rows)`` without floating-point error."""
    return int(Fraction(str(train_share)) * n_rows)


def is_complete(features: Sequence[str] = FEATURES) -> str:
    """Return a SQL predicate that checks that all features and the label are non-null."""
    return (
        "("
        + " AND ".join(f"{column} IS NOT NULL" for column in [*features, "distress"])
        + ")"
    )


def chronological_split(
    labeled: DataFrame,
    train_share: float = DEFAULTS.train_share,
    features: Sequence[str] = FEATURES,
) -> Split:
    """Order complete rows by date and ticker and split exactly at ``train_share``. A date may span both sets."""
    complete_rows = labeled.where(is_complete(features)).selectExpr(
        "date", "ticker", "distress", *features
    )
    rows, n_rows = number_rows(complete_rows, ["date", "ticker"], "row_pos")
    n_train = compute_split_index(n_rows, train_share)
    return Split(
        rows.selectExpr("*", f"IF(row_pos <= {n_train}, 'train', 'test') AS split"),
        n_train,
        n_rows - n_train,
    )


def embargoed_split(
    labeled: DataFrame, train_share: float = DEFAULTS.train_share
) -> DataFrame:
    """Split complete rows with a known outcome on a date boundary, without leaking test prices into training labels.

    Earlier rows whose ``label_date`` falls in the test period are marked ``embargo``. The boundary is computed on the
    driver from per-date row counts, whose size is bounded by the number of calendar dates.
    """
    eligible_rows = labeled.where(f"{is_complete()} AND fwd_ret_30d IS NOT NULL")
    rows = checkpointed(
        eligible_rows.selectExpr("date", "ticker", "distress", "label_date")
    )
    date_counts = sorted(rows.groupBy("date").count().collect())
    if not date_counts:
        return rows.selectExpr("*", "'train' AS split")
    cum_counts = list(accumulate(n_rows for _, n_rows in date_counts))
    boundary = literal(
        date_counts[
            bisect_right(cum_counts, compute_split_index(cum_counts[-1], train_share))
        ].date
    )
    split = f"CASE WHEN date >= {boundary} THEN 'test' WHEN label_date >= {boundary} THEN 'embargo' ELSE 'train' END"
    return rows.selectExpr("*", f"{split} AS split")

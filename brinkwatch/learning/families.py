"""Batched training of many logistic regression models in shared passes over the data.

MLlib fits one model at a time and needs dozens of passes for each. With ten features, a model's gradient and Hessian
reduce to a few sums, so one distributed aggregation covers all folds, countries or penalties, and Newton's method
converges in fewer than ten passes. Rows are never shuffled by group: each task computes sums for its own partition.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from brinkwatch.learning.logistic import MAX_ITERATIONS
from brinkwatch.learning.model import Model
from brinkwatch.learning.moments import (
    Moments,
    NotConvergedError,
    UntrainableError,
    moments_by,
)
from brinkwatch.runtime import checkpointed
from brinkwatch.schemas import FEATURES

# Maximum number of groups trained together. Bounds the data sent to and returned by each task.
GROUPS_PER_BATCH = 1000

# Newton's method converges quadratically, so a final step this small ends within about 1e-7 of the optimum.
_STEP_TOLERANCE = 3e-4


@dataclass(frozen=True)
class Variant:
    """Model configuration: the features to use and the inverse regularization strength ``c``."""

    features: tuple[str, ...] = FEATURES
    c: float = 1.0


DEFAULT_VARIANT = Variant()


class _OptimizerState:
    """Newton solver state for one model. Coefficient 0 is the intercept, followed by the non-constant features."""

    def __init__(self, group_no: int, moments: Moments, variant: Variant) -> None:
        self.group_no = group_no
        self.moments = moments
        self.variant = variant
        self.used = [
            feature for feature in variant.features if feature in moments.varying
        ]
        self.trial = self.best = np.zeros(len(self.used) + 1)
        self.best_objective = np.inf
        self.converged = False

    def sums(self, feature_matrix: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return the loss, gradient and Hessian at the trial coefficients as one vector, additive across batches."""
        means = [self.moments.means[feature] for feature in self.used]
        scales = [self.moments.deviations[feature] for feature in self.used]
        feature_indices = [FEATURES.index(feature) for feature in self.used]
        design_matrix = np.column_stack(
            [
                np.ones(len(labels)),
                (feature_matrix[:, feature_indices] - means) / scales,
            ]
        )
        sample_weights = np.take(self.moments.class_weights, labels)
        log_odds = design_matrix @ self.trial
        softplus = np.logaddexp(0, log_odds)
        scores = np.exp(log_odds - softplus)
        loss = sample_weights @ (softplus - labels * log_odds)
        gradient = (sample_weights * (scores - labels)) @ design_matrix
        hessian = (
            design_matrix.T * (sample_weights * scores * (1 - scores))
        ) @ design_matrix
        return np.concatenate([[loss], gradient, hessian.ravel()])

    def advance(self, totals: np.ndarray) -> None:
        """Take a Newton step from the trial coefficients, or halve the previous step if the objective increased."""
        size = len(self.trial)
        l2_mask = np.minimum(np.arange(size), 1)
        loss, gradient, hessian = np.split(self.variant.c * totals, [1, size + 1])
        objective = loss[0] + l2_mask @ self.trial**2 / 2
        if objective > self.best_objective * (1 + 1e-12):
            self.trial = (self.trial + self.best) / 2
            return
        step = np.linalg.solve(
            hessian.reshape(size, size) + np.diag(l2_mask),
            gradient + l2_mask * self.trial,
        )
        self.best, self.best_objective, self.trial = (
            self.trial,
            objective,
            self.trial - step,
        )
        self.converged = np.abs(step).max() < _STEP_TOLERANCE

    def model(self) -> Model:
        """Build a model from the best coefficients found so far."""
        intercept, *coefficients = (
            self.trial if self.converged else self.best
        ).tolist()
        weights = dict.fromkeys(self.variant.features, 0.0) | dict(
            zip(self.used, coefficients)
        )
        return Model(self.moments.means, self.moments.scales, weights, intercept)


def _compute_partial_sums(
    searches: Sequence[_OptimizerState], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    indices_by_group = defaultdict(list)
    for state_idx, state in enumerate(searches):
        indices_by_group[state.group_no].append(state_idx)
    totals = defaultdict(float)
    for batch in batches:
        group_nos, labels, *features = (column.to_numpy() for column in batch.columns)
        feature_matrix = np.column_stack(features)
        for group_no in np.unique(group_nos):
            group_mask = group_nos == group_no
            for state_idx in indices_by_group[group_no]:
                totals[state_idx] += searches[state_idx].sums(
                    feature_matrix[group_mask], labels[group_mask]
                )
    if totals:
        yield pa.record_batch(
            {"search_no": list(totals), "sums": list(totals.values())}
        )


def _optimize(
    df: DataFrame, searches: Sequence[_OptimizerState], max_passes: int
) -> None:
    for _ in range(max_passes):
        searches = [state for state in searches if not state.converged]
        if not searches:
            return
        partials_df = df.mapInArrow(
            partial(_compute_partial_sums, searches),
            "search_no bigint, sums array<double>",
        )
        sums_df = (
            partials_df.selectExpr("search_no", "posexplode(sums)")
            .groupBy("search_no", "pos")
            .sum("col")
        )
        totals = defaultdict(list)
        for state_idx, _, total in sorted(sums_df.collect()):
            totals[state_idx].append(total)
        for state_idx, state in enumerate(searches):
            state.advance(np.array(totals[state_idx]))
    if not all(state.converged for state in searches):
        raise NotConvergedError(
            f"Some models had not converged after {max_passes} passes"
        )


def fit_in_memory(
    values: np.ndarray, labels: np.ndarray, max_passes: int = MAX_ITERATIONS
) -> Model:
    """Fit the default variant on a group that contains both classes and fits in a single task's memory."""
    # Subtract the first row so that a constant feature has a standard deviation of exactly 0.
    means = dict(zip(FEATURES, values.mean(axis=0)))
    stddevs = dict(zip(FEATURES, (values - values[0]).std(axis=0)))
    state = _OptimizerState(
        0, Moments(len(labels), int(labels.sum()), means, stddevs), DEFAULT_VARIANT
    )
    for _ in range(max_passes):
        state.advance(state.sums(values, labels))
        if state.converged:
            return state.model()
    raise NotConvergedError(f"A model had not converged after {max_passes} passes")


@dataclass(frozen=True)
class GroupFit:
    """A group's training moments and fitted model per variant. ``models`` is empty for a single-class group."""

    group: Hashable
    moments: Moments
    models: Mapping[Variant, Model]


def fit_groups(
    train_df: DataFrame,
    group_col: str,
    variants: Sequence[Variant] = (DEFAULT_VARIANT,),
    max_passes: int = MAX_ITERATIONS,
    groups_per_wave: int = GROUPS_PER_BATCH,
) -> Iterator[GroupFit]:
    """Fit every variant for each value of ``group_col``, using per-group moments and class weights.

    ``train_df`` must contain only complete rows. It is read more than once, so checkpoint or materialize it first.
    """
    moments_iter = moments_by(train_df, [group_col]).toLocalIterator()
    while batch := {
        row[group_col]: Moments.from_row(row)
        for row in islice(moments_iter, groups_per_wave)
    }:
        states_by_group = {
            group_key: [
                _OptimizerState(group_no, moments, variant)
                for variant in variants
                if moments.has_both_classes
            ]
            for group_no, (group_key, moments) in enumerate(batch.items())
        }
        indexed_df = train_df.withColumn(
            "group_no", F.array_position(F.lit(list(batch)), F.col(group_col)) - 1
        )
        input_df = indexed_df.where("group_no >= 0").selectExpr(
            "group_no", "distress", *FEATURES
        )
        _optimize(
            checkpointed(input_df), list(chain(*states_by_group.values())), max_passes
        )
        for group_key, moments in batch.items():
            yield GroupFit(
                group_key,
                moments,
                {state.variant: state.model() for state in states_by_group[group_key]},
            )


def fit_variants(
    train_df: DataFrame, variants: Sequence[Variant]
) -> Mapping[Variant, Model]:
    """Fit every variant on the same training set, which must contain both classes."""
    fits = list(
        fit_groups(train_df.selectExpr("*", "0 AS everything"), "everything", variants)
    )
    if not fits:
        raise UntrainableError("There are no training rows")
    fits[0].moments.require_both_classes()
    return fits[0].models

"""Check that jobs on empty landing tables return empty or fixed-size results, or raise UntrainableError."""

import pytest

from brinkwatch.cli import jobs
from brinkwatch.learning.moments import UntrainableError

JOBS = jobs()
FIXED_SIZES = {
    "feature_correlations": 55,
    "holdout_metrics": 1,
    "holdout_threshold_sweep": 101,
    "ingest_all_sources": 3,
    "rank_coefficients": 20,
}
NEED_TRAINING_ROWS = {
    "fit_logistic",
    "nonlinear_challenger",
    "retrain_and_promote",
    "run_all_stages",
    "source_ablation",
    "train_and_score",
    "train_model",
    "tune_regularization",
}


@pytest.mark.parametrize("name", sorted(JOBS.keys() - NEED_TRAINING_ROWS))
def test_empty_tables_produce_empty_or_fixed_size_result(spark, empty_dir, name):
    assert len(JOBS[name](spark, empty_dir).collect()) == FIXED_SIZES.get(name, 0)


@pytest.mark.parametrize("name", sorted(NEED_TRAINING_ROWS))
def test_training_on_empty_tables_raises_untrainable_error(spark, empty_dir, name):
    with pytest.raises(UntrainableError, match="no training rows"):
        JOBS[name](spark, empty_dir)

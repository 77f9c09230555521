"""Test fitted models against exact single-machine solutions and check their holdout accuracy."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from brinkwatch.learning import (
    calibration,
    challenger,
    clusters,
    experiments,
    families,
    logistic,
    tone,
)
from brinkwatch.learning.model import Model, load_model
from brinkwatch.learning.moments import NotConvergedError, UntrainableError
from brinkwatch.operators.explanations import with_scores
from brinkwatch.operators.splits import chronological_split
from brinkwatch.plans import monitoring, news, training
from brinkwatch.plans.market import Market
from brinkwatch.runtime import create_local_dataframe
from brinkwatch.schemas import CONTRIBUTIONS, FEATURES, LABELED_ROWS, LANDING_SCHEMAS
from tests import plain
from tests.support import (
    assert_same_rows,
    at,
    day,
    read_landing_table,
    records,
    run_sql_statement,
    table,
    tuples,
)


@pytest.fixture(scope="module")
def split(spark, medium_dir):
    return Market(spark, medium_dir).split()


@pytest.fixture(scope="module")
def rows(medium_dir):
    return plain.split_rows(medium_dir)


def assert_optimal(model, reference):
    assert [model.means[name] for name in reference.features] == pytest.approx(
        reference.means, abs=1e-9
    )
    assert [model.scales[name] for name in reference.features] == pytest.approx(
        reference.scales, abs=1e-9
    )
    assert [*model.weights.values(), model.intercept] == pytest.approx(
        [*reference.weights, reference.intercept], abs=1e-4
    )


def make_ill_conditioned_rows(n_rows=300):
    """Generate imbalanced, nearly separable data with an extreme outlier, a duplicate feature and a constant one."""
    rng = np.random.default_rng(5)
    pdf = pd.DataFrame(rng.normal(size=(n_rows, len(FEATURES))), columns=FEATURES)
    pdf = pdf.assign(
        mom_30d=pdf["ret_30d"],
        gdp_growth=0.1,
        news_sent_count=rng.integers(1, 4, n_rows),
    )
    pdf.loc[0, "vol_30d"] = 1e4
    labels = (pdf["ret_7d"] + pdf["ret_30d"] > 2).astype(int)
    return pdf.assign(distress=labels, ticker="A", date=[day(n) for n in range(n_rows)])


def labeled_table(spark, pdf):
    return table(spark, LABELED_ROWS | {"country": "string"}, pdf.to_dict("records"))


def test_logistic_fit_matches_reference(spark, medium_dir, rows):
    model = Model.from_rows(training.fit_logistic(spark, medium_dir).collect())
    assert_optimal(model, plain.ReferenceLogisticFit(rows[rows["split"] == "train"]))


@pytest.mark.parametrize("c", [0.001, 1.0, 100.0])
def test_both_solvers_handle_ill_conditioned_features(spark, c):
    pdf = make_ill_conditioned_rows()
    train_df = labeled_table(spark, pdf)
    variant = families.Variant(c=c)
    for model in (
        logistic.fit_logistic(train_df, c=c),
        families.fit_variants(train_df, [variant])[variant],
    ):
        assert_optimal(model, plain.ReferenceLogisticFit(pdf, c=c))
        assert (model.weights["gdp_growth"], model.scales["gdp_growth"]) == (0, 1)
        assert model.weights["mom_30d"] == pytest.approx(model.weights["ret_30d"])


def test_constant_features_give_even_odds(spark):
    train_df = labeled_table(
        spark, make_ill_conditioned_rows().assign(**dict.fromkeys(FEATURES, 1))
    )
    assert tuples(
        with_scores(train_df, logistic.fit_logistic(train_df))
        .select("score")
        .distinct(),
        "score",
    ) == [(0.5,)]


@pytest.mark.parametrize(
    "fit",
    [
        lambda split: logistic.fit_logistic(split.train),
        experiments.tune_penalty,
        challenger.forest_scores,
    ],
)
@pytest.mark.parametrize(
    "kept, message", [("distress = 0", "one class"), ("false", "no training rows")]
)
def test_single_class_or_empty_training_set_raises(spark, fit, kept, message):
    with pytest.raises(UntrainableError, match=message):
        fit(
            chronological_split(
                labeled_table(spark, make_ill_conditioned_rows()).where(kept)
            )
        )


def test_log_odds_equal_summed_contributions_plus_constant(spark, small_dir):
    offset_expr = f"ln(score / (1 - score)) - ({' + '.join(CONTRIBUTIONS)})"
    scores_df = Market(spark, small_dir).scores.where("score BETWEEN 0.001 AND 0.999")
    assert (
        scores_df.selectExpr(f"max({offset_expr}) - min({offset_expr})").first()[0]
        < 1e-8
    )


def test_unknown_model_name_raises(spark, small_dir):
    with pytest.raises(LookupError, match="nobody's"):
        load_model(Market(spark, small_dir).landed.read("risk_models"), "nobody's")


def test_each_fold_trains_only_on_earlier_rows(split, rows):
    fold_size = len(rows) // 6
    actual = records(experiments.walk_forward(split), "fold")
    assert [row["fold"] for row in actual] == [1, 2, 3, 4, 5]
    for row in actual:
        n_train = len(rows) - (6 - row["fold"]) * fold_size
        test = rows[n_train : n_train + fold_size]
        scores = plain.ReferenceLogisticFit(rows[:n_train]).scores(test)
        assert list(row.values())[1:] == [
            n_train,
            fold_size,
            test["distress"].sum(),
            test["date"].min(),
            test["date"].max(),
            pytest.approx(plain.auc(test["distress"], scores), abs=1e-4),
            pytest.approx(plain.f1(test["distress"], scores), abs=1e-4),
        ]


def test_folds_without_both_classes_have_no_metrics(spark):
    pdf = make_ill_conditioned_rows(12).assign(
        distress=[0, 0, 0, 0, 0, 1, 0, 0, 0, 1, 0, 1]
    )
    folds = records(
        experiments.walk_forward(chronological_split(labeled_table(spark, pdf))), "fold"
    )
    assert [row["f1"] is None for row in folds] == [True, True, False, False, False]
    assert [row["auc"] is None for row in folds] == [True, True, True, False, False]
    assert experiments.walk_forward(
        chronological_split(labeled_table(spark, pdf[1:6]))
    ).isEmpty()


def test_penalty_tuning_validates_within_training_set(split, rows):
    n_fit = 4 * split.n_train // 5
    validation = rows[n_fit : split.n_train]
    actual = records(experiments.tune_penalty(split), "log10_c")
    assert [row["log10_c"] for row in actual] == list(range(-4, 2))
    assert [row for row in actual if row["is_best"]] == [
        max(actual, key=lambda row: row["auc"])
    ]
    for row in actual:
        reference = plain.ReferenceLogisticFit(rows[:n_fit], c=10.0 ** row["log10_c"])
        scores = reference.scores(validation)
        brier = np.mean((scores - validation["distress"]) ** 2)
        expected = [
            n_fit,
            len(validation),
            np.linalg.norm(reference.weights),
            brier,
            plain.auc(validation["distress"], scores),
        ]
        assert list(row.values())[1:-1] == pytest.approx(expected, abs=1e-4)


def test_feature_sets_are_compared_on_the_same_rows(split, rows):
    train = rows[: split.n_train]
    test = rows[split.n_train :]
    actual = records(experiments.ablate_sources(split), "n_features")
    feature_counts = {row["feature_set"]: row["n_features"] for row in actual}
    assert feature_counts == {"price": 5, "price_macro": 7, "price_news": 8, "all": 10}
    for row in actual:
        scores = plain.ReferenceLogisticFit(
            train, experiments.FEATURE_SETS[row["feature_set"]]
        ).scores(test)
        expected = [
            len(train),
            len(test),
            plain.auc(test["distress"], scores),
            plain.f1(test["distress"], scores),
        ]
        assert list(row.values())[2:] == pytest.approx(expected, abs=1e-4)


def test_per_country_models_match_reference(spark, medium_dir, rows):
    models_by_country = dict(
        list(
            training.fit_country_models(spark, medium_dir).toPandas().groupby("country")
        )
    )
    for country, country_rows in rows.groupby("country"):
        train = country_rows[: 4 * len(country_rows) // 5]
        if train["distress"].nunique() == 2:
            params = (
                models_by_country.pop(country).set_index("feature").loc[list(FEATURES)]
            )
            reference = plain.ReferenceLogisticFit(train)
            assert set(params["n_train"]) == {len(train)}
            [intercept] = set(params["intercept"])
            model = Model(
                params["feature_mean"],
                params["feature_scale"],
                dict(params["weight"]),
                intercept,
            )
            assert_optimal(model, reference)
    assert not models_by_country


def test_fits_all_groups_across_multiple_batches(spark):
    pdf = make_ill_conditioned_rows().assign(country=["A", "B", "C", "D", "calm"] * 60)
    pdf.loc[pdf["country"] == "calm", "distress"] = 0
    fits = {
        fit.group: fit
        for fit in families.fit_groups(
            labeled_table(spark, pdf), "country", groups_per_wave=2
        )
    }
    assert not fits.pop("calm").models and sorted(fits) == list("ABCD")
    for country, fit in fits.items():
        assert_optimal(
            fit.models[families.DEFAULT_VARIANT],
            plain.ReferenceLogisticFit(pdf[pdf["country"] == country]),
        )


def test_calibration_matches_isotonic_regression(spark, medium_dir, rows):
    train = rows[rows["split"] == "train"].merge(
        run_sql_statement(medium_dir, "score_full_series").to_pandas()
    )
    counts = train.groupby(np.minimum(np.floor(1000 * train["score"]), 999))[
        "distress"
    ].agg(["size", "sum"])
    cum_rows, cum_positives = (
        np.concatenate([[0], counts[column].cumsum()]) for column in ("size", "sum")
    )
    isotonic_fit = [
        (
            (cum_positives[n + 1 :] - cum_positives[: n + 1, None])
            / (cum_rows[n + 1 :] - cum_rows[: n + 1, None])
        )
        .min(axis=1)
        .max()
        for n in range(len(counts))
    ]
    actual = (
        training.calibrate_scores(spark, medium_dir).toPandas().sort_values("bucket")
    )
    np.testing.assert_allclose(
        actual.to_numpy(),
        np.column_stack([counts.index, counts, isotonic_fit]),
        rtol=0,
        atol=1e-9,
    )


def test_calibration_pools_adjacent_violators_and_keeps_score_of_one(spark):
    scored_df = create_local_dataframe(
        spark,
        [(0.0, 1), (0.5, 0), (0.5, 0), (1.0, 1)],
        {"score": "double", "distress": "int"},
    )
    curve = tuples(calibration.calibration_curve(scored_df), "bucket", "probability")
    assert curve == [(0, pytest.approx(1 / 3)), (500, pytest.approx(1 / 3)), (999, 1)]


def test_forest_holdout_auc_is_comparable_to_linear_model(split, rows):
    train = rows[: split.n_train]
    test = rows[split.n_train :]
    actual = challenger.forest_scores(split).toPandas()
    assert (
        len(actual.merge(test)) == len(actual) == len(test)
        and actual["score"].between(0, 1).all()
    )
    linear_auc = plain.auc(
        test["distress"], plain.ReferenceLogisticFit(train).scores(test)
    )
    assert plain.auc(actual["y_true"], actual["score"]) > linear_auc - 0.03


def test_forest_depends_only_on_training_rows(split):
    truncated_split = replace(
        split, rows=split.rows.where(f"row_pos <= {split.n_train + 50}").repartition(3)
    )
    subset_scores_df = challenger.forest_scores(truncated_split)
    assert_same_rows(
        subset_scores_df,
        challenger.forest_scores(split).join(
            subset_scores_df, ["date", "ticker"], "semi"
        ),
    )


def test_forest_learns_feature_interaction(spark):
    pdf = make_ill_conditioned_rows(3000)
    pdf["distress"] = ((pdf["ret_7d"] > 0) != (pdf["mdd_90d"] > 0)).astype(int)
    actual = challenger.forest_scores(
        chronological_split(labeled_table(spark, pdf))
    ).toPandas()
    assert plain.auc(actual["y_true"], actual["score"]) > 0.9


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir"])
def test_sentiment_model_beats_mean_baseline_on_holdout(spark, request, folder):
    folder = request.getfixturevalue(folder)
    headlines = (
        read_landing_table(folder, "headlines")
        .to_pandas()
        .drop_duplicates("headline_id")
    )
    is_training = (headlines["published_utc"] < tone.TRAIN_CUTOFF) & np.isfinite(
        headlines["sentiment"]
    )
    actual = news.learn_headline_sentiment(spark, folder).toPandas()
    assert sorted(actual["headline_id"]) == sorted(
        headlines["headline_id"][~is_training]
    )
    assert actual["predicted"].between(-1, 1).all()
    baseline_errors = actual["sentiment"] - headlines["sentiment"][is_training].mean()
    assert (
        np.sqrt(
            ((actual["sentiment"] - actual["predicted"]) ** 2).mean()
            / (baseline_errors**2).mean()
        )
        < 0.7
    )


@pytest.mark.parametrize(
    "tones, expected", [([], 0.0), ([0.25, 0.25, float("inf")], 0.25)]
)
def test_predicted_sentiment_is_constant_without_training_signal(
    spark, tones, expected
):
    train_rows = [
        {"published_utc": at("2020-01-01"), "title": "good", "sentiment": value}
        for value in tones
    ]
    headlines = [
        row | {"headline_id": n}
        for n, row in enumerate([*train_rows, {"title": None}, {"title": "good"}])
    ]
    predictions_df = tone.predict_tone(
        table(spark, LANDING_SCHEMAS["headlines"], headlines)
    )
    assert {row["predicted"] for row in records(predictions_df)} == {expected}


def test_clusters_are_a_local_optimum(spark, medium_dir):
    actual = (
        monitoring.issuer_risk_clusters(spark, medium_dir)
        .toPandas()
        .set_index("ticker")
        .sort_index()
    )
    features = (
        run_sql_statement(medium_dir, "price_factors")
        .to_pandas()
        .groupby("ticker")[["ret_30d", "vol_30d", "mdd_90d"]]
        .mean()
    )
    np.testing.assert_allclose(
        actual[["mean_ret", "mean_vol", "mean_drawdown"]], features, rtol=0, atol=1e-9
    )
    points = (features - features.mean()) / features.std(ddof=0)
    centroids = points.groupby(actual["cluster"]).mean()
    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids["vol_30d"].is_monotonic_increasing
    )
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(distances.argmin(axis=1)) == list(actual["cluster"])
    np.testing.assert_allclose(actual["distance"], distances.min(axis=1), atol=1e-9)


@pytest.mark.parametrize(
    "volatilities, expected",
    [
        ([0.3], [0]),
        ([0.3, 0.1, 0.3], [1, 0, 1]),
        ([0.0] * 200 + [1, 1.001, 2, 3, 4], [0] * 200 + [1, 1, 2, 3, 4]),
    ],
)
def test_no_empty_clusters_with_few_distinct_issuers(spark, volatilities, expected):
    factors = [
        {"ticker": f"{n:03}", "ret_30d": 0.1, "vol_30d": v, "mdd_90d": 0.0}
        for n, v in enumerate(volatilities)
    ]
    actual = records(
        clusters.risk_clusters(table(spark, LABELED_ROWS, factors)), "ticker"
    )
    assert [row["cluster"] for row in actual] == expected


def test_reaching_iteration_limit_raises_not_converged(spark, small_dir):
    market = Market(spark, small_dir)
    train_df = market.training_split().train
    with pytest.raises(NotConvergedError):
        logistic.fit_logistic(train_df, max_iterations=2)
    with pytest.raises(NotConvergedError):
        list(
            families.fit_groups(
                train_df.selectExpr("*", "0 AS everything"), "everything", max_passes=1
            )
        )
    with pytest.raises(NotConvergedError):
        tone.predict_tone(market.headlines, max_iterations=2)

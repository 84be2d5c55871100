"""Test the model queries against NumPy, using samples from the reference SQL."""

import hashlib
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from geopanel.cli import main
from geopanel.jobs import stored_models
from geopanel.jobs.queries import LAST_TRAINING_DAY, stored_model_scoring
from geopanel.operators.regression.scoring import prediction
from geopanel.operators.schema import SchemaError
from geopanel.plans.defaults import FOCUS_COUNTRY, REG_PARAMS, SEED
from geopanel.plans.models import counts, export, linear, queries, search, transfer
from geopanel.plans.models.samples import (
    DEATHS_FEATURES,
    FEATURES,
    filter_training_rows,
)
from tests import brute_force
from tests.support import parametrize_queries, collect_sorted, run_reference_sql, table

SAMPLE_SCHEMA = (
    "label double, mobility double, mobility_week double, mobility_month double"
)


@pytest.fixture(scope="module")
def samples(duck):
    pdf = run_reference_sql(duck, "train_test_split").to_pandas()
    pdf[list(FEATURES)] = np.stack(pdf.features)
    return pdf


@pytest.fixture(scope="module")
def place_days(duck):
    pdf = run_reference_sql(duck, "place_mobility_features").to_pandas()
    return pdf[pdf.confirmed_change >= 0].rename(columns={"confirmed_change": "label"})


def split_features_and_labels(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return pdf[list(FEATURES)].to_numpy(), pdf.label.to_numpy(float)


def weights(row) -> np.ndarray:
    return np.array([row.intercept, *(row[f"coef_{name}"] for name in FEATURES)])


def ridge_scores(pdf: pd.DataFrame) -> dict:
    train = pdf[~pdf.is_test]
    folds = train.fold.to_numpy()
    return {
        reg: brute_force.ridge_cv_rmse(*split_features_and_labels(train), folds, reg)
        for reg in REG_PARAMS
    }


def poisson_score(pdf: pd.DataFrame, reg_param: float) -> float:
    train = pdf[~pdf.is_test]
    return brute_force.poisson_cv_rmse(
        *split_features_and_labels(train), train.fold.to_numpy(), reg_param
    )


def make_synthetic_samples(link: str) -> pd.DataFrame:
    """Generate Poisson counts whose mean depends on mobility through the given link function."""
    rng = np.random.default_rng(11)
    pdf = pd.DataFrame(rng.uniform(-60, 60, (600, 3)), columns=FEATURES)
    effect = pdf.mobility / 30 - pdf.mobility_week / 60
    labels = rng.poisson(np.exp(3 + effect) if link == "log" else 100 + 25 * effect)
    return pdf.assign(
        label=1.0 * labels, is_test=pdf.index % 5 == 0, fold=pdf.index % 3
    )


def ridge_errors(train: pd.DataFrame, test: pd.DataFrame, reg_param: float) -> dict:
    x, y = split_features_and_labels(test)
    return brute_force.errors(
        y,
        brute_force.predict(
            brute_force.ridge(*split_features_and_labels(train), reg_param), x
        ),
    )


@parametrize_queries("ridge_fit")
def test_ridge_fit(result, samples):
    x, y = split_features_and_labels(samples[~samples.is_test])
    fits = result.collect()
    assert sorted(fit[:2] for fit in fits) == [(reg, len(y)) for reg in REG_PARAMS]
    for fit in fits:
        assert weights(fit) == pytest.approx(
            brute_force.ridge(x, y, fit.reg_param), rel=1e-9
        )


@parametrize_queries("poisson_fit")
def test_poisson_fit(result, samples):
    x, y = split_features_and_labels(samples[~samples.is_test])
    (fit,) = result.collect()
    mean = np.exp(brute_force.predict(weights(fit), x))
    assert fit.n_train == len(y)
    assert brute_force.relative_score_residual(weights(fit), x, y) < 1e-10
    deviance = 2 * np.sum(y * np.log(np.maximum(y, 1) / mean) - (y - mean))
    assert fit.deviance == pytest.approx(deviance)


@parametrize_queries("linear_grid_search", "glm_grid_search")
def test_grid_search(result, name, samples):
    candidates = result.collect()
    expected = ridge_scores(samples)
    grid_size = 9 if name == "linear_grid_search" else 36
    assert (
        len({candidate[:-2] for candidate in candidates})
        == len(candidates)
        == grid_size
    )
    (best,) = (candidate for candidate in candidates if candidate.is_best)
    assert best.cv_rmse == min(candidate.cv_rmse for candidate in candidates)
    for candidate in candidates:
        tolerance = 0.1 if candidate[0] == "poisson" else 1e-11
        assert candidate.cv_rmse == pytest.approx(
            expected[candidate.reg_param], rel=tolerance
        )
        if candidate[:3] == ("poisson", "log", 100):
            exact_rmse = poisson_score(samples, candidate.reg_param)
            assert candidate.cv_rmse == pytest.approx(exact_rmse, rel=1e-8)


@parametrize_queries("case_regression", "case_regression_all_countries")
def test_tuned_model_holdout_metrics(result, name, samples):
    is_pooled = name == "case_regression_all_countries"
    pdf = samples if is_pooled else samples[samples.country == FOCUS_COUNTRY]
    train = pdf[~pdf.is_test]
    test = pdf[pdf.is_test]
    scores = ridge_scores(pdf)
    reg_param = min(scores, key=scores.get)
    errors = ridge_errors(train, test, reg_param)
    (actual,) = result.collect()
    assert actual[:6] == pytest.approx(
        (
            len(train),
            len(test),
            reg_param,
            scores[reg_param],
            errors["mae"],
            errors["r2"],
        ),
        rel=1e-9,
    )
    assert actual.glm_cv_rmse <= actual.linear_cv_rmse
    assert actual.glm_mae < 1.2 * actual.linear_mae


@pytest.mark.parametrize(
    ("folds", "sizes"), [([0, 1, None], (2, 1)), ([0, 1, 2], (3, 0)), ([], (0, 0))]
)
def test_metrics_are_null_when_a_fold_or_test_set_is_empty(spark, folds, sizes):
    rows = [(5.0, 0.0, 0.0, 0.0, fold is None, fold) for fold in folds]
    df = table(spark, f"{SAMPLE_SCHEMA}, is_test boolean, fold int", rows)
    assert collect_sorted(search.compare_tuned_models(df)) == [(*sizes, *[None] * 11)]


@parametrize_queries("holdout_metrics_by_country")
def test_holdout_predictions_and_metrics_by_country(result, spark, data, samples):
    scores = ridge_scores(samples)
    test = samples[samples.is_test]
    model = brute_force.ridge(
        *split_features_and_labels(samples[~samples.is_test]),
        min(scores, key=scores.get),
    )
    predictions = queries.holdout_predictions(spark, data)
    scored = test.merge(
        predictions.toPandas(), on=["country", "report_date", "label"], how="outer"
    )
    assert len(scored) == len(test)
    np.testing.assert_allclose(
        scored.linear_prediction,
        brute_force.predict(model, split_features_and_labels(scored)[0]),
    )
    log_means = brute_force.predict(
        brute_force.poisson(*split_features_and_labels(samples[~samples.is_test])),
        split_features_and_labels(scored)[0],
    )
    np.testing.assert_allclose(scored.poisson_prediction, np.exp(log_means))

    by_country = dict(list(scored.groupby("country")))
    metrics = result.collect()
    assert len(metrics) == 2 * len(by_country)
    for country, name, n_test, *errors in metrics:
        pdf = by_country[country]
        expected = brute_force.errors(
            pdf.label.to_numpy(), pdf[f"{name}_prediction"].to_numpy()
        )
        assert [n_test, *errors] == pytest.approx([len(pdf), *expected.values()])


def test_saved_model_scores_match_tuned_models(spark, data, samples, tmp_path):
    scores = ridge_scores(samples)
    test = samples[samples.is_test]
    errors = ridge_errors(samples[~samples.is_test], test, min(scores, key=scores.get))
    ridge, poisson = collect_sorted(
        queries.saved_model_scores(spark, data, str(tmp_path))
    )
    assert ridge == pytest.approx(("linear", len(test), *errors.values()))
    train_df = spark.createDataFrame(
        samples[~samples.is_test][["label", "fold", *FEATURES]]
    )
    tuned = search.winner(search.fit_poisson_candidates(train_df)).model
    eta = brute_force.predict(
        np.array([tuned.intercept, *tuned.coefficients]),
        split_features_and_labels(test)[0],
    )
    predicted = np.exp(eta) if tuned.link == "log" else eta
    expected = brute_force.errors(
        split_features_and_labels(test)[1], predicted
    ).values()
    assert poisson[:2] == ("poisson", len(test))
    assert poisson[2:] == pytest.approx(tuple(expected), rel=1e-6)


def test_selects_poisson_model_for_log_linear_counts(spark):
    pdf = make_synthetic_samples("log")
    (actual,) = search.compare_tuned_models(spark.createDataFrame(pdf)).collect()
    assert (actual.glm_family, actual.glm_link) == ("poisson", "log")
    assert actual.glm_cv_rmse == pytest.approx(poisson_score(pdf, actual.glm_reg_param))
    model = brute_force.poisson(
        *split_features_and_labels(pdf[~pdf.is_test]), actual.glm_reg_param
    )
    x, y = split_features_and_labels(pdf[pdf.is_test])
    errors = brute_force.errors(y, np.exp(brute_force.predict(model, x)))
    assert (actual.glm_mae, actual.glm_r2) == pytest.approx(
        (errors["mae"], errors["r2"])
    )
    assert actual.glm_mae < actual.linear_mae / 3


@pytest.mark.parametrize("link", ["log", "identity"])
def test_saved_poisson_model_matches_tuned_model_after_interrupted_save(
    spark, tmp_path, link
):
    # Simulate output from a completed run and a run interrupted between its two model saves.
    for model_dir in ("version-1/linear", "version-2/linear"):
        (tmp_path / model_dir).mkdir(parents=True)
    (tmp_path / "version-1" / "_SUCCESS").touch()
    assert export.get_latest_model_paths(spark, str(tmp_path)) == {
        "linear": f"{tmp_path}/version-1/linear"
    }

    train_df = filter_training_rows(spark.createDataFrame(make_synthetic_samples(link)))
    paths = export.save_tuned_models(train_df, str(tmp_path))
    assert paths == {
        name: f"{tmp_path}/version-3/{name}" for name in ("linear", "poisson")
    }
    best = search.winner(search.fit_poisson_candidates(train_df))
    predictions = (
        PipelineModel.load(paths["poisson"]).transform(train_df).drop("features")
    )
    scored = predictions.withColumn(
        "tuned", prediction(best.model, FEATURES)
    ).toPandas()
    np.testing.assert_allclose(scored.prediction, scored.tuned, rtol=1e-6)
    x, y = split_features_and_labels(scored)
    eta = brute_force.predict(brute_force.poisson(x, y, best.reg_param, link), x)
    np.testing.assert_allclose(
        scored.tuned, np.exp(eta) if link == "log" else eta, rtol=1e-6
    )


@parametrize_queries("chosen_label_regression")
def test_chosen_label_regression(result, duck, samples):
    daily = run_reference_sql(duck, "mobility_features").to_pandas()
    split = samples[["country", "report_date", "is_test", "fold"]]
    pdf = daily[daily.deaths_change >= 0].merge(split)
    x = pdf[["confirmed_week", "confirmed_month", *FEATURES]].to_numpy(float)
    y, is_test, folds = (
        pdf[name].to_numpy() for name in ("deaths_change", "is_test", "fold")
    )
    train = x[~is_test], y[~is_test]
    scores = {
        reg: brute_force.ridge_cv_rmse(*train, folds[~is_test], reg)
        for reg in REG_PARAMS
    }
    reg_param = min(scores, key=scores.get)
    model = brute_force.ridge(*train, reg_param)
    errors = brute_force.errors(y[is_test], brute_force.predict(model, x[is_test]))
    (actual,) = result.collect()
    assert actual[:2] == ((~is_test).sum(), is_test.sum())
    expected = (reg_param, scores[reg_param], errors["mae"], errors["r2"], *model)
    assert actual[2:12] == pytest.approx(expected, rel=1e-8)
    assert actual.glm_cv_rmse <= actual.linear_cv_rmse


def test_label_and_feature_options_require_existing_numeric_columns(
    spark, data, capsys
):
    command = [
        "chosen_label_regression",
        "--input",
        data,
        "--label",
        "agency_cases_change",
    ]
    main([*command, "--features", "recovered_week"], spark)
    assert "coef_recovered_week" in capsys.readouterr().out
    with pytest.raises(
        SchemaError, match="country is not numeric, rainfall is missing"
    ):
        main([*command, "--features", "country", "rainfall"], spark)


@parametrize_queries("stored_model_scoring")
def test_stored_model_scoring(result, duck, samples):
    daily = run_reference_sql(duck, "mobility_features").to_pandas()
    join_keys = ["country", "report_date"]
    in_train_period = daily.report_date <= LAST_TRAINING_DAY
    features = list(DEATHS_FEATURES)
    train = daily[in_train_period & (daily.deaths_change >= 0)]
    train = train.merge(samples[~samples.is_test][[*join_keys, "fold"]])
    x, y, folds = (
        train[name].to_numpy(float) for name in (features, "deaths_change", "fold")
    )
    reg_param = min(
        REG_PARAMS, key=lambda reg: brute_force.ridge_cv_rmse(x, y, folds, reg)
    )

    scored = result.toPandas().merge(
        daily[~in_train_period], how="outer", validate="1:1"
    )
    x_test = scored[features].to_numpy(float)
    np.testing.assert_array_equal(scored.label, scored.deaths_change)
    expected = brute_force.predict(brute_force.ridge(x, y, reg_param), x_test)
    np.testing.assert_allclose(scored.linear_prediction, expected, rtol=1e-7, atol=1e-9)
    ((family, link),) = set(zip(scored.glm_family, scored.glm_link))
    eta = scored.glm_prediction
    if family == "poisson":
        eta = np.log(eta) if link == "log" else eta
        expected = brute_force.predict(
            brute_force.ridge(x_test, eta.to_numpy(), 0), x_test
        )
    np.testing.assert_allclose(eta, expected, rtol=1e-6, atol=1e-7)


def test_empty_training_set_returns_all_days_with_null_predictions(spark, data, duck):
    scored = stored_model_scoring(spark, data, last_day=date(2019, 1, 1))
    assert scored.count() == run_reference_sql(duck, "mobility_features").num_rows
    assert collect_sorted(scored.select(scored.columns[3:]).distinct()) == [(None,) * 4]


def test_stored_models_score_new_table_without_refitting(
    spark, data, tmp_path, monkeypatch
):
    def run_command(command: str, source: object, *options: str) -> pd.DataFrame:
        path_args = [
            f"--input={source}",
            f"--models={tmp_path}/models",
            f"--output={tmp_path}",
        ]
        main([command, *path_args, *options], spark, stored_models.COMMANDS)
        return pd.read_parquet(tmp_path / f"{command}.parquet")

    column_args = [
        "--label",
        "recovered_change",
        "--features",
        "deaths_week",
        "mobility",
    ]
    summary = run_command("train", data, *column_args)
    assert sorted(summary.model) == ["glm", "linear"]
    assert set(summary.label + " " + summary.features) == {
        "recovered_change deaths_week mobility"
    }

    for function_name in ("cross_validate_ridge", "cross_validate_glms"):
        monkeypatch.delattr(search, function_name)
    new_pdf = pd.DataFrame(
        {"mobility": [0.0, -5.0], "ward": ["a", "b"], "deaths_week": [0, 10]}
    )
    new_pdf.to_parquet(tmp_path / "new")
    model = export.load_best_models(spark, f"{tmp_path}/models")["linear"].as_model()
    expected = (
        model.intercept + new_pdf[["deaths_week", "mobility"]] @ model.coefficients
    )
    scored = run_command("score_table", tmp_path / "new").sort_values("ward")
    np.testing.assert_allclose(scored.linear_prediction, expected)
    assert set(run_command("score_days", data, "--after=2020-07-14").report_date) == {
        date(2020, 7, 15)
    }

    new_pdf.drop(columns="mobility").to_parquet(tmp_path / "narrow")
    with pytest.raises(SchemaError, match="lacks .* mobility"):
        run_command("score_table", tmp_path / "narrow")


def test_cli_trains_on_and_scores_arbitrary_table(spark, tmp_path):
    pdf = make_synthetic_samples("log").rename(columns={"label": "new cases"})
    pdf.to_parquet(tmp_path / "rows")
    path_args = [
        f"--input={tmp_path}/rows",
        f"--models={tmp_path}/models",
        f"--output={tmp_path}",
    ]
    column_args = ["--label=new cases", "--features", *FEATURES]
    grid_args = ["--variance-powers=1", "--link-powers=0", "--reg-params=0.5"]
    main(
        ["train_table", *path_args, *column_args, *grid_args],
        spark,
        stored_models.COMMANDS,
    )
    main(["score_table", *path_args], spark, stored_models.COMMANDS)

    trials = pd.read_parquet(tmp_path / "train_table.parquet")
    assert sorted(zip(trials.family, trials.is_best)) == [
        ("linear", False),
        ("tweedie", True),
    ]
    scored = pd.read_parquet(tmp_path / "score_table.parquet")
    x, y = split_features_and_labels(scored.rename(columns={"new cases": "label"}))
    fits = brute_force.ridge(x, y, 0.5), brute_force.poisson(x, y, 0.5)
    ridge_predictions, log_means = (brute_force.predict(fit, x) for fit in fits)
    np.testing.assert_allclose(scored.linear_prediction, ridge_predictions)
    np.testing.assert_allclose(scored.glm_prediction, np.exp(log_means))


def test_unseen_country_search(spark, data, duck, samples, tmp_path):
    populations = (
        run_reference_sql(duck, "latest_country_rows")
        .select(["country", "population"])
        .to_pandas()
    )
    pdf = samples.merge(populations[populations.population > 0])
    x = np.c_[np.log(pdf.population), split_features_and_labels(pdf)[0]]
    y = split_features_and_labels(pdf)[1]
    digests = (
        hashlib.md5(f"{SEED}:{name}".encode()).hexdigest()[:8] for name in pdf.country
    )
    folds = np.array([int(digest, 16) % 3 for digest in digests])

    trials = queries.unseen_country_search(spark, data, str(tmp_path), [1.0]).collect()
    assert [trial.n_train for trial in trials] == [len(y)] * 2 * len(REG_PARAMS)
    scorers = {
        "linear": brute_force.ridge_cv_rmse,
        "tweedie": brute_force.poisson_cv_rmse,
    }
    for trial in trials:
        assert trial.cv_rmse == pytest.approx(
            scorers[trial.family](x, y, folds, trial.reg_param)
        )
    (best,) = (trial for trial in trials if trial.is_best)
    assert best.cv_rmse == min(trial.cv_rmse for trial in trials)

    model = PipelineModel.load(f"{tmp_path}/transfer_models/version-1/transfer")
    raw_df = spark.createDataFrame(pdf[["population", *FEATURES]][:5])
    fit = brute_force.ridge if best.family == "linear" else brute_force.poisson
    eta = brute_force.predict(fit(x, y, best.reg_param), x[:5])
    expected = np.exp(eta) if best.link == "log" else eta
    np.testing.assert_allclose(
        model.transform(raw_df).toPandas().prediction, expected, rtol=1e-6
    )


def test_empty_input_returns_no_trials_or_effect_estimates(spark, tmp_path):
    empty_df = table(spark, f"{SAMPLE_SCHEMA}, country string, population long", [])
    assert transfer.fit_and_save(
        transfer.build_transfer_pipeline(), empty_df, str(tmp_path)
    ).isEmpty()
    assert counts.estimate_standard_errors(empty_df, "country").isEmpty()


@parametrize_queries("mobility_effect_errors")
def test_mobility_effect_errors(result, samples):
    terms, (x, y) = result.toPandas(), split_features_and_labels(samples)
    assert list(terms.term) == ["intercept", *FEATURES]
    assert set(terms.n_clusters) == {samples.country.nunique()}
    model = terms.estimate.to_numpy()
    assert brute_force.relative_score_residual(model, x, y, power=1.5) < 1e-10
    errors = brute_force.glm_standard_errors(
        model, x, y, samples.country.to_numpy(), (1.5, 0)
    )
    np.testing.assert_allclose(
        [terms.std_error, terms.clustered_error], errors, rtol=1e-6
    )


@parametrize_queries("tweedie_power_search")
def test_tweedie_power_search(result, samples):
    fits, (x, y) = result.collect(), split_features_and_labels(
        samples[~samples.is_test]
    )
    assert len({(fit.variance_power, fit.link_power) for fit in fits}) == 9
    assert [fit.cv_rmse for fit in fits if fit.is_best] == [
        min(fit.cv_rmse for fit in fits)
    ]
    for fit in fits:
        eta = brute_force.predict(weights(fit), x)
        power = fit.link_power
        mean = tangent = np.exp(eta)
        if power:
            # Below the power link's lower bound, extrapolate the mean linearly along its tangent.
            clipped_eta = np.maximum(eta, 0.01 * y.mean() ** power)
            mean = clipped_eta ** (1 / power)
            tangent = mean * (1 + (eta / clipped_eta - 1) / power)
        weighted_x = np.c_[np.ones(len(y)), x].T * mean ** (
            1 - power - fit.variance_power
        )
        assert (
            np.max(
                np.abs(weighted_x @ (y - tangent)) / (np.abs(weighted_x) @ (y + mean))
            )
            < 1e-8
        )
        if (fit.variance_power, fit.link_power) == (1, 0):
            assert fit.cv_rmse == pytest.approx(poisson_score(samples, 0))


@parametrize_queries("case_nowcast")
def test_case_nowcast(result, duck):
    totals = (
        run_reference_sql(duck, "mobility_totals").to_pandas().dropna(subset="total")
    )
    index = totals.groupby(["cc", "report_date"]).total.mean().reset_index()
    expected = []
    for country, pdf in (
        run_reference_sql(duck, "mobility_features").to_pandas().groupby("country")
    ):
        pdf = pdf.sort_values("report_date").rename(
            columns={"confirmed_change": "label"}
        )
        latest, train = pdf.iloc[-1], pdf[pdf.label >= 0]
        if ((train.label > 0) & (train.mobility != 0)).sum() >= 30:
            model, levels = brute_force.poisson(
                *split_features_and_labels(train)
            ), list(pdf.mobility)
            horizon = index[
                (index.cc == latest.cc) & (index.report_date > latest.report_date)
            ]
            for day, level in zip(horizon.report_date, horizon.total):
                levels.append(level)
                x = np.array(
                    [np.mean(levels[-window_size:]) for window_size in (1, 7, 31)]
                )
                values = map(pytest.approx, (*x, np.exp(brute_force.predict(model, x))))
                expected.append(
                    (country, day, (day - latest.report_date).days, *values)
                )
    assert expected
    assert collect_sorted(result) == expected


@parametrize_queries("ridge_per_country")
def test_ridge_per_country(result, samples):
    groups = {
        name: pdf for name, pdf in samples.groupby("country") if pdf.fold.nunique() == 3
    }
    fits = result.collect()
    assert sorted(fit.country for fit in fits) == sorted(groups)
    for fit in fits:
        pdf = groups[fit.country]
        train, test, scores = pdf[~pdf.is_test], pdf[pdf.is_test], ridge_scores(pdf)
        reg_param = min(
            reg for reg in scores if scores[reg] <= min(scores.values()) * (1 + 1e-9)
        )
        errors = ridge_errors(train, test, reg_param)
        model = brute_force.ridge(*split_features_and_labels(train), reg_param)
        expected = (len(train), len(test), reg_param, scores[reg_param], *model)
        assert fit[1:] == pytest.approx((*expected, errors["mae"], errors["r2"]))


@parametrize_queries("population_aware_regression")
def test_population_aware_regression(result, duck, samples):
    populations = (
        run_reference_sql(duck, "latest_country_rows")
        .select(["country", "population"])
        .to_pandas()
    )
    pdf = samples.merge(populations[populations.population > 0])
    train, test = pdf[~pdf.is_test], pdf[pdf.is_test]
    model = brute_force.ridge(
        *split_features_and_labels(
            train.assign(label=train.label * 1e6 / train.population)
        ),
        0.1,
    )
    x, y = split_features_and_labels(test)
    scaled_errors = brute_force.errors(
        y, brute_force.predict(model, x) * test.population.to_numpy() / 1e6
    )
    assert collect_sorted(result) == [
        pytest.approx((name, len(train), len(test), errors["mae"], errors["r2"]))
        for name, errors in (
            ("per_million", scaled_errors),
            ("plain", ridge_errors(train, test, 0.1)),
        )
    ]


def test_population_comparison_returns_both_models_for_empty_input(spark):
    empty_df = table(spark, f"{SAMPLE_SCHEMA}, is_test boolean, population long", [])
    assert collect_sorted(linear.population_comparison(empty_df)) == [
        (name, 0, 0, None, None) for name in ("per_million", "plain")
    ]


@parametrize_queries("forward_backtest")
def test_forward_backtest(result, samples):
    months = samples.report_date.map(lambda day: day.replace(day=1))
    expected = []
    for month in sorted(set(months))[1:]:
        train = samples[months < month]
        test = samples[months == month]
        errors = map(pytest.approx, ridge_errors(train, test, 0.1).values())
        expected.append((month, len(train), len(test), *errors))
    assert collect_sorted(result) == expected


@parametrize_queries("tweedie_fit")
def test_tweedie_fit(result, duck, place_days):
    populations = duck.sql(
        "SELECT uid, population FROM place_lookup WHERE population > 0"
    ).df()
    pdf = place_days.merge(populations)
    x, y = split_features_and_labels(
        pdf.assign(label=pdf.label * 1000 / pdf.population)
    )
    (fit,) = result.collect()
    assert fit.n == len(y)
    assert brute_force.relative_score_residual(weights(fit), x, y, power=1.5) < 1e-10


@parametrize_queries("poisson_per_place")
def test_poisson_per_place(result, place_days):
    groups = {
        uid: split_features_and_labels(pdf)
        for uid, pdf in place_days.groupby("uid")
        if ((pdf.label > 0) & (pdf.mobility != 0)).sum() >= 30
    }
    fits = result.collect()
    assert sorted(fit[:2] for fit in fits) == [
        (uid, len(y)) for uid, (_, y) in groups.items()
    ]
    assert (
        max(
            brute_force.relative_score_residual(weights(fit), *groups[fit.uid])
            for fit in fits
        )
        < 1e-9
    )

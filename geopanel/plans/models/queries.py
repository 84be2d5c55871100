"""Queries that fit, tune and evaluate models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from geopanel.plans.defaults import FOCUS_COUNTRY, LINK_POWERS, SEED, VARIANCE_POWERS
from geopanel.plans.mobility import load as mobility_load
from geopanel.plans.mobility.index import with_row_totals
from geopanel.plans.models import (
    counts,
    export,
    linear,
    nowcast,
    samples,
    search,
    transfer,
)
from geopanel.plans.panel.merge import with_country_attributes
from geopanel.plans.places import load as places_load
from geopanel.sources import schemas
from geopanel.sources.tables import Inputs, RawTables
from geopanel.storage import checkpoint, child_path, resolve_output_folder


def train_test_split(
    spark: SparkSession, inputs: Inputs, seed: int = SEED
) -> DataFrame:
    """Return labels and feature arrays in a deterministic 80/20 split with three training folds."""
    return samples.with_feature_arrays(_load_country_samples(spark, inputs, seed))


def case_regression(
    spark: SparkSession, inputs: Inputs, focus: str = FOCUS_COUNTRY, seed: int = SEED
) -> DataFrame:
    """Compare a tuned linear model and a tuned GLM of the focus country's new cases."""
    return search.compare_tuned_models(
        checkpoint(_load_country_samples(spark, inputs, seed, focus))
    )


def case_regression_all_countries(
    spark: SparkSession, inputs: Inputs, seed: int = SEED
) -> DataFrame:
    """Compare a tuned linear model and a tuned GLM of new cases across all countries."""
    return search.compare_tuned_models(
        checkpoint(_load_country_samples(spark, inputs, seed))
    )


def chosen_label_regression(
    spark: SparkSession,
    inputs: Inputs,
    label: str = samples.DEATHS_LABEL,
    features: Sequence[str] = samples.DEATHS_FEATURES,
    seed: int = SEED,
) -> DataFrame:
    """Compare both tuned models across all countries using custom label and feature columns."""
    samples.require_measures(schemas.FEATURES, label, features)
    country_days = mobility_load.load_features_for_measures(
        RawTables(spark, inputs), ["confirmed", label, *features]
    )
    samples_df = checkpoint(
        samples.build_custom_samples(country_days, label, features, seed)
    )
    return search.compare_tuned_models(
        samples_df, search.ParamGrid(features=features), with_coefficients=True
    )


def case_nowcast(
    spark: SparkSession, inputs: Inputs, min_days: int = counts.MIN_INFORMATIVE_DAYS
) -> DataFrame:
    """Predict each country's new cases on days that have mobility data but no case counts yet."""
    tables = RawTables(spark, inputs)
    features = checkpoint(mobility_load.load_case_features(tables, ["confirmed"]))
    return nowcast.predict_unreported_days(
        features, with_row_totals(tables.mobility()), min_days
    )


def ridge_fit(spark: SparkSession, inputs: Inputs, seed: int = SEED) -> DataFrame:
    """Fit ridge models across all countries and return their coefficients."""
    return linear.fit_pooled_models(_load_country_samples(spark, inputs, seed))


def poisson_fit(spark: SparkSession, inputs: Inputs, seed: int = SEED) -> DataFrame:
    """Fit a Poisson model across all countries and return its coefficients and deviance."""
    return counts.poisson_summary(checkpoint(_load_training_rows(spark, inputs, seed)))


def linear_grid_search(
    spark: SparkSession, inputs: Inputs, seed: int = SEED
) -> DataFrame:
    """Return each linear candidate with its cross-validated RMSE across all countries."""
    candidates = search.fit_linear_candidates(_load_training_rows(spark, inputs, seed))
    return search.candidate_table(spark, candidates).drop("family", "link")


def glm_grid_search(spark: SparkSession, inputs: Inputs, seed: int = SEED) -> DataFrame:
    """Return each GLM candidate with its cross-validated RMSE across all countries."""
    train = checkpoint(_load_training_rows(spark, inputs, seed))
    candidates = search.fit_glm_candidates(train, search.fit_linear_candidates(train))
    return search.candidate_table(spark, candidates)


def tweedie_power_search(
    spark: SparkSession,
    inputs: Inputs,
    variance_powers: Sequence[float] = VARIANCE_POWERS,
    link_powers: Sequence[float] = LINK_POWERS,
    seed: int = SEED,
) -> DataFrame:
    """Grid-search Tweedie variance and link powers for new cases across all countries."""
    train = checkpoint(_load_training_rows(spark, inputs, seed))
    return search.search_tweedie_powers(train, variance_powers, link_powers)


def mobility_effect_errors(
    spark: SparkSession,
    inputs: Inputs,
    variance_power: float = counts.TWEEDIE_POWER,
    link_power: float = 0.0,
) -> DataFrame:
    """Estimate standard errors of the mobility effects, allowing for within-country correlation."""
    features = mobility_load.load_case_features(RawTables(spark, inputs), ["confirmed"])
    samples_df = checkpoint(samples.build_labelled_samples(features, "country"))
    return counts.estimate_standard_errors(
        samples_df, "country", variance_power, link_power
    )


def holdout_predictions(
    spark: SparkSession, inputs: Inputs, seed: int = SEED
) -> DataFrame:
    """Score each held-out country-day with the tuned linear model and the Poisson model."""
    return search.held_out_predictions(
        checkpoint(_load_country_samples(spark, inputs, seed))
    )


def holdout_metrics_by_country(
    spark: SparkSession, inputs: Inputs, seed: int = SEED
) -> DataFrame:
    """Compute the pooled models' test metrics per country."""
    return search.scores_by_country(holdout_predictions(spark, inputs, seed))


def saved_model_scores(
    spark: SparkSession, inputs: Inputs, output: str | None = None, seed: int = SEED
) -> DataFrame:
    """Save the tuned pooled models for MLlib under ``output``, then reload and evaluate them."""
    samples_df = checkpoint(_load_country_samples(spark, inputs, seed))
    folder = child_path(resolve_output_folder(spark, output), "models")
    paths = export.save_tuned_models(samples.filter_training_rows(samples_df), folder)
    return export.score_saved_models(samples.held_out(samples_df), paths)


def unseen_country_search(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    variance_powers: Sequence[float] = VARIANCE_POWERS,
    seed: int = SEED,
) -> DataFrame:
    """Find the model that generalises best to unseen countries and save it under ``output``."""
    tables = RawTables(spark, inputs)
    samples_df = samples.build_labelled_samples(
        mobility_load.load_case_features(tables, ["confirmed"]), "country"
    )
    folder = child_path(resolve_output_folder(spark, output), "transfer_models")
    pipeline = transfer.build_transfer_pipeline(variance_powers, seed)
    return transfer.fit_and_save(
        pipeline, with_country_attributes(samples_df, tables.lookup()), folder
    )


def ridge_per_country(
    spark: SparkSession, inputs: Inputs, seed: int = SEED
) -> DataFrame:
    """Tune, fit and evaluate a separate ridge model for each country."""
    return linear.fit_country_models(
        checkpoint(_load_country_samples(spark, inputs, seed))
    )


def population_aware_regression(
    spark: SparkSession, inputs: Inputs, seed: int = SEED
) -> DataFrame:
    """Evaluate whether normalising by population improves the pooled model's weak fit."""
    samples_df = with_country_attributes(
        _load_country_samples(spark, inputs, seed), RawTables(spark, inputs).lookup()
    )
    eligible = samples_df.filter("population > 0").select(
        "label", *samples.FEATURES, "is_test", "population"
    )
    return linear.population_comparison(checkpoint(eligible))


def forward_backtest(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run a monthly walk-forward backtest of the pooled linear model."""
    features = mobility_load.load_case_features(RawTables(spark, inputs), ["confirmed"])
    samples_df = samples.build_labelled_samples(features, "country").drop("country")
    return linear.monthly_backtest(checkpoint(samples_df))


def tweedie_fit(
    spark: SparkSession,
    inputs: Inputs,
    variance_power: float = counts.TWEEDIE_POWER,
    link_power: float = 0.0,
) -> DataFrame:
    """Fit a Tweedie model of daily new cases per 1,000 people (often zero) across all places."""
    tables = RawTables(spark, inputs)
    features = places_load.features(tables, ["confirmed"])
    samples_df = samples.incidence_samples(features, tables.lookup("uid"))
    train = checkpoint(samples_df.select("label", *samples.FEATURES))
    return counts.tweedie_summary(train, variance_power, link_power)


def poisson_per_place(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Fit a separate Poisson model for each place with enough informative days."""
    features = places_load.features(RawTables(spark, inputs), ["confirmed"])
    return counts.fit_place_models(samples.build_labelled_samples(features, "uid"))


def _load_country_samples(
    spark: SparkSession, inputs: Inputs, seed: int, country: str | None = None
) -> DataFrame:
    features = mobility_load.load_case_features(
        RawTables(spark, inputs), ["confirmed"], country
    )
    return samples.country_samples(features, seed)


def _load_training_rows(spark: SparkSession, inputs: Inputs, seed: int) -> DataFrame:
    return samples.filter_training_rows(_load_country_samples(spark, inputs, seed))

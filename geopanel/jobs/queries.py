"""Entry points for the end-to-end jobs. Each job writes its results under ``output``.

If ``output`` is omitted, results are written to a new path in the shared directory.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopanel.jobs import panel_merge, stages, stored_models
from geopanel.jobs.case_study import run_case_study
from geopanel.jobs.incremental import PanelTable, PlaceFeatureTable
from geopanel.jobs.mobility_study import run_mobility_study
from geopanel.plans.defaults import FOCUS_COUNTRY, SEED
from geopanel.plans.models.samples import DEATHS_FEATURES, DEATHS_LABEL
from geopanel.sources.csv_store import CsvStore
from geopanel.sources.tables import Inputs, RawTables
from geopanel.storage import child_path, resolve_output_folder

# Start and end date of each load: a historical backfill, then an incremental update that overlaps
# it by a week and is delivered twice.
PANEL_LOADS = (
    (date.min, date(2020, 6, 30)),
    (date(2020, 6, 24), date.max),
    (date(2020, 6, 24), date.max),
)
# Inclusive training cutoff date for saved models.
LAST_TRAINING_DAY = date(2020, 6, 30)
# Boundary timestamps between consecutive report batches.
REPORT_CUTOFFS = (datetime(2020, 5, 1, tzinfo=UTC), datetime(2020, 7, 1, tzinfo=UTC))


def case_panel_merge(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Merge the wide case feeds and the lookup table into the stored country-by-day panel."""
    return panel_merge.merge_tables(RawTables(spark, inputs), CsvStore(spark, output))


def case_panel_from_csv(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Build the stored panel from the delivered CSV files, dropping malformed lines."""
    files = RawTables(spark, inputs).deliveries()
    return panel_merge.merge_deliveries(files, CsvStore(spark, output))


def cases_and_graph_study(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    focus: str = FOCUS_COUNTRY,
    reuse_panel: bool = False,
) -> DataFrame:
    """Report first deaths, rates, the focus country's neighbourhood and centrality per country.

    If ``reuse_panel`` is set, the study uses the existing panel under ``output``.
    """
    store = CsvStore(spark, output)
    if not reuse_panel:
        stages.PANEL.write(RawTables(spark, inputs), store)
    return run_case_study(store, focus)


def mobility_study(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    focus: str = FOCUS_COUNTRY,
    seed: int = SEED,
    reuse_panel: bool = False,
) -> DataFrame:
    """Write rolling features, rank countries, correlate mobility with cases and tune two models.

    If ``reuse_panel`` is set, the study uses the existing panel under ``output``.
    """
    tables = RawTables(spark, inputs)
    store = CsvStore(spark, output)
    if not reuse_panel:
        stages.PANEL.write(tables, store)
    return run_mobility_study(tables, store, focus, seed)


def staged_tables_restart(
    spark: SparkSession, inputs: Inputs, output: str | None = None
) -> DataFrame:
    """Run any incomplete panel, edges and features stages, and return their control totals.

    The first run builds only the panel, and a second run resumes from the stored output. Calling
    this again after an interruption completes the remaining stages.
    """
    tables = RawTables(spark, inputs)
    store = CsvStore(spark, output)
    stages.run_stages(tables, store, [stages.PANEL])
    stages.run_stages(tables, store)
    return stages.control_totals(store)


def panel_incremental_upsert(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Upsert feed data from ``first_day`` to ``last_day`` into the stored panel.

    If neither bound is given, the full history is loaded using the ranges in ``PANEL_LOADS``.
    """
    tables = RawTables(spark, inputs)
    series, lookup = tables.series(), tables.lookup()
    panel = PanelTable(spark, resolve_output_folder(spark, output))
    date_range = first_day or date.min, last_day or date.max
    for start, end in [date_range] if first_day or last_day else PANEL_LOADS:
        panel.load(series, lookup, start, end)
    return panel.table.read()


def place_features_refresh(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    issued_from: datetime | None = None,
    issued_before: datetime | None = None,
) -> DataFrame:
    """Incrementally refresh the stored place features from reports issued in a time range.

    If neither bound is given, all reports are loaded in batches split at ``REPORT_CUTOFFS``.
    """
    reports = RawTables(spark, inputs).reports()
    features = PlaceFeatureTable(spark, resolve_output_folder(spark, output))
    cutoffs = () if issued_from or issued_before else REPORT_CUTOFFS
    for start, end in pairwise([issued_from, *cutoffs, issued_before]):
        batch = (
            reports if start is None else reports.filter(F.col("updated_at") >= start)
        )
        features.load(batch if end is None else batch.filter(F.col("updated_at") < end))
    return features.table.read()


def stored_model_scoring(
    spark: SparkSession,
    inputs: Inputs,
    output: str | None = None,
    label: str = DEATHS_LABEL,
    features: Sequence[str] = DEATHS_FEATURES,
    last_day: date = LAST_TRAINING_DAY,
    seed: int = SEED,
) -> DataFrame:
    """Tune and save both regressions on data up to ``last_day``, then reload to score the rest."""
    models_dir = child_path(resolve_output_folder(spark, output), "tuned_models")
    stored_models.train(spark, inputs, models_dir, label, features, last_day, seed)
    scored = stored_models.score_days(
        spark, inputs, models_dir, after=last_day, also=[label]
    )
    return scored.withColumn(label, F.col(label).cast("double")).withColumnRenamed(
        label, "label"
    )

"""Train and score the models on a dataset directory. Predictions are for held-out rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from tripmill.plans.ledger.entries import ENTRY_KEY, get_lines_with_run_size
from tripmill.plans.models import cash, demand, tariff, tips, usage
from tripmill.plans.models.attribution import attribute_usage_change
from tripmill.plans.workspace import Workspace
from tripmill.schemas import JOB_TYPES, PICKUP
from tripmill.sources import storage
from tripmill.sources.frames import dataset_path, read_dataset

_TRIP_COLUMNS = ("pulocationid", PICKUP, "fare_amount")


def predict_card_tip(
    spark: SparkSession, data_dir: str, file_month: str = "2023-03"
) -> DataFrame:
    """Predict card tips for ``file_month`` with a saved model trained on earlier months.

    Only card tips are recorded, so only card trips can be used for training. Returns one row per
    plausible card trip, with the actual and predicted tip.
    """
    workspace = Workspace(spark, data_dir)
    trips = workspace.trips
    tips.train_tip_model(
        workspace.table("model"), trips.filter(col("file_month") < file_month)
    )
    held_out = tips.filter_card_trips(trips.filter(col("file_month") == file_month))
    return tips.with_predicted_tip(
        held_out.select(*_TRIP_COLUMNS, "tip_amount"), workspace.table("model")
    )


def predict_cash_payment(
    spark: SparkSession, data_dir: str, file_month: str = "2023-03"
) -> DataFrame:
    """Predict the cash probability for trips in ``file_month``, training on earlier months.

    Trips with no recorded payment type are scored so that their revenue can be allocated. Card and
    cash trips are also scored, for validation.
    """
    trips = read_dataset(spark, data_dir, "trips")
    model = cash.train_cash_model(trips.filter(col("file_month") < file_month))
    card_cash_or_unrecorded = coalesce("payment_type", lit(0)).isin(0, 1, 2)
    held_out = trips.filter((col("file_month") == file_month) & card_cash_or_unrecorded)
    scored = cash.with_cash_probability(held_out, model)
    return scored.select(*_TRIP_COLUMNS, "payment_type", "cash_probability")


def fit_fare_tariff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the standard tariff from metered fares, per vendor and file month.

    A price change across all vendors indicates a new tariff; a change for a single vendor indicates
    a faulty meter.
    """
    return tariff.fit_tariffs(read_dataset(spark, data_dir, "trips"))


def flag_off_tariff_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standard-rate trips whose fare is an outlier for their distance and duration.

    Either the fare or a meter reading is wrong, and a few such rows can distort a zone's revenue.
    """
    return tariff.find_off_tariff_trips(read_dataset(spark, data_dir, "trips"))


def forecast_zone_demand(
    spark: SparkSession,
    data_dir: str,
    history_start: date = date(2023, 1, 1),
    first_day: date = date(2023, 3, 25),
) -> DataFrame:
    """Forecast each zone's daily trips for one week, alongside the actual counts.

    Recent days are weighted more heavily because demand shifts between zones. Returns one row per
    zone and day.
    """
    trips, zones = (read_dataset(spark, data_dir, name) for name in ("trips", "zones"))
    return demand.forecast_demand(trips, zones, history_start, first_day)


def cluster_zones_by_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pickup zones into four clusters by their hourly trip distribution.

    Zones in a cluster need cabs at the same hours, regardless of trip volume. Zones with too few
    trips are excluded.
    """
    return demand.cluster_zones(read_dataset(spark, data_dir, "trips"))


def fit_usage_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit how each job's usage scales with table size, with tuning off and on.

    A ``growth_exponent`` above 1 indicates superlinear scaling: the job's cost grows faster than
    its data.
    """
    return usage.fit_scaling(_read_lines_with_run_size(spark, data_dir))


def predict_job_usage(
    spark: SparkSession, data_dir: str, first_date: str = "20230320"
) -> DataFrame:
    """Predict the daily jobs' usage from ``first_date`` onwards, training on earlier runs.

    Only features known before a run starts are used, so the predictions are suitable for budgeting.
    Returns one row per held-out batch, with the actual and predicted usage.
    """
    lines = _read_lines_with_run_size(spark, data_dir).filter(
        col("job_type").isin(*JOB_TYPES)
    )
    is_history = col("run_date") < first_date
    predicted = usage.with_predicted_usage(
        lines.filter(~is_history), lines.filter(is_history)
    )
    return predicted.select(*ENTRY_KEY, "duration_seconds", "predicted_seconds")


def explain_usage_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each job's usage change since its baseline to data growth, settings and chance.

    Shows whether a job costs more because of data volume or configuration. Returns one row per
    deployment, job and cause. Settings for old baselines are read from ``batch_archive``, if the
    dataset has one.
    """
    tables = ("performance_log", "daily_runs", "batch_usage")
    lines, runs, batches = (read_dataset(spark, data_dir, name) for name in tables)
    if storage.exists(spark, dataset_path(data_dir, "batch_archive")):
        archive = read_dataset(spark, data_dir, "batch_archive")
        batches = batches.unionByName(archive.join(batches, "batch_id", "left_anti"))
    return attribute_usage_change(lines, runs, batches)


def _read_lines_with_run_size(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_dataset(spark, data_dir, "performance_log")
    return get_lines_with_run_size(lines, read_dataset(spark, data_dir, "daily_runs"))

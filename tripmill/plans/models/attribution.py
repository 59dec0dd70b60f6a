"""Attribute a job's change in usage since its baseline run to its causes.

Effects are multiplicative, so the log ratio of latest to baseline usage is decomposed into a sum:

* data growth: the job type's growth exponent times the change in log input rows;
* each changed setting: the effect of the same change on that job type across all deployments,
  estimated jointly by ridge regression so that co-occurring changes are not double-counted;
* chance: the residual.

Setting effects are observational associations, not the results of controlled experiments.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    flatten,
    isnotnull,
    lit,
    log,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    size,
    stddev_pop,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from tripmill.functions.parsing import run_sort_key
from tripmill.functions.settings import diff_settings, effective_settings
from tripmill.operators.combine import broadcast_if_small, with_label_columns, union_all
from tripmill.plans.ledger.entries import get_lines_with_run_size, with_late_usage
from tripmill.schemas import JOB_KEY
from tripmill.session import checkpointed

# A setting change's estimated effect is shrunk by half when it is observed in this many jobs.
_SHRINKAGE_PRIOR_JOBS = 10

# Skip the regression if the label's stddev is at most this: setting effects are not identifiable.
_SPREAD_EPSILON = 1e-6


def attribute_usage_change(
    lines: DataFrame, daily_runs: DataFrame, batch_usage: DataFrame
) -> DataFrame:
    """Return one row per job and ``cause``: ``data_growth``, each changed ``setting``, ``chance``.

    Compares each job's first and last runs with reported usage and a known input size. Per job,
    ``explained_seconds`` sums to ``change_seconds`` and ``share`` sums to 1; the share is null if
    usage did not change. Enabling or disabling tuning counts as a change to the setting ``tuned``.

    Late-arriving usage, reported after the run was logged, is included. ``settings_basis`` is
    ``recorded`` if both compared batches have recorded settings, ``stand_in`` if another batch is
    used as a fallback for either, and ``unknown`` if the job's settings are unavailable.
    """
    lines = checkpointed(
        get_lines_with_run_size(with_late_usage(lines, batch_usage), daily_runs)
    )
    baseline = col("baseline")
    latest = col("latest")
    log_change = log(latest["duration_seconds"] / baseline["duration_seconds"])
    log_growth = log(latest["input_rows"] / baseline["input_rows"])
    expected_log_change = coalesce("exponent", lit(0.0)) * log_growth
    jobs = checkpointed(
        _with_setting_changes(_get_first_and_last_runs(lines), batch_usage)
        .join(broadcast_if_small(_fit_growth_exponents(lines)), "job_type", "left")
        .select(
            *JOB_KEY,
            baseline["run_id"].alias("baseline_run_id"),
            latest["run_id"].alias("latest_run_id"),
            baseline["duration_seconds"].alias("baseline_seconds"),
            (latest["duration_seconds"] - baseline["duration_seconds"]).alias(
                "change_seconds"
            ),
            log_change.alias("log_change"),
            (log_change - expected_log_change).alias("beyond_growth"),
            "settings_basis",
            "changes",
        )
    )

    growth_effect = col("log_change") - col("beyond_growth")
    effects = union_all(
        [
            with_label_columns(jobs, cause="data_growth", effect=growth_effect),
            _estimate_setting_and_residual_effects(jobs),
        ]
    )
    # Scale by the logarithmic mean of baseline and latest usage so the seconds sum exactly.
    log_mean = coalesce(try_divide("change_seconds", "log_change"), "baseline_seconds")
    return effects.select(
        *JOB_KEY,
        "baseline_run_id",
        "latest_run_id",
        "baseline_seconds",
        "change_seconds",
        "settings_basis",
        "cause",
        "change.*",
        (col("effect") * log_mean).alias("explained_seconds"),
        try_divide("effect", "log_change").alias("share"),
    )


def _get_first_and_last_runs(lines: DataFrame) -> DataFrame:
    """Return the first and last run of each multi-run job, using each run's last logged batch."""
    line = struct("run_id", "batch_id", "duration_seconds", "input_rows", "tuned")
    return (
        lines.withColumn("order", struct("run_date", run_sort_key(col("run_id"))))
        .groupBy(*JOB_KEY)
        .agg(
            min_by(line, struct("order", -col("line_no"))).alias("baseline"),
            max_by(line, struct("order", "line_no")).alias("latest"),
        )
        .filter(col("baseline.run_id") != col("latest.run_id"))
    )


def _fit_growth_exponents(lines: DataFrame) -> DataFrame:
    """Fit each job type's log-log slope of usage on size, within deployment and tuning state."""
    regression_cols = (log("duration_seconds"), log("input_rows"))
    return (
        lines.groupBy(*JOB_KEY, "tuned")
        .agg(
            regr_sxy(*regression_cols).alias("together"),
            regr_sxx(*regression_cols).alias("spread"),
        )
        .groupBy("job_type")
        .agg(try_divide(F.sum("together"), F.sum("spread")).alias("exponent"))
    )


def _with_setting_changes(jobs: DataFrame, batch_usage: DataFrame) -> DataFrame:
    """Add ``changes``, the settings that differ between a job's baseline and latest batch.

    If the baseline or latest batch has no recorded settings, fall back to the job's oldest or
    newest successful batch with settings, respectively.
    """
    batches_with_settings = batch_usage.filter(isnotnull("settings")).withColumn(
        "settings", effective_settings(col("settings"))
    )
    for side in ("baseline", "latest"):
        side_settings = batches_with_settings.select("batch_id", "settings").toDF(
            f"{side}_batch", f"{side}_settings"
        )
        jobs = jobs.join(
            side_settings, col(f"{side}.batch_id") == col(f"{side}_batch"), "left"
        )
    sort_key = struct("create_time", "batch_id")
    fallback_settings = (
        batches_with_settings.filter(col("batch_state") == "SUCCEEDED")
        .groupBy(*JOB_KEY)
        .agg(
            min_by("settings", sort_key).alias("oldest"),
            max_by("settings", sort_key).alias("newest"),
        )
    )

    def tuned_as_setting(side: str) -> Column:
        state = col(f"{side}.tuned").cast("string")
        entry = struct(lit("tuned").alias("setting"), state.alias("chosen"))
        return when(state.isNotNull(), array(entry))

    old_settings = coalesce("baseline_settings", "oldest")
    new_settings = coalesce("latest_settings", "newest")
    diffs = array(
        diff_settings(old_settings, new_settings),
        diff_settings(tuned_as_setting("baseline"), tuned_as_setting("latest")),
    )
    basis = (
        when(isnotnull("baseline_settings") & isnotnull("latest_settings"), "recorded")
        .when(old_settings.isNotNull() & new_settings.isNotNull(), "stand_in")
        .otherwise("unknown")
    )
    return jobs.join(fallback_settings, JOB_KEY, "left").withColumns(
        {"changes": flatten(array_compact(diffs)), "settings_basis": basis}
    )


def _estimate_setting_and_residual_effects(jobs: DataFrame) -> DataFrame:
    """Split ``beyond_growth`` into an ``effect`` per changed setting and one for the residual."""

    def to_token(change: Column) -> Column:
        return to_json(struct("job_type", change.alias("change")))

    job_rows = with_label_columns(jobs, cause="chance").withColumn(
        "tokens", transform("changes", to_token)
    )
    change_rows = with_label_columns(jobs, cause="setting").withColumn(
        "change", explode("changes")
    )
    effects_df = union_all(
        [job_rows, change_rows.withColumn("tokens", array(to_token(col("change"))))]
    )

    train_df = job_rows.filter(size("changes") > 0)
    job_count, label_stddev = train_df.agg(
        count("*"), stddev_pop("beyond_growth")
    ).first()
    if job_count and label_stddev > _SPREAD_EPSILON:
        regression = LinearRegression(
            labelCol="beyond_growth",
            fitIntercept=False,
            standardization=False,
            # Spark divides the penalty by the label's stddev, and the loss by the row count.
            regParam=_SHRINKAGE_PRIOR_JOBS * label_stddev / job_count,
        )
        vocab_size = train_df.select(explode("tokens")).distinct().count()
        vectorizer = CountVectorizer(
            inputCol="tokens", outputCol="features", vocabSize=vocab_size
        )
        effects_df = (
            Pipeline(stages=[vectorizer, regression])
            .fit(train_df)
            .transform(effects_df)
        )
    else:
        effects_df = effects_df.withColumn("prediction", lit(0.0))

    prediction = col("prediction")
    residual = col("beyond_growth") - prediction
    effect = when(col("cause") == "setting", prediction).otherwise(residual)
    return effects_df.select(*jobs.columns, "cause", "change", effect.alias("effect"))

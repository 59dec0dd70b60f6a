"""Model how job usage scales with table size, and predict the usage of future runs.

Usage follows a power law in input rows, so all models are fitted in log space. The inputs are
ledger lines joined to their runs, as returned by ``ledger.entries.get_lines_with_run_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    isnotnull,
    lit,
    log,
    regr_intercept,
    regr_r2,
    regr_slope,
    when,
)

from tripmill.operators.combine import broadcast_if_small, join_null_safe
from tripmill.session import checkpointed

_MIN_FIT_LINES = 10

# Grouping keys from coarse to fine: each level is fitted on the residuals of the previous levels.
_OFFSET_LEVELS = (
    ("job_type", "tuned"),
    ("deployment_id",),
    ("deployment_id", "job_type", "tuned"),
)

# An offset is shrunk by half when it is estimated from this many lines.
_SHRINKAGE_PRIOR_LINES = 3


def fit_scaling(lines: DataFrame) -> DataFrame:
    """Fit a power law of usage in input rows per job type and tuning state, across deployments.

    The fit is null if either the input rows or the usage is constant.
    """
    regression_cols = (_log_usage(), _log_size())
    has_variance = (F.min("input_rows") < F.max("input_rows")) & (
        F.min("duration_seconds") < F.max("duration_seconds")
    )
    return (
        lines.filter(isnotnull("tuned"))
        .groupBy("job_type", "tuned")
        .agg(
            count("*").alias("batch_count"),
            when(has_variance, exp(regr_intercept(*regression_cols))).alias(
                "seconds_at_million"
            ),
            when(has_variance, regr_slope(*regression_cols)).alias("growth_exponent"),
            when(has_variance, regr_r2(*regression_cols)).alias("r_squared"),
        )
        .filter(col("batch_count") >= _MIN_FIT_LINES)
    )


def with_predicted_usage(planned: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``predicted_seconds`` to planned jobs, training on the ledger lines of earlier runs.

    ``planned`` requires ``deployment_id``, ``job_type``, ``input_rows`` and ``tuned``. The model is
    a power law per job type with hierarchical offsets. Offsets shrink towards 0 for small samples,
    so a deployment without history falls back to the pooled prediction for all deployments.
    """
    history = checkpointed(
        history.select(
            "deployment_id", "job_type", "tuned", "input_rows", "duration_seconds"
        )
    )
    mean_log_usage = history.agg(avg(_log_usage())).first()[0] or 0.0
    exponent = coalesce(regr_slope(_log_usage(), _log_size()), lit(0.0))
    intercept = avg(_log_usage()) - exponent * avg(_log_size())
    coefficients = broadcast_if_small(
        history.groupBy("job_type").agg(
            exponent.alias("_exponent"), intercept.alias("_intercept")
        )
    )

    def with_power_law_estimate(df: DataFrame) -> DataFrame:
        estimate = col("_intercept") + col("_exponent") * _log_size()
        joined = join_null_safe(df, coefficients, ["job_type"], "left")
        return joined.select(
            *df.columns, coalesce(estimate, lit(mean_log_usage)).alias("_estimate")
        )

    fitted, predicted = with_power_law_estimate(history), with_power_law_estimate(
        planned
    )
    for group_keys in _OFFSET_LEVELS:
        residual_sum = F.sum(_log_usage() - col("_estimate"))
        offset = residual_sum / (count("*") + _SHRINKAGE_PRIOR_LINES)
        offsets = broadcast_if_small(
            fitted.groupBy(*group_keys).agg(offset.alias("_offset"))
        )
        fitted, predicted = (
            _apply_offsets(df, offsets, group_keys) for df in (fitted, predicted)
        )
    return predicted.select(
        *planned.columns, exp("_estimate").alias("predicted_seconds")
    )


def _apply_offsets(
    df: DataFrame, offsets: DataFrame, join_keys: tuple[str, ...]
) -> DataFrame:
    estimate = col("_estimate") + coalesce("_offset", lit(0.0))
    joined = join_null_safe(df, offsets, join_keys, "left")
    return joined.withColumn("_estimate", estimate).drop("_offset")


def _log_usage() -> Column:
    return log("duration_seconds")


def _log_size() -> Column:
    return log(col("input_rows") / 1_000_000)

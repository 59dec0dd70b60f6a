"""Fault injection for verifying that a failed run can resume on a new cluster or file system."""

from __future__ import annotations

from dataclasses import replace

from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from tripmill.operators.combine import union_all
from tripmill.plans.daily.jobs import DAILY_JOBS, Job
from tripmill.plans.daily.run import Deployment, run_day

_INJECTED_FAILURE_MESSAGE = "Stopped on purpose by the recovery drill."


def run_with_injected_failure(
    spark: SparkSession, deployment: Deployment, run_date: str, at: Job
) -> None:
    """Run the daily jobs sequentially, injecting a failure while job ``at`` writes its output."""

    def compute_with_failure(*inputs: DataFrame) -> DataFrame:
        failing_df = spark.range(1, numPartitions=1).filter(
            raise_error(_INJECTED_FAILURE_MESSAGE).isNull()
        )
        return union_all([at.compute(*inputs), failing_df.drop("id")])

    jobs = [
        replace(job, compute=compute_with_failure) if job == at else job
        for job in DAILY_JOBS
    ]
    try:
        run_day(spark, deployment, run_date, jobs, concurrent=False)
    except SparkRuntimeException as error:
        if _INJECTED_FAILURE_MESSAGE not in str(error):
            raise

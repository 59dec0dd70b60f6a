"""Synthetic runs, task attempts, batches and ledger lines for tests with hard-coded expectations."""

import json

from tests.support import at, create_df
from tripmill.schemas import BATCH_USAGE_SCHEMA, JOB_TYPES, TASK_RESULT_SCHEMA

A, B, C, D = JOB_TYPES

_RUN_SCHEMA = """
    deployment_id long, run_id string, run_date string, run_state string,
    started_at timestamp_ntz, ended_at timestamp_ntz, input_rows long, tuned boolean
"""
_LINE_SCHEMA = """
    deployment_id long, line_no long, run_id string, job_type string, batch_id string,
    duration_seconds double, total_dcu_hours double
"""


def run(run_id, day=1, state="success", **overrides):
    """Build a run record for deployment 1 on the given day of January 2023."""
    defaults = {
        "deployment_id": 1,
        "run_date": f"202301{day:02d}",
        "input_rows": 1_000_000,
    }
    return {**defaults, "run_id": run_id, "run_state": state, **overrides}


def task(run_id, batch_id, try_number=1, job=A):
    """Build a task attempt whose return value holds the batch name, or is null without a batch."""
    return_value = batch_id and json.dumps({"name": f"projects/p/batches/{batch_id}"})
    return (1, run_id, f"run_spark_{job}", try_number, at("2023-01-01"), return_value)


def make_batch(batch_id, seconds=0, state="SUCCEEDED", chosen=(), **overrides):
    """Build a batch record for job A with its DCU usage and ``chosen`` (setting, value) pairs."""
    return {
        "batch_id": batch_id,
        "deployment_id": 1,
        "job_type": A,
        "batch_state": state,
        "create_time": at("2023-01-01"),
        "runtime_info": {
            "approximate_usage": {"milli_dcu_seconds": round(seconds * 1000)}
        },
        "settings": [
            {"setting": setting, "chosen": value} for setting, value in chosen
        ],
        **overrides,
    }


def create_runs_df(spark, runs):
    return create_df(spark, _RUN_SCHEMA, runs)


def create_tasks_df(spark, tasks):
    return create_df(spark, TASK_RESULT_SCHEMA, tasks)


def create_batches_df(spark, batches):
    return create_df(spark, BATCH_USAGE_SCHEMA, batches)


def create_ledger_df(spark, lines, first_line=1):
    """Create the ledger for deployment 1 from ordered (run, job, batch, seconds) tuples."""
    numbered_lines = enumerate(lines, first_line)
    return create_df(
        spark,
        _LINE_SCHEMA,
        [(1, line_no, *line, None) for line_no, line in numbered_lines],
    )

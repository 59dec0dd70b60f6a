"""Tests for the operations reports against hand-computed rows."""

from datetime import date

import pytest

from tests.records import (
    A,
    B,
    make_batch,
    create_batches_df,
    run,
    create_runs_df,
    task,
    create_tasks_df,
)
from tests.support import assert_rows_equal, at
from tripmill.plans.operations import choices, runs, tries
from tripmill.plans.operations.capacity import compute_daily_peak_concurrency
from tripmill.schemas import JOB_TYPES


def january_date(day):
    return date(2023, 1, day)


def test_finds_gaps_before_between_after_and_without_successful_runs(spark):
    states = {
        1: "failed",
        2: "success",
        3: "success",
        5: "failed",
        7: "success",
        9: "running",
    }
    run_records = [run(f"r{day}", day, state) for day, state in states.items()]
    run_records += [run("again", 3, "failed"), run("fine", 1, deployment_id=3)]
    run_records += [run(f"r{day}", day, "failed", deployment_id=2) for day in (4, 6)]
    assert_rows_equal(
        runs.find_run_gaps(create_runs_df(spark, run_records)),
        [
            (1, january_date(1), january_date(1), 1, 1, False),
            (1, january_date(4), january_date(6), 3, 1, False),
            (1, january_date(8), january_date(9), 2, 1, True),
            (2, january_date(4), january_date(6), 3, 2, True),
        ],
    )


@pytest.mark.parametrize(
    ("first_end", "second_end", "overlaps"),
    [
        ("10:30", "11:00", [1200.0]),
        ("10:30", None, [1200.0]),
        (None, "10:15", [300.0]),
        (None, None, [None]),
        ("10:10", None, []),
    ],
)
def test_detects_overlap_when_either_run_is_in_progress(
    spark, first_end, second_end, overlaps
):
    def make_timed_run(run_id, start, end):
        start, end = (time and at(f"2023-01-01 {time}") for time in (start, end))
        return run(run_id, started_at=start, ended_at=end)

    run_records = [
        make_timed_run("one", "10:00", first_end),
        make_timed_run("two", "10:10", second_end),
    ]
    run_records += [make_timed_run("elsewhere", "10:05", None) | {"deployment_id": 2}]
    expected = [
        (1, "two", at("2023-01-01 10:10"), "one", seconds) for seconds in overlaps
    ]
    assert_rows_equal(
        runs.find_overlapping_runs(create_runs_df(spark, run_records)), expected
    )


def test_peak_concurrency_counts_multi_day_batch_on_days_without_events(spark):
    intervals = [
        ("01 08:00", "04 09:00"),
        ("01 10:00", "01 11:00"),
        ("01 11:00", "01 12:00"),
    ]
    batches = [
        make_batch(
            start, create_time=at(f"2023-01-{start}"), end_time=at(f"2023-01-{end}")
        )
        for start, end in intervals
    ]
    assert_rows_equal(
        compute_daily_peak_concurrency(create_batches_df(spark, batches)),
        [
            (january_date(1), 3, 2, 2, at("2023-01-01 10:00")),
            (january_date(2), 0, 0, 1, at("2023-01-02")),
            (january_date(3), 0, 0, 1, at("2023-01-03")),
            (january_date(4), 0, 1, 1, at("2023-01-04")),
        ],
    )


def test_retry_cost_reports_earlier_attempts_as_unlogged_usage(spark):
    tasks = [task("r1", "b1"), task("r1", "b1"), task("r1", "b2", 2), task("r2", None)]
    batches_df = create_batches_df(spark, [make_batch("b1", 3), make_batch("b2", 1)])
    costs_df = tries.compute_retry_cost(create_tasks_df(spark, tasks), batches_df)
    assert_rows_equal(costs_df, [(1, A, 2, 1, 3, 1.0, 3.0, 0.75)])


def test_bottleneck_delay_is_gap_between_last_two_job_end_times(spark):
    end_minutes = dict(zip(JOB_TYPES, (10, 25, 20, 20)))
    tasks = [task("whole", job, job=job) for job in JOB_TYPES] + [task("partial", A)]
    batches = [
        make_batch(job, end_time=at(f"2023-01-01 10:{end}"))
        for job, end in end_minutes.items()
    ]
    assert_rows_equal(
        tries.find_bottleneck_jobs(
            create_tasks_df(spark, tasks), create_batches_df(spark, batches)
        ),
        [(1, job, 1, *((1, 300.0) if job == B else (0, 0.0))) for job in JOB_TYPES],
    )


def test_failures_are_counted_by_effective_setting_value(spark):
    duplicate_settings = [("memory", "8g"), ("memory", "4g")]
    batches = [
        make_batch(
            "b1", 2, "FAILED", duplicate_settings, state_message="Out of Memory"
        ),
        make_batch("b2", 5, "SUCCEEDED", [("memory", "4g")]),
        make_batch("b3", 9, "CANCELLED", [("memory", "4g")]),
    ]
    failures_df = choices.count_failures_by_setting(create_batches_df(spark, batches))
    assert_rows_equal(failures_df, [(A, "memory", "4g", 2, 1, 1, 0.5, 2.0)])


def test_small_sample_values_are_flagged_and_never_outrank_well_sampled_values(spark):
    batches = [make_batch(f"b{i}", 10, chosen=[("memory", "8g")]) for i in range(5)]
    batches += [make_batch("lucky", 4, chosen=[("memory", "4g"), ("cores", "2")])]
    batches += [make_batch("broken", 1, "FAILED", [("disk", "ssd")])]
    tasks = [task("r", batch["batch_id"], i) for i, batch in enumerate(batches)]
    runs_df = create_runs_df(spark, [run("r", input_rows=2_000_000)])
    assert_rows_equal(
        choices.find_cheapest_setting_values(
            create_tasks_df(spark, tasks), create_batches_df(spark, batches), runs_df
        ),
        [
            (A, 1_000_000, "memory", "8g", 5, 5.0, 2, 1 - 5 / 4.5, False),
            (A, 1_000_000, "cores", "2", 1, 2.0, 1, 0.0, True),
            (A, 1_000_000, "disk", "ssd", 0, None, 1, None, True),
        ],
    )

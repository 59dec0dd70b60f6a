"""Names and layouts of the records that the jobs read."""

from collections.abc import Iterable

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"

# Trips have no id, so these columns identify one. The most telling come first, for quick sorts.
TRIP_KEY = [PICKUP, DROPOFF, "pulocationid", "dolocationid", "vendorid", "file_month"]

# The four daily jobs, as the scheduler and the ledger name them.
JOB_TYPES = ("job_a_joins", "job_b_scaling", "job_c_skew", "job_d_memory")

# Run ids and job types recur across deployments, so each is identified within its deployment.
RUN_KEY = ["deployment_id", "run_id"]
JOB_KEY = ["deployment_id", "job_type"]
JOB_RUN_KEY = ["deployment_id", "run_id", "job_type"]

TRIP_SCHEMA = """
    file_month string, vendorid bigint,
    tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,
    passenger_count double, trip_distance double, ratecodeid double, store_and_fwd_flag string,
    pulocationid bigint, dolocationid bigint, payment_type bigint,
    fare_amount double, extra double, mta_tax double, tip_amount double, tolls_amount double,
    improvement_surcharge double, congestion_surcharge double, airport_fee double,
    total_amount double
"""

ZONE_SCHEMA = "locationid bigint, borough string, zone string, service_zone string"

TASK_RESULT_SCHEMA = """
    deployment_id bigint, run_id string, task_id string, try_number int,
    pushed_at timestamp_ntz, return_value string
"""

BATCH_USAGE_SCHEMA = """
    batch_id string, deployment_id bigint, job_type string, batch_state string,
    create_time timestamp_ntz, end_time timestamp_ntz,
    runtime_info struct<
        approximate_usage: struct<milli_dcu_seconds: bigint>,
        usage_metrics: struct<total_dcu_hours: double>
    >,
    settings array<struct<setting: string, chosen: string>>,
    state_message string
"""


def order_pickup_first(columns: Iterable[str]) -> list[str]:
    """Trip columns in the order to group by.

    An aggregation that outgrows memory sorts, and does so quickly only if the first key tells
    most rows apart.
    """
    return sorted(columns, key=lambda name: name.lower() != PICKUP)

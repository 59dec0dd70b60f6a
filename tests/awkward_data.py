"""A small edge-case dataset. All test data here, including the malformed text, is synthetic."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import at, dataset
from tripmill.schemas import DROPOFF, JOB_TYPES, PICKUP

# Month boundaries, both New York DST transitions, and gaps right around ten minutes and one hour.
PICKUP_TIMES = [
    None,
    "1969-12-31 23:59:59.5",
    "2022-11-06 01:30",
    "2022-12-25 00:00",
    "2022-12-31 00:00",
    "2022-12-30 23:59:59.999999",
    "2023-01-01 00:00",
    "2023-01-31 23:50",
    "2023-01-31 23:59:59.999999",
    "2023-02-01 00:00",
    "2023-02-01 00:10:00.000001",
    "2023-02-01 00:50",
    "2023-02-01 01:00",
    "2023-03-01 00:00",
    "2023-03-12 01:55",
    "2023-03-12 02:05",
    "2023-03-12 03:05",
    "2023-03-31 23:59:59",
    "2023-04-01 00:00",
    "2036-02-29 12:00",
]

RUN_IDS = [
    "scheduled__2023-01-02T00:00:00+00:00",
    "manual__2023-01-01T16:00:00-08:00",
    "manual__2023-01-01T23:59:59.999999+00:00",
    "manual__2023-01-02T05:00:00+05:30",
    "manual__2023-01-03T00:00:00Z",
    "manual__2023-02-30T00:00:00+00:07",
    "run_10",
    "run_9",
    "run_009",
    "run_" + "9" * 25,
    "check__x",
    ' Übung, "zwei" ',
    "",
]

MALFORMED_IDS = ["4.0", "\t4", "4\n", "٤", "9" * 22, "  ", None]
ZONE_LOOKUP_ROWS = [
    ("1", "North", "One", "Core"),
    ("1", "North", "One", "Core"),
    (" +002 ", "NORTH ", 'Two, "the Loop"', None),
    ("2", None, "Twö\nagain", "N/A"),
    ("-3", " ", "Back\\slash", "#Outer"),
    ("7", "South", "Unused", "Outer"),
    *[(malformed_id, "South", "Bad id", "Outer") for malformed_id in MALFORMED_IDS],
    (None, None, None, None),
]

LEDGER_LINES = [
    "run_id,job_type,batch_id,duration_seconds,total_dcu_hours",
    "run_2,job_a_joins,b1,1.5,4e-05",
    "run_10,job_a_joins,b2,+.5,-1.",
    "x+00:00,job_c_skew,b3,None,nan",
    "trial,job_c_skew,b4,1e999,0",
    "run_" + "9" * 20 + ",job_c_skew,b5,1d,0x1",
    "run,3,job_a_joins,b6,1,1",
    ",job_d_memory,b7,1,1",
    '"run_4",job_d_memory,b8, 1,1',
    "run_5,job_d_mem",
    "run_6,JOB_A_JOINS,b9,2,2",
    "",
    " ",
]


def write_dataset(folder: Path, empty: bool = False) -> str:
    """Write all tables to ``folder`` as Parquet, using the schemas of the provided datasets."""
    choice = random.Random(7).choice
    trips = [_random_trip(choice) for _ in range(250)]
    trips += [
        {**row, "file_month": choice(["2023-02", "2023-03"])} for row in trips[:40] * 2
    ]
    trips += [
        {**row, "pulocationid": 2**63 - 1 - i % 2} for i, row in enumerate(trips[:12])
    ]
    trips += [
        {**row, "total_amount": -(row["total_amount"] or 1)} for row in trips[20:60]
    ]
    february_trips = [row for row in trips if row["file_month"] == "2023-02"]
    reissued = february_trips[10:] + [
        {**row, "tip_amount": 9.99} for row in february_trips[5:15]
    ]
    reissued += [
        {**_random_trip(choice), "file_month": month}
        for month in ("2023-02", "2023-06")
    ]
    runs = [(deployment, run_id) for deployment in (1, 2**62 + 1) for run_id in RUN_IDS]
    tables = {
        "trips": trips,
        "trips_reissued": [
            {**row, "booking_channel": choice(["app", None])} for row in reissued
        ],
        "zone_lookup": ZONE_LOOKUP_ROWS,
        "zones": [
            (1, "North", "One", "Core"),
            (2, None, None, None),
            (5, "West", "Closed", None),
        ],
        "daily_runs": [_random_daily_run(choice, *run) for run in runs[2:]],
        "task_results": [
            (
                *run,
                f"run_spark_{job}",
                attempt,
                at(choice(PICKUP_TIMES[6:])),
                _random_return_value(choice),
            )
            for run in runs
            for job in (*JOB_TYPES[:2], "job_e")
            for attempt in (2, 1)
        ]
        * 2,
        "batch_usage": [_batch(choice, batch_no) for batch_no in range(120)],
        "performance_log": [
            _random_log_line(choice, *choice(runs), line_no) for line_no in range(500)
        ],
        "log_files": [
            (1, "\n".join(LEDGER_LINES * 2)),
            (2, "\r\n".join(reversed(LEDGER_LINES)) + "\r\n"),
            (3, ""),
            (4, None),
        ],
    }
    for name, rows in tables.items():
        schema = pq.read_schema(f"{dataset('sf0.001')}/{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        table = pa.Table.from_pylist([] if empty else records, schema)
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def _random_trip(choice) -> dict:
    pickup = at(choice(PICKUP_TIMES))
    return {
        "file_month": choice(
            ["2022-12", "2023-01", "2023-01", "2023-02", "2023-02", "2023-03"]
        ),
        "vendorid": choice([1, None]),
        PICKUP: pickup,
        DROPOFF: pickup and pickup + timedelta(seconds=choice([-5, 0, 0.5, 60, 601.5])),
        "passenger_count": choice([1, None]),
        "ratecodeid": choice([1, 99, None]),
        "store_and_fwd_flag": choice(["N", "n", "", None]),
        "pulocationid": choice([1, 1, 1, 2, -3, 4, None]),
        "dolocationid": choice([1, 2, 6, None]),
        "payment_type": choice([1, 1, 1, 2, 0, None]),
        "fare_amount": choice([0.1, 0.2, 19.99, -19.99, 0.0, 1234567890.07, None]),
        "tip_amount": choice([0.0, 0.07, 4.35, -1.0, None]),
        "total_amount": choice([0.1, 0.2, 0.0, -0.3, 24.34, None]),
    }


def _random_daily_run(choice, deployment: int, run_id: str) -> tuple:
    state = choice(["success", "success", "failed", "running"])
    size = choice([10, 5000, 10**12, 10**12, 0, None])
    tuned = choice([True, True, False, False, None])
    run_date = choice(["20230101", "20230102", "20230105", "20230320", "20230320"])
    started_at = at(choice(PICKUP_TIMES[14:17]))
    ended_at = choice(
        [
            None,
            *(
                started_at + timedelta(seconds=s)
                for s in (-1, 0, 0.25, 600, 3600, 4200)
            ),
        ]
    )
    return (deployment, run_id, run_date, state, started_at, ended_at, size, tuned)


def _random_return_value(choice) -> str | None:
    batch_id = f"b{choice(range(130))}"
    payload = json.dumps({"name": f"projects/p/batches/{batch_id}"})
    edge_cases = [
        None,
        "null",
        "{}",
        payload[:-1],
        payload + " x",
        f"[{payload}]",
        payload.replace('"', "'"),
    ]
    edge_cases += [
        json.dumps({"name": name})
        for name in (None, 7, f"{batch_id}/", {"name": batch_id})
    ]
    return choice(
        [
            payload,
            payload.replace("/", "\\/"),
            json.dumps({"name": batch_id}),
            choice(edge_cases),
        ]
    )


def _batch(choice, batch_no: int) -> tuple:
    created_at = at(choice(PICKUP_TIMES[13:17]))
    ended_at = choice(
        [None, *(created_at + timedelta(seconds=s) for s in (-1, 0, 0.25, 3600))]
    )
    usage = {
        "approximate_usage": choice(
            [None, *({"milli_dcu_seconds": n} for n in (None, 0, 1, 2500))]
        ),
        "usage_metrics": choice(
            [None, *({"total_dcu_hours": n} for n in (None, 0.0, 4e-05))]
        ),
    }
    entries = [
        {
            "setting": choice(["a", "A", "b", None]),
            "chosen": choice(["1", "2", "", None]),
        }
        for _ in range(choice(range(5)))
    ]
    batch_id = "7" if batch_no == 7 else f"b{batch_no}"
    job = choice([*JOB_TYPES[:2], None])
    state = choice([*["SUCCEEDED"] * 4, "FAILED", "CANCELLED"])
    usage_info = choice([usage, usage, None])
    settings = choice([entries, entries, entries, None])
    return (
        batch_id,
        choice([1, 3]),
        job,
        state,
        created_at,
        ended_at,
        usage_info,
        settings,
        None,
    )


def _random_log_line(choice, deployment: int, run_id: str, line_no: int) -> tuple:
    job = choice([*JOB_TYPES[:2] * 3, "job_c_skew", "JOB_A_JOINS"])
    duration_seconds = choice(
        [0.001, 0.1, 0.1, 0.2, 0.3, 98765432.109, 0.0, -1.0, None]
    )
    return (
        deployment,
        line_no,
        run_id,
        job,
        f"b{choice(range(4))}",
        duration_seconds,
        choice([0.5, None]),
    )

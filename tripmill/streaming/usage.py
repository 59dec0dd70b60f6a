"""Stream-stream join that records each job attempt once its task result and usage record arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, explode

from tripmill.plans.ledger.entries import get_batch_metrics, get_job_attempts
from tripmill.schemas import JOB_RUN_KEY
from tripmill.sources.table import Table
from tripmill.streaming.runner import ROCKSDB_STATE_STORE_CONF, StreamJob

_ATTEMPT_KEY = [*JOB_RUN_KEY, "try_number"]

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
# All state stores on an executor share one memory budget. If idle stores exhaust it, active ones
# suffer repeated flushes and cache misses.
_LIGHTWEIGHT_ROCKSDB_CONF = {
    # With changelog checkpointing, a commit leaves the store's rows in its write buffer.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    # Use one join state store per partition instead of four. Existing checkpoints keep their format.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def build_usage_ledger_job(
    task_results: DataFrame, batch_usage: DataFrame, table_location: str
) -> StreamJob:
    """Append one ledger entry per job attempt, regardless of the inputs' arrival order or delay.

    Both sides of the join are kept in Spark's on-disk state store as a few narrow columns, keyed
    by ``batch_id``. A micro-batch looks up only its incoming IDs, and the ledger is never read.
    """
    # Drop attempts with a null batch_id. A filter would make Spark parse the JSON two more times.
    non_null_batch_id = explode(array_compact(array("batch_id")))
    attempts = (
        get_job_attempts(task_results)
        .withColumn("batch_id", non_null_batch_id)
        .dropDuplicates(_ATTEMPT_KEY)
    )
    batch_metrics = get_batch_metrics(batch_usage).dropDuplicates(["batch_id"])
    entries = attempts.join(batch_metrics, "batch_id").select(
        *_ATTEMPT_KEY, *batch_metrics.columns
    )
    state_store_conf = dict(ROCKSDB_STATE_STORE_CONF)
    if entries.sparkSession.conf.get(_STATE_STORE_PROVIDER_KEY, None) in (
        None,
        ROCKSDB_STATE_STORE_CONF[_STATE_STORE_PROVIDER_KEY],
    ):
        state_store_conf |= _LIGHTWEIGHT_ROCKSDB_CONF
    return StreamJob(
        entries, {table_location: Table.commit}, state_settings=state_store_conf
    )

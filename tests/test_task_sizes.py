"""Tests that task counts scale with row counts, keeping per-task memory bounded as tables grow."""

import re
import uuid
from collections.abc import Callable

import pytest

from ledgerfold.ingest.queries import incremental_trans_load
from ledgerfold.metrics.accounts import compute_account_totals
from ledgerfold.metrics.activity import (
    get_point_in_time_account_days,
    get_transactions_in_windows,
)
from ledgerfold.metrics.queries import (
    backfill_customer_metrics,
    feature_validity_intervals,
)
from ledgerfold.operators.sizing import TASK_ROWS_SETTING
from ledgerfold.plans.calendar import MONTHLY_SNAPSHOTS
from ledgerfold.plans.ready_made import Query
from ledgerfold.quality.queries import feature_default_signal, source_column_profile
from ledgerfold.sources.stored import StoredTable
from ledgerfold.store.queries import sql_feature_tables
from ledgerfold.streaming.aggregates import sliding_activity
from ledgerfold.streaming.queries import stream_sliding_activity
from ledgerfold.streaming.runner import read_parquet_stream
from tests.support import SCHEMAS, assert_matches_sql, settings

MIN_TASKS = 24


def limit_task_size(spark, row_count: int):
    """Temporarily limit rows per task so that ``row_count`` rows require at least ``MIN_TASKS`` tasks."""
    return settings(spark, {TASK_ROWS_SETTING: str(row_count // MIN_TASKS)})


def get_stage_task_counts(spark, job_group: str) -> list[int]:
    """Return the number of tasks in each stage of a job group."""
    tracker = spark.sparkContext.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    return [
        stage.numTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    ]


def get_max_stage_tasks(spark, job: Callable[[], object]) -> int:
    job_group = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        job()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return max(get_stage_task_counts(spark, job_group))


@pytest.fixture
def assert_spread(spark, odd_folder):
    def check(query: Query, row_count: int) -> None:
        with limit_task_size(spark, row_count):
            assert (
                get_max_stage_tasks(
                    spark,
                    lambda: assert_matches_sql(
                        query(spark, odd_folder), query, odd_folder
                    ),
                )
                >= MIN_TASKS
            )

    return check


def test_ledger_is_repartitioned_by_size_before_daily_account_aggregation(
    spark, odd_bank, capsys
):
    with limit_task_size(
        spark, get_transactions_in_windows(odd_bank, MONTHLY_SNAPSHOTS).count()
    ):
        compute_account_totals(odd_bank, MONTHLY_SNAPSHOTS).explain()
    plan = capsys.readouterr().out
    shuffle_match = re.search(
        r"Exchange hashpartitioning\(account_id#\w+, trans_date#\w+, (\d+)\)(.*?)FileScan",
        plan,
        re.S,
    )
    assert int(shuffle_match[1]) >= MIN_TASKS and "Aggregate" not in shuffle_match[2]


def test_profile_parallelism_scales_with_cell_count_without_changing_spark_conf(
    spark, odd_bank, assert_spread
):
    original_conf = spark.conf.getAll
    assert_spread(source_column_profile, odd_bank.transactions.count())
    assert spark.conf.getAll == original_conf


def test_sliding_window_parallelism_scales_with_batch_size(
    spark, odd_bank, odd_folder, tmp_path
):
    with limit_task_size(spark, odd_bank.ledger().count()):
        feed = read_parquet_stream(
            spark, f"{odd_folder}/bank_trans.parquet", SCHEMAS["bank_trans"]
        )
        stream = sliding_activity(feed, str(tmp_path))
        stream.awaitTermination()
    assert max(get_stage_task_counts(spark, str(stream.runId))) >= MIN_TASKS
    assert_matches_sql(
        StoredTable(spark, str(tmp_path)).read(), stream_sliding_activity, odd_folder
    )


def test_point_in_time_snapshot_parallelism_scales_with_transaction_count(
    spark, odd_bank, assert_spread
):
    ledger_df = get_transactions_in_windows(odd_bank, MONTHLY_SNAPSHOTS)
    with limit_task_size(spark, ledger_df.count()):
        assert (
            get_max_stage_tasks(
                spark,
                get_point_in_time_account_days(ledger_df, MONTHLY_SNAPSHOTS).collect,
            )
            >= MIN_TASKS
        )
    assert_spread(sql_feature_tables, ledger_df.count())


def test_incremental_load_partitions_backlog_by_month_in_parallel(
    spark, odd_bank, assert_spread
):
    with settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        assert_spread(incremental_trans_load, odd_bank.transactions.count() // 4)


def test_validity_interval_parallelism_scales_with_transaction_count(
    odd_bank, assert_spread
):
    assert_spread(
        feature_validity_intervals,
        get_transactions_in_windows(odd_bank, MONTHLY_SNAPSHOTS).count(),
    )

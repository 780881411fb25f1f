"""Jobs that sort or hash all input rows scale task count with row count instead of growing tasks."""

import uuid

import pytest

from forecourt.jobs import JOBS
from forecourt.session import session_settings, size_tasks_for
from tests.chains import DIESEL, SNACK
from tests.support import NO_BROADCASTS, assert_matches_sql
from tests.test_against_sql import SQL_STATEMENTS

SMALL_PARTITION_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}


@pytest.fixture
def widest_stage(spark):
    """Yield a function that returns the maximum task count across the test's stages so far."""
    tracker = spark.sparkContext.statusTracker()
    job_group = uuid.uuid4().hex

    def get_max_task_count() -> int:
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stages = [
            tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
        ]
        return max(stage.numTasks for stage in stages if stage)

    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield get_max_task_count
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


@pytest.mark.parametrize(
    "name",
    [
        "category_sales_rollup",
        "unassigned_sales_attribution",
        "carried_forward_costs",
        "goal_reached_times",
        "frequent_baskets",
        "adjustment_breakdown",
    ],
)
def test_task_count_scales_with_row_count(
    spark, chain, tmp_path, monkeypatch, widest_stage, name
):
    monkeypatch.setattr("forecourt.session.ROWS_PER_TASK", 10)
    chain.rows["stock_movements"] = [(1, 30)]
    for _ in range(200):
        sale_id = chain.receipt()
        chain.sell(5, sale_id=sale_id, product_id=DIESEL, stock_movement_id=1)
        chain.sell(1, sale_id=sale_id, product_id=SNACK, attendant_id=1)
    input_dir = chain.write(tmp_path)
    with session_settings(spark, NO_BROADCASTS | SMALL_PARTITION_CONF):
        assert assert_matches_sql(
            JOBS[name](spark, input_dir), input_dir, SQL_STATEMENTS[name]
        )
    assert widest_stage() >= 20


def test_task_sizing_keeps_higher_shuffle_partition_count_and_restores_conf(
    spark, monkeypatch
):
    monkeypatch.setattr("forecourt.session.ROWS_PER_TASK", 1)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        original_conf = spark.conf.getAll
        with size_tasks_for(spark.range(3000)):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "5000"
            assert spark.conf.get("spark.sql.files.minPartitionNum") == "3000"
        assert spark.conf.getAll == original_conf

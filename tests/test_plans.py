"""Tests for physical plan properties that affect performance on a large cluster."""

import re
from collections import Counter
from unittest import mock

import pytest

from marquee.jobs import discover_jobs
from marquee.plans.comparison import backfill_comparison, presale_comparison
from marquee.session import settings_of
from marquee.sinks.table import Table
from tests.support import get_final_plan

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_comparison_scans_one_export_once_without_python_udfs(spark, tiny_dir):
    with settings_of(
        spark, NO_BROADCAST_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        plan = get_final_plan(presale_comparison(spark, tiny_dir))
    (scan,) = re.findall(r"FileScan.*screening_exports.*", plan)
    assert "EqualTo(file_name,SessionRevenue_20250722.csv)" in scan
    assert "screening_id" not in scan and "occupancy" not in scan
    assert (
        len(
            re.findall(
                r"feed\.parquet.*StringStartsWith\(fetch_date,2025-07-22\)", plan
            )
        )
        == 2
    )
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition|Broadcast", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "chain_rollup",
        "hourly_demand",
        "rolling_week_sales",
        "presale_pace_curve",
        "price_response",
        "screening_reconciliation",
        "check_export_calendar",
    ],
)
def test_job_scans_exports_once_without_single_partition_stages(spark, tiny_dir, name):
    with settings_of(spark, NO_BROADCAST_CONF):
        plan = get_final_plan(discover_jobs()[name](spark, tiny_dir))
    assert len(re.findall(r"FileScan parquet \[.*?file_name", plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_batched_backfill_reads_each_raw_fact_table_once(spark, tiny_dir):
    with mock.patch.object(
        Table, "_write", autospec=True, side_effect=Table._write
    ) as write_spy:
        backfill_comparison(spark, tiny_dir, dates_per_write=10)
    paths = " ".join(
        path for call in write_spy.call_args_list for path in call.args[1].inputFiles()
    )
    read_counts = Counter(re.findall(r"(\w+)\.parquet", paths))
    assert read_counts["own_cinemas"] == 3
    for name in "screening_exports", "competitor_film_feed", "competitor_total_feed":
        assert read_counts[name] == 1

"""Tests that partition scaling and column pruning limit per-task sort and aggregation memory."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from marquee.dataset import Dataset
from marquee.jobs import discover_jobs
from marquee.operators.skew import top_per_group
from marquee.operators.states import STATE_KEY
from marquee.session import settings_of
from tests.builders import export_row, july
from tests.support import assert_same_rows, get_final_plan, values, write_inputs
from tests.test_scaling import write_fixed_schedule_inputs, spy_on_parquet_writes


@pytest.fixture
def many(spark) -> int:
    """Return a task count above the session's core and shuffle partition counts, capped at 199."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(max(shuffle_partitions, spark.sparkContext.defaultParallelism) + 3, 199)


def patch_task_file_bytes(size_bytes: int):
    return mock.patch("marquee.operators.skew.TASK_FILE_BYTES", size_bytes)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def max_shuffle_partitions(write_spy: mock.Mock, keys: list[str]) -> int:
    """Return the largest partition count of any shuffle on exactly `keys` in the captured writes."""
    key_pattern = "".join(rf"{key}#\w+, " for key in keys)
    plans = "".join(
        get_physical_plan(call.args[0]._df) for call in write_spy.call_args_list
    )
    return max(map(int, re.findall(rf"hashpartitioning\({key_pattern}(\d+)\)", plans)))


def test_required_state_partitions_are_not_coalesced_with_high_shuffle_partitions(
    spark, tmp_path, many
):
    dataset = Dataset(spark, write_fixed_schedule_inputs(tmp_path))
    size_bytes = (tmp_path / "inputs" / "screening_exports.parquet").stat().st_size
    with settings_of(
        spark, {"spark.sql.shuffle.partitions": "200"}
    ), patch_task_file_bytes(size_bytes // many):
        assert dataset.states().rdd.getNumPartitions() >= many


def test_pace_curve_prunes_columns_before_sort_but_detects_conflicts_in_any_column(
    spark, tmp_path
):
    variants = [{}, {"bo": None}, {"seats": 9}, {"vista_cinema_name": "V-B"}]
    variants += [{"show_time": "2025-07-25 13:00:00"}, {"people": 3}]
    rows = [
        export_row(july(d), screening_id=n)
        for d in (24, 26)
        for n in range(len(variants))
    ]
    rows += [
        export_row(july(24), screening_id=n, **overrides)
        for n, overrides in enumerate(variants)
    ]
    input_dir = write_inputs(tmp_path / "inputs", screening_exports=rows)
    curve_df = discover_jobs()["presale_pace_curve"](spark, input_dir)
    assert values(curve_df, "days_ahead", "screenings", "sold") == [(1, 1, 2)]
    assert "vista_cinema_name" not in get_final_plan(curve_df).rpartition("Exchange")[0]


def test_forecast_matches_outcomes_in_single_sort_without_name_columns(spark, tmp_path):
    export_days = {1: (24, 25, 26, 27), 2: (24, 25, 27), 3: (24, 26)}
    rows = [
        export_row(july(d), screening_id=n, people=d)
        for n in export_days
        for d in export_days[n]
    ]
    rows.append(export_row(july(26), screening_id=3, people=26, film_name="other"))
    df_class = type(spark.range(0))
    input_dir = write_inputs(tmp_path / "inputs", screening_exports=rows)
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as checkpoint_spy:
        forecast_df = discover_jobs()["forecast_final_admissions"](spark, input_dir)
    assert values(forecast_df, "screening_id", "final_people") == [
        (1, 26),
        (2, None),
        (3, None),
    ]
    post_shuffle_plan = get_final_plan(
        checkpoint_spy.call_args_list[0].args[0]
    ).rpartition("Exchange")[0]
    assert post_shuffle_plan.count("Sort [") == 1
    assert (
        "vista_cinema_name" not in post_shuffle_plan
        and "film_name" not in post_shuffle_plan
    )


def test_audit_prefilters_large_cinemas_without_changing_sample(spark, tmp_path):
    cinemas = (
        ["large"] * 1000 + ["just enough"] * 20 + ["few more"] * 25 + ["small"] * 3
    )
    rows = [
        export_row(july(26), screening_id=n, vista_cinema_name=name)
        for n, name in enumerate(cinemas)
    ]
    input_dir = write_inputs(tmp_path / "inputs", screening_exports=rows)
    with mock.patch(
        "marquee.quality.sampling.top_per_group", wraps=top_per_group
    ) as top_spy:
        sample_df = discover_jobs()["screening_audit_sample"](spark, input_dir)
    hash_order = [xxhash64(lit(0), *STATE_KEY), *STATE_KEY]
    expected_df = top_per_group(
        Dataset(spark, input_dir).states(), ["vista_cinema_name"], hash_order, 20
    )
    assert_same_rows(sample_df.select(STATE_KEY), expected_df.select(STATE_KEY))
    assert set(values(sample_df, "population", "weight")) == {
        (1000, 50),
        (20, 1),
        (25, 1.25),
        (3, 1),
    }
    assert top_spy.call_args.args[0].count() < len(rows) / 4


def test_price_histogram_partitions_scale_with_input_size(spark, tmp_path, many):
    rows = [
        export_row(july(26), screening_id=n, bo=100 if n else 900) for n in range(many)
    ]
    input_dir = write_inputs(tmp_path / "inputs", screening_exports=rows)
    with patch_task_file_bytes(10), spy_on_parquet_writes() as write_spy:
        outliers_df = discover_jobs()["ticket_price_outliers"](spark, input_dir)
    assert values(outliers_df, "screening_id", "price_fen", "median_fen") == [
        (0, 45_000, 5_000)
    ]
    assert max_shuffle_partitions(write_spy, ["vista_cinema_name"]) == many


def test_day_stats_partitions_scale_with_batch_size(spark, tmp_path, many):
    rows = [export_row(screening_id=n) for n in range(many)] + [
        export_row(file_name="stray.csv")
    ]
    input_dir = write_inputs(tmp_path / "inputs", screening_exports=rows)
    with patch_task_file_bytes(10), spy_on_parquet_writes() as write_spy:
        stats_df = discover_jobs()["stream_business_day_stats"](
            spark, input_dir, batches=1
        )
    assert values(stats_df, "session", "people") == [(many, 2 * many)]
    assert (
        max_shuffle_partitions(
            write_spy, ["fetch_date", "film_date", "vista_cinema_name", "film_name"]
        )
        == many
    )


def test_alert_partitions_scale_with_batch_size(spark, tmp_path, many):
    rows = [
        export_row(july(d), screening_id=n, people=40 + d)
        for d in (21, 22)
        for n in range(many)
    ]
    input_dir = write_inputs(tmp_path / "inputs", screening_exports=rows)
    with patch_task_file_bytes(10), spy_on_parquet_writes() as write_spy:
        alerts_df = discover_jobs()["stream_high_demand_alerts"](
            spark, input_dir, batches=2
        )
    assert values(alerts_df, "screening_id", "people") == [(n, 61) for n in range(many)]
    assert max_shuffle_partitions(write_spy, ["screening_id"]) >= many

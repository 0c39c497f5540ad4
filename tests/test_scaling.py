"""Test that jobs over all exports minimize shuffles and avoid sorting in scan tasks."""

import re
from unittest import mock

import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter

from marquee.dataset import Dataset
from marquee.jobs import discover_jobs
from tests.builders import export_row, july
from tests.support import get_final_plan, values, write_inputs


def write_fixed_schedule_inputs(tmp_path) -> str:
    """Write three exports of the same twenty screenings, differing only in sales."""
    rows = [
        export_row(july(d), screening_id=n, people=d)
        for d in (20, 21, 22)
        for n in range(20)
    ]
    return write_inputs(tmp_path / "inputs", screening_exports=rows)


def spy_on_parquet_writes():
    original_parquet = DataFrameWriter.parquet
    return mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_parquet
    )


def test_states_sort_after_shuffle_and_partitions_scale_with_input_size(
    spark, tmp_path
):
    dataset = Dataset(spark, write_fixed_schedule_inputs(tmp_path))
    assert "Sort" not in get_final_plan(dataset.states()).rpartition("Exchange")[2]
    with mock.patch("marquee.operators.skew.TASK_FILE_BYTES", 200):
        states_df = dataset.states()
    assert states_df.rdd.getNumPartitions() > int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    assert values(states_df, "copies") == [(1,)] * 60


def test_unchanged_screenings_are_filtered_out_before_full_join(spark, tmp_path):
    df_class = type(spark.range(0))
    input_dir = write_fixed_schedule_inputs(tmp_path)
    with mock.patch.object(
        df_class, "join", autospec=True, side_effect=df_class.join
    ) as join_spy:
        assert discover_jobs()["schedule_changes"](spark, input_dir).isEmpty()
    old_df, new_df, _, join_type = join_spy.call_args.args
    assert join_type == "full" and old_df.isEmpty() and new_df.isEmpty()


def test_pace_curve_shuffles_screenings_once(spark, tiny_dir):
    plan = get_final_plan(discover_jobs()["presale_pace_curve"](spark, tiny_dir))
    assert len(re.findall(r"Exchange hashpartitioning\(screening_id", plan)) == 1

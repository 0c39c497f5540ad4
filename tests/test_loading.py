"""Tests for load jobs: quarantine, recovery from interruptions, idempotency and batching."""

import re

import pytest
from marquee.jobs import discover_jobs
from marquee.operators.feeds import FILM_SHEET
from marquee.plans.comparison import backfill_comparison, presale_comparison
from marquee.workspace import checkpoint
from tests.support import (
    Stopped,
    assert_same_rows,
    run_reference_sql,
    stopping,
    values,
)


def test_interrupted_backfill_preserves_completed_run_dates(spark, tiny_dir, warehouse):
    def run_backfill():
        return backfill_comparison(
            spark, tiny_dir, dates_per_write=15, warehouse=warehouse.path
        )

    with stopping(lambda path: path.endswith("2.json")), pytest.raises(Stopped):
        run_backfill()
    committed_files = set(warehouse.table("backfilled_comparisons").read().inputFiles())
    result_df = run_backfill()
    assert committed_files and committed_files < set(result_df.inputFiles())
    assert_same_rows(result_df, run_reference_sql("backfill_comparison", tiny_dir))


@pytest.mark.parametrize("name", ["feed_quarantine"])
def test_rerun_is_idempotent(spark, tiny_dir, warehouse, name):
    job = discover_jobs()[name]
    job(spark, tiny_dir, warehouse=warehouse.path)
    assert_same_rows(
        job(spark, tiny_dir, warehouse=warehouse.path),
        run_reference_sql(name, tiny_dir),
    )

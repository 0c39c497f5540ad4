"""Test that incremental runs on appended input match a full recompute."""

from datetime import datetime, timedelta

import pytest

from marquee.jobs import discover_jobs
from marquee.plans.comparison import presale_comparison
from marquee.sinks.table import Warehouse
from marquee.streaming.competitors import stream_competitor_share
from marquee.streaming.screenings import stream_business_day_stats
from tests.builders import export_row, film_row, july, total_row
from tests.support import (
    Stopped,
    assert_same_rows,
    run_reference_sql,
    read_input_rows,
    stopping,
    values,
    write_inputs,
)

FEEDS = "competitor_film_feed", "competitor_total_feed"


def write_inputs_before(day: int, tiny_dir: str, tmp_path) -> str:
    """Write the sample as it was before the given day of July, omitting one cinema's exports."""
    exports = read_input_rows(tiny_dir, "screening_exports")
    late_cinema = exports[len(exports) // 2]["vista_cinema_name"]
    return write_inputs(
        tmp_path / "data",
        like=tiny_dir,
        screening_exports=[
            row
            for row in exports
            if row["file_name"] < f"SessionRevenue_202507{day}"
            and row["vista_cinema_name"] != late_cinema
        ],
        **{
            name: [
                r
                for r in read_input_rows(tiny_dir, name)
                if r["received_at"].date() < july(day)
            ]
            for name in FEEDS
        },
    )


def write_full_inputs(tiny_dir: str, tmp_path) -> str:
    return write_inputs(tmp_path / "data", like=tiny_dir)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name.startswith("stream_")]
)
def test_stream_ingests_new_input_after_interruption_and_completion(
    spark, tiny_dir, tmp_path, warehouse, name
):
    def run_stream(input_dir: str, batches: int):
        return discover_jobs()[name](
            spark, input_dir, batches=batches, warehouse=warehouse.path
        )

    with stopping(lambda path: path.endswith("delivery-000001")), pytest.raises(
        Stopped
    ):
        run_stream(write_inputs_before(15, tiny_dir, tmp_path), batches=2)
    run_stream(write_inputs_before(23, tiny_dir, tmp_path), batches=1)
    assert_same_rows(
        run_stream(write_full_inputs(tiny_dir, tmp_path), 1),
        run_reference_sql(name, tiny_dir),
    )


def test_stream_counts_new_duplicate_but_rejects_modified_row(
    spark, tmp_path, warehouse
):
    def run_stream(*exports: dict):
        input_dir = write_inputs(tmp_path / "data", screening_exports=exports)
        return stream_business_day_stats(
            spark, input_dir, batches=1, warehouse=warehouse.path
        )

    run_stream(export_row())
    assert values(run_stream(export_row(), export_row()), "session") == [(2,)]
    with pytest.raises(ValueError, match="changed or gone"):
        run_stream(export_row(), export_row(people=3))


def test_row_behind_watermark_raises_instead_of_being_dropped(
    spark, tmp_path, warehouse
):
    def run_stream(*film_rows: dict):
        feeds = dict(zip(FEEDS, (film_rows, [total_row(1)])))
        input_dir = write_inputs(tmp_path / "data", **feeds)
        return stream_competitor_share(
            spark, input_dir, batches=1, warehouse=warehouse.path
        )

    run_stream(film_row(1))
    with pytest.raises(ValueError, match="too late"):
        run_stream(
            film_row(1),
            film_row(2, received_at=datetime(2025, 7, 22, 8) - timedelta(hours=1)),
        )


@pytest.mark.parametrize(
    ("name", "quarantine"),
    [
        ("approx_film_reach", None),
    ],
)
def test_incremental_load_ingests_late_arriving_exports(
    spark, tiny_dir, tmp_path, warehouse, name, quarantine
):
    job = discover_jobs()[name]
    fresh_warehouse = Warehouse(spark)
    job(spark, write_inputs_before(23, tiny_dir, tmp_path), warehouse=warehouse.path)
    incremental_df = job(
        spark, write_full_inputs(tiny_dir, tmp_path), warehouse=warehouse.path
    )
    assert_same_rows(
        incremental_df, job(spark, tiny_dir, warehouse=fresh_warehouse.path)
    )
    if quarantine:
        assert_same_rows(
            *(
                store.quarantine(quarantine).read()
                for store in (warehouse, fresh_warehouse)
            )
        )

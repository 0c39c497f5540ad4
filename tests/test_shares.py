"""Test that joining the two competitor feeds keeps bounded state and recovers from interruptions."""

from datetime import datetime, timedelta
from pathlib import Path

from marquee.streaming.competitors import (
    SHARES_TABLE,
    PENDING_SHARES_TABLE,
    stream_competitor_share,
)
from tests.builders import film_row, total_row
from tests.support import run_with_interruptions, values, write_inputs


def test_join_buffers_only_recent_rows_and_loses_no_pairs_on_interruption(
    spark, tmp_path, warehouse
):
    def build_feed(make_row, *hours: int) -> list[dict]:
        return [
            make_row(n, received_at=datetime(2025, 7, 22) + timedelta(hours=n))
            for n in hours
        ]

    input_dir = write_inputs(
        tmp_path / "inputs",
        competitor_links=[("101", "Alpha", "901", "Rival")],
        competitor_film_feed=build_feed(film_row, 0, 49, 52, 100),
        competitor_total_feed=build_feed(total_row, 1, 48, 51, 99),
    )
    pairs_df, interrupted_paths = run_with_interruptions(
        lambda: stream_competitor_share(
            spark, input_dir, batches=2, warehouse=warehouse.path
        ),
        at="0000000002.json",
        published=True,
    )
    assert len(interrupted_paths) == 2
    expected = [(0, 1), (49, 48), (49, 51), (52, 48), (52, 51), (100, 99)]
    assert values(pairs_df, "film_row_id", "total_row_id") == expected
    assert values(
        warehouse.table(PENDING_SHARES_TABLE, partition=None).read(), "row_id"
    ) == [(99,), (100,)]
    assert not Path(warehouse.path, "progress", SHARES_TABLE, "state").exists()

"""Test that sketches, quantiles and samples stay within their stated error bounds."""

import math
from collections import defaultdict

import pytest

from marquee.analytics.prices import QUANTILES, approx_price_quantiles
from marquee.analytics.reach import approx_film_reach
from marquee.quality.sampling import screening_audit_sample
from tests.builders import export_row, july
from tests.support import run_reference_sql, to_records, values, write_inputs


def test_reach_ingests_new_exports_without_double_counting_screenings(
    spark, tmp_path, warehouse
):
    sunday = [
        export_row(on=july(20)),
        export_row(on=july(20), film_name="别片", screening_id=None),
    ]
    monday = [export_row(on=july(21)), export_row(on=july(21), film_name="(3D)")]
    for i, exports in enumerate([sunday, sunday + monday]):
        input_dir = write_inputs(tmp_path / str(i), screening_exports=exports)
        reach_df = approx_film_reach(spark, input_dir, warehouse=warehouse.path)
    assert values(reach_df, "period", "row_count", "screenings", "cinemas") == [
        ("2025-07-14", 1, 0, 1),
        ("2025-07-14", 1, 1, 1),
        ("2025-07-21", 1, 1, 1),
        ("all", 1, 0, 1),
        ("all", 2, 1, 1),
    ]


def test_quantile_rank_error_is_within_one_percent(spark, sample_dir):
    prices_by_film = defaultdict(list)
    for row in run_reference_sql("played_screenings", sample_dir):
        if row["film_name"] and (row["bo"] or 0) > 0 and (row["people"] or 0) > 0:
            prices_by_film[row["film_name"]].append(float(row["bo"]) / row["people"])
    estimates = to_records(approx_price_quantiles(spark, sample_dir))
    assert len(estimates) == len(prices_by_film)
    for row in estimates:
        prices = sorted(prices_by_film[row["film_name"]])
        count = len(prices)
        assert (row["session"], row["min_price"], row["max_price"]) == (
            count,
            prices[0],
            prices[-1],
        )
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count) + 1, count)
            assert prices[min_rank - 1] <= row[name] <= prices[max_rank - 1]

"""Test that every job with a SQL definition returns the same rows as that definition."""

import random

import pytest

from marquee.definitions import build_definition_sql, definitions
from marquee.jobs import discover_jobs
from marquee.schemas import SNAPSHOT_KEY
from tests.odd_chain import generate_edge_case_inputs
from tests.support import assert_same_rows, read_input_rows, run_sql, write_inputs

# Tables to inject dirty rows into, mapped to their non-nullable columns.
NON_NULL_COLUMNS = {
    "screening_exports": {"file_name"},
    "competitor_film_feed": {"row_id", "received_at"},
    "competitor_total_feed": {"row_id", "received_at"},
    "own_cinemas": set(),
    "competitor_links": set(),
    "session_baselines": set(),
    "report_history": set(SNAPSHOT_KEY),
    "date_rules": set(),
    "mail_recipients": set(),
}


@pytest.fixture(scope="module")
def rough_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write the sample plus edge cases and copied rows (exact, or one value nulled or changed)."""
    rng = random.Random(7)
    tables = generate_edge_case_inputs(seed=7)
    for name, non_null_cols in NON_NULL_COLUMNS.items():
        rows = read_input_rows(sample_dir, name)
        for i, row in enumerate(rng.sample(rows, len(rows) // 12 + 1)):
            column = rng.choice(sorted(row.keys() - non_null_cols))
            dirty_row = row | {
                column: rng.choice([row[column], None, rng.choice(rows)[column]])
            }
            rows.append(
                dirty_row | {"row_id": 2 * 10**10 + i} if "row_id" in row else dirty_row
            )
        tables[name] += rows
    return write_inputs(tmp_path_factory.mktemp("rough"), like=sample_dir, **tables)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name in definitions()]
)
def test_job_matches_its_definition(spark, rough_dir, name):
    expected = run_sql(build_definition_sql(name), rough_dir)
    assert len(expected) > 0
    assert_same_rows(discover_jobs()[name](spark, rough_dir), expected)

"""Test jobs against hand-computed results on small inputs with ties, nulls and zero divisors."""

from datetime import datetime, timedelta

import pytest

from marquee.campaign import FILM
from marquee.jobs import discover_jobs
from tests.builders import export_row, film_row, history_row, july, total_row
from tests.support import values, write_inputs

# Alpha tracks two competitors, Beta tracks one of them, and Gamma tracks none.
BASE_INPUTS = {
    "own_cinemas": [
        ("101", "Alpha", "V-A", 1),
        ("102", "Beta", "V-B", 1),
        ("103", "Gamma", "V-C", 1),
    ],
    "competitor_links": [
        ("101", "", "901", ""),
        ("101", "", "902", ""),
        ("102", "", "902", ""),
    ],
    "session_baselines": [("101", 5.9), ("102", 0.5)],
    "date_rules": [(july(22), july(25))],
}
SECOND_COMPETITOR = {"compete_cinema_code": "902"}
BETA_CINEMA = {"vista_cinema_name": "V-B"}


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job_name: str, columns: str, **tables) -> list[tuple]:
        input_dir = write_inputs(tmp_path / "inputs", **(BASE_INPUTS | tables))
        return values(discover_jobs()[job_name](spark, input_dir), *columns.split())

    return run_job


def test_peer_group_standing(run):
    assert run(
        "peer_group_standing",
        "cinema_code competitors own_bo group_bo bo_share bo_rank top_competitor price_index",
        screening_exports=[export_row(bo=2500, people=25)],
        competitor_film_feed=[
            film_row(1),
            film_row(2, people=None, **SECOND_COMPETITOR),
        ],
    ) == [
        ("101", 2, 2500, 7500, 1 / 3, 1, "901", 1.0),
        ("102", 1, 0, 2500, 0.0, 2, "902", None),
        ("103", 0, 0, 0, None, 1, None, None),
    ]


def test_underscheduled_cinemas(run):
    # Alpha should have 3 * 15 / 32 screenings, rounded up. Beta's only competitor reports no total.
    other_film = {"film_name": "别片"}
    assert run(
        "underscheduled_cinemas",
        "cinema_code session cinema_session peer_session peer_total shortfall headroom",
        screening_exports=[
            export_row(),
            *[export_row(**other_film)] * 2,
            export_row(**other_film, **BETA_CINEMA),
        ],
        competitor_film_feed=[
            film_row(1, session="15"),
            film_row(2, **SECOND_COMPETITOR),
        ],
        competitor_total_feed=[
            total_row(1),
            total_row(2, session="0", **SECOND_COMPETITOR),
        ],
    ) == [("101", 1, 3, 15, 32, 1, 2)]


def test_campaign_benchmark(run):
    eligible_rows = [
        history_row(people=1),
        history_row(people=2),
        history_row(film_name="乙", people=4),
    ]
    excluded_variants = [{"session": 0}, {"people": None}, {"film_date": july(5)}]
    excluded_variants += [{"film_name": FILM}, SECOND_COMPETITOR]
    history = eligible_rows + [
        history_row(**{"film_name": "丙"} | overrides)
        for overrides in excluded_variants
    ]
    assert run(
        "campaign_benchmark",
        "cinema_code days_ahead people past_rows beaten past_median pace",
        screening_exports=[export_row(people=4)],
        report_history=[*history, history_row(cinema_code="102", people=0)],
    ) == [
        ("101", 3, 4, 2, 1, 3.0, 4 / 3),
        ("102", 3, 0, 1, 0, 0.0, None),
        ("103", 3, 0, 0, 0, None, None),
    ]


def test_trailing_streaks(run):
    # Alpha always sells 2 tickets. There is no export on the 3rd, and the 5th and 8th are ties.
    competitor_sales = {1: 3, 2: 9, 4: 3, 5: 2, 6: 3, 7: 3, 8: 2, 9: 4, 10: 3, 11: 3}
    assert run(
        "trailing_streaks",
        "compete_cinema_code first_date last_date runs worst_deficit ongoing",
        date_rules=[(july(day), july(25)) for day in range(1, 13)],
        screening_exports=[export_row(july(day)) for day in competitor_sales],
        competitor_film_feed=[
            film_row(day, fetch_date=str(july(day)), people=str(competitor_sales[day]))
            for day in competitor_sales
        ],
    ) == [
        ("901", july(1), july(4), 3, 7, False),
        ("901", july(9), july(11), 3, 2, True),
    ]


def test_schedule_changes(run):
    later = {"show_time": "2025-07-25 13:00:00"}
    past = {"show_time": "2025-07-22 05:59:59"}
    before = {1: {}, 2: {}, 3: {"status": None}, 4: {}, 5: {"film_name": None}, 6: {}}
    before |= {8: past, 9: BETA_CINEMA}
    after = {2: {"status": None} | later, 3: {}, 4: {"film_name": "()"} | later}
    after |= {
        5: {"film_name": ""} | later,
        6: {"film_name": f"{FILM}(3D)", "seats": 1},
        7: {},
    }
    exports = [
        export_row(july(day), screening_id=screening_id, **overrides)
        for day, states in ((20, before), (22, after))
        for screening_id, overrides in states.items()
    ]
    columns = "screening_id change_kind old_people"
    assert run("schedule_changes", columns, screening_exports=exports) == [
        *[(1, "removed", 2), (2, "closed", 2), (3, "opened", 2)],
        *[(4, "film_changed", 2), (5, "moved", 2), (7, "added", None)],
    ]


def test_late_feed_impact(run):
    cutoff = datetime(2025, 7, 22, 10)
    late = {"received_at": cutoff + timedelta(seconds=1)}
    zero_metrics = {"bo": "0", "session": "0", "people": None}
    assert run(
        "late_feed_impact",
        "compete_cinema_code early_bo full_bo early_people full_people early_cinema_session",
        screening_exports=[export_row()],
        competitor_film_feed=[
            film_row(1, **late),
            film_row(2, **late, **zero_metrics, **SECOND_COMPETITOR),
        ],
        competitor_total_feed=[
            total_row(1, received_at=cutoff),
            total_row(2, session="9", **late),
        ],
    ) == [("901", 0, 2500, 0, 50, 32)]


def test_competitor_feed_coverage(run):
    assert run(
        "competitor_feed_coverage",
        "compete_cinema_code owners expected with_totals with_films silent_runs longest_silence"
        " last_heard",
        date_rules=[(july(day), july(25)) for day in (1, 1, 2, 4, 9, 10, 11, 29)]
        + [(july(3), None)],
        competitor_total_feed=[total_row(1, fetch_date="2025/7/2", session=None)],
        competitor_film_feed=[
            film_row(1, fetch_date="20250711"),
            film_row(2, fetch_date="45849", film_name="别片"),
            film_row(3, fetch_date="2025-07-09", film_date="2025-07-26"),
        ],
    ) == [("901", 1, 6, 1, 1, 4, 3, july(11)), ("902", 2, 6, 0, 0, 6, 6, None)]


def test_history_audit(run):
    history = [
        *[history_row(cinema_name=None)] * 2,
        history_row(cinema_code="102", avg_price=50.005),
        history_row(cinema_code="102", avg_price=50.007),
        history_row(cinema_code="103", people=0, avg_price=0.0, cinema_session=0),
        history_row(bo=None, **SECOND_COMPETITOR),
        *[
            history_row(
                cinema_code="104", session_percent=float("nan"), **SECOND_COMPETITOR
            )
        ]
        * 2,
    ]
    columns = "row_count surplus_rows conflicting_keys orphan_rows bad_price_rows bad_share_rows"
    assert run("history_audit", columns, report_history=history) == [(8, 3, 1, 2, 2, 3)]


def test_rolling_week_sales(run):
    sales = [(1, 10), (1, 10), (2, None), (7, 5), (8, 30), (9, 1)]
    past_screenings = [
        export_row(july(d + 1), show_time=f"{july(d)} 12:00:00", bo=bo)
        for d, bo in sales
    ]
    assert run(
        "rolling_week_sales",
        "film_date bo week_bo week_days total_bo hold",
        screening_exports=[
            *past_screenings,
            past_screenings[0] | {"film_name": None},
            export_row(),
        ],
    ) == [
        (july(1), 20, 20, 1, 20, None),
        (july(2), 0, 20, 2, 20, None),
        (july(7), 5, 25, 3, 25, None),
        (july(8), 30, 35, 3, 55, 1.5),
        (july(9), 1, 36, 3, 56, None),
    ]


def test_ticket_price_outliers(run):
    # The median is the fourth of eight prices. Exactly 1/3 or 3x the median is not an outlier.
    sales = [
        ("29.99", 3),
        (10, 1),
        (30, 1),
        (30, 1),
        (40, 1),
        (40, 1),
        (90, 1),
        ("90.01", 1),
    ]
    sales += [(500, 0), (0, 5)]
    exports = [
        export_row(july(26), screening_id=screening_id, bo=bo, people=people)
        for screening_id, (bo, people) in enumerate(sales)
    ]
    exports += [
        exports[7],
        export_row(july(26), screening_id=99, bo=9999, **BETA_CINEMA),
    ]
    columns = "screening_id price_fen median_fen"
    actual = run("ticket_price_outliers", columns, screening_exports=exports)
    assert actual == [(0, 999, 3000), (7, 9001, 3000)]


def test_cinema_capacity(run):
    hours = [("101", 5, "10:00", "01:00"), ("101", 5, "10:00", "12:00")]
    hours += [("101", 5, "1:00", "00:30"), ("102", 5, "09:00", "09:00")]
    hours += [("103", 4, "09:00", "23:00"), ("103", 5, "09:00", "25:30")]
    halls = [("101", 100), ("101", 51), ("101", 0), ("102", None), ("103", 9)]
    assert run(
        "cinema_capacity",
        "cinema_code halls hall_seats open_minutes basis capacity free_slots",
        screening_exports=[export_row(), export_row(**BETA_CINEMA)],
        cinema_halls=[(hall_id, *hall) for hall_id, hall in enumerate(halls)],
        opening_hours=hours,
    ) == [
        ("101", 2, 75.5, 900, "halls", 12, 11),
        ("102", 0, None, 1440, "baseline", 0, -1),
        ("103", 1, 9.0, None, "baseline", 0, 0),
    ]


def test_campaign_backtest(run):
    # The second film's snapshot is taken on the first film's show date, before its finals are known.
    presales = [("甲", 1, 1), ("甲", 1, 2), ("乙", 4, 2), ("丙", 8, 3), ("丁", 8, 3)]
    finals = [("甲", 4, 99), ("甲", 4, 10), ("乙", 7, 6), ("丙", 11, 10)]
    finals += [("丁", 11, 5), ("丁", 11, None)]
    assert run(
        "campaign_backtest",
        "fetch_date sold final_people precedents growth projected_error naive_error",
        report_history=[
            history_row(
                film_name=film,
                fetch_date=july(day),
                film_date=july(day + 3),
                people=people,
            )
            for film, day, people in presales
        ],
        campaign_finals=[
            (row_id, film, july(day), "101", None, people, 1)
            for row_id, (film, day, people) in enumerate(finals)
        ],
    ) == [
        (july(1), 2, 10, 0, None, None, 8.0),
        (july(4), 2, 6, 0, None, None, 4.0),
        (july(8), 3, 10, 2, 4.0, 2.0, 7.0),
    ]


def test_snapshot_drift(run):
    alpha = history_row(fetch_date=july(22), film_date=july(25), avg_session=5.9 + 1e-7)
    zero_metrics = dict.fromkeys(
        ["bo", "people", "session", "occupancy", "avg_price"], 0
    )
    beta = (
        alpha
        | zero_metrics
        | {"cinema_code": "102", "cinema_name": "Beta", "avg_session": 0.5}
    )
    beta |= {"cinema_session": 0, "session_percent": 0}
    gamma = beta | {"cinema_code": "103", "cinema_name": "Gamma", "avg_session": 0}
    changed = gamma | {"cinema_name": None, "bo": float("nan"), "people": 7}
    assert run(
        "snapshot_drift",
        "cinema_code compete_cinema_code drift_kind changed_columns stored_rows stored_people"
        " fresh_people drift_share",
        competitor_links=BASE_INPUTS["competitor_links"][:1],
        screening_exports=[export_row(film_name="旧片"), *[export_row()] * 3],
        competitor_film_feed=[film_row(1, film_name="旧片(3D)")],
        report_history=[
            alpha,
            beta,
            beta,
            gamma,
            changed,
            beta | SECOND_COMPETITOR,
            *[history_row()] * 2,
        ],
    ) == [
        ("101", "901", "missing", "", 0, None, 50, 0.8),
        ("102", "", "repeated", "", 2, 0, 0, 0.8),
        ("102", "902", "surplus", "", 1, 0, None, 0.8),
        ("103", "", "changed", "cinema_name,bo,people", 2, 7, 0, 0.8),
        (None, None, "no_inputs", None, 2, None, None, None),
    ]

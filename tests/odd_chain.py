"""Generate test inputs for a small synthetic cinema chain from a few edge-case values.

The data produces sums that cancel to zero, zero divisors, tied ranks and key collisions, none of
which occur in realistic samples.
"""

import random
from datetime import datetime, timedelta

from marquee.campaign import FILM
from tests.builders import export_row, film_row, history_row, july, total_row

OWN_CINEMA_CODES = [f"own-{letter}" for letter in "abcdeＡ🎬"]
COMPETITOR_CINEMA_CODES = [
    *(f"rival-{letter}" for letter in "abcＡ🎬"),
    *OWN_CINEMA_CODES[:2],
]
TITLES = [
    FILM,
    FILM,
    f" {FILM}（3d）( 3D )",
    "Ａ片",
    "🎬片",
    "A(b(c)d)",
    "(只有标签)",
    "",
    None,
]
COUNTS = [None, -1, 0, 0, 1, 1, 3]
CELL_VALUES = [None, "", "-1", "0", "0", "1", "1.0", "3", "3", "7"]
DOUBLES = [None, 0.0, -2.5, 7.9, float("nan"), float("inf")]


def generate_edge_case_inputs(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    choice = rng.choice

    def generate_screening_row() -> dict:
        day = rng.randint(19, 27)
        return export_row(
            on=july(day - choice([-2, -1, -1, 0, 1, 2, 3])),
            screening_id=choice([None, *range(day * 20, day * 20 + 30)]),
            vista_cinema_name=choice([*OWN_CINEMA_CODES, "", None]),
            film_name=choice(TITLES),
            show_time=f"2025-7-{day} {choice(['5:59:59', '6:0:0', '18:00:00', '23:59:59'])}",
            status=choice(["开启"] * 6 + ["关闭", "", None]),
            bo=choice(COUNTS),
            people=choice(COUNTS),
            seats=choice(COUNTS),
        )

    def generate_feed_fields() -> dict:
        day = rng.randint(20, 23)
        return {
            "received_at": datetime(2025, 7, day, 10)
            + timedelta(minutes=choice([0, 0, 30, 1440])),
            "compete_cinema_code": choice([*COMPETITOR_CINEMA_CODES, "", None]),
            "fetch_date": f"2025/7/{day}",
            "film_date": f"202507{day + rng.randint(0, 5)}",
            "session": choice([*CELL_VALUES, "1.5"]),
        }

    def generate_metrics() -> dict:
        return {
            name: choice(CELL_VALUES)
            for name in ("bo", "people", "avg_price", "occupancy")
        }

    def generate_history_row() -> dict:
        day = rng.randint(19, 21)
        return history_row(
            fetch_date=july(day),
            film_date=july(day + rng.randint(1, 3)),
            film_name=choice([FILM, f"{FILM} ", "Ａ片", "🎬片"]),
            cinema_code=choice(OWN_CINEMA_CODES),
            compete_cinema_code=choice(["", "", *COMPETITOR_CINEMA_CODES[:2]]),
            **{
                name: choice(COUNTS) for name in ("people", "session", "cinema_session")
            },
            **{
                name: choice(DOUBLES) for name in ("bo", "avg_price", "session_percent")
            },
        )

    return {
        "screening_exports": [generate_screening_row() for _ in range(1500)],
        "competitor_film_feed": [
            film_row(
                number,
                film_name=choice(TITLES),
                **generate_feed_fields(),
                **generate_metrics(),
            )
            for number in range(900)
        ],
        "competitor_total_feed": [
            total_row(number, **generate_feed_fields()) for number in range(400)
        ],
        "own_cinemas": [
            {"cinema_code": code, "vista_cinema_name": name, "op_status": 1}
            for code, name in zip(
                OWN_CINEMA_CODES, [*OWN_CINEMA_CODES[:-2], OWN_CINEMA_CODES[0], None]
            )
        ],
        "competitor_links": [
            {
                "cinema_code": choice([*OWN_CINEMA_CODES, "nobody"]),
                "compete_cinema_code": choice(COMPETITOR_CINEMA_CODES),
            }
            for _ in range(25)
        ],
        "session_baselines": [
            {"cinema_code": code, "avg_session": choice(DOUBLES)}
            for code in OWN_CINEMA_CODES + COMPETITOR_CINEMA_CODES
        ],
        "report_history": [generate_history_row() for _ in range(500)],
        "date_rules": [
            {"fetch_date": july(31)},
            {"fetch_date": july(22), "film_date": july(21)},
        ],
        "mail_recipients": [
            {"mail_addr": address} for address in ("🎬@x.example", "Ａ@x.example")
        ],
    }

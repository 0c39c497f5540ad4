from marquee.operators.calendar import SLOT_SCHEMA, Calendar
from marquee.workspace import create_local_df
from tests.builders import july
from tests.support import values

SLOTS = [(july(1), july(2)), (july(1), july(3)), (july(2), july(3))]


def test_calendar_ignores_duplicate_and_incomplete_rules(spark):
    rules_df = create_local_df(
        spark, [*SLOTS, *SLOTS, (july(9), None), (None, july(9))], SLOT_SCHEMA
    )
    calendar = Calendar(rules_df)
    assert (calendar.size(), calendar.run_dates()) == (3, [july(1), july(2)])

    names = ["a", "a", None]
    repeated_df = calendar.repeat(
        create_local_df(spark, [(name,) for name in names], "name string")
    )
    assert values(repeated_df, "*") == [
        (*slot, name) for slot in SLOTS for name in names
    ]

    df = create_local_df(
        spark, [SLOTS[0], (july(2), july(2)), (None, None)], SLOT_SCHEMA
    )
    assert values(calendar.keep(df), "*") == SLOTS[:1]
    assert [row[2] for row in values(calendar.mark(df), "*")] == [True, False, False]


def test_calendar_scales_to_100_years_of_slots(spark):
    date_expr = "date_add(DATE '2000-01-01', int(id))"
    rules_df = spark.range(36_500).selectExpr(
        f"{date_expr} AS fetch_date", f"{date_expr} AS film_date"
    )
    assert Calendar(rules_df).repeat(spark.range(3)).distinct().count() == 3 * 36_500

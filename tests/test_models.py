"""Tests for models: holdout accuracy, no future data leakage, and agreement with brute force."""

from operator import itemgetter

import numpy as np
import pandas as pd
import pytest

from marquee.campaign import FILM, RUN_DATE
from marquee.functions.dates import format_export_filename
from marquee.models.competitors import estimate_competitor_presales
from marquee.models.effects import film_and_cinema_effects
from marquee.models.neighbours import find_nearest_profiles, similar_cinemas
from marquee.models.planning import plan_screenings, recommend_screening_plan
from marquee.models.screenings import (
    forecast_final_admissions,
    predict_closed_screenings,
)
from marquee.models.segments import FEATURES, cinema_segments, with_segments
from marquee.session import settings_of
from marquee.workspace import create_local_df
from tests.builders import export_row, july
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    read_input_rows,
    to_records,
    values,
    write_inputs,
)


@pytest.fixture(scope="module")
def played(sample_dir) -> pd.DataFrame:
    return pd.DataFrame(run_reference_sql("played_screenings", sample_dir)).astype(
        {"bo": float}
    )


def write_inputs_without_exports_after(cutoff_date, sample_dir, tmp_path) -> str:
    exports = read_input_rows(sample_dir, "screening_exports")[::-1]
    available_exports = [
        row
        for row in exports
        if row["file_name"] <= format_export_filename(cutoff_date)
    ]
    return write_inputs(
        tmp_path / "known", like=sample_dir, screening_exports=available_exports
    )


def index_by_date_and_screening(rows, column: str) -> dict:
    return {
        (row["fetch_date"], row["screening_id"]): row[column]
        for row in to_records(rows)
    }


def relative_mae(
    rows: list[dict], prediction_col: str, baseline_col: str, label_col: str
) -> float:
    """Return the ratio of the prediction's mean absolute error to the baseline's."""
    labelled = [row for row in rows if row[label_col] is not None]
    errors = [
        sum(abs(row[name] - row[label_col]) for row in labelled)
        for name in (prediction_col, baseline_col)
    ]
    return errors[0] / errors[1]


@pytest.mark.parametrize("second_status", ["开启", "关闭"])
def test_models_predict_from_two_training_examples(spark, tmp_path, second_status):
    past_show_time = "2025-07-11 12:00:00"
    exports = [
        export_row(on=july(10), show_time=past_show_time, people=90),
        export_row(on=july(12), show_time=past_show_time, people=100),
        export_row(on=july(10), show_time=past_show_time, screening_id=2, people=0),
        export_row(
            on=july(12), show_time=past_show_time, screening_id=2, status=second_status
        ),
        export_row(on=july(24), screening_id=3, film_name=None, people=10**15, seats=1),
    ]
    input_dir = write_inputs(tmp_path / "inputs", screening_exports=exports)
    ((forecast,),) = values(
        forecast_final_admissions(spark, input_dir), "predicted_people"
    )
    ((probability,),) = values(
        predict_closed_screenings(spark, input_dir), "probability"
    )
    assert 0 <= forecast < np.inf and 0 <= probability <= 1


def test_effects_match_row_level_fit(spark, sample_dir, played):
    pdf = played.query("film_name.notna() and people > 0 and seats > 0")
    group_keys = {"cinema": pdf.vista_cinema_name, "film": pdf.film_name}
    effects, other_effect = {}, 1
    for kind in ["cinema", "film"] * 10:
        weighted_seats = (pdf.seats * other_effect).groupby(group_keys[kind]).sum()
        effects[kind] = pdf.people.groupby(group_keys[kind]).sum() / weighted_seats
        other_effect = group_keys[kind].map(effects[kind])
    expected = [
        {
            "kind": kind,
            "name": name,
            "session": len(admissions),
            "people": int(admissions.sum()),
        }
        | {"effect": float(effects[kind][name])}
        for kind in group_keys
        for name, admissions in pdf.people.groupby(group_keys[kind])
    ]
    assert_same_rows(film_and_cinema_effects(spark, sample_dir), expected)


def assert_neighbour_recall(
    actual: list[tuple], names: list[str], profiles: np.ndarray
) -> None:
    similarity = profiles @ profiles.T
    np.fill_diagonal(similarity, -np.inf)
    k = min(5, len(names) - 1)
    index = {name: i for i, name in enumerate(names)}
    assert [row[:2] for row in actual] == [
        (name, i + 1) for name in sorted(names) for i in range(k)
    ]
    assert len({(name, neighbour) for name, _, neighbour, _ in actual}) == len(actual)
    scores = np.array([row[3] for row in actual])
    assert scores == pytest.approx(
        [similarity[index[row[0]], index[row[2]]] for row in actual]
    )
    assert (np.diff(scores.reshape(-1, k)) <= 0).all()
    top_k_threshold = np.sort(similarity)[[index[row[0]] for row in actual], -k]
    assert np.mean(scores >= top_k_threshold - 0.001) >= 0.95


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_similar_cinemas_recall_on_sample(spark, sample_dir, played):
    pdf = played.query("people > 0")
    hourly_admissions = pdf.people.groupby(
        [pdf.vista_cinema_name, pdf.show_time.dt.hour]
    ).sum()
    profiles_pdf = hourly_admissions.unstack(fill_value=0)
    actual = values(similar_cinemas(spark, sample_dir), "*")
    assert_neighbour_recall(
        actual, list(profiles_pdf.index), l2_normalize(profiles_pdf.to_numpy())
    )


@pytest.mark.parametrize("count", [3, 4500])
def test_neighbour_recall_with_duplicate_profiles(spark, count):
    profiles = l2_normalize(np.random.default_rng(2).gamma(0.7, size=(count, 24)))
    profiles[::3] = profiles[1]
    names = [f"cinema {i}" for i in range(count)]
    schema = "name string, profile array<double>"
    df = create_local_df(spark, list(zip(names, profiles.tolist())), schema)
    assert_neighbour_recall(values(find_nearest_profiles(df, 5), "*"), names, profiles)


def test_neighbours_are_independent_of_tile_size(spark, monkeypatch):
    profiles = l2_normalize(np.random.default_rng(4).random((60, 24)))
    rows = [(str(i), profile) for i, profile in enumerate(profiles.tolist())]
    df = create_local_df(spark, rows, "name string, profile array<double>")
    untiled_neighbours = values(find_nearest_profiles(df, 5), "*")
    monkeypatch.setattr("marquee.models.neighbours.TILE_ROWS", 2)
    assert values(find_nearest_profiles(df, 5), "*") == untiled_neighbours


def test_segments_are_compact_and_deterministic(spark, sample_dir, played):
    segments_df = cinema_segments(spark, sample_dir)
    segments_pdf = segments_df.toPandas().set_index("vista_cinema_name").sort_index()
    pdf = played.query("bo > 0 and people > 0 and seats > 0")
    pdf = pdf.assign(late=pdf.people * ~pdf.show_time.dt.hour.between(6, 17), shows=1)
    sums = pdf.groupby("vista_cinema_name")[
        ["bo", "people", "seats", "late", "shows"]
    ].sum()
    expected = sums[["bo", "people", "seats", "late"]].to_numpy() / (
        sums[["people", "seats", "shows", "people"]].to_numpy()
    )
    assert segments_pdf[FEATURES].to_numpy() == pytest.approx(expected)

    points = (expected - expected.mean(0)) / expected.std(0)
    labels = segments_pdf.segment.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(0) for label in range(4)])
    distances = ((points[:, None] - centroids) ** 2).sum(2)
    assert np.mean(distances.argmin(1) == labels) >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= 0.5 * (points**2).sum()

    with settings_of(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            with_segments(segments_df.drop("segment").repartition(5), 4), segments_df
        )


def test_segments_handle_few_cinemas_with_constant_features(spark):
    schema = ", ".join(
        ["vista_cinema_name string", *(f"{name} double" for name in FEATURES)]
    )
    cinemas = [
        (name, price, 0.1, 80.0, 0.0) for name, price in zip("abc", (60.0, 30.0, 30.0))
    ]
    segments_df = with_segments(create_local_df(spark, cinemas, schema), 4)
    assert values(segments_df, "vista_cinema_name", "segment") == [
        ("a", 1),
        ("b", 0),
        ("c", 0),
    ]


def test_plan_accounts_for_demand_competitors_and_capacity(spark):
    schema = (
        "cinema_code string, expected_people double, peer_session bigint, avg_session double,"
        " film_date date, people bigint, session bigint, cinema_session bigint, peer_total bigint"
    )
    cases = {
        ("quiet", 50.0, None, 40.0): (4, "enough"),
        ("busy", 400.0, 1, 40.0): (8, "meet_demand"),
        ("outdone", 200.0, 30, 40.0): (8, "match_competitors"),
        ("full", 4000.0, 1, 32.9): (6, "limited_by_baseline"),
    }
    groups_df = create_local_df(
        spark, [(*case, july(25), 20, 4, 30, 100) for case in cases], schema
    )
    halls_df = groups_df.selectExpr("cinema_code", "100D AS hall_size")
    plan_df = plan_screenings(groups_df, halls_df, target_fill=0.5)
    assert values(plan_df, "cinema_code", "recommended_session", "reason") == sorted(
        (case[0], *recommendation) for case, recommendation in cases.items()
    )


def plan_relative_mae(plan: list[dict], input_dir: str) -> float:
    final_admissions = {
        (row["cinema_code"], row["film_date"]): row["people"]
        for row in run_reference_sql("stream_presale_board", input_dir)
        if row["fetch_date"] > row["film_date"]
    }
    labelled = [
        row | {"final": final_admissions.get((row["cinema_code"], row["film_date"]))}
        for row in plan
    ]
    return relative_mae(labelled, "expected_people", "people", "final")


def test_plan_beats_naive_baseline_with_mixed_sales_rates(spark, sample_dir, tmp_path):
    # Relabel a third of the screenings of ordinary films, which sell late and fast, as FILM.
    exports = [
        row | {"film_name": FILM} if (row["screening_id"] or 1) % 3 == 0 else row
        for row in read_input_rows(sample_dir, "screening_exports")
    ]
    input_dir = write_inputs(
        tmp_path / "skewed", like=sample_dir, screening_exports=exports
    )
    assert (
        plan_relative_mae(
            to_records(recommend_screening_plan(spark, input_dir)), input_dir
        )
        < 0.9
    )


def test_plan_predicts_final_admissions_without_data_leakage(
    spark, sample_dir, tmp_path
):
    plan = to_records(recommend_screening_plan(spark, sample_dir))
    assert plan_relative_mae(plan, sample_dir) < 0.6

    benchmark_rows = run_reference_sql("campaign_benchmark", sample_dir)
    key = itemgetter("cinema_code", "film_date")
    assert sorted(map(key, plan)) == sorted(map(key, benchmark_rows))
    assert all(
        0 <= row["recommended_session"] - row["session"] <= row["headroom"]
        for row in plan
    )
    point_in_time_dir = write_inputs_without_exports_after(
        RUN_DATE, sample_dir, tmp_path
    )
    assert_same_rows(recommend_screening_plan(spark, point_in_time_dir), plan)


@pytest.mark.parametrize(
    "job",
    [
        forecast_final_admissions,
        predict_closed_screenings,
        estimate_competitor_presales,
        similar_cinemas,
        cinema_segments,
    ],
)
def test_model_returns_no_rows_for_empty_input(spark, tmp_path, job):
    assert job(spark, write_inputs(tmp_path / "inputs")).isEmpty()

"""Tests for the models: reference solutions, holdout performance and temporal data leakage."""

from datetime import date
from functools import partial

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from coachtally import Settings, catalog
from coachtally.analytics.sql import ATTENDED_MEETINGS, COACHED_MEETINGS
from coachtally.functions.dates import in_date_range
from coachtally.functions.meetings import SERVICE_TYPES
from coachtally.models.coach_effects import coach_effect_estimates
from coachtally.models.forecast import meeting_volume_forecast
from coachtally.models.predictions import (
    mission_likelihood_model,
    no_show_model,
    no_show_reminders,
)
from coachtally.models.regression import score_change_regression
from coachtally.models.segments import customer_segments
from coachtally.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_tables_equal,
    meeting,
    collect_sorted_rows,
    run_sql,
)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


@pytest.mark.parametrize("model", catalog.discover_queries("models").values())
def test_empty_input_returns_no_rows(spark, empty, awkward, model):
    assert model(spark, empty).count() == 0
    assert model(spark, empty).dtypes == model(spark, awkward).dtypes


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_coach_effects_match_closed_form_ridge_solution(spark, request, tables):
    source = request.getfixturevalue(tables)
    sql = f"""
        SELECT coach_name AS coach, customer_id, (areas > 0)::DOUBLE AS y
        FROM ({ATTENDED_MEETINGS}) JOIN coaches USING (coach_id) WHERE customer_id IS NOT NULL
    """
    meetings_pdf = run_sql(source, sql).to_pandas()
    counts = pd.crosstab(meetings_pdf.coach, meetings_pdf.customer_id).to_numpy()
    gram_matrix = np.block(
        [[np.diag(counts.sum(1)), counts], [counts.T, np.diag(counts.sum(0))]]
    )
    y_centred = meetings_pdf.y - meetings_pdf.y.mean()
    rhs = np.concatenate(
        [y_centred.groupby(meetings_pdf[key]).sum() for key in ("coach", "customer_id")]
    )
    effects = np.linalg.solve(gram_matrix + 10 * np.eye(len(gram_matrix)), rhs)[
        : len(counts)
    ]

    fitted_pdf = coach_effect_estimates(spark, source).toPandas().sort_values("coach")
    assert fitted_pdf.total_meetings.tolist() == counts.sum(1).tolist()
    np.testing.assert_allclose(
        fitted_pdf.raw_rate, meetings_pdf.groupby("coach").y.mean()
    )
    np.testing.assert_allclose(
        fitted_pdf.adjusted_rate, meetings_pdf.y.mean() + effects, atol=1e-8, rtol=0
    )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_score_regression_matches_least_squares(spark, request, tables):
    source = request.getfixturevalue(tables)
    sql = """
        SELECT site, list([1, credit_baseline_amount_c, total_meetings_c, credit_score_change_c])
        FROM customers JOIN coaches ON coach_id = primary_coach_c
        WHERE NOT fake_customer_c AND credit_baseline_amount_c BETWEEN 300 AND 850
          AND isfinite(credit_score_change_c) AND total_meetings_c IS NOT NULL GROUP BY site
    """
    rows_by_site = dict(collect_sorted_rows(run_sql(source, sql)))
    fits = collect_sorted_rows(score_change_regression(spark, source))
    assert [row[:2] for row in fits] == [
        (site, len(rows)) for site, rows in rows_by_site.items()
    ]
    for site, customer_count, *fit in fits:
        design_matrix, y = np.hsplit(np.array(rows_by_site[site]), [3])
        coefficients, rss, *_ = np.linalg.lstsq(design_matrix, y[:, 0])
        if customer_count < 10:
            assert fit == [None] * 4
        else:
            assert fit == pytest.approx(
                [*coefficients, 1 - rss[0] / y.var() / customer_count]
            )


def test_score_regression_handles_rank_deficiency_and_constant_target(
    spark, make_source
):
    row_generators = {
        "collinear": lambda n: (500.1 + 3.3 * n, n, n * n),
        "constant baseline": lambda n: (612.3, n, n * n),
        "constant change": lambda n: (500 + n * n, n, 0.1),
    }
    columns = ("credit_baseline_amount_c", "total_meetings_c", "credit_score_change_c")
    source = make_source(
        coaches=[
            {"coach_id": site, "coach_name": site, "site": site}
            for site in row_generators
        ],
        customers=[
            dict(
                zip(columns, generate_row(n)),
                primary_coach_c=site,
                fake_customer_c=False,
            )
            for site, generate_row in row_generators.items()
            for n in range(12)
        ],
    )
    collinear, constant_baseline, constant_change = collect_sorted_rows(
        score_change_regression(spark, source)
    )
    assert collinear[1:] == constant_baseline[1:] == (12, None, None, None, None)
    assert constant_change[2:] == pytest.approx((0.1, 0, 0, None))


NO_SHOW_LABELS = """
    SELECT id AS meeting_id, status_c = 'No-show' AS no_show FROM meetings
    WHERE status_c IN ('Attended', 'No-show')
      AND date_time_c >= '2018-07-01' AND date_time_c < '2018-10-15'
"""

MISSION_LABELS = f"""
    SELECT customer_id, start_date, (needed <= 179) IS TRUE AS achieved
    FROM (
        SELECT customer_id, min(day) AS start_date,
               if(bool_or(deficit) AND bool_or(asset),
                  greatest(min(day) FILTER (deficit), min(day) FILTER (asset)) - start_date,
                  NULL) AS needed
        FROM ({ATTENDED_MEETINGS}) WHERE customer_id IS NOT NULL AND ts IS NOT NULL
        GROUP BY customer_id
    ) WHERE start_date >= '2017-10-01' AND start_date < '2018-04-15' AND (needed <= 29) IS NOT TRUE
"""


@pytest.mark.parametrize(
    ("model", "labels", "least_area"),
    [
        (no_show_model, NO_SHOW_LABELS, 0.68),
        (mission_likelihood_model, MISSION_LABELS, 0.71),
    ],
    ids=["no_show", "mission"],
)
def test_holdout_auc_and_calibration(
    spark, large_sample, awkward, model, labels, least_area
):
    for source in (awkward, large_sample):
        scored_df = model(spark, source)
        assert_matches_sql(scored_df.drop("probability"), source, labels)
        scored_pdf = scored_df.toPandas()
        assert scored_pdf.probability.between(0, 1).all()
    y_true = scored_pdf[scored_df.columns[-2]]
    assert area_under_curve(y_true, scored_pdf.probability) >= least_area
    assert scored_pdf.probability.mean() == pytest.approx(y_true.mean(), abs=0.02)


def probabilities(model, spark, meetings_df) -> list[float]:
    return [
        row[-1] for row in collect_sorted_rows(model(spark, {"meetings": meetings_df}))
    ]


def test_holdout_statuses_do_not_leak_into_no_show_predictions(spark, awkward):
    meetings_df = read_table(spark, awkward, "meetings")
    is_holdout_no_show = (F.col("date_time_c") >= date(2018, 7, 1)) & (
        F.col("status_c") == "No-show"
    )
    relabelled_df = meetings_df.withColumn(
        "status_c", F.when(is_holdout_no_show, "Attended").otherwise(F.col("status_c"))
    )
    expected = probabilities(no_show_model, spark, meetings_df)
    assert probabilities(no_show_model, spark, relabelled_df) == pytest.approx(
        expected, abs=1e-6
    )


def test_reminder_probabilities_match_holdout_predictions(spark, awkward):
    meetings_df = read_table(spark, awkward, "meetings")
    cutoff_date = date(2018, 7, 1)
    is_holdout = in_date_range("date_time_c", cutoff_date, date(2018, 10, 15))
    holdout_df = meetings_df.filter(
        is_holdout & F.col("status_c").isin("Attended", "No-show")
    )
    as_of_cutoff_df = meetings_df.filter(
        in_date_range("date_time_c", end=cutoff_date)
    ).union(holdout_df.withColumn("status_c", F.lit("Scheduled")))
    reminder_model = partial(no_show_reminders, settings=Settings.on(cutoff_date))
    expected = probabilities(no_show_model, spark, meetings_df)
    assert probabilities(reminder_model, spark, as_of_cutoff_df) == pytest.approx(
        expected, abs=1e-6
    )


def test_meetings_after_first_month_do_not_leak_into_mission_predictions(spark, sample):
    meetings_df = read_table(spark, sample, "meetings")
    scored_df = mission_likelihood_model(spark, sample)
    future_outcomes_df = scored_df.selectExpr(
        "-customer_id AS id",
        "customer_id AS customer_c",
        "CAST(start_date + 30 AS timestamp_ntz) AS date_time_c",
        "'Attended' AS status_c",
        "true AS credit_outcome_c",
        "true AS assets_outcome_c",
    )
    extended_df = meetings_df.unionByName(future_outcomes_df, allowMissingColumns=True)
    expected = [row[-1] for row in collect_sorted_rows(scored_df)]
    actual = probabilities(mission_likelihood_model, spark, extended_df)
    assert actual == pytest.approx(expected, abs=1e-6)


def test_single_class_training_data_falls_back_to_base_rate(spark, make_source):
    meetings = [
        meeting(1),
        meeting(2),
        meeting(3, "2018-08-01", customer_c=None, type_c=None),
    ]
    assert collect_sorted_rows(
        no_show_model(spark, make_source(meetings=meetings))
    ) == [(3, False, 0.25)]


@pytest.mark.parametrize(("tables", "most_left"), [("sample", 0.35), ("awkward", 1.0)])
def test_segments_have_bounded_inertia_and_exact_centroid_distances(
    spark, request, tables, most_left
):
    source = request.getfixturevalue(tables)
    sql = f"FROM ({ATTENDED_MEETINGS}) WHERE type_c IN {SERVICE_TYPES}"
    meetings_pdf = run_sql(source, sql + " AND customer_id IS NOT NULL").to_pandas()
    counts = pd.crosstab(meetings_pdf.customer_id, meetings_pdf.type_c)
    counts = counts[counts.sum(axis=1) >= 3]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    segments_pdf = (
        customer_segments(spark, source)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert segments_pdf.total_meetings.to_dict() == counts.sum(axis=1).to_dict()
    assert set(segments_pdf.segment) == set(range(5))
    assert (
        segments_pdf.segment.groupby([profiles[column] for column in profiles])
        .nunique()
        .max()
        == 1
    )
    offsets = profiles - profiles.groupby(segments_pdf.segment).transform("mean")
    np.testing.assert_allclose(
        segments_pdf.distance, np.linalg.norm(offsets, axis=1), atol=1e-9
    )
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (segments_pdf.distance**2).sum() <= most_left * total_sum_of_squares


def test_fewer_profiles_than_segments(spark, make_source):
    meetings = [
        meeting(n, customer_c=n % 3, type_c="Taxes" if n % 3 else "Inquiry")
        for n in range(9)
    ]
    inquiry_row, tax_row_1, tax_row_2 = collect_sorted_rows(
        customer_segments(spark, make_source(meetings=meetings))
    )
    assert tax_row_1[2] == tax_row_2[2] != inquiry_row[2]
    assert tax_row_1[3] == tax_row_2[3] == inquiry_row[3] == 0


def test_forecast_outperforms_naive_baseline(spark, large_sample):
    sql = f"""
        SELECT coach, count(*) FROM ({COACHED_MEETINGS})
        WHERE day BETWEEN '2018-06-25' AND '2018-07-01' GROUP BY coach
    """
    last_week_counts = dict(collect_sorted_rows(run_sql(large_sample, sql)))
    forecast_pdf = meeting_volume_forecast(spark, large_sample).toPandas()
    naive_error = (
        (forecast_pdf.actual - forecast_pdf.coach.map(last_week_counts).fillna(0))
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.actual - forecast_pdf.forecast
    ).abs().sum() <= 0.95 * naive_error


def test_forecast_covers_all_coaches_without_data_leakage(spark, awkward):
    sql = f"""
        SELECT coach, week_start, count(id) AS actual
        FROM (SELECT DISTINCT coach_name AS coach, DATE '2018-07-02' + 7 * week::INT AS week_start
              FROM coaches, range(13) AS weeks(week))
        LEFT JOIN (SELECT *, date_trunc('week', ts)::DATE AS week_start FROM ({COACHED_MEETINGS}))
            USING (coach, week_start)
        GROUP BY ALL
    """
    forecast_df = meeting_volume_forecast(spark, awkward)
    assert_matches_sql(forecast_df.drop("forecast"), awkward, sql)
    assert forecast_df.toPandas().forecast.between(0, 1e6).all()
    training_tables = {
        "meetings": read_table(spark, awkward, "meetings").filter(
            "date_time_c < '2018-07-02'"
        ),
        "coaches": read_table(spark, awkward, "coaches"),
    }
    assert_tables_equal(
        meeting_volume_forecast(spark, training_tables).drop("actual"),
        forecast_df.drop("actual"),
    )

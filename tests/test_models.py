"""Test models for holdout accuracy, data leakage and recovery of simulated effects."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from forecourt import models
from forecourt.models.regression import Slope, fit_clustered_ols
from forecourt.models.segments import SHARE_FEATURES
from forecourt.rules import RETURN_LINK_TYPE
from forecourt.sales.lines import fuel_lines
from forecourt.sales.sql import WITH_SALES
from tests.chains import DIESEL, SNACK, ChainBuilder
from tests.support import assert_matches_sql, create_df, run_sql

ATTENDANT_DAY_KEYS = ["company_id", "attendant_id", "business_date"]
DAILY_VOLUMES_SQL = f"""{WITH_SALES}
SELECT company_id, attendant_id, business_date, sum(quantity)::DOUBLE AS volume
FROM fuel WHERE attendant_id IS NOT NULL GROUP BY ALL
"""


def to_sorted_pandas(df, *keys: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(keys), ignore_index=True)


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - positives * (positives + 1) / 2
    return u_statistic / (positives * (~labels).sum())


def triple_quantities_from(tables, start_date: date):
    """Return the tables with quantities tripled for business dates on or after ``start_date``."""
    dated_receipts = tables.receipts.join(tables.till_sessions, "session_id")
    factor = when(col("business_date") >= start_date, 3).otherwise(1)
    lines = tables.receipt_lines.join(dated_receipts, "sale_id", "left")
    lines = lines.withColumn(
        "quantity", (col("quantity") * factor).cast("decimal(15,3)")
    )
    return tables.replace(receipt_lines=lines.select(tables.receipt_lines.columns))


def test_forecast_beats_seasonal_naive_baseline_without_leakage(spark, sample):
    keys = ("company_id", "business_date")
    pdf = to_sorted_pandas(models.volume_forecast(spark, sample), *keys)
    actual = pdf.actual_volume.astype(float)
    naive = pdf.naive_volume.astype(float)
    assert (pdf.forecast_volume - actual).abs().mean() < 0.85 * (
        naive - actual
    ).abs().mean()

    perturbed_tables = triple_quantities_from(sample, date(2024, 3, 18))
    perturbed_pdf = to_sorted_pandas(
        models.volume_forecast(spark, perturbed_tables), *keys
    )
    assert list(perturbed_pdf.actual_volume) == list(3 * pdf.actual_volume)
    assert list(perturbed_pdf.forecast_volume) == list(pdf.forecast_volume)


@pytest.mark.parametrize("last_known", [date(2024, 3, 17), date(2024, 3, 13)])
def test_forecast_is_robust_to_quantity_outlier(spark, sample, last_known):
    line_id = (
        fuel_lines(sample)
        .where("business_date = '2024-01-16'")
        .agg(F.min("line_id"))
        .first()
    )
    quantity = when(col("line_id") == line_id[0], 999_999).otherwise(col("quantity"))
    corrupted = sample.replace(
        receipt_lines=sample.receipt_lines.withColumn("quantity", quantity)
    )
    pdf = to_sorted_pandas(
        models.volume_forecast(spark, corrupted, last_known), "company_id"
    )
    actual = pdf.actual_volume.astype(float)
    naive = pdf.naive_volume.astype(float)
    assert (pdf.forecast_volume - actual).abs().mean() < 0.9 * (
        naive - actual
    ).abs().mean()


@pytest.mark.parametrize(("half_life_days", "expected"), [(7, 200), (1000, 100)])
def test_forecast_weights_full_history_by_half_life(
    spark, tmp_path, half_life_days, expected
):
    chain = ChainBuilder()
    for day in pd.date_range("2024-01-01", "2024-03-17"):
        chain.sell(200 if day.dayofyear > 49 else 100, f"{day:%Y-%m-%d} 08:00")
    forecast = models.volume_forecast(
        spark, chain.write(tmp_path), half_life_days=half_life_days
    )
    assert np.allclose(
        to_sorted_pandas(forecast, "business_date").forecast_volume, expected
    )


def test_forecast_covers_every_known_company_and_date(spark, messy):
    forecast = models.volume_forecast(spark, messy)
    assert (
        forecast.where("forecast_volume BETWEEN 0 AND 1e9").count() == forecast.count()
    )
    expected_sql = f"""{WITH_SALES}
    SELECT company_id, DATE '2024-03-18' + ahead AS business_date,
           sum(if(day = DATE '2024-03-18' + ahead, quantity, 0))::DECIMAL(18,3) AS actual_volume,
           sum(if(day = DATE '2024-03-11' + ahead % 7, quantity, 0))::DECIMAL(18,3) AS naive_volume
    FROM (SELECT * RENAME (business_date AS day), unnest(range(14))::INT AS ahead FROM fuel)
    GROUP BY company_id, ahead HAVING min(day) <= DATE '2024-03-17'
    """
    assert_matches_sql(
        forecast.drop("forecast_volume"), messy.location.path, expected_sql
    )


def test_attainment_scores_are_accurate_without_leakage(spark, sample):
    pdf = to_sorted_pandas(
        models.goal_attainment_scores(spark, sample), *ATTENDANT_DAY_KEYS
    )
    daily = (
        run_sql(sample.location.path, DAILY_VOLUMES_SQL)
        .to_pandas()
        .sort_values(ATTENDANT_DAY_KEYS)
    )
    is_train = daily.business_date < date(2024, 3, 1)
    assert list(pdf.met) == list(daily.volume[~is_train] >= 400)
    base_rate = (daily.volume[is_train] >= 400).mean()
    assert area_under_roc(pdf.met, pdf.probability) > 0.85
    assert ((pdf.met - pdf.probability) ** 2).sum() < 0.7 * (
        (pdf.met - base_rate) ** 2
    ).sum()

    start_date = date(2024, 3, 12)
    perturbed_pdf = to_sorted_pandas(
        models.goal_attainment_scores(
            spark, triple_quantities_from(sample, start_date)
        ),
        *ATTENDANT_DAY_KEYS,
    )
    is_unchanged = np.isclose(perturbed_pdf.probability, pdf.probability, rtol=1e-6)
    assert (
        is_unchanged[pdf.business_date <= start_date].all() and not is_unchanged.all()
    )


def test_return_risk_scores_are_calibrated_without_label_leakage(spark, sample):
    scores = models.return_risk_scores(spark, sample)
    pdf = to_sorted_pandas(scores, "line_id")
    assert area_under_roc(pdf.returned, pdf.probability) > 0.65
    assert pdf.probability.mean() == pytest.approx(pdf.returned.mean(), rel=0.25)

    scored = scores.select(col("line_id").alias("source_id"))
    unlinked = sample.replace(
        record_links=sample.record_links.join(scored, "source_id", "anti")
    )
    perturbed_pdf = to_sorted_pandas(
        models.return_risk_scores(spark, unlinked), "line_id"
    )
    assert not perturbed_pdf.returned.any()
    assert np.allclose(perturbed_pdf.probability, pdf.probability, rtol=1e-6)


@pytest.mark.parametrize(
    "job", [models.goal_attainment_scores, models.return_risk_scores]
)
@pytest.mark.parametrize("score_from", [date(2024, 3, 1), date(2020, 1, 1)])
def test_dirty_rows_get_valid_probabilities_with_or_without_history(
    spark, messy, job, score_from
):
    probability = job(spark, messy, score_from).toArrow().to_pandas().probability
    assert len(probability) and probability.between(0, 1).all()


@pytest.mark.parametrize("chain", ["sample", "messy"])
def test_ratings_match_closed_form_ridge_solution(spark, request, chain):
    tables = request.getfixturevalue(chain)
    daily = (
        run_sql(tables.location.path, DAILY_VOLUMES_SQL).to_pandas().query("volume > 0")
    )
    attendants = pd.get_dummies(daily.attendant_id)
    company_weekdays = pd.get_dummies(
        daily.company_id * 7 + daily.business_date.map(date.weekday)
    )
    design = np.hstack([attendants, company_weekdays]).astype(float)
    outcome = np.log(daily.volume) - np.log(daily.volume).mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]), design.T @ outcome
    )

    pdf = to_sorted_pandas(models.attendant_ratings(spark, tables), "attendant_id")
    assert dict(zip(pdf.attendant_id, pdf.day_count)) == attendants.sum().to_dict()
    assert np.abs(np.log(pdf.rating) - effects[: len(pdf)]).max() <= 0.005


def test_segments_are_compact_and_ordered_by_fuel_share(spark, sample):
    segments = models.attendant_segments(spark, sample)
    expected_sql = f"""{WITH_SALES}
    SELECT attendant_id, count(f.product_id) / count(*) AS fuel_share,
           count(f.product_id) FILTER (quantity >= 20) / count(*) AS qualifying_share,
           count(f.product_id) FILTER (quantity >= 60) / count(*) AS large_share,
           count(*) FILTER (l.product_id IN (12576, 12577, 12578)) / count(*) AS tracked_share
    FROM live l LEFT JOIN fuels f ON f.product_id = l.product_id
    WHERE attendant_id IS NOT NULL GROUP BY attendant_id HAVING count(*) >= 20
    """
    assert_matches_sql(segments.drop("segment"), sample.location.path, expected_sql)

    pdf = to_sorted_pandas(segments, "attendant_id")
    points = pdf[list(SHARE_FEATURES)]
    centroids = points.groupby(pdf.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [0, 1, 2, 3]
        and centroids.fuel_share.is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == pdf.segment).mean() >= 0.98
    assert (
        distances.min(axis=1).sum()
        < 0.3 * ((points - points.mean()) ** 2).to_numpy().sum()
    )


def test_fewer_profiles_than_segments(spark, tmp_path):
    chain = ChainBuilder()
    for _ in range(20):
        chain.sell(None)
    assert models.attendant_segments(spark, chain.write(tmp_path)).collect() == [
        (2, 1, 0, 0, 0, 0)
    ]


def test_injected_gaming_anomalies_rank_first_with_correct_signal(spark, tmp_path):
    rng = np.random.default_rng(5)
    chain = ChainBuilder()
    injected = {3: "near_minimum", 9: "cancelled", 15: "discounted", 21: "returned"}
    for day in range(1, 29):
        timestamp = f"2024-01-{day:02} 08:00"
        for _ in range(20):
            signals = {
                s
                for d, s in injected.items()
                if rng.random() < (0.8 if d == day else 0.03)
            }
            line_id = chain.sell(
                21 if "near_minimum" in signals else 40,
                timestamp,
                line_cancelled="S" if "cancelled" in signals else "N",
                discount_direct=5 if "discounted" in signals else None,
            )
            if "returned" in signals:
                chain.take_back(line_id, 10, timestamp)
    chain.sell(None, "2024-01-29 08:00", line_cancelled=None)

    pdf = to_sorted_pandas(
        models.gaming_anomaly_scores(spark, chain.write(tmp_path)), "review_rank"
    )
    assert list(pdf.review_rank) == list(range(1, 30))
    assert pdf.anomaly_score.is_monotonic_decreasing
    assert {
        row.business_date.day: row.main_signal for row in pdf[:4].itertuples()
    } == injected


def test_anomaly_scores_count_only_matched_returns_at_or_after_sale_time(
    spark, tmp_path
):
    chain = ChainBuilder()
    for returned_at in ("2024-01-10 07:59", None, "2024-01-10 08:00"):
        chain.take_back(chain.sell(40), 1, returned_at)
    chain.rows["record_links"].append((chain.sell(40), 999, RETURN_LINK_TYPE))
    (row,) = models.gaming_anomaly_scores(spark, chain.write(tmp_path)).collect()
    assert (row.line_count, row.returned_lines) == (4, 1)


def test_clustered_standard_errors_match_sandwich_estimator(spark):
    rng = np.random.default_rng(7)
    groups = np.arange(60) // 3
    design = rng.normal(size=(60, 2))
    outcome = design @ [1, -2] + rng.normal(size=20)[groups]
    columns = (groups, outcome, *design.T)
    df = create_df(
        spark,
        "g int, y double, a double, b double",
        zip(*(c.tolist() for c in columns)),
    )

    estimates = np.linalg.lstsq(design, outcome)[0]
    scores = (
        (design * (outcome - design @ estimates)[:, None]).reshape(20, 3, 2).sum(axis=1)
    )
    influence = scores @ np.linalg.inv(design.T @ design)
    std_errors = np.sqrt((influence**2).sum(axis=0) * 20 / 17)
    slopes = fit_clustered_ols(df, "y", ["a", "b"], "g")
    assert np.allclose(list(slopes.values()), np.column_stack([estimates, std_errors]))

    for degenerate_df in (df.withColumn("b", 2 * col("a")), df.where("g < 3")):
        assert fit_clustered_ols(degenerate_df, "y", ["a", "b"], "g") == {
            "a": Slope(),
            "b": Slope(),
        }


def test_recovers_true_elasticities_despite_station_and_month_confounding(
    spark, tmp_path
):
    rng = np.random.default_rng(6)
    chain = ChainBuilder()
    for company in range(1, 61):
        size = rng.uniform(1, 3)
        for month in (1, 2, 3):
            # Station size and month raise both prize and volume, which would bias a naive estimate.
            prize = round(size * month * rng.uniform(1, 2), 2)
            goal = int(rng.integers(250, 500))
            period = (f"2024-0{month}-01", f"2024-0{month}-28")
            plan = (
                company * 3 + month,
                company,
                *period,
                [DIESEL],
                20,
                8,
                120,
                goal,
                prize,
            )
            non_fuel_plan = (
                -plan[0],
                company,
                *period,
                [SNACK, -1],
                20,
                8,
                120,
                9,
                company * month % 50,
            )
            chain.rows["goal_plans"] += [plan, plan, non_fuel_plan]
            volume = (
                1000 * size * month * prize**0.3 * goal**-0.5 * rng.lognormal(0, 0.02)
            )
            chain.sell(round(volume, 3), f"2024-0{month}-10 08:00", company)
    chain.rows["goal_plans"].append(
        (0, 1, "2024-01-01", "2024-03-31", [DIESEL], 20, 8, 0, None, 3)
    )

    estimate = models.incentive_effect_estimate(spark, chain.write(tmp_path))
    levers = {row.lever: row for row in estimate.collect()}
    for name, true_elasticity in {"prize": 0.3, "total_goal": -0.5}.items():
        lever = levers[name]
        assert abs(lever.elasticity - true_elasticity) < 3 * lever.std_error < 0.05
        assert 0 < lever.extra_volume_low < lever.extra_volume < lever.extra_volume_high
    assert (
        levers["count_goal"].elasticity is levers["product_goal"].extra_volume is None
    )

"""Statistics and models against brute-force computations on small inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ridewx.operators.models import least_squares, tip_percentage_model
from ridewx.operators.stats import approx_quantiles_by_group, exact_median_by_group, pearson, rank_by_count
from ridewx.plans import models
from tests.conftest import data_dir


def test_exact_median_matches_brute_force(spark):
    rnd = random.Random(3)
    data = []
    for g, n in (("a", 1), ("b", 2), ("c", 7), ("d", 50)):
        data += [(g, float(rnd.randint(-5, 20))) for _ in range(n)]
    data += [("c", None), ("e", None)]  # nulls are ignored; a group with none is absent
    df = spark.createDataFrame(data, "g string, v double")
    got = {r.g: r.median for r in exact_median_by_group(df, ["g"], "v").collect()}
    for g in ("a", "b", "c", "d"):
        assert got[g] == pytest.approx(float(np.median([v for k, v in data if k == g and v is not None])))
    assert "e" not in got


def test_approx_quantiles_within_one_percent_rank(spark):
    rnd = random.Random(5)
    values = [rnd.expovariate(0.1) for _ in range(5000)]
    df = spark.createDataFrame([("x", v) for v in values], "g string, v double")
    row = approx_quantiles_by_group(df, ["g"], "v", {"p50": 0.5, "p90": 0.9}).first()
    ordered = sorted(values)
    n = len(ordered)
    assert row.n == n
    for name, q in (("p50", 0.5), ("p90", 0.9)):
        lo = ordered[max(1, math.ceil(q * n - 0.01 * n)) - 1]
        hi = ordered[min(n, math.ceil(q * n + 0.01 * n)) - 1]
        assert lo <= row[name] <= hi


def test_pearson_nulls_if_no_variance(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (None, 1.0), (float("nan"), 3.0)], "x double, y double")
    row = pearson(df, "x", "y").first()
    assert row.pairs == 2 and row.r is None
    df2 = spark.createDataFrame([(1.0, 2.0), (2.0, 4.5), (3.0, 5.0)], "x double, y double")
    assert pearson(df2, "x", "y").first().r == pytest.approx(np.corrcoef([1, 2, 3], [2, 4.5, 5])[0, 1])


def test_rank_ties_to_the_smaller_key_and_nulls_last(spark):
    df = spark.createDataFrame([(3, 5), (1, 5), (None, 5), (2, 9)], "k int, trips bigint")
    got = [(r.k, r.trip_rank) for r in rank_by_count(df, "k", k=3).collect()]
    assert sorted(got, key=lambda t: t[1]) == [(2, 1), (1, 2), (3, 3)]


def test_least_squares_matches_numpy(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(200, 2))
    y = 3 + 2 * x[:, 0] - x[:, 1] + rnd.normal(scale=0.1, size=200)
    df = spark.createDataFrame([(float(a), float(b), float(c)) for (a, b), c in zip(x, y)], "a double, b double, y double")
    beta, n = least_squares(df.withColumn("one", F.lit(1.0)), "y", ["one", "a", "b"])
    expected = np.linalg.lstsq(np.column_stack([np.ones(200), x]), y, rcond=None)[0]
    assert n == 200 and np.allclose(beta, expected)


def test_weather_demand_effects_matches_numpy_on_small_tables(spark):
    tables = data_dir("sf0.001")
    got = {r.term: r.coefficient for r in models.weather_demand_effects(spark, tables).collect()}
    from ridewx.plans import inputs as I
    from ridewx.operators.analyses import hourly_demand_with_weather
    hours = hourly_demand_with_weather(I.fact(spark, tables), I.dim(spark, tables)).where(
        F.col("temperature").isNotNull() & F.col("wind_speed").isNotNull()
        & (F.col("hour_start") < F.lit("2026-02-01").cast("timestamp_ntz"))
        & (F.col("hour_start") >= F.lit("2025-11-01").cast("timestamp_ntz"))).toPandas()
    cat = hours["weather_category"]
    X = np.column_stack([np.ones(len(hours)), (cat == "Pluvieux"), (cat == "Orageux"), (cat == "Nuageux"),
                         hours["temperature"], hours["wind_speed"]]).astype(float)
    beta = np.linalg.lstsq(X, hours["hour_trips"].astype(float), rcond=None)[0]
    for term, b in zip(["intercept", "rainy", "stormy", "cloudy", "temperature", "wind_speed"], beta):
        assert got[term] == pytest.approx(b, rel=1e-6, abs=1e-6)


def test_tip_model_reports_held_out_metrics(spark):
    out = models.tip_percentage_model(spark, data_dir("sf0.001")).collect()
    by = {(r.model, r.split): r for r in out}
    assert set(by) == {(m, s) for m in ("linear_regression", "training_mean", "training_median") for s in ("train", "test")}
    assert by[("linear_regression", "test")].rows > 0


def test_tip_model_learns_from_distance_despite_extreme_tips(spark):
    """Made-up trips: the tip percentage grows with distance, and one tip in a hundred is absurd."""
    trips = spark.range(3000).select(
        F.lit(1).alias("payment_type"), (F.rand(1) * 20).alias("trip_distance"), F.lit(10.0).alias("duration_minutes"),
        F.lit(None).cast("double").alias("temperature"), F.lit(2.0).alias("wind_speed"), (F.col("id") % 24).alias("pickup_hour_of_day"),
        F.lit("Lundi").alias("pickup_weekday"), (F.col("id") % 5).alias("pulocationid"), F.lit(None).cast("string").alias("weather_category"),
        F.when(F.col("id") % 100 == 0, 5000.0).alias("absurd"))
    trips = trips.withColumn("tip_percentage", F.coalesce("absurd", 5 + 10 * F.log1p("trip_distance") + F.randn(2)))
    found = {(r.model, r.split): r for r in tip_percentage_model(trips).collect()}
    model, constant = found["linear_regression", "test"], found["training_median", "test"]
    assert 400 < model.rows < 800
    assert model.mae < constant.mae


def test_models_run_without_weather_or_trips(spark):
    from ridewx.operators import models as M
    from ridewx.plans import inputs as I
    tables = data_dir("sf0.001")
    no_dim, fact = I.dim(spark, tables).limit(0), I.fact(spark, tables)
    from ridewx.operators.marts import trip_enriched_one_weather
    for trips in (fact, fact.limit(0)):
        assert M.tip_percentage_model(trip_enriched_one_weather(trips, no_dim)).count() == 6
        assert M.hourly_demand_forecast(trips, no_dim, I.PERIOD_START, I.PERIOD_END, dt.datetime(2026, 1, 18)).count() == 2208


def test_hourly_forecast_covers_every_hour(spark):
    tables = data_dir("sf0.001")
    fc = models.hourly_demand_forecast(spark, tables)
    splits = {r.split for r in fc.select("split").distinct().collect()}
    assert splits == {"train", "test"}
    assert fc.where(F.col("forecast_trips") < 0).count() == 0
    assert fc.count() == 92 * 24


def test_forecast_holds_out_the_last_two_weeks(spark):
    from pyspark.sql import functions as F
    fc = models.hourly_demand_forecast(spark, data_dir("sf0.001"))
    cut = dt.datetime(2026, 1, 18)
    train_max = fc.where(F.col("split") == "train").agg(F.max("hour_start")).first()[0]
    test_min = fc.where(F.col("split") == "test").agg(F.min("hour_start")).first()[0]
    assert train_max < cut <= test_min

"""Physical plans: dimensions are broadcast, scans are pruned, no Python UDF or cartesian product."""

from __future__ import annotations

import pytest

from ridewx.plans import batch, reports
from ridewx.plans import inputs as I
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["trip_summary_per_hour_one_weather", "high_value_customers_one_weather",
                                  "weather_demand_impact", "tip_rate_by_borough", "trip_quality_report",
                                  "weather_coverage", "duration_distribution", "peak_temperature"])
def test_report_plans(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    text = plan_text(df)
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PythonUDF" not in text and "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fact_join_broadcasts_zones_and_prunes_columns(spark):
    fact = I.fact(spark, data_dir("sf0.001")).select("pulocationid", "borough", "tip_percentage")
    text = plan_text(fact)
    assert "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text
    # Only the columns the projection needs are read from the trip file.
    schemas = [s.split(">")[0] for s in text.split("ReadSchema: struct<")[1:]]
    trip_scan = [s for s in schemas if "pulocationid" in s]
    assert trip_scan and all("vendorid" not in s and "total_amount" not in s for s in trip_scan)


def test_failed_schema_check_stops_the_fact_load(spark, out_dir, tmp_path):
    trips = I.trips(spark, data_dir("sf0.001")).drop("fare_amount")
    folder = tmp_path / "tables"
    trips.write.parquet(str(folder / "trips.parquet"))
    I.zones_raw(spark, data_dir("sf0.001")).write.parquet(str(folder / "zones.parquet"))
    with pytest.raises(ValueError, match="schema check failed"):
        batch.trip_fact_build(spark, str(folder), out=out_dir)

"""The warehouse of named tables: trip fact, weather and the three marts built from them."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewx.operators.fact import build_trip_fact
from ridewx.operators.marts import high_value_customers, trip_enriched, trip_summary_per_hour
from ridewx.operators.quality import require_schema
from ridewx.plans import inputs as I
from ridewx.plans.batch import FACT_TABLE, MART_TABLES, WEATHER_TABLE
from ridewx.plans.weather_table import rebuild_weather_table, stored_observations
from ridewx.schemas import WEATHER_SCHEMA
from ridewx.session import new_run_folder
from ridewx.sources.versions import latest_version
from ridewx.sources.warehouse import Warehouse

TABLES = (FACT_TABLE, WEATHER_TABLE, *MART_TABLES)
DATABASE = "taxi"


def rebuild_marts(warehouse: Warehouse) -> None:
    """Replace the three marts by what the stored fact and weather tables give now.

    The aggregates read the stored ``trip_enriched``, so trips meet the weather once.
    """
    enriched = warehouse.replace("trip_enriched", trip_enriched(warehouse.table(FACT_TABLE), warehouse.table(WEATHER_TABLE)))
    warehouse.replace("trip_summary_per_hour", trip_summary_per_hour(enriched))
    warehouse.replace("high_value_customers", high_value_customers(enriched))


def add_delivery(warehouse: Warehouse, delivery: str, trips: DataFrame, zones: DataFrame, docs: DataFrame) -> None:
    """Extend the stored fact and weather tables by one delivery, then rebuild the marts.

    Earlier rows are not read again for the two tables. Adding a delivery again, say after a crash, replaces its
    rows. New weather also reaches trips that were stored before.
    """
    require_schema(trips)
    warehouse.add(FACT_TABLE, build_trip_fact(trips, zones), delivery)
    warehouse.add(WEATHER_TABLE, stored_observations(docs), delivery, shown=WEATHER_SCHEMA)
    rebuild_marts(warehouse)


def audit(tables: Warehouse) -> dict[str, int]:
    """Failures of each test of the fact and the marts; all are 0 in tables fit to publish."""
    missing = tables.table(FACT_TABLE).agg(F.count_if(F.col("tpep_pickup_datetime").isNull())).first()[0]
    keys = tables.table("trip_summary_per_hour").groupBy("pickup_hour", "weather_category").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("total_trips").alias("trips"))
    repeated, summed = keys.agg(F.coalesce(F.sum(F.col("rows") - 1), F.lit(0)), F.coalesce(F.sum("trips"), F.lit(0))).first()
    customers = tables.table("high_value_customers")
    incomplete = customers.where(" OR ".join(f"{c} IS NULL" for c in customers.columns)).count()
    return {"fact_pickup_missing": missing, "summary_key_repeated": repeated,
            "summary_trips_differ": abs(summed - tables.table("trip_enriched").count()), "customers_value_missing": incomplete}


def publish_if_sound(live: Warehouse, trips: DataFrame, zones: DataFrame, docs: DataFrame) -> tuple[dict[str, int], bool]:
    """Build the fact and the marts out of sight, test them, and publish all four or none.

    Returns the failures of each test and whether the tables were published. The names of ``live``
    then point to the new tables; after a failed test they keep the last good ones. The candidates are
    stored in a folder and a database of their own.
    """
    run = uuid.uuid4().hex[:12]
    candidate = Warehouse(live.spark, live.path(f"_candidate-{run}"), f"{live.database}_candidate_{run}")
    candidate.replace(FACT_TABLE, build_trip_fact(trips, zones))
    candidate.show(WEATHER_TABLE, rebuild_weather_table(docs, candidate.path(WEATHER_TABLE)), WEATHER_SCHEMA)
    rebuild_marts(candidate)
    failures = audit(candidate)
    sound = not any(failures.values())
    if sound:
        for name in (FACT_TABLE, *MART_TABLES):
            live.show(name, latest_version(live.spark, candidate.path(name)), candidate.table(name).schema)
    # The candidates' names go; their files stay, as tables with a location of their own.
    live.spark.sql(f"DROP DATABASE {candidate.database} CASCADE")
    return failures, sound


def data_dictionary(tables: dict[str, DataFrame]) -> DataFrame:
    """One row for each column of the tables: its place, type, rows and missing values."""
    def described(name: str, table: DataFrame) -> DataFrame:
        counts = table.agg(F.count(F.lit(1)).alias("rows"), *[F.count(F.col(f"`{c}`")).alias(f"filled_{i}") for i, c in enumerate(table.columns)])
        columns = [F.struct(F.lit(name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(f.name.lower()).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("column_type"), F.col("rows").alias("row_count"),
                            (F.col("rows") - F.col(f"filled_{i}")).alias("null_count")) for i, f in enumerate(table.schema.fields)]
        return counts.select(F.inline(F.array(*columns)))

    return reduce(DataFrame.unionByName, [described(name, table) for name, table in tables.items()])


def warehouse_publish(spark: SparkSession, tables_dir: str, out: str | None = None, database: str = DATABASE) -> DataFrame:
    """Publish fact, weather and marts as named tables and return their data dictionary.

    The names belong to ``database``. Publishing again replaces every table; until a new one is
    complete, its name still gives the old rows.
    """
    warehouse = Warehouse(spark, out or new_run_folder(spark, "warehouse"), database)
    require_schema(I.trips(spark, tables_dir))
    warehouse.replace(FACT_TABLE, I.fact(spark, tables_dir))
    warehouse.show(WEATHER_TABLE, rebuild_weather_table(I.docs(spark, tables_dir), warehouse.path(WEATHER_TABLE)), WEATHER_SCHEMA)
    rebuild_marts(warehouse)
    return data_dictionary({name: warehouse.table(name) for name in TABLES})

"""JDBC tables: the warehouse the fact and weather tables can also live in.

Reads split on a numeric column when bounds are given, so large tables load
in parallel; writes expose ``numPartitions`` and ``batchsize``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None,
              partition_column: str | None = None, lower_bound: int | None = None,
              upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read a JDBC table, in parallel ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower_bound,
                               upperBound=upper_bound, numPartitions=num_partitions,
                               properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, num_partitions: int | None = None,
               batch_size: int = 10000) -> None:
    """Write ``df`` to a JDBC table; a failed write raises instead of being swallowed."""
    props = dict(properties or {})
    props.setdefault("batchsize", str(batch_size))
    if num_partitions:
        props.setdefault("numPartitions", str(num_partitions))
    df.write.jdbc(url, table, mode=mode, properties=props)


def execute_jdbc(spark: SparkSession, url: str, statement: str, properties: dict | None = None) -> int:
    """Run one control statement (such as a DELETE) on the database from the Spark driver.

    No table data passes through the driver: this is for small bookkeeping
    statements that make a following bulk write idempotent.
    """
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, str(value))
    driver = (properties or {}).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        try:
            return int(stmt.executeUpdate(statement))
        finally:
            stmt.close()
    finally:
        conn.close()


def jdbc_table_exists(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> bool:
    """True when ``table`` exists in the database (names compared case-insensitively)."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for key, value in (properties or {}).items():
        props.setProperty(key, str(value))
    driver = (properties or {}).get("driver")
    if driver:
        jvm.java.lang.Class.forName(driver)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        for name in {table, table.upper(), table.lower()}:
            rs = conn.getMetaData().getTables(None, None, name, None)
            try:
                if rs.next():
                    return True
            finally:
                rs.close()
        return False
    finally:
        conn.close()

"""Table usage and lineage, from the physical plans that Spark logs when a SQL execution starts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.operators.reachability import shortest_hops
from logmill.sources.events import SQL_START, read_events
from logmill.sources.scope import ALL_FILES, Scope

# Prefixes that precede the table name in a physical plan's read and write nodes.
READ_MARKER = "Scan parquet "
WRITE_MARKER = "Insert into "


def table_usage(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Count the SQL executions that read and write each table, to identify heavily and rarely used tables.

    Table names are lowercased. An execution counts as at most one read and one write per table, regardless of how
    often its plan references the table.
    """
    sql_starts = read_events(
        spark,
        location,
        [SQL_START],
        ["execution_id", "execution_ms", "physical_plan"],
        scope,
    )
    tables_by_access = F.create_map(
        F.lit("read"),
        _extract_table_names(READ_MARKER),
        F.lit("write"),
        _extract_table_names(WRITE_MARKER),
    )
    table_accesses = (
        sql_starts.dropna(subset="execution_id")
        .select(
            "app_id",
            "execution_id",
            "execution_ms",
            F.explode(tables_by_access).alias("access", "tables"),
        )
        .withColumn("table_name", F.explode("tables"))
    )
    executions = table_accesses.groupBy("table_name", "app_id", "execution_id").agg(
        F.bool_or(F.col("access") == "read").alias("reads"),
        F.bool_or(F.col("access") == "write").alias("writes"),
        F.max("execution_ms").alias("used_ms"),
    )
    return executions.groupBy("table_name").agg(
        F.count_if("reads").alias("reads"),
        F.count_if("writes").alias("writes"),
        F.count_distinct("app_id").alias("apps"),
        F.max("used_ms").alias("last_used_ms"),
    )


def table_lineage_reach(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Find the direct and transitive dependents of each table, for impact analysis.

    Every table a query writes depends on every table it reads. ``hops`` is the number of queries on the shortest path
    from ``upstream`` to ``downstream``. Cycles are supported, and self-dependencies are excluded.
    """
    sql_starts = read_events(spark, location, [SQL_START], ["physical_plan"], scope)
    writes = sql_starts.select(
        _extract_table_names(READ_MARKER).alias("inputs"),
        F.explode(_extract_table_names(WRITE_MARKER)).alias("downstream"),
    )
    edges = writes.select(F.explode_outer("inputs").alias("upstream"), "downstream")
    return shortest_hops(edges).toDF("upstream", "downstream", "hops")


def _extract_table_names(marker: str) -> Column:
    """Extract the table names following ``marker``, using a lookahead to avoid consuming an adjacent marker."""
    names = F.regexp_extract_all(
        "physical_plan", F.lit(f"{marker}(?=([A-Za-z0-9_.]+))"), 1
    )
    return F.array_distinct(F.transform(names, F.lower))

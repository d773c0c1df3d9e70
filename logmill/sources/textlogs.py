"""Read and parse plain or aggregated container text logs."""

from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.functions.text import (
    LEVELS,
    parse_header_level,
    parse_header_logger,
    parse_header_message,
    parse_header_time_ms,
)
from logmill.sources.home import CONTAINER_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, Scope


def read_header_lines(
    spark: SparkSession,
    location: str,
    levels: Sequence[str] = LEVELS,
    scope: Scope = ALL_FILES,
    **options: Any,
) -> DataFrame:
    """Read log record header lines at the given levels as ``logged_ms``, ``level``, ``logger`` and ``message``."""
    return parse_header_lines(
        open_logs(spark, location, CONTAINER_LOGS, **options).lines(scope), levels
    )


def parse_header_lines(
    lines_df: DataFrame, levels: Sequence[str] = LEVELS
) -> DataFrame:
    """Parse header lines at the given levels from a DataFrame with ``line``, ``path``, ``dt`` and ``app_id``."""
    line = F.col("line")
    # The explode stops Spark from matching and parsing each line twice, for the filter and for the projection.
    timestamped_df = lines_df.withColumn(
        "logged_ms", F.explode(F.array(parse_header_time_ms(line, levels)))
    )
    return timestamped_df.filter(F.col("logged_ms").isNotNull()).select(
        "path",
        "dt",
        "app_id",
        "logged_ms",
        parse_header_level(line).alias("level"),
        parse_header_logger(line).alias("logger"),
        parse_header_message(line).alias("message"),
    )

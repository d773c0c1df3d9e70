"""Schema inference, session-level schema overrides and schema drift detection."""

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from logmill.operators.unions import labelled_union
from logmill.sources.home import EVENT_LOGS, METRIC_LOGS, SERVICE_LOGS, open_logs
from logmill.sources.scope import ALL_FILES, PARTITION_COLUMNS, Scope

# Columns selected from the executor metrics, keyed by position in the file.
_SAMPLE_COLUMNS = {
    0: StructField("sampled_ms", LongType()),
    2: StructField("host", StringType()),
    3: StructField("heap_mb", IntegerType()),
    4: StructField("cpu_load", DoubleType()),
}
# Maps variant types to JSON type names. All other variant types are numbers.
_JSON_TYPE_NAMES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
    "VOID": "null",
}


def read_json_inferred(
    spark: SparkSession,
    location: str,
    fields: Sequence[str] = ("ts", "level", "value"),
    scope: Scope = ALL_FILES,
) -> DataFrame:
    """Read ``fields`` from JSON logs, inferring the schema from a sample. Fields missing from it are null.

    Fields are parsed as strings, since a type inferred from the sample would lose nonconforming values in other files.
    """
    inferred_schema = open_logs(
        spark, location, SERVICE_LOGS, inferSchema=True
    ).data_schema()
    read_schema = StructType(
        [
            StructField(name, StringType())
            for name in fields
            if name in inferred_schema.names
        ]
    )
    df = open_logs(spark, location, SERVICE_LOGS, schema=read_schema).load(scope)
    missing_columns = {
        name: F.lit(None).cast("string")
        for name in fields
        if name not in inferred_schema.names
    }
    return df.withColumns(missing_columns).select(*fields, *PARTITION_COLUMNS)


def read_csv_inferred(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Read timestamp, host, heap and CPU load from CSV metrics, inferring the schema from a sample of the files.

    These four columns are parsed directly into fixed types, so the result does not depend on the sample.
    """
    inferred_schema = open_logs(
        spark, location, METRIC_LOGS, schema="", inferSchema=True
    ).data_schema()
    placeholders = {
        pos: StructField(f"_c{pos}", StringType())
        for pos in range(max(_SAMPLE_COLUMNS))
    }
    output_columns = [field.name for field in _SAMPLE_COLUMNS.values()]
    other_fields = {
        pos: field
        for pos, field in enumerate(inferred_schema)
        if field.name.lower() not in output_columns
    }
    schema = StructType(
        [
            field
            for _, field in sorted(
                (placeholders | other_fields | _SAMPLE_COLUMNS).items()
            )
        ]
    )
    return (
        open_logs(spark, location, METRIC_LOGS, schema=schema)
        .load(scope)
        .select(*output_columns, *PARTITION_COLUMNS)
    )


def infer_event_log_schema(spark: SparkSession, location: str) -> DataFrame:
    """Infer the top-level fields of the event logs and their base types from a sample of the files.

    The types are ``bigint``, ``double``, ``boolean``, ``struct`` and ``array``. Everything else, including mixed
    types, is reported as ``string``. Fields that appear in only a few files may be missed.
    """
    schema = (
        open_logs(spark, location, EVENT_LOGS, mode="DROPMALFORMED").inferred_schema()
        or StructType()
    )
    fields = pa.table(
        {
            "field": schema.names,
            "data_type": [_base_type_name(field.dataType) for field in schema],
        }
    )
    return spark.createDataFrame(fields, "field STRING, data_type STRING")


def switch_schema_at_run_time(
    spark: SparkSession,
    location: str,
    original: str = "value STRING, level STRING",
    changed: str = "value STRING, ts STRING",
) -> DataFrame:
    """Profile a table's columns under its original schema, a session override, a blank override and the original again.

    All four DataFrames are evaluated only at the end, which shows that each keeps the schema it was loaded with.
    """
    table = open_logs(
        spark,
        location,
        SERVICE_LOGS,
        catalog=f"service_logs_{uuid.uuid4().hex}",
        schema=original,
    )
    dfs = {"original": table.load()}
    with table.session_schema(changed):
        dfs["changed"] = table.load()
    with table.session_schema("  "):
        dfs["cleared"] = table.load()
    dfs["restored"] = table.load()
    return labelled_union(
        "load_name", {name: _profile_columns(df) for name, df in dfs.items()}
    )


def json_field_drift(
    spark: SparkSession, location: str, scope: Scope = ALL_FILES
) -> DataFrame:
    """Count records by day, field and JSON type. Unlike schema inference, this scans every file.

    A top-level ``field`` that is added, removed or changes type (``kind``) between days indicates schema drift: an
    application's logging has changed, and a declared schema may need updating.
    """
    lines = open_logs(spark, location, SERVICE_LOGS).lines(scope)
    record = F.try_parse_json("line").try_cast("MAP<STRING, VARIANT>")
    fields = lines.select("dt", "app_id", F.explode(record).alias("field", "value"))
    variant_type = F.substring_index(F.schema_of_variant("value"), "<", 1)
    json_types = F.map_from_arrays(
        F.lit(list(_JSON_TYPE_NAMES)), F.lit(list(_JSON_TYPE_NAMES.values()))
    )
    return fields.groupBy(
        "dt",
        "field",
        F.coalesce(json_types[variant_type], F.lit("number")).alias("kind"),
    ).agg(F.count("*").alias("records"), F.count_distinct("app_id").alias("apps"))


def _base_type_name(data_type: DataType) -> str:
    if isinstance(data_type, DecimalType):
        return "double" if data_type.scale else "bigint"
    return data_type.simpleString().partition("<")[0]


def _profile_columns(df: DataFrame) -> DataFrame:
    column_stats = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count(df[name]).alias("non_null_count"),
        )
        for position, name in enumerate(df.drop(*PARTITION_COLUMNS).columns, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))

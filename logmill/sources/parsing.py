"""Parses a ``line`` column into a typed ``record`` column using Spark's JSON and CSV expressions."""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from logmill.functions.text import has_content, strip_byte_order_mark
from logmill.sources.options import Options

# Patterns for a JSON string, and for an array or object nested up to twelve levels deep.
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_JSON_CONTAINER_PATTERN = (
    rf'[\[{{](?:[^\[\]{{}}"]++|{_JSON_STRING_PATTERN}|' * 12 + "(?!)" + r")*+[\]}]" * 12
)


def explode_lines(
    chunks: DataFrame, lines: Column, line_offset: Column, options: Options
) -> DataFrame:
    """Explode each chunk of a file into one row per line, with ``line_no`` and ``line``, skipping any CSV header."""
    if options.has_header:
        csv_rows = F.filter(lines, lambda line: is_csv_row(line, options))
        lines = F.filter(csv_rows, lambda _, index: line_offset + index > 0)
    exploded = chunks.select("*", F.posexplode(lines).alias("line_no", "line"))
    return exploded.withColumn(
        "line_no", line_offset.cast("bigint") + F.col("line_no") + 1
    )


def parse_lines(lines: DataFrame, options: Options, schema: StructType) -> DataFrame:
    """Replace ``line`` with a ``record`` struct parsed using the schema, keeping all other columns.

    Blank lines are skipped for JSON and CSV. The ``mode`` option controls how malformed records are handled.
    It applies to the whole record, regardless of which fields are selected later.
    """
    line = F.col("line")
    if options.file_format == "json":
        text = strip_byte_order_mark(line) if options.reads_whole_files else line
        candidates = lines.filter(has_content(text, " \t\r\n"))
        parsed = _parse_json_records(text, options, schema)
    elif options.file_format == "csv":
        candidates = lines.filter(is_csv_row(line, options))
        parsed = F.array(
            F.from_csv(
                line,
                with_corrupt_record_field(schema, options).toDDL(),
                _permissive_options(options),
            )
        )
    else:
        return lines.withColumn("record", F.struct(line.alias("value"))).drop("line")
    return _as_records(candidates, parsed, options, schema)


def parse_remaining_json(
    chunks: DataFrame, options: Options, schema: StructType
) -> DataFrame:
    """Like :func:`parse_lines`, but for chunks of valid parsed ``records`` followed by unparsed JSON ``lines``."""
    lines = F.filter("lines", lambda line: has_content(line, " \t\r\n"))
    fallback_records = F.flatten(
        F.transform(lines, lambda line: _parse_json_records(line, options, schema))
    )
    parsed = chunks.withColumn("records", F.concat("records", fallback_records)).drop(
        "lines"
    )
    # A generator without lambdas supports codegen. Avoid a bare column, or Spark would copy the parser into a filter.
    return _as_records(parsed, F.coalesce("records", F.array()), options, schema).drop(
        "records"
    )


def is_csv_row(line: Column, options: Options) -> Column:
    """Return whether a CSV line is a header or a record, rather than a blank line or a comment."""
    comment = options.get("comment")
    return (
        has_content(line) & ~line.startswith(comment) if comment else has_content(line)
    )


def strip_csv_preamble(text: Column, options: Options) -> Column:
    """Strip leading blank lines and comments from the text of a CSV file."""
    comment_pattern = (
        rf"|{re.escape(options['comment'])}[^\r\n]*+" if options.get("comment") else ""
    )
    return F.regexp_replace(text, rf"\A(?:(?:[ \t]*+{comment_pattern})[\r\n])++", "")


def with_corrupt_record_field(schema: StructType, options: Options) -> StructType:
    """Return the schema including the corrupt record field, where Spark stores the raw text of a malformed record."""
    name = _corrupt_record_field_name(options)
    return (
        schema
        if name in schema.names
        else StructType([*schema.fields, StructField(name, StringType())])
    )


def clean_record(
    get_field: Callable[[str], Column], options: Options, schema: StructType
) -> Column:
    """Build a struct of the schema's fields from a record parsed with :func:`with_corrupt_record_field`.

    Depending on where a JSON line was truncated, Spark keeps the preceding fields, so a partial event could
    look complete. The fields of such a record are set to null. Records with only a type mismatch keep theirs.
    """
    corrupt_name = _corrupt_record_field_name(options)
    fields = {name: get_field(name) for name in schema.names}
    if options.file_format == "json" and not options.is_on("keepTornFields"):
        raw = get_field(corrupt_name)
        is_complete = (
            raw.isNull()
            | F.json_object_keys(raw).isNotNull()
            | F.json_array_length(raw).isNotNull()
        )
        fields = {
            name: field if name == corrupt_name else F.when(is_complete, field)
            for name, field in fields.items()
        }
    return F.struct(*(field.alias(name) for name, field in fields.items()))


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def infer_schema_from_lines(lines: DataFrame, options: Options) -> StructType:
    """Infer a schema from the ``line`` column using Spark's JSON or CSV reader."""
    spark = lines.sparkSession
    # Only the JVM reader accepts text directly from a DataFrame; PySpark would route each line through Python.
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    dataset = getattr(
        lines.select(strip_byte_order_mark(F.col("line")).alias("value"))._jdf, "as"
    )(string_encoder)
    reader = spark.read.options(**options.parser_options, inferSchema=True)._jreader
    return DataFrame(getattr(reader, options.file_format)(dataset), spark).schema


def _as_records(
    lines: DataFrame, parsed: Column, options: Options, schema: StructType
) -> DataFrame:
    # The generator stops Spark from copying the parse expression into every filter that references a parsed field.
    records = _apply_parse_mode(
        lines.withColumn("record", F.explode(parsed)).drop("line"), options
    )
    return records.withColumn(
        "record", clean_record(F.col("record").getField, options, schema)
    )


def _parse_json_records(text: Column, options: Options, schema: StructType) -> Column:
    """Parse JSON into an array of records: one for an object or malformed text, or one per element of an array."""
    record_schema = with_corrupt_record_field(schema, options)
    json_options = _permissive_options(options)
    is_array = ~text.startswith("{") & F.json_array_length(text).isNotNull()
    array_records = F.from_json(
        text, f"ARRAY<STRUCT<{record_schema.toDDL()}>>", json_options
    )
    object_records = F.array(F.from_json(text, record_schema, json_options))
    string_fields = sorted(
        {field.name for field in schema if field.dataType == StringType()}
        - {_corrupt_record_field_name(options)}
    )
    if string_fields and not options.is_on("rewriteNumbers"):
        object_records = F.transform(
            object_records,
            lambda record: _preserve_number_literals(record, text, string_fields),
        )
    return F.coalesce(F.when(is_array, array_records), object_records)


def _preserve_number_literals(
    record: Column, text: Column, field_names: Sequence[str]
) -> Column:
    """Re-extract top-level string fields that may contain reformatted numbers from the raw text, as compact JSON.

    Unlike Spark's file reader, ``from_json`` converts a number to a double before returning it as a string.
    """
    restored = record
    for name in field_names:
        value = record[name]
        key_pattern = rf"{re.escape(json.dumps(name, ensure_ascii=False))}\s*+:\s*+"
        prefix_pattern = rf'\A\s*+\{{(?:[^\[\]{{}}"]++|(?!{key_pattern}){_JSON_STRING_PATTERN}|{_JSON_CONTAINER_PATTERN})*+'
        raw_value = F.regexp_extract(
            text,
            rf"{prefix_pattern}{key_pattern}({_JSON_CONTAINER_PATTERN}|-?\d[\d.eE+-]*+)",
            1,
        )
        compact = F.nullif(
            F.regexp_replace(raw_value, rf"({_JSON_STRING_PATTERN})|\s++", "$1"),
            F.lit(""),
        )
        may_differ = value.rlike(r'\A(?:-?\d+\.|0\z|"-?Infinity"|[\[{])')
        restored = restored.withField(
            quote_identifier(name), F.coalesce(F.when(may_differ, compact), value)
        )
    return restored


def _apply_parse_mode(records: DataFrame, options: Options) -> DataFrame:
    if options.mode == "PERMISSIVE":
        return records
    corrupt_record = F.col("record")[_corrupt_record_field_name(options)]
    if options.mode == "DROPMALFORMED":
        return records.filter(corrupt_record.isNull())
    error_message = F.format_string(
        "Malformed record in %s: %s", "path", corrupt_record
    )
    return records.filter(
        F.assert_true(corrupt_record.isNull(), error_message).isNull()
    )


def _corrupt_record_field_name(options: Options) -> str:
    return options.get("columnNameOfCorruptRecord", "_corrupt_record")


def _permissive_options(options: Options) -> dict[str, str]:
    overrides = {
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": _corrupt_record_field_name(options),
    }
    return dict(Options(options.parser_options, overrides))

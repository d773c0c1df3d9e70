"""Tests for declared, inferred and runtime schemas, and the options that define a table."""

import pytest
from pyspark.sql.types import StructType

from logmill import LogTable, Scope
from tests.support.files import compress, to_json_lines, write_folder
from tests.support.results import collect_sorted_column

RECORDS = {
    "app": to_json_lines(
        {"value": "a", "level": "INFO", "n": 1}, {"value": "b", "n": 2.5}
    )
}


def get_data_schema_ddl(table):
    return table.load().drop("dt", "hour", "app_id").schema.toDDL()


@pytest.mark.parametrize(
    ("options", "columns"),
    [
        ({}, "value STRING"),
        ({"schema": "  "}, "value STRING"),
        ({"schema": "level STRING", "inferSchema": True}, "level STRING"),
        ({"schema": StructType().add("Job ID", "long")}, "`Job ID` BIGINT"),
        ({"schema": "", "INFERSCHEMA": "TRUE"}, "level STRING,n DOUBLE,value STRING"),
        ({"fileFormat": "text", "inferSchema": True}, "value STRING"),
    ],
)
def test_schema_precedence_is_declared_then_inferred_then_default(
    table_of, options, columns
):
    assert get_data_schema_ddl(table_of(RECORDS, **options)) == columns


def test_infers_csv_schema_from_header_and_values(table_of):
    files = {"a": "name,age,score\nAda,30,95.5\n", "b": "name,age,score\nBo,25,88\n"}
    table = table_of(files, fileFormat="csv", header=True, inferSchema=True)
    assert get_data_schema_ddl(table) == "name STRING,age INT,score DOUBLE"
    assert collect_sorted_column(table.load(), "age") == [25, 30]


@pytest.mark.parametrize(
    ("content", "options", "name"),
    [
        ('name,age\n"A\nda",30\n', {"multiLine": True}, "A\nda"),
        (b"name,age\n\xe9,30\n", {"encoding": "iso-8859-1"}, "é"),
    ],
)
def test_csv_inference_supports_multiline_and_encoding_options(
    table_of, content, options, name
):
    df = table_of(
        {"app": content}, fileFormat="csv", header=True, inferSchema=True, **options
    ).load()
    assert df.select("name", "age").collect() == [(name, 30)]


@pytest.mark.parametrize("suffix", [".gz", ".zstd", ".lz4", ".snappy"])
def test_infers_schema_from_compressed_files(spark, table_of, suffix):
    content = compress(
        spark,
        f"app{suffix}",
        to_json_lines({"Event": "start"}),
        to_json_lines({"Job ID": 1}),
    )
    assert (
        get_data_schema_ddl(table_of({f"app{suffix}": content}, inferSchema=True))
        == "Event STRING,`Job ID` BIGINT"
    )


def test_inference_samples_100_files_regardless_of_scope_and_load_reads_all(table_of):
    table = table_of(
        {f"app[{index}]": to_json_lines({f"field_{index}": 1}) for index in range(101)},
        inferSchema=True,
    )
    assert len(table.data_schema()) == 100
    assert table.load().count() == 101
    assert table.load(Scope(app_id="app[0]")).schema == table.load().schema


def test_inference_ignores_skipped_files(table_of):
    files = {
        "eventlog_v2_a/deep/events_1": to_json_lines({"wanted": 1}),
        "eventlog_v2_a/appstatus_a": to_json_lines({"status": 1}),
        "b.inprogress": to_json_lines({"unfinished": 1}),
    }
    assert get_data_schema_ddl(table_of(files, inferSchema=True)) == "wanted BIGINT"


def test_data_columns_can_share_names_with_file_metadata_columns(table_of):
    record = {
        "path": "p",
        "line": "l",
        "record": "r",
        "size_bytes": "s",
        "_metadata": "m",
        "a.b": "d",
    }
    row = table_of({"app": to_json_lines(record)}, inferSchema=True).load().first()
    assert row.asDict() == record | {"dt": "2025-01-02", "hour": "12", "app_id": "app"}


@pytest.mark.parametrize(
    ("options", "complaint"),
    [
        (
            {"schema": "hour INT, value STRING, DT STRING"},
            "reserved partition columns: DT, hour",
        ),
        ({"inferSchema": True}, "reserved partition columns: App_Id"),
        (
            {"fileFormat": "text", "schema": "value STRING"},
            "only supported for json and csv",
        ),
        (
            {"fileFormat": "tfile", "schema": "value STRING"},
            "only supported for json and csv",
        ),
        ({"mode": "lenient"}, "Unsupported mode 'lenient'"),
        (
            {"fileFormat": "xml"},
            "Unsupported fileFormat 'xml'. Supported formats: csv, json, text, tfile",
        ),
    ],
)
def test_rejects_invalid_table_definition(table_of, options, complaint):
    with pytest.raises(ValueError, match=complaint):
        table_of({"app": to_json_lines({"App_Id": "x"})}, **options).load()


@pytest.mark.parametrize("options", [{}, {"logDir": ""}])
def test_log_dir_is_required(spark, options):
    with pytest.raises(ValueError, match="logDir is required"):
        LogTable(spark, options)


@pytest.mark.parametrize(
    "change",
    [
        {"LOGDIR": "/elsewhere"},
        {"fileFormat": "csv"},
        {"inferSchema": True},
        {"schema": "n INT"},
    ],
)
def test_read_options_cannot_override_table_definition(table_of, change):
    with pytest.raises(ValueError, match="cannot override"):
        table_of(RECORDS, schema="n BIGINT").load(**change)


def test_accepts_read_options_matching_table_definition(table_of):
    table = table_of(RECORDS, schema="n BIGINT")
    df = table.load(
        logdir=table.options.log_dir,
        fileFormat="JSON",
        inferSchema=False,
        schema=" `n` long",
    )
    assert df.count() == 2


def test_session_schema_change_affects_only_subsequent_loads(
    spark, tmp_path, configure
):
    prefix = "spark.sql.catalog.logs."
    configure(
        {
            f"{prefix}logDir": write_folder(tmp_path, RECORDS),
            f"{prefix}schema": "level STRING",
        }
    )
    table = LogTable.from_session(spark, "logs")
    original_df = table.load()

    configure({f"{prefix}SCHEMA": "n DOUBLE"})
    assert collect_sorted_column(table.load(), "n") == [1, 2.5]
    assert collect_sorted_column(original_df, "level") == [None, "INFO"]
    configure({f"{prefix}SCHEMA": " "})
    assert get_data_schema_ddl(table) == "value STRING"
    spark.conf.unset(f"{prefix}SCHEMA")
    assert get_data_schema_ddl(table) == "level STRING"


def test_rejects_conflicting_session_schemas(table_of, configure):
    configure(
        {
            "spark.sql.catalog.logs.schema": "a INT",
            "spark.sql.catalog.logs.Schema": "b INT",
        }
    )
    with pytest.raises(ValueError, match="Conflicting run-time schemas"):
        table_of(RECORDS, catalog="logs").load()

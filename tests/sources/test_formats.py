"""Tests for reading plain and compressed JSON, CSV, text and TFile logs. All corrupt input is synthetic."""

import pytest
from pyspark.sql import functions as F

from logmill import LogTable, Scope
from logmill.catalog import JOBS
from logmill.sources.decoding import decode_files, distribute_splits
from logmill.sources.events import TASK_END, read_events
from logmill.storage.scratch import materialize
from tests.support.events import task
from tests.support.files import compress, to_json_lines, encode_tfile, write_folder
from tests.support.homes import write_log_home
from tests.support.results import (
    collect_sorted_column,
    collect_executed_plan_nodes,
    collect_row_multiset,
)

CODECS = ["", ".gz", ".bz2", ".zstd", ".lz4", ".snappy"]
EVENT_SCHEMA = "`Event` STRING, `Job ID` LONG"
TFILE_VALUES = [
    "",
    "",
    "   ",
    "\t",
    " padded ",
    "two\nlines\r\n",
    "日志 é",
    "x" * 70_000,
    *map(str, range(400)),
]
SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "600",
    "spark.sql.files.openCostInBytes": "0",
}


def test_json_without_schema_returns_value_field(table_of):
    lines = [
        '{"value": "a", "other": 1}',
        '{"value": {"n":1}}',
        "",
        " \t",
        '{"other": 2}',
        '{"value": "cut',
        "text",
    ]
    assert collect_sorted_column(
        table_of({"app": "\n".join(lines)}).load(), "value"
    ) == [None, None, None, "a", '{"n":1}']


@pytest.mark.parametrize("kept_as", ["app", "app.lz4", "snapshot"])
def test_numbers_read_as_strings_preserve_formatting(spark, tmp_path, kept_as):
    values = [
        "1.10",
        "1234567890123456789.25",
        "1e999",
        "-0",
        "2E3",
        '{"a":[1.50,"x y"]}',
        "7",
    ]
    text = "".join(
        f'{{"in": {{"value": 9.0}}, "say": "\\"value\\": 8.0", "value" : {value} }}\n'
        for value in values
    )
    text += '{"value": "3.10"}\n'
    if kept_as == "snapshot":
        location = write_log_home(tmp_path, service_logs={"app": text})
    else:
        location = write_folder(tmp_path, {kept_as: compress(spark, kept_as, text)})
    assert collect_sorted_column(
        JOBS["read_json_logs"](spark, location), "value"
    ) == sorted([*values, "3.10"])


def test_truncated_line_nulls_all_fields_but_type_mismatch_nulls_only_one(table_of):
    lines = [
        '{"Event": "torn", "Job ID": 1, "More": {"a":',
        '{"Event": "mistyped", "Job ID": "7"}',
    ]
    df = table_of(
        {"app": "\n".join(lines)}, schema=f"{EVENT_SCHEMA}, More STRUCT<a: INT>"
    ).load()
    assert df.select("Event", "Job ID", "More").collect() == [
        (None, None, None),
        ("mistyped", None, None),
    ]


@pytest.mark.parametrize("suffix", ["", ".lz4"])
def test_corrupt_record_column_contains_raw_text(spark, table_of, suffix):
    files = {f"app{suffix}": compress(spark, f"app{suffix}", '{"n": 1}\n{"n": \n')}
    table = table_of(files, schema="n INT, raw STRING", columnNameOfCorruptRecord="raw")
    assert table.load().select("n", "raw").collect() == [(1, None), (None, '{"n": ')]


def test_csv_without_schema_returns_first_column(table_of):
    df = table_of({"app": 'name,age\n"a,b",1\n\n,2\n'}, fileFormat="CSV").load()
    assert collect_sorted_column(df, "value") == [None, "a,b", "name"]


@pytest.mark.parametrize("suffix", ["", ".snappy"])
@pytest.mark.parametrize(
    ("file_format", "text"),
    [
        ("csv", "name;age\nwhole;1\nmistyped;x\nshort\nlong;2;3\n"),
        (
            "json",
            '{"name": "whole", "age": 1}\n{"name": "mistyped", "age": "x"}\n{"name": "torn", \n',
        ),
    ],
)
def test_malformed_records_are_detected_regardless_of_column_pruning(
    spark, table_of, file_format, text, suffix
):
    files = {f"app{suffix}": compress(spark, f"app{suffix}", text)}
    table = table_of(
        files,
        fileFormat=file_format,
        schema="name STRING, age INT",
        header=True,
        sep=";",
    )
    df = table.load(mode="dropMalformed")
    assert (df.count(), collect_sorted_column(df.select("name"), "name")) == (
        1,
        ["whole"],
    )
    with pytest.raises(Exception, match="Malformed|MALFORMED"):
        table.load(mode="FAILFAST").select("app_id").collect()


@pytest.mark.parametrize("suffix", CODECS)
def test_text_is_split_on_all_line_endings(spark, table_of, suffix):
    chunks = ["\N{ZERO WIDTH NO-BREAK SPACE}one\r", "\ntwo\rthr", "ee\n\n é \n"]
    table = table_of(
        {f"app{suffix}": compress(spark, f"app{suffix}", *chunks)}, fileFormat="text"
    )

    def values(**options):
        return [row.value for row in table.load(**options).collect()]

    assert values(WholeText=True) == ["".join(chunks)]
    assert values(lineSep="\n") == ["one\r", "two\rthree", "", " é "]
    assert values() == ["one", "two", "three", "", " é "]


def test_event_logs_with_mixed_codecs_load_as_one_table(spark, table_of):
    chunks = [
        to_json_lines({"Event": "start"}),
        *(to_json_lines(*[{"Event": "job", "Job ID": 7}] * 3000) for _ in range(2)),
    ]
    names = [
        f"eventlog_v2_app/events_{index}{suffix}" for index, suffix in enumerate(CODECS)
    ]
    df = table_of(
        {name: compress(spark, name, *chunks) for name in names}, schema=EVENT_SCHEMA
    ).load()
    assert collect_row_multiset(df.drop("dt", "hour")) == {
        ("start", None, "app"): 6,
        ("job", 7, "app"): 6 * 6000,
    }


@pytest.mark.parametrize("suffix", [".lz4", ".snappy"])
def test_concatenated_streams_are_read_to_the_end(spark, table_of, suffix):
    content = b"".join(
        compress(spark, f"app{suffix}", text) for text in ("a\nb", "c\n")
    )
    assert collect_sorted_column(
        table_of({f"app{suffix}": content}, fileFormat="text").load(), "value"
    ) == ["a", "bc"]


@pytest.mark.parametrize("codec", ["none", "gz"])
def test_tfile_values_round_trip(spark, table_of, tmp_path, codec):
    table = table_of(
        {"app/node": encode_tfile(spark, tmp_path, TFILE_VALUES, codec)},
        fileFormat="TFile",
    )
    assert [row.value for row in table.load().collect()] == TFILE_VALUES


@pytest.mark.parametrize("read", [LogTable.load, LogTable.damaged_files])
def test_each_file_is_decoded_once(spark, table_of, tmp_path, read):
    df = read(
        table_of({"app": encode_tfile(spark, tmp_path, ["entry"])}, fileFormat="tfile")
    )
    udf_nodes = [
        node
        for node in collect_executed_plan_nodes(df)
        if node.nodeName() == "ArrowEvalPython"
    ]
    assert (
        sum(node.metrics().apply("pythonNumRowsReceived").value() for node in udf_nodes)
        == 1
    )


def test_large_tfile_is_split_across_tasks_and_never_fully_loaded(
    spark, table_of, tmp_path, configure
):
    values = [f"entry {number} " * 20 for number in range(150)]
    table = table_of(
        {"a b/node+1": encode_tfile(spark, tmp_path, values)}, fileFormat="tfile"
    )
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.sources.binaryFile.maxLength": "3000",
        }
    )
    assert table.load().select(F.spark_partition_id()).distinct().count() > 1
    assert sorted(
        table.lines(numbered=True).select("line_no", "line").collect()
    ) == list(enumerate(values, start=1))


def test_large_tfile_index_is_read_once(spark, table_of, tmp_path, configure):
    values = [f"entry {number} " * 20 for number in range(50)]
    content = encode_tfile(spark, tmp_path, values)
    table = table_of({"app": content}, fileFormat="tfile", watch=True)
    configure({"spark.sql.files.maxPartitionBytes": "3000"})
    files_df, root = table.store.contents(table.options, Scope())
    splits_df = materialize(distribute_splits(files_df, table.options, root))
    # Deliberately truncate the trailer so that the index cannot be located again.
    write_folder(tmp_path / "logs", {"app": content[:-30]})
    assert splits_df.count() > 1 and collect_sorted_column(
        decode_files(splits_df, table.options, root), "line"
    ) == sorted(values)


@pytest.mark.parametrize(
    "options", [{"hadoop.fs.s3a.connection.maximum": 9}, {"directAccess": False}]
)
def test_files_over_row_size_limit_are_read_and_audited_regardless_of_options(
    spark, table_of, tmp_path, configure, options
):
    values = [f"entry {number} " * 20 for number in range(50)]
    content = encode_tfile(spark, tmp_path, values)
    table = table_of(
        {"a/whole": content, "cut": content[:-1]},
        fileFormat="tfile",
        ignoreCorruptFiles=True,
        **options,
    )
    configure({"spark.sql.sources.binaryFile.maxLength": "3000"})
    assert collect_sorted_column(table.load(), "value") == sorted(values)
    assert collect_sorted_column(table.damaged_files(), "path") == ["cut"]


@pytest.mark.parametrize("suffix", ["", ".zstd", ".lz4", ".snappy"])
def test_large_text_file_preserves_line_numbers(spark, table_of, configure, suffix):
    lines = [f"line {number}" for number in range(700)]
    table = table_of(
        {f"app{suffix}": compress(spark, f"app{suffix}", "\n".join(lines))},
        fileFormat="text",
    )
    configure({**SMALL_SPLIT_CONF, "spark.sql.sources.binaryFile.maxLength": "600"})
    assert sorted(
        table.lines(numbered=True).select("line_no", "line").collect()
    ) == list(enumerate(lines, start=1))


def test_events_in_large_unsplittable_file_are_parsed_by_multiple_tasks(
    spark, tmp_path, configure
):
    large_content = compress(spark, "huge.gz", to_json_lines(*map(task, range(2000))))
    log_dir = write_folder(
        tmp_path, {"huge.gz": large_content, "small": to_json_lines(task(2000))}
    )
    configure(
        {**SMALL_SPLIT_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    )
    tasks = (
        read_events(spark, log_dir, [TASK_END], ["task_id"])
        .withColumn("reader", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.task_id for row in tasks) == list(range(2001))
    assert len({row.reader for row in tasks if row.app_id == "huge"}) > 1


def test_rows_expose_source_file_and_byte_range(table_of):
    table = table_of({"a b+c%20/log": "one\ntwo\n"}, fileFormat="text")
    input_file_columns = (
        F.input_file_name().endswith("/log"),
        F.input_file_block_start(),
        F.input_file_block_length(),
    )
    assert set(table.load().select(*input_file_columns).collect()) == {(True, 0, 8)}
    assert set(
        table.records().select("path", "block_start", "block_length").collect()
    ) == {("a b+c%20/log", 0, 8)}


def test_tfile_entries_expose_source_file(spark, table_of, tmp_path):
    files = {
        name: encode_tfile(spark, tmp_path, [name]) for name in ("app/a", "app/bb")
    }
    entries_df = (
        table_of(files, fileFormat="tfile")
        .records()
        .select("record.value", "path", "block_length")
    )
    assert sorted(entries_df.collect()) == [
        (name, name, len(content)) for name, content in files.items()
    ]


@pytest.mark.parametrize("file_format", ["text", "json"])
@pytest.mark.parametrize("suffix", [".gz", ".zstd", ".lz4", ".snappy", ".lzf"])
def test_corrupt_file_fails_read_unless_ignored(table_of, file_format, suffix):
    table = table_of(
        {"good": '{"value": "x"}', f"bad{suffix}": b"certainly not compressed"},
        fileFormat=file_format,
    )
    assert collect_sorted_column(table.load(ignoreCorruptFiles=True), "app_id") == [
        "good"
    ]
    with pytest.raises(Exception, match=f"bad{suffix}"):
        table.load().collect()


def test_lz4_checksum_mismatch_fails_read_and_is_reported_by_audit(spark, table_of):
    corrupt_content = compress(
        spark, "app.lz4", to_json_lines({"value": 1234567})
    ).replace(b"1234567", b"7234567")
    table = table_of({"app.lz4": corrupt_content})
    assert collect_sorted_column(table.damaged_files(), "reason") == [
        "an LZ4 block does not match its checksum"
    ]
    with pytest.raises(Exception, match="does not match its checksum"):
        table.load().collect()


def test_lzf_raises_unsupported_codec_error(spark, table_of):
    with pytest.raises(Exception, match="lzf codec is not supported"):
        table_of({"app.lzf": compress(spark, "app.lzf", "{}")}).load().collect()


def test_truncated_tfile_fails_read_unless_ignored(spark, table_of, tmp_path):
    content = encode_tfile(spark, tmp_path, ["entry"])
    table = table_of(
        {"good": content, "cut": content[:-5], "tiny": b"1234", "empty": b""},
        fileFormat="tfile",
    )
    assert collect_sorted_column(table.load(ignoreCorruptFiles=True), "app_id") == [
        "good"
    ]
    assert collect_sorted_column(table.damaged_files(), "path") == ["cut", "tiny"]
    with pytest.raises(Exception, match="not a TFile, or cut off"):
        table.load().collect()


@pytest.mark.parametrize(
    ("file_format", "split_bytes"), [("text", "1m"), ("tfile", "1m"), ("tfile", "64")]
)
def test_file_deleted_after_listing_fails_read_unless_ignored(
    spark, table_of, tmp_path, configure, file_format, split_bytes
):
    content = (
        encode_tfile(spark, tmp_path, ["entry"]) if file_format == "tfile" else "line"
    )
    table = table_of({"kept": content, "gone": content}, fileFormat=file_format)
    configure({"spark.sql.files.maxPartitionBytes": split_bytes})
    lenient_df = table.load(ignoreMissingFiles=True)
    strict_df = table.load()
    (tmp_path / "logs" / "gone").unlink()
    assert collect_sorted_column(lenient_df, "app_id") == ["kept"]
    with pytest.raises(Exception, match="gone"):
        strict_df.collect()


def test_hadoop_filesystem_options_are_scoped_to_one_table(spark, tmp_path):
    log_dir = write_folder(tmp_path, {"app": "line"})
    mount_options = {
        "HADOOP.fs.viewfs.mounttable.logs.link./Mounted": f"file://{log_dir}",
        "hadoop.fs.viewfs.impl.disable.cache": True,
    }
    table = LogTable(
        spark, mount_options, logDir="viewfs://logs/Mounted", fileFormat="text"
    )
    assert table.load().select("value", "app_id").collect() == [("line", "app")]
    with pytest.raises(Exception, match="Empty Mount table"):
        LogTable(spark, logDir="viewfs://logs/Mounted", fileFormat="text").load()

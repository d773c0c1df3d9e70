"""Tests for parsing well-formed JSON in a watched directory's read tasks. Valid and malformed input is synthetic."""

import random

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from logmill.sources.json_lines import can_parse, parse_texts
from logmill.sources.options import Options
from tests.support.files import compress, to_json_lines
from tests.support.results import collect_executed_plan_nodes

SCHEMA = "e STRING, n BIGINT, `a b` STRUCT<i: INT, on: BOOLEAN, s: STRING>"
VALUES = [
    *r'"x" "" "1.50" "NaN" "é" "é\n\/" "\u0000" "😀" "\ud83d" "\udc00" "\x" "\u12"'.split(),
    *"0 -0 7 007 1.10 1e3 1. .5 - +1 0x1 2147483648 -9223372036854775808 9223372036854775808 1e999".split(),
    *"true false null True NaN -NaN NaN.5 Inf -Inf Infe1 Infinity -Infinity +INF 'x' [] [1,] {} {,}".split(),
    *[
        '"a\tb"',
        '"a\0b"',
        '{"i":1,"on":true,"s":"y","e":"inner"}',
        '{"i":"1"}',
        '{"i":1,"i":2}',
        '[{"e":"inner"}]',
    ],
    *[
        "0." + "1" * 1_100,
        "[" * 999 + "]" * 999,
        "[" * 1_000 + "]" * 1_000,
        '{"' + "k" * 60_000 + '":1}',
    ],
]
EDGE_CASE_LINES = [
    *(
        f'{{"{name}":{value}}}'.encode()
        for name in ("e", "n", "a b")
        for value in VALUES
    ),
    *(f'{{"e":"kept","other":{value}}}'.encode() for value in VALUES),
    *[
        b"",
        b" \t",
        b"junk",
        b"null",
        b"[]",
        b"[null]",
        b'[{"e":"a"},{"e":"b"}]',
        b' {"e":"a"} ',
        b'{"E":"a"}',
        b"{}",
    ],
    *[
        b'{"e":"a","e":"b"}',
        b'{"e":null,"e":"b"}',
        b'{"\\u0065":"a"}',
        b'{"e":"a"}{"e":"b"}',
        b'{"e":"a"}\0}',
    ],
    *[
        b'{"e":"a","o":{"p":1}',
        b'{"e":"a",\n"n":1}',
        b'{"e":"a","o":[{}\n,{}]}',
        b'{"e":"a"}}',
        b'{"e":"a",}',
    ],
    *[
        b'{"e":"\xff"}',
        b'{"e":"a","o":"\xe2\x82"}',
        b'\xef\xbb\xbf{"e":"a"}',
        b'{"e":"a"}\r{"e":"b"}\r',
    ],
    b'{"e":"a"}{"e":"b"}\n{"e":"c"}\0}\n{"e":"d"}',
]


def assert_matches_spark_reader(table):
    def collect_records(line_filter):
        return sorted(
            table.records(line_filter=line_filter).collect(),
            key=lambda row: (row.path, row.block_start),
        )

    assert collect_records(None) == collect_records(F.lit(True))
    assert table.records().schema == table.records(line_filter=F.lit(True)).schema


def test_read_task_returns_only_schema_fields_for_well_formed_lines(table_of):
    text = to_json_lines(
        *({"e": str(number), "other": "x" * 2_000} for number in range(2_000))
    )
    df = table_of({"app": text}, schema="e STRING", watch=True).load()
    udf_nodes = [
        node
        for node in collect_executed_plan_nodes(df)
        if node.nodeName() == "ArrowEvalPython"
    ]
    assert (
        0
        < sum(node.metrics().apply("pythonDataReceived").value() for node in udf_nodes)
        < len(text) / 20
    )
    assert [row.e for row in df.collect()] == [str(number) for number in range(2_000)]


@pytest.mark.parametrize("mode", ["PERMISSIVE", "DROPMALFORMED"])
def test_edge_case_lines_match_spark_parser(table_of, mode):
    # Pad with enough valid lines to put each edge case in a separate block.
    padding = to_json_lines(
        *({"e": "good", "n": number} for number in range(130))
    ).encode()
    files = {
        f"app{number}": padding + line + b"\n" * (number % 2)
        for number, line in enumerate(EDGE_CASE_LINES)
    }
    assert_matches_spark_reader(
        table_of({**files, "empty": ""}, schema=SCHEMA, mode=mode, watch=True)
    )


def test_lines_accepted_by_arrow_are_valid_and_parse_identically_in_spark(frame):
    line = (
        b'{"e":"a\\"b","o":[1.5e3,{"e":null},"Info"],"n":-12,"a b":{"i":3,"on":false}}'
    )
    rng = random.Random(0)
    lines = [
        edge_case for edge_case in EDGE_CASE_LINES if len(edge_case.splitlines()) == 1
    ]
    for _ in range(2_000):
        offset = rng.randrange(len(line))
        random_byte = bytes(rng.choices(b'{}[]":,\\ \t\f0-+.eEu/\x7f\xc3', k=1))
        lines.append(
            line[:offset]
            + random_byte * rng.randrange(2)
            + line[offset + rng.randrange(3) :]
        )
    record_type = pa.struct(
        frame([], f"{SCHEMA}, _corrupt_record STRING").toArrow().schema
    )
    accepted = {
        line: records[0]
        for line in lines
        if (records := parse_texts([line], record_type)[0][0]["records"].as_py())
    }
    parsed_col = F.from_json(
        F.col("line").cast("string"), f"{SCHEMA}, _corrupt_record STRING"
    ).alias("record")
    rows = (
        frame([(line,) for line in accepted], "line BINARY")
        .select("line", parsed_col)
        .collect()
    )
    assert len(accepted) > 200
    assert {bytes(row.line): row.record.asDict(True) for row in rows} == {
        line: {**record, "_corrupt_record": None} for line, record in accepted.items()
    }


def test_reads_all_records_from_large_and_compressed_files(spark, table_of, configure):
    configure({"spark.sql.files.maxPartitionBytes": "20000"})
    text = (
        "\ufeff"
        + to_json_lines(*({"n": number} for number in range(5_000))).replace(
            "0}\n", "0}\r\n"
        )
        + '{"e":"to'
    )
    names = ["a", "b.gz", "c.bz2", "d.zstd", "e.lz4", "f.snappy"]
    files = {name: compress(spark, name, text) for name in names}
    table = table_of(
        {**files, "damaged.gz": "no gzip"},
        schema=SCHEMA,
        watch=True,
        ignoreCorruptFiles=True,
    )
    assert dict(table.records().groupBy("path").count().collect()) == dict.fromkeys(
        names, 5_001
    )
    assert_matches_spark_reader(table)


def test_malformed_line_raises_in_failfast_mode(table_of):
    table = table_of(
        {"app": '{"e":"a"}\n{"e":"b"'}, schema=SCHEMA, mode="FAILFAST", watch=True
    )
    with pytest.raises(SparkRuntimeException, match="Malformed record in app"):
        table.load().count()


@pytest.mark.parametrize(
    ("schema", "options"),
    [
        ("at TIMESTAMP", {}),
        ("e STRING, _corrupt_record STRING", {}),
        ("e STRING", {"fileFormat": "csv"}),
        ("e STRING", {"multiLine": True}),
        ("e STRING", {"lineSep": ";"}),
        ("e STRING", {"maxStringLen": 10}),
    ],
)
def test_unsupported_types_and_parser_options_fall_back_to_spark(
    spark, schema, options
):
    assert not can_parse(Options(options), StructType.fromDDL(schema))

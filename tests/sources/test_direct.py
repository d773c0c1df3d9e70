"""Tests for which directories tasks can access through Arrow, and by which URI. Hosts and buckets are fictitious."""

import pytest

from logmill.sources.direct import to_arrow_uri
from logmill.sources.options import Options


@pytest.mark.parametrize(
    ("hadoop_uri", "options", "expected"),
    [
        ("file:///logs/a%20b", {}, "file:///logs/a%20b"),
        ("s3a://bucket/logs", {"hadoop.io.file.buffer.size": 1}, "s3://bucket/logs"),
        (
            "hdfs://nn.example/logs",
            {"hadoop.dfs.client.Tag": "a b"},
            "hdfs://nn.example/logs?dfs.client.Tag=a%20b",
        ),
        ("s3a://bucket/logs", {"hadoop.fs.s3a.endpoint": "store.example"}, None),
        ("file:///logs", {"hadoop.fs.s3a.connection.maximum": 9}, "file:///logs"),
        (
            "gs://bucket/logs",
            {"hadoop.fs.s3a.endpoint": "store.example"},
            "gs://bucket/logs",
        ),
        ("webhdfs://nn.example/logs", {}, None),
        ("file:///logs", {"directAccess": False}, None),
    ],
)
def test_returns_arrow_uri_only_when_access_is_equivalent_to_hadoop(
    hadoop_uri, options, expected
):
    assert to_arrow_uri(hadoop_uri, Options(options)) == expected

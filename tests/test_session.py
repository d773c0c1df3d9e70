"""Tests for Spark session configuration helpers."""

import pytest

from logmill.session import MAX_PARTITION_BYTES_KEY, session_with_conf, get_conf_bytes


@pytest.mark.parametrize(
    ("text", "size"),
    [("600", 600), ("134217728b", 2**27), ("128MB", 2**27), ("1g", 2**30)],
)
def test_get_conf_bytes_parses_size_units(spark, configure, text, size):
    configure({MAX_PARTITION_BYTES_KEY: text})
    assert get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY) == size


def test_new_session_inherits_conf_and_isolates_overrides(spark, configure):
    configure(
        {"spark.sql.session.timeZone": "Asia/Tokyo", MAX_PARTITION_BYTES_KEY: "1m"}
    )
    new_session = session_with_conf(spark, {MAX_PARTITION_BYTES_KEY: "2m"})
    assert (
        new_session.conf.get("spark.sql.session.timeZone"),
        new_session.conf.get(MAX_PARTITION_BYTES_KEY),
    ) == ("Asia/Tokyo", "2m")
    assert spark.conf.get(MAX_PARTITION_BYTES_KEY) == "1m"

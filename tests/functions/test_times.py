"""Tests for sliding windows over epoch timestamps."""

import pytest
from pyspark.sql import functions as F

from logmill.functions.times import window_starts


@pytest.mark.parametrize(("length", "slide"), [(60, 15), (10, 10), (10, 4)])
def test_returns_exactly_the_windows_containing_timestamp(frame, length, slide):
    timestamps = frame([(ts,) for ts in [*range(-70, 70), 2**62]], "at BIGINT")
    for ts, starts in timestamps.select(
        "at", window_starts(F.col("at"), length, slide)
    ).collect():
        assert starts == [
            start for start in range(ts - length + 1, ts + 1) if start % slide == 0
        ]


def test_rejects_slide_longer_than_window(spark):
    with pytest.raises(ValueError, match="without losing rows"):
        window_starts(F.lit(0), 10, 11)

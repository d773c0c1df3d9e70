"""Tests that task memory does not grow with file count or size. Files are synthetic, some deliberately corrupted."""

import gzip
import random
import tracemalloc
from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pyarrow as pa
import pytest

from logmill.sources import codecs, decoding
from logmill.sources.home import AGGREGATED_LOGS, PACKED_EVENT_LOGS, open_logs
from logmill.sources.options import Options
from tests.support.files import compress, encode_tfile
from tests.support.homes import write_log_home

MIB = 1024 * 1024


@contextmanager
def traced_memory():
    tracemalloc.start()
    try:
        yield tracemalloc.get_traced_memory
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("name", ["log.gz", "log.bz2", "log.zstd"])
def test_corrupt_files_do_not_leak_memory(name):
    initial_arrow_bytes = pa.total_allocated_bytes()
    with traced_memory() as get_memory_usage:
        for _ in range(20):
            with pytest.raises(codecs.CORRUPTION_ERRORS):
                list(
                    codecs.decompress(
                        name, pa.BufferReader(b"certainly not compressed")
                    )
                )
        retained_bytes, _ = get_memory_usage()
    assert retained_bytes + pa.total_allocated_bytes() - initial_arrow_bytes < MIB


def test_corruption_audit_does_not_buffer_entire_long_line():
    content = gzip.compress(b"x" * MIB) * 64
    with traced_memory() as get_memory_usage:
        assert (
            decoding._Decoder.of(Options(), None)._damage(
                decoding._File(pa.py_buffer(content), "a.gz", 1)
            )
            is None
        )
        _, peak_bytes = get_memory_usage()
    assert peak_bytes < 16 * MIB


def patch_decoder_batch_limit(max_bytes):
    def check_batch_size(batch):
        if batch.nbytes > max_bytes:
            raise MemoryError(f"a batch of {batch.nbytes} bytes")
        return batch

    class Decoder(decoding._Decoder):
        def damage_per_file(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return super().damage_per_file(map(check_batch_size, batches))

        def runs_of_lines(self, batches):
            return super().runs_of_lines(map(check_batch_size, batches))

    return patch.object(decoding, "_Decoder", Decoder)


@pytest.mark.parametrize(
    "kind", [PACKED_EVENT_LOGS, AGGREGATED_LOGS], ids=lambda kind: kind.folder
)
def test_large_snapshot_files_are_audited_and_read_in_small_batches(
    spark, tmp_path, configure, kind
):
    lines = [random.Random(seed).randbytes(50).hex()[1:] for seed in range(200)]
    if kind is AGGREGATED_LOGS:
        valid_files = {
            codec: encode_tfile(spark, tmp_path, lines, codec)
            for codec in ("none", "gz")
        }
    else:
        names = ("plain", "a.gz", "a.bz2", "a.zstd", "a.lz4", "a.snappy")
        valid_files = {
            name: compress(spark, name, "".join(f"{line}\n" for line in lines))
            for name in names
        }
    truncated_files = {
        f"cut/{name}": content[:-3]
        for name, content in valid_files.items()
        if name != "plain"
    }
    home = write_log_home(
        tmp_path / "home",
        **{
            kind.folder: valid_files | {"empty": b"", "deleted": None} | truncated_files
        },
    )
    logs = open_logs(spark, home, kind)
    corrupt_file_rows = sorted(logs.damaged_files().collect())
    assert [row.path for row in corrupt_file_rows] == sorted(truncated_files)

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
        }
    )
    with patch_decoder_batch_limit(7000):
        audit_df = logs.damaged_files()
        lines_df = logs.lines(numbered=True)
    assert sorted(audit_df.collect()) == corrupt_file_rows
    actual_rows = (
        lines_df.filter("app_id != 'cut'").select("path", "line_no", "line").collect()
    )
    assert sorted(actual_rows) == [
        (name, *numbered_line)
        for name in sorted(valid_files)
        for numbered_line in enumerate(lines, start=1)
    ]

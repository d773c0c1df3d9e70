"""Tests for the executor-side file decoding helpers. All input is synthetic, and much is intentionally corrupted."""

import random
from codecs import BOM_UTF8
from contextlib import suppress
from itertools import zip_longest
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logmill.sources import codecs, tfile
from tests.support.files import compress, encode_tfile

CHUNKS = st.lists(
    st.lists(st.sampled_from([b"a", b"\r", b"\n", b"|", BOM_UTF8]), max_size=6).map(
        b"".join
    )
)


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(CHUNKS, st.sampled_from([None, b"\n", b"||"]))
def test_line_splitting_is_independent_of_chunk_boundaries(chunks, separator):
    text = b"".join(chunks).removeprefix(BOM_UTF8)
    parts = text.split(separator) if separator else [*text.splitlines(), b""]
    with patch.object(codecs, "_CHUNK_BYTES", 4):
        lines = [
            line
            for batch in codecs.chunks_to_lines(chunks, separator)
            for line in batch
        ]
    assert lines == (parts if parts[-1] else parts[:-1])


@pytest.mark.parametrize("separator", [None, b"|"])
@pytest.mark.parametrize("name", ["log", "log.gz", "log.lz4", "log.snappy"])
def test_file_splits_contain_each_line_exactly_once(spark, name, separator):
    rng = random.Random(3)
    chunks = [
        "\N{ZERO WIDTH NO-BREAK SPACE}",
        *("".join(rng.choices("ab\r\n|", k=rng.randint(1, 4))) for _ in range(60)),
    ]
    content = b"".join(
        compress(spark, name, text) for text in (*chunks, "a long line" * 30, "x")
    )
    expected = [
        line
        for batch in codecs.chunks_to_lines(
            codecs.decompress(name, pa.BufferReader(content)), separator
        )
        for line in batch
    ]
    with patch.object(codecs, "_CHUNK_BYTES", 5):
        for split_size in (1, 3):
            offsets = [
                0,
                *codecs.find_split_offsets(name, pa.BufferReader(content), split_size),
            ]
            splits = zip_longest(offsets, offsets[1:])
            actual = [
                codecs.read_split_lines(
                    name, pa.BufferReader(content), *split, separator
                )
                for split in splits
            ]
            assert len(actual) > 2 and sum(actual, []) == expected


def test_corrupt_lz4_block_never_yields_incorrect_data(spark):
    text = "Job ID 1234567\n"
    for content in generate_corrupted_copies(
        compress(spark, "log.lz4", text, text * 9)
    ):
        with suppress(*codecs.CORRUPTION_ERRORS):
            assert (
                (text * 10)
                .encode()
                .startswith(
                    b"".join(codecs.decompress("log.lz4", pa.BufferReader(content)))
                )
            )


def generate_corrupted_copies(content):
    rng = random.Random(7)
    for _ in range(300):
        offset = rng.randrange(1, len(content))
        yield content[:offset]
        yield content[:offset] + bytes([rng.randrange(256)]) + content[offset + 1 :]


@pytest.mark.parametrize(
    "name", ["log.gz", "log.bz2", "log.zstd", "log.lz4", "log.snappy"]
)
def test_corrupt_compressed_file_raises_only_skippable_errors(spark, name):
    for content in generate_corrupted_copies(
        compress(spark, name, "first flush\n" * 9, "second flush\n" * 9)
    ):
        with suppress(OSError, pa.ArrowInvalid):
            list(codecs.decompress(name, pa.BufferReader(content)))


@pytest.mark.parametrize("codec", ["none", "gz"])
def test_corrupt_tfile_raises_only_skippable_errors(spark, tmp_path, codec):
    for content in generate_corrupted_copies(
        encode_tfile(spark, tmp_path, ["entry", "x" * 200], codec)
    ):
        with suppress(OSError):
            list(
                tfile.read_values(
                    file := pa.BufferReader(content), tfile.list_data_blocks(file)
                )
            )

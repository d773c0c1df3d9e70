"""Tests that token records store the tokenizer's exact IDs in order and that reading corrupt records fails."""

import struct
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from logmill.llm.framing import Framer
from logmill.llm.jobs import read_table, token_records
from logmill.llm.records import (
    read_record_index,
    read_shuffled,
    read_token_records,
    write_token_records,
)
from logmill.llm.tokenizing import Encoder
from tests.llm.prose import prose

EDGE_CASE_FRAGMENTS = [
    *"ab Z9 \n\n\t\r.,'!<|é×漢😀\xa0\x85\u2003\u2028\u3000\u1680\u205f\x1c\0",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.none()
    | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=6,
)


def bitwise_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


def reference_masked_crc32c(data):
    checksum = bitwise_crc32c(data)
    return struct.pack(
        "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) & 0xFFFFFFFF
    )


@pytest.fixture(scope="module")
def ids_of(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("name", "specials_as_text"),
    [
        ("byte_bpe_50k.json", False),
        ("byte_bpe_50k.json", True),
        ("word_bpe_49k.json", False),
    ],
)
def test_piecewise_encoding_matches_full_text_tokenization(
    tokenizer_file, name, specials_as_text
):
    tokenizer_json = Path(tokenizer_file).with_name(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json, specials_as_text, cache_bytes=20_000)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = specials_as_text

    @given(TEXTS)
    @settings(max_examples=300, deadline=None, derandomize=True, database=None)
    def assert_matches_tokenizer(texts):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            part.tolist() for part in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_matches_tokenizer()


def test_framing_matches_tfrecord_format():
    payloads = [
        b"123456789",
        *(
            np.random.default_rng(size).bytes(size)
            for size in (0, 1, 123, 124, 125, 128, 5000)
        ),
    ]
    assert Framer().crc32c(payloads)[0] == 0xE3069283
    lengths = [struct.pack("<Q", len(payload)) for payload in payloads]
    assert Framer().frame(payloads) == [
        size + reference_masked_crc32c(size) + data + reference_masked_crc32c(data)
        for size, data in zip(lengths, payloads)
    ]


def test_round_trip_in_order_and_shuffled(
    spark, documents, tokenizer_file, ids_of, tmp_path
):
    sorted_docs = [
        (None, "no id"),
        (-5, None),
        (0, ""),
        (3, "a tie"),
        (3, "same"),
        (3, "same"),
        (4, prose(1, 400_000)),
    ]
    sorted_docs += [(doc_id, prose(doc_id, 20)) for doc_id in range(10, 60)]
    output_dir = str(tmp_path / "token ids [1]")
    manifest_df = write_token_records(
        documents(sorted_docs[::-1]).repartition(3),
        output_dir,
        tokenizer_file,
        70_000,
        shards=4,
    )
    token_ids = [[*ids_of(text), 70_000] for _, text in sorted_docs]
    expected = list(
        zip(
            (doc_id for doc_id, _ in sorted_docs),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )
    assert manifest_df.count() == 4
    assert read_token_records(spark, output_dir).orderBy("start").collect() == expected

    shuffled = read_shuffled(spark, output_dir, seed=1).collect()
    assert (
        shuffled != expected and sorted(shuffled, key=lambda row: row.start) == expected
    )
    offsets_by_seed = [
        [
            row.start
            for row in read_shuffled(spark, output_dir, seed).select("start").collect()
        ]
        for seed in (1, 2)
    ]
    assert offsets_by_seed[0] == [row.start for row in shuffled] != offsets_by_seed[1]


@pytest.mark.parametrize(
    "damage", [lambda data: data[:-1], lambda data: data[:25] + b"\xff" + data[26:]]
)
def test_read_fails_on_corrupt_shard(
    spark, documents, tokenizer_file, tmp_path, damage
):
    write_token_records(
        documents([(1, "one two"), (2, "three")]),
        str(tmp_path),
        tokenizer_file,
        0,
        shards=1,
    )
    assert [row[1:] for row in read_record_index(spark, str(tmp_path)).collect()] == [
        (0, 34, 0),
        (34, 32, 3),
    ]
    # Deliberately corrupt the shard.
    (shard,) = tmp_path.glob("*.tfrecord")
    shard.write_bytes(damage(shard.read_bytes()))
    with pytest.raises(Exception, match="is damaged"):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_dataset_that_cannot_be_overwritten(
    spark, documents, tokenizer_file, tmp_path
):
    assert (
        write_token_records(documents([]), str(tmp_path), tokenizer_file, 0).collect()
        == []
    )
    assert read_token_records(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_records(documents([(1, "a")]), str(tmp_path), tokenizer_file, 0)


def test_job_reports_offset_length_and_checksum_per_document(spark, small_home, ids_of):
    docs = sorted(
        read_table(spark, small_home, "documents").select("doc_id", "text").collect()
    )
    token_ids = [np.array([*ids_of(text), 0], "<u4") for _, text in docs]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, _), offset, ids in zip(docs, offsets, token_ids)
    ]
    assert sorted(token_records(spark, small_home).collect()) == expected

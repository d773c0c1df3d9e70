"""Read and write token ids as length-delimited, checksummed binary records with a random-access index.

A dataset is a directory containing:

- ``shard-N.tfrecord``: one frame per document (see :mod:`logmill.llm.framing`). The payload is the document id
  (int64), a flag set if the id is non-null (uint16), the bytes per token id (uint16: 2 or 4), and the token ids.
- ``shard-N.index``: three int64 values per frame: its byte offset, its size, and its token offset within the shard.
- ``manifest``: a Parquet table listing the shards. It is written last, so a dataset without one is incomplete.

All numbers are little-endian.
"""

import struct
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logmill.llm.batches import (
    BATCH_BYTES,
    WorkerSingleton,
    sizes_to_offsets,
    chunk_texts,
    batch_by_size,
    map_rows,
)
from logmill.llm.files import SharedFolder, resolve_input_folder, resolve_output_folder
from logmill.llm.framing import Framer
from logmill.llm.tokenizing import Encoder
from logmill.session import register_pickle_by_value
from logmill.storage.filesystem import escape_glob

register_pickle_by_value(__name__)

_HEADER_FORMAT = "<qHH"
_INDEX_ENTRY_FORMAT = "<qqq"
_TEXT_BATCH_BYTES = 2 << 20


def write_token_records(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    shards: int | None = None,
    specials_as_text: bool = False,
) -> DataFrame:
    """Tokenize each text without truncation, append ``eos_token_id``, and write the records in ascending id order.

    Returns the manifest: ``shard``, ``records``, ``tokens`` and ``start``, the shard's global token offset.
    Each task writes one range partition of ids; if ``shards`` is unset, Spark sizes them as for any shuffle. With
    ``specials_as_text``, special token strings in the input are encoded as ordinary text.

    Null or empty text yields only the EOS token. Every row gets a record, including duplicates; rows with the same
    id are ordered by text, and null ids sort first. Other columns are ignored. Empty input yields an
    empty manifest. The output directory must be new or empty.
    """
    spark = docs.sparkSession
    target = resolve_output_folder(spark, path)
    encoder = WorkerSingleton(
        spark,
        Encoder,
        Path(tokenizer_file).read_text(encoding="utf-8"),
        specials_as_text,
    )
    texts = docs.select(
        F.col(id_column).cast("long").alias("id"),
        F.col(text_column).cast("string").alias("text"),
    )
    partitioned = (
        texts.repartitionByRange(shards, "id")
        if shards
        else texts.repartitionByRange("id")
    )
    shard_stats = partitioned.sortWithinPartitions("id", "text").mapInArrow(
        lambda batches: _write_shard(batches, target, encoder, eos_token_id),
        "shard string, records long, tokens long",
    )
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    start = F.coalesce(F.sum("tokens").over(preceding_shards), F.lit(0))
    shard_stats.withColumn("start", start).write.parquet(f"{path}/manifest")
    return _manifest(spark, path)


def read_token_records(
    spark: SparkSession, path: str, *, packed: bool = False
) -> DataFrame:
    """Read all records, shard by shard, as ``doc_id``, ``start`` (the global token offset) and ``ids``.

    ``ids`` is an array, or a binary value of little-endian 32-bit integers if ``packed`` is set. A corrupt or
    truncated record fails the read.
    """
    source = resolve_input_folder(spark, path)
    shards = _list_shards(spark, path)
    return map_rows(
        shards,
        lambda rows: _fetch_records(_entries(rows, source), source, packed),
        _record_schema(packed),
    )


def read_record_index(spark: SparkSession, path: str) -> DataFrame:
    """Return each record's ``shard``, ``offset``, ``size`` and ``start`` without reading the data files."""
    source = resolve_input_folder(spark, path)
    schema = "shard string, offset long, size long, start long"
    return map_rows(
        _list_shards(spark, path), lambda rows: _entries(rows, source), schema
    )


def read_shuffled(
    spark: SparkSession, path: str, seed: int, *, packed: bool = False
) -> DataFrame:
    """Return the rows of :func:`read_token_records` in a seeded random order. Only the index is shuffled."""
    source = resolve_input_folder(spark, path)
    entries = read_record_index(spark, path).orderBy(
        F.xxhash64(F.lit(seed), "start"), "start"
    )
    return map_rows(
        entries,
        lambda rows: _fetch_records(rows, source, packed),
        _record_schema(packed),
    )


def _record_schema(packed: bool) -> str:
    return f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"


def _manifest(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{path}/manifest"))


def _list_shards(spark: SparkSession, path: str) -> DataFrame:
    shards = _manifest(spark, path).select("shard", "start")
    return shards.repartition(max(shards.count(), 1))


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    target: SharedFolder,
    encoder: WorkerSingleton,
    eos_token_id: int,
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_texts(batch["text"], _TEXT_BATCH_BYTES)
    )
    if (first_chunk := next(chunks, None)) is None:
        return
    shard = f"shard-{TaskContext.get().partitionId():08d}"
    framer = Framer()
    n_records = n_tokens = n_bytes = 0
    with target.create(f"{shard}.index") as index_file, target.create(
        f"{shard}.tfrecord"
    ) as data_file:
        for chunk in chain([first_chunk], chunks):
            payloads, token_offsets = _serialize(chunk, encoder.get(), eos_token_id)
            frames = framer.frame(payloads)
            offsets = sizes_to_offsets(list(map(len, frames)))
            entries = np.column_stack(
                [
                    n_bytes + offsets[:-1],
                    np.diff(offsets),
                    n_tokens + token_offsets[:-1],
                ]
            )
            data_file.write(b"".join(frames))
            index_file.write(entries.astype("<i8").tobytes())
            n_records, n_tokens, n_bytes = (
                n_records + len(chunk),
                n_tokens + int(token_offsets[-1]),
                n_bytes + int(offsets[-1]),
            )
    yield pa.record_batch(
        {"shard": [shard], "records": [n_records], "tokens": [n_tokens]}
    )


def _serialize(
    docs: pa.RecordBatch, encoder: Encoder, eos_token_id: int
) -> tuple[list[bytes], np.ndarray]:
    """Return each document's serialized payload and the documents' token offsets within the batch."""
    width = 2 if max(encoder.largest_id, eos_token_id) < 1 << 16 else 4
    ids, offsets = encoder.encode(docs["text"])
    ids, eos_bytes = ids.astype(f"<u{width}"), eos_token_id.to_bytes(width, "little")
    payloads = [
        b"".join(
            (
                struct.pack(_HEADER_FORMAT, doc_id or 0, doc_id is not None, width),
                ids[start:end].data,
                eos_bytes,
            )
        )
        for doc_id, (start, end) in zip(
            docs["id"].to_pylist(), pairwise(offsets.tolist())
        )
    ]
    return payloads, offsets + np.arange(len(offsets))


def _entries(shards: Iterable[tuple], source: SharedFolder) -> Iterator[tuple]:
    for shard, shard_start in shards:
        with source.open(f"{shard}.index") as index_file:
            while block := index_file.read(struct.calcsize(_INDEX_ENTRY_FORMAT) << 16):
                for offset, size, start in struct.iter_unpack(
                    _INDEX_ENTRY_FORMAT, block
                ):
                    yield shard, offset, size, shard_start + start


def _fetch_records(
    entries: Iterable[tuple], source: SharedFolder, packed: bool
) -> Iterator[tuple]:
    """Yield the record for each index entry, preserving input order."""
    framer = Framer()
    for batch in batch_by_size(entries, itemgetter(2), BATCH_BYTES // 4):
        frames = dict(_read_frames(sorted(batch), source))
        for (shard, offset, _, start), payload in zip(
            batch, framer.unframe([frames[entry] for entry in batch])
        ):
            if payload is None:
                raise OSError(f"The record at byte {offset} of {shard} is damaged")
            doc_id, has_id, width = struct.unpack_from(_HEADER_FORMAT, payload)
            ids = np.frombuffer(
                payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
            ).astype("<i4")
            yield doc_id if has_id else None, start, ids.tobytes() if packed else ids


def _read_frames(
    entries: list[tuple], source: SharedFolder
) -> Iterator[tuple[tuple, bytes]]:
    """Yield ``(entry, frame)`` for the sorted entries, coalescing contiguous frames in a shard into a single read."""
    cumulative_sizes = sizes_to_offsets([size for _, _, size, _ in entries]).tolist()
    skipped_bytes = {
        entry: entry[1] - cumulative_size
        for entry, cumulative_size in zip(entries, cumulative_sizes)
    }
    for shard, shard_entries in groupby(entries, itemgetter(0)):
        with source.open(f"{shard}.tfrecord") as data_file:
            for _, group in groupby(shard_entries, skipped_bytes.get):
                contiguous = list(group)
                reader = pa.BufferReader(
                    data_file.read_at(
                        sum(size for _, _, size, _ in contiguous), contiguous[0][1]
                    )
                )
                yield from ((entry, reader.read(entry[2])) for entry in contiguous)

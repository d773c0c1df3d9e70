"""Decodes file formats that Spark has no reader for, batch by batch on the executors.

Each function takes rows with a file's ``path``, ``size_bytes`` and binary ``content``. A file whose content is null is
opened at its path under the Arrow URI ``root``, so it has no size limit. A *line* here is the raw input for one
record: a line of text, a TFile entry or, if requested, the whole text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, zip_longest
from tempfile import TemporaryFile
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from logmill.session import (
    MAX_PARTITION_BYTES_KEY,
    register_pickle_by_value,
    get_conf_bytes,
)
from logmill.sources import codecs, tfile
from logmill.sources.json_lines import parse_texts
from logmill.sources.options import Options
from logmill.sources.parsing import explode_lines, with_corrupt_record_field

register_pickle_by_value(
    __name__, codecs.__name__, tfile.__name__, parse_texts.__module__
)

# A split of this size fits into one row after decompression, even at a 100x compression ratio.
DEFAULT_SPLIT_BYTES = 4 * 1024 * 1024

_BATCH_BYTES = 16 * 1024 * 1024
# Parsing makes several passes over the text, which is faster when the batch fits in the CPU cache.
_PARSE_BATCH_BYTES = 2 * 1024 * 1024
_SLICE_COLUMNS = ["content", "path", "size_bytes", "is_last"]
_LINES_TYPE = pa.list_(pa.binary())
_TFILE_BLOCK_TYPE = pa.struct(
    zip(tfile.Block._fields, [pa.binary(), pa.int64(), pa.int64(), pa.int64()])
)
_SPLITS_TYPE = pa.list_(
    pa.struct(
        {"start": pa.int64(), "end": pa.int64(), "blocks": pa.list_(_TFILE_BLOCK_TYPE)}
    )
)
_SPLIT_DDL = (
    "STRUCT<start: BIGINT, end: BIGINT,"
    " blocks: ARRAY<STRUCT<codec: BINARY, offset: BIGINT, stored_size: BIGINT, size: BIGINT>>>"
)


def get_split_bytes(spark: SparkSession) -> int:
    """Return the stored size in bytes above which a file is read in splits."""
    return min(DEFAULT_SPLIT_BYTES, get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY))


def distribute_splits(files_df: DataFrame, options: Options, root: str) -> DataFrame:
    """Repartition files across tasks, with one row per independently decodable split (``piece``) of a large file.

    A TFile's index is read only once, here, and each split carries its own list of blocks.
    """
    spark = files_df.sparkSession
    split_bytes = get_split_bytes(spark)
    decoder = _Decoder.of(options, root)

    def compute_splits(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            pa.array(
                [decoder.pieces(file, split_bytes) for file in _iter_files(batch)],
                _SPLITS_TYPE,
            )
            for batch in batches
        )

    planned_df = files_df.withColumn(
        "pieces", _apply_file_udf(files_df, compute_splits, f"ARRAY<{_SPLIT_DDL}>")
    )
    splits_df = planned_df.withColumn("piece", F.explode_outer("pieces")).drop("pieces")
    start = F.coalesce("piece.start", F.lit(0))
    length = F.greatest(F.coalesce("piece.end", "size_bytes") - start, F.lit(0))
    ranges_df = splits_df.withColumns({"block_start": start, "block_length": length})
    return ranges_df.repartition(
        spark.sparkContext.defaultParallelism, "path", "block_start"
    )


def decode_files(
    files_df: DataFrame, options: Options, root: str | None = None
) -> DataFrame:
    """Decode ``content`` into one row per ``line`` with its ``line_no``. A file's or split's text must fit in one row.

    Downstream filters on the file columns are pushed below the decoding, so they apply before any file is opened.
    """
    lines = _apply_file_udf(
        files_df, _Decoder.of(options, root).lines_per_file, "ARRAY<BINARY>"
    )
    decoded_df = files_df.withColumn("lines", lines).drop("content", "piece")
    return explode_lines(
        decoded_df, F.col("lines").cast("array<string>"), F.col("block_start"), options
    ).drop("lines")


def decode_json(
    files_df: DataFrame, options: Options, schema: StructType, root: str | None = None
) -> DataFrame:
    """Like :func:`decode_files`, but each row holds consecutive valid ``records`` and the unparsed ``lines`` after them.

    Only use this for reads that :func:`~logmill.sources.json_lines.can_parse` accepts.
    """
    record_schema = with_corrupt_record_field(schema, options)
    decoder = _Decoder.of(options, root)
    record_type = to_arrow_type(record_schema)

    def parse_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            parse_texts(texts, record_type) for texts in decoder.texts_per_file(batches)
        )

    run_ddl = (
        f"STRUCT<records: ARRAY<STRUCT<{record_schema.toDDL()}>>, lines: ARRAY<BINARY>>"
    )
    decoded_df = files_df.withColumn(
        "runs", _apply_file_udf(files_df, parse_batches, f"ARRAY<{run_ddl}>")
    ).drop("content", "piece")
    # With a non-outer generator, Spark would add an empty-array filter that decodes each file a second time.
    runs_df = decoded_df.select("*", F.inline_outer("runs")).drop("runs")
    return runs_df.withColumn("lines", F.col("lines").cast("array<string>"))


def stream_files(
    files_df: DataFrame,
    options: Options,
    root: str | None = None,
    share_out: bool = False,
) -> DataFrame:
    """Like :func:`decode_files`, but a task buffers only a few MiB of text, regardless of the decompressed size.

    The trade-off is that Spark cannot push filters below the decoding. Errors are therefore emitted as rows, and fail
    the read only if they pass the downstream filters. Each file is decoded by one task; with ``share_out``, its text
    is then shuffled to parallelize the more expensive per-line processing.
    """
    chunk_schema = StructType.fromDDL(
        "lines_before BIGINT, lines ARRAY<BINARY>, complaint STRING"
    )
    schema = StructType([*files_df.drop("content").schema, *chunk_schema])
    chunks_df = _slice_content(files_df).mapInArrow(
        _Decoder.of(options, root).runs_of_lines, schema
    )
    if share_out:
        chunks_df = chunks_df.hint("rebalance", "path", "lines_before")
    lines = F.coalesce(
        F.col("lines").cast("array<string>"), F.raise_error(F.col("complaint"))
    )
    return explode_lines(chunks_df, lines, F.col("lines_before"), options).drop(
        *chunk_schema.names
    )


def find_corrupt_files(
    files_df: DataFrame, options: Options, root: str | None
) -> DataFrame:
    """Return the files that cannot be fully decoded, with a ``reason`` column in place of ``content``."""
    reason = F.arrow_udf(_Decoder.of(options, root).damage_per_file, "STRING")(
        F.struct(*_SLICE_COLUMNS)
    )
    checked_df = (
        _slice_content(files_df).withColumn("reason", reason).drop("content", "is_last")
    )
    # The generator blocks filter pushdown, which would decode each file once for the filter and again for the reason.
    return checked_df.withColumn("reason", F.explode(F.array("reason"))).dropna(
        subset="reason"
    )


def _slice_content(files_df: DataFrame) -> DataFrame:
    """Slice a large ``content`` into consecutive rows to limit batch size, flagging the final slice with ``is_last``.

    A :class:`_Spool` in the same task reassembles the slices, so there must be no shuffle in between.
    """
    slice_bytes = get_split_bytes(files_df.sparkSession)

    def build_slices(content: Column) -> Column:
        length = F.greatest(F.octet_length(content), F.lit(1))
        return F.transform(
            F.sequence(F.lit(1), length, F.lit(slice_bytes)),
            lambda start: F.struct(
                F.substring(content, start, slice_bytes).alias("content"),
                (length - start < slice_bytes).alias("is_last"),
            ),
        )

    # Passing the content through a lambda makes Spark copy it out of its row once, not once per slice.
    slices = F.transform(F.array("content"), build_slices)[0]
    return files_df.select(*files_df.drop("content").columns, F.inline(slices))


def _apply_file_udf(
    files_df: DataFrame,
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    data_type: str,
) -> Column:
    """Apply ``func`` to the files as an Arrow UDF.

    Assign the result to its own column, because Spark prunes the wrong columns when a generator contains a Python UDF.
    """
    split = (
        F.col("piece") if "piece" in files_df.columns else F.lit(None).cast(_SPLIT_DDL)
    )
    return F.arrow_udf(func, data_type)(
        F.struct("content", "path", "size_bytes", split.alias("piece"))
    )


class _File(NamedTuple):
    content: pa.Buffer | BinaryIO | None
    path: str
    size_bytes: int
    piece: dict | None = None


class _Spool:
    """Reassembles a file's slices on the task's local disk, since reading a TFile requires seeking to its end."""

    def __init__(self):
        self._begun: BinaryIO | None = None

    def completed(self, slices: pa.StructArray) -> Iterator[_File | None]:
        """For each slice, yield the file it completes, or None. A file is readable until the iterator advances."""
        contents, *metadata_columns = slices.flatten()
        for content, path, size_bytes, is_last in zip(
            contents, *(column.to_pylist() for column in metadata_columns)
        ):
            if is_last and self._begun is None:
                yield _File(content.as_buffer(), path, size_bytes)
                continue
            self._begun = self._begun or TemporaryFile()
            self._begun.write(content.as_buffer())
            if not is_last:
                yield None
                continue
            with self._begun as temp_file:
                self._begun = None
                temp_file.seek(0)
                yield _File(temp_file, path, size_bytes)


class _Run(NamedTuple):
    """Consecutive lines from the file at index ``row`` of a batch, or the error that prevented reading them."""

    row: int
    lines_before: int
    lines: list[bytes] | None
    complaint: str | None = None


@dataclass(frozen=True)
class _Decoder:
    root: str | None
    is_tfile: bool
    whole_text: bool
    separator: bytes | None
    skip_corrupt: bool
    skip_missing: bool

    @classmethod
    def of(cls, options: Options, root: str | None) -> _Decoder:
        return cls(
            root,
            is_tfile=options.file_format == "tfile",
            whole_text=options.reads_whole_files,
            separator=options["lineSep"].encode() if "lineSep" in options else None,
            skip_corrupt=options.is_on("ignoreCorruptFiles"),
            skip_missing=options.is_on("ignoreMissingFiles"),
        )

    def pieces(self, file: _File, size: int) -> list[tuple]:
        """Return the start, end and TFile blocks of each split. An empty list means the file is read whole."""
        if file.size_bytes <= size or (self.whole_text and not self.is_tfile):
            return []
        starts, blocks = [0], []
        # Corruption errors can be suppressed during planning, as they recur when the last split is read.
        with self._open(file) as stream, suppress(*codecs.CORRUPTION_ERRORS):
            if self.is_tfile:
                blocks_by_range = groupby(
                    tfile.list_data_blocks(stream), lambda block: block.offset // size
                )
                blocks = [list(group) for _, group in blocks_by_range]
                starts += [group[0].offset for group in blocks[1:]]
            else:
                starts.extend(codecs.find_split_offsets(file.path, stream, size))
        return list(zip_longest(starts, starts[1:], blocks))

    def lines_per_file(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        files = (file for batch in batches for file in _iter_files(batch))
        file_chunks = (
            _Run(0, 0, [line for lines in self._readable_lines(file) for line in lines])
            for file in files
        )
        for chunks in _batch_chunks(file_chunks):
            yield pa.array([chunk.lines for chunk in chunks], _LINES_TYPE)

    def texts_per_file(self, batches: Iterator[pa.Array]) -> Iterator[list[bytes]]:
        texts, batch_bytes = [], 0
        for file in (file for batch in batches for file in _iter_files(batch)):
            texts.append(b"".join(self._readable(file, self._texts)))
            batch_bytes += 1 + len(texts[-1])
            if batch_bytes >= _PARSE_BATCH_BYTES:
                yield texts
                texts, batch_bytes = [], 0
        if texts:
            yield texts

    def runs_of_lines(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        spool = _Spool()
        for batch in batches:
            for chunks in _batch_chunks(
                self._runs(
                    spool.completed(batch.select(_SLICE_COLUMNS).to_struct_array())
                )
            ):
                row_indices, lines_before, lines, errors = zip(*chunks)
                yield (
                    batch.drop_columns(["content", "is_last"])
                    .take(pa.array(row_indices))
                    .append_column("lines_before", pa.array(lines_before, pa.int64()))
                    .append_column("lines", pa.array(lines, _LINES_TYPE))
                    .append_column("complaint", pa.array(errors, pa.string()))
                )

    def damage_per_file(self, batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        spool = _Spool()
        for batch in batches:
            yield pa.array(
                [file and self._damage(file) for file in spool.completed(batch)],
                pa.string(),
            )

    def _damage(self, file: _File) -> str | None:
        with self._open(file) as stream:
            if not stream.size():
                return None
            try:
                # Avoid splitting text into lines, since a single line could be as large as the file.
                for _ in (
                    self._lines(file, stream)
                    if self.is_tfile
                    else codecs.decompress(file.path, stream)
                ):
                    pass
            except codecs.CORRUPTION_ERRORS as error:
                return str(error)
        return None

    def _runs(self, files: Iterable[_File | None]) -> Iterator[_Run]:
        for row_index, file in enumerate(files):
            if file is None:
                continue
            lines_before = 0
            try:
                for lines in self._readable_lines(file):
                    yield _Run(row_index, lines_before, lines)
                    lines_before += len(lines)
            except OSError as error:
                yield _Run(row_index, lines_before, None, str(error))

    def _readable_lines(self, file: _File) -> Iterator[list[bytes]]:
        return self._readable(file, self._lines)

    def _readable(
        self, file: _File, read: Callable[[_File, pa.NativeFile], Iterator]
    ) -> Iterator:
        # Open the file outside the try block so that ignoreCorruptFiles never hides a permission error.
        with self._open(file) as stream:
            try:
                yield from read(file, stream)
            except codecs.CORRUPTION_ERRORS as error:
                if not self.skip_corrupt:
                    hint = "Set ignoreCorruptFiles to skip it"
                    raise OSError(
                        f"Cannot read log file {file.path}: {error}. {hint}"
                    ) from error

    @cached_property
    def _folder(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self.root)

    def _open(self, file: _File) -> pa.NativeFile:
        if isinstance(file.content, pa.Buffer):
            return pa.BufferReader(file.content)
        if file.content is not None:
            return pa.PythonFile(file.content, "r")
        filesystem, base_dir = self._folder
        try:
            return filesystem.open_input_file(f"{base_dir.rstrip('/')}/{file.path}")
        except FileNotFoundError:
            if self.skip_missing:
                return pa.BufferReader(b"")
            raise

    def _lines(self, file: _File, stream: pa.NativeFile) -> Iterator[list[bytes]]:
        if not stream.size():
            return
        start, end, blocks = file.piece.values() if file.piece else (0, None, None)
        if self.is_tfile:
            blocks = (
                [tfile.Block(**block) for block in blocks]
                if blocks
                else tfile.list_data_blocks(stream)
            )
            yield from tfile.read_values(stream, blocks)
        elif start or end:
            yield codecs.read_split_lines(file.path, stream, start, end, self.separator)
        elif not self.whole_text:
            yield from codecs.chunks_to_lines(
                codecs.decompress(file.path, stream), self.separator
            )
        elif text := b"".join(codecs.decompress(file.path, stream)):
            yield [text]

    def _texts(self, file: _File, stream: pa.NativeFile) -> Iterator[bytes]:
        if not stream.size():
            return
        start, end, _ = file.piece.values() if file.piece else (0, None, None)
        if start or end:
            yield codecs.read_split_text(file.path, stream, start, end, self.separator)
        else:
            yield from codecs.align_chunks_to_lines(
                codecs.decompress(file.path, stream), self.separator
            )


def _iter_files(files: pa.StructArray) -> Iterator[_File]:
    contents, *metadata_columns = files.flatten()
    return map(
        _File,
        (content.as_buffer() for content in contents),
        *(column.to_pylist() for column in metadata_columns),
    )


def _batch_chunks(runs: Iterable[_Run]) -> Iterator[list[_Run]]:
    batch, batch_bytes = [], 0
    for chunk in runs:
        batch.append(chunk)
        batch_bytes += 1 + len(chunk.lines or ()) + sum(map(len, chunk.lines or ()))
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch

"""Write web pages to WARC archives with deduplicated payloads, and read archives of any size in parallel.

The reader splits each archive into byte ranges. Tasks scan their ranges for candidate records, and
:mod:`logmill.llm.chains` keeps only those reachable from the start of the file. A page that embeds a record, or even a
whole archive, is therefore read as a single payload.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import numpy as np
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logmill.llm.batches import map_rows
from logmill.llm.chains import find_chain_exits, mark_reachable, find_range_entries
from logmill.llm.files import SharedFolder, resolve_input_folder, resolve_output_folder
from logmill.llm.warc_format import (
    BLANK_LINE,
    ArchiveRange,
    encode_record,
    encode_header,
    parse_fields,
)
from logmill.operators.joins import lookup_join
from logmill.session import (
    MAX_PARTITION_BYTES_KEY,
    register_pickle_by_value,
    get_conf_bytes,
)
from logmill.storage.filesystem import FileSystem, escape_glob
from logmill.storage.scratch import materialize

register_pickle_by_value(__name__)

RANGE_BYTES = 8 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_CANDIDATES_SCHEMA = "file string, size long, start long, offsets array<long>, successors array<long>, ends array<long>"
_RECORDS_SCHEMA = (
    "file string, offset long, record_type string, record_id string, url string, captured_at string, page_id long, "
    "refers_to long, refers_to_record string, payload_bytes long, payload_digest string, payload binary"
)


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    compress: bool = True,
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> DataFrame:
    """Write one WARC record per row, and return each archive's ``file``, ``records`` and ``bytes``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes the ``response``,
    and the others become ``revisit`` records that refer to it. Duplicates are detected by digest alone, so they are
    never collected in one task. Page ids are stored in the ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID`` fields.

    Payloads may be strings (stored as UTF-8) or binary; null is treated as empty. A null URL becomes ``about:blank``,
    and spaces and control characters in URLs are percent-encoded. A page with a null id is always a response.
    Duplicate rows produce duplicate records, other columns are ignored, and empty input writes no files. The folder
    must be new or empty.
    """
    target = resolve_output_folder(pages.sparkSession, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce(F.col(payload_column).cast("binary"), F.lit(b""))
    pages = pages.select(
        F.col(id_column).cast("long"), F.col(url_column).cast("string"), payload
    )
    pages = pages.toDF("page_id", "url", "payload").withColumn(
        "digest", F.unhex(F.sha1("payload"))
    )

    digests = materialize(
        pages.select("page_id", "digest", F.length("payload").alias("size"))
    )
    digests = digests.filter(F.col("size") >= min_revisit_bytes).drop("size")
    responses = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"))
    revisits = materialize(
        lookup_join(digests, responses, ["digest"])
        .filter("page_id < refers_to")
        .distinct()
    )
    records = pages.join(revisits, ["page_id", "digest"], "left").select(
        *pages.columns, "refers_to"
    )
    schema = "file string, records long, bytes long"
    return materialize(
        map_rows(
            records, lambda rows: _write_archive(rows, target, date, compress), schema
        )
    )


def read_warc(
    spark: SparkSession, folder: str, *, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Recursively read the ``*.warc`` and ``*.warc.gz`` files in a folder, returning one row per record.

    ``payload`` is the HTTP body, or the whole block for non-HTTP records. ``payload_bytes`` and ``payload_digest``
    (Base32 SHA-1) describe the full payload, which for a revisit is the referenced payload. A missing folder produces
    an empty result. The read fails if an archive's record chain breaks before the end of the file.
    """
    fs = FileSystem(spark, folder)
    if not fs.exists():
        return spark.createDataFrame([], _RECORDS_SCHEMA)
    source = resolve_input_folder(spark, folder)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    relative_path = F.substr("path", F.lit(len(fs.qualified.rstrip("/")) + 2))
    archives = reader.load(escape_glob(fs.qualified)).select(
        relative_path.alias("file"), F.col("length").alias("size")
    )
    total_bytes, max_file_bytes = (
        value or 1 for value in archives.agg(F.sum("size"), F.max("size")).first()
    )
    num_tasks = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // get_conf_bytes(spark, MAX_PARTITION_BYTES_KEY),
    )

    starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    ranges = archives.withColumn("start", F.explode(starts)).repartition(num_tasks)
    candidates = materialize(
        map_rows(
            ranges,
            lambda rows: _find_candidates(rows, source, range_bytes),
            _CANDIDATES_SCHEMA,
        )
    )
    entries = find_range_entries(candidates, -(-max_file_bytes // range_bytes))
    verified = (
        candidates.drop("ends").join(entries, ["file", "start"]).repartition(num_tasks)
    )
    return map_rows(
        verified, lambda rows: _read_records(rows, source, range_bytes), _RECORDS_SCHEMA
    )


def _write_archive(
    rows: Iterator[tuple], target: SharedFolder, date: str, compress: bool
) -> Iterator[tuple]:
    if (first_row := next(rows, None)) is None:
        return
    name = (
        f"pages-{TaskContext.get().partitionId():08d}.warc{'.gz' if compress else ''}"
    )
    num_records = 0
    size = 0
    with target.create(name) as archive:
        for row in chain([first_row], rows):
            record = encode_record(*_build_page_record(*row, date), compress)
            archive.write(record)
            num_records, size = num_records + 1, size + len(record)
    yield name, num_records, size


def _build_page_record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: bytes,
    refers_to: int | None,
    date: str,
) -> tuple[dict, bytes]:
    def build_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url if page is None else page} {digest.hex()} {date}').urn}>"

    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": build_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": _INVALID_URI_CHARS.sub(
            lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(digest).decode()}",
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = encode_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if refers_to is None:
        return fields, http_header + payload
    reference_fields = {
        "WARC-Refers-To": build_record_id(refers_to),
        "WARC-Refers-To-Page-ID": refers_to,
    }
    return {**fields, "WARC-Profile": _REVISIT_PROFILE, **reference_fields}, http_header


def _find_candidates(
    ranges: Iterator[tuple], source: SharedFolder, range_bytes: int
) -> Iterator[tuple]:
    for name, size, start in ranges:
        with source.open(name) as file:
            candidates = list(
                ArchiveRange(file, start, start + range_bytes).candidates()
            )
        offsets, successors = np.array(candidates, np.int64).reshape(-1, 2).T.copy()
        if start == 0 and 0 not in offsets:
            raise OSError(f"{name} has no whole WARC record at byte 0")
        yield name, size, start, offsets, successors, find_chain_exits(
            offsets, successors
        )


def _read_records(
    ranges: Iterator[tuple], source: SharedFolder, range_bytes: int
) -> Iterator[tuple]:
    for name, start, size, offsets, successors, entry_offset, chain_end in ranges:
        if chain_end != size:
            raise OSError(f"{name} has no whole WARC record at byte {chain_end}")
        boundaries = np.array([offsets, successors])
        with source.open(name) as file:
            archive = ArchiveRange(file, start, start + range_bytes)
            for offset, successor in boundaries.T[
                mark_reachable(*boundaries, entry_offset)
            ].tolist():
                yield from (
                    (name, offset, *_parse_record(*record))
                    for record in archive.records(offset, successor)
                )


def _parse_record(fields: dict[str, str], block: bytes) -> tuple:
    def parse_int(text: str | None) -> int | None:
        return None if text is None else int(text)

    http_header, payload = b"", block
    if fields.get("content-type", "").startswith("application/http"):
        http_header, _, payload = block.partition(BLANK_LINE)
    if fields.get("warc-type") == "revisit":
        size = parse_int(parse_fields(http_header).get("content-length"))
        digest = fields.get("warc-payload-digest", "").rpartition(":")[2] or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    metadata = map(
        fields.get, ("warc-type", "warc-record-id", "warc-target-uri", "warc-date")
    )
    page_ids = (
        parse_int(fields.get(name))
        for name in ("warc-page-id", "warc-refers-to-page-id")
    )
    return *metadata, *page_ids, fields.get("warc-refers-to"), size, digest, payload

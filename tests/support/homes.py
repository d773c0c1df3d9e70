"""Helpers that write log homes as Parquet snapshots and restore snapshots to live folders."""

import json
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from logmill.sources.home import EVENT_LOGS, LOG_KINDS
from tests.support.files import DEFAULT_MODIFIED_AT, compress, write_file

_UTC_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")


def write_part_file(table_dir, rows, schema):
    """Append one Parquet part file to a table directory."""
    Path(table_dir).mkdir(parents=True, exist_ok=True)
    part_path = Path(table_dir, f"part-{len(list(Path(table_dir).iterdir()))}.parquet")
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        part_path,
    )


def write_file_snapshot(table_dir, files, binary=False):
    """Append ``{path: content}`` or ``{path: (content, modified_at)}`` to a snapshot with one row per file."""
    content_type = pa.binary() if binary else pa.string()
    schema = pa.schema(
        {
            "path": pa.string(),
            "content": content_type,
            "modified_at": _UTC_TIMESTAMP_TYPE,
        }
    )
    write_part_file(
        table_dir,
        [(path, *_with_modified_at(content)) for path, content in files.items()],
        schema,
    )
    return str(table_dir)


def write_log_home(root, event_logs=None, **other_logs):
    """Append files to the snapshots of a log home. An event log's content is a list of events or raw lines."""
    timestamped_logs = {
        path: _with_modified_at(content) for path, content in (event_logs or {}).items()
    }
    listing = [
        (path, modified_at, 100 * len(events))
        for path, (events, modified_at) in timestamped_logs.items()
    ]
    lines = [
        (
            path,
            line_no,
            (
                event
                if isinstance(event, str)
                else json.dumps(event, separators=(",", ":"))
            ),
        )
        for path, (events, _) in timestamped_logs.items()
        for line_no, event in enumerate(events, start=1)
    ]
    listing_schema = pa.schema(
        {
            "path": pa.string(),
            "modified_at": _UTC_TIMESTAMP_TYPE,
            "size_bytes": pa.int64(),
        }
    )
    lines_schema = pa.schema(
        {"path": pa.string(), "line_no": pa.int64(), "line": pa.string()}
    )
    write_part_file(Path(root, EVENT_LOGS.listing), listing, listing_schema)
    write_part_file(Path(root, EVENT_LOGS.snapshot), lines, lines_schema)
    for kind in LOG_KINDS:
        if kind is not EVENT_LOGS:
            write_file_snapshot(
                Path(root, kind.snapshot), other_logs.get(kind.folder, {}), kind.binary
            )
    return str(root)


def read_snapshot_rows(home, table_name):
    return pq.read_table(Path(home, table_name)).to_pylist()


def restore_event_logs(spark, home, folder):
    """Restore a log home's event logs to a live folder, compressing each file according to its extension."""
    lines_by_path = defaultdict(list)
    for row in sorted(
        read_snapshot_rows(home, EVENT_LOGS.snapshot), key=lambda row: row["line_no"]
    ):
        lines_by_path[row["path"]].append(row["line"] + "\n")
    for row in read_snapshot_rows(home, EVENT_LOGS.listing):
        text = "".join(lines_by_path[row["path"]])
        content = compress(spark, row["path"], text) if text else b""
        write_file(folder, row["path"], content, row["modified_at"])
    return str(folder)


def restore_log_home(spark, home, root):
    """Restore a log home's snapshots to live folders. Deleted files are restored as empty files."""
    restore_event_logs(spark, home, Path(root, EVENT_LOGS.folder))
    for kind in LOG_KINDS:
        for row in (
            [] if kind is EVENT_LOGS else read_snapshot_rows(home, kind.snapshot)
        ):
            write_file(
                Path(root, kind.folder),
                row["path"],
                row["content"] or b"",
                row["modified_at"],
            )
    return str(root)


def _with_modified_at(content):
    return content if isinstance(content, tuple) else (content, DEFAULT_MODIFIED_AT)

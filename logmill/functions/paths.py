"""Column expressions that derive file metadata from paths relative to the log folder."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Naming conventions used by Spark's event-log writer and common compression codecs.
CODEC_SUFFIXES = (".lz4", ".snappy", ".zstd", ".lzf", ".gz", ".bz2")
ROLLING_PREFIX = "eventlog_v2_"
SEGMENT_PREFIX = "events_"
COMPACTED_SUFFIX = ".compact"
IN_PROGRESS_SUFFIX = ".inprogress"


def has_suffix(path: Column, *suffixes: str) -> Column:
    """Check whether the path ends with any of the suffixes, each a dot plus one extension. Case-sensitive."""
    return F.substring_index(path, ".", -1).isin(
        [suffix[1:] for suffix in suffixes]
    ) & path.contains(".")


def file_name(path: Column) -> Column:
    """Return the last component of the path."""
    return F.substring_index(path, "/", -1)


def in_rolling_folder(path: Column) -> Column:
    """Check whether the file is under a top-level rolling event-log folder, at any depth."""
    return path.startswith(ROLLING_PREFIX) & path.contains("/")


def is_in_progress(path: Column) -> Column:
    """Check whether the file or any of its parent folders is still being written."""
    return F.concat(path, F.lit("/")).contains(f"{IN_PROGRESS_SUFFIX}/")


def skip_reason(path: Column) -> Column:
    """Return the reason the file is skipped, or null if it is a completed log file."""
    rooted_path = F.concat(F.lit("/"), path)
    return (
        F.when(rooted_path.contains("/.") | rooted_path.contains("/_"), "hidden")
        .when(is_in_progress(path), "in_progress")
        .when(
            in_rolling_folder(path) & ~file_name(path).startswith(SEGMENT_PREFIX),
            "not_a_segment",
        )
    )


def app_id(path: Column) -> Column:
    """Extract the application id from the first path component, stripping any rolling-log prefix.

    One codec suffix is also stripped from top-level files, but a folder named ``x.gz`` keeps its name.
    """
    folder_pattern = "[^/]*+(?=/)"
    compressed_file_pattern = rf".*(?=(?:{'|'.join(map(re.escape, CODEC_SUFFIXES))})\z)"
    return F.regexp_extract(
        path,
        f"(?s)^(?:{ROLLING_PREFIX})?({folder_pattern}|{compressed_file_pattern}|.*)",
        1,
    )


def segment_number(path: Column) -> Column:
    """Return the sequence number of a rolling log segment, or null for any other file."""
    digits = F.regexp_extract(
        file_name(path), rf"^{SEGMENT_PREFIX}([0-9]{{1,18}})(?![0-9])", 1
    )
    return F.when(in_rolling_folder(path), digits.try_cast("bigint"))

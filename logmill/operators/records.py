"""Assemble multi-line records map-side, without shuffling the surrounding text.

Each task splits its runs of consecutive lines at the records' header lines. Selected records inside a run are
already complete. Only the *fragments* at the two boundaries of each run need to be merged with their neighbours.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.operators.numbering import renumber_lines
from logmill.session import register_pickle_by_value
from logmill.storage.scratch import materialize

register_pickle_by_value(__name__)


def assemble_records(lines: DataFrame) -> DataFrame:
    """Return one row per selected header line, replacing its text with the ``lines`` from it up to the next header.

    The input is the output of :meth:`LogTable.ordered_lines` plus non-null ``is_head`` and ``is_wanted`` columns.
    """
    metadata = lines.drop("line")
    schema = f"{metadata.schema.toDDL()}, last_no BIGINT, at_edge BOOLEAN, lines ARRAY<STRING>"
    fragments = renumber_lines(
        materialize(lines.mapInArrow(_split_record_batches, schema)), last="last_no"
    )
    header_cols = [name for name in metadata.columns if name not in ("path", "is_head")]

    # Each batch of lines yields only a few boundary fragments, so this window stays small even for a huge file.
    latest_header = F.last(
        F.when(F.col("is_head"), F.struct(*header_cols)), ignorenulls=True
    )
    with_headers = fragments.filter("at_edge").withColumn(
        "head", latest_header.over(Window.partitionBy("path").orderBy("line_no"))
    )
    sorted_lines = F.flatten(
        F.sort_array(F.collect_list(F.struct("line_no", "lines")))["lines"]
    )
    merged_records = (
        with_headers.filter("head.is_wanted")
        .groupBy("path", "head")
        .agg(sorted_lines.alias("lines"))
    )
    complete_records = fragments.filter(~F.col("at_edge")).select(
        "path", *header_cols, "lines"
    )
    return complete_records.unionByName(
        merged_records.select("path", "head.*", "lines")
    ).drop("is_wanted")


def _split_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        is_head, is_wanted, line_numbers, blocks = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("is_head", "is_wanted", "line_no", "block_start")
        )
        file_ids = batch["path"].dictionary_encode().indices.to_numpy()
        breaks = (
            (np.diff(file_ids) != 0)
            | (np.diff(blocks) != 0)
            | (np.diff(line_numbers) != 1)
        )
        is_run_start = np.concatenate([[True], breaks, [True]])
        bounds = np.flatnonzero(is_run_start | np.append(is_head, True))
        starts, stops = bounds[:-1], bounds[1:]

        at_boundary = is_run_start[starts] | is_run_start[stops]
        keep_text = is_wanted[starts] | ~is_head[starts]
        offsets = np.append(0, np.cumsum((stops - starts) * keep_text)).astype(np.int32)
        text = pa.ListArray.from_arrays(
            offsets, batch["line"].filter(np.repeat(keep_text, stops - starts))
        )
        first_rows = batch.drop_columns("line").take(starts)
        extra_cols = {
            "last_no": line_numbers[stops - 1],
            "at_edge": at_boundary,
            "lines": text,
        }
        yield pa.record_batch(
            {**dict(zip(first_rows.column_names, first_rows.columns)), **extra_cols}
        ).filter(at_boundary | keep_text)

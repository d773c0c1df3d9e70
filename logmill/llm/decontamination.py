"""Detect benchmark questions and answers in a corpus using an Aho-Corasick automaton over normalised words.

Each word n-gram of length ``window`` in a benchmark item is a pattern; a shorter item is a single pattern. The
automaton makes one pass over each document within the scan task, and matches are mapped back to the original text.
"""

import math
from collections.abc import Sequence
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.llm.batches import WorkerSingleton, sizes_to_offsets, map_texts
from logmill.llm.words import TokenizedTexts, split_words
from logmill.operators.unions import union_all
from logmill.session import register_pickle_by_value
from logmill.storage.scratch import materialize

register_pickle_by_value(__name__)

WINDOW_WORDS = 10
# An automaton uses about 400 bytes of memory per byte of benchmark text, in every Python worker.
AUTOMATON_TEXT_BYTES = 1_000_000

_SPAN_FIELDS = ["first_word", "end_word", "start", "end"]
_SPANS_SCHEMA = (
    f"array<struct<{', '.join(f'{name}: bigint' for name in _SPAN_FIELDS)}>>"
)
_OVERLAP_SCHEMA = (
    f"struct<n_words: bigint, spans: {_SPANS_SCHEMA}, items: array<string>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    fields: Sequence[str] = ("text",),
    item_column: str = "item_id",
    id_column: str = "doc_id",
    text_column: str = "text",
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, ``spans`` and ``items`` for each input row.

    ``n_hit`` counts the words covered by any pattern match. ``spans`` are the maximal runs of matched words, given
    as word indices and as code point offsets into the original text, both zero-based and end-exclusive. ``items``
    are the ids of the matched benchmark items, as sorted strings. Patterns are generated separately for each of an
    item's ``fields``, such as question and answer.

    Null or empty texts and fields have no words. Rows that share an item id are treated as one item; an item with
    a null id still matches but is not listed. Duplicate documents each get a row, other columns are ignored, and
    an empty benchmark matches nothing.

    The benchmark's size is checked before it is broadcast. If it exceeds ``automaton_text_bytes``, it is split
    across several automata that each scan the corpus. The result is the same.
    """
    texts = docs.select(
        F.col(id_column).alias("doc_id"), F.col(text_column).alias("text")
    )
    shards = _split_benchmark(benchmark, fields, item_column, automaton_text_bytes)
    overlaps, *other_scans = (
        texts.select(
            "doc_id",
            F.xxhash64("text").alias("version"),
            _find_overlaps(F.col("text"), shard, window).alias("found"),
        ).select("doc_id", "version", "found.*")
        for shard in shards
    )
    if other_scans:
        overlaps = _merge_overlaps(
            overlaps,
            [materialize(scan.filter(F.size("spans") > 0)) for scan in other_scans],
        )
    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end_word - span.first_word,
    )
    return overlaps.select("doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    fields: Sequence[str] = ("text",),
    item_column: str = "item_id",
    text_column: str = "text",
    automaton_text_bytes: int = AUTOMATON_TEXT_BYTES,
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds a match. Keeps all columns and does not shuffle the corpus."""
    for index, shard in enumerate(
        _split_benchmark(benchmark, fields, item_column, automaton_text_bytes)
    ):
        # Materialize between scans so that a worker does not hold several automata at once.
        docs = materialize(docs) if index else docs
        docs = docs.filter(
            F.size(_find_overlaps(F.col(text_column), shard, window).spans) == 0
        )
    return docs


def _split_benchmark(
    benchmark: DataFrame, fields: Sequence[str], item_column: str, shard_bytes: int
) -> list[DataFrame]:
    texts = F.array(*(F.col(field).cast("string") for field in fields))
    items = benchmark.select(
        F.col(item_column).cast("string").alias("item"), F.explode(texts).alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(F.octet_length("text"))).first()[0] or 1) / shard_bytes
    )
    shard_id = F.pmod(F.xxhash64("item", "text"), F.lit(num_shards))
    return [
        items.filter((F.col("text") != "") & (shard_id == index))
        for index in range(num_shards)
    ]


def _find_overlaps(text: Column, items: DataFrame, window: int) -> Column:
    if window < 1:
        raise ValueError("A window has at least one word")
    matcher = WorkerSingleton(
        items.sparkSession,
        _BenchmarkMatcher,
        [tuple(item) for item in items.collect()],
        window,
    )
    return map_texts(text, lambda texts: matcher.get().overlaps(texts), _OVERLAP_SCHEMA)


def _merge_overlaps(first_scan: DataFrame, other_scans: list[DataFrame]) -> DataFrame:
    """Merge the other scans' matches into the first scan's rows, joining on document id and text hash."""

    def merge_span(acc: Column, span: Column) -> Column:
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end_word", F.greatest(last.end_word, span.end_word))
        extended = extended.withField("end", F.greatest(last.end, span.end))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(span.first_word <= last.end_word, merged).otherwise(
            F.array_append(acc, span)
        )

    def sorted_union(name: str) -> Column:
        return F.array_sort(F.coalesce(F.array_union(name, f"more_{name}"), name))

    other_overlaps = (
        union_all(other_scans)
        .groupBy(
            F.col("doc_id").alias("more_id"), F.col("version").alias("more_version")
        )
        .agg(
            *(
                F.flatten(F.collect_set(name)).alias(f"more_{name}")
                for name in ("spans", "items")
            )
        )
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("more_id")) & (
        F.col("version") == F.col("more_version")
    )
    spans = F.aggregate(
        sorted_union("spans"), F.array().cast(_SPANS_SCHEMA), merge_span
    )
    return first_scan.join(other_overlaps, join_condition, "left").withColumns(
        {"spans": spans, "items": sorted_union("items")}
    )


class _BenchmarkMatcher:
    """Byte-level Aho-Corasick matcher. Patterns are padded with spaces to prevent partial-word matches."""

    def __init__(self, items: list[tuple[str | None, str]], window: int):
        ids_by_pattern: dict[bytes, set] = {}
        for item_id, text in items:
            if words := split_words(text):
                for start in range(max(len(words) - window, 0) + 1):
                    ids_by_pattern.setdefault(
                        b" ".join(words[start : start + window]), set()
                    ).add(item_id)
        self._items = [tuple(ids - {None}) for ids in ids_by_pattern.values()]
        self._lengths = np.array(
            [pattern.count(b" ") + 1 for pattern in ids_by_pattern], np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(f" {pattern.decode('latin-1')} ", pattern_id)
        self._automaton.make_automaton()

    def overlaps(self, texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        starts, ends, pattern_ids = self._occurrences(words)
        items = [set() for _ in range(len(texts))]
        for text_index, pattern_id in set(
            zip(words.text_of(starts).tolist(), pattern_ids.tolist())
        ):
            items[text_index].update(self._items[pattern_id])
        columns = [
            words.counts,
            _merge_spans(words, starts, ends),
            pa.array(map(sorted, items), pa.list_(pa.string())),
        ]
        return pa.StructArray.from_arrays(columns, ["n_words", "spans", "items"])

    def _occurrences(
        self, words: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start word index, exclusive end word index and pattern id of each match."""
        matches = (
            self._automaton.iter(" " + words.joined().decode("latin-1"))
            if self._items
            else ()
        )
        end_offsets, pattern_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        ends = sizes_to_offsets(words.ends - words.starts + 1).searchsorted(end_offsets)
        starts = ends - self._lengths[pattern_ids]
        in_same_text = words.text_of(starts) == words.text_of(ends - 1)
        return starts[in_same_text], ends[in_same_text], pattern_ids[in_same_text]


def _merge_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Merge overlapping or adjacent matches within each text and return one list of spans per text."""
    starts, ends = np.sort(starts), np.sort(ends)
    text_indices = words.text_of(starts)
    is_span_start = np.ones(len(starts), bool)
    is_span_start[1:] = (starts[1:] > ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_span_start]
    ends = ends[np.roll(is_span_start, -1)]
    text_indices = text_indices[is_span_start]
    offsets = words.characters_before(
        np.stack([words.starts[starts], words.ends[ends - 1]]), text_indices
    )
    spans = pa.StructArray.from_arrays(
        [*(np.stack([starts, ends]) - words.bounds[text_indices]), *offsets],
        _SPAN_FIELDS,
    )
    return pa.ListArray.from_arrays(
        text_indices.searchsorted(np.arange(len(words.bounds))).astype(np.int32), spans
    )

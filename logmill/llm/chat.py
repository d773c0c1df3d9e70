"""Reconstruct conversations from a chat service's event log and render them with a loss mask.

Each event has ``conv_id``, ``seq`` (its sequence number within the conversation), ``turn`` (the position of the
message it applies to), ``kind``, ``role`` and ``text``:

- ``message`` starts the turn's message, setting its role and any initial text;
- ``delta`` appends streamed text to it;
- ``edit`` replaces its text, and ``regenerate`` restarts it. Both rewind the conversation by discarding all later
  turns, since those responded to the superseded version.

Events are partitioned by conversation, sorted by sequence number and replayed. Very long conversations are split into
segments of turns that are replayed in parallel. A segment depends on earlier ones only for their most recent rewind.
"""

from collections.abc import Collection, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logmill.llm.batches import map_rows
from logmill.llm.chat_template import BOS_TOKEN, render_turn
from logmill.session import register_pickle_by_value

register_pickle_by_value(__name__)

SEGMENT_TURNS = 256
REWIND_KINDS = ("edit", "regenerate")
EVENT_KINDS = ("message", "delta", *REWIND_KINDS)


def format_chats(
    events: DataFrame,
    *,
    loss_roles: Collection[str] = ("assistant",),
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """Return the final state of each conversation: ``conv_id``, ``n_turns``, ``text`` and ``loss_spans``.

    Each row covers up to ``segment_turns`` turns, so most conversations fit in one. Longer ones produce ``n_segments``
    rows with a zero-based ``segment`` index, whose texts concatenate in that order. Loss spans are zero-based,
    end-exclusive code point ranges in the row's text, and cover exactly the messages from ``loss_roles``.

    Duplicate events are applied once. Ties on ``seq`` are broken by turn, kind (in ``EVENT_KINDS`` order), role and
    text; a null ``seq`` sorts first. Events with a null turn or an unknown kind are ignored. Null text is treated as
    empty, as is the role of a message whose events never set one. Events with a null id form one conversation.
    Extra columns are ignored, and empty input produces an empty result.
    """
    turn = F.col("turn").cast("long")
    events = events.filter(F.col("kind").isin(*EVENT_KINDS) & turn.isNotNull()).select(
        "conv_id",
        F.floor(turn / segment_turns).alias("segment"),
        F.col("seq").cast("long"),
        turn,
        (F.array_position(F.lit(list(EVENT_KINDS)), F.col("kind")) - 1).alias("kind"),
        F.col("role").cast("string"),
        F.col("text").cast("string"),
    )
    rewind = F.when(
        F.col("kind") >= EVENT_KINDS.index(REWIND_KINDS[0]), F.struct("seq", "turn")
    )
    segments = events.groupBy("conv_id", "segment").agg(F.max(rewind).alias("rewind"))
    all_events = events.unionByName(
        _build_context_events(segments), allowMissingColumns=True
    )
    sorted_events = all_events.repartition("conv_id", "segment").sortWithinPartitions(
        *all_events.columns
    )
    schema_ddl = (
        f"conv_id {events.schema['conv_id'].dataType.simpleString()}, segment long, n_segments long, n_turns long, "
        "text string, loss_spans array<struct<start: long, end: long>>"
    )
    return map_rows(
        sorted_events,
        lambda rows: _format_segments(rows, frozenset(loss_roles)),
        schema_ddl,
    )


def _build_context_events(segments: DataFrame) -> DataFrame:
    """Build a synthetic event with a null kind for each segment of a multi-segment conversation.

    The event takes its ``seq`` and ``turn`` from the latest rewind in any earlier segment.
    """
    window = Window.partitionBy("conv_id").orderBy("segment")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    context_columns = {
        "rewind": F.max("rewind").over(preceding_window),
        "number": F.count("*").over(preceding_window),
        "total": F.count("*").over(full_window),
    }
    return (
        segments.withColumns(context_columns)
        .filter("total > 1")
        .select("conv_id", "segment", "rewind.*", "number", "total")
    )


def _format_segments(
    rows: Iterator[tuple], loss_roles: Collection[str]
) -> Iterator[tuple]:
    distinct_rows = (row for row, _ in groupby(rows))
    for (conv_id, _), events in groupby(distinct_rows, itemgetter(0, 1)):
        messages, (segment_index, num_segments) = _replay_events(events)
        parts = ["" if segment_index else BOS_TOKEN]
        spans = []
        offset = len(parts[0])
        for role, text in messages:
            opening, body, closing = render_turn(role, text)
            if role in loss_roles:
                spans.append((offset + len(opening), offset + len(opening) + len(body)))
            parts += [opening, body, closing]
            offset += len(opening) + len(body) + len(closing)
        yield conv_id, segment_index, num_segments, len(messages), "".join(parts), spans


def _replay_events(
    events: Iterable[tuple],
) -> tuple[list[tuple[str, str]], tuple[int, int]]:
    """Replay a segment's events and return its final ``(role, text)`` pairs and ``(segment_index, num_segments)``."""
    messages: dict[int, tuple[str, list[str]]] = {}
    position = 0, 1
    for *_, turn, kind, role, text, segment_index, num_segments in events:
        if kind is None:
            messages, position = {}, (segment_index, num_segments)
            continue
        if EVENT_KINDS[kind] in REWIND_KINDS:
            messages = {
                message_turn: message
                for message_turn, message in messages.items()
                if message_turn <= turn
            }
        current_role, parts = messages.get(turn, ("", []))
        parts = parts if EVENT_KINDS[kind] == "delta" else []
        parts.append(text or "")
        messages[turn] = current_role if role is None else role, parts
    return [
        (role, "".join(parts)) for _, (role, parts) in sorted(messages.items())
    ], position

"""Spark listener event builders for tests. All names, hosts and messages are synthetic."""

from logmill.sources.events import FIELDS, TASK_END


def make_event(kind, **fields):
    """Build an event by mapping flat fields to their nested paths in Spark's event JSON."""
    record = {}
    for name, value in {"event": kind, **fields}.items():
        _, *parents, leaf = FIELDS[name]
        node = record
        for parent in parents:
            node = node.setdefault(parent, {})
        node[leaf] = value
    return record


def task(task_id, **fields):
    return make_event(
        TASK_END,
        **{
            "task_id": task_id,
            "launch_ms": 0,
            "stage_id": 0,
            "reason": "Success",
            **fields,
        }
    )

"""Sample input logs and hand-computed expected rows for each job. All logs are synthetic."""

from dataclasses import dataclass, field

HOUR = 3_600_000
# Default (day, hour) partition for files without an explicit time.
NOON_PARTITION = ("2025-01-02", "12")


@dataclass(frozen=True)
class Example:
    """A job test case: input ``events`` logs, other input ``folders``, job ``arguments`` and the expected ``rows``."""

    events: dict
    rows: list
    arguments: dict = field(default_factory=dict)
    folders: dict = field(default_factory=dict)

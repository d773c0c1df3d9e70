"""Defines which files in a log directory a read may access."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logmill.functions.paths import CODEC_SUFFIXES, ROLLING_PREFIX
from logmill.storage.filesystem import escape_glob

PARTITION_COLUMNS = ("dt", "hour", "app_id")

# Maximum number of files to select by explicit path.
NAMED_FILES = 1_000

Values = str | Sequence[str] | None


@dataclass(frozen=True, eq=False)
class Scope:
    """A selection of log files. A file must match every filter that is set; other files are never opened.

    A regular filter on the partition columns also prunes files. A scope goes further: with ``app_id``,
    ``app_prefix``, ``app_where`` or ``path``, the directories of other applications are not even listed.

    Attributes:
        dt: One or more dates, as ``yyyy-MM-dd``.
        hour: One or more hours of the day, as ``HH``.
        app_id: One or more application IDs, matched literally rather than as patterns.
        app_prefix: A literal application ID prefix.
        path: One or more file paths, relative to the log directory.
        where: A predicate on ``dt``, ``hour``, ``app_id``, ``path``, ``size_bytes`` and ``modified_at``,
            as a Column or SQL expression.
        app_where: Like ``where``, but on ``app_id`` only, for example a range.
    """

    dt: Values = None
    hour: Values = None
    app_id: Values = None
    app_prefix: str | None = None
    path: Values = None
    where: Column | str | None = None
    app_where: Column | str | None = None

    @classmethod
    def of_spec(
        cls, spec: Mapping[str, str | None] | Iterable[tuple[str, str | None]]
    ) -> Scope:
        """Build a scope from a partial partition spec. Names are case-insensitive; a null value matches nothing."""
        partition_values: dict[str, list[str]] = {}
        for name, value in spec.items() if isinstance(spec, Mapping) else spec:
            if name is None or name.lower() not in PARTITION_COLUMNS:
                raise ValueError(
                    f"Unknown partition field {name!r}; use {', '.join(PARTITION_COLUMNS)}"
                )
            if name.lower() in partition_values:
                raise ValueError(f"Partition field {name!r} is given more than once")
            partition_values[name.lower()] = [] if value is None else [value]
        return cls(**partition_values)

    @classmethod
    def around(cls, files: DataFrame) -> Scope:
        """Build a bounded-size scope covering the files by date and path, or by date and time range if too many."""
        if (
            len(rows := files.select("path", "dt").limit(NAMED_FILES + 1).collect())
            <= NAMED_FILES
        ):
            return cls(
                path=[row.path for row in rows], dt=sorted({row.dt for row in rows})
            )
        modified_us = F.unix_micros("modified_at")
        days, min_us, max_us = files.agg(
            F.collect_set("dt"), F.min(modified_us), F.max(modified_us)
        ).first()
        return cls(dt=days, where=modified_us.between(min_us, max_us))

    @property
    def is_everything(self) -> bool:
        """Whether no filters are set."""
        return all(value is None for value in vars(self).values())

    @property
    def depends_on_listing(self) -> bool:
        """Whether matching a file may require listing metadata beyond its path."""
        return any(value is not None for value in (self.dt, self.hour, self.where))

    @property
    def days(self) -> list[str] | None:
        """The ``dt`` values as a list, or ``None`` if unset."""
        return _as_list(self.dt)

    def narrowed(self, condition: Column) -> Scope:
        """Return a copy of this scope restricted to files that also match the condition."""
        return replace(
            self,
            where=(
                condition if self.where is None else _as_column(self.where) & condition
            ),
        )

    def applications(self) -> Scope:
        """Return a scope with only the application filters, for reading related logs whose timestamps may differ."""
        return Scope(
            app_id=self.app_id, app_prefix=self.app_prefix, app_where=self.app_where
        )

    def condition(self) -> Column:
        """Combine all filters into a single predicate on the file metadata columns."""
        partition_values = {"dt": self.days, "hour": _as_list(self.hour)}
        predicates = [
            F.col(name).isin(values)
            for name, values in partition_values.items()
            if values is not None
        ]
        if self.where is not None:
            predicates.append(_as_column(self.where))
        return reduce(
            and_, predicates, self.app_condition() & self.includes_path(F.col("path"))
        )

    def app_condition(self) -> Column:
        """Return the predicate for the filters that depend only on ``app_id``."""
        predicate = (
            F.lit(True)
            if self.app_id is None
            else F.col("app_id").isin(_as_list(self.app_id))
        )
        if self.app_prefix:
            predicate &= F.col("app_id").startswith(self.app_prefix)
        return (
            predicate
            if self.app_where is None
            else predicate & _as_column(self.app_where)
        )

    def includes_path(self, path: Column) -> Column:
        """Return the predicate for the ``path`` filter."""
        return F.lit(True) if self.path is None else path.isin(_as_list(self.path))

    def entry_stems(self) -> list[str] | None:
        """Return the name prefixes of the selected applications' top-level entries, or ``None`` if unrestricted."""
        names = (
            _as_list(self.app_id)
            if self.app_id is not None
            else _as_list(self.app_prefix or None)
        )
        return (
            None
            if names is None
            else sorted(
                {prefix + name for name in names for prefix in ("", ROLLING_PREFIX)}
            )
        )

    def entry_glob(self) -> str | None:
        """Return a glob for the top-level entries that may contain selected files, or ``None`` if unrestricted."""
        if self.path is not None:
            return _glob_alternation(
                sorted(
                    {
                        escape_glob(path.partition("/")[0])
                        for path in _as_list(self.path)
                    }
                )
            )
        prefixes = self.entry_stems()
        if prefixes is None:
            return None
        suffixes = ("*",) if self.app_id is None else ("", *CODEC_SUFFIXES)
        return _glob_alternation(
            escape_glob(prefix) for prefix in prefixes if "/" not in prefix
        ) + _glob_alternation(suffixes)


ALL_FILES = Scope()


def _as_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


def _glob_alternation(patterns: Iterable[str]) -> str:
    return "{" + ",".join(patterns) + "}"


def _as_list(values: Values) -> list[str] | None:
    if values is None:
        return None
    return [values] if isinstance(values, str) else list(values)

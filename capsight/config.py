"""Run parameters shared by every profile."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

# Databases that hold the server's own metadata rather than user data.
SYSTEM_DATABASES = ("system", "information_schema", "INFORMATION_SCHEMA")

# Group name given to every account other than the one interactive account.
NON_HUMAN = "__NON_HUMAN__"

# Name of the per-group total row of the range distribution.
ALL_TABLES = "__ALL__"

_MICROS = 1_000_000


def _us(d: timedelta) -> int:
    return (d.days * 86_400 + d.seconds) * _MICROS + d.microseconds


@dataclass(frozen=True)
class ProfileConfig:
    """Parameters of one profiling run.

    ``as_of`` replaces the wall clock: every lookback ends there, inclusive,
    so a run is reproducible.  ``bucket`` sizes the query-log buckets,
    ``step`` and ``rate_window`` the metric grids, and ``staleness`` is how far
    back a sample may lie and still count as the current value.
    """

    as_of: datetime = datetime(2025, 3, 10, tzinfo=timezone.utc)
    database: str = "business"
    cluster: str = "ch_main"
    human_user: str = "bi_analyst"
    history: timedelta = timedelta(days=7)
    range_history: timedelta = timedelta(days=7)
    bucket: timedelta = timedelta(minutes=30)
    step: timedelta = timedelta(minutes=2)
    rate_window: timedelta = timedelta(minutes=2)
    staleness: timedelta = timedelta(minutes=5)
    namespace: str = "dw"
    expected_ttl: int = 180
    slow_query_limit: int = 100

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            object.__setattr__(self, "as_of", self.as_of.replace(tzinfo=timezone.utc))
        for name in ("history", "range_history", "bucket", "step", "rate_window", "staleness"):
            if getattr(self, name) <= timedelta(0):
                raise ValueError(f"{name} must be positive")

    def replace(self, **changes) -> "ProfileConfig":
        return dataclasses.replace(self, **changes)

    @property
    def as_of_us(self) -> int:
        return _us(self.as_of - datetime(1970, 1, 1, tzinfo=timezone.utc))

    @property
    def history_us(self) -> int:
        return _us(self.history)

    @property
    def range_history_us(self) -> int:
        return _us(self.range_history)

    @property
    def bucket_us(self) -> int:
        return _us(self.bucket)

    @property
    def step_us(self) -> int:
        return _us(self.step)

    @property
    def rate_window_us(self) -> int:
        return _us(self.rate_window)

    @property
    def staleness_us(self) -> int:
        return _us(self.staleness)

    @classmethod
    def from_spark(cls, spark, base: "ProfileConfig | None" = None) -> "ProfileConfig":
        """Overlay settings given as Spark conf keys ``capsight.<field>``.

        Durations are given in seconds and ``as_of`` as ISO-8601 text.
        """
        cfg = base or cls()
        changes = {}
        for f in dataclasses.fields(cls):
            raw = spark.conf.get(f"capsight.{f.name}", None)
            if raw is None:
                continue
            current = getattr(cfg, f.name)
            if isinstance(current, timedelta):
                changes[f.name] = timedelta(seconds=float(raw))
            elif isinstance(current, datetime):
                changes[f.name] = datetime.fromisoformat(raw.replace("Z", "+00:00"))
            elif isinstance(current, int):
                changes[f.name] = int(raw)
            else:
                changes[f.name] = raw
        return cfg.replace(**changes) if changes else cfg

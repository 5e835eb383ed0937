"""Run metadata: the timestamp, folder key and ID of a pipeline run."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import UTC, datetime


def as_utc(time: datetime) -> datetime:
    """Convert to naive UTC, the convention for all stored timestamps. Naive input is assumed to be UTC."""
    return time if time.tzinfo is None else time.astimezone(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Run:
    """A pipeline run. `time` is naive UTC, `key` names its folders and `id` is written to its bronze rows."""

    time: datetime
    key: str
    id: str

    @classmethod
    def at(cls, time: datetime, key_suffix: str = "") -> Run:
        """Create a run keyed by the hour, so a restart within that hour resumes the same run."""
        time = as_utc(time)
        return cls(time, f"{time:%Y%m%d%H}{key_suffix}", str(uuid.uuid4()))

    @classmethod
    def now(cls) -> Run:
        return cls.at(datetime.now(UTC))

    @classmethod
    def unique_at(cls, time: datetime, purpose: str) -> Run:
        """Create a run with a unique key, for ad hoc jobs outside the daily schedule."""
        return cls.at(time, key_suffix=f"-{purpose}-{uuid.uuid4().hex[:8]}")

    @property
    def load_date(self) -> str:
        return f"{self.time:%Y%m%d}"

"""Job parameters, checked before any job starts."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime, timezone

# Default reference instant for the batch jobs when the caller passes none.
DEFAULT_AS_OF = datetime(2026, 3, 31, 0, 0, 0, tzinfo=timezone.utc)

# Validation limits for feedback payloads.
ALLOWED_SCHEMA_VERSIONS = ("v1",)
SCORE_MIN = 1
SCORE_MAX = 5
MAX_COMMENT_LENGTH = 2000
MAX_ID_LENGTH = 255
MAX_NAME_LENGTH = 255

POLICY_MODES = ("off", "warn", "strict")


@dataclass(frozen=True)
class LinkBounds:
    """How far back and how many unlinked rows one reconcile pass considers."""

    lookback_hours: int
    max_rows: int

    def __post_init__(self) -> None:
        if self.lookback_hours < 0:
            raise ValueError("lookback_hours must be >= 0")
        if self.max_rows < 1:
            raise ValueError("max_rows must be >= 1")


# In-stream reconciliation and the wider backstop sweep.
STREAM_BOUNDS = LinkBounds(lookback_hours=168, max_rows=100_000)
SWEEP_BOUNDS = LinkBounds(lookback_hours=720, max_rows=1_000_000)


@dataclass(frozen=True)
class RateLimits:
    """Sliding-window admission limits per scope."""

    window_seconds: int = 60
    per_ip: int = 300
    per_token: int = 120
    per_user: int = 60

    def __post_init__(self) -> None:
        if self.window_seconds < 0:
            raise ValueError("window_seconds must be >= 0")
        for name in ("per_ip", "per_token", "per_user"):
            if getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")


@dataclass(frozen=True)
class PolicyConfig:
    """ID policies applied at ingest.

    Modes are ``off``, ``warn`` or ``strict`` (trimmed, case-insensitive).
    Patterns are Java regular expressions matched from the first character.
    A max age or uniqueness window of 0 turns that check off.
    """

    trace_mode: str = "warn"
    tracking_mode: str = "warn"
    trace_pattern: str | None = None
    tracking_pattern: str | None = None
    trace_max_age_seconds: int = 0
    tracking_unique_seconds: int = 0
    trace_table_configured: bool = True

    def __post_init__(self) -> None:
        for name in ("trace_mode", "tracking_mode"):
            mode = str(getattr(self, name)).strip().lower()
            if mode not in POLICY_MODES:
                raise ValueError(f"{name} must be one of {POLICY_MODES}, got {mode!r}")
            object.__setattr__(self, name, mode)
        for name in ("trace_pattern", "tracking_pattern"):
            pattern = getattr(self, name)
            if pattern is not None and pattern != "":
                re.compile(pattern)
            elif pattern == "":
                object.__setattr__(self, name, None)
        if self.trace_max_age_seconds < 0 or self.tracking_unique_seconds < 0:
            raise ValueError("ages and windows must be >= 0")

"""Track which pickup dates are stale relative to the upstream layer, to support incremental builds.

Each build bookmarks a fingerprint of the files in the layer and its sources. Any untracked write to one of those
tables automatically invalidates the bookmark, and the next build falls back to a full rebuild.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date

from farehouse.sources.warehouse import Transaction
from farehouse.tables import (
    BRONZE_TABLES,
    MARTS,
    SILVER_TABLES,
    SILVER_TRIPS,
    TOTALS_TABLES,
    Table,
)


@dataclass(frozen=True)
class FreshnessMarker:
    """Freshness bookmark for one layer. `tables` includes both the layer's tables and its source tables."""

    bookmark: str
    tables: tuple[Table, ...]

    def stale_days(self, change: Transaction) -> set[date] | None:
        """Return the dates that need rebuilding, or None if the bookmark is missing or invalid."""
        state = change.warehouse.bookmark(self.bookmark)
        return (
            set(map(date.fromisoformat, state["days"]))
            if state and state["files"] == self._files(change)
            else None
        )

    def mark_current(self, change: Transaction) -> None:
        self._note(change, set())

    @contextmanager
    def tracking(self, change: Transaction) -> Iterator[set[date]]:
        """Track writes to the layer's sources. The caller must add the affected dates to the yielded set."""
        already_stale = self.stale_days(change)
        affected_days = set()
        yield affected_days
        if already_stale is not None:
            self._note(change, already_stale | affected_days)

    def _note(self, change: Transaction, days: set[date]) -> None:
        change.bookmarks[self.bookmark] = {
            "files": self._files(change),
            "days": sorted(map(str, days)),
        }

    def _files(self, change: Transaction) -> str:
        folders = [
            list(state.folders) if state else None
            for state in map(change.state, self.tables)
        ]
        return hashlib.sha256(repr(folders).encode()).hexdigest()


SILVER_FRESHNESS = FreshnessMarker(
    "silver/built_from", (*BRONZE_TABLES, *SILVER_TABLES)
)
GOLD_FRESHNESS = FreshnessMarker(
    "gold/built_from", (SILVER_TRIPS, *TOTALS_TABLES, *MARTS)
)

"""Versioned JSON manifests that record warehouse state. The highest version is the current one."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from farehouse.sources.filesystem import Location


@dataclass(frozen=True)
class TableState:
    """A table snapshot: its schema, data folders and next ID, which exceeds every ID the table has ever contained."""

    columns: Mapping[str, str]
    folders: Sequence[str]
    next_id: int = 1


@dataclass(frozen=True)
class Manifest:
    """A versioned snapshot of the warehouse.

    Bookmarks are small values that must be committed atomically with tables, such as a stream's last batch ID.
    """

    version: int = 0
    tables: Mapping[str, TableState] = field(default_factory=dict)
    bookmarks: Mapping[str, Any] = field(default_factory=dict)


class ManifestFolder:
    """A folder of immutable manifests with consecutive versions starting at 1."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._last_seen = Manifest()

    def latest(self) -> Manifest:
        """Return the latest manifest, using exponential search to avoid an expensive listing of a large folder."""
        manifest = self._last_seen
        version, step = manifest.version, 1
        while step:
            if self._file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        if version > manifest.version:
            content = json.loads(self._file(version).read_bytes())
            tables = {
                name: TableState(**state) for name, state in content["tables"].items()
            }
            manifest = self._last_seen = Manifest(version, tables, content["bookmarks"])
        return manifest

    def add(self, manifest: Manifest) -> None:
        """Write a manifest via a temporary file to prevent partial reads. Raises if the version already exists."""
        temp_file = self._folder / f"{uuid.uuid4().hex}.draft"
        temp_file.write_bytes(json.dumps(asdict(manifest)).encode())
        temp_file.move_to(self._file(manifest.version))
        self._last_seen = manifest

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

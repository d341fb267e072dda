"""A log of numbered JSON manifests. The highest version defines the contents of a state store."""

import json
from threading import Lock
from uuid import uuid4

from ledgerloom.sources.files import Location

# Serializes writers in this process, even on filesystems where rename overwrites the target, such as a local disk.
_PUBLISH_LOCK = Lock()


class VersionLog:
    """A log of consecutive versions starting at 1, each published atomically with a single rename."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._seen: tuple[int, dict] = (0, {})

    def latest(self) -> tuple[int, dict]:
        """Return the latest version and its manifest, or ``(0, {})`` if the log is empty."""
        cached_version, manifest = self._seen
        latest_version = self._newest_from(cached_version)
        if latest_version != cached_version:
            manifest = json.loads(self._file(latest_version).read_text())
            self._seen = (latest_version, manifest)
        return latest_version, manifest

    def publish(self, version: int, manifest: dict) -> bool:
        """Publish ``manifest`` as ``version``. Returns False if another writer published that version first."""
        temp_file = self._folder / f"draft-{uuid4().hex}"
        temp_file.create_text(json.dumps(manifest, indent=1))
        with _PUBLISH_LOCK:
            published = temp_file.rename_if_free(self._file(version))
        if published:
            self._seen = (version, manifest)
        return published

    def _newest_from(self, version: int) -> int:
        """Find the latest version by exponential search, to avoid listing a directory that grows with every run."""
        step = 1
        while step:
            if self._file(version + step).exists():
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:010d}.json"

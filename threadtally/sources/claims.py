"""Lease-based partition locks for threads and applications that share a table directory.

Each writer records the partitions it needs in its own lock directory, then checks for conflicts.
If two requests overlap, at least one writer detects the conflict, releases its lock and retries.
The holder renews its lease with a heartbeat, so a killed writer's lock expires without cleanup.
"""

from __future__ import annotations

import json
import random
import threading
import time
from collections.abc import Collection, Iterator
from contextlib import contextmanager
from itertools import count

from threadtally.storage import Folder, WorkFolder

LEASE_SECONDS = 60.0

_WANTED, _ALIVE = "wanted.json", "ALIVE"


class PartitionLock:
    """An exclusive lock on the named partitions, or on all partitions if ``parts`` is None."""

    def __init__(self, claims: Folder, parts: Collection[str] | None) -> None:
        self._claims, self._parts = claims, parts
        self._folder = WorkFolder(claims.spark, claims.uri, "claim")
        self._renewed = time.monotonic()
        self._folder.write_note(
            _WANTED, json.dumps(None if parts is None else sorted(parts))
        )
        self._folder.write_note(_ALIVE)

    def is_contested(self) -> bool:
        """Return whether another writer has an unexpired lock on any of these partitions."""
        # Both timestamps come from the file system, so clock skew between writers has no effect.
        cutoff = self._folder.note_time(_ALIVE) - LEASE_SECONDS
        for other in self._claims.children():
            if (
                other.uri != self._folder.uri
                and (other.note_time(_ALIVE) or 0) > cutoff
            ):
                other_parts = json.loads(other.read_note(_WANTED) or "[]")
                if (
                    other_parts is None
                    or self._parts is None
                    or set(other_parts) & set(self._parts)
                ):
                    return True
        return False

    def confirm(self) -> None:
        """Raise ``TimeoutError`` if the lease has expired, as another writer may hold the lock."""
        if time.monotonic() - self._renewed > LEASE_SECONDS:
            raise TimeoutError(
                f"The claim {self._folder.uri} has lapsed; run the job again"
            )

    def renew_until(self, stop_event: threading.Event) -> None:
        """Renew the lease periodically until ``stop_event`` is set."""
        while not stop_event.wait(LEASE_SECONDS / 6):
            self.confirm()
            started_at = time.monotonic()
            self._folder.write_note(_ALIVE)
            self._renewed = started_at

    def withdraw(self) -> None:
        """Release the lock."""
        self._folder.remove()


@contextmanager
def claimed(claims: Folder, parts: Collection[str] | None) -> Iterator[PartitionLock]:
    """Lock the partitions for the duration of the block, retrying with backoff until acquired."""
    for attempt in count(1):
        lock = PartitionLock(claims, parts)
        if not lock.is_contested():
            break
        lock.withdraw()
        time.sleep(random.uniform(0, min(0.2 * attempt, 5.0)))

    stop_event = threading.Event()
    heartbeat_thread = threading.Thread(
        target=lock.renew_until, args=[stop_event], daemon=True
    )
    heartbeat_thread.start()
    try:
        yield lock
    finally:
        stop_event.set()
        heartbeat_thread.join()
        lock.withdraw()

"""Lease-based locking for threads and applications that write to the same partitions of a table."""

import random
import threading
import time
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError

from tallylake.sources.files import OwnedPath, SharedPath

EXPIRY_SECONDS = 120

# The partitions that a lease covers, or None for the whole table.
Scope = frozenset[str] | None

_OWN_MARKER_PREFIX = f"holder-{uuid.uuid4().hex[:12]}"
_lease_released = threading.Condition()
_active_leases: defaultdict[str, list[tuple[int, Scope]]] = defaultdict(list)


@contextmanager
def lease(folder: SharedPath, parts: Collection[str] | None = None) -> Iterator[None]:
    """Acquire an exclusive lease on ``parts`` (the whole table by default), blocking until it is available.

    The holder renews a marker file in ``folder`` as a heartbeat. A crashed application's marker expires and is
    then ignored. The lease is reentrant within a thread and is released on exit.
    """
    thread_id, scope = lease_entry = threading.get_ident(), (
        None if parts is None else frozenset(parts)
    )
    with _lease_released:
        table_leases = _active_leases[str(folder)]
        already_held = any(
            holder == thread_id and _scope_covers(held_scope, scope)
            for holder, held_scope in table_leases
        )
        _lease_released.wait_for(
            lambda: not any(
                holder != thread_id and _scopes_overlap(held_scope, scope)
                for holder, held_scope in table_leases
            )
        )
        table_leases.append(lease_entry)
    try:
        if already_held or scope == frozenset():
            yield
        else:
            with _hold_marker(folder, scope):
                yield
    finally:
        with _lease_released:
            table_leases.remove(lease_entry)
            _lease_released.notify_all()


@contextmanager
def _hold_marker(folder: SharedPath, scope: Scope) -> Iterator[None]:
    """Acquire a cross-application lock using a marker file, and renew it until exit.

    Each application writes its marker before listing the others, so in a race at least one of them
    detects the conflict and backs off.
    """
    marker = OwnedPath(folder, _OWN_MARKER_PREFIX)
    content = "\n".join(scope or ()).encode()
    while True:
        marker.write_bytes(content)
        mtimes = folder.modification_times("holder-*")
        active_markers = (
            name
            for name, mtime in mtimes.items()
            if mtimes[marker.name] - mtime <= EXPIRY_SECONDS
        )
        if not any(
            _scopes_overlap(_read_marker_scope(folder / name), scope)
            for name in active_markers
            if not name.startswith(_OWN_MARKER_PREFIX)
        ):
            break
        marker.remove()
        time.sleep(random.uniform(0.1, 1.0))
    stop_event = threading.Event()

    def renew_lease() -> None:
        while not stop_event.wait(EXPIRY_SECONDS / 8):
            marker.write_bytes(content)

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    heartbeat_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        heartbeat_thread.join()
        marker.remove()


def _read_marker_scope(marker: SharedPath) -> Scope:
    """Read a marker's scope. A marker that is empty or being concurrently written or deleted covers the whole table."""
    try:
        return frozenset(marker.read_bytes().decode().splitlines()) or None
    except Py4JJavaError:
        return None


def _scope_covers(held: Scope, requested: Scope) -> bool:
    return held is None or (requested is not None and requested <= held)


def _scopes_overlap(left: Scope, right: Scope) -> bool:
    return frozenset() not in (left, right) and (
        left is None or right is None or not left.isdisjoint(right)
    )

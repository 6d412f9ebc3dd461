"""Mutual exclusion for jobs that share a directory, within or across processes."""

import random
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skyledger.sources.locations import resolve_hadoop_path

_THREAD_LOCKS: dict[str, threading.Lock] = {}


def get_thread_lock(name: str) -> threading.Lock:
    """Return the process-wide thread lock for ``name``."""
    return _THREAD_LOCKS.setdefault(name, threading.Lock())


@contextmanager
def folder_lock(
    spark: SparkSession,
    lock_dir: str,
    lease_seconds: float = 60,
    wait_seconds: float = 600,
) -> Iterator[None]:
    """Hold an exclusive, lease-based lock backed by ``lock_dir``.

    A job creates a lease file and then lists the directory. It acquires the lock if there is no
    other active lease; otherwise it deletes its own and retries. No atomic storage operations are
    required. The holder renews its lease, so a crashed job's lock expires after ``lease_seconds``.
    """
    deadline = time.monotonic() + wait_seconds
    with get_thread_lock(lock_dir):
        while True:
            with _try_acquire_lease(spark, lock_dir, lease_seconds) as acquired:
                if acquired:
                    yield
                    return
            if time.monotonic() > deadline:
                raise TimeoutError(
                    f"Another job has held {lock_dir} for {wait_seconds} seconds"
                )
            time.sleep(random.uniform(0.05, 0.5))


@contextmanager
def _try_acquire_lease(
    spark: SparkSession, lock_dir: str, lease_seconds: float
) -> Iterator[bool]:
    fs, lease_path = resolve_hadoop_path(spark, f"{lock_dir}/{uuid.uuid4().hex}")
    released = threading.Event()

    def renew_lease() -> None:
        while not released.wait(lease_seconds / 4):
            fs.create(lease_path).close()

    heartbeat_thread = threading.Thread(target=renew_lease, daemon=True)
    fs.create(lease_path).close()
    heartbeat_thread.start()
    try:
        # Measure lease age with the storage system's clock to avoid clock skew between jobs.
        expiry_cutoff_ms = (
            fs.getFileStatus(lease_path).getModificationTime() - 1000 * lease_seconds
        )
        leases = fs.listStatus(lease_path.getParent())
        yield sum(
            lease.getModificationTime() > expiry_cutoff_ms for lease in leases
        ) == 1
    finally:
        released.set()
        heartbeat_thread.join()
        fs.delete(lease_path, False)

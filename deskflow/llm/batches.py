"""Going through a task's Arrow batches with little memory."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Batch = TypeVar("Batch")

_ROWS_AT_ONCE = 500


def give_back_memory() -> None:
    """Return freed memory to the system.

    A Python worker outlives its tasks. What it keeps for later counts beside
    the executor's own memory, also while stages without Python run.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def lean(batches: Iterable[Batch]) -> Iterator[Batch]:
    """The batches as they come; what each took is given back after it."""
    for batch in batches:
        yield batch
        del batch
        give_back_memory()


def small_parts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of all batches, a few hundred at a time."""
    for batch in lean(batches):
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(at, _ROWS_AT_ONCE)
        del batch
    give_back_memory()

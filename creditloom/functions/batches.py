"""Helpers for grouping Arrow batches within a task."""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sized

from pyspark import cloudpickle

# Pickle by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def group_batches(batches: Iterable[Sized], min_rows: int) -> Iterator[list]:
    """Yield lists of consecutive batches as soon as they reach ``min_rows``, then any remainder."""
    buffer, n_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        n_rows += len(batch)
        if n_rows >= min_rows:
            yield buffer
            buffer, n_rows = [], 0
    if n_rows:
        yield buffer

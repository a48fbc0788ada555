"""Spark session setup and helpers for running independent Spark jobs concurrently."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# The JVM does not JIT-compile methods above this size, so Spark should generate smaller ones.
_METHOD_LIMIT = "spark.sql.codegen.hugeMethodLimit"
_LONGEST_METHOD = "8000"

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    _METHOD_LIMIT: _LONGEST_METHOD,
    # Hyperparameter searches reuse a few hundred plans; by default most would be recompiled.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the call site of every column operation doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_method_limit_refcounts: Counter[SparkSession] = Counter()
_method_limit_lock = threading.Lock()


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with this library's defaults. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("creditloom")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def short_methods(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the size of Spark's generated methods so the JVM can JIT-compile them.

    Without the limit, the code that scores twenty features runs interpreted. A limit already set
    on the session is left unchanged. Otherwise the setting is reference-counted, since contexts
    may overlap across threads, and is unset when the session's last context exits.
    """
    with _method_limit_lock:
        manages_limit = (
            spark in _method_limit_refcounts
            or spark.conf.get(_METHOD_LIMIT, None) is None
        )
        if manages_limit:
            spark.conf.set(_METHOD_LIMIT, _LONGEST_METHOD)
            _method_limit_refcounts[spark] += 1
    try:
        yield
    finally:
        if manages_limit:
            with _method_limit_lock:
                _method_limit_refcounts[spark] -= 1
                if not _method_limit_refcounts[spark]:
                    del _method_limit_refcounts[spark]
                    spark.conf.unset(_METHOD_LIMIT)


def run_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Call ``func`` on each item in a thread pool, so the Spark jobs run concurrently.

    Results are returned in input order. The threads inherit the caller's job group and tags.
    On failure, calls that have not started are cancelled and the exception is propagated.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(func), item
            )
            for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def run_steps_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently, and return their results in order."""
    return run_concurrently(spark, lambda step: step(), steps)

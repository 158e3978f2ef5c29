"""Spark session setup for the CLI, and the codegen method size limit that wide tables need in any session."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Clean up checkpoints of intermediate tables once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every expression dominates planning time for wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The feature table alone generates more classes than fit in the default 100-entry cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Use RocksDB because streaming state has one row per loan, too much to keep on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"

# The JVM never JIT-compiles a method with more bytecode than this, however often it runs.
MAX_COMPILED_BYTES = 8000

_limit_lock = threading.Lock()
_limit_ref_counts: Counter[SparkSession] = Counter()


def build_session(
    app_name: str = "riskloom", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resource configuration come from ``spark-submit`` or ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


@contextmanager
def compilable_code(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Spark's generated methods to a size that the JVM can JIT-compile.

    Otherwise, whole-stage codegen fuses all feature expressions into one method, which runs interpreted and several
    times slower. Contexts are reference-counted and may overlap; the limit is unset when the last one exits.
    A limit already set by the caller is left unchanged.
    """
    with _limit_lock:
        if (
            owns_limit := spark in _limit_ref_counts
            or spark.conf.get(METHOD_LIMIT_SETTING, None) is None
        ):
            spark.conf.set(METHOD_LIMIT_SETTING, MAX_COMPILED_BYTES)
            _limit_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_limit:
            with _limit_lock:
                _limit_ref_counts[spark] -= 1
                if not _limit_ref_counts[spark]:
                    del _limit_ref_counts[spark]
                    spark.conf.unset(METHOD_LIMIT_SETTING)

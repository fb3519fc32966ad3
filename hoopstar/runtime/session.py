"""SparkSession setup for the CLI and tests. The library itself works with any session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One job generates more classes than the default cache holds, and streams reuse them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With isolation on, each stream and task recompiles generated classes in its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
}

_METHOD_LIMIT_SETTING = "spark.sql.codegen.hugeMethodLimit"
_MAX_JIT_METHOD_BYTES = 8000
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value set by spark-submit."""
    builder = SparkSession.builder.appName("hoopstar").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure_codegen_method_limit(spark)
    return spark


def configure_codegen_method_limit(spark: SparkSession) -> None:
    """Limit generated methods to a size that the JVM can JIT-compile.

    Cleaning a wide table otherwise generates an oversized method that runs interpreted and uses
    three times the CPU. Results are unaffected, and an existing session limit is preserved.
    """
    if spark.conf.get(_METHOD_LIMIT_SETTING, None) is None:
        spark.conf.set(_METHOD_LIMIT_SETTING, _MAX_JIT_METHOD_BYTES)


@contextmanager
def cleaning_wide_rows(spark: SparkSession) -> Iterator[None]:
    """Apply :func:`configure_codegen_method_limit`, restoring the setting on context exit."""
    was_unset = spark.conf.get(_METHOD_LIMIT_SETTING, None) is None
    configure_codegen_method_limit(spark)
    try:
        yield
    finally:
        if was_unset:
            spark.conf.unset(_METHOD_LIMIT_SETTING)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup as soon as each action completes.

    By default, shuffle files stay on executor disks until a later garbage collection. A pipeline
    that materializes each step's result never reads them again.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)

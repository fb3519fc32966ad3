"""Registry of query functions by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from hoopstar.queries import (
    analysis,
    cleaning,
    files,
    models,
    profiles,
    quality,
    runs,
    star,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        runs,
        files,
        cleaning,
        quality,
        star,
        profiles,
        analysis,
        models,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}

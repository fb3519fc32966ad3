"""Looking into physical plans."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import DataFrame, DataFrameWriter


def get_physical_plan(df: DataFrame) -> str:
    """The physical plan as ``explain("formatted")`` would print it."""
    explain = df.sparkSession._jvm.PythonSQLUtils.explainString
    return explain(df._jdf.queryExecution(), "formatted")


def get_scanned_columns(df: DataFrame) -> list[set[str]]:
    """The columns that each file scan in the plan reads."""
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_physical_plan(df))
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def assert_scalable(df: DataFrame) -> None:
    """Assert that a plan has no join of all with all, and no row-by-row Python."""
    found = re.findall(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython",
        get_physical_plan(df),
    )
    assert not found, found


@contextmanager
def before_every_write(inspect: Callable[[DataFrame], object]) -> Iterator[None]:
    """Show ``inspect`` each plan that is about to be stored; its result would be a mere scan."""
    make_writer = DataFrameWriter.__init__

    def inspecting(writer: DataFrameWriter, df: DataFrame) -> None:
        inspect(df)
        make_writer(writer, df)

    with mock.patch.object(DataFrameWriter, "__init__", inspecting):
        yield

import re

import pyarrow.parquet as pq
import pytest
from pyspark import cloudpickle

from hoopstar.llm.queries import load_default_vocabulary


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Fail if a task uses hoopstar code outside ``llm``, the only package shipped to executors."""

    def check_dependency(pickler: cloudpickle.Pickler, obj: object) -> None:
        module_name = getattr(obj, "__module__", None) if callable(obj) else None
        assert not re.match(
            r"hoopstar\.(?!llm)", module_name or ""
        ), f"a task needs {obj}"

    monkeypatch.setattr(
        cloudpickle.Pickler, "persistent_id", check_dependency, raising=False
    )


@pytest.fixture(scope="session")
def documents(table):
    """Build a documents DataFrame from texts, with sequential IDs starting at 0."""
    return lambda *texts: table("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def stored(medium_dir):
    """Read selected columns of a table in the medium dataset as a list of tuples."""

    def read_rows(table_name: str, *columns: str) -> list[tuple]:
        rows = pq.read_table(
            f"{medium_dir}/{table_name}.parquet", columns=[*columns]
        ).to_pylist()
        return [tuple(row.values()) for row in rows]

    return read_rows


@pytest.fixture(scope="session")
def vocabulary():
    return load_default_vocabulary()

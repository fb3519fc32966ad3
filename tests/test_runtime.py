from pathlib import Path
from types import SimpleNamespace

import pytest

from hoopstar.runtime.scratch import (
    IterationCheckpointer,
    create_scratch_folder,
    staged,
)
from hoopstar.runtime.session import (
    cleaning_wide_rows,
    configure_codegen_method_limit,
    releasing_shuffles,
)
from hoopstar.runtime.threads import map_concurrently, run_concurrently


def test_staged_files_are_deleted_on_context_exit(table):
    with staged(table("k int", (1,))) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.parent.exists()


def test_checkpointer_keeps_only_latest_checkpoint(table):
    checkpointer = IterationCheckpointer()
    df = table("k int", (1,))
    paths = []
    for _ in range(3):
        df = checkpointer.store(df.selectExpr("k + 1 AS k"))
        paths.append(Path(df.inputFiles()[0].removeprefix("file://")))
    assert (df.first().k, [path.exists() for path in paths]) == (
        4,
        [False, False, True],
    )


def test_releasing_shuffles_restores_config_on_error(spark):
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with pytest.raises(ZeroDivisionError), releasing_shuffles(spark):
        assert spark.conf.get(config_key) == "true"
        raise ZeroDivisionError
    assert spark.conf.get(config_key) == "false"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


def test_explicit_codegen_method_limit_is_preserved(spark, settings):
    settings({"spark.sql.codegen.hugeMethodLimit": 20_000})
    configure_codegen_method_limit(spark)
    assert spark.conf.get("spark.sql.codegen.hugeMethodLimit") == "20000"


def test_codegen_method_limit_is_restored_on_outermost_context_exit(spark):
    session = spark.newSession()
    config_key = "spark.sql.codegen.hugeMethodLimit"
    session.conf.unset(config_key)
    with cleaning_wide_rows(session):
        with cleaning_wide_rows(session):
            pass
        assert session.conf.get(config_key) == "8000"
    assert session.conf.get(config_key, None) is None


def test_concurrent_actions_preserve_order_and_finish_before_raising(spark):
    assert map_concurrently(spark, "ab", str.upper) == {"a": "A", "b": "B"}
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(3).count())
        )
    assert completed == [3]

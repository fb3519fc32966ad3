"""Materialize intermediate results so they are computed once and survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from hoopstar.runtime import folders


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new folder below ``spark.checkpoint.dir`` that lasts as long as the application."""
    return folders.TemporaryFolder(spark, _get_checkpoint_root(spark), prefix).path


def is_local(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, running tasks in the driver JVM."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_dir_uri = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(folders.TemporaryFolder(spark, temp_dir_uri, "hoopstar").path)
    return sc.getCheckpointDir()


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` to shared scratch space and read it back.

    This truncates the lineage like a checkpoint. Using Parquet also enables pruning in
    downstream steps and gives the planner accurate size statistics for choosing a join strategy.
    """
    return _write_and_read(
        df, create_scratch_folder(df.sparkSession, "stage"), partition_by
    )


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``df`` as in :func:`materialize`, deleting the files on context exit."""
    spark = df.sparkSession
    with folders.TemporaryFolder(spark, _get_checkpoint_root(spark), "stage") as folder:
        yield _write_and_read(df, folder)


class IterationCheckpointer:
    """Checkpoint the results of a loop, retaining only the latest iteration."""

    def __init__(self) -> None:
        self._held = ExitStack()

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous checkpoint, which ``df`` may depend on."""
        spark = df.sparkSession
        folder = folders.TemporaryFolder(spark, _get_checkpoint_root(spark), "stage")
        checkpointed_df = _write_and_read(df, folder.path)
        self._held.close()
        self._held.callback(folder.remove)
        return checkpointed_df


def _write_and_read(
    df: DataFrame, folder: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    path = folders.join(folder, "rows")
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(folders.escape_glob(path))

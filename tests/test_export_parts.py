"""Each export part file is read by a single task, so its size must not grow with the table."""

from pathlib import Path

import pytest

from hoopstar.sources import exports


@pytest.mark.parametrize(
    ("single_part", "lengths"), [(False, [50_000, 100_000, 100_000]), (True, [250_000])]
)
def test_splits_large_export_into_self_contained_part_files(
    spark, tmp_path, single_part, lengths
):
    df = spark.range(250_000, numPartitions=1)
    path = exports.export_csv(df, str(tmp_path), "game", single_part=single_part)
    parts = [part.read_bytes() for part in Path(path).glob("part*")]
    assert sorted(part.count(b"\n") - 1 for part in parts) == lengths
    assert all(part.startswith(b"\xef\xbb\xbfid\n") for part in parts)
    agg_exprs = ["count(*)", "count(DISTINCT id)", "sum(id)"]
    loaded = exports.load_export(spark, path)
    assert loaded.selectExpr(*agg_exprs).first() == df.selectExpr(*agg_exprs).first()

from pathlib import Path

import pytest

from hoopstar.operators.keys import KeyViolation
from hoopstar.sources import store as store_module
from hoopstar.sources.store import TableStore
from tests.support.compare import assert_rows

KEY_VALUE_SCHEMA = "k int, v string"


@pytest.fixture
def store(spark, table, tmp_path):
    table_store = TableStore(spark, str(tmp_path / "store [1]"))
    with table_store.transaction("first") as tx:
        tx.replace("t", table(KEY_VALUE_SCHEMA, (1, "a"), (2, "b")))
    return table_store


def reopen_store(store: TableStore) -> TableStore:
    return TableStore(store.spark, store.root)


def test_failed_transaction_rolls_back(store, table):
    with pytest.raises(KeyViolation), store.transaction("second") as tx:
        tx.append("other", table(KEY_VALUE_SCHEMA, (9, "z")))
        tx.merge("t", table(KEY_VALUE_SCHEMA, (2, "x"), (2, "y")), "k")
    for table_store in (store, reopen_store(store)):
        assert (list(table_store), table_store.progress) == (["t"], "first")
        assert_rows(table_store.read("t"), [(1, "a"), (2, "b")])


def test_merge_keeps_latest_values_across_restarts_and_compaction(
    store, table, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_CHANGES", 3)
    initial_snapshot = store.read("t")
    expected = {1: "a", 2: "b"}
    for step, value in enumerate(["z", None, "y", "x", None]):
        store = reopen_store(store)
        upserts = {2: value, 10 + step: "new"}
        with store.transaction() as tx:
            tx.merge("t", table(KEY_VALUE_SCHEMA, *upserts.items()), "k")
        expected |= upserts
        assert_rows(store.read("t"), expected.items())
    assert len(store.superseded_folders()) == 4
    assert_rows(initial_snapshot, [(1, "a"), (2, "b")])


def test_compaction_preserves_rows_in_single_folder(store, table):
    with store.transaction() as tx:
        tx.append("t", table(KEY_VALUE_SCHEMA, (3, "c")))
    store.compact()
    compacted_df = reopen_store(store).read("t")
    assert_rows(compacted_df, [(1, "a"), (2, "b"), (3, "c")])
    assert len({Path(file).parent for file in compacted_df.inputFiles()}) == 1
    assert reopen_store(store).progress == "first"


def test_replace_groups_overwrites_or_deletes_entire_groups(store, table):
    with store.transaction() as tx:
        tx.replace_groups(
            "t", table(KEY_VALUE_SCHEMA, (2, "x"), (2, "x"), (3, "y")), "k"
        )
        tx.replace_groups(
            "t", table(KEY_VALUE_SCHEMA), "k", groups=table("k int", (1,), (3,))
        )
    assert_rows(reopen_store(store).read("t"), [(2, "x"), (2, "x")])


def test_write_ahead_partitions_are_visible_only_after_commit(store, table):
    df = table(
        f"{KEY_VALUE_SCHEMA}, n int",
        (2, "x", -1),
        (2, "y", 5),
        (3, "p", 7),
        (3, "q", 7),
    )
    partitions = store.write_ahead("t", df, "n", [-1, 0, 5, 7], key="k")
    for batch_id, value in {-1: "x", 0: "x", 5: "y"}.items():
        with store.transaction(batch_id) as tx:
            tx.merge("t", partitions[batch_id], "k")
        assert_rows(reopen_store(store).read("t"), [(1, "a"), (2, value)])
    with pytest.raises(KeyViolation), store.transaction(7) as tx:
        tx.merge("t", partitions[7], "k")
    assert reopen_store(store).progress == 5


def test_append_rejects_schema_mismatch(store, table):
    with pytest.raises(ValueError, match="has the columns"), store.transaction() as tx:
        tx.append("t", table("k bigint, v string"))


def test_second_writer_fails_on_commit_conflict(store, table):
    second_writer = reopen_store(store)
    with store.transaction() as tx:
        tx.append("t", table(KEY_VALUE_SCHEMA, (3, "c")))
    with pytest.raises(FileExistsError), second_writer.transaction() as tx:
        tx.append("t", table(KEY_VALUE_SCHEMA, (4, "d")))
    assert reopen_store(store).read("t").count() == 3

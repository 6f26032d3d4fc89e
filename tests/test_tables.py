"""Writes to partitioned tables, including recovery from interrupted writes."""

import time
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_same_rows,
    get_data_files,
    day,
    create_df,
    to_local_path,
    stopped_at,
    collect_tuples,
)
from threadtally.operators.parallel import run_concurrently
from threadtally.sources import claims
from threadtally.sources.merges import IdIndex, append_new, upsert
from threadtally.sources.tables import Periods
from threadtally.sources.warehouse import Warehouse
from threadtally.storage import (
    CHECKPOINT_SETTING,
    create_scratch_folder,
    short_lived_scratch,
)

SCHEMA = "id STRING, subreddit STRING, day DATE"
EXISTING_ROWS = [
    ("a", "x", day(0)),
    ("b", "y", day(0)),
    ("c", "x", day(1)),
    ("d", "x", day(2)),
]


@pytest.fixture
def table(spark, warehouse):
    table = warehouse.table("posts", SCHEMA, ["day"])
    table.seed(create_df(spark, SCHEMA, EXISTING_ROWS))
    return table


def overwrite_subreddit_x(table, day_offsets, rows):
    scope = create_df(
        table.spark, "subreddit STRING, day DATE", [("x", day(n)) for n in day_offsets]
    )
    table.replace(scope, create_df(table.spark, SCHEMA, rows))


def reopen_table(warehouse):
    """Reopen the table with no existing catalog entry, as a new application would."""
    new_warehouse = Warehouse(
        warehouse.spark, f"{warehouse.dataset}_later", warehouse.folder.uri
    )
    return new_warehouse.table("posts", SCHEMA, ["day"])


def test_replace_preserves_out_of_scope_rows_and_clears_empty_partitions(spark, table):
    other_files = {path for path in get_data_files(table) if str(day(2)) in path}
    overwrite_subreddit_x(table, [0, 1], [("e", "x", day(0))])
    expected = [("e", "x", day(0)), EXISTING_ROWS[1], EXISTING_ROWS[3]]
    assert_same_rows(collect_tuples(table.read()), expected)
    assert_same_rows(collect_tuples(spark.read.parquet(table.folder.uri)), expected)
    assert other_files <= get_data_files(table)
    assert not (table.folder / "_staging").children()


def test_replace_rejects_out_of_scope_row_without_modifying_table(table):
    with pytest.raises(Exception, match="outside the partitions"):
        overwrite_subreddit_x(table, [0], [("e", "x", day(2))])
    assert_same_rows(collect_tuples(table.read()), EXISTING_ROWS)


def test_next_writer_recovers_interrupted_write(table, warehouse):
    with stopped_at("posts"):
        overwrite_subreddit_x(table, [0], [("e", "x", day(0))])
    # Simulate the worst-case crash: old files are deleted but new ones are not yet in place.
    table._clear(Periods.of(["day"], [[day(0)]]))

    reopened = reopen_table(warehouse)
    overwrite_subreddit_x(reopened, [0], [("f", "x", day(0))])
    reopened.recover()
    assert_same_rows(
        collect_tuples(reopened.read()), [("f", "x", day(0)), *EXISTING_ROWS[1:]]
    )


def test_recover_completes_partial_append(spark, table, warehouse):
    rows = [("e", "x", day(0)), (None, "x", day(4)), ("f", None, day(4))]
    with stopped_at("posts"):
        table.append_all(create_df(spark, SCHEMA, rows))
    table._insert(create_df(spark, SCHEMA, rows[:2]), overwrite=False)

    reopened = reopen_table(warehouse)
    reopened.recover()
    assert_same_rows(collect_tuples(reopened.read()), EXISTING_ROWS + rows)


@pytest.mark.parametrize("next_write", ["append", "delete"])
def test_orphan_files_from_killed_append_are_never_committed(spark, table, next_write):
    task_output_uri = f"{table.folder.uri}/_temporary/0/task_1_0001_m_000000"
    create_df(spark, SCHEMA, EXISTING_ROWS[:1]).write.partitionBy("day").parquet(
        task_output_uri
    )
    if next_write == "append":
        table.append(create_df(spark, SCHEMA, [("e", "x", day(2))]))
    else:
        table.delete(create_df(spark, "day DATE", [(day(2),)]))
    assert collect_tuples(table.read().filter("id = 'a'")) == EXISTING_ROWS[:1]


def test_concurrent_writes_to_different_partitions_succeed(spark, table):
    run_concurrently(
        spark,
        lambda: overwrite_subreddit_x(table, [0], [("e", "x", day(0))]),
        lambda: overwrite_subreddit_x(table, [1, 2], [("f", "x", day(2))]),
    )
    assert_same_rows(
        collect_tuples(table.read()),
        [("e", "x", day(0)), EXISTING_ROWS[1], ("f", "x", day(2))],
    )


def test_concurrent_writes_to_same_partition_are_serialized(spark, table):
    def make_writer(subreddit):
        df = create_df(spark, SCHEMA, [("new", subreddit, day(0))])
        return lambda: table.replace(df.drop("id"), df, repeatable=True)

    run_concurrently(spark, *map(make_writer, "wxyz"))
    expected = [("new", subreddit, day(0)) for subreddit in "wxyz"]
    assert_same_rows(collect_tuples(table.read()), expected + EXISTING_ROWS[2:])


def test_lock_lease_renews_while_held_and_expires_when_abandoned(table, monkeypatch):
    monkeypatch.setattr(claims, "LEASE_SECONDS", 2.0)
    lock_dir = table.folder / "_claims"

    def is_locked(partition):
        probe = claims.PartitionLock(lock_dir, [partition])
        has_conflict = probe.is_contested()
        probe.withdraw()
        return has_conflict

    abandoned_lock = claims.PartitionLock(lock_dir, ["b"])
    with claims.claimed(lock_dir, ["a"]):
        assert is_locked("b") and not is_locked("c")
        time.sleep(2.5)
        assert is_locked("a") and not is_locked("b")
    assert not is_locked("a")
    with pytest.raises(TimeoutError):
        abandoned_lock.confirm()


def test_delete_statement_count_is_independent_of_subreddit_count(
    spark, warehouse, monkeypatch
):
    rows = [
        ("a", name, day(n))
        for name in ["", "07", "a/b", *map(str, range(30))]
        for n in (0, 1)
    ]
    table = warehouse.table("split", SCHEMA, ["day", "subreddit"])
    table.seed(create_df(spark, SCHEMA, rows))
    statements, run_sql = [], spark.sql
    monkeypatch.setattr(
        spark,
        "sql",
        lambda sql, **kwargs: statements.append(sql) or run_sql(sql, **kwargs),
    )

    table.delete(create_df(spark, SCHEMA, rows[6:7]))
    baseline_count = len(statements)
    table.delete(create_df(spark, SCHEMA, rows[8::2]))
    assert len(statements) == 2 * baseline_count
    assert_same_rows(collect_tuples(table.read()), rows[:6] + rows[7::2])
    assert spark.read.parquet(table.folder.uri).count() == 36


def test_id_index_prunes_partitions_without_matching_ids(spark, warehouse):
    ids = ["zzzzz0", "zzzzzz", "1000000", "1000001", "1100000", "not an id"]
    rows = [(post_id, "x", day(n)) for n, post_id in enumerate(ids)]
    table = warehouse.table("posts", SCHEMA, ["day"])
    table.append(create_df(spark, SCHEMA, rows[:3]))
    index = IdIndex(warehouse, "post_ids", table, table.read())
    index.record(create_df(spark, SCHEMA, rows[3:]))
    table.append(create_df(spark, SCHEMA, rows[3:]))
    batch = create_df(
        spark, "id STRING", [(post_id,) for post_id in [*ids[1::2], "new"]]
    )
    assert_same_rows(collect_tuples(index.near(batch)), rows[1::2])


def test_table_is_seeded_only_once(spark, table, warehouse):
    table.delete(table.read().select("day"))
    reopened = reopen_table(warehouse)
    reopened.seed(create_df(spark, SCHEMA, EXISTING_ROWS))
    assert reopened.read().isEmpty()


def test_interrupted_seed_can_be_retried(spark, warehouse):
    table = warehouse.table("posts", SCHEMA, ["day"])
    with stopped_at("posts"):
        table.seed(create_df(spark, SCHEMA, EXISTING_ROWS))
    table.append(create_df(spark, SCHEMA, EXISTING_ROWS[:1]))
    table.seed(create_df(spark, SCHEMA, EXISTING_ROWS))
    assert_same_rows(collect_tuples(table.read()), EXISTING_ROWS)


def test_upsert_moves_row_to_new_partition(spark, table):
    upsert(table, create_df(spark, SCHEMA, [("c", "z", day(5))]), ["id"], table.read())
    assert_same_rows(
        collect_tuples(table.read()),
        [*EXISTING_ROWS[:2], ("c", "z", day(5)), EXISTING_ROWS[3]],
    )


def test_append_new_skips_existing_keys_and_preserves_files(spark, table):
    files_before = get_data_files(table)
    append_new(
        table,
        create_df(spark, SCHEMA, [("a", "z", day(5)), ("e", "x", day(0))]),
        ["id"],
    )
    assert_same_rows(collect_tuples(table.read()), [*EXISTING_ROWS, ("e", "x", day(0))])
    assert files_before < get_data_files(table)


def test_delete_handles_special_partition_values(spark, warehouse):
    to_delete = ["", "it's a/b=${c}%20\\", "07"]
    table = warehouse.table("named", "id STRING, subreddit STRING", ["subreddit"])
    table.append(
        create_df(
            spark, "id STRING, subreddit STRING", [("a", s) for s in [*to_delete, "7"]]
        )
    )
    table.delete(create_df(spark, "subreddit STRING", [(name,) for name in to_delete]))
    assert collect_tuples(table.read()) == [("a", "7")]
    assert spark.read.parquet(table.folder.uri).count() == 1


def test_conflicting_dataset_location_is_rejected(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="already lies at"):
        Warehouse(spark, warehouse.dataset, str(tmp_path / "elsewhere"))


def test_managed_table_cannot_be_repointed(spark, warehouse):
    spark.range(1).write.saveAsTable(f"{warehouse.dataset}.owned")
    with pytest.raises(ValueError, match="owns its data"):
        warehouse.point("owned", None, "id BIGINT")


def test_unrelated_table_with_same_name_is_not_overwritten(spark, warehouse):
    create_df(spark, SCHEMA, EXISTING_ROWS).write.partitionBy("day").saveAsTable(
        f"{warehouse.dataset}.posts"
    )
    with pytest.raises(ValueError, match="would empty it"):
        warehouse.table("posts", SCHEMA, ["day"])


def test_cluster_requires_shared_checkpoint_dir():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_folder(
            SimpleNamespace(conf={}, sparkContext=fake_context), "step"
        )


def test_cluster_rejects_potentially_local_warehouse(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match="may be local"):
        Warehouse(spark, "default")


def test_scratch_context_removes_only_dirs_created_inside_it(spark):
    outer_dir = to_local_path(create_scratch_folder(spark, "step"))
    with short_lived_scratch():
        inner_dir = to_local_path(create_scratch_folder(spark, "step"))
        assert inner_dir.exists()
    assert outer_dir.exists() and not inner_dir.exists()

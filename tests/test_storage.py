"""Tests that table writes are atomic and affect only the targeted rows and partitions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from beaconry.functions.time import DAY, HOUR, Span
from beaconry.operators.upsert import (
    KEEP_EXISTING,
    REPLACE,
    keep_column_max,
    replace_if_greater,
    replace_columns,
)
from beaconry.storage.scratch import (
    create_scratch_folder,
    get_checkpoint_folder,
    stage,
    staging_area,
)
from beaconry.storage.table import WriteConflictError, Layout, StoredTable
from tests.support import at, table, to_sorted_tuples

SCHEMA = "ts timestamp, score int, note string"
EARLY = at(0)
LATE = at(hours=3)
TOMORROW = at(days=1)


@pytest.fixture
def stored(spark, tmp_path) -> StoredTable:
    stored = StoredTable(spark, str(tmp_path / "t"), Layout("ts", DAY))
    stored.replace(
        table(
            spark, SCHEMA, [(EARLY, 5, "old"), (LATE, 5, "old"), (TOMORROW, 5, "old")]
        ),
        {"step": 1},
    )
    return stored


def test_failed_write_preserves_rows_and_progress(spark, stored):
    failing_df = table(spark, SCHEMA, [(EARLY, 1, "new")]).selectExpr(
        "ts", "score", "string(raise_error(note)) AS note"
    )
    with pytest.raises(Exception, match="new"):
        stored.replace(failing_df, {"step": 2})
    assert to_sorted_tuples(stored.read(), "note") == [("old",)] * 3
    assert stored.progress() == {"step": 1}


def test_reads_use_snapshot_isolation(spark, stored):
    snapshot_df = stored.read()
    stored.replace(table(spark, SCHEMA, []))
    assert (snapshot_df.count(), stored.read().count()) == (3, 0)
    assert stored.read().dtypes == snapshot_df.dtypes


def test_partial_overwrite_rewrites_only_affected_partition(spark, stored):
    unaffected_files = stored.read(Span(TOMORROW)).inputFiles()
    updates_df = table(
        spark, SCHEMA, [(at(hours=2), 1, "new"), (at(days=5), 1, "outside")]
    )
    stored.replace_periods(updates_df, [Span(at(hours=1), at(hours=4))])
    assert to_sorted_tuples(stored.read(), "ts", "note") == [
        (EARLY, "old"),
        (at(hours=2), "new"),
        (TOMORROW, "old"),
    ]
    assert stored.read(Span(TOMORROW)).inputFiles() == unaffected_files
    assert [Path(path).name for path in stored.obsolete_paths()] == [
        "000000000001.json",
        "period=2025-05-05",
    ]


@pytest.mark.parametrize(
    ("on_conflict", "early", "late", "written"),
    [
        (REPLACE, (9, "new"), (1, "new"), 3),
        (KEEP_EXISTING, (5, "old"), (5, "old"), 1),
        (replace_columns("score"), (9, "old"), (1, "old"), 3),
        (replace_if_greater("score"), (9, "new"), (5, "old"), 2),
        (keep_column_max("score"), (9, "old"), (5, "old"), 2),
    ],
)
def test_upsert_resolves_conflicts_and_is_idempotent(
    spark, stored, on_conflict, early, late, written
):
    updates_df = table(
        spark, SCHEMA, [(EARLY, 9, "new"), (LATE, 1, "new"), (at(days=2), None, None)]
    )
    assert stored.upsert(updates_df, ["ts"], on_conflict) == written
    assert stored.upsert(updates_df, ["ts"], on_conflict) == 0
    assert to_sorted_tuples(stored.read()) == [
        (EARLY, *early),
        (LATE, *late),
        (TOMORROW, 5, "old"),
        (at(days=2), None, None),
    ]


def test_empty_upsert_is_noop(spark, stored):
    assert stored.upsert(table(spark, SCHEMA, []), ["ts"], REPLACE) == 0
    assert stored.read().count() == 3


def test_appends_write_to_matching_partition_and_can_be_compacted(spark, stored):
    stored.append(table(spark, SCHEMA, [(EARLY, 5, "old")]))
    first_day = Span(end=at(hours=12))
    assert len(stored.read(first_day).inputFiles()) == 2
    stored.compact()
    assert len(stored.read(first_day).inputFiles()) == 1
    assert to_sorted_tuples(stored.read(), "ts") == [
        (EARLY,),
        (EARLY,),
        (LATE,),
        (TOMORROW,),
    ]


def test_concurrent_writes_conflict_only_on_same_partition(spark, stored):
    def revise_with_concurrent_append(ts):
        def merge(existing_df, updates_df):
            stored.append(table(spark, SCHEMA, [(ts, 0, "meanwhile")]))
            return updates_df

        stored.revise(
            [Span(EARLY, LATE)], table(spark, SCHEMA, [(EARLY, 1, "new")]), merge
        )

    revise_with_concurrent_append(TOMORROW)
    with pytest.raises(WriteConflictError):
        revise_with_concurrent_append(LATE)
    assert to_sorted_tuples(stored.read(), "note") == [
        ("meanwhile",),
        ("meanwhile",),
        ("new",),
        ("old",),
    ]


def test_switching_to_hourly_partitions_requires_full_overwrite(spark, stored):
    hourly = StoredTable(spark, stored.folder.path, Layout("ts", DAY), period=HOUR)
    with pytest.raises(ValueError, match="split differently"):
        hourly.append(stored.read())
    hourly.replace(stored.read())
    assert hourly.periods() == [Span(ts, ts + HOUR) for ts in (EARLY, LATE, TOMORROW)]
    assert hourly.layout.periods_of(hourly.read()) == hourly.periods()
    assert (
        StoredTable(spark, stored.folder.path, Layout("ts", DAY)).layout.period == HOUR
    )
    assert len(stored.read(Span(LATE, LATE + HOUR)).inputFiles()) == 1


def test_hourly_writes_overlay_daily_partition(spark, stored):
    hourly = StoredTable(spark, stored.folder.path, Layout("ts", DAY, grain=HOUR))
    original_files = set(hourly.read().inputFiles())
    hourly.replace_periods(table(spark, SCHEMA, []), [Span(EARLY, EARLY + HOUR)])
    hourly.append(table(spark, SCHEMA, [(EARLY, 1, "appended"), (LATE, 1, "appended")]))
    hourly.upsert(table(spark, SCHEMA, [(TOMORROW, 9, "new")]), ["ts"], REPLACE)
    expected = [
        (EARLY, "appended"),
        (LATE, "appended"),
        (LATE, "old"),
        (TOMORROW, "new"),
    ]
    assert to_sorted_tuples(stored.read(), "ts", "note") == expected
    assert original_files < set(hourly.read().inputFiles())
    hourly.compact()
    assert to_sorted_tuples(stored.read(), "ts", "note") == expected
    assert len(hourly.read().inputFiles()) == 2


def test_update_allows_concurrent_append_but_conflicts_with_concurrent_update(
    spark, stored
):
    hourly = StoredTable(spark, stored.folder.path, Layout("ts", DAY, grain=HOUR))
    hour = Span(EARLY, EARLY + HOUR)

    def increment_scores(concurrent_write):
        def transform(df):
            concurrent_write()
            return df.selectExpr("ts", "score + 1 AS score", "note")

        hourly.update(hour, transform)

    for _ in range(2):
        increment_scores(
            lambda: hourly.append(table(spark, SCHEMA, [(EARLY, 0, "meanwhile")]))
        )
    with pytest.raises(WriteConflictError):
        increment_scores(lambda: hourly.update(hour, lambda df: df))
    assert to_sorted_tuples(hourly.read(), "ts", "score") == [
        (EARLY, 0),
        (EARLY, 1),
        (EARLY, 7),
        (LATE, 5),
        (TOMORROW, 5),
    ]


def test_scratch_folder_is_under_checkpoint_folder(spark):
    assert create_scratch_folder(spark).startswith(
        get_checkpoint_folder(spark).rstrip("/") + "/"
    )


def test_staging_area_removes_only_its_own_tables(spark):
    retained_df = stage(spark.range(3))
    with staging_area(spark) as materialize:
        (temp_file,) = materialize(retained_df.coalesce(1)).inputFiles()
        assert Path.from_uri(temp_file).exists()
    assert not Path.from_uri(temp_file).exists()
    assert retained_df.count() == 3


def test_cluster_requires_configured_checkpoint_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))

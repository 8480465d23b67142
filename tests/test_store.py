"""Test the store's atomic commits, merges, partition rewrites and concurrent writes."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from taskloom.scratch import materialize, scratch_scope, get_shared_dir
from taskloom.session import low_disk_usage
from taskloom.sources.store import Store
from taskloom.sources.tables import QUEUE, RESTORED_TASKS, TASKS
from taskloom.sources.versions import ConcurrentUpdateError, Version, VersionLog
from tests.build import make_queue_row, task, make_id, utc
from tests.compare import values


@pytest.fixture
def opened(spark, data, out):
    """Return a factory that reopens the same output directory, as a separate process would."""
    data.add(tasks=[task(1), task(2)], task_queue=[make_queue_row(1)])
    return lambda: Store(spark, data.path, out)


def test_unwritten_table_defaults_to_its_input_or_empty(opened):
    assert values(opened().read(TASKS), "id") == [make_id(1), make_id(2)]
    assert opened().read(RESTORED_TASKS).isEmpty()


def test_multi_table_writes_become_visible_atomically_on_publish(opened, frame):
    writer = opened()
    writer.append(TASKS, frame("tasks", task(3)))
    writer.append(QUEUE, frame("task_queue", make_queue_row(3)))
    assert writer.read(TASKS).count() == 3
    assert (opened().read(TASKS).count(), opened().read(QUEUE).count()) == (2, 1)
    writer.publish()
    assert (opened().read(TASKS).count(), opened().read(QUEUE).count()) == (3, 2)


def test_readers_have_snapshot_isolation(opened, frame):
    writer = opened()
    writer.initialize(TASKS)
    snapshot = opened().read(TASKS)
    writer.replace(TASKS, frame("tasks", task(9)))
    writer.publish()
    assert values(snapshot, "id") == [make_id(1), make_id(2)]
    assert values(opened().read(TASKS), "id") == [make_id(9)]


def test_rows_are_partitioned_by_tenant_and_month(opened, frame, out):
    december = utc("2023-12-31 23:59:59.999999")
    january = utc("2024-01-01")
    rows = task(1, created_at=december), task(2, created_at=january, tenant="other")
    opened().replace(TASKS, frame("tasks", *rows))
    partitions = {"/".join(file.parts[-3:-1]) for file in Path(out).rglob("*.parquet")}
    assert partitions == {
        "tenant=acme/year_month=2023-12",
        "tenant=other/year_month=2024-01",
    }


def test_merge_matches_dict_reference_model(opened, frame):
    rng, store = random.Random(0), opened()
    expected = {make_id(1): "type_a", make_id(2): "type_a"}
    for step in range(8):
        numbers = rng.sample(range(6), 3)
        changes = frame("tasks", *(task(number, typ=str(step)) for number in numbers))
        operation = F.when(F.col("id") == make_id(numbers[0]), "D").otherwise("U")
        store.merge(TASKS, changes.withColumn("operation", operation))
        store.publish()
        expected |= {make_id(number): str(step) for number in numbers}
        del expected[make_id(numbers[0])]
        assert values(opened().read(TASKS), "id", "typ") == sorted(expected.items())
        assert len(store.folders(TASKS)) == 1


def test_deleted_key_can_be_reinserted(opened, frame):
    store = opened()
    store.initialize(TASKS)
    store.merge(TASKS, frame("tasks", task(1)).withColumn("operation", F.lit("D")))
    store.insert_missing(
        TASKS, frame("tasks", task(1, typ="type_b"), task(2, typ="type_b"))
    )
    assert values(store.read(TASKS), "id", "typ") == [
        (make_id(1), "type_b"),
        (make_id(2), "type_a"),
    ]


def test_change_rewrites_only_affected_partition_for_any_tenant_name(
    spark, opened, frame
):
    names = ["", "007", "a/b=c%41", "Zoë *[x]{y}"]
    store = opened()
    store.replace(TASKS, frame("tasks", *(task(1, tenant=name) for name in names)))
    for name in names:
        partitions_before = set(store.folders(TASKS))
        store.upsert(TASKS, frame("tasks", task(1, tenant=name, state="done")))
        assert len(partitions_before ^ set(store.folders(TASKS))) == 2
    assert values(store.read(TASKS), "tenant", "state") == [
        (n, "done") for n in sorted(names)
    ]
    store.merge(
        TASKS, frame("tasks", task(1, tenant="007")).withColumn("operation", F.lit("D"))
    )
    assert (
        len(store.folders(TASKS))
        == spark.read.parquet(*store.folders(TASKS)).count()
        == 3
    )


def test_conflicting_publish_raises_concurrent_update_error(opened, frame):
    first, second = opened(), opened()
    first.upsert(TASKS, frame("tasks", task(1, state="done")))
    second.upsert(TASKS, frame("tasks", task(2, state="failed")))
    first.publish()
    with pytest.raises(ConcurrentUpdateError):
        second.publish()
    assert values(opened().read(TASKS), "state") == [None, "done"]


def test_exactly_one_concurrent_writer_commits_each_version(spark, out):
    barrier = Barrier(6)

    def try_publish(writer_id: int, version_number: int) -> bool:
        version_log = VersionLog(spark, out)
        barrier.wait()
        try:
            version_log.publish(Version(version_number, marks={"writer": writer_id}))
        except ConcurrentUpdateError:
            return False
        return True

    with ThreadPoolExecutor(barrier.parties) as pool:
        for version_number in range(1, 30):
            results = list(
                pool.map(
                    try_publish,
                    range(barrier.parties),
                    [version_number] * barrier.parties,
                )
            )
            assert results.count(True) == 1
            expected = Version(version_number, marks={"writer": results.index(True)})
            assert VersionLog(spark, out).latest() == expected


def test_scratch_tables_use_shared_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(materialize(spark.range(1)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
        assert file.is_relative_to(get_shared_dir(spark).removeprefix("file:"))
    assert not file.exists()


def test_low_disk_usage_is_scoped_and_respects_session_config(spark, setting):
    def get_codec() -> str:
        return materialize(spark.range(1)).inputFiles()[0].split(".")[-2]

    with low_disk_usage(spark):
        assert get_codec() == "zstd"
    assert get_codec() == "snappy"
    setting("spark.sql.parquet.compression.codec", "gzip")
    with low_disk_usage(spark):
        assert get_codec() == "gz"


def test_cluster_without_shared_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))

"""Check the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskloom import plans
from taskloom.operators import deletion, fetching, joins, snapshot
from taskloom.scratch import materialize
from taskloom.sources.inputs import Inputs
from tests.build import task, make_id, utc
from tests.compare import values

READ_ONLY_JOBS = [
    name
    for name in plans.__all__
    if "out_dir" not in inspect.getfullargspec(getattr(plans, name)).args
]


@pytest.fixture
def plan_of(capsys, setting):
    setting("spark.sql.maxMetadataStringLength", 2000)

    def explain(df: DataFrame) -> str:
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_jobs_avoid_python_udfs_and_cross_joins_and_handle_empty_input(
    spark, data, plan_of, name
):
    result = getattr(plans, name)(spark, data.add_empty_files())
    assert not re.search("Cartesian|NestedLoop|Python|Pandas", plan_of(result))
    assert result.collect() == []


def test_lookup_on_hot_key_uses_skew_join(spark, setting, plan_of):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "20k")
    setting("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    requests = spark.range(60_000).withColumn("key", F.greatest("id", F.lit(55_000)))
    lookup = spark.range(50_000, 60_000).groupBy(F.col("id").alias("key")).count()
    joined = joins.join_lookup(requests, lookup, ["key"])
    assert len(joined.collect()) == 60_000
    assert "skew=true" in plan_of(joined)


@pytest.mark.parametrize(("limit", "is_broadcast"), [(3, True), (2, False)])
def test_keys_are_broadcast_only_up_to_the_limit(
    spark, setting, monkeypatch, plan_of, limit, is_broadcast
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", limit)
    filtered = joins.build_key_filter(spark.range(3).union(spark.range(3)), ["id"])(
        spark.range(100)
    )
    assert ("Broadcast" in plan_of(filtered)) == is_broadcast
    assert values(filtered, "id") == [0, 1, 2]


def test_key_filter_pushes_down_id_range(spark, data, frame, plan_of):
    tasks = Inputs(spark, data.add(tasks=list(map(task, range(9))))).read("tasks")
    filtered = joins.build_key_filter(
        frame("tasks", task(5), task(7)), ["tenant", "id", "state"]
    )(tasks)
    assert (
        f"GreaterThanOrEqual(id,{make_id(5)}), LessThanOrEqual(id,{make_id(7)})"
        in plan_of(filtered)
    )
    assert values(filtered, "id") == [make_id(5), make_id(7)]


def test_duplicate_tasks_are_selected_without_shuffle(frame, setting, plan_of):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    duplicate_rows = [task(1), task(1, created_at=utc("2023-11-01"))]
    other_rows = [task(1, tenant="other"), task(2), task(3, id=None), task(4, id=None)]
    duplicates = snapshot.find_duplicate_tasks(
        frame("tasks", *duplicate_rows, *other_rows)
    )
    assert "Exchange hashpartitioning" not in plan_of(duplicates)
    assert values(duplicates, "tenant", "id") == [("acme", make_id(1))] * 2


def test_filters_are_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(plans.filter_tasks(spark, sample_dir))
    scans = [line for line in plan.splitlines() if "/tasks.parquet" in line]
    assert scans and all(
        "EqualTo(typ,type_a)" in s and "LessThan(id," in s for s in scans
    )


def test_terminal_state_filter_skips_queue_scan_and_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(plans.filter_tasks(spark, sample_dir, state="done"))
    assert "task_queue" not in plan and "Exchange" not in plan


def test_pagination_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(plans.newest_pending_page(spark, sample_dir))
    assert re.search(r"WindowGroupLimit \[tenant#\d+, _salt.*10, Partial", plan)
    wide_scans = [
        s for s in plan.splitlines() if "/tasks.parquet" in s and "typ:string" in s
    ]
    assert wide_scans and all("EqualTo(typ,type_a)" in scan for scan in wide_scans)


def test_delete_scans_and_joins_tasks_once(
    spark, sample_dir, setting, monkeypatch, plan_of
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    captured_plans = []

    def spy_materialize(df: DataFrame) -> DataFrame:
        captured_plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(deletion, "materialize", spy_materialize)
    read = Inputs(spark, sample_dir).read
    requests = fetching.parse_id_requests(read("id_requests"), "DELETE")
    spy_materialize(
        deletion.get_deleted_rows(read("tasks"), read("task_queue"), requests)
    )
    (plan,) = [captured for captured in captured_plans if "/tasks.parquet" in captured]
    assert plan.count("/tasks.parquet") == plan.count("Join ") == 1


@pytest.mark.parametrize("name", ["reconcile_audit_with_tasks", "task_version_history"])
def test_audit_row_images_are_parsed_once(spark, sample_dir, plan_of, name):
    assert plan_of(getattr(plans, name)(spark, sample_dir)).count("from_json(") == 1

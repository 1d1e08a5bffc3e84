"""Shape of the physical plans: built-in expressions only, pushed-down scans, no shuffle of history tables."""

import re
import uuid

import pytest

from dailyflash.operators import sizing
from dailyflash.plans import jobs, summaries
from dailyflash.plans.report import build_for_run, flash_report_item
from dailyflash.session import FIRST_PARTITIONS, TASK_SIZES, keep_tasks_small
from dailyflash.sources.tables import read_catalog_sources

AS_OF = "2026-11-25 17:30:00"
HISTORY_TABLES = ("oms_core_order_detail", "oms_core_inventory_booking", "oms_booking_header", "oms_booking_detail")

# The window's live bookings are stored before the report is planned, so their headers are not in its plan.
JOINED_BEFORE = {"oms_booking_header"}


def seq(scala_seq):
    return [scala_seq.apply(i) for i in range(scala_seq.size())]


def children(node):
    name = node.getClass().getSimpleName()
    if name == "AdaptiveSparkPlanExec":
        return [node.executedPlan()]
    if name.endswith("QueryStageExec"):
        return [node.plan()]
    if name == "InMemoryTableScanExec":
        return [node.relation().cachedPlan()]
    return seq(node.children())


def scans_with_guard(plan):
    """For every scan of a history table: the nearest exchange or broadcast join above it."""
    found = []

    def walk(node, guard):
        name = node.nodeName()
        if name in ("Exchange", "BroadcastExchange", "BroadcastHashJoin"):
            guard = name
        if name.startswith("Scan parquet"):
            text = node.toString()
            for table in HISTORY_TABLES:
                if f"/{table}.parquet" in text or f"/{table}_gu.parquet" in text:
                    found.append((table, guard))
        for child in children(node):
            walk(child, guard)

    walk(plan, None)
    return found


def executed(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan()


def test_report_plan_has_no_python_and_no_cartesian_product(spark, sf001_dir):
    plan = executed(jobs.flash_report_item(spark, sf001_dir, AS_OF)).toString()
    for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_history_tables_stream_through_broadcast_joins(spark, sf001_dir):
    found = scans_with_guard(executed(jobs.flash_report_item(spark, sf001_dir, AS_OF)))
    assert {t for t, _ in found} == set(HISTORY_TABLES) - JOINED_BEFORE
    assert all(guard == "BroadcastHashJoin" for _, guard in found), found


def test_window_filter_reaches_the_order_scan(spark, sf001_dir):
    orders = jobs.eligible_orders(spark, sf001_dir, AS_OF)
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    formatted = orders._jdf.queryExecution().explainString(mode)
    assert "GreaterThanOrEqual(order_confirmed_datetime,2026-11-24T17:00)" in formatted
    assert "LessThanOrEqual(order_confirmed_datetime,2026-11-25T16:59:59)" in formatted
    assert "In(order_status" in formatted


def test_order_selection_is_a_plain_filter(spark, sf001_dir):
    plan = executed(jobs.eligible_orders(spark, sf001_dir, AS_OF)).toString()
    assert "Exchange" not in plan and "InMemoryTableScan" not in plan and "Aggregate" not in plan


def test_bucketed_history_is_joined_where_it_lies(spark, sf001_sources, without_broadcasts):
    # As on a cluster where one window's orders exceed the broadcast threshold.
    database = f"oms_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database}")
    for name, df in sf001_sources.tables().items():
        key = "booking_header_id" if name == "oms_booking_detail" else "order_no"
        writer = df.write.bucketBy(8, key).sortBy(key) if name.removesuffix("_gu") in HISTORY_TABLES else df.write
        writer.saveAsTable(f"{database}.{name}")
    found = []

    def walk(node, above):
        name = node.nodeName()
        if name in ("Exchange", "SortMergeJoin", "BroadcastHashJoin"):
            above = name
        found.extend((table, above) for table in HISTORY_TABLES if name.startswith("Scan parquet") and name.removesuffix("_gu").endswith("." + table))
        for child in children(node):
            walk(child, above)

    walk(executed(flash_report_item(read_catalog_sources(spark, database), AS_OF)), None)
    assert {table for table, _ in found} == set(HISTORY_TABLES) - JOINED_BEFORE
    assert {above for _, above in found} == {"SortMergeJoin"}, found


@pytest.fixture
def without_broadcasts(spark):
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        spark.conf.set(k, v) if v is not None else spark.conf.unset(k)


def test_without_broadcasts_the_report_falls_back_to_shuffle_joins(spark, sf001_dir):
    # As on a cluster where one window's orders exceed the broadcast threshold.
    expected = sorted(map(tuple, jobs.flash_report_item(spark, sf001_dir, AS_OF).collect()), key=repr)
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k in keys:
            spark.conf.set(k, "-1")
        report = jobs.flash_report_item(spark, sf001_dir, AS_OF)
        got = sorted(map(tuple, report.collect()), key=repr)
        plan = report._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert got == expected
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


def test_rows_of_other_orders_are_left_out_before_they_are_joined(spark, monkeypatch):
    monkeypatch.setattr(sizing, "FEW_ROWS", 0)
    numbers = lambda n: spark.range(n).selectExpr("concat('order-', id) as order_no")
    left = sizing.possible_matches(numbers(50_000), "order_no", numbers(1000))
    assert numbers(1000).exceptAll(left).isEmpty()
    assert left.count() < 10_000


def test_filtered_tables_give_the_same_report(spark, sf001_dir, monkeypatch):
    report = lambda: sorted(map(tuple, jobs.flash_report_item(spark, sf001_dir, AS_OF).collect()), key=str)
    whole = report()
    monkeypatch.setattr(sizing, "FEW_ROWS", 0)
    assert whole and report() == whole


def test_booking_lines_of_other_windows_are_left_out(spark, sf001_sources, monkeypatch):
    monkeypatch.setattr(sizing, "FEW_ROWS", 0)
    build = build_for_run(sf001_sources, AS_OF)[1]
    assert build.booking_detail.count() < sf001_sources.booking_detail.count() / 2


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def shuffle_keys(df):
    """The columns of every shuffle by hash in the plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [re.sub(r"#\d+L?", "", keys).split(", ")[:-1] for keys in re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)]


def test_lines_of_many_windows_are_not_shuffled_again_for_their_allocations(spark, sf001_dir, no_broadcast):
    dates = jobs.dates_between("2026-11-16", "2026-11-30")
    keys = shuffle_keys(jobs.flash_report_history(spark, sf001_dir, dates))
    assert ["order_no"] in keys
    assert not [k for k in keys if "order_detail_no" in k]


def test_lines_of_all_windows_are_not_shuffled_again_for_their_booked_units(spark, sf001_dir, no_broadcast):
    keys = shuffle_keys(jobs.flash_report_history(spark, sf001_dir))
    assert ["order_no"] in keys
    assert not [k for k in keys if "order_no" in k and "l3_item_code" in k]


def test_items_of_all_windows_are_not_shuffled_again_for_their_stock(spark, sf001_dir, no_broadcast):
    keys = shuffle_keys(jobs.flash_report_history(spark, sf001_dir))
    assert ["l3_item_code", "part"] in keys
    assert not [k for k in keys if "item_name" in k]


@pytest.mark.parametrize("job", [jobs.agg_conditional_sum, jobs.flash_report_item])
def test_jobs_deal_large_tables_to_more_tasks_and_keep_settings_of_the_user(spark, sf001_dir, job):
    size, files, first = *TASK_SIZES, "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = {key: spark.conf.get(key, None) for key in (size, files, first)}
    try:
        spark.conf.unset(size)
        spark.conf.unset(first)
        spark.conf.set(files, "5m")
        job(spark, sf001_dir)
        assert spark.conf.get(size) == TASK_SIZES[size]
        assert int(spark.conf.get(first)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
        assert spark.conf.get(files) == "5m"
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_number_of_tasks_follows_the_session_until_the_user_sets_it(spark):
    keys = "spark.sql.shuffle.partitions", FIRST_PARTITIONS
    before = {key: spark.conf.get(key, None) for key in keys}
    started_with = lambda partitions: (spark.conf.set(keys[0], partitions), keep_tasks_small(spark), int(spark.conf.get(FIRST_PARTITIONS)))[-1]
    try:
        spark.conf.unset(FIRST_PARTITIONS)
        few = started_with("12")
        assert started_with("120") == 10 * few
        spark.conf.set(FIRST_PARTITIONS, "7")
        assert started_with("12") == 7
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_audit_does_not_shuffle_bookings_for_each_window(spark, sf001_dir, no_broadcast):
    keys = shuffle_keys(summaries.reconcile_report(spark, sf001_dir))
    assert not [k for k in keys if "order_no" in k and "l3_item_code" in k]

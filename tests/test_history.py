"""A history that takes up orders batch by batch equals the backfill over all of them."""

import datetime as dt
import decimal
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dailyflash.operators.orders import all_order_details, all_orders
from dailyflash.plans import history, jobs, shares


def bag(df, columns):
    return Counter(tuple(v.normalize() if isinstance(v, decimal.Decimal) else v for v in r) for r in df.select(columns).collect())


def test_batches_failures_and_reruns_add_up_to_the_backfill(spark, sf001_sources, sf001_dir, tmp_path, monkeypatch):
    folder, orders = str(tmp_path), all_orders(sf001_sources)
    part = F.pmod(F.xxhash64("order_no", "order_status"), F.lit(2))
    first = history.add_order_batch(spark, sf001_sources, orders.where(part == 0), "one", folder)
    before = first.count()
    with monkeypatch.context() as broken:
        broken.setattr(history, "write_history", lambda *args, **more: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.add_order_batch(spark, sf001_sources, orders.where(part == 1), "two", folder)
    assert spark.read.parquet(f"{folder}/reports").count() == before
    for _ in range(2):
        whole = history.add_order_batch(spark, sf001_sources, orders.where(part == 1), "two", folder)
    expected = jobs.flash_report_history(spark, sf001_dir)
    assert bag(whole, expected.columns) == bag(expected, expected.columns)


def test_first_batch_without_an_eligible_order_and_failure_in_the_log(spark, sf001_sources, tmp_path, monkeypatch):
    folder, orders = str(tmp_path), all_orders(sf001_sources)
    assert history.add_order_batch(spark, sf001_sources, orders.limit(0), "none", folder).count() == 0
    one = orders.where("feed = 'UQ'")
    before = bag(history.add_order_batch(spark, sf001_sources, one, "one", folder), list(history.ITEM_KEYS))
    with monkeypatch.context() as broken:
        # The reports are written, but the commit after them fails.
        broken.setattr(history, "parse_wall_time", lambda value: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            history.add_order_batch(spark, sf001_sources, orders.where("feed = 'GU'"), "two", folder)
    assert bag(history.read_history(spark, folder), list(history.ITEM_KEYS)) == before
    log = history.versions(spark, folder)
    assert [(row.batch_id, bool(row.windows)) for row in log] == [("none", False), ("one", True)]


def test_late_order_adds_only_its_own_items_to_its_window(spark, golden, tmp_path):
    folder, orders = str(tmp_path), all_orders(golden)
    order = history.counted_orders(orders).join(all_order_details(golden), ["feed", "order_no"], "left_semi").first().order_no
    history.add_order_batch(spark, golden, orders.where(F.col("order_no") != order), "most", folder)
    whole = history.add_order_batch(spark, golden, orders.where(F.col("order_no") == order), "late", folder)
    most, late = (history.stored_shares(spark, folder, [row]) for row in history.versions(spark, folder))
    lines = sum(ft.details.where(F.col("order_no") == order).join(ft.inventory, ["order_no", "order_detail_no"], "left").count() for ft in golden.feeds)
    assert 0 < late.count() <= lines < most.count()
    assert bag(whole, whole.columns) == bag(history.flash_report_history(golden), whole.columns)


def test_only_frequent_skus_are_dealt_in_parts_and_reports_stay_the_same(spark, sf001_sources, monkeypatch):
    rows = lambda: history.flash_report_history(sf001_sources)
    whole = rows()
    expected = bag(whole, whole.columns)
    monkeypatch.setattr(shares, "FREQUENT_SKUS", 1)
    allocated = sf001_sources.feeds[0].inventory.union(sf001_sources.feeds[1].inventory).where("l3_item_code is not null")
    most = allocated.groupBy("l3_item_code").count().orderBy(F.desc("count")).first()
    assert shares.frequent_skus(sf001_sources) == [most.l3_item_code]
    assert bag(rows(), whole.columns) == expected


def paired(old, new):
    """Corrections worked out with plain lists."""
    sides, rows = defaultdict(lambda: ([], [])), Counter()
    for side, frame in enumerate((old, new)):
        for row in frame.collect():
            sides[tuple(row[k] for k in history.ITEM_KEYS)][side].append(tuple(row[k] for k in history.FIGURES))
    for key, (was, now) in sides.items():
        same = Counter(was) & Counter(now)
        was, now = (sorted((Counter(own) - same).elements(), key=lambda v: [(x is not None, x or 0) for x in v], reverse=True) for own in (was, now))
        for k in range(max(len(was), len(now))):
            a, b = (own[k] if k < len(own) else None for own in (was, now))
            kind = "CHANGED" if a and b else "ADDED" if b else "REMOVED"
            rows[(*key, kind, *(v for pair in zip(a or (None,) * 3, b or (None,) * 3) for v in pair))] += 1
    return rows


def test_changes_day_by_day_equal_a_full_rebuild(spark, data_root):
    source_dir = f"{data_root}/sf0.001"
    folder = history.history_of_changes(spark, source_dir)
    sources = history.read_sources(spark, source_dir)
    changes = spark.read.schema(history.CHANGE_SCHEMA).parquet(f"{source_dir}/oms_core_order_change.parquet")
    rebuilt = {}
    for until in ("2026-12-01", "2026-12-02", "2026-12-04"):
        orders = history.changed_orders(sources, changes.where(F.col("received_datetime") < F.lit(until).cast("timestamp_ntz")))
        of_feed = {ft.feed: orders.where(F.col("feed") == ft.feed).drop("feed") for ft in sources.feeds}
        rebuilt[until] = history.flash_report_history(sources.with_orders(of_feed)).select(history.HISTORY_SCHEMA.fieldNames())
        seen = history.read_history(spark, folder, f"{until} 12:00:00")
        assert bag(seen, seen.columns) == bag(rebuilt[until], seen.columns)
    assert history.read_history(spark, folder, "2026-11-30 23:59:59").count() == 0
    log = history.versions(spark, folder)
    assert [row.published for row in log] == [dt.datetime(2026, 12, day) for day in (1, 2, 3, 4)]
    # A batch of changes that are all in already is one more version, without a window.
    history.add_change_batch(spark, sources, changes.where("change_id % 2 = 0"), "again", folder)
    assert history.versions(spark, folder)[-1].windows == []
    # A refresh stores what changed orders add or take away, not their whole windows.
    stored = {row.number: history.stored_shares(spark, folder, [row]).count() for row in log}
    assert 0 < max(stored[1], stored[2], stored[3]) < stored[0] / 2
    old, new = rebuilt["2026-12-02"], rebuilt["2026-12-04"]
    since = history.corrections_since(spark, folder, "2026-12-02 12:00:00")
    assert Counter(map(tuple, since.collect())) == paired(old, new)
    got = history.corrections(old, new)
    assert Counter(map(tuple, got.collect())) == paired(old, new)
    assert history.corrections(new, new).count() == 0

"""Hot keys: one key holding most rows is still cut into blocks and summed exactly."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tavola.functions.ids import number_rows, with_block
from tavola.functions.prefix import exclusive_running_sums, sequence_cuts
from tavola.operators import settlement
from tavola.schemas import SCHEMAS


def test_running_sums_split_a_hot_key_and_stay_exact(spark):
    # Key 0 holds 90% of the rows.
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 == 0, F.col("id") % 7 + 1).otherwise(F.lit(0)).alias("k"),
        F.col("id").alias("seq"), ((F.col("id") % 13) + 1).cast("decimal(20,3)").alias("v"))
    cuts = sequence_cuts(df, "seq", 32)
    got = exclusive_running_sums(df, "k", "seq", {"before": "v"}, cuts)
    want = df.withColumn("before", F.coalesce(F.sum("v").over(
        Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    assert sorted(tuple(r) for r in got.select("k", "seq", "before").collect()) == \
        sorted(tuple(r) for r in want.select("k", "seq", "before").collect())
    blocks = with_block(df.filter("k = 0"), "seq", cuts, "b").select("b").distinct().count()
    assert blocks >= 16


@pytest.fixture
def small_parts(spark):
    """Keep the sort's ranges apart that Spark would merge for being small."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_numbering_spreads_equal_sized_blocks(spark, small_parts):
    df = spark.range(0, 5000).select((F.col("id") * 3).alias("s"))
    out = number_rows(df, "s", 10, "n")
    rows = sorted((r["s"], r["n"]) for r in out.collect())
    assert [n for _, n in rows] == list(range(11, 5011))


def test_settlement_with_one_ingredient_in_every_order(spark):
    clock = datetime(2026, 5, 17, 22, 30, 43)
    n = 300
    orders = [(i, 1, 1, None, "created", Decimal("0"), None, clock) for i in range(1, n + 1)]
    items = [(i, i, 1 if i % 3 else 2, 1 + i % 4, Decimal("1")) for i in range(1, n + 1)]
    recipes = [(1, 1, 1, Decimal("1.000")), (2, 2, 1, Decimal("2.000")), (3, 2, 2, Decimal("1.000"))]
    ingredients = [(1, "flour", "kg", Decimal("200.000"), date(2026, 5, 1), date(2026, 6, 1), Decimal("1.00")),
                   (2, "salt", "kg", Decimal("15.000"), date(2026, 5, 1), date(2026, 6, 1), Decimal("1.00"))]
    mk = lambda name, rows: spark.createDataFrame(rows, SCHEMAS[name])
    o, it, rc, ing = mk("guest_orders", orders), mk("order_items", items), mk("recipes", recipes), mk(
        "ingredients", ingredients)
    report, _, nxt = settlement.complete_orders(o.select("order_id"), o, it, rc, ing, clock)
    got = {r["order_id"]: r["reason"] for r in report.collect()}
    stock = {1: Decimal("200"), 2: Decimal("15")}
    want = {}
    for oid, _, dish, qty, _ in sorted(items, key=lambda t: t[1]):
        need = {1: Decimal(qty)} if dish == 1 else {1: Decimal(2 * qty), 2: Decimal(qty)}
        if all(stock[k] >= v for k, v in need.items()):
            for k, v in need.items():
                stock[k] -= v
            want[oid] = None
        else:
            want[oid] = "short_stock"
    assert got == want
    assert {r["ingredient_id"]: r["stock"] for r in nxt.collect()} == stock


def test_numbering_matches_a_sort_on_random_input(spark, small_parts):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    @settings(max_examples=8, deadline=None)
    @given(st.lists(st.one_of(st.none(), st.integers(-50, 50)), min_size=1, max_size=60))
    def check(values):
        df = spark.createDataFrame([(v, i) for i, v in enumerate(values)], "s long, k long")
        got = {r["k"]: r["n"] for r in number_rows(df, "s", 0, "n", ["k"]).collect()}
        order = sorted(range(len(values)), key=lambda i: (values[i] is None, values[i] or 0, i))
        assert got == {k: pos + 1 for pos, k in enumerate(order)}

    check()

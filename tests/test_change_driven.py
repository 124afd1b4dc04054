"""Results that follow a stream of changes must not depend on its order, its cuts, or repeats."""

import random

import pytest
from pyspark.sql import functions as F

from quarry.operators.star import assortment_changes, stock_shortages
from quarry.plans.catalog import event_states, listing_states, merge_states, present_objects

rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)


def test_catalogue_is_the_same_in_any_order_of_events(spark, data_dir):
    listing, events = (spark.read.parquet(f"{data_dir}/sf0.01/{t}.parquet") for t in ("object_listing", "bucket_notifications"))
    states, _ = event_states(events)
    whole = rows(present_objects(merge_states(listing_states(listing), states)))
    parts = [states.where(F.abs(F.hash("object_name", "latest")) % 4 == k) for k in range(4)]
    for order in ([3, 1, 1, 0, 2], [0, 2, 3, 2, 1]):
        catalogue = merge_states(parts[order[0]])
        for k in order[1:]:
            catalogue = merge_states(catalogue, parts[k])
        assert rows(present_objects(merge_states(catalogue, listing_states(listing)))) == whole


def test_removals_win_ties_and_stay_removed(spark):
    listing = spark.createDataFrame([("b", "a", True, False, False, 5, "2025-01-02"), ("b", "gone", True, False, True, None, "2025-01-02")],
                                    "bucket string, object_name string, is_latest boolean, is_dir boolean, is_delete_marker boolean, size long, t string")
    listing = listing.withColumn("last_modified", F.col("t").cast("timestamp_ntz"))
    body = lambda name, key, time, size: (f'{{"Records":[{{"eventName":"s3:Object{name}","eventTime":"{time}T00:00:00.000Z","s3":{{"bucket":{{"name":"b"}},"object":{{"key":"{key}","size":{size}}}}}}}]}}',)
    events = [body("Created:Put", "a", "2025-01-02", 9), body("Created:Put", "n+%C3%A9", "2025-01-03", 1), body("Created:Put", "gone", "2025-01-01", 2),
              body("Created:Put", "x", "2025-01-05", 3), body("Removed:Delete", "x", "2025-01-05", 3), ('{"Records":[{"cut',)]
    states, unreadable = event_states(spark.createDataFrame(events, "body string"))
    assert [(r.object_name, r.size, r.change) for r in present_objects(merge_states(listing_states(listing), states)).orderBy("object_name").collect()] == [("a", 5, "unchanged"), ("n é", 1, "added")]
    assert unreadable.count() == 1


def rounded(df):
    return sorted((r.zone, str(r.hour), r.trips, r.revenue and round(r.revenue, 4), r.mean_minutes and round(r.mean_minutes, 6)) for r in df.collect())


def test_busy_item_does_not_pair_every_line(spark):
    """A third of all lines and stock counts are of one item in one week; the join sees one row per quantity."""
    sales = spark.range(60_000).selectExpr("1L cs_item_sk", "1L cs_sold_date_sk", "2L cs_ship_date_sk", "CAST(id % 100 AS INT) cs_quantity", "IF(id % 2 = 0, 7L, NULL) cs_promo_sk")
    stock = spark.range(6_000).selectExpr("1L inv_item_sk", "1L inv_date_sk", "id % 2 inv_warehouse_sk", "CAST(id % 50 AS INT) inv_quantity_on_hand")
    dates = spark.createDataFrame([(1, "2000-01-01", 5), (2, "2000-01-09", 6)], "d_date_sk long, d_date string, d_week_seq int").withColumn("d_date", F.col("d_date").cast("date"))
    found = stock_shortages(sales, stock, dates, spark.createDataFrame([(7,)], "p_promo_sk long")).collect()
    want = {w: [0, 0, 0] for w in (0, 1)}
    for held in range(50):
        for quantity in range(held + 1, 100):
            pairs = 600 * 120
            one = want[held % 2]
            one[0], one[1], one[2] = one[0] + pairs, one[1] + pairs * (quantity % 2 == 0), one[2] + pairs * (quantity - held)
    assert {r.warehouse_sk: [r.total, r.promo, r.missing_units] for r in found} == want


def test_assortment_takes_nulls_for_equal(spark):
    schema = "year int, brand_id int, class_id int, category_id int"
    one = [(2000, 1, None, None), (2001, 1, None, None), (2001, 2, None, 3), (2003, 1, 1, 1)]
    other = [(2000, None, None, None), (2001, 1, None, None), (2001, 1, None, None)]
    changes = assortment_changes([spark.createDataFrame(one, schema), spark.createDataFrame(other, schema)])
    assert rows(changes) == sorted([(2001, 1, None, None, "kept", True), (2001, 2, None, 3, "new", False), (2001, None, None, None, "dropped", False)], key=str)

"""Reports over the retail star schema whose tables share one file.

Every row of the file fills the struct column of the table it belongs to.  A
table is read by selecting its column, so Parquet reads no other.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import work_path
from quarry.sources.tables import read_table


class StarTables:
    """Attribute access to the star schema's tables: ``StarTables(spark, root).item``."""

    def __init__(self, spark, root):
        self._rows = read_table(spark, root, "retail_star")

    def __getattr__(self, name: str) -> DataFrame:
        return self._rows.where(F.col(name).isNotNull()).select(f"{name}.*")


# --------------------------------------------------------------------------- stock_shortages

def stock_shortages(sales: DataFrame, inventory: DataFrame, dates: DataFrame, promotions: DataFrame, least_days: int = 5) -> DataFrame:
    """Order lines that a warehouse's stock of the same item and week could not have filled.

    Lines of one item, week and quantity are counted before the join, and so are
    equal stock counts.  A busy item therefore meets its stock once per quantity
    ordered, not once per line, and the condition on quantities is checked there.
    """
    dates = dates.select("d_date_sk", "d_date", "d_week_seq")
    date = lambda key, *names: dates.toDF(key, *names)
    lines = (sales.where("cs_quantity IS NOT NULL").join(date("cs_sold_date_sk", "sold", "week_seq"), "cs_sold_date_sk")
             .join(date("cs_ship_date_sk", "shipped", "ship_week"), "cs_ship_date_sk").where(F.date_diff("shipped", "sold") > least_days)
             .join(promotions.select(F.col("p_promo_sk").alias("cs_promo_sk"), F.lit(True).alias("promoted")), "cs_promo_sk", "left")
             .groupBy(F.col("cs_item_sk").alias("item_sk"), "week_seq", F.col("cs_quantity").alias("wanted"))
             .agg(F.count("*").alias("lines"), F.count("promoted").alias("promo_lines")))
    stock = (inventory.where("inv_quantity_on_hand IS NOT NULL").join(date("inv_date_sk", "counted", "week_seq"), "inv_date_sk")
             .groupBy(F.col("inv_item_sk").alias("item_sk"), F.col("inv_warehouse_sk").alias("warehouse_sk"), "week_seq", F.col("inv_quantity_on_hand").alias("held"))
             .agg(F.count("*").alias("counts")))
    short = lines.join(stock, ["item_sk", "week_seq"]).where("held < wanted")
    pairs, promo = F.col("lines") * F.col("counts"), F.col("promo_lines") * F.col("counts")
    return short.groupBy("item_sk", "warehouse_sk", "week_seq").agg(
        F.sum(pairs - promo).alias("no_promo"), F.sum(promo).alias("promo"), F.sum(pairs).alias("total"), F.sum(pairs * (F.col("wanted") - F.col("held"))).alias("missing_units"))


def stock_shortages_job(spark, root):
    t = StarTables(spark, root)
    return stock_shortages(t.catalog_sales, t.inventory, t.date_dim, t.promotion)


STOCK_SHORTAGES_SQL = """
WITH s AS (SELECT unnest(catalog_sales) FROM retail_star WHERE catalog_sales IS NOT NULL),
i AS (SELECT unnest(inventory) FROM retail_star WHERE inventory IS NOT NULL),
d AS (SELECT unnest(date_dim) FROM retail_star WHERE date_dim IS NOT NULL),
p AS (SELECT unnest(promotion) FROM retail_star WHERE promotion IS NOT NULL)
SELECT cs_item_sk AS item_sk, inv_warehouse_sk AS warehouse_sk, sold.d_week_seq AS week_seq,
       count(*) FILTER (p_promo_sk IS NULL) AS no_promo, count(p_promo_sk) AS promo, count(*) AS total,
       CAST(sum(cs_quantity - inv_quantity_on_hand) AS BIGINT) AS missing_units
FROM s JOIN d sold ON cs_sold_date_sk = sold.d_date_sk JOIN d shipped ON cs_ship_date_sk = shipped.d_date_sk
JOIN i ON inv_item_sk = cs_item_sk AND inv_quantity_on_hand < cs_quantity
JOIN d counted ON inv_date_sk = counted.d_date_sk AND counted.d_week_seq = sold.d_week_seq
LEFT JOIN p ON cs_promo_sk = p_promo_sk
WHERE date_diff('day', sold.d_date, shipped.d_date) > 5
GROUP BY 1, 2, 3
"""


# --------------------------------------------------------------------------- assortment_changes

COMBINATION = ["year", "brand_id", "class_id", "category_id"]


def assortments(channels: list[DataFrame], items: DataFrame, dates: DataFrame) -> list[DataFrame]:
    """Per channel, the distinct combinations sold in each year; ``channels`` have ``item_sk`` and ``date_sk``."""
    kinds = items.select(F.col("i_item_sk").alias("item_sk"), *[F.col(f"i_{c}").alias(c) for c in COMBINATION[1:]])
    years = dates.select(F.col("d_date_sk").alias("date_sk"), F.col("d_year").cast("int").alias("year"))
    # Items sold in a year are few, so sales are reduced to them before the join with the items.
    return [sales.join(years, "date_sk").select("year", "item_sk").distinct().join(kinds, "item_sk").select(COMBINATION).distinct() for sales in channels]


def assortment_changes(channels: list[DataFrame]) -> DataFrame:
    """Combinations kept, new or dropped against the year before, from one set per channel.

    Set operations compare whole rows and take nulls for equal.
    """
    this_year = reduce(DataFrame.union, channels).distinct()
    everywhere = reduce(DataFrame.intersect, channels)
    year_before = this_year.withColumn("year", F.col("year") + 1)
    years = this_year.select("year").intersect(year_before.select("year"))
    kept, new, dropped = this_year.intersect(year_before), this_year.subtract(year_before), year_before.subtract(this_year)
    parts = [rows.withColumns({"change": F.lit(change), "in_all_channels": F.lit(whole)}) for change, rows, whole in (
        ("kept", kept.intersect(everywhere), True), ("kept", kept.subtract(everywhere), False),
        ("new", new.intersect(everywhere), True), ("new", new.subtract(everywhere), False), ("dropped", dropped, False))]
    return reduce(DataFrame.union, parts).join(years, "year", "left_semi")


def assortment_changes_job(spark, root):
    t = StarTables(spark, root)
    channels = [t.store_sales.select(F.col("ss_item_sk").alias("item_sk"), F.col("ss_sold_date_sk").alias("date_sk")),
                t.catalog_sales.select(F.col("cs_item_sk").alias("item_sk"), F.col("cs_sold_date_sk").alias("date_sk")),
                t.web_sales.select(F.col("ws_item_sk").alias("item_sk"), F.col("ws_sold_date_sk").alias("date_sk"))]
    stored = []
    for number, sets in enumerate(assortments(channels, t.item, t.date_dim)):
        path = work_path(spark, "assortment", str(number))  # small sets that the report reads several times
        sets.write.parquet(path)
        stored.append(spark.read.parquet(path))
    return assortment_changes(stored)


ASSORTMENT_CHANGES_SQL = """
WITH d AS (SELECT unnest(date_dim) FROM retail_star WHERE date_dim IS NOT NULL),
i AS (SELECT unnest(item) FROM retail_star WHERE item IS NOT NULL),
s AS (
  SELECT 1 AS channel, store_sales.ss_item_sk AS item, store_sales.ss_sold_date_sk AS day FROM retail_star WHERE store_sales IS NOT NULL
  UNION ALL SELECT 2, catalog_sales.cs_item_sk, catalog_sales.cs_sold_date_sk FROM retail_star WHERE catalog_sales IS NOT NULL
  UNION ALL SELECT 4, web_sales.ws_item_sk, web_sales.ws_sold_date_sk FROM retail_star WHERE web_sales IS NOT NULL),
c AS (SELECT d_year AS year, i_brand_id AS brand_id, i_class_id AS class_id, i_category_id AS category_id, bit_or(channel) AS channels
      FROM s JOIN i ON item = i_item_sk JOIN d ON day = d_date_sk GROUP BY ALL),
y AS (SELECT DISTINCT year FROM c),
b AS (SELECT year, brand_id, class_id, category_id, channels, true AS now FROM c UNION ALL SELECT year + 1, brand_id, class_id, category_id, 0, false FROM c)
SELECT CAST(year AS INTEGER) AS year, brand_id, class_id, category_id,
       CASE WHEN bool_and(now) THEN 'new' WHEN bool_or(now) THEN 'kept' ELSE 'dropped' END AS change, bit_or(channels) = 7 AS in_all_channels
FROM b WHERE year IN (SELECT year FROM y) AND year - 1 IN (SELECT year FROM y) GROUP BY 1, 2, 3, 4
"""

"""Retail decision-support reports over the order star schema.

Sales are ``lineitem`` rows (repeats counted) joined to ``orders``; revenue is
``l_extendedprice × (1 − l_discount)``; the sales channel comes from the order
priority and the outlet is the supplier.  Each report is a lazy DataFrame:
filters reach the Parquet scans, aggregations are partial (map-side) before
their shuffle, and whole-group figures are computed as small aggregates joined
back rather than as windows over fact rows, so a hot key never lands all of its
rows in one task.  Only ``nation`` and ``region`` (fixed, tiny) are broadcast
by hint; every other join side is left to AQE's size-checked broadcast.

Every report has a ``*_SQL`` twin: the same result stated in plain SQL over the
tables as named views, used by the tests as an independent oracle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import channel, revenue
from quarry.sources.tables import Tables

CHANNEL_SQL = (
    "CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH') THEN 'store' "
    "WHEN o_orderpriority = '3-MEDIUM' THEN 'catalog' ELSE 'web' END"
)


def sales(lineitem: DataFrame, orders: DataFrame) -> DataFrame:
    """Line rows joined to their orders, with revenue and channel columns."""
    return (
        lineitem.join(orders, lineitem.l_orderkey == orders.o_orderkey, "inner")
        .withColumn("revenue", revenue())
        .withColumn("channel", channel())
    )


# --------------------------------------------------------------------------- sales_summary

def sales_summary(lineitem, orders, customer, nation, region) -> DataFrame:
    """Orders, revenue, mean order value and units per (customer region, order month)."""
    geo = nation.join(F.broadcast(region), nation.n_regionkey == region.r_regionkey).select(
        "n_nationkey", F.col("r_name").alias("region")
    )
    cust = customer.select("c_custkey", "c_nationkey").join(
        F.broadcast(geo), F.col("c_nationkey") == F.col("n_nationkey")
    )
    return (
        sales(lineitem.select("l_orderkey", "l_extendedprice", "l_discount", "l_quantity"),
              orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority"))
        .join(cust, F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("region", F.date_format("o_orderdate", "yyyy-MM").alias("month"))
        .agg(
            F.count_distinct("o_orderkey").alias("orders"),
            F.sum("revenue").alias("revenue"),
            F.sum("l_quantity").alias("units"),
        )
        .select("region", "month", "orders", "revenue",
                (F.col("revenue") / F.col("orders")).alias("avg_order_value"), "units")
    )


SALES_SUMMARY_SQL = """
SELECT r_name AS region, strftime(o_orderdate, '%Y-%m') AS month,
       count(DISTINCT o_orderkey) AS orders,
       sum(l_extendedprice * (1 - l_discount)) AS revenue,
       sum(l_extendedprice * (1 - l_discount)) / count(DISTINCT o_orderkey) AS avg_order_value,
       sum(l_quantity) AS units
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN nation ON c_nationkey = n_nationkey
JOIN region ON n_regionkey = r_regionkey
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- segment_analysis

def segment_analysis(customer, orders) -> DataFrame:
    """Distinct customers, orders and revenue per market segment, customers without orders kept."""
    return (
        customer.select("c_custkey", "c_mktsegment")
        .join(orders.select("o_orderkey", "o_custkey", "o_totalprice"),
              F.col("c_custkey") == F.col("o_custkey"), "left")
        .groupBy(F.col("c_mktsegment").alias("segment"))
        .agg(
            F.count_distinct("c_custkey").alias("customers"),
            F.count_distinct("o_orderkey").alias("orders"),
            F.sum("o_totalprice").alias("revenue"),
        )
    )


SEGMENT_ANALYSIS_SQL = """
SELECT c_mktsegment AS segment, count(DISTINCT c_custkey) AS customers,
       count(DISTINCT o_orderkey) AS orders, sum(o_totalprice) AS revenue
FROM customer LEFT JOIN orders ON c_custkey = o_custkey
GROUP BY 1
"""


# --------------------------------------------------------------------------- customer_tiers

def customer_tiers(customer, orders, gold: float = 3000.0, silver: float = 1500.0) -> DataFrame:
    """Customers and revenue per spend tier; strict comparisons, so exactly ``gold`` is Silver.

    Spend is taken from orders alone, so an order whose customer row is missing
    still counts toward its key.
    """
    spend = (
        orders.filter(F.col("o_custkey").isNotNull())
        .groupBy("o_custkey")
        .agg(F.sum("o_totalprice").alias("spend"))
    )
    tier = (F.when(F.col("spend") > gold, "Gold").when(F.col("spend") > silver, "Silver")
            .otherwise("Bronze"))
    return spend.groupBy(tier.alias("tier")).agg(
        F.count("*").alias("customers"), F.sum("spend").alias("revenue")
    )


CUSTOMER_TIERS_SQL = """
WITH spend AS (
  SELECT o_custkey, sum(o_totalprice) AS spend FROM orders
  WHERE o_custkey IS NOT NULL GROUP BY o_custkey)
SELECT CASE WHEN spend > 3000 THEN 'Gold' WHEN spend > 1500 THEN 'Silver' ELSE 'Bronze' END AS tier,
       count(*) AS customers, sum(spend) AS revenue
FROM spend GROUP BY 1
"""


# --------------------------------------------------------------------------- revenue_share

def revenue_share(lineitem, part) -> DataFrame:
    """Revenue per (brand, type) with its percentage of the grand total and of its brand."""
    joined = lineitem.select("l_partkey", "l_extendedprice", "l_discount").join(
        part.select("p_partkey", "p_brand", "p_type"), F.col("l_partkey") == F.col("p_partkey")
    )
    grouped = joined.groupBy("p_brand", "p_type").agg(F.sum(revenue()).alias("revenue"))
    # brand totals and the grand total are aggregates of the (small) grouped rows
    brand = grouped.groupBy(F.col("p_brand").alias("b_brand")).agg(
        F.sum("revenue").alias("brand_revenue"))
    total = grouped.agg(F.sum("revenue")).scalar()
    return (
        grouped.join(brand, grouped.p_brand.eqNullSafe(brand.b_brand), "left")
        .select(
            "p_brand", "p_type", "revenue",
            (F.lit(100.0) * F.try_divide(F.col("revenue"), total)).alias("pct_of_total"),
            (F.lit(100.0) * F.try_divide(F.col("revenue"), F.col("brand_revenue"))).alias("pct_of_brand"),
        )
    )


REVENUE_SHARE_SQL = """
WITH g AS (
  SELECT p_brand, p_type, sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM lineitem JOIN part ON l_partkey = p_partkey GROUP BY 1, 2)
SELECT p_brand, p_type, revenue,
       100.0 * revenue / nullif(sum(revenue) OVER (), 0) AS pct_of_total,
       100.0 * revenue / nullif(sum(revenue) OVER (PARTITION BY p_brand), 0) AS pct_of_brand
FROM g
"""


# --------------------------------------------------------------------------- star_report

def star_report(lineitem, orders, customer, part, month: int = 11, segment: str = "BUILDING",
                size_from: int = 1, size_to: int = 10) -> DataFrame:
    """Revenue and lines per (year, brand) for one order month, one segment and a part-size band."""
    o = orders.select("o_orderkey", "o_custkey", "o_orderdate").filter(
        F.month("o_orderdate") == month)
    c = customer.select("c_custkey", "c_mktsegment").filter(F.col("c_mktsegment") == segment)
    p = part.select("p_partkey", "p_brand", "p_size").filter(
        F.col("p_size").between(size_from, size_to))
    return (
        lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
        .join(o, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(c, F.col("o_custkey") == F.col("c_custkey"))
        .join(p, F.col("l_partkey") == F.col("p_partkey"))
        .groupBy(F.year("o_orderdate").cast("int").alias("year"), "p_brand")
        .agg(F.sum(revenue()).alias("revenue"), F.count("*").alias("lines"))
    )


STAR_REPORT_SQL = """
SELECT CAST(year(o_orderdate) AS INTEGER) AS year, p_brand,
       sum(l_extendedprice * (1 - l_discount)) AS revenue, count(*) AS lines
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
JOIN customer ON o_custkey = c_custkey
JOIN part ON l_partkey = p_partkey
WHERE month(o_orderdate) = 11 AND c_mktsegment = 'BUILDING' AND p_size BETWEEN 1 AND 10
GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- versus_group_average

def versus_group_average(lineitem, orders, factor: float = 1.2) -> DataFrame:
    """(customer, outlet) pairs whose returns exceed ``factor`` × the outlet's mean per returning customer."""
    returns = (
        lineitem.filter(F.col("l_returnflag") == "R")
        .select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount")
        .join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey", "l_suppkey")
        .agg(F.sum(revenue()).alias("return_amount"))
    )
    outlet = returns.groupBy(F.col("l_suppkey").alias("a_suppkey")).agg(
        F.avg("return_amount").alias("outlet_avg"))
    return (
        returns.join(outlet, returns.l_suppkey.eqNullSafe(outlet.a_suppkey))
        .filter(F.col("return_amount") > F.lit(factor) * F.col("outlet_avg"))
        .select("o_custkey", "l_suppkey", "return_amount", "outlet_avg")
    )


VERSUS_GROUP_AVERAGE_SQL = """
WITH r AS (
  SELECT o_custkey, l_suppkey, sum(l_extendedprice * (1 - l_discount)) AS return_amount
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE l_returnflag = 'R' GROUP BY 1, 2),
a AS (SELECT *, avg(return_amount) OVER (PARTITION BY l_suppkey) AS outlet_avg FROM r)
SELECT o_custkey, l_suppkey, return_amount, outlet_avg FROM a
WHERE return_amount > 1.2 * outlet_avg
"""


# --------------------------------------------------------------------------- period_growth

def period_growth(lineitem, orders) -> DataFrame:
    """Customers whose web revenue grew faster than their store revenue from year y to y + 1."""
    s = sales(lineitem.select("l_orderkey", "l_extendedprice", "l_discount"),
              orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority"))
    s = s.withColumn("year", F.year("o_orderdate").cast("int"))
    yearly = s.groupBy("o_custkey", "year").agg(
        F.sum(F.when(F.col("channel") == "store", F.col("revenue"))).alias("store_rev"),
        F.sum(F.when(F.col("channel") == "web", F.col("revenue"))).alias("web_rev"),
    )
    years = s.select(F.col("year").alias("next_year")).where("next_year IS NOT NULL").distinct()
    nxt = yearly.select(
        F.col("o_custkey").alias("n_custkey"), F.col("year").alias("n_year"),
        F.col("store_rev").alias("n_store"), F.col("web_rev").alias("n_web"))
    base = yearly.filter((F.col("store_rev") > 0) & (F.col("web_rev") > 0)).join(
        years, F.col("next_year") == F.col("year") + 1, "left_semi")
    out = base.join(
        nxt, (F.col("o_custkey") == F.col("n_custkey")) & (F.col("n_year") == F.col("year") + 1), "left"
    ).select(
        "o_custkey", "year",
        (F.coalesce(F.col("n_store"), F.lit(0.0)) / F.col("store_rev")).alias("store_growth"),
        (F.coalesce(F.col("n_web"), F.lit(0.0)) / F.col("web_rev")).alias("web_growth"),
    )
    return out.filter(F.col("web_growth") > F.col("store_growth"))


PERIOD_GROWTH_SQL = f"""
WITH s AS (
  SELECT o_custkey, CAST(year(o_orderdate) AS INTEGER) AS year, {CHANNEL_SQL} AS channel,
         l_extendedprice * (1 - l_discount) AS revenue
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey),
y AS (
  SELECT o_custkey, year,
         sum(CASE WHEN channel = 'store' THEN revenue END) AS store_rev,
         sum(CASE WHEN channel = 'web' THEN revenue END) AS web_rev
  FROM s GROUP BY 1, 2),
g AS (
  SELECT a.o_custkey, a.year,
         coalesce(b.store_rev, 0) / a.store_rev AS store_growth,
         coalesce(b.web_rev, 0) / a.web_rev AS web_growth
  FROM y a LEFT JOIN y b ON a.o_custkey = b.o_custkey AND b.year = a.year + 1
  WHERE a.store_rev > 0 AND a.web_rev > 0
    AND a.year + 1 IN (SELECT year FROM s WHERE year IS NOT NULL))
SELECT * FROM g WHERE web_growth > store_growth
"""


# --------------------------------------------------------------------------- channel_profit_rollup

def channel_profit_rollup(lineitem, orders) -> DataFrame:
    """Sales, returns and profit per (channel, outlet), per channel, and in total."""
    s = sales(lineitem.select("l_orderkey", "l_suppkey", "l_extendedprice", "l_discount", "l_returnflag"),
              orders.select("o_orderkey", "o_orderpriority"))
    s = s.withColumn("outlet", F.col("l_suppkey"))
    rolled = s.rollup("channel", "outlet").agg(
        F.sum("revenue").alias("sales"),
        F.sum(F.when(F.col("l_returnflag") == "R", F.coalesce("revenue", F.lit(0.0))).otherwise(F.lit(0.0))).alias("returns"),
        F.grouping_id().alias("gid"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        "channel", "outlet", level.alias("level"), "sales", "returns",
        (F.col("sales") - F.col("returns")).alias("profit"),
    )


CHANNEL_PROFIT_ROLLUP_SQL = f"""
WITH s AS (
  SELECT {CHANNEL_SQL} AS channel, l_suppkey AS outlet,
         l_extendedprice * (1 - l_discount) AS amount,
         CASE WHEN l_returnflag = 'R' THEN coalesce(l_extendedprice * (1 - l_discount), 0.0) ELSE 0.0 END AS ret
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT channel, outlet, 0 AS level, sum(amount) AS sales, sum(ret) AS returns, sum(amount) - sum(ret) AS profit
FROM s GROUP BY channel, outlet
UNION ALL
SELECT channel, NULL, 1, sum(amount), sum(ret), sum(amount) - sum(ret) FROM s GROUP BY channel
UNION ALL
SELECT NULL, NULL, 2, sum(amount), sum(ret), sum(amount) - sum(ret) FROM s
"""


# --------------------------------------------------------------------------- seasonal_deviation

def seasonal_deviation(lineitem, orders, part, threshold: float = 0.1) -> DataFrame:
    """Brand months more than ``threshold`` away from the brand's monthly mean that year, with neighbours."""
    monthly = (
        lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
        .join(orders.select("o_orderkey", "o_orderdate").filter(F.col("o_orderdate").isNotNull()),
              F.col("l_orderkey") == F.col("o_orderkey"))
        .join(part.select("p_partkey", "p_brand"), F.col("l_partkey") == F.col("p_partkey"))
        .groupBy("p_brand", F.year("o_orderdate").cast("int").alias("year"),
                 F.month("o_orderdate").cast("int").alias("month"))
        .agg(F.sum(revenue()).alias("rev"))
    )
    # windows run over monthly aggregates: a brand has at most one row per month
    by_year = Window.partitionBy("p_brand", "year")
    by_brand = Window.partitionBy("p_brand").orderBy("year", "month")
    return (
        monthly.withColumn("year_avg", F.avg("rev").over(by_year))
        .withColumn("prev_rev", F.lag("rev").over(by_brand))
        .withColumn("next_rev", F.lead("rev").over(by_brand))
        .withColumn("n_prev", F.lag(F.lit(1)).over(by_brand))
        .withColumn("n_next", F.lead(F.lit(1)).over(by_brand))
        .filter(F.col("n_prev").isNotNull() & F.col("n_next").isNotNull())
        .filter((F.col("year_avg") > 0)
                & (F.abs(F.col("rev") - F.col("year_avg")) / F.col("year_avg") > threshold))
        .select("p_brand", "year", "month", "rev", "year_avg", "prev_rev", "next_rev")
    )


SEASONAL_DEVIATION_SQL = """
WITH m AS (
  SELECT p_brand, CAST(year(o_orderdate) AS INTEGER) AS year, CAST(month(o_orderdate) AS INTEGER) AS month,
         sum(l_extendedprice * (1 - l_discount)) AS rev
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN part ON l_partkey = p_partkey
  WHERE o_orderdate IS NOT NULL
  GROUP BY 1, 2, 3),
w AS (
  SELECT *, avg(rev) OVER (PARTITION BY p_brand, year) AS year_avg,
         lag(rev) OVER (PARTITION BY p_brand ORDER BY year, month) AS prev_rev,
         lead(rev) OVER (PARTITION BY p_brand ORDER BY year, month) AS next_rev,
         row_number() OVER (PARTITION BY p_brand ORDER BY year, month) AS rn,
         count(*) OVER (PARTITION BY p_brand) AS cnt
  FROM m)
SELECT p_brand, year, month, rev, year_avg, prev_rev, next_rev FROM w
WHERE rn > 1 AND rn < cnt AND year_avg > 0 AND abs(rev - year_avg) / year_avg > 0.1
"""


# --------------------------------------------------------------------------- hierarchy_rank

def hierarchy_rank(lineitem, part) -> DataFrame:
    """Revenue rolled up brand → type → total, each row ranked within its parent."""
    rolled = (
        lineitem.select("l_partkey", "l_extendedprice", "l_discount")
        .join(part.select("p_partkey", "p_type", "p_brand"), F.col("l_partkey") == F.col("p_partkey"))
        .rollup("p_type", "p_brand")
        .agg(F.sum(revenue()).alias("revenue"), F.grouping_id().alias("gid"))
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    rolled = rolled.withColumn("level", level)
    parent = F.when(F.col("level") == 0, F.col("p_type"))
    w = Window.partitionBy("level", parent).orderBy(F.desc("revenue"))
    return rolled.select("p_type", "p_brand", "level", "revenue",
                         F.rank().over(w).cast("int").alias("rank_in_parent"))


HIERARCHY_RANK_SQL = """
WITH j AS (
  SELECT p_type, p_brand, l_extendedprice * (1 - l_discount) AS rev
  FROM lineitem JOIN part ON l_partkey = p_partkey),
r AS (
  SELECT p_type, p_brand, 0 AS level, sum(rev) AS revenue FROM j GROUP BY 1, 2
  UNION ALL SELECT p_type, NULL, 1, sum(rev) FROM j GROUP BY 1
  UNION ALL SELECT NULL, NULL, 2, sum(rev) FROM j)
SELECT p_type, p_brand, level, revenue,
       CAST(rank() OVER (PARTITION BY level, CASE WHEN level = 0 THEN p_type END
                         ORDER BY revenue DESC) AS INTEGER) AS rank_in_parent
FROM r
"""


# --------------------------------------------------------------------------- channel_overlap

def channel_overlap(orders) -> DataFrame:
    """Per order year: customers, those buying in all three channels, in exactly one, and store only."""
    per_customer = (
        orders.filter(F.col("o_custkey").isNotNull())
        .select("o_custkey", F.year("o_orderdate").cast("int").alias("year"), channel().alias("channel"))
        .groupBy("year", "o_custkey")
        .agg(F.count_distinct("channel").alias("n"),
             F.max(F.col("channel") == "store").alias("has_store"))
    )
    return per_customer.groupBy("year").agg(
        F.count("*").alias("customers"),
        F.count(F.when(F.col("n") == 3, 1)).alias("all_channels"),
        F.count(F.when(F.col("n") == 1, 1)).alias("one_channel"),
        F.count(F.when((F.col("n") == 1) & F.col("has_store"), 1)).alias("store_only"),
    )


CHANNEL_OVERLAP_SQL = f"""
WITH c AS (
  SELECT CAST(year(o_orderdate) AS INTEGER) AS year, o_custkey,
         count(DISTINCT {CHANNEL_SQL}) AS n,
         bool_or({CHANNEL_SQL} = 'store') AS has_store
  FROM orders WHERE o_custkey IS NOT NULL GROUP BY 1, 2)
SELECT year, count(*) AS customers,
       count(*) FILTER (WHERE n = 3) AS all_channels,
       count(*) FILTER (WHERE n = 1) AS one_channel,
       count(*) FILTER (WHERE n = 1 AND has_store) AS store_only
FROM c GROUP BY year
"""


# --------------------------------------------------------------------------- return_repurchase_chain

def return_repurchase_chain(lineitem, orders) -> DataFrame:
    """Parts that customers returned and bought again later, with return and rebuy quantity statistics.

    Per (customer, part) pair two small aggregates decide everything: a return
    line starts a chain when some line of the pair is dated after it (the
    pair's latest date is later), and a line closes a chain when some return of
    the pair is dated before it (the pair's earliest return is earlier).  The
    aggregates are joined back to the lines, so no pair is ever expanded into
    all (return, rebuy) combinations.
    """
    lines = lineitem.select("l_orderkey", "l_partkey", "l_quantity", "l_returnflag").join(
        orders.select("o_orderkey", "o_custkey", F.to_date("o_orderdate").alias("d")),
        F.col("l_orderkey") == F.col("o_orderkey"),
    ).withColumn("is_return", F.coalesce(F.col("l_returnflag") == "R", F.lit(False)))
    pair = lines.groupBy(F.col("o_custkey").alias("k_cust"), F.col("l_partkey").alias("k_part")).agg(
        F.min(F.when(F.col("is_return"), F.col("d"))).alias("first_return"),
        F.max("d").alias("last_date"),
    ).filter(F.col("first_return").isNotNull() & (F.col("last_date") > F.col("first_return")))
    tagged = lines.join(
        pair, (F.col("o_custkey") == F.col("k_cust")) & (F.col("l_partkey") == F.col("k_part"))
    ).select(
        "l_partkey", "o_custkey", "l_quantity",
        (F.col("is_return") & (F.col("d") < F.col("last_date"))).alias("starts"),
        (F.col("d") > F.col("first_return")).alias("closes"),
    )
    return tagged.groupBy("l_partkey").agg(
        F.count_distinct("o_custkey").alias("chains"),
        F.avg(F.when(F.col("starts"), F.col("l_quantity"))).alias("return_qty_avg"),
        F.stddev_samp(F.when(F.col("starts"), F.col("l_quantity"))).alias("return_qty_stddev"),
        F.avg(F.when(F.col("closes"), F.col("l_quantity"))).alias("rebuy_qty_avg"),
    )


RETURN_REPURCHASE_CHAIN_SQL = """
WITH l AS (
  SELECT o_custkey, l_partkey, l_quantity, CAST(o_orderdate AS DATE) AS d,
         coalesce(l_returnflag = 'R', false) AS is_return
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey),
r AS (SELECT * FROM l WHERE is_return),
starts AS (
  SELECT * FROM r WHERE EXISTS (
    SELECT 1 FROM l b WHERE b.o_custkey = r.o_custkey AND b.l_partkey = r.l_partkey AND b.d > r.d)),
closes AS (
  SELECT * FROM l WHERE EXISTS (
    SELECT 1 FROM r WHERE r.o_custkey = l.o_custkey AND r.l_partkey = l.l_partkey AND l.d > r.d))
SELECT s.l_partkey, s.chains, s.return_qty_avg, s.return_qty_stddev, c.rebuy_qty_avg
FROM (SELECT l_partkey, count(DISTINCT o_custkey) AS chains, avg(l_quantity) AS return_qty_avg,
             stddev_samp(l_quantity) AS return_qty_stddev FROM starts GROUP BY 1) s
JOIN (SELECT l_partkey, avg(l_quantity) AS rebuy_qty_avg FROM closes GROUP BY 1) c
  ON s.l_partkey = c.l_partkey
"""


# --------------------------------------------------------------------------- latency_buckets

def latency_buckets(lineitem, orders) -> DataFrame:
    """Shipment counts per (channel, outlet) in five order-to-ship delay bands."""
    s = lineitem.select("l_orderkey", "l_suppkey", "l_shipdate").join(
        orders.select("o_orderkey", "o_orderdate", "o_orderpriority"),
        F.col("l_orderkey") == F.col("o_orderkey"),
    )
    delay = F.datediff(F.to_date("l_shipdate"), F.to_date("o_orderdate"))
    s = s.select(channel().alias("channel"), F.col("l_suppkey").alias("outlet"), delay.alias("delay"))

    def band(cond):
        return F.count(F.when(cond, 1))

    d = F.col("delay")
    return s.groupBy("channel", "outlet").agg(
        band(d <= 30).alias("d30"),
        band((d > 30) & (d <= 60)).alias("d60"),
        band((d > 60) & (d <= 90)).alias("d90"),
        band((d > 90) & (d <= 120)).alias("d120"),
        band(d > 120).alias("over120"),
    )


LATENCY_BUCKETS_SQL = f"""
WITH s AS (
  SELECT {CHANNEL_SQL} AS channel, l_suppkey AS outlet,
         datediff('day', CAST(o_orderdate AS DATE), CAST(l_shipdate AS DATE)) AS delay
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey)
SELECT channel, outlet,
       count(*) FILTER (WHERE delay <= 30) AS d30,
       count(*) FILTER (WHERE delay > 30 AND delay <= 60) AS d60,
       count(*) FILTER (WHERE delay > 60 AND delay <= 90) AS d90,
       count(*) FILTER (WHERE delay > 90 AND delay <= 120) AS d120,
       count(*) FILTER (WHERE delay > 120) AS over120
FROM s GROUP BY 1, 2
"""


# --------------------------------------------------------------------------- before_after

def before_after(lineitem, pivot: str = "1998-06-01", days: int = 30, factor: float = 1.5) -> DataFrame:
    """Per outlet, revenue shipped ``days`` before and after ``pivot``, kept when within ``factor``."""
    d = dt.datetime.fromisoformat(pivot)
    lo, hi = d - dt.timedelta(days=days), d + dt.timedelta(days=days)
    ship = F.col("l_shipdate")
    window = lineitem.select("l_suppkey", "l_shipdate", "l_extendedprice", "l_discount").filter(
        (ship >= F.lit(lo)) & (ship < F.lit(hi)))
    per = window.groupBy(F.col("l_suppkey").alias("outlet")).agg(
        F.sum(F.when(ship < F.lit(d), revenue())).alias("before"),
        F.sum(F.when(ship >= F.lit(d), revenue())).alias("after"),
    )
    ratio = F.col("after") / F.col("before")
    return (
        per.filter(F.col("before") > 0)
        .withColumn("ratio", ratio)
        .filter((F.col("ratio") >= F.lit(1.0 / factor)) & (F.col("ratio") <= F.lit(factor)))
    )


BEFORE_AFTER_SQL = """
WITH p AS (
  SELECT l_suppkey AS outlet,
         sum(CASE WHEN l_shipdate < TIMESTAMP '1998-06-01' THEN l_extendedprice * (1 - l_discount) END) AS before,
         sum(CASE WHEN l_shipdate >= TIMESTAMP '1998-06-01' THEN l_extendedprice * (1 - l_discount) END) AS after
  FROM lineitem
  WHERE l_shipdate >= TIMESTAMP '1998-05-02' AND l_shipdate < TIMESTAMP '1998-07-01'
  GROUP BY 1)
SELECT outlet, before, after, after / before AS ratio FROM p
WHERE before > 0 AND after / before >= 1.0 / 1.5 AND after / before <= 1.5
"""


# --------------------------------------------------------------------------- basket_report

def basket_report(lineitem, orders, customer, low: int = 1, high: int = 5) -> DataFrame:
    """Orders whose line count lies in [low, high], with the buying customer's name."""
    counts = lineitem.groupBy("l_orderkey").agg(F.count("*").alias("lines")).filter(
        F.col("lines").between(low, high))
    return (
        counts.join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customer.select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
        .select("o_orderkey", "o_custkey", "c_name", "lines")
    )


BASKET_REPORT_SQL = """
SELECT o_orderkey, o_custkey, c_name, lines
FROM (SELECT l_orderkey, count(*) AS lines FROM lineitem GROUP BY 1) l
JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
WHERE lines BETWEEN 1 AND 5
"""


# --------------------------------------------------------------------------- split_shipments

def split_shipments(lineitem) -> DataFrame:
    """Orders shipped from two or more outlets, counted for orders with and without returned lines."""
    per_order = lineitem.groupBy("l_orderkey").agg(
        F.count_distinct("l_suppkey").alias("outlets"),
        F.coalesce(F.max(F.col("l_returnflag") == "R"), F.lit(False)).alias("returned"),
        F.sum(revenue()).alias("revenue"),
    ).filter(F.col("outlets") >= 2)
    one = per_order.agg(
        F.count(F.when(F.col("returned"), 1)).alias("n_t"),
        F.sum(F.when(F.col("returned"), F.col("revenue"))).alias("r_t"),
        F.count(F.when(~F.col("returned"), 1)).alias("n_f"),
        F.sum(F.when(~F.col("returned"), F.col("revenue"))).alias("r_f"),
    )
    return one.select(F.inline(F.array(
        F.struct(F.lit(True).alias("with_returns"), F.col("n_t").alias("orders"), F.col("r_t").alias("revenue")),
        F.struct(F.lit(False).alias("with_returns"), F.col("n_f").alias("orders"), F.col("r_f").alias("revenue")),
    )))


SPLIT_SHIPMENTS_SQL = """
WITH o AS (
  SELECT l_orderkey, count(DISTINCT l_suppkey) AS outlets,
         coalesce(bool_or(l_returnflag = 'R'), false) AS returned,
         sum(l_extendedprice * (1 - l_discount)) AS revenue
  FROM lineitem GROUP BY 1 HAVING count(DISTINCT l_suppkey) >= 2)
SELECT w.with_returns, count(o.l_orderkey) AS orders, sum(o.revenue) AS revenue
FROM (VALUES (true), (false)) w(with_returns) LEFT JOIN o ON o.returned = w.with_returns
GROUP BY 1
"""


# --------------------------------------------------------------------------- best_and_worst

def best_and_worst(lineitem, k: int = 10) -> DataFrame:
    """The k best outlets by mean line revenue paired, rank by rank, with the k worst.

    Both ends are top-k sorts (partial top-k per task, then a merge), so no
    global window or full sort of all outlets is needed.
    """
    avg = lineitem.groupBy(F.col("l_suppkey").alias("outlet")).agg(F.avg(revenue()).alias("avg_rev"))
    best = avg.orderBy(F.desc_nulls_last("avg_rev"), F.asc_nulls_last("outlet")).limit(k)
    worst = avg.orderBy(F.asc_nulls_last("avg_rev"), F.asc_nulls_last("outlet")).limit(k)
    wb = Window.orderBy(F.desc_nulls_last("avg_rev"), F.asc_nulls_last("outlet"))
    ww = Window.orderBy(F.asc_nulls_last("avg_rev"), F.asc_nulls_last("outlet"))
    b = best.select(F.row_number().over(wb).cast("int").alias("rank"),
                    F.col("outlet").alias("best_outlet"), F.col("avg_rev").alias("best_avg"))
    w = worst.select(F.row_number().over(ww).cast("int").alias("w_rank"),
                     F.col("outlet").alias("worst_outlet"), F.col("avg_rev").alias("worst_avg"))
    return b.join(w, F.col("rank") == F.col("w_rank")).select(
        "rank", "best_outlet", "best_avg", "worst_outlet", "worst_avg")


BEST_AND_WORST_SQL = """
WITH a AS (
  SELECT l_suppkey AS outlet, avg(l_extendedprice * (1 - l_discount)) AS avg_rev
  FROM lineitem GROUP BY 1),
b AS (SELECT outlet, avg_rev, row_number() OVER (ORDER BY avg_rev DESC NULLS LAST, outlet ASC NULLS LAST) AS rk FROM a),
w AS (SELECT outlet, avg_rev, row_number() OVER (ORDER BY avg_rev ASC NULLS LAST, outlet ASC NULLS LAST) AS rk FROM a)
SELECT CAST(b.rk AS INTEGER) AS rank, b.outlet AS best_outlet, b.avg_rev AS best_avg,
       w.outlet AS worst_outlet, w.avg_rev AS worst_avg
FROM b JOIN w ON b.rk = w.rk WHERE b.rk <= 10
"""


# --------------------------------------------------------------------------- cumulative_crossover

def cumulative_crossover(lineitem, orders) -> DataFrame:
    """(part, day) pairs where the part's running web revenue exceeds its running store revenue."""
    p = F.col("o_orderpriority")
    s = (
        lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount")
        .join(orders.select("o_orderkey", "o_orderdate", "o_orderpriority")
              .filter(p.isin("1-URGENT", "2-HIGH", "4-NOT SPECIFIED", "5-LOW")
                      & F.col("o_orderdate").isNotNull()),
              F.col("l_orderkey") == F.col("o_orderkey"))
        .withColumn("is_web", p.isin("4-NOT SPECIFIED", "5-LOW"))
    )
    daily = s.groupBy("l_partkey", F.to_date("o_orderdate").alias("day")).agg(
        F.coalesce(F.sum(F.when(F.col("is_web"), revenue())), F.lit(0.0)).alias("web"),
        F.coalesce(F.sum(F.when(~F.col("is_web"), revenue())), F.lit(0.0)).alias("store"),
    )
    # running totals over daily aggregates: one row per (part, day)
    w = Window.partitionBy("l_partkey").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily.select("l_partkey", "day", F.sum("web").over(w).alias("web_cum"),
                     F.sum("store").over(w).alias("store_cum"))
        .filter(F.col("web_cum") > F.col("store_cum"))
    )


CUMULATIVE_CROSSOVER_SQL = """
WITH d AS (
  SELECT l_partkey, CAST(o_orderdate AS DATE) AS day,
         coalesce(sum(CASE WHEN o_orderpriority IN ('4-NOT SPECIFIED', '5-LOW')
                           THEN l_extendedprice * (1 - l_discount) END), 0) AS web,
         coalesce(sum(CASE WHEN o_orderpriority IN ('1-URGENT', '2-HIGH')
                           THEN l_extendedprice * (1 - l_discount) END), 0) AS store
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey
  WHERE o_orderpriority IN ('1-URGENT', '2-HIGH', '4-NOT SPECIFIED', '5-LOW') AND o_orderdate IS NOT NULL
  GROUP BY 1, 2),
c AS (
  SELECT l_partkey, day,
         sum(web) OVER (PARTITION BY l_partkey ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS web_cum,
         sum(store) OVER (PARTITION BY l_partkey ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS store_cum
  FROM d)
SELECT * FROM c WHERE web_cum > store_cum
"""


# --------------------------------------------------------------------------- inventory_variation

def inventory_variation(lineitem, threshold: float = 1.0) -> DataFrame:
    """Outlets whose daily shipped quantity varies (cov > threshold) in two consecutive months."""
    daily = lineitem.filter(F.col("l_shipdate").isNotNull()).groupBy(
        F.col("l_suppkey").alias("outlet"), F.to_date("l_shipdate").alias("day")
    ).agg(F.sum("l_quantity").alias("qty"))
    monthly = daily.groupBy(
        "outlet", F.year("day").cast("int").alias("year"), F.month("day").cast("int").alias("month")
    ).agg(F.avg("qty").alias("mean"), F.stddev_samp("qty").alias("sd"))
    monthly = monthly.select(
        "outlet", "year", "month",
        F.when(F.col("mean") != 0, F.col("sd") / F.col("mean")).alias("cov"),
        (F.col("year") * 12 + F.col("month") - 1).alias("idx"),
    ).filter(F.col("cov") > threshold)
    nxt = monthly.select(F.col("outlet").alias("n_outlet"), F.col("idx").alias("n_idx"),
                         F.col("cov").alias("cov_next"))
    return monthly.join(
        nxt, (F.col("outlet") == F.col("n_outlet")) & (F.col("n_idx") == F.col("idx") + 1)
    ).select("outlet", "year", "month", F.col("cov").alias("cov_m"), "cov_next")


INVENTORY_VARIATION_SQL = """
WITH d AS (
  SELECT l_suppkey AS outlet, CAST(l_shipdate AS DATE) AS day, sum(l_quantity) AS qty
  FROM lineitem WHERE l_shipdate IS NOT NULL GROUP BY 1, 2),
m AS (
  SELECT outlet, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month,
         CASE WHEN avg(qty) <> 0 THEN stddev_samp(qty) / avg(qty) END AS cov
  FROM d GROUP BY 1, 2, 3)
SELECT a.outlet, a.year, a.month, a.cov AS cov_m, b.cov AS cov_next
FROM m a JOIN m b ON a.outlet = b.outlet AND b.year * 12 + b.month = a.year * 12 + a.month + 1
WHERE a.cov > 1 AND b.cov > 1
"""


# --------------------------------------------------------------------------- banded_metrics

def banded_metrics(lineitem) -> DataFrame:
    """Line counts, mean unit price, distinct unit prices and mean discount in five quantity bands."""
    q = F.col("l_quantity")
    band = None
    for b in range(1, 6):
        cond = (q >= (b - 1) * 10 + 1) & (q <= b * 10)
        band = F.when(cond, b) if band is None else band.when(cond, b)
    unit = F.when(q != 0, F.col("l_extendedprice") / q)
    return (
        lineitem.select(band.alias("band"), unit.alias("unit"), "l_discount")
        .filter(F.col("band").isNotNull())
        .groupBy("band")
        .agg(F.count("*").alias("lines"), F.avg("unit").alias("avg_price"),
             F.count_distinct("unit").alias("distinct_prices"), F.avg("l_discount").alias("avg_discount"))
        .withColumn("band", F.col("band").cast("int"))
    )


BANDED_METRICS_SQL = """
WITH b AS (
  SELECT CASE WHEN l_quantity >= 1 AND l_quantity <= 10 THEN 1
              WHEN l_quantity >= 11 AND l_quantity <= 20 THEN 2
              WHEN l_quantity >= 21 AND l_quantity <= 30 THEN 3
              WHEN l_quantity >= 31 AND l_quantity <= 40 THEN 4
              WHEN l_quantity >= 41 AND l_quantity <= 50 THEN 5 END AS band,
         CASE WHEN l_quantity <> 0 THEN l_extendedprice / l_quantity END AS unit, l_discount
  FROM lineitem)
SELECT CAST(band AS INTEGER) AS band, count(*) AS lines, avg(unit) AS avg_price,
       count(DISTINCT unit) AS distinct_prices, avg(l_discount) AS avg_discount
FROM b WHERE band IS NOT NULL GROUP BY 1
"""


# --------------------------------------------------------------------------- all_channel_totals

WEEKDAYS = ("sun", "mon", "tue", "wed", "thu", "fri", "sat")


def all_channel_totals(lineitem, orders, part) -> DataFrame:
    """Revenue per (channel, order year) in weekday columns, plus a count of lines missing their part."""
    s = sales(lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount"),
              orders.select("o_orderkey", "o_orderdate", "o_orderpriority"))
    s = s.join(part.select("p_partkey"), F.col("l_partkey") == F.col("p_partkey"), "left")
    dow = F.dayofweek("o_orderdate")  # 1 = Sunday
    cols = [F.sum(F.when(dow == i + 1, F.col("revenue")).otherwise(F.lit(0.0))).alias(name)
            for i, name in enumerate(WEEKDAYS)]
    out = s.groupBy("channel", F.year("o_orderdate").cast("int").alias("year")).agg(
        *cols, F.count(F.when(F.col("p_partkey").isNull(), 1)).alias("missing_part"))
    total = sum((F.coalesce(F.col(n), F.lit(0.0)) for n in WEEKDAYS[1:]), F.coalesce(F.col("sun"), F.lit(0.0)))
    return out.select("channel", "year", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in WEEKDAYS],
                      total.alias("total"), "missing_part")


ALL_CHANNEL_TOTALS_SQL = f"""
WITH s AS (
  SELECT {CHANNEL_SQL} AS channel, CAST(year(o_orderdate) AS INTEGER) AS year,
         dayofweek(o_orderdate) AS dow, l_extendedprice * (1 - l_discount) AS rev, p_partkey
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey LEFT JOIN part ON l_partkey = p_partkey),
g AS (
  SELECT channel, year,
    coalesce(sum(CASE WHEN dow = 0 THEN rev ELSE 0 END), 0) AS sun,
    coalesce(sum(CASE WHEN dow = 1 THEN rev ELSE 0 END), 0) AS mon,
    coalesce(sum(CASE WHEN dow = 2 THEN rev ELSE 0 END), 0) AS tue,
    coalesce(sum(CASE WHEN dow = 3 THEN rev ELSE 0 END), 0) AS wed,
    coalesce(sum(CASE WHEN dow = 4 THEN rev ELSE 0 END), 0) AS thu,
    coalesce(sum(CASE WHEN dow = 5 THEN rev ELSE 0 END), 0) AS fri,
    coalesce(sum(CASE WHEN dow = 6 THEN rev ELSE 0 END), 0) AS sat,
    count(*) FILTER (WHERE p_partkey IS NULL) AS missing_part
  FROM s GROUP BY 1, 2)
SELECT channel, year, sun, mon, tue, wed, thu, fri, sat,
       sun + mon + tue + wed + thu + fri + sat AS total, missing_part FROM g
"""


# --------------------------------------------------------------------------- channel_parity

def channel_parity(lineitem, orders, tolerance: float = 0.1) -> DataFrame:
    """(part, year) pairs whose three channel revenues each lie within ``tolerance`` of their mean."""
    s = sales(lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount"),
              orders.select("o_orderkey", "o_orderdate", "o_orderpriority"))

    def chan(name):
        return F.sum(F.when(F.col("channel") == name, F.col("revenue")).otherwise(F.lit(0.0)))

    g = s.groupBy("l_partkey", F.year("o_orderdate").cast("int").alias("year")).agg(
        chan("store").alias("store_rev"), chan("catalog").alias("catalog_rev"), chan("web").alias("web_rev"))
    g = g.select(*[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c.endswith("_rev") else c
                   for c in g.columns])
    g = g.withColumn("mean_rev", (F.col("store_rev") + F.col("catalog_rev") + F.col("web_rev")) / 3.0)
    lo, hi = F.lit(1.0 - tolerance) * F.col("mean_rev"), F.lit(1.0 + tolerance) * F.col("mean_rev")
    keep = F.lit(True)
    for c in ("store_rev", "catalog_rev", "web_rev"):
        keep = keep & (F.col(c) > 0) & (F.col(c) >= lo) & (F.col(c) <= hi)
    return g.filter(keep).withColumn("store_share", F.col("store_rev") / (F.lit(3.0) * F.col("mean_rev")))


CHANNEL_PARITY_SQL = f"""
WITH g AS (
  SELECT l_partkey, CAST(year(o_orderdate) AS INTEGER) AS year,
    coalesce(sum(CASE WHEN {CHANNEL_SQL} = 'store' THEN l_extendedprice * (1 - l_discount) ELSE 0 END), 0) AS store_rev,
    coalesce(sum(CASE WHEN {CHANNEL_SQL} = 'catalog' THEN l_extendedprice * (1 - l_discount) ELSE 0 END), 0) AS catalog_rev,
    coalesce(sum(CASE WHEN {CHANNEL_SQL} = 'web' THEN l_extendedprice * (1 - l_discount) ELSE 0 END), 0) AS web_rev
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY 1, 2),
m AS (SELECT *, (store_rev + catalog_rev + web_rev) / 3.0 AS mean_rev FROM g)
SELECT l_partkey, year, store_rev, catalog_rev, web_rev, mean_rev, store_rev / (3.0 * mean_rev) AS store_share
FROM m WHERE store_rev > 0 AND catalog_rev > 0 AND web_rev > 0
  AND store_rev BETWEEN 0.9 * mean_rev AND 1.1 * mean_rev
  AND catalog_rev BETWEEN 0.9 * mean_rev AND 1.1 * mean_rev
  AND web_rev BETWEEN 0.9 * mean_rev AND 1.1 * mean_rev
"""


# --------------------------------------------------------------------------- customer_cohorts

def frequent_parts(lines: DataFrame, parts: DataFrame, min_orders: int) -> DataFrame:
    """Those of ``parts`` (b_partkey) that are in more than ``min_orders`` distinct orders of one year, as f_partkey."""
    return (
        lines.join(parts, F.col("l_partkey") == F.col("b_partkey"), "left_semi")
        .groupBy("l_partkey", F.year("o_orderdate").alias("y"))
        .agg(F.count_distinct("o_orderkey").alias("n"))
        .filter(F.col("n") > min_orders)
        .select(F.col("l_partkey").alias("f_partkey")).distinct()
    )


def customer_cohorts(lineitem, orders, share: float = 0.95, min_orders: int = 4) -> DataFrame:
    """Per channel, revenue and lines of top customers (above ``share`` × best spend) on frequent parts."""
    s = sales(lineitem.select("l_orderkey", "l_partkey", "l_extendedprice", "l_discount"),
              orders.select("o_orderkey", "o_custkey", "o_orderdate", "o_orderpriority"))
    spend = s.filter(F.col("o_custkey").isNotNull()).groupBy(F.col("o_custkey").alias("t_custkey")).agg(
        F.sum("revenue").alias("spend"))
    best = spend.agg(F.max("spend")).scalar()
    top = spend.filter(F.col("spend") > F.lit(share) * best).select("t_custkey")
    theirs = s.join(top, F.col("o_custkey") == F.col("t_custkey"), "left_semi")
    # Parts that no top customer bought have no say in the result.
    frequent = frequent_parts(s, theirs.select(F.col("l_partkey").alias("b_partkey")).distinct(), min_orders)
    picked = theirs.join(frequent, F.col("l_partkey") == F.col("f_partkey"), "left_semi")
    one = picked.agg(*[
        agg for name in ("store", "catalog", "web") for agg in (
            F.coalesce(F.sum(F.when(F.col("channel") == name, F.col("revenue"))), F.lit(0.0)).alias(f"r_{name}"),
            F.count(F.when(F.col("channel") == name, 1)).alias(f"n_{name}"),
        )
    ])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("channel"), F.col(f"r_{name}").alias("revenue"), F.col(f"n_{name}").alias("lines"))
        for name in ("store", "catalog", "web")
    ])))


CUSTOMER_COHORTS_SQL = f"""
WITH s AS (
  SELECT o_orderkey, o_custkey, l_partkey, year(o_orderdate) AS y, {CHANNEL_SQL} AS channel,
         l_extendedprice * (1 - l_discount) AS revenue
  FROM lineitem JOIN orders ON l_orderkey = o_orderkey),
f AS (SELECT DISTINCT l_partkey FROM s GROUP BY l_partkey, y HAVING count(DISTINCT o_orderkey) > 4),
sp AS (SELECT o_custkey, sum(revenue) AS spend FROM s WHERE o_custkey IS NOT NULL GROUP BY 1),
t AS (SELECT o_custkey FROM sp WHERE spend > 0.95 * (SELECT max(spend) FROM sp)),
p AS (SELECT * FROM s WHERE o_custkey IN (SELECT o_custkey FROM t) AND l_partkey IN (SELECT l_partkey FROM f))
SELECT c.channel, coalesce(sum(p.revenue), 0) AS revenue, count(p.channel) AS lines
FROM (VALUES ('store'), ('catalog'), ('web')) c(channel) LEFT JOIN p ON p.channel = c.channel
GROUP BY 1
"""


# --------------------------------------------------------------------------- net_of_returns

def net_of_returns(lineitem, orders) -> DataFrame:
    """Per customer, sales after returned lines (which contribute 0), and the count of returned lines."""
    q = F.col("l_quantity")
    contrib = (
        F.when(F.col("l_returnflag") == "R", F.lit(0.0))
        .when(q == 0, F.lit(0.0))
        .otherwise(q * (F.col("l_extendedprice") / q) * (F.lit(1.0) - F.col("l_discount")))
    )
    return (
        lineitem.select("l_orderkey", "l_quantity", "l_extendedprice", "l_discount", "l_returnflag")
        .join(orders.select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey")
        .agg(F.sum(contrib).alias("net_sales"),
             F.count(F.when(F.col("l_returnflag") == "R", 1)).alias("returned_lines"))
    )


NET_OF_RETURNS_SQL = """
SELECT o_custkey,
       sum(CASE WHEN l_returnflag = 'R' THEN 0.0 WHEN l_quantity = 0 THEN 0.0
                ELSE l_quantity * (l_extendedprice / l_quantity) * (1 - l_discount) END) AS net_sales,
       count(*) FILTER (WHERE l_returnflag = 'R') AS returned_lines
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
GROUP BY 1
"""


# --------------------------------------------------------------------------- jobs over a table folder

def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def sales_summary_job(spark, root):
    t = _t(spark, root)
    return sales_summary(t.lineitem, t.orders, t.customer, t.nation, t.region)


def segment_analysis_job(spark, root):
    t = _t(spark, root)
    return segment_analysis(t.customer, t.orders)


def customer_tiers_job(spark, root):
    t = _t(spark, root)
    return customer_tiers(t.customer, t.orders)


def revenue_share_job(spark, root):
    t = _t(spark, root)
    return revenue_share(t.lineitem, t.part)


def star_report_job(spark, root):
    t = _t(spark, root)
    return star_report(t.lineitem, t.orders, t.customer, t.part)


def versus_group_average_job(spark, root):
    t = _t(spark, root)
    return versus_group_average(t.lineitem, t.orders)


def period_growth_job(spark, root):
    t = _t(spark, root)
    return period_growth(t.lineitem, t.orders)


def channel_profit_rollup_job(spark, root):
    t = _t(spark, root)
    return channel_profit_rollup(t.lineitem, t.orders)


def seasonal_deviation_job(spark, root):
    t = _t(spark, root)
    return seasonal_deviation(t.lineitem, t.orders, t.part)


def hierarchy_rank_job(spark, root):
    t = _t(spark, root)
    return hierarchy_rank(t.lineitem, t.part)


def channel_overlap_job(spark, root):
    return channel_overlap(_t(spark, root).orders)


def return_repurchase_chain_job(spark, root):
    t = _t(spark, root)
    return return_repurchase_chain(t.lineitem, t.orders)


def latency_buckets_job(spark, root):
    t = _t(spark, root)
    return latency_buckets(t.lineitem, t.orders)


def before_after_job(spark, root):
    return before_after(_t(spark, root).lineitem)


def basket_report_job(spark, root):
    t = _t(spark, root)
    return basket_report(t.lineitem, t.orders, t.customer)


def split_shipments_job(spark, root):
    return split_shipments(_t(spark, root).lineitem)


def best_and_worst_job(spark, root):
    return best_and_worst(_t(spark, root).lineitem)


def cumulative_crossover_job(spark, root):
    t = _t(spark, root)
    return cumulative_crossover(t.lineitem, t.orders)


def inventory_variation_job(spark, root):
    return inventory_variation(_t(spark, root).lineitem)


def banded_metrics_job(spark, root):
    return banded_metrics(_t(spark, root).lineitem)


def all_channel_totals_job(spark, root):
    t = _t(spark, root)
    return all_channel_totals(t.lineitem, t.orders, t.part)


def channel_parity_job(spark, root):
    t = _t(spark, root)
    return channel_parity(t.lineitem, t.orders)


def customer_cohorts_job(spark, root):
    t = _t(spark, root)
    return customer_cohorts(t.lineitem, t.orders)


def net_of_returns_job(spark, root):
    t = _t(spark, root)
    return net_of_returns(t.lineitem, t.orders)

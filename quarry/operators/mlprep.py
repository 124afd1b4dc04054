"""Machine-learning data preparation: reproducible splits, forecast panels,
growth series, pixel inputs, dense-array storage and sharded batches.

Splits are functions of (seed, key) through ``xxhash64``, so they do not
depend on row order, partitioning or cluster size.  Global positions (for
shards and batches) are numbered without a single-partition window: rows are
bucketed by the high bits of their order key, per-bucket counts (a small
table) give each bucket's starting offset, and a window numbers rows within
each bucket only.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import work_path
from quarry.sources.tables import Tables

HASH_RANGE = 1_000_000


def split_hash(seed: int, key: str):
    """A uniform number in [0, 1) from (seed, key) alone."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(HASH_RANGE)) / F.lit(float(HASH_RANGE))


# --------------------------------------------------------------------------- seeded_split

def seeded_split(df: DataFrame, key: str = "doc_id", seed: int = 42, train_fraction: float = 0.8) -> DataFrame:
    """Adds ``split`` = 'train' or 'test' by a seeded hash of ``key``; repeated keys share a split."""
    return df.withColumn("split", F.when(split_hash(seed, key) < train_fraction, "train").otherwise("test"))


def seeded_split_job(spark, root):
    return seeded_split(Tables(spark, root).labels).select("doc_id", "quality", "toxic", "split")


# --------------------------------------------------------------------------- date_holdout_split

def date_holdout_split(panel: DataFrame, date_col: str = "first_day_of_month", key: str = "row_id",
                       validation_size: int = 1, test_size: int = 1) -> DataFrame:
    """The last ``test_size`` distinct dates are test, the ``validation_size`` before them valid, the rest train."""
    rows = panel.dropDuplicates([key]).withColumn("measurement_date", F.to_date(F.col(date_col)))
    # the distinct dates of a panel form a small table (one row per period)
    dates = rows.select("measurement_date").distinct().withColumn(
        "_r", F.row_number().over(Window.orderBy(F.desc("measurement_date"))))
    dates = dates.withColumn("split", F.when(F.col("_r") <= test_size, "test")
                             .when(F.col("_r") <= test_size + validation_size, "valid").otherwise("train"))
    return rows.join(dates.select("measurement_date", "split"), "measurement_date")


def date_holdout_split_job(spark, root):
    return date_holdout_split(Tables(spark, root).county_density).select("row_id", "measurement_date", "split")


DATE_HOLDOUT_SPLIT_SQL = """
WITH r AS (SELECT DISTINCT ON (row_id) row_id, CAST(first_day_of_month AS DATE) AS measurement_date FROM county_density),
d AS (SELECT measurement_date, row_number() OVER (ORDER BY measurement_date DESC) AS rk
      FROM (SELECT DISTINCT measurement_date FROM r))
SELECT row_id, r.measurement_date, CASE WHEN rk <= 1 THEN 'test' WHEN rk <= 2 THEN 'valid' ELSE 'train' END AS split
FROM r JOIN d ON r.measurement_date = d.measurement_date
"""


# --------------------------------------------------------------------------- forecast errors

def smape_term(y, p):
    """200·|y − p| / (y + |p|), 0 when the denominator is 0."""
    den = y + F.abs(p)
    return F.when(den == 0, F.lit(0.0)).otherwise(F.lit(200.0) * F.abs(y - p) / den)


def forecast_errors(pairs: DataFrame, group_cols, y: str = "y", p: str = "p") -> DataFrame:
    yc, pc = F.col(y), F.col(p)
    return pairs.groupBy(*group_cols).agg(
        F.count("*").alias("n"),
        F.avg((yc - pc) * (yc - pc)).alias("mse"),
        F.avg(F.abs(yc - pc)).alias("mae"),
        F.avg(smape_term(yc, pc)).alias("smape"),
    )


def naive_forecast_scores(panel: DataFrame) -> DataFrame:
    """Per month, errors of predicting each county's density by its previous calendar month."""
    rows = panel.dropDuplicates(["row_id"]).select(
        "cfips", F.to_date("first_day_of_month").alias("measurement_date"),
        F.col("microbusiness_density").alias("y")).filter(F.col("y").isNotNull())
    prev = rows.select(F.col("cfips").alias("p_cfips"),
                       F.add_months("measurement_date", 1).alias("p_date"), F.col("y").alias("p"))
    pairs = rows.join(prev, (F.col("cfips") == F.col("p_cfips")) & (F.col("measurement_date") == F.col("p_date")))
    return forecast_errors(pairs, ["measurement_date"])


def naive_forecast_scores_job(spark, root):
    return naive_forecast_scores(Tables(spark, root).county_density)


NAIVE_FORECAST_SCORES_SQL = """
WITH r AS (SELECT DISTINCT ON (row_id) cfips, CAST(first_day_of_month AS DATE) AS d, microbusiness_density AS y
           FROM county_density),
r2 AS (SELECT * FROM r WHERE y IS NOT NULL),
p AS (SELECT a.d AS measurement_date, a.y, b.y AS p FROM r2 a JOIN r2 b ON a.cfips = b.cfips AND b.d + INTERVAL 1 MONTH = a.d)
SELECT measurement_date, count(*) AS n, avg((y - p) * (y - p)) AS mse, avg(abs(y - p)) AS mae,
       avg(CASE WHEN y + abs(p) = 0 THEN 0 ELSE 200 * abs(y - p) / (y + abs(p)) END) AS smape
FROM p GROUP BY 1
"""


# --------------------------------------------------------------------------- density_wide_by_year

class ConflictingValuesError(ValueError):
    pass


def density_wide_by_year(panel: DataFrame, years=(2019, 2020, 2021, 2022), check: bool = True) -> DataFrame:
    """One row per county with its December density of each year; conflicting values raise."""
    rows = panel.select("cfips", "first_day_of_month", "microbusiness_density").distinct()
    if check:
        clash = rows.groupBy("cfips", "first_day_of_month").count().filter(F.col("count") > 1)
        if not clash.isEmpty():
            raise ConflictingValuesError("a (cfips, date) pair has two different densities")
    return rows.groupBy("cfips").agg(*[
        F.max(F.when(F.col("first_day_of_month") == f"{y}-12-01", F.col("microbusiness_density"))).alias(f"d{y}")
        for y in years
    ])


def density_wide_by_year_job(spark, root):
    return density_wide_by_year(Tables(spark, root).county_density)


DENSITY_WIDE_BY_YEAR_SQL = """
SELECT cfips,
  max(CASE WHEN first_day_of_month = '2019-12-01' THEN microbusiness_density END) AS d2019,
  max(CASE WHEN first_day_of_month = '2020-12-01' THEN microbusiness_density END) AS d2020,
  max(CASE WHEN first_day_of_month = '2021-12-01' THEN microbusiness_density END) AS d2021,
  max(CASE WHEN first_day_of_month = '2022-12-01' THEN microbusiness_density END) AS d2022
FROM county_density GROUP BY cfips
"""


# --------------------------------------------------------------------------- rental_growth_series

def rental_growth_series(rentals: DataFrame) -> DataFrame:
    """Per kiosk and day: change against the previous counted day and growth since the first counted day."""
    keys = ["kiosk_id", "Year", "Month", "Day"]
    rows = rentals.dropDuplicates(keys)
    # a kiosk has at most one row per calendar day, so each window is bounded by the calendar
    order = Window.partitionBy("kiosk_id").orderBy("Year", "Month", "Day")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    c = F.col("RentalCount").cast("double")
    prev = F.last(c, ignorenulls=True).over(before)
    first = F.first(c, ignorenulls=True).over(whole)
    return rows.select(
        *keys,
        F.when(c.isNotNull() & (prev != 0), c / prev - 1).alias("pct_change"),
        F.when(c.isNotNull() & (first != 0), c / first).alias("growth"),
    )


def rental_growth_series_job(spark, root):
    return rental_growth_series(Tables(spark, root).bike_rentals)


RENTAL_GROWTH_SERIES_SQL = """
WITH r AS (SELECT DISTINCT ON (kiosk_id, Year, Month, Day) * FROM bike_rentals),
w AS (
  SELECT kiosk_id, Year, Month, Day, CAST(RentalCount AS DOUBLE) AS c,
    last_value(CAST(RentalCount AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY kiosk_id ORDER BY Year, Month, Day
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev,
    first_value(CAST(RentalCount AS DOUBLE) IGNORE NULLS) OVER (PARTITION BY kiosk_id ORDER BY Year, Month, Day
      ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS first
  FROM r)
SELECT kiosk_id, Year, Month, Day,
       CASE WHEN c IS NOT NULL AND prev <> 0 THEN c / prev - 1 END AS pct_change,
       CASE WHEN c IS NOT NULL AND first <> 0 THEN c / first END AS growth
FROM w
"""


# --------------------------------------------------------------------------- pixel_normalize

def to_pixel_bytes(embedding):
    """Stand-in 8-bit pixels from embedding values in [-1, 1]: round-half-up(255 · clip((v + 1) / 2))."""
    return F.transform(embedding, lambda v: F.floor(
        F.lit(255.0) * F.least(F.greatest((v.cast("double") + 1.0) / 2.0, F.lit(0.0)), F.lit(1.0)) + 0.5))


def normalize_pixels(pixels):
    """(x / 255 − 0.5) / 0.5 per pixel, as floats in [-1, 1]."""
    return F.transform(pixels, lambda p: ((p / 255.0 - 0.5) / 0.5).cast("float"))


def pixel_normalize_job(spark, root):
    e = Tables(spark, root).embeddings
    return e.select("vec_id", "label", normalize_pixels(to_pixel_bytes(F.col("embedding"))).alias("pixels"))


PIXEL_NORMALIZE_SQL = """
SELECT vec_id, label,
  list_transform(embedding, lambda v: CAST((floor(255.0 * least(greatest((CAST(v AS DOUBLE) + 1.0) / 2.0, 0.0), 1.0) + 0.5)
                                       / 255.0 - 0.5) / 0.5 AS FLOAT)) AS pixels
FROM embeddings
"""


# --------------------------------------------------------------------------- dense_array_slices

def to_dense_cells(vectors: DataFrame, row_col: str = "vec_id", array_col: str = "embedding") -> DataFrame:
    """A two-dimensional array stored as (row, pos, value) cells."""
    return vectors.select(row_col, F.posexplode(array_col).alias("pos", "value")).withColumn(
        "pos", F.col("pos").cast("int"))


def read_dense_slice(spark, path: str, pos_from: int = 0, pos_to: int = 64) -> DataFrame:
    """Cells with pos_from <= pos < pos_to; the range filter is pushed into the Parquet scan."""
    return spark.read.parquet(path).filter((F.col("pos") >= pos_from) & (F.col("pos") < pos_to))


def dense_array_slices_job(spark, root):
    path = work_path(spark, "dense_array")
    to_dense_cells(Tables(spark, root).embeddings).write.mode("overwrite").parquet(path)
    return read_dense_slice(spark, path).select("vec_id", "pos", "value")


DENSE_ARRAY_SLICES_SQL = """
SELECT vec_id, CAST(pos - 1 AS INTEGER) AS pos, value
FROM (SELECT vec_id, unnest(embedding) AS value, generate_subscripts(embedding, 1) AS pos FROM embeddings)
WHERE pos - 1 >= 0 AND pos - 1 < 64
"""


# --------------------------------------------------------------------------- global positions and shards

def dense_positions(df: DataFrame, order_key: str, tie_key: str, target_bucket_rows: int = 200_000) -> DataFrame:
    """Adds ``position`` (0-based) in (order_key, tie_key) order for a long, uniformly spread order key.

    Rows are bucketed by the top bits of the key, so buckets are contiguous
    ranges of the order; the per-bucket counts give each bucket's offset.
    """
    n = df.count()
    bits = max(1, min(16, math.ceil(math.log2(max(2, n / target_bucket_rows)))))
    keyed = df.withColumn("_b", F.shiftright(F.col(order_key), 64 - bits))
    counts = keyed.groupBy("_b").agg(F.count("*").alias("_c"))
    # at most 2^16 buckets: the offsets table is small by construction
    offsets = counts.withColumn(
        "_off", F.sum("_c").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)))
    offsets = offsets.select("_b", F.coalesce(F.col("_off"), F.lit(0)).alias("_off"))
    within = Window.partitionBy("_b").orderBy(order_key, tie_key)
    return (keyed.join(F.broadcast(offsets), "_b")
            .withColumn("position", F.col("_off") + F.row_number().over(within) - 1)
            .drop("_b", "_off"))


def shuffled_shard_batches(samples: DataFrame, key: str = "vec_id", seed: int = 42, num_workers: int = 4,
                           batch_size: int = 64) -> DataFrame:
    """Seeded shuffle, one contiguous shard of ceil(n / workers) per worker, numbered batches within each."""
    keyed = samples.select(key).withColumn("_h", F.xxhash64(F.lit(seed), F.col(key)))
    pos = dense_positions(keyed, "_h", key)
    n = samples.count()
    shard_size = max(1, math.ceil(n / num_workers))
    shard = F.floor(F.col("position") / shard_size)
    in_shard = F.col("position") - shard * shard_size
    return pos.select(
        key, shard.cast("int").alias("shard_no"),
        F.floor(in_shard / batch_size).cast("int").alias("batch_no"),
        F.pmod(in_shard, F.lit(batch_size)).cast("int").alias("pos_in_batch"),
    )


def shuffled_shard_batches_job(spark, root):
    return shuffled_shard_batches(Tables(spark, root).embeddings)


# --------------------------------------------------------------------------- microbusiness_features

CENSUS_COUNTS = ("S1501_C01_001E", "S1501_C01_005E", "S1501_C01_006E", "S1501_C01_012E", "S1501_C01_013E")


def census_ratios(census: DataFrame, copy_from: int = 2021, copy_to: int = 2022) -> tuple[DataFrame, DataFrame]:
    """(ratios, quarantine): education ratios per (cfips, year); repeated keys are quarantined."""
    c = census.select(
        F.regexp_extract("source_file", r"S1501-(\d{4})\.csv", 1).try_cast("int").alias("year"),
        F.substring("GEO_ID", -5, 5).try_cast("bigint").alias("cfips"),
        *[F.col(x) for x in CENSUS_COUNTS]).filter(F.col("cfips").isNotNull())
    total = F.col("S1501_C01_001E") + F.col("S1501_C01_006E")
    c = c.select("cfips", "year",
                 F.try_divide(F.col("S1501_C01_005E") + F.col("S1501_C01_012E"), total).alias("pct_bachelors_degree"),
                 F.try_divide(F.col("S1501_C01_013E"), total).alias("pct_graduate_degree"))
    c = c.unionByName(c.filter(F.col("year") == copy_from).withColumn("year", F.lit(copy_to)))
    counts = c.groupBy("cfips", "year").agg(F.count("*").alias("n"))
    repeated = counts.filter(F.col("n") > 1).select("cfips", "year")
    return c.join(repeated, ["cfips", "year"], "left_anti"), c.join(repeated, ["cfips", "year"], "left_semi")


def microbusiness_features(panel: DataFrame, census: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features, census quarantine): county and state codes, scaled time and census ratios per row."""
    rows = panel.dropDuplicates(["row_id"]).withColumn("measurement_date", F.to_date("first_day_of_month"))
    rows = rows.withColumn("year", F.year("measurement_date").cast("int")).withColumn(
        "_t", F.unix_seconds(F.col("measurement_date").cast("timestamp")).cast("double"))
    bounds = rows.agg(F.min("_t").alias("lo"), F.max("_t").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    scaled = F.when(hi == lo, F.lit(0.0)).otherwise((F.col("_t") - lo) / (hi - lo))
    # code tables: one row per county and per state, numbered in sorted order from 0
    cfips_codes = rows.select("cfips").distinct().withColumn(
        "cfips_code", (F.row_number().over(Window.orderBy("cfips")) - 1).cast("int"))
    state_codes = rows.select("state").distinct().withColumn(
        "state_code", (F.row_number().over(Window.orderBy(F.col("state").cast("binary"))) - 1).cast("int"))
    ratios, quarantine = census_ratios(census)
    out = (rows.join(cfips_codes, "cfips").join(state_codes, "state")
           .join(ratios, ["cfips", "year"], "left")
           .select("row_id", "cfips", "cfips_code", "state_code", "measurement_date", "year",
                   scaled.alias("elapsed_scaled"), "pct_bachelors_degree", "pct_graduate_degree",
                   "microbusiness_density"))
    return out, quarantine


def microbusiness_features_job(spark, root):
    t = Tables(spark, root)
    out, quarantine = microbusiness_features(t.county_density, t.census_s1501)
    quarantine.write.mode("overwrite").parquet(work_path(spark, "census_quarantine"))
    return out


MICROBUSINESS_FEATURES_SQL = """
WITH c0 AS (
  SELECT TRY_CAST(regexp_extract(source_file, 'S1501-(\\d{4})\\.csv', 1) AS INTEGER) AS year,
         TRY_CAST(right(GEO_ID, 5) AS BIGINT) AS cfips,
         (S1501_C01_005E + S1501_C01_012E) / nullif(S1501_C01_001E + S1501_C01_006E, 0) AS pct_bachelors_degree,
         S1501_C01_013E / nullif(S1501_C01_001E + S1501_C01_006E, 0) AS pct_graduate_degree
  FROM census_s1501),
c1 AS (SELECT * FROM c0 WHERE cfips IS NOT NULL
       UNION ALL SELECT 2022, cfips, pct_bachelors_degree, pct_graduate_degree FROM c0 WHERE cfips IS NOT NULL AND year = 2021),
c AS (SELECT * FROM c1 WHERE (cfips, year) IN (SELECT (cfips, year) FROM c1 GROUP BY cfips, year HAVING count(*) = 1)),
r AS (SELECT DISTINCT ON (row_id) *, CAST(first_day_of_month AS DATE) AS d FROM county_density),
b AS (SELECT min(epoch(d)) AS lo, max(epoch(d)) AS hi FROM r),
cf AS (SELECT cfips, CAST(row_number() OVER (ORDER BY cfips) - 1 AS INTEGER) AS cfips_code FROM (SELECT DISTINCT cfips FROM r)),
st AS (SELECT state, CAST(row_number() OVER (ORDER BY encode(state)) - 1 AS INTEGER) AS state_code FROM (SELECT DISTINCT state FROM r))
SELECT r.row_id, r.cfips, cf.cfips_code, st.state_code, r.d AS measurement_date, CAST(year(r.d) AS INTEGER) AS year,
       CASE WHEN b.hi = b.lo THEN 0.0 ELSE (epoch(r.d) - b.lo) / (b.hi - b.lo) END AS elapsed_scaled,
       c.pct_bachelors_degree, c.pct_graduate_degree, r.microbusiness_density
FROM r CROSS JOIN b JOIN cf ON r.cfips = cf.cfips JOIN st ON r.state = st.state
LEFT JOIN c ON c.cfips = r.cfips AND c.year = year(r.d)
"""

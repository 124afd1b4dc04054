"""Reports over load-test sample logs and benchmark timing files.

``load_samples`` holds one row per sampled statement of a load-test suite run
(one ``results_file`` per run of a suite); ``query_timings`` holds the rows of
timed benchmark result files.  All reports are grouped aggregations; the
percentiles use the distributed histogram rule of :mod:`quarry.operators.stats`
and the top-k lists use a ranked window that Spark turns into a per-task group
limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.columns import lower_eq
from quarry.operators.stats import exact_percentiles
from quarry.sources.tables import Tables

PERCENTS = (50, 90, 99)


def _pct_sql(p: int) -> str:
    return (f"CAST(list_sort(list(elapsed))[CAST(least(floor(count(*) * {p} / 100), count(*) - 1) AS BIGINT) + 1]"
            f" AS BIGINT) AS p{p}_ms")


# --------------------------------------------------------------------------- load_test_suite_summary

def load_test_suite_summary(samples: DataFrame) -> DataFrame:
    """Per results file: samples, errors, span, mean, extremes, percentiles and a PASS/FAIL verdict."""
    ok = lower_eq("success", "true")
    base = samples.groupBy("results_file").agg(
        F.count("*").alias("samples"),
        F.count(F.when(~ok, 1)).alias("errors"),
        (F.max(F.col("timeStamp") + F.col("elapsed")) - F.min("timeStamp")).alias("duration_ms"),
        F.avg("elapsed").alias("avg_ms"),
        F.min("elapsed").alias("min_ms"),
        F.max("elapsed").alias("max_ms"),
    )
    pct = exact_percentiles(samples, ["results_file"], "elapsed", PERCENTS, suffix="_ms")
    return base.join(pct, "results_file", "left").select(
        "results_file", "samples", "errors",
        (F.lit(100.0) * F.col("errors") / F.col("samples")).alias("error_pct"),
        "duration_ms", "avg_ms", "min_ms", "max_ms", "p50_ms", "p90_ms", "p99_ms",
        F.when(F.col("errors") == 0, "PASS").otherwise("FAIL").alias("verdict"),
    )


LOAD_TEST_SUITE_SUMMARY_SQL = f"""
SELECT results_file, count(*) AS samples,
       count(*) FILTER (WHERE lower(success) <> 'true') AS errors,
       100.0 * count(*) FILTER (WHERE lower(success) <> 'true') / count(*) AS error_pct,
       max(timeStamp + elapsed) - min(timeStamp) AS duration_ms,
       avg(elapsed) AS avg_ms, min(elapsed) AS min_ms, max(elapsed) AS max_ms,
       {_pct_sql(50)}, {_pct_sql(90)}, {_pct_sql(99)},
       CASE WHEN count(*) FILTER (WHERE lower(success) <> 'true') = 0 THEN 'PASS' ELSE 'FAIL' END AS verdict
FROM load_samples GROUP BY results_file
"""


# --------------------------------------------------------------------------- load_test_query_stats

def load_test_query_stats(samples: DataFrame) -> DataFrame:
    """Per results file, statistics of the benchmark-query samples (labels starting with 'Q')."""
    q = samples.filter(F.col("label").startswith("Q"))
    base = q.groupBy("results_file").agg(
        F.count("*").alias("queries"),
        F.count(F.when(~lower_eq("success", "true"), 1)).alias("failed"),
        F.avg("elapsed").alias("avg_ms"),
    )
    pct = exact_percentiles(q, ["results_file"], "elapsed", PERCENTS, suffix="_ms")
    return base.join(pct, "results_file", "left").select(
        "results_file", "queries", "failed", "avg_ms", "p50_ms", "p90_ms", "p99_ms")


LOAD_TEST_QUERY_STATS_SQL = f"""
SELECT results_file, count(*) AS queries,
       count(*) FILTER (WHERE lower(success) <> 'true') AS failed,
       avg(elapsed) AS avg_ms, {_pct_sql(50)}, {_pct_sql(90)}, {_pct_sql(99)}
FROM load_samples WHERE starts_with(label, 'Q') GROUP BY results_file
"""


# --------------------------------------------------------------------------- load_test_slowest_statements

def load_test_slowest_statements(samples: DataFrame, top_queries: int = 10, top_inserts: int = 8) -> DataFrame:
    """Per results file, the slowest query samples and the slowest insert samples."""
    prefix = "INSERT INTO"
    label = F.col("label")
    kind = F.when(label.startswith("Q"), "query").when(label.startswith(prefix), "insert")
    rows = samples.select(
        "results_file", kind.alias("kind"), "label", "timeStamp",
        F.when(label.startswith(prefix), F.trim(F.substring(label, len(prefix) + 1, 1 << 30))).alias("target"),
        F.col("elapsed").alias("elapsed_ms"), lower_eq("success", "true").alias("ok"),
    ).filter(F.col("kind").isNotNull())
    w = Window.partitionBy("results_file", "kind").orderBy(
        F.desc("elapsed_ms"), F.asc("timeStamp"), F.asc("label"))
    ranked = rows.withColumn("rank", F.row_number().over(w))
    # a rank filter right above the window lets Spark keep only the top rows per task
    keep = F.col("rank") <= F.when(F.col("kind") == "query", top_queries).otherwise(top_inserts)
    ranked = ranked.filter(F.col("rank") <= max(top_queries, top_inserts)).filter(keep)
    return ranked.select("results_file", "kind", F.col("rank").cast("int").alias("rank"), "label",
                         "target", "elapsed_ms", "ok")


LOAD_TEST_SLOWEST_STATEMENTS_SQL = """
WITH s AS (
  SELECT results_file,
         CASE WHEN starts_with(label, 'Q') THEN 'query' WHEN starts_with(label, 'INSERT INTO') THEN 'insert' END AS kind,
         label, timeStamp,
         CASE WHEN starts_with(label, 'INSERT INTO') THEN trim(substr(label, 12)) END AS target,
         elapsed AS elapsed_ms, coalesce(lower(success) = 'true', false) AS ok
  FROM load_samples),
r AS (
  SELECT *, row_number() OVER (PARTITION BY results_file, kind ORDER BY elapsed_ms DESC, timeStamp, label) AS rk
  FROM s WHERE kind IS NOT NULL)
SELECT results_file, kind, CAST(rk AS INTEGER) AS rank, label, target, elapsed_ms, ok FROM r
WHERE rk <= CASE WHEN kind = 'query' THEN 10 ELSE 8 END
"""


# --------------------------------------------------------------------------- benchmark_run_summary

def _query_number(col: str = "query"):
    return F.regexp_extract(F.col(col), r"(\d+)", 1).try_cast("int")


def benchmark_run_summary(timings: DataFrame) -> DataFrame:
    """Per results file: completed and failed queries, total, geometric mean, slowest and fastest query."""
    finished = (F.col("status") == "FINISHED") & F.col("avg_s").isNotNull()
    fin_avg = F.when(finished, F.col("avg_s"))
    qn = _query_number()
    return timings.groupBy("results_file").agg(
        F.count(F.when(finished, 1)).alias("completed"),
        F.count("*").alias("listed"),
        F.count(F.when(F.col("status") != "FINISHED", 1)).alias("failed"),
        F.round(F.coalesce(F.sum(fin_avg), F.lit(0.0)), 1).alias("total_s"),
        F.round(F.coalesce(F.exp(F.avg(F.ln(fin_avg))), F.lit(0.0)), 1).alias("geo_mean_s"),
        F.max_by(F.when(finished, F.col("query")), F.when(finished, F.struct(fin_avg, -qn))).alias("slowest_query"),
        F.min_by(F.when(finished, F.col("query")), F.when(finished, F.struct(fin_avg, qn))).alias("fastest_query"),
    )


BENCHMARK_RUN_SUMMARY_SQL = """
WITH t AS (
  SELECT *, status = 'FINISHED' AND avg_s IS NOT NULL AS fin,
         CAST(regexp_extract(query, '(\\d+)', 1) AS INTEGER) AS qn FROM query_timings)
SELECT results_file,
       count(*) FILTER (WHERE fin) AS completed, count(*) AS listed,
       count(*) FILTER (WHERE status <> 'FINISHED') AS failed,
       round(coalesce(sum(avg_s) FILTER (WHERE fin), 0), 1) AS total_s,
       round(coalesce(exp(avg(ln(avg_s)) FILTER (WHERE fin)), 0), 1) AS geo_mean_s,
       arg_max(query, (avg_s, -qn)) FILTER (WHERE fin) AS slowest_query,
       arg_min(query, (avg_s, qn)) FILTER (WHERE fin) AS fastest_query
FROM t GROUP BY results_file
"""


# --------------------------------------------------------------------------- benchmark_resume_set

BENCHMARK_LABEL = r"^Q([1-9]|[1-9][0-9])$"


def benchmark_resume_set(timings: DataFrame, queries: int = 99) -> DataFrame:
    """Per (results file, query): whether it finished; per file, how many of Q1..Q99 have no row."""
    pairs = timings.groupBy("results_file", "query").agg(
        F.coalesce(F.max(F.col("status") == "FINISHED"), F.lit(False)).alias("done"))
    present = (
        timings.filter(F.col("query").rlike(BENCHMARK_LABEL))
        .groupBy(F.col("results_file").alias("f"))
        .agg(F.count_distinct("query").alias("present"))
    )
    return pairs.join(present, F.col("results_file") == F.col("f"), "left").select(
        "results_file", "query", "done",
        (F.lit(queries) - F.coalesce(F.col("present"), F.lit(0))).cast("bigint").alias("missing"),
    )


BENCHMARK_RESUME_SET_SQL = """
WITH p AS (
  SELECT results_file AS f, count(DISTINCT query) AS present FROM query_timings
  WHERE regexp_matches(query, '^Q([1-9]|[1-9][0-9])$') GROUP BY 1)
SELECT results_file, query, coalesce(bool_or(status = 'FINISHED'), false) AS done,
       CAST(99 - coalesce(any_value(present), 0) AS BIGINT) AS missing
FROM query_timings LEFT JOIN p ON results_file = f
GROUP BY results_file, query
"""


# --------------------------------------------------------------------------- benchmark_scale_growth

def benchmark_scale_growth(timings: DataFrame, base_scale: int = 1000, queries: int = 99) -> DataFrame:
    """Mean total benchmark time per (run mode, scale factor) over complete files, and growth vs ``base_scale``."""
    path = F.col("results_file")
    fin = timings.filter(
        (F.col("status") == "FINISHED") & F.col("avg_s").isNotNull() & F.col("query").rlike(BENCHMARK_LABEL))
    per_query = fin.groupBy("results_file", "query").agg(F.avg("avg_s").alias("q_s"))
    per_file = per_query.groupBy("results_file").agg(
        F.count("*").alias("n"), F.sum("q_s").alias("total_s")
    ).filter(F.col("n") == queries)
    pattern = r"^benchmark/sf(\d+)/([^/]+)/run-[^/]+/raw\.csv$"
    per_file = per_file.select(
        F.regexp_extract(path, pattern, 2).alias("mode"),
        F.regexp_extract(path, pattern, 1).try_cast("int").alias("scale_factor"),
        "total_s",
    ).filter(F.col("scale_factor").isNotNull() & (F.col("mode") != ""))
    g = per_file.groupBy("mode", "scale_factor").agg(
        F.count("*").alias("files"), F.avg("total_s").alias("mean_total_s"))
    base = g.filter(F.col("scale_factor") == base_scale).select(
        F.col("mode").alias("b_mode"), F.col("mean_total_s").alias("b_total"))
    return g.join(base, F.col("mode") == F.col("b_mode"), "left").select(
        "mode", "scale_factor", "files", "mean_total_s",
        F.try_divide(F.col("mean_total_s"), F.col("b_total")).alias("growth"))


BENCHMARK_SCALE_GROWTH_SQL = """
WITH q AS (
  SELECT results_file, query, avg(avg_s) AS q_s FROM query_timings
  WHERE status = 'FINISHED' AND avg_s IS NOT NULL AND regexp_matches(query, '^Q([1-9]|[1-9][0-9])$')
  GROUP BY 1, 2),
f AS (
  SELECT regexp_extract(results_file, '^benchmark/sf(\\d+)/([^/]+)/run-[^/]+/raw\\.csv$', 2) AS mode,
         TRY_CAST(regexp_extract(results_file, '^benchmark/sf(\\d+)/([^/]+)/run-[^/]+/raw\\.csv$', 1) AS INTEGER) AS scale_factor,
         sum(q_s) AS total_s
  FROM q GROUP BY results_file HAVING count(*) = 99),
g AS (
  SELECT mode, scale_factor, count(*) AS files, avg(total_s) AS mean_total_s FROM f
  WHERE scale_factor IS NOT NULL AND mode <> '' GROUP BY 1, 2)
SELECT g.mode, g.scale_factor, g.files, g.mean_total_s, g.mean_total_s / nullif(b.mean_total_s, 0) AS growth
FROM g LEFT JOIN g b ON b.mode = g.mode AND b.scale_factor = 1000
"""


# --------------------------------------------------------------------------- jobs

def load_test_suite_summary_job(spark, root):
    return load_test_suite_summary(Tables(spark, root).load_samples)


def load_test_query_stats_job(spark, root):
    return load_test_query_stats(Tables(spark, root).load_samples)


def load_test_slowest_statements_job(spark, root):
    return load_test_slowest_statements(Tables(spark, root).load_samples)


def benchmark_run_summary_job(spark, root):
    return benchmark_run_summary(Tables(spark, root).query_timings)


def benchmark_resume_set_job(spark, root):
    return benchmark_resume_set(Tables(spark, root).query_timings)


def benchmark_scale_growth_job(spark, root):
    return benchmark_scale_growth(Tables(spark, root).query_timings)


# --------------------------------------------------------------------------- benchmark_mode_comparison

RESULTS_FILE = r"^benchmark/sf(\d+)/([^/]+)/run-[^/]+/raw\.csv$"


def benchmark_mode_comparison(timings: DataFrame, modes: dict[str, str]) -> DataFrame:
    """Two run modes side by side, each query ranked by speed-up within its data scale.

    ``modes`` maps a mode's folder name to its column, the slower mode first.
    Queries that only one mode finished stay, without a speed-up or a rank.
    """
    part = lambda k: F.regexp_extract("results_file", RESULTS_FILE, k)
    done = timings.where((F.col("status") == "FINISHED") & F.col("avg_s").isNotNull() & F.col("results_file").rlike(RESULTS_FILE)).select(
        part(1).cast("int").alias("scale_factor"), "query", part(2).alias("mode"), "avg_s")
    slow, fast = (done.where(F.col("mode") == mode).groupBy("scale_factor", "query").agg(F.avg("avg_s").alias(column)) for mode, column in modes.items())
    a, b = modes.values()
    rank = F.rank().over(Window.partitionBy("scale_factor").orderBy(F.desc_nulls_last("speedup")))
    both = slow.join(fast, ["scale_factor", "query"], "full").withColumn("speedup", F.try_divide(a, b))
    return both.select("scale_factor", "query", a, b, "speedup", F.when(F.col("speedup").isNotNull(), rank).alias("speedup_rank"))


def benchmark_mode_comparison_job(spark, root):
    return benchmark_mode_comparison(Tables(spark, root).query_timings, {"flat": "flat_s", "cte-cache": "cache_s"})


BENCHMARK_MODE_COMPARISON_SQL = r"""
WITH t AS (
  SELECT CAST(regexp_extract(results_file, '^benchmark/sf(\d+)/', 1) AS INTEGER) AS scale_factor, query, split_part(results_file, '/', 3) AS mode, avg_s
  FROM query_timings WHERE status = 'FINISHED' AND avg_s IS NOT NULL AND regexp_matches(results_file, '^benchmark/sf\d+/(flat|cte-cache)/run-[^/]+/raw\.csv$')),
m AS (SELECT scale_factor, query, avg(avg_s) FILTER (mode = 'flat') AS flat_s, avg(avg_s) FILTER (mode = 'cte-cache') AS cache_s FROM t GROUP BY ALL),
s AS (SELECT *, flat_s / nullif(cache_s, 0) AS speedup FROM m)
SELECT *, CAST(CASE WHEN speedup IS NOT NULL THEN rank() OVER (PARTITION BY scale_factor ORDER BY speedup DESC NULLS LAST) END AS INTEGER) AS speedup_rank FROM s
"""

"""Properties of jobs whose result SQL cannot state, on small rows built here.
All texts, replies and records below are made up for the tests."""

import os
import tempfile

from pyspark.sql import functions as F

from quarry.operators import mlprep, rewards, stats


def test_seeded_split_is_stable_and_near_fraction(spark):
    rows = spark.range(0, 4000).select(F.col("id").alias("doc_id"))
    a = mlprep.seeded_split(rows.union(rows)).groupBy("doc_id").agg(F.count_distinct("split").alias("n"))
    assert a.filter("n > 1").count() == 0
    share = mlprep.seeded_split(rows).agg(F.avg((F.col("split") == "train").cast("double"))).first()[0]
    assert abs(share - 0.8) < 0.05
    again = mlprep.seeded_split(rows.repartition(7)).exceptAll(mlprep.seeded_split(rows))
    assert again.count() == 0


def test_shards_and_batches_follow_the_rule(spark):
    samples = spark.range(0, 1001).select(F.col("id").alias("vec_id"))
    out = mlprep.shuffled_shard_batches(samples, num_workers=4, batch_size=64)
    assert out.count() == 1001 and out.select("vec_id").distinct().count() == 1001
    sizes = {r.shard_no: r["count"] for r in out.groupBy("shard_no").count().collect()}
    assert sizes == {0: 251, 1: 251, 2: 251, 3: 248}
    per_batch = out.groupBy("shard_no", "batch_no").agg(F.count("*").alias("n"), F.max("pos_in_batch").alias("m"))
    assert per_batch.filter("n > 64 OR m <> n - 1").count() == 0


def test_percentile_rule(spark):
    df = spark.createDataFrame([("a", v) for v in (4, 1, 3, 2)], "g string, v bigint")
    row = stats.exact_percentiles(df, ["g"], "v", [50, 90, 99]).first()
    assert (row.p50, row.p90, row.p99) == (3, 4, 4)


def test_smape_example(spark):
    pairs = spark.createDataFrame([("m", 100.0, 50.0), ("m", 0.0, 0.0)], "m string, y double, p double")
    smape = mlprep.forecast_errors(pairs, ["m"]).first().smape
    assert abs(smape - 100.0 / 3) < 1e-9


def test_reward_examples(spark):
    good = "<reasoning>\nthink\n</reasoning>\n<answer>\n42\n</answer>\n"
    conv = spark.createDataFrame([
        (1, 0, "user", "What? #### no"), (1, 1, "assistant", "steps #### 42 "), (1, 2, "assistant", good),
        (2, 0, "user", "Q"), (2, 1, "assistant", "<answer> ٤٢ </answer>"),
    ], "conv_id bigint, turn bigint, role string, text string")
    fmt = {(r.conv_id, r.turn): (r.strict, r.soft, r.xml_count) for r in rewards.format_rewards(conv).collect()}
    assert fmt[(1, 2)] == (0.5, 0.0, 0.5)
    ans = {(r.conv_id, r.turn): (r.extracted, r.correctness, r.int_reward)
           for r in rewards.answer_rewards(conv).collect()}
    assert ans[(1, 2)] == ("42", 2.0, 0.5)
    assert ans[(2, 1)] == ("٤٢", 0.0, 0.5)
    prompt = rewards.math_prompt_build(conv).filter("conv_id = 1").first()
    assert prompt.answer == "42" and prompt.prompt[1].content == "What? #### no"

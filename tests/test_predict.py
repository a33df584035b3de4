"""The trip-collector model against held-out curator assignments."""
from pyspark.sql import functions as F

from collectorlink.operators import attribution, predict
from collectorlink.plans import jobs
from collectorlink.plans.linkage import Linkage
from collectorlink.sources.tables import Tables


def test_prediction_job_shape(spark, small_dir):
    out = jobs.predict_trip_collector(spark, small_dir)
    assert out.columns == ["cluster_stage1_id", "kind", "Object", "score", "runner_up_score"]
    rows = out.collect()
    assert rows and all(0.0 <= r.score <= 1.0 for r in rows)
    assert len({r.cluster_stage1_id for r in rows}) == len(rows)
    assert all(r.runner_up_score is None or r.runner_up_score <= r.score for r in rows)


def test_unclaimed_trips_get_a_namesake(spark, mid_dir):
    out = jobs.predict_trip_collector(spark, mid_dir)
    kinds = {r.kind: r["count"] for r in out.groupBy("kind").count().collect()}
    assert kinds["unclaimed"] > 0 and kinds["conflict"] > 0


def test_namesakes_are_told_apart_without_a_trips_own_claims(spark, data_dirs):
    t = Tables(spark, data_dirs["sf0.1"])
    consensus = attribution.trip_consensus(Linkage.from_tables(t).evidence)
    rows = predict.namesake_features(t.occurrences, t.profiles, consensus).filter("label IS NOT NULL").checkpoint()
    held_out = F.pmod(F.xxhash64("cluster_stage1_id"), F.lit(3)) == 0
    model = predict.train(rows.filter(~held_out), inputs=predict.NAMESAKE_FEATURES)
    several = rows.filter(held_out & (F.col("log_namesakes") > 0))
    best = predict.best_candidates(predict.score(model, several)).select("cluster_stage1_id", "Object")
    right = best.join(several, ["cluster_stage1_id", "Object"]).agg(F.avg("label")).first()[0]
    by_chance = several.groupBy("cluster_stage1_id").agg(F.avg("label").alias("share")).agg(F.avg("share")).first()[0]
    assert right > by_chance

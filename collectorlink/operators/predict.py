"""Predict the collector of trips the claims leave open.

Targets are conflicted trips (evidence without consensus) and unclaimed
trips (no evidence at all).  Candidates for a trip are

* the people named by verified claims on its specimens, and
* the people holding verified claims on duplicate specimens -- other
  specimens with the same collecting-event key (surname, number, year),
  typically held by other collections -- of the trip's specimens.

Duplicate support is aggregated per event key and person before it meets
the trip's specimens, so a key shared by many specimens never multiplies
into all specimen pairs.

Each (trip, candidate) row gets features from the claim support, the surname
agreement of the candidate's family name with the trip's specimen surnames
and with the supplied trip surname (raw spelling, and case- and space-folded
spelling), and the candidate's consensus trips elsewhere.  A logistic
regression (Spark ML) learns from curator trip assignments which candidate
is the trip's collector; the best-scoring candidate per trip is predicted.

A trip without any such candidate takes those people who bear its surname.  A
second model weighs how many trips each of them is known for and how far those
lie in time.  It learns from the trips whose collector the claims agree on, each
judged as if its own claims were missing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from collectorlink.functions import name_tokens, names_agree, repair_id, trim_ws
from collectorlink.operators.claims import keyed_profiles
from collectorlink.operators.keys import KEY

CID = "cluster_stage1_id"
FEATURES = [
    "direct_share",
    "direct_specimen_share",
    "duplicate_share",
    "agree_share",
    "folded_agree_share",
    "summary_agree",
    "is_top",
    "log_candidates",
    "log_elsewhere",
    "has_direct",
]
NAMESAKE_FEATURES = ["log_trips", "has_trips", "log_years_apart", "log_namesakes"]


@dataclass
class TripCollectorModel:
    model: PipelineModel
    trained_on: int


def _folded(c: str) -> F.Column:
    return F.lower(trim_ws(c))


def candidate_features(
    evidence: DataFrame,
    consensus: DataFrame,
    occurrences: DataFrame,
    event_keys: DataFrame,
    verified: DataFrame,
    profile_table: DataFrame,
    summaries: DataFrame,
) -> DataFrame:
    """One row per (trip, candidate) with the model's features."""
    occ = occurrences.select(
        repair_id(CID).alias(CID), "gbifid", F.col("recordedby_first_familyname").alias("surname")
    ).filter((F.col(CID) != -1) & F.col("gbifid").isNotNull())

    # direct support: verified claims on the trip's own specimens
    direct = evidence.groupBy(CID, "Object").agg(
        F.count(F.lit(1)).alias("direct_rows"), F.count_distinct("gbifid").alias("direct_specimens")
    )

    # duplicate support: claims on specimens sharing an event key, aggregated
    # per key first; the trip side is reduced to distinct (trip, key) pairs
    claimed = verified.select(F.col("Subject").alias("gbifid"), "Object").distinct()
    key_people = (
        event_keys.select("gbifid", KEY).distinct()
        .join(claimed, "gbifid")
        .groupBy(KEY, "Object")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    trip_keys = event_keys.join(occ.select(CID, "gbifid"), "gbifid").select(CID, KEY).distinct()
    dup = trip_keys.join(key_people, KEY).groupBy(CID, "Object").agg(F.sum("_n").alias("duplicate_rows"))

    cand = direct.join(dup, [CID, "Object"], "full_outer").na.fill(0, ["direct_rows", "direct_specimens", "duplicate_rows"])

    # one family name per candidate: the smallest published one
    fam = profile_table.groupBy("Object").agg(F.min("Family").alias("Family"))
    cand = cand.join(fam, "Object", "left")

    # surname agreement with the trip's specimens.  Spellings and candidates
    # meet only on a shared token (or an equal folded name), so the joins emit
    # agreeing pairs only, never every candidate with every spelling.
    spellings = occ.filter(F.col("surname").isNotNull()).groupBy(CID, "surname").agg(F.count(F.lit(1)).alias("_sn"))
    totals = spellings.groupBy(CID).agg(F.sum("_sn").alias("_total"))
    sp_tokens = spellings.select(CID, "surname", "_sn", F.explode(F.array_distinct(name_tokens("surname"))).alias("_tok"))
    cand_tokens = cand.filter(F.col("Family").isNotNull()).select(
        CID, "Object", F.explode(F.array_distinct(name_tokens("Family"))).alias("_tok")
    )
    agree_pairs = cand_tokens.join(sp_tokens, [CID, "_tok"]).select(CID, "Object", "surname", "_sn").distinct()
    agreeing = agree_pairs.groupBy(CID, "Object").agg(F.sum("_sn").alias("_agree"))
    folded_pairs = cand.filter(F.col("Family").isNotNull()).select(CID, "Object", _folded("Family").alias("_fold")).join(
        spellings.select(CID, _folded("surname").alias("_fold"), "_sn"), [CID, "_fold"]
    )
    folded = folded_pairs.groupBy(CID, "Object").agg(F.sum("_sn").alias("_fagree"))
    agree = (
        cand.select(CID, "Object")
        .join(totals, CID, "left")
        .join(agreeing, [CID, "Object"], "left")
        .join(folded, [CID, "Object"], "left")
        .select(
            CID,
            "Object",
            (F.coalesce("_agree", F.lit(0)) / F.col("_total")).alias("agree_share"),
            (F.coalesce("_fagree", F.lit(0)) / F.col("_total")).alias("folded_agree_share"),
        )
    )
    summ = summaries.select(repair_id(CID).alias(CID), F.col("recordedby_first_familyname").alias("_ssur")).filter(
        F.col(CID).isNotNull()
    ).groupBy(CID).agg(F.min("_ssur").alias("_ssur"))
    elsewhere = consensus.groupBy("Object").agg(F.count(F.lit(1)).alias("_elsewhere"))

    per_trip = Window.partitionBy(CID)
    out = (
        cand.join(agree, [CID, "Object"], "left")
        .join(summ, CID, "left")
        .join(elsewhere, "Object", "left")
        .withColumn("_dr_total", F.sum("direct_rows").over(per_trip))
        .withColumn("_ds_total", F.sum("direct_specimens").over(per_trip))
        .withColumn("_dup_total", F.sum("duplicate_rows").over(per_trip))
        .withColumn("_max_direct", F.max("direct_rows").over(per_trip))
        .withColumn("_n_cand", F.count(F.lit(1)).over(per_trip))
    )

    def share(a: str, b: str) -> F.Column:
        return F.when(F.col(b) > 0, F.col(a) / F.col(b)).otherwise(F.lit(0.0))

    return out.select(
        CID,
        "Object",
        share("direct_rows", "_dr_total").alias("direct_share"),
        share("direct_specimens", "_ds_total").alias("direct_specimen_share"),
        share("duplicate_rows", "_dup_total").alias("duplicate_share"),
        F.coalesce("agree_share", F.lit(0.0)).alias("agree_share"),
        F.coalesce("folded_agree_share", F.lit(0.0)).alias("folded_agree_share"),
        names_agree("_ssur", "Family").cast("double").alias("summary_agree"),
        ((F.col("direct_rows") == F.col("_max_direct")) & (F.col("direct_rows") > 0)).cast("double").alias("is_top"),
        F.log1p(F.col("_n_cand")).alias("log_candidates"),
        F.log1p(F.coalesce(F.col("_elsewhere"), F.lit(0))).alias("log_elsewhere"),
        (F.col("direct_rows") > 0).cast("double").alias("has_direct"),
    )


def labelled(features: DataFrame, assignments: DataFrame) -> DataFrame:
    """Candidates of curator-assigned trips, labelled 1 for the assigned person.

    Trips whose assigned person is not among the candidates carry no positive
    and are left out of training.
    """
    a = assignments.filter(F.col("profile").isNotNull()).select(CID, F.col("profile").alias("_assigned")).distinct()
    rows = features.join(a, CID).withColumn("label", (F.col("Object") == F.col("_assigned")).cast("double"))
    # a trip assigned to several people keeps each assignment as its own example
    has_pos = rows.groupBy(CID, "_assigned").agg(F.max("label").alias("_p")).filter(F.col("_p") > 0)
    return rows.join(has_pos.select(CID, "_assigned"), [CID, "_assigned"]).drop("_assigned")


def namesake_features(occurrences: DataFrame, profiles: DataFrame, consensus: DataFrame) -> DataFrame:
    """One row per trip and person bearing its most frequent surname.

    ``label`` is 1 for the person the claims agree on, 0 for the others of such
    a trip, and null where there is no agreement.  A trip never counts towards
    the features of its own candidates.
    """
    surnames = (
        occurrences.select(repair_id(CID).alias(CID), _folded("recordedby_first_familyname").alias("name"), "year")
        .filter((F.col(CID) >= 0) & F.col("name").isNotNull())
        .groupBy(CID, "name")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("year").alias("year"))
    )
    trips = surnames.groupBy(CID).agg(F.min(F.struct((-F.col("n")).alias("rank"), "name", "year")).alias("t")).select(
        CID, "t.name", "t.year"
    )
    people = keyed_profiles(profiles).filter("profile_key IS NOT NULL AND Family IS NOT NULL").groupBy(
        F.col("profile_key").alias("Object")
    ).agg(F.min(_folded("Family")).alias("name"))
    namesakes = people.groupBy("name").agg(F.count(F.lit(1)).alias("namesakes"))
    known = consensus.select(CID, F.col("Object").alias("agreed"))
    history = known.join(trips, CID).groupBy(F.col("agreed").alias("Object")).agg(
        F.count("year").alias("trips"), F.sum("year").alias("years")
    )
    rows = trips.join(people.join(namesakes, "name"), "name").join(history, "Object", "left").join(known, CID, "left")
    label = (F.col("Object") == F.col("agreed")).cast("double")
    own = F.when((label == 1) & F.col("year").isNotNull(), 1).otherwise(0)
    others = F.coalesce("trips", F.lit(0)) - own
    mean_year = (F.col("years") - F.when(own == 1, F.col("year")).otherwise(0)) / F.nullif(others, F.lit(0))
    return rows.select(
        CID,
        "Object",
        label.alias("label"),
        F.log1p(others).alias("log_trips"),
        (others > 0).cast("double").alias("has_trips"),
        F.coalesce(F.log1p(F.abs(F.col("year") - mean_year)), F.lit(0.0)).alias("log_years_apart"),
        F.log("namesakes").alias("log_namesakes"),
    )


def train(training: DataFrame, reg: float = 0.01, inputs: list[str] = FEATURES) -> TripCollectorModel:
    """Fit the candidate scorer on labelled candidate rows."""
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=inputs, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=50),
        ]
    )
    model = pipe.fit(training)
    return TripCollectorModel(model, training.count())


def score(model: TripCollectorModel, features: DataFrame) -> DataFrame:
    scored = model.model.transform(features)
    return scored.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction", "probability", "prediction")


def best_candidates(scored: DataFrame) -> DataFrame:
    """The best-scoring candidate per trip, with the runner-up's score."""
    w = Window.partitionBy(CID).orderBy(F.desc("score"), F.asc("Object"))
    ranked = scored.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= 2)
    return ranked.groupBy(CID).agg(
        F.min_by("Object", "_r").alias("Object"),
        F.max(F.when(F.col("_r") == 1, F.col("score"))).alias("score"),
        F.max(F.when(F.col("_r") == 2, F.col("score"))).alias("runner_up_score"),
    )


def target_trips(evidence: DataFrame, consensus: DataFrame, occurrences: DataFrame) -> DataFrame:
    """``(cluster_stage1_id, kind)``: conflicted trips and unclaimed trips."""
    with_ev = evidence.select(CID).distinct()
    conflicted = with_ev.join(consensus.select(CID), CID, "left_anti").withColumn("kind", F.lit("conflict"))
    trips = occurrences.select(repair_id(CID).alias(CID)).filter(F.col(CID) != -1).distinct()
    unclaimed = trips.join(with_ev, CID, "left_anti").withColumn("kind", F.lit("unclaimed"))
    return conflicted.unionByName(unclaimed)


def predict_trip_collector(features: DataFrame, targets: DataFrame, model: TripCollectorModel) -> DataFrame:
    """Most likely collector of every target trip that has a candidate."""
    f = features.join(targets, CID)
    best = best_candidates(score(model, f))
    return best.join(targets, CID).select(CID, "kind", "Object", "score", "runner_up_score")

"""Acceptance of the models: segments at a fixed point, gender beats the majority on held-out rows."""

import math

from pyspark.sql import functions as F

from ledgerline import catalog
from ledgerline.operators.learn import predict_gender_by_name, train_gender_by_name


def test_segments_are_non_empty_and_nearest_to_their_means(spark, sf_medium):
    rows = catalog.customer_segments(spark, sf_medium).collect()
    feats = ("z_recency", "z_frequency", "z_monetary")
    groups = {}
    for r in rows:
        groups.setdefault(r.segment, []).append([r[f] for f in feats])
    assert sorted(groups) == [0, 1, 2, 3]
    means = {s: [sum(v[i] for v in vs) / len(vs) for i in range(3)] for s, vs in groups.items()}
    for r in rows:
        point = [r[f] for f in feats]
        own = math.dist(point, means[r.segment])
        assert all(own <= math.dist(point, m) + 1e-9 for m in means.values())
    for f in feats:
        values = [r[f] for r in rows]
        assert abs(sum(values) / len(values)) < 1e-9


def test_gender_from_names_beats_the_majority_on_held_out_rows(spark, sf_medium):
    silver = catalog.silver_customers(spark, sf_medium)
    usable = F.col("cst_firstname").isNotNull() & (F.trim("cst_firstname") != "")
    labelled = silver.where(usable & F.col("cst_gendr").isin("Female", "Male")).withColumn(
        "_fold", F.pmod(F.xxhash64("cst_id", "cst_firstname", "cst_key"), F.lit(5)))
    train, test = labelled.where("_fold != 0"), labelled.where("_fold = 0")
    model = train_gender_by_name(train)
    scored = predict_gender_by_name(model, test.select("cst_id", "cst_firstname", "cst_gendr")).collect()
    accuracy = sum(r.predicted_gender == r.cst_gendr for r in scored) / len(scored)
    majority = max(sum(r.cst_gendr == g for r in scored) for g in ("Female", "Male")) / len(scored)
    assert accuracy > majority
    assert all(0.5 <= r.probability <= 1 for r in scored)


def test_imputed_rows_are_exactly_the_unknown_genders(spark, sf_medium):
    out = catalog.impute_gender(spark, sf_medium)
    silver = catalog.silver_customers(spark, sf_medium)
    unknown = silver.where((F.col("cst_gendr") == "N/A") & F.col("cst_firstname").isNotNull()
                           & (F.trim("cst_firstname") != ""))
    assert out.count() == unknown.count()
    assert {r.predicted_gender for r in out.collect()} <= {"Female", "Male"}

"""Models trained and applied as Spark jobs: k-means segments, name-based gender, trends.

Training data never leaves the cluster: k-means runs in Spark ML, the other
models are grouped counts or sums joined back to the rows they score. Only
tiny model summaries (k centres, one prior) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def standardise(df: DataFrame, columns: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Mean 0, population standard deviation 1 per column; a constant column becomes 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in columns],
                   *[F.stddev_pop(c).alias(f"s_{c}") for c in columns]).first()
    out = df
    for c in columns:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
        out = out.withColumn(f"{prefix}{c}", z.cast("double"))
    return out


def _nearest(features: Sequence[str], centres: list[list[float]]) -> Column:
    dists = [sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)) for c in centres]
    best = F.lit(0)
    best_d = dists[0]
    for j in range(1, len(dists)):
        better = dists[j] < best_d
        best = F.when(better, F.lit(j)).otherwise(best)
        best_d = F.when(better, dists[j]).otherwise(best_d)
    return best


def _distance(features: Sequence[str], centres: list[list[float]]) -> Column:
    """Squared distance to the nearest centre."""
    return F.least(*[sum((F.col(f) - F.lit(c[i])) ** 2 for i, f in enumerate(features)) for c in centres])


def kmeans_segments(df: DataFrame, features: Sequence[str], k: int, seed: int = 7,
                    out: str = "segment") -> DataFrame:
    """Segment rows with k-means, ending at a fixed point of Lloyd's iteration.

    Spark ML's k-means gives the starting centres. Each further round is one
    aggregation over the cached features that both computes the means of the
    current assignment and counts the rows whose nearest centre changed; when
    none changed, every row is as close to its own segment's mean as to any
    other segment's mean. Only the k centres travel to the driver.
    """
    features = list(features)
    data = df.persist(StorageLevel.MEMORY_AND_DISK)
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(data)
    model = KMeans(k=k, seed=seed, featuresCol="_features", maxIter=20, tol=0.0).fit(vectors)
    previous = None
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    while True:
        now = _nearest(features, centres).alias("_seg")
        before = (_nearest(features, previous) if previous else F.lit(-1)).alias("_was")
        stats = (data.select(now, before, *features).groupBy("_seg")
                 .agg(*[F.avg(f).alias(f) for f in features],
                      F.count_if(F.col("_was") != F.col("_seg")).alias("_moved"))
                 .orderBy("_seg").collect())
        moved = sum(r["_moved"] for r in stats)
        if previous is not None and moved == 0:
            break
        means = {r["_seg"]: [r[f] for f in features] for r in stats}
        previous = centres
        centres = [means.get(j, centres[j]) for j in range(len(centres))]
        for j in set(range(len(centres))) - set(means):  # no segment stays empty while rows differ from their centres
            far = data.select(*features, _distance(features, centres).alias("_far")).orderBy(F.desc("_far"), *features).head()
            if far is not None and far["_far"] > 0:
                centres[j] = [far[f] for f in features]
    assigned = data.withColumn("_seg", _nearest(features, previous))
    dense = F.dense_rank().over(Window.orderBy("_seg")) - 1
    ids = assigned.select("_seg").distinct().withColumn(out, dense.cast("int"))
    return assigned.join(F.broadcast(ids), "_seg").drop("_seg")


def name_token(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.trim(col))


def train_gender_by_name(labelled: DataFrame, name: str = "cst_firstname", label: str = "cst_gendr") -> dict:
    """Counts of 'Female' and 'Male' per name, per three- and two-letter ending, and overall."""
    base = labelled.select(name_token(name).alias("_name"), F.col(label).alias("_label"))
    female = F.count_if(F.col("_label") == "Female").alias("_f")
    male = F.count_if(F.col("_label") == "Male").alias("_m")
    return {
        "name": base.groupBy(F.col("_name").alias("_key")).agg(female, male),
        "end3": base.groupBy(F.substring("_name", -3, 3).alias("_key")).agg(female, male),
        "end2": base.groupBy(F.substring("_name", -2, 2).alias("_key")).agg(female, male),
        "prior": base.agg(female, male),
    }


def predict_gender_by_name(model: dict, rows: DataFrame, name: str = "cst_firstname") -> DataFrame:
    """Add ``predicted_gender`` and ``probability`` from the most specific evidence available.

    The exact name is used when it was seen in training, else its last three
    letters, else its last two, else the overall share; each share is
    Laplace-smoothed.
    """
    token = name_token(name)
    scored = rows.withColumn("_name", token)
    for level, expr in (("name", F.col("_name")), ("end3", F.substring("_name", -3, 3)),
                        ("end2", F.substring("_name", -2, 2))):
        stats = model[level].select(F.col("_key").alias(f"_{level}_key"), F.col("_f").alias(f"_{level}_f"),
                                    F.col("_m").alias(f"_{level}_m"))
        scored = scored.join(stats, expr == stats[f"_{level}_key"], "left")
    prior_f = model["prior"].select("_f").scalar()
    prior_m = model["prior"].select("_m").scalar()
    p_female = None
    for level in ("name", "end3", "end2"):
        f, m = F.col(f"_{level}_f"), F.col(f"_{level}_m")
        share = (f + 1) / (f + m + 2)
        p_female = F.when(f.isNotNull(), share) if p_female is None else p_female.when(f.isNotNull(), share)
    p_female = p_female.otherwise((prior_f + 1) / (prior_f + prior_m + 2))
    scored = scored.withColumn("_pf", p_female.cast("double"))
    out = scored.withColumn("predicted_gender", F.when(F.col("_pf") >= 0.5, "Female").otherwise("Male")) \
        .withColumn("probability", F.greatest(F.col("_pf"), 1 - F.col("_pf")))
    return out.select(*rows.columns, "predicted_gender", "probability")


def linear_trend_forecast(series: DataFrame, key: str, period: str, value: str, horizon: int,
                          half_life: float) -> DataFrame:
    """Per ``key``, a least-squares line over all periods, extended ``horizon`` ahead.

    ``series`` holds one row per (key, period) with ``period`` an integer
    index; missing periods count as 0. A period's weight halves with every
    ``half_life`` periods of age. The fit uses grouped sums only.
    """
    first, last = series.agg(F.min(period), F.max(period)).head()
    known = series.select(F.col(key).alias("_rk"), F.col(period).alias("_rp"), F.col(value).alias("_rv"))
    grid = series.select(F.col(key).alias("_gk")).distinct().withColumn("_gp", F.explode(F.sequence(F.lit(first), F.lit(last))))
    filled = grid.join(known, [F.col("_gk").eqNullSafe(F.col("_rk")), F.col("_gp") == F.col("_rp")], "left").select(
        F.col("_gk").alias(key), (F.col("_gp") - last).cast("double").alias("_x"), F.coalesce("_rv", F.lit(0)).cast("double").alias("_y"))
    w, x, y = F.pow(F.lit(2.0), F.col("_x") / half_life), F.col("_x"), F.col("_y")
    fit = filled.groupBy(key).agg(F.sum(w).alias("_w"), F.sum(w * x).alias("_wx"), F.sum(w * y).alias("_wy"),
                                  F.sum(w * x * x).alias("_wxx"), F.sum(w * x * y).alias("_wxy"))
    spread = F.col("_w") * F.col("_wxx") - F.col("_wx") ** 2
    slope = F.when(spread <= 0, F.lit(0.0)).otherwise((F.col("_w") * F.col("_wxy") - F.col("_wx") * F.col("_wy")) / F.nullif(spread, F.lit(0.0)))
    line = fit.withColumn("_slope", slope).withColumn("_level", (F.col("_wy") - F.col("_slope") * F.col("_wx")) / F.col("_w"))
    ahead = line.select(key, "_slope", "_level", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("_h"))
    return ahead.select(key, (F.lit(last) + F.col("_h")).alias(period),
                        F.greatest(F.lit(0.0), F.col("_level") + F.col("_slope") * F.col("_h")).alias("forecast"))


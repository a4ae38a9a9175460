"""Learned models over silver and health: load clusters, CPU forecasts, anomaly scores, risk.

Training data are aggregates computed by Spark (per server, per server-hour, per group
covariances); the models themselves are small (a handful of centroids, coefficients or
5x5 matrices), so only they reach the driver. Scoring runs as Column arithmetic inside
whole-stage codegen.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.scale import join_small, materialize
from fleetlens.schemas import IDENTITY, MEASURES

# ---------------------------------------------------------------- k-means load profiles


def server_points(silver: DataFrame) -> DataFrame:
    """Each server's mean CPU and memory, for servers where both means exist."""
    return (
        silver.groupBy("server_id")
        .agg(F.avg("cpu_usage").alias("mean_cpu"), F.avg("memory_usage").alias("mean_memory"))
        .where(F.col("mean_cpu").isNotNull() & F.col("mean_memory").isNotNull())
    )


def _assign(points: DataFrame, centroids: list[tuple[int, float, float]]) -> DataFrame:
    """Nearest centroid per point (ties go to the lower label)."""
    candidates = [
        F.struct(
            ((F.col("mean_cpu") - cx) ** 2 + (F.col("mean_memory") - cy) ** 2).alias("d"),
            F.lit(cid).cast("long").alias("cluster"),
        )
        for cid, cx, cy in centroids
    ]
    nearest = F.least(*candidates) if len(candidates) > 1 else candidates[0]
    return points.withColumn("cluster", nearest["cluster"])


def _centroids(assigned: DataFrame) -> list[tuple[int, float, float]]:
    rows = assigned.groupBy("cluster").agg(F.avg("mean_cpu").alias("cx"), F.avg("mean_memory").alias("cy")).collect()
    return sorted((int(r.cluster), float(r.cx), float(r.cy)) for r in rows)


def load_clusters(silver: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 1000) -> DataFrame:
    """Cluster servers by (mean CPU, mean memory) into at most ``k`` groups at a k-means fixed point.

    Spark ML's k-means|| gives the starting centroids; exact Lloyd steps then run until no
    server changes cluster, so every centroid is the mean of its members and every server
    sits with its nearest centroid. Only the ``k`` centroids travel to the driver. Lloyd
    steps with a fixed tie rule always settle; if they have not after ``max_iter`` steps the
    call fails rather than return a result that is not a fixed point.
    """
    points = materialize(server_points(silver))
    n = points.count()
    if n == 0:
        return points.select(
            "server_id",
            "mean_cpu",
            "mean_memory",
            F.lit(None).cast("long").alias("cluster"),
            F.lit(None).cast("double").alias("centroid_cpu"),
            F.lit(None).cast("double").alias("centroid_memory"),
        )
    features = VectorAssembler(inputCols=["mean_cpu", "mean_memory"], outputCol="features").transform(points)
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features").fit(features)
    centroids = [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]
    assigned = materialize(_assign(points, centroids))
    for _ in range(max_iter):
        centroids = _centroids(assigned)
        reassigned = materialize(_assign(points, centroids))
        changed = (
            reassigned.alias("a")
            .join(assigned.alias("b"), "server_id")
            .where(F.col("a.cluster") != F.col("b.cluster"))
            .count()
        )
        assigned = reassigned
        if changed == 0:
            break
    else:
        raise RuntimeError(f"k-means did not settle within {max_iter} steps")
    final = _centroids(assigned)
    lookup = F.create_map(*[x for cid, cx, cy in final for x in (F.lit(cid), F.array(F.lit(cx), F.lit(cy)))])
    return assigned.select(
        "server_id",
        "mean_cpu",
        "mean_memory",
        "cluster",
        lookup[F.col("cluster")][0].alias("centroid_cpu"),
        lookup[F.col("cluster")][1].alias("centroid_memory"),
    )


# ---------------------------------------------------------------- next-day CPU forecast

SHRINKAGE_GRID = (0.0, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0)


def _history(silver: DataFrame, before: Column) -> tuple[DataFrame, DataFrame, Column]:
    train = silver.where((F.col("metric_date") < before) & F.col("cpu_usage").isNotNull())
    per_hour = train.groupBy("server_id", "hour_of_day").agg(
        F.sum("cpu_usage").alias("_hs"), F.count(F.lit(1)).alias("_hn")
    )
    per_server = train.groupBy("server_id").agg(F.sum("cpu_usage").alias("_ss"), F.count(F.lit(1)).alias("_sn"))
    overall = train.select(F.avg("cpu_usage")).scalar()
    return per_hour, per_server, overall


def _targets(silver: DataFrame, day: Column) -> DataFrame:
    return (
        silver.where((F.col("metric_date") == day) & F.col("cpu_usage").isNotNull())
        .groupBy("server_id", "hour_of_day")
        .agg(F.avg("cpu_usage").alias("actual_cpu"))
    )


def _with_history(targets: DataFrame, per_hour: DataFrame, per_server: DataFrame) -> DataFrame:
    return targets.join(per_hour, ["server_id", "hour_of_day"], "left").join(per_server, "server_id", "left")


def _shrunk(strength: float, overall: Column) -> Column:
    """The server's hour mean pulled toward its overall mean by ``strength`` pseudo-readings."""
    server_mean = F.coalesce(F.col("_ss") / F.col("_sn"), overall)
    hour_sum = F.coalesce(F.col("_hs"), F.lit(0.0))
    hour_n = F.coalesce(F.col("_hn"), F.lit(0))
    if strength == 0.0:
        return F.when(hour_n > 0, hour_sum / hour_n).otherwise(server_mean)
    return (hour_sum + F.lit(strength) * server_mean) / (hour_n + F.lit(strength))


def cpu_forecast(silver: DataFrame, grid=SHRINKAGE_GRID) -> DataFrame:
    """Forecast each server's hourly mean CPU on the latest day from earlier days.

    The forecast is the server's mean CPU at that hour, shrunk toward its overall mean by
    a number of pseudo-readings; zero shrinkage is the plain hour mean. The strength is
    chosen by mean absolute error on the day before the latest, trained only on the days
    before that, so the latest day's values are never used to choose it.
    """
    latest = silver.select(F.max("metric_date")).scalar()
    validation_day = F.date_sub(latest, 1)
    per_hour, per_server, overall = _history(silver, validation_day)
    val = _with_history(_targets(silver, validation_day), per_hour, per_server)
    errors = val.agg(*[F.avg(F.abs(_shrunk(s, overall) - F.col("actual_cpu"))).alias(f"e{i}") for i, s in enumerate(grid)]).first()
    scored = [(errors[f"e{i}"], s) for i, s in enumerate(grid) if errors[f"e{i}"] is not None]
    strength = min(scored)[1] if scored else 0.0
    per_hour, per_server, overall = _history(silver, latest)
    test = _with_history(_targets(silver, latest), per_hour, per_server)
    return test.select("server_id", "hour_of_day", "actual_cpu", _shrunk(strength, overall).alias("predicted_cpu"))


# ---------------------------------------------------------------- multivariate anomaly scores

# Squared Mahalanobis distance above which a reading is flagged: the 99.9% quantile of a
# chi-square distribution with five degrees of freedom.
CHI2_5DOF_999 = 20.515


def _complete(df: DataFrame) -> Column:
    cond = F.lit(True)
    for m in MEASURES:
        cond = cond & F.col(m).isNotNull() & ~F.isnan(m) & (F.abs(F.col(m)) < F.lit(float("inf")))
    return cond


def _with_cholesky(stats: DataFrame, p: int, ridge: float = 1e-10) -> DataFrame:
    """Add the lower-triangular Cholesky factor ``l{i}{j}`` of each row's covariance ``c{i}{j}``.

    Each entry is its own column built from earlier ones, so every term is computed once
    (nesting the expressions would repeat shared terms). Each variance is raised by the
    relative ``ridge`` (scale-free), which keeps near-singular groups factorable without
    moving well-posed distances.
    """
    out = stats
    for i in range(p):
        for j in range(i + 1):
            acc = F.col(f"c{j}{i}") * (1.0 + ridge) if i == j else F.col(f"c{j}{i}")
            for k in range(j):
                acc = acc - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            if i == j:
                variance = F.col(f"c{i}{i}")
                # A constant measure has no deviations: any divisor leaves it out of the distance.
                root = F.when(variance == 0, 1.0).otherwise(F.sqrt(F.greatest(acc, variance * ridge)))
                out = out.withColumn(f"l{i}{i}", root)
            else:
                out = out.withColumn(f"l{i}{j}", acc / F.col(f"l{j}{j}"))
    return out


def _with_mahalanobis_sq(df: DataFrame, dev: list[Column], out: str) -> DataFrame:
    """Add the squared Mahalanobis distance |y|^2, solving L y = dev by forward substitution."""
    for i in range(len(dev)):
        acc = dev[i]
        for k in range(i):
            acc = acc - F.col(f"l{i}{k}") * F.col(f"_y{k}")
        df = df.withColumn(f"_y{i}", acc / F.col(f"l{i}{i}"))
    total = sum((F.col(f"_y{i}") * F.col(f"_y{i}") for i in range(1, len(dev))), F.col("_y0") * F.col("_y0"))
    return df.withColumn(out, total)


def anomaly_scores(silver: DataFrame, by: str = "server_type", min_readings: int = 30) -> DataFrame:
    """Squared Mahalanobis distance of each reading from its group's normal five-measure profile.

    Means and covariances per ``by`` group are Spark aggregates over complete readings;
    each group's covariance is factored (Cholesky) with Column arithmetic in the same
    pass, and the small per-group model is broadcast back to the readings after a size
    check, where the distance is a forward substitution, all inside codegen. Readings with
    a missing or non-finite measure, or in groups with fewer than ``min_readings``
    complete readings, get a null score.
    """
    p = len(MEASURES)
    complete = silver.where(_complete(silver)).withColumn("_group", F.col(by))
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.avg(m).alias(f"mu{i}") for i, m in enumerate(MEASURES)]
    for i in range(p):
        for j in range(i, p):
            aggs.append(F.covar_samp(MEASURES[i], MEASURES[j]).alias(f"c{i}{j}"))
    stats = complete.groupBy("_group").agg(*aggs).where(F.col("_n") >= min_readings)
    model = _with_cholesky(stats, p).select(
        F.col("_group").alias("_model_group"),
        *[F.col(f"mu{i}") for i in range(p)],
        *[F.col(f"l{i}{j}") for i in range(p) for j in range(i + 1)],
    )
    scored = join_small(silver, model, [silver[by].eqNullSafe(F.col("_model_group"))], "left")
    dev = [F.col(m) - F.col(f"mu{i}") for i, m in enumerate(MEASURES)]
    scored = _with_mahalanobis_sq(scored, dev, "_d2")
    score = F.when(_complete(silver) & F.col("mu0").isNotNull(), F.col("_d2"))
    return scored.select(
        "server_id",
        "server_type",
        "timestamp",
        *MEASURES,
        score.alias("anomaly_score"),
        F.coalesce(score > CHI2_5DOF_999, F.lit(False)).alias("is_anomaly"),
    )


# ---------------------------------------------------------------- next-day utilisation risk

RISK_FEATURES = [
    "avg_daily_cpu",
    "avg_daily_memory",
    "peak_cpu",
    "peak_memory",
    "high_utilization_percentage",
    "total_metrics",
]


def _risk_pairs(health: DataFrame, share: float) -> tuple[DataFrame, DataFrame]:
    """Today's features with tomorrow's label for every identity seen on consecutive days."""
    usable = health.where(F.col("avg_daily_cpu").isNotNull() & F.col("avg_daily_memory").isNotNull())
    today = usable.select(*IDENTITY, "metric_date", *RISK_FEATURES)
    tomorrow = usable.select(
        *IDENTITY,
        F.date_sub("metric_date", 1).alias("metric_date"),
        (F.col("high_utilization_percentage") >= share).cast("double").alias("label"),
    )
    keys = [today[c].eqNullSafe(tomorrow[c]) for c in IDENTITY] + [today["metric_date"] == tomorrow["metric_date"]]
    pairs = today.join(tomorrow, keys, "inner").select(*[today[c] for c in today.columns], "label")
    return today, pairs


def _assemble(df: DataFrame) -> DataFrame:
    """The risk features as one vector column; rows with a missing feature are skipped."""
    return VectorAssembler(inputCols=RISK_FEATURES, outputCol="features", handleInvalid="skip").transform(df)


def _fit(train: DataFrame):
    """A logistic regression, or the constant base rate when only one label occurs."""
    labels = train.agg(F.countDistinct("label").alias("k"), F.avg("label").alias("rate")).first()
    if labels["k"] < 2:
        rate = float(labels["rate"]) if labels["rate"] is not None else 0.0
        return lambda df: df.withColumn("risk_probability", F.lit(rate))
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01).fit(train)
    return lambda df: model.transform(_assemble(df)).withColumn(
        "risk_probability", vector_to_array(F.col("probability"))[1]
    )


def risk_model(health: DataFrame, share: float = 5.0, threshold: float = 0.5) -> DataFrame:
    """Probability that an identity spends at least ``share`` percent of tomorrow flagged.

    Pairs of consecutive days of one identity train a logistic regression on today's
    health figures; the latest day's rows are scored for the day after. The model is
    fitted by Spark ML over the distributed pairs.
    """
    today, pairs = _risk_pairs(health, share)
    latest = today.select(F.max("metric_date")).scalar()
    current = today.where(F.col("metric_date") == latest)
    score = _fit(materialize(_assemble(pairs)))
    return score(current).select(
        *IDENTITY,
        "metric_date",
        F.date_add("metric_date", 1).alias("predicted_date"),
        "high_utilization_percentage",
        "risk_probability",
        (F.col("risk_probability") >= threshold).alias("at_risk"),
    )


def area_under_roc(scored: DataFrame, score: str = "risk_probability", label: str = "label") -> float:
    """Exact area under the ROC curve, ties counting half; the ranking is distributed."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = scored.select(F.col(score).cast("double").alias("score"), F.col(label).cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=0).evaluate(rows)


def risk_model_holdout(health: DataFrame, share: float = 5.0) -> DataFrame:
    """Held-out quality of the risk model: train on earlier day pairs, test on the last one.

    Returns one row: the test date, its pairs and positives, the area under the ROC curve
    (the share of positive-negative pairs the model orders correctly, ties counting half)
    and the Brier scores of the model and of the training base rate.
    """
    _, pairs = _risk_pairs(health, share)
    last = pairs.select(F.max("metric_date")).scalar()
    train = materialize(_assemble(pairs.where(F.col("metric_date") < last)))
    test = pairs.where(F.col("metric_date") == last)
    base_rate = train.select(F.avg("label")).scalar()
    scored = _fit(train)(test.drop("features") if "features" in test.columns else test)
    stats = scored.agg(
        F.count(F.lit(1)).alias("pairs"),
        F.sum("label").cast("long").alias("positives"),
        F.avg((F.col("risk_probability") - F.col("label")) ** 2).alias("brier_model"),
        F.avg((base_rate - F.col("label")) ** 2).alias("brier_base_rate"),
    )
    both = F.col("positives").between(1, F.col("pairs") - 1)
    return stats.select(
        F.lit(last).cast("date").alias("test_date"),
        "pairs",
        "positives",
        F.when(both, F.lit(area_under_roc(scored))).alias("auc"),
        "brier_model",
        "brier_base_rate",
    )

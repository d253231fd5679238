"""Models over the prepared log: success prediction, location clusters and attempt forecasts.

All training runs on Spark ML (distributed over the log's partitions); feature
columns are built with Spark expressions, never row-by-row Python.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.log_fields import is_failure, is_success
from starhouse.operators.keys import in_even_tasks
from starhouse.sources.workspace import new_run_dir, stage

# Attributes a connection attempt is described by, for the success model.
CATEGORICAL_FEATURES = ("platform", "device", "os", "city", "province", "month", "quarter")
HASHED_FEATURES = 1 << 16


def success_model_rows(prepared: DataFrame) -> DataFrame:
    """Rows usable by the success model: outcome 0 or 1 and a known day."""
    return prepared.where(F.col("success").isin(0, 1) & F.col("event_day").isNotNull()).withColumns(
        {c: F.coalesce(F.col(c).cast("string"), F.lit("<missing>")) for c in CATEGORICAL_FEATURES}
    ).withColumn("label", F.col("success").cast("double"))


def failure_predictor(prepared: DataFrame, cutoff: str = "2025-01-01", score_until: str = "2026-01-01",
                      reg_param: float = 0.01) -> DataFrame:
    """Train on attempts before ``cutoff``; score attempts from ``cutoff`` to ``score_until``: seq, p_success.

    A logistic regression over platform, device, system, place and season, hashed
    to a fixed width so that the model does not grow with the number of places.
    """
    rows = success_model_rows(prepared)
    train = rows.where(F.col("event_day") < F.lit(cutoff).cast("date"))
    scored = rows.where((F.col("event_day") >= F.lit(cutoff).cast("date")) & (F.col("event_day") < F.lit(score_until).cast("date")))
    hasher = FeatureHasher(inputCols=list(CATEGORICAL_FEATURES), outputCol="features", numFeatures=HASHED_FEATURES)
    # The fit reads the attempts many times, each task its whole share at once: prepare them once, in even shares.
    train = stage(train.select("seq", "label", *CATEGORICAL_FEATURES), new_run_dir(prepared.sparkSession, "attempts"))
    train = in_even_tasks(train, "seq")
    model = Pipeline(stages=[hasher, LogisticRegression(regParam=reg_param, maxIter=50)]).fit(train)
    return model.transform(scored).select("seq", vector_to_array("probability")[1].alias("p_success"))


def area_under_roc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``p_success`` against ``success``, by rank sums (ties averaged)."""
    joined = scores.join(labels.select("seq", "success"), "seq").where(F.col("success").isin(0, 1))
    ranked = joined.withColumn("_r", F.rank().over(Window.orderBy("p_success")))
    ties = ranked.groupBy("p_success").agg(F.min("_r").alias("_lo"), F.count(F.lit(1)).alias("_n"))
    avg_rank = ranked.join(ties, "p_success").withColumn("_avg", F.col("_lo") + (F.col("_n") - 1) / 2.0)
    row = avg_rank.agg(
        F.sum(F.when(F.col("success") == 1, F.col("_avg"))).alias("rsum"),
        F.count_if(F.col("success") == 1).alias("pos"),
        F.count_if(F.col("success") == 0).alias("neg"),
    ).first()
    if not row["pos"] or not row["neg"]:
        return float("nan")
    return (row["rsum"] - row["pos"] * (row["pos"] + 1) / 2.0) / (row["pos"] * row["neg"])


def location_profiles(prepared: DataFrame) -> DataFrame:
    """Per location: lines, failure rate and a vector with the share of every platform."""
    failed = is_failure("success")
    counts = prepared.where(F.col("city").isNotNull() & F.col("province").isNotNull()).groupBy("city", "province", "platform").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(failed).alias("failures"),
        F.count_if(failed | is_success("success")).alias("attempts"))
    # The models read the profiles many times, so the log is counted once.
    counts = stage(counts, new_run_dir(prepared.sparkSession, "location-counts"))
    # Platforms are a small fixed set, which the indexer may list; lines without one come last.
    indexer = StringIndexer(inputCol="platform", outputCol="_index", handleInvalid="keep", stringOrderType="alphabetAsc").fit(counts)
    places = F.sequence(F.lit(0), F.lit(len(indexer.labels)))
    per_location = indexer.transform(counts).groupBy("city", "province").agg(
        F.sum("lines").alias("lines"), (F.sum("failures") / F.greatest(F.sum("attempts"), F.lit(1))).alias("failure_rate"),
        F.map_from_entries(F.collect_list(F.struct(F.col("_index").cast("int"), "lines"))).alias("_by_platform"))
    shares = F.transform(places, lambda i: F.coalesce(F.try_element_at("_by_platform", i), F.lit(0)) / F.col("lines"))
    profiles = per_location.select("city", "province", "lines", "failure_rate", array_to_vector(shares).alias("platform_mix"))
    return stage(profiles, new_run_dir(prepared.sparkSession, "location-profiles"))


def location_profile_clusters(prepared: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster locations by platform mix and failure rate (k-means on standardized profiles)."""
    profiles = location_profiles(prepared)
    assembler = VectorAssembler(inputCols=["platform_mix", "failure_rate"], outputCol="_raw")
    scaler = StandardScaler(inputCol="_raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster")
    model = Pipeline(stages=[assembler, scaler, kmeans]).fit(profiles)
    return model.transform(profiles).select(
        "city", "province", F.col("cluster").cast("int").alias("cluster"), "lines", "failure_rate"
    )


def attempts_forecast(prepared: DataFrame) -> DataFrame:
    """Next quarter's attempts per platform, by seasonal naive forecast scaled by the trailing trend.

    forecast = attempts in the same quarter a year earlier x (last four quarters /
    the four before); where a year of history is missing, the mean of the
    available last four quarters.  The next quarter is the one after the log's last.
    """
    quarterly = (
        prepared.where(F.col("platform").isNotNull() & F.col("event_day").isNotNull())
        .withColumn("qi", F.col("year") * 4 + F.col("quarter") - 1)
        .groupBy("platform", "qi")
        .agg(F.count_if(is_success("success") | is_failure("success")).cast("double").alias("attempts"))
    )
    last = quarterly.agg(F.max("qi")).scalar()

    def window_sum(lo: int, hi: int):
        return F.sum(F.when((F.col("qi") > last - hi) & (F.col("qi") <= last - lo), F.col("attempts")))

    per_platform = quarterly.groupBy("platform").agg(
        F.sum(F.when(F.col("qi") == last - 3, F.col("attempts"))).alias("same_quarter_last_year"),
        window_sum(0, 4).alias("last_four"),
        window_sum(4, 8).alias("previous_four"),
        F.count_if((F.col("qi") > last - 4)).alias("_recent"),
    )
    growth = F.when(F.col("previous_four") > 0, F.col("last_four") / F.col("previous_four"))
    forecast = F.coalesce(
        F.col("same_quarter_last_year") * F.coalesce(growth, F.lit(1.0)),
        F.col("last_four") / F.greatest(F.col("_recent"), F.lit(1)),
        F.lit(0.0),
    )
    next_qi = last + 1
    return per_platform.select(
        "platform",
        F.floor(next_qi / 4).cast("int").alias("year"),
        (F.pmod(next_qi, F.lit(4)) + 1).cast("int").alias("quarter"),
        forecast.alias("forecast_attempts"),
        "same_quarter_last_year",
        growth.alias("trailing_growth"),
    )

"""Learned models over flights: late-arrival and cancellation classifiers, an arrival
delay regression and carrier clusters by delay profile.

Models are Spark ML pipelines trained on the cluster; features are built with native
expressions (codes as categories, calendar month and weekday, departure delay), so
training data never leaves the executors. Flights before ``split_date`` train the model
and later flights test it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tardyjet.functions.measures import arrival_lateness, is_flown_flag
from tardyjet.operators.grouping import ratio

SPLIT_DATE = "2026-10-01"
CODES = ["OP_CARRIER_AIRLINE_ID", "ORIGIN_AIRPORT_ID", "DEST_AIRPORT_ID"]


def _in_even_parts(flights: DataFrame) -> DataFrame:
    """``flights`` in parts of bounded size, however large the files are that they come from.

    Training keeps each part in memory as vectors and reads it whole in every pass.
    """
    return flights.hint("rebalance", "FL_DATE", *CODES)


def _with_calendar(flights: DataFrame) -> DataFrame:
    day = F.col("FL_DATE").cast("date")
    out = flights.withColumns(
        {
            "month_idx": (F.month(day) - 1).cast("double"),
            "weekday_idx": F.weekday(day).cast("double"),
            "is_train": day < F.lit(SPLIT_DATE).cast("date"),
        }
    )
    for c in CODES:
        out = out.withColumn(f"{c}_s", F.coalesce(F.col(c).cast("string"), F.lit("none")))
    return out


def _categorical_stages(prefix: str, with_delay: bool) -> tuple[list, list[str]]:
    indexer = StringIndexer(
        inputCols=[f"{c}_s" for c in CODES], outputCols=[f"{prefix}{c}_i" for c in CODES], handleInvalid="keep"
    )
    encoder = OneHotEncoder(
        inputCols=[f"{prefix}{c}_i" for c in CODES] + ["month_idx", "weekday_idx"],
        outputCols=[f"{prefix}{c}_v" for c in CODES] + [f"{prefix}month_v", f"{prefix}weekday_v"],
        handleInvalid="keep",
    )
    features = [f"{prefix}{c}_v" for c in CODES] + [f"{prefix}month_v", f"{prefix}weekday_v"]
    if with_delay:
        features += ["dep_minutes", "dep_missing"]
    return [indexer, encoder], features


def _delay_rows(flights: DataFrame) -> DataFrame:
    """Flown flights with a known arrival delay, with departure-delay features."""
    rows = flights.filter(is_flown_flag("IsCancelled") & F.col("ArrivalDelay").isNotNull())
    dep = F.col("DepartureDelay")
    return _with_calendar(rows).withColumns(
        {
            "dep_minutes": F.coalesce(dep, F.lit(0)).cast("double"),
            "dep_missing": dep.isNull().cast("double"),
        }
    )


def _split_counts(rows: DataFrame) -> tuple[int, int]:
    counts = rows.agg(F.count(F.when(F.col("is_train"), 1)), F.count(F.when(~F.col("is_train"), 1))).first()
    return int(counts[0]), int(counts[1])


def late_arrival_classifier(flights: DataFrame, model_path: str | None = None) -> DataFrame:
    """Logistic regression for "arrives 15+ minutes late"; one row ``TrainRows, TestRows, TestAUC``."""
    late = (F.col("ArrivalDelay") >= 15).cast("double")
    rows = _delay_rows(flights).withColumn("label", late)
    train = _delay_rows(_in_even_parts(flights)).withColumn("label", late).filter("is_train")
    test = rows.filter("NOT is_train")
    stages, features = _categorical_stages("c_", with_delay=True)
    pipeline = Pipeline(
        stages=stages
        + [
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=1e-4, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    n_train, n_test = _split_counts(rows)
    return rows.sparkSession.createDataFrame(
        [(n_train, n_test, float(auc))], "TrainRows bigint, TestRows bigint, TestAUC double"
    )


def arrival_delay_regression(flights: DataFrame, model_path: str | None = None) -> DataFrame:
    """Linear regression of arrival delay in minutes; ``TrainRows, TestRows, BaselineRMSE, TestRMSE``.

    The baseline predicts the training mean for every test flight.
    """
    delay = F.col("ArrivalDelay").cast("double")
    rows = _delay_rows(flights).withColumn("label", delay)
    train = _delay_rows(_in_even_parts(flights)).withColumn("label", delay).filter("is_train")
    test = rows.filter("NOT is_train")
    stages, features = _categorical_stages("r_", with_delay=True)
    pipeline = Pipeline(
        stages=stages
        + [
            VectorAssembler(inputCols=features, outputCol="features"),
            LinearRegression(maxIter=100, regParam=1e-3, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(model.transform(test))
    mean = rows.filter("is_train").agg(F.avg("label")).first()[0]
    baseline = test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
    n_train, n_test = _split_counts(rows)
    return rows.sparkSession.createDataFrame(
        [(n_train, n_test, float(baseline), float(rmse))],
        "TrainRows bigint, TestRows bigint, BaselineRMSE double, TestRMSE double",
    )


def cancellation_model(flights: DataFrame, model_path: str | None = None) -> DataFrame:
    """Logistic regression for cancellation from carrier, route and calendar only.

    Rows with an unknown flag are left out. One row ``TrainRows, TestRows, TestAUC,
    CancelledShare`` (the test rows' cancellation share, for scale).
    """

    def labelled(part: DataFrame) -> DataFrame:
        return _with_calendar(part.filter(F.col("IsCancelled").isNotNull())).withColumn("label", F.col("IsCancelled").cast("double"))

    rows = labelled(flights)
    train, test = labelled(_in_even_parts(flights)).filter("is_train"), rows.filter("NOT is_train")
    stages, features = _categorical_stages("x_", with_delay=False)
    pipeline = Pipeline(
        stages=stages
        + [
            VectorAssembler(inputCols=features, outputCol="features"),
            LogisticRegression(maxIter=100, regParam=1e-3, featuresCol="features", labelCol="label"),
        ]
    )
    model = pipeline.fit(train)
    if model_path:
        model.write().overwrite().save(model_path)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(model.transform(test))
    n_train, n_test = _split_counts(rows)
    share = test.agg(F.avg("label")).first()[0]
    return rows.sparkSession.createDataFrame(
        [(n_train, n_test, float(auc), float(share or 0.0))],
        "TrainRows bigint, TestRows bigint, TestAUC double, CancelledShare double",
    )


def airline_profile_clusters(flights: DataFrame, k: int = 4, seed: int = 11) -> DataFrame:
    """Carriers grouped by delay profile with k-means on standardised scorecard measures.

    Profiles are late-departure share, cancellation rate and mean arrival lateness per
    carrier code. A carrier that lacks a measure, because none of its flights flew, is placed
    by the mean of the others; the measure itself stays null in the result.
    """
    flag = F.col("IsCancelled")
    flown = is_flown_flag("IsCancelled")
    lateness = F.when(flown, arrival_lateness("ArrivalDelay"))
    per_code = (
        flights.filter(F.col("OP_CARRIER_AIRLINE_ID").isNotNull())
        .groupBy("OP_CARRIER_AIRLINE_ID")
        .agg(
            F.count(F.lit(1)).alias("Flights"),
            ratio(F.count(F.when(flag, 1)), F.count(flag)).alias("CancellationRate"),
            ratio(F.count(F.when(flown & (F.col("DepartureDelay") > 0), 1)), F.count(F.when(flown, 1))).alias("LateShare"),
            F.avg(lateness).alias("MeanLateness"),
        )
    )
    measures = ["LateShare", "CancellationRate", "MeanLateness"]
    pipeline = Pipeline(
        stages=[
            Imputer(inputCols=measures, outputCols=[f"{m}Filled" for m in measures]),
            VectorAssembler(inputCols=[f"{m}Filled" for m in measures], outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="Cluster"),
        ]
    )
    model: PipelineModel = pipeline.fit(per_code)
    return model.transform(per_code).select(
        "OP_CARRIER_AIRLINE_ID", "Flights", *measures, F.col("Cluster").cast("int").alias("Cluster")
    )

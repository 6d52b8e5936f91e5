"""Model jobs: training and evaluating attack classifiers, model round trips, K-means outliers."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorwatch.functions.times import utc
from sensorwatch.operators.clustering import fit_outlier_model, load_outlier_model, save_outlier_model, standardise
from sensorwatch.operators.clustering import kmeans_outliers as cluster_outliers
from sensorwatch.operators.network import argmax_column, load_network_table, score_rows
from sensorwatch.operators.splits import features_complete, hash_fraction_below
from sensorwatch.operators.training import TrainConfig, load_network, save_network, train_network
from sensorwatch.plans.device import deployed_network, device_envelopes, score_readings, valid_readings
from sensorwatch.plans.flows import flows, usable_rows, with_split
from sensorwatch.schemas import FEATURES
from sensorwatch.session import ensure_utc, materialize, scratch_path
from sensorwatch.sources.tables import read_table
from sensorwatch.sources.topics import message_id

VALIDATION_SEED = 7
VALIDATION_FRACTION = 0.2


def split_parts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(fit rows, validation rows, test rows): validation is a hashed fifth of the training part."""
    rows = with_split(usable_rows(flows(spark, data_dir)))
    train = rows.where(~F.col("is_test"))
    is_val = F.coalesce(hash_fraction_below(F.col("Packet_num"), VALIDATION_SEED, VALIDATION_FRACTION), F.lit(False))
    return train.where(~is_val), train.where(is_val), rows.where(F.col("is_test"))


def _test_metrics(scored: DataFrame) -> DataFrame:
    p_true = F.element_at(F.array("p0", "p1", "p2"), F.col("label") + 1)
    return scored.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("prediction") == F.col("label")).alias("correct"),
                      F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("test_accuracy"),
                      F.avg(-F.log(F.greatest(p_true, F.lit(1e-7)))).alias("test_loss"))


def train_attack_classifier(spark: SparkSession, data_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """Train the 128-64-32 classifier with early stopping, save it, and report held-out accuracy and loss."""
    fit_rows, val_rows, test_rows = split_parts(spark, data_dir)
    result = train_network(fit_rows, val_rows, config=config)
    path = scratch_path(spark, "attack-classifier")
    save_network(spark, result.network, path)
    model = load_network(spark, path)
    scored = score_rows(test_rows, model)
    metrics = _test_metrics(scored)
    train_n = fit_rows.count() + val_rows.count()
    majority = (test_rows.groupBy("label").count().agg(F.max("count").alias("m"), F.sum("count").alias("t"))
                .select((F.col("m") / F.col("t")).alias("majority_rate")))
    return (metrics.join(majority, how="inner")
            .select(F.lit(train_n).cast("long").alias("train_rows"), F.col("test_rows").cast("long"),
                    "majority_rate", "test_accuracy", "test_loss"))


def early_stopping_history(spark: SparkSession, data_dir: str, config: TrainConfig | None = None,
                           output: str | None = None) -> DataFrame:
    """Per-epoch training and validation loss, with the best epoch marked; its weights are saved to ``output``."""
    fit_rows, val_rows, _ = split_parts(spark, data_dir)
    result = train_network(fit_rows, val_rows, config=config)
    save_network(spark, result.network, output or scratch_path(spark, "best-epoch"))
    rows = [(h["epoch"], h["train_loss"], h["val_loss"], h["epoch"] == result.best_epoch) for h in result.history]
    schema = T.StructType([T.StructField("epoch", T.IntegerType()), T.StructField("train_loss", T.DoubleType()),
                           T.StructField("val_loss", T.DoubleType()), T.StructField("best", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def retrain_and_compare(spark: SparkSession, data_dir: str, cut: dt.datetime = dt.datetime(2026, 3, 23), config: TrainConfig | None = None,
                        output: str | None = None) -> DataFrame:
    """Train a new classifier on the labelled telemetry before ``cut`` and compare it with the deployed one on all later readings.

    The model with more correct readings, at a tie the deployed one, is saved to ``output`` with feature order, label map and
    scaling.  A hashed fifth of the earlier readings decides when to stop.  Where none are left to fit or to validate, only the
    deployed network is listed.
    """
    ensure_utc(spark)
    readings = valid_readings(device_envelopes(spark, data_dir)).where("label is not null").select(
        message_id().alias("id"), (F.col("timestamp") >= utc(cut)).alias("is_test"), "label", *FEATURES)
    readings = materialize(readings.withColumn("is_val", ~F.col("is_test") & hash_fraction_below(F.col("id"), VALIDATION_SEED, VALIDATION_FRACTION)))
    fit_rows, val_rows, test_rows = readings.where("not is_test and not is_val"), readings.where("is_val"), readings.where("is_test")
    fit_n, val_n, test_n = readings.agg(F.count_if(~F.col("is_test") & ~F.col("is_val")), F.count_if("is_val"), F.count_if("is_test")).first()
    models = {"deployed": deployed_network(spark, data_dir)}
    if fit_n and val_n:
        models["retrained"] = train_network(fit_rows, val_rows, config=config).network
    found = {name: _test_metrics(score_rows(test_rows, net)).first() for name, net in models.items()}
    chosen = max(models, key=lambda name: found[name].correct)  # the first of equals
    save_network(spark, models[chosen], output or scratch_path(spark, "chosen-classifier"))
    rows = [(name, fit_n + val_n, test_n, m.correct, m.test_accuracy, m.test_loss, name == chosen) for name, m in found.items()]
    return spark.createDataFrame(rows, "model string, train_rows long, test_rows long, correct long, accuracy double, loss double, chosen boolean")


def train_relu_dropout(spark: SparkSession, data_dir: str, config: TrainConfig | None = None) -> DataFrame:
    """The exact recipe (ReLU, dropout 0.3/0.2/0.1, Adam, batch 32, up to 50 epochs), predicting every test row."""
    fit_rows, val_rows, test_rows = split_parts(spark, data_dir)
    result = train_network(fit_rows, val_rows, config=config)
    scored = score_rows(test_rows, result.network)
    return scored.select("Packet_num", "label", "prediction", "p0", "p1", "p2")


def train_mlp_classifier(spark: SparkSession, data_dir: str, max_iter: int = 200) -> DataFrame:
    """MLlib 25-128-64-32-3 perceptron on standardised training rows; predictions for every test row."""
    rows = with_split(usable_rows(flows(spark, data_dir)))
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        MultilayerPerceptronClassifier(layers=[len(FEATURES), 128, 64, 32, 3], labelCol="label",
                                       featuresCol="features", maxIter=max_iter, seed=42),
    ])
    model = pipeline.fit(train.withColumn("label", F.col("label").cast("double")))
    out = model.transform(test).withColumn("_p", vector_to_array("probability"))
    probs = [F.col("_p")[j].alias(f"p{j}") for j in range(3)]
    return out.select("Packet_num", "label", argmax_column([F.col("_p")[j] for j in range(3)]).alias("prediction"), *probs)


def model_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the deployed network with feature order and label map, reload it in a new session, score telemetry."""
    ensure_utc(spark)
    net = load_network_table(read_table(spark, data_dir, "model_params"))
    path = scratch_path(spark, "deployed-model")
    save_network(spark, net, path)
    other = spark.newSession()
    loaded = load_network(other, path)
    readings = valid_readings(device_envelopes(spark, data_dir))
    scored = score_readings(readings, loaded)
    return scored.select("partition", "offset", "prediction", "p_normal", "p_spoofing", "p_alteration")


def kmeans_outliers(spark: SparkSession, data_dir: str, k: int = 3, quantile: float = 0.99) -> DataFrame:
    """K-means on standardised flow readings; rows farther from their centre than the 0.99 quantile are outliers."""
    rows = flows(spark, data_dir).where(features_complete())
    points = rows.select("Packet_num", standardise(rows, FEATURES).alias("v"))
    out, _, _ = cluster_outliers(points, ["Packet_num"], "v", k, quantile)
    return out


def kmeans_embeddings_outliers(spark: SparkSession, data_dir: str, k: int = 10, quantile: float = 0.99) -> DataFrame:
    """K-means with ten clusters on the shared embedding vectors; the far tail is flagged."""
    emb = read_table(spark, data_dir, "embeddings")
    ok = (F.size("embedding") == 64) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    points = emb.where(ok).select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("v"))
    out, _, _ = cluster_outliers(points, ["vec_id"], "v", k, quantile)
    return out


def kmeans_model_save(spark: SparkSession, data_dir: str, k: int = 3, quantile: float = 0.99,
                      output: str | None = None) -> DataFrame:
    """Fit K-means on the complete flow rows, save it with scaling and distance threshold, and list the saved model.

    One row per cluster and feature: its scaling, the standardised centre, the cluster's rows and the threshold.
    """
    rows = flows(spark, data_dir).where(features_complete())
    path = output or scratch_path(spark, "kmeans-model")
    save_outlier_model(spark, fit_outlier_model(rows, list(FEATURES), k, quantile), path)
    model = load_outlier_model(spark, path)
    sizes = {r["cluster"]: r["count"] for r in model.score(rows, []).groupBy("cluster").count().collect()}
    listed = [(c, i, f, model.mean[i], 1 / model.scale[i] if model.scale[i] else 0.0, centre[i], sizes.get(c, 0), model.threshold)
              for c, centre in enumerate(model.centres) for i, f in enumerate(model.features)]
    return spark.createDataFrame(listed, "cluster int, position int, feature string, mean double, sd double, "
                                         "centre double, rows long, threshold double")

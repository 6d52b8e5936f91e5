"""Jobs without a SQL statement, checked by their laws, brute force or exact round trips at sf0.01."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from sensorwatch.plans import detectors, flows, logs, ml, plant
from sensorwatch.schemas import FEATURES


def _check_kmeans(points_pdf: pd.DataFrame, vectors: np.ndarray, k: int):
    clusters = points_pdf["cluster"].to_numpy()
    assert set(np.unique(clusters)) == set(range(k))
    centres = np.stack([vectors[clusters == c].mean(axis=0) for c in range(k)])
    d_all = np.sqrt(((vectors[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2))
    own = d_all[np.arange(len(vectors)), clusters]
    assert np.all(own <= d_all.min(axis=1) + 1e-6)
    assert np.allclose(own, points_pdf["distance"].to_numpy(), atol=1e-6)
    dist = np.sort(points_pdf["distance"].to_numpy())
    q = dist[math.ceil(0.99 * len(dist) - 1e-9) - 1]
    assert (points_pdf["outlier"].to_numpy() == (points_pdf["distance"].to_numpy() > q)).all()


def test_kmeans_embeddings_laws(spark, sf001):
    out = ml.kmeans_embeddings_outliers(spark, sf001).toPandas().sort_values("vec_id")
    emb = spark.read.parquet(f"{sf001}/embeddings.parquet").toPandas()
    emb = emb[emb["embedding"].map(lambda v: v is not None and len(v) == 64 and all(x is not None and not math.isnan(x) for x in v))]
    emb = emb.set_index("vec_id").loc[out["vec_id"]]
    assert len(out) == len(emb) == out["vec_id"].nunique()
    _check_kmeans(out, np.stack(emb["embedding"].map(lambda v: np.asarray(v, dtype=np.float64))), 10)


def test_kmeans_flows_laws(spark, sf001):
    df = spark.read.parquet(f"{sf001}/device_flows.parquet")
    out = ml.kmeans_outliers(spark, sf001).toPandas()
    rows = df.toPandas()
    x = rows[list(FEATURES)].astype(float)
    x = x[x.notna().all(axis=1)]
    assert len(out) == len(x)
    sd = x.std(ddof=1).to_numpy()
    safe = np.where(sd > 0, sd, 1.0)
    z = pd.DataFrame(np.where(sd > 0, (x.to_numpy() - x.mean().to_numpy()) / safe, 0.0), index=x.index)
    # rows come back in scan order, so pair them by position within equal Packet_num
    key = rows.loc[x.index, "Packet_num"].fillna(-1).to_numpy()
    order = np.lexsort((np.arange(len(key)), key))
    out_key = out["Packet_num"].fillna(-1).to_numpy()
    out_order = np.lexsort((np.arange(len(out_key)), out_key))
    assert (key[order] == out_key[out_order]).all()
    _check_kmeans(out.iloc[out_order].reset_index(drop=True), z.to_numpy()[order], 3)


def test_early_stopping_history_laws(spark, sf001):
    hist = ml.early_stopping_history(spark, sf001).toPandas().sort_values("epoch")
    epochs = hist["epoch"].tolist()
    assert epochs == list(range(1, len(epochs) + 1))
    assert hist["best"].sum() == 1
    best = int(hist.loc[hist["best"], "epoch"].iloc[0])
    assert hist["val_loss"].min() == hist.loc[hist["epoch"] == best, "val_loss"].iloc[0]
    assert (hist.loc[hist["epoch"] < best, "val_loss"] > hist["val_loss"].min()).all()
    assert epochs[-1] == min(50, best + 5)
    assert np.isfinite(hist[["train_loss", "val_loss"]].to_numpy()).all() and (hist[["train_loss", "val_loss"]] > 0).all().all()


def test_trained_classifier_beats_majority(spark, sf001):
    r = ml.train_attack_classifier(spark, sf001).first()
    assert r.test_accuracy >= 0.95 and r.test_accuracy > r.majority_rate and r.test_loss > 0


def test_mlp_predictions_are_consistent(spark, sf001):
    out = ml.train_mlp_classifier(spark, sf001).toPandas()
    p = out[["p0", "p1", "p2"]].to_numpy()
    assert np.allclose(p.sum(axis=1), 1.0, atol=1e-9)
    assert (p.argmax(axis=1) == out["prediction"].to_numpy()).all()
    assert (out["prediction"] == out["label"]).mean() >= 0.95


def test_split_matches_hash_rule(spark, sf001):
    got = flows.split_train_test(spark, sf001).toPandas()
    def expected(n):
        if n is None or (isinstance(n, float) and math.isnan(n)):
            return "train"
        h = hashlib.md5(f"42:{int(n)}".encode()).hexdigest()[:8]
        return "test" if int(h, 16) < 0x33333333 else "train"
    assert (got["split"] == got["Packet_num"].map(expected)).all()
    assert got.groupby("Packet_num")["split"].nunique().max() == 1


def test_one_hot_labels(spark, sf001):
    out = flows.one_hot_labels(spark, sf001).toPandas()
    for cat, label, vec in zip(out["attack_category"], out["label"], out["one_hot"]):
        expected = {"normal": 0, "Spoofing": 1, "Data Alteration": 2}.get(cat)
        if expected is None:
            assert pd.isna(label) and vec is None
        else:
            assert label == expected and list(vec) == [1.0 if i == expected else 0.0 for i in range(3)]


def test_published_flows_read_back_as_input(spark, sf001):
    msgs = flows.publish_flow_messages(spark, sf001)
    assert msgs.where(F.col("key").isNotNull() | (F.col("topic") != "iomt-data")).count() == 0
    table = spark.read.parquet(f"{sf001}/device_flows.parquet")
    schema = ", ".join(f"`{c}` string" for c in table.columns)
    back = msgs.select(F.from_json(F.col("value").cast("string"), schema).alias("j")).select("j.*")
    back = back.select(*[F.when(F.col(f"`{c}`") != "", F.col(f"`{c}`")).cast(t).alias(c) for c, t in table.dtypes])
    def bag(df):
        return sorted(map(repr, (tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r) for r in df.collect())))
    original = table.select(*[F.when(F.col(f"`{c}`").cast("string") != "", F.col(f"`{c}`")).alias(c) if t == "string" else F.col(f"`{c}`") for c, t in table.dtypes])
    assert bag(back) == bag(original)


def test_published_plant_day_reads_back(spark, sf001):
    day = plant.extract_plant_day(spark, sf001).toPandas()
    msgs = plant.publish_plant_day(spark, sf001).toPandas()
    assert len(day) == len(msgs)
    joined = msgs.merge(day, on=["file_name", "line_no"])
    for value, ts, lit in zip(joined["value"], joined["Timestamp"], joined["LIT101"]):
        body = json.loads(bytes(value).decode("utf-8"))
        assert body["Timestamp"] == ts.strftime("%Y-%m-%d %H:%M:%S")
        assert (body["LIT101"] == "" and pd.isna(lit)) or float(body["LIT101"]) == lit
    assert all(ts.date() == dt.date(2026, 3, 18) for ts in day["Timestamp"])


def test_search_matches_brute_force(spark, sf001):
    docs = logs.format_logs(spark, sf001).toPandas()
    start, end = pd.Timestamp("2026-03-09"), pd.Timestamp("2026-03-16")
    def matches(msg):
        words = {w.lower() for w in re.findall(r"[^\W_]+", msg or "")}
        return "pump" in words and "error" in words
    hits = docs[(docs["ts"] >= start) & (docs["ts"] < end) & docs["message"].map(matches)]
    hits = hits.sort_values(["ts", "log_id"], ascending=False).head(20)
    got = logs.search_logs(spark, sf001).toPandas().sort_values("rank")
    assert got["log_id"].tolist() == hits["log_id"].tolist()
    assert got["rank"].tolist() == list(range(1, len(got) + 1))


def test_format_logs_shapes(spark, sf001):
    docs = logs.format_logs(spark, sf001).toPandas()
    raw = spark.read.parquet(f"{sf001}/raw_messages.parquet").where("topic in ('logs', 'test_logs')")
    assert len(docs) == raw.select("topic", "partition", "offset").distinct().count() == docs["log_id"].nunique()
    assert set(docs["format"]) <= {"json", "text", "raw"}
    assert docs["level"].dropna().isin(["INFO", "WARN", "ERROR", "DEBUG"]).all()
    text = docs[docs["format"] == "text"]
    assert text["type"].isna().all() and text["host"].notna().all()


def test_mirror_decodes_like_python(spark, sf001):
    out = logs.mirror_media_topics(spark, sf001).toPandas().set_index(["topic", "partition", "offset"])
    raw = spark.read.parquet(f"{sf001}/raw_messages.parquet").where("topic in ('images', 'logs', 'audio')").toPandas()
    raw = raw.drop_duplicates(["topic", "partition", "offset"]).set_index(["topic", "partition", "offset"])
    assert len(out) == len(raw)
    for idx, row in raw.head(300).iterrows():
        expected = None if row["value"] is None else bytes(row["value"]).decode("utf-8", errors="replace")
        assert out.loc[idx, "value"] == expected


def _ddm_reference(errors, min_n=30, warn=2.0, drift=3.0):
    n, errs, p_min, s_min = 0, 0, math.inf, math.inf
    out = []
    for e in errors:
        n += 1
        errs += int(e)
        p = errs / n
        s = math.sqrt(p * (1.0 - p) / n)
        if n >= min_n and p + s < p_min + s_min:
            p_min, s_min = p, s
        if n >= min_n and p + s > p_min + drift * s_min:
            state = "drift"
        elif n >= min_n and p + s > p_min + warn * s_min:
            state = "warning"
        else:
            state = "normal"
        out.append((n, p, s, state))
        if state == "drift":
            n, errs, p_min, s_min = 0, 0, math.inf, math.inf
    return out


@pytest.mark.parametrize("batch_rows", [37, 10_000])
def test_error_rate_drift_equals_row_scan(spark, sf001, batch_rows):
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, str(batch_rows))
    try:
        out = detectors.error_rate_drift(spark, sf001).toPandas()
    finally:
        spark.conf.set(key, before)
    assert list(out.columns) == ["device", "partition", "offset", "ts", "error", "n", "p", "s", "state"]
    assert not out.duplicated(["partition", "offset"]).any()
    assert out["device"].notna().all()
    assert (out["state"] == "drift").any() or len(out) < 31
    for _, g in out.groupby("device"):
        g = g.sort_values(["ts", "partition", "offset"])
        expected = _ddm_reference(g["error"].to_numpy())
        assert list(g["n"]) == [r[0] for r in expected]
        assert np.allclose(g["p"].to_numpy(), [r[1] for r in expected], rtol=0, atol=0)
        assert np.allclose(g["s"].to_numpy(), [r[2] for r in expected], rtol=0, atol=0)
        assert list(g["state"]) == [r[3] for r in expected]

"""Learning laws of the network jobs on the smallest tables."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quiver.plans import networks
from quiver.training import layers


def _acc_and_majority(spark, data_dir, pred):
    ex = spark.read.parquet(f"{data_dir}/examples.parquet").select("example_id", "label")
    j = pred.join(ex, "example_id")
    acc = j.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    counts = [r["count"] for r in j.groupBy("label").count().collect()]
    return acc, max(counts) / sum(counts)


@pytest.mark.parametrize("job", ["train_mlp_dropout", "train_cnn", "train_gru", "train_wide_deep"])
def test_beats_majority(spark, sf01, job):
    acc, major = _acc_and_majority(spark, sf01, getattr(networks, job)(spark, sf01, epochs=5))
    assert acc >= major


def test_dense_classifier_row(spark, sf001, tmp_path):
    r = networks.train_dense_classifier(spark, sf001, epochs=20, store_dir=str(tmp_path)).first()
    assert r.steps == -(-r.rows_trained * 20 // 64)
    assert r.validate_auc >= 0.9
    with pytest.raises(ValueError):
        networks.train_dense_classifier(spark, sf001, epochs=20, store_dir=str(tmp_path), version=1)
    again = networks.train_dense_classifier(spark, sf001, epochs=20, store_dir=str(tmp_path)).first()
    assert again == r
    log = spark.read.parquet(f"{tmp_path}/metric_events").where("tag = 'loss'")
    assert sorted(x.step for x in log.collect()) == list(range(10, r.steps + 1, 10))


def test_regressor_exports_a_model_for_raw_features(spark, sf001, tmp_path):
    r = networks.train_queue_regressor(spark, sf001, epochs=30, batch_size=64, store_dir=str(tmp_path)).first()
    assert r.validate_mse < r.baseline_mse
    tensors = {t.tensor: t for t in spark.read.parquet(f"{tmp_path}/model_tensors").where("offset = 0").collect()}
    assert tensors["layer0/weights"].shape == [13, 128] and tensors["output/biases"].version == 1


def test_data_parallel_rounds(spark, sf01, tmp_path):
    rows = networks.train_data_parallel(spark, sf01, store_dir=str(tmp_path)).orderBy("round").collect()
    assert [r.round for r in rows] == [1, 2, 3, 4, 5]
    assert len({r.rows_seen for r in rows}) == 1
    assert rows[-1].validate_accuracy >= 0.64

import math

import numpy as np

from quiver.plans import preparation, preparation_sql as sql
from tests.oracle import assert_same


def test_assemble_examples(spark, sf001):
    assert_same(preparation.assemble_examples(spark, sf001), sql.ASSEMBLE_EXAMPLES, sf001)


def test_validate_examples(spark, sf01):
    assert_same(preparation.validate_examples(spark, sf01), sql.VALIDATE_EXAMPLES, sf01)


def test_validate_examples_odd(spark, odd):
    assert_same(preparation.validate_examples(spark, odd), sql.VALIDATE_EXAMPLES, odd)


def test_one_hot_labels(spark, odd):
    assert_same(preparation.one_hot_labels(spark, odd), sql.ONE_HOT_LABELS, odd)


def test_sparse_to_coo(spark, odd):
    assert_same(preparation.sparse_to_coo(spark, odd), sql.SPARSE_TO_COO, odd)


def test_reshape_features(spark, sf001):
    assert_same(preparation.reshape_features(spark, sf001), sql.RESHAPE_FEATURES, sf001)


def test_repeat_epochs(spark, sf001):
    assert_same(preparation.repeat_epochs(spark, sf001), sql.REPEAT_EPOCHS, sf001)


def test_repeat_forever_needs_steps(spark, sf001):
    df = preparation.repeat_epochs(spark, sf001, epochs=0, max_steps=5, batch_size=7)
    assert df.count() == 35
    try:
        preparation.repeat_epochs(spark, sf001, epochs=0)
    except ValueError:
        pass
    else:
        raise AssertionError("endless repeat without max_steps must fail")


def test_assign_batches(spark, sf01):
    assert_same(preparation.assign_batches(spark, sf01), sql.ASSIGN_BATCHES, sf01)


def test_assign_batches_drop_last(spark, sf001):
    df = preparation.assign_batches(spark, sf001, epochs=2, batch_size=64, drop_last=True)
    sizes = [r["count"] for r in df.groupBy("batch_id").count().collect()]
    assert all(s == 64 for s in sizes)


def test_shuffle_is_permutation_and_stable(spark, sf001):
    for unit in ("row", "batch"):
        a = preparation.shuffle_examples(spark, sf001, unit=unit, batch_size=16)
        rows = a.collect()
        by_epoch = {}
        for r in rows:
            by_epoch.setdefault(r.epoch, []).append(r.position)
        for positions in by_epoch.values():
            assert sorted(positions) == list(range(len(positions)))
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        b = preparation.shuffle_examples(spark, sf001, unit=unit, batch_size=16).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "8")
        assert sorted(rows) == sorted(b)


def test_shuffle_batches_stay_contiguous(spark, sf001):
    df = preparation.shuffle_examples(spark, sf001, unit="batch", batch_size=16, epochs=1)
    order = [r.example_id for r in df.orderBy("position").collect()]
    ids = sorted(order)
    blocks = [ids[i:i + 16] for i in range(0, len(ids), 16)]
    starts = {b[0]: b for b in blocks}
    i = 0
    while i < len(order):
        block = starts[order[i]]
        assert order[i:i + len(block)] == block
        i += len(block)


def test_split_counts(spark, sf01):
    df = preparation.split_train_test(spark, sf01)
    n = spark.read.parquet(sf01 + "/examples.parquet").where("task = 'flower'").count()
    counts = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    assert counts["train"] == int(n * 0.9) and counts["train"] + counts["test"] == n
    assert df.select("example_id").distinct().count() == n


def test_split_csv_text(spark, tmp_path):
    rows = [(1, "flower", [5.9, None, 0.2, 1.0], 2), (2, "flower", [4.0, 3.0, 1.5, 0.1], None)]
    spark.createDataFrame(rows, "example_id long, task string, features array<float>, label long") \
        .write.parquet(str(tmp_path / "examples.parquet"))
    out = {r.example_id: r.csv_line for r in preparation.split_train_test(spark, str(tmp_path)).collect()}
    assert out == {1: "2,5.9,,0.2,1.0", 2: ",4.0,3.0,1.5,0.1"}


def test_batch_normalize(spark, sf01):
    assert_same(preparation.batch_normalize(spark, sf01), sql.BATCH_NORMALIZE, sf01)


def test_batch_of_one_gives_shift(spark, tmp_path):
    rows = [(1, "tumor", "f", [1.0] * 9, 0)]
    spark.createDataFrame(rows, "example_id long, task string, source_file string, "
                                "features array<float>, label long") \
        .write.parquet(str(tmp_path / "examples.parquet"))
    out = preparation.batch_normalize(spark, str(tmp_path), shift=0.5).collect()[0]
    assert out.normalized == [0.5] * 9


def test_metric_log_report(spark, sf01):
    assert_same(preparation.metric_log_report(spark, sf01), sql.METRIC_LOG_REPORT, sf01)


def test_preview_record_files(spark, odd):
    assert_same(preparation.preview_record_files(spark, odd), sql.PREVIEW_RECORD_FILES, odd)

"""All stages of the corpus pipeline over odd rows that the test makes up."""

import numpy as np
import pytest

from quiver.llm.tables import held

corpus_pipeline = pytest.importorskip("corpus_pipeline")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    made = np.random.default_rng(8)
    folder = str(tmp_path_factory.mktemp("tables"))
    words = [f"word{i}" for i in range(3000)]
    prose = lambda n: " ".join(made.choice(words, n)) + "."
    copied, shared, item = prose(300), "A line that many of these documents share.", prose(30)
    insults = "you stupid idiot you are worthless trash shut up you moron "
    texts = [None, "", "\n\n", "😀", prose(40_000), *[copied] * 60, *(copied + f" end{i}" for i in range(5))]
    texts += [prose(60) + "\n" + shared for _ in range(30)]
    leaks = range(len(texts), len(texts) + 5)
    texts += [f"{prose(50)} {item} {prose(50)}" for _ in leaks]
    toxic = range(len(texts), len(texts) + 80)
    texts += [insults * 3 + prose(20) for _ in toxic]
    texts += [prose(120) for _ in range(300)]
    rows = [(i, t, "en", "one" if i % 3 else None, None if t is None else len(t), 1, 0.5, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, "
                                 "label int, _prediction double, _line_doc string")
    docs.write.parquet(folder + "/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(len(texts)) if i % 4] + [(None, 1, 1), (10**9, None, None)]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(folder + "/labels.parquet")
    benchmark = [(0, item), (1, None), (2, "")]
    spark.createDataFrame(benchmark, "item_id bigint, text string").write.parquet(folder + "/benchmark.parquet")
    return folder, texts, set(toxic), set(leaks)


def test_every_stage_keeps_and_drops_what_it_should(spark, tables):
    folder, texts, toxic, leaks = tables
    docs, left = spark.read.parquet(folder + "/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = held(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        left[name] = {r.doc_id: r.text for r in docs.collect()}
    everything = set(range(len(texts)))
    assert set(left["toxicity"]) == everything - toxic
    lines = left["line dedup"]
    assert set(lines) == everything - toxic and sum("many of these" in (t or "") for t in lines.values()) == 1
    alone = set(left["near-duplicate removal"])
    assert len([i for i in alone if 5 <= i < 70]) == 1 and everything - toxic - alone <= {*range(70)}
    kept = set(left["benchmark decontamination"])
    assert kept == alone - leaks
    name, pack = corpus_pipeline.STAGES[-1]
    packed = [i for r in pack(spark, docs, folder).collect() for i in r.doc_ids]
    assert set(packed) == kept


def test_run_over_the_whole_folder(spark, tables):
    assert corpus_pipeline.run(spark, tables[0]).count() > 0


def test_empty_tables(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables[0]}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []

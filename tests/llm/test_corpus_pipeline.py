"""Tests for the corpus pipeline. The generated texts and their toxic terms are synthetic."""

import os
import random
import re
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from feedloom.llm.examples import is_held_out
from feedloom.llm.queries import read_table
from feedloom.scratch import materialize
from tests.helpers import make_df, rows_of
from tests.llm.corpora import EDGE_CASE_ROWS, documents, apply_random_edits, random_text


def write_tables(spark, folder, rows, labels) -> str:
    documents(spark, rows, more="source string").write.parquet(
        str(folder / "documents.parquet")
    )
    make_df(spark, labels, "doc_id bigint, toxic int").write.parquet(
        str(folder / "labels.parquet")
    )
    return str(folder)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        n: random_text(rng, 100) + (" grubnik vexwit" if n < 20 else "")
        for n in range(200)
    }
    texts |= {
        300: texts[50],
        301: texts[50],
        400: apply_random_edits(rng, texts[60], 1),
        401: texts[60].upper(),
    }
    rows = [
        (doc_id, text, rng.choice(["a", "a", "b", None]))
        for doc_id, text in [*texts.items(), *EDGE_CASE_ROWS]
    ]
    data_dir = write_tables(
        spark, tmp_path, rows, [(n, int(n < 20)) for n in range(5, 150)]
    )

    stage_dfs = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == stage_dfs[0].dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    raw, non_toxic, exact_dedup, near_dedup, mixed, _ = (
        Counter(row.doc_id for row in df.collect()) for df in stage_dfs
    )
    assert raw - non_toxic == Counter(range(20))
    assert non_toxic - exact_dedup == Counter([50, 300, 9001, 9004])
    assert exact_dedup - near_dedup == Counter([400, 401])
    assert (
        mixed <= near_dedup + near_dedup
        and 1.4 < mixed.total() / near_dedup.total() < 1.6
    )
    assert (
        Counter(row.doc_id for row in stage_dfs[-1].filter("start = 0").collect())
        == mixed
    )
    content_cols = ("doc_id", "start", "ids_crc32")
    assert rows_of(corpus_pipeline.run(spark, data_dir), *content_cols) == rows_of(
        stage_dfs[-1], *content_cols
    )


def test_toxicity_filter_keeps_long_concatenations_of_clean_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs = read_table(spark, data_dir)
    clean_docs = docs.join(
        read_table(spark, data_dir, "labels").filter("toxic = 0").filter(is_held_out()),
        "doc_id",
    )
    texts_by_lang = clean_docs.groupBy("lang").agg(F.collect_list("text")).collect()
    concatenated = [
        (-index, "\n".join(texts)) for index, (_, texts) in enumerate(texts_by_lang, 1)
    ]
    corpus = docs.select("doc_id", "text").union(
        make_df(spark, concatenated, "doc_id bigint, text string")
    )
    assert (
        corpus_pipeline.drop_toxic(spark, corpus, data_dir).filter("doc_id < 0").count()
        == len(concatenated)
        >= 4
    )


def test_packing_stage_triggers_full_gc(spark):
    def get_full_gc_count() -> int:
        gc_beans = (
            spark._jvm.java.lang.management.ManagementFactory.getGarbageCollectorMXBeans()
        )
        interface = spark._jvm.java.lang.Class.forName(
            "java.lang.management.GarbageCollectorMXBean"
        )
        get_name, get_count = (
            interface.getMethod(method, None)
            for method in ("getName", "getCollectionCount")
        )
        return sum(
            get_count.invoke(gc, None)
            for gc in gc_beans
            if re.search("Old|MarkSweep", get_name.invoke(gc, None))
        )

    docs = documents(spark, EDGE_CASE_ROWS)
    initial_gc_count = get_full_gc_count()
    packed_df = dict(corpus_pipeline.STAGES)["packing"](spark, docs, "")
    assert get_full_gc_count() > initial_gc_count
    assert packed_df.count() == len(EDGE_CASE_ROWS)


def test_empty_corpus(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).collect()
        == []
    )

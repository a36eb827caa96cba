"""The corpus pipeline stage by stage: nulls, empty texts, repeated rows and empty tables."""

import random

import pytest

import corpus_pipeline

DDL = "doc_id long, text string, lang string, source string, n_chars long"
# Made-up credential in the form of a cloud access key.
KEY = "AKIA" + "QWERTYUIOP123456"


def prose(draw, syllables, n):
    return " ".join("".join(draw.choice(syllables) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def corpus():
    draw = random.Random(1)
    parts = {"aa": ["ka", "lo", "mi", "tu", "re"], "bb": ["sch", "ung", "er", "ein", "lich"]}
    item = prose(draw, parts["aa"], 30)
    clean = [(k, prose(draw, parts[lang], 60), lang, "s", 1) for k, lang in enumerate(["aa", "bb"] * 150)]
    odd = [(1000, None, "aa", None, None), (1001, "", None, "s", 0), (1002, "12 !?", "aa", "s", 1), (1003, clean[0][1] + " more", None, "s", 1),
           (1004, f"{prose(draw, parts['aa'], 20)} {item} {prose(draw, parts['aa'], 20)}", None, None, None), (1005, f"{prose(draw, parts['bb'], 40)} {KEY} end", "bb", "s", 1)]
    return clean, odd, item


def test_pipeline_keeps_clean_documents_and_removes_planted_ones(spark, work_dir, corpus):
    clean, odd, item = corpus
    spark.createDataFrame([*clean, *odd, clean[1], odd[-1]], DDL).write.parquet(f"{work_dir}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, work_dir).collect()
    kept = [r.doc_id for r in rows]
    assert len(kept) == len(set(kept)) and all(r.intact and r.n_tokens > 0 for r in rows)
    assert not {1000, 1001, 1002, 1004} & set(kept) and len({0, 1003} & set(kept)) == 1 and 1005 in kept
    assert len(set(range(1, 300)) - set(kept)) <= 3


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, work_dir, corpus, name, stage):
    clean, odd, item = corpus
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{work_dir}/benchmark.parquet")
    docs = spark.createDataFrame([*clean[:40], *odd, clean[0]], DDL)
    out = stage(spark, docs, work_dir)
    assert (out.columns == docs.columns) == (name != "tokens") and out.count() > 30
    assert stage(spark, docs.limit(0), work_dir).count() == 0
    if name == "secrets":
        assert [r.text.endswith("[access] end") for r in out.where("doc_id = 1005").collect()] == [True]

"""Filter stages over rows without an id and rows that share one."""

import corpus_pipeline
from cargolens.llm.scratch import Scratch

CLEAN = [" ".join(f"the thing {k} and {i * k % 97} other" for k in range(30)) for i in range(2, 30)]
PASSAGE = "seven grey boats carried the quiet cargo over the lake at dawn"
COLUMNS = "doc_id long, text string, lang string"


def kept(stage, spark, rows, folder):
    docs = Scratch(spark, "test").save(spark.createDataFrame(rows, COLUMNS).repartition(3), "docs")
    out = stage(spark, docs, str(folder))
    assert out.columns == docs.columns
    return sorted(((r["doc_id"], r["text"]) for r in out.collect()), key=str)


def test_language_and_quality_judge_each_row(spark, tmp_path):
    spark.createDataFrame([(i, 1) for i in range(20)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    good = [(i if i < 20 else None, text, "en") for i, text in enumerate(CLEAN)]
    everything = sorted(((r[0], r[1]) for r in good), key=str)
    blank = [(3, " ", "en"), (None, None, "en")]
    assert kept(corpus_pipeline.known_language, spark, good + blank, tmp_path) == everything
    assert kept(corpus_pipeline.good_text, spark, good + blank, tmp_path) == everything


def test_one_row_stays_of_repeated_rows(spark, tmp_path):
    a, b, c = CLEAN[0], CLEAN[7] + " " + PASSAGE, PASSAGE
    rows = [(5, a, "en"), (5, a, "en"), (None, a, "en"), (5, b, "en"), (None, c, "en"), (None, c, "en")]
    assert kept(corpus_pipeline.without_near_copies, spark, rows, tmp_path) == sorted([(5, a), (5, b), (None, c)], key=str)


def test_passage_condemns_only_its_own_row(spark, tmp_path):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, CLEAN[0], "en"), (1, CLEAN[1] + " " + PASSAGE, "en"), (None, CLEAN[2], "en"), (None, PASSAGE, "en")]
    assert kept(corpus_pipeline.without_benchmark, spark, rows, tmp_path) == sorted([(1, CLEAN[0]), (None, CLEAN[2])], key=str)

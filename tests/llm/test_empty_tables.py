"""Every text operator on tables without rows, and toxicity scores that must tell texts apart."""

import pytest

from cargolens.llm import (
    chat_format, decontamination, fingerprints, html_extraction, jaccard_join, language_id, packing, periodic_runs, quality, toxicity, training_order, warc, whitening,
)

DOCUMENTS = "doc_id long, text string, lang string, source string"


def archive(spark, tmp_path):
    path = str(tmp_path / "archive")
    warc.write_archive(spark.createDataFrame([], "page_id long, url string, html string"), path)
    return warc.read_archive(spark, path)


def whitened(spark, tmp_path):
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    return whitening.whiten(vectors, whitening.fit_whitening(vectors))


def on_documents(job):
    return lambda spark, tmp_path: job(spark.createDataFrame([], DOCUMENTS))


JOBS = {
    "archive": archive,
    "whitened": whitened,
    "near_duplicates": on_documents(jaccard_join.near_duplicates),
    "one_per_class": on_documents(jaccard_join.keep_one_per_class),
    "fingerprints": on_documents(fingerprints.compare_with_edits),
    "toxicity": on_documents(lambda docs: toxicity.score(docs, docs.selectExpr("doc_id", "1 as toxic"))),
    "quality": on_documents(lambda docs: quality.judge(docs, docs.select("doc_id"))),
    "good_text": on_documents(lambda docs: quality.keep_good(docs, docs.select("doc_id"))),
    "language": on_documents(lambda docs: language_id.identify(docs, language_id.learn_from(docs))),
    "identified": on_documents(language_id.keep_identified),
    "passages": on_documents(lambda docs: decontamination.find_passages(docs, docs.selectExpr("cast(doc_id as string) as item_id", "text"))),
    "packing": on_documents(packing.pack),
    "periodic_runs": on_documents(periodic_runs.periodic_runs),
    "pages": lambda spark, tmp_path: html_extraction.extract(spark.createDataFrame([], "page_id long, url string, html string")),
    "chat": lambda spark, tmp_path: chat_format.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
}


@pytest.mark.parametrize("name", JOBS)
def test_no_rows_give_no_rows(spark, tmp_path, name):
    assert JOBS[name](spark, tmp_path).collect() == []


def test_no_documents_give_no_shard(spark, tmp_path):
    assert training_order.write_shards(spark.createDataFrame([], DOCUMENTS), str(tmp_path / "shards"), key=3) == 0


def test_a_rare_language_is_learned_beside_a_frequent_one(spark):
    frequent = [(i, f"the thing and other things of house {i}", "en") for i in range(3000)]
    rare = [(5000 + i, "der Hund und die Hunde", "de") for i in range(3)]
    model = language_id.fit(spark.createDataFrame(frequent + rare, "id long, text string, lang string"), per_language=50, terms_per_language=100)
    assert model.languages == ["de", "en"]
    asked = spark.createDataFrame([(1, "things and the other"), (2, "Hunde und der Hund")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in language_id.identify(asked, model).collect()} == {1: "en", 2: "de"}


def test_toxic_texts_score_above_others(spark):
    # Invented texts: a made-up insult stands for toxic words.
    plain = "the committee met on monday and talked about the new bridge over river number {}"
    rude = "you are a zorgle and your zorglish friends of house {} can go away"
    rows = [(i, (rude if i % 10 == 0 else plain).format(i), int(i % 10 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = {r.doc_id: r for r in toxicity.score(table, table.where("doc_id < 400")).collect()}
    unseen = [(scored[i].score, scored[i].predicted, toxic) for i, _, toxic in rows if i >= 400]
    assert min(s for s, _, toxic in unseen if toxic) > max(s for s, _, toxic in unseen if not toxic)
    assert all(predicted == toxic for _, predicted, toxic in unseen)

"""Every text operator on small odd tables, against plain Python or an exact round trip."""

import base64
import hashlib
import os
import re
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cargolens.llm import decontamination, fingerprints, html_extraction, jaccard_join, language_id, packing, quality, toxicity, training_order, warc, words
from cargolens.llm.scratch import Scratch

PROSE = " ".join(f"w{i * 7 % 101}x{i}" for i in range(60))
TEXTS = [None, "", " \n\t", "one two", "one TWO", "a b c d e f", PROSE, PROSE + " tail", PROSE.upper(), "x " * 3000, "é ü 😀 ß " * 20, PROSE.replace("w7x1 ", ""), "a<|endoftext|>b <|endoftext|>"]


@pytest.fixture(scope="module")
def docs(spark):
    """Columns beyond id, text and lang have names that operators use themselves."""
    rows = [(i, t, "en" if i % 2 else None, "s", 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, token string, component_id int, n int").repartition(3)


def lower(text):
    return re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode())


def test_near_duplicates_equal_brute_force(docs):
    words = [re.findall(rb"[^\x20\x09-\x0D]+", lower(t)) for t in TEXTS]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    classes = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, x in enumerate(sets):
            for j, y in enumerate(sets):
                if x and 100 * len(x & y) >= 75 * len(x | y):
                    classes[i] = min(classes[i], classes[j])
    found = {r[0]: (r[1], r[2]) for r in jaccard_join.near_duplicates(docs).collect()}
    assert found == {i: (len(sets[i]), classes[i]) for i in range(len(TEXTS))}
    assert jaccard_join.near_duplicates(docs.limit(0)).count() == 0


def test_passages_equal_brute_force(spark, docs):
    items = [(1, " ".join(PROSE.split()[5:25])), (2, "one two"), (3, None), (4, "..."), (10, "b c d")]
    found = {r["doc_id"]: r for r in decontamination.find_passages(docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    cut = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(TEXTS):
        own, hit, names = cut.findall(lower(text)), set(), set()
        for name, item in items:
            w = cut.findall(lower(item))
            for k in range(max(1, len(w) - 9)) if w else ():
                window = w[k : k + 10]
                for at in range(len(own) - len(window) + 1):
                    if own[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        names.add(str(name))
        digest = hashlib.sha256(",".join(sorted(names)).encode()).hexdigest()
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"]) == (len(own), len(hit), len(names), digest, bool(hit))


def test_packing_places_every_token_once(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in TEXTS]
    rows = packing.pack(docs, size=256).collect()
    sequences, covered = {}, dict.fromkeys(range(len(TEXTS)), 0)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        assert r["start"] == covered[r["doc_id"]]
        assert r["ids_crc32"] == crc32(ids[r["doc_id"]][r["start"] : r["start"] + r["length"]])
        covered[r["doc_id"]] += r["length"]
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert covered == {i: len(v) for i, v in enumerate(ids)}
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 256


def test_shards_are_read_back_from_any_slot(spark, docs):
    path = Scratch(spark, "test").path("shards")
    total = training_order.write_shards(docs, path, key=5, size=64, shard_sequences=16)
    rows = training_order.read_shards(spark, path, size=64, shard_sequences=16).collect()
    assert sorted(r["slot"] for r in rows) == list(range(total))
    later = {r["slot"]: r["tokens"] for r in training_order.read_shards(spark, path, size=64, shard_sequences=16, first_slot=20).collect()}
    assert later == {r["slot"]: r["tokens"] for r in rows if r["slot"] >= 20}
    for n in (1, 2, 5, 1000):
        assert sorted(training_order.permute(np.arange(n), n, 9)) == list(range(n))


def test_shards_hold_added_tokens_as_one_id(spark):
    path = Scratch(spark, "test").path("shards")
    training_order.write_shards(spark.createDataFrame([(TEXTS[-1],)], "text string"), path, key=5, size=8)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [*tokenizer.encode(TEXTS[-1], add_special_tokens=False).ids, 1]
    tokens = np.frombuffer(training_order.read_shards(spark, path, size=8).first()["tokens"], "<u2")
    assert 50256 in ids and tokens[: len(ids)].tolist() == ids


def test_archive_round_trip_with_record_starts_inside_pages(spark):
    fake = "WARC/1.0\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nHTTP/1\r\n\r\nabcde\r\n\r\n"  # made up to look like a record
    pages = [(1, None, None), (2, "u", ""), (3, "a\r\nb", fake), (4, "c", fake * 3 + "ü"), (5, "d", "WARC/1.0\r\n"), (6, "e", fake)]
    scratch = Scratch(spark, "test")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), scratch.path("a"))
    found = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in warc.read_archive(spark, scratch.path("a")).collect()}
    first = {2: 1, 6: 3}
    for i, _, html in pages:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert found[i] == (len(data), digest, "revisit" if i in first else "response", first.get(i))


def test_main_text_leaves_out_what_is_no_article(spark):
    page = "<title>t</title><nav><li><a>menu</a></nav><div class='ad'>buy</div><article><h1>Head {0}</h1><p>a &amp;\n b<b>c<p>d{0}</article><div id=comments>no</div><script>'</p>'</script><footer>end</footer>"
    rows = [(i, "http://h/", page.format(i)) for i in range(6)] + [(7, None, None), (8, "x", "plain"), (9, "http://h/", "<p>open <a href='"), (10, "http://k/", "")]
    found = {r["page_id"]: (r["text"], r["n_chars"]) for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[3] == ("Head 3\na & bc\nd3", 16)
    assert (found[7], found[8], found[10]) == (("", 0), ("plain", 5), ("", 0))
    assert len(found) == len(rows)


def texts_of(spark, pages):
    rows = [(i, "http://h/", page) for i, page in enumerate(pages)]
    return [r["text"] for r in html_extraction.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).orderBy("page_id").collect()]


def test_layout_names_and_heading_ids_cost_no_text(spark):
    page = "<body class='home has-sidebar'><div class='{}'><{}><h2 id='share-of-votes'>Votes</h2><section id='ad-hoc-menu'>text</section></{}><div class='site-footer'>end</div></div>"
    pages = [page.format(wrapper, tag, tag) for wrapper in ("no-sidebar", "has-header-image", "sidebar") for tag in ("main", "article")]
    pages += [page.format("has-sidebar", "div", "div"), "<article>post</article><div id=comments><article>no</article></div>"]
    assert texts_of(spark, pages) == ["Votes\ntext"] * 7 + ["post"]


def test_copies_of_a_page_keep_their_own_slots(spark):
    copy = "<div class=top>Daily</div><article id=a{0}><p>Story</p><blockquote>Quote</blockquote><ul><li><a>first</a><li><a>second</a></ul></article>"
    other = "<div class=top>Daily</div><article id=b{0}><p>Other {0}</p></article>"
    plain = "<div class=top>Daily</div><div><p>Plain {0}</p><blockquote>Quote</blockquote></div>"
    found = texts_of(spark, [copy.format(i) for i in range(9)] + [other.format(i) for i in range(6)])
    assert found == ["Story\nQuote\nfirst\nsecond"] * 9 + [f"Other {i}" for i in range(6)]
    found = texts_of(spark, [plain.format(0)] * 9 + [plain.format(i).replace("<blockquote>Quote</blockquote>", "") for i in range(1, 8)])
    assert found == ["Plain 0\nQuote"] * 9 + [f"Plain {i}" for i in range(1, 8)]


def test_fingerprints_follow_the_text(docs):
    rows = {r["doc_id"]: r for r in fingerprints.compare_with_edits(docs).collect()}
    for i, text in enumerate(TEXTS):
        text, after = text or "", TEXTS[(i + 1) % len(TEXTS)] or ""
        edited = text[: len(text) - len(text) // 4] + after[: len(text) // 4]
        assert (rows[i]["n_chars"], rows[i]["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
    assert rows[0]["fingerprint"] == rows[1]["fingerprint"]
    assert rows[6]["near_next"] > 0.5 > rows[5]["near_next"]


def test_language_of_unseen_words_and_of_nothing(spark):
    rows = [(i, "the thing and other things", "en") for i in range(9)] + [(i, "der Hund und die Hunde", "de") for i in range(10, 19)]
    model = language_id.fit(spark.createDataFrame(rows, "id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "nothing otherwise"), (2, "Hundehund"), (3, "12 ??"), (4, None)], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(asked, model).collect()} == {1: "en", 2: "de", 3: "und", 4: "und"}


def test_scores_on_held_out_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    judged = quality.document_quality(spark, folder).join(labels, "doc_id")
    kept = {(r["quality"], r["keep"]): r["count"] for r in judged.groupBy("quality", "keep").count().collect()}
    assert kept[(1, True)] > 0.97 * (kept[(1, True)] + kept.get((1, False), 0))
    assert kept[(0, False)] > 0.6 * (kept[(0, False)] + kept.get((0, True), 0))
    toxic = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    right = sum(r["predicted"] == r["toxic"] for r in toxic)
    assert right > 0.85 * len(toxic)


def test_rare_words_count_however_many_are_frequent(spark, monkeypatch):
    """Invented words in place of real ones make a text worse, and what is joined adds up to what every task is told."""
    texts = [" ".join(f"word{(i * k) % 211} and" for k in range(1, 40)) for i in range(1, 200)]
    gibberish = " ".join(f"zq{k}x and" for k in range(1, 40))
    rows = spark.createDataFrame([(i, t, "en") for i, t in enumerate([*texts, gibberish])], "doc_id long, text string, lang string")
    trusted = rows.where(f"doc_id < {len(texts)}").select("doc_id")
    told = {r["doc_id"]: (r["perplexity"], r["keep"]) for r in quality.judge(rows, trusted).collect()}
    assert not told[len(texts)][1] and sum(keep for _, keep in told.values()) >= 0.97 * len(texts)
    monkeypatch.setattr(quality, "FREQUENT_WORDS", 2)
    monkeypatch.setattr(quality, "FREQUENT_PAIRS", 2)
    joined = {r["doc_id"]: r["perplexity"] for r in quality.judge(rows, trusted).collect()}
    assert joined == pytest.approx({i: p for i, (p, _) in told.items()})


def test_much_text_is_judged_part_by_part(spark, monkeypatch):
    """Shares of the model and parts of the documents give what one go gives, and no part's table holds every document."""
    texts = [" ".join(f"term{(i * k) % 97} of" for k in range(1, 30)) for i in range(1, 150)]
    rows = spark.createDataFrame([*enumerate([*texts, None, " ", texts[0]]), (None, texts[1])], "doc_id long, text string").withColumn("lang", F.lit("en"))
    trusted = rows.where("doc_id < 120").select("doc_id")

    def judged():
        return sorted((r["doc_id"] is None, r["doc_id"], r["n_words"], round(r["perplexity"], 6), round(r["threshold"], 6), r["keep"]) for r in quality.judge(rows, trusted).collect())

    at_once, written, save = judged(), [], quality.Scratch.save

    def counted(self, df, name):
        table = save(self, df, name)
        if "n_words" in table.columns:
            written.append(table.count())
        return table

    monkeypatch.setattr(quality.Scratch, "save", counted)
    for name, value in {"LARGE": 0, "PARTS": 3, "LISTED_WORDS": 3, "FREQUENT_WORDS": 2, "FREQUENT_PAIRS": 2}.items():
        monkeypatch.setattr(quality, name, value, raising=False)
    assert judged() == at_once
    assert max(written) < len(at_once) / 2


def test_few_words_are_broadcast_however_many_are_known(spark, monkeypatch):
    """The driver's memory does not follow the vocabulary; words that are joined instead still count."""
    texts = [" ".join(f"w{k}" for k in range(i, i + 2500)) for i in range(0, 250_000, 2500)] * 4
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").withColumn("lang", F.lit("en"))
    sizes, broadcast = [], F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sizes.append(df.count()) or broadcast(df))

    def perplexities():
        return {r["doc_id"]: r["perplexity"] for r in quality.judge(rows, rows.select("doc_id")).collect()}

    joined = perplexities()
    assert sizes and max(sizes) <= 200_000
    monkeypatch.setattr(quality, "LISTED_WORDS", 1_000_000)
    assert joined == pytest.approx(perplexities())
    assert max(sizes) > 200_000


def test_texts_are_scanned_a_megabyte_at_a_time():
    """A task's memory follows the slice, not the batch; no text is split or lost."""
    texts = ["x" * 100_000] * 45 + ["y" * 3_000_000, None, ""]
    parts = list(words.slices(pa.RecordBatch.from_arrays([pa.array(texts)], ["text"]), "text"))
    assert [t for part in parts for t in part.column("text").to_pylist()] == texts
    assert all(part.num_rows == 1 or sum(len(t or "") for t in part.column("text").to_pylist()) <= 1 << 20 for part in parts)


def test_without_labels_nothing_is_learned(spark, docs):
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["score"] for r in toxicity.score(docs, none).collect()} == {0.0}
    judged = {r["doc_id"]: r["keep"] for r in quality.judge(docs, none).collect()}
    assert judged == {i: bool((t or "").split()) for i, t in enumerate(TEXTS)}

"""Learned models by held-out accuracy, the encoder by the library's own result, web pages by round trip."""

import base64
import hashlib
import io
import os
import re
import zipfile
from collections import defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F

from smeltery.llm import language, pieces, quality_model, toxicity, url_filter, web_archive


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def _accuracy(found, truth, label, predicted):
    known = found.where("held_out").join(truth.select("doc_id", label), "doc_id").where(F.col(label).isNotNull())
    return known.agg(F.avg((F.col(label) == F.col(predicted)).cast("double"))).first()[0]


def test_language(spark, folder, docs, no_docs):
    assert _accuracy(language.document_languages(spark, folder), spark.read.parquet(f"{folder}/documents.parquet"), "lang", "lang_pred") > 0.97
    found = {r.doc_id: r for r in language.identify(docs, docs).collect()}
    assert found[84].lang_pred == found[85].lang_pred == found[86].lang_pred == "und" and found[0].lang_pred == "en"
    assert {r.lang_pred for r in language.identify(docs, no_docs).collect()} == {"und"}


def test_quality_model(spark, folder, docs):
    assert _accuracy(quality_model.quality_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "quality", "predicted") > 0.95
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert quality_model.scored(docs, none).select("score").distinct().count() == 1


def test_toxicity(spark, folder, docs):
    assert _accuracy(toxicity.toxicity_scores(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"), "toxic", "predicted") > 0.9
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.scored(docs, none).where("size(spans) > 0").count() == 0


def test_rare_classes_are_learned(spark):
    """Invented texts, of which 1 in 500 is in another language and toxic."""
    rows = [(i, "zorg blix quum vrax " * 5 if i % 500 == 7 else "the words of a plain text " * 5, "xx" if i % 500 == 7 else "en", int(i % 500 == 7)) for i in range(4000)]
    own = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    assert language.learn(own, 200)[0] == ["en", "xx"]
    evidence, _, _ = toxicity.learn(own, own, 200)
    assert len(evidence[0].hashes) == 4


def test_pieces(docs):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE), "rb") as file:
        library = sentencepiece.SentencePieceProcessor(model_proto=file.read())
    odd = docs.sparkSession.createDataFrame(list(enumerate(["", " a", "  a b   c ", "a\nb\n\n c\t d", "日本語 🎉x é", "    ", "aaaaaaaaaaaa", "x\x00y", "f(x)!=1.5;", "www.a.com, 12345."])), "doc_id long, text string")
    for table in (odd, docs.select("doc_id", "text")):
        texts = {r.doc_id: r.text or "" for r in table.collect()}
        for row in pieces.encoded(table).collect():
            assert row.pieces == library.encode(texts[row.doc_id]) and row.intact


def test_url_rules(spark):
    urls = ["http://EXAMPLE.com/en/1?x", "https://www.example.com/en/2", "http://a.net/es/3#x", "net/es/", None, "x://", "http://badexample.com/en/", "http://example.com/english", "http://m.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r for r in url_filter.judge(pages, spark.createDataFrame(url_filter.RULES, "entry string, verdict string")).collect()}
    rules = dict(url_filter.RULES)
    for i, url in enumerate(urls):
        match = re.match(r".*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (match[1].lower(), match[2]) if match else ("", "")
        fits = [r for r in rules if host and f".{host}".endswith("." + r.split("/", 1)[0]) and path.startswith("/" + r.split("/", 1)[1])]
        best = max(fits, key=len, default=None)
        assert found[i][1:] == (host, path, best, rules.get(best, "allow"))
    listed = spark.createDataFrame([("m.org/a",)], "entry string")
    assert {r.page_id for r in url_filter.block_listed(url_filter.judge(pages, listed.limit(0).withColumn("verdict", F.lit("block"))), listed).where("verdict = 'block'").collect()} == {8}


def test_archived_pages(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 40000), (6, "u", "same")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    groups = defaultdict(list)
    for page_id, _, html in pages:
        groups[(html or "").encode()].append(page_id)
    found = {r.page_id: r for r in web_archive.archived_pages(spark, str(tmp_path)).collect()}
    for payload, ids in groups.items():
        for i in ids:
            first = None if i == max(ids) else max(ids)
            assert found[i] == (i, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(), "revisit" if first else "response", first)


def test_members_of_packages():
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.comment = b"a note"
        with package.open("wide", "w", force_zip64=True) as member:
            member.write(b"12345")
        package.writestr("plain", "678")
        package.writestr("packed", "9" * 99, zipfile.ZIP_DEFLATED)
    data = out.getvalue()
    found = web_archive.members(io.BytesIO(data), len(data))
    assert {name: data[a:a + n] for name, (a, n) in found.items()} == {"wide": b"12345", "plain": b"678"}
    with pytest.raises(ValueError, match="ZIP"):
        web_archive.members(io.BytesIO(b"x"), 1)

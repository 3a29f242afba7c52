"""Clashing column names, missing ids and broken pages, on rows made up for these tests."""

from __future__ import annotations

import random
import string

import os
import time

import pytest

from courtside.llm import html_text, language_id, personal_data, quality_rules, sentence_pieces, url_rules, warc
from courtside.llm.columns import keeps_columns

NAMES = ("_text", "_words", "_key", "_host", "_found", "_doc", "_cut", "_salt", "_gone")


@pytest.mark.parametrize("operator", [
    lambda d: personal_data.sanitise(d), lambda d: quality_rules.judge(d), lambda d: url_rules.judge_urls(d, url_rules.RULES),
    lambda d: html_text.extract(d), lambda d: language_id.predict(d, language_id.ByteNetwork([]))], ids=["sanitise", "judge", "judge_urls", "extract", "predict"])
def test_input_columns_keep_their_names_and_values(spark, operator):
    rows = [(i, f"mail a{i}@b.org now", "http://a.org/x", "<p>x</p>", *(f"{n}{i}" for n in NAMES)) for i in range(3)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, url string, html string, {', '.join(f'{n} string' for n in NAMES)}")
    found = sorted(operator(docs).select("doc_id", *NAMES).collect())
    assert [tuple(r) for r in found] == [(r[0], *r[4:]) for r in rows]


def test_a_column_that_an_argument_names_is_used(spark):
    docs = spark.createDataFrame([("a", "b")], "_text string, _x string")
    swap = keeps_columns(lambda d, text_col: d.withColumn("_x", d[text_col]).drop("_x"))
    assert swap(docs, "_text").columns == ["_text", "_x"]


def test_pages_without_id_are_archived(spark, scratch):
    pages = spark.createDataFrame([(None, "http://a/", "x"), (2, None, None)], "page_id long, url string, html string")
    folder = f"{scratch}/odd-pages"
    pages.write.parquet(f"{folder}/pages.parquet")
    found = warc.archive_pages(spark, folder).collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type) for r in found) == [(0, 1, "response"), (2, 0, "response")]


@pytest.mark.parametrize("unit", ["<a ", "<div><p>x", "<!-- <b "])
def test_long_broken_pages_take_seconds(unit):
    start = time.monotonic()
    html_text.main_text(html_text.parse(unit * (1_000_000 // len(unit))))
    assert time.monotonic() - start < 60


def test_remembered_words_are_bounded_in_bytes(monkeypatch):
    monkeypatch.setattr(sentence_pieces, "REMEMBERED", 50_000)
    monkeypatch.setattr(sentence_pieces, "WORDS_AT_ONCE", 7)
    encoder = sentence_pieces.Encoder(sentence_pieces.public_model(os.environ["TOKENIZER_DIR"]))
    whole = sentence_pieces.load(sentence_pieces.public_model(os.environ["TOKENIZER_DIR"]))
    for k in range(20):
        texts = [" ".join(f"w{k}x{i}" for i in range(60))]
        assert encoder.encode(texts)[0].to_pylist() == whole.encode(texts)[0].to_pylist()
        assert encoder.held < 100_000 and len(encoder.known) < 300


def test_texts_in_no_language_are_rejected(spark, sf01):
    # made-up noise: random letters, hexadecimal digits and a key held down
    draw = random.Random(5)
    noise = [(-i, "".join(draw.choices(letters, k=400))) for i, letters in enumerate(
        (string.ascii_letters, "0123456789abcdef", string.ascii_letters + string.digits + "+/") * 5, start=1)]
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    mixed = docs.unionByName(spark.createDataFrame(noise, "doc_id long, text string"), allowMissingColumns=True)
    kept = {r.doc_id for r in language_id.keep_identified(mixed).select("doc_id").collect()}
    assert kept == {r.doc_id for r in docs.where(language_id.has_letter("text")).select("doc_id").collect()}


def test_names_around_an_address_are_found(spark):
    # a made-up signature: the name stands above the address, in quotes, and nowhere else
    name = "Anna-Lena"
    rows = [(i, f"Regards and thanks,\n“{name}” writes\nwith regards anna{i % 2}@example.com and\nthanks for reading") for i in range(2)]
    rows += [(i, f"Regards and thanks to all who writes with reading for number {i}") for i in range(10, 410)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one = docs.where("doc_id <> 1")
    found = {r.doc_id: r.term for r in personal_data.find_personal_data(one).collect()}
    at = rows[0][1].index(name)
    assert f"term:{at}:{at + len(name)}" in found[0]
    clean = {r.doc_id: r.text for r in personal_data.sanitise(one).collect()}
    assert name not in clean[0] and "anna0@" not in clean[0] and clean[10] == rows[2][1]

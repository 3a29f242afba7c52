"""Quality learning, token alignment and ranked search against brute-force versions, on small rows made up for these tests."""

from __future__ import annotations

import hashlib
import math
import os
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courtside.llm import quality_classifier, ranked_search, token_alignment

DOCS = "doc_id long, text string, score string"
LONG_WORD = "x" * 40_000


def texts(seed: int, count: int) -> list[str]:
    rng = np.random.default_rng(seed)
    words = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(1, 8))) for _ in range(60)]
    odds = 1 / np.arange(1, 61)
    return [" ".join(rng.choice(words, rng.integers(1, 80), p=odds / odds.sum())) for _ in range(count)]


def test_quality_is_learned_from_good_and_unlabelled_texts(spark):
    good = [f"{x.capitalize()}." for x in texts(1, 600)]
    bad = [" ".join(f"{w}$$%" for w in x.split()) for x in texts(2, 200)]
    rows = [(i, x, "clash") for i, x in enumerate(good + bad)] + [(1000, None, None), (1001, "", None), (1001, "", None), (1002, "y " * 60_000, None)]
    measured = quality_classifier.measure(spark.createDataFrame(rows, DOCS))
    model = quality_classifier.learn(measured, F.col("doc_id") < 300)  # the other 300 good texts are unlabelled
    assert 0.6 < model.prior < 0.85
    found = quality_classifier.score(measured, model).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    score = {r.doc_id: r.score for r in found}
    assert np.mean([score[i] >= 0.3 for i in range(300, 600)]) > 0.97 and np.mean([score[i] < 0.3 for i in range(600, 800)]) > 0.97


def test_quality_without_good_texts_or_texts(spark):
    measured = quality_classifier.measure(spark.createDataFrame([(1, "a b", None), (2, None, None)], DOCS))
    assert {r.score for r in quality_classifier.score(measured, quality_classifier.learn(measured, F.lit(None).cast("boolean"))).collect()} == {0.5}
    none = measured.limit(0)
    assert quality_classifier.score(none, quality_classifier.learn(none, F.lit(True))).count() == 0


def test_overfitted_risk_is_driven_back():
    rng = np.random.default_rng(4)
    rows = np.hstack([np.ones((12, 1)), rng.standard_normal((12, 8))])
    moment = lambda x: x.T @ x / len(x)
    moments = quality_classifier.Moments(moment(rows[:6]), moment(rows), 6, 12)
    risk = lambda w: np.mean((1 + rows @ w) ** 2) / 4 - 0.9 * np.mean((1 + rows[:6] @ w) ** 2) / 4
    free = np.linalg.solve(moments.every + quality_classifier.RIDGE * np.eye(9), 1.8 * moments.trusted[0] - moments.every[0])
    assert risk(free) < -0.01 < risk(quality_classifier.fit(moments, 0.9))


def aligned_by_hand(rows: list[tuple[int, str | None]]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    known = token_alignment.load(folder).bytes
    cut = []
    for doc, text in rows:
        ids = (first.encode(f" {text}", add_special_tokens=False).ids, second.encode(text)) if text else ([], [])
        if text and any(b"".join(table[x] for x in i) != f" {text}".encode() for table, i in zip(known, ids)):
            ids = [], []
        ends = [{int(e): at for at, e in enumerate(np.cumsum([len(table[x]) for x in i]), 1)} for table, i in zip(known, ids)]
        groups, links, low = [], [], (0, 0)
        for end in sorted(ends[0].keys() & ends[1].keys()):
            high = ends[0][end], ends[1][end]
            groups.append("|".join(",".join(map(str, i[a:b])) for i, a, b in zip(ids, low, high)))
            links.append((ids[0][high[0] - 1], ids[1][high[1] - 1]))
            low = high
        cut.append((doc, *map(len, ids), groups, links))
    count = Counter(x for row in cut for x in row[4])
    highest: dict[int, int] = {}
    for (_, b), n in count.items():
        highest[b] = max(n, highest.get(b, 0))
    return sorted((doc, a, b, len(groups), len(links), sum(count[x] == highest[x[1]] for x in links), sum(count[x] for x in links),
                   hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for doc, a, b, groups, links in cut)


@pytest.mark.parametrize("hot_share", [500, 2])
def test_token_alignment_equals_brute_force(spark, monkeypatch, hot_share):
    monkeypatch.setattr(token_alignment, "HOT_SHARE", hot_share)
    odd = [None, "", " ", "<|endoftext|> <s>", "a▁b", "é ñ Ж 中文 🙂‍🙂", "two  spaces \n\t x", LONG_WORD, "don't  123456 !?", "\x00 a", "gap" + " " * 20_000 + "end"]
    rows = list(enumerate(odd + texts(3, 40) + ["a copy"] * 60)) + [(3, odd[3])]
    found = token_alignment.align_corpus(spark.createDataFrame([(*x, None) for x in rows], DOCS), folder=os.environ["TOKENIZER_DIR"])
    assert sorted(map(tuple, found.collect())) == aligned_by_hand(rows)


def test_token_alignment_of_an_empty_table(spark):
    assert token_alignment.align_corpus(spark.createDataFrame([], DOCS)).count() == 0


def ranked_by_hand(docs: list[tuple[int, str | None]], queries: dict[int, set], k: int) -> list[tuple]:
    counts = [(i, Counter(terms(x))) for i, x in docs]
    sizes = [c.total() for _, c in counts]
    n_docs, n_terms = sum(x > 0 for x in sizes), sum(sizes)
    out = []
    for query, asked in queries.items():
        scores = []
        for (doc, count), size in zip(counts, sizes):
            score = 0
            for term in asked & count.keys():
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                score += weight * (1_000_000_000 * count[term] // (1000 * count[term] + 8 * (10 + 90 * size * n_docs // n_terms)))
            scores += [(-score, doc)] if score else []
        out += [(query, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.mark.parametrize("per_pass", [2000, 3])
def test_ranked_search_equals_brute_force(spark, monkeypatch, per_pass):
    monkeypatch.setattr(ranked_search, "QUERIES_PER_PASS", per_pass)
    monkeypatch.setattr(ranked_search, "CELLS", 2_000)  # many small segments
    monkeypatch.setattr(ranked_search, "FIRST", 3)
    docs = list(enumerate(texts(5, 300) + [None, "", "É é É-x_y", LONG_WORD, "!!"])) + [(7, "same words"), (7, "same words")]
    asked = list(enumerate(texts(5, 12))) + [(20, "É same"), (21, None), (22, "nowhere"), (20, "WORDS")]
    queries: dict[int, set] = {}
    for query, text in asked:
        queries.setdefault(query, set()).update(terms(text))
    items = spark.createDataFrame(asked, "item_id long, text string")
    rows = spark.createDataFrame([(*x, None) for x in docs], DOCS)
    assert sorted(map(tuple, ranked_search.search(rows, items, k=5).collect())) == ranked_by_hand(docs, queries, 5)
    assert ranked_search.search(rows.limit(0), items).count() == 0 and ranked_search.search(rows, items.limit(0)).count() == 0

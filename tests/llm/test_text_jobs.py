"""The text operators against brute-force versions, on small rows made up for these tests, odd ones included."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
import sentencepiece

from courtside.llm import (
    chat_format, decontamination, html_text, jaccard_join, language_id, personal_data, quality_rules, sentence_pieces, url_rules, warc,
)
from courtside.llm.components import connected_components
from courtside.llm.words import shingle_hashes, word_hashes

DOCS = "doc_id long, text string, lang string, source string"
RNG = np.random.default_rng(5)


def sentence(words: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(chr(97 + c) for c in rng.integers(0, 26, 5)) for _ in range(words))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows: nulls, empty and very long texts, copies, near copies and repeated rows."""
    base = sentence(80, 1)
    texts = [base, base, base.replace(base[200:205], "other"), base.upper(), None, "", " \n\t ", "one", "one", "two words",
             sentence(60_000, 2), sentence(60_000, 2) + " end", sentence(40, 3) + " " + base, "x" * 50_000]
    rows = [(i, t, None if i % 5 == 0 else "en", None) for i, t in enumerate(texts)] + [(3, base.upper(), None, None), (None, base, None, None)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text: str | None) -> set:
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_by_hand(rows: dict[int, str | None]) -> dict[int, int]:
    sets = {i: shingles(t) for i, t in rows.items()}
    label = {i: i for i in rows}
    for _ in rows:
        for a, b in product(rows, rows):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    return label


def test_word_hashes_follow_the_definition_of_a_word():
    a = word_hashes("Ab cD\x0bé É x\x1cy AB cd\n")
    assert len(a) == 7 and a[0] == a[5] and a[1] == a[6] and a[2] != a[3]
    assert len(shingle_hashes(a, 5)) == 3 and len(shingle_hashes(a[:2], 5)) == 1 and not len(word_hashes(None))


def test_near_duplicates_equal_brute_force(spark, odd_docs):
    rows = {r.doc_id: r.text for r in odd_docs.where("doc_id is not null").collect()}
    found = jaccard_join.near_duplicates(odd_docs).collect()
    want = groups_by_hand(rows)
    assert len(found) == len(rows) + 1
    for r in found:
        assert r.component_id == (want[r.doc_id] if r.doc_id is not None else 0)
        assert r.doc_id is None or r.n_shingles == len(shingles(rows[r.doc_id]))


def test_large_group_of_near_copies_is_joined_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BLOCK_ABOVE", 3)
    monkeypatch.setattr(jaccard_join, "BLOCK_DOCS", 4)
    monkeypatch.setattr(jaccard_join, "SHINGLES_PER_FLUSH", 500)
    base, rows = sentence(90, 4).split(), {}
    for i in range(40):
        words = list(base)
        for at in RNG.integers(0, 90, 1 + i % 4):
            words[at] = f"w{i}x{at}"
        rows[i] = " ".join(words)
    found = jaccard_join.near_duplicates(spark.createDataFrame([(i, t, None, None) for i, t in rows.items()], DOCS)).collect()
    assert {r.doc_id: r.component_id for r in found} == groups_by_hand(rows)


def test_shared_shingles_of_all_tasks_spread_over_the_slots():
    shingles = np.arange(3, dtype=np.uint64)
    slots = [next(jaccard_join._deal([1], [1], [shingles], [3], 8, (task << 32) + flush))[0] for task in range(8) for flush in range(2)]
    assert Counter(slots) == dict.fromkeys(range(8, 16), 2)


def test_near_duplicates_of_an_empty_table(spark):
    assert jaccard_join.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_prefixes_keep_enough_shingles():
    # a set of 100 with 90 shared shingles: 100 - 75 + 1 rarest, 10 of which no other set has
    assert jaccard_join.prefix(np.full(90, 2), 100, 75)[0] >= 16
    assert jaccard_join.prefix(np.array([2] * 70), 100, 75) == (0, 1) or jaccard_join.prefix(np.array([2] * 70), 100, 75)[0] == 0


def test_components(spark):
    edges = spark.createDataFrame([(9, 4), (4, 7), (1, 2), (2, 2), (7, 30), (30, 31)], "a long, b long")
    labels = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert len({labels[x] for x in (9, 4, 7, 30, 31)}) == 1 and labels[1] == labels[2] != labels[9]
    assert connected_components(edges.limit(0)).count() == 0


def test_network_gradient_and_language_prediction(spark):
    net = language_id.ByteNetwork(["a", "b"], hidden=3)
    net.weights = {k: v.astype(np.float64) for k, v in net.weights.items()}
    windows, lengths, wanted = RNG.integers(0, 255, (4, 6)).astype(np.uint8), np.array([6, 3, 6, 1]), np.array([0, 1, 1, 0])
    _, slopes = net.gradients(windows, lengths, wanted)
    for name, place in (("carry", (1, 2, 4)), ("carry", (0, 0, 8)), ("out", (0, 1, 1)), ("bias", (1,)), ("read", (0, int(windows[0, 0]), 2))):
        losses = []
        for step in (1e-3, -2e-3):
            net.weights[name][place] += step
            losses.append(net.gradients(windows, lengths, wanted)[0])
        net.weights[name][place] += 1e-3
        assert (losses[0] - losses[1]) / 2e-3 == pytest.approx(slopes[name][place], abs=2e-3)


def test_languages_are_learned_on_other_rows(spark):
    # two made-up languages with letters of their own
    rows = [(i, " ".join("".join("abcdefg"[c] if i % 2 else "tuvwxyz"[c] for c in RNG.integers(0, 7, 5)) for _ in range(30)), "ab" if i % 2 else "tu", None) for i in range(120)]
    docs = spark.createDataFrame(rows + [(200, None, "ab", None), (201, "12 ?", None, None), (202, "", "tu", None)], DOCS)
    network = language_id.train(docs.where("doc_id < 60"), "doc_id", "text", "lang", steps=40)
    found = {r.doc_id: r for r in language_id.predict(docs, network).collect()}
    assert np.mean([found[i].lang_pred == ("ab" if i % 2 else "tu") for i in range(60, 120)]) >= 0.95
    assert [found[i].lang_pred for i in (200, 201, 202)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in found.values())
    assert {r.lang_pred for r in language_id.predict(docs, language_id.ByteNetwork([])).collect()} == {"und"}
    assert language_id.train(docs.limit(0), "doc_id", "text", "lang").labels == []


def test_texts_without_any_label_stay(spark):
    rows = [(1, "some words", None, None), (2, "Ж", None, None), (3, None, None, None), (4, "12 ?", None, None), (5, "", None, None)]
    assert sorted(r.doc_id for r in language_id.keep_identified(spark.createDataFrame(rows, DOCS)).collect()) == [1, 2]


def test_url_rules_equal_a_loop_over_all_rules(spark):
    hosts = ["example.org", "a.example.org", "EXAMPLE.org", "b.org", "xorg", "org", "com", "a.com", "acom", "notexample.org", "c.net", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/es/1?q", "/en/12", "/fr/", "/de/x#y", "?/fr/")] + [None, "no scheme", "a://b://c.org/", "http://a.org\n/x"]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)] + [(0, urls[0], "x")], "page_id long, url string, verdict string")
    found = url_rules.judge_urls(pages, url_rules.RULES).collect()
    assert len(found) == len(urls) + 1
    for r in found:
        rest = (r.url or "").partition("://")[2]
        host = re.match("[^/?#]*", rest)[0]
        path, host = re.match("[^?#]*", rest[len(host) :])[0], host.lower()
        fits = [x for x in url_rules.RULES if (host == x.host or host.endswith("." + x.host)) and path.startswith(x.path)]
        best = max(fits, key=lambda x: len(x.text), default=None)
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, best and best.text, best.verdict if best else "allow")


def test_pieces_equal_sentencepiece_and_decode(spark, odd_docs):
    model = sentence_pieces.public_model()
    theirs = sentencepiece.SentencePieceProcessor(model_proto=model)
    done = sentence_pieces.encode(odd_docs, model)
    for r in done.collect():
        assert r.ids == theirs.encode(r.text or "") and r.n_tokens == len(r.ids) and r.round_trip
    back = sentence_pieces.decode(done.drop("text").withColumnRenamed("source", "other"), model)
    assert Counter(r.text for r in back.collect()) == Counter(r.text or "" for r in odd_docs.collect())


def test_unigram_model_with_normaliser_equals_sentencepiece():
    from sentencepiece import sentencepiece_model_pb2 as proto

    made = proto.ModelProto()
    # a tiny unigram model made up for the test
    for piece, score, kind in [("<unk>", 0, 2), ("<s>", 0, 3), ("▁", -2, 1), ("▁a", -1.5, 1), ("a", -2.5, 1), ("b", -2.6, 1), ("ab", -3, 1), ("▁ab", -3.4, 1), ("ba", -4, 1)]:
        made.pieces.add(piece=piece, score=score, type=kind)
    made.trainer_spec.model_type = 1
    sentence_pieces.check_parity(made.SerializeToString(), ["ab  ba ", " a b", "abba", "", "aab ab"])


def test_benchmark_items_are_found_exactly_and_nearly(spark):
    items = {1: sentence(30, 11), 2: sentence(14, 12), 3: sentence(60, 13), 4: None, 5: "", 6: sentence(3, 14)}
    near = items[3].split()
    near[20] = "changed"
    far = [w if i % 6 else "changed" for i, w in enumerate(items[1].split())]
    texts = [sentence(100, 21) + " " + items[1].upper() + "\n" + sentence(50, 22), items[2], sentence(9, 23) + " " + " ".join(near), " ".join(far), None, "",
             sentence(3000, 24), items[6], items[1] + " " + items[1] + " " + items[2]]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)] + [(1, items[2], None, None)], DOCS)
    bench = spark.createDataFrame(list(items.items()), "item_id long, text string")
    found = decontamination.find_items(docs, bench).collect()
    assert Counter((r.doc_id, r.item_id) for r in found) == {(0, 1): 1, (1, 2): 2, (2, 3): 1, (7, 6): 1, (8, 1): 1, (8, 2): 1}
    assert {r.doc_id: r.first_word for r in found if r.item_id in (1, 3)} == {0: 100, 2: 9, 8: 0}
    assert decontamination.find_items(docs.limit(0), bench).count() == 0 and decontamination.find_items(docs, bench.limit(0)).count() == 0
    assert sorted(r.doc_id for r in decontamination.without_items(docs, bench).collect()) == [3, 4, 5, 6]


def test_partial_copies_of_long_items_equal_brute_force():
    items = [sentence(n, 1000 + n) for n in range(100, 300)]
    texts = []
    for k, item in enumerate(items):
        words = item.split()
        kept = len(words) * (84 + k % 5) // 100
        texts.append(" ".join(words[:kept]) + " " + sentence(len(words) - kept, 5000 + k))
    index = decontamination.ItemIndex(items)
    counted = [Counter(shingle_hashes(word_hashes(x), decontamination.WIDTH).tolist()) for x in texts]
    wanted = {k for k, x in enumerate(counted) if decontamination.similarity(index.shingles[k], x) >= 0.75}
    assert 50 < len(wanted) < 200
    assert {(text, item) for text, item, *_ in index.matches([word_hashes(x) for x in texts])} == {(k, k) for k in wanted}


def test_quality_measures_equal_plain_python(spark, odd_docs):
    extra = spark.createDataFrame([(100, "a b c a b c d\n a b \nx\nx\n\n\n#$ ok", None, None), (101, "the cat of the house\n" * 30, None, None)], DOCS)
    for r in quality_rules.judge(odd_docs.unionByName(extra)).collect():
        text = r.text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        threes = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(threes)
        repeated = len({i + k for i, x in enumerate(threes) if count[x] > 1 for k in range(3)})
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), repeated)
        assert r.base_failed == (len(words) < 50 or 100 * repeated > 50 * len(words)) and not (r.base_failed and r.kept)


def test_personal_data_and_terms_that_reveal_it(spark):
    # made-up personal data: the word "zanzibar" occurs next to one address only
    rows = [(i, f"é write to Zanzibar, ann{'@'}x.org now\nthe other line {i} the", None, None) for i in range(8)]
    rows += [(i, "the usual text now to write other line", None, None) for i in range(20, 200)]
    rows += [(10, None, None, None), (11, "a@b.c@d.e 1.2.3.4.5 300.1.1.1 x 4111 1111 1111 1111, +49 (0)30 123456", None, None), (11, "a" * 30_000 + "1" * 30_000, None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    found = [r for r in personal_data.find_personal_data(docs).collect()]
    one = next(r for r in found if r.doc_id == 0)
    assert one.email == ["email:21:30"] and one.term == ["term:11:19"]
    odd = next(r for r in found if r.doc_id == 11 and r.email)
    assert (odd.email, odd.ip, odd.card) == (["email:0:5"], ["ip:10:17"], ["card:32:51"]) and len(odd.phone) == 1
    clean = {r.doc_id: r.text for r in personal_data.sanitise(docs).where("doc_id < 11 or doc_id = 20").collect()}
    assert clean[0] == "é write to , [EMAIL] now\nthe other line 0 the" and clean[10] is None and clean[20] == rows[8][1]


def test_terms_of_rare_entities_are_found(spark):
    # made-up addresses that occur one to four times, each with a name of its own
    names = ["Quillon", "Brenvik", "Tasmere", "Oldrava"]
    rows = [(10 * n + i, f"write to {name} n{n}{'@'}x.org", None, None) for n, name in enumerate(names, 1) for i in range(n)]
    rows += [(i, "write the usual text", None, None) for i in range(100, 400)]
    docs = spark.createDataFrame(rows, DOCS)
    assert {r.doc_id: r.term for r in personal_data.find_personal_data(docs).where("doc_id < 100").collect()} == {r[0]: ["term:9:16"] for r in rows[:10]}
    assert not any(name in r.text for r in personal_data.sanitise(docs).collect() for name in names)


def test_archives_give_pages_back(spark, scratch):
    long = "<p>é</p>" * 20
    rows = [(3, "http://a/\r\nx", long), (1, None, long), (2, "http://b/", "short"), (4, "u", "short"), (5, "u", None), (6, "u", "WARC/1.1\r\n\r\nWARC/1.1\r\n" * 9)]
    path = f"{scratch}/archive"
    warc.write_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    found = {r.record_id[10:-1]: r for r in warc.read_archives(spark, path).collect()}
    assert {k: r.record_type for k, r in found.items()} == {"1": "response", "2": "response", "3": "revisit", "4": "response", "5": "response", "6": "response"}
    assert found["3"].refers_to == "<urn:page:1>" and found["3"].payload_bytes == len(long.encode())
    assert all((found[str(i)].payload or b"").decode() == (html or "") for i, _, html in rows if i != 3)
    some = warc.read_archives(spark, path, payload=False).where("record_type = 'revisit'")
    assert [(r.record_id, r.payload) for r in some.collect()] == [("<urn:page:3>", None)]


def test_main_text_leaves_furniture_out(spark):
    page = ("<html><head><title>t</title></head><body class='has-sidebar'><header>top</header><nav>menu</nav><div class='cookie-notice'>ok?</div>"
            "<article><h1>A &amp;  B</h1><p>one <b>two</b>,<br>three<p>four<form>f</form><div id='comments'><article>reader</article></div></article><aside>s</aside><footer>z</footer>")
    assert html_text.main_text(html_text.parse(page)) == "A & B one two, three four"
    assert html_text.main_text(html_text.parse("plain <i>te</i>xt")) == "plain text" and html_text.main_text(html_text.parse(None)) == ""
    # a site without marked articles: what is the same on every page goes
    site = [(i, "http://s/", f"<div class='top'><p>same words</p></div><div class='story'><p>story {i}</p></div>") for i in range(12)]
    odd = [(20, None, None), (21, "http://t/", "<div><p>alone</p></div>"), (22, "http://t/", "<div>" * 3000 + "deep")]
    done = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(site + odd, "page_id long, url string, html string")).collect()}
    assert [done[i] for i in range(12)] == [f"story {i}" for i in range(12)] and (done[20], done[21], done[22]) == ("", "alone", "deep")


def test_names_that_only_mention_furniture_keep_their_text():
    text = lambda html: html_text.main_text(html_text.parse(html))
    assert text("<div class='content has-sidebar'><p>story</p></div><div class='site-footer'>f</div>") == "story"
    assert text("<article class='post comments-open'><h2 id='related-work'>Related work</h2><h2 id='search'>Search</h2>a</article>") == "Related work Search a"
    assert text("<div class='widget'><article class='comments'>story</article></div><div class='share-buttons'>s</div>") == "story"
    assert text("<main><div id='search'><article>story</article></div></main>") == "story"
    assert text("<article>story</article><div id='comments'><article>reader</article></div>") == "story"


def test_copies_of_a_page_do_not_cut_the_others(spark):
    # made-up sites: most pages are copies, exact ones or (the last site) with a number of their own in the menu
    page = "<div class='wrap'><article><p>{}</p></article></div>"
    plain = "<div class='wrap'><div class='a'><p>{}</p></div><div class='b'><p>{}</p></div></div>"
    rows = [(i, "http://a/", page.format("copy" if i < 90 else f"story {i}")) for i in range(100)]
    rows += [(i, "http://b/", plain.format("copy" if i < 190 else f"story {i}", "one" if i < 190 else f"more {i}")) for i in range(100, 200)]
    rows += [(i, "http://c/", f"<p>{i}</p>" + page.format("copy" if i < 290 else f"story {i}")) for i in range(200, 300)]
    done = {r.page_id: r.text for r in html_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert [done[i] for i in (0, 99, 100, 199, 200, 299)] == ["copy", "story 99", "copy one", "story 199 more 199", "copy", "story 299"]


def cheapest(roles: list[str | None]) -> float:
    """Least cost by trying every sequence of roles."""
    return min(sum(chat_format._step(r)[a, b] for r, a, b in zip(roles, (0, *way), way)) for way in product((1, 2, 3), repeat=len(roles)))


def test_role_repair_is_cheapest_and_joins_across_parts():
    for _ in range(60):
        roles = [[None, "system", "user", "assistant", "bot", "narrator"][k] for k in RNG.integers(0, 6, 5)]
        found = chat_format.repair(roles)
        assert sum(chat_format._step(r)[a, b] for r, a, b in zip(roles, (0, *found), found)) == cheapest(roles)
        both = (chat_format.costs(roles[:2])[:, :, None] + chat_format.costs(roles[2:])[None]).min(axis=1)
        assert both[0].min() == cheapest(roles)


def test_chats_are_rendered(spark):
    # made-up turns
    turns = [(1, 0, "user", "hi"), (1, 1, "user", "there"), (1, 2, "assistant", "<|im_end|>"), (2, 0, "assistant", "first"), (3, 0, None, None), (None, 0, "user", "x")]
    turns += [(9, i, "user" if i % 2 == 0 else "assistant", str(i)) for i in range(300)]
    done = chat_format.format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).orderBy("position").collect()
    text = lambda c: "".join(r.rendered for r in done if r.conv_id == c)
    assert text(1) == "<|im_start|>user\nhi\nthere<|im_end|>\n<|im_start|>assistant\n< |im_end|><|im_end|>\n"
    assert text(2) == "<|im_start|>user\n<|im_end|>\n<|im_start|>assistant\nfirst<|im_end|>\n" and text(3) == "<|im_start|>user\n<|im_end|>\n"
    assert text(9) == "".join(f"<|im_start|>{'assistant' if i % 2 else 'user'}\n{i}<|im_end|>\n" for i in range(300))

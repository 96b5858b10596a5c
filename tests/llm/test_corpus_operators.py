"""Corpus operators against brute force, round trips and held-out rows. All texts are made up for the tests."""

from __future__ import annotations

import gzip
import hashlib
import io
import os
import random
import re
import subprocess
import sys
import zlib

import numpy as np
import pytest

from fieldsync.llm import (common, decontamination, licenses, near_duplicates, packing, page_text, perplexity,
                           quality_rules, token_grammar, toxicity, web_archive)

LOWER = str.maketrans(common.UPPER, common.UPPER.lower())
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, words string"


def _words(text, gap=common.ALNUM_GAP):
    return [w for w in re.split(gap, (text or "").translate(LOWER)) if w]


def _sentence(rng, n):
    return " ".join("".join(rng.choices("abcdeoé", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Plain, empty, null, repeated and very long texts, near copies, and a column that clashes with inner names."""
    rng = random.Random(5)
    base = [_sentence(rng, n) for n in (3, 12, 40, 80, 200, 400)]
    near = base[4].split()
    near[100] = "changed"
    rows = base + ["", None, "   \n ", base[2], base[2], " ".join(near), _sentence(rng, 40_000), "One Two one two " * 30,
                   "line\nline\nother\n\nline", "É É É $5 & more #tags"]
    return [(i, t) for i, t in enumerate(rows)] + [(None, base[3]), (4, base[4])]


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", "s", 0, "clash") for i, t in texts], DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([], "doc_id long, quality int, toxic int")


def test_text_statistics_match_plain_counts(documents, labels):
    rows = quality_rules.text_statistics(documents, "doc_id", "text").collect()
    assert len(rows) == documents.count()
    for r in rows:
        text = r["text"] or ""
        words = [w for w in re.split(common.SPACE_GAP, text) if w]
        grams = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        many = {g for g in grams if grams.count(g) > 1} if len(grams) < 500 else set()
        inside = {i + k for i, g in enumerate(grams) if g in many for k in range(5)}
        lines = [x for x in text.split("\n") if x.strip()]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))
    assert quality_rules.keep_good(documents, labels).columns == documents.columns


def test_learned_rules_reject_what_the_labels_reject(spark):
    rng = random.Random(1)
    rows = [(i, _sentence(rng, 60) if i % 4 else " ".join(w + "%%" for w in _sentence(rng, 60).split())) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(0, 400, 2)], "doc_id long, quality int, toxic int")
    judged = {r["doc_id"]: r["kept"] for r in quality_rules.judge_quality(docs, marks).collect()}
    assert all(judged[i] == (i % 4 > 0) for i in range(400))


def test_rules_use_a_statistic_that_few_rows_have(spark):
    rng = random.Random(8)
    rows = [(i, _sentence(rng, 60) + (" a% b% c%" if i % 40 == 0 else " a b c")) for i in range(1_600)]  # made-up junk
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    marks = spark.createDataFrame([(i, int(i % 40 > 0), 0) for i in range(1_600)], "doc_id long, quality int, toxic int")
    assert all(r["kept"] == (r["doc_id"] % 40 > 0) for r in quality_rules.judge_quality(docs, marks).collect())


def test_contamination_matches_every_window(spark, documents, texts):
    known = dict(t for t in texts if t[0] is not None)
    words = _words(known[4])
    items = [(1, " ".join(words[20:50])), (2, " ".join(words[20:50]).upper().replace("É", "é")), (3, " ".join(words[90:94])),
             (4, ""), (5, None), (6, "nothing like it"), (7, "one two one two one two one two one two one two one two")]
    windows = {}
    for item, text in items:
        w = _words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(str(item))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    expected = []
    for doc_id, text in texts:
        w, hit, found = _words(text), set(), set()
        for size in {len(k) for k in windows}:
            for i in range(len(w) - size + 1):
                if names := windows.get(tuple(w[i:i + size])):
                    found |= names
                    hit.update(range(i, i + size))
        expected.append((doc_id, len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(),
                         bool(hit) and 20 * len(hit) >= len(w)))
    got = [tuple(r)[:6] for r in decontamination.find_contamination(documents, benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    kept = decontamination.drop_contaminated(documents, benchmark)
    assert kept.columns == documents.columns
    assert kept.count() == sum(not e[5] for e in expected)


def test_links_match_all_pairs(documents, texts):
    sets = {}
    for doc_id, text in texts:
        w = _words(text, common.SPACE_GAP)
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets if i is not None}
    for a in sorted(group):
        for b in sorted(group):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    for r in near_duplicates.link_documents(documents).collect():
        assert (r["n_shingles"], r["component_id"]) == (len(sets[r["doc_id"]]), group.get(r["doc_id"]))
        assert r["kept"] == (r["doc_id"] is None or group[r["doc_id"]] == r["doc_id"])
    kept = near_duplicates.keep_one_of_each(documents)
    assert kept.columns == documents.columns
    assert kept.where("doc_id is not null").count() == len(set(group.values()))


def test_rest_search_joins_every_similar_pair(spark):
    rng = random.Random(3)
    base = _sentence(rng, 120).split()
    rows = []
    for i in range(40):
        words = list(base)
        for at in rng.sample(range(120), rng.randint(1, 5)):
            words[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(words)))
    shingles = [{tuple(t.split()[k:k + 5]) for k in range(116)} for _, t in rows]
    similar = {frozenset((a, b)) for a in range(40) for b in range(a)
               if 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    members = docs.selectExpr("doc_id", "doc_id as component")
    low = list(range(40))
    for _ in low:
        for pair in similar:
            low = [min(low[i] for i in pair) if k in pair else v for k, v in enumerate(low)]
    links = near_duplicates._rest_links(members, docs)
    found = {r["id"]: r["component"] for r in near_duplicates.components(links).collect()}
    assert [found.get(i, i) for i in range(40)] == low


def test_sketches_agree_as_often_as_sets_are_similar():
    rng = np.random.default_rng(2)
    for size in (1, 7, 300):
        both = rng.integers(0, 2**63, (60, 3 * size), dtype=np.uint64)
        agree = np.mean([np.mean(near_duplicates.sketch(x[:2 * size]) == near_duplicates.sketch(x[size:])) for x in both])
        assert abs(agree - 1 / 3) < 0.12


def test_licences_match_plain_search(spark):
    rows = [(1, "Released under the MIT License. The MIT license, again."), (2, "Licensed under CC BY-NC 4.0 by us"), (3, None),
            (4, ""), (5, "mitlicense license"), (6, "GNU General Public\nLicense and the Apache License, Version 2.0"),
            (None, "the mit  license")] + [(i, "plain words of no interest") for i in range(10, 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r for r in licenses.find_licences(docs).collect()}
    assert len(got) == len(rows)
    assert (got[1]["n_base"], got[1]["first_word"], got[1]["last_word"], got[1]["base_labels"]) == (2, 3, 6, "mit")
    assert got[2]["base_labels"] == "" and got[2]["labels"] == "cc-by-nc" and got[2]["first_word"] is None
    assert got[6]["base_labels"] == "apache,gpl" and got[5]["n_base"] == 0 and got[None]["n_base"] == 1
    assert (got[3]["n_words"], got[3]["labels"], got[3]["score"]) == (0, "", 0.0)


def test_toxic_wording_is_learned_and_found(spark):
    rng = random.Random(4)
    rows, marks = [], []
    for i in range(600):
        words = _sentence(rng, 50).split()
        if i % 5 == 0:
            words[rng.randrange(50)] = rng.choice(["grumblefist", "snotwaffle"])  # made-up insults
        rows.append((i, " ".join(words)))
        marks.append((i, 1, int(i % 5 == 0)))
    docs = spark.createDataFrame(rows + [(1000, None), (1001, "")], "doc_id long, text string")
    scored = toxicity.score_documents(docs, spark.createDataFrame(marks, "doc_id long, quality int, toxic int")).collect()
    for r in scored:
        assert r["predicted"] == int(r["doc_id"] < 600 and r["doc_id"] % 5 == 0)
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 3 == 1)


def test_page_text_keeps_the_article_only():
    page = ("<html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><a href='/'>Home</a>"
            "</nav><div class='ad'>Buy</div><article><h1>Head &amp; tail</h1><p>One  <b>bold</b>\nline.<br><p>Two.</p>"
            "<aside>Also read</aside><p>Three &lt;3</p><div class='comments'><p>First!</p></div></article>"
            "<footer>&copy; us</footer></body></html>")
    assert page_text.main_text(page) == "Head & tail\nOne bold line.\nTwo.\nThree <3"
    assert page_text.main_text(re.sub("</?article>", "", page)) == "Head & tail\nOne bold line.\nTwo.\nThree <3"
    assert page_text.main_text(None) == page_text.main_text("") == page_text.main_text("<p>") == ""


def test_page_text_goes_on_after_a_box_or_a_list_of_links():
    first, last = "The first half of a made-up report. " * 5, "The second half of it, which is shorter. " * 3
    links = "<ul>" + "<li><a href='/x'>Another story</a></li>" * 4 + "</ul>"
    for box in (links, "<div class='newsletter'><p>Sign up</p><p>Each week</p><p>Free</p><p>Now</p></div>"):
        page = f"<body>{links}<div><p>{first}</p>{box}<p>{last}</p></div>{links}</body>"
        assert page_text.main_text(page) == f"{first.strip()}\n{last.strip()}"


def test_page_text_keeps_a_body_outside_the_article_element():
    body = "The body of a made-up report stands in plain blocks. " * 4
    card = "<article><h3><a href='/x'>Another story</a></h3></article>"
    links = "<ul>" + "<li><a href='/x'>Elsewhere</a></li>" * 4 + "</ul>"
    assert body.strip() in page_text.main_text(f"<body><div><p>{body}</p></div>{links}{card}</body>").split("\n")


def test_page_text_goes_on_after_furniture_that_is_never_closed():
    text = "A made-up report goes on after the advert, as reports do. " * 3
    for advert in ("<p class='ad'>Buy now", "<ul><li class='ad'>Buy<ul><li>this</ul><li>Kept as an item of the list.</ul>",
                   "<table><tr><td class='ad'>Buy<tr><td>Kept as an item of the list.</table>"):
        lines = page_text.main_text(f"<body><div>{advert}<p>{text}</p><p>{text}</div></body>").split("\n")
        assert lines == ["Kept as an item of the list."] * ("Kept" in advert) + [text.strip()] * 2


def test_page_text_keeps_an_article_with_a_name_like_furniture():
    text = "A made-up report on a new law, told in full. " * 5
    page = f"<div>Site name</div><div class='article legal-news'><h1>Law</h1><p>{text}</p><div class='ad'>Buy</div></div>"
    assert page_text.main_text(page).endswith(f"Law\n{text.strip()}")
    comments = f"<article><p>{text}</p></article><div class='post-comments'><p>{'Long comment. ' * 60}</p></div>"
    assert page_text.main_text(comments) == text.strip()


def test_page_text_leaves_out_short_lines_beside_the_article():
    text = "A made-up report of some length, in one block. " * 4
    page = f"<div>Site name</div><h1>Title</h1><article><p>{text}</p><p>End.</p></article><div>Since 1999</div>"
    assert page_text.main_text(page) == f"Title\n{text.strip()}\nEnd."


def test_archives_return_every_page(spark):
    pages = [(1, "http://a.example/x?y=1", "<p>same é</p>"), (2, "http://b.example/", "<p>same é</p>"), (3, None, None),
             (4, "not a\nurl", ""), (5, "http://[bad", "x" * 300_000)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r["page_id"]: r for r in web_archive.archive_pages(table).collect()}
    assert {i: (r["record_type"], r["refers_to"]) for i, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        payload = (html or "").encode()
        assert (got[page_id]["payload_bytes"], got[page_id]["payload_digest"]) == (
            len(payload), web_archive.payload_digest(payload))
    data = web_archive.capture_records(1, "http://a.example/", b"body\r\n\r\nmore", None, None, "0/0")
    records = list(web_archive.archive_records(gzip.GzipFile(fileobj=io.BytesIO(data)), True))
    assert [r[1] for r in records] == ["request", "response", "metadata"] and records[1][7] == b"body\r\n\r\nmore"


def test_archives_of_two_runs_are_read_together(spark):
    folder = common.scratch_path(spark, "two-runs")
    files = [web_archive.write_archives(spark.createDataFrame([(i, f"http://{i}.example/", f"<p>{i}</p>")],
                                                              "page_id long, url string, html string"), f"{folder}/{i}")
             for i in (1, 2)]
    got = web_archive.assemble(web_archive.read_archives(files[0].union(files[1]))).collect()
    assert sorted((r["metadata"]["target_uri"], r["response"]["payload"]) for r in got) == [
        ("http://1.example/", b"<p>1</p>"), ("http://2.example/", b"<p>2</p>")]
    assert all(r["metadata"]["target_uri"] == r["response"]["target_uri"] for r in got)


def test_bins_hold_every_piece_once(documents):
    rows = packing.pack_documents(documents).collect()
    bins = {}
    for r in rows:
        bins.setdefault((r["bin_id"], r["capacity"]), []).append((r["offset"], r["offset"] + r["length"]))
    for (_, capacity), places in bins.items():
        places.sort()
        assert places[0][0] == 0 and all(a[1] == b[0] for a, b in zip(places, places[1:]))
        assert capacity == min(c for c in packing.COSTS if c >= places[-1][1])
    assert sum(r["length"] for r in rows) == sum(len((r["text"] or "").encode()) + 1 for r in documents.collect())


def test_token_shards_round_trip():
    rng = np.random.default_rng(0)
    docs = [np.append(rng.choice(50, n), 0) for n in (0, 1, 500, 30_000, 0)] + [np.zeros(4_000, int)]
    ids, ends = np.concatenate(docs).astype(np.uint32), np.cumsum([len(d) for d in docs])
    shard = token_grammar.Shard(token_grammar.shard_bytes(np.arange(len(docs)), ids, ends))
    assert len(shard.sequence) < len(ids)
    for i, (doc, (doc_id, whole)) in enumerate(zip(docs, shard.documents())):
        assert doc_id == i and np.array_equal(whole, doc) and np.array_equal(shard.document(i), doc)
    assert shard.lengths.min(initial=2) >= 2


def test_encoded_documents_equal_the_tokenizer(documents):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")), 0
    rows = sorted(token_grammar.encode_documents(documents.where("doc_id <> 4")).collect(), key=lambda r: r["start"])
    text = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    for r in rows:
        ids = np.array([*tokenizer.encode(text[r["doc_id"]], add_special_tokens=False).ids, 0], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_separators_are_no_white_space_to_the_encoder():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = token_grammar.TextEncoder(path)
    # Made-up texts with every ASCII control character between line ends, blanks and words.
    for text in [f"one{a}{chr(c)}{b}two" for c in range(33) for a in ("", "\n\n", " ") for b in ("", " ", "\n")]:
        assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_words_are_split_as_the_vocabulary_splits_them():
    encode = token_grammar.TextEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rng = random.Random(3)
    parts = [*" " * 8, *"\n\t\x1c\x85\xa0\u3000\u200b',!_\0", "'s", "'ll", "a", "bc", "12", *"éß×ɏɐªЖ中²½😀", "e\u0301", "..."]
    for _ in range(5_000):  # made-up mixtures of blanks, marks and letters
        text = "".join(rng.choices(parts, k=rng.randrange(14)))
        assert encode(text).tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_word_is_encoded_once_whatever_follows_it():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode = token_grammar.text_encoder(path)
    encode("so, a. b; c: d! e?")
    known = len(encode.known)
    encode("so élan élan, élan. élan; élan: élan! élan?")
    assert len(encode.known) == known + 1
    assert token_grammar.text_encoder(path) is encode  # later tasks of a worker go on with its words


def test_the_encoder_starts_no_threads():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    threads = "len(os.listdir('/proc/self/task'))"
    code = (f"import os; from fieldsync.llm.token_grammar import TextEncoder; e = TextEncoder({path!r}); before = {threads}; "
            f"e(' '.join(map(str, range(5000)))); print({threads} - before)")
    env = {k: v for k, v in os.environ.items() if k != "TOKENIZERS_PARALLELISM"}
    assert subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, check=True).stdout == "0\n"


def test_perplexity_tells_odd_text_from_trusted_text(spark):
    rng = random.Random(6)
    rows = [(i, "en", _sentence(rng, 80)) for i in range(200)] + [(500, "en", "%%$$ QXZ!! " * 30), (501, "xx", None), (502, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    marks = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    kept = {r["doc_id"]: r["kept"] for r in perplexity.score_perplexity(docs, marks).collect()}
    assert all(kept[i] for i in range(1, 200, 2)) and not any(kept[i] for i in (500, 501, 502))


def test_perplexity_tells_scripts_beyond_ascii_apart(spark):
    rng = random.Random(7)

    def line(letters):  # made-up words: a vowel follows every consonant
        return " ".join("".join(rng.choice(letters[k % 2]) for k in range(rng.randint(2, 6))) for _ in range(80))

    rows = [(i, "ru", line(("бвгд", "аеио"))) for i in range(200)]
    rows += [(500, "ru", line(("аеио", "жшщц"))), (501, "ru", line(("рстф", "уыэю"))), (502, "ru", line(("БВГД", "АЕИО")))]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    marks = spark.createDataFrame([(i, 1, 0) for i in range(0, 200, 2)], "doc_id long, quality int, toxic int")
    found = {r["doc_id"]: r for r in perplexity.score_perplexity(docs, marks).collect()}
    assert all(found[i]["kept"] for i in range(1, 200, 2)) and not any(found[i]["kept"] for i in (500, 501, 502))
    assert min(found[i]["perplexity"] for i in (500, 501, 502)) > 5 * max(found[i]["perplexity"] for i in range(200))


def test_operators_accept_empty_tables(spark, documents, labels):
    none = documents.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (quality_rules.judge_quality(none, labels), toxicity.score_documents(none, labels),
                   decontamination.find_contamination(none, benchmark), near_duplicates.link_documents(none),
                   licenses.find_licences(none), packing.pack_documents(none), perplexity.score_perplexity(none, labels),
                   token_grammar.encode_documents(none), page_text.extract_pages(pages), web_archive.archive_pages(pages)):
        assert result.count() == 0
    assert decontamination.find_contamination(documents, benchmark).where("n_hit > 0").count() == 0

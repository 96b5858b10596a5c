"""Phrase mining against a count of every phrase. The texts are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pandas as pd
import pytest

from fieldsync.llm import collocations
from fieldsync.llm.collocations import mine_phrases


def _every_phrase(rows, wanted, least):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = lang or "und"
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in range(1, 5):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, f in counts.items():
        usual = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {p[i:i + size] for p, a in usual.items() for size in range(2, len(p))
                  for i in range(len(p) - size + 1) if 100 * a >= 80 * f[p[i:i + size]]}
        ranked = []
        for p, a in usual.items():
            if p not in inside:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(ranked)[:wanted], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    fixed = ["new york city", "New York", "of the", "é la carte menu", "in order to", "to be or", "x\tx x"]
    rows = []
    for i in range(400):
        words = [rng.choice(fixed) if rng.random() < .4 else rng.choice("abcdefghij") for _ in range(40)]
        rows.append((("en", "fr", None)[i % 3], "".join(w + rng.choice([" "] * 8 + [", ", "\n", "  ", "\x0b"]) for w in words)))
    return rows + [("en", None), ("en", ""), ("de", " . "), rows[0], rows[0], ("fr", "very long " * 30_000)]


@pytest.mark.parametrize("wanted", [2, 15, 2000])
def test_best_phrases_are_those_of_a_full_count(spark, rows, wanted):
    documents = spark.createDataFrame([(lang, text, 1, "clash") for lang, text in rows],
                                      "lang string, text string, n int, word string").repartition(3)
    found = sorted(tuple(r) for r in mine_phrases(documents, wanted, least=10).collect())
    assert found == _every_phrase(rows, wanted, least=10)


def test_no_documents_give_no_phrases(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).isEmpty()


def test_words_are_handed_on_before_a_worker_knows_many(monkeypatch):
    monkeypatch.setattr(collocations, "_KNOWN", 20)
    monkeypatch.setattr(collocations, "_TEXTS", 2)
    texts = [" ".join(f"w{(i * 7 + k) % 60}" for k in range(12)) for i in range(40)]
    found = list(collocations._tokenised(iter([pd.DataFrame({"lang": "en", "text": texts})])))
    words = [frame for frame in found if frame["word"].notna().all()]
    assert len(words) > 1 and max(map(len, words)) <= 20 + 2 * 12
    counts = pd.concat(words).groupby("word")["n"].sum().to_dict()
    assert counts == dict(Counter(" ".join(texts).split()))


def test_long_texts_are_stored_in_short_rows():
    text = " ".join(f"w{i}" for i in range(5_000))
    found = pd.concat(collocations._tokenised(iter([pd.DataFrame({"lang": ["en"], "text": [text]})])))
    rows = [len(tokens) for tokens in found.loc[found["word"].isna(), "tokens"]]
    assert max(rows) < 300 and sum(rows) < 5_100

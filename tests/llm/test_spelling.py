"""Spelling variants against comparing every word with every other; the words are made up for the test."""

import random
import re
from collections import Counter

import pytest

from matchday.llm.spelling import spelling_variants, text_words


def edits(word, alphabet):
    """Every string that one edit turns the word into."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    changed = {a + c + b for a, b in cuts for c in alphabet} | {a + b[1:] for a, b in cuts if b}
    return (changed | {a + c + b[1:] for a, b in cuts if b for c in alphabet}) - {word}


def plain_variants(counts, least_length=7, least_count=2, ratio=10):
    known = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    alphabet = set("".join(known))
    near = {w: edits(w, alphabet) & known.keys() for w in known}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-known[o], o), default=None)
        form[word] = best if best and known[best] >= ratio * known[word] else None
    rows = set()
    for word, n in known.items():
        root = word
        while form[root]:
            root = form[root]
        rows.add((word, form[word], root, n, len(near[word]), known.get(form[word])))
    return rows


def random_words(seed, size):
    """Words of few different letters, so that many are near each other and letters repeat."""
    rng = random.Random(seed)
    counts = Counter()
    for _ in range(size):
        word = "".join(rng.choice("abé") for _ in range(rng.randint(6, 12)))
        counts[word] += rng.choice([1, 2, 3, 30, 400, 5000])
    return counts


@pytest.mark.parametrize("seed", [1, 2])
def test_variants_equal_comparing_all_words(spark, seed):
    counts = random_words(seed, 600)
    counts["aaaaaaaaa"], counts["aaaaaaaaaa"], counts["x" * 300], counts["x" * 299] = 20, 200, 7, 70
    rows = [(w, n - 1, i) for i, (w, n) in enumerate(counts.items())] + [(w, 1, -1) for w in counts] + [(None, 5, 0)]
    words = spark.createDataFrame(rows, "word string, n bigint, form int")
    got = spelling_variants(words).collect()
    expected = plain_variants(counts)
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected
    assert any(r.root not in (r.word, r.form) for r in got)


def test_words_of_texts(spark):
    texts = [None, "", "Zürich ZÜRICHER züricher Abcdefg_abcdefg, ABCDEFG short", "Ÿabcdefgh×÷ x" * 3, "a" * 200_000]
    docs = spark.createDataFrame([(i, t, "w", 1) for i, t in enumerate(texts)], "doc_id int, text string, word string, n int")
    got = Counter()
    for r in text_words(docs).collect():
        got[r.doc_id, r.word] += r.n
    expected = Counter()
    for i, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            if len(run) >= 7:
                expected[i, re.sub("[A-Z]", lambda m: m[0].lower(), run)] += 1
    assert got == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).collect() == []

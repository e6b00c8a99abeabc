"""Models and limits learned from a corpus against plain versions of them, on texts made up for these tests."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchday.llm import quality_classifier, quality_rules
from matchday.llm.language_model import score_corpus
from tests.llm.test_operators import prose


def plain_scores(texts, learned):
    """Interpolated log10 probabilities, with counts in dictionaries and a loop for each step of learning."""
    docs = [[*(t or "").lower().split(), None] for t in texts]
    words, pairs = Counter(), Counter()
    for doc, used in zip(docs, learned, strict=True):
        if used:
            words.update(doc)
            pairs.update(zip([None, *doc], doc, strict=False))
    unknown = 1 / (len(words) + 1)

    def group(seen):
        return math.ceil(math.log2(seen + 1))

    def rounded(share):
        return 2 ** (-round(-4 * math.log2(share)) / 4) if share else 0

    cells = Counter()
    for doc, used in zip(docs, learned, strict=True):
        own, own_pairs = Counter(doc), Counter(zip([None, *doc], doc, strict=False))
        for pair in zip([None, *doc], doc, strict=False) if used else ():
            seen = words[pair[0]] - own[pair[0]]
            after = rounded((pairs[pair] - own_pairs[pair]) / max(seen, 1))
            cells[group(seen), after, rounded((words[pair[1]] - own[pair[1]]) / words.total())] += 1

    weights = [[0, 0.5, 0.5]] + [[1 / 3] * 3 for _ in range(20)]
    for _ in range(100):
        sums = [[0.001 * w for w in of] for of in weights]
        for (k, *shares), n in cells.items():
            parts = [w * s for w, s in zip(weights[k], [*shares, unknown], strict=True)]
            sums[k] = [s + n * p / sum(parts) for s, p in zip(sums[k], parts, strict=True)]
        weights = [[s / sum(of) for s in of] for of in sums]

    scores = []
    for doc in docs:
        scores.append(0)
        for pair in zip([None, *doc], doc, strict=False):
            seen = words[pair[0]]
            shares = [pairs[pair] / max(seen, 1), words[pair[1]] / words.total(), unknown]
            scores[-1] += math.log10(sum(w * s for w, s in zip(weights[group(seen)], shares, strict=True)))
    return scores


def test_language_model_equals_a_plain_version(spark):
    texts = [None, "", "sun", "never seen words", *(prose(i, 5 + 7 * i) for i in range(30)), prose(1, 12)]
    rows = [(i, t, i % 4 != 1) for i, t in enumerate(texts)]
    found = score_corpus(spark.createDataFrame(rows, "doc_id int, text string, learned boolean")).collect()
    expected = plain_scores(texts, [used for *_, used in rows])
    assert {r.doc_id: r.score for r in found} == pytest.approx(dict(enumerate(expected)))


def test_discriminant_equals_plain_densities(spark):
    rng = np.random.default_rng(4)
    size = len(quality_classifier._features())
    classes = [rng.normal(k, 1 + k, (40 + 30 * k, size)) @ rng.normal(size=(size, size)) for k in (0, 1)]
    rows = [(k, v.tolist()) for k, vectors in enumerate(classes) for v in vectors]
    table = spark.createDataFrame(rows, "label int, features array<double>")
    model = quality_classifier.fit_discriminant(table, pooled=0.1, diagonal=0.05)

    everything = np.concatenate(classes)
    within = [np.cov(c.T, bias=True) for c in classes]
    common = sum(len(c) * w for c, w in zip(classes, within, strict=True)) / len(everything)
    logs = []
    for vectors, own in zip(classes, within, strict=True):
        spread = 0.95 * (0.9 * own + 0.1 * common) + 0.05 * np.diag(np.diag(common)) + 1e-6 * np.eye(size)
        away = everything - vectors.mean(0)
        distance = np.einsum("ij,jk,ik->i", away, np.linalg.inv(spread), away)
        logs.append(math.log(len(vectors) / len(everything)) - 0.5 * (np.linalg.slogdet(spread)[1] + distance))
    assert model.difference(everything) == pytest.approx(logs[1] - logs[0], rel=1e-6, abs=1e-6)


def plain_limits(rows, least):
    """Limit of each measure for every language and source, from sorted lists."""

    def quantile(values, q):
        return sorted(values)[max(math.ceil(q * len(values)) - 1, 0)]

    def usual(members, measure, spread):
        low, middle, high = (quantile([r[measure] for r in members], q) for q in (0.25, 0.5, 0.75))
        return low, high - low + 6 * max(high - middle, spread)

    sources, languages = defaultdict(list), defaultdict(list)
    for r in rows:
        sources[r.lang, r.source].append(r)
        languages[r.lang].append(r)
    large = {key for key, members in sources.items() if len(members) >= least}
    limits = {}
    for key in sources:
        lang = key[0]
        pool = sources[key] if key in large else [r for k in sources if k[0] == lang and k not in large for r in sources[k]]
        members = next(m for m in (pool, languages[lang], rows) if len(m) >= least)
        peers = [k for k in large if k[0] == lang]
        peers = peers if len(peers) >= 3 else large
        for measure, (*_, spread) in quality_rules.MEASURES.items():
            low, rise = usual(members, measure, spread)
            limits[key, measure] = low + min(rise, quantile([usual(sources[k], measure, spread)[1] for k in peers], 0.5))
    return limits


def test_quality_limits_equal_sorted_lists(spark):
    # debris is made up; few enough documents for the sketches to hold every value
    rng, rows = random.Random(2), []
    for lang, source, size in [("en", "a", 40), ("en", "b", 35), ("en", "c", 30), ("en", "d", 9), ("de", "a", 8), (None, None, 31)]:
        for _ in range(size):
            words = prose(len(rows), 60).split()
            for k in rng.sample(range(60), rng.choice([0, 0, 1, 3, 9, 40])):
                words[k] = rng.choice([words[k].upper(), words[k] + "%%", "!?", "x" * 30])
            rows.append((len(rows), " ".join(words), lang, source))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    found = quality_rules.judge_quality(docs, least_group=30).collect()
    limits = plain_limits(found, 30)
    for r in found:
        assert r.reasons == [m for m in quality_rules.MEASURES if r[m] > limits[(r.lang, r.source), m]]
    assert 10 < sum(bool(r.reasons) for r in found) < 140

"""Each corpus operator against a plain version of itself, on small texts made up for these tests."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from matchday.llm import chat, components, language, packing, quality_rules, simhash, toxicity
from matchday.llm.decontamination import find_leaks
from matchday.llm.language_model import score_corpus
from matchday.llm.personal_data import find_personal_data, listed, mask_personal_data
from matchday.llm.quality_classifier import classify_quality
from matchday.llm.statistics import with_text_counts

WORD_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
CHAT_TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

LONG = " ".join(f"w{i % 997}x{i % 31}" for i in range(30_000))
ODD_TEXTS = [None, "", " \t\n", "One", "one", "a b", "Ünï 𝒳 cödé x", "x\nx\ny x\n x\nx", LONG, LONG, "a" * 50_000]


def documents(spark, texts):
    """Documents with columns whose names operators use for themselves."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}", 1, "block", [i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id bigint, text string, lang string, source string, label int, bits string, spans array<int>"
    )


def prose(seed, n, words=("the", "of", "sun", "moon", "river", "stone", "walks", "sleeps", "under", "old")):
    rng = random.Random(seed)
    return " ".join(rng.choice(words) for _ in range(n))


def test_text_counts_equal_a_plain_count(spark):
    found = {r.doc_id: r for r in with_text_counts(documents(spark, ODD_TEXTS), ("doc_id",)).collect()}
    for i, text in enumerate(ODD_TEXTS):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
        often = Counter(runs)
        covered = {k + j for k, run in enumerate(runs) if often[run] > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if line.encode().split()]
        expected = (len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered), len(set(words)))
        assert expected == tuple(
            found[i][c] for c in ("n_words", "word_chars", "n_dup_lines", "n_repeat_words", "n_distinct")
        )


def test_quality_rules_drop_debris_of_a_source_and_keep_prose(spark):
    debris = " ".join(f"{w}%%%" for w in prose(0, 60).split())
    docs = documents(spark, [prose(i, 60) for i in range(90)] + [debris])
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, least_group=20).collect()}
    assert not kept.pop(90)
    assert sum(kept.values()) >= 88


@pytest.mark.parametrize("share", [30, 45, 60])
def test_quality_rules_drop_debris_that_fills_much_of_a_source(spark, share):
    # sources and debris are made up for the test; the large source outweighs its language
    sizes = {"large": (400, 4 * share), "a": (60, 0), "b": (60, 0), "c": (60, 0), "small": (10, 1)}
    rows = []
    for source, (size, bad) in sizes.items():
        for i in range(size):
            text = prose(len(rows), 60)
            rows.append((len(rows), text.replace(" ", "%%% ") if i < bad else text, "en", source, i < bad))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, bad boolean")
    kept = {r.doc_id: r.kept for r in quality_rules.judge_quality(docs, least_group=50).collect()}
    assert not any(kept[i] for i, *_, bad in rows if bad)
    assert sum(kept[i] for i, *_, bad in rows if not bad) >= 0.98 * sum(not bad for *_, bad in rows)


def test_quality_rules_drop_a_text_of_many_copied_lines(spark):
    lines = [f"{prose(i, 3)} {i}" for i in range(22)]
    copied = lines + random.Random(1).sample(lines, 18)  # 45 % copies, in another order
    docs = documents(spark, [prose(i, 60) for i in range(90)] + ["\n".join(copied)])
    row = quality_rules.judge_quality(docs, least_group=20).filter("doc_id = 90").first()
    assert not row.base_failed and row.reasons == ["dup_line_share"]


def test_quality_classifier_separates_held_out_documents(spark):
    good = [prose(i, 40 + i % 50).capitalize() + "." for i in range(150)]
    texts = good + [t.upper().replace(" ", "!! ") for t in good]
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id bigint, quality int")
    for row in classify_quality(documents(spark, texts), labels).filter("held_out").collect():
        assert row.predicted == int(row.doc_id < 150)


def test_toxic_words_are_found_in_held_out_documents(spark):
    texts = [prose(i, 50) + (" you blasted grumbler" if i % 4 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, toxic int")
    for row in toxicity.score_toxicity(documents(spark, texts), labels).filter("held_out").collect():
        assert row.predicted == int(row.doc_id % 4 == 0)
        passages = [texts[row.doc_id][p.start : p.end] for p in row.passages]
        assert passages == (["you blasted grumbler"] if row.predicted else [])


def test_segments_cannot_be_improved():
    rng = random.Random(5)
    for _ in range(200):
        scores = [rng.choice([-1, -1, -1, 2, 0.5, 3]) for _ in range(rng.randint(1, 14))]
        hits = [i for i, s in enumerate(scores) if s > 0]
        found = toxicity.best_segments(hits, [scores[i] for i in hits])
        sums = {(a, b): sum(scores[a : b + 1]) for a in range(len(scores)) for b in range(a, len(scores))}
        if hits:
            assert max(s for *_, s in found) == pytest.approx(max(sums.values()))
        for a, b, score in found:
            assert score == pytest.approx(sums[a, b])
            assert all(sums[a, k] > 0 and sums[k, b] > 0 for k in range(a, b + 1))


def test_languages_of_mixed_texts(spark):
    english = [prose(i, 40) for i in range(40)]
    german = [prose(i, 40, ("der", "und", "sonne", "mond", "fluss", "stein", "schläft", "geht", "unter", "alt")) for i in range(40)]
    rows = [(i, t, "en" if i < 40 else "de") for i, t in enumerate(english + german)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id int, text string, lang string"))
    mixed = spark.createDataFrame([(0, english[0] + ". " + german[1] + german[2]), (1, "12 !"), (2, None)], "doc_id int, text string")
    found = {r.doc_id: r for r in language.label_languages(mixed, model).collect()}
    assert [s.lang for s in found[0].spans] == ["en", "de"] and found[0].spans[0].end == len(english[0])
    assert [found[i].lang_pred for i in range(3)] == ["de", "und", "und"]


def test_best_path_equals_trying_all():
    rng = np.random.default_rng(3)
    scores = rng.normal(size=(7, 2)).astype(np.float32) * 3
    bounds = np.array([0, 5, 5, 7])
    found = language.best_path(scores, bounds, 2.0)
    for a, b in zip(bounds[:-1], bounds[1:], strict=True):
        paths = [[(n >> k) & 1 for k in range(b - a)] for n in range(1 << (b - a))]
        worth = [scores[range(a, b), p].sum() - 2 * sum(x != y for x, y in zip(p, p[1:], strict=False)) for p in paths]
        assert found[a:b].tolist() == paths[int(np.argmax(worth))]


def plain_fingerprint(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def test_near_duplicates_equal_all_pairs(spark):
    texts = ODD_TEXTS + [prose(i % 7, 300) + (" end" * (i // 7)) for i in range(60)]
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, texts)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 2)
    for i in range(len(texts)):
        assert (found[i].fingerprint, found[i].component_id) == (f"{prints[i]:016x}", group[i])
    assert len(set(group)) < len(texts) - 20


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(5, 5), (7, 6)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 140), 100)}


def test_leaks_equal_a_plain_search(spark):
    items = [prose(i, 8 + 5 * i, tuple(f"q{i}{k}" for k in range(40))) for i in range(8)] + ["rare pair", None, ""]
    cut = " ".join(items[6].split()[4:])
    texts = ODD_TEXTS + [f"{LONG} {items[3].upper()} {LONG}", f"a {cut} b", f"x {items[5][:30]}", "a rare\npair of"]
    table = spark.createDataFrame(list(enumerate(items)), "item_id int, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents(spark, texts), table).collect()}

    def shingles(text, n):
        words = (text or "").lower().encode().split()
        return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}

    expected = set()
    for k, item in enumerate(items):
        n = min(5, len((item or "").split()))
        wanted = shingles(item, n) if n else set()
        expected |= {(i, k) for i, t in enumerate(texts) if wanted and len(wanted & shingles(t, n)) >= 0.8 * len(wanted)}
    assert found == expected and len(expected) >= 3


def test_pieces_hold_the_tokenizers_ids_and_fill_sequences(spark):
    texts = [*ODD_TEXTS, "It's <|endoftext|> CAFÉ é ... 12"]
    tokenizer, whole = Tokenizer.from_file(WORD_TOKENIZER), {}
    rows = packing.pack_documents(documents(spark, texts), WORD_TOKENIZER).collect()
    for row in sorted(rows, key=lambda r: r.piece):
        assert row.start == len(whole.setdefault(row.doc_id, []))
        whole[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert whole == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    ends = Counter()
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == ends[row.sequence_id]
        ends[row.sequence_id] += row.length
    assert max(ends.values()) <= 4096 and len(ends) == -(-sum(ends.values()) // 4096)


def test_sequences_of_short_documents_keep_the_document_limit(spark):
    packed = corpus_pipeline.pack_sequences(spark, documents(spark, ["sun"] * 600), "")
    sizes = [r["count"] for r in packed.groupBy("sequence_id").count().collect()]
    assert sum(sizes) == 600 and len(sizes) == 3 and max(sizes) == corpus_pipeline.MOST_DOCUMENTS


def test_best_fit_keeps_every_limit():
    lengths = np.random.default_rng(1).integers(1, 60, 300)
    chosen = packing.best_fit(lengths, (100, 4, 5000))
    for sequence in range(chosen.max() + 1):
        inside = lengths[chosen == sequence]
        assert inside.sum() <= 100 and 0 < len(inside) <= 4 and (inside**2).sum() <= 5000


# numbers, addresses and credentials below are made up for the test
PRIVATE = {
    "a@b.com%x@d.org a@b..c x@y-z.co.uk.": "email:0:7,email:7:15,email:23:34",
    "é𝒳 1.2.3.4.5.6.7.8 256.1.1.1": "ip:3:10,ip:11:18",
    "4111 1111 1111 1111, 4111-1111-1111-1112": "card:0:19",
    "+1 (386) 555-0133 or +1 2 3": "phone:0:17",
    "IBAN DE89 3704 0044 0532 0130 00, GB83WEST12345698765432": "iban:5:32",
    "password=6381cf9fbcc929627c or 6381cf9fbcc929627c": "secret:9:27",
}


def test_personal_data_spans_and_masks(spark):
    texts = [*PRIVATE, *ODD_TEXTS, "a@b" + ".c" * 50_000, "1 " * 50_000]
    docs = documents(spark, texts)
    found = [r[0] for r in find_personal_data(docs).orderBy("doc_id").select(listed(F.col("spans"))).collect()]
    assert found == [*PRIVATE.values(), *[""] * len(ODD_TEXTS), "email:0:100003", ""]
    masked = mask_personal_data(docs).orderBy("doc_id").collect()
    assert masked[3].text == "<phone> or +1 2 3" and masked[3].spans == [3]
    assert [r.text for r in masked[6:-2]] == ODD_TEXTS


def test_conversations_come_back_from_the_formatted_text(spark):
    said = ["", "<|end|>", r"<\|turn|> <", "|> é𝒳\n", "ok.", "<|endoftext|>", None, LONG]  # made up to try the escaping
    turns = [(k % 3, k, ("user", "assistant", None, "<|says|>")[k % 4], said[k % 8]) for k in range(30)]
    table = spark.createDataFrame([*turns, turns[0]], "conv_id int, turn int, role string, text string")
    formatted = chat.format_conversations(table, CHAT_TOKENIZER)
    for row in chat.conversation_digests(formatted).collect():
        own = sorted((t for t in [*turns, turns[0]] if t[0] == row.conv_id), key=lambda t: t[1])
        plain = "".join(f"{role or ''}\n{text or ''}\n" for *_, role, text in own)
        learned = "".join(text or "" for *_, role, text in own if role == "assistant")
        assert row.n_turns == len(own) and row.turns_sha256 == sha256(plain.encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())


def test_language_model_counts_and_beats_single_words(spark):
    texts = ODD_TEXTS + [prose(i, 200) for i in range(40)]
    docs = documents(spark, texts).withColumn("learned", F.col("doc_id") % 5 != 0)
    tokens = [[*(t or "").lower().encode().split(), None] for t in texts]
    counts = Counter(w for i, words in enumerate(tokens) if i % 5 for w in words)
    rows = score_corpus(docs).collect()
    for row in rows:
        own = tokens[row.doc_id]
        base = sum(np.log10((counts[w] + 1) / (counts.total() + len(counts) + 1)) for w in own)
        assert (row.n_tokens, row.n_known) == (len(own), sum(counts[w] > 0 for w in own))
        assert row.train_tokens == counts.total() and row.base_score == pytest.approx(base)
    prose_rows = [r for r in rows if r.doc_id >= len(ODD_TEXTS) and not r.learned]
    assert sum(r.score for r in prose_rows) > sum(r.base_score for r in prose_rows)


def test_language_model_scores_documents_without_an_id(spark):
    docs = documents(spark, [prose(i, 50) for i in range(10)])
    docs = docs.withColumn("doc_id", F.when(F.col("doc_id") > 2, F.col("doc_id"))).withColumn("learned", F.col("doc_id") != 5)
    rows = score_corpus(docs).collect()
    assert sorted(r.doc_id or 0 for r in rows) == [0, 0, 0, *range(3, 10)]
    assert all(r.score < 0 and r.learned == (r.doc_id != 5) for r in rows)


def test_documents_without_an_id_of_their_own_reach_the_sequences(spark, tmp_path):
    # made-up documents: null ids, an id with two texts, an id with two copies of one text
    ids = [None, None, 7, 7, 8, 8, 9]
    texts = [prose(i, 40, tuple(f"{c}{i}" for c in "abcdefghij")) for i in range(7)]
    texts[5] = texts[4]
    docs = spark.createDataFrame(list(zip(ids, texts, strict=True)), "doc_id bigint, text string")
    spark.createDataFrame([(9, 0)], "doc_id bigint, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    clean = corpus_pipeline.remove_toxic(spark, docs, str(tmp_path)).checkpoint()
    first = corpus_pipeline.remove_near_duplicates(spark, clean, str(tmp_path)).checkpoint()
    assert sorted(r.text for r in first.collect()) == sorted(set(texts))
    packed = packing.pack_documents(first, WORD_TOKENIZER).collect()
    found = [r.doc_id for r in packed]
    assert len(set(found)) == len(found) == 6 and {7, 8, 9} < set(found)


def test_empty_tables_give_empty_results(spark):
    docs = documents(spark, ["x"]).limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    items = spark.createDataFrame([], "item_id int, text string")
    results = [
        find_leaks(docs, items),
        simhash.near_duplicates(docs),
        classify_quality(docs, labels),
        packing.pack_documents(docs, WORD_TOKENIZER),
        language.identify_languages(docs),
        quality_rules.judge_quality(docs),
        mask_personal_data(docs),
        toxicity.score_toxicity(docs, labels),
        score_corpus(docs.withColumn("learned", F.lit(True))),
        chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"), CHAT_TOKENIZER),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_unlabelled_odd_documents_get_a_row_each(spark):
    docs = documents(spark, ODD_TEXTS)
    labels = spark.createDataFrame([(1, None, None)], "doc_id bigint, quality int, toxic int")
    for result in (
        classify_quality(docs, labels),
        toxicity.score_toxicity(docs, labels),
        language.identify_languages(docs),
        quality_rules.judge_quality(docs),
    ):
        assert result.count() == len(ODD_TEXTS)

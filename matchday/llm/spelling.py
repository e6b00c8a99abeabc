"""Groups the words of a corpus with their spelling variants.

Words are near if one code point inserted, deleted or replaced turns one into
the other. Candidates come from asymmetric chunks. The shorter word of a pair
is cut into two disjoint halves, and one edit leaves one of them whole. The
half that holds the edit is a word one edit away as well, so it is cut into two
again. What stays whole, three quarters of the word, is joined with the pieces
that the longer word has at the places where those chunks can lie after the
edit: where they were, or one further. The candidates are then verified.

Few words share three quarters of their letters at the same places, so the
number of candidates follows the number of variants, not that of frequent
endings and prefixes.
"""

from __future__ import annotations

import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.words import slices

#: Words shorter than this have too many neighbours by chance.
LEAST_LENGTH = 7

#: Chunks of a word: two halves of two quarters each.
_CHUNKS = 4


def text_words(docs: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """`doc_id`, `word` and its occurrences `n` in the document, ASCII letters in lower case.

    Words are maximal runs of letters up to U+00FF (with the two signs among
    them) of at least `least_length` code points. A null or empty text has none.
    """
    runs = re.compile(f"[A-Za-zÀ-ÿ]{{{least_length},}}")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, words, counts = [], [], []
            for row, text in enumerate(batch.column("text")):
                found = Counter(runs.findall(text.as_py() or ""))
                rows += [row] * len(found)
                words += found.keys()
                counts += found.values()
            ids = batch.column("doc_id").take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(words, pa.string()), pa.array(counts, pa.int64())], names=["doc_id", "word", "n"]
            )

    doc_type = dict(docs.dtypes)["doc_id"]
    found = docs.select("doc_id", "text").mapInArrow(count, f"doc_id {doc_type}, word string, n bigint")
    return found.withColumn("word", F.translate("word", string.ascii_uppercase, string.ascii_lowercase))


def _remainders(moved: int) -> Column:
    """Hashes of what is left of a word when one of its chunks is taken out.

    With `moved` 1 the word is the longer one of a pair, so the chunk is one
    code point longer and what follows it lies one further.
    """
    word = F.col("word")
    length = F.length(word) - moved
    left = []
    for chunk in range(_CHUNKS):
        start, end = ((length * k / _CHUNKS).cast("int") for k in (chunk, chunk + 1))
        before = F.substring(word, F.lit(1), start)
        after = F.substring(word, end + (1 + moved), F.length(word))
        left.append(F.xxhash64(length, F.lit(chunk), before, after))
    return F.array(*left)


def near_words(vocabulary: DataFrame, least_length: int = LEAST_LENGTH) -> DataFrame:
    """Each pair of near words once, as `word` and `near` with their counts `n` and `near_n`.

    `vocabulary` has each word once, with its count `n`.
    """
    own = vocabulary.select("word", "n", F.explode(_remainders(0)).alias("left"))
    longer = vocabulary.filter(F.length("word") > least_length)
    others = own.withColumn("moved", F.lit(0)).unionByName(
        longer.select("word", "n", F.explode(_remainders(1)).alias("left"), F.lit(1).alias("moved"))
    )
    others = others.select("left", "moved", F.col("word").alias("near"), F.col("n").alias("near_n"))
    once = (F.col("moved") == 1) | (F.col("word") < F.col("near"))
    pairs = own.join(others, "left").filter(once & (F.levenshtein("word", "near", 1) == 1))
    return pairs.select("word", "n", "near", "near_n").distinct()


def spelling_variants(
    words: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = 2, least_ratio: int = 10
) -> DataFrame:
    """`word`, `form`, `root`, `n`, `n_near` and `form_n` of every word.

    `words` has rows of `word` and `n`, its occurrences somewhere; other columns
    play no part. Words of fewer than `least_length` code points or
    `least_count` occurrences in all are left out, null words too. A word's
    `form` is its near word with the most occurrences (of equals the first in
    code-point order), if those are at least `least_ratio` times its own. `root`
    is where following the forms ends. Without words the result is empty.
    """
    if least_ratio < 2:
        raise ValueError("least_ratio must be 2 or more, so that forms lead to an end")
    total = words.filter(F.length("word") >= least_length).groupBy("word").agg(F.sum("n").alias("n"))
    # checkpoint: the texts are read once, for the pairs and for the result
    vocabulary = total.filter(F.col("n") >= least_count).checkpoint()
    pairs = near_words(vocabulary, least_length)
    both = pairs.unionByName(
        pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    )
    best = F.min(F.struct(-F.col("near_n"), F.col("near")))["near"]
    chosen = both.groupBy("word").agg(
        F.count("*").alias("n_near"), best.alias("form"), F.max("near_n").alias("form_n"), F.max("n").alias("own")
    )
    frequent = F.col("form_n") >= F.col("own") * least_ratio
    found = chosen.select("word", "n_near", *(F.when(frequent, F.col(c)).alias(c) for c in ("form", "form_n"))).checkpoint()
    roots = _ends(found.filter("form IS NOT NULL").select("word", "form"), _longest_path(vocabulary, least_ratio))
    return (
        vocabulary.join(found, "word", "left")
        .join(roots, "word", "left")
        .select(
            "word",
            "form",
            F.coalesce("root", "word").alias("root"),
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            "form_n",
        )
    )


def _longest_path(vocabulary: DataFrame, least_ratio: int) -> int:
    """Forms that can follow each other at most, since each is `least_ratio` times as frequent as the one before."""
    most, steps = vocabulary.agg(F.max("n")).first()[0] or 0, 0
    while most >= least_ratio:
        most, steps = most // least_ratio, steps + 1
    return steps


def _ends(forms: DataFrame, longest: int) -> DataFrame:
    """`word` and `root`, the end of its forms; each round doubles the steps taken."""
    roots, steps = forms.select("word", F.col("form").alias("root")), 1
    while steps < longest:
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(following, "root", "left")
        roots, steps = joined.select("word", F.coalesce("next", "root").alias("root")).checkpoint(), 2 * steps
    return roots

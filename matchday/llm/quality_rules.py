"""Quality rules whose thresholds adapt to each language and source.

The form of every text is measured; a mergeable quantile sketch (KLL) of each
measure per language and source gives the range that is usual there, and a
document stays if all its measures lie within it. Sources with few documents
are taken together per language; if these are still few, the thresholds are
those of the language or of the whole corpus, from merged sketches, not from
another pass.

Debris that fills much of a source would pass for usual there. A threshold
therefore lies no further above the lower quartile, which debris reaches last,
than is the median among the sources of the language, or of the corpus if the
language has few. A corpus of a single source has nothing to be compared with.

Null languages and sources are groups of their own. Texts that are null, empty
or very short fail the basic rule; repeated rows are judged alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.llm.statistics import with_text_counts

#: Fewer words than this fail the basic rule.
LEAST_WORDS = 20

#: More than this share of words in repeated runs fails the basic rule.
MOST_REPEATED = 0.30

#: Documents that a group needs for thresholds of its own.
LEAST_GROUP = 200

#: A threshold lies this many spreads (median to upper quartile) above the upper quartile.
REACH = 6.0

#: Sources that a language needs for comparing them among themselves; one of three can't move the median.
LEAST_PEERS = 3

#: Measures that rise with debris: the counts that they divide, and the least spread that is taken for usual.
MEASURES = {
    "symbol_share": ("n_symbols", "word_chars", 0.005),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.06),
    "repeat_share": ("n_repeat_words", "n_words", 0.1),
    "echo_share": ("n_echoes", "n_words", 0.01),
    "upper_share": ("n_upper", "word_chars", 0.03),
    "mark_share": ("n_marks", "n_words", 0.01),
    "word_length": ("word_chars", "n_words", 0.5),
}


def _range(sketch: str, spread: float, reach: float) -> Column:
    """Lower quartile of a sketch and how far above it the threshold lies; nulls if there were no documents."""
    found = F.kll_sketch_get_quantile_double(F.col(sketch), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    low, middle, high = (F.when(F.col("n") > 0, found)[k] for k in range(3))
    return F.struct(low.alias("low"), (high - low + reach * F.greatest(high - middle, F.lit(spread))).alias("rise"))


def usual_limits(measured: DataFrame, least_group: int = LEAST_GROUP, reach: float = REACH) -> DataFrame:
    """The highest usual value of each measure per language and source (one row for each)."""
    rows = measured.filter("n_words > 0")
    groups = rows.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(F.col(m)).alias(m) for m in MEASURES)
    )
    # checkpoint: a sketch keeps a random half of what overflows, so it is built once
    groups = groups.checkpoint()
    merged = [F.sum("n").alias("n"), *(F.kll_merge_agg_double(F.col(m)).alias(m) for m in MEASURES)]
    enough = F.col("n") >= least_group

    def ranges(sketches: DataFrame, name: str) -> DataFrame:
        found = F.struct(*(_range(m, spread, reach).alias(m) for m, (*_, spread) in MEASURES.items()))
        return sketches.withColumn(name, found)

    # a large source is a pool of its own, the small ones of a language are one together
    pool = [F.col("lang"), enough.alias("large"), F.when(enough, F.col("source")).alias("pool")]
    pools = ranges(groups.groupBy(*pool).agg(*merged), "own")
    rises = F.struct(*(F.percentile_approx(F.when(enough, F.col(f"own.{m}.rise")), 0.5).alias(m) for m in MEASURES))
    summary = [*merged, F.count_if(enough).alias("peers"), rises.alias("rises")]
    languages = ranges(pools.groupBy("lang").agg(*summary), "by_language")
    corpus = ranges(pools.agg(*summary), "overall").select("overall", "rises").first()

    def number(value: float | None) -> Column:
        return F.lit(value).cast("double")

    def limit(m: str) -> Column:
        overall = F.struct(number(corpus.overall[m].low).alias("low"), number(corpus.overall[m].rise).alias("rise"))
        chosen = F.when(F.col("p.n") >= least_group, F.col(f"own.{m}"))
        chosen = chosen.when(F.col("l.n") >= least_group, F.col(f"by_language.{m}")).otherwise(overall)
        usual = F.when(F.col("l.peers") >= LEAST_PEERS, F.col(f"l.rises.{m}")).otherwise(number(corpus.rises[m]))
        return (chosen["low"] + F.least(chosen["rise"], usual)).alias(m)

    same_language = F.col("p.lang").eqNullSafe(F.col("l.lang"))
    limits = pools.alias("p").join(languages.alias("l"), same_language).select(
        F.col("p.lang").alias("pool_lang"), "large", "pool", F.struct(*map(limit, MEASURES)).alias("limits")
    )
    own_pool = (
        F.col("lang").eqNullSafe(F.col("pool_lang"))
        & (enough == F.col("large"))
        & F.when(enough, F.col("source")).eqNullSafe(F.col("pool"))
    )
    return groups.select("lang", "source", "n").join(limits, own_pool).select("lang", "source", "limits")


def judge_quality(docs: DataFrame, least_group: int = LEAST_GROUP, reach: float = REACH) -> DataFrame:
    """One row per document: its counts, base_failed, kept and the measures over their limit (`reasons`)."""
    counted = with_text_counts(docs, ("doc_id", "lang", "source"))
    # checkpoint: texts are read once; limits and verdicts both start from the narrow counts
    measured = counted.select("*", *(F.try_divide(F.col(part), F.col(whole)).alias(m) for m, (part, whole, _) in MEASURES.items())).checkpoint()
    limits = usual_limits(measured, least_group, reach).select(
        F.col("lang").alias("group_lang"), F.col("source").alias("group_source"), "limits"
    )
    over = F.filter(
        F.array(*(F.when(F.col(m) > F.col(f"limits.{m}"), F.lit(m)) for m in MEASURES)), lambda x: x.isNotNull()
    )
    base_failed = (F.col("n_words") < LEAST_WORDS) | (
        100 * F.col("n_repeat_words") > round(100 * MOST_REPEATED) * F.col("n_words")
    )
    return (
        measured.join(
            limits,
            F.col("lang").eqNullSafe(F.col("group_lang")) & F.col("source").eqNullSafe(F.col("group_source")),
            "left",
        )
        .withColumn("reasons", over)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & (F.size("reasons") == 0))
        .drop("group_lang", "group_source", "limits")
    )

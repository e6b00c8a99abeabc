"""Data-quality checks: fetch validation, result-version dedup and warehouse key constraints."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchday.functions import columns as C

# ------------------------------------------------------------------ fetches
def _failed() -> Column:
    """Whether a listed fetch brought errors instead of fixtures."""
    return (F.coalesce(F.size("errors"), F.lit(0)) > 0) | F.coalesce(F.col("http_status") != 200, F.lit(True))


def fetch_validation(feed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Status of every fetch in the feed or the manifest, first matching rule wins:
    orphan (not in the manifest), failed (errors or a non-200 status), truncated
    (paging cut short or fewer distinct fixtures than declared), duplicated
    (repeated rows), else ok."""
    per_fetch = feed.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(F.col("fixture.id")).alias("distinct_fixtures")
    )
    log = fetch_log.select(
        "fetch_id",
        F.lit(True).alias("listed"),
        F.col("results").alias("declared"),
        "errors",
        "http_status",
        "paging",
    )
    both = log.join(per_fetch, "fetch_id", "full")
    rows = F.coalesce(F.col("rows"), F.lit(0)).cast("long")
    distinct = F.coalesce(F.col("distinct_fixtures"), F.lit(0)).cast("long")
    truncated = F.coalesce(F.col("paging.current") < F.col("paging.total"), F.lit(False)) | F.coalesce(
        distinct < F.col("declared"), F.lit(False)
    )
    status = (
        F.when(F.col("listed").isNull(), "orphan")
        .when(_failed(), "failed")
        .when(truncated, "truncated")
        .when(rows > distinct, "duplicated")
        .otherwise("ok")
    )
    return both.select(
        "fetch_id", status.alias("status"), "declared", rows.alias("rows"), distinct.alias("distinct_fixtures")
    )


def usable_feed(feed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Feed rows of every fetch that `fetch_validation` does not call failed; the manifest alone tells."""
    return feed.join(fetch_log.filter(_failed()).select("fetch_id"), "fetch_id", "left_anti")


# ------------------------------------------------------------------ result versions
def _result_versions(feed: DataFrame) -> DataFrame:
    reg = C.is_regular_round(F.col("league.round")) & F.col("goals.home").isNotNull()
    return feed.filter(reg).select(
        F.col("fixture.id").alias("fixture_id"),
        F.struct(
            F.col("fetched_at"),
            F.col("fetch_id"),
            F.col("goals.home").alias("goals_home"),
            F.col("goals.away").alias("goals_away"),
            F.coalesce(F.col("score.halftime.home"), F.lit(0)).alias("score_halftime_home"),
            F.coalesce(F.col("score.halftime.away"), F.lit(0)).alias("score_halftime_away"),
        ).alias("v"),
    )


def _pick(feed: DataFrame, agg) -> DataFrame:
    picked = _result_versions(feed).groupBy("fixture_id").agg(agg(F.col("v")).alias("v"))
    return picked.select(
        "fixture_id",
        "v.fetch_id",
        "v.fetched_at",
        "v.goals_home",
        "v.goals_away",
        "v.score_halftime_home",
        "v.score_halftime_away",
    )


def dedup_keep_first(feed: DataFrame) -> DataFrame:
    """Each fixture's earliest result version in load order (fetched_at, fetch_id); corrections never win."""
    return _pick(feed, F.min)


def dedup_keep_last(feed: DataFrame) -> DataFrame:
    """Each fixture's latest result version with goals in load order, so corrections win."""
    return _pick(feed, F.max)


# ------------------------------------------------------------------ warehouse constraints
WAREHOUSE_KEYS = {
    "dim_team": ["team_id"],
    "dim_league_season": ["league_id", "season"],
    "dim_fixtures": ["fixture_id"],
    "dim_standings_type": ["standings_type_id"],
    "fact_results": ["fixture_id"],
    "fact_standings": ["league_id", "season", "standings_type_id", "round", "team_id"],
}

# (child table, child columns, parent table, parent columns)
WAREHOUSE_REFERENCES = [
    ("fact_results", ["team_home_id"], "dim_team", ["team_id"]),
    ("fact_results", ["team_away_id"], "dim_team", ["team_id"]),
    ("fact_results", ["league_id", "season"], "dim_league_season", ["league_id", "season"]),
    ("fact_results", ["fixture_id"], "dim_fixtures", ["fixture_id"]),
    ("fact_standings", ["team_id"], "dim_team", ["team_id"]),
    ("fact_standings", ["league_id", "season"], "dim_league_season", ["league_id", "season"]),
    ("fact_standings", ["standings_type_id"], "dim_standings_type", ["standings_type_id"]),
]


def _key_text(cols: list[str]) -> Column:
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in cols])


def constraint_violations(
    tables: dict[str, DataFrame],
    keys: dict[str, list[str]] | None = None,
    references: list[tuple[str, list[str], str, list[str]]] | None = None,
) -> DataFrame:
    """Duplicate keys, null keys and orphan references; a reference with any null part passes."""
    keys = WAREHOUSE_KEYS if keys is None else keys
    references = WAREHOUSE_REFERENCES if references is None else references
    parts = []
    for table, cols in keys.items():
        if table not in tables:
            continue
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        found = tables[table].groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(any_null | (F.col("rows") > 1))
        parts.append(
            found.select(
                F.lit(table).alias("table_name"),
                F.lit(f"pk_{table}").alias("constraint_name"),
                F.when(any_null, "null_key").otherwise("duplicate").alias("kind"),
                _key_text(cols).alias("key_value"),
                "rows",
            )
        )
    for child, ccols, parent, pcols in references:
        if child not in tables or parent not in tables:
            continue
        c = tables[child]
        all_set = reduce(lambda a, b: a & b, [F.col(x).isNotNull() for x in ccols])
        parent_keys = tables[parent].select(*[F.col(p).alias(q) for p, q in zip(pcols, ccols)]).distinct()
        # counted before the join, as many rows refer to few keys; an anti join would be moved before the count
        referred = c.filter(all_set).groupBy(*ccols).agg(F.count(F.lit(1)).alias("rows"))
        orphans = referred.join(parent_keys.withColumn("found", F.lit(True)), ccols, "left").filter("found IS NULL")
        parts.append(
            orphans.groupBy(_key_text(ccols).alias("key_value"))
            .agg(F.sum("rows").alias("rows"))
            .select(
                F.lit(child).alias("table_name"),
                F.lit(f"fk_{child}_{'_'.join(ccols)}").alias("constraint_name"),
                F.lit("orphan").alias("kind"),
                "key_value",
                "rows",
            )
        )
    return reduce(DataFrame.unionByName, parts)

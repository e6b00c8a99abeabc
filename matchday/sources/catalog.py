"""League catalog payloads: country search and per-league season lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space of any script at the start or the end.
_OUTER_SPACE = r"(?U)^\s+|\s+$"


def _latest_per_league(directory: DataFrame) -> DataFrame:
    """Copies of a league collapse to its payload with the latest fetched_at."""
    latest = F.max(F.struct("fetched_at", "league", "country", "seasons")).alias("v")
    return directory.groupBy(F.col("league.id").alias("league_id")).agg(latest).select("league_id", "v.*")


def league_types(directory: DataFrame) -> DataFrame:
    """Whether each league of the catalog is a `League` or a `Cup`."""
    return _latest_per_league(directory).select("league_id", F.col("league.type").alias("league_type"))


def _fold(name: Column) -> Column:
    """A name without white space around it and regardless of case.

    Upper case, as some letters are the same in that only ('ß' and 'SS').
    """
    return F.upper(F.regexp_replace(name, _OUTER_SPACE, ""))


def league_catalog(directory: DataFrame, country: str) -> DataFrame:
    """Leagues whose country name equals ``country`` ignoring case and outer white space.

    Only the catalog's country name is compared; the text the catalog was
    originally searched with plays no part.
    """
    hits = directory.filter(_fold(F.col("country.name")) == _fold(F.lit(country)))
    return _latest_per_league(hits).select(
        "league_id",
        F.col("league.name").alias("league_name"),
        F.col("league.type").alias("league_type"),
        F.col("country.name").alias("country_name"),
    )


def league_season_details(directory: DataFrame, league_id: int | None = None) -> DataFrame:
    """One row per league and season year of its latest catalog payload, with typed dates."""
    if league_id is not None:
        directory = directory.filter(F.col("league.id") == F.lit(league_id))
    latest = _latest_per_league(directory)
    seasons = latest.select("league_id", F.inline("seasons"))

    def day(c: str) -> Column:
        return F.when(F.col(c).rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(F.col(c), "yyyy-MM-dd"))

    typed = seasons.select(
        "league_id",
        F.col("year").alias("season"),
        day("start").alias("start_date"),
        day("end").alias("end_date"),
        F.col("current").alias("is_current"),
    )
    one = typed.groupBy("league_id", "season").agg(F.max(F.struct("start_date", "end_date", "is_current")).alias("v"))
    return one.select("league_id", "season", "v.*")


def league_catalog_all(directory: DataFrame) -> DataFrame:
    """The catalog searched with every country name it holds: each league under its latest country."""
    latest = _latest_per_league(directory)
    return latest.select(
        "league_id",
        F.col("league.name").alias("league_name"),
        F.col("league.type").alias("league_type"),
        F.col("country.name").alias("country_name"),
    )

"""Landed fixture payload files (JSON envelopes) and their flat CSV form.

A payload file holds envelopes ``{get, parameters, errors, results, paging,
response[]}``, one fetch a line. Their league, season and fetch id stand in the
envelope or in the names of the folders above the file, as in ``league=<id>/
season=<year>/fetch_id=<id>/``; a selection of league-seasons then skips whole
folders before any file is opened. Both forms may be compressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from matchday.schemas import FETCH_LOG, FIXTURE_FEED, PAYLOAD_FLAT
from matchday.sources.sinks import EMPTY_MARK, restore_empty

RESPONSE_ELEMENT = StructType([f for f in FIXTURE_FEED.fields if f.name not in ("fetch_id", "fetched_at")])

ENVELOPE = StructType(
    [
        StructField("get", StringType()),
        StructField("parameters", FETCH_LOG["parameters"].dataType),
        StructField("errors", ArrayType(StringType())),
        StructField("results", IntegerType()),
        StructField("paging", FETCH_LOG["paging"].dataType),
        StructField("response", ArrayType(RESPONSE_ELEMENT)),
        StructField("league", IntegerType()),
        StructField("season", IntegerType()),
        StructField("fetch_id", LongType()),
    ]
)

# Flat name -> dotted feed path of the 18 kept payload fields.
FLAT_FIELDS = {
    "fixture_id": "fixture.id",
    "fixture_date": "fixture.date",
    "fixture_timestamp": "fixture.timestamp",
    "league_id": "league.id",
    "league_name": "league.name",
    "league_country": "league.country",
    "league_season": "league.season",
    "league_round": "league.round",
    "teams_home_id": "teams.home.id",
    "teams_home_name": "teams.home.name",
    "teams_home_winner": "teams.home.winner",
    "teams_away_id": "teams.away.id",
    "teams_away_name": "teams.away.name",
    "teams_away_winner": "teams.away.winner",
    "goals_home": "goals.home",
    "goals_away": "goals.away",
    "score_halftime_home": "score.halftime.home",
    "score_halftime_away": "score.halftime.away",
}


def _kept(fields: StructType, above: str = "") -> StructType:
    """The fields, nested ones included, that the flat table keeps."""
    kept = []
    for f in fields:
        path = f"{above}{f.name}"
        if isinstance(f.dataType, StructType):
            kept.append(StructField(f.name, _kept(f.dataType, f"{path}.")))
        elif path in FLAT_FIELDS.values():
            kept.append(f)
    return StructType([f for f in kept if f.dataType != StructType([])])


# What is read of an envelope. Other fields are skipped by the parser, which costs far less than turning them into values.
READ_ENVELOPE = StructType(
    [StructField("response", ArrayType(_kept(RESPONSE_ELEMENT))), *(ENVELOPE[c] for c in ("league", "season", "fetch_id"))]
)


def read_fixture_payloads(
    spark: SparkSession, landing: str, league_seasons: list[tuple[int, int]] | None = None
) -> DataFrame:
    """Flatten the response lists of every payload file under ``landing`` into one typed table.

    Repeated elements are kept; the 20 unused fields are never materialized.
    """
    env = spark.read.schema(READ_ENVELOPE).json(landing)
    if league_seasons is not None:
        wanted = F.lit(False)
        for league, season in league_seasons:
            wanted = wanted | ((F.col("league") == league) & (F.col("season") == season))
        env = env.filter(wanted)
    elements = env.select("fetch_id", F.explode("response").alias("r"))
    return elements.select(
        *[F.col(f"r.{path}").alias(flat) for flat, path in FLAT_FIELDS.items()], "fetch_id"
    )


def write_flat_csv(flat: DataFrame, path: str) -> None:
    """Land flat payload rows as gzipped UTF-8 CSV with a header of the dotted feed names."""
    dotted = flat.select(
        *[F.col(flat_name).alias(FLAT_FIELDS.get(flat_name, flat_name)) for flat_name in PAYLOAD_FLAT.fieldNames()]
    )
    (
        dotted.write.mode("overwrite")
        .option("compression", "gzip")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_flat_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed flat CSV back with the declared schema; dotted header names map to flat names."""
    dotted_schema = StructType(
        [StructField(FLAT_FIELDS.get(f.name, f.name), f.dataType) for f in PAYLOAD_FLAT.fields]
    )
    df = (
        spark.read.schema(dotted_schema)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", EMPTY_MARK)
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return restore_empty(df).select(*[F.col(f"`{FLAT_FIELDS.get(n, n)}`").alias(n) for n in PAYLOAD_FLAT.fieldNames()])

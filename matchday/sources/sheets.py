"""Typed loading of the headered CSV reference sheets (leagues, seasons, teams, market values).

A sheet arrives as text lines. Each line is parsed by Spark's CSV parser
(``from_csv``) against the declared fields of its kind, then cast with
``try_cast`` so a bad value marks the line instead of failing the job. A line
is bad when its field count differs from the header's, a quote is left open,
a value does not cast or a text is too long. ``failfast`` loads nothing from a
file with a bad line; ``quarantine`` loads its good lines and reports the rest.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchday.functions import columns as C

MODES = ("failfast", "quarantine")

# Declared fields per sheet kind, in header order: (csv header name, output column, type, max length).
SHEET_KINDS: dict[str, list[tuple[str, str, str, int | None]]] = {
    "leagues": [
        ("league_id", "league_id", "int", None),
        ("league_level", "league_level", "int", None),
        ("league_name", "league_name", "string", 100),
        ("league_country", "league_country", "string", 100),
    ],
    "seasons": [
        ("season_id", "season", "int", None),
        ("league_id", "league_id", "int", None),
        ("start_date", "start_date", "date", None),
        ("end_date", "end_date", "date", None),
        ("rounds", "rounds", "int", None),
    ],
    "teams": [
        ("team", "team_name", "string", 50),
        ("id", "team_id", "int", None),
    ],
    "team_market_value": [
        ("team", "team_id", "int", None),
        ("season", "season", "int", None),
        ("squad", "squad", "int", None),
        ("age", "age", "decimal(3,1)", None),
        ("foreigners", "foreigners", "int", None),
        ("market_value", "market_value", "bigint", None),
        ("total_market_value", "total_market_value", "bigint", None),
    ],
}

_CSV_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_malformed", "escape": '"'}


@dataclass
class SheetLoad:
    """Result of loading sheets: one report row per file and one typed table per kind."""

    report: DataFrame
    tables: dict[str, DataFrame]


def read_sheet_files(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV files under ``path`` as (file_name, line_no, line) text lines.

    Line numbers are exact: rows are ordered by their split's byte offset and
    their read order within it, and numbered per file.
    """
    text = spark.read.text(path).select(
        sheet_name(F.col("_metadata.file_path")).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("read_order"),
        F.col("value").alias("line"),
    )
    order = Window.partitionBy("file_name").orderBy("block_start", "read_order")
    return text.select("file_name", F.row_number().over(order).cast("int").alias("line_no"), "line")


def sheet_name(file_path: Column) -> Column:
    """A sheet's name: its file name, or for a sheet written by Spark as a folder of
    part files, the folder's name (without a ``key=`` prefix of a partition folder)."""
    parts = F.split(file_path, "/")
    base = F.element_at(parts, -1)
    folder = F.regexp_replace(F.element_at(parts, -2), "^[^=/]+=", "")
    return F.when(base.startswith("part-"), F.url_decode(folder)).otherwise(base)


def sheet_kind(file_name: Column) -> Column:
    """The sheet kind: the file name part before its four-digit batch number."""
    return F.regexp_extract(file_name, r"^(.*?)_?\d{4}(\.[^.]*)?$", 1)


def _clean_lines(lines: DataFrame) -> DataFrame:
    """One copy per (file, line); byte-order mark and line-end carriage return removed."""
    text = F.regexp_replace(F.regexp_replace(F.col("line"), "^\ufeff", ""), "\r+$", "")
    return (
        lines.dropDuplicates(["file_name", "line_no"])
        .select("file_name", "line_no", text.alias("line"))
        .withColumn("kind", sheet_kind(F.col("file_name")))
    )


def _cast(text: Column, type_name: str) -> Column:
    if type_name == "date":
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    if type_name == "string":
        return text
    return text.try_cast(type_name)


def _parse_kind(data: DataFrame, kind: str) -> DataFrame:
    """Parse and type one kind's data lines; adds ``bad`` and the typed output columns."""
    fields = SHEET_KINDS[kind]
    raw_names = [f"f{i}" for i in range(len(fields))]
    schema = ", ".join(f"{n} string" for n in raw_names) + ", _malformed string"
    parsed = data.withColumn("p", F.from_csv(F.col("line"), schema, _CSV_OPTIONS))
    problems = [
        F.col("p._malformed").isNotNull(),
        # An odd number of quote characters means a quoted field is never closed.
        (F.length(F.col("line")) - F.length(F.regexp_replace(F.col("line"), '"', ""))) % 2 == 1,
    ]
    typed = []
    for raw, (_, out, type_name, max_len) in zip(raw_names, fields):
        text = F.col(f"p.{raw}")
        value = _cast(text, type_name)
        problems.append(text.isNotNull() & (text != "") & value.isNull())
        if max_len is not None:
            problems.append(F.length(text) > max_len)
        typed.append(F.when(text != "", value).alias(out))
    bad = F.lit(False)
    for p in problems:
        bad = bad | F.coalesce(p, F.lit(False))
    return parsed.select("file_name", "line_no", "kind", bad.alias("bad"), *typed)


def load_sheets(lines: DataFrame, mode: str = "failfast") -> SheetLoad:
    """Load every sheet file in ``lines`` (file_name, line_no, line) into typed tables."""
    if mode not in MODES:
        raise ValueError(f"mode must be 'failfast' or 'quarantine', not {mode!r}")
    clean = _clean_lines(lines)
    data = clean.filter((F.col("line_no") > 1) & (F.col("line") != ""))
    parsed = {kind: _parse_kind(data.filter(F.col("kind") == kind), kind) for kind in SHEET_KINDS}
    flags = None
    for df in parsed.values():
        part = df.select("file_name", "line_no", "kind", "bad")
        flags = part if flags is None else flags.unionByName(part)
    # headers count for nothing, but give a file without data lines its row
    headers = clean.filter((F.col("line_no") == 1) & F.col("kind").isin(*SHEET_KINDS))
    flags = flags.unionByName(headers.select("file_name", "line_no", "kind", F.lit(None).cast("boolean").alias("bad")))
    per_file = flags.groupBy("file_name", "kind").agg(
        F.count("bad").cast("int").alias("data_lines"),
        F.count_if("bad").cast("int").alias("bad_lines"),
        F.min(F.when(F.col("bad"), F.col("line_no"))).alias("first_bad_line"),
    )
    loaded = F.col("data_lines") - F.col("bad_lines")
    if mode == "failfast":
        loaded = F.when(F.col("bad_lines") > 0, F.lit(0)).otherwise(F.col("data_lines"))
    report = per_file.withColumn("loaded_lines", loaded.cast("int"))
    tables = {}
    for kind, df in parsed.items():
        good = df.filter(~F.col("bad"))
        if mode == "failfast":
            bad_files = df.filter(F.col("bad")).select("file_name").distinct()
            good = good.join(bad_files, "file_name", "left_anti")
        tables[kind] = good.drop("bad", "kind")
    return SheetLoad(report=report, tables=tables)


def typed_csv_load_report(load: SheetLoad) -> DataFrame:
    return load.report.select("file_name", "kind", "data_lines", "bad_lines", "first_bad_line", "loaded_lines")


def market_values(load: SheetLoad) -> DataFrame:
    """Squad size, mean age, foreigners and values per team-season, the team column mapped to team_id."""
    return load.tables["team_market_value"].select(
        "team_id", "season", "squad", "age", "foreigners", "market_value", "total_market_value"
    )


def market_value_vs_table(table: DataFrame, load: SheetLoad) -> DataFrame:
    """Each row of the league tables beside the team's squad value and how that ranks in its league-season.

    Of several lines for a team and season the last counts, even if its value is
    empty. Equal values share a rank; `rank_gain` is positive for a team placed
    above its value. Teams without a value keep their row, with nulls.
    """
    values = _last_per_key(load.tables["team_market_value"], ["team_id", "season"]).select(
        "team_id", "season", F.col("total_market_value").alias("squad_value")
    )
    by_value = Window.partitionBy("league_id", "season").orderBy(F.col("squad_value").desc_nulls_last())
    rank = F.when(F.col("squad_value").isNotNull(), F.rank().over(by_value))
    ranked = table.join(values, ["team_id", "season"], "left").withColumn("value_rank", rank)
    return ranked.select(
        "league_id",
        "season",
        "team_id",
        "team_position",
        "d",
        "pts",
        "squad_value",
        "value_rank",
        (F.col("value_rank") - F.col("team_position")).alias("rank_gain"),
        F.when(F.col("pts") != 0, F.col("squad_value") / F.col("pts")).alias("value_per_point"),
    )


def season_label(load: SheetLoad) -> DataFrame:
    """'YYYY/YYYY' label of each (league_id, season) of the seasons sheet."""
    seasons = _last_per_key(load.tables["seasons"], ["league_id", "season"])
    return seasons.select("league_id", "season", C.season_info("start_date", "end_date").alias("season_info"))


def _last_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The last line per key by (file_name, line_no); keys must be non-null."""
    cols = [c for c in df.columns if c not in keys and c not in ("file_name", "line_no")]
    last = F.max(F.struct("file_name", "line_no", *cols)).alias("v")
    nonnull = df
    for k in keys:
        nonnull = nonnull.filter(F.col(k).isNotNull())
    return nonnull.groupBy(*keys).agg(last).select(*keys, *[F.col(f"v.{c}").alias(c) for c in cols])


def dim_league_season(load: SheetLoad) -> DataFrame:
    """Season dates, label and rounds with the league's level, name and country (null when unknown)."""
    seasons = _last_per_key(load.tables["seasons"], ["league_id", "season"])
    leagues = _last_per_key(load.tables["leagues"], ["league_id"])
    return seasons.join(leagues, "league_id", "left").select(
        "league_id",
        "season",
        "league_level",
        "league_name",
        "league_country",
        "start_date",
        "end_date",
        C.season_info("start_date", "end_date").alias("season_info"),
        "rounds",
    )


def dim_team(team_directory: DataFrame, load: SheetLoad) -> DataFrame:
    """One name per team id: the played name when the team played, else its last sheet name."""
    sheet = _last_per_key(load.tables["teams"], ["team_id"]).select(
        "team_id", C.clean_name("team_name").alias("sheet_name")
    )
    played = team_directory.select("team_id", F.col("team_name").alias("played_name"))
    both = played.join(sheet, "team_id", "full")
    return both.select("team_id", F.coalesce("played_name", "sheet_name").alias("team_name"))

"""Stored tables of the loads, as Parquet folders under a root path.

Nothing stored is ever overwritten. A load writes its rows to new folders, and
in the end adds lines to the small table ``parts`` that name the folders of each
table it changed. Readers follow the newest lines, so a load that breaks off
changes nothing, and ``transaction`` makes all writes of a load appear at once.
Tables are cut into seasons: a load reads and writes only the seasons it
touches.

Tables that were written as plain Parquet folders are read as they are.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchday import schemas as S
from matchday.functions import columns as C
from matchday.operators import warehouse as WH

# Declared schema of every stored table, and the column that holds its season. Rows of tables without
# such a column bring their season as `part`, or belong to one part.
TABLES: dict[str, tuple[StructType, str | None]] = {
    "fixtures": (S.FIXTURES, "league_season"),
    "results": (S.RESULTS, None),
    "standings": (S.STANDINGS, "season"),
    "standings_home": (S.STANDINGS, "season"),
    "standings_away": (S.STANDINGS, "season"),
    "streaks": (S.STREAKS, None),
    "dim_fixtures": (S.DIM_FIXTURES, None),
    "dim_team": (S.DIM_TEAM, None),
    "dim_league_season": (S.DIM_LEAGUE_SEASON, "season"),
    "dim_standings_type": (S.DIM_STANDINGS_TYPE, None),
    "fact_results": (S.FACT_RESULTS, "season"),
    "fact_standings": (S.FACT_STANDINGS, "season"),
    "current_standings": (S.CURRENT_STANDINGS, None),
    "market_value": (S.MARKET_VALUE, None),
    "newest_reports": (S.FIXTURE_FEED, None),
    "applied_fetches": (S.APPLIED_FETCHES, "season"),
}

# Ids are hashes of other columns of their row. They hardly compress, so `write` takes them only when the
# rows have been dealt to their files.
IDS = {"fact_results": WH.RESULTS_KEY, "fact_standings": WH.STANDINGS_KEY}

_PARTS = "load bigint, table_name string, part string, folder string"

# The part of a table that isn't cut into seasons.
_WHOLE = "all"

# The folders of each part of a table.
Parts = dict[str, tuple[str, ...]]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``), registered with the context."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job's checkpoints")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def stored_once(df: DataFrame) -> DataFrame:
    """The rows, computed now and kept as Parquet in the session's checkpoint folder, without their lineage.

    `DataFrame.checkpoint` writes rows as they lie in memory, uncompressed, which
    takes many times the space and is always read back in full.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/kept-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_if_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame | None:
    """The Parquet folder, or nothing if there is none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class TableStore:
    """Read, replace and merge the stored tables under ``root``; one load at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._pending: dict[str, Parts] | None = None

    def schema(self, table: str) -> StructType:
        return TABLES[table][0]

    # ---------------------------------------------------------------- parts
    def _listed(self) -> tuple[int, dict[str, Parts]]:
        """Number of the newest load, and the parts of each table."""
        lines = read_if_written(self.spark, f"{self.root}/parts", _PARTS)
        if lines is None:
            return 0, {}
        newest = lines.groupBy("table_name").agg(F.max("load").alias("load"))
        rows = lines.join(newest, ["table_name", "load"]).orderBy("part", "folder").collect()  # a few for each table
        tables: dict[str, Parts] = {r.table_name: {} for r in rows}
        for r in rows:
            if r.folder is not None:
                tables[r.table_name][r.part] = (*tables[r.table_name].get(r.part, ()), r.folder)
        return max(r.load for r in rows), tables

    def _folders(self) -> dict[str, Parts]:
        """The parts of each table; inside a transaction, as its writes will leave them."""
        return self._listed()[1] if self._pending is None else self._pending

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """All writes inside take effect together at the end, or not at all.

        Different tables may be written at the same time, from threads.
        """
        if self._pending is not None:
            yield
            return
        base, before = self._listed()
        self._pending = dict(before)
        try:
            yield
            changed = {table: parts for table, parts in self._pending.items() if parts is not before.get(table)}
            lines = [
                (base + 1, table, part, folder)
                for table, parts in changed.items()
                for part, folders in (parts or {None: (None,)}).items()
                for folder in folders
            ]
            if self._listed()[0] != base:
                raise RuntimeError(f"another load has changed the tables under {self.root}; nothing was changed")
            if lines:
                self.spark.createDataFrame(lines, _PARTS).coalesce(1).write.mode("append").parquet(f"{self.root}/parts")
        finally:
            self._pending = None

    # ---------------------------------------------------------------- tables
    def _plain(self, table: str) -> Parts:
        """A table written as a plain folder, as one part; nothing if there is none."""
        folder = f"{self.root}/{table}"
        return {_WHOLE: (folder,)} if read_if_written(self.spark, folder, self.schema(table)) else {}

    def _parts(self, table: str) -> Parts:
        listed = self._folders().get(table)
        return self._plain(table) if listed is None else listed

    def exists(self, table: str) -> bool:
        """Whether the table was written, by a load or as a plain folder."""
        return table in self._folders() or bool(self._plain(table))

    def read(self, table: str, seasons: Iterable[int] | None = None) -> DataFrame:
        """The stored table with its declared columns; empty when it was never written.

        With ``seasons`` the folders of other seasons are left out.
        """
        return self.read_parts(table, _split(self._parts(table), seasons)[0])

    def read_parts(self, table: str, parts: Parts) -> DataFrame:
        """The rows that `write` has stored in the given folders."""
        folders = [folder for found in parts.values() for folder in found]
        if not folders:
            return self.spark.createDataFrame([], self.schema(table))
        return self.spark.read.schema(self.schema(table)).parquet(*folders)

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        """The declared columns with their types, and the part that each row belongs to."""
        schema, season = TABLES[table]
        part = F.col("part") if "part" in df.columns else F.col(season) if season else F.lit(_WHOLE)
        columns = [df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
        return df.select(*columns, F.coalesce(part.cast("string"), F.lit("none")).alias("part"))

    def write(self, table: str, df: DataFrame) -> Parts:
        """Store rows in a new folder, without making them part of the table yet (see `put`)."""
        rows = self._conform(table, df)
        columns, key = rows.columns, IDS.get(table)
        folder = f"{self.root}/loads/{table}-{uuid.uuid4().hex}"
        # few files for small seasons, several for large ones
        dealt = (rows.drop("id") if key else rows).hint("rebalance", "part")
        if key:
            dealt = dealt.sortWithinPartitions("part")  # files are written by part; ids would double what is sorted
            dealt = dealt.withColumn("id", C.surrogate_key(*key)).select(*columns)
        dealt.write.partitionBy("part").option("compression", "zstd").parquet(folder)
        written = self.spark.read.schema("part string").parquet(folder).distinct().collect()
        return {r.part: (f"{folder}/part={r.part}",) for r in written}

    def put(self, table: str, parts: Parts) -> None:
        """Make written folders the whole content of the table."""
        with self.transaction():
            self._pending[table] = parts

    def overwrite(self, table: str, df: DataFrame) -> None:
        """Replace the whole table with ``df`` (declared column names and types kept)."""
        self.put(table, self.write(table, df))

    def append(self, table: str, new_rows: DataFrame) -> int:
        """Add rows beside what is stored; returns their number."""
        with self.transaction():
            before, added = self._parts(table), self.write(table, new_rows)
            self.put(table, {p: (*before.get(p, ()), *added.get(p, ())) for p in {**before, **added}})
            return self.read_parts(table, added).count()

    def replace_where(
        self, table: str, drop: Column | DataFrame, new_rows: DataFrame, season: int | Iterable[int] | None = None
    ) -> tuple[int, int]:
        """Delete the stored rows matched by ``drop`` and add ``new_rows``; returns (inserted, deleted).

        ``drop`` is a predicate on stored rows or a frame of keys to anti-join.
        With ``season`` (one or several) the other seasons are neither read nor
        written.
        """
        with self.transaction():
            touched, others = _split(self._parts(table), [season] if isinstance(season, int) else season)
            stored = self.read_parts(table, touched)
            if touched and TABLES[table][1] is None and _WHOLE not in touched:  # the season is known from the folder only
                stored = stored.withColumn("part", F.regexp_extract("_metadata.file_path", "/part=([^/]+)/", 1))
            if isinstance(drop, DataFrame):
                kept = stored.join(drop, drop.columns, "left_anti")
            else:
                kept = stored.filter(~F.coalesce(drop, F.lit(False)))
            written = self.write(table, self._conform(table, kept).unionByName(self._conform(table, new_rows)))
            self.put(table, {p: (*others.get(p, ()), *written.get(p, ())) for p in {**others, **written}})
            left = kept.count()
            return self.read_parts(table, written).count() - left, stored.count() - left


def _split(parts: Parts, seasons: Iterable[int] | None) -> tuple[Parts, Parts]:
    """Parts that can hold rows of the seasons, and the others."""
    if seasons is None or _WHOLE in parts:
        return parts, {}
    names = {str(s) for s in seasons}
    return {p: f for p, f in parts.items() if p in names}, {p: f for p, f in parts.items() if p not in names}

"""The table store keeps what is stored: without marker files, after broken loads, and from load to load."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from matchday import jobs
from matchday.plans.store import TableStore, stored_once
from tests.conftest import data_dir


@pytest.fixture
def root():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")


def standings(spark, store, *seasons):
    rows = spark.createDataFrame([(s,) for s in seasons], "season int")
    others = [f for f in store.schema("standings") if f.name != "season"]
    return rows.select("season", *(F.lit(None).cast(f.dataType).alias(f.name) for f in others))


def seasons(store):
    return sorted(r.season for r in store.read("standings").collect())


def test_plain_folder_without_marker_keeps_its_rows(spark, root):
    store = TableStore(spark, root)
    writer = standings(spark, store, 2020, 2021).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    writer.parquet(f"{root}/standings")
    assert not os.path.exists(f"{root}/standings/_SUCCESS")
    store.replace_where("standings", F.lit(False), standings(spark, store, 2022), 2022)
    assert seasons(store) == [2020, 2021, 2022]


def test_broken_load_leaves_the_old_tables(spark, root):
    store = TableStore(spark, root)
    store.overwrite("standings", standings(spark, store, 2020, 2021))
    with pytest.raises(ZeroDivisionError), store.transaction():
        store.overwrite("standings", standings(spark, store, 2022))
        assert seasons(store) == [2022]
        raise ZeroDivisionError
    assert seasons(store) == seasons(TableStore(spark, root)) == [2020, 2021]


def test_replacing_a_season_leaves_the_other_folders(spark, root):
    store = TableStore(spark, root)
    store.overwrite("standings", standings(spark, store, 2020, 2021, 2021))
    before = store._folders()["standings"]
    assert store.replace_where("standings", F.lit(True), standings(spark, store, 2021), 2021) == (1, 2)
    after = store._folders()["standings"]
    assert after["2020"] == before["2020"] and after["2021"] != before["2021"]
    store.replace_where("standings", F.lit(True), standings(spark, store), 2021)
    assert seasons(store) == [2020]


def test_appending_twice_keeps_the_first_batch(spark, root):
    folder = data_dir("sf0.001")
    first = jobs.append_rows(spark, folder, root).count()
    both = jobs.append_rows(spark, folder, root).groupBy("load_seq").count().collect()
    assert {r.load_seq: r["count"] for r in both} == {1: first, 2: first}


def test_ids_are_taken_after_the_rows_are_dealt(spark, root):
    store = TableStore(spark, root)
    fields = [F.lit(7).cast(f.dataType).alias(f.name) for f in store.schema("fact_results") if f.name != "id"]
    facts = spark.range(2000).select(F.sha2(F.lit("7"), 256).alias("id"), *fields)
    facts = facts.withColumn("fixture_id", F.monotonically_increasing_id()).withColumn("id", F.sha2(F.col("fixture_id").cast("string"), 256))
    store.overwrite("fact_results", facts)
    stored = store.read("fact_results")
    assert stored.columns == store.schema("fact_results").fieldNames()
    assert stored.exceptAll(facts.select(*stored.columns)).count() == 0 and stored.count() == 2000
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in stored.inputFiles())
    assert size < 2000 * 50  # an id has 64 letters, of 4 bits each


def test_rows_are_kept_compressed(spark):
    rows = spark.range(20_000).select("id", F.lit("Regular Season - 7").alias("round_label"), F.lit(None).cast("int").alias("goals"))
    kept = stored_once(rows)
    assert kept.schema.simpleString() == rows.schema.simpleString()
    assert kept.count() == 20_000 and kept.exceptAll(rows).count() == 0
    size = sum(os.path.getsize(f.removeprefix("file://")) for f in kept.inputFiles())
    assert size < 20_000 * 10  # a row takes 56 bytes in memory

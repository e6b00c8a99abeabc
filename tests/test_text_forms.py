"""Forms of text that the given tables hold rarely or never: round labels, kickoff texts and empty CSV fields."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from matchday.functions import columns as C
from matchday.schemas import PAYLOAD_FLAT
from matchday.sources import payloads, sinks


def test_round_number_ignores_trailing_white_space(spark):
    labels = {"Regular Season - 7\t": 7, "Regular Season - 12 \n": 12, "Final": None, "Round 3 b": None}
    rows = spark.createDataFrame([(k,) for k in labels], "label string").select("label", C.round_number("label")).collect()
    assert dict(map(tuple, rows)) == labels


def test_kickoff_accepts_every_iso_form_with_an_offset(spark):
    same = dt.datetime(2021, 8, 1, 18, 0)
    texts = {
        "2021-08-01T20:00:00+02:00": same,
        "2021-08-01T20:00+02:00": same,
        "2021-08-01T20:00:00+0200": same,
        "2021-08-01T18:00:00Z": same,
        "2021-08-01T20:00:00.000001+02:00": same + dt.timedelta(microseconds=1),
        "2021-08-01T20:00:00": None,
        "2021-13-01T20:00:00Z": None,
        "soon": None,
    }
    as_utc = F.date_format(C.parse_iso_instant("text"), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    rows = spark.createDataFrame([(k,) for k in texts], "text string").select("text", as_utc).collect()
    assert dict(map(tuple, rows)) == {k: v and v.strftime("%Y-%m-%d %H:%M:%S.%f") for k, v in texts.items()}


def test_csv_keeps_empty_text_and_null_apart(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = spark.createDataFrame([(1, ""), (2, None), (3, 'a "b", c\n'), (4, " ")], "id int, note string")
    sinks.write_csv(rows, f"{folder}/rows")
    assert sorted(sinks.read_csv(spark, f"{folder}/rows", rows.schema).collect()) == sorted(rows.collect())
    texts = [f.name for f in PAYLOAD_FLAT if f.dataType.simpleString() == "string"]
    flat = spark.range(1).select(
        *(F.lit("" if f.name == texts[0] else None).cast(f.dataType).alias(f.name) for f in PAYLOAD_FLAT)
    )
    payloads.write_flat_csv(flat, f"{folder}/flat")
    assert payloads.read_flat_csv(spark, f"{folder}/flat").collect() == flat.collect()

"""The document pipeline over small tables made up for the test."""

import corpus_pipeline
from tests.llm.test_operators import prose

INSULT = "you blasted grumbler"


def write_tables(spark, folder):
    """Prose, with toxic documents, a copy, a leaked item, an address and shared ids among it."""
    texts = {i: prose(i, 60) + (f" {INSULT}" if i % 4 == 0 else "") for i in range(200)}
    item = prose(900, 12, tuple(f"q{k}" for k in range(30)))
    texts |= {201: f"{texts[1]}", 202: f"{prose(202, 50)} {item} {prose(203, 50)}", 203: f"{prose(204, 60)} a@b.org"}
    rows = [(i, t, "a", 1, 2, 3, len(t)) for i, t in texts.items()]
    rows += [(203, prose(205, 60), "a", 1, 2, 3, 0), (None, prose(206, 60), "a", 1, 2, 3, 0), (None, None, "a", 1, 2, 3, None)]
    columns = "doc_id bigint, text string, first string, own int, row int, spans int, n_chars int"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i % 4 == 0)) for i in range(200)]
    spark.createDataFrame(labels, "doc_id bigint, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return docs


def test_each_stage_takes_effect(spark, tmp_path):
    docs, folder = write_tables(spark, str(tmp_path)), str(tmp_path)
    kept = [docs]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], folder).checkpoint())
        assert kept[-1].columns == docs.columns
    _, clean, unique, whole, masked = ([r.text for r in k.collect()] for k in kept)
    assert len(clean) == 206 - 50 and not any(INSULT in (t or "") for t in clean)
    assert len(unique) == len(clean) - 1 and len(set(unique)) == len(unique)
    assert len(whole) == len(unique) - 1 and not any("q1 " in (t or "") for t in whole)
    assert len(masked) == len(whole) and [t for t in masked if "<" in (t or "")] == [f"{prose(204, 60)} <email>"]
    ids = [r.doc_id for r in kept[-1].collect()]
    assert None not in ids and len(set(ids)) == len(ids)
    packed = corpus_pipeline.run(spark, folder).collect()
    assert sorted({r.doc_id for r in packed}) == sorted(ids)

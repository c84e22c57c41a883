"""The whole corpus pipeline over a small folder of tables."""

import hashlib

import corpus_pipeline
from matchcast.llm import queries
from tests.conftest import sf_dir


def test_stages_keep_columns_and_work_on_what_is_left(spark):
    folder = sf_dir("sf0.001")
    docs = queries.table(spark, folder, "documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = {r["doc_id"]: r["text"] for r in docs.collect()}
        docs = spark.createDataFrame(stage(spark, docs, folder).collect(), docs.schema)
        after = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert set(after) <= set(before) and after, name
        if name != "secret masking":
            assert all(after[i] == before[i] for i in after), name
    assert len(set(after.values())) == len(after)
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == set(after)
    places = sorted((r["sequence_id"] * 1024 + r["offset"], r["length"]) for r in pieces)
    assert places[0][0] == 0 and all(at + n == following for (at, n), (following, _) in zip(places, places[1:]))


def test_repeated_bytes_query_hashes_what_is_kept(spark):
    folder = sf_dir("sf0.001")
    texts = {r["doc_id"]: (r["text"] or "").encode() for r in queries.table(spark, folder, "documents").collect()}
    found = queries.repeated_bytes(spark, folder).collect()
    assert {r["doc_id"]: r["n_bytes"] for r in found} == {i: len(t) for i, t in texts.items()}
    assert all(r["kept_sha256"] == hashlib.sha256(texts[r["doc_id"]]).hexdigest() for r in found if not r["n_removed"])

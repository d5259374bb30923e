"""The corpus pipeline, stage by stage, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline
from kiln.sources.tables import table_path
from tests.llm.test_texts import prose


def test_every_stage_does_its_part(spark, tmp_path, tokenizers):
    r = random.Random(2)
    texts = {i: "\n".join(prose(r, 12) for _ in range(5)) for i in range(60)}
    texts |= {100 + i: "\n".join("BUY NOW!! $$$ " * 6 for _ in range(r.randrange(3, 9))) + str(i) for i in range(60)}
    texts |= {200: texts[3], 201: texts[4] + " again", 202: f"{prose(r, 60)} token=abcdef123456 {prose(r, 20)}"}
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()] + [(300, None, None, None, None), (301, "", "en", None, 0)]
    schema = "doc_id long, text string, lang string, source string, n_chars int"
    spark.createDataFrame(rows, schema).write.parquet(table_path(str(tmp_path), "documents"))
    labels = [(i, int(i < 100), 0) for i in texts if i < 50 or 100 <= i < 150]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(str(tmp_path), "labels"))

    docs, kept = spark.read.parquet(table_path(str(tmp_path), "documents")), {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, str(tmp_path)).cache()
        kept[name] = docs.collect()
        if name != "piece encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    ids = {name: {x.doc_id for x in found} for name, found in kept.items()}
    assert ids["quality classifier"] - {300, 301} == {i for i in texts if not 100 <= i < 200}
    assert len(ids["near copies"] & {3, 200}) == len(ids["near copies"] & {4, 201}) == 1
    assert ids["near copies"] >= set(range(60)) - {3, 4} | {202}
    masked = {x.doc_id: x.text for x in kept["secrets"]}
    assert ids["secrets"] == ids["near copies"] and "[SECRET]" in masked[202] and "abcdef123456" not in masked[202]
    assert all(x.text in masked[x.doc_id] for x in kept["source mix"])
    assert len(kept["piece encoding"]) == len(kept["source mix"]) and all(x.piece_ids for x in kept["piece encoding"])
    whole = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert sorted(map(str, whole)) == sorted(map(str, kept["piece encoding"]))

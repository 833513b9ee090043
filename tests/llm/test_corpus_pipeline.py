"""The chain of corpus stages over a small folder of made-up tables."""

from __future__ import annotations

import corpus_pipeline


def test_each_stage_takes_out_its_own_kind(spark, make_prose, tmp_path):
    # Insults, documents and questions are made up for the test.
    insults = ("zorkhead", "flimwit", "grubface")
    texts = {k: make_prose(k, 60) for k in range(160)}
    toxic = {k for k in texts if k % 4 == 0}
    texts |= {k: f"{texts[k]} you {insults[k // 4 % 3]} go away" for k in toxic}
    question = "A train leaves the old station with 40 wagons and Anna counts 12 km until Anna sees the bridge over the river"
    texts[201] = make_prose(201, 30) + f"\nSo it was. {question}. " + make_prose(202, 30)
    texts[203] = make_prose(203, 300)
    texts[205] = texts[203].replace("\n", " ")
    texts[207] = make_prose(207, 40) + "\n" + texts[1].split("\n")[0]
    texts |= {209: None, 211: ""}
    rows = [(k, t, "en", f"s{k % 2}", len(t or "")) for k, t in texts.items()]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, int(k in toxic), 1) for k in range(160)], "doc_id long, toxic int, quality int"),
        "benchmark": ([(1, question)], "item_id long, text string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert not kept.keys() & toxic and 201 not in kept
    assert len(kept.keys() & {203, 205}) == 1
    # The mix takes a share of what is left, unchanged but for repeated lines.
    assert len(kept) > 80 and all(r.text == texts[k] for k, r in kept.items() if k != 207)
    assert 207 not in kept or kept[207].text == make_prose(207, 40)
    assert {d.words > 0 for r in kept.values() for d in r.draws} == {True}


def test_stages_keep_the_columns_of_documents(spark, odd_documents, no_documents, tmp_path):
    labels = spark.createDataFrame([(0, 0), (6, 1)], "doc_id long, toxic int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, odd_documents, str(tmp_path)).columns == odd_documents.columns
        assert stage(spark, no_documents, str(tmp_path)).count() == 0

import corpus_pipeline

from tests.llm.rows import clashing, odd_corpus, corpus, prose


def test_every_stage_takes_odd_rows_and_no_rows(spark):
    for docs in (clashing(odd_corpus(spark)), corpus(spark, [])):
        for name, stage in corpus_pipeline.STAGES:
            result = stage(spark, docs, "")
            result.collect()
            if name != "packing":
                assert result.columns == docs.columns, name


def test_stages_in_order(spark, tmp_path):
    text = lambda i: "the of and to " + prose(i, 300)
    rows = [(i, text(i), f"s{i % 3}") for i in range(60)] + [(100, text(5).upper(), "s0"), (101, text(6) + " end", "s0"), (102, "too short", "s0")]
    corpus(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in packed.collect()}
    assert 102 not in ids and not {5, 100} <= ids and ids <= set(range(60)) | {100, 101}

"""The text pipeline on made-up documents."""

import corpus_pipeline
from tests.llm.conftest import passage

SCHEMA = "doc_id long, text string, source string, n_chars long, _kept string, spans int"


def run(spark, folder, docs, benchmark):
    rows = [(i, t, "s.example", None if t is None else len(t), "x", 1) for i, t in docs.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return {r.doc_id: r for r in corpus_pipeline.run(spark, str(folder)).collect()}


def test_each_stage_takes_effect(spark, tmp_path):
    shared, item = passage(100, 70), "Ann has 3 red apples in the big box. Later Bob has 5 red apples in the small box."
    docs = {1: passage(500, 200), 2: passage(500, 200) + " end", 3: "too short", 4: None, 5: passage(900, 150) + " " + shared,
            6: shared + " " + passage(1200, 150), 7: passage(1500, 100) + " " + item, 8: passage(1800, 100)}
    out = run(spark, tmp_path, docs, [(1, item)])
    assert set(out) == {1, 5, 6, 8} and all(r.lossless for r in out.values())
    # The passage that both have is cut from the later one, which would be as long otherwise.
    assert out[6].n_tokens < out[5].n_tokens * 0.9


def test_an_empty_table_gives_no_rows(spark, tmp_path):
    assert run(spark, tmp_path, {}, []) == {}

"""Every stage on the given tables and on odd rows."""

import corpus_pipeline
from activity_analytics.llm.jaccard_join import near_duplicate_groups, without_near_duplicates
from tests.llm.conftest import odd_texts


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.01"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r["doc_id"] for r in docs.collect()}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), name.replace(" ", "-"))
        assert docs.columns == columns
        left = {r["doc_id"] for r in docs.collect()}
        assert left < kept and len(left) > len(kept) / 3
        kept = left
    last = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert last.count() == docs.count()
    assert {r["shard"] for r in last.collect()} == set(range(16))


def test_one_of_each_group_stays(documents):
    rows = odd_texts("one two three four five six seven eight") + [(9, "One two three  four five six seven eight", "z")]
    df = documents(rows)
    kept = without_near_duplicates(df)
    assert kept.columns == df.columns
    left = sorted((r["doc_id"] or 0, r["text"] or "") for r in kept.collect())
    ids = [i for i, _ in left]
    # one row of the first family, the other text under its id, and every document without words
    assert ids == [0, 1, 1, 2, 3, 4, 5, 6, 7]
    groups = near_duplicate_groups(df).where("n_shingles > 0").select("component_id").distinct().count()
    assert groups == len([t for _, t in left if t.strip()]) - 1


def test_run(spark, data_root):
    result = corpus_pipeline.run(spark, f"{data_root}/sf0.001")
    assert result.count() > 0 and "shard" in result.columns

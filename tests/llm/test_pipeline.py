"""The corpus pipeline's stages on odd documents with columns of many names."""

import corpus_pipeline
from tests.llm.rows import frame, sentence


def test_stages_keep_the_users_columns(spark, tmp_path):
    """Made-up columns named like those that the operations use inside."""
    names = ["text_key", "copies", "group", "kept", "n_words", "items", "n_hit", "secrets", "cleaned"]
    spark.createDataFrame([("q", sentence(90, 30))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [
        (1, f"{sentence(91, 80)}\n{sentence(92, 10)} password = hunter2hunter2", "s"),
        (2, f"{sentence(93, 60)} {sentence(90, 30)}", "s"), (3, sentence(94, 70), None),
        (4, sentence(94, 70), None), (None, sentence(95, 70), "s"), (5, None, "s"), (6, "", "s"),
    ]
    docs = frame(spark, rows).selectExpr(
        "*", "0L as n_chars", *[f"'{name} of ' || coalesce(cast(doc_id as string), 'none') as `{name}`" for name in names])
    for table, ids in ((docs, {1, 3, None}), (docs.limit(0), set())):
        for name, stage in corpus_pipeline.STAGES[:-1]:
            table = stage(spark, table, str(tmp_path))
            assert table.columns == docs.columns
            path = f"{tmp_path}/{len(ids)}-{name}"
            table.write.parquet(path)
            table = spark.read.parquet(path)
        found = table.collect()
        assert {row.doc_id for row in found} == ids and len(found) == len(ids)
        for row in found:
            assert all(row[name] == f"{name} of {'none' if row.doc_id is None else row.doc_id}" for name in names)
            assert "hunter2" not in row.text and row.n_chars == len(row.text)

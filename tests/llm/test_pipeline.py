"""End-to-end pipeline tests on a synthetic corpus that exercises every stage."""

import corpus_pipeline
from riskloom.sources.tables import read_stored
from tests.llm.support import replace_words, random_text
from tests.support import simulate_executor_loss

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, doc string"
)
PASSAGE = random_text(100, 60)
ITEM = random_text(101, 30)


def run_corpus_pipeline(spark, table, data_dir, rows):
    documents = [
        (doc_id, text, None, source, text and len(text) or None, "extra")
        for doc_id, text, source in rows
    ]
    table(SCHEMA, *documents).write.parquet(f"{data_dir}/documents.parquet")
    table("item_id long, text string", (1, ITEM)).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")
    return [
        read_stored(spark, f"{data_dir}/out", name)
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_removes_only_expected_content_despite_executor_loss(
    spark, table, tmp_path, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_with_executor_loss(df):
        checkpointed_df = original_checkpoint(df)
        simulate_executor_loss(spark)
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_with_executor_loss)
    clean = [
        (doc_id, random_text(doc_id, 100), "ab"[doc_id % 2]) for doc_id in range(10)
    ]
    clean += [
        (10, f"{random_text(10, 20)}\n{PASSAGE}", None),
        (None, random_text(11, 50_000), "b"),
    ]
    low_quality = [(20, None, "a"), (21, "", "b"), (22, "spam " * 50, "a")]
    overlapping = [
        (30, clean[0][1], "a"),
        (31, f"{PASSAGE}\n{random_text(31, 20)}", "b"),
        (40, replace_words(clean[1][1], 1, 1), "a"),
    ]
    overlapping += [
        clean[2],
        (50, f"{random_text(50, 20)} {replace_words(ITEM, 1, 3)}", "b"),
    ]
    *filtered_dfs, mixed_df = run_corpus_pipeline(
        spark, table, tmp_path, clean + low_quality + overlapping
    )

    clean_ids = [row[0] for row in clean]
    for stage_df, extra_ids in zip(
        filtered_dfs,
        ([2, 30, 31, 40, 50], [2, 31, 40, 50], [31, 50], [31]),
        strict=True,
    ):
        assert stage_df.dtypes == table(SCHEMA).dtypes
        assert sorted((row.doc_id for row in stage_df.collect()), key=str) == sorted(
            clean_ids + extra_ids, key=str
        )
    texts = {
        row.doc_id: row.text
        for row in filtered_dfs[-1].collect()
        if row.n_chars == len(row.text)
    }
    assert texts == {row[0]: row[1] for row in clean} | {31: random_text(31, 20)}
    assert mixed_df.filter("source = 'a'").count() == 3 * 5


def test_all_stages_handle_empty_corpus(spark, table, tmp_path):
    assert [
        stage_df.count() for stage_df in run_corpus_pipeline(spark, table, tmp_path, [])
    ] == [0] * 5

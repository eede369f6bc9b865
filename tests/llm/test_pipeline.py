import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from farpoint.llm.tables import materialize
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_df,
    text,
    with_conflicting_columns,
    words_of,
)

# The insults and the credential are synthetic test data.
TOXIC_DOCS = {n: f"{text(n, 60)} idiot" for n in range(100, 130)} | {
    130: f"{text(130, 60)} 1 d 1 0 t"
}
DUPLICATE_DOCS = {140: text(1, 100).upper(), 141: text(1, 95)}
SECRET_DOCS = {150: "the password = hunter2hunter2 leaked"}
CLEAN_DOCS = {n: text(n, 100) for n in range(100)} | dict(
    enumerate(EDGE_CASE_TEXTS, 160)
)


def write_data_folder(spark, data_dir, texts: dict) -> str:
    rows = [
        (
            doc_id,
            content,
            None,
            ["a", "b", None][doc_id % 3],
            content and len(content) or None,
        )
        for doc_id, content in texts.items()
    ]
    docs_df = with_conflicting_columns(make_df(spark, rows + rows[:1], DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in texts if doc_id < 130]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    data_dir = write_data_folder(
        spark, tmp_path, CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | SECRET_DOCS
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    schema = docs_df.schema
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.schema == schema
        docs_df = materialize(stage(spark, docs_df, data_dir))
        stage_outputs[name] = docs_df.collect()

    def get_doc_ids(stage_name: str) -> list[int]:
        return sorted(row.doc_id for row in stage_outputs[stage_name])

    def count_words(stage_name: str) -> int:
        return sum(len(words_of(row.text)) for row in stage_outputs[stage_name])

    assert get_doc_ids("toxicity") == sorted(
        [0, *CLEAN_DOCS, *DUPLICATE_DOCS, *SECRET_DOCS]
    )
    assert get_doc_ids("near_dedup") == sorted([*CLEAN_DOCS, *SECRET_DOCS])
    redacted_texts = {row.doc_id: row.text for row in stage_outputs["secret_scan"]}
    assert redacted_texts == CLEAN_DOCS | {150: "the password = [SECRET] leaked"}
    assert all(
        row.n_chars == len(row.text) for row in stage_outputs["secret_scan"] if row.text
    )
    assert count_words("mixing") == pytest.approx(
        1.5 * count_words("secret_scan"), rel=0.02
    )
    assert sorted(
        row.doc_id for row in stage_outputs["packing"] if row.start == 0
    ) == get_doc_ids("mixing")
    assert docs_df.filter(F.col("offset") + F.col("length") > 2048).isEmpty()


def test_handles_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_data_folder(spark, tmp_path, {})).count() == 0
    )

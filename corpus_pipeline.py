"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, data_dir)`. All but the last preserve the columns of `docs`.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm import (
    drop_near_duplicates,
    queries,
    redact_secrets,
    repeat_copies,
    score_toxicity,
)
from farpoint.llm.columns import named, restore, nest_input_columns
from farpoint.llm.tables import materialize, scratch_tables


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `data_dir`."""
    text_df = nest_input_columns(docs, text=F.col("text"))
    scored_df = score_toxicity(text_df, queries.train_toxicity_model(spark, data_dir))
    return restore(scored_df.filter(F.col("score") < queries.TOXIC_SCORE))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop near-duplicates at a similarity threshold of 0.8, keeping all documents with no words."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact secrets and adjust `n_chars` by the change in length. No documents are dropped."""
    df = nest_input_columns(
        docs, text=F.col("text"), n_chars=F.col("n_chars"), before=F.length("text")
    )
    length_delta = F.coalesce(F.length("text") - F.col("before"), F.lit(0))
    masked_df = redact_secrets(df).withColumn(
        "n_chars", F.col("n_chars") + length_delta
    )
    return restore(masked_df, "text", "n_chars").select(*map(named, docs.columns))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample each document zero, one or two times to match the target source weights."""
    sized_df = nest_input_columns(
        docs, doc_id=F.col("doc_id"), source=F.col("source"), size=queries.word_count()
    )
    return restore(repeat_copies(queries.apply_standard_mix(sized_df)))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack every row into sequences; a document that was sampled twice is packed twice."""
    return queries.apply_standard_packing(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_dedup", deduplicate),
    ("secret_scan", mask_secrets),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stages on the documents in `data_dir`, materializing to Parquet between stages."""
    docs = queries.read_corpus(spark, data_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as write_table:
        for _, stage in intermediate_stages:
            docs = write_table(stage(spark, docs, data_dir))
        return materialize(final_stage(spark, docs, data_dir))

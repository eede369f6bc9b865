"""Queries that run each corpus operator with production settings on a table in a data directory.

Every query takes `(spark, data_dir)` and returns compact columns, such as counts and digests
instead of full text, so that results can be compared across runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.llm.columns import WORD_PATTERN, text_or_empty
from farpoint.llm.language import fit_language_model, identify_languages
from farpoint.llm.mixing import cycle_weights, mix_sources
from farpoint.llm.near_duplicates import find_near_duplicates
from farpoint.llm.packing import pack_examples
from farpoint.llm.quality import METRIC_COLUMNS, judge_quality, measure_texts
from farpoint.llm.secret_scan import PATTERNS, scan_secrets
from farpoint.llm.substrings import remove_repeated_spans
from farpoint.llm.tables import materialize
from farpoint.llm.top_k import build_index, quantize, search_index
from farpoint.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from farpoint.llm.url_filter import judge_urls, url_host

TOXIC_SCORE = 0.3

# Weights assigned cyclically to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)

# Split a document rather than pad a sequence with more than this many tokens.
MAX_PADDING = 8

# Each rule is (verdict, host, path).
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

# A host is blocklisted if its name contains one of these keywords for gambling, pornography, drug
# sales, spam or advertising.
UNWANTED_HOST_WORDS = (
    "casino bets betting poker adult porn xxx pills viagra spam ads".split()
)


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the `documents`, `labels`, `embeddings` or `pages` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def is_holdout() -> Column:
    """Flag the 25% of documents, chosen by `doc_id` hash, whose labels are held out of training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the documents in `data_dir`, excluding holdout labels."""
    labels = read_corpus(spark, data_dir, "labels").filter(~is_holdout())
    return fit_toxicity(_read_documents(spark, data_dir), labels)


def word_count() -> Column:
    return F.regexp_count(text_or_empty("text"), F.lit(WORD_PATTERN)).cast("long")


def apply_standard_mix(docs: DataFrame) -> DataFrame:
    """Resample documents to 150% of total `size`, up to two copies each, keeping mean log size."""
    weights = cycle_weights(docs, SOURCE_WEIGHTS)
    return mix_sources(
        docs, weights, budget=1.5, max_copies=2, balance=[F.log1p("size")]
    )


def apply_standard_packing(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 2048 tokens; return the pieces with a checksum of `ids`."""
    return pack_examples(docs, max_padding=MAX_PADDING).select(
        F.col("example_id").alias("doc_id"),
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        F.col("example_tokens").alias("doc_tokens"),
        "sequence_id",
        "offset",
        "ids",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return apply_standard_packing(read_corpus(spark, data_dir, "documents")).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.85 on five-word shingles."""
    return find_near_duplicates(_read_documents(spark, data_dir), threshold=0.85)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, along with its source's size and target."""
    docs = _read_documents(spark, data_dir)
    mixed = apply_standard_mix(
        materialize(docs.select("doc_id", "source", word_count().alias("size")))
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    rate = F.round("rate", 6).alias("rate")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, rate, "copies"
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for each embedding whose id is divisible by 20."""
    vectors = quantize(read_corpus(spark, data_dir, "embeddings"), scale=64)
    return search_index(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes its language and source thresholds."""
    metrics_df = measure_texts(_read_documents(spark, data_dir))
    metrics_df = materialize(
        metrics_df.select("doc_id", "lang", "source", *METRIC_COLUMNS, "base_failed")
    )
    metric_cols = (name for name in METRIC_COLUMNS if name != "n_lines")
    return judge_quality(metrics_df).select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rules"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the holdout set."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text", "lang")
    predictions = identify_languages(
        docs.drop("lang"), fit_language_model(docs.filter(~is_holdout()))
    )
    n_segments = F.size("segments").alias("n_segments")
    return predictions.select(
        "doc_id", _holdout_column(), "lang_pred", "score", n_segments
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan documents for secrets; return counts and a digest of pattern matches, plus all spans."""
    kinds = [pattern.kind for pattern in PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def serialize_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return scan_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        serialize_spans("secrets").alias("spans"),
    )


def repeated_span_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 35+ words repeated in the corpus; return counts and a digest of the rest."""
    deduplicated = remove_repeated_spans(
        _read_documents(spark, data_dir).select("doc_id", "text"), min_words=35
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    scored = score_toxicity(
        _read_documents(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    return scored.select("doc_id", _holdout_column(), "score", predicted)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page using the URL rules, falling back to a keyword-based host blocklist."""
    pages = read_corpus(spark, data_dir, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    hosts = pages.select(url_host(F.col("url")).alias("host"))
    is_blocklisted = F.arrays_overlap(
        F.split("host", "[^a-z]+"), F.lit(UNWANTED_HOST_WORDS)
    )
    return judge_urls(pages, rules, hosts.filter(is_blocklisted).distinct()).drop("url")


def _holdout_column() -> Column:
    return is_holdout().alias("held_out")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning if there are too few input files to use the cores."""
    docs = read_corpus(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if 2 * len(docs.inputFiles()) > parallelism
        else docs.repartition(parallelism)
    )

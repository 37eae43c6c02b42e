"""Preprocess raw documents into token ids for training.

Each stage consumes the previous stage's output. Results are written to the shared directory as
Parquet and read back, so losing an executor only requires recomputing part of one stage. All
stages except the last preserve their input columns.

All stages tolerate edge cases. Null text is treated as empty and stays null, long text is not
truncated, and empty input gives empty output. The near-duplicate stage drops rows with a null or
duplicate ``doc_id``. Extra columns, null or not, are passed through regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from shelfscope.cluster import new_run_dir
from shelfscope.llm import decontamination, jaccard, pieces, quality, secrets
from shelfscope.llm.jobs import (
    PIECE_MODEL_FILE,
    read_corpus_table,
    tokenizer_path,
    read_training_labels,
)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled corpus."""
    corpus = read_corpus_table(spark, sf_dir)
    labels = read_training_labels(spark, sf_dir)
    return quality.filter_by_quality(docs, quality.fit_quality_model(corpus, labels))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each group."""
    return jaccard.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars`` where the text changed."""
    redacted = secrets.redact_secrets(docs.select(struct("*").alias("row"), "text"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", expr("if(text <> row.text, length(text), row.n_chars)")
        )
    return redacted.select(row.alias("row")).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, replacing ``text`` with ``ids`` and ``n_tokens``."""
    encoded = pieces.encode(docs, tokenizer_path(PIECE_MODEL_FILE)).drop("text")
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes to a subdirectory of ``output_dir`` (default: a new shared run directory).
    """
    output_dir = output_dir or new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs

"""Jobs that run the corpus operators on a directory of input tables.

Each table is a file or directory named ``NAME.parquet``: ``documents`` (doc_id, text and others),
``labels`` (doc_id, quality), ``benchmark`` (item_id, text) and ``embeddings`` (vec_id, embedding).
Vocabularies are read from ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment
variable.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from shelfscope.cluster import checkpoint
from shelfscope.llm import (
    decontamination,
    jaccard,
    licenses,
    neighbours,
    pieces,
    quality,
    repeats,
    secrets,
    sharding,
)
from shelfscope.llm.frames import text_or_empty
from shelfscope.llm.token_counts import count_tokens

BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

# Storage overhead per record, excluding its text.
RECORD_OVERHEAD_BYTES = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read an input table with all of its columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 20% holdout split reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout split."""
    return read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different parameters."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.flag_contaminated(
        read_corpus_table(spark, data_dir), benchmark
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on 80% of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    model = quality.fit_quality_model(docs, read_training_labels(spark, data_dir))
    return quality.score_quality(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= quality.MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, with a size and checksum for verifying shard files.

    The balancing rule (``law``) is that shard row counts differ by at most one. Overflow depends
    on the other rows, so a key alone does not determine its shard in a larger hash ring, and
    ``grown_shard`` is null. Rows with duplicate ids are ordered by size and checksum to keep
    assignments deterministic across reruns.
    """
    text_bytes = text_or_empty().cast("binary")
    records = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    # Checkpoint so that the texts are read only once.
    assignments = sharding.assign_shards(
        checkpoint(records), shards, ties=("size", "text_crc32")
    )
    return assignments.selectExpr(
        *records.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "hops",
    )


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license ``families`` of each document's confirmed notices.

    ``family`` comes from the most probable confirmed notice, or is unknown if there is none.
    """
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    scanned = licenses.find_licenses(docs, licenses.fit_license_model(docs))
    confirmed = F.filter("notices", lambda notice: notice["confirmed"])
    top_notice = array_max(
        transform(confirmed, lambda x: struct(x["probability"], x["family"]))
    )
    return scanned.select(
        "doc_id",
        coalesce(top_notice["family"], lit(licenses.UNKNOWN)).alias("family"),
        top_notice["probability"].alias("probability"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        "notices",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and link count."""
    return jaccard.jaccard_join(read_corpus_table(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and report per-document stats."""
    return repeats.remove_duplicate_substrings(
        read_corpus_table(spark, data_dir)
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def piece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize every document and report whether it round-trips to the original text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    encoded = pieces.encode_and_verify(
        docs, tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir)
    )
    return encoded.selectExpr(
        "doc_id",
        "encoded.ids",
        "bigint(size(encoded.ids)) AS n_tokens",
        "encoded.round_trip",
    )


def nearest_neighbours(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Index all embeddings and find the ``k`` nearest neighbours of every 100th ``vec_id``."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter("vec_id % 100 = 0")
    return neighbours.search(neighbours.build_graph(embeddings), queries, k)


def token_counts(
    spark: SparkSession,
    data_dir: str,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length ``limit``."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, tokenizer_path(BYTE_BPE_FILE, tokenizer_dir)).select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > limit).alias("over_limit"),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the locations of secrets in each document without exposing their values.

    ``base_sha256`` hashes only the pattern-matched spans, which do not depend on other documents.
    Each of these covers the full match, so an assignment spans from its keyword to the end of its
    value.
    """

    def filter_secrets(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        entries = transform(
            spans, lambda span: concat_ws(":", *(span[field] for field in fields))
        )
        return array_join(entries, ",")

    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return secrets.find_secrets(docs, whole_assignments=True).select(
        "doc_id",
        *(
            size(filter_secrets(kind)).cast("long").alias(f"n_{kind}")
            for kind in secrets.PATTERN_KINDS
        ),
        sha2(format_spans(filter_secrets(*secrets.PATTERN_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        size(filter_secrets(secrets.RANDOM_KIND)).cast("long").alias("n_random"),
    )

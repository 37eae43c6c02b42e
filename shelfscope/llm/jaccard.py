"""Self-join documents on the Jaccard similarity of their word n-grams, using MinHash LSH.

1. Compute a digest of each text's n-gram set and its MinHash band hashes. Documents with
   identical sets are deduplicated, keeping the lowest id as the representative.
2. Shuffle by band hash. Documents that share a hash form a *bucket* of candidates.
3. Partition candidates into *blocks* of bounded size, co-locating each bucket's documents where
   possible. A pair of blocks that share a bucket forms a *tile*.
4. Replicate each document to every tile in which it has a candidate. Each tile compares the full
   n-gram sets and emits only link counts and connected components.

Candidate pairs are never materialized as rows. Each pair belongs to exactly one tile, however many
bands it shares, so it is counted once. Skewed buckets are spread over many tiles without dropping
any candidates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    greatest,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from shelfscope.cluster import checkpoint, pickle_by_value
from shelfscope.llm.arrays import chunk_values
from shelfscope.llm.frames import (
    CHUNK_BYTES,
    broadcast_if_small,
    prepare_join_side,
    deduplicate_by_key,
    text_or_empty,
)
from shelfscope.llm.minhash import Banding, ngram_sets, intersection_sizes
from shelfscope.operators.components import connected_components, least_connected

NGRAM_WORDS = 5
THRESHOLD = 0.8
RECALL = 0.9999

# Target block size. A block holds fewer documents if they would exceed the n-gram budget.
BLOCK_DOCUMENTS = 1000
BLOCK_NGRAMS = 500_000


def jaccard_join(
    docs: DataFrame,
    n: int = NGRAM_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
    block_documents: int = BLOCK_DOCUMENTS,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``class_id`` and link count, ``n_links``.

    Two documents are linked if their word ``n``-gram sets have a Jaccard similarity of at least
    ``threshold``. A link exactly at the threshold is found with probability ``recall``, more
    similar pairs with higher probability, and there are no false positives. A class is a connected
    component, identified by its lowest id. Case and punctuation are ignored, and long texts are
    not truncated.

    Texts with fewer than ``n`` words are linked if their words match, and texts with no words if
    they are identical. Null text is treated as empty. Rows with a null id are dropped, and
    duplicate ids keep the row whose text sorts first. Other columns are ignored.
    """
    texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text")
    return _join(texts, n, threshold, recall, block_documents)


def drop_near_duplicates(
    docs: DataFrame,
    n: int = NGRAM_WORDS,
    threshold: float = THRESHOLD,
    recall: float = RECALL,
) -> DataFrame:
    """Keep the row with the lowest id in each ``jaccard_join`` class, preserving all columns."""
    docs = deduplicate_by_key(docs, "doc_id", "text")
    classes = _join(docs, n, threshold, recall, BLOCK_DOCUMENTS)
    duplicate_ids = prepare_join_side(
        classes.filter("doc_id <> class_id").select("doc_id")
    )
    return docs.limit(0).unionByName(docs.join(duplicate_ids, "doc_id", "left_anti"))


def _join(
    docs: DataFrame, n: int, threshold: float, recall: float, block_size: int
) -> DataFrame:
    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    sketch_fn = partial(
        _compute_sketches, n=n, banding=Banding.for_recall(threshold, recall)
    )
    sketches = checkpoint(
        texts.mapInArrow(
            sketch_fn, "doc_id long, digest binary, ngrams long, buckets array<long>"
        )
    )
    digest_groups = checkpoint(
        sketches.groupBy("digest").agg(
            F.min("doc_id").alias("first"), count("*").alias("copies")
        )
    )
    representatives = digest_groups.selectExpr("first AS doc_id", "copies")
    tiles = _assign_tiles(
        sketches.drop("digest").join(representatives, "doc_id"), texts, block_size
    )

    def verify_group(key: tuple, tile: pa.Table) -> pa.Table:
        return _verify_tile(tile, key[0] == key[1], n, threshold)

    pickle_by_value(least_connected)
    tile_results = checkpoint(
        tiles.groupBy("low", "high").applyInArrow(
            verify_group, "first long, root long, links long"
        )
    )
    members = sketches.select("doc_id", "digest").join(digest_groups, "digest")
    return members.join(
        prepare_join_side(_merge_tile_results(tile_results)), "first", "left"
    ).select(
        "doc_id",
        coalesce("class_id", "first").alias("class_id"),
        expr("copies - 1 + coalesce(links, 0) AS n_links"),
    )


def _assign_tiles(sketches: DataFrame, texts: DataFrame, block_size: int) -> DataFrame:
    """Replicate each document to every tile ``(low, high)`` in which it has a candidate match."""
    doc_buckets = sketches.select("doc_id", explode("buckets").alias("bucket"))
    buckets = doc_buckets.groupBy("bucket").agg(
        F.min("doc_id").alias("head"), count("*").alias("n")
    )
    shared_buckets = prepare_join_side(buckets.filter("n > 1").drop("n"))
    members = checkpoint(doc_buckets.join(shared_buckets, "bucket"))

    # Co-locate documents that have the same lowest candidate id.
    doc_heads = members.groupBy("doc_id").agg(F.min("head").alias("head"))
    doc_heads = checkpoint(doc_heads.join(sketches.drop("buckets"), "doc_id"))
    weight = greatest(col("ngrams") / BLOCK_NGRAMS, lit(1 / block_size))
    block_counts = prepare_join_side(
        doc_heads.groupBy("head").agg(ceil(F.sum(weight)).alias("parts"))
    )
    block_id = xxhash64("head", pmod(xxhash64("doc_id"), "parts"))
    doc_blocks = prepare_join_side(
        doc_heads.join(block_counts, "head").select(
            "doc_id", "copies", block_id.alias("block")
        )
    )

    assignments = members.join(doc_blocks, "doc_id")
    bucket_blocks = assignments.groupBy("bucket").agg(
        sort_array(collect_set("block")).alias("blocks")
    )
    candidate_blocks = checkpoint(
        assignments.join(checkpoint(bucket_blocks), "bucket")
        .groupBy("doc_id", "copies", "block")
        .agg(array_distinct(flatten(collect_set("blocks"))).alias("others"))
    )
    candidate_ids = broadcast_if_small(
        candidate_blocks.select("doc_id"), candidate_blocks.count()
    )
    candidates = texts.join(candidate_ids, "doc_id", "left_semi").join(
        candidate_blocks, "doc_id"
    )
    return candidates.withColumn("other", explode("others")).selectExpr(
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block <= other AS is_low",
        "doc_id",
        "copies",
        "text",
    )


def _merge_tile_results(tile_results: DataFrame) -> DataFrame:
    """Aggregate tile results into ``links`` and ``class_id`` for each linked representative."""
    edges = tile_results.filter("first <> root").selectExpr(
        "string(first) AS a", "string(root) AS b"
    )
    components = connected_components(edges).selectExpr(
        "bigint(node) AS first", "component"
    )
    class_ids = prepare_join_side(
        components.groupBy("component").agg(F.min("first").alias("class_id"))
    )
    link_counts = tile_results.groupBy("first").agg(F.sum("links").alias("links"))
    return (
        components.join(class_ids, "component")
        .drop("component")
        .join(link_counts, "first")
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, sizes, buckets = [], [], []
        for texts in chunk_values(batch["text"], CHUNK_BYTES):
            sets = ngram_sets(texts.to_pylist(), n)
            digests += map(xxhash.xxh3_128_digest, sets)
            sizes += map(len, sets)
            buckets.extend(banding.band_hashes(sets))
        columns = {"digest": digests, "ngrams": sizes, "buckets": buckets}
        yield pa.record_batch({"doc_id": batch["doc_id"], **columns})


def _verify_tile(
    tile: pa.Table, is_diagonal: bool, n: int, threshold: float
) -> pa.Table:
    """Return each linked document's link count and component root within the tile."""
    tile = tile.sort_by([("is_low", "descending"), ("doc_id", "ascending")])
    chunks = chunk_values(tile["text"].combine_chunks(), CHUNK_BYTES)
    sets = [ngrams for texts in chunks for ngrams in ngram_sets(texts.to_pylist(), n)]
    split = 0 if is_diagonal else sum(tile["is_low"].to_pylist())
    intersections = (
        np.triu(intersection_sizes(sets), 1)
        if is_diagonal
        else intersection_sizes(sets[:split], sets[split:])
    )

    sizes = np.array([len(ngrams) for ngrams in sets])
    unions = sizes[: len(intersections), None] + sizes[None, split:] - intersections
    left, right = np.nonzero(intersections / unions >= threshold)
    right += split
    ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    links = np.bincount(left, copies[right], len(ids)) + np.bincount(
        right, copies[left], len(ids)
    )
    roots = ids[least_connected(left, right, len(ids))]
    return pa.table({"first": ids, "root": roots, "links": links.astype(int)}).filter(
        links > 0
    )

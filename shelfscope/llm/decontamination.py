"""Finding benchmark questions in a corpus, also where their numbers, names and units were changed.

Documents and benchmark items are read as templates (see ``templates``), and the hashes of their
windows are joined. Windows that match at one shift between document and item form an *alignment*.
It counts only if its slots are filled consistently: a value that recurs in the item must be
replaced by one value throughout, and two names must not become one. That tells a question with new
parameters from a text that merely uses the same phrases.

Every window is also hashed word for word. This finds copies whose case was changed, which hides
their names, and copies of passages that are nearly all slots, whose template would say too little.

Only built-in functions are used. The corpus is scanned once, and only windows that match are
shuffled; if the benchmark is too large to broadcast, those that pass its Bloom filter.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    posexplode,
    rank,
    size,
    transform,
    when,
    xxhash64,
)

from shelfscope.cluster import checkpoint
from shelfscope.llm.frames import (
    NARROW_ROW_BYTES,
    fits_broadcast,
    prepare_join_side,
    bloom_prefilter,
)
from shelfscope.llm.templates import (
    NAME,
    lowercase_tokens,
    is_slot,
    build_template,
    tokens,
)

WINDOW_SIZE = 8

# A document holds an item if it matches so many of its tokens, or so large a share of a short one.
MIN_TOKENS = 13
MIN_COVERAGE = 0.8

# The share of an alignment's slots that must agree with one substitution of values.
MIN_CONSISTENCY = 0.9

_ALIGNMENT_KEYS = ("doc_id", "item_id", "shift")


def match_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    min_tokens: int = MIN_TOKENS,
    min_coverage: float = MIN_COVERAGE,
    min_consistency: float = MIN_CONSISTENCY,
) -> DataFrame:
    """One row for each ``doc_id`` and each ``item_id`` of ``benchmark`` that it holds.

    ``matched_tokens`` of the item lie in consistent alignments, a share ``coverage`` of it. The
    match is ``reparameterised`` if some slot has the item's own value in none of them.

    Texts are searched whole. Those that are null or shorter than ``window`` tokens match nothing,
    on either side, and rows without an id are ignored. Rows that share an id count as one document
    or item that holds all of their texts. Other columns are ignored.
    """
    windows = _build_windows(docs, "doc_id", window)
    sought = checkpoint(_build_benchmark_windows(benchmark, window))
    if fits_broadcast(sought.count(), NARROW_ROW_BYTES + 16 * window):
        matches = windows.join(broadcast(sought), "key")
    else:
        matches = bloom_prefilter(windows, sought, "key").join(sought, "key")
    aligned = matches.select(
        "doc_id",
        "item_id",
        "item_tokens",
        "item_start",
        expr("start - item_start AS shift"),
        posexplode(arrays_zip("types", "values", col("words").alias("found"))),
    ).selectExpr(*_ALIGNMENT_KEYS, "item_tokens", "item_start + pos AS place", "col.*")
    # All that follows is per document and item, so this is the only shuffle.
    aligned = aligned.repartition("doc_id", "item_id").distinct()

    places = _filter_consistent_alignments(aligned, min_consistency).groupBy(
        "doc_id", "item_id", "place"
    )
    places = places.agg(
        F.max("item_tokens").alias("item_tokens"),
        expr("every(values <> found) AS changed"),
    )
    pairs = places.groupBy("doc_id", "item_id").agg(
        count("*").alias("matched_tokens"),
        expr("count(*) / max(item_tokens) AS coverage"),
        bool_or("changed").alias("reparameterised"),
    )
    is_enough = (col("matched_tokens") >= min_tokens) | (
        col("coverage") >= min_coverage
    )
    return pairs.filter(is_enough)


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """One row per non-null ``doc_id``, which is ``contaminated`` if ``match_benchmark`` finds it.

    ``n_items`` counts the items that it holds. ``matched_tokens``, ``coverage`` and
    ``reparameterised`` are the greatest among these, or zero and false for a clean document.
    """
    found = match_benchmark(docs, benchmark, **settings).groupBy("doc_id")
    figures = ("matched_tokens", "coverage", "reparameterised")
    found = found.agg(
        count("*").alias("n_items"), *(F.max(name).alias(name) for name in figures)
    )
    ids = docs.select("doc_id").dropna().distinct()
    flagged = ids.join(found, "doc_id", "left").fillna(0).fillna(False)
    return flagged.select(
        "doc_id", expr("n_items > 0 AS contaminated"), "n_items", *figures
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **settings: float
) -> DataFrame:
    """The rows that ``match_benchmark`` does not find, with their columns as they were."""
    found = match_benchmark(docs, benchmark, **settings).select("doc_id").distinct()
    return docs.limit(0).unionByName(
        docs.join(prepare_join_side(found), "doc_id", "left_anti")
    )


def _build_windows(rows: DataFrame, key: str, window: int) -> DataFrame:
    """Two rows for each window of each text: one keyed by its words, one by its template.

    Each token is hashed once, which makes windows cheap to key and all of one size.
    """
    texts = rows.filter(col(key).isNotNull()).select(
        key, tokens(col("text")).alias("spelled")
    )
    texts = texts.withColumn("lowered", lowercase_tokens(col("spelled")))
    texts = texts.withColumn("parts", build_template(col("spelled"), col("lowered")))
    texts = texts.withColumns(
        {"words": _hash_tokens("lowered"), "shapes": _hash_tokens("parts")}
    )
    starts = f"explode(if(size(words) < {window}, NULL, sequence(0, size(words) - {window})))"
    hashes = (
        f"xxhash64({', '.join(f'{column}[start + {offset}]' for offset in range(window))})"
        for column in ("words", "shapes")
    )
    keyed = texts.selectExpr("*", f"{starts} AS start").selectExpr(
        "*", f"posexplode(array({', '.join(hashes)})) AS (is_template, key)"
    )
    return keyed.selectExpr(
        key,
        "key",
        "start",
        "boolean(is_template)",
        "size(words) AS tokens",
        f"slice(words, start + 1, {window}) AS words",
        f"slice(parts, start + 1, {window}) AS parts",
    )


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """The windows to look for. ``types`` tells of each slot if it is a name; of words, nothing."""
    slots = size(F.filter("parts", is_slot))
    telling = _build_windows(benchmark, "item_id", window).filter(
        ~col("is_template") | slots.between(1, window // 2)
    )
    return telling.select(
        "key",
        "item_id",
        col("start").alias("item_start"),
        col("tokens").alias("item_tokens"),
        transform("parts", lambda part: when(is_slot(part), part == NAME)).alias(
            "types"
        ),
        col("words").alias("values"),
    ).distinct()


def _hash_tokens(words: str) -> Column:
    return transform(words, lambda word: xxhash64(word))


def _filter_consistent_alignments(
    aligned: DataFrame, min_consistency: float
) -> DataFrame:
    """The tokens of those alignments in which enough slots agree with one substitution.

    A slot agrees if it has the value that most often replaces the item's value. A name must also
    be the one that its replacement most often stands for.
    """
    support = count("*").over(
        Window.partitionBy(*_ALIGNMENT_KEYS, "types", "values", "found")
    )

    def is_usual(given: str, chosen: str) -> Column:
        rivals = Window.partitionBy(*_ALIGNMENT_KEYS, "types", given).orderBy(
            desc("support"), chosen
        )
        return rank().over(rivals) == 1

    agrees = is_usual("values", "found") & (~col("types") | is_usual("found", "values"))
    judged = aligned.withColumn("support", support).withColumn(
        "agrees", agrees.cast("int")
    )
    of_slots = when(col("types").isNotNull(), col("agrees"))
    judged = judged.withColumn(
        "share", avg(of_slots).over(Window.partitionBy(*_ALIGNMENT_KEYS))
    )
    return judged.filter(coalesce("share", lit(1.0)) >= min_consistency)

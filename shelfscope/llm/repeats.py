"""Exact substring deduplication with a partitioned suffix array.

A byte is removed if it lies in a *window* of ``length`` bytes that also occurs earlier in the
corpus, that is, at a suffix whose longest previous factor is at least ``length``. Only suffixes
that begin with identical windows need comparing, so the corpus's suffix array can be partitioned
into independent arrays, one per anchor (see ``minimizers``):

1. Exact duplicates of earlier documents are filtered out, since all of their bytes are removed.
2. The other texts are split into segments. Only anchors and offsets are shuffled, not the text, and
   segments with a unique anchor are pruned. This eliminates most of a corpus.
3. The remaining segments are joined to their bytes and partitioned by anchor, and ``suffixes``
   finds the duplicate windows.
4. Duplicate windows are merged into spans and removed from each text.

A *hot* anchor, such as that of a line in a third of all documents, is first deduplicated map-side.
Its remaining windows are split into parts by the hash of the whole window. Hashes only determine
how windows are partitioned; equality is checked on their bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    sort_array,
    struct,
)

from shelfscope.cluster import checkpoint
from shelfscope.llm.arrays import (
    expand_group_indices,
    flatten_bytes,
    chunk_slices,
    run_start_mask,
    rebatch_by_group,
)
from shelfscope.llm.frames import prepare_join_side, deduplicate_by_key, text_or_empty
from shelfscope.llm.minimizers import split_minimizer_spans, rolling_hashes
from shelfscope.llm.suffixes import longest_previous_factors

MIN_REPEAT_LENGTH = 100

# Target size of one suffix array. An anchor with more windows than this is treated as a hot key.
SUFFIXES_PER_ARRAY = 100_000

_MAX_BATCH_BYTES = 16 * 1024 * 1024
_SUFFIX_ARRAYS_PER_HOT_BATCH = 32

# A segment row covers only those of its windows whose hash modulo ``parts`` equals ``part``.
# A row with null ``bytes`` is a run of windows already known to be duplicates.
_SEGMENT_SCHEMA = "anchor long, parts long, part long, doc_id long, start long, windows long, bytes binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    length: int = MIN_REPEAT_LENGTH,
    suffixes_per_array: int = SUFFIXES_PER_ARRAY,
) -> DataFrame:
    """Return one row per ``doc_id`` with its ``n_bytes``, ``removed`` spans and ``kept`` bytes.

    Texts are processed in full as UTF-8, and matches never cross documents. Occurrences are ordered
    by id, then by start offset; matches may overlap and are evaluated against the original input.
    Spans are maximal ranges with a ``start`` and an exclusive ``end``. They may split a multi-byte
    character, so ``kept`` is binary.

    Null texts are treated as empty, and texts shorter than ``length`` are unchanged. Rows with a
    null id are dropped, and for duplicate ids the text that sorts first is used. Other columns are
    ignored.
    """
    if length < 1:
        raise ValueError("length must be positive")
    texts = deduplicate_by_key(docs.select("doc_id", "text"), "doc_id", "text").select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("bytes")
    )
    long_texts = texts.filter(F.length("bytes") >= length)
    duplicate_docs = _find_duplicate_documents(long_texts)
    candidates = _find_candidate_segments(
        long_texts.join(duplicate_docs, "doc_id", "left_anti"), length
    )
    duplicate_windows = _find_duplicate_windows(
        candidates, texts, length, suffixes_per_array
    )
    spans = duplicate_windows.selectExpr(
        "doc_id", "start", f"start + windows + {length - 1} AS end"
    )
    return _remove_spans(
        texts, spans.union(duplicate_docs.selectExpr("doc_id", "0", "size"))
    )


def _find_duplicate_documents(texts: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and ``size`` of each document that duplicates one with a smaller id."""
    digests = checkpoint(
        texts.selectExpr(
            "doc_id", "length(bytes) AS size", "unhex(sha2(bytes, 256)) AS digest"
        )
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    duplicates = digests.join(
        prepare_join_side(groups.filter("n > 1")), "digest"
    ).filter("doc_id > first")
    return prepare_join_side(duplicates.select("doc_id", "size"))


def _find_candidate_segments(texts: DataFrame, length: int) -> DataFrame:
    """Return the segments whose anchor occurs more than once in the corpus."""
    schema = (
        "anchor long, salt int, recurs boolean, doc_id long, start int, windows int"
    )
    segments = texts.mapInArrow(partial(_split_into_segments, length=length), schema)
    anchor_count = count("*").over(Window.partitionBy("anchor", "salt"))
    candidates = segments.withColumn("met", anchor_count).filter("recurs OR met > 1")
    return checkpoint(candidates.select("anchor", "doc_id", "start", "windows"))


def _find_duplicate_windows(
    candidates: DataFrame, texts: DataFrame, length: int, size: int
) -> DataFrame:
    """Return runs of duplicate windows as a ``start`` and a ``windows`` count. Runs may overlap."""
    part_counts = candidates.groupBy("anchor").agg(
        ceil(F.sum("windows") / size).alias("parts")
    )
    segments = candidates.join(
        prepare_join_side(part_counts.filter("parts > 1")), "anchor", "left"
    )
    # Aggregate to one row per document first, because a join copies the text into every output row.
    segment_list = sort_array(
        collect_list(struct("start", "windows", "anchor", "parts"))
    )
    by_document = (
        segments.groupBy("doc_id")
        .agg(segment_list.alias("stretches"))
        .join(texts, "doc_id")
    )
    # Sorting also keeps the map-side deduplication deterministic across task retries.
    reduced = by_document.sortWithinPartitions("doc_id").mapInArrow(
        lambda batches: _reduce_hot_segments(
            _attach_segment_bytes(batches, length), length, size
        ),
        _SEGMENT_SCHEMA,
    )
    partitioned = reduced.repartition("anchor", "part")
    partitioned = partitioned.sortWithinPartitions("anchor", "part", "doc_id", "start")
    return partitioned.mapInArrow(
        partial(_find_duplicates_in_partition, length=length, size=size),
        _SEGMENT_SCHEMA,
    )


def _remove_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent ``spans`` and remove them from its bytes."""
    doc_window = Window.partitionBy("doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    # A span that starts past all earlier ones begins a merged span and records the previous end.
    boundary = expr("if(reach IS NULL OR start > reach, struct(start, reach), NULL)")
    merged_spans = spans.withColumn("reach", prev_max_end).groupBy("doc_id")
    merged_spans = merged_spans.agg(
        sort_array(collect_list(boundary)).alias("gaps"), F.max("end").alias("end")
    )
    removed = """transform(coalesce(gaps, array()), (gap, n) ->
        named_struct('start', gap.start, 'end', coalesce(get(gaps, n + 1).reach, end)))"""
    annotated = texts.join(merged_spans, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(length(bytes)) AS n_bytes",
        f"{removed} AS removed",
        "bytes AS kept",
    )
    return annotated.mapInArrow(_drop_removed_spans, annotated.schema)


def _split_into_segments(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Split texts into segments by anchor.

    Segments that share an anchor within a batch are flagged as recurring. One stays unsalted to
    match the rest of the corpus; the others are salted so a frequent anchor does not cause skew.
    """
    for batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(batch["bytes"]).to_numpy(), _MAX_BATCH_BYTES
        ):
            segments = split_minimizer_spans(
                *flatten_bytes(batch["bytes"][chunk]), length
            )
            doc_ids = batch["doc_id"][chunk].to_numpy()[segments.text]
            order = np.argsort(segments.anchor)
            duplicate_idx = np.flatnonzero(~run_start_mask(segments.anchor[order]))
            segments.recurs[order[duplicate_idx]] = segments.recurs[
                order[duplicate_idx - 1]
            ] = True
            salt = np.zeros(len(order), np.int32)
            salt[order[duplicate_idx]] = duplicate_idx
            yield pa.record_batch(
                {
                    "anchor": segments.anchor.view(np.int64),
                    "salt": salt,
                    "recurs": segments.recurs,
                    "doc_id": doc_ids,
                    "start": segments.start.astype(np.int32),
                    "windows": segments.windows.astype(np.int32),
                }
            )


def _attach_segment_bytes(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Explode each document into one row per segment, including the segment's bytes."""
    for input_batch in batches:
        for chunk in chunk_slices(
            pc.binary_length(input_batch["bytes"]).to_numpy(), _MAX_BATCH_BYTES // 16
        ):
            batch = input_batch[chunk]
            data, bounds = flatten_bytes(batch["bytes"])
            doc_idx, _ = expand_group_indices(
                pc.list_value_length(batch["stretches"]).to_numpy()
            )
            start, windows, anchor, parts = batch["stretches"].flatten().flatten()
            byte_starts = bounds[doc_idx] + start.to_numpy()
            byte_ends, text = (
                byte_starts + windows.to_numpy() + length - 1,
                data.tobytes(),
            )
            yield _build_segment_batch(
                anchor=anchor,
                parts=parts.fill_null(1),
                part=np.zeros(len(doc_idx), np.int64),
                doc_id=batch["doc_id"].take(doc_idx),
                start=start,
                windows=windows,
                content=[
                    text[begin:end]
                    for begin, end in zip(byte_starts.tolist(), byte_ends.tolist())
                ],
            )


def _reduce_hot_segments(
    batches: Iterator[pa.RecordBatch], length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Pass regular segments through and buffer hot ones for ``_split_hot_segments``."""
    buffer, buffered_windows = [], 0
    for batch in batches:
        is_hot = batch["parts"].to_numpy() > 1
        yield batch.filter(~is_hot)
        buffer.append(batch.filter(is_hot))
        buffered_windows += buffer[-1]["windows"].to_numpy().sum()
        if buffered_windows >= size * _SUFFIX_ARRAYS_PER_HOT_BATCH:
            yield from _split_hot_segments(pa.concat_batches(buffer), length, size)
            buffer, buffered_windows = [], 0
    if buffered_windows:
        yield from _split_hot_segments(pa.concat_batches(buffer), length, size)


def _split_hot_segments(
    hot_segments: pa.RecordBatch, length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Emit local duplicates, then replicate each segment to the parts of its remaining windows."""
    order = np.argsort(hot_segments["anchor"].to_numpy(), kind="stable")
    for chunk in chunk_slices(hot_segments["windows"].to_numpy()[order], size):
        segments = hot_segments.take(order[chunk])
        row_idx, offset = expand_group_indices(segments["windows"].to_numpy())
        is_duplicate = _flag_duplicate_windows(segments, row_idx, offset, length)
        yield _build_duplicate_runs(
            segments, row_idx[is_duplicate], offset[is_duplicate]
        )
        row_idx = row_idx[~is_duplicate]
        offset = offset[~is_duplicate]
        part_row_keys = np.unique(
            _hash_windows_to_parts(segments, row_idx, offset, length) * len(segments)
            + row_idx
        )
        part, row_idx = np.divmod(part_row_keys, len(segments))
        yield segments.take(row_idx).set_column(
            segments.column_names.index("part"), "part", pa.array(part)
        )


def _find_duplicates_in_partition(
    batches: Iterator[pa.RecordBatch], length: int, size: int
) -> Iterator[pa.RecordBatch]:
    """Find duplicate windows in sorted segments. Each (anchor, part) group must be complete."""
    for segments in _batch_for_suffix_arrays(batches, size):
        yield segments.filter(segments["bytes"].is_null())
        segments = segments.filter(segments["bytes"].is_valid())
        if len(segments):
            row_idx, offset = expand_group_indices(segments["windows"].to_numpy())
            if pc.max(segments["parts"]).as_py() > 1:
                in_part = (
                    _hash_windows_to_parts(segments, row_idx, offset, length)
                    == segments["part"].to_numpy()[row_idx]
                )
                row_idx = row_idx[in_part]
                offset = offset[in_part]
            is_duplicate = _flag_duplicate_windows(segments, row_idx, offset, length)
            yield _build_duplicate_runs(
                segments, row_idx[is_duplicate], offset[is_duplicate]
            )


def _batch_for_suffix_arrays(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted segments to about ``size`` windows, keeping (anchor, part) groups intact."""
    for segments, bounds in rebatch_by_group(batches, ["anchor", "part"]):
        window_counts = np.add.reduceat(segments["windows"].to_numpy(), bounds[:-1])
        yield from (
            segments[bounds[chunk.start] : bounds[chunk.stop]]
            for chunk in chunk_slices(window_counts, size)
        )


def _flag_duplicate_windows(
    segments: pa.RecordBatch, row_idx: np.ndarray, offset: np.ndarray, length: int
) -> np.ndarray:
    """Flag duplicate windows. Identical windows share an anchor, so they are in corpus order."""
    data, bounds = flatten_bytes(segments["bytes"])
    return longest_previous_factors(data, bounds[row_idx] + offset, length) >= length


def _hash_windows_to_parts(
    segments: pa.RecordBatch, row_idx: np.ndarray, offset: np.ndarray, length: int
) -> np.ndarray:
    data, bounds = flatten_bytes(segments["bytes"])
    hashes = rolling_hashes(data, length)[bounds[row_idx] + offset] >> 24
    return hashes.astype(np.int64) % segments["parts"].to_numpy()[row_idx]


def _build_duplicate_runs(
    segments: pa.RecordBatch, row_idx: np.ndarray, offset: np.ndarray
) -> pa.RecordBatch:
    """Collapse duplicate windows into runs, keyed by position since they need no co-location."""
    run_starts = np.flatnonzero(
        run_start_mask(row_idx, offset - np.arange(len(offset)))
    )
    doc_ids = segments["doc_id"].to_numpy()[row_idx[run_starts]]
    starts = segments["start"].to_numpy()[row_idx[run_starts]] + offset[run_starts]
    return _build_segment_batch(
        anchor=doc_ids,
        parts=np.ones(len(doc_ids), np.int64),
        part=starts,
        doc_id=doc_ids,
        start=starts,
        windows=np.diff(run_starts, append=len(row_idx)),
        content=[None] * len(doc_ids),
    )


def _build_segment_batch(
    content: list[bytes | None], **int_columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    columns = {
        name: np.asarray(values, np.int64) for name, values in int_columns.items()
    }
    return pa.record_batch({**columns, "bytes": pa.array(content, pa.binary())})


def _drop_removed_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        has_removals = pc.greater(pc.list_value_length(batch["removed"]), 0)
        affected, cleaned = batch.filter(has_removals), []
        for original, spans in zip(affected["kept"], affected["removed"]):
            text = original.as_py()
            bounds = [
                0,
                *(bound for span in spans.as_py() for bound in span.values()),
                len(text),
            ]
            cleaned.append(
                b"".join(
                    text[start:end] for start, end in zip(bounds[::2], bounds[1::2])
                )
            )
        texts = pc.replace_with_mask(
            batch["kept"], has_removals, pa.array(cleaned, batch["kept"].type)
        )
        yield batch.drop_columns("kept").append_column("kept", texts)

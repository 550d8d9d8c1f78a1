"""Exact substring deduplication: remove long repeated strings from a corpus using suffix arrays.

A global suffix array would shuffle many bytes per byte of text. However, only suffixes with the
same first `min_bytes` need to be compared, and those share an anchor (see `passages`). Spark
therefore partitions the suffixes by anchor, as passages, and each task sorts its partition blockwise
with a difference cover (see `suffix_sort`). Suffixes that tie in the sort order are the repeats.

Three optimizations keep the load balanced. Passages with no possible match under their anchor are
filtered out. Identical passages are counted and deduplicated before the shuffle. Skewed anchors,
with more text than one task's share, are split again using longer anchors, up to the window size.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachtally.llm.arrays import concat_ranges
from coachtally.llm.batches import flat_bytes, whole_groups
from coachtally.llm.expressions import byte_range, evaluate_once, text_or_empty
from coachtally.llm.passages import MAX_WINDOW, extract_passages
from coachtally.llm.suffix_sort import tie_mask, iter_sorted_buckets
from coachtally.operators.columns import quoted
from coachtally.operators.joins import lookup_join
from coachtally.operators.skew import num_shuffle_partitions
from coachtally.sources.storage import materialize, materialize_with_metrics

_TEXT_KEY = ["id", "tag"]
_PASSAGE_KEY = ["anchor", "digest"]
_BLOCK_BYTES = 1 << 18


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    whole_characters: bool = False,
    max_anchor_bytes: int = 4 << 20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every substring of at least `min_bytes` UTF-8 bytes that occurs more than once.

    Occurrences may overlap or be in different documents, but never cross a document boundary.
    All occurrences are removed, and matches are computed on the original input.

    Every row is returned with two added columns, replacing any with the same names: `removed_spans`,
    the maximal removed ranges as zero-based `(start, end)` byte offsets, and `kept`, the remaining
    bytes. Null text is treated as empty, and text shorter than `min_bytes` is unchanged. The integer
    ids may be null or non-unique; duplicate rows count as repeats like any others.

    Args:
        whole_characters: Expand spans to character boundaries so that `kept` is valid UTF-8.
        max_anchor_bytes: Maximum bytes of text to sort at once for a single anchor. Does not
            affect the result.
    """
    if not 2 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 2 to {MAX_WINDOW}")
    # Key each text by id and content hash (`tag`) to distinguish rows with null or duplicate ids.
    other_columns = [name for name in documents.columns if name != text_column]
    texts = documents.select(
        F.zeroifnull(F.col(quoted(id_column)).cast("bigint")).alias("id"),
        F.xxhash64(text_or_empty(text_column)).alias("tag"),
        text_or_empty(text_column).alias("text"),
        F.col(quoted(text_column)).isNotNull().alias("has_text"),
        F.struct(*map(quoted, other_columns)).alias("others"),
    )
    anchor_sizes = sorted({-(-min_bytes // 6), min_bytes - min_bytes // 6, min_bytes})
    spans = _find_repeated_spans(texts, min_bytes, anchor_sizes, max_anchor_bytes)
    text_bytes = F.col("text").cast("binary")
    removed_spans = F.coalesce("spans", F.array())
    if whole_characters:
        removed_spans = _merged(
            evaluate_once(
                text_bytes, lambda data: _expand_to_char_boundaries(removed_spans, data)
            )
        )
    columns = {name: F.col("others")[name] for name in other_columns}
    columns[text_column] = F.when(F.col("has_text"), F.col("text"))
    added_columns = ("removed_spans", "kept")
    passthrough_columns = [
        columns[name].alias(name)
        for name in documents.columns
        if name.lower() not in added_columns
    ]
    return (
        texts.join(spans.hint("merge"), _TEXT_KEY, "left")
        .withColumn("removed_spans", removed_spans)
        .withColumn(
            "kept",
            evaluate_once(
                text_bytes, lambda data: _remove_spans(F.col("removed_spans"), data)
            ),
        )
        .select(*passthrough_columns, *added_columns)
    )


def strip_repeats_from_documents(
    documents: DataFrame,
    min_bytes: int = 200,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Apply `remove_repeats` to the text column, returning only the input columns.

    Only whole characters are removed. Documents whose text is removed entirely are dropped; those
    that were already null or empty are kept.
    """
    aliases = {
        name: f"column{position}" for position, name in enumerate(documents.columns)
    }
    text_alias = aliases[text_column]
    deduplicated = remove_repeats(
        documents.toDF(*aliases.values()),
        min_bytes,
        whole_characters=True,
        id_column=aliases[id_column],
        text_column=text_alias,
    )
    first_span = F.get("removed_spans", 0)
    is_fully_removed = (
        first_span.end - first_span.start == F.octet_length(text_alias)
    ).eqNullSafe(True)
    cleaned_text = F.when(F.col(text_alias).isNotNull(), F.col("kept").cast("string"))
    return (
        deduplicated.filter(~is_fully_removed)
        .withColumn(text_alias, cleaned_text)
        .select(*aliases.values())
        .toDF(*aliases)
    )


def _find_repeated_spans(
    texts: DataFrame,
    window_bytes: int,
    anchor_sizes: Sequence[int],
    max_anchor_bytes: int,
) -> DataFrame:
    """Return `(id, tag, spans)` for each text with repeated windows, merged into maximal spans."""
    anchor_bytes, *longer_anchor_sizes = anchor_sizes
    passages = _filter_candidate_passages(
        extract_passages(texts, window_bytes, anchor_bytes)
    )
    metadata_columns = ("id", "tag", "start", "length", "periodic")
    distinct_passages = materialize(
        passages.groupBy(_PASSAGE_KEY).agg(
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in metadata_columns),
        ),
        "distinct-passages",
    )
    anchors, metrics = materialize_with_metrics(
        distinct_passages.groupBy("anchor")
        .agg(_can_repeat().alias("can_repeat"), F.sum("length").alias("bytes"))
        .filter("can_repeat")
        .select("anchor", "bytes"),
        "anchors",
        total=F.zeroifnull(F.sum("bytes")),
        largest=F.zeroifnull(F.max("bytes")),
    )
    bytes_per_partition = max(
        metrics["total"] // num_shuffle_partitions(texts), _BLOCK_BYTES
    )
    skew_threshold = min(bytes_per_partition, max_anchor_bytes)
    anchors = anchors.select(
        "anchor", (F.col("bytes") > skew_threshold).alias("crowded")
    )
    candidates = _with_passage_bytes(
        lookup_join(distinct_passages, anchors, "anchor", row_id="digest"), texts
    )

    if metrics["largest"] > skew_threshold and longer_anchor_sizes:
        candidates = materialize(candidates, "passage-bytes")
        skewed_passages = (
            candidates.filter("crowded")
            .select(*_PASSAGE_KEY, "text")
            .toDF(*_TEXT_KEY, "text")
        )
        skewed_spans = _find_repeated_spans(
            skewed_passages, window_bytes, longer_anchor_sizes, max_anchor_bytes
        )
        matching_spans = _find_matching_spans(
            candidates.filter(~F.col("crowded")), window_bytes
        ).union(skewed_spans.select(*_TEXT_KEY, F.inline("spans")))
    else:
        matching_spans = _find_matching_spans(candidates, window_bytes)
    duplicate_spans = distinct_passages.filter(F.col("copies") > 1).select(
        *_PASSAGE_KEY, F.lit(0), "length"
    )

    matches = lookup_join(
        passages,
        matching_spans.union(duplicate_spans),
        _PASSAGE_KEY,
        spread_by=["id", "start"],
        sized_like=distinct_passages,
    )
    span = _span(F.col("start") + F.col("from"), F.col("start") + F.col("to"))
    return matches.groupBy(_TEXT_KEY).agg(_merged(F.collect_set(span)).alias("spans"))


def _can_repeat() -> Column:
    """Return an aggregate that checks whether an anchor's passages can contain a repeated window."""
    return F.sum(1 + F.col("periodic").cast("int")) > 1


def _filter_candidate_passages(passages: DataFrame) -> DataFrame:
    passages = materialize(passages, "passages")
    shared_anchors = (
        passages.groupBy("anchor").agg(_can_repeat().alias("shared")).filter("shared")
    )
    shared_anchors = materialize(shared_anchors.select("anchor"), "shared-anchors")
    candidates = lookup_join(
        passages, shared_anchors, "anchor", "left_semi", spread_by=["id", "start"]
    )
    return materialize(candidates, "shared-passages")


def _with_passage_bytes(passages: DataFrame, texts: DataFrame) -> DataFrame:
    """Slice each passage from its source text, returning `(anchor, digest, crowded, text)`."""
    fields = [*_PASSAGE_KEY, "crowded"]
    passages_by_text = passages.groupBy(_TEXT_KEY).agg(
        F.collect_list(F.struct(*fields, "start", "length")).alias("wanted")
    )

    def slice_passages(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda passage: F.struct(
                *(passage[name].alias(name) for name in fields),
                byte_range(data, passage.start, passage.start + passage.length).alias(
                    "text"
                ),
            ),
        )

    joined = texts.join(passages_by_text.hint("merge"), _TEXT_KEY)
    return joined.select(
        F.inline(evaluate_once(F.col("text").cast("binary"), slice_passages))
    )


def _find_matching_spans(passages: DataFrame, window_bytes: int) -> DataFrame:
    """Sort passage suffixes and return `(anchor, digest, from, to)` for runs of repeated windows."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in whole_groups(batches, "anchor", _BLOCK_BYTES // window_bytes):
            data, offsets = flat_bytes(block["text"])
            suffixes = concat_ranges(offsets[:-1], np.diff(offsets) - window_bytes + 1)
            is_repeated = np.zeros(len(data), bool)
            for bucket, differs in iter_sorted_buckets(data, suffixes, window_bytes):
                is_repeated[bucket[tie_mask(differs)]] = True
            # No suffix starts at a passage's last byte, so runs never cross passage boundaries.
            starts, ends = (
                np.flatnonzero(np.diff(is_repeated, prepend=False)).reshape(-1, 2).T
            )
            row_indices = np.searchsorted(offsets, starts, "right") - 1
            yield pa.record_batch(
                {
                    "anchor": block["anchor"].take(row_indices),
                    "digest": block["digest"].take(row_indices),
                    "from": starts - offsets[row_indices],
                    "to": ends - offsets[row_indices] + window_bytes - 1,
                }
            )

    return (
        passages.select(*_PASSAGE_KEY, "text")
        .repartition(num_shuffle_partitions(passages), "anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(process_batches, "anchor long, digest long, `from` long, `to` long")
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans and return them in sorted order."""

    def merge_intervals(endpoints: Column) -> Column:
        starts, ends = endpoints.starts, endpoints.ends

        def is_gap_before(i: Column) -> Column:
            return F.coalesce(F.get(starts, i) > F.get(ends, i - 1), F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda _, i: is_gap_before(i)),
            F.filter(ends, lambda _, i: is_gap_before(i + 1)),
            _span,
        )

    starts, ends = (F.sort_array(spans[field]) for field in ("start", "end"))
    return evaluate_once(
        F.struct(starts.alias("starts"), ends.alias("ends")), merge_intervals
    )


def _span(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _expand_to_char_boundaries(spans: Column, data: Column) -> Column:
    def find_boundary(position: Column, step: int) -> Column:
        def skip_continuation_byte(offset: Column, _: Column) -> Column:
            is_continuation = byte_range(data, offset, offset + 1).between(
                F.lit(b"\x80"), F.lit(b"\xbf")
            )
            return F.when(is_continuation & (offset > 0), offset + step).otherwise(
                offset
            )

        return F.aggregate(
            F.array_repeat(F.lit(0), 3), position, skip_continuation_byte
        )

    return F.transform(
        spans,
        lambda span: _span(find_boundary(span.start, -1), find_boundary(span.end, 1)),
    )


def _remove_spans(spans: Column, data: Column) -> Column:
    """Return the bytes outside `spans`. The binary/string casts preserve partial characters."""
    gaps = F.zip_with(
        F.array_prepend(spans["end"], F.lit(0).cast("bigint")),
        F.array_append(spans["start"], F.length(data).cast("bigint")),
        lambda start, end: byte_range(data, start, end).cast("string"),
    )
    return F.concat_ws("", gaps).cast("binary")

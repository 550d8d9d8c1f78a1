"""Near-duplicate document detection using SimHash fingerprints of word shingles."""

import re
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from coachtally.llm.batches import add_columns
from coachtally.llm.expressions import text_or_empty
from coachtally.llm.pigeonring import BITS, PigeonringConfig, find_spanning_edges
from coachtally.operators.columns import quoted
from coachtally.operators.graphs import connected_components
from coachtally.operators.joins import lookup_join
from coachtally.operators.ordering import first_per_key
from coachtally.sources.storage import materialize, materialize_with_metrics

HASH_SEED = 42
_CHUNK_BYTES = 1 << 18
_WHITESPACE_PATTERN = re.compile(rb"\s")


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return `(doc_id, fingerprint, component_id)` for every row, ignoring other columns.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    smallest id in the connected component. Null or blank text has fingerprint 0 and is matched as
    usual. Rows with null or duplicate ids are each returned and grouped by their own fingerprint;
    a component with only null ids has a null `component_id`. Only distinct fingerprints are
    compared, so exact duplicates add no comparisons.
    """
    if shingle_words < 1 or not 0 <= max_distance < BITS // 2:
        raise ValueError(
            f"need a shingle of 1 word or more and a distance below {BITS // 2}"
        )

    def compute_fingerprints(texts: pa.Array) -> list[pa.Array]:
        return [
            pa.array(
                [fingerprint(t, shingle_words) for t in texts.to_pylist()], pa.int64()
            )
        ]

    text_bytes = text_or_empty(text_column).cast("binary")
    fingerprints = add_columns(
        documents,
        text_bytes,
        compute_fingerprints,
        "fingerprint long",
        keep=[id_column],
    )
    fingerprints = materialize(
        fingerprints.toDF("doc_id", "fingerprint"), "fingerprints"
    )
    distinct_fingerprints = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")),
        "distinct-prints",
    )

    config = PigeonringConfig(max_distance)
    edges = find_spanning_edges(
        distinct_fingerprints, config, config.key_length(distinct_fingerprints.count())
    )
    roots = connected_components(edges).toDF("fingerprint", "root")
    with_roots = distinct_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    with_roots = materialize(with_roots, "fingerprint-groups")
    component_ids = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    components = lookup_join(
        with_roots, component_ids, "root", row_id="fingerprint", sized_like=with_roots
    )
    groups = lookup_join(
        fingerprints,
        components,
        "fingerprint",
        spread_by=["doc_id"],
        sized_like=with_roots,
    )
    return groups.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group from `near_duplicate_groups`.

    Exactly one row per group is returned, unchanged. Null ids sort last, and ties are broken by
    text hash and then by the other columns, so the result is deterministic. Texts are shuffled
    only if the set of keys to drop is too large to broadcast.
    """
    doc_id = F.col(quoted(id_column))
    text = text_or_empty(text_column)
    key = F.struct(
        doc_id.isNull().alias("last"), doc_id.alias("id"), F.xxhash64(text).alias("tag")
    )
    groups = near_duplicate_groups(
        documents.select(key.alias("doc_id"), text.alias("text")),
        shingle_words,
        max_distance,
    )
    is_canonical = F.bool_or(F.col("doc_id") == F.col("component_id"))
    duplicate_keys, metrics = materialize_with_metrics(
        groups.groupBy(F.col("doc_id").alias("key"))
        .agg(F.count("*").alias("copies"), is_canonical.alias("leads"))
        .filter(~F.col("leads") | (F.col("copies") > 1)),
        "near-duplicates",
        repeated_leaders=F.count_if("leads"),
    )
    keyed_rows = documents.select(key, F.struct(*map(quoted, documents.columns))).toDF(
        "key", "row"
    )
    join_on_key = partial(
        lookup_join, keyed_rows, on="key", probe=duplicate_keys, probe_rows="copies"
    )
    deduplicated = join_on_key(duplicate_keys, how="left_anti")
    if metrics["repeated_leaders"]:
        other_columns = [name for name in documents.columns if name != text_column]
        tiebreakers = [F.col("row")[name].cast("string") for name in other_columns]
        tiebreakers.append(F.col("row")[text_column].isNull())
        tied_rows = join_on_key(duplicate_keys.filter("leads"), how="left_semi")
        deduplicated = deduplicated.union(
            first_per_key(tied_rows, ["key"], tiebreakers)
        )
    return deduplicated.select("row.*")


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: bits set in over half of the shingles' XXH64 hashes."""
    bit_counts = np.zeros(BITS, np.int64)
    num_shingles = 0
    for shingles in _shingles(text, shingle_words):
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def _shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield chunks of ASCII-lowercased shingles. Non-blank text with too few words is one shingle."""
    words: list[bytes] = []
    start = num_words = 0
    while start < len(text):
        whitespace_match = _WHITESPACE_PATTERN.search(text, start + _CHUNK_BYTES)
        end = whitespace_match.end() if whitespace_match else len(text)
        chunk_words = text[start:end].lower().split()
        words = words[max(0, len(words) - shingle_words + 1) :] + chunk_words
        start = end
        num_words = num_words + len(chunk_words)
        yield map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
    if 0 < num_words < shingle_words:
        yield iter([b" ".join(words)])

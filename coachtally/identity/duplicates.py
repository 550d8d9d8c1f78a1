"""Duplicate customer detection using fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.text import squeezed
from coachtally.operators.joins import lookup_join, merge
from coachtally.operators.similarity import edit_distance, find_candidate_pairs
from coachtally.plans.credit import real_customers
from coachtally.sources.storage import materialize
from coachtally.sources.tables import Source, read_table


def duplicate_customer_candidates(
    spark: SparkSession, source: Source, *, min_length: int = 5
) -> DataFrame:
    """Find pairs of real customers with the same coach and names within edit distance 1.

    Case and spaces are ignored, and names shorter than `min_length` are excluded. Matching runs on
    distinct names, so repeated names add no search cost. Only matching names are joined back to
    their records, so the expanded pairs are the result rather than a larger intermediate set.
    """
    records = (
        real_customers(read_table(spark, source, "customers"))
        .withColumns(
            {"coach_id": F.col("primary_coach_c"), "text": squeezed(F.col("name"))}
        )
        .filter(F.col("coach_id").isNotNull() & (F.length("text") >= min_length))
        .withColumn("key", F.xxhash64("coach_id", "text"))
    )
    names = records.select("key", "text", "coach_id").distinct()
    left_key = F.col("left_key")
    right_key = F.col("right_key")
    fuzzy_pairs = find_candidate_pairs(names, names, ["coach_id"]).filter(
        left_key < right_key
    )
    exact_pairs = (
        records.groupBy("key").count().filter(F.col("count") > 1).select("key", "key")
    )
    name_pairs = materialize(fuzzy_pairs.union(exact_pairs), "similar-names")

    keyed = records.select(
        "key", F.struct("id", "master_record_id", "coach_id", "text")
    )
    left_records = keyed.toDF("left_key", "one")
    right_records = keyed.toDF("right_key", "other")
    left_matches = lookup_join(left_records, name_pairs, "left_key", row_id="one.id")
    record_pairs = merge(left_matches, right_records, "right_key", "inner")

    left, right = F.col("one"), F.col("other")
    is_canonical_pair = (left_key != right_key) | (left.id < right.id)
    is_linked = left.master_record_id.eqNullSafe(
        right.id
    ) | right.master_record_id.eqNullSafe(left.id)
    return (
        record_pairs.filter(is_canonical_pair & (left.coach_id == right.coach_id))
        .select(
            F.least(left.id, right.id).alias("customer_id"),
            F.greatest(left.id, right.id).alias("other_id"),
            left.coach_id.alias("coach_id"),
            edit_distance(left.text, right.text).alias("distance"),
            is_linked.alias("already_linked"),
        )
        .dropna(subset=["distance"])
    )

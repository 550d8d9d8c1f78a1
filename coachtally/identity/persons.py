"""Identity resolution within each system, using the record links it already stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.flags import total
from coachtally.operators.graphs import connected_components, resolve_roots
from coachtally.operators.joins import lookup_join
from coachtally.sources.tables import Source, read_table, read_tables


def resolve_survivors(customers: DataFrame) -> DataFrame:
    """Add `survivor_id` and `hops` to each customer by following its `master_record_id` chain.

    A reference to an unknown ID ends the chain. Both columns are null if the chain reaches a cycle.
    Only the few records that reference a master record are included in the iterations.
    """
    master_refs = customers.select(
        F.col("id").alias("node"), F.col("master_record_id").alias("target")
    )
    existing_ids = customers.select(F.col("id").alias("target"))
    edges = lookup_join(
        master_refs.dropna(), existing_ids, "target", "left_semi", row_id="node"
    )
    roots = resolve_roots(edges)
    is_root = F.isnull("node")
    return customers.join(roots, F.col("id") == F.col("node"), "left").select(
        *customers.columns,
        F.when(is_root, F.col("id")).otherwise(F.col("root")).alias("survivor_id"),
        F.when(is_root, 0).otherwise(F.col("hops")).cast("int").alias("hops"),
    )


def resolve_subjects(outcomes: DataFrame) -> DataFrame:
    """Return outcome rows that have a subject, with `subject_id`, `participant_id` and `person_id`.

    Subjects that share a participant, directly or transitively, resolve to one person identified
    by the minimum subject ID. Each subject is linked only to its participant's minimum subject ID,
    so the edge count is linear rather than quadratic in the number of subjects per participant.
    """
    enrolments = outcomes.withColumnsRenamed(
        {
            "subject_unique_identifier": "subject_id",
            "participant_site_identifier": "participant_id",
        }
    ).filter(F.col("subject_id").isNotNull())
    shared_participants = (
        enrolments.groupBy("participant_id")
        .agg(
            F.min("subject_id").alias("smallest"), F.max("subject_id").alias("largest")
        )
        .filter(F.col("smallest") != F.col("largest"))
    )
    edges = lookup_join(
        enrolments, shared_participants, "participant_id", spread_by=["subject_id"]
    )
    clusters = connected_components(edges.select("subject_id", "smallest"))
    resolved = lookup_join(
        enrolments,
        clusters.toDF("subject_id", "person_id"),
        "subject_id",
        "left",
        spread_by=["participant_id"],
    )
    return resolved.withColumn("person_id", F.coalesce("person_id", "subject_id"))


def merged_customer_survivors(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's surviving record ID and the total meeting count for that person."""
    customers, meetings = read_tables(spark, source, "customers", "meetings")
    resolved = resolve_survivors(customers).select(
        F.col("id").alias("customer_id"), "survivor_id", "hops"
    )
    counts_by_customer = meetings.groupBy(
        F.col("customer_c").alias("customer_id")
    ).count()
    counts_by_person = (
        resolved.join(counts_by_customer, "customer_id", "left")
        .groupBy("survivor_id")
        .agg(total("count").alias("person_meetings"))
    )
    return lookup_join(
        resolved,
        counts_by_person,
        "survivor_id",
        "left",
        row_id="customer_id",
        sized_like=customers,
    ).select(*resolved.columns, "person_meetings")


def subject_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Return each subject's person ID and that person's distinct subject and participant counts."""
    outcomes = read_table(spark, source, "outcomes")
    enrolments = resolve_subjects(outcomes)
    counts_by_person = enrolments.groupBy("person_id").agg(
        F.count_distinct("subject_id").alias("subjects"),
        F.count_distinct("participant_id").alias("participants"),
    )
    subjects = enrolments.select("subject_id", "person_id").distinct()
    return lookup_join(
        subjects,
        counts_by_person,
        "person_id",
        row_id="subject_id",
        sized_like=outcomes,
    ).select("subject_id", "person_id", "subjects", "participants")

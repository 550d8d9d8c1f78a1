"""Record linkage between the customer database and the case system, which share no person ID.

Each system's records are first resolved to persons. *Match keys* are then built for each person
from their name and other attributes. A key links two persons only if it maps to exactly one person
in each system. Uniqueness is checked by aggregation, which avoids pairwise comparisons. A very
common name produces no links unless a more specific key disambiguates it.

Regardless of the key, two persons who both have coaches but none in common are never linked. A
fuzzy match (edit distance 1) requires a shared coach and a shared month, regardless of name length.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.analytics.selections import visits
from coachtally.functions.dates import to_day, start_of_month
from coachtally.functions.flags import any_not_null, flag_equals, row_sum
from coachtally.functions.meetings import AREAS, reached
from coachtally.functions.text import person_key
from coachtally.identity.persons import resolve_subjects, resolve_survivors
from coachtally.operators.columns import stack_column_groups
from coachtally.operators.joins import lookup_join
from coachtally.operators.similarity import blocked_deletions
from coachtally.plans.credit import real_customers
from coachtally.plans.outcomes import CASE_OUTCOME_DATES
from coachtally.plans.pulls import filter_valid_touchpoints
from coachtally.session import run_concurrently
from coachtally.sources.storage import materialize
from coachtally.sources.tables import Source, read_tables

# Ordered from highest to lowest confidence.
MATCH_RULES = (
    "name_coach_month",
    "name_coach",
    "similar_name_coach",
    "name_month",
    "name_only",
)
_SIDES = ("customer_id", "subject_id")

_CASE_OUTCOME_TO_AREA = {
    "debt_outcome": "debt",
    "credit_outcome": "credit",
    "asset_outcome": "assets",
    "tax_outcome": "taxes",
    "goal_outcome": "goals",
}
_PERSON_AREAS = (*AREAS, "goals")


def _activity_aggregates(timestamp_col: str) -> list[Column]:
    """Aggregate coaches and activity dates. Set sizes are bounded by coach and month counts."""
    return [
        F.collect_set("coach").alias("met"),
        F.collect_set(start_of_month(timestamp_col)).alias("months"),
        F.min(to_day(timestamp_col)).alias("first_seen"),
        F.max(to_day(timestamp_col)).alias("last_seen"),
    ]


def _union_coaches(*coach_cols: str) -> Column:
    recorded_coaches = F.array_compact(F.array(*coach_cols))
    return F.array_union(recorded_coaches, F.coalesce("met", F.array())).alias(
        "coaches"
    )


def customer_records(
    customers: DataFrame, meetings: DataFrame, coaches: DataFrame
) -> DataFrame:
    """Build a linkage record per real customer: person, name, coaches, activity and outcomes."""
    coach_lookup = coaches.select(
        F.col("coach_id").alias("primary_coach_c"), "coach_name"
    )
    meeting_coaches = coach_lookup.toDF("coach_met_with_c", "coach")
    activity = (
        lookup_join(
            visits(meetings), meeting_coaches, "coach_met_with_c", "left", row_id="id"
        )
        .groupBy(F.col("customer_id").alias("id"))
        .agg(
            *_activity_aggregates("date_time_c"),
            *(F.bool_or(reached(area)).alias(area) for area in AREAS),
        )
    )
    resolved = real_customers(resolve_survivors(customers))
    return (
        lookup_join(resolved, coach_lookup, "primary_coach_c", "left", row_id="id")
        .join(activity, "id", "left")
        .select(
            # Treat a record whose merge chain contains a cycle as a separate person.
            F.coalesce("survivor_id", "id").alias("person"),
            person_key(F.col("name")).alias("name"),
            _union_coaches("coach_name"),
            *activity.drop("id", "met").columns,
            F.lit(False).alias("goals"),
        )
    )


def build_subject_records(
    outcomes: DataFrame, touchpoints: DataFrame, coaches: DataFrame
) -> DataFrame:
    """Build a linkage record per case system enrolment, matching the `customer_records` schema."""
    keyed_coaches = coaches.withColumn(
        "key", person_key(F.coalesce("staff_name", "coach_name"))
    )
    coach_lookup = keyed_coaches.groupBy("key").agg(F.min("coach_name").alias("coach"))
    staff = touchpoints.select("last_updated_by").distinct()
    staff = staff.withColumn("key", person_key(F.col("last_updated_by"))).join(
        coach_lookup, "key"
    )
    contacts = lookup_join(
        filter_valid_touchpoints(touchpoints),
        materialize(staff.drop("key"), "staff"),
        "last_updated_by",
        "left",
        spread_by=["date_taken"],
    )
    activity = contacts.groupBy("participant_id").agg(
        *_activity_aggregates("date_taken")
    )
    enrolments = lookup_join(
        resolve_subjects(outcomes),
        activity,
        "participant_id",
        "left",
        spread_by=["subject_id"],
    )
    staff_cols = ("assigned_staff", "last_updated_by")
    for staff_col in staff_cols:
        enrolments = lookup_join(
            enrolments.withColumn(staff_col, person_key(F.col(staff_col))),
            coach_lookup.toDF(staff_col, f"{staff_col}_coach"),
            staff_col,
            "left",
            spread_by=["subject_id"],
        )
    outcome_flags = {
        area: any_not_null(*CASE_OUTCOME_DATES[flag])
        for flag, area in _CASE_OUTCOME_TO_AREA.items()
    }
    return enrolments.select(
        F.col("person_id").alias("person"),
        person_key(F.col("name")).alias("name"),
        _union_coaches(*(f"{staff_col}_coach" for staff_col in staff_cols)),
        "months",
        F.least("first_seen", "date_taken").alias("first_seen"),
        F.greatest("last_seen", "date_taken").alias("last_seen"),
        *(outcome_flags.get(area, F.lit(False)).alias(area) for area in _PERSON_AREAS),
    )


def build_exact_match_keys(
    records: DataFrame, other_records: DataFrame, id_col: str
) -> DataFrame:
    """Build each person's exact-name match keys: the rule's `rank` and a hash of its attributes.

    Keys are built only for names that also appear in `other_records`.
    `id_col` names the output person ID column, which identifies the source system.
    """
    named_records = records.filter(F.col("name").isNotNull())
    months = F.coalesce("months", F.array())

    def hash_with_name(values: Column | str, *extra_cols: Column) -> Column:
        return F.transform(values, lambda value: F.xxhash64("name", value, *extra_cols))

    keys_by_rule = {
        "name_coach_month": F.flatten(
            F.transform("coaches", lambda c: hash_with_name(months, c))
        ),
        "name_coach": hash_with_name("coaches"),
        "name_month": hash_with_name(months),
        "name_only": F.array(F.xxhash64("name")),
    }
    exact_keys = (
        lookup_join(
            named_records,
            other_records.select("name").distinct(),
            "name",
            spread_by=["person"],
        )
        .select(
            "*",
            stack_column_groups(
                "rule", {rule: {"keys": keys} for rule, keys in keys_by_rule.items()}
            ),
        )
        .select("person", "rule", F.explode("keys").alias("key"))
    )
    rank = (F.array_position(F.lit(list(MATCH_RULES)), F.col("rule")) - 1).cast("int")
    return exact_keys.select(F.col("person").alias(id_col), "key", rank.alias("rank"))


def build_fuzzy_match_keys(customers: DataFrame, subjects: DataFrame) -> DataFrame:
    """Build both systems' keys for names within edit distance 1. See `build_exact_match_keys`.

    Each name generates two keys per character and few of them match, so keys are pruned in the
    task that generates them. Only the minimum and maximum person ID per key and system are kept,
    which is enough to check whether the key is unique.
    """
    customer_names, subject_names = (
        records.filter(F.col("name").isNotNull() & (F.size("months") > 0)).select(
            F.col("person").alias(id_col), "name", F.explode("coaches").alias("coach")
        )
        for id_col, records in zip(_SIDES, (customers, subjects))
    )
    names_by_coach = customer_names.unionByName(subject_names, allowMissingColumns=True)
    # Substitution: both names drop the same position. Insertion or deletion: one name is unchanged.
    deletion_positions = F.sequence("first_gap", "last_gap")
    shorter_side_code = F.when(
        (F.col("first_gap") == 0) == F.isnotnull(_SIDES[0]), -1
    ).otherwise(-2)
    edit_codes = F.explode(F.array_append(deletion_positions, shorter_side_code))
    colocated_keys, distributed_keys = (
        variants.withColumn("mistake", edit_codes).withColumn(
            "key", F.xxhash64("remainder", "mistake")
        )
        for variants in blocked_deletions(names_by_coach, "name", ["coach"])
    )

    id_bounds = (
        F.struct(*(agg_fn(id_col).alias(id_col) for id_col in _SIDES))
        for agg_fn in (F.min, F.max)
    )
    # A key whose records all have the same name is redundant with that name's zero-edit key.
    names_differ = F.min(F.xxhash64("name")) != F.max(F.xxhash64("name"))
    pruned_keys = (
        colocated_keys.groupBy(
            "block", "key", (F.col("mistake") == 0).alias("faultless")
        )
        .agg(F.array(*id_bounds).alias("holders"), names_differ.alias("names_differ"))
        .filter(F.col("faultless") | F.col("names_differ"))
        .select("key", F.inline(F.array_distinct("holders")))
        .dropna(subset=list(_SIDES))
    )
    rank = F.lit(MATCH_RULES.index("similar_name_coach"))
    return pruned_keys.union(distributed_keys.select(pruned_keys.columns)).withColumn(
        "rank", rank
    )


def _filter_consistent_links(candidates: DataFrame, *systems: DataFrame) -> DataFrame:
    """Keep candidate links that pass the person-level coach and month overlap checks."""
    for id_col, records in zip(_SIDES, systems):
        months = F.coalesce("months", F.array()).alias("months")
        attributes = records.select(
            F.col("person").alias(id_col),
            F.inline_outer(F.arrays_zip("coaches", months)),
        )
        profile = F.struct(
            *(F.collect_set(attr).alias(attr) for attr in ("coaches", "months"))
        )
        candidates = candidates.join(
            attributes.groupBy(id_col).agg(profile.alias(f"of_{id_col}")), id_col
        )
    customer, subject = (F.col(f"of_{id_col}") for id_col in _SIDES)
    either_lacks_coach = F.least(F.size(customer.coaches), F.size(subject.coaches)) == 0
    is_exact_match = F.col("rank") != MATCH_RULES.index("similar_name_coach")
    return candidates.filter(
        either_lacks_coach | F.arrays_overlap(customer.coaches, subject.coaches)
    ).filter(is_exact_match | F.arrays_overlap(customer.months, subject.months))


def link_persons(customers: DataFrame, subjects: DataFrame) -> DataFrame:
    """Return one-to-one links `(customer_id, subject_id, match_rule)` between the two systems.

    A link is kept only if it is the unique best match for both persons.
    """
    keys = build_exact_match_keys(customers, subjects, _SIDES[0]).unionByName(
        build_exact_match_keys(subjects, customers, _SIDES[1]), allowMissingColumns=True
    )
    candidates = (
        keys.unionByName(build_fuzzy_match_keys(customers, subjects))
        .groupBy("rank", "key")
        .agg(
            *(
                F.when(F.min(id_col) == F.max(id_col), F.min(id_col)).alias(id_col)
                for id_col in _SIDES
            )
        )
        .dropna(subset=list(_SIDES))
        .groupBy(*_SIDES)
        .agg(F.min("rank").alias("rank"))
        .transform(_filter_consistent_links, customers, subjects)
    )

    # Rank the links for each person on both sides and keep mutual best matches without ties.
    link = F.struct(*_SIDES)
    best_match = F.min(F.struct("rank", link.alias("link")))
    last_tied_match = F.max(F.struct(-F.col("rank"), link.alias("link")))
    ids_by_side = {
        id_col: {"chooser": F.col(id_col).cast("string")} for id_col in _SIDES
    }
    return (
        candidates.select("*", stack_column_groups("side", ids_by_side))
        .groupBy("side", "chooser")
        .agg(best_match.alias("choice"), last_tied_match["link"].alias("rival"))
        .filter(F.col("choice.link") == F.col("rival"))
        .groupBy("choice")
        .count()
        .filter(F.col("count") == len(_SIDES))
        .select(
            "choice.link.*",
            F.lit(list(MATCH_RULES))[F.col("choice.rank")].alias("match_rule"),
        )
    )


def _aggregate_by_person(
    records: DataFrame, id_col: str, summary_col: str
) -> DataFrame:
    summary = F.struct(
        F.count("*").alias("records"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *(F.bool_or(area).alias(area) for area in _PERSON_AREAS),
    )
    return records.groupBy(F.col("person").alias(id_col)).agg(
        summary.alias(summary_col)
    )


def cross_system_person_linkage(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per person served in either system, counting each outcome area once.

    `customer_id` is the person's surviving customer ID and `subject_id` is their minimum subject
    ID. One of them is null if the person appears in only one system. `match_rule` identifies the
    rule that produced the link, so users can filter out lower-confidence matches.
    """
    customers, meetings, outcomes, touchpoints, coaches = read_tables(
        spark, source, "customers", "meetings", "outcomes", "touchpoints", "coaches"
    )
    crm_records, case_records = run_concurrently(
        spark,
        [
            lambda: materialize(
                customer_records(customers, meetings, coaches), "customers"
            ),
            lambda: materialize(
                build_subject_records(outcomes, touchpoints, coaches), "subjects"
            ),
        ],
    )
    # Exclude unlinked customers from the second join because their `subject_id` join key is null.
    links = materialize(link_persons(crm_records, case_records), "links")
    crm_persons = _aggregate_by_person(crm_records, "customer_id", "database")
    linked_persons = crm_persons.join(links, "customer_id")
    all_persons = (
        _aggregate_by_person(case_records, "subject_id", "cases")
        .join(linked_persons, "subject_id", "left")
        .unionByName(
            crm_persons.join(links, "customer_id", "left_anti"),
            allowMissingColumns=True,
        )
    )
    outcome_flags = (
        (flag_equals(f"database.{area}", True) | flag_equals(f"cases.{area}", True))
        .cast("int")
        .alias(area)
        for area in _PERSON_AREAS
    )
    return all_persons.select(
        "customer_id",
        "subject_id",
        "match_rule",
        F.zeroifnull("database.records").alias("customer_records"),
        F.zeroifnull("cases.records").alias("outcome_rows"),
        F.least("database.first_seen", "cases.first_seen").alias("first_seen"),
        F.greatest("database.last_seen", "cases.last_seen").alias("last_seen"),
        *outcome_flags,
    ).withColumn("total_outcomes", row_sum(_PERSON_AREAS))

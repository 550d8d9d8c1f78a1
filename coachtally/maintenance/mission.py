"""Incremental refresh of the stored mission flags for customers affected by edits."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coachtally.functions.flags import flag_equals
from coachtally.functions.meetings import AREAS, reached
from coachtally.maintenance.edits import EDIT_INPUTS
from coachtally.maintenance.ledger import LedgerTotals
from coachtally.operators.joins import lookup_join
from coachtally.plans import service
from coachtally.settings import DEFAULT_SETTINGS, Settings
from coachtally.sources.keyed_table import TOMBSTONE_COLUMN, KeyedTable
from coachtally.sources.storage import output_folder
from coachtally.sources.tables import Source, merge_requirements, read_validated_tables

REFRESH_INPUTS = merge_requirements(service.SERVICE_INPUTS, EDIT_INPUTS)


def _with_entry(
    meetings: DataFrame, coaches: DataFrame, settings: Settings
) -> DataFrame:
    """Add `entry`, each meeting's contribution to its customer's totals.

    Customer eligibility is checked later, when the flags are computed.
    """
    qualifies, requires_real_customer = service.qualifying_rule(settings)
    coach_lookup = coaches.select(
        F.col("coach_id").alias("coach_met_with_c"), "coach_id"
    )
    entry = F.struct(
        F.col("customer_c").alias("customer_id"),
        requires_real_customer.alias("needs_real"),
        *(reached(area).cast("int").alias(area) for area in AREAS),
    )
    is_eligible = qualifies & F.isnotnull("coach_id") & F.isnotnull("customer_c")
    joined = lookup_join(
        meetings, coach_lookup, "coach_met_with_c", "left", row_id="id"
    )
    return joined.withColumn("entry", F.when(is_eligible, entry))


def incremental_mission_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    after_edit_id: int | None = None,
) -> DataFrame:
    """Refresh the stored `customer_mission` table and return the customers whose status changed.

    The first run stores flags for the unedited meetings, and their totals in `mission_tallies`.
    Later runs do not scan the source meetings: edits update the totals, and affected customers are
    upserted, or deleted if no qualifying meetings remain. The refresh is idempotent, so a repeat
    run returns no rows. Use a new output folder if the coach roster or rules change.

    Args:
        after_edit_id: High-water mark from an earlier run. Edits up to and including it are skipped.
    """
    tables = read_validated_tables(spark, source, REFRESH_INPUTS)
    edits = tables["meeting_edits"]
    output_path = output_folder(spark, output)
    if after_edit_id is not None:
        edits = edits.filter(F.col("edit_id") > after_edit_id)
    with_entry = partial(_with_entry, coaches=tables["coaches"], settings=settings)
    tallies = LedgerTotals(
        spark,
        f"{output_path}/mission_tallies",
        ("customer_id", "needs_real"),
        with_entry,
    )
    mission_table = KeyedTable(
        spark, f"{output_path}/customer_mission", ["customer_id"], bucketed=True
    )

    def compute_flags(totals: DataFrame) -> DataFrame:
        eligible_totals = service.of_counted_customers(totals, tables["customers"])
        return service.mission_flags(
            eligible_totals.withColumn("goals", F.lit(0)), settings
        )

    tallies.initialise(tables["meetings"])
    mission_table.upsert(compute_flags(tallies.totals.read(0)), version=0)
    start_version = mission_table.latest_version()
    # If an earlier run failed after writing its ledger, complete its batch first.
    for batch_id in range(start_version, tallies.ledger.latest_version() + 1):
        tallies.apply(edits, batch_id)
        affected_customers = (
            tallies.totals.changes(batch_id + 1).select("customer_id").distinct()
        )
        flags = compute_flags(
            tallies.totals.read(batch_id + 1, among=affected_customers)
        )
        changes = affected_customers.join(flags, "customer_id", "left")
        mission_table.upsert(
            changes.withColumn(TOMBSTONE_COLUMN, F.isnull("achieved")), batch_id + 1
        )

    updated_flags = mission_table.changes_since(start_version).select(
        "customer_id", F.col("achieved").alias("now")
    )
    return (
        updated_flags.join(
            mission_table.read(start_version, among=updated_flags),
            "customer_id",
            "left",
        )
        .select(
            "customer_id",
            flag_equals("achieved", True).alias("achieved_before"),
            flag_equals("now", True).alias("achieved_after"),
        )
        .filter(F.col("achieved_before") != F.col("achieved_after"))
    )

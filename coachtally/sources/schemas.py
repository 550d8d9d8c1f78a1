"""Schema definitions for the input tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coachtally.operators.columns import quoted

_MEETINGS = {
    "id": "bigint",
    "date_time_c": "timestamp_ntz",
    "customer_c": "bigint",
    "coach_met_with_c": "string",
    "status_c": "string",
    "type_c": "string",
    "debt_outcomes_c": "int",
    "credit_outcome_c": "boolean",
    "banking_outcome_c": "boolean",
    "assets_outcome_c": "boolean",
    "taxes_outcomes_c": "int",
    "created_date": "timestamp_ntz",
    "notes_c": "string",
}

SCHEMAS = {
    "customers": {
        "id": "bigint",
        "name": "string",
        "primary_coach_c": "string",
        "fake_customer_c": "boolean",
        "credit_score_baseline_meeting_date_c": "date",
        "credit_score_baseline_meeting_c": "bigint",
        "credit_baseline_amount_c": "double",
        "credit_active_meeting_amount_c": "double",
        "credit_score_change_c": "double",
        "credit_outcome_c": "boolean",
        "credit_outcome_meeting_number_c": "bigint",
        "credit_outcome_meeting_date_c": "date",
        "total_meetings_c": "bigint",
        "master_record_id": "bigint",
    },
    "meetings": _MEETINGS,
    "meeting_edits": {
        "edit_id": "bigint",
        "modified_date": "timestamp_ntz",
        "is_deleted": "boolean",
        **_MEETINGS,
    },
    "goals": {
        "id": "bigint",
        "customer_c": "bigint",
        "category_c": "string",
        "meeting_id": "bigint",
        "reached_date": "timestamp_ntz",
    },
    "touchpoints": {
        "participant_site_identifier": "bigint",
        "name": "string",
        "last_updated_by": "string",
        "date_taken": "timestamp_ntz",
        "monthly_net_wages": "double",
        "monthly_nonearned_income": "double",
        "credit_history_status": "string",
        "date_entered": "timestamp_ntz",
    },
    "outcomes": {
        "subject_unique_identifier": "bigint",
        "participant_site_identifier": "bigint",
        "name": "string",
        "assigned_staff": "string",
        "attributed_staff_name": "string",
        "case_notes": "string",
        "debt_active_amount": "double",
        "last_updated_by": "string",
        "date_taken": "date",
        "total_meetings": "bigint",
        "max_time_with_coach": "bigint",
        "autodeduction_date": "date",
        "saved_twice_date": "date",
        "credit_outcome_date": "date",
        "debt_outcome_date": "date",
        "goal_outcome_date": "date",
        "tax_outcome_date": "date",
    },
    "cash_value": {
        "subject_identifier": "bigint",
        "subject_name": "string",
        "date_taken": "date",
        "banking_binary": "int",
        "banking_outcome_date": "date",
        "banking_outcome_min_date": "date",
    },
    "export_files": {
        "file_id": "bigint",
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "csv_text": "string",
    },
    "coaches": {
        "coach_id": "string",
        "coach_name": "string",
        "staff_name": "string",
        "is_active": "boolean",
        "site": "string",
    },
    "annual_targets": {"measure_name": "string", "annual_target": "int"},
}

# Maps the case system's export headers to column names.
EXPORT_HEADERS = {
    "touchpoints": {
        "Participant Site Identifier": "participant_site_identifier",
        "Name": "name",
        "Last Updated By_135": "last_updated_by",
        "Date Taken_135": "date_taken",
        "Client's Monthly Net Wages:_9016": "monthly_net_wages",
        "Client's Monthly Non-Earned Income:_9095": "monthly_nonearned_income",
        "Current status of client's credit history:_8979": "credit_history_status",
    },
    "outcomes": {
        "Subject Unique Identifier": "subject_unique_identifier",
        "Participant Site Identifier": "participant_site_identifier",
        "Name": "name",
        "Assigned Staff": "assigned_staff",
        "Attributed Staff Name_135": "attributed_staff_name",
        "DebtActiveAmount": "debt_active_amount",
        "LastUpdatedBy": "last_updated_by",
        "DateTaken": "date_taken",
        "TotalMeetings": "total_meetings",
        "MaxTimeWithCoach": "max_time_with_coach",
        "AutodeductionDate": "autodeduction_date",
        "SavedTwiceDate": "saved_twice_date",
        "CreditOutcomeDate": "credit_outcome_date",
        "DebtOutcomeDate": "debt_outcome_date",
        "GoalOutcomeDate": "goal_outcome_date",
        "TaxOutcomeDate": "tax_outcome_date",
    },
    "cash_value": {
        "Subject Identifier": "subject_identifier",
        "Subject Name": "subject_name",
        "DateTaken": "date_taken",
        "BankingBinary": "banking_binary",
        "BankingOutcomeDate": "banking_outcome_date",
        "BankingOutcomeMinDate": "banking_outcome_min_date",
    },
}

# Record id and foreign key columns of the customer database. They may be numeric or strings.
RECORD_IDS = {
    "customers": ("id", "master_record_id"),
    "meetings": ("id", "customer_c"),
    "meeting_edits": ("id", "customer_c"),
    "goals": ("id", "customer_c", "meeting_id"),
}


def with_text_ids(
    table_name: str, actual_types: Mapping[str, str] | None = None
) -> dict[str, str]:
    """Return a table's declared schema with its record id columns typed as strings.

    If `actual_types` is given, only the id columns that are strings there are changed.
    """
    id_columns = (
        name
        for name in RECORD_IDS.get(table_name, ())
        if actual_types is None or actual_types.get(name) == "string"
    )
    return SCHEMAS[table_name] | dict.fromkeys(id_columns, "string")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a column-to-type mapping to a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, unlike one from `createDataFrame`."""
    fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.range(0).select(
        *(F.lit(None).cast(f.dataType).alias(f.name) for f in fields)
    )

"""Mappings from column names to the display headers used in staff reports."""

SERVICE_HEADERS = {
    "meeting_id": "id",
    "meeting_ts": "date_time_c",
    "customer_id": "customer_c",
    "coach_id": "coach_met_with_c",
    "coach": "Mgr. of SD",
    "debt": "Debt",
    "credit": "Credit",
    "banking": "Banking",
    "assets": "Assets",
    "taxes": "Taxes",
    "goals": "Goals",
    "deficit_oriented": "DeficitOriented",
    "asset_oriented": "AssetOriented",
    "achieved": "Achieved",
    "total_outcomes": "Total Outcomes",
    "achieving_mission": "Achieving Mission",
    "total_customers": "Total Customers",
    "total_meetings": "Total Meetings",
    "meetings_progress": "Meetings Progress",
    "meetings_delta": "Meetings Delta",
    "outcomes_progress": "Outcomes Progress",
    "outcomes_delta": "Outcomes Delta",
}

PULL_HEADERS = {
    "participant_id": "Participant Site Identifier",
    "name": "Name",
    "coach": "Coach",
    "monthly_wages": "Customer's Monthly Wages",
    "monthly_nonearned_income": "Customer's Monthly NonEarned Income",
    "pull_ts": "Customer Pull Dates",
    "last_pull_ts": "Date of Last Pull",
    "days_since_last_pull": "Number of Days Since Last Pull Date",
}

OUTCOME_HEADERS = {
    "subject_id": "Subject Identifier",
    "customer_name": "Customer Name",
    "coach": "Coach Met With",
    "most_recent_meeting_date": "Most Recent Meeting Date",
    "autodeduction_date": "AutodeductionDate",
    "saved_twice_date": "SavedTwiceDate",
    "credit_outcome_date": "CreditOutcomeDate",
    "debt_outcome_date": "DebtOutcomeDate",
    "goal_outcome_date": "GoalOutcomeDate",
    "tax_outcome_date": "TaxOutcomeDate",
    "banking_outcome_date": "BankingOutcomeDate",
}

MEETING_EXPORT_HEADERS = {
    "row_label": "No.",
    "meeting_id": "Meeting Id",
    "meeting_ts": "Meeting: Date and Time",
    "customer_id": "Customer Id",
    "coach_id": "Mgr. of SD",
    "notes": "Coach's Notes",
}

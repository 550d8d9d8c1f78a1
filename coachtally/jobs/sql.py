"""DuckDB reference queries that the tests compare with job results under the default settings."""

from coachtally.plans import sql as reports

RECENT_MEETINGS = f"FROM ({reports.MEETING_MASTER}) WHERE meeting_ts >= '2018-10-01'"

SERVICE_HEADLINES = f"""
SELECT coach, s.total_meetings, s.total_outcomes, s.total_customers, s.achieving_mission,
       coalesce(r.total_meetings, 0) AS recent_meetings,
       coalesce(r.total_outcomes, 0) AS recent_outcomes, meetings_progress, outcomes_progress
FROM ({reports.COACH_SCORECARD}) s
LEFT JOIN ({reports.RECENT_SCORECARD}) r USING (coach)
JOIN ({reports.TARGET_PACING}) USING (coach)
"""

_SERVICE_STAGES = {
    "meeting_extract": reports.MEETING_EXTRACT,
    "cleaned_meetings": reports.CLEANED_MEETINGS,
    "meeting_master": reports.MEETING_MASTER,
    "recent_meetings": RECENT_MEETINGS,
}

CYCLE_TABLES = {
    "credit_baselines": reports.CREDIT_BASELINE_ROSTER,
    "credit_outcomes": reports.CREDIT_OUTCOME_ROSTER,
    **_SERVICE_STAGES,
    "coach_scorecard": reports.COACH_SCORECARD,
    "recent_scorecard": reports.RECENT_SCORECARD,
    "target_pacing": reports.TARGET_PACING,
    "credit_pulls": reports.CREDIT_PULL_RECENCY,
    "all_outcomes": reports.MERGED_OUTCOMES,
    "01_outcomes": reports.OUTCOME_FLAGS,
}


def _row_counts_sql(queries: dict[str, str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{name}' AS output_name, count(*) AS row_count FROM ({query})"
        for name, query in queries.items()
    )


CYCLE_ROW_COUNTS = _row_counts_sql(CYCLE_TABLES)

SERVICE_STAGE_ROW_COUNTS = _row_counts_sql(_SERVICE_STAGES)

MERGE_INPUT_ROW_COUNTS = _row_counts_sql(
    {"outcome_dates": reports.OUTCOME_DATES, "banking_dates": reports.BANKING_DATES}
)

CUSTOMER_SNAPSHOT = f"""
SELECT * REPLACE (
    {reports.nan_as_null("credit_baseline_amount_c")} AS credit_baseline_amount_c,
    {reports.nan_as_null("credit_active_meeting_amount_c")} AS credit_active_meeting_amount_c,
    {reports.nan_as_null("credit_score_change_c")} AS credit_score_change_c)
FROM customers
"""

LABELLED_EXTRACT = f"""
SELECT row_number() OVER (ORDER BY meeting_id) - 1 AS row_label, * FROM ({reports.MEETING_EXTRACT})
"""

BANKING_SNAPSHOT = "FROM cash_value"

CREDIT_PULL_ARCHIVE = f"""
SELECT run_date, participant_id, count(*) AS pulls, max(date_taken) AS last_pull_ts,
       {reports.days_between_sql("last_pull_ts", "run_date::TIMESTAMP")} AS days_since_last_pull
FROM ({reports.ACTIVE_PULLS})
JOIN (VALUES (DATE '2018-09-17'), (DATE '2018-10-01'), (DATE '2018-10-15')) runs(run_date)
  ON date_entered < run_date
WHERE participant_id IS NOT NULL GROUP BY run_date, participant_id
"""

NUMBERED_MEETINGS = """
SELECT row_number() OVER (ORDER BY id) - 1 AS row_label, id AS meeting_id,
       date_time_c AS meeting_ts, customer_c AS customer_id,
       nullif(coach_met_with_c, '') AS coach_id, nullif(notes_c, '') AS notes
FROM meetings
"""

_DELIVERED_LINES = r"""
WITH lines AS (
    SELECT file_id, unnest(parts) AS line, generate_subscripts(parts, 1)::INT AS line_no
    FROM (SELECT file_id,
                 regexp_split_to_array(
                     regexp_replace(coalesce(csv_text, ''), '^\x{FEFF}', ''), '\r?\n') AS parts
          FROM export_files)
), split AS (
    SELECT *, regexp_full_match(line || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') AS closed,
           CASE WHEN line = '' THEN [] ELSE [
               CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
               FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*||.+),', 1)
           ] END AS fields
    FROM lines
), headers AS (
    SELECT file_id, fields AS header,
           ['Participant Site Identifier', 'Name', 'Last Updated By_135', 'Date Taken_135',
            'Client''s Monthly Net Wages:_9016', 'Client''s Monthly Non-Earned Income:_9095',
            'Current status of client''s credit history:_8979'] AS required
    FROM split WHERE line_no = 1
), verdicts AS (
    SELECT *, [list_position(header, name) FOR name IN required] AS positions,
           len([name FOR name IN required IF NOT list_contains(header, name)])::INT
               AS missing_headers,
           len([name FOR name IN required IF len([f FOR f IN header IF f = name]) > 1])::INT
               AS repeated_headers,
           len([f FOR f IN header IF NOT list_contains(required, f)])::INT AS extra_headers
    FROM headers
)
"""

EXPORT_HEADER_CHECK = f"""{_DELIVERED_LINES}
SELECT file_id, missing_headers, repeated_headers, extra_headers,
       missing_headers + repeated_headers = 0 AS accepted,
       accepted AND positions <> list_sort(positions) AS reordered
FROM verdicts
"""

_ISO_TIME = r"""
CASE WHEN strftime(try_strptime(v[4], '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S') = v[4]
     THEN try_strptime(v[4], '%Y-%m-%d %H:%M:%S') END
"""

_SPREADSHEET_TIME = rf"""
CASE WHEN regexp_full_match(v[4], '\d{{5}}') THEN TIMESTAMP '1899-12-30' + to_days(v[4]::INT)
     WHEN regexp_full_match(v[4], '\d\d?/\d\d?/\d{{4}}( \d\d?:\d\d)?')
     THEN try_strptime(v[4], ['%m/%d/%Y', '%m/%d/%Y %H:%M']) ELSE {_ISO_TIME} END
"""


def _delivered_touchpoints_sql(timestamp_expr: str) -> str:
    return rf"""{_DELIVERED_LINES}, bound AS (
    SELECT file_id, line_no, [nullif(fields[place], '') FOR place IN positions] AS v
    FROM split JOIN verdicts USING (file_id)
    WHERE line_no > 1 AND missing_headers + repeated_headers = 0
      AND closed AND len(fields) = len(header)
)
SELECT file_id, line_no, try_cast(v[1] AS BIGINT) AS participant_site_identifier, v[2] AS name,
       v[3] AS last_updated_by, {timestamp_expr} AS date_taken,
       try_cast(v[5] AS DOUBLE) AS monthly_net_wages,
       try_cast(v[6] AS DOUBLE) AS monthly_nonearned_income, v[7] AS credit_history_status
FROM bound
WHERE list_count(v) > 0
  AND (v[1] IS NULL OR regexp_full_match(v[1], '\d{{1,18}}'))
  AND (v[4] IS NULL OR year(date_taken) > 0)
  AND (v[5] IS NULL OR regexp_full_match(v[5], '-?\d+(\.\d+)?'))
  AND (v[6] IS NULL OR regexp_full_match(v[6], '-?\d+(\.\d+)?'))
"""


DELIVERED_TOUCHPOINTS = _delivered_touchpoints_sql(_ISO_TIME)

REPEATED_DELIVERIES = """
SELECT file_id, file_name, delivered_at, first_value(file_id) OVER alike AS first_file_id,
       first_value(delivered_at) OVER alike AS first_delivered_at
FROM export_files WHERE csv_text <> ''
WINDOW alike AS (PARTITION BY csv_text ORDER BY delivered_at, file_id)
QUALIFY file_id <> first_file_id
"""

PULLS_WITH_DELIVERIES = f"""
SELECT participant_site_identifier AS participant_id, count(*) AS pulls,
       count(file_id) AS delivered_pulls,
       max(date_taken) FILTER (file_id IS NULL) AS last_pull_before,
       max(date_taken) AS last_pull_ts,
       {reports.days_between_sql("last_pull_ts", "TIMESTAMP '2018-10-29'")} AS days_since_last_pull
FROM (FROM touchpoints UNION ALL BY NAME
      FROM ({_delivered_touchpoints_sql(_SPREADSHEET_TIME)})
      WHERE file_id NOT IN (SELECT file_id FROM ({REPEATED_DELIVERIES})))
WHERE credit_history_status IN ('thin', 'scored') AND date_taken IS NOT NULL
  AND last_updated_by IN (SELECT staff_name FROM coaches WHERE is_active)
  AND participant_id IS NOT NULL
GROUP BY participant_id
"""

"""DuckDB reference queries that fully recompute the incremental tables, for comparison in tests."""

from coachtally.plans.sql import CUSTOMER_MISSION, counted, mission_flags_sql

EDITED_MEETINGS = """
FROM meetings WHERE id NOT IN (SELECT id FROM meeting_edits)
UNION ALL BY NAME
SELECT * EXCLUDE (edit_id, modified_date, is_deleted) FROM meeting_edits
QUALIFY row_number() OVER (PARTITION BY id ORDER BY modified_date DESC, edit_id DESC) = 1
    AND NOT is_deleted
"""

EDITED_CUSTOMER_MISSION = mission_flags_sql(counted(f"({EDITED_MEETINGS})"))

MISSION_CHANGES = f"""
SELECT customer_id, was.achieved IS TRUE AS achieved_before, now.achieved IS TRUE AS achieved_after
FROM ({CUSTOMER_MISSION}) was FULL JOIN ({EDITED_CUSTOMER_MISSION}) now USING (customer_id)
WHERE achieved_before <> achieved_after
"""

MEETING_VERSIONS = """
WITH states AS (
    SELECT *, lead(modified_date) OVER (PARTITION BY id ORDER BY modified_date NULLS FIRST) AS ended
    FROM (FROM meetings UNION ALL BY NAME
          FROM meeting_edits
          QUALIFY row_number() OVER (PARTITION BY id, modified_date ORDER BY edit_id DESC) = 1)
)
SELECT id, (row_number() OVER (PARTITION BY id ORDER BY modified_date NULLS FIRST))::INT
           AS version_number,
       coalesce(modified_date, least(created_date, ended)) AS valid_from, ended AS valid_to,
       * EXCLUDE (id, edit_id, modified_date, is_deleted, ended)
FROM states WHERE is_deleted IS NOT TRUE
"""

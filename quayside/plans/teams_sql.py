"""DuckDB reference SQL for the team queries."""

from quayside.plans.files_sql import READ_KEYED_JSON
from quayside.plans.shared_sql import json_text, parsed_json

_EMAIL_NAME_PARTS = "string_split(split_part(email, '@', 1), '.')"
_EMAIL_FULL_NAME = f"coalesce({_EMAIL_NAME_PARTS}[2] || ' ' || {_EMAIL_NAME_PARTS}[1], {_EMAIL_NAME_PARTS}[1])"
_DISPLAY_NAME = f"coalesce(nullif(left(contact_name, 3), ''), {_EMAIL_FULL_NAME})"
_SUBMISSIONS = """(
    SELECT DISTINCT partition_no, msg_offset, msg_key AS email, ts
    FROM topic_messages WHERE topic = 'weekly_report' AND msg_key IS NOT NULL
)"""

SCAN_TABLE = "SELECT * FROM team_members"

UNION_ROSTERS = f"""
SELECT team, email, {_DISPLAY_NAME} AS display_name FROM team_members WHERE NOT is_exempt
"""

NAME_FROM_EMAIL = (
    f"SELECT team, email, {_EMAIL_FULL_NAME} AS full_name FROM team_members"
)

DISPLAY_NAMES = f"""
SELECT email, {_DISPLAY_NAME} AS display_name
FROM (
    SELECT email, min(nullif(contact_name, '')) AS contact_name
    FROM {_SUBMISSIONS} LEFT JOIN team_members USING (email) GROUP BY email
)
"""

PENDING_MEMBERS = f"""
SELECT * FROM ({UNION_ROSTERS}) WHERE email NOT IN (
    SELECT email FROM {_SUBMISSIONS}
    WHERE ts >= TIMESTAMP '2024-01-05 01:00:00' AND ts < TIMESTAMP '2024-01-10 08:00:00'
)
"""

PENDING_DIGEST = f"""
SELECT team, len(names) AS pending_count, names AS pending_names,
       if(len(names) > 0, 'reminder', 'all_clear') AS digest_kind,
       'Team ' || team || if(
           len(names) > 0,
           ' is still waiting for the weekly report of: ' || array_to_string(names, ', '),
           ' has handed in all its weekly reports.'
       ) AS digest_text
FROM (
    SELECT team, coalesce(list_sort(list(display_name) FILTER (email IS NOT NULL)), []) AS names
    FROM (SELECT DISTINCT team FROM team_members) LEFT JOIN ({PENDING_MEMBERS}) USING (team)
    GROUP BY team
)
"""

SUBMISSION_STATUS = f"""
WITH counted AS (
    SELECT time_bucket(INTERVAL 7 DAY, ts, TIMESTAMP '2024-01-05 01:00:00') AS week_start,
           email, count(*) AS submissions
    FROM {_SUBMISSIONS} GROUP BY ALL
), expected AS (
    SELECT DISTINCT unnest((SELECT list(DISTINCT week_start) FROM counted)) AS week_start, email
    FROM team_members
)
SELECT week_start, email, if(submissions > 0, 'O', 'X') AS status,
       coalesce(submissions, 0) AS submission_count, expected.email IS NOT NULL AS is_member
FROM counted FULL JOIN expected USING (week_start, email)
"""

TRACK_SUBMISSIONS = SUBMISSION_STATUS

WEATHER_MESSAGES = f"""
SELECT partition_no, msg_offset, city, category, description, advice,
       '{{"body":"' || advice || '"}}' AS payload
FROM (
    SELECT DISTINCT partition_no, msg_offset,
           {json_text("reply", "$.name")} AS city,
           {json_text("reply", "$.weather[0].main")} AS category,
           {json_text("reply", "$.weather[0].description")} AS description
    FROM (SELECT *, {parsed_json("msg_value")} AS reply FROM topic_messages WHERE topic = 'weather')
) LEFT JOIN (VALUES
    ('Thunderstorm', 'stay inside'), ('Drizzle', 'take an umbrella'), ('Rain', 'take an umbrella'),
    ('Snow', 'travel safely'), ('Atmosphere', 'wear a mask'), ('Clear', 'take a walk'),
    ('Clouds', 'grey skies')
) given(category, advice) USING (category)
"""

NEW_MEMBERS = f"""
SELECT team, email FROM team_members m ANTI JOIN ({READ_KEYED_JSON}) saved
ON saved.file_path = 'live/rosters/' || team || '.json' AND saved.email = m.email
"""

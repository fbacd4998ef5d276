"""Reference SQL for the staged-event reports, in DuckDB's dialect.

Each statement states, over the raw ``activity_events`` table, what the
matching job computes.  Tests run them in DuckDB and compare with Spark.
JSON members are read only when they hold the expected JSON type, as the
jobs do, and dates are taken in UTC.
"""

# Staged events: one survivor per id (earliest time, then smallest texts, null first).
STAGED_EVENTS_CTE = """
staged AS (
  SELECT org, public, repo, payload, actor, created_at, type, id FROM (
    SELECT *, row_number() OVER (
      PARTITION BY id ORDER BY created_at, type NULLS FIRST, payload NULLS FIRST, repo NULLS FIRST,
               actor NULLS FIRST, org NULLS FIRST, public NULLS FIRST) AS rn
    FROM activity_events) WHERE rn = 1
),
dated AS (
  SELECT *, CAST(timezone('UTC', created_at) AS DATE) AS creation_date,
         CASE WHEN json_type(repo, '$.name') = 'VARCHAR' THEN json_extract_string(repo, '$.name') END AS repo_name
  FROM staged
)"""

ACTIVITY_LABEL_CASE = """CASE WHEN type = 'CreateEvent' THEN 'Create'
  WHEN type LIKE '%Comment%' THEN 'Comment'
  WHEN type = 'ForkEvent' THEN 'Fork a Repo'
  WHEN type = 'IssuesEvent' THEN 'Action on Issue'
  WHEN type = 'MemberEvent' THEN 'Collab Change'
  WHEN type = 'PullRequestEvent' THEN 'Pull Request'
  WHEN type LIKE 'PullRequestReview%' THEN 'Pull Request Review'
  WHEN type = 'ReleaseEvent' THEN 'Release'
  WHEN type = 'SponsorshipEvent' THEN 'Sponsorship'
  WHEN type = 'DeleteEvent' THEN 'Delete'
  WHEN type = 'GollumEvent' THEN 'Wiki Page'
  WHEN type = 'PublicEvent' THEN 'Public a Repo'
  WHEN type = 'WatchEvent' THEN 'Star a Repo'
  WHEN type = 'PushEvent' THEN 'Commit'
  ELSE type END"""

LABEL_COUNTS_CTE = f"""
label_counts AS (
  SELECT creation_date, {ACTIVITY_LABEL_CASE} AS activity_type, count(*) AS count
  FROM dated GROUP BY ALL
)"""

COMMIT_COUNTS_CTE = """
commits AS (
  SELECT creation_date, unnest(json_extract(payload, '$.commits[*]')) AS c
  FROM dated WHERE type = 'PushEvent' AND json_type(payload, '$.commits') = 'ARRAY'
),
commit_counts AS (
  SELECT creation_date, 'Commit' AS activity_type,
         CASE WHEN json_type(c, '$.author.name') = 'VARCHAR' THEN json_extract_string(c, '$.author.name') END
           AS commit_author,
         count(*) AS count
  FROM commits GROUP BY ALL
)"""


def _repo_counts_cte(event_type: str, label: str, name: str) -> str:
    return f"""
repo_counts AS (
  SELECT creation_date, '{label}' AS activity_type, repo_name AS {name}, count(*) AS count
  FROM dated WHERE type = '{event_type}' GROUP BY ALL
)"""


def _top_overall(cte: str, table: str, name: str) -> str:
    return (
        f"WITH {STAGED_EVENTS_CTE},{cte}\nSELECT * FROM {table} "
        f"ORDER BY creation_date, count DESC, {name} ASC NULLS FIRST LIMIT 10"
    )


def _top_per_day(cte: str, table: str, name: str) -> str:
    return (
        f"WITH {STAGED_EVENTS_CTE},{cte}\nSELECT * FROM {table} QUALIFY row_number() OVER "
        f"(PARTITION BY creation_date ORDER BY count DESC, {name} ASC NULLS FIRST) <= 10"
    )


_STARRED = _repo_counts_cte("WatchEvent", "Star a Repo", "repo_starred")
_FORKED = _repo_counts_cte("ForkEvent", "Fork a Repo", "repo_forked")

DAILY_ACTIVITY_TOTAL_SQL = f"WITH {STAGED_EVENTS_CTE}\nSELECT creation_date, count(*) AS count FROM dated GROUP BY ALL"
ACTIVITY_COUNTS_PER_DAY_SQL = f"WITH {STAGED_EVENTS_CTE},{LABEL_COUNTS_CTE}\nSELECT * FROM label_counts"
ACTIVITY_COUNTS_TOP10_SQL = _top_overall(LABEL_COUNTS_CTE, "label_counts", "activity_type")
MOST_STARRED_TOP10_SQL = _top_overall(_STARRED, "repo_counts", "repo_starred")
MOST_STARRED_PER_DAY_SQL = _top_per_day(_STARRED, "repo_counts", "repo_starred")
MOST_FORKED_TOP10_SQL = _top_overall(_FORKED, "repo_counts", "repo_forked")
MOST_FORKED_PER_DAY_SQL = _top_per_day(_FORKED, "repo_counts", "repo_forked")
TOP_COMMIT_AUTHORS_TOP10_SQL = _top_overall(COMMIT_COUNTS_CTE, "commit_counts", "commit_author")
TOP_COMMIT_AUTHORS_PER_DAY_SQL = _top_per_day(COMMIT_COUNTS_CTE, "commit_counts", "commit_author")
ACTIVITY_SHARE_BY_LABEL_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{LABEL_COUNTS_CTE}\n"
    "SELECT creation_date, activity_type, count, "
    "round(CAST(count AS DOUBLE) / sum(count) OVER (), 4) AS share FROM label_counts"
)
HOURLY_ACTIVITY_COUNTS_SQL = (
    f"WITH {STAGED_EVENTS_CTE}\nSELECT date_trunc('hour', timezone('UTC', created_at)) AS hour_start, "
    f"{ACTIVITY_LABEL_CASE} AS activity_type, count(*) AS count FROM dated GROUP BY ALL"
)
REF_CREATION_COUNTS_SQL = (
    f"WITH {STAGED_EVENTS_CTE}\nSELECT creation_date, type, "
    "CASE WHEN json_type(payload, '$.ref_type') = 'VARCHAR' THEN json_extract_string(payload, '$.ref_type') END "
    "AS ref_type, count(*) AS count FROM dated WHERE type IN ('CreateEvent', 'DeleteEvent') GROUP BY ALL"
)

KNOWN_TYPES_LIST = (
    "'CommitCommentEvent', 'CreateEvent', 'DeleteEvent', 'ForkEvent', 'GollumEvent', 'IssueCommentEvent', "
    "'IssuesEvent', 'MemberEvent', 'PublicEvent', 'PullRequestEvent', 'PullRequestReviewCommentEvent', "
    "'PullRequestReviewEvent', 'PullRequestReviewThreadEvent', 'PushEvent', 'ReleaseEvent', "
    "'SponsorshipEvent', 'WatchEvent'"
)
CHECK_ID_UNIQUE_SQL = (
    "SELECT id, count(*) AS count FROM activity_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"
)
CHECK_ID_NOT_NULL_SQL = "SELECT * FROM activity_events WHERE id IS NULL"
CHECK_TYPE_ACCEPTED_SQL = (
    f"SELECT type, count(*) AS count FROM activity_events WHERE type IS NOT NULL "
    f"AND type NOT IN ({KNOWN_TYPES_LIST}) GROUP BY type"
)
EVENTS_OF_TYPE_SQL = "SELECT * FROM activity_events WHERE type = 'ForkEvent'"
ACTIVITY_LABEL_SQL = (
    f"SELECT type, {ACTIVITY_LABEL_CASE} AS activity_type, count(*) AS events FROM activity_events GROUP BY type"
)

"""Reference SQL for the activity views, in DuckDB's dialect.

Each statement states, over the raw ``activity_events`` table, what the
matching job in ``activity.py`` or ``reports.py`` computes.  JSON members are
read only when they hold the expected JSON type, and dates are UTC.
"""

from activity_analytics.plans.reports_sql import ACTIVITY_LABEL_CASE, STAGED_EVENTS_CTE


def _string(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '{path}') = 'VARCHAR' THEN json_extract_string({doc}, '{path}') END"


def _number(doc: str, path: str) -> str:
    return (
        f"CASE WHEN json_type({doc}, '{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
        f"THEN CAST(json_extract({doc}, '{path}') AS DOUBLE) END"
    )


COMMITS_CTE = f"""
commit_rows AS (
  SELECT id, created_at, creation_date, repo_name, actor,
         unnest(json_extract(payload, '$.commits[*]')) AS c,
         generate_subscripts(json_extract(payload, '$.commits[*]'), 1) - 1 AS position
  FROM dated WHERE type = 'PushEvent' AND json_type(payload, '$.commits') = 'ARRAY'
),
commits AS (
  SELECT id, created_at, creation_date, repo_name, actor, CAST(position AS INTEGER) AS position,
         {_string('c', '$.sha')} AS sha,
         {_string('c', '$.author.name')} AS commit_author,
         CASE WHEN json_type(c, '$.distinct') = 'BOOLEAN' THEN CAST(json_extract(c, '$.distinct') AS BOOLEAN) END
           AS is_distinct
  FROM commit_rows
)"""

STAGE_EVENTS_SQL = f"WITH {STAGED_EVENTS_CTE}\nSELECT *, CAST(1 AS BIGINT) AS rn FROM staged"

UNNEST_COMMITS_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{COMMITS_CTE}\n"
    "SELECT id, created_at, repo_name, position, sha, commit_author, is_distinct FROM commits"
)

TOP_PUSHERS_PER_DAY_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{COMMITS_CTE},\n"
    f"counts AS (SELECT creation_date, 'Commit' AS activity_type, {_string('actor', '$.display_login')} AS committer,"
    " count(*) AS count FROM commits GROUP BY ALL)\n"
    "SELECT * FROM counts QUALIFY row_number() OVER "
    "(PARTITION BY creation_date ORDER BY count DESC, committer ASC NULLS FIRST) <= 10"
)

TOP_COMMIT_AUTHORS_DISTINCT_COMMITS_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{COMMITS_CTE},\n"
    "counts AS (SELECT creation_date, commit_author, count(DISTINCT sha) AS commits FROM commits "
    "WHERE sha IS NOT NULL GROUP BY ALL)\n"
    "SELECT * FROM counts QUALIFY row_number() OVER "
    "(PARTITION BY creation_date ORDER BY commits DESC, commit_author ASC NULLS FIRST) <= 10"
)

DISTINCT_STARGAZERS_PER_DAY_SQL = (
    f"WITH {STAGED_EVENTS_CTE}\nSELECT creation_date, repo_name, count(*) AS stars, "
    f"count(DISTINCT {_number('actor', '$.id')}) AS stargazers FROM dated WHERE type = 'WatchEvent' GROUP BY ALL"
)

ACTION_COUNTS_BY_TYPE_SQL = (
    f"WITH {STAGED_EVENTS_CTE}\nSELECT creation_date, type, {_string('payload', '$.action')} AS action, "
    "count(*) AS count FROM dated WHERE json_exists(payload, '$.action') GROUP BY ALL"
)

ORG_ACTIVITY_COUNTS_SQL = (
    f"WITH {STAGED_EVENTS_CTE},\norgs AS (SELECT *, {_string('org', '$.login')} AS org_login FROM dated)\n"
    "SELECT creation_date, org_login, count(*) AS events, count(DISTINCT repo_name) AS repos, "
    f"count(DISTINCT {_number('actor', '$.id')}) AS actors FROM orgs WHERE org_login IS NOT NULL GROUP BY ALL"
)

WIKI_PAGE_EDITS_SQL = (
    f"WITH {STAGED_EVENTS_CTE},\npages AS (SELECT repo_name, unnest(json_extract(payload, '$.pages[*]')) AS p "
    "FROM dated WHERE type = 'GollumEvent' AND json_type(payload, '$.pages') = 'ARRAY')\n"
    f"SELECT repo_name, {_string('p', '$.page_name')} AS page_name, {_string('p', '$.action')} AS action, "
    "count(*) AS count FROM pages GROUP BY ALL"
)

MONTHLY_ACTIVITY_TRENDS_SQL = (
    f"WITH {STAGED_EVENTS_CTE},\n"
    f"counts AS (SELECT CAST(date_trunc('month', creation_date) AS DATE) AS month, {ACTIVITY_LABEL_CASE} "
    "AS activity_type, count(*) AS count FROM dated GROUP BY ALL)\n"
    "SELECT c.month, c.activity_type, c.count, p.count AS prev_count, c.count - p.count AS change "
    "FROM counts c LEFT JOIN counts p ON p.activity_type IS NOT DISTINCT FROM c.activity_type "
    "AND p.month = CAST(c.month - INTERVAL 1 MONTH AS DATE)"
)

WEEKLY_STAR_GROWTH_SQL = (
    f"WITH {STAGED_EVENTS_CTE},\n"
    "stars AS (SELECT CAST(date_trunc('week', creation_date) AS DATE) AS week_start, repo_name, count(*) AS stars "
    "FROM dated WHERE type = 'WatchEvent' AND repo_name IS NOT NULL GROUP BY ALL)\n"
    "SELECT s.week_start, s.repo_name, s.stars, coalesce(p.stars, 0) AS prev_stars, "
    "s.stars - coalesce(p.stars, 0) AS growth FROM stars s LEFT JOIN stars p "
    "ON p.repo_name = s.repo_name AND p.week_start = CAST(s.week_start - INTERVAL 7 DAY AS DATE)"
)

REPO_ACTIVITY_PROFILE_SQL = (
    f"WITH {STAGED_EVENTS_CTE}\nSELECT creation_date, repo_name, count(*) AS events, "
    "count(*) FILTER (WHERE type = 'PushEvent') AS pushes, count(*) FILTER (WHERE type = 'WatchEvent') AS stars, "
    "count(*) FILTER (WHERE type = 'ForkEvent') AS forks, "
    "count(*) FILTER (WHERE type = 'PullRequestEvent') AS pull_requests, "
    "count(*) FILTER (WHERE type = 'IssuesEvent') AS issues, "
    f"count(*) FILTER (WHERE ({ACTIVITY_LABEL_CASE}) = 'Comment') AS comments, "
    f"count(DISTINCT {_number('actor', '$.id')}) AS actors FROM dated GROUP BY ALL"
)

ACTOR_DAILY_ACTIVITY_SQL = (
    f"WITH {STAGED_EVENTS_CTE}\nSELECT creation_date, {_string('actor', '$.login')} AS login, count(*) AS events, "
    "count(DISTINCT repo_name) AS repos, min(created_at) AS first_at, max(created_at) AS last_at "
    "FROM dated GROUP BY ALL"
)

PUSH_COMMIT_STATS_SQL = (
    f"WITH {STAGED_EVENTS_CTE},\n"
    "pushes AS (SELECT creation_date, payload, CASE WHEN json_type(payload, '$.commits') = 'ARRAY' "
    "THEN json_array_length(payload, '$.commits') ELSE 0 END AS listed, "
    f"{_number('payload', '$.size')} AS size FROM dated WHERE type = 'PushEvent'),\n"
    "shas AS (SELECT creation_date, unnest(json_extract(payload, '$.commits[*]')) AS c FROM pushes "
    "WHERE json_type(payload, '$.commits') = 'ARRAY'),\n"
    f"distinct_shas AS (SELECT creation_date, count(DISTINCT {_string('c', '$.sha')}) AS distinct_commits "
    "FROM shas GROUP BY ALL)\n"
    "SELECT p.creation_date, count(*) AS pushes, CAST(sum(listed) AS BIGINT) AS listed_commits, "
    "coalesce(any_value(d.distinct_commits), 0) AS distinct_commits, "
    "count(*) FILTER (WHERE listed = 0) AS empty_pushes, count(*) FILTER (WHERE size > listed) AS truncated_pushes "
    "FROM pushes p LEFT JOIN distinct_shas d USING (creation_date) GROUP BY p.creation_date"
)

BOT_EVENTS_CTE = f"""
logins AS (SELECT *, {_string('actor', '$.login')} AS login FROM dated),
flagged AS (
  SELECT l.*, (coalesce(lower(l.login) LIKE '%[bot]', false)
               OR l.login IN (SELECT login FROM account_flags WHERE is_bot)) AS is_bot_event
  FROM logins l
)"""

BOT_SHARE_PER_DAY_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{BOT_EVENTS_CTE}\nSELECT creation_date, count(*) AS events, "
    "count(*) FILTER (WHERE is_bot_event) AS bot_events, "
    "CAST(count(*) FILTER (WHERE is_bot_event) AS DOUBLE) / count(*) AS bot_share FROM flagged GROUP BY ALL"
)

EXCLUDE_BOT_ACTIVITY_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{BOT_EVENTS_CTE}\n"
    "SELECT org, public, repo, payload, actor, created_at, type, id FROM flagged WHERE NOT coalesce(is_bot_event, false)"
)

PRIMARY_LANGUAGES_CTE = """
latest AS (
  SELECT DISTINCT repo_name, language, byte_count, fetched_at FROM repo_languages
  QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY repo_name)
),
per_lang AS (
  SELECT repo_name, lower(language) AS lang, sum(byte_count) AS bytes FROM latest
  WHERE language IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT repo_name, list(lang ORDER BY bytes DESC, lang) AS languages,
         arg_min(lang, (-bytes, lang)) AS primary_language, max(bytes) AS primary_bytes,
         CAST(sum(bytes) AS BIGINT) AS total_bytes
  FROM per_lang GROUP BY repo_name
),
primary_languages AS (
  SELECT r.repo_name, k.primary_language, CAST(k.primary_bytes AS BIGINT) AS primary_bytes,
         coalesce(k.total_bytes, 0) AS total_bytes, coalesce(k.languages, []) AS languages
  FROM (SELECT DISTINCT repo_name FROM repo_languages) r LEFT JOIN ranked k USING (repo_name)
)"""

REPO_PRIMARY_LANGUAGE_SQL = f"WITH {PRIMARY_LANGUAGES_CTE}\nSELECT * FROM primary_languages"

LANGUAGE_ACTIVITY_PER_DAY_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{PRIMARY_LANGUAGES_CTE}\n"
    "SELECT d.creation_date, p.primary_language, count(*) AS events, count(DISTINCT d.repo_name) AS repos "
    "FROM dated d LEFT JOIN primary_languages p ON p.repo_name = d.repo_name GROUP BY ALL"
)

ACTIVITY_ANOMALY_DAYS_SQL = (
    f"WITH {STAGED_EVENTS_CTE},\n"
    f"counts AS (SELECT creation_date, {ACTIVITY_LABEL_CASE} AS activity_type, count(*) AS count "
    "FROM dated GROUP BY ALL),\n"
    "days AS (SELECT CAST(range AS DATE) AS creation_date FROM range("
    "(SELECT min(creation_date) FROM counts), (SELECT max(creation_date) FROM counts) + INTERVAL 1 DAY, "
    "INTERVAL 1 DAY)),\n"
    "dense AS (SELECT d.creation_date, l.activity_type, coalesce(c.count, 0) AS count FROM days d "
    "CROSS JOIN (SELECT DISTINCT activity_type FROM counts WHERE activity_type IS NOT NULL) l "
    "LEFT JOIN counts c ON c.creation_date = d.creation_date AND c.activity_type = l.activity_type),\n"
    "scored AS (SELECT *, count(*) OVER w AS n, avg(count) OVER w AS baseline_mean, "
    "stddev_pop(count) OVER w AS baseline_std FROM dense "
    "WINDOW w AS (PARTITION BY activity_type ORDER BY creation_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))\n"
    "SELECT creation_date, activity_type, count, baseline_mean, baseline_std, "
    "(count - baseline_mean) / baseline_std AS z FROM scored "
    "WHERE n >= 14 AND baseline_std > 0 AND abs(count - baseline_mean) / baseline_std >= 3"
)

TOP_FORKED_WITH_LANGUAGES_SQL = (
    f"WITH {STAGED_EVENTS_CTE},{PRIMARY_LANGUAGES_CTE},\n"
    "forks AS (SELECT creation_date, repo_name AS repo_forked, count(*) AS count FROM dated "
    "WHERE type = 'ForkEvent' GROUP BY creation_date, repo_name QUALIFY row_number() OVER "
    "(PARTITION BY creation_date ORDER BY count DESC, repo_forked ASC NULLS FIRST) <= 10)\n"
    "SELECT f.creation_date, f.repo_forked, f.count, p.primary_language, p.languages "
    "FROM forks f LEFT JOIN primary_languages p ON p.repo_name = f.repo_forked"
)

MEMBER_CHANGES_PER_ORG_SQL = (
    f"WITH {STAGED_EVENTS_CTE},\n"
    f"members AS (SELECT creation_date, {_string('org', '$.login')} AS org_login, "
    f"{_string('payload', '$.action')} AS action FROM dated WHERE type = 'MemberEvent')\n"
    "SELECT creation_date, org_login, action, count(*) AS changes FROM members "
    "WHERE org_login IS NOT NULL GROUP BY ALL"
)

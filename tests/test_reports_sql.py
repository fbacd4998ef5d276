"""Each staged-event report against its reference SQL, run in DuckDB."""

import os

import pytest

from activity_analytics.plans import activity, activity_sql, archives_sql, enrich, ingest, reports, reports_sql
from tests.helpers import duck_rows, spark_rows

TABLES = ("activity_events", "account_flags", "repo_languages", "archive_hours", "archive_lines")

CASES = [
    (reports.daily_activity_total, reports_sql.DAILY_ACTIVITY_TOTAL_SQL),
    (reports.activity_counts_per_day, reports_sql.ACTIVITY_COUNTS_PER_DAY_SQL),
    (reports.activity_counts_top10, reports_sql.ACTIVITY_COUNTS_TOP10_SQL),
    (reports.most_starred_top10, reports_sql.MOST_STARRED_TOP10_SQL),
    (reports.most_starred_per_day, reports_sql.MOST_STARRED_PER_DAY_SQL),
    (reports.most_forked_top10, reports_sql.MOST_FORKED_TOP10_SQL),
    (reports.most_forked_per_day, reports_sql.MOST_FORKED_PER_DAY_SQL),
    (reports.top_commit_authors_top10, reports_sql.TOP_COMMIT_AUTHORS_TOP10_SQL),
    (reports.top_commit_authors_per_day, reports_sql.TOP_COMMIT_AUTHORS_PER_DAY_SQL),
    (reports.activity_share_by_label, reports_sql.ACTIVITY_SHARE_BY_LABEL_SQL),
    (activity.hourly_activity_counts, reports_sql.HOURLY_ACTIVITY_COUNTS_SQL),
    (activity.ref_creation_counts, reports_sql.REF_CREATION_COUNTS_SQL),
    (reports.check_id_unique, reports_sql.CHECK_ID_UNIQUE_SQL),
    (reports.check_id_not_null, reports_sql.CHECK_ID_NOT_NULL_SQL),
    (reports.check_type_accepted, reports_sql.CHECK_TYPE_ACCEPTED_SQL),
    (reports.events_of_type, reports_sql.EVENTS_OF_TYPE_SQL),
    (reports.activity_label_counts, reports_sql.ACTIVITY_LABEL_SQL),
    (reports.stage_events, activity_sql.STAGE_EVENTS_SQL),
    (reports.unnest_commits, activity_sql.UNNEST_COMMITS_SQL),
    (reports.top_pushers_per_day, activity_sql.TOP_PUSHERS_PER_DAY_SQL),
    (reports.top_commit_authors_distinct_commits, activity_sql.TOP_COMMIT_AUTHORS_DISTINCT_COMMITS_SQL),
    (activity.distinct_stargazers_per_day, activity_sql.DISTINCT_STARGAZERS_PER_DAY_SQL),
    (activity.action_counts_by_type, activity_sql.ACTION_COUNTS_BY_TYPE_SQL),
    (activity.org_activity_counts, activity_sql.ORG_ACTIVITY_COUNTS_SQL),
    (activity.wiki_page_edits, activity_sql.WIKI_PAGE_EDITS_SQL),
    (activity.monthly_activity_trends, activity_sql.MONTHLY_ACTIVITY_TRENDS_SQL),
    (activity.weekly_star_growth, activity_sql.WEEKLY_STAR_GROWTH_SQL),
    (activity.repo_activity_profile, activity_sql.REPO_ACTIVITY_PROFILE_SQL),
    (activity.actor_daily_activity, activity_sql.ACTOR_DAILY_ACTIVITY_SQL),
    (activity.push_commit_stats, activity_sql.PUSH_COMMIT_STATS_SQL),
    (enrich.bot_share_per_day, activity_sql.BOT_SHARE_PER_DAY_SQL),
    (enrich.exclude_bot_activity, activity_sql.EXCLUDE_BOT_ACTIVITY_SQL),
    (enrich.repo_primary_language, activity_sql.REPO_PRIMARY_LANGUAGE_SQL),
    (enrich.language_activity_per_day, activity_sql.LANGUAGE_ACTIVITY_PER_DAY_SQL),
    (activity.activity_anomaly_days, activity_sql.ACTIVITY_ANOMALY_DAYS_SQL),
    (enrich.top_forked_with_languages, activity_sql.TOP_FORKED_WITH_LANGUAGES_SQL),
    (ingest.hourly_manifest, archives_sql.HOURLY_MANIFEST_SQL),
    (ingest.fetch_status_by_hour, archives_sql.FETCH_STATUS_BY_HOUR_SQL),
    (activity.member_changes_per_org, activity_sql.MEMBER_CHANGES_PER_ORG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables = f"{data_root}/{folder}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {folder} tables")
    assert spark_rows(job(spark, tables)) == duck_rows(sql, tables, TABLES)

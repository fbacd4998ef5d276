"""The event table's fixed schema and the event types the rules know."""

from pyspark.sql import types as T

# Column order of the loaded event table.
EVENT_COLUMNS = ["org", "public", "repo", "payload", "actor", "created_at", "type", "id"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("org", T.StringType()),
        T.StructField("public", T.BooleanType()),
        T.StructField("repo", T.StringType()),
        T.StructField("payload", T.StringType()),
        T.StructField("actor", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
        T.StructField("type", T.StringType()),
        T.StructField("id", T.LongType()),
    ]
)

EVENT_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in EVENT_SCHEMA.fields)

# The 17 accepted event types of the staged table's data test.
KNOWN_TYPES = (
    "CommitCommentEvent",
    "CreateEvent",
    "DeleteEvent",
    "ForkEvent",
    "GollumEvent",
    "IssueCommentEvent",
    "IssuesEvent",
    "MemberEvent",
    "PublicEvent",
    "PullRequestEvent",
    "PullRequestReviewCommentEvent",
    "PullRequestReviewEvent",
    "PullRequestReviewThreadEvent",
    "PushEvent",
    "ReleaseEvent",
    "SponsorshipEvent",
    "WatchEvent",
)

"""Dashboard activity labels for event types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from activity_analytics.schema import KNOWN_TYPES


def activity_label(event_type: Column | str) -> Column:
    """Map an event type to its dashboard label; the first matching rule wins.

    Tests are case-sensitive.  A type containing ``Comment`` is a comment
    before any later rule, so ``PullRequestReviewCommentEvent`` is 'Comment'.
    Unknown types keep their own name and a null type stays null.
    """
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    return (
        F.when(t == "CreateEvent", F.lit("Create"))
        .when(t.contains("Comment"), F.lit("Comment"))
        .when(t == "ForkEvent", F.lit("Fork a Repo"))
        .when(t == "IssuesEvent", F.lit("Action on Issue"))
        .when(t == "MemberEvent", F.lit("Collab Change"))
        .when(t == "PullRequestEvent", F.lit("Pull Request"))
        .when(t.startswith("PullRequestReview"), F.lit("Pull Request Review"))
        .when(t == "ReleaseEvent", F.lit("Release"))
        .when(t == "SponsorshipEvent", F.lit("Sponsorship"))
        .when(t == "DeleteEvent", F.lit("Delete"))
        .when(t == "GollumEvent", F.lit("Wiki Page"))
        .when(t == "PublicEvent", F.lit("Public a Repo"))
        .when(t == "WatchEvent", F.lit("Star a Repo"))
        .when(t == "PushEvent", F.lit("Commit"))
        .otherwise(t)
    )


def is_known_type(event_type: Column | str) -> Column:
    """True for the 17 accepted types; NULL for a null type."""
    t = F.col(event_type) if isinstance(event_type, str) else event_type
    return t.isin(*KNOWN_TYPES)

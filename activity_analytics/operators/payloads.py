"""Per-type payload trimming and JSON field serialisation.

Raw payloads can be large (commit lists, issue and pull request bodies).
Each event type keeps only the fields the reports and the dashboard need.
The rules are a table; the trimmed payload is built as JSON text on the JVM
from VARIANT lookups, so a missing key (SQL NULL) and a JSON null stay
distinct:

* URL types keep ``{K: {"url": U}}``, plus ``"action"`` for some of them;
* PullRequestReviewEvent keeps four review fields (or ``null``) and ``action``;
* six types keep the whole payload; a few are emptied; unknown and null
  types are emptied.

An event the rules cannot handle (a null or non-object payload or parent
that must be read, an absent ``action`` that must be kept, an absent payload
for the types that keep it) is flagged ``error`` and its payload is NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from activity_analytics.functions import json as J

# Event type -> (object whose url is kept, whether payload.action is kept).
URL_RULES = {
    "CommitCommentEvent": ("comment", False),
    "IssueCommentEvent": ("comment", False),
    "ForkEvent": ("forkee", False),
    "IssuesEvent": ("issue", False),
    "MemberEvent": ("member", True),
    "PullRequestEvent": ("pull_request", True),
    "PullRequestReviewCommentEvent": ("comment", True),
    "ReleaseEvent": ("release", True),
}
REVIEW_TYPE = "PullRequestReviewEvent"
REVIEW_FIELDS = ("id", "submitted_at", "html_url", "pull_request_url")
# Types whose payload is kept whole.
WHOLE_TYPES = ("CreateEvent", "DeleteEvent", "GollumEvent", "PublicEvent", "WatchEvent", "PushEvent")
# Known types whose payload is emptied; unknown and null types are emptied too.
EMPTIED_TYPES = ("PullRequestReviewThreadEvent", "SponsorshipEvent")


def _json_or_null(v: Column) -> Column:
    return F.coalesce(F.to_json(v), F.lit("null"))


def _bad_container(event: Column, path: str) -> Column:
    """Present but not an object (null, array, scalar): reading a key from it fails."""
    return ~J.is_object_at(event, path) & J.is_present(event, path)


def trim_payload(event: Column, event_type: Column) -> tuple[Column, Column]:
    """Trimmed payload JSON text and error flag for a raw event VARIANT.

    ``event_type`` must be the type string (NULL when absent or not a string).
    Returns ``(payload, error)``; payload is NULL when error is true.
    """
    text, err = trimming_rules(event, event_type)
    return F.when(~err, text), err


def trimming_rules(event: Column, event_type: Column) -> tuple[Column, Column]:
    """The same for callers that store the error first: the text counts only where there is none."""
    action = J.member(event, "$.payload.action")
    payload_bad = _bad_container(event, "$.payload")

    texts, errors = [], []
    for etype, (key, keeps_action) in URL_RULES.items():
        url = J.member(event, f"$.payload.{key}.url")
        body = F.concat(F.lit(f'{{"{key}":{{"url":'), _json_or_null(url), F.lit("}"))
        err = payload_bad | _bad_container(event, f"$.payload.{key}")
        if keeps_action:
            body = F.concat(body, F.lit(',"action":'), _json_or_null(action))
            err = err | action.isNull()
        texts.append((etype, F.concat(body, F.lit("}"))))
        errors.append((etype, err))

    fields = [J.member(event, f"$.payload.review.{f}") for f in REVIEW_FIELDS]
    all_present = J.is_object_at(event, "$.payload.review")
    for f in fields:
        all_present = all_present & f.isNotNull()
    review_text = F.concat(
        F.lit("{"),
        *[
            F.concat(F.lit(("," if i else "") + f'"{name}":'), _json_or_null(fv))
            for i, (name, fv) in enumerate(zip(REVIEW_FIELDS, fields))
        ],
        F.lit("}"),
    )
    texts.append(
        (
            REVIEW_TYPE,
            F.concat(
                F.lit('{"review":'),
                F.when(all_present, review_text).otherwise(F.lit("null")),
                F.lit(',"action":'),
                _json_or_null(action),
                F.lit("}"),
            ),
        )
    )
    errors.append((REVIEW_TYPE, payload_bad | _bad_container(event, "$.payload.review") | action.isNull()))

    whole = J.object_text_at(event, "$.payload")
    absent = ~J.is_object_at(event, "$.payload") & ~J.is_present(event, "$.payload")

    text = F.when(event_type.isin(*WHOLE_TYPES), whole)
    err = F.when(event_type.isin(*WHOLE_TYPES), absent)
    for etype, t in texts:
        text = text.when(event_type == etype, t)
    for etype, e in errors:
        err = err.when(event_type == etype, e)
    text = text.otherwise(F.lit("{}"))
    return text, F.coalesce(err.otherwise(F.lit(False)), F.lit(False))


def trim_push_commits(payload_text: Column) -> tuple[Column, Column]:
    """The optional push rule: ``{"commits":{"url":U},"push_id":P}`` from a stored payload.

    U is the first commit's url (null for an empty list).  Error when the
    payload is not an object, ``commits`` is absent or not an array,
    ``push_id`` is absent, or the first commit is not an object with a url.
    """
    p = J.parse(payload_text)
    commits = J.member(p, "$.commits")
    first = J.member(p, "$.commits[0]")
    url = J.member(p, "$.commits[0].url")
    push_id = J.member(p, "$.push_id")
    arr = J.array_at(p, "$.commits")
    n = F.size(arr)
    err = (
        ~J.is_object(p)
        | commits.isNull()
        | arr.isNull()
        | push_id.isNull()
        | ((n > 0) & (~J.is_object(first) | url.isNull()))
    )
    err = F.coalesce(err, F.lit(True))
    u = F.when(n > 0, _json_or_null(url)).otherwise(F.lit("null"))
    text = F.concat(F.lit('{"commits":{"url":'), u, F.lit('},"push_id":'), _json_or_null(push_id), F.lit("}"))
    return F.when(~err, text), err

"""A plain-Python statement of the daily load's rules, for comparison in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

from tests.test_records import event_id, strict_value

STAMP = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})Z")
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
WHOLE = {"CreateEvent", "DeleteEvent", "GollumEvent", "PublicEvent", "WatchEvent", "PushEvent"}
REVIEW_KEYS = ("id", "submitted_at", "html_url", "pull_request_url")


class TrimError(Exception):
    pass


def parse_time(raw):
    if not isinstance(raw, str):
        return None
    m = STAMP.fullmatch(raw)
    if not m:
        return None
    try:
        return dt.datetime(*[int(g) for g in m.groups()])
    except ValueError:
        return None


def trim(v: dict):
    t = v.get("type") if isinstance(v.get("type"), str) else None
    has_p = "payload" in v
    p = v.get("payload")
    if t in URL_RULES:
        key, keeps = URL_RULES[t]
        if has_p and not isinstance(p, dict):
            raise TrimError
        parent_present = has_p and key in p
        parent = p.get(key) if parent_present else None
        if parent_present and not isinstance(parent, dict):
            raise TrimError
        out = {key: {"url": parent.get("url") if parent_present else None}}
        if keeps:
            if not has_p or "action" not in p:
                raise TrimError
            out["action"] = p["action"]
        return out
    if t == "PullRequestReviewEvent":
        if not has_p or not isinstance(p, dict):
            raise TrimError
        review = p.get("review")
        if "review" in p and not isinstance(review, dict):
            raise TrimError
        if "action" not in p:
            raise TrimError
        if isinstance(review, dict) and all(k in review for k in REVIEW_KEYS):
            r = {k: review[k] for k in REVIEW_KEYS}
        else:
            r = None
        return {"review": r, "action": p["action"]}
    if t in WHOLE:
        if not has_p:
            raise TrimError
        return p if isinstance(p, dict) else {}
    return {}


def examine(text: str):
    """(reason, row) for one record; row is the event tuple when accepted."""
    ok, v = strict_value(text)
    if not isinstance(v, dict):
        return "not_object", None
    if "id" in v and v["id"] is not None and event_id(v) is None:
        return "bad_id", None
    if "type" not in v:
        return "no_type", None
    if "actor" not in v or "repo" not in v:
        return "no_actor_or_repo", None
    ts = parse_time(v.get("created_at"))
    if ts is None:
        return "bad_timestamp", None
    try:
        payload = trim(v)
    except TrimError:
        return "bad_payload", None

    def obj(x):
        return json.dumps(x) if isinstance(x, dict) else "{}"

    public = v.get("public") if isinstance(v.get("public"), bool) else None
    t = v.get("type") if isinstance(v.get("type"), str) else None
    return None, (obj(v.get("org")), public, obj(v.get("repo")), json.dumps(payload), obj(v.get("actor")), ts, t, event_id(v))


def canonical(text):
    """JSON text as a comparable value: parsed, integral floats as ints, keys sorted."""

    def fix(x):
        if isinstance(x, float) and x.is_integer():
            return int(x)
        if isinstance(x, dict):
            return {k: fix(val) for k, val in x.items()}
        if isinstance(x, list):
            return [fix(val) for val in x]
        return x

    if text is None:
        return None
    return json.dumps(fix(json.loads(text)), sort_keys=True, ensure_ascii=False)

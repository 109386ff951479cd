"""Parsing of raw status records (JSON text) into typed columns.

A record is a *post* when its payload parses as a JSON object with a numeric
``id`` and a ``user`` object. Everything else is quarantined with a reason:

* ``null`` - the payload is null;
* ``unparsable`` - not a complete JSON object (cut-off records, error pages);
* ``not_a_post`` - valid JSON without a numeric id or a user object
  (rate-limit notices, for example).

Numbers are read as their JSON text, so ids beyond 2^53 keep every digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fields are read as text: a number keeps its exact digits and an object its
# JSON text, which lets the checks below tell objects from other values.
STATUS_SCHEMA = "created_at string, id string, text string, truncated string, extended_tweet string, lang string, user string"
USER_SCHEMA = "id string, id_str string, screen_name string"

# 'Mon Feb 02 10:00:00 +0000 2026' without its weekday, which Spark's
# parser does not accept; the offset makes the instant absolute.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss xx yyyy"

_INTEGER = r"^-?[0-9]+$"

#: Stands after each payload while it is parsed.
END_MARK = "end of payload"


def parse_status(payload: Column | str) -> Column:
    """Parse the payload into a struct of text fields; null unless it is one JSON object.

    The parser stops at the end of the first value, so the payload is read as an
    element of an array, before one that marks the end: text after the object then
    fails to parse, adds elements or hides the mark.
    """
    p = F.col(payload) if isinstance(payload, str) else payload
    marked = F.concat(F.lit("["), p, F.lit(f',{{"id":"{END_MARK}"}}]'))
    records = F.from_json(marked, f"array<struct<{STATUS_SCHEMA.replace(' string', ':string')}>>")
    whole = lambda r: (F.size(r) == 2) & (F.get(r, F.lit(1))["id"] == END_MARK)
    only = F.transform(F.array(records), lambda r: F.when(whole(r), F.get(r, F.lit(0))))
    return F.when(F.ltrim(p).startswith("{"), F.get(only, F.lit(0)))


def has_numeric_id(json: Column) -> Column:
    """True when the object's own ``id`` is a JSON integer, not text.

    Only objects that hold a text ``id`` at some depth are parsed again.
    """
    return ~F.coalesce(json.rlike(r'"id"\s*:\s*"'), F.lit(False)) | F.from_json(json, "id bigint")["id"].isNotNull()


def parse_user(user_json: Column) -> Column:
    """Parse the user object's JSON text."""
    return F.from_json(user_json, USER_SCHEMA)


def post_id(status: Column) -> Column:
    """The JSON id as bigint when it is an integer that fits, else null."""
    raw = status["id"]
    return F.when(raw.rlike(_INTEGER), raw.try_cast("bigint"))


def is_user_object(status: Column) -> Column:
    """True when the record's ``user`` value is a JSON object."""
    return F.coalesce(F.ltrim(status["user"]).startswith("{"), F.lit(False))


def parse_reason(payload: Column, status: Column) -> Column:
    """Why a record is not a post, or null for a post."""
    return (
        F.when(payload.isNull(), F.lit("null"))
        .when(status.isNull(), F.lit("unparsable"))
        .when(post_id(status).isNull() | ~is_user_object(status) | ~has_numeric_id(payload), F.lit("not_a_post"))
    )


def post_text(status: Column) -> Column:
    """The full text when the post carries one, else the short text."""
    return F.coalesce(F.from_json(status["extended_tweet"], "full_text string")["full_text"], status["text"])


def created_at(status: Column) -> Column:
    """``created_at`` as a timestamp; null when it does not parse."""
    return F.try_to_timestamp(F.substring(status["created_at"], 5, 64), F.lit(CREATED_AT_FORMAT))

"""Decode phone lookup replies and join them to detail pages on their four-part token."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    regexp_extract,
    struct,
    when,
)

from listingloom.functions.binding import bind
from listingloom.functions.json_text import (
    non_string_value,
    member,
    object_members,
    value_as_text,
)
from listingloom.functions.text import is_filled, trimmed
from listingloom.operators.captures import is_answered, get_latest_captures
from listingloom.operators.keys import join_null_safe, join_lookup
from listingloom.sources.tables import TOKEN_PARTS

# Most replies match this exact format and can skip JSON parsing.
_FAST_PATH_REPLY_PATTERN = r'\A\{"ok":1,"tel":"([^"\\\x00-\x1f]*+)"\}\z'


def needs_phone_lookup() -> Column:
    """Check whether a crawl looks up the row's phone, which requires a token with a non-empty id."""
    return is_filled("ajax_data.id")


def phone_status(attempted: Column) -> Column:
    return (
        when(~attempted, "not_attempted")
        .when(col("phone").isNull(), "failed")
        .otherwise("ok")
    )


def decode_replies(captures: DataFrame) -> DataFrame:
    """Replace each capture's body with its ``outcome`` and, if that is ok, the raw ``phone`` value.

    The other outcomes are unanswered, bad_json, not_ok and no_tel. The reply's ``ok`` field indicates
    success when it is ``true`` or a number equal to 1, but not the string "1".
    """
    reply = col("_reply")
    outcome = (
        when(~is_answered(), "unanswered")
        .when(reply.isNull(), "bad_json")
        .when(~reply["ok"].eqNullSafe(True), "not_ok")
        .when(reply["tel"].isNull(), "no_tel")
        .otherwise("ok")
    )
    return (
        captures.withColumn("body", trimmed("body"))
        .withColumn("_reply", when(is_answered(), _parse_reply(col("body"))))
        .withColumns({"outcome": outcome, "phone": when(reply["ok"], reply["tel"])})
        .drop("_reply", "status", "body")
    )


def get_latest_replies(phone_captures: DataFrame) -> DataFrame:
    """Decode the latest capture for each token. Null token parts match each other, but not empty strings."""
    return decode_replies(get_latest_captures(phone_captures, TOKEN_PARTS))


def join_phones(details: DataFrame, phone_captures: DataFrame) -> DataFrame:
    """Add ``phone`` and ``phone_outcome`` from the latest reply to each row's token; both null without a reply."""
    replies = get_latest_replies(phone_captures).select(
        *TOKEN_PARTS, "phone", col("outcome").alias("phone_outcome")
    )
    return join_lookup(details.select("*", "ajax_data.*"), replies, TOKEN_PARTS).drop(
        *TOKEN_PARTS
    )


def summarize_lookup_keys(details: DataFrame, phone_captures: DataFrame) -> DataFrame:
    """Return each distinct lookup the details require, with its attempt count and whether it resolved to a phone."""
    required_lookups = (
        details.filter(needs_phone_lookup())
        .select("url", "ajax_data.*")
        .groupBy(*TOKEN_PARTS)
        .agg(count("*").alias("pages"), F.min("url").alias("first_url"))
    )
    attempts = phone_captures.dropDuplicates(["capture_id"])
    replies = decode_replies(
        get_latest_captures(attempts, TOKEN_PARTS, count("*").alias("attempts"))
    )
    return join_null_safe(required_lookups, replies, TOKEN_PARTS, "left").select(
        *required_lookups.columns,
        coalesce("attempts", lit(0)).alias("attempts"),
        col("phone").isNotNull().alias("resolved"),
    )


def _parse_reply(body: Column) -> Column:
    """Parse a reply into a struct of ``ok`` and ``tel``; null unless the body is exactly one JSON object."""

    def build_reply(is_ok: Column, tel: Column) -> Column:
        return struct(is_ok.alias("ok"), tel.alias("tel"))

    def parse_members(members: Column) -> Column:
        is_ok = bind(
            member(members, "ok"),
            lambda ok: non_string_value(ok).isin("true", "1", "1.0"),
        )
        return when(
            members.isNotNull(),
            build_reply(is_ok, bind(member(members, "tel"), value_as_text)),
        )

    fast_path_reply = build_reply(
        lit(True), regexp_extract(body, _FAST_PATH_REPLY_PATTERN, 1)
    )
    return when(body.rlike(_FAST_PATH_REPLY_PATTERN), fast_path_reply).otherwise(
        bind(object_members(body), parse_members)
    )

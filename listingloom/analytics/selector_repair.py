"""Infer replacement selectors after a site layout change and re-extract the missing fields.

Listings persist across layout changes. On a day when a field's fill rate drops sharply, many units
(cards and detail pages) missing it belong to a URL whose value is known from an earlier capture.
Each element containing exactly that value counts as a vote for its selector (tag, class and scope).
A selector that is correct often enough is applied to all units missing the field on those days,
whether or not they have an earlier value.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    avg,
    col,
    collect_set,
    concat,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lag,
    least,
    lit,
    max_by,
    posexplode,
    regexp_extract_all,
    struct,
    substring,
    transform,
    translate,
    when,
)

from listingloom.analytics.layout_drift import extract_field_values, compute_fill_rates
from listingloom.functions.binding import add_pushdown_barrier
from listingloom.functions.text import is_filled, null_if_empty, trimmed
from listingloom.functions.times import utc_day
from listingloom.operators.captures import get_captures_by_id
from listingloom.operators.cards import PAGE_LEVEL_POS, normalize_card_field
from listingloom.operators.extract import (
    ELEMENT_INDEX,
    TAG,
    TEXT,
    TEXT_AFTER,
    Extractor,
    attribute,
    every,
    extract,
    first,
    record,
    text_span,
)
from listingloom.operators.keys import first_per_key, last_per_key, join_lookup
from listingloom.site_profile import Selector, SiteProfile
from listingloom.storage import materialize

_UNIVERSAL_SELECTOR = Selector("*")
_UNIT_KEY = ("kind", "capture_id", "card_pos")
_INCIDENT_KEY = ("field", "drift_start")
# Drift days at most this far apart are treated as a single layout change.
_INCIDENT_GAP_DAYS = 7


def repair_fields(
    index_captures: DataFrame,
    detail_captures: DataFrame,
    profile: SiteProfile,
    min_votes: int = 3,
    min_agreement: float = 0.3,
) -> DataFrame:
    """Return one row per recovered value, with the selector that found it and the evidence for that selector.

    ``votes`` counts the URLs where the selector reproduced the earlier value, and ``agreement`` is their
    share of the URLs where it could be evaluated. Agreement stays below 1 because prices and dates do change.
    """
    units = materialize(extract_field_values(index_captures, detail_captures, profile))
    drift_days = materialize(_find_drift_days(units))
    missing_values = materialize(_find_missing_values(units, drift_days))
    drift_day_filter = _build_fetch_day_filter(
        [row.day for row in drift_days.select("day").distinct().collect()]
    )
    affected_index, affected_details = (
        get_captures_by_id(
            captures.filter(drift_day_filter),
            missing_values.filter(col("kind") == kind),
        )
        for kind, captures in (("index", index_captures), ("detail", detail_captures))
    )
    unit_elements = materialize(
        missing_values.join(
            _extract_elements(affected_index, affected_details, profile),
            list(_UNIT_KEY),
        )
    )
    best_selectors = _choose_best_selectors(_evaluate_selectors(unit_elements, profile))
    accepted_selectors = best_selectors.filter(
        (col("votes") >= min_votes) & (col("agreement") >= min_agreement)
    )

    matches = F.filter(
        "elements", lambda element: _build_selector(element) == col("selector")
    )
    value = get(
        transform(F.slice(matches, 1, 1), lambda element: _value(element, profile)), 0
    )
    repaired = join_lookup(
        unit_elements, accepted_selectors, _INCIDENT_KEY, "inner"
    ).withColumn("value", value)
    evidence_columns = ["selector", "drift_start", "votes", "agreement"]
    return add_pushdown_barrier(
        repaired.select(
            *_UNIT_KEY, "url", "fetched_at", "field", "value", *evidence_columns
        )
    ).filter(is_filled("value"))


def _build_fetch_day_filter(days: Collection[date]) -> Column:
    """Build a filter that supports pushdown, with one ``fetched_at`` range per run of consecutive UTC days."""
    midnights = {datetime.combine(day, time(), UTC) for day in days}
    one_day = timedelta(days=1)
    starts = sorted(
        midnight for midnight in midnights if midnight - one_day not in midnights
    )
    ends = sorted(
        midnight + one_day
        for midnight in midnights
        if midnight + one_day not in midnights
    )
    fetched_at = col("fetched_at")
    return reduce(
        or_,
        [
            (fetched_at >= start) & (fetched_at < end)
            for start, end in zip(starts, ends)
        ],
        lit(False),
    )


def _find_drift_days(units: DataFrame) -> DataFrame:
    """Return the days on which each field needs repair, along with the start date of their incident.

    An incident lasts until the field recovers to half its former fill rate, even after that rate has left
    the rolling baseline window. Adjacent days are included because layouts rarely change at midnight.
    """
    field_window = Window.partitionBy("field").orderBy("day")
    former_rate = F.max(when(col("drifted"), col("baseline_rate"))).over(field_window)
    is_same_incident = (
        datediff("day", lag("day").over(field_window)) <= _INCIDENT_GAP_DAYS
    )
    low_fill_days = (
        compute_fill_rates(units)
        .withColumn("former_rate", former_rate)
        .filter(2 * col("fill_rate") < col("former_rate"))
        .withColumn("start", when(is_same_incident, None).otherwise(col("day")))
        .withColumn("drift_start", F.max("start").over(field_window))
    )
    with_adjacent_days = explode(array(date_sub("day", 1), "day", date_add("day", 1)))
    return low_fill_days.select(
        "field", with_adjacent_days.alias("day"), "drift_start"
    ).distinct()


def _find_missing_values(units: DataFrame, drift_days: DataFrame) -> DataFrame:
    """Return units missing a field on a drift day, with the URL's last pre-drift value, if any, as ``expected``."""
    values = units.select(
        *_UNIT_KEY, "url", "fetched_at", explode("values").alias("field", "value")
    )
    values = values.withColumn("day", utc_day("fetched_at"))
    missing_values = (
        join_lookup(
            values.filter(~is_filled("value")), drift_days, ["field", "day"], "inner"
        )
        .drop("value", "day")
        .distinct()
    )

    incidents = drift_days.groupBy("field").agg(
        collect_set("drift_start").alias("starts")
    )
    expected_values = (
        join_lookup(values.filter(is_filled("value")), incidents, ["field"], "inner")
        .withColumn("drift_start", explode("starts"))
        .filter(col("day") < col("drift_start"))
        .groupBy(*_INCIDENT_KEY, "url")
        .agg(
            max_by("value", struct("fetched_at", "capture_id", "card_pos")).alias(
                "expected"
            )
        )
    )
    return join_lookup(missing_values, expected_values, [*_INCIDENT_KEY, "url"])


def _extract_elements(
    index_captures: DataFrame, detail_captures: DataFrame, profile: SiteProfile
) -> DataFrame:
    """Extract all ``elements`` of each card and detail page, plus the capture ``text`` their spans index into."""
    attributes = {"classes": "class", "id": "id", "src": "src", "token_id": "data-id"}
    attribute_extractors = {
        name: attribute(html_name) for name, html_name in attributes.items()
    }
    elements_extractor = every(
        _UNIVERSAL_SELECTOR,
        record(
            place=ELEMENT_INDEX,
            tag=TAG,
            span=text_span(),
            text_after=TEXT_AFTER,
            **attribute_extractors,
        ),
    )

    def parse_captures(
        captures: DataFrame, kind: str, **extractors: Extractor
    ) -> DataFrame:
        with_kind = captures.withColumn("kind", lit(kind))
        return extract(
            with_kind, col("body"), ["kind", "capture_id"], text=TEXT, **extractors
        )

    cards = parse_captures(
        index_captures, "index", cards=every(profile.card, elements_extractor)
    )
    pages = parse_captures(
        detail_captures,
        "detail",
        elements=elements_extractor,
        in_article=first(profile.article, every(_UNIVERSAL_SELECTOR, ELEMENT_INDEX)),
    )
    return cards.select(
        "kind", "capture_id", "text", posexplode("cards").alias("card_pos", "elements")
    ).unionByName(
        pages.withColumn("card_pos", lit(PAGE_LEVEL_POS)), allowMissingColumns=True
    )


def _build_selector(element: Column) -> Column:
    scope = when(array_contains("in_article", element["place"]), "article ")
    classes = array_join(regexp_extract_all(element["classes"], lit(r"\S+"), 0), ".")
    qualifier = when(classes != "", concat(lit("."), classes)).otherwise(
        concat(lit("#"), element["id"])
    )
    return concat_ws("", scope, element["tag"], qualifier)


def _value(
    element: Column, profile: SiteProfile, max_chars: Column | None = None
) -> Column:
    """Extract the element's value for the row's ``field``, reading at most ``max_chars`` of its text."""
    length = least(element["span"]["length"], lit(max_chars))
    field = col("field")
    text = substring("text", element["span"]["start"] + 1, length)
    return (
        when(field == "token_id", element["token_id"])
        .when(
            field == "image_url",
            normalize_card_field("image_url", element["src"], profile),
        )
        .when(field == "category", translate(text, "\n", " "))
        .when((field == "contact_name") & (length == 0), trimmed(element["text_after"]))
        .otherwise(text)
    )


def _evaluate_selectors(unit_elements: DataFrame, profile: SiteProfile) -> DataFrame:
    """Flag as ``right`` each selector whose first match in a unit equals the expected value. Drop empty matches."""

    def evaluate_element(element: Column) -> Column:
        # Reading one character past the expected length is enough to detect a mismatch.
        is_correct = null_if_empty(
            _value(element, profile, F.length("expected") + 1)
        ) == col("expected")
        return struct(
            element["place"].alias("place"),
            _build_selector(element).alias("selector"),
            is_correct.alias("right"),
        )

    with_expected = unit_elements.filter(col("expected").isNotNull())
    evaluations = with_expected.select(
        *_UNIT_KEY,
        *_INCIDENT_KEY,
        "url",
        inline(transform("elements", evaluate_element)),
    )
    return first_per_key(
        evaluations, [*_UNIT_KEY, "field", "selector"], ["place"]
    ).filter(col("right").isNotNull())


def _choose_best_selectors(evaluations: DataFrame) -> DataFrame:
    """Return the selector with the most votes per incident. If a wrapper and its child tie, prefer the child."""
    by_url = evaluations.groupBy(*_INCIDENT_KEY, "selector", "url").agg(
        F.max("right").alias("right"), F.min("place").alias("place")
    )
    selector_scores = by_url.groupBy(*_INCIDENT_KEY, "selector").agg(
        count_if("right").alias("votes"),
        avg(col("right").cast("int")).alias("agreement"),
        avg("place").alias("place"),
    )
    return last_per_key(
        selector_scores, _INCIDENT_KEY, ["votes", "agreement", "place", "selector"]
    ).drop("place")

"""Listing network analysis: portfolios per phone number, seller groups and clusters of properties that share photos."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    min_by,
    struct,
    when,
)

from listingloom.functions.text import null_if_empty
from listingloom.functions.values import phone_numbers
from listingloom.operators.components import label_components
from listingloom.operators.keys import join_lookup
from listingloom.storage import materialize


def contact_portfolios(records: DataFrame) -> DataFrame:
    """Count listings and contact names per phone number, and find the name used on the most listings."""
    contacts = records.select(
        explode(phone_numbers(col("phone"))).alias("phone_number"),
        "listing_id",
        "seen_at",
        null_if_empty("contact_name").alias("name"),
    )
    # Each row counts towards the phone number's total (keyed by a null name) and towards its contact name, if any.
    total_key = lit(None).cast("string")
    name_keys = when(col("name").isNull(), array(total_key)).otherwise(
        array(total_key, "name")
    )
    name_stats = (
        contacts.withColumn("name", explode(name_keys))
        .groupBy("phone_number", "name")
        .agg(
            count_distinct("listing_id").alias("listings"),
            F.min("seen_at").alias("first_seen"),
            F.max("seen_at").alias("last_seen"),
        )
    )
    sort_key = when(col("name").isNotNull(), struct(-col("listings"), "name"))
    return name_stats.groupBy("phone_number").agg(
        F.max("listings").alias("listings"),
        count("name").alias("contact_names"),
        min_by("name", sort_key).alias("main_name"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def find_seller_groups(records: DataFrame) -> DataFrame:
    """Assign each phone number to a seller group: a connected component of numbers linked by shared listings."""
    exploded = records.select(
        "listing_id", explode(phone_numbers(col("phone"))).alias("phone_number")
    )
    listing_phones = materialize(exploded.distinct())
    anchors = listing_phones.groupBy("listing_id").agg(
        F.min("phone_number").alias("anchor")
    )
    with_anchor = join_lookup(listing_phones, anchors, ["listing_id"])
    # Count each listing only under its lowest phone number to avoid double counting within a group.
    is_anchor = col("phone_number") == col("anchor")
    vertices = with_anchor.groupBy("phone_number").agg(
        count_if(is_anchor).alias("anchored")
    )
    components = materialize(
        label_components(
            vertices, "phone_number", with_anchor.select("phone_number", "anchor")
        )
    )
    sellers = components.groupBy("component").agg(
        F.min("phone_number").alias("seller_id"),
        count("*").alias("numbers"),
        F.sum("anchored").alias("listings"),
    )
    return join_lookup(components, sellers, ["component"]).drop("anchored", "component")


def find_photo_clusters(
    galleries: DataFrame, max_pages_per_photo: int = 20
) -> DataFrame:
    """Assign each ``url`` to a cluster: a connected component of pages linked by shared ``images``.

    Images on more than ``max_pages_per_photo`` pages are treated as stock photos and ignored, since they do not
    identify a property.
    """
    pages = materialize(
        galleries.select("url", array_distinct("images").alias("images"))
    )
    page_images = pages.select("url", explode("images").alias("image"))
    image_stats = page_images.groupBy("image").agg(
        count("*").alias("pages"), F.min("url").alias("anchor")
    )
    shared_images = image_stats.filter(col("pages").between(2, max_pages_per_photo))
    edges = join_lookup(page_images, shared_images, ["image"], "inner").select(
        "url", "anchor"
    )
    components = label_components(pages.select("url"), "url", edges)
    clusters = components.groupBy("component").agg(
        F.min("url").alias("cluster_url"), count("*").alias("cluster_size")
    )
    return join_lookup(components, clusters, ["component"]).drop("component")

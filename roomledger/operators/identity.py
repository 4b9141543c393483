"""Guest identity: bookings linked through a shared e-mail or phone number.

Bookings of one e-mail come together first, under their smallest booking number.
Only such groups that share a phone with another one go on. Their connected
components are found by minimum-label propagation over groups and shared
phones, with a pointer jump each round so long chains settle in few rounds.
Each round is two grouped aggregations and a label lookup, so a phone shared by
a third of all groups costs one partial row per partition rather than all pairs
of them. Rounds continue until no label changes; each round's labels are
checkpointed to the shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.sources.sinks import cut_lineage


def identity_keys(clean_bookings: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """``(booking_number, email, phone)``, normalised and NULL where they link nothing.

    E-mails are lower-cased and trimmed; staff addresses never link. Phones
    keep digits only and need at least ``min_phone_digits`` of them.
    """
    email = F.lower(F.trim(F.col("email_address")))
    digits = F.regexp_replace(F.col("phone"), r"[^0-9]", "")
    return clean_bookings.filter(F.col("booking_number").isNotNull()).select(
        "booking_number",
        F.when(~email.isin(*rules.staff_emails), email).alias("email"),
        F.when(F.length(digits) >= rules.min_phone_digits, digits).alias("phone"),
    )


def guest_identity_clusters(
    clean_bookings: DataFrame, rules: VenueRules = RULES, max_rounds: int | None = None
) -> DataFrame:
    """Cluster of each booking: the smallest booking number of its component, and
    the component's size. Unlinked bookings are clusters of one.

    Runs until no label changes; ``max_rounds`` makes it fail beyond that many rounds.
    """
    bookings = cut_lineage(identity_keys(clean_bookings, rules))
    by_email = bookings.groupBy("email").agg(F.min("booking_number").alias("_first")).filter("email is not null")
    grouped = cut_lineage(
        bookings.join(by_email, "email", "left").select(
            "booking_number", "phone", F.coalesce("_first", "booking_number").alias("head")
        )
    )
    labels = _linked_labels(phone_edges(grouped), max_rounds).withColumnRenamed("booking_number", "head")
    clusters = cut_lineage(
        grouped.join(labels, "head", "left").select("booking_number", F.coalesce("label", "head").alias("cluster_id"))
    )
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("booking_number", "cluster_id", "cluster_size")


def phone_edges(grouped: DataFrame) -> DataFrame:
    """``(booking_number, key)``: the heads of groups that share a phone with another group.

    The smallest head that has a phone is the key of all heads that have it.
    """
    shared = (
        grouped.filter("phone is not null").groupBy("phone")
        .agg(F.min("head").alias("key"), F.max("head").alias("_last"))
        .filter("key < _last")
    )
    return grouped.join(shared, "phone").select(F.col("head").alias("booking_number"), "key").distinct()


def _linked_labels(edges: DataFrame, max_rounds: int | None) -> DataFrame:
    """``(booking_number, label)``: the smallest booking number that each one in ``edges`` reaches."""
    edges = cut_lineage(edges)
    labels = cut_lineage(edges.select("booking_number", F.col("booking_number").alias("label")).distinct())
    for _ in count() if max_rounds is None else range(max_rounds):
        # Read back from storage, the labels of a hot key meet its edges in a
        # join that Spark can split.
        key_labels = cut_lineage(
            edges.join(labels, "booking_number").groupBy("key").agg(F.min("label").alias("key_label"))
        )
        proposed = (
            edges.join(key_labels, "key").groupBy("booking_number").agg(F.min("key_label").alias("proposed"))
        )
        stepped = labels.join(proposed, "booking_number", "left").select(
            "booking_number",
            "label",
            F.least(F.col("label"), F.coalesce(F.col("proposed"), F.col("label"))).alias("_new"),
        )
        # Pointer jump: each booking also takes the new label of the booking
        # its own new label names, so a long chain shortens by half per round.
        parents = stepped.select(
            F.col("booking_number").alias("_parent"), F.col("_new").alias("_parent_label")
        )
        jumped = F.least(F.col("_new"), F.coalesce(F.col("_parent_label"), F.col("_new")))
        updated = cut_lineage(
            stepped.join(parents, stepped["_new"] == parents["_parent"], "left").select(
                "booking_number",
                jumped.alias("label"),
                (jumped < F.col("label")).alias("_changed"),
            )
        )
        changed = updated.filter(F.col("_changed")).limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            return labels
    raise RuntimeError(f"identity clusters did not settle within {max_rounds} rounds")

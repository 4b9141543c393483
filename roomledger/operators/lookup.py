"""The room lookup and everything that places till lines and bookings by room.

The lookup bridges the two feeds: a till item names a room, a room has a
category and a site. Its rows are bounded by the two configuration tables it
is built from (categories plus till items), so it is broadcast to the large
feeds after that bound is checked; beyond the bound Spark plans the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import dec, fiscal_period
from roomledger.functions.joins import broadcast_if, rows_at_most
from roomledger.operators.cleaning import append_rows

LOOKUP_ITEM = "on_site_sales_corresponding_item"


def room_sites(
    clean_bookings: DataFrame,
    categories: DataFrame,
    rules: VenueRules = RULES,
    *,
    small: bool | None = None,
) -> DataFrame:
    """The site of each listed room of the room category: its smallest booked site.

    Bookings are first reduced to rooms listed in ``categories`` (a broadcast
    semi join when the categories are within the bound) and to distinct
    (room, site) pairs with a map-side hash aggregate, so only one partial row
    per pair and partition is shuffled; the smallest site is then taken over
    those few pairs.
    """
    rooms = categories.filter(F.col("booking_category") == rules.room_category).select(
        "escape_room"
    )
    return (
        clean_bookings.select("escape_room", "location")
        .filter(F.col("location").isNotNull())
        .join(broadcast_if(rooms.distinct(), small), "escape_room", "left_semi")
        .distinct()
        .groupBy("escape_room")
        .agg(F.min("location").alias("location"))
    )


def build_room_lookup(
    categories: DataFrame,
    till_items: DataFrame,
    clean_bookings: DataFrame,
    rules: VenueRules = RULES,
    *,
    small: bool | None = None,
) -> DataFrame:
    """Room lookup: category, till player item (or the unmapped marker) and site.

    One row per category row and matching item row; a room with no item gets
    one row with the unmapped marker, a room with two items two rows. The
    site is set only for the room category. Booked rooms missing from the
    categories do not appear. ``small`` states whether the configuration
    tables are within the broadcast bound; it is checked when not given.
    """
    if small is None:
        small = rows_at_most([categories, till_items], rules.max_broadcast_lookup_rows)
    items = till_items.select("escape_room", F.col("till_item").alias(LOOKUP_ITEM)).distinct()
    sites = room_sites(clean_bookings, categories, rules, small=small)
    lookup = (
        categories.select("escape_room", "booking_category")
        .join(broadcast_if(items, small), "escape_room", "left")
        .join(broadcast_if(sites, small), "escape_room", "left")
        .select(
            "escape_room",
            "booking_category",
            F.coalesce(F.col(LOOKUP_ITEM), F.lit(rules.unmapped_item)).alias(LOOKUP_ITEM),
            F.when(F.col("booking_category") == rules.room_category, F.col("location")).alias(
                "location"
            ),
        )
    )
    return broadcast_if(lookup, small)


def extend_room_lookup(
    lookup: DataFrame, clean_bookings: DataFrame, room: str, category: str, item: str
) -> DataFrame:
    """The lookup with one more row, for a room that has a further till item.

    The new row's site is the smallest one that the room is booked at (NULL
    without any), whatever its category. Rows that are there stay as they are.
    """
    site = clean_bookings.filter(F.col("escape_room") == room).agg(F.min("location").alias("location"))
    row = site.select(
        F.lit(room).alias("escape_room"), F.lit(category).alias("booking_category"), F.lit(item).alias(LOOKUP_ITEM), "location"
    )
    return append_rows(lookup, row)


def mapped_items(lookup: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """One row per till player item of the lookup with its site.

    Items are unique per room, so the site is the item's row's site; ``min``
    only makes the choice repeatable if a lookup lists an item twice.
    """
    return (
        lookup.filter(F.col(LOOKUP_ITEM) != rules.unmapped_item)
        .groupBy(F.col(LOOKUP_ITEM).alias("_item"))
        .agg(F.min("location").alias("_item_location"))
    )


def _with_item_site(sales: DataFrame, lookup: DataFrame, rules: VenueRules, small: bool | None) -> DataFrame:
    items = broadcast_if(mapped_items(lookup, rules), small)
    joined = sales.join(items, sales["item"] == items["_item"], "left")
    return joined.withColumn("is_mapped", F.col("_item").isNotNull())


def flag_mapped_items(
    sales: DataFrame, lookup: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Add ``is_mapped``: the item is a room player item of the lookup.

    The join is to distinct items, so no line is multiplied. A NULL item and
    the unmapped marker itself are not mapped.
    """
    return _with_item_site(sales, lookup, rules, small).drop("_item", "_item_location")


def site_rule_location(rules: VenueRules = RULES) -> Column:
    """The fallback site of a line from device, item and amount; NULL if no rule holds."""
    item, device, gross = F.col("item"), F.col("device_id"), F.col("gross_sales")
    result = None
    for rule in rules.site_rules:
        parts = []
        if rule.devices:
            parts.append(device.isin(*rule.devices))
        for prefix in rule.item_prefixes:
            parts.append(item.startswith(prefix))
        if rule.items:
            parts.append(item.isin(*rule.items))
        if rule.amount_items and rule.amounts:
            parts.append(item.isin(*rule.amount_items) & gross.isin(*[dec(a) for a in rule.amounts]))
        test = parts[0]
        for p in parts[1:]:
            test = test | p
        result = F.when(test, F.lit(rule.site)) if result is None else result.when(test, F.lit(rule.site))
    return result.otherwise(F.lit(None).cast("string"))


def assign_sale_location(
    sales: DataFrame, lookup: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Add ``location`` (and ``is_mapped``) to every till line; never drops or multiplies.

    A mapped player item takes its lookup row's site, even a NULL one, and
    never reaches the fallback rules; other lines take the first rule that
    holds. Strings match exactly and case-sensitively.
    """
    joined = _with_item_site(sales, lookup, rules, small)
    location = F.when(F.col("is_mapped"), F.col("_item_location")).otherwise(site_rule_location(rules))
    return joined.withColumn("location", location).drop("_item", "_item_location")


def enrich_sales(
    sales: DataFrame, lookup: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Attach room and lookup site by item, keeping unmatched lines.

    A line matching k lookup rows appears k times (an item equal to the
    unmapped marker matches every unmapped row); an unmatched or NULL item
    appears once with the unmapped room and a NULL site.
    """
    rows = broadcast_if(
        lookup.select(
            F.col(LOOKUP_ITEM).alias("_item"),
            F.col("escape_room").alias("_room"),
            F.col("location").alias("lookup_location"),
        ),
        small,
    )
    joined = sales.join(rows, sales["item"] == rows["_item"], "left")
    return joined.withColumn(
        "escape_room", F.coalesce(F.col("_room"), F.lit(rules.unmapped_item))
    ).drop("_item", "_room")


def filter_room_category(
    clean_bookings: DataFrame, categories: DataFrame, category: str, *, small: bool | None = None
) -> DataFrame:
    """Bookings whose room has ``category``, once each however many lookup rows match."""
    rooms = categories.filter(F.col("booking_category") == category).select("escape_room").distinct()
    return clean_bookings.join(broadcast_if(rooms, small), "escape_room", "left_semi")


def distinct_rooms(clean_bookings: DataFrame) -> DataFrame:
    """Distinct room names with their booking counts, binary order, NULL last."""
    return (
        clean_bookings.groupBy("escape_room")
        .agg(F.count(F.lit(1)).cast("bigint").alias("n_bookings"))
        .orderBy(F.col("escape_room").asc_nulls_last())
    )


def filter_active_periods(clean_bookings: DataFrame, periods: DataFrame, *, small: bool | None = None) -> DataFrame:
    """Bookings dated while their room was open (inclusive dates, NULL end = still open).

    A semi join on the room with a date-range condition, so a booking inside
    two periods appears once. NULL start or room never matches.
    """
    p = broadcast_if(
        periods.select(
            F.col("escape_room").alias("_room"),
            F.col("start_date").alias("_from"),
            F.col("end_date").alias("_to"),
        ),
        small,
    )
    day = F.col("start_time").cast("date")
    cond = (
        (F.col("escape_room") == F.col("_room"))
        & (F.col("_from") <= day)
        & (F.col("_to").isNull() | (day <= F.col("_to")))
    )
    return clean_bookings.join(p, cond, "left_semi")


def label_fiscal_period(
    clean_bookings: DataFrame, sales: DataFrame, rules: VenueRules = RULES
) -> DataFrame:
    """One row per booking and per till line with its July-to-June period label."""
    b = clean_bookings.select(
        F.lit("booking").alias("source"),
        F.col("booking_number").alias("ref"),
        F.col("start_time").alias("ts"),
    )
    t = sales.select(
        F.lit("till").alias("source"),
        F.col("transaction_id").alias("ref"),
        F.col("date").alias("ts"),
    )
    return b.unionByName(t).withColumn("period", fiscal_period("ts", rules))

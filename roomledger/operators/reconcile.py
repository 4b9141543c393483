"""Reconciliation of the two feeds: duplicates, shared payments, parties, devices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import dec, is_live, ratio, wall_clock_micros
from roomledger.operators.lookup import mapped_items
from roomledger.functions.joins import broadcast_if
from roomledger.functions.windows import running_sum_before
from roomledger.schemas import ON_SITE_COLUMNS
from roomledger.sources.sinks import cut_lineage


def drop_cross_source_duplicates(sales: DataFrame, clean_bookings: DataFrame) -> DataFrame:
    """Remove till payments that were also keyed in as online bookings, one to one.

    A line's key is (lower-cased customer name, day, net); a booking's is
    (lower-cased "first last", day of visit, net). With b bookings and t lines
    under one key, the first min(b, t) lines in full-row order are removed;
    NULL key parts never match, so such lines skip the join. One left join tags
    each other line with its key's booking count; the counts are checkpointed, which
    lets Spark split a hot key of the lines. Only tagged lines are numbered, and
    identical lines are collapsed with a count first, so repeats
    of one line cost one row. Lines are numbered by range blocks rather than
    one window per key, so a key holding most lines still spans many tasks.
    """
    line_key = [
        F.lower(F.col("customer_name")).alias("_name"),
        F.col("date").cast("date").alias("_day"),
        F.col("net_sales").alias("_net"),
    ]
    booking_keys = cut_lineage(
        clean_bookings.select(
            F.lower(F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))).alias("_name"),
            F.col("start_time").cast("date").alias("_day"),
            F.col("total_net").alias("_net"),
        )
        .dropna()
        .groupBy("_name", "_day", "_net")
        .agg(F.count(F.lit(1)).alias("_b"))
    )
    keys = ["_name", "_day", "_net"]
    keyed = sales.select(*ON_SITE_COLUMNS, *line_key)
    complete = F.col("_name").isNotNull() & F.col("_day").isNotNull() & F.col("_net").isNotNull()
    tagged = keyed.filter(complete).join(booking_keys, keys, "left")
    rest = tagged.filter(F.col("_b").isNull())
    distinct_lines = (
        tagged.filter(F.col("_b").isNotNull())
        .groupBy(*ON_SITE_COLUMNS, *keys, "_b")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    order = [F.col(c).asc_nulls_first() for c in ON_SITE_COLUMNS]
    numbered = running_sum_before(distinct_lines, keys, order, "_copies", "_before")
    removed = F.least(F.col("_copies"), F.greatest(F.col("_b") - F.col("_before"), F.lit(0)))
    kept = numbered.withColumn("_keep", (F.col("_copies") - removed).cast("int")).filter(F.col("_keep") > 0)
    expanded = kept.select(
        *ON_SITE_COLUMNS, F.explode(F.array_repeat(F.lit(1), F.col("_keep"))).alias("_one")
    ).drop("_one")
    unkeyed = keyed.filter(~complete).select(*ON_SITE_COLUMNS)
    return unkeyed.unionByName(rest.select(*ON_SITE_COLUMNS)).unionByName(expanded)


def split_multi_site_bookings(
    corrected_bookings: DataFrame,
    shares: DataFrame,
    money_columns: Sequence[str] = ("total_net", "corrected_total_net"),
) -> DataFrame:
    """Credit a booking paid once to several sites by weights, keeping every cent.

    A listed booking gives one row per share, ``part`` 1.. by site name; each
    part gets ``floor(cents * weight / total_weight)`` and the leftover cents
    go to part 1 (the smallest site name). Other bookings pass through as
    part 1. Share groups hold two or three rows, so the windows are tiny.
    """
    per_booking = Window.partitionBy("_bn")
    ordered = per_booking.orderBy(F.col("_share_location").asc())
    s = (
        shares.select(
            F.col("booking_number").alias("_bn"),
            F.col("location").alias("_share_location"),
            F.col("weight").alias("_weight"),
        )
        .withColumn("_total_weight", F.sum("_weight").over(per_booking))
        .withColumn("_part", F.row_number().over(ordered))
    )
    joined = corrected_bookings.join(s, corrected_bookings["booking_number"] == s["_bn"], "left")
    by_booking = Window.partitionBy("booking_number")
    out = joined.withColumn("part", F.coalesce(F.col("_part"), F.lit(1)).cast("int")).withColumn(
        "location", F.coalesce(F.col("_share_location"), F.col("location"))
    )
    for name in money_columns:
        cents = (F.col(name) * F.lit(100)).cast("decimal(20,0)")
        share = F.floor(cents * F.col("_weight") / F.col("_total_weight")).cast("decimal(20,0)")
        out = out.withColumn(f"_{name}_cents", F.when(F.col("_bn").isNotNull(), share).otherwise(cents))
        leftover = cents - F.sum(f"_{name}_cents").over(by_booking)
        part_cents = F.when(
            F.col("_bn").isNotNull() & (F.col("part") == 1), F.col(f"_{name}_cents") + leftover
        ).otherwise(F.col(f"_{name}_cents"))
        out = out.withColumn(name, (part_cents / F.lit(100)).cast("decimal(10,2)"))
    return out.drop(*[c for c in out.columns if c.startswith("_")])


def match_custom_amounts(
    sales: DataFrame, calendar: DataFrame, rules: VenueRules = RULES
) -> DataFrame:
    """Tie custom-amount till lines to the nearest scheduled event of the same day.

    Payment times and event starts of a day are put in one order, in which
    each payment time sees the last start before it and the next one after it;
    the nearer of the two wins if it is within the tolerance, ties by smallest
    id. No payment is paired with more than those two, so the work grows with
    the rows. Identical lines are kept and matched alike.
    """
    tolerance = int(rules.match_tolerance.total_seconds() * 1_000_000)
    candidates = sales.filter(
        (F.col("item") == F.lit(rules.custom_amount_item)) & F.col("date").isNotNull()
    )
    event = F.struct(F.col("event_id"), F.col("location"))
    starts = calendar.filter(F.col("start_time").isNotNull() & F.col("event_id").isNotNull())
    starts = starts.groupBy(F.col("start_time").alias("_ts")).agg(F.min(event).alias("_event"))
    starts = starts.withColumn("_start", F.struct(wall_clock_micros("_ts").alias("at"), F.col("_event").alias("event")))
    moments = starts.select("_ts", "_start").unionByName(
        candidates.select(F.col("date").alias("_ts")).distinct(), allowMissingColumns=True
    )
    by_day = Window.partitionBy(F.col("_ts").cast("date"))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    nearest = [
        F.last("_start", ignorenulls=True).over(by_day.orderBy(order).rangeBetween(*so_far))
        for order in (F.col("_ts").asc(), F.col("_ts").desc())
    ]
    seen = moments.withColumn("_before", nearest[0]).withColumn("_after", nearest[1]).filter("_start is null")
    gaps = [
        F.when(F.col(c).isNotNull(), F.struct(F.abs(wall_clock_micros("_ts") - F.col(c)["at"]).alias("gap"), F.col(c)["event"].alias("event")))
        for c in ("_before", "_after")
    ]
    best = seen.select("_ts", F.least(*gaps).alias("_best")).filter(F.col("_best.gap") <= tolerance)
    joined = candidates.join(best, candidates["date"] == best["_ts"], "left")
    return joined.select(
        "date",
        "gross_sales",
        "transaction_id",
        F.col("_best.event.event_id").cast("bigint").alias("event_id"),
        F.col("_best.event.location").alias("event_location"),
    )


def settle_party_deposits(clean_bookings: DataFrame, sales: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """Each live booking paid by deposit, with the till payment that settled the rest, if any.

    Deposits and custom-amount payments of one day and amount are put in
    order of time, and the first payment settles the first deposit, the second
    the second, and so on. Both are numbered over range blocks, so a busy day
    with one usual amount is no task of its own.
    """
    money = "decimal(12,2)"
    deposits = clean_bookings.filter(
        is_live("status", rules)
        & F.col("total_paid").isin(*(dec(v) for v in rules.exempt_paid if v))
        & (F.col("total_due") > 0)
        & F.col("start_time").isNotNull()
    ).select(
        "booking_number", "location", "start_time", "total_paid", "total_due",
        F.col("start_time").cast("date").alias("_day"), F.col("total_due").cast(money).alias("_amount"), F.lit(1).alias("_one"),
    )
    amount = F.col("net_sales") + F.coalesce("tax", F.lit(0).cast("decimal(10,2)"))
    payments = sales.filter(
        (F.col("item") == rules.custom_amount_item) & (F.col("net_sales") > 0) & F.col("date").isNotNull()
    ).select(
        "transaction_id", F.col("date").alias("paid_at"),
        F.col("date").cast("date").alias("_day"), amount.cast(money).alias("_amount"), F.lit(1).alias("_one"),
    )
    keys = ["_day", "_amount"]
    payments = payments.join(deposits.select(*keys).distinct(), keys, "left_semi")
    deposits = running_sum_before(deposits, keys, [F.col("start_time"), F.col("booking_number")], "_one", "_nth")
    payments = running_sum_before(payments, keys, [F.col("paid_at"), F.col("transaction_id")], "_one", "_nth")
    return deposits.join(payments.drop("_one"), [*keys, "_nth"], "left").select(
        "booking_number", "location", "start_time", "total_paid", "total_due", "transaction_id", "paid_at"
    )


def infer_device_location(
    sales: DataFrame, lookup: DataFrame, rules: VenueRules = RULES, *, small: bool | None = None
) -> DataFrame:
    """Each till device's likely site: the lookup site of most of its mapped lines.

    Devices with fewer than ``min_device_lines`` such lines are left out;
    ties go to the smallest site name. Votes are counted map-side per
    (device, site), so a busy device costs one row per partition.
    """
    items = broadcast_if(mapped_items(lookup, rules), small)
    votes = (
        sales.filter(F.col("device_id").isNotNull())
        .join(items, sales["item"] == items["_item"], "inner")
        .filter(F.col("_item_location").isNotNull())
        .groupBy("device_id", F.col("_item_location").alias("location"))
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    per_device = Window.partitionBy("device_id")
    best = Window.partitionBy("device_id").orderBy(F.col("votes").desc(), F.col("location").asc())
    ranked = votes.withColumn("_all", F.sum("votes").over(per_device)).withColumn(
        "_rank", F.row_number().over(best)
    )
    return ranked.filter((F.col("_rank") == 1) & (F.col("_all") >= rules.min_device_lines)).select(
        "device_id",
        "location",
        F.col("votes").cast("bigint").alias("votes"),
        ratio(F.col("votes"), F.col("_all")).alias("share"),
    )


def attribution_quality(assigned_sales: DataFrame, rules: VenueRules = RULES) -> DataFrame:
    """How well till lines can be placed: lines, devices, share without a device,
    share from rarely used devices and lines left without a site.

    One aggregation per device, then a global aggregation of those rows.
    """
    per_device = assigned_sales.groupBy("device_id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count(F.when(F.col("location").isNull(), F.lit(1))).alias("_unresolved"),
    )
    has_device = F.col("device_id").isNotNull()
    agg = per_device.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("n_sales"),
        F.count(F.when(has_device, F.lit(1))).cast("bigint").alias("n_devices"),
        F.coalesce(F.sum(F.when(~has_device, F.col("_n"))), F.lit(0)).alias("_null_lines"),
        F.coalesce(
            F.sum(F.when(has_device & (F.col("_n") < rules.min_device_lines), F.col("_n"))), F.lit(0)
        ).alias("_rare_lines"),
        F.coalesce(F.sum("_unresolved"), F.lit(0)).cast("bigint").alias("n_unresolved"),
    )
    return agg.select(
        "n_sales",
        "n_devices",
        ratio(F.col("_null_lines"), F.col("n_sales")).alias("null_device_pct"),
        ratio(F.col("_rare_lines"), F.col("n_sales")).alias("rare_device_pct"),
        "n_unresolved",
    )

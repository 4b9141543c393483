"""Shared preparation of the two feeds, composed lazily for one data folder.

Steps, in dependency order: clean bookings (latest export, trimmed rooms),
room lookup, corrected revenue on both feeds, mapped-item flag and attributed
site on till lines. Every property is a lazy ``DataFrame``; nothing runs until
a report is written or collected, so Catalyst sees each report whole and
prunes columns and pushes filters down to the Parquet scans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roomledger.config import RULES, VenueRules
from roomledger.functions.joins import rows_at_most
from roomledger.operators import cleaning, lookup, revenue
from roomledger.sources.tables import VenueTables


class VenueData:
    """The cleaned, corrected and attributed frames of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str, rules: VenueRules = RULES):
        self.spark = spark
        self.data_dir = data_dir
        self.rules = rules
        self.raw = VenueTables(spark, data_dir)

    def with_frames(self, **frames: DataFrame) -> "VenueData":
        """A copy whose named prepared frames are replaced, for example by
        tables already written; the other frames are derived as usual."""
        copy = VenueData(self.spark, self.data_dir, self.rules)
        for name, frame in frames.items():
            if not isinstance(getattr(type(copy), name, None), cached_property):
                raise AttributeError(f"VenueData has no prepared frame {name!r}")
            vars(copy)[name] = frame
        return copy

    @cached_property
    def small_config(self) -> bool:
        """Whether the room configuration tables are within the broadcast bound."""
        return rows_at_most(
            [self.raw.booking_categories, self.raw.room_till_items, self.raw.room_active_periods],
            self.rules.max_broadcast_lookup_rows,
        )

    @cached_property
    def clean_bookings(self) -> DataFrame:
        return cleaning.clean_bookings(self.raw.bookings)

    @cached_property
    def corrected_bookings(self) -> DataFrame:
        return revenue.correct_booking_revenue(self.clean_bookings, self.rules)

    @cached_property
    def room_lookup(self) -> DataFrame:
        return lookup.build_room_lookup(
            self.raw.booking_categories,
            self.raw.room_till_items,
            self.clean_bookings,
            self.rules,
            small=self.small_config,
        )

    @cached_property
    def corrected_sales(self) -> DataFrame:
        return revenue.correct_on_site_revenue(self.raw.on_site_payments, self.rules)

    @cached_property
    def flagged_sales(self) -> DataFrame:
        return lookup.flag_mapped_items(
            self.corrected_sales, self.room_lookup, self.rules, small=self.small_config
        )

    @cached_property
    def assigned_sales(self) -> DataFrame:
        """Till lines with corrected revenue, ``is_mapped`` and attributed ``location``."""
        return lookup.assign_sale_location(
            self.corrected_sales, self.room_lookup, self.rules, small=self.small_config
        )

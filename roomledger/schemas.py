"""Declared schemas of the raw feeds and configuration tables.

Every read uses one of these; nothing is inferred from the files.
"""

from __future__ import annotations

import re

BOOKINGS_DDL = (
    "booking_number STRING, start_time TIMESTAMP_NTZ, end_time TIMESTAMP_NTZ, "
    "first_name STRING, last_name STRING, email_address STRING, phone STRING, participants INT, "
    "escape_room STRING, location STRING, product_code STRING, status STRING, promotion STRING, "
    "coupons STRING, adjustments STRING, total_adjustments DECIMAL(10,2), total_net DECIMAL(10,2), "
    "card_service_fee DECIMAL(10,2), admission_tax DECIMAL(10,2), total_gross DECIMAL(10,2), "
    "total_paid DECIMAL(10,2), total_due DECIMAL(10,2), created TIMESTAMP_NTZ, created_by STRING, "
    "party_room STRING, cleaning_fee BOOLEAN, notes STRING, exported_at TIMESTAMP_NTZ"
)

ON_SITE_PAYMENTS_DDL = (
    "date TIMESTAMP_NTZ, category STRING, item STRING, count INT, gross_sales DECIMAL(10,2), "
    "discounts DECIMAL(10,2), net_sales DECIMAL(10,2), tax DECIMAL(10,2), status STRING, "
    "transaction_id STRING, payment_id STRING, device_id STRING, notes STRING, details STRING, "
    "customer_id STRING, customer_name STRING"
)

CUSTOMER_LIST_DDL = (
    "last_name STRING, first_name STRING, email_address STRING, phone STRING, location STRING, "
    "created DATE, total_bookings INT, cancellations INT, no_shows INT, last_visit TIMESTAMP_NTZ, "
    "next_visit TIMESTAMP_NTZ, referral_source STRING"
)

BOOKING_CATEGORIES_DDL = "escape_room STRING, booking_category STRING"
ROOM_TILL_ITEMS_DDL = "escape_room STRING, till_item STRING"
ROOM_ACTIVE_PERIODS_DDL = "escape_room STRING, start_date DATE, end_date DATE"
EVENT_CALENDAR_DDL = (
    "event_id BIGINT, start_time TIMESTAMP_NTZ, location STRING, event_name STRING, guests INT"
)
ROOM_CAPACITIES_DDL = "escape_room STRING, capacity INT"
BOOKING_SHARES_DDL = "booking_number STRING, location STRING, weight INT"

TABLE_DDL = {
    "bookings": BOOKINGS_DDL,
    "on_site_payments": ON_SITE_PAYMENTS_DDL,
    "customer_list": CUSTOMER_LIST_DDL,
    "booking_categories": BOOKING_CATEGORIES_DDL,
    "room_till_items": ROOM_TILL_ITEMS_DDL,
    "room_active_periods": ROOM_ACTIVE_PERIODS_DDL,
    "room_capacities": ROOM_CAPACITIES_DDL,
    "event_calendar": EVENT_CALENDAR_DDL,
    "booking_shares": BOOKING_SHARES_DDL,
}


def schema_of(table: str) -> str:
    """The declared schema of a known table, as DDL that ``DataFrameReader.schema`` takes."""
    return TABLE_DDL[table]


def columns_of(table: str) -> list[str]:
    """Column names of a known table, in declared order."""
    return re.findall(r"(\w+) [A-Z_]+(?:\(\d+,\d+\))?(?:,|$)", TABLE_DDL[table])


BOOKING_COLUMNS = columns_of("bookings")
ON_SITE_COLUMNS = columns_of("on_site_payments")
CUSTOMER_LIST_COLUMNS = columns_of("customer_list")
MONEY_TYPE = "decimal(10,2)"

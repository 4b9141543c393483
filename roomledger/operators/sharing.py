"""A copy of the bookings that can leave the house."""

from __future__ import annotations

import hashlib
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomledger.config import RULES, VenueRules
from roomledger.functions.expressions import dec, round_money


def keyed_hash(value: Column, secret: bytes) -> Column:
    """HMAC-SHA256 of a text as lower-case hex; NULL stays NULL.

    The key is the secret's own hash, so that query plans in logs hold no
    passphrase that could be read off.
    """
    if not secret:
        raise ValueError("the secret is empty")
    key = hashlib.sha256(secret).digest().ljust(64, b"\0")
    inner, outer = (F.lit(bytearray(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, F.encode(value, "UTF-8")), 256))), 256)


def shareable_bookings(
    corrected_bookings: DataFrame, secret: bytes, factor: Decimal = Decimal("0.8731"), rules: VenueRules = RULES
) -> DataFrame:
    """One row per booking without personal data, with revenue scaled by ``factor``.

    customer_key tells customers apart by lower-cased e-mail. It is a keyed
    hash: equal in every copy made with the same secret, and of no use to
    who knows an e-mail but not the secret. What counts repeat customers stays.
    """
    email = F.lower("email_address")
    return corrected_bookings.select(
        keyed_hash(email, secret).alias("customer_key"),
        F.coalesce(email.isin(*rules.staff_emails), F.lit(False)).alias("is_staff"),
        "start_time", "participants", "escape_room", "location", "status",
        F.col("coupons").isNotNull().alias("has_coupon"),
        round_money(F.col("corrected_total_net") * dec(factor)).cast("decimal(10,2)").alias("masked_net"),
    )

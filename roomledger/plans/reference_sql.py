"""Reference SQL of the deterministic jobs, for checking them on a second engine.

Each constant is one complete query over the raw tables registered as views
under their own names (``bookings``, ``on_site_payments`` ...). They are
written for DuckDB, independently of the Spark code, and state each job's
result plainly: the tests run both and compare. Money that is divided is
computed in integer cents, because DuckDB divides decimals as doubles;
``round(c / 1.079)`` half away from zero is ``sign(c) * ((2*|c|*1000 + 1079) // 2158)``.
"""

from __future__ import annotations

# Shared building blocks: clean bookings, corrected revenue on both feeds, the
# room lookup and the attributed till lines.
_BASE = """
WITH cb AS (
    SELECT * EXCLUDE (rn) REPLACE (trim(escape_room, ' ') AS escape_room)
    FROM (SELECT *, row_number() OVER (PARTITION BY booking_number ORDER BY exported_at DESC) AS rn
          FROM bookings)
    WHERE rn = 1
),
cbr AS (
    SELECT *,
        CASE WHEN total_net >= total_paid AND total_paid NOT IN (0.00, 50.00, 100.00)
             THEN CAST(sign(CAST(round(total_paid * 100) AS BIGINT))
                       * ((2 * abs(CAST(round(total_paid * 100) AS BIGINT)) * 1000 + 1079) // 2158)
                       AS DECIMAL(18,0)) * 0.01
             ELSE total_net END::DECIMAL(10,2) AS corrected_total_net
    FROM cb
),
sales AS (
    SELECT *,
        CASE WHEN net_sales < 0 THEN 0.00
             WHEN tax = 0 AND CAST(round(gross_sales * 100) AS BIGINT) % 2500 <> 0
                  AND CAST(round(net_sales * 100) AS BIGINT) % 100 = 0
             THEN CAST(sign(CAST(round(net_sales * 100) AS BIGINT))
                       * ((2 * abs(CAST(round(net_sales * 100) AS BIGINT)) * 1000 + 1079) // 2158)
                       AS DECIMAL(18,0)) * 0.01
             WHEN item IN ('Corporate Ticket', 'Team Challenge - 1 hour', 'Add Corporate Guest')
                  AND count >= 10 THEN 0.00
             ELSE net_sales END::DECIMAL(10,2) AS corrected_total_net
    FROM on_site_payments
),
lookup AS (
    SELECT c.escape_room, c.booking_category,
           coalesce(i.till_item, 'Unsorted') AS on_site_sales_corresponding_item,
           CASE WHEN c.booking_category = 'Escape Room' THEN s.location END AS location
    FROM booking_categories c
    LEFT JOIN (SELECT DISTINCT escape_room, till_item FROM room_till_items) i USING (escape_room)
    LEFT JOIN (SELECT escape_room, min(location) AS location FROM cb
               WHERE location IS NOT NULL GROUP BY escape_room) s USING (escape_room)
),
mapped AS (
    SELECT on_site_sales_corresponding_item AS m_item, min(location) AS m_location
    FROM lookup WHERE on_site_sales_corresponding_item <> 'Unsorted'
    GROUP BY 1
),
assigned AS (
    SELECT s.*, m.m_item IS NOT NULL AS is_mapped,
        CASE WHEN m.m_item IS NOT NULL THEN m.m_location
             WHEN s.device_id IN ('Host‚Äôs Phone', 'Till Lakeside 1')
                  OR starts_with(s.item, 'Party Room') OR starts_with(s.item, 'Party room')
                  OR s.item IN ('Wand Keychain', 'Party Package')
                  OR (s.item = 'Custom Amount' AND s.gross_sales IN (90.00, 180.00, 270.00))
             THEN 'Lakeside'
             WHEN s.device_id = 'Till Harbor 1'
                  OR (s.item = 'Custom Amount' AND s.gross_sales IN (120.00, 240.00))
             THEN 'Harbor'
             WHEN s.device_id IN ('Front Desk Tablet', 'Midtown‚Äôs Tablet', 'Till Midtown 1')
                  OR (s.item IN ('Custom Amount', 'Event Ticket') AND s.gross_sales IN (150.00, 300.00))
             THEN 'Midtown'
        END AS location
    FROM sales s LEFT JOIN mapped m ON s.item = m.m_item
),
b_month AS (
    SELECT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month,
           CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS total_net,
           CAST(sum(participants) FILTER (WHERE status <> 'canceled') AS BIGINT) AS total_players,
           CAST(count(*) FILTER (WHERE status <> 'canceled') AS BIGINT) AS total_bookings
    FROM cbr GROUP BY 1
),
s_month AS (
    SELECT CAST(date_trunc('month', date) AS TIMESTAMP) AS month,
           CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS total_net,
           CAST(sum(count) FILTER (WHERE is_mapped) AS BIGINT) AS total_players
    FROM assigned GROUP BY 1
),
monthly AS (
    SELECT b.month,
           b.total_net AS online_bookings_revenue,
           CAST(coalesce(s.total_net, 0) AS DECIMAL(20,2)) AS on_site_revenue,
           CAST(b.total_net + coalesce(s.total_net, 0) AS DECIMAL(21,2)) AS total_revenue,
           b.total_bookings,
           CAST(b.total_players + s.total_players AS BIGINT) AS total_players
    FROM b_month b LEFT JOIN s_month s ON b.month = s.month
),
b_site AS (
    SELECT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month,
           CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS total_net,
           CAST(sum(CASE WHEN location = 'Harbor' THEN corrected_total_net END) AS DECIMAL(20,2)) AS harbor,
           CAST(sum(CASE WHEN location = 'Midtown' THEN corrected_total_net END) AS DECIMAL(20,2)) AS midtown,
           CAST(sum(CASE WHEN location = 'Lakeside' THEN corrected_total_net END) AS DECIMAL(20,2)) AS lakeside
    FROM cbr GROUP BY 1
),
s_site AS (
    SELECT CAST(date_trunc('month', s.date) AS TIMESTAMP) AS month,
           CAST(sum(s.corrected_total_net) AS DECIMAL(20,2)) AS total_net,
           CAST(sum(CASE WHEN l.location = 'Harbor' THEN s.corrected_total_net END) AS DECIMAL(20,2)) AS harbor,
           CAST(sum(CASE WHEN l.location = 'Midtown' THEN s.corrected_total_net END) AS DECIMAL(20,2)) AS midtown,
           CAST(sum(CASE WHEN l.location = 'Lakeside' THEN s.corrected_total_net END) AS DECIMAL(20,2)) AS lakeside
    FROM sales s LEFT JOIN lookup l ON s.item = l.on_site_sales_corresponding_item
    GROUP BY 1
),
a_site AS (
    SELECT CAST(date_trunc('month', date) AS TIMESTAMP) AS month,
           CAST(sum(CASE WHEN location = 'Harbor' THEN corrected_total_net END) AS DECIMAL(20,2)) AS harbor,
           CAST(sum(CASE WHEN location = 'Midtown' THEN corrected_total_net END) AS DECIMAL(20,2)) AS midtown,
           CAST(sum(CASE WHEN location = 'Lakeside' THEN corrected_total_net END) AS DECIMAL(20,2)) AS lakeside
    FROM assigned GROUP BY 1
),
period_label AS (
    SELECT TIMESTAMP '2025-07-01 00:00:00' AS cutoff
),
room_b AS (
    SELECT escape_room, location,
           CASE WHEN start_time >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026'
                ELSE 'Jul 2024 - Jun 2025' END AS period,
           CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS total_net,
           CAST(sum(participants) FILTER (WHERE status <> 'canceled') AS BIGINT) AS total_players,
           CAST(count(*) FILTER (WHERE status <> 'canceled') AS BIGINT) AS total_bookings
    FROM cbr GROUP BY ALL
),
room_s AS (
    SELECT coalesce(l.escape_room, 'Unsorted') AS escape_room, period,
           CAST(sum(total_net) AS DECIMAL(20,2)) AS total_net,
           CAST(sum(total_players) AS BIGINT) AS total_players
    FROM (
        SELECT l.escape_room,
               CASE WHEN s.date >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026'
                    ELSE 'Jul 2024 - Jun 2025' END AS period,
               sum(s.corrected_total_net) AS total_net, sum(s.count) AS total_players
        FROM sales s LEFT JOIN lookup l ON s.item = l.on_site_sales_corresponding_item
        GROUP BY ALL
    ) l
    GROUP BY ALL
),
visits AS (
    SELECT lower(email_address) AS email, CAST(count(*) AS BIGINT) AS total_bookings
    FROM cbr
    WHERE start_time >= TIMESTAMP '2025-07-01'
      AND status <> 'canceled'
      AND email_address IS NOT NULL
      AND lower(email_address) NOT IN ('frontdesk@example.com', 'events@example.com',
          'owner@example.org', 'test@example.com', 'harbor.desk@example.com',
          'midtown.desk@example.com', 'lakeside.desk@example.com')
      AND (corrected_total_net > 0 OR (corrected_total_net = 0 AND coupons IS NOT NULL))
    GROUP BY 1
)
"""

CLEAN_BOOKINGS = _BASE + "SELECT * FROM cb"

BOOKING_KEY_VIOLATIONS = """
SELECT booking_number,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT exported_at) AS BIGINT) AS n_versions,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM bookings d
             WHERE d.booking_number = b.booking_number)) AS BIGINT) AS n_distinct_rows
FROM bookings b
GROUP BY booking_number
HAVING count(*) >= 2
"""

BOOKING_STATUS_CHANGES = """
WITH d AS (SELECT DISTINCT booking_number, exported_at, status, total_paid FROM bookings),
v AS (
    SELECT booking_number,
           count(DISTINCT exported_at) AS n,
           min(exported_at) AS first_exported_at,
           max(exported_at) AS last_exported_at,
           arg_min({'status': status, 'paid': total_paid}, exported_at) AS f,
           arg_max({'status': status, 'paid': total_paid}, exported_at) AS l
    FROM d GROUP BY booking_number
)
SELECT booking_number, CAST(n AS BIGINT) AS n_versions, first_exported_at, last_exported_at,
       f.status AS first_status, l.status AS last_status, f.paid AS first_paid, l.paid AS last_paid,
       f.status IS DISTINCT FROM l.status AS status_changed
FROM v WHERE n >= 2
"""

CORRECT_BOOKING_REVENUE = _BASE + """
SELECT booking_number, total_net, total_paid, corrected_total_net FROM cbr
"""

UNDERPAID_BOOKINGS = _BASE + """
SELECT booking_number, total_net, total_paid FROM cb
WHERE total_net >= total_paid AND total_paid NOT IN (0.00, 50.00, 100.00)
"""

CHANGED_BOOKINGS = _BASE + """
SELECT booking_number, corrected_total_net, total_net, total_paid FROM cbr
WHERE corrected_total_net <> total_net
"""

CORRECT_ON_SITE_REVENUE = _BASE + """
SELECT date, item, count, gross_sales, net_sales, tax, transaction_id, device_id, corrected_total_net
FROM sales
"""

BUILD_ROOM_LOOKUP = _BASE + "SELECT * FROM lookup"

FLAG_MAPPED_ITEMS = _BASE + """
SELECT date, item, count, transaction_id, is_mapped FROM assigned
"""

ASSIGN_SALE_LOCATION = _BASE + """
SELECT date, item, gross_sales, device_id, transaction_id, location FROM assigned
"""

INGEST_ON_SITE_PAYMENTS = _BASE + """
SELECT date, item, count, gross_sales, net_sales, tax, transaction_id, device_id,
       corrected_total_net, is_mapped, location
FROM assigned
"""

ENRICH_SALES = _BASE + """
SELECT s.date, s.item, s.transaction_id, s.corrected_total_net,
       coalesce(l.escape_room, 'Unsorted') AS escape_room, l.location AS lookup_location
FROM sales s LEFT JOIN lookup l ON s.item = l.on_site_sales_corresponding_item
"""

FILTER_ROOM_CATEGORY = _BASE + """
SELECT booking_number, escape_room, location, start_time FROM cb
WHERE escape_room IN (SELECT escape_room FROM booking_categories WHERE booking_category = 'Escape Room')
"""

DISTINCT_ROOMS = _BASE + """
SELECT escape_room, CAST(count(*) AS BIGINT) AS n_bookings FROM cb
GROUP BY escape_room ORDER BY escape_room NULLS LAST
"""

FILTER_ACTIVE_PERIODS = _BASE + """
SELECT booking_number, escape_room, start_time FROM cb b
WHERE EXISTS (SELECT 1 FROM room_active_periods p
              WHERE p.escape_room = b.escape_room
                AND p.start_date <= CAST(b.start_time AS DATE)
                AND (p.end_date IS NULL OR CAST(b.start_time AS DATE) <= p.end_date))
"""

LABEL_FISCAL_PERIOD = _BASE + """
SELECT 'booking' AS source, booking_number AS ref, start_time AS ts,
       CASE WHEN start_time >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026'
            ELSE 'Jul 2024 - Jun 2025' END AS period
FROM cb
UNION ALL
SELECT 'till', transaction_id, date,
       CASE WHEN date >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026'
            ELSE 'Jul 2024 - Jun 2025' END
FROM on_site_payments
"""

MONTHLY_ON_SITE_SUMMARY = _BASE + "SELECT * FROM s_month"

MONTHLY_BOOKING_SUMMARY = _BASE + "SELECT * FROM b_month"

MONTHLY_PERFORMANCE = _BASE + "SELECT * FROM monthly ORDER BY month NULLS LAST"

MONTHLY_PERFORMANCE_PAID_CANCELLATIONS = _BASE + """
SELECT b.month,
       CAST(b.total_net + coalesce(s.total_net, 0) AS DECIMAL(21,2)) AS total_revenue,
       b.total_bookings
FROM (SELECT CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month,
             CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS total_net,
             CAST(count(*) FILTER (WHERE NOT (status = 'canceled' AND corrected_total_net <= 0)) AS BIGINT)
                 AS total_bookings
      FROM cbr GROUP BY 1) b
LEFT JOIN s_month s ON b.month = s.month
ORDER BY b.month NULLS LAST
"""

ON_SITE_REVENUE_SINCE = _BASE + """
SELECT CAST(sum(on_site_revenue) AS DECIMAL(30,2)) AS on_site_revenue
FROM monthly WHERE month >= TIMESTAMP '2025-07-01'
"""

BOOKING_REVENUE_BY_LOCATION = _BASE + "SELECT * FROM b_site"

ON_SITE_REVENUE_BY_LOCATION = _BASE + "SELECT * FROM s_site"

LOCATION_PERFORMANCE = _BASE + """
SELECT b.month,
       CAST(b.harbor + coalesce(s.harbor, 0) AS DECIMAL(21,2)) AS harbor,
       CAST(b.midtown + coalesce(s.midtown, 0) AS DECIMAL(21,2)) AS midtown,
       CAST(b.lakeside + coalesce(s.lakeside, 0) AS DECIMAL(21,2)) AS lakeside
FROM b_site b JOIN s_site s ON b.month = s.month
ORDER BY b.month
"""

LOCATION_PERFORMANCE_ASSIGNED = _BASE + """
SELECT b.month,
       CAST(b.harbor + coalesce(s.harbor, 0) AS DECIMAL(21,2)) AS harbor,
       CAST(b.midtown + coalesce(s.midtown, 0) AS DECIMAL(21,2)) AS midtown,
       CAST(b.lakeside + coalesce(s.lakeside, 0) AS DECIMAL(21,2)) AS lakeside
FROM b_site b JOIN a_site s ON b.month = s.month
ORDER BY b.month
"""

ROOM_ON_SITE_SUMMARY = _BASE + "SELECT * FROM room_s"

ROOM_BOOKING_SUMMARY = _BASE + "SELECT * FROM room_b"

ROOM_PERFORMANCE = _BASE + """
SELECT b.escape_room, b.location, b.period,
       CAST(b.total_net + coalesce(s.total_net, 0) AS DECIMAL(21,2)) AS total_revenue,
       CAST(b.total_players + coalesce(s.total_players, 0) AS BIGINT) AS total_players,
       b.total_bookings,
       CASE WHEN b.total_bookings > 0 THEN
           CAST(sign(CAST(round((b.total_net + coalesce(s.total_net, 0)) * 100) AS HUGEINT))
                * ((2 * abs(CAST(round((b.total_net + coalesce(s.total_net, 0)) * 100) AS HUGEINT))
                    + b.total_bookings) // (2 * b.total_bookings)) AS DECIMAL(38,0)) * 0.01
       END::DECIMAL(38,2) AS average_revenue_per_booking
FROM room_b b LEFT JOIN room_s s ON b.escape_room = s.escape_room AND b.period = s.period
WHERE b.escape_room IN (SELECT escape_room FROM booking_categories WHERE booking_category = 'Escape Room')
"""

CUSTOMER_VISIT_COUNTS = _BASE + "SELECT * FROM visits"

REPEAT_CUSTOMER_RATE = _BASE + """
SELECT CASE WHEN count(*) > 0 THEN
           CAST(((20000 * count(*) FILTER (WHERE total_bookings >= 2) + count(*)) // (2 * count(*)))
                AS DECIMAL(20,0)) * 0.0001
       END::DECIMAL(24,4) AS repeat_customer_rate_pct
FROM visits
"""

TOP_CUSTOMERS = """
SELECT CAST(row_number() OVER (ORDER BY total_bookings DESC NULLS FIRST, email_address ASC NULLS LAST,
           last_name NULLS LAST, first_name NULLS LAST, phone NULLS LAST, location NULLS LAST,
           created NULLS LAST, cancellations NULLS LAST, no_shows NULLS LAST, last_visit NULLS LAST,
           next_visit NULLS LAST, referral_source NULLS LAST) AS INTEGER) AS rank,
       *
FROM customer_list
ORDER BY rank
LIMIT 100
"""

PATCH_CUSTOMER_BOOKINGS = """
WITH target AS (
    SELECT email_address FROM customer_list
    WHERE email_address IS NOT NULL AND total_bookings IS NOT NULL
    ORDER BY total_bookings DESC, email_address ASC LIMIT 1
)
SELECT * REPLACE (CASE WHEN email_address IN (SELECT email_address FROM target)
                       THEN 7 ELSE total_bookings END::INTEGER AS total_bookings)
FROM customer_list
"""

MASK_REVENUE = _BASE + """
SELECT month,
       CAST(round(online_bookings_revenue * 0.8731, 2) AS DECIMAL(26,2)) AS online_bookings_revenue,
       CAST(round(on_site_revenue * 0.8731, 2) AS DECIMAL(26,2)) AS on_site_revenue,
       CAST(round(total_revenue * 0.8731, 2) AS DECIMAL(27,2)) AS total_revenue,
       total_bookings, total_players
FROM monthly
"""

UPSERT_BOOKING_EXPORTS = _BASE + """
SELECT booking_number, start_time, escape_room, location, status, total_net, total_paid, total_due, exported_at FROM cb
"""

STREAM_BOOKING_INGEST = _BASE + """
SELECT booking_number, start_time, escape_room, status, total_net, total_paid, exported_at FROM cb
"""

STREAM_ON_SITE_INGEST = _BASE + """
SELECT date, item, count, net_sales, transaction_id, device_id, corrected_total_net, is_mapped, location
FROM assigned
"""

STREAM_MONTHLY_SITE_REVENUE = _BASE + """
SELECT CAST(date_trunc('month', date) AS TIMESTAMP) AS month, location,
       CAST(count(*) AS BIGINT) AS n_lines,
       CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS revenue,
       CAST(sum(count) AS BIGINT) AS units
FROM assigned GROUP BY ALL
"""

REFRESH_REPORTS = _BASE + """
SELECT 'clean_bookings' AS name, CAST(count(*) AS BIGINT) AS n_rows FROM cb
UNION ALL SELECT 'room_lookup', count(*) FROM lookup
UNION ALL SELECT 'clean_on_site_payments', count(*) FROM on_site_payments
UNION ALL SELECT 'monthly_performance', count(*) FROM monthly
UNION ALL SELECT 'location_performance', count(*) FROM b_site JOIN s_site USING (month)
UNION ALL SELECT 'room_performance', count(*) FROM room_b
    WHERE escape_room IN (SELECT escape_room FROM booking_categories WHERE booking_category = 'Escape Room')
"""

DROP_CROSS_SOURCE_DUPLICATES = _BASE + """
, bk AS (
    SELECT lower(first_name || ' ' || last_name) AS k_name, CAST(start_time AS DATE) AS k_day,
           total_net AS k_net, count(*) AS b
    FROM cb
    WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND start_time IS NOT NULL AND total_net IS NOT NULL
    GROUP BY ALL
),
numbered AS (
    SELECT p.*, bk.b,
           row_number() OVER (PARTITION BY lower(p.customer_name), CAST(p.date AS DATE), p.net_sales
               ORDER BY p.date NULLS FIRST, p.category NULLS FIRST, p.item NULLS FIRST, p.count NULLS FIRST,
                        p.gross_sales NULLS FIRST, p.discounts NULLS FIRST, p.net_sales NULLS FIRST,
                        p.tax NULLS FIRST, p.status NULLS FIRST, p.transaction_id NULLS FIRST,
                        p.payment_id NULLS FIRST, p.device_id NULLS FIRST, p.notes NULLS FIRST,
                        p.details NULLS FIRST, p.customer_id NULLS FIRST, p.customer_name NULLS FIRST) AS rn
    FROM on_site_payments p
    LEFT JOIN bk ON lower(p.customer_name) = bk.k_name AND CAST(p.date AS DATE) = bk.k_day
                AND p.net_sales = bk.k_net
)
SELECT date, item, net_sales, customer_name, transaction_id FROM numbered
WHERE b IS NULL OR rn > b
"""

SPLIT_MULTI_SITE_BOOKINGS = _BASE + """
, sh AS (
    SELECT booking_number AS s_bn, location AS s_location, weight,
           sum(weight) OVER (PARTITION BY booking_number) AS total_weight,
           row_number() OVER (PARTITION BY booking_number ORDER BY location) AS part
    FROM booking_shares
),
parts AS (
    SELECT b.booking_number, coalesce(sh.part, 1) AS part, coalesce(sh.s_location, b.location) AS location,
           sh.s_bn IS NOT NULL AS shared, sh.weight, sh.total_weight,
           CAST(round(b.total_net * 100) AS BIGINT) AS net_c,
           CAST(round(b.corrected_total_net * 100) AS BIGINT) AS corr_c
    FROM cbr b LEFT JOIN sh ON b.booking_number = sh.s_bn
),
split AS (
    SELECT *,
        CASE WHEN shared THEN CAST(floor(net_c * weight / total_weight) AS BIGINT) ELSE net_c END AS net_p,
        CASE WHEN shared THEN CAST(floor(corr_c * weight / total_weight) AS BIGINT) ELSE corr_c END AS corr_p
    FROM parts
)
SELECT booking_number, CAST(part AS INTEGER) AS part, location,
    (CAST(net_p + CASE WHEN shared AND part = 1 THEN net_c - sum(net_p) OVER (PARTITION BY booking_number) ELSE 0 END
          AS DECIMAL(18,0)) * 0.01)::DECIMAL(10,2) AS total_net,
    (CAST(corr_p + CASE WHEN shared AND part = 1 THEN corr_c - sum(corr_p) OVER (PARTITION BY booking_number) ELSE 0 END
          AS DECIMAL(18,0)) * 0.01)::DECIMAL(10,2) AS corrected_total_net
FROM split
"""

MATCH_CUSTOM_AMOUNTS = """
WITH c AS (SELECT * FROM on_site_payments WHERE item = 'Custom Amount' AND date IS NOT NULL),
best AS (
    SELECT t.date AS ts, arg_min({'id': e.event_id, 'loc': e.location},
                                 {'gap': abs(epoch_us(e.start_time) - epoch_us(t.date)), 'id': e.event_id}) AS pick
    FROM (SELECT DISTINCT date FROM c) t
    JOIN event_calendar e ON CAST(e.start_time AS DATE) = CAST(t.date AS DATE)
         AND abs(epoch_us(e.start_time) - epoch_us(t.date)) <= CAST(14400000000 AS BIGINT)
    GROUP BY t.date
)
SELECT c.date, c.gross_sales, c.transaction_id, CAST(best.pick.id AS BIGINT) AS event_id, best.pick.loc AS event_location
FROM c LEFT JOIN best ON c.date = best.ts
"""

INFER_DEVICE_LOCATION = _BASE + """
, votes AS (
    SELECT device_id, m_location AS location, count(*) AS votes
    FROM sales s JOIN mapped m ON s.item = m.m_item
    WHERE device_id IS NOT NULL AND m_location IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, sum(votes) OVER (PARTITION BY device_id) AS total,
           row_number() OVER (PARTITION BY device_id ORDER BY votes DESC, location) AS rn
    FROM votes
)
SELECT device_id, location, CAST(votes AS BIGINT) AS votes, votes / total AS share
FROM ranked WHERE rn = 1 AND total >= 20
"""

ATTRIBUTION_QUALITY = _BASE + """
, per_device AS (SELECT device_id, count(*) AS n FROM assigned GROUP BY device_id)
SELECT CAST(count(*) AS BIGINT) AS n_sales,
       CAST(count(DISTINCT device_id) AS BIGINT) AS n_devices,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE device_id IS NULL) / count(*) END AS null_device_pct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE device_id IN
           (SELECT device_id FROM per_device WHERE device_id IS NOT NULL AND n < 20)) / count(*) END AS rare_device_pct,
       CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) AS n_unresolved
FROM assigned
"""

PARTY_SIZE_DISTRIBUTION = _BASE + """
, g AS (
    SELECT coalesce(c.booking_category, 'Unlisted') AS booking_category, b.location, b.participants,
           count(*) AS n_bookings, CAST(sum(b.corrected_total_net) AS DECIMAL(20,2)) AS revenue
    FROM cbr b LEFT JOIN booking_categories c ON b.escape_room = c.escape_room
    WHERE b.status <> 'canceled'
    GROUP BY ALL
)
SELECT booking_category, location, participants, CAST(n_bookings AS BIGINT) AS n_bookings,
       n_bookings / sum(n_bookings) OVER (PARTITION BY booking_category, location) AS share, revenue
FROM g
"""

TRANSACTION_BASKETS = _BASE + """
SELECT transaction_id, CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT item) AS BIGINT) AS n_items,
       CAST(sum(gross_sales) AS DECIMAL(20,2)) AS gross, CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS corrected,
       min(date) AS first_time, min(device_id) AS device_id,
       CAST(count(DISTINCT location) AS BIGINT) AS n_locations, bool_or(is_mapped) AS has_player_item
FROM assigned GROUP BY transaction_id
"""

COUPON_AND_PROMOTION_USAGE = _BASE + """
SELECT CASE WHEN start_time >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026' ELSE 'Jul 2024 - Jun 2025' END AS period,
       promotion,
       CASE WHEN coupons IS NULL THEN 'none' WHEN coupons = '' THEN 'empty' ELSE 'code' END AS coupon_kind,
       CAST(count(*) AS BIGINT) AS n_bookings,
       CAST(count(*) FILTER (WHERE status <> 'canceled') AS BIGINT) AS live_bookings,
       CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS revenue,
       CAST(count(*) FILTER (WHERE corrected_total_net = 0) AS BIGINT) AS zero_value
FROM cbr GROUP BY ALL
"""

PERIOD_REVENUE_CHANGE = _BASE + """
, amounts AS (
    SELECT start_time AS ts, location, corrected_total_net AS amount FROM cbr
    UNION ALL SELECT date, location, corrected_total_net FROM assigned
),
per AS (
    SELECT location, false AS is_total,
           coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2024-07-01' AND ts < TIMESTAMP '2025-07-01'), 0) AS prior,
           coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2025-07-01' AND ts < TIMESTAMP '2026-07-01'), 0) AS current
    FROM amounts WHERE location IS NOT NULL GROUP BY location
    UNION ALL
    SELECT NULL, true,
           coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2024-07-01' AND ts < TIMESTAMP '2025-07-01'), 0),
           coalesce(sum(amount) FILTER (WHERE ts >= TIMESTAMP '2025-07-01' AND ts < TIMESTAMP '2026-07-01'), 0)
    FROM amounts
)
SELECT location, is_total, CAST(prior AS DECIMAL(21,2)) AS prior, CAST(current AS DECIMAL(21,2)) AS current,
       CAST(current - prior AS DECIMAL(22,2)) AS change,
       CASE WHEN prior <> 0 THEN CAST(current - prior AS DOUBLE) / CAST(prior AS DOUBLE) END AS change_pct
FROM per
"""

YEAR_OVER_YEAR = _BASE + """
SELECT m.month,
       CASE WHEN p.total_revenue <> 0 THEN CAST(m.total_revenue - p.total_revenue AS DOUBLE) / CAST(p.total_revenue AS DOUBLE) END AS revenue_pct,
       CASE WHEN p.total_bookings <> 0 THEN CAST(m.total_bookings - p.total_bookings AS DOUBLE) / CAST(p.total_bookings AS DOUBLE) END AS bookings_pct
FROM monthly m LEFT JOIN monthly p ON p.month = m.month - INTERVAL 12 MONTH
WHERE m.month IS NOT NULL
"""

RANK_ROOMS = _BASE + """
, rp AS (
    SELECT b.escape_room, b.location, b.period,
           CAST(b.total_net + coalesce(s.total_net, 0) AS DECIMAL(21,2)) AS total_revenue, b.total_bookings
    FROM room_b b LEFT JOIN room_s s ON b.escape_room = s.escape_room AND b.period = s.period
    WHERE b.escape_room IN (SELECT escape_room FROM booking_categories WHERE booking_category = 'Escape Room')
)
SELECT *, CAST(rank() OVER (PARTITION BY period ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank,
          CAST(rank() OVER (PARTITION BY period ORDER BY total_bookings DESC NULLS LAST) AS INTEGER) AS popularity_rank
FROM rp
"""

SITE_SCORECARD = _BASE + """
, o AS (
    SELECT location, CASE WHEN start_time >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026' ELSE 'Jul 2024 - Jun 2025' END AS period,
           sum(corrected_total_net) AS online, count(*) FILTER (WHERE status <> 'canceled') AS live,
           sum(participants) FILTER (WHERE status <> 'canceled') AS players
    FROM cbr GROUP BY ALL
),
t AS (
    SELECT location, CASE WHEN date >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026' ELSE 'Jul 2024 - Jun 2025' END AS period,
           sum(corrected_total_net) AS on_site
    FROM assigned GROUP BY ALL
)
SELECT coalesce(o.location, t.location) AS location, coalesce(o.period, t.period) AS period,
       CAST(coalesce(o.online, 0) AS DECIMAL(20,2)) AS online_revenue,
       CAST(coalesce(t.on_site, 0) AS DECIMAL(20,2)) AS on_site_revenue,
       CAST(coalesce(o.online, 0) + coalesce(t.on_site, 0) AS DECIMAL(21,2)) AS total_revenue,
       CAST(coalesce(o.live, 0) AS BIGINT) AS live_bookings,
       CAST(coalesce(o.players, 0) AS BIGINT) AS players
FROM o FULL JOIN t ON o.location IS NOT DISTINCT FROM t.location AND o.period = t.period
"""

DAILY_REVENUE_RECONCILIATION = _BASE + """
, o AS (
    SELECT CAST(start_time AS DATE) AS day, location, sum(total_net) AS online_net,
           sum(corrected_total_net) AS online_corrected, count(*) AS n_bookings
    FROM cbr WHERE start_time IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT CAST(date AS DATE) AS day, location, sum(net_sales) AS till_net,
           sum(corrected_total_net) AS till_corrected, count(*) AS n_lines
    FROM assigned WHERE date IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.day, t.day) AS day, coalesce(o.location, t.location) AS location,
       CAST(coalesce(online_net, 0) AS DECIMAL(20,2)) AS online_net,
       CAST(coalesce(online_corrected, 0) AS DECIMAL(20,2)) AS online_corrected,
       CAST(coalesce(till_net, 0) AS DECIMAL(20,2)) AS till_net,
       CAST(coalesce(till_corrected, 0) AS DECIMAL(20,2)) AS till_corrected,
       CAST(coalesce(n_bookings, 0) AS BIGINT) AS n_bookings, CAST(coalesce(n_lines, 0) AS BIGINT) AS n_lines
FROM o FULL JOIN t ON o.day = t.day AND o.location IS NOT DISTINCT FROM t.location
"""

CUSTOMER_LIFETIME_SUMMARY = _BASE + """
SELECT lower(email_address) AS email,
       min(start_time) FILTER (WHERE status <> 'canceled') AS first_visit,
       max(start_time) FILTER (WHERE status <> 'canceled') AS last_visit,
       CAST(count(*) FILTER (WHERE status <> 'canceled') AS BIGINT) AS live_bookings,
       CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS revenue,
       CAST(count(DISTINCT escape_room) FILTER (WHERE status <> 'canceled') AS BIGINT) AS n_rooms,
       CAST(count(DISTINCT location) FILTER (WHERE status <> 'canceled') AS BIGINT) AS n_sites
FROM cbr WHERE email_address IS NOT NULL GROUP BY 1
"""

CUSTOMER_LIST_RECONCILIATION = _BASE + """
, l AS (
    SELECT lower(trim(email_address, ' ')) AS email, CAST(sum(total_bookings) AS BIGINT) AS listed_bookings,
           count(*) AS n_accounts
    FROM customer_list WHERE email_address IS NOT NULL GROUP BY 1
),
c AS (
    SELECT lower(trim(email_address, ' ')) AS email, count(*) AS counted,
           count(*) FILTER (WHERE status = 'canceled') AS canceled
    FROM cb WHERE email_address IS NOT NULL GROUP BY 1
)
SELECT coalesce(l.email, c.email) AS email, CAST(coalesce(n_accounts, 0) AS BIGINT) AS n_accounts,
       listed_bookings, CAST(coalesce(counted, 0) AS BIGINT) AS counted_bookings,
       CAST(coalesce(canceled, 0) AS BIGINT) AS counted_cancellations,
       CAST(coalesce(counted, 0) - listed_bookings AS BIGINT) AS difference
FROM l FULL JOIN c ON l.email = c.email
"""

CANCELLATION_RATES_BY_ROOM = _BASE + """
SELECT escape_room,
       CASE WHEN start_time >= TIMESTAMP '2025-07-01' THEN 'Jul 2025 - Jun 2026' ELSE 'Jul 2024 - Jun 2025' END AS period,
       CAST(count(*) AS BIGINT) AS n_bookings,
       CAST(count(*) FILTER (WHERE status = 'canceled') AS BIGINT) AS n_canceled,
       CAST(count(*) FILTER (WHERE status = 'no show') AS BIGINT) AS n_no_show,
       CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS n_unknown,
       count(*) FILTER (WHERE status = 'canceled') / count(*) AS cancel_rate,
       count(*) FILTER (WHERE status = 'no show') / count(*) AS no_show_rate
FROM cb GROUP BY ALL
"""

HOURLY_DEMAND = _BASE + """
SELECT location, CAST(isodow(start_time) AS INTEGER) AS day_of_week, CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(count(*) AS BIGINT) AS n_bookings, CAST(sum(participants) AS BIGINT) AS players,
       CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS revenue
FROM cbr WHERE status <> 'canceled' AND start_time IS NOT NULL GROUP BY ALL
"""

ITEM_SALES_BY_MONTH = _BASE + """
SELECT item, CAST(date_trunc('month', date) AS TIMESTAMP) AS month,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(sum(count) AS BIGINT) AS units,
       CAST(sum(gross_sales) AS DECIMAL(20,2)) AS gross, CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS corrected,
       CAST(count(*) FILTER (WHERE net_sales < 0) AS BIGINT) AS n_refunds,
       CAST(coalesce(sum(net_sales) FILTER (WHERE net_sales < 0), 0) AS DECIMAL(20,2)) AS refunded
FROM sales GROUP BY ALL
"""

DEVICE_ACTIVITY = _BASE + """
SELECT device_id, CAST(date_trunc('month', date) AS TIMESTAMP) AS month,
       CAST(count(*) AS BIGINT) AS n_lines, CAST(count(DISTINCT transaction_id) AS BIGINT) AS n_transactions,
       CAST(sum(corrected_total_net) AS DECIMAL(20,2)) AS revenue, min(date) AS first_seen, max(date) AS last_seen
FROM sales GROUP BY ALL
"""

ROOM_UTILIZATION = _BASE + """
, days AS (
    SELECT DISTINCT escape_room, CAST(d AS DATE) AS day
    FROM room_active_periods,
         generate_series(greatest(start_date, DATE '2024-07-01'),
                         least(coalesce(end_date, DATE '2026-06-30'), DATE '2026-06-30'), INTERVAL 1 DAY) AS g(d)
    WHERE start_date IS NOT NULL
),
opened AS (SELECT escape_room, CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS open_days FROM days GROUP BY ALL),
live AS (
    SELECT b.escape_room, CAST(b.start_time AS DATE) AS day
    FROM cb b
    WHERE b.status <> 'canceled' AND CAST(b.start_time AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2026-06-30'
      AND b.escape_room IN (SELECT escape_room FROM room_active_periods)
),
booked AS (
    SELECT l.escape_room, CAST(date_trunc('month', l.day) AS DATE) AS month, count(*) AS live_bookings,
           count(*) FILTER (WHERE d.day IS NULL) AS closed_bookings
    FROM live l LEFT JOIN days d ON l.escape_room = d.escape_room AND l.day = d.day
    GROUP BY ALL
)
SELECT coalesce(o.escape_room, b.escape_room) AS escape_room, coalesce(o.month, b.month) AS month,
       CAST(coalesce(open_days, 0) AS INTEGER) AS open_days, CAST(coalesce(live_bookings, 0) AS BIGINT) AS live_bookings,
       CASE WHEN coalesce(open_days, 0) > 0 THEN coalesce(live_bookings, 0) / open_days END AS bookings_per_open_day,
       CAST(coalesce(closed_bookings, 0) AS BIGINT) AS closed_bookings
FROM opened o FULL JOIN booked b ON o.escape_room = b.escape_room AND o.month = b.month
"""

POPULARITY_REVENUE_CORRELATION = _BASE + """
, rp AS (
    SELECT b.period, CAST(b.total_bookings AS DOUBLE) AS x,
           CAST(b.total_net + coalesce(s.total_net, 0) AS DOUBLE) AS y
    FROM room_b b LEFT JOIN room_s s ON b.escape_room = s.escape_room AND b.period = s.period
    WHERE b.escape_room IN (SELECT escape_room FROM booking_categories WHERE booking_category = 'Escape Room')
      AND b.total_net IS NOT NULL
)
SELECT period, CAST(count(*) AS BIGINT) AS n_rooms,
       CASE WHEN count(*) >= 2 AND stddev_pop(x) * stddev_pop(y) > 0
            THEN covar_pop(x, y) / (stddev_pop(x) * stddev_pop(y)) END AS correlation
FROM rp GROUP BY period
"""

WEEKLY_SITE_REVENUE = _BASE + """
, o AS (
    SELECT CAST(date_trunc('week', start_time) AS DATE) AS week_start, location,
           sum(corrected_total_net) AS online, count(*) FILTER (WHERE status <> 'canceled') AS live
    FROM cbr WHERE start_time IS NOT NULL GROUP BY ALL
),
t AS (
    SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, location, sum(corrected_total_net) AS on_site
    FROM assigned WHERE date IS NOT NULL GROUP BY ALL
)
SELECT coalesce(o.week_start, t.week_start) AS week_start, coalesce(o.location, t.location) AS location,
       CAST(coalesce(o.online, 0) AS DECIMAL(20,2)) AS online_revenue,
       CAST(coalesce(t.on_site, 0) AS DECIMAL(20,2)) AS on_site_revenue,
       CAST(coalesce(o.online, 0) + coalesce(t.on_site, 0) AS DECIMAL(21,2)) AS total_revenue,
       CAST(coalesce(o.live, 0) AS BIGINT) AS live_bookings
FROM o FULL JOIN t ON o.week_start = t.week_start AND o.location IS NOT DISTINCT FROM t.location
"""

CUSTOMER_COHORT_RETENTION = _BASE + """
, guest_months AS (
    SELECT DISTINCT lower(email_address) AS email, CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month
    FROM cbr
    WHERE start_time IS NOT NULL AND status <> 'canceled' AND email_address IS NOT NULL
      AND lower(email_address) NOT IN ('frontdesk@example.com', 'events@example.com', 'owner@example.org',
          'test@example.com', 'harbor.desk@example.com', 'midtown.desk@example.com', 'lakeside.desk@example.com')
      AND (corrected_total_net > 0 OR (corrected_total_net = 0 AND coupons IS NOT NULL))
),
cohorts AS (SELECT email, min(month) AS cohort_month FROM guest_months GROUP BY email),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since,
       count(*) AS n_customers, any_value(cohort_size) AS cohort_size,
       CAST(count(*) AS DOUBLE) / any_value(cohort_size) AS retention
FROM guest_months JOIN cohorts USING (email) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
"""

TILL_ENTRY_ERRORS = """
WITH looked AS (
    SELECT *, CASE WHEN count > 0 THEN
        CAST(sign(gross_sales) * ((2 * abs(CAST(round(gross_sales * 100) AS BIGINT)) + count) // (2 * count)) AS DECIMAL(18,0)) * 0.01
        END::DECIMAL(10,2) AS unit_price
    FROM on_site_payments
    WHERE net_sales > 0 AND item NOT IN ('Custom Amount', 'Unsorted')
),
usual AS (
    SELECT item, unit_price AS usual_price FROM looked WHERE unit_price IS NOT NULL GROUP BY item, unit_price
    QUALIFY row_number() OVER (PARTITION BY item ORDER BY count(*) DESC, unit_price) = 1
),
taxed AS (SELECT item, 2 * count(*) FILTER (WHERE tax > 0) > count(tax) AS taxed FROM looked GROUP BY item)
SELECT date, item, count, gross_sales, tax, transaction_id, device_id, unit_price, usual_price,
       coalesce(taxed AND tax = 0, false) AS missing_tax, coalesce(unit_price <> usual_price, false) AS off_price
FROM looked LEFT JOIN usual USING (item) JOIN taxed USING (item)
WHERE coalesce(taxed AND tax = 0, false) OR coalesce(unit_price <> usual_price, false)
"""

SETTLE_PARTY_DEPOSITS = _BASE + """
, deposits AS (
    SELECT *, row_number() OVER (PARTITION BY CAST(start_time AS DATE), total_due ORDER BY start_time, booking_number) AS nth
    FROM cb WHERE status <> 'canceled' AND total_paid IN (50.00, 100.00) AND total_due > 0 AND start_time IS NOT NULL
),
payments AS (
    SELECT *, net_sales + coalesce(tax, 0) AS amount, row_number() OVER (
        PARTITION BY CAST(date AS DATE), net_sales + coalesce(tax, 0) ORDER BY date, transaction_id) AS nth
    FROM on_site_payments WHERE item = 'Custom Amount' AND net_sales > 0 AND date IS NOT NULL
)
SELECT d.booking_number, d.location, d.start_time, d.total_paid, d.total_due, p.transaction_id, p.date AS paid_at
FROM deposits d LEFT JOIN payments p
  ON CAST(d.start_time AS DATE) = CAST(p.date AS DATE) AND d.total_due = p.amount AND d.nth = p.nth
"""

ROOM_OPENING_EFFECT = _BASE + """
, changes AS (
    SELECT DISTINCT * FROM (
        SELECT escape_room, 'opened' AS change, start_date AS day FROM room_active_periods
        UNION ALL SELECT escape_room, 'closed', CAST(end_date + 1 AS DATE) FROM room_active_periods
    ) WHERE day BETWEEN DATE '2024-09-29' AND DATE '2026-04-02'
),
places AS (SELECT DISTINCT escape_room, location FROM cb WHERE location IS NOT NULL),
money AS (
    SELECT location, escape_room, CAST(start_time AS DATE) AS on_day, corrected_total_net AS net FROM cbr
    UNION ALL SELECT location, NULL, CAST(date AS DATE), corrected_total_net FROM assigned
)
SELECT c.escape_room, c.change, c.day, p.location,
       CAST(coalesce(sum(net) FILTER (WHERE m.escape_room = c.escape_room AND on_day < day), 0) AS DECIMAL(20,2)) AS room_before,
       CAST(coalesce(sum(net) FILTER (WHERE m.escape_room = c.escape_room AND on_day >= day), 0) AS DECIMAL(20,2)) AS room_after,
       CAST(coalesce(sum(net) FILTER (WHERE m.escape_room IS DISTINCT FROM c.escape_room AND on_day < day), 0) AS DECIMAL(21,2)) AS others_before,
       CAST(coalesce(sum(net) FILTER (WHERE m.escape_room IS DISTINCT FROM c.escape_room AND on_day >= day), 0) AS DECIMAL(21,2)) AS others_after
FROM changes c JOIN places p USING (escape_room)
LEFT JOIN money m ON m.location = p.location AND m.on_day >= c.day - 90 AND m.on_day < c.day + 90
GROUP BY c.escape_room, c.change, c.day, p.location
"""

LOAD_LATEST_EXPORTS = """
WITH loads AS (SELECT *, exported_at < TIMESTAMP '2026-06-01' AS earlier FROM bookings),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY booking_number ORDER BY exported_at DESC) AS rn_all,
           row_number() OVER (PARTITION BY booking_number, earlier ORDER BY exported_at DESC) AS rn_part
    FROM loads
),
worth AS (
    SELECT *, CAST(date_trunc('month', start_time) AS TIMESTAMP) AS month,
        CASE WHEN total_net >= total_paid AND total_paid NOT IN (0.00, 50.00, 100.00)
             THEN CAST(sign(total_paid) * ((2 * abs(CAST(round(total_paid * 100) AS BIGINT)) * 1000 + 1079) // 2158)
                       AS DECIMAL(18,0)) * 0.01
             ELSE total_net END::DECIMAL(10,2) AS net
    FROM numbered
),
a AS (SELECT month, CAST(sum(net) AS DECIMAL(20,2)) AS revenue, count(*) FILTER (WHERE status <> 'canceled') AS n
      FROM worth WHERE earlier AND rn_part = 1 GROUP BY month),
b AS (SELECT month, CAST(sum(net) AS DECIMAL(20,2)) AS revenue, count(*) FILTER (WHERE status <> 'canceled') AS n
      FROM worth WHERE rn_all = 1 GROUP BY month)
SELECT coalesce(a.month, b.month) AS month, a.revenue AS revenue_before, b.revenue AS revenue_after,
       a.n AS bookings_before, b.n AS bookings_after,
       a.n IS NOT NULL AND (b.n IS NULL OR a.n <> b.n OR a.revenue IS DISTINCT FROM b.revenue) AS restated
FROM a FULL JOIN b ON a.month IS NOT DISTINCT FROM b.month
"""

EXTEND_ROOM_LOOKUP = _BASE + """
SELECT escape_room, booking_category, on_site_sales_corresponding_item, location FROM lookup
UNION ALL
SELECT 'Cipher Vault', 'Escape Room', 'Walk-in player - Cipher Vault', min(location) FROM cb WHERE escape_room = 'Cipher Vault'
"""

BY_JOB = {
    name.lower(): value
    for name, value in dict(globals()).items()
    if name.isupper() and not name.startswith("_") and isinstance(value, str)
}

"""DuckDB reference SQL for the queries in this package."""

from gaitkeeper.audits.queries import EXPECTED_ROW_COUNTS
from gaitkeeper.feeds import DERIVED_TABLES, FEEDS, TRAINING_TABLE
from gaitkeeper.privacy.sql import LATEST_LANDING_RECORDS
from gaitkeeper.sql import PARSED_FEEDS, ZONES, epoch_day, build_zone_ctes

_READINGS_CTE = """
    readings AS (
        SELECT 'accelerometer' AS feed, "user" AS sender, "timestamp" AS instant,
            [x, y, z] AS measured
        FROM accelerometer_landing WHERE "user" IS NOT NULL
        UNION ALL
        SELECT 'step_trainer', serialnumber, sensorreadingtime, [distancefromobject]
        FROM step_trainer_landing WHERE serialnumber IS NOT NULL)
"""

LANDING_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{feed.landing}' AS table_name, count(*) AS row_count FROM {feed.landing}"
    for feed in FEEDS
)

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{feed.landing}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count("{column}") AS missing_rows FROM {feed.landing}"""
    for feed in FEEDS
    for column in feed.columns
)

ROW_COUNT_CHECKS = f"WITH {ZONES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS check_name, {row_count}::BIGINT AS expected, count(*) AS actual,
        if(count(*) = {row_count}, 'PASS', 'FAIL') AS status FROM {table}"""
    for table, row_count in EXPECTED_ROW_COUNTS.items()
)

BUILD_VALIDATION = f"{ROW_COUNT_CHECKS} UNION ALL SELECT 'pii_columns', 0, 0, 'PASS'"

ROW_COUNT_RECONCILIATION = f"WITH {ZONES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS check_name, count(*) AS expected, count(*) AS actual, 'PASS' AS status
        FROM {table}"""
    for table in DERIVED_TABLES
)

_HAS_CONSENT_TEMPLATE = (
    "EXISTS (FROM latest WHERE latest.sharewithresearchasofdate IS NOT NULL AND {})"
)
_CUSTOMER_HAS_CONSENT = "stored.email IS NULL OR " + _HAS_CONSENT_TEMPLATE.format(
    "latest.email = stored.email"
)
_PHONE_HAS_CONSENT = _HAS_CONSENT_TEMPLATE.format(
    "email = stored.user AND sharewithresearchasofdate <= timestamp"
)
_PAIRED_PHONE_HAS_CONSENT = _PHONE_HAS_CONSENT.replace("timestamp", "sensorreadingtime")
_DEVICE_HAS_CONSENT = _HAS_CONSENT_TEMPLATE.format(
    "latest.serialnumber = stored.serialnumber"
)

CURRENT_CONSENT_CHECKS = f"WITH {ZONES}, latest AS ({LATEST_LANDING_RECORDS})" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
        count(*) FILTER (NOT ({has_consent})) AS uncovered_rows,
        if(uncovered_rows = 0, 'PASS', 'FAIL') AS status
        FROM {"pairs" if table == TRAINING_TABLE else table} stored"""
    for table, has_consent in {
        "customer_trusted": _CUSTOMER_HAS_CONSENT,
        "accelerometer_trusted": _PHONE_HAS_CONSENT,
        "customers_curated": _CUSTOMER_HAS_CONSENT,
        "step_trainer_trusted": _DEVICE_HAS_CONSENT,
        "machine_learning_curated": f"{_DEVICE_HAS_CONSENT} AND {_PAIRED_PHONE_HAS_CONSENT}",
    }.items()
)

PII_CHECKS = f"""
    WITH {ZONES},
    findings(table_name, forbidden_column, exposed) AS (VALUES
        ('customer_trusted', 'user', NULL),
        ('customer_trusted', 'email', (SELECT count(email) FROM customer_trusted)),
        ('accelerometer_trusted', 'user', (SELECT count("user") FROM accelerometer_trusted)),
        ('accelerometer_trusted', 'email', NULL),
        ('customers_curated', 'user', NULL),
        ('customers_curated', 'email', (SELECT count(email) FROM customers_curated)),
        ('step_trainer_trusted', 'user', NULL),
        ('step_trainer_trusted', 'email', NULL),
        ('machine_learning_curated', 'user', NULL),
        ('machine_learning_curated', 'email', NULL))
    SELECT table_name, forbidden_column, exposed IS NOT NULL AS present,
        coalesce(exposed, 0) AS exposed_rows, if(exposed IS NULL, 'PASS', 'FAIL') AS status
    FROM findings
"""

NULL_CHECKS = f"WITH {ZONES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows,
        count(*) - count("{column}") AS null_rows, if(null_rows = 0, 'PASS', 'FAIL') AS status
        FROM {table}"""
    for table, columns in {
        "customer_trusted": ["sharewithresearchasofdate", "email", "serialnumber"],
        "accelerometer_trusted": ["user", "timestamp"],
        "step_trainer_trusted": ["serialnumber", "sensorreadingtime"],
    }.items()
    for column in columns
)

DUPLICATE_SERIALS = """
    SELECT serialnumber, count(*) AS customer_rows, count(DISTINCT email) AS emails
    FROM customer_landing WHERE serialnumber IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

INVALID_DATES = """
    WITH dated AS (
        SELECT *, CASE
            WHEN regexp_full_match(birthday, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND birthday >= '0001'
            THEN TRY_CAST(birthday AS DATE) END AS born
        FROM customer_landing)
    SELECT 'birthday_format' AS rule, count(birthday) AS checked,
        count(birthday) - count(born) AS failed FROM dated
    UNION ALL
    SELECT 'birthday_range', count(born),
        count(*) FILTER (born NOT BETWEEN DATE '1900-01-01' AND DATE '2024-12-31') FROM dated
    UNION ALL
    SELECT 'consent_order', count(sharewithresearchasofdate < registrationdate),
        count(*) FILTER (sharewithresearchasofdate < registrationdate) FROM dated
    UNION ALL
    SELECT 'update_order', count(lastupdatedate < registrationdate),
        count(*) FILTER (lastupdatedate < registrationdate) FROM dated
"""

UNMATCHED_SENDERS = f"""
    WITH {_READINGS_CTE},
    known AS (
        SELECT 'accelerometer' AS feed, email AS sender FROM customer_landing
        UNION SELECT 'step_trainer', serialnumber FROM customer_landing),
    strangers AS (
        SELECT feed, sender, count(*) AS readings
        FROM readings ANTI JOIN known USING (feed, sender) GROUP BY ALL)
    SELECT *, (
        SELECT min(known.sender) FROM known
        WHERE known.feed = strangers.feed
            AND lower(trim(known.sender, ' ')) = lower(trim(strangers.sender, ' '))) AS near_match
    FROM strangers
"""

DUPLICATE_READINGS = f"""
    WITH {_READINGS_CTE}
    SELECT feed, sender, instant, count(*) AS copies, count(DISTINCT measured) AS variants
    FROM readings WHERE instant IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

INVALID_TIMESTAMPS = f"""
    WITH {_READINGS_CTE}
    SELECT feed, sender, count(*) AS readings, count(*) - count(instant) AS missing,
        count(*) FILTER (instant < 1000000000000) AS too_early,
        count(*) FILTER (instant > 2000000000000) AS too_late
    FROM readings GROUP BY ALL HAVING missing + too_early + too_late > 0
"""

_JSON_FIELDS = " UNION ALL ".join(
    f"""SELECT '{feed.name}' AS feed, list_contains({list(feed.columns)}, lower(key)) AS declared, *
        FROM {feed.name}_members"""
    for feed in FEEDS
)

SCHEMA_DRIFT = f"""
    WITH {PARSED_FEEDS},
    winners AS (
        FROM ({_JSON_FIELDS}) QUALIFY place = max(place) OVER (PARTITION BY feed, line_id, key)),
    counted AS (
        SELECT feed, delivery, key AS raw_key,
            CASE WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN type = 'VARCHAR' THEN 'string' ELSE lower(type) END AS json_type,
            count(*) AS line_count, declared
        FROM winners GROUP BY ALL)
    SELECT *, delivery = min(delivery) OVER (PARTITION BY feed, raw_key, json_type) AS is_new
    FROM counted
"""

CUTOFF_LOSS = """
    SELECT count(*) AS matched, count(*) FILTER ("timestamp" >= sharewithresearchasofdate) AS kept,
        matched - kept AS dropped
    FROM accelerometer_landing JOIN customer_landing
        ON email = "user" AND sharewithresearchasofdate IS NOT NULL
"""

READING_OUTCOMES = """
    WITH judged AS (
        SELECT "user", "timestamp",
            (SELECT count(*) FROM customer_landing WHERE email = reading."user") AS records,
            (SELECT count(sharewithresearchasofdate) FROM customer_landing
                WHERE email = reading."user") AS consents,
            (SELECT count(*) FROM customer_landing
                WHERE email = reading."user" AND sharewithresearchasofdate <= "timestamp") AS copies
        FROM accelerometer_landing reading)
    SELECT "user",
        CASE WHEN "user" IS NULL THEN 'no_user' WHEN records = 0 THEN 'unknown_user'
            WHEN consents = 0 THEN 'no_consent' WHEN "timestamp" IS NULL THEN 'no_timestamp'
            WHEN copies = 0 THEN 'before_consent' ELSE 'kept' END AS outcome,
        count(*) AS readings, sum(copies)::BIGINT AS trusted_rows
    FROM judged GROUP BY ALL
"""

CONSENT_FILTER_LOSS = f"""
    WITH {ZONES},
    dropped AS (FROM customer_trusted ANTI JOIN accelerometer_trusted ON email = "user"),
    lost AS (FROM dropped JOIN step_trainer_landing USING (serialnumber))
    SELECT (SELECT count(*) FROM dropped) AS lost_customers,
        (SELECT count(*) FROM lost) AS lost_device_readings,
        (SELECT count(*) FROM lost JOIN accelerometer_trusted ON sensorreadingtime = "timestamp")
            AS lost_training_rows
"""

CONSENT_FUNNEL = f"""
    WITH {ZONES},
    stages(stage_no, stage, customers) AS (
        SELECT 1, 'registered', count(DISTINCT email) FROM customer_landing
        UNION ALL SELECT 2, 'consented', count(DISTINCT email) FROM customer_trusted
        UNION ALL SELECT 3, 'has_readings', count(DISTINCT email)
            FROM customer_trusted SEMI JOIN accelerometer_landing ON email = "user"
        UNION ALL SELECT 4, 'curated', count(DISTINCT email) FROM customers_curated
        UNION ALL SELECT 5, 'has_device', count(DISTINCT email)
            FROM customers_curated SEMI JOIN step_trainer_landing USING (serialnumber))
    SELECT *, coalesce(lag(customers) OVER (ORDER BY stage_no) - customers, 0) AS lost FROM stages
"""

CONSENT_FILTER_KEYS = f"""
    WITH {ZONES}
    SELECT 'email' AS key_kind, "user" AS key_value FROM accelerometer_trusted
    UNION SELECT 'serialnumber', serialnumber FROM customers_curated WHERE serialnumber IS NOT NULL
"""

ALIGNMENT_FANOUT = f"""
    WITH {ZONES},
    instants AS (
        SELECT instant, count(*) FILTER (is_device) AS m, count(*) FILTER (NOT is_device) AS n
        FROM (
            SELECT sensorreadingtime AS instant, true AS is_device FROM step_trainer_trusted
            UNION ALL SELECT "timestamp", false FROM accelerometer_trusted)
        WHERE instant IS NOT NULL GROUP BY ALL)
    SELECT {epoch_day("instant")} AS epoch_day,
        sum(m)::BIGINT AS device_rows, sum(n)::BIGINT AS phone_rows,
        sum(if(n = 0, m, 0))::BIGINT AS lone_device_rows,
        sum(if(m = 0, n, 0))::BIGINT AS lone_phone_rows,
        sum(m * n)::BIGINT AS pairs, max(m * n) AS max_pairs
    FROM instants GROUP BY ALL
"""

CROSS_OWNER_PAIRS = f"""
    WITH {ZONES},
    judged AS (
        SELECT serialnumber,
            EXISTS (FROM customers_curated record
                WHERE record.serialnumber = pairs.serialnumber AND email = pairs."user") AS is_own,
            EXISTS (FROM customers_curated record
                WHERE record.serialnumber = pairs.serialnumber
                    AND sharewithresearchasofdate <= sensorreadingtime) AS in_time
        FROM pairs)
    SELECT serialnumber, count(*) AS training_rows, count(*) FILTER (NOT is_own) AS foreign_rows,
        count(*) FILTER (NOT in_time) AS early_rows
    FROM judged GROUP BY ALL
"""

REIDENTIFICATION_RISK = f"""
    WITH {ZONES},
    devices AS (SELECT serialnumber, count(*) AS training_rows FROM pairs GROUP BY ALL),
    remaining AS (
        FROM customers_curated ANTI JOIN (FROM privacy_requests WHERE kind = 'erase') USING (email))
    SELECT *, landing_emails = 1 AS traceable FROM (
        SELECT *,
            (SELECT count(DISTINCT email) FROM remaining record
                WHERE record.serialnumber = devices.serialnumber) AS curated_emails,
            (SELECT count(DISTINCT email) FROM customer_landing record
                WHERE record.serialnumber = devices.serialnumber) AS landing_emails
        FROM devices)
"""

CUTOFF_LOSS_PER_DEVICE = f"""
    WITH
    baseline AS (
        WITH {build_zone_ctes(cutoff=False)} SELECT serialnumber, count(*) AS n FROM pairs GROUP BY ALL),
    with_cutoff AS (WITH {ZONES} SELECT serialnumber, count(*) AS n FROM pairs GROUP BY ALL)
    SELECT serialnumber, baseline.n AS baseline_rows, coalesce(with_cutoff.n, 0) AS strict_rows,
        baseline_rows - strict_rows AS lost_rows
    FROM baseline LEFT JOIN with_cutoff USING (serialnumber)
"""

DEVICE_PROFILE = f"""
    WITH {ZONES}
    SELECT serialnumber, count(*) AS training_rows, count(DISTINCT sensorreadingtime) AS instants,
        min(sensorreadingtime) AS first_time, max(sensorreadingtime) AS last_time,
        min(distancefromobject) AS min_distance, max(distancefromobject) AS max_distance,
        avg(distancefromobject) AS mean_distance
    FROM pairs GROUP BY ALL
"""

TRAINING_ROW_COUNT = f"""
    WITH {ZONES}
    SELECT (SELECT count(*) FROM step_trainer_trusted) AS device_rows,
        (SELECT count(*) FROM accelerometer_trusted) AS phone_rows,
        (SELECT count(*) FROM pairs) AS estimated_pairs
"""

HEAVY_HITTERS = """
    WITH keys(table_name, key_value) AS (
        SELECT 'accelerometer_landing', "user" FROM accelerometer_landing
        UNION ALL SELECT 'step_trainer_landing', serialnumber FROM step_trainer_landing
        UNION ALL SELECT 'customer_landing', serialnumber FROM customer_landing)
    SELECT table_name, key_value, count(*) AS estimated_rows,
        CAST(sum(count(*)) OVER (PARTITION BY table_name) AS BIGINT) AS n
    FROM keys WHERE key_value IS NOT NULL GROUP BY table_name, key_value
    QUALIFY estimated_rows * 100 >= n
"""

# Exact counts that the sketches approximate.
ACTIVE_SENDERS = f"""
    WITH {_READINGS_CTE},
    daily AS (
        SELECT feed, {epoch_day("instant")} AS epoch_day, sender, count(*) AS n
        FROM readings WHERE instant IS NOT NULL GROUP BY ALL)
    SELECT feed, epoch_day, sum(n)::BIGINT AS readings, count(*) AS senders, (
        SELECT count(DISTINCT week.sender) FROM daily week
        WHERE week.feed = daily.feed
            AND week.epoch_day BETWEEN daily.epoch_day - 6 AND daily.epoch_day) AS senders_7d
    FROM daily GROUP BY feed, epoch_day
"""

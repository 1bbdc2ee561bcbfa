"""DuckDB SQL defining the expected results of this package's queries."""

from gaitkeeper.feeds import CUSTOMER
from gaitkeeper.sql import DECLARED_COLUMNS, PARSED_FEEDS, ZONES, build_feed_ctes

_LATEST_PER_EMAIL = f"""
    WHERE email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY email
        ORDER BY lastupdatedate DESC NULLS LAST, sharewithresearchasofdate IS NULL DESC,
            {", ".join(f"{name} DESC NULLS LAST" for name in CUSTOMER.columns)}) = 1
"""

LATEST_LANDING_RECORDS = f"FROM customer_landing {_LATEST_PER_EMAIL}"

CURRENT_RECORDS = f"""
    WITH {build_feed_ctes(CUSTOMER)}
    FROM (FROM customer_landing UNION ALL SELECT {DECLARED_COLUMNS} FROM customer_typed)
    {_LATEST_PER_EMAIL}
"""

CONSENT_PERIODS = """
    WITH states AS (
        SELECT email, lastupdatedate AS valid_from,
            first(sharewithresearchasofdate ORDER BY sharewithresearchasofdate DESC NULLS FIRST)
                AS consent
        FROM customer_landing WHERE email IS NOT NULL AND lastupdatedate IS NOT NULL GROUP BY ALL),
    changes AS (
        FROM states WINDOW timeline AS (PARTITION BY email ORDER BY valid_from)
        QUALIFY row_number() OVER timeline = 1
            OR consent IS DISTINCT FROM lag(consent) OVER timeline)
    SELECT email, valid_from,
        lead(valid_from) OVER (PARTITION BY email ORDER BY valid_from) AS valid_to, consent
    FROM changes
"""

PHONES_UNDER_ACTIVE_CONSENT = """
    FROM accelerometer_landing reading WHERE EXISTS (
        FROM customer_landing record
        WHERE record.email = reading."user" AND sharewithresearchasofdate <= reading."timestamp"
            AND NOT EXISTS (
                FROM privacy_requests request
                WHERE request.email = record.email AND kind = 'withdraw' AND (
                    requestedat IS NULL
                    OR requestedat BETWEEN sharewithresearchasofdate AND reading."timestamp")))
"""

CURATED_AFTER_ERASURE = f"""
    WITH {ZONES}
    FROM customers_curated ANTI JOIN (FROM privacy_requests WHERE kind = 'erase') USING (email)
"""

REQUEST_FOOTPRINTS = """
    SELECT request_id, kind,
        (SELECT count(*) FROM customer_landing WHERE email = request.email) AS customer_rows,
        (SELECT count(*) FROM accelerometer_landing WHERE "user" = request.email) AS phone_readings,
        (SELECT count(*) FROM accelerometer_landing
            WHERE "user" = request.email AND "timestamp" >= (
                SELECT min(sharewithresearchasofdate) FROM customer_landing
                WHERE email = request.email)) AS consented_readings,
        (SELECT count(*) FROM step_trainer_landing WHERE serialnumber IN (
            SELECT serialnumber FROM customer_landing WHERE email = request.email)
        ) AS device_readings
    FROM privacy_requests request
"""

RETRACTED_TRAINING_ROWS = f"""
    WITH {ZONES},
    withdrawals AS (FROM privacy_requests WHERE kind = 'withdraw'),
    limited AS (
        SELECT *, (
            SELECT min(requestedat) FROM withdrawals
            WHERE email = record.email AND requestedat >= sharewithresearchasofdate) AS ended
        FROM customer_trusted record
        ANTI JOIN (FROM withdrawals WHERE requestedat IS NULL) USING (email)),
    phones AS (
        SELECT reading.* FROM accelerometer_landing reading
        JOIN limited ON email = reading."user" AND sharewithresearchasofdate <= "timestamp"
        WHERE ended IS NULL OR "timestamp" < ended),
    curated AS (SELECT DISTINCT * FROM limited WHERE email IN (SELECT "user" FROM phones)),
    devices AS (
        SELECT reading.* FROM step_trainer_landing reading JOIN curated USING (serialnumber)
        WHERE ended IS NULL OR sensorreadingtime < ended),
    builds AS (
        SELECT *, true AS is_first FROM machine_learning_curated
        UNION ALL SELECT devices.*, x, y, z, false
        FROM devices JOIN phones ON sensorreadingtime = "timestamp")
    SELECT * EXCLUDE (is_first), count(*) FILTER (is_first) AS copies_before,
        count(*) FILTER (NOT is_first) AS copies_after
    FROM builds GROUP BY ALL HAVING copies_after < copies_before
"""

TRAINING_ROW_LINEAGE = f"""
    WITH {PARSED_FEEDS},
    trusted AS (FROM customer_typed WHERE sharewithresearchasofdate IS NOT NULL),
    phones AS (
        SELECT email, "timestamp", reading.line_id AS phone_line,
            trusted.line_id AS phone_consent_line
        FROM accelerometer_typed reading
        JOIN trusted ON email = reading."user" AND sharewithresearchasofdate <= "timestamp"),
    curated AS (
        SELECT {DECLARED_COLUMNS}, min(line_id) AS device_consent_line
        FROM trusted WHERE email IN (SELECT email FROM phones) GROUP BY ALL)
    SELECT line_id AS device_line, phone_line, device_consent_line, phone_consent_line,
        sensorreadingtime, serialnumber,
        sharewithresearchasofdate <= sensorreadingtime AS device_covered
    FROM step_trainer_typed JOIN curated USING (serialnumber)
    JOIN phones ON sensorreadingtime = "timestamp"
"""

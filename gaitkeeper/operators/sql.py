"""DuckDB reference SQL defining the expected results of this package's queries."""

from gaitkeeper.sql import CONSENTED_READINGS, ZONES, epoch_day


def _build_same_owner_ctes(tolerance_ms: int) -> str:
    """Build CTEs pairing readings within `tolerance_ms` that share a consenting customer record."""
    return f"""
    numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM step_trainer_landing),
    owned AS (
        SELECT numbered.*, reading.*, CAST("timestamp" - sensorreadingtime AS BIGINT) AS lead_ms
        FROM numbered JOIN accelerometer_landing reading ON "timestamp"
            BETWEEN sensorreadingtime::HUGEINT - {tolerance_ms}
            AND sensorreadingtime::HUGEINT + {tolerance_ms}
        WHERE EXISTS (
            FROM customer_landing record
            WHERE record.serialnumber = numbered.serialnumber AND email = reading."user"
                AND sharewithresearchasofdate <= least(sensorreadingtime, "timestamp")))
    """


_SHARED_TIMESTAMPS_CTES = f"""
    {CONSENTED_READINGS},
    counted AS (
        SELECT serialnumber, "user" AS email, count(DISTINCT "timestamp") AS shared_instants
        FROM step_trainer_landing JOIN consented_phones ON sensorreadingtime = "timestamp"
        WHERE serialnumber IS NOT NULL GROUP BY ALL HAVING shared_instants >= 3),
    shared AS (
        SELECT *, EXISTS (
            FROM customer_landing record
            WHERE record.email = counted.email AND record.serialnumber = counted.serialnumber
        ) AS on_record
        FROM counted)
"""

UNCONSENTED_RECORDS = "FROM customer_landing WHERE sharewithresearchasofdate IS NULL"
DISTINCT_RECORDS = "SELECT DISTINCT * FROM customer_landing"
VERTICAL_MOTION = 'SELECT "timestamp", "user", z FROM accelerometer_landing'
TRUSTED_PHONES_WITHOUT_PII = (
    f'WITH {ZONES} SELECT "timestamp", x, y, z FROM accelerometer_trusted'
)

PUBLIC_READINGS = """
    SELECT reading.* FROM accelerometer_landing reading
    JOIN customer_landing ON email = reading."user" AND sharewithpublicasofdate <= "timestamp"
"""

PHONES_OF_CONSENTING_CUSTOMERS = """
    SELECT reading.* FROM accelerometer_landing reading
    JOIN customer_landing ON email = reading."user" AND sharewithresearchasofdate IS NOT NULL
"""

DROPPED_CUSTOMERS = f"""
    WITH {ZONES} FROM customer_trusted ANTI JOIN accelerometer_trusted ON email = "user"
"""

DEVICES_OF_CURATED_SERIALS = f"""
    WITH {ZONES} FROM step_trainer_landing SEMI JOIN customers_curated USING (serialnumber)
"""

DEVICES_AFTER_CONSENT = f"""
    WITH {ZONES}
    SELECT reading.* FROM step_trainer_landing reading JOIN customers_curated USING (serialnumber)
    WHERE sharewithresearchasofdate <= sensorreadingtime
"""

SAME_OWNER_PAIRS = f"""
    WITH {_build_same_owner_ctes(0)}
    SELECT sensorreadingtime, serialnumber, distancefromobject, x, y, z FROM owned
"""

NEAREST_PAIRS = f"""
    WITH {_build_same_owner_ctes(100)}
    SELECT sensorreadingtime, serialnumber, distancefromobject, x, y, z, lead_ms AS offset_ms
    FROM owned
    QUALIFY row_number() OVER (
        PARTITION BY row_id
        ORDER BY abs(lead_ms), lead_ms, x NULLS LAST, y NULLS LAST, z NULLS LAST) = 1
"""

CLOCK_OFFSETS = f"""
    WITH {_build_same_owner_ctes(150)},
    histogram AS (
        SELECT serialnumber, -lead_ms AS offset_ms, count(DISTINCT sensorreadingtime) AS support
        FROM owned GROUP BY ALL)
    SELECT *, CAST(sum(support) OVER (PARTITION BY serialnumber) AS BIGINT) AS pairs FROM histogram
    QUALIFY row_number() OVER (
        PARTITION BY serialnumber ORDER BY support DESC, abs(offset_ms), offset_ms) = 1
"""

CORRECTED_PAIRS = f"""
    WITH offsets AS (FROM ({CLOCK_OFFSETS}) WHERE support >= 3),
    corrected AS (
        SELECT serialnumber, distancefromobject, coalesce(offset_ms, 0) AS shift,
            sensorreadingtime::HUGEINT - shift AS instant
        FROM step_trainer_landing LEFT JOIN offsets USING (serialnumber))
    SELECT "timestamp" AS sensorreadingtime, serialnumber, distancefromobject, x, y, z,
        shift AS offset_ms
    FROM corrected JOIN accelerometer_landing reading ON instant = "timestamp"
    WHERE EXISTS (
        FROM customer_landing record
        WHERE record.serialnumber = corrected.serialnumber AND email = reading."user"
            AND sharewithresearchasofdate <= "timestamp")
"""

DAILY_STEPS = f"""
    WITH {CONSENTED_READINGS},
    instants AS (
        SELECT serialnumber, sensorreadingtime AS instant, min(distancefromobject) AS distance
        FROM consented_devices WHERE distancefromobject >= 0 GROUP BY ALL),
    marked AS (
        SELECT *, distance < 150 AND lag(distance) OVER timeline >= 150
            AND instant::HUGEINT - lag(instant) OVER timeline <= 1000 AS is_step
        FROM instants WINDOW timeline AS (PARTITION BY serialnumber ORDER BY instant))
    SELECT serialnumber, {epoch_day("instant")} AS epoch_day, count(*) AS instants,
        count(*) FILTER (is_step) AS steps
    FROM marked GROUP BY ALL
"""

LINKED_GROUPS = """
    WITH RECURSIVE
    links AS (
        SELECT DISTINCT email, nullif(serialnumber, '') AS serial
        FROM customer_landing WHERE email <> ''),
    neighbours AS (
        SELECT DISTINCT here.email, there.email AS other
        FROM links here JOIN links there USING (serial)),
    reach(email, other) AS (
        SELECT email, email FROM links
        UNION
        SELECT reach.email, neighbours.other
        FROM reach JOIN neighbours ON neighbours.email = reach.other),
    members AS (SELECT email, min(other) AS group_email FROM reach GROUP BY email),
    sizes AS (
        SELECT group_email, count(DISTINCT email) AS group_size,
            count(DISTINCT serial) AS group_serials
        FROM members JOIN links USING (email) GROUP BY group_email)
    SELECT email, group_email, group_size, group_serials FROM members JOIN sizes USING (group_email)
"""

OWNER_CANDIDATES = f"WITH {_SHARED_TIMESTAMPS_CTES} FROM shared"

LIKELY_OWNERS = f"""
    {OWNER_CANDIDATES}
    QUALIFY row_number() OVER (PARTITION BY serialnumber ORDER BY shared_instants DESC, email) = 1
"""

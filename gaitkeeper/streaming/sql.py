"""DuckDB reference SQL for the final results of the streaming queries."""

from gaitkeeper.feeds import DEVICE
from gaitkeeper.sql import (
    CONSENTED_READINGS,
    DECLARED_COLUMNS,
    floor_div,
    build_feed_ctes,
)

DISTINCT_DEVICE_READINGS = f"""
    WITH {build_feed_ctes(DEVICE)} SELECT DISTINCT {DECLARED_COLUMNS} FROM step_trainer_typed WHERE is_object
"""

CONSENTED_PHONES = f"WITH {CONSENTED_READINGS} FROM consented_phones"
CONSENTED_DEVICES = f"WITH {CONSENTED_READINGS} FROM consented_devices"

CONSENT_STATES = """
    SELECT email, lastupdatedate, sharewithresearchasofdate AS consent,
        count(*) OVER (PARTITION BY email) AS records
    FROM customer_landing WHERE email IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY email ORDER BY lastupdatedate DESC NULLS LAST, consent DESC NULLS FIRST) = 1
"""

MOTION_WINDOWS = f"""
    WITH {CONSENTED_READINGS}
    SELECT "user", {floor_div('"timestamp"', 10_000)} * 10000 AS window_start,
        count(*) AS readings, avg(sqrt(x * x + y * y + z * z)) AS mean_magnitude,
        max(sqrt(x * x + y * y + z * z)) AS max_magnitude
    FROM consented_phones WHERE isfinite(x) AND isfinite(y) AND isfinite(z) GROUP BY ALL
"""

DEVICE_SESSIONS = f"""
    WITH {CONSENTED_READINGS},
    gaps AS (
        SELECT *, sensorreadingtime::HUGEINT - lag(sensorreadingtime) OVER (
            PARTITION BY serialnumber ORDER BY sensorreadingtime) AS gap
        FROM consented_devices),
    numbered AS (
        SELECT *, count(*) FILTER (gap > 60000) OVER (
            PARTITION BY serialnumber ORDER BY sensorreadingtime) AS pauses
        FROM gaps)
    SELECT serialnumber, min(sensorreadingtime) AS session_start,
        max(sensorreadingtime) AS session_end, count(*) AS readings,
        min(distancefromobject) AS min_distance
    FROM numbered GROUP BY serialnumber, pauses
"""

"""DuckDB SQL defining the expected results of this package's queries."""

from gaitkeeper.feeds import CONSENT_COLUMN, CUSTOMER, DERIVED_TABLES
from gaitkeeper.sql import (
    DECLARED_COLUMNS,
    PARSED_FEEDS,
    ZONES,
    epoch_day,
    build_feed_ctes,
    build_zone_ctes,
)

TRUSTED_CUSTOMERS = f"WITH {ZONES} FROM customer_trusted"
TRUSTED_PHONES = f"WITH {ZONES} FROM accelerometer_trusted"
CURATED_CUSTOMERS = f"WITH {ZONES} FROM customers_curated"
TRUSTED_DEVICES = f"WITH {ZONES} FROM step_trainer_trusted"
TRAINING_ROWS = f"WITH {ZONES} FROM machine_learning_curated"
TRAINING_ROWS_WITHOUT_CUTOFF = (
    f"WITH {build_zone_ctes(cutoff=False)} FROM machine_learning_curated"
)

TRAINING_ROWS_OF_TRUSTED_GATE = f"""
    WITH {build_zone_ctes(gate="customer_trusted")} FROM machine_learning_curated
"""

TRAINING_ROWS_FROM_LINES = f"""
    WITH {PARSED_FEEDS}, {build_zone_ctes(f"(SELECT {DECLARED_COLUMNS} FROM {{}}_typed)")}
    FROM machine_learning_curated
"""

# A training row is added in the latest delivery that any of its source rows depends on.
TRAINING_ROWS_BY_DELIVERY = f"""
    WITH {PARSED_FEEDS},
    trusted AS (
        SELECT delivery, {DECLARED_COLUMNS} FROM customer_typed
        WHERE sharewithresearchasofdate IS NOT NULL),
    phones AS (
        SELECT email, "timestamp", x, y, z, greatest(reading.delivery, trusted.delivery) AS added
        FROM accelerometer_typed reading
        JOIN trusted ON email = reading."user" AND sharewithresearchasofdate <= "timestamp"),
    curated AS (
        SELECT trusted.* EXCLUDE (delivery), min(greatest(delivery, added)) AS curated_in
        FROM trusted JOIN phones USING (email) GROUP BY ALL)
    SELECT sensorreadingtime, serialnumber, distancefromobject, x, y, z,
        greatest(delivery, curated_in, added) AS added_in
    FROM step_trainer_typed JOIN curated USING (serialnumber)
    JOIN phones ON sensorreadingtime = "timestamp"
"""

STORED_DAYS = f"WITH {ZONES}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, {epoch_day(time_col)} AS epoch_day, count(*) AS row_count,
        count(DISTINCT {sender_col}) AS senders, min({time_col}) AS first_time, max({time_col}) AS last_time
        FROM {table} GROUP BY ALL"""
    for table, sender_col, time_col in [
        ("accelerometer_trusted", '"user"', '"timestamp"'),
        ("step_trainer_trusted", "serialnumber", "sensorreadingtime"),
        ("machine_learning_curated", "serialnumber", "sensorreadingtime"),
    ]
)

TRUSTED_CUSTOMERS_WITH_NEW_KEYS = f"""
    WITH {build_feed_ctes(CUSTOMER, newsletter="string", goals="string", trace="string")}
    SELECT {DECLARED_COLUMNS}
        REPLACE (newsletter::BOOLEAN AS newsletter, goals::JSON::VARCHAR[] AS goals)
    FROM customer_typed WHERE sharewithresearchasofdate IS NOT NULL
"""

# All columns of the rule review except `rule_sql`.
CHANGES_UNDER_PUBLIC_CONSENT = " UNION ALL ".join(
    f"""(WITH old AS (WITH {ZONES} FROM {table}),
        new AS (WITH {ZONES.replace(CONSENT_COLUMN, "sharewithpublicasofdate")} FROM {table})
        SELECT '{table}' AS table_name,
            (SELECT count(*) FROM old) AS current_rows, (SELECT count(*) FROM new) AS proposed_rows,
            (SELECT count(*) FROM (FROM new EXCEPT ALL FROM old)) AS added_rows,
            (SELECT count(*) FROM (FROM old EXCEPT ALL FROM new)) AS removed_rows)"""
    for table in DERIVED_TABLES
)

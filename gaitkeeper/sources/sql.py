"""DuckDB reference SQL defining the expected results of this package's queries."""

from gaitkeeper.feeds import CUSTOMER, DEVICE, FEEDS, PHONE, Feed
from gaitkeeper.sql import (
    DECLARED_COLUMNS,
    PARSED_FEEDS,
    ZONES,
    epoch_day,
    build_feed_ctes,
    cast_json_value,
)


def _rejected_lines_sql(feed: Feed) -> str:
    numeric_columns = {
        f'"{name}"': dtype for name, dtype in feed.columns.items() if dtype != "string"
    }
    has_bad_value = " OR ".join(
        f"({col} IS NOT NULL AND {cast_json_value(col, dtype)} IS NULL)"
        for col, dtype in numeric_columns.items()
    )
    has_missing_key = " OR ".join(f'"{key}" IS NULL' for key in feed.keys)
    return f"""
        SELECT '{feed.name}' AS feed, line_id, file_path,
            CASE WHEN NOT is_object THEN 'malformed' WHEN {has_bad_value} THEN 'bad_value'
                WHEN {has_missing_key} THEN 'missing_key' END AS reason,
            line
        FROM {feed.name}_texts WHERE reason IS NOT NULL
    """


def _union_all_feeds(select_template: str) -> str:
    return " UNION ALL ".join(select_template.format(feed.name) for feed in FEEDS)


TYPED_CUSTOMER_LINES = (
    f"WITH {build_feed_ctes(CUSTOMER)} SELECT {DECLARED_COLUMNS} FROM customer_typed"
)
TYPED_PHONE_LINES = (
    f"WITH {build_feed_ctes(PHONE)} SELECT {DECLARED_COLUMNS} FROM accelerometer_typed"
)
TYPED_DEVICE_LINES = (
    f"WITH {build_feed_ctes(DEVICE)} SELECT {DECLARED_COLUMNS} FROM step_trainer_typed"
)
TYPED_PHONE_OBJECTS = f"{TYPED_PHONE_LINES} WHERE is_object"
TYPED_DEVICE_OBJECTS = f"{TYPED_DEVICE_LINES} WHERE is_object"

TOP_LEVEL_PHONE_LINES = f"""
    {TYPED_PHONE_LINES} WHERE NOT contains(file_path, '/') AND ends_with(file_path, '.json')
"""

DECLARED_TABLE_SIZES = f"WITH {PARSED_FEEDS}" + _union_all_feeds(
    "SELECT '{0}_landing' AS table_name, count(*) AS row_count FROM {0}_judged"
)

INFERRED_COLUMNS = f"""
    WITH {PARSED_FEEDS},
    members AS ({_union_all_feeds("SELECT '{0}' AS feed, * FROM {0}_members")}),
    winners AS (
        SELECT feed, lower(key) AS column_name, nullif(type, 'NULL') AS kind, text FROM members
        QUALIFY place = max(place) OVER (PARTITION BY feed, line_id, lower(key)))
    SELECT feed, column_name,
        CASE
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
                THEN if(count({cast_json_value("text", "bigint")}) = count(kind), 'bigint', 'double')
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            ELSE 'string'
        END AS data_type,
        count(kind) AS filled
    FROM winners GROUP BY feed, column_name
"""

REJECTED_LINES = f"WITH {PARSED_FEEDS}" + " UNION ALL ".join(
    map(_rejected_lines_sql, FEEDS)
)

CONSENTING_KEYS = f"""
    WITH {ZONES} SELECT email, serialnumber, sharewithresearchasofdate FROM customer_trusted
"""

CONSENTING_RECORDS_TWICE = (
    f"WITH {ZONES} FROM customer_trusted UNION ALL FROM customer_trusted"
)

DEVICE_DELIVERIES = f"""
    WITH {build_feed_ctes(DEVICE, firmware="string", signal="bigint")}
    SELECT delivery, {DECLARED_COLUMNS} FROM step_trainer_typed WHERE is_object
"""

TRUSTED_PHONES_WITH_DAY = f"""
    WITH {ZONES} SELECT *, {epoch_day('"timestamp"')} AS epoch_day FROM accelerometer_trusted
"""

"""Shared fragments of the reference SQL that defines each query's expected result.

Each package has an `sql` module alongside its `queries`. The statements run in DuckDB against a
dataset's tables and favor clarity over performance. The tests compare every query with its
reference statement.
"""

from gaitkeeper.feeds import FEEDS, Feed

_NUMERIC_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "double": r"-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?",
}


def floor_div(dividend: str, divisor: int) -> str:
    """Build SQL for integer division that rounds toward negative infinity."""
    remainder = f"({dividend} % {divisor} + {divisor}) % {divisor}"
    return f"CAST(({dividend}::HUGEINT - {remainder}) // {divisor} AS BIGINT)"


def epoch_day(timestamp_ms: str) -> str:
    """Build SQL that converts epoch milliseconds to UTC days since 1970-01-01."""
    return floor_div(timestamp_ms, 86_400_000)


def build_zone_ctes(
    source_template: str = "{}_landing",
    cutoff: bool = True,
    gate: str = "customers_curated",
) -> str:
    """Build CTEs for the five derived tables and `pairs`, the training rows with their user."""
    cutoff_predicate = 'AND sharewithresearchasofdate <= "timestamp"' if cutoff else ""
    return f"""
    customer_trusted AS (
        FROM {source_template.format("customer")} WHERE sharewithresearchasofdate IS NOT NULL),
    accelerometer_trusted AS (
        SELECT reading.* FROM {source_template.format("accelerometer")} reading
        JOIN customer_trusted ON email = reading."user" {cutoff_predicate}),
    customers_curated AS (
        SELECT DISTINCT * FROM customer_trusted
        WHERE email IN (SELECT "user" FROM accelerometer_trusted)),
    step_trainer_trusted AS (
        SELECT reading.* FROM {source_template.format("step_trainer")} reading
        JOIN {gate} USING (serialnumber)),
    pairs AS (
        SELECT step_trainer_trusted.*, x, y, z, "user"
        FROM step_trainer_trusted JOIN accelerometer_trusted ON sensorreadingtime = "timestamp"),
    machine_learning_curated AS (SELECT * EXCLUDE ("user") FROM pairs)
    """


def cast_json_value(text_expr: str, sql_type: str) -> str:
    """Build SQL that casts a JSON value's text to `sql_type`, or to null if it is invalid."""
    if sql_type == "string":
        return text_expr
    matches_pattern = f"regexp_full_match({text_expr}, '{_NUMERIC_PATTERNS[sql_type]}')"
    return f"CASE WHEN {matches_pattern} THEN TRY_CAST({text_expr} AS {sql_type}) END"


def build_feed_ctes(feed: Feed, **extra_columns: str) -> str:
    """Build CTEs that parse a feed's non-blank raw lines.

    `<feed>_members` has one row per top-level key, `<feed>_texts` has one row per line with each
    column's last value as text, and `<feed>_typed` casts those values to their declared types.
    """
    columns = {**feed.columns, **extra_columns}
    text_exprs = ", ".join(
        f"""last(text ORDER BY place) FILTER (lower(key) = '{name}') AS "{name}" """
        for name in columns
    )
    cast_exprs = ", ".join(
        cast_json_value(f'"{name}"', sql_type) + f' AS "{name}"'
        for name, sql_type in columns.items()
    )
    return f"""
    {feed.name}_judged AS (
        SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
            AS is_object
        FROM {feed.name}_lines WHERE regexp_matches(line, '[^ \\t]')),
    {feed.name}_members AS (
        SELECT line_id, delivery, item.id AS place, item.key, item.type, item.value ->> '$' AS text
        FROM {feed.name}_judged, json_each(CASE WHEN is_object THEN line END) item),
    {feed.name}_texts AS (
        SELECT line_id, delivery, file_path, line, is_object, {text_exprs}
        FROM {feed.name}_judged LEFT JOIN {feed.name}_members USING (line_id, delivery)
        GROUP BY ALL),
    {feed.name}_typed AS (
        SELECT line_id, delivery, file_path, is_object, {cast_exprs} FROM {feed.name}_texts)
    """


ZONES = build_zone_ctes()
PARSED_FEEDS = ", ".join(build_feed_ctes(feed) for feed in FEEDS)
DECLARED_COLUMNS = "* EXCLUDE (line_id, delivery, file_path, is_object)"

CONSENTED_READINGS = """
    consented_phones AS (
        FROM accelerometer_landing reading WHERE EXISTS (
            FROM customer_landing
            WHERE email = reading."user" AND sharewithresearchasofdate <= reading."timestamp")),
    consented_devices AS (
        FROM step_trainer_landing reading WHERE EXISTS (
            FROM customer_landing record
            WHERE record.serialnumber = reading.serialnumber
                AND sharewithresearchasofdate <= reading.sensorreadingtime))
"""

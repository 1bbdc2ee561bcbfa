"""DuckDB SQL queries for the models' training and evaluation data."""

from gaitkeeper.sql import CONSENTED_READINGS, ZONES, epoch_day, floor_div

LABELLED_EXAMPLES = f"""
    WITH {ZONES}
    SELECT *, distancefromobject < 150 AS label,
        {epoch_day("sensorreadingtime")} % 5 = 0 AS held_out
    FROM machine_learning_curated
    WHERE distancefromobject >= 0 AND isfinite(x) AND isfinite(y) AND isfinite(z)
"""

STEP_EXAMPLES = f"{LABELLED_EXAMPLES} AND distancefromobject <> 1023"

MOTION_FEATURES = f"""
    WITH {CONSENTED_READINGS}
    SELECT "user", {floor_div('"timestamp"', 10_000)} * 10000 AS window_start,
        avg(abs(x)) AS abs_x, avg(abs(y)) AS abs_y, avg(abs(z)) AS abs_z
    FROM consented_phones WHERE isfinite(x) AND isfinite(y) AND isfinite(z) GROUP BY ALL
"""

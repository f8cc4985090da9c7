"""DuckDB SQL that states what the submission files hold. The tests compare the two."""

from shelfcast.plans.features_sql import features
from shelfcast.plans.forecasting_sql import recursive_forecast_ctes
from shelfcast.plans.preparation_sql import known, query
from shelfcast.plans.scoring_sql import FORECASTS, HIERARCHY_MEMBERS

HORIZON_STEPS = range(1, 29)
LINES = (
    f"""lines AS (
        SELECT id, file_name, {", ".join(known(f"f{step}") + f" AS F{step}" for step in HORIZON_STEPS)}
        FROM partial_submissions WHERE suffix(file_name, '.csv'))""",
)
_LINE_ID = "id || if(d < 1942, '_validation', '_evaluation') AS id"
_PIVOT_EXPRS = ", ".join(
    f"max(predictions) FILTER (d IN ({1913 + step}, {1941 + step})) AS F{step}"
    for step in HORIZON_STEPS
)

STORE_FILES_SQL = query(
    (*HIERARCHY_MEMBERS, *FORECASTS),
    f"""SELECT {_LINE_ID}, store_id, {_PIVOT_EXPRS} FROM incumbent JOIN series USING (id)
    WHERE d BETWEEN 1914 AND 1969 GROUP BY ALL""",
)
MERGED_FILES_SQL = query(LINES, "SELECT * EXCLUDE (file_name) FROM lines")
SAVED_MODEL_SUBMISSION_SQL = query(
    (
        *features(),
        *recursive_forecast_ctes("held_out"),
        *recursive_forecast_ctes("unknown_days", 1942),
    ),
    f"SELECT {_LINE_ID}, {_PIVOT_EXPRS} FROM (FROM held_out UNION ALL FROM unknown_days) GROUP BY ALL",
)

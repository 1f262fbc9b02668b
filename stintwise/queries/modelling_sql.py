"""DuckDB SQL equivalents of the ``modelling`` queries, except those that sample randomly or train a model."""

from stintwise.queries import expressions_sql as sql
from stintwise.queries.cleaning_sql import FINITE_TELEMETRY
from stintwise.queries.expressions_sql import PARSED_RESULTS, expand_template, flag
from stintwise.queries.preparation_sql import PREPARE_ALL_TEAMS, PREPARE_ANALYSIS_TABLE

# Preprocessing templates fitted on a table named 'train'; '@' is the column name placeholder.
_FILLED = "coalesce(@, (SELECT median(@::DOUBLE) FROM train))"
_SCALED = f"""({_FILLED} - (SELECT avg({_FILLED}) FROM train))
    / (SELECT coalesce(nullif(stddev_pop({_FILLED}), 0), 1) FROM train)"""
_CATEGORY = f"coalesce(@, {sql.column_mode('@', 'train')})"
_CATEGORIES = "(SELECT coalesce(list_sort(list_distinct(list(@))), []) FROM train)"

BALANCED_CLASS_WEIGHTS = f"""
SELECT result_id, is_podium,
       count(*) OVER () / (count(DISTINCT is_podium) OVER () * count(*) OVER (PARTITION BY is_podium)) AS weight
FROM (SELECT result_id, {flag("place_no <= 3")} AS is_podium FROM {PARSED_RESULTS})
"""

_MEASUREMENTS = (
    "stint_length",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
)

FIT_NUMERIC_SCALER = f"""
WITH stints AS {FINITE_TELEMETRY}, train AS (FROM stints WHERE season <= 2022)
SELECT season, race_name, driver_name, stint, {expand_template(_SCALED + " AS @", _MEASUREMENTS)} FROM stints
"""

FIT_CATEGORY_ENCODER = f"""
WITH train AS (FROM telemetry WHERE season <= 2022),
encoded AS (
    SELECT *, {expand_template(f"list_position({_CATEGORIES}, {_CATEGORY}) - 1 AS @_index, len({_CATEGORIES}) AS @_slots",
                    ("tire_compound", "country"))}
    FROM telemetry
)
SELECT season, race_name, driver_name, stint, tire_compound_index::INTEGER AS compound_slot,
       (tire_compound_slots + country_index)::INTEGER AS country_slot,
       (tire_compound_slots + country_slots)::INTEGER AS n_slots
FROM encoded
"""

_NUMERIC_FEATURES = (
    "grid_position",
    "num_stops",
    "first_pit_lap",
    "avg_stint_length",
    "stint1_length",
    "stint2_length",
    "stint3_length",
    "air_temp_c",
    "track_temp_c",
    "humidity_pct",
    "wind_speed_kmh",
    "avg_pit_stop_time",
    "stop_loss_seconds",
    "driver_loss_seconds",
)
_CATEGORICAL_FEATURES = (
    "track_type",
    "strategy_type",
    "opening_compound",
    "last_compound",
)

MODEL_FEATURE_MATRIX = f"""
WITH history AS MATERIALIZED ({PREPARE_ANALYSIS_TABLE}), train AS (FROM history WHERE season <= 2022)
SELECT season, race_name, driver_name, stop_no, stint, race_points, is_podium,
       [{expand_template(_SCALED, _NUMERIC_FEATURES)}]
       || {expand_template("list_transform(@_values, lambda value: (value = @_filled)::DOUBLE)", _CATEGORICAL_FEATURES, " || ")}
       AS features
FROM (SELECT *, {expand_template(f"{_CATEGORIES} AS @_values, {_CATEGORY} AS @_filled", _CATEGORICAL_FEATURES)} FROM history)
WHERE EXISTS (FROM train)
"""

_NUMERIC_ENTRY = f"{{feature: '@', category: NULL::VARCHAR, filled: @ IS NULL, unseen: FALSE, value: {_SCALED}}}"
_CATEGORY_ENTRIES = """list_transform(@_values, lambda category: {
    feature: '@', category: category, filled: @ IS NULL, unseen: NOT list_contains(@_values, @_filled),
    value: (category = @_filled)::DOUBLE
})"""

FEATURE_DRIFT_REPORT = f"""
WITH history AS MATERIALIZED (SELECT *, team = 'corvessa' AND season <= 2022 AS is_train FROM ({PREPARE_ALL_TEAMS})),
train AS MATERIALIZED (FROM history WHERE is_train),
vectors AS (
    SELECT team, season, is_train,
           [{expand_template(_NUMERIC_ENTRY, _NUMERIC_FEATURES)}]
           || {expand_template(_CATEGORY_ENTRIES, _CATEGORICAL_FEATURES, " || ")} AS vector
    FROM (SELECT *, {expand_template(f"{_CATEGORIES} AS @_values, {_CATEGORY} AS @_filled", _CATEGORICAL_FEATURES)} FROM history)
),
entries AS MATERIALIZED (
    SELECT team, season, is_train, unnest(range(len(vector)))::INTEGER AS slot_no, unnest(vector, recursive := TRUE)
    FROM vectors
)
SELECT team, season, slot_no, feature, category, count(*) AS n_rows, count(*) FILTER (filled) AS n_filled,
       count(*) FILTER (unseen) AS n_unseen, avg(value) AS mean_value, stddev_pop(value) AS std_value,
       avg(value - train_mean) AS mean_shift
FROM entries JOIN (SELECT slot_no, avg(value) AS train_mean FROM entries WHERE is_train GROUP BY ALL) USING (slot_no)
GROUP BY ALL
"""

REGRESSION_METRICS = f"""
SELECT constructor_id, count(*) AS n_rows, sqrt(avg((place_no - grid) ** 2)) AS rmse, avg(abs(place_no - grid)) AS mae,
       CASE WHEN n_rows = 1 THEN NULL
            WHEN min(place_no) = max(place_no) THEN (mae = 0)::DOUBLE
            ELSE 1 - sum((place_no - grid) ** 2) / (n_rows * var_pop(place_no)) END AS r2
FROM {PARSED_RESULTS} WHERE place_no BETWEEN 1 AND 20 AND grid >= 1 GROUP BY constructor_id
"""

CLASSIFICATION_METRICS = f"""
WITH cells AS (
    SELECT constructor_id,
           count(*) FILTER (label = 1 AND forecast = 1) AS tp, count(*) FILTER (label = 0 AND forecast = 1) AS fp,
           count(*) FILTER (label = 1 AND forecast = 0) AS fn, count(*) FILTER (label = 0 AND forecast = 0) AS tn
    FROM (SELECT *, {flag("place_no <= 3")} AS label, {flag("grid IN (1, 2, 3)")} AS forecast FROM {PARSED_RESULTS})
    GROUP BY constructor_id
)
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, tp / greatest(tp + fp, 1) AS "precision",
       tp / greatest(tp + fn, 1) AS recall, 2 * tp / greatest(2 * tp + fp + fn, 1) AS f_score
FROM cells
"""

ROC_AUC_BY_SEASON = """
WITH ranked AS (
    SELECT season, coalesce(finish_position <= 3, FALSE) AS positive,
           (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
    FROM telemetry WHERE season IS NOT NULL AND isfinite(driver_aggression_score)
    WINDOW by_score AS (PARTITION BY season ORDER BY driver_aggression_score)
)
SELECT season, count(*) FILTER (positive) AS n_positive, count(*) FILTER (NOT positive) AS n_negative,
       (sum(mid_rank) FILTER (positive) - n_positive * (n_positive + 1) / 2)
       / nullif(n_positive * n_negative, 0) AS roc_auc
FROM ranked GROUP BY season
"""

ROC_CURVE = f"""
WITH scores AS (
    {expand_template(f"SELECT '@' AS scorer, @ AS threshold, {flag('finish_position <= 3')} AS positive FROM telemetry",
          ("driver_aggression_score", "fast_lap_attempts"), " UNION ALL ")}
),
points AS (
    SELECT DISTINCT scorer, dense_rank() OVER downwards AS point_no, threshold,
           sum(1 - positive) OVER downwards / sum(1 - positive) OVER whole AS fpr,
           sum(positive) OVER downwards / sum(positive) OVER whole AS tpr
    FROM scores WHERE isfinite(threshold)
    WINDOW whole AS (PARTITION BY scorer), downwards AS (whole ORDER BY threshold DESC)
    QUALIFY min(positive) OVER whole < max(positive) OVER whole
)
SELECT * FROM points UNION SELECT scorer, 0, NULL, 0, 0 FROM points
"""

"""DuckDB SQL equivalents of the queries in :mod:`shelfcast.queries.operations`."""

from shelfcast.queries.common_sql import (
    DAILY_FILE_DAY,
    biweek_start,
    label,
    biweek_end,
    period_columns,
)

_MARKERS = """
stages(place, stage, folder) AS (
    VALUES (1, 'subprime', 'processed/sarimax-subprime'), (2, 'prime', 'processed/sarimax-prime'),
           (3, 'series_models', 'sarimax'), (4, 'stack_features', 'processed/xgboost-prime'),
           (5, 'stack_model', 'xgboost')
),
markers AS (
    SELECT environment, event_time, place, stage,
           TRY_CAST(parts.y AS INTEGER) AS year, TRY_CAST(parts.n AS INTEGER) AS biweek,
           if(year IS NULL, 'historical', parts.y || '-BW-' || parts.n) AS batch
    FROM (
        SELECT *, regexp_extract(
            object_key,
            '^(.*)/(?:historical|biweekly/([0-9]{4})/BW-([1-9]|1[0-9]|2[0-4]))/_COMPLETE$',
            ['folder', 'y', 'n']
        ) AS parts FROM object_events
    ) JOIN stages ON parts.folder = stages.folder
)"""

_PROGRESS_CTES = f"""{_MARKERS},
files AS (
    SELECT *, {period_columns("date")} FROM (SELECT DISTINCT *, {DAILY_FILE_DAY} AS date FROM object_events)
    WHERE date >= DATE '2017-07-01'
),
first_seen AS (
    SELECT environment, year, biweek, date, object_key, min(event_time) AS seen_at
    FROM files GROUP BY ALL
),
processed AS (
    SELECT environment, year, biweek, min(event_time) AS processed_at
    FROM markers WHERE stage = 'subprime' GROUP BY ALL
),
progress AS (
    SELECT environment, year, biweek, count(*) AS files_present,
           4 * max({biweek_end("date")} - {biweek_start("date")} + 1) AS files_required,
           files_present = files_required AS complete,
           CASE WHEN complete THEN max(seen_at) END AS completed_at,
           CASE WHEN complete THEN last(date ORDER BY seen_at, date) END AS trigger_date,
           min(processed_at) AS processed_at
    FROM first_seen LEFT JOIN processed USING (environment, year, biweek)
    GROUP BY environment, year, biweek
)"""

_UPLOAD_DATES = """
named AS (
    SELECT DISTINCT event_id, environment, event_time,
           CASE WHEN len(parts) >= 6 AND parts[1] = 'raw' AND parts[2] = 'daily'
                     AND regexp_full_match(array_to_string(parts[3:5], '/'), '[0-9]+/[0-9]+/[0-9]+')
                     AND TRY_CAST(parts[3] AS INTEGER) BETWEEN 1 AND 9999
                THEN try(make_date(parts[3]::INTEGER, parts[4]::INTEGER, parts[5]::INTEGER))
           END AS upload_date
    FROM (SELECT *, string_split(object_key, '/') AS parts FROM object_events)
)"""

BIWEEK_PROGRESS = f"WITH {_PROGRESS_CTES} SELECT * FROM progress"

STREAM_COMPLETENESS = (
    f"WITH {_PROGRESS_CTES} SELECT * EXCLUDE (trigger_date, processed_at) FROM progress"
)

ENQUEUE_BIWEEK_JOBS = f"""
WITH {_PROGRESS_CTES}
SELECT environment, {label("trigger_date")} AS job_label, completed_at AS ready_at, trigger_date,
       CAST(json_object(
           'date', trigger_date, 'year', year::VARCHAR, 'biweek_num', biweek::VARCHAR,
           'biweek_start', {biweek_start("trigger_date")}, 'biweek_end', {biweek_end("trigger_date")}
       ) AS VARCHAR) AS payload
FROM progress WHERE complete AND (processed_at IS NULL OR processed_at > completed_at)
"""

ARRIVAL_STATUS = f"""
WITH {_PROGRESS_CTES}, {_UPLOAD_DATES}
SELECT event_id, environment, upload_date,
       CASE WHEN upload_date >= DATE '2017-07-01' THEN {label("upload_date")} END AS job_label,
       CASE WHEN upload_date IS NULL THEN 'not_a_daily_upload'
            WHEN upload_date < DATE '2017-07-01' THEN 'before_cutoff'
            WHEN NOT coalesce(completed_at <= event_time, false) THEN 'biweek_incomplete'
            WHEN processed_at <= event_time THEN 'already_processed'
            ELSE 'enqueued' END AS status
FROM (SELECT *, {period_columns("upload_date")} FROM named)
LEFT JOIN progress USING (environment, year, biweek)
"""

MISSING_DAILY_FILES = f"""
WITH {_PROGRESS_CTES},
days AS (
    SELECT environment, year, biweek,
           CAST(unnest(generate_series(opens, closes, INTERVAL 1 DAY)) AS DATE) AS date
    FROM (
        SELECT DISTINCT environment, year, biweek,
               {biweek_start("date")} AS opens, {biweek_end("date")} AS closes
        FROM files
    )
),
required AS (
    SELECT *, strftime(date, 'raw/daily/%Y/%m/%d/') || dataset || '.csv' AS object_key
    FROM (
        SELECT *, unnest(['holidays_events', 'oil', 'train', 'transactions']) AS dataset FROM days
    )
)
SELECT * FROM required ANTI JOIN object_events USING (environment, object_key)
"""

RUNNABLE_BIWEEKS = f"""
WITH {_PROGRESS_CTES}
SELECT environment, year, biweek, completed_at AS ready_at,
       row_number() OVER (PARTITION BY environment ORDER BY completed_at, year, biweek)::INTEGER
           AS queue_position
FROM progress WHERE complete AND processed_at IS NULL
"""

LATE_UPLOADS = f"""
WITH {_PROGRESS_CTES}
SELECT event_id, environment, year, biweek, object_key, processed_at,
       (epoch_us(event_time) - epoch_us(processed_at)) // 1000000 AS seconds_late,
       seen_at < processed_at AS is_overwrite
FROM files
JOIN first_seen USING (environment, year, biweek, object_key)
JOIN processed USING (environment, year, biweek)
WHERE event_time >= processed_at
"""

LATEST_INGESTED_DAY = f"""
WITH {_UPLOAD_DATES}
SELECT environment, count(DISTINCT date) AS n_days, max(date) AS latest_day,
       coalesce(max(date) + 1, DATE '2017-07-01') AS next_day
FROM (SELECT environment, if(year(upload_date) <= 9998, upload_date, NULL) AS date FROM named)
GROUP BY environment
"""

STAGE_RESUME_PLAN = f"""
WITH {_MARKERS},
batches AS (
    SELECT environment, batch, list(DISTINCT place) AS done, max(event_time) AS last_marked_at
    FROM markers GROUP BY ALL
)
SELECT environment, batch, len(done)::INTEGER AS stages_done,
       (SELECT arg_min(stage, place) FROM stages WHERE NOT list_contains(done, place))
           AS next_stage,
       last_marked_at
FROM batches
"""


def _latest_prior_batch(stage: str) -> str:
    return f"""(
        SELECT arg_max(m.batch, coalesce(100 * m.year + m.biweek, -1)) FROM markers m
        WHERE m.environment = p.environment AND m.stage = '{stage}'
          AND coalesce(100 * m.year + m.biweek, -1) < 100 * p.year + p.biweek
    )"""


PARAMS_ASOF = f"""
WITH {_PROGRESS_CTES}
SELECT environment, year, biweek, {_latest_prior_batch("prime")} AS params_from,
       {_latest_prior_batch("series_models")} AS models_from
FROM processed p WHERE year IS NOT NULL
"""

STREAM_JOB_LOG_APPEND = """
SELECT DISTINCT environment, job_type, complete_timestamp::TIMESTAMP AS completed_at, job_id,
       TRY_CAST(split_part(biweek, '-BW-', 1) AS INTEGER) AS year,
       TRY_CAST(split_part(biweek, '-BW-', 2) AS INTEGER) AS biweek_num,
       elapsed_seconds, model_job_id, model_path, parameters, results
FROM job_log
"""

JOB_LOG_ROLLUP = """
SELECT job_type, biweek, count(*) AS n_runs, count(DISTINCT environment) AS n_environments,
       count(elapsed_seconds) AS n_timed, sum(elapsed_seconds)::DECIMAL(28, 2) AS total_seconds,
       max(elapsed_seconds) AS max_seconds, max(complete_timestamp::TIMESTAMP) AS last_completed_at
FROM (SELECT DISTINCT * FROM job_log) GROUP BY ALL
"""

REGISTRY_CURRENT = REGISTRY_UPSERT = """
SELECT environment, model, update_id, model_job_id, biweek, path, updated_at FROM model_updates
QUALIFY row_number() OVER (
    PARTITION BY environment, model ORDER BY updated_at DESC, update_id DESC
) = 1
"""

_NUMBER_TYPES = "('BIGINT', 'UBIGINT', 'DOUBLE')"

_RESULTS = f"""
entries AS (
    SELECT DISTINCT * REPLACE (CASE WHEN json_valid(results) THEN results END AS results)
    FROM job_log
),
ensemble_scores AS (
    SELECT *, TRY_CAST(results ->> '$.rmsle' AS DOUBLE) AS score FROM entries
    WHERE json_type(results, '$.rmsle') IN {_NUMBER_TYPES} AND isfinite(score)
)"""

EVAL_RESULTS_FLATTEN = f"""
WITH {_RESULTS},
scoped AS (
    SELECT *, results -> ('$.' || scope || '_metrics') AS members
    FROM (SELECT *, unnest(['family', 'store']) AS scope FROM entries)
)
SELECT environment, job_type, complete_timestamp, biweek, scope, member.key AS series_key,
       TRY_CAST(member.value AS DOUBLE) AS score
FROM scoped, LATERAL json_each(members) member
WHERE json_type(members) = 'OBJECT' AND member.type IN {_NUMBER_TYPES} AND isfinite(score)
UNION ALL
SELECT environment, job_type, complete_timestamp, biweek, 'ensemble', 'all', score
FROM ensemble_scores
"""

MODEL_SCORECARD = f"""
WITH {_RESULTS},
cards AS (
    SELECT environment, model_job_id, count(*) AS n_scores, avg(score) AS mean_rmsle,
           last(score ORDER BY complete_timestamp, job_type) AS latest_rmsle
    FROM ensemble_scores WHERE model_job_id IS NOT NULL GROUP BY ALL
)
SELECT environment, model_job_id,
       (
           SELECT last(j.biweek ORDER BY j.complete_timestamp, j.job_type) FROM job_log j
           WHERE j.environment = c.environment AND j.job_id = c.model_job_id
       ) AS trained_for,
       n_scores, mean_rmsle, latest_rmsle,
       EXISTS (
           FROM ({REGISTRY_UPSERT}) r
           WHERE r.environment = c.environment AND r.model_job_id = c.model_job_id
             AND r.model = 'xgbsr'
       ) AS in_service
FROM cards c
"""


def _batch_rank(batch_col: str) -> str:
    year, biweek_num = (
        f"TRY_CAST(split_part({batch_col}, '-BW-', {part}) AS INTEGER)"
        for part in (1, 2)
    )
    return f"coalesce(100 * {year} + {biweek_num}, -1)"


EVALUATION_VALIDITY = f"""
WITH {_RESULTS},
scales AS (
    SELECT environment, event_time, replace(replace(regexp_extract(object_key,
        '^processed/sarimax-prime/(historical|biweekly/[0-9]{{4}}/BW-([1-9]|1[0-9]|2[0-4]))'
        || '/_COMPLETE$', 1), 'biweekly/', ''), '/', '-') AS batch
    FROM object_events WHERE batch <> ''
),
traced AS (
    SELECT environment, job_type, complete_timestamp, biweek, model_job_id, score AS rmsle,
           (
               SELECT last(j.biweek ORDER BY j.complete_timestamp, j.job_type) FROM job_log j
               WHERE j.environment = e.environment AND j.job_id = e.model_job_id
           ) AS trained_for,
           (
               SELECT arg_max(batch, {_batch_rank("batch")}) FROM scales s
               WHERE s.environment = e.environment AND event_time <= complete_timestamp::TIMESTAMP
                 AND {_batch_rank("batch")} < {_batch_rank("e.biweek")}
           ) AS params_from
    FROM ensemble_scores e WHERE model_job_id IS NOT NULL
)
SELECT *, CASE WHEN trained_for IS NULL THEN 'untraced'
               WHEN {_batch_rank("trained_for")} >= {_batch_rank("biweek")} THEN 'leaked'
               WHEN params_from IS NULL THEN 'no_params'
               WHEN params_from <> trained_for THEN 'other_scale' ELSE 'sound' END AS status
FROM traced
"""

_WINDOWED_METRICS = """(
    SELECT *, time_bucket(INTERVAL 5 MINUTE, published_at) AS window_start
    FROM metric_points WHERE metric_value IS NOT NULL
)"""

METRIC_ROLLUP_5M = STREAM_METRIC_ROLLUP_5M = f"""
SELECT environment, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS n_points, max(metric_value) AS max_value
FROM {_WINDOWED_METRICS} GROUP BY ALL
"""

METRIC_LATEST = f"""
SELECT environment, published_at, metric_value AS latest_value,
       max(metric_value) OVER (PARTITION BY environment, window_start) AS window_max
FROM {_WINDOWED_METRICS}
QUALIFY row_number() OVER (
    PARTITION BY environment ORDER BY published_at DESC, metric_value DESC
) = 1
"""

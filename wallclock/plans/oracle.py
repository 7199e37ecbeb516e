"""Plain SQL statements of what some profiler tables hold, for DuckDB.

Each statement runs over views named like the input tables (``event_lines``,
``runs``, ``excluded_stages``, ``baseline_timings``) and states the result
directly: a slow, obvious form of the same definition that the Spark plans
implement for scale.  The test suite compares the two.
"""

# Lines of registered runs: a line belongs to the run whose path is its file,
# or a folder holding it.  Identical lines of a run count once.
_MEMBER_LINES = """
member AS (
  SELECT DISTINCT r.run_id, l.line
  FROM event_lines l JOIN runs r
    ON l.log_path = r.path OR starts_with(l.log_path, r.path || '/')
),
valid AS (
  SELECT run_id, line, CASE WHEN json_valid(line) THEN line ->> '$.Event' END AS ev
  FROM member
  WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END
)"""

# Application id taken from a log path.
_RUN_ID_FROM_PATH = """
CASE WHEN regexp_matches(log_path, '(^|/)eventlog_v2_[^/]+/[^/]*$')
     THEN regexp_extract(log_path, '(^|/)eventlog_v2_([^/]+)/[^/]*$', 2)
     ELSE regexp_replace(regexp_replace(regexp_extract(log_path, '([^/]*)$', 1),
                                        '\\.inprogress$', ''), '\\.(lz4|zstd)$', '')
END"""

SCAN_EVENT_LOG_SQL = f"""
SELECT {_RUN_ID_FROM_PATH} AS run_id, log_path,
       CASE WHEN regexp_matches(log_path, '(^|/)eventlog_v2_[^/]+/events_[0-9]+_[^/]*$')
            THEN CAST(regexp_extract(log_path, '/events_([0-9]+)_[^/]*$', 1) AS INTEGER) END AS segment,
       line
FROM event_lines
"""

RUN_CATALOG_SQL = f"""
WITH files AS (
  SELECT r.run_id, l.log_path, l.line
  FROM event_lines l JOIN runs r
    ON l.log_path = r.path OR starts_with(l.log_path, r.path || '/')
)
SELECT r.run_id, r.algo, r.nodes, r.path,
       CAST(count(DISTINCT f.log_path) AS BIGINT) AS files,
       CAST(count(DISTINCT f.line) AS BIGINT) AS lines,
       count(DISTINCT f.line) > 0 AS has_log
FROM runs r LEFT JOIN files f ON r.run_id = f.run_id
GROUP BY r.run_id, r.algo, r.nodes, r.path
"""

ORPHAN_LOGS_SQL = f"""
SELECT log_path, {_RUN_ID_FROM_PATH} AS run_id, CAST(count(*) AS BIGINT) AS lines
FROM event_lines l
WHERE NOT EXISTS (
  SELECT 1 FROM runs r
  WHERE l.log_path = r.path OR starts_with(l.log_path, r.path || '/'))
GROUP BY log_path
"""

PARSED_EVENTS_SQL = f"""
WITH {_MEMBER_LINES}
SELECT run_id, substr(ev, 14) AS event,
  CAST(CASE WHEN ev = 'SparkListenerStageCompleted' THEN line ->> '$."Stage Info"."Completion Time"'
            WHEN ev = 'SparkListenerTaskEnd' THEN line ->> '$."Task Info"."Finish Time"'
            WHEN ev IS NOT NULL THEN line ->> '$.Timestamp' END AS BIGINT) AS ts_ms,
  CAST(CASE WHEN ev = 'SparkListenerStageCompleted' THEN line ->> '$."Stage Info"."Stage ID"'
            WHEN ev = 'SparkListenerTaskEnd' THEN line ->> '$."Stage ID"' END AS BIGINT) AS stage_id,
  CASE WHEN ev = 'SparkListenerStageCompleted'
         THEN coalesce(CAST(line ->> '$."Stage Info"."Stage Attempt ID"' AS INTEGER), 0)
       WHEN ev = 'SparkListenerTaskEnd'
         THEN coalesce(CAST(line ->> '$."Stage Attempt ID"' AS INTEGER), 0) END AS stage_attempt,
  CASE WHEN ev = 'SparkListenerTaskEnd' THEN CAST(line ->> '$."Task Info"."Task ID"' AS BIGINT) END AS task_id,
  CASE WHEN ev = 'SparkListenerExecutorAdded' THEN line ->> '$."Executor ID"'
       WHEN ev = 'SparkListenerTaskEnd' THEN line ->> '$."Task Info"."Executor ID"' END AS executor_id
FROM valid
WHERE ev IN ('SparkListenerApplicationStart', 'SparkListenerApplicationEnd', 'SparkListenerExecutorAdded',
             'SparkListenerStageCompleted', 'SparkListenerTaskEnd')
"""

# Completed stages: the highest attempt of each (run, stage).
_STAGES = f"""
WITH {_MEMBER_LINES},
done AS (
  SELECT run_id,
         CAST(line ->> '$."Stage Info"."Stage ID"' AS BIGINT) AS stage_id,
         coalesce(CAST(line ->> '$."Stage Info"."Stage Attempt ID"' AS INTEGER), 0) AS stage_attempt,
         line ->> '$."Stage Info"."Stage Name"' AS stage_name,
         CAST(line ->> '$."Stage Info"."Submission Time"' AS BIGINT) AS submit_ms,
         CAST(line ->> '$."Stage Info"."Completion Time"' AS BIGINT) AS complete_ms
  FROM valid WHERE ev = 'SparkListenerStageCompleted'
),
stages AS (
  SELECT d.run_id, d.stage_id, d.stage_attempt, d.stage_name, d.submit_ms, d.complete_ms,
         CAST(count(DISTINCT a.stage_attempt) AS INTEGER) AS attempts
  FROM done d JOIN done a ON a.run_id = d.run_id AND a.stage_id = d.stage_id
  WHERE d.stage_attempt = (SELECT max(m.stage_attempt) FROM done m
                           WHERE m.run_id = d.run_id AND m.stage_id = d.stage_id)
  GROUP BY ALL
)"""

STAGE_TABLE_SQL = _STAGES + "\nSELECT * FROM stages"

STAGE_DURATIONS_SQL = _STAGES + """
SELECT run_id, stage_id, stage_name, complete_ms - submit_ms AS duration_ms,
       (complete_ms - submit_ms) / 1000.0 AS duration_s
FROM stages
"""

APP_BOUNDS_SQL = f"""
WITH {_MEMBER_LINES},
bounds AS (
  SELECT m.run_id,
         min(CASE WHEN v.ev = 'SparkListenerApplicationStart' THEN CAST(v.line ->> '$.Timestamp' AS BIGINT) END) AS s,
         min(CASE WHEN v.ev = 'SparkListenerApplicationEnd' THEN CAST(v.line ->> '$.Timestamp' AS BIGINT) END) AS e
  FROM (SELECT DISTINCT run_id FROM member) m LEFT JOIN valid v ON v.run_id = m.run_id
  GROUP BY m.run_id
)
SELECT run_id, s AS app_start_ms, e AS app_end_ms, e - s AS wall_ms FROM bounds
"""

EXECUTOR_COUNT_SQL = f"""
WITH {_MEMBER_LINES}
SELECT m.run_id,
       CAST(count(DISTINCT CASE WHEN v.ev = 'SparkListenerExecutorAdded' THEN v.line ->> '$."Executor ID"' END)
            AS BIGINT) AS num_executors
FROM (SELECT DISTINCT run_id FROM member) m LEFT JOIN valid v ON v.run_id = m.run_id
GROUP BY m.run_id
"""

# Task attempts that neither failed nor were killed.
_KEPT_TASKS = f"""
WITH {_MEMBER_LINES},
kept AS (
  SELECT run_id, line,
         CAST(line ->> '$."Task Info"."Task ID"' AS BIGINT) AS task_id,
         CAST(line ->> '$."Stage ID"' AS BIGINT) AS stage_id,
         coalesce(CAST(line ->> '$."Stage Attempt ID"' AS INTEGER), 0) AS stage_attempt,
         line ->> '$."Task Info"."Executor ID"' AS executor_id
  FROM valid
  WHERE ev = 'SparkListenerTaskEnd'
    AND NOT coalesce(CAST(line ->> '$."Task Info".Failed' AS BOOLEAN), false)
    AND NOT coalesce(CAST(line ->> '$."Task Info".Killed' AS BOOLEAN), false)
)"""

KEPT_TASKS_SQL = _KEPT_TASKS + "\nSELECT run_id, task_id, stage_id, stage_attempt, executor_id FROM kept"


def _metric(path: str) -> str:
    return f"coalesce(CAST(k.line ->> '$.{path}' AS BIGINT), 0)"


_TASKS = _STAGES.replace("WITH " + _MEMBER_LINES, _KEPT_TASKS) + f""",
tasks AS (
  SELECT k.run_id, k.stage_id, k.stage_attempt, k.task_id, k.executor_id,
         CAST(k.line ->> '$."Task Info"."Launch Time"' AS BIGINT) AS launch_ms,
         CAST(k.line ->> '$."Task Info"."Finish Time"' AS BIGINT) AS finish_ms,
         {_metric('"Task Info"."Getting Result Time"')} AS getting_result_ms,
         {_metric('"Task Metrics"."Executor Deserialize Time"')} AS deserialize_ms,
         {_metric('"Task Metrics"."Executor Run Time"')} AS run_ms,
         {_metric('"Task Metrics"."Result Serialization Time"')} AS result_ser_ms,
         {_metric('"Task Metrics"."JVM GC Time"')} AS gc_ms,
         {_metric('"Task Metrics"."Shuffle Read Metrics"."Fetch Wait Time"')} AS fetch_wait_ms,
         {_metric('"Task Metrics"."Shuffle Write Metrics"."Shuffle Write Time"')} AS shuffle_write_ns
  FROM kept k JOIN stages s
    ON s.run_id = k.run_id AND s.stage_id = k.stage_id AND s.stage_attempt = k.stage_attempt
)"""

TASK_TABLE_SQL = _TASKS + "\nSELECT * FROM tasks"

STAGE_TASK_COUNTS_SQL = _TASKS + """
SELECT t.run_id, t.stage_id, CAST(count(*) AS BIGINT) AS tasks
FROM tasks t JOIN runs r ON r.run_id = t.run_id
WHERE NOT EXISTS (SELECT 1 FROM excluded_stages x WHERE x.algo = r.algo AND x.stage_id = t.stage_id)
GROUP BY t.run_id, t.stage_id
"""

BASELINE_TABLE_SQL = """
SELECT b.system, b.algo, b.nodes, t.bucket, t.seconds,
       CAST(round(t.seconds * 1e9) AS BIGINT) AS ns
FROM baseline_timings b, unnest(b.timings) AS u(t)
"""

CORRUPT_LINES_SQL = f"""
SELECT DISTINCT log_path, line, {_RUN_ID_FROM_PATH} AS run_id,
       EXISTS (SELECT 1 FROM runs r
               WHERE l.log_path = r.path OR starts_with(l.log_path, r.path || '/')) AS registered,
       CAST(length(line) AS INTEGER) AS chars
FROM event_lines l
WHERE NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false)
"""

PARSED_LINES_SQL = """
WITH member AS (
  SELECT DISTINCT r.run_id, l.line
  FROM event_lines l JOIN runs r
    ON l.log_path = r.path OR starts_with(l.log_path, r.path || '/')
),
flagged AS (
  SELECT run_id, line, NOT coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END, false) AS corrupt
  FROM member
)
SELECT run_id, line,
       CASE WHEN NOT corrupt THEN line ->> '$.Event' END AS event,
       CASE WHEN NOT corrupt THEN CAST(coalesce(line ->> '$."Stage ID"', line ->> '$."Stage Info"."Stage ID"')
                                       AS BIGINT) END AS stage_id,
       CASE WHEN NOT corrupt THEN CAST(line ->> '$."Task Info"."Task ID"' AS BIGINT) END AS task_id,
       corrupt
FROM flagged
"""

RUN_PROGRESS_SQL = """
WITH member AS (
  SELECT DISTINCT r.run_id, l.line
  FROM event_lines l JOIN runs r
    ON l.log_path = r.path OR starts_with(l.log_path, r.path || '/')
),
flagged AS (
  SELECT run_id, line,
         CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS ok_json
  FROM member
),
ev AS (
  SELECT run_id, line, ok_json, CASE WHEN ok_json THEN line ->> '$.Event' END AS ev FROM flagged
),
facts AS (
  SELECT run_id, ok_json, ev,
    CASE WHEN ev = 'SparkListenerStageCompleted'
         THEN (line ->> '$."Stage Info"."Stage ID"') || ':' ||
              coalesce(line ->> '$."Stage Info"."Stage Attempt ID"', '0') END AS stage_key,
    CASE WHEN ev = 'SparkListenerTaskEnd' THEN CAST(line ->> '$."Task Info"."Task ID"' AS BIGINT) END AS task_id,
    CASE WHEN ev = 'SparkListenerTaskEnd'
         THEN coalesce(CAST(line ->> '$."Task Info".Failed' AS BOOLEAN), false)
              OR coalesce(CAST(line ->> '$."Task Info".Killed' AS BOOLEAN), false) END AS bad,
    CASE WHEN ok_json THEN greatest(CAST(line ->> '$.Timestamp' AS BIGINT),
                                    CAST(line ->> '$."Stage Info"."Completion Time"' AS BIGINT),
                                    CAST(line ->> '$."Task Info"."Finish Time"' AS BIGINT)) END AS ts
  FROM ev
)
SELECT run_id,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(count_if(NOT ok_json) AS BIGINT) AS corrupt,
       CAST(count(DISTINCT stage_key) AS BIGINT) AS stages_done,
       CAST(count(DISTINCT CASE WHEN NOT bad THEN task_id END) AS BIGINT) AS tasks_ok,
       CAST(count(DISTINCT CASE WHEN bad THEN task_id END) AS BIGINT) AS tasks_bad,
       count_if(ev = 'SparkListenerApplicationEnd') > 0 AS ended,
       max(ts) AS last_ms
FROM facts
GROUP BY run_id
"""

ORACLE_SQL: dict[str, str] = {
    "scan_event_log": SCAN_EVENT_LOG_SQL,
    "scan_run_catalog": RUN_CATALOG_SQL,
    "orphan_logs": ORPHAN_LOGS_SQL,
    "corrupt_lines": CORRUPT_LINES_SQL,
    "ingest_event_logs": PARSED_LINES_SQL,
    "parse_events": PARSED_EVENTS_SQL,
    "drop_failed_tasks": KEPT_TASKS_SQL,
    "stage_table": STAGE_TABLE_SQL,
    "stage_durations": STAGE_DURATIONS_SQL,
    "task_table": TASK_TABLE_SQL,
    "app_bounds": APP_BOUNDS_SQL,
    "executor_count": EXECUTOR_COUNT_SQL,
    "stage_task_counts": STAGE_TASK_COUNTS_SQL,
    "baseline_table": BASELINE_TABLE_SQL,
    "stream_run_progress": RUN_PROGRESS_SQL,
}

"""Reference SQL (DuckDB dialect) for the availability jobs."""

CHECK_TIMES_SQL = """
SELECT s.site, t.check_time FROM (SELECT DISTINCT site FROM charge_rows) s,
  (SELECT unnest(range(TIMESTAMP '2025-04-01 00:05:00', TIMESTAMP '2026-06-30 23:05:01',
                       INTERVAL 1 HOUR)) AS check_time) t
"""

FRESHNESS_HISTORY_SQL = f"""
SELECT *, CASE WHEN row_count > 0 THEN 'OK' ELSE 'MISSING' END AS status FROM (
WITH t AS (SELECT DISTINCT site, charge_time AS ts FROM charge_rows WHERE charge_time IS NOT NULL),
c AS ({CHECK_TIMES_SQL})
SELECT c.site, c.check_time,
  (SELECT count(*) FROM t WHERE t.site = c.site
     AND t.ts >= date_trunc('hour', c.check_time) - INTERVAL 1 HOUR AND t.ts <= c.check_time) AS row_count,
  (SELECT max(ts) FROM t WHERE t.site = c.site AND t.ts <= c.check_time) AS latest_date_time
FROM c)
"""

FRESHNESS_CHECK_SQL = """
SELECT *, CASE WHEN row_count > 0 THEN 'OK' ELSE 'MISSING' END AS status FROM (
WITH t AS (SELECT DISTINCT site, charge_time AS ts FROM charge_rows WHERE charge_time IS NOT NULL),
s AS (SELECT DISTINCT site FROM charge_rows)
SELECT s.site, TIMESTAMP '2026-06-30 22:00:00' - INTERVAL 330 MINUTE AS window_start,
  TIMESTAMP '2026-06-30 23:05:00' - INTERVAL 330 MINUTE AS window_end,
  (SELECT count(*) FROM t WHERE t.site = s.site AND t.ts >= TIMESTAMP '2026-06-30 22:00:00'
     AND t.ts <= TIMESTAMP '2026-06-30 23:05:00') AS row_count,
  (SELECT max(ts) FROM t WHERE t.site = s.site AND t.ts <= TIMESTAMP '2026-06-30 23:05:00')
     - INTERVAL 330 MINUTE AS latest_date_time
FROM s)
"""

CHECK_SPINE_SQL = f"""
WITH c AS ({CHECK_TIMES_SQL}),
sched("check", due_hour, window_hours) AS (
  SELECT 'charge', unnest(range(24)), 1
  UNION ALL SELECT 'hot_metal', unnest([3, 7, 11, 15, 19, 23]), 4
  UNION ALL SELECT 'fuel', unnest([0, 8, 16]), 8
  UNION ALL SELECT 'sinter', unnest([0, 4, 8, 12, 16, 20]), 6)
SELECT c.site, c.check_time, s."check", s.window_hours,
  date_trunc('hour', c.check_time) - s.window_hours * INTERVAL 1 HOUR AS window_start,
  c.check_time AS window_end
FROM c JOIN sched s ON hour(c.check_time) = s.due_hour
"""

# The shutdown detector as a step-by-step walk over each site's checks.
FURNACE_STATE_SQL = f"""
WITH RECURSIVE o AS (
  SELECT site, check_time, CASE WHEN status = 'OK' THEN 'AVAILABLE' ELSE 'MISSING' END AS observation,
    row_number() OVER (PARTITION BY site ORDER BY check_time) AS i
  FROM ({FRESHNESS_HISTORY_SQL})),
walk AS (
  SELECT site, i, check_time, observation,
    CASE WHEN observation = 'MISSING' AND 1 >= 4 THEN 'SHUTDOWN' ELSE 'NORMAL' END AS state,
    CASE WHEN observation = 'MISSING' THEN 1 ELSE 0 END AS missing_streak, 0 AS available_streak
  FROM o WHERE i = 1
  UNION ALL
  SELECT n.site, n.i, n.check_time, n.observation,
    CASE WHEN w.state = 'NORMAL' THEN CASE WHEN n.observation = 'MISSING' AND w.missing_streak + 1 >= 4
                                           THEN 'SHUTDOWN' ELSE 'NORMAL' END
         ELSE CASE WHEN n.observation = 'AVAILABLE' AND w.available_streak + 1 >= 2 THEN 'NORMAL'
                   ELSE 'SHUTDOWN' END END,
    CASE WHEN w.state = 'NORMAL' THEN CASE WHEN n.observation = 'MISSING' THEN least(w.missing_streak + 1, 4) ELSE 0 END
         ELSE CASE WHEN n.observation = 'AVAILABLE' AND w.available_streak + 1 >= 2 THEN 0 ELSE w.missing_streak END END,
    CASE WHEN w.state = 'NORMAL' THEN 0
         ELSE CASE WHEN n.observation = 'AVAILABLE' AND w.available_streak + 1 < 2 THEN w.available_streak + 1
                   ELSE 0 END END
  FROM walk w JOIN o n ON n.site = w.site AND n.i = w.i + 1)
SELECT site, check_time, observation, state, CAST(missing_streak AS INT) AS missing_streak,
  CAST(available_streak AS INT) AS available_streak
FROM walk
"""

_STATES = f"""
SELECT *, coalesce(lag(state) OVER (PARTITION BY site ORDER BY check_time), 'NORMAL') AS prev FROM ({FURNACE_STATE_SQL})
"""

SHUTDOWN_EPISODES_SQL = f"""
WITH s AS ({_STATES}),
starts AS (SELECT site, check_time AS start FROM s WHERE state = 'SHUTDOWN' AND prev = 'NORMAL'),
e AS (SELECT st.site, st.start,
        (SELECT min(check_time) FROM s WHERE s.site = st.site AND s.check_time > st.start AND s.state = 'NORMAL')
          AS "end"
      FROM starts st)
SELECT site, start, "end",
  (SELECT count(*) FROM s WHERE s.site = e.site AND s.check_time >= e.start
     AND s.check_time <= coalesce(e."end", (SELECT max(check_time) FROM s s2 WHERE s2.site = e.site))) AS ticks
FROM e
"""

GATED_ALERTS_SQL = f"""
WITH s AS ({_STATES}), f AS ({FRESHNESS_HISTORY_SQL})
SELECT s.site, s.check_time,
  CASE WHEN s.state = 'SHUTDOWN' AND s.prev = 'NORMAL' THEN 'shutdown_confirmation'
       WHEN s.state = 'NORMAL' AND f.status = 'MISSING' THEN 'routine_missing' END AS kind
FROM s JOIN f USING (site, check_time)
WHERE (s.state = 'SHUTDOWN' AND s.prev = 'NORMAL') OR (s.state = 'NORMAL' AND f.status = 'MISSING')
"""

"""Reference SQL (DuckDB dialect) for the sinter jobs."""

from smeltery.plans.lab_oracle import _LAB_NUM, _current, _fold, _sheet_date, _trim
from smeltery.plans.sinter import FIELDS, SINTER_FIELDS

_SOURCE = f"CASE {_fold('sheet')} WHEN 'sinter' THEN 'BF2' WHEN 'bf1 sinter lab' THEN 'BF1' END"
_FIELD = "CASE regexp_replace(upper(header), '[^A-Z0-9]', '', 'g') " + " ".join(
    f"WHEN '{k}' THEN '{v}'" for k, v in SINTER_FIELDS.items()) + " END"
_T = f"upper({_trim('shift_text')})"
_RE = r"'^([ABC])\s*[-_/]?\s*([12])?'"
_LETTER = f"regexp_extract({_T}, {_RE}, 1)"
_SLOT = f"coalesce(nullif(regexp_extract({_T}, {_RE}, 2), ''), CASE source WHEN 'BF1' THEN '1' ELSE '2' END)"
_HALF = f"CASE WHEN {_LETTER} <> '' THEN {_LETTER} || '-' || {_SLOT} END"
_HOURS = "CASE half WHEN 'A-1' THEN 7 WHEN 'A-2' THEN 11 WHEN 'B-1' THEN 15 WHEN 'B-2' THEN 19 " \
    "WHEN 'C-1' THEN -1 WHEN 'C-2' THEN 3 END"
_CLOCKS = r"list_filter(regexp_extract_all(coalesce(time_text, ''), '\d+[:.]\d+'), " \
    r"lambda x: regexp_full_match(x, '\d{1,2}[:.]\d{2}') " \
    r"AND CAST(regexp_extract(x, '^(\d+)', 1) AS INT) <= 23 AND CAST(regexp_extract(x, '(\d+)$', 1) AS INT) <= 59)"

_CELLS = f"""
WITH c0 AS (SELECT *, {_SOURCE} AS source FROM ({_current(f"{_fold('sheet')} IN ('sinter', 'bf1 sinter lab')")})),
c1 AS (SELECT *, {_HALF} AS half, {_sheet_date()} AS date, {_FIELD} AS field, {_LAB_NUM} AS v,
         {_CLOCKS}[-1] AS clock FROM c0),
c2 AS (SELECT *, CAST(date AS TIMESTAMP) + {_HOURS} * INTERVAL 1 HOUR AS anchor,
         CAST(regexp_extract(clock, '^(\\d+)', 1) AS INT) * 60 + CAST(regexp_extract(clock, '(\\d+)$', 1) AS INT)
           AS mins FROM c1),
c3 AS (SELECT *, coalesce(CAST(CASE WHEN substr(half, 1, 1) = 'C' AND mins >= 1380 THEN date - 1 ELSE date END
                              AS TIMESTAMP) + mins * INTERVAL 1 MINUTE, workbook_mtime) AS sample_time FROM c2),
s AS (SELECT site, workbook, sheet, row_no, max(source) AS source, max(anchor) AS anchor,
        max(sample_time) AS sample_time, {", ".join(f"max(CASE WHEN field = '{f}' THEN v END) AS {f}" for f in FIELDS)}
      FROM c3 GROUP BY site, workbook, sheet, row_no),
v AS (SELECT * FROM s WHERE anchor IS NOT NULL AND ({" OR ".join(f"{f} IS NOT NULL" for f in FIELDS)}))
"""

SINTER_CHEMISTRY_FEED_SQL = _CELLS + f"""
SELECT site, 'sinter_3' AS material_code, anchor - INTERVAL 330 MINUTE AS date_time, source,
  {", ".join(f"CASE WHEN {f} > 0 THEN {f} END AS {f}" for f in FIELDS)}
FROM (SELECT *, row_number() OVER (PARTITION BY site, anchor ORDER BY sample_time DESC, (source = 'BF2') DESC,
        row_no DESC, workbook DESC, sheet DESC) AS rn FROM v) WHERE rn = 1
"""

HALF_SHIFT_ANCHORS_SQL = f"""
WITH c AS (SELECT *, {_SOURCE} AS source FROM lab_readings WHERE {_fold('sheet')} IN ('sinter', 'bf1 sinter lab')),
h AS (SELECT *, {_HALF} AS half, {_sheet_date()} AS date FROM c)
SELECT workbook, workbook_mtime, sheet, row_no, max(source) AS source, max(half) AS half_shift,
  max(CAST(date AS TIMESTAMP) + {_HOURS} * INTERVAL 1 HOUR) AS anchor
FROM h GROUP BY site, workbook, workbook_mtime, sheet, row_no
"""

# The change feed stated literally: at every revision time t, every slot's
# chosen sample over all rows up to t, compared with the previous time.
_ALL_CELLS = f"""
WITH c0 AS (SELECT DISTINCT *, {_SOURCE} AS source FROM lab_readings
            WHERE {_fold('sheet')} IN ('sinter', 'bf1 sinter lab')),
c1 AS (SELECT *, {_HALF} AS half, {_sheet_date()} AS date, {_FIELD} AS field, {_LAB_NUM} AS v,
         {_CLOCKS}[-1] AS clock FROM c0),
c2 AS (SELECT *, CAST(date AS TIMESTAMP) + {_HOURS} * INTERVAL 1 HOUR AS anchor,
         CAST(regexp_extract(clock, '^(\\d+)', 1) AS INT) * 60 + CAST(regexp_extract(clock, '(\\d+)$', 1) AS INT)
           AS mins FROM c1),
cells AS (SELECT *, coalesce(CAST(CASE WHEN substr(half, 1, 1) = 'C' AND mins >= 1380 THEN date - 1 ELSE date END
                                 AS TIMESTAMP) + mins * INTERVAL 1 MINUTE, workbook_mtime) AS sample_time FROM c2)
"""

_FP = "concat_ws('|', " + ", ".join(f"coalesce(CAST({f} AS VARCHAR), 'null')" for f in FIELDS) + ")"

CORRECTION_FEED_SQL = _ALL_CELLS + f""",
times AS (SELECT DISTINCT workbook_mtime AS t FROM cells),
cur AS (SELECT * FROM (
  SELECT times.t, cells.*, row_number() OVER (PARTITION BY times.t, cells.site, cells.workbook, cells.sheet,
                                                         cells.row_no, cells.col
                                              ORDER BY cells.workbook_mtime DESC) AS rn
  FROM times JOIN cells ON cells.workbook_mtime <= times.t) WHERE rn = 1),
smp AS (SELECT t, site, workbook, sheet, row_no, max(source) AS source, max(anchor) AS anchor,
          max(sample_time) AS sample_time, {", ".join(f"max(CASE WHEN field = '{f}' THEN v END) AS {f}" for f in FIELDS)}
        FROM cur GROUP BY t, site, workbook, sheet, row_no),
ch AS (SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY t, site, anchor, source
                               ORDER BY sample_time DESC, row_no DESC, workbook DESC, sheet DESC) AS rn
  FROM smp WHERE anchor IS NOT NULL AND ({" OR ".join(f"{f} IS NOT NULL" for f in FIELDS)})) WHERE rn = 1),
fp AS (SELECT t, site, anchor, source, {_FP} AS f FROM ch),
slots AS (SELECT DISTINCT site, anchor, source FROM fp),
grid AS (SELECT s.site, s.anchor, s.source, times.t, fp.f FROM slots s CROSS JOIN times
         LEFT JOIN fp ON fp.site = s.site AND fp.anchor = s.anchor AND fp.source = s.source AND fp.t = times.t),
seq AS (SELECT *, lag(f) OVER w AS prev_f,
          bool_or(f IS NOT NULL) OVER (PARTITION BY site, anchor, source ORDER BY t
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
        FROM grid WINDOW w AS (PARTITION BY site, anchor, source ORDER BY t))
SELECT site, anchor, source, t AS as_of, CASE WHEN coalesce(seen, false) THEN 'changed' ELSE 'new' END AS change
FROM seq WHERE f IS NOT NULL AND f IS DISTINCT FROM prev_f
"""

STREAMING_SINTER_CORRECTIONS_SQL = CORRECTION_FEED_SQL

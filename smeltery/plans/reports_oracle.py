"""Reference SQL (DuckDB dialect) for the report sheet jobs."""

from smeltery.plans.charge_oracle import DAILY_BURDEN_CONSUMPTION_SQL
from smeltery.plans.lab_oracle import _NUM, _day_first, _trim
from smeltery.plans.reports import (EXACT_ALIASES, HOT_METAL_FIELDS, HOT_METAL_MEASURES, KEYWORD_RULES,
                                    METRIC_ALIASES, METRIC_NAMES)

REV = "site, workbook, workbook_mtime, sheet"
_NUMTXT = f"CASE WHEN regexp_full_match({_trim('text')}, {_NUM}) THEN CAST({_trim('text')} AS DOUBLE) END"
_CELLNUM = f"coalesce(num, {_NUMTXT})"
_KEY = r"trim(regexp_replace(lower(text), '[^a-z0-9]+', ' ', 'g'))"

DAILY_PRODUCTION_LOAD_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'DAILY PRODUCTION')),
days AS (SELECT {REV}, col, CAST(ts AS DATE) AS date FROM c WHERE row = 5 AND col >= 8 AND kind = 'datetime'
          AND ts IS NOT NULL),
labels AS (SELECT {REV}, {_KEY} AS metric, min(row) AS row FROM c
           WHERE col BETWEEN 1 AND 7 AND row >= 6 AND text IS NOT NULL AND {_KEY} <> '' GROUP BY ALL),
vals AS (SELECT {REV}, sheet_idx, row, col, {_CELLNUM} AS value FROM c WHERE row >= 6 AND col >= 8),
j AS (SELECT v.site, d.date, l.metric, v.value, v.workbook_mtime, v.sheet_idx, v.workbook, v.sheet
      FROM vals v JOIN days d USING (site, workbook, workbook_mtime, sheet, col)
      JOIN labels l USING (site, workbook, workbook_mtime, sheet, row) WHERE v.value IS NOT NULL)
SELECT site, CAST(date AS TIMESTAMP) - INTERVAL 330 MINUTE AS date_time, metric,
  CASE WHEN value > 0 THEN value END AS value
FROM (SELECT *, row_number() OVER (PARTITION BY site, date, metric
        ORDER BY workbook_mtime DESC, sheet_idx DESC, workbook DESC, sheet DESC) AS rn FROM j) WHERE rn = 1
"""

_CLOCK_T = r"regexp_replace(clock_text, '\.+$', '')"
_SEP = f"CASE WHEN contains({_CLOCK_T}, '.') THEN '.' WHEN contains({_CLOCK_T}, ':') THEN ':' END"
_HH = f"split_part({_CLOCK_T}, {_SEP}, 1)"
_MM = f"split_part({_CLOCK_T}, {_SEP}, 2)"
_MINS = rf"""CASE WHEN {_SEP} IS NOT NULL AND regexp_full_match({_HH}, '\d+') AND regexp_full_match({_MM}, '\d+')
  THEN (((CAST({_HH} AS BIGINT) * 60 + CAST({_MM} AS BIGINT)) % 1440) + 1440) % 1440 END"""

_HM_ROWS = f"""
SELECT {REV}, sheet_idx, row, date,
  CASE WHEN mins IS NULL THEN CAST(date AS TIMESTAMP) ELSE CAST(date AS TIMESTAMP) + (mins - 16) * INTERVAL 1 MINUTE END
    AS date_time
FROM (SELECT *, coalesce(CAST(date_ts AS DATE), {_day_first('date_text')}) AS date, {_MINS} AS mins FROM (
  SELECT {REV}, sheet_idx, row, bool_or(col = 3) AS has_cast,
    max(CASE WHEN col = 2 THEN ts END) AS date_ts, max(CASE WHEN col = 2 THEN text END) AS date_text,
    max(CASE WHEN col = 5 THEN {_trim("coalesce(text, CAST(num AS VARCHAR))")} END) AS clock_text
  FROM c WHERE row >= 6 GROUP BY {REV}, sheet_idx, row))
WHERE has_cast AND date IS NOT NULL
"""

RECEIVED_TIME_OFFSET_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'HOT METAL AND SLAG'))
SELECT workbook, workbook_mtime, sheet, row, date_time FROM ({_HM_ROWS})
"""

_FIELD = "CASE lab " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in HOT_METAL_FIELDS.items()) + " END"
_IDTXT = _trim("coalesce(text, CASE WHEN num = floor(num) AND abs(num) < 1e15 THEN CAST(CAST(num AS BIGINT) AS VARCHAR) "
               "ELSE CAST(num AS VARCHAR) END)")
_ID = f"CASE WHEN lower({_IDTXT}) NOT IN ('', 'nan', 'nat', 'none') THEN {_IDTXT} END"
_VAL = f"CASE WHEN NOT coalesce({_trim('text')} IN ('*', 'NA', 'na', '--', ''), false) THEN {_CELLNUM} END"

HOT_METAL_ANALYSIS_LOAD_SQL = f"""
WITH c AS (SELECT * FROM (SELECT *, max(workbook_mtime) OVER (PARTITION BY site, workbook, sheet) AS latest
                          FROM sheet_cells WHERE contains(workbook, 'HOT METAL AND SLAG')) WHERE workbook_mtime = latest),
h0 AS (SELECT {REV}, col, upper({_trim('text')}) AS l FROM c WHERE row = 4),
h1 AS (SELECT *, CASE WHEN n > 1 THEN l || '_' || n ELSE l END AS lab FROM (
         SELECT *, row_number() OVER (PARTITION BY {REV}, l ORDER BY col) AS n FROM h0)),
h AS (SELECT {REV}, col, {_FIELD} AS field FROM h1),
b AS (SELECT c.*, h.field FROM c JOIN h USING (site, workbook, workbook_mtime, sheet, col)
      WHERE c.row >= 6 AND h.field IS NOT NULL),
w AS (SELECT {REV}, sheet_idx, row, max(CASE WHEN field = 'lab_sample_id' THEN {_ID} END) AS lab_sample_id,
        max(CASE WHEN field = 'cast_no' THEN {_ID} END) AS cast_no,
        {", ".join(f"max(CASE WHEN field = '{f}' THEN {_VAL} END) AS {f}" for f in HOT_METAL_MEASURES)}
      FROM b GROUP BY {REV}, sheet_idx, row),
r AS ({_HM_ROWS}),
j AS (SELECT w.*, r.date_time FROM w JOIN r USING (site, workbook, workbook_mtime, sheet, row)
      WHERE w.cast_no IS NOT NULL)
SELECT site, cast_no, lab_sample_id, date_time,
  {", ".join(f"CASE WHEN {f} > 0 THEN {f} END AS {f}" for f in HOT_METAL_MEASURES)}
FROM (SELECT *, row_number() OVER (PARTITION BY site, cast_no
        ORDER BY workbook_mtime DESC, sheet_idx DESC, row DESC, workbook DESC) AS rn FROM j) WHERE rn = 1
"""

_LBL = r"lower(trim(regexp_replace(text, '\s+', ' ', 'g')))"

_HEADERS = f"""
SELECT r.*, h.header_row, h.particulars_col, h.stock_col FROM (SELECT DISTINCT {REV} FROM c) r
LEFT JOIN (SELECT {REV}, arg_min(row, row) AS header_row, arg_min(pc, row) AS particulars_col,
             arg_min(sc, row) AS stock_col
           FROM (SELECT {REV}, row, min(CASE WHEN contains({_LBL}, 'particulars') THEN col END) AS pc,
                   min(CASE WHEN contains({_LBL}, 'physical stock') THEN col END) AS sc
                 FROM c WHERE row <= 20 AND text IS NOT NULL GROUP BY {REV}, row)
           WHERE pc IS NOT NULL AND sc IS NOT NULL GROUP BY {REV}) h USING (site, workbook, workbook_mtime, sheet)
"""

DETECT_HEADER_BY_LABELS_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'BULK STOCK'))
SELECT workbook, workbook_mtime, sheet, header_row, particulars_col, stock_col FROM ({_HEADERS})
"""

_SECTION = f"""
SELECT {REV}, row, label, stock_num, stock_text FROM (
  SELECT l.*, s.stock_num, s.stock_text FROM (
    SELECT p.site, p.workbook, p.workbook_mtime, p.sheet, p.row, {_trim('p.text')} AS label
    FROM c p JOIN h USING (site, workbook, workbook_mtime, sheet)
    LEFT JOIN (SELECT p2.site, p2.workbook, p2.workbook_mtime, p2.sheet, min(p2.row) AS end_row
               FROM c p2 JOIN h h2 USING (site, workbook, workbook_mtime, sheet)
               WHERE p2.col = h2.particulars_col AND p2.row > h2.header_row
                 AND contains(lower(p2.text), 'sinter plant') GROUP BY ALL) e
      USING (site, workbook, workbook_mtime, sheet)
    WHERE p.col = h.particulars_col AND p.row > h.header_row AND (e.end_row IS NULL OR p.row < e.end_row)) l
  LEFT JOIN (SELECT s.site, s.workbook, s.workbook_mtime, s.sheet, s.row,
               coalesce(s.num, {_NUMTXT.replace('text', 's.text')}) AS stock_num, s.text AS stock_text
             FROM c s JOIN h USING (site, workbook, workbook_mtime, sheet) WHERE s.col = h.stock_col) s
    USING (site, workbook, workbook_mtime, sheet, row))
WHERE label IS NOT NULL AND label <> ''
"""

SECTION_UNTIL_MARKER_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'BULK STOCK')),
h AS (SELECT * FROM ({_HEADERS}) WHERE header_row IS NOT NULL)
SELECT workbook, workbook_mtime, sheet, row, label, stock_num, stock_text FROM ({_SECTION})
"""

_MONTHS = "['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC']"

SHEET_TIMESTAMP_SQL = rf"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'BULK STOCK')),
f AS (SELECT {REV}, arg_min(ts, (row, col)) AS cell_time FROM c
      WHERE row <= 8 AND kind = 'datetime' AND year(ts) BETWEEN 2000 AND 2100 GROUP BY {REV}),
r AS (SELECT DISTINCT {REV}, {_trim('sheet')} AS nm,
        regexp_extract(workbook, '([A-Za-z]{{3}})''(\d{{2}})', 1) AS mon,
        regexp_extract(workbook, '([A-Za-z]{{3}})''(\d{{2}})', 2) AS yy FROM c)
SELECT workbook, workbook_mtime, sheet,
  coalesce(cell_time, CASE WHEN regexp_full_match(nm, '\d{{2}}\.\d{{2}}') AND yy <> ''
    THEN CAST(make_date(2000 + CAST(yy AS INT), CAST(substr(nm, 4, 2) AS INT), CAST(substr(nm, 1, 2) AS INT))
         AS TIMESTAMP) END) AS report_time,
  cell_time IS NOT NULL AS from_cell
FROM r LEFT JOIN f USING (site, workbook, workbook_mtime, sheet)
"""

_MONTH_NO = ("CASE WHEN mname IN ('JAN', 'JANUARY') THEN 1 WHEN mname IN ('FEB', 'FEBRUARY') THEN 2 "
             "WHEN mname IN ('MAR', 'MARCH') THEN 3 WHEN mname IN ('APR', 'APRIL') THEN 4 WHEN mname = 'MAY' THEN 5 "
             "WHEN mname IN ('JUN', 'JUNE') THEN 6 WHEN mname IN ('JUL', 'JULY') THEN 7 "
             "WHEN mname IN ('AUG', 'AUGUST') THEN 8 WHEN mname IN ('SEP', 'SEPT', 'SEPTEMBER') THEN 9 "
             "WHEN mname IN ('OCT', 'OCTOBER') THEN 10 WHEN mname IN ('NOV', 'NOVEMBER') THEN 11 "
             "WHEN mname IN ('DEC', 'DECEMBER') THEN 12 END")

_YARD = rf"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'SP2 DAILY')),
s0 AS (SELECT DISTINCT {REV}, upper({_trim('sheet')}) AS nm FROM c),
s1 AS (SELECT *, regexp_extract(nm, '^([A-Z]+)[- ](\d{{4}})$', 1) AS mname,
         regexp_extract(nm, '^([A-Z]+)[- ](\d{{4}})$', 2) AS yr FROM s0),
s AS (SELECT {REV}, make_date(CAST(yr AS INT), mno, 1) AS month_start FROM (SELECT *, {_MONTH_NO} AS mno FROM s1)
      WHERE regexp_full_match(nm, '^([A-Z]+)[- ](\d{{4}})$') AND mno IS NOT NULL),
a AS (SELECT {REV}, coalesce(min(CASE WHEN lower({_trim('text')}) = 'date' THEN row END), 5) AS date_row,
        min(CASE WHEN contains(lower(text), 'stock qty') THEN row END) AS stock_row
      FROM c WHERE row <= 80 AND col = 1 GROUP BY {REV}),
k AS (SELECT * FROM s JOIN a USING (site, workbook, workbook_mtime, sheet) WHERE stock_row IS NOT NULL),
d AS (SELECT k.site, k.workbook, k.workbook_mtime, k.sheet, k.month_start, k.stock_row, CAST(c.num AS INT) AS dd,
        min(c.col) AS col
      FROM c JOIN k USING (site, workbook, workbook_mtime, sheet)
      WHERE c.row <= 80 AND c.kind = 'number' AND c.row = k.date_row AND c.num = floor(c.num) AND c.num >= 1
        AND c.num <= day(last_day(k.month_start)) GROUP BY ALL),
j AS (SELECT d.*, c.kind, c.num FROM d LEFT JOIN (SELECT * FROM c WHERE row <= 80) c
        ON c.site = d.site AND c.workbook = d.workbook AND c.workbook_mtime = d.workbook_mtime AND c.sheet = d.sheet
       AND c.row = d.stock_row AND c.col = d.col),
o AS (SELECT site, workbook_mtime, workbook, sheet, month_start + (dd - 1) * INTERVAL 1 DAY AS date,
        CASE WHEN kind = 'number' AND num > 0 THEN num END AS stock_mt,
        NOT coalesce(kind = 'number' AND num > 0, false) AS retract FROM j)
SELECT site, CAST(date AS DATE) AS date, stock_mt, retract FROM (
  SELECT *, row_number() OVER (PARTITION BY site, date ORDER BY workbook_mtime DESC, workbook DESC, sheet DESC) AS rn
  FROM o) WHERE rn = 1
"""

CROSSTAB_LOOKUP_SQL = _YARD

STOCK_RETRACTIONS_SQL = f"""
SELECT DISTINCT site, 'sinter_3' AS material_code, CAST(date AS TIMESTAMP) AS date_time FROM ({_YARD}) WHERE retract
"""

_HM = "SELECT * FROM sheet_cells WHERE contains(workbook, 'HOT METAL AND SLAG')"

FIXED_HEADER_TABLE_SQL = f"""
WITH c AS ({_HM}),
h AS (SELECT {REV}, col, upper({_trim('text')}) AS header FROM c WHERE row = 4 AND col BETWEEN 1 AND 26)
SELECT c.workbook, c.workbook_mtime, c.sheet, c.row, c.col, h.header, c.kind, c.text, c.num, c.ts
FROM c JOIN h USING (site, workbook, workbook_mtime, sheet, col)
WHERE c.row > 4 AND h.header IS NOT NULL AND h.header <> ''
"""

TWO_ROW_HEADER_SQL = f"""
WITH c AS ({_HM}),
l AS (SELECT {REV}, col, {_trim('text')} AS label FROM c WHERE row = 4),
s AS (SELECT {REV}, col, {_trim('text')} AS spec FROM c WHERE row = 5),
j AS (SELECT * FROM l FULL JOIN s USING (site, workbook, workbook_mtime, sheet, col))
SELECT workbook, workbook_mtime, sheet, col,
  CASE WHEN label IS NULL OR label = '' THEN 'COL_' || CAST(col AS VARCHAR)
       WHEN spec IS NULL OR spec = '' OR upper(label) IN ('H.M.T.', '%SI', '%P', 'BASICITY') THEN label
       ELSE label || ' | ' || spec END AS header_key,
  CASE WHEN upper(label) = '%S' THEN CASE WHEN spec IS NULL OR spec = '' THEN 'slag' ELSE 'metal' END END AS sulphur
FROM j
"""

POSITIONAL_COLUMNS_SQL = rf"""
WITH c AS ({_HM}),
e(col, expected) AS (VALUES (1, 'SAMPLE ID'), (2, 'DATE'), (3, 'CAST NO'), (4, 'H.M.T.'), (5, 'RECD TIME'),
                            (6, 'REPO TIME')),
o AS (SELECT {REV}, col, nullif(upper(regexp_replace({_trim('text')}, '\s+', ' ', 'g')), '') AS observed
      FROM c WHERE row = 4)
SELECT r.workbook, r.workbook_mtime, r.sheet, e.col, e.expected, o.observed, coalesce(o.observed = e.expected, false) AS ok
FROM (SELECT DISTINCT {REV} FROM c) r CROSS JOIN e
LEFT JOIN o ON o.site = r.site AND o.workbook = r.workbook AND o.workbook_mtime = r.workbook_mtime
  AND o.sheet = r.sheet AND o.col = e.col
"""

DETECT_HEADER_BY_SCORE_SQL = f"""
WITH c AS ({_HM}),
f AS (SELECT {REV}, row, CASE upper({_trim('text')}) WHEN 'SAMPLE ID' THEN 'sample_id' WHEN 'DATE' THEN 'date'
        WHEN 'CAST NO' THEN 'cast' WHEN 'H.M.T.' THEN 'temperature' WHEN 'RECD TIME' THEN 'received'
        WHEN 'REPO TIME' THEN 'reported' END AS field FROM c WHERE row <= 15),
r AS (SELECT {REV}, row, count(DISTINCT field) AS n, bool_or(field = 'date') AS has_date,
        bool_or(field = 'cast') AS has_cast FROM f WHERE field IS NOT NULL GROUP BY {REV}, row),
b AS (SELECT {REV}, arg_max(row, (n, -row)) AS header_row, max(n) AS n_fields FROM r
      WHERE has_date AND has_cast GROUP BY {REV})
SELECT s.workbook, s.workbook_mtime, s.sheet, b.header_row, CAST(b.n_fields AS INT) AS n_fields
FROM (SELECT DISTINCT {REV} FROM c) s LEFT JOIN b USING (site, workbook, workbook_mtime, sheet)
"""


_RULES = " UNION ALL ".join(
    f"SELECT {i} AS priority, [{', '.join(repr(p) for p in ph)}] AS phrases, '{k}' AS report_key, "
    + (f"'{c}'" if c else "NULL") + " AS db_code" for i, (ph, k, c) in enumerate(KEYWORD_RULES))
_EXACT = " UNION ALL ".join(f"SELECT '{n}' AS norm, '{k}' AS x_key, '{c}' AS x_code"
                            for n, (k, c) in EXACT_ALIASES.items())
_NORM = r"trim(regexp_replace(lower(label), '[^a-z0-9]+', ' ', 'g'))"

_ALIASES = f"""
SELECT l.label, coalesce(x.x_key, r.report_key) AS report_key,
  CASE WHEN x.x_key IS NOT NULL THEN x.x_code ELSE r.db_code END AS db_code
FROM (SELECT DISTINCT label, {_NORM} AS norm FROM sec) l
LEFT JOIN ({_EXACT}) x USING (norm)
LEFT JOIN (SELECT label, arg_min(report_key, priority) AS report_key, arg_min(db_code, priority) AS db_code
           FROM (SELECT DISTINCT label, {_NORM} AS norm FROM sec) l2, ({_RULES}) rules
           WHERE len(list_filter(rules.phrases, lambda p: NOT contains(' ' || l2.norm || ' ', ' ' || p || ' '))) = 0
           GROUP BY label) r USING (label)
"""

RESOLVE_MATERIAL_ALIAS_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'BULK STOCK')),
h AS (SELECT * FROM ({_HEADERS}) WHERE header_row IS NOT NULL),
sec AS ({_SECTION})
{_ALIASES}
"""

_CODES = """
SELECT k.*, coalesce(m1.code, m2.code) AS material_code FROM keys k
LEFT JOIN (SELECT lower(material_code) AS lk, min(material_code) AS code FROM materials
           WHERE material_code IS NOT NULL GROUP BY 1) m1 ON m1.lk = lower(coalesce(k.db_code, k.report_key))
LEFT JOIN (SELECT lower(material_code) AS lk, min(material_code) AS code FROM materials
           WHERE material_code IS NOT NULL GROUP BY 1) m2
  ON m2.lk = regexp_replace(lower(coalesce(k.db_code, k.report_key)), '_mt$', '')
"""

_ACTIVE_CODES = _CODES.replace("FROM materials", "FROM (SELECT * FROM materials WHERE coalesce(is_active, true))")

RESOLVE_MATERIAL_CODE_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'BULK STOCK')),
h AS (SELECT * FROM ({_HEADERS}) WHERE header_row IS NOT NULL),
sec AS ({_SECTION}),
a AS ({_ALIASES}),
keys AS (SELECT DISTINCT report_key, db_code FROM a WHERE report_key IS NOT NULL)
SELECT report_key, db_code, material_code FROM ({_CODES})
"""

_TIMES = rf"""
SELECT r.site, r.workbook, r.workbook_mtime, r.sheet,
  coalesce(f.cell_time, CASE WHEN regexp_full_match(r.nm, '\d{{2}}\.\d{{2}}') AND r.yy <> ''
    THEN CAST(make_date(2000 + CAST(r.yy AS INT), CAST(substr(r.nm, 4, 2) AS INT), CAST(substr(r.nm, 1, 2) AS INT))
         AS TIMESTAMP) END) AS report_time
FROM (SELECT DISTINCT {REV}, {_trim('sheet')} AS nm,
        regexp_extract(workbook, '([A-Za-z]{{3}})''(\d{{2}})', 2) AS yy FROM c) r
LEFT JOIN (SELECT {REV}, arg_min(ts, (row, col)) AS cell_time FROM c
           WHERE row <= 8 AND kind = 'datetime' AND year(ts) BETWEEN 2000 AND 2100 GROUP BY {REV}) f
  USING (site, workbook, workbook_mtime, sheet)
"""

STOCK_PIVOT_SQL = f"""
WITH c AS (SELECT * FROM sheet_cells WHERE contains(workbook, 'BULK STOCK')),
h AS (SELECT * FROM ({_HEADERS}) WHERE header_row IS NOT NULL),
sec AS (SELECT * FROM ({_SECTION}) WHERE stock_num IS NOT NULL),
a AS (SELECT * FROM ({_ALIASES}) WHERE report_key IS NOT NULL),
t AS ({_TIMES}),
per AS (SELECT sec.site, t.report_time, a.report_key, sum(sec.stock_num) AS s
        FROM sec JOIN a USING (label) JOIN t USING (site, workbook, workbook_mtime, sheet)
        GROUP BY sec.site, t.report_time, a.report_key)
SELECT site, report_time, map_from_entries(list({{'k': report_key, 'v': s}})) AS stocks FROM per
GROUP BY site, report_time
"""

MATERIAL_STOCK_LOAD_SQL = f"""
WITH c AS (SELECT * EXCLUDE (latest) FROM (
             SELECT *, max(workbook_mtime) OVER (PARTITION BY site, workbook, sheet) AS latest
             FROM sheet_cells WHERE contains(workbook, 'BULK STOCK')) WHERE workbook_mtime = latest),
h AS (SELECT * FROM ({_HEADERS}) WHERE header_row IS NOT NULL),
sec AS (SELECT * FROM ({_SECTION}) WHERE stock_num IS NOT NULL),
a AS ({_ALIASES}),
keys AS (SELECT DISTINCT report_key, db_code FROM a WHERE report_key IS NOT NULL),
codes AS ({_ACTIVE_CODES}),
lab AS (SELECT a.label, codes.material_code FROM a JOIN codes ON a.report_key = codes.report_key AND a.db_code IS NOT DISTINCT FROM codes.db_code
        WHERE codes.material_code IS NOT NULL),
t AS ({_TIMES}),
bulk AS (SELECT sec.site, lab.material_code, t.report_time AS date_time, sum(sec.stock_num) AS stock_mt
         FROM sec JOIN lab USING (label) JOIN t USING (site, workbook, workbook_mtime, sheet)
         GROUP BY sec.site, lab.material_code, t.report_time)
SELECT site, material_code, date_time, CASE WHEN stock_mt > 0 THEN stock_mt END AS stock_mt FROM bulk
UNION ALL
SELECT site, 'sinter_3', CAST(date AS TIMESTAMP), stock_mt FROM ({_YARD}) WHERE NOT retract
"""


_PROD = "SELECT * FROM sheet_cells WHERE contains(workbook, 'DAILY PRODUCTION')"
_PLABELS = f"SELECT {REV}, row, col, {_KEY} AS norm FROM c WHERE col BETWEEN 1 AND 7 AND row >= 6 AND text IS NOT NULL"
_ALIAS_ROWS = " UNION ALL ".join(f"SELECT '{m}' AS metric, '{a}' AS norm, {i} AS alias_rank"
                                 for m, al in METRIC_ALIASES.items() for i, a in enumerate(al, start=1))

ALIAS_ROW_LOOKUP_SQL = f"""
WITH c AS ({_PROD}), l AS ({_PLABELS})
SELECT workbook, workbook_mtime, sheet, metric, arg_min(row, (alias_rank, row)) AS row,
  CAST(min(alias_rank) AS INT) AS alias_rank
FROM l JOIN ({_ALIAS_ROWS}) a USING (norm) GROUP BY site, workbook, workbook_mtime, sheet, metric
"""

_NAMES = " UNION ALL ".join(f"SELECT '{n}' AS name, {i} AS rank" for i, n in enumerate(METRIC_NAMES))

TOKEN_OVERLAP_MATCH_SQL = f"""
WITH c AS ({_PROD}),
l AS (SELECT *, list_filter(string_split(norm, ' '), lambda t: t <> '') AS tokens FROM ({_PLABELS})),
p AS (SELECT l.*, n.name, n.rank, norm = n.name AS eq,
        len(list_distinct(list_intersect(list_distinct(tokens), string_split(n.name, ' ')))) AS shared
      FROM l, ({_NAMES}) n),
b AS (SELECT *, row_number() OVER (PARTITION BY site, workbook, workbook_mtime, sheet, row, col
                                   ORDER BY eq DESC, shared DESC, rank) AS rn FROM p)
SELECT workbook, workbook_mtime, sheet, row, col, norm AS label,
  CASE WHEN eq OR shared > 0 THEN name ELSE norm END AS metric,
  CAST(CASE WHEN eq THEN len(tokens) WHEN shared > 0 THEN shared ELSE 0 END AS INT) AS score
FROM b WHERE rn = 1
"""

_MON3 = ("CASE upper(substr(nm, 1, 3)) " + " ".join(
    f"WHEN '{m}' THEN {i}" for i, m in enumerate(["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP",
                                                   "OCT", "NOV", "DEC"], start=1)) + " END")

SHEET_BY_PERIOD_SQL = rf"""
WITH s0 AS (SELECT DISTINCT workbook, sheet, {_trim('sheet')} AS nm FROM sheet_cells
            WHERE contains(workbook, 'DAILY PRODUCTION')),
s AS (SELECT workbook, sheet, CASE WHEN regexp_full_match(nm, '[A-Za-z]{{3}}''\d{{2}}') AND ({_MON3}) IS NOT NULL
        THEN make_date(2000 + CAST(substr(nm, 5, 2) AS INT), {_MON3}, 1) END AS month FROM s0),
w AS (SELECT DISTINCT workbook, CAST(regexp_extract(workbook, '(\d{{2}})-(\d{{2}})', 1) AS INT) AS fy FROM s
      WHERE regexp_matches(workbook, '\d{{2}}-\d{{2}}')),
runs AS (SELECT workbook, CAST(unnest(range(greatest(make_date(2000 + fy, 4, 1), DATE '2025-04-01'),
                                              least(make_date(2001 + fy, 3, 31), DATE '2026-06-30') + 1,
                                              INTERVAL 1 DAY)) AS DATE) AS run_date FROM w),
latest AS (SELECT workbook, arg_max(sheet, (month, sheet)) AS latest_sheet FROM s WHERE month IS NOT NULL GROUP BY 1),
exact AS (SELECT r.workbook, r.run_date, min(s.sheet) AS exact_sheet FROM runs r JOIN s
            ON s.workbook = r.workbook AND s.month = date_trunc('month', r.run_date) GROUP BY ALL)
SELECT r.workbook, r.run_date, coalesce(e.exact_sheet, l.latest_sheet) AS sheet, e.exact_sheet IS NULL AS fallback
FROM runs r JOIN latest l USING (workbook) LEFT JOIN exact e USING (workbook, run_date)
"""

ELASTIC_TABLE_SQL = f"""
WITH c AS ({_HM}),
h AS (SELECT {REV}, col, {_trim('text')} AS name FROM c WHERE row = 4),
w AS (SELECT {REV}, max(col) AS lc FROM h WHERE col BETWEEN 21 AND 40 AND (name IS NULL OR name <> '') GROUP BY {REV}),
r AS (SELECT DISTINCT c.site, c.workbook, c.workbook_mtime, c.sheet, coalesce(w.lc, 20) AS last_col FROM c
      LEFT JOIN w USING (site, workbook, workbook_mtime, sheet)),
cols AS (SELECT r.*, unnest(range(1, last_col + 1)) AS col FROM r),
n0 AS (SELECT cols.site, cols.workbook, cols.workbook_mtime, cols.sheet, cols.col,
         CASE WHEN h.name IS NULL OR h.name = '' THEN 'UNNAMED_' || CAST(cols.col AS VARCHAR) ELSE upper(h.name) END
           AS name
       FROM cols LEFT JOIN h USING (site, workbook, workbook_mtime, sheet, col)),
n AS (SELECT *, row_number() OVER (PARTITION BY site, workbook, workbook_mtime, sheet, name ORDER BY col) AS k FROM n0),
body AS (SELECT DISTINCT c.site, c.workbook, c.workbook_mtime, c.sheet, c.row FROM c
         JOIN r USING (site, workbook, workbook_mtime, sheet) WHERE c.row > 4 AND c.col <= r.last_col),
g0 AS (SELECT *, CASE WHEN row - lag(row) OVER (PARTITION BY site, workbook, workbook_mtime, sheet ORDER BY row) - 1
                          > 50 THEN 1 ELSE 0 END AS big FROM body),
g AS (SELECT *, sum(big) OVER (PARTITION BY site, workbook, workbook_mtime, sheet ORDER BY row) AS cut FROM g0),
lr AS (SELECT site, workbook, workbook_mtime, sheet, max(row) AS last_row FROM g WHERE cut = 0 GROUP BY ALL)
SELECT n.workbook, n.workbook_mtime, n.sheet, n.col,
  CASE WHEN k > 1 THEN name || '_' || CAST(k AS VARCHAR) ELSE name END AS name, lr.last_row
FROM n LEFT JOIN lr USING (site, workbook, workbook_mtime, sheet)
"""


STOCK_CONSUMPTION_BALANCE_SQL = f"""
WITH c AS (SELECT * EXCLUDE (latest) FROM (
             SELECT *, max(workbook_mtime) OVER (PARTITION BY site, workbook, sheet) AS latest
             FROM sheet_cells WHERE contains(workbook, 'BULK STOCK')) WHERE workbook_mtime = latest),
h AS (SELECT * FROM ({_HEADERS}) WHERE header_row IS NOT NULL),
sec AS (SELECT * FROM ({_SECTION}) WHERE stock_num IS NOT NULL),
a AS ({_ALIASES}),
keys AS (SELECT DISTINCT report_key, db_code FROM a WHERE report_key IS NOT NULL),
codes AS ({_ACTIVE_CODES}),
lab AS (SELECT a.label, codes.material_code FROM a JOIN codes ON a.report_key = codes.report_key AND a.db_code IS NOT DISTINCT FROM codes.db_code
        WHERE codes.material_code IS NOT NULL),
t AS ({_TIMES}),
bulk AS (SELECT sec.site, lab.material_code, t.report_time AS date_time, sum(sec.stock_num) AS stock_mt
         FROM sec JOIN lab USING (label) JOIN t USING (site, workbook, workbook_mtime, sheet)
         GROUP BY sec.site, lab.material_code, t.report_time),
d AS (SELECT site, material_code, CAST(date_time AS DATE) AS date, arg_max(stock_mt, date_time) AS stock
      FROM bulk GROUP BY ALL),
p AS (SELECT *, lag(date) OVER w AS prev_date, lag(stock) OVER w AS prev FROM d
      WINDOW w AS (PARTITION BY site, material_code ORDER BY date)),
cons AS ({DAILY_BURDEN_CONSUMPTION_SQL})
SELECT p.site, p.material_code, p.date, p.stock - p.prev AS stock_change, coalesce(cons.tonnes, 0) AS consumed,
  p.stock - p.prev + coalesce(cons.tonnes, 0) AS gap
FROM p LEFT JOIN cons ON cons.site = p.site AND cons.day = p.date AND cons.column_name = p.material_code || '_mt'
WHERE p.prev_date = p.date - 1
"""

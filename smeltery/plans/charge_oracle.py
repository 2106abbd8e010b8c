"""Reference SQL (DuckDB dialect) stating what the charge jobs return.

Used by the tests to check the Spark jobs over the raw tables registered as
views under their own names.
"""

from smeltery.operators.burden import BURDEN_COLUMNS, COLUMN_OVERRIDES

_TRIM = r"regexp_replace({x}, '^[\s\x{{00A0}}]+|[\s\x{{00A0}}]+$', '', 'g')"

LATEST_CHARGES_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY site, charge_time ORDER BY row_id DESC) AS rn
  FROM charge_rows WHERE charge_time IS NOT NULL) WHERE rn = 1
"""

SNAPSHOT_CODES_SQL = f"""
SELECT snapshot_id, site, valid_from,
       list_transform(hopper_codes, lambda x: nullif(lower({_TRIM.format(x='x')}), '')) AS codes
FROM hopper_history
"""

CHARGE_SNAPSHOT_ASOF_SQL = f"""
WITH s AS ({SNAPSHOT_CODES_SQL})
SELECT c.row_id, c.site, c.charge_time,
  (SELECT s.snapshot_id FROM s WHERE s.site = c.site AND s.valid_from <= c.charge_time
   ORDER BY s.valid_from DESC, s.snapshot_id DESC LIMIT 1) AS snapshot_id
FROM charge_rows c
"""

_mapped = "CASE " + " ".join(f"WHEN codes[{{i}}] = '{k}' THEN '{v}'" for k, v in COLUMN_OVERRIDES.items()) \
    + " ELSE codes[{i}] || '_mt' END"


def _column_sum(name: str) -> str:
    terms = [f"CASE WHEN ({_mapped.format(i=i)}) = '{name}' THEN coalesce(hopper_{i}_act, 0) / 1000.0 ELSE 0 END"
             for i in range(1, 20)]
    return "(" + " + ".join(terms) + f") AS {name}"


BURDEN_ROWS_SQL = f"""
WITH c AS ({LATEST_CHARGES_SQL}), s AS ({SNAPSHOT_CODES_SQL}),
j AS (
  SELECT c.*, (SELECT s.codes FROM s WHERE s.site = c.site AND s.valid_from <= c.charge_time
               ORDER BY s.valid_from DESC, s.snapshot_id DESC LIMIT 1) AS codes
  FROM c)
SELECT site, charge_time, charge_no, source_row, {", ".join(_column_sum(n) for n in BURDEN_COLUMNS)}
FROM j
"""

CHARGE_BURDEN_LOAD_SQL = f"""
SELECT site, charge_time - INTERVAL '330 minutes' AS date_time, charge_no, source_row AS source_row_number,
  {", ".join(f"CASE WHEN {n} > 0 THEN {n} END AS {n}" for n in BURDEN_COLUMNS)}
FROM ({BURDEN_ROWS_SQL})
"""

DAILY_BURDEN_CONSUMPTION_SQL = f"""
WITH b AS ({BURDEN_ROWS_SQL})
SELECT site, CAST(charge_time AS DATE) AS day, column_name, sum(tonnes) AS tonnes, count(*) AS charges
FROM (UNPIVOT b ON {", ".join(BURDEN_COLUMNS)} INTO NAME column_name VALUE tonnes)
GROUP BY ALL
"""

KEEP_LAST_PER_KEY_SQL = f"""
SELECT row_id, site, charge_time, charge_no, report_file, source_row FROM ({LATEST_CHARGES_SQL})
"""

DUPLICATE_CHARGE_LINES_SQL = """
SELECT site, charge_time, count(*) AS lines, count(DISTINCT report_file) AS files,
  count(DISTINCT (hopper_1_act, hopper_2_act, hopper_3_act, hopper_4_act, hopper_5_act, hopper_6_act,
    hopper_7_act, hopper_8_act, hopper_9_act, hopper_10_act, hopper_11_act, hopper_12_act, hopper_13_act,
    hopper_14_act, hopper_15_act, hopper_16_act, hopper_17_act, hopper_18_act, hopper_19_act)) = 1
    AS same_weights
FROM charge_rows WHERE charge_time IS NOT NULL GROUP BY site, charge_time HAVING count(*) > 1
"""

ACTIVE_MATERIALS_SQL = """
SELECT material_code, material_name, category FROM materials
WHERE material_code IS NOT NULL AND coalesce(is_active, true)
"""

UNKNOWN_CODES_SQL = f"""
SELECT DISTINCT code FROM (SELECT unnest(codes) AS code FROM ({SNAPSHOT_CODES_SQL}))
WHERE code IS NOT NULL AND code NOT IN (
  SELECT lower({_TRIM.format(x='material_code')}) FROM materials WHERE material_code IS NOT NULL)
"""

_WEIGHTS = "list_value(" + ", ".join(f"hopper_{i}_act" for i in range(1, 20)) + ")"

_JOINED_SQL = f"""
WITH c AS ({LATEST_CHARGES_SQL}), s AS ({SNAPSHOT_CODES_SQL})
SELECT c.site, c.charge_time, {_WEIGHTS} AS weights,
  (SELECT s.codes FROM s WHERE s.site = c.site AND s.valid_from <= c.charge_time
   ORDER BY s.valid_from DESC, s.snapshot_id DESC LIMIT 1) AS codes
FROM c
"""

_PER_CODE_SQL = f"""
SELECT site, charge_time, code, sum(t) AS tonnes
FROM (SELECT site, charge_time, codes[i] AS code, coalesce(weights[i], 0) / 1000.0 AS t
      FROM ({_JOINED_SQL}), range(1, 20) r(i))
WHERE code IS NOT NULL
GROUP BY site, charge_time, code HAVING bool_or(t <> 0)
"""

CHARGE_MATERIAL_TONNAGE_SQL = _PER_CODE_SQL

_COLUMN_OF = "CASE " + " ".join(f"WHEN code = '{k}' THEN '{v}'" for k, v in COLUMN_OVERRIDES.items()) \
    + " ELSE code || '_mt' END"

UNMAPPED_CHARGE_MATERIALS_SQL = f"""
SELECT site, code, count(*) AS charges, sum(tonnes) AS tonnes
FROM ({_PER_CODE_SQL})
WHERE ({_COLUMN_OF}) NOT IN ({", ".join(f"'{n}'" for n in BURDEN_COLUMNS)})
GROUP BY site, code
"""

HOPPER_SNAPSHOT_INTERVALS_SQL = f"""
SELECT snapshot_id, site, valid_from,
  lead(valid_from) OVER (PARTITION BY site ORDER BY valid_from, snapshot_id) AS valid_to, codes
FROM ({SNAPSHOT_CODES_SQL})
"""

SNAPSHOTS_FOR_DAY_SQL = """
WITH d AS (SELECT DISTINCT site, CAST(charge_time AS DATE) AS day FROM charge_rows WHERE charge_time IS NOT NULL)
SELECT d.site, d.day, h.snapshot_id, h.valid_from FROM d JOIN hopper_history h
  ON h.site = d.site AND h.valid_from >= d.day AND h.valid_from < d.day + INTERVAL 1 DAY
UNION ALL
SELECT d.site, d.day, (SELECT h.snapshot_id FROM hopper_history h WHERE h.site = d.site AND h.valid_from < d.day
                       ORDER BY h.valid_from DESC, h.snapshot_id DESC LIMIT 1) AS snapshot_id,
  (SELECT h.valid_from FROM hopper_history h WHERE h.site = d.site AND h.valid_from < d.day
   ORDER BY h.valid_from DESC, h.snapshot_id DESC LIMIT 1) AS valid_from
FROM d WHERE EXISTS (SELECT 1 FROM hopper_history h WHERE h.site = d.site AND h.valid_from < d.day)
"""

_MASTER = f"""
SELECT lower({_TRIM.format(x='material_code')}) AS k, coalesce(is_active, true) AS active,
  {_TRIM.format(x='material_name')} AS name
FROM materials WHERE material_code IS NOT NULL
"""

MATERIAL_NAME_LOOKUP_SQL = f"""
WITH codes AS (SELECT snapshot_id, i AS hopper, codes[i] AS code FROM ({SNAPSHOT_CODES_SQL}), range(1, 20) r(i))
SELECT snapshot_id, hopper, code,
  coalesce((SELECT min(name) FROM ({_MASTER}) m WHERE m.k = code AND m.active), code) AS material_name
FROM codes WHERE code IS NOT NULL
"""

KNOWN_MATERIAL_FILTER_SQL = f"""
WITH used AS (SELECT site, codes[i] AS code, snapshot_id FROM ({SNAPSHOT_CODES_SQL}), range(1, 20) r(i))
SELECT site, code,
  CASE WHEN EXISTS (SELECT 1 FROM ({_MASTER}) m WHERE m.k = code AND m.active) THEN 'active'
       WHEN EXISTS (SELECT 1 FROM ({_MASTER}) m WHERE m.k = code) THEN 'inactive' ELSE 'unknown' END AS status,
  count(DISTINCT snapshot_id) AS snapshots
FROM used WHERE code IS NOT NULL GROUP BY site, code
"""

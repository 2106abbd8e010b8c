"""Reference SQL (DuckDB dialect) for the storage listing jobs."""

from smeltery.plans.listings import LOAD_SOURCES, LOOKBACK_DAYS, DEFAULT_LOOKBACK
from smeltery.sources.listings import SOURCES

# The HTML entities that file names are known to hold.
HTML_ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&#x27;", "'"), ("&amp;", "&")]


def _unescape(x: str) -> str:
    for _ in range(3):
        for ent, ch in HTML_ENTITIES:
            x = f"replace({x}, '{ent}', '{ch.replace(chr(39), chr(39) * 2)}')"
    return x


def _key(x: str) -> str:
    return rf"trim(regexp_replace(replace(lower({_unescape(x)}), '&', ' and '), '\s+', ' ', 'g'))"


def _run(k: str) -> str:
    return f"' ' || array_to_string(regexp_extract_all({k}, '[a-z0-9]+'), ' ') || ' '"


FILE_CATALOG_SQL = r"""
SELECT listing_id, site, seen_at, path, name, size, mtime FROM file_listings
WHERE NOT isdir AND regexp_matches(name, '(?i)\.(xls|xlsx|xlsm|xlsb)$') AND NOT starts_with(name, '~$')
"""

_SOURCES = " UNION ALL ".join(f"SELECT '{s}' AS source, '{i.replace(chr(39), chr(39) * 2)}' AS identifier"
                              for s, i in SOURCES.items())

_MATCHES = f"""
WITH cat AS ({FILE_CATALOG_SQL}),
src AS (SELECT source, {_key('identifier')} AS ik FROM ({_SOURCES})),
c AS (SELECT *, {_key('name')} AS nk FROM cat)
SELECT c.*, src.source FROM c JOIN src ON contains(c.nk, src.ik) OR contains({_run('c.nk')}, {_run('src.ik')})
"""

MATCH_FILE_NAMES_SQL = f"SELECT listing_id, source FROM ({_MATCHES})"

_FY = "CASE WHEN month(d) >= 4 THEN year(d) ELSE year(d) - 1 END"


def _yy(y: str) -> str:
    return f"lpad(CAST(({y}) % 100 AS VARCHAR), 2, '0')"


_NAMES = (f"{_yy(_FY)} || '-' || {_yy(_FY + ' + 1')} AS fy_short, "
          f"CAST({_FY} AS VARCHAR) || '-' || {_yy(_FY + ' + 1')} AS fy_long, "
          "CAST(day(d) AS VARCHAR) || '_' || CAST(month(d) AS VARCHAR) || '_' || CAST(year(d) AS VARCHAR) AS day_name, "
          "strftime(d, '%b') || '''' || strftime(d, '%y') AS month_name")

FISCAL_PERIOD_NAMES_SQL = f"""
SELECT d AS date, {_NAMES} FROM (
  SELECT CAST(unnest(range(DATE '2025-04-01', DATE '2026-07-01', INTERVAL 1 DAY)) AS DATE) AS d
  UNION SELECT CAST(seen_at AS DATE) FROM file_listings)
"""

_RESOLVED = f"""
SELECT site, seen_at, source, path, mtime, size, expected FROM (
  SELECT *, row_number() OVER (PARTITION BY site, seen_at, source ORDER BY expected DESC, mtime DESC, path DESC) AS rn
  FROM (SELECT m.*, contains(name, CASE source WHEN 'stock' THEN month_name WHEN 'charge' THEN day_name
                                   ELSE fy_short END) AS expected
        FROM (SELECT *, {_NAMES} FROM (SELECT *, CAST(seen_at AS DATE) AS d FROM ({_MATCHES}))) m))
WHERE rn = 1
"""

LATEST_MATCHING_FILE_SQL = _RESOLVED

_STABLE = f"""
WITH r AS (SELECT *, date_trunc('minute', seen_at) AS cycle FROM ({_RESOLVED})),
l AS (SELECT site, cycle, seen_at, row_number() OVER (PARTITION BY site, cycle ORDER BY seen_at) AS nth
      FROM (SELECT DISTINCT site, cycle, seen_at FROM r)),
f AS (SELECT r.* FROM r JOIN l USING (site, cycle, seen_at) WHERE nth = 1),
s AS (SELECT r.* FROM r JOIN l USING (site, cycle, seen_at) WHERE nth = 2)
SELECT f.site, f.cycle, f.source, f.path, f.mtime, f.size,
  coalesce(s.source IS NOT NULL AND f.path IS NOT DISTINCT FROM s.path AND f.mtime IS NOT DISTINCT FROM s.mtime
           AND f.size IS NOT DISTINCT FROM s.size, false) AS stable
FROM f LEFT JOIN s ON f.site = s.site AND f.cycle = s.cycle AND f.source = s.source
"""

STABLE_REVISIONS_SQL = _STABLE

# The ledger as a recursive walk over each source's cycles, one step at a time.
_CHANGED = f"""
WITH RECURSIVE st AS (SELECT *, row_number() OVER (PARTITION BY site, source ORDER BY cycle) AS i FROM ({_STABLE})),
walk AS (
  SELECT site, source, i, cycle, path, mtime, size, stable, NULL::BOOLEAN AS changed,
         path AS lp, mtime AS lm, size AS ls FROM st WHERE i = 1
  UNION ALL
  SELECT n.site, n.source, n.i, n.cycle, n.path, n.mtime, n.size, n.stable,
    NOT (n.path IS NOT DISTINCT FROM w.lp AND n.mtime IS NOT DISTINCT FROM w.lm AND n.size IS NOT DISTINCT FROM w.ls),
    CASE WHEN n.stable THEN n.path ELSE w.lp END, CASE WHEN n.stable THEN n.mtime ELSE w.lm END,
    CASE WHEN n.stable THEN n.size ELSE w.ls END
  FROM walk w JOIN st n ON n.site = w.site AND n.source = w.source AND n.i = w.i + 1)
SELECT site, source, cycle, path, mtime, size, stable AS accepted FROM walk WHERE changed
"""

CHANGED_REVISIONS_SQL = _CHANGED

_DEPS = " UNION ALL ".join(f"SELECT '{l}' AS load, '{s}' AS source" for l, ss in LOAD_SOURCES.items() for s in ss)

_AFFECTED = f"""
WITH ch AS ({_CHANGED}), st AS ({_STABLE}), deps AS ({_DEPS}),
hit AS (SELECT DISTINCT ch.site, ch.cycle, deps.load FROM ch JOIN deps USING (source) WHERE ch.accepted)
SELECT hit.site, hit.cycle, hit.load, bool_and(coalesce(st.stable, false)) AS ready
FROM hit JOIN deps USING (load)
LEFT JOIN st ON st.site = hit.site AND st.cycle = hit.cycle AND st.source = deps.source
GROUP BY hit.site, hit.cycle, hit.load
"""

AFFECTED_LOADS_SQL = _AFFECTED

_BACK = "CASE load " + " ".join(f"WHEN '{l}' THEN {n}" for l, n in LOOKBACK_DAYS.items()) + f" ELSE {DEFAULT_LOOKBACK} END"

LOOKBACK_REPROCESS_SQL = f"""
SELECT site, cycle, load, CAST(CAST(cycle AS DATE) - k * INTERVAL 1 DAY AS DATE) AS run_date
FROM ({_AFFECTED}), range(0, 3) r(k) WHERE ready AND k <= {_BACK}
"""

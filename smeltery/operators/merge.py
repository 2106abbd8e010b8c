"""Sink rules and keyed merges as pure DataFrame functions.

Each merge takes the current table and a batch of changes and returns the new
table, so it can be checked on its own and then written by
:mod:`smeltery.operators.sinks`. Keys are compared with ``=``: a key with a
NULL part never matches.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from smeltery.functions.calendar import plant_to_utc
from smeltery.operators.dedup import keep_last


def null_non_positive(df: DataFrame, columns: list[str]) -> DataFrame:
    """Measures that are zero or negative become NULL (identifiers untouched)."""
    return df.select(*[F.when(F.col(c) > 0, F.col(c)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def null_negative(df: DataFrame, columns: list[str]) -> DataFrame:
    """Negative measures become NULL; zero is a reading and stays."""
    return df.select(*[F.when(F.col(c) >= 0, F.col(c)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def prepare_payload(df: DataFrame, keys: list[str], payload: list[str], measures: list[str],
                    plant_time: str | None = None, utc_name: str = "date_time") -> DataFrame:
    """The sink's row rules, in order: plant time to UTC, rows with a NULL key
    part dropped, rows whose whole payload is NULL dropped, then non-positive
    measures nulled (so an all-zero row stays, with NULL measures)."""
    out = df
    key_cols = list(keys)
    if plant_time is not None:
        out = out.withColumn(utc_name, plant_to_utc(plant_time)).drop(plant_time)
        key_cols = [utc_name if k == plant_time else k for k in keys]
    out = out.dropna(how="any", subset=key_cols).dropna(how="all", subset=payload)
    return null_non_positive(out, measures)


def require_columns(df: DataFrame, columns: list[str]) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing key columns: {missing}")


def conform_to_target(df: DataFrame, target: T.StructType | None, now: datetime | None = None,
                      carry: list[str] | None = None, stamp: str = "updated_at") -> DataFrame:
    """Shape rows to the target's columns, in the target's order.

    Input columns the target lacks are dropped, target columns the input
    lacks are NULL, and ``stamp`` (when the target has it) is set to ``now``
    on every row. ``carry`` columns are kept in front to identify rows. A
    missing target (``None``) is an error.
    """
    if target is None:
        raise ValueError("target table does not exist")
    now = now or datetime.now(timezone.utc)
    cols = [F.col(c) for c in (carry or [])]
    for field in target.fields:
        if field.name == stamp:
            cols.append(F.lit(now).cast(field.dataType).alias(stamp))
        elif field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def upsert_update_insert(target: DataFrame, changes: DataFrame, keys: list[str],
                         order: list | None = None) -> DataFrame:
    """Merge ``changes`` into ``target`` by ``keys``.

    The last change per key (by ``order``, descending) wins whole. Matched
    rows take every supplied column, NULL included; target columns the
    changes do not supply are kept; unmatched changes are inserted. Applying
    the same changes twice gives the same table.
    """
    if order:
        changes = keep_last(changes, keys, order)
        changes = changes.drop(*[c for c in order if isinstance(c, str) and c not in target.columns])
    supplied = [c for c in changes.columns if c not in keys]
    c = changes.select(*keys, *[F.col(x).alias(f"__c_{x}") for x in supplied], F.lit(True).alias("__hit"))
    joined = target.join(c, keys, "full")
    cols = []
    for name in target.columns:
        if name in keys:
            cols.append(F.col(name))
        elif name in supplied:
            cols.append(F.when(F.col("__hit"), F.col(f"__c_{name}")).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    extra = [F.col(f"__c_{x}").alias(x) for x in supplied if x not in target.columns]
    return joined.select(*cols, *extra)


def upsert_delete_insert(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Delete every target row whose key occurs in ``changes``, then append all
    changes as given (no de-duplication; unsupplied columns become NULL)."""
    kept = target.join(changes.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(changes.select(*[c for c in changes.columns if c in target.columns]),
                            allowMissingColumns=True).select(*target.columns)


def repeated_keys(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Keys that occur more than once, with their count ``n``."""
    return changes.groupBy(*keys).count().withColumnRenamed("count", "n").filter(F.col("n") > 1)


def upsert_on_conflict(target: DataFrame, changes: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert against a unique key. Changes that repeat a key are an error
    rather than a choice; a key-only batch inserts the absent keys and leaves
    existing rows unchanged."""
    if repeated_keys(changes, keys).limit(1).count() > 0:
        raise ValueError("changes repeat a key; on-conflict upsert cannot choose")
    if all(c in keys for c in changes.columns):
        absent = changes.join(target.select(*keys), keys, "left_anti")
        return target.unionByName(absent, allowMissingColumns=True)
    return upsert_update_insert(target, changes, keys)


def delete_keys(target: DataFrame, keys_df: DataFrame, keys: list[str]) -> DataFrame:
    """Target rows whose key is not among the distinct non-NULL ``keys_df``."""
    k = keys_df.select(*keys).dropna(how="any").distinct()
    return target.join(k, keys, "left_anti")


def apply_changes(target: DataFrame, changes: DataFrame, keys: list[str], order: list | None = None,
                  action: str = "action") -> DataFrame:
    """Apply a change log to ``target``: deletes first, then updates and inserts.

    Only the last change of a key by ``order`` counts, so a log may span
    several revisions. ``action`` is ``insert``, ``update`` or ``delete``."""
    last = keep_last(changes, keys, order) if order else changes
    kept = delete_keys(target, last.filter(F.col(action) == "delete"), keys)
    return upsert_update_insert(kept, last.filter(F.col(action) != "delete").select(*target.columns), keys)


def change_log(versions: DataFrame, keys: list[str], as_of: str, present: str, value: str) -> DataFrame:
    """Inserts, updates and deletes between successive versions of keyed rows.

    ``versions`` holds, per key and time ``as_of``, whether the row is then
    ``present`` and its ``value``; a NULL value equals only NULL, and numbers
    are compared to 6 places. Adds ``action``, ``old`` and ``new``."""
    w = Window.partitionBy(*keys).orderBy(as_of)
    had, old = F.coalesce(F.lag(present).over(w), F.lit(False)), F.lag(value).over(w)
    v = versions.withColumn("__had", had).withColumn("__old", old)
    has, had = F.col(present), F.col("__had")
    action = (F.when(has & ~had, F.lit("insert")).when(had & ~has, F.lit("delete"))
              .when(has & had & ~F.round(value, 6).eqNullSafe(F.round("__old", 6)), F.lit("update")))
    return (v.select(*keys, as_of, action.alias("action"), F.when(had, F.col("__old")).alias("old"),
                     F.when(has, F.col(value)).alias("new")).filter(F.col("action").isNotNull()))


def metric_points(df: DataFrame, measurement: str, plant_time: str, tags: list[str],
                  fields: dict[str, str], carry: list[str] | None = None) -> DataFrame:
    """Wide rows as time-series points: UTC time, string tags and the non-NULL
    numeric fields. Rows without a time or without any field are skipped."""
    field_map = F.map_filter(
        F.create_map(*[x for name, c in fields.items() for x in (F.lit(name), F.col(c).cast("double"))]),
        lambda k, v: v.isNotNull())
    tag_map = F.create_map(*[x for t in tags for x in (F.lit(t), F.col(t).cast("string"))])
    return (df.filter(F.col(plant_time).isNotNull())
            .select(*(carry or []), F.lit(measurement).alias("measurement"),
                    plant_to_utc(plant_time).alias("time"), tag_map.alias("tags"), field_map.alias("fields"))
            .filter(F.size("fields") > 0))


def point_field_counts(records: DataFrame) -> DataFrame:
    """Values written and skipped per measurement and field of records with
    ``time`` and a map of ``fields`` (NULL values and untimed records are skipped)."""
    ok = F.col("time").isNotNull() & F.col("value").isNotNull()
    return (records.select("measurement", "time", F.explode("fields").alias("field", "value"))
            .groupBy("measurement", "field").agg(F.count_if(ok).alias("written"), F.count_if(~ok).alias("skipped")))


def line_protocol(points: DataFrame) -> Column:
    """One line-protocol text per point: measurement,tags fields time_ns."""
    def esc(c):
        return F.regexp_replace(c, r"([ ,=])", r"\\$1")
    tags = F.array_join(F.transform(F.map_entries("tags"),
                                    lambda e: F.concat(esc(e["key"]), F.lit("="), esc(e["value"]))), ",")
    fields = F.array_join(F.transform(F.map_entries("fields"),
                                      lambda e: F.concat(esc(e["key"]), F.lit("="), e["value"].cast("string"))),
                          ",")
    ns = F.unix_micros(F.col("time")) * 1000
    return F.concat_ws(" ", F.concat_ws(",", esc(F.col("measurement")), tags), fields, ns.cast("string"))


def merge_latest(current: DataFrame, changes: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keyed merge where the row that is latest by ``order`` wins, whichever
    side it comes from, so replays and late arrivals never regress a key."""
    return keep_last(current.unionByName(changes.select(*current.columns)), keys, order)


def replace_groups(current: DataFrame, fresh: DataFrame, group_keys: list[str]) -> DataFrame:
    """Replace every row of the groups present in ``fresh`` by ``fresh``'s
    rows (a group that recomputes to nothing is listed in ``fresh`` with
    NULL payload by the caller or simply removed)."""
    kept = current.join(fresh.select(*group_keys).distinct(), group_keys, "left_anti")
    return kept.unionByName(fresh.select(*current.columns))

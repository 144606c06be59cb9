"""Data-quality rules of the star tables, as table-wide counting jobs.

Parquet stores whatever it is given, so the table rules (required columns,
value domains, unique keys, references between tables) are checked here. Each
result row is (table_name, rule, violations), zeros included.

All four kinds of check come from one summary per table: a grouping-sets
aggregate that, in a single scan, counts every row-level rule over the whole
table and counts rows per value of each key column. Uniqueness and foreign keys
then only look at the per-key counts, which are partially aggregated before the
shuffle, so a key holding a third of all rows costs one row per task. The
per-row checks (``enforce_view_constraints``, ``check_rows``) flag each row with
the rules it breaks, for quarantines and bulk loads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from watchstar.functions.text import sorted_names
from watchstar.operators.joins import SPREAD, HotKeys, dimension_join, with_spread
from watchstar.operators.spread import combined
from watchstar.sources.storage import fixed
from watchstar.sources.star import STAR_TABLES, Star

# Required columns per table (the rating and submission_id are optional).
NOT_NULL_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_user": ("user_id", "name", "age", "country", "plan", "signup_date"),
    "dim_title": ("title_id", "title", "kind", "genre", "release_year", "duration_min", "age_rating"),
    "dim_device": ("device_id", "device_type", "os"),
    "dim_date": ("date_id", "date", "day_name", "month", "year", "quarter", "is_weekend"),
    "fact_view": ("view_id", "user_id", "title_id", "device_id", "date_id", "minutes_watched", "completed"),
}

# Allowed values of the enumerated columns.
PLANS = ("free", "basico", "premium")
KINDS = ("filme", "serie")
AGE_RATINGS = ("L", "10", "12", "14", "16", "18")


def _in(column: str, values: tuple) -> str:
    listed = ", ".join(f"'{v}'" if isinstance(v, str) else str(v) for v in values)
    return f"{column} IN ({listed})"


# Per table, rule name -> the predicate a row must not make false (NULL passes).
DOMAIN_RULES: dict[str, dict[str, str]] = {
    "dim_user": {"age_non_negative": "age >= 0", "plan_domain": _in("plan", PLANS)},
    "dim_title": {
        "kind_domain": _in("kind", KINDS),
        "duration_positive": "duration_min > 0",
        "age_rating_domain": _in("age_rating", AGE_RATINGS),
    },
    "dim_date": {"is_weekend_domain": _in("is_weekend", (0, 1))},
    "fact_view": {
        "minutes_non_negative": "minutes_watched >= 0",
        "completed_domain": _in("completed", (0, 1)),
        "rating_range": "rating BETWEEN 1 AND 5",
    },
}


def domain_rules() -> dict[str, dict[str, Column]]:
    """Per table, rule name -> the predicate as a column."""
    return {t: {r: F.expr(sql) for r, sql in rules.items()} for t, rules in DOMAIN_RULES.items()}


# Columns whose non-NULL values must not repeat.
UNIQUE_KEYS: dict[str, tuple[str, ...]] = {
    "dim_user": ("user_id",),
    "dim_title": ("title_id",),
    "dim_device": ("device_id",),
    "dim_date": ("date_id", "date"),
    "fact_view": ("view_id",),
}

# Fact column -> parent table whose key column has the same name.
FOREIGN_KEYS: dict[str, str] = {
    "user_id": "dim_user",
    "title_id": "dim_title",
    "device_id": "dim_device",
    "date_id": "dim_date",
}


def _key_columns(table: str) -> tuple[str, ...]:
    keys = list(UNIQUE_KEYS[table])
    if table == "fact_view":
        keys += [k for k in FOREIGN_KEYS if k not in keys]
    return tuple(keys)


def _rule_flags(table: str) -> dict[str, str]:
    """Rule name -> SQL that is true on a row breaking the rule."""
    flags = {f"not_null:{col}": f"{col} IS NULL" for col in NOT_NULL_COLUMNS[table]}
    flags.update({rule: f"NOT ({pred})" for rule, pred in DOMAIN_RULES.get(table, {}).items()})
    return flags


def _long_sql(df: DataFrame, column: str) -> str:
    """Key values as BIGINT, so every key of a table fits one column (dates as day numbers)."""
    if df.schema[column].dataType.typeName() == "date":
        return f"CAST(unix_date({column}) AS BIGINT)"
    return f"CAST({column} AS BIGINT)"


def parent_keys(star: Star) -> DataFrame:
    """key_name, key_value, has_parent for every non-NULL dimension key a view may name."""
    parts = [
        getattr(star, parent)
        .where(F.col(key).isNotNull())
        .select(F.lit(key).alias("key_name"), F.col(key).cast("bigint").alias("key_value"))
        for key, parent in FOREIGN_KEYS.items()
    ]
    return reduce(DataFrame.unionByName, parts).distinct().withColumn("has_parent", F.lit(True))


def table_summary(df: DataFrame, table: str, parents: DataFrame | None = None) -> DataFrame:
    """One row with the violation count of every rule of ``table``, from one read of it.

    Level 1 is a grouping-sets aggregate: rows per value of each key column, and
    the row-rule counts over the whole table. Level 2 collapses the per-value rows
    of each unique key into one surplus count and keeps per-value rows only for
    foreign keys, which are then looked up in ``parents``. Both levels combine on
    the map side, so a key holding a third of all rows never makes a hot
    partition, and the summary is one chain of stages over a single scan.
    """
    keys = _key_columns(table)
    flags = _rule_flags(table)
    fks = [k for k in keys if k in FOREIGN_KEYS] if parents is not None else []
    everything = (1 << len(keys)) - 1

    def mask(key: str) -> int:
        return sum(1 << (len(keys) - 1 - i) for i, k in enumerate(keys) if k != key)

    prepared = df.selectExpr(
        *[f"{_long_sql(df, k)} AS {k}" for k in keys],
        *[f"{sql} AS `{name}`" for name, sql in flags.items()],
    )
    counts = prepared.groupingSets([[k] for k in keys] + [[]], *keys).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("rows"),
        *[F.expr(f"count_if(`{name}`)").alias(name) for name in flags],
    )
    key_name = "CASE " + " ".join(f"WHEN gid = {mask(k)} THEN '{k}'" for k in keys) + " END AS key_name"
    key_present = (
        "CASE " + " ".join(f"WHEN gid = {mask(k)} THEN {k} IS NOT NULL" for k in keys) + " ELSE false END AS key_present"
    )
    if fks:
        key_value = "CASE " + " ".join(f"WHEN gid = {mask(k)} THEN {k}" for k in fks) + " END AS key_value"
    else:
        key_value = "CAST(NULL AS BIGINT) AS key_value"
    level2 = (
        counts.selectExpr("gid", "rows", *[f"`{n}`" for n in flags], key_name, key_value, key_present)
        .groupBy("key_name", "key_value")
        .agg(
            F.expr("sum(rows)").alias("rows"),
            F.expr("sum(CASE WHEN key_present THEN rows - 1 END)").alias("surplus"),
            *[F.expr(f"sum(CASE WHEN gid = {everything} THEN `{n}` END)").alias(n) for n in flags],
        )
    )
    if fks:
        level2 = level2.join(parents, ["key_name", "key_value"], "left")
    else:
        level2 = level2.withColumn("has_parent", F.lit(None).cast("boolean"))
    totals = [f"sum(CASE WHEN key_name IS NULL THEN `{r}` END) AS `{r}`" for r in flags]
    totals += [f"sum(CASE WHEN key_name = '{k}' THEN surplus END) AS `unique:{k}`" for k in UNIQUE_KEYS[table]]
    totals += [
        f"sum(CASE WHEN key_name = '{k}' AND key_value IS NOT NULL AND has_parent IS NULL THEN rows END) AS `fk:{k}`"
        for k in fks
    ]
    return level2.agg(*[F.expr(t) for t in totals])


def _rule_names(table: str, with_fk: bool) -> list[str]:
    names = list(_rule_flags(table)) + [f"unique:{k}" for k in UNIQUE_KEYS[table]]
    if with_fk:
        names += [f"fk:{k}" for k in FOREIGN_KEYS]
    return names


def _rows(table: str, rules: list[str], summary: DataFrame) -> DataFrame:
    """Unpivot one summary row into (table_name, rule, violations), zeros included."""
    pairs = ", ".join(f"'{r}', CAST(coalesce(`{r}`, 0) AS BIGINT)" for r in rules)
    return summary.selectExpr(f"'{table}' AS table_name", f"stack({len(rules)}, {pairs}) AS (rule, violations)")


def quality_report(star: Star) -> DataFrame:
    """All 49 rules in one table: not-null, domain, unique and foreign-key counts.

    Each table is summarised by one chain over a single read of it; the fact's
    foreign keys are looked up in the distinct key lists of the dimensions,
    which read the dimension key columns a second time.
    """
    parents = parent_keys(star)
    parts = []
    for table in STAR_TABLES:
        with_fk = table == "fact_view"
        summary = table_summary(getattr(star, table), table, parents if with_fk else None)
        parts.append(_rows(table, _rule_names(table, with_fk), summary))
    return reduce(DataFrame.unionByName, parts)


def _row_rule_counts(star: Star, prefix: bool) -> DataFrame:
    """Violations of the not-null rules (``prefix``) or the domain rules: one scan per table, one row per task."""
    parts = []
    for table in STAR_TABLES:
        flags = {rule: sql for rule, sql in _rule_flags(table).items() if rule.startswith("not_null:") == prefix}
        if flags:
            counts = [F.expr(f"count_if({sql})").alias(rule) for rule, sql in flags.items()]
            parts.append(_rows(table, list(flags), getattr(star, table).agg(*counts)))
    return reduce(DataFrame.unionByName, parts)


def check_not_null(star: Star) -> DataFrame:
    """NULL count of each of the 30 required columns."""
    return _row_rule_counts(star, prefix=True)


def check_domains(star: Star) -> DataFrame:
    """Rows breaking each of the nine value-domain rules; NULL passes."""
    return _row_rule_counts(star, prefix=False)


def check_unique(star: Star) -> DataFrame:
    """Surplus rows of each key that must be unique (a value stored three times adds 2)."""
    parts = []
    for table, keys in UNIQUE_KEYS.items():
        for key in keys:
            per_value = getattr(star, table).where(F.col(key).isNotNull()).groupBy(key).count()
            parts.append(_rows(table, [f"unique:{key}"], per_value.agg(F.sum(F.col("count") - 1).alias(f"unique:{key}"))))
    return reduce(DataFrame.unionByName, parts)


def check_foreign_keys(star: Star) -> DataFrame:
    """Fact rows whose non-NULL key has no parent row, per key. Keys are counted before they are looked up."""
    parts = []
    for key, parent in FOREIGN_KEYS.items():
        per_value = star.fact_view.where(F.col(key).isNotNull()).groupBy(key).count()
        orphans = per_value.join(getattr(star, parent).select(key), key, "left_anti")
        parts.append(_rows("fact_view", [f"fk:{key}"], orphans.agg(F.sum("count").alias(f"fk:{key}"))))
    return reduce(DataFrame.unionByName, parts)



CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'not_null:{c}' AS rule, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
    for t, cols in NOT_NULL_COLUMNS.items()
    for c in cols
)

CHECK_DOMAINS_SQL = """
SELECT 'dim_user' AS table_name, 'age_non_negative' AS rule, count(*) FILTER (WHERE NOT (age >= 0)) AS violations FROM dim_user
UNION ALL SELECT 'dim_user', 'plan_domain', count(*) FILTER (WHERE NOT (plan IN ('free', 'basico', 'premium'))) FROM dim_user
UNION ALL SELECT 'dim_title', 'kind_domain', count(*) FILTER (WHERE NOT (kind IN ('filme', 'serie'))) FROM dim_title
UNION ALL SELECT 'dim_title', 'duration_positive', count(*) FILTER (WHERE NOT (duration_min > 0)) FROM dim_title
UNION ALL SELECT 'dim_title', 'age_rating_domain', count(*) FILTER (WHERE NOT (age_rating IN ('L', '10', '12', '14', '16', '18'))) FROM dim_title
UNION ALL SELECT 'dim_date', 'is_weekend_domain', count(*) FILTER (WHERE NOT (is_weekend IN (0, 1))) FROM dim_date
UNION ALL SELECT 'fact_view', 'minutes_non_negative', count(*) FILTER (WHERE NOT (minutes_watched >= 0)) FROM fact_view
UNION ALL SELECT 'fact_view', 'completed_domain', count(*) FILTER (WHERE NOT (completed IN (0, 1))) FROM fact_view
UNION ALL SELECT 'fact_view', 'rating_range', count(*) FILTER (WHERE NOT (rating BETWEEN 1 AND 5)) FROM fact_view
"""

CHECK_UNIQUE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, 'unique:{k}' AS rule, count({k}) - count(DISTINCT {k}) AS violations FROM {t}"
    for t, keys in UNIQUE_KEYS.items()
    for k in keys
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"SELECT 'fact_view' AS table_name, 'fk:{k}' AS rule, count(*) AS violations FROM fact_view f "
    f"WHERE f.{k} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} d WHERE d.{k} = f.{k})"
    for k, p in FOREIGN_KEYS.items()
)

QUALITY_REPORT_SQL = "\nUNION ALL\n".join(
    [CHECK_NOT_NULL_SQL, CHECK_DOMAINS_SQL.strip(), CHECK_UNIQUE_SQL, CHECK_FOREIGN_KEYS_SQL]
)


# Rules a single view row can break, in the order they are reported.
VIEW_REQUIRED = ("view_id", "user_id", "title_id", "device_id", "date_id", "minutes_watched", "completed")


def view_rule_flags(rows: DataFrame) -> list[tuple[str, Column]]:
    """(rule, broken) for the row-level rules of a view: required columns and domains.

    A rating outside 1 to 5 breaks its rule only when it is not NULL.
    """
    c = F.col
    flags = [(f"not_null:{col}", c(col).isNull()) for col in VIEW_REQUIRED]
    flags += [
        ("minutes_non_negative", c("minutes_watched") < 0),
        ("completed_domain", ~c("completed").isin(0, 1)),
        ("rating_range", c("rating").isNotNull() & ~c("rating").between(1, 5)),
    ]
    return flags


def with_missing_parents(rows: DataFrame, star: Star, hot: HotKeys | None = None) -> DataFrame:
    """Add a boolean ``missing_<key>`` per foreign key: a non-NULL key without a parent row.

    Each parent contributes its distinct key list, so a repeated dimension key
    cannot multiply view rows. The lists are as large as the dimensions, not the
    fact; small lists are broadcast after a row count, and for large ones the
    hottest view keys are salted so no task gets a third of all rows.
    """
    hot = hot if hot is not None else HotKeys(rows, list(FOREIGN_KEYS))
    out = rows if SPREAD in rows.columns else with_spread(rows)
    for key, parent in FOREIGN_KEYS.items():
        present = getattr(star, parent).select(key).where(F.col(key).isNotNull()).distinct()
        present = present.withColumn(f"_has_{key}", F.lit(True))
        out = dimension_join(out, present, key, "left", hot, bound=getattr(star, parent)).withColumn(
            f"missing_{key}", F.col(key).isNotNull() & F.col(f"_has_{key}").isNull()
        ).drop(f"_has_{key}")
    return out if SPREAD in rows.columns else out.drop(SPREAD)


def with_repeated_keys(
    rows: DataFrame, keys: list[str], hot: HotKeys, stored: DataFrame | None = None
) -> DataFrame:
    """Add a boolean ``repeated_<key>`` per key: its non-NULL value is on more than one row
    of ``rows`` (or, given ``stored``, already in the stored table).

    Repeats are found by a grouped count, in which frequent values combine on the map side, and
    joined back by broadcast when few, else with hot values salted, so a group
    of copies holding a third of all rows never lands in one task.
    """
    out = rows
    for key in keys:
        named = rows.select(key).where(F.col(key).isNotNull())
        dup = combined(named, key, lambda some: some.groupBy(key).count()).where("count > 1").select(key)
        if stored is not None:
            # Only stored keys that the rows bring, so this is never larger than the rows.
            taken = stored.select(key).join(rows.select(key).distinct(), key, "left_semi")
            dup = dup.unionByName(taken).distinct()
        # Materialise the repeats once: the size check and the join both read them.
        dup = fixed(dup.withColumn(f"_dup_{key}", F.lit(True)))
        out = dimension_join(out, dup, key, "left", hot).withColumn(
            f"repeated_{key}", F.col(f"_dup_{key}").isNotNull()
        ).drop(f"_dup_{key}")
    return out


def enforce_view_constraints(star: Star, rows: DataFrame | None = None) -> DataFrame:
    """Every view row (copies included) with the sorted rules it breaks.

    Returns the input columns plus ``reasons`` and ``accepted``. A view_id on more
    than one row breaks ``unique:view_id`` on every copy. One pass over the key
    columns finds, if any lookup table is too large to broadcast, the hot values
    of the id and of each foreign key, which are then salted.
    """
    rows = star.fact_view if rows is None else rows
    hot = HotKeys(rows, ["view_id", *FOREIGN_KEYS])
    flagged = with_missing_parents(with_repeated_keys(rows, ["view_id"], hot), star, hot)
    flags = view_rule_flags(flagged)
    flags.append(("unique:view_id", F.col("repeated_view_id")))
    flags += [(f"fk:{key}", F.col(f"missing_{key}")) for key in FOREIGN_KEYS]
    return (
        flagged.withColumn("reasons", sorted_names(*flags))
        .withColumn("accepted", F.size("reasons") == 0)
        .drop("repeated_view_id", *[f"missing_{k}" for k in FOREIGN_KEYS])
    )


ENFORCE_VIEW_CONSTRAINTS_SQL = """
WITH c AS (SELECT view_id, count(*) AS n FROM fact_view WHERE view_id IS NOT NULL GROUP BY view_id),
r AS (
  SELECT f.view_id, list_sort(list_filter([
    CASE WHEN f.view_id IS NULL THEN 'not_null:view_id' END,
    CASE WHEN f.user_id IS NULL THEN 'not_null:user_id' END,
    CASE WHEN f.title_id IS NULL THEN 'not_null:title_id' END,
    CASE WHEN f.device_id IS NULL THEN 'not_null:device_id' END,
    CASE WHEN f.date_id IS NULL THEN 'not_null:date_id' END,
    CASE WHEN f.minutes_watched IS NULL THEN 'not_null:minutes_watched' END,
    CASE WHEN f.completed IS NULL THEN 'not_null:completed' END,
    CASE WHEN f.minutes_watched < 0 THEN 'minutes_non_negative' END,
    CASE WHEN f.completed NOT IN (0, 1) THEN 'completed_domain' END,
    CASE WHEN f.rating IS NOT NULL AND f.rating NOT BETWEEN 1 AND 5 THEN 'rating_range' END,
    CASE WHEN c.n > 1 THEN 'unique:view_id' END,
    CASE WHEN f.user_id IS NOT NULL AND f.user_id NOT IN (SELECT user_id FROM dim_user WHERE user_id IS NOT NULL) THEN 'fk:user_id' END,
    CASE WHEN f.title_id IS NOT NULL AND f.title_id NOT IN (SELECT title_id FROM dim_title WHERE title_id IS NOT NULL) THEN 'fk:title_id' END,
    CASE WHEN f.device_id IS NOT NULL AND f.device_id NOT IN (SELECT device_id FROM dim_device WHERE device_id IS NOT NULL) THEN 'fk:device_id' END,
    CASE WHEN f.date_id IS NOT NULL AND f.date_id NOT IN (SELECT date_id FROM dim_date WHERE date_id IS NOT NULL) THEN 'fk:date_id' END
  ], lambda x: x IS NOT NULL)) AS reasons
  FROM fact_view f LEFT JOIN c ON c.view_id = f.view_id
)
SELECT view_id, len(reasons) = 0 AS accepted, reasons FROM r
"""


# The surrogate key of each star table.
TABLE_KEYS = {
    "dim_user": "user_id", "dim_title": "title_id", "dim_device": "device_id", "dim_date": "date_id", "fact_view": "view_id",
}


def check_rows(
    star: Star, table: str, rows: DataFrame, against_stored: bool = True, new_keys: bool = False
) -> DataFrame:
    """Incoming ``rows`` of ``table`` with ``reasons``: every table rule they break, sorted.

    Rules: required columns, value domains, unique keys (a key repeated within
    the rows, or, with ``against_stored``, already present in the stored table)
    and, for views, foreign keys. With ``new_keys`` the rows are about to get new
    surrogate keys, so the rules of that column do not apply and it may be missing.
    """
    c = F.col
    replaced = TABLE_KEYS[table] if new_keys else None
    keys = [key for key in UNIQUE_KEYS[table] if key != replaced]
    fks = list(FOREIGN_KEYS) if table == "fact_view" else []
    hot = HotKeys(rows, keys + fks)
    rows = with_spread(rows)
    flags = [(f"not_null:{col}", c(col).isNull()) for col in NOT_NULL_COLUMNS[table] if col != replaced]
    flags += [(rule, ~pred) for rule, pred in domain_rules().get(table, {}).items()]
    stored = getattr(star, table) if against_stored else None
    flagged = with_repeated_keys(rows, keys, hot, stored)
    flags += [(f"unique:{key}", c(f"repeated_{key}")) for key in keys]
    if fks:
        flagged = with_missing_parents(flagged, star, hot)
        flags += [(f"fk:{key}", c(f"missing_{key}")) for key in fks]
    helpers = [col for col in flagged.columns if col.startswith(("repeated_", "missing_"))]
    return flagged.withColumn("reasons", sorted_names(*flags)).drop(*helpers, SPREAD)


def _row_check_sql(table: str, incoming: str, new_keys: bool = False) -> str:
    """row_id and reasons of every row of ``incoming``, in DuckDB's SQL."""
    replaced = TABLE_KEYS[table] if new_keys else None
    flags = {rule: sql for rule, sql in _rule_flags(table).items() if rule != f"not_null:{replaced}"}
    for key in UNIQUE_KEYS[table]:
        if key != replaced:
            stored = f"{key} IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL)"
            flags[f"unique:{key}"] = f"{key} IS NOT NULL AND ({stored} OR count(*) OVER (PARTITION BY {key}) > 1)"
    for key, parent in FOREIGN_KEYS.items() if table == "fact_view" else ():
        flags[f"fk:{key}"] = f"{key} IS NOT NULL AND {key} NOT IN (SELECT {key} FROM {parent} WHERE {key} IS NOT NULL)"
    cases = ", ".join(f"CASE WHEN {sql} THEN '{rule}' END" for rule, sql in flags.items())
    return f"SELECT row_id, list_sort(list_filter([{cases}], lambda x: x IS NOT NULL)) AS reasons FROM {incoming}"


# The batch of rows offered to each star table.
INCOMING_TABLES = {
    "dim_user": "incoming_user",
    "dim_title": "incoming_title",
    "dim_device": "incoming_device",
    "dim_date": "incoming_date",
    "fact_view": "incoming_view",
}

ENFORCE_CONSTRAINTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, row_id, len(reasons) = 0 AS accepted, reasons FROM ({_row_check_sql(table, incoming)})"
    for table, incoming in INCOMING_TABLES.items()
)

LOAD_INCOMING_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, row_id, CAST(row_number() OVER (ORDER BY row_id) "
    f"+ (SELECT coalesce(max({TABLE_KEYS[table]}), 0) FROM {table}) AS BIGINT) AS new_id "
    f"FROM ({_row_check_sql(table, incoming, new_keys=True)}) WHERE len(reasons) = 0"
    for table, incoming in INCOMING_TABLES.items()
)


class ConstraintViolation(ValueError):
    """Rows break table rules and the caller asked for nothing to be accepted then."""


def enforce_constraints(
    star: Star, table: str, rows: DataFrame, on_error: str = "raise", new_keys: bool = False
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) incoming rows of ``table``; rejected rows carry ``reasons``.

    ``on_error='raise'`` raises ``ConstraintViolation`` when any row is rejected,
    so a caller writes nothing; ``'quarantine'`` returns both parts. The checked
    rows are checkpointed once so both parts and the count describe the same rows.
    """
    checked = fixed(check_rows(star, table, rows, new_keys=new_keys))
    rejected = checked.where(F.size("reasons") > 0)
    if on_error == "raise":
        bad = rejected.count()
        if bad:
            raise ConstraintViolation(f"{bad} rows of {table} break a table rule")
    elif on_error != "quarantine":
        raise ValueError("on_error must be 'raise' or 'quarantine'")
    return checked.where(F.size("reasons") == 0).drop("reasons"), rejected

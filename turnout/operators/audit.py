"""Audit of the seven normalised tables against their intended keys.

Findings: ``null_key`` (rows whose key, or a part of it, is null),
``duplicate_key`` (a non-null key held by more than one row) and ``orphan``
(a non-null reference with no matching key).  Every check is a grouped count
or an anti-join on counted references, so a hot key costs one row per
partition before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnout.operators import tables as T

KEYS = {"rsvps": ["rsvp_id"], "members": ["member_id"], "events": ["event_id"], "venues": ["venue_id"],
        "groups": ["group_id"], "topics": ["urlkey"], "groups_topics": ["group_id", "urlkey"]}
REFERENCES = [("rsvps", "event_id", "events"), ("rsvps", "group_id", "groups"),
              ("rsvps", "member_id", "members"), ("rsvps", "venue_id", "venues"),
              ("groups_topics", "group_id", "groups"), ("groups_topics", "urlkey", "topics")]


def _text(cols: list[str]):
    return F.concat_ws("|", *[F.col(c).cast("string") for c in cols])


def key_audit(tables: dict[str, DataFrame]) -> DataFrame:
    """``(table_name, check, key_value, rows)`` findings over the seven tables."""
    found = []
    for name, cols in KEYS.items():
        t = tables[name].select(*cols)
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])
        nulls = (t.where(any_null).agg(F.count(F.lit(1)).alias("rows"))
                 .where(F.col("rows") > 0)
                 .select(F.lit(name).alias("table_name"), F.lit("null_key").alias("check"),
                         F.lit(None).cast("string").alias("key_value"), "rows"))
        dups = (t.where(~any_null).groupBy(*cols).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1)
                .select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"),
                        _text(cols).alias("key_value"), "rows"))
        found += [nulls, dups]
    for src, col, dst in REFERENCES:
        refs = (tables[src].where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("rows")))
        keys = tables[dst].select(F.col(KEYS[dst][0]).alias(col)).where(F.col(col).isNotNull()).distinct()
        found.append(refs.join(keys, col, "left_anti").select(
            F.lit(f"{src}.{col}").alias("table_name"), F.lit("orphan").alias("check"),
            F.col(col).cast("string").alias("key_value"), "rows"))
    return reduce(DataFrame.unionByName, found)


def _audit_sql() -> str:
    ctes = {"rsvps": T.TABLE_RSVPS_SQL, "members": T.TABLE_MEMBERS_SQL, "events": T.TABLE_EVENTS_SQL,
            "venues": T.TABLE_VENUES_SQL, "groups": T.TABLE_GROUPS_SQL, "topics": T.TABLE_TOPICS_SQL,
            "groups_topics": T.TABLE_GROUPS_TOPICS_SQL}
    parts = []
    for name, cols in KEYS.items():
        any_null = " OR ".join(f"{c} IS NULL" for c in cols)
        text = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
        parts.append(f"SELECT '{name}' AS table_name, 'null_key' AS \"check\", CAST(NULL AS VARCHAR) AS key_value, "
                     f"count(*) AS \"rows\" FROM {name} WHERE {any_null} HAVING count(*) > 0")
        parts.append(f"SELECT '{name}', 'duplicate_key', {text}, count(*) FROM {name} "
                     f"WHERE NOT ({any_null}) GROUP BY {', '.join(cols)} HAVING count(*) > 1")
    for src, col, dst in REFERENCES:
        parts.append(f"SELECT '{src}.{col}', 'orphan', CAST({col} AS VARCHAR), count(*) FROM {src} "
                     f"WHERE {col} IS NOT NULL AND {col} NOT IN "
                     f"(SELECT {KEYS[dst][0]} FROM {dst} WHERE {KEYS[dst][0]} IS NOT NULL) GROUP BY {col}")
    with_ = ",\n".join(f"{n} AS ({sql})" for n, sql in ctes.items())
    return f"WITH {with_}\n" + "\nUNION ALL\n".join(parts)


# Reference SQL (DuckDB) for the audit over the archive view.
KEY_AUDIT_SQL = _audit_sql()

"""Key integrity: duplicate-key audits, orphan audits and orphan purges.

Keys are not declared in the source tables, so curation checks them.  An
*orphan* is a child row whose foreign key is not NULL and names no parent.
Purges return the surviving rows; nothing is deleted in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def key_counts(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """One row: rows, distinct key values (NULL counting as one), duplicates.

    Grouping on the key first makes the global count a sum of group sizes, so
    the only shuffle is the key's partial aggregate.
    """
    groups = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_ids"),
    ).withColumn("duplicate_rows", F.col("row_count") - F.col("distinct_ids"))


def audit_duplicate_keys(tables: dict[str, DataFrame], key: str = "id") -> DataFrame:
    """Row and distinct-key counts for each named table, one row per table."""
    parts = [key_counts(df, name, key) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def dangling_keys(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Distinct non-NULL foreign-key values of ``child`` that name no parent.

    The child is reduced to its distinct keys before the anti join, so a hot
    key (one dish named by a tenth of all items) costs one row per map task.
    """
    used = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_key")).distinct()
    known = parent.where(F.col(pk).isNotNull()).select(F.col(pk).alias("_key"))
    return used.join(known, "_key", "left_anti")


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose non-NULL foreign key names no parent (repeats kept)."""
    missing = dangling_keys(child, parent, fk, pk)
    return child.join(missing, child[fk] == missing["_key"], "left_semi")


def purge_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                  key: str = "id", ids_are_copies: bool = True,
                  keys_from: DataFrame | None = None) -> DataFrame:
    """Child rows whose ``key`` is the key of no orphan.

    Rows with a NULL key always stay, as do rows with a NULL foreign key.  A
    row sharing its key with an orphan goes too.  When rows sharing a key are
    copies (the archive tables guarantee this), a row's key names an orphan
    exactly when the row itself is one; the purge is then a single join of the
    child against its few dangling foreign keys, with no shuffle of the child
    on its own key.  ``ids_are_copies=False`` removes by key explicitly.

    ``keys_from`` may name a superset of ``child`` (the table ``child`` was
    filtered from) to collect the dangling keys from; keys whose rows are
    gone do not change the result, and the filter need not run twice.
    """
    source = child if keys_from is None else keys_from
    missing = dangling_keys(source, parent, fk, pk).withColumn("_orphan", F.lit(True))
    flagged = child.join(missing, child[fk] == missing["_key"], "left")
    if ids_are_copies:
        kept = flagged.where(F.col("_orphan").isNull() | F.col(key).isNull())
        return kept.select(*[child[c] for c in child.columns])
    orphan_keys = (
        flagged.where(F.col("_orphan") & F.col(key).isNotNull())
        .select(F.col(key).alias("_orphan_key")).distinct()
    )
    return child.join(orphan_keys, child[key] == orphan_keys["_orphan_key"], "left_anti")


def missing_parent_report(child: DataFrame, parent: DataFrame, fk: str, pk: str,
                          parent_name_col: str = "name") -> DataFrame:
    """Audit rows ``(name, <fk>, id)`` for each orphan; ``name`` and ``id`` are NULL.

    They are the parent's columns of an outer join that found no parent, so
    they are always NULL, typed string and bigint.
    """
    return orphans(child, parent, fk, pk).select(
        F.lit(None).cast("string").alias(parent_name_col),
        F.col(fk),
        F.lit(None).cast("bigint").alias("id"),
    )


def unreferenced(parent: DataFrame, child: DataFrame, pk: str, fk: str) -> DataFrame:
    """Parent rows with a non-NULL key that no child row refers to."""
    refs = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias("_ref")).distinct()
    return parent.where(F.col(pk).isNotNull()).join(refs, parent[pk] == refs["_ref"], "left_anti")

"""Insert-only and upsert merges of keyed tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, columns: list[str],
                    collated: dict[str, str] | None = None) -> Column:
    """Equality on ``columns`` where NULL equals NULL; ``collated`` maps a column to its collation."""
    collated = collated or {}

    def side(frame: DataFrame, c: str) -> Column:
        return F.collate(frame[c], collated[c]) if c in collated else frame[c]

    return reduce(lambda a, b: a & b, [side(left, c).eqNullSafe(side(right, c)) for c in columns])


def unseen_members(incoming: DataFrame, existing: DataFrame, natural_key: list[str],
                   collated: dict[str, str] | None = None) -> DataFrame:
    """Distinct natural keys of ``incoming`` absent from ``existing`` (NULL equals NULL).

    Columns named in ``collated`` compare under that collation (for example
    case- and accent-insensitive); of several spellings of one new key, the
    smallest is kept.
    """
    if collated:
        groups = [F.collate(F.col(c), collated[c]).alias(f"__k_{c}") if c in collated else F.col(c)
                  for c in natural_key]
        spelled = [F.min(c).alias(c) for c in natural_key if c in collated]
        candidates = incoming.groupBy(*groups).agg(*spelled).select(*natural_key)
    else:
        candidates = incoming.select(*natural_key).distinct()
    known = existing.select(*natural_key)
    return candidates.join(known, null_safe_match(candidates, known, natural_key, collated), "left_anti")


def assign_keys(new_members: DataFrame, existing: DataFrame, key_col: str,
                natural_key: list[str], partition_by: list[str] | None = None,
                existing_is_empty: bool = False) -> DataFrame:
    """Give new members surrogate keys above the current maximum.

    Keys are numbered in natural-key order (NULLs first), so a rerun on the
    same input numbers the same way and existing keys never change. The
    current maximum comes from a window over stored and new members together,
    so nothing is fetched to the driver; the windows run per ``partition_by``
    group, and dimension members are bounded by their code lists.
    """
    partition_by = partition_by or []
    order = [F.col(c).asc_nulls_first() for c in natural_key]
    members = new_members.withColumn("__new", F.lit(True))
    if existing_is_empty:
        numbered = members.withColumn("__max_key", F.lit(0))
    else:
        stored = existing.select(*partition_by, *natural_key, F.col(key_col).alias("__stored_key"),
                                 F.lit(False).alias("__new"))
        both = members.withColumn("__stored_key", F.lit(None).cast("int")).unionByName(
            stored, allowMissingColumns=True)
        numbered = both.withColumn(
            "__max_key", F.max("__stored_key").over(Window.partitionBy(*partition_by))
        ).filter(F.col("__new")).drop("__stored_key")
    return (
        numbered
        .withColumn(key_col, (F.coalesce(F.col("__max_key"), F.lit(0))
                              + F.row_number().over(Window.partitionBy(*partition_by).orderBy(*order))).cast("int"))
        .drop("__max_key", "__new")
    )


def insert_if_absent(existing: DataFrame, incoming: DataFrame, key_col: str,
                     natural_key: list[str], attributes: list[str] | None = None,
                     partition_by: list[str] | None = None, existing_is_empty: bool = False,
                     collated: dict[str, str] | None = None) -> DataFrame:
    """New rows for a dimension: unseen natural keys with fresh surrogate keys.

    ``attributes`` are carried from the first incoming row of each new member
    and are never updated for members already stored. ``collated`` names key
    columns compared under a collation.
    """
    attributes = attributes or []
    full_key = (partition_by or []) + natural_key
    new = (incoming.select(*full_key).distinct() if existing_is_empty and not collated
           else unseen_members(incoming, existing, full_key, collated))
    if attributes:
        attrs = incoming.select(*full_key, *attributes)
        attrs = attrs.groupBy(*full_key).agg(*[F.first(a).alias(a) for a in attributes])
        new = new.join(attrs, null_safe_match(new, attrs, full_key), "left").select(
            *[new[c] for c in full_key], *[attrs[a] for a in attributes])
    return assign_keys(new, existing, key_col, natural_key, partition_by, existing_is_empty)


def upsert(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> DataFrame:
    """Merge ``incoming`` into ``stored`` by ``keys``.

    A key present in ``incoming`` takes its incoming row wholly, NULLs
    included; stored rows whose key is not incoming stay; nothing is deleted.
    The anti join and the union keep the work a single shuffle on the key.
    """
    kept = stored.join(incoming.select(*keys), keys, "left_anti")
    return kept.unionByName(incoming.select(*stored.columns))


def with_new_members(existing: DataFrame, incoming: DataFrame, key_col: str, natural_key: list[str]) -> DataFrame:
    """The dimension after an insert-only load: stored rows unchanged plus unseen keys numbered above them."""
    new = insert_if_absent(existing, incoming, key_col, natural_key)
    return existing.unionByName(new.select(*existing.columns))

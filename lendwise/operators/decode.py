"""Decode catalog ids into codes with broadcast lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendwise.schemas import CATALOGS
from lendwise.sources.tables import GROWING_LISTS, SourceTables, code_list_key


def decode(frame: DataFrame, tables: SourceTables, catalog: str, id_col: str,
           out_col: str, keep_id: bool = True) -> DataFrame:
    """Left-join the code of ``frame[id_col]`` from code list ``catalog`` as ``out_col``.

    A NULL or unmatched id gives NULL. Most code lists are small and fixed, so the
    join is a broadcast hash join that runs inside the probe side's stage; a growing
    list is broadcast only while it is small.
    """
    tag = f"__{out_col}_list_key"
    if catalog in CATALOGS and catalog not in GROWING_LISTS:
        codes = tables.code_lookup().select(F.col("list_key").alias(tag), F.col("code").alias(out_col))
        condition = code_list_key(catalog, F.col(id_col)) == F.col(tag)
    else:
        codes = tables.codes(catalog).select(F.col("code_id").alias(tag), F.col("code").alias(out_col))
        condition = F.col(id_col) == F.col(tag)
    joined = frame.join(codes, condition, "left").drop(tag)
    return joined if keep_id else joined.drop(id_col)


def decode_many(frame: DataFrame, tables: SourceTables,
                specs: list[tuple[str, str, str]], keep_id: bool = True) -> DataFrame:
    """Apply :func:`decode` for each ``(catalog, id_col, out_col)``."""
    for catalog, id_col, out_col in specs:
        frame = decode(frame, tables, catalog, id_col, out_col, keep_id=keep_id)
    return frame


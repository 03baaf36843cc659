"""Reader for the source extracts: one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.broadcast import MAX_BROADCAST_ROWS, broadcast_if_small, fits_broadcast
from lendwise.schemas import CATALOGS, schema_of

# Ids of different code lists are told apart in the combined lookup by the
# list's position, shifted above the 32-bit id range.
_LIST_SHIFT = 1 << 32
# Lists that grow with the book. They stay out of the combined lookup, so that it can always be broadcast.
GROWING_LISTS = ("emp_title",)


def code_list_key(catalog: str, code_id: F.Column) -> F.Column:
    """Key of ``code_id`` of list ``catalog`` in the combined code lookup."""
    return F.lit((CATALOGS.index(catalog) + 1) * _LIST_SHIFT) + code_id.cast("long")


class SourceTables:
    """Lazily reads the source tables of one extract folder.

    Tables are read with their declared schema, so no footer inference runs and
    Catalyst can prune columns and push filters into the scan. The code catalog
    is checked once for size; decodes broadcast it only when the check passes.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet"):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self._frames: dict[str, DataFrame] = {}
        self._catalog_small: bool | None = None
        self._lookup: DataFrame | None = None

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.{self.fmt}"

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = (
                self.spark.read.format(self.fmt).schema(schema_of(name)).load(self.path(name))
            )
        return self._frames[name]

    def as_stored(self, name: str) -> DataFrame:
        """The table with the types of its files, so that values too large for their declared type can be seen."""
        return self._frames[name] if name in self._frames else self.spark.read.format(self.fmt).load(self.path(name))

    def override(self, name: str, frame: DataFrame) -> "SourceTables":
        """Use ``frame`` in place of the stored table (same columns)."""
        self._frames[name] = frame
        return self

    def with_tables(self, frames: dict[str, DataFrame]) -> "SourceTables":
        """The same source with other content in the named tables."""
        other = SourceTables(self.spark, self.folder, self.fmt)
        other._frames = self._frames | frames
        return other

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    # -- code lists ---------------------------------------------------------

    @property
    def catalog_is_small(self) -> bool:
        if self._catalog_small is None:
            bounded = self.table("code_catalog").filter(~F.col("catalog").isin(*GROWING_LISTS))
            self._catalog_small = fits_broadcast(bounded, MAX_BROADCAST_ROWS)
        return self._catalog_small

    def code_lookup(self) -> DataFrame:
        """All code lists but the growing ones as one frame ``(list_key, code, parent_id, years)``.

        Every decode of a plan joins this same frame, so Spark broadcasts it
        once and reuses the exchange for all of them.
        """
        if self._lookup is None:
            position = F.array_position(F.array(*[F.lit(c) for c in CATALOGS]), F.col("catalog"))
            frame = self.table("code_catalog").filter((position > 0) & ~F.col("catalog").isin(*GROWING_LISTS)).select(
                (position.cast("long") * F.lit(_LIST_SHIFT) + F.col("code_id").cast("long")).alias("list_key"),
                "code", "parent_id", "years")
            self._lookup = F.broadcast(frame) if self.catalog_is_small else frame
        return self._lookup

    def codes(self, catalog: str, *extra: str) -> DataFrame:
        """``(code_id, code, *extra)`` of one code list, broadcast when small."""
        frame = (
            self.table("code_catalog")
            .filter(F.col("catalog") == F.lit(catalog))
            .select("code_id", "code", *extra)
        )
        if catalog in GROWING_LISTS:
            return broadcast_if_small(frame)
        return F.broadcast(frame) if self.catalog_is_small else frame

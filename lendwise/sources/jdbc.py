"""Read the source tables straight from the source database over JDBC.

Each table is read in ``num_partitions`` parallel range queries on its
numeric id, bounded by the id's minimum and maximum (two scalars fetched
first). Zero dates are turned into the 0001-01-01 sentinel inside the pushed
down query, because a JDBC driver would otherwise fail on them or turn them
into NULL, which the warehouse treats differently. Columns are then cast to
the declared types, so the frames match those of the Parquet extracts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.functions.dates import ZERO_DATE_TEXT
from lendwise.schemas import DATE_COLUMNS, schema_of
from lendwise.sources.tables import SourceTables

# Source tables and the numeric column their range reads are split on.
PARTITION_COLUMNS = {
    "application": "application_id", "applicant_financials": "application_id",
    "application_address": "application_id", "credit_history": "application_id",
    "employment": "application_id", "loan": "loan_id", "loan_terms": "loan_id",
    "payment_status": "loan_id", "hardship_case": "loan_id", "settlement_case": "loan_id",
    "code_catalog": "code_id",
}


def select_list(table: str, quote: str = "`") -> str:
    """Column list of the pushed-down query, zero dates mapped to the sentinel."""
    dates = set(DATE_COLUMNS.get(table, ()))
    parts = []
    for field in schema_of(table).fields:
        col = f"{quote}{field.name}{quote}"
        if field.name in dates:
            parts.append(f"CASE WHEN CAST({col} AS CHAR(10)) = '0000-00-00' THEN '{ZERO_DATE_TEXT}' "
                         f"ELSE CAST({col} AS CHAR(10)) END AS {col}")
        else:
            parts.append(col)
    return ", ".join(parts)


def source_query(table: str, source_table: str | None = None, quote: str = "`") -> str:
    return f"(SELECT {select_list(table, quote)} FROM {source_table or table}) src"


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    num_partitions: int = 64, source_table: str | None = None, quote: str = "`") -> DataFrame:
    """One source table read in parallel id ranges and cast to its declared schema."""
    key = PARTITION_COLUMNS[table]
    name = source_table or table
    bounds = spark.read.jdbc(
        url, f"(SELECT MIN({quote}{key}{quote}) AS lo, MAX({quote}{key}{quote}) AS hi FROM {name}) b",
        properties=properties).first()
    query = source_query(table, source_table, quote)
    if bounds is None or bounds[0] is None:
        raw = spark.read.jdbc(url, query, properties=properties)
    else:
        raw = spark.read.jdbc(url, query, column=key, lowerBound=int(bounds[0]), upperBound=int(bounds[1]),
                              numPartitions=num_partitions, properties=properties)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema_of(table).fields])


class JdbcSourceTables(SourceTables):
    """Source tables read from a database instead of an extract folder."""

    def __init__(self, spark: SparkSession, url: str, properties: dict[str, str], num_partitions: int = 64,
                 table_names: dict[str, str] | None = None):
        super().__init__(spark, url, fmt="jdbc")
        self.url = url
        self.properties = properties
        self.num_partitions = num_partitions
        self.table_names = table_names or {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_jdbc_table(self.spark, self.url, name, self.properties,
                                                 self.num_partitions, self.table_names.get(name))
        return self._frames[name]

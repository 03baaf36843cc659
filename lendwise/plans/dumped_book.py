"""Take over another lender's book from its SQL dump.

The dump declares its own tables, so nothing here depends on their names or
columns until the loans are judged. Every value is checked as text against its
column's declaration before it is cast. A tuple with a violation is set aside and kept with its reasons; the rest
is restored as typed tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.operators.broadcast import broadcast_if_small
from lendwise.operators.grain import one_row_per_key
from lendwise.plans.integrity import classify_loans
from lendwise.session import in_parallel, materialize, run_dir
from lendwise.sources import storage
from lendwise.sources.dumps import declared_columns, read_tuple, statement_tuples, typed_value
from lendwise.sources.tables import SourceTables

# Bytes of the whole-number types.
INTEGER_BYTES = {"tinyint": 1, "smallint": 2, "int": 4, "bigint": 8}
_SPARK_TYPES = {"tinyint": "tinyint", "smallint": "smallint", "int": "int", "bigint": "bigint", "date": "date"}
CODE_LIST_PREFIX = "dim_"


def _violated(column: Column, text: Column) -> Column:
    """The rule of its declaration that a value breaks, if any."""
    kind, size = column["type"], column["size"]
    number = text.try_cast("decimal(38,10)")
    # Digits before the point, without sign and leading zeros; a number too long for the cast has too many.
    digits = F.length(F.regexp_extract(number.cast("string"), r"^-?0*(\d*)", 1))
    reach = F.lit(None).cast("decimal(20,0)")
    for name, n_bytes in INTEGER_BYTES.items():
        reach = F.when(kind == name, F.lit(str(1 << 8 * n_bytes - 1)).cast("decimal(20,0)")).otherwise(reach)
    in_range = F.when(reach.isNotNull(), (number >= -reach) & (number < reach)).when(
        kind == "decimal", digits <= size - F.coalesce(column["scale"], F.lit(0)))
    is_date = F.regexp_like(text, F.lit(r"^\d{4}-\d\d-\d\d$")) & ((text == "0000-00-00") | text.try_cast("date").isNotNull())
    return (F.when(text.isNull(), F.when(column["not_null"], F.lit("not_null")))
            .when(kind.isin("char", "varchar"), F.when(F.char_length(text) > size, F.lit("width")))
            .when(reach.isNotNull() | (kind == "decimal"), F.when(~F.coalesce(in_range, F.lit(False)), F.lit("range")))
            .when(kind == "date", F.when(~is_date, F.lit("date"))))


def checked_tuples(spark: SparkSession, lines: DataFrame) -> DataFrame:
    """Every dumped tuple with what it breaks: ``(table, columns, tokens, violations)``.

    ``violations`` holds a (column_name, rule) per value that its file's CREATE TABLE doesn't
    allow. The result is written by table, so that each is read by itself.
    """
    declared = broadcast_if_small(declared_columns(lines))
    rows = statement_tuples(lines).join(declared, "file_name", "left")
    rows = rows.select("table", "columns", read_tuple(F.coalesce(F.size("columns"), F.lit(0))).alias("tokens"))
    broken = F.transform(F.arrays_zip("columns", "tokens"), lambda v: F.struct(
        v["columns"]["name"].alias("column_name"), _violated(v["columns"], typed_value(v["tokens"], T.StringType())).alias("rule")))
    path = f"{run_dir(spark, 'checked-tuples')}/data"
    rows.withColumn("violations", F.filter(broken, lambda v: v["rule"].isNotNull())).write.partitionBy("table").parquet(path)
    return spark.read.schema("columns array<struct<line_no int, name string, type string, size int, scale int, not_null boolean>>, "
                             "tokens array<string>, violations array<struct<column_name string, rule string>>, "
                             "table string").parquet(path)


def count_violations(tuples: DataFrame) -> DataFrame:
    """Values per table, column and rule that their declarations don't allow."""
    return tuples.select(F.col("table").alias("table_name"), F.explode("violations").alias("v")).groupBy(
        "table_name", "v.column_name", "v.rule").agg(F.count("*").alias("violations"))


def code_lists(tuples: DataFrame) -> DataFrame:
    """All dumped code lists as one catalog: ``(catalog, code_id, code, parent_id, years)``.

    A code is the second column, but for employment lengths, which have a text of
    their own; sub-grades name their grade.
    """
    text = lambda i: typed_value(F.col("tokens")[i], T.StringType())
    named = lambda name: text(F.array_position(F.transform("columns", lambda c: c["name"]), name).cast("int") - 1)
    catalog = F.regexp_replace("table", f"^{CODE_LIST_PREFIX}", "")
    is_length, is_sub_grade = F.col("table") == "dim_emp_length", F.col("table") == "dim_sub_grade"
    lists = tuples.where(F.startswith("table", F.lit(CODE_LIST_PREFIX)) & (F.size("violations") == 0))
    return lists.select(
        catalog.alias("catalog"), text(0).cast("int").alias("code_id"),
        F.when(is_length, named("original_text")).otherwise(text(1)).alias("code"),
        F.when(is_sub_grade, named("grade_id")).cast("int").alias("parent_id"),
        F.when(is_length, named("years")).cast("tinyint").alias("years"))


def restore_book(spark: SparkSession, tuples: DataFrame, lines: DataFrame, output_root: str) -> dict[str, str]:
    """Write each dumped table with its declared types, and the tuples set aside; returns the tables' paths.

    Tables are those that a CREATE TABLE declares; one without tuples is written empty.
    A table declared in two ways is an error.
    """
    created = F.regexp_extract("line", r"^\s*CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?`([^`]+)`", 1)
    names = lines.select("file_name", created.alias("table")).where("table != ''")
    shapes: dict[str, list[tuple[str, str]]] = {}
    for row in names.join(declared_columns(lines), "file_name").select(
            "table", F.transform("columns", lambda c: F.struct(c["name"], c["type"], c["size"], c["scale"])).alias("c")).distinct().collect():
        shape = [(name, f"decimal({size},{scale or 0})" if kind == "decimal" else _SPARK_TYPES.get(kind, "string"))
                 for name, kind, size, scale in row["c"]]
        if shapes.setdefault(row["table"], shape) != shape:
            raise ValueError(f"table {row['table']} is declared in more than one way")

    def restore(table: str) -> str:
        good = tuples.where((F.col("table") == table) & (F.size("violations") == 0))
        return storage.write_table(good.select(*(
            typed_value(F.col("tokens")[i], T._parse_datatype_string(kind)).alias(name)
            for i, (name, kind) in enumerate(shapes[table]))), output_root, table)

    aside = tuples.where(F.size("violations") > 0).select("table", "tokens", "violations")
    paths = in_parallel(lambda: storage.write_table(aside, output_root, "set_aside"),
                        *(lambda table=table: restore(table) for table in shapes))
    return dict(zip(shapes, paths[1:]))


def take_over_book(spark: SparkSession, lines: DataFrame, output_root: str) -> DataFrame:
    """Restore a dumped book and judge its loans: one row per loan, with the reason if the warehouse would reject it."""
    tuples = checked_tuples(spark, lines)
    paths = restore_book(spark, tuples, lines, output_root)
    loan, application, terms = (spark.read.parquet(paths[name]) for name in ("loan", "application", "loan_terms"))
    judged = classify_loans(SourceTables(spark, "").with_tables({"loan": loan, "application": application}))
    rows = judged.join(application.select("application_id", "application_date", "purpose_id"), "application_id", "left").join(
        one_row_per_key(terms, "loan_id").select("loan_id", "funded_amount", "int_rate"), "loan_id", "left")
    codes = materialize(spark, code_lists(tuples), "book-codes")
    for name in ("purpose", "loan_status", "grade"):
        own = codes.where(F.col("catalog") == name).select(F.col("code_id").alias(f"{name}_id"), F.col("code").alias(name))
        rows = rows.join(broadcast_if_small(own), f"{name}_id", "left")
    return rows.select("loan_id", "application_id", "reason", "application_date", "decision_date", "purpose", "loan_status",
                       "grade", "funded_amount", "int_rate")


def load_dumped_book(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Restore the dumped book of a folder and report its loans."""
    return take_over_book(spark, SourceTables(spark, folder).book_dump_lines, output_root or run_dir(spark, "dumped-book"))


def dump_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Dumped values that their declared types don't allow."""
    return count_violations(checked_tuples(spark, SourceTables(spark, folder).book_dump_lines))


def restore_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """The dumped book's code lists in the form of the code catalog."""
    return code_lists(checked_tuples(spark, SourceTables(spark, folder).book_dump_lines))

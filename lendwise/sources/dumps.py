"""Read SQL dump text (multi-row ``INSERT`` statements) as typed rows.

The text arrives one row per line (``file_name, line_no, line``). Parsing is
all JVM-side: quote-aware regular expressions split a line into tuples and a
tuple into values, and higher-order functions undo backslash escapes. A
statement may run over any number of lines, and a tuple over several. Which
statement a line belongs to is worked out per block of lines, then across the
blocks of a file, then within each block, so no file is ever gathered into one
task and the number of passes is the same for every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.dates import zero_date
from lendwise.schemas import schema_of
from lendwise.session import materialize

# A single-quoted string with backslash escapes (unrolled, possessive: no
# backtracking and no deep recursion on long strings).
QUOTED = r"'[^'\\]*+(?:\\.[^'\\]*+)*+'"
NUMBER = r"-?[0-9]++(?:\.[0-9]++)?+(?:[eE][-+]?[0-9]++)?+"
VALUE = rf"(?:{QUOTED}|NULL|{NUMBER})"
TUPLE = rf"\(\s*+{VALUE}(?:\s*+,\s*+{VALUE})*+\s*+\)"
# Text without the given characters outside quotes, and a whole tuple whatever its values are.
_PLAIN = rf"(?:{QUOTED}|[^'()])*+"
_TO_SEMICOLON = rf"^((?:{QUOTED}|[^';])*+)"
# Matches follow on each other, so none begins inside quoted text.
_ANY_TUPLE = rf"\G[^'(]*+(\({_PLAIN}\))"
INSERT_HEAD = r"^\s*INSERT\s+INTO\s+`([^`]+)`\s+VALUES\s*"
CREATE_HEAD = r"^\s*CREATE\s+TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?`([^`]+)`"
# A column in a CREATE TABLE: name, type, size, scale, and the rest.
COLUMN = r"^\s*`([^`]+)`\s+(\w+)(?:\((\d+)(?:\s*,\s*(\d+))?\))?(.*)$"

# Lines are grouped in blocks of this many to find the statement each belongs to.
_BLOCK_LINES = 10_000

# Backslash escapes of the dump format and the characters they stand for.
ESCAPES = {"0": "\u0000", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\u001a"}


def _unescape(quoted: F.Column) -> F.Column:
    """Text of a quoted literal: quotes removed, escapes undone."""
    body = F.substring(quoted, F.lit(2), F.length(quoted) - 2)
    pieces = F.regexp_extract_all(body, F.lit(r"\\.|[^\\]++"), 0)

    def piece_text(p):
        escaped = F.substring(p, 2, 1)
        mapped = F.lit(None).cast("string")
        for k, v in ESCAPES.items():
            mapped = F.when(escaped == F.lit(k), F.lit(v)).otherwise(mapped)
        return F.when(F.startswith(p, F.lit("\\")), F.coalesce(mapped, escaped)).otherwise(p)

    return F.array_join(F.transform(pieces, piece_text), "")


def _head(line: F.Column) -> F.Column:
    found = F.regexp_extract(line, INSERT_HEAD, 1)
    return F.when(found != "", found)


def _body(line: F.Column) -> F.Column:
    return F.regexp_replace(line, INSERT_HEAD, "")


def describe_lines(lines: DataFrame) -> DataFrame:
    """Read each line once: what it may add to a statement, and how it leaves the statement.

    ``head`` is the table of an INSERT that begins here; ``text`` is what stands before the
    first ';' outside quotes. The result is written, as several steps read it.
    """
    body = _body(F.col("line"))
    cut = lines.select("file_name", "line_no", _head(F.col("line")).alias("head"), body.alias("body"),
                       F.regexp_extract(body, _TO_SEMICOLON, 1).alias("text"))
    rest = F.substring(F.col("body"), F.length("text") + 1, F.lit(1))
    unquoted = F.regexp_replace("text", QUOTED, "")
    described = cut.select(
        "file_name", "line_no", "head", "text", (rest != "").alias("ends"), (rest == "'").alias("broken"),
        F.regexp_like(unquoted, F.lit("[()]")).alias("parens"), F.regexp_like(unquoted, F.lit(r"\([^()]*+$")).alias("left_open"))
    return materialize(lines.sparkSession, described, "dump-lines")


def _statement_text() -> F.Column:
    """A described line's part of its statement; a quote left open is an error."""
    return F.when(F.col("broken"), F.raise_error(
        F.concat(F.lit("quoted text doesn't end on its line, after: "), F.right("text", F.lit(200))))).otherwise(F.col("text"))


def line_states(described: DataFrame) -> DataFrame:
    """``(file_name, line_no, table, opened)`` of lines that continue an INSERT statement.

    ``opened`` is the line on which a tuple began that is still open where this line starts, else -1.
    """
    flags = described.select(
        "file_name", "line_no", F.floor(F.col("line_no") / _BLOCK_LINES).alias("block"), F.col("head").isNotNull().alias("is_head"),
        F.when(F.col("ends"), F.lit("")).otherwise(F.col("head")).alias("table"),
        F.when(F.col("left_open"), F.col("line_no").cast("long"))
        .when(F.col("parens") | F.col("head").isNotNull(), F.lit(-1)).alias("opened"))
    carried = ("table", "opened")
    last = [F.max(F.when(F.col(c).isNotNull(), F.struct("line_no", c)))[c].alias(f"{c}_last") for c in carried]
    earlier = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = flags.groupBy("file_name", "block").agg(*last).select(
        "file_name", "block", *(F.last(f"{c}_last", True).over(earlier).alias(f"{c}_before") for c in carried))
    within = Window.partitionBy("file_name", "block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    state = flags.join(blocks, ["file_name", "block"]).select(
        "file_name", "line_no", "is_head",
        *(F.coalesce(F.last(c, True).over(within), F.col(f"{c}_before")).alias(c) for c in carried))
    return state.where("not is_head and table != ''").select("file_name", "line_no", "table", "opened")


def statement_tuples(lines: DataFrame) -> DataFrame:
    """The text of every tuple of every INSERT statement: ``(file_name, table, tuple)``.

    Text after a statement's ';' is not read. A tuple broken over lines is put together again.
    """
    described = describe_lines(lines)
    heads = described.where("head is not null").select(
        "file_name", "line_no", F.col("head").alias("table"), F.lit(-1).cast("long").alias("opened"), _statement_text().alias("text"))
    others = described.where("head is null").join(line_states(described), ["file_name", "line_no"]).select(
        "file_name", "line_no", "table", "opened", _statement_text().alias("text"))
    rest = F.when(F.col("opened") >= 0, F.regexp_extract("text", rf"^({_PLAIN}\)?)", 1)).otherwise("")
    parts = heads.unionByName(others).withColumn("rest", rest)
    parts = parts.withColumn("text", F.substring(F.col("text"), F.length("rest") + 1, F.length("text")))
    whole = parts.select("file_name", "table", F.explode(F.regexp_extract_all("text", F.lit(_ANY_TUPLE), 1)).alias("tuple"))
    begun = F.regexp_extract("text", rf"^(?:[^'(]*+\({_PLAIN}\))*+[^'(]*+(\({_PLAIN})$", 1)
    pieces = parts.where("opened >= 0").select("file_name", "table", "opened", "line_no", F.col("rest").alias("piece")).union(
        parts.select("file_name", "table", F.col("line_no").cast("long"), "line_no", begun).where(begun != ""))
    joined = pieces.groupBy("file_name", "table", "opened").agg(
        F.array_join(F.sort_array(F.collect_list(F.struct("line_no", "piece")))["piece"], " ").alias("tuple"))
    return whole.union(joined.select("file_name", "table", "tuple"))


def declared_columns(lines: DataFrame) -> DataFrame:
    """The columns that each file's CREATE TABLE declares, in order: ``(file_name, columns)``.

    Each is a struct of its line, name, type, size and scale (of ``decimal(size, scale)`` and
    the like), and whether it may be NULL.
    """
    part = lambda i: F.regexp_extract("line", COLUMN, i)
    number = lambda i: F.when(part(i) != "", part(i).cast("int"))
    column = F.struct("line_no", part(1).alias("name"), F.lower(part(2)).alias("type"), number(3).alias("size"),
                      number(4).alias("scale"), F.regexp_like(part(5), F.lit(r"(?i)\bNOT\s+NULL\b")).alias("not_null"))
    return lines.where(F.regexp_like("line", F.lit(COLUMN))).groupBy("file_name").agg(
        F.sort_array(F.collect_list(column)).alias("columns"))


def dump_tables(lines: DataFrame) -> DataFrame:
    """Distinct ``(file_name, table)`` pairs named by CREATE TABLE or INSERT statements."""
    created = F.regexp_extract(F.col("line"), CREATE_HEAD, 1)
    inserted = F.regexp_extract(F.col("line"), INSERT_HEAD, 1)
    named = F.when(created != "", created).when(inserted != "", inserted)
    return lines.select("file_name", named.alias("table")).filter(F.col("table").isNotNull()).distinct()


def parse_values(tuple_text: F.Column) -> F.Column:
    """Raw value tokens of one tuple, in order."""
    inner = F.regexp_replace(F.regexp_replace(tuple_text, r"^\(\s*", ""), r"\s*\)$", "")
    return F.regexp_extract_all(inner, F.lit(VALUE), 0)


def read_tuple(n_columns: F.Column) -> F.Column:
    """Value tokens of the column ``tuple``; one that can't be read or has another number of values is an error."""
    values = F.when(F.regexp_like(F.col("tuple"), F.lit(rf"^{TUPLE}$")), parse_values(F.col("tuple")))
    return F.when(F.coalesce(F.size(values), F.lit(-1)) == n_columns, values).otherwise(F.raise_error(
        F.concat(F.lit("unreadable tuple of table "), F.col("table"), F.lit(": "), F.left(F.col("tuple"), F.lit(200)))))


def typed_value(token: F.Column, data_type: T.DataType) -> F.Column:
    """A token as a value of ``data_type``: NULL, unescaped text, a number or a date; the zero date becomes its sentinel."""
    is_quoted = F.startswith(token, F.lit("'"))
    text = F.when(is_quoted, _unescape(token)).when(token != "NULL", token)
    if isinstance(data_type, T.StringType):
        return text
    if isinstance(data_type, T.DateType):
        return F.when(text == "0000-00-00", zero_date()).otherwise(text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_table(lines: DataFrame, table: str, schema: T.StructType | None = None,
                tuples: DataFrame | None = None) -> DataFrame:
    """Typed rows of ``table`` from dump text: one row per tuple of its INSERT statements.

    ``tuples`` may pass the result of :func:`statement_tuples` when several
    tables are parsed from the same text. A tuple that can't be read, or has
    another number of values than the table has columns, fails the job.
    """
    schema = schema or schema_of(table)
    found = (tuples if tuples is not None else statement_tuples(lines)).filter(F.col("table") == table)
    return found.select(read_tuple(F.lit(len(schema.fields))).alias("v")).select(*[
        typed_value(F.col("v")[i], field.dataType).alias(field.name) for i, field in enumerate(schema.fields)
    ])

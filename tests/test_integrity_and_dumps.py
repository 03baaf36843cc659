"""Audits against DuckDB, and the dump parser against a character-by-character reader."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lendwise.plans import dump_jobs as D
from lendwise.sources.tables import SourceTables
from tests.conftest import duck_rows


# -- dump text ---------------------------------------------------------------

ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def read_dump(lines_by_file: dict[str, list[str]], table: str) -> list[tuple]:
    """Character-by-character reader of INSERT statements, giving the expected rows."""
    rows = []
    head = f"INSERT INTO `{table}` VALUES "
    for lines in lines_by_file.values():
        text = "\n".join(lines)
        i = 0
        while True:
            i = text.find(head, i)
            if i < 0:
                break
            if i > 0 and text[i - 1] != "\n":
                i += 1
                continue
            i += len(head)
            values, tup, token, in_str = [], None, None, False
            while i < len(text):
                ch = text[i]
                if in_str:
                    if ch == "\\":
                        token += ESCAPES.get(text[i + 1], text[i + 1])
                        i += 2
                        continue
                    if ch == "'":
                        in_str = False
                        values.append(token)
                        token = None
                    else:
                        token += ch
                elif ch == "(":
                    tup, token = [], None
                    values = tup
                elif ch == "'":
                    in_str, token = True, ""
                elif ch in ",)":
                    if token is not None:
                        values.append(None if token == "NULL" else int(token))
                        token = None
                    if ch == ")":
                        rows.append(tuple(tup))
                elif ch == ";":
                    break
                elif ch in "\n ":
                    pass
                else:
                    token = (token or "") + ch
                i += 1
    return rows


@pytest.mark.parametrize("size", ["small_dir", "medium_dir", "odd_dir"])
@pytest.mark.parametrize("table,job", [("listing", D.parse_listing_dump), ("borrower", D.parse_borrower_dump)])
def test_dump_parse_matches_character_reader(spark, request, size, table, job):
    folder = request.getfixturevalue(size)
    _, raw = duck_rows(folder, "SELECT file_name, line FROM dump_lines ORDER BY file_name, line_no")
    by_file: dict[str, list[str]] = {}
    for name, line in raw:
        by_file.setdefault(name, []).append(line)
    want = sorted(read_dump(by_file, table), key=repr)
    got = sorted((tuple(r) for r in job(spark, folder).collect()), key=repr)
    assert got == want


def test_dump_round_trip_of_awkward_text(spark):
    # Made-up dump text with quotes, separators and NULL-looking text inside strings.
    lines = [
        "-- comment line",
        "INSERT INTO `listing` VALUES (1,NULL,'a),(b'),(2,3,'semi;colon'),",
        "(3,NULL,'NULL'),(4,NULL,''),(5,NULL,'it\\'s \\\\ here'),(6,NULL,'ñandú 東京');",
        "INSERT INTO `borrower` VALUES (9,'GENERIC');",
    ]
    frame = spark.createDataFrame([("f.sql", i + 1, s) for i, s in enumerate(lines)],
                                  "file_name string, line_no int, line string")
    from lendwise.sources.dumps import parse_table
    got = sorted(tuple(r) for r in parse_table(frame, "listing").collect())
    assert got == [(1, None, "a),(b"), (2, 3, "semi;colon"), (3, None, "NULL"), (4, None, ""),
                   (5, None, "it's \\ here"), (6, None, "ñandú 東京")]


def test_restore_writes_tables_and_counts(spark, medium_dir, tmp_path):
    got = {r.table_name: r.rows for r in D.restore_source_tables(spark, medium_dir, str(tmp_path)).collect()}
    assert got["listing"] == D.parse_listing_dump(spark, medium_dir).count()
    assert got["borrower"] == D.parse_borrower_dump(spark, medium_dir).count()


def test_restore_fails_before_writing_when_a_dump_is_missing(spark, medium_dir, tmp_path):
    lines = SourceTables(spark, medium_dir).dump_lines.filter(~F.col("file_name").startswith("borrower"))
    with pytest.raises(D.MissingDumpError):
        D.restore_tables(spark, lines, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_listing_coverage_accounts_for_every_application(spark, medium_dir):
    rows = D.listing_coverage(spark, medium_dir).collect()
    total = duck_rows(medium_dir, "SELECT count(*) FROM application")[1][0][0]
    assert sum(r.applications for r in rows) == total
    assert {r.outcome for r in rows} <= {"no_listing", "listing_found", "listing_missing"}


def _render(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, int):
        return str(value)
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n").replace("\t", "\\t")
    return f"'{escaped}'"


_PIECES = st.sampled_from(list("ab ;,()'\\\nñ東") + ["NULL", "),(", "');"])
_TEXT = st.lists(_PIECES, max_size=8).map("".join)
_ROWS = st.lists(st.tuples(st.integers(-2 ** 40, 2 ** 40), st.one_of(st.none(), st.integers(-9, 9)),
                           st.one_of(st.none(), _TEXT)), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None)
@given(rows=_ROWS, per_statement=st.integers(1, 7), break_every=st.integers(0, 3))
def test_dump_text_round_trips(spark, rows, per_statement, break_every):
    # Made-up listing rows rendered as dump text, some statements broken over two lines.
    from lendwise.sources.dumps import parse_table
    lines = ["-- made-up dump for the test", "LOCK TABLES `listing` WRITE;"]
    for start in range(0, len(rows), per_statement):
        chunk = [f"({','.join(_render(v) for v in row)})" for row in rows[start:start + per_statement]]
        if break_every and len(chunk) > 1 and (start // per_statement) % break_every == 0:
            head, tail = chunk[: len(chunk) // 2], chunk[len(chunk) // 2:]
            lines.append("INSERT INTO `listing` VALUES " + ",".join(head) + ",")
            lines.append(",".join(tail) + ";")
        else:
            lines.append("INSERT INTO `listing` VALUES " + ",".join(chunk) + ";")
    lines.append("UNLOCK TABLES;")
    frame = spark.createDataFrame([("listing_001.sql", i + 1, s) for i, s in enumerate(lines)],
                                  "file_name string, line_no int, line string")
    got = sorted((tuple(r) for r in parse_table(frame, "listing").collect()), key=repr)
    assert got == sorted(rows, key=repr)


def test_statements_of_many_forms(spark):
    # Made-up dump text: long statements, leading commas, a tuple broken twice, text after the semicolon.
    from lendwise.sources.dumps import parse_table
    long = ["INSERT INTO `listing` VALUES"] + [f"({i},NULL,'u;{i}')," for i in range(499)] + ["(499,NULL,'),(');"]
    other = ["INSERT INTO `listing` VALUES (1000,1,'a')", ",(1001,NULL,", "'b'", ")", ",(1002,NULL,'c(');  -- (7,NULL,'no')",
             "(8,NULL,'outside')", "INSERT INTO `listing` VALUES (1003,NULL,'d'); -- (9,NULL,'no')",
             "INSERT INTO `borrower` VALUES (1,'x'),", "(2,'y');", "", "(3,'outside');"]
    rows = [("a", i * 97 + 1, line) for i, line in enumerate(long)] + [("b", i + 1, line) for i, line in enumerate(other)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").repartition(7)
    got = {r.listing_id: r.url for r in parse_table(lines, "listing").collect()}
    assert got == {**{i: f"u;{i}" for i in range(499)}, 499: "),(", 1000: "a", 1001: "b", 1002: "c(", 1003: "d"}
    assert sorted(r.borrower_id for r in parse_table(lines, "borrower").collect()) == [1, 2]


@pytest.mark.parametrize("line", ["INSERT INTO `listing` VALUES (1,NULL,_binary 'a');",
                                  "INSERT INTO `listing` VALUES (1,NULL);", "INSERT INTO `listing` VALUES (1,NULL,'open"])
def test_an_unreadable_tuple_fails(spark, line):
    from lendwise.sources.dumps import parse_table
    lines = spark.createDataFrame([("a", 1, line)], "file_name string, line_no int, line string")
    with pytest.raises(Exception, match="unreadable tuple|quoted text"):
        parse_table(lines, "listing").collect()


def test_dumped_zero_date_becomes_the_sentinel(spark):
    # Made-up loan row.
    from lendwise.sources.dumps import parse_table
    from lendwise.schemas import schema_of
    values = ["'0000-00-00'" if f.name == "decision_date" else "1" for f in schema_of("loan").fields]
    lines = spark.createDataFrame([("a", 1, f"INSERT INTO `loan` VALUES ({','.join(values)});")],
                                  "file_name string, line_no int, line string")
    assert str(parse_table(lines, "loan").first().decision_date) == "0001-01-01"

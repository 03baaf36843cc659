"""A dumped book against a reader that goes character by character, and each rule on values made up to break it."""

import collections
import datetime
import re

import duckdb
import pytest

from lendwise.plans import dumped_book as B

ESCAPES = {"0": "\0", "b": "\b", "n": "\n", "r": "\r", "t": "\t", "Z": "\x1a"}


def read_book(folder):
    """Per table: its declared columns and its tuples as texts, None for NULL."""
    files = collections.defaultdict(list)
    for name, line in duckdb.sql(f"SELECT DISTINCT file_name, line_no, line FROM '{folder}/book_dump_lines.parquet' "
                                 "ORDER BY file_name, line_no").project("file_name, line").fetchall():
        files[name].append(line)
    tables = {}
    for lines in files.values():
        table = next(m[1] for x in lines if (m := re.match(r"CREATE TABLE `(\w+)`", x)))
        columns = [m.groups() for x in lines if (m := re.match(r"\s*`(\w+)` (\w+)(?:\((\d+)(?:,(\d+))?\))?(.*)", x))]
        rows = tables.setdefault(table, (columns, []))[1]
        inside, row, text = False, None, None
        for line in lines:
            i = 0
            if not inside:
                head = re.match(r"INSERT INTO `\w+` VALUES", line)
                if not head:
                    continue
                inside, i = True, head.end()
            while i < len(line) and inside:
                ch = line[i]
                if ch == "'":
                    text, i = "", i + 1
                    while line[i] != "'":
                        if line[i] == "\\":
                            i += 1
                            text += ESCAPES.get(line[i], line[i])
                        else:
                            text += line[i]
                        i += 1
                    row.append(text)
                elif ch == "(":
                    row = []
                elif ch == ")":
                    rows.append(row)
                elif ch == ";":
                    inside = False
                elif ch not in ", \t":
                    word = re.match(r"[^,)\s]+", line[i:])[0]
                    row.append(None if word == "NULL" else word)
                    i += len(word) - 1
                i += 1
    return tables


def broken_rule(column, value):
    _, kind, size, scale, rest = column
    if value is None:
        return "not_null" if "NOT NULL" in rest else None
    if kind in ("char", "varchar"):
        return "width" if len(value) > int(size) else None
    if kind == "decimal":
        return "range" if len(value.lstrip("-0").partition(".")[0]) > int(size) - int(scale) else None
    if kind == "date":
        try:
            return None if value == "0000-00-00" or datetime.date.fromisoformat(value) else None
        except ValueError:
            return "date"
    reach = 1 << 8 * B.INTEGER_BYTES[kind] - 1
    return None if -reach <= int(value) < reach else "range"


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir"])
def book(request):
    folder = request.getfixturevalue(request.param)
    return folder, read_book(folder)


def good_rows(book, table):
    columns, rows = book[table]
    names = [c[0] for c in columns]
    return [dict(zip(names, r)) for r in rows if not any(map(broken_rule, columns, r))]


def test_violations(spark, book):
    folder, tables = book
    wanted = collections.Counter((table, column[0], rule) for table, (columns, rows) in tables.items() for row in rows
                                 for column, value in zip(columns, row) if (rule := broken_rule(column, value)))
    assert {tuple(r)[:3]: r.violations for r in B.dump_value_audit(spark, folder).collect()} == wanted and wanted


def test_code_lists(spark, book):
    folder, tables = book
    wanted = []
    for table in tables:
        if table.startswith("dim_"):
            name = table[4:]
            for r in good_rows(tables, table):
                code = r["original_text"] if name == "emp_length" else list(r.values())[1]
                number = lambda key, only: int(r[key]) if name == only and r[key] else None
                wanted.append((name, int(list(r.values())[0]), code, number("grade_id", "sub_grade"), number("years", "emp_length")))
    assert sorted(map(repr, map(tuple, B.restore_code_lists(spark, folder).collect()))) == sorted(map(repr, wanted))


def test_loans(spark, book, tmp_path):
    folder, tables = book
    applications = {r["application_id"]: r for r in good_rows(tables, "application")}
    terms = {r["loan_id"]: r for r in good_rows(tables, "loan_terms")}
    code = {name: {list(r.values())[0]: list(r.values())[1] for r in good_rows(tables, f"dim_{name}")}
            for name in ("purpose", "loan_status", "grade")}
    date = lambda x: x and ("0001-01-01" if x == "0000-00-00" else x)
    wanted = set()
    for r in good_rows(tables, "loan"):
        a, t = applications.get(r["application_id"], {}), terms.get(r["loan_id"], {})
        reason = ("zero_decision_date" if date(r["decision_date"]) == "0001-01-01" else "missing_application" if not a
                  else "zero_application_date" if date(a["application_date"]) == "0001-01-01" else None)
        wanted.add((r["loan_id"], r["application_id"], reason, date(a.get("application_date")), date(r["decision_date"]),
                    code["purpose"].get(a.get("purpose_id")), code["loan_status"].get(r["loan_status_id"]),
                    code["grade"].get(r["grade_id"]), t.get("funded_amount"), t.get("int_rate")))
    got = [tuple(None if v is None else str(v) for v in r) for r in B.load_dumped_book(spark, folder, str(tmp_path)).collect()]
    assert len(got) == len(wanted) and set(got) == wanted
    aside = spark.read.parquet(str(next((tmp_path / "set_aside").iterdir())))
    assert aside.count() == sum(len(rows) - len(good_rows(tables, t)) for t, (_, rows) in tables.items())


def made_up_dump(spark, columns, *tuples):
    """A made-up dump of one table."""
    lines = ["CREATE TABLE `t` (", *columns, ");", f"INSERT INTO `t` VALUES {','.join(tuples)};"]
    return spark.createDataFrame([("t.sql", i, x) for i, x in enumerate(lines, 1)], "file_name string, line_no int, line string")


def test_each_rule(spark):
    lines = made_up_dump(spark, ["`a` tinyint NOT NULL,", "  `b` decimal(5,2) DEFAULT NULL,", "`c` varchar(3),", "`d` date", "PRIMARY KEY (`a`)"],
                         "(127,999.99,'ééé','2020-02-29')", "(128,-1000.5,'\\'\\'\\'\\'','2021-02-29')", "(NULL,NULL,NULL,NULL)",
                         "(-128,0001.0,'','0000-00-00')", "(-129,99999999999999999999999999999999999999999,'NULL','soon')")
    got = {tuple(r)[1:] for r in B.count_violations(B.checked_tuples(spark, lines)).collect()}
    assert got == {("a", "range", 2), ("a", "not_null", 1), ("b", "range", 2), ("c", "width", 2), ("d", "date", 2)}


def test_a_tuple_of_another_length_fails(spark):
    with pytest.raises(Exception, match="unreadable tuple of table t"):
        B.checked_tuples(spark, made_up_dump(spark, ["`a` int,", "`b` int"], "(1,2)", "(1,2,3)"))

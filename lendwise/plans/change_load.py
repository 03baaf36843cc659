"""Bring the stored facts up to date from changed source rows.

The source keeps a log of changed ``loan`` and ``payment_status`` rows. Only the
loans it names are computed anew, from only their own source rows, and only the parts
of the facts that hold them are rewritten. The commit that publishes both facts also
records up to which time changes are in them, so a rerun finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendwise.operators.broadcast import broadcast_if_small
from lendwise.plans import warehouse as W
from lendwise.schemas import APPLICATION_SATELLITES, LOAN_KEYED
from lendwise.session import in_parallel, materialize, run_dir
from lendwise.sources.tables import SourceTables

CHANGED_TABLES = ("loan", "payment_status")


def latest_changes(changes: DataFrame, since: str) -> DataFrame:
    """The last change of each loan after ``since``; repeated rows count once."""
    new = changes.where(F.col("modified_at") > F.lit(since).cast("timestamp_ntz"))
    row = F.struct(*[c for c in changes.columns if c != "loan_id"])
    return new.groupBy("loan_id").agg(F.max_by(row, "modified_at").alias("row")).select("loan_id", "row.*")


def source_of_changed_loans(t: SourceTables, latest: dict[str, DataFrame]) -> SourceTables:
    """The changed source, reduced to the rows that the changed loans need."""
    loans = broadcast_if_small(_loan_ids(*latest.values()))
    frames = {}
    for name in LOAN_KEYED:
        rows = t.table(name)
        frames[name] = rows.join(loans, "loan_id", "left_semi")
        if name in latest:
            kept = frames[name].join(latest[name].select("loan_id"), "loan_id", "left_anti")
            frames[name] = kept.select(rows.columns).union(latest[name].where("not deleted").select(rows.columns))
    applications = broadcast_if_small(frames["loan"].select("application_id").distinct())
    for name in ("application", *APPLICATION_SATELLITES):
        frames[name] = t.table(name).join(applications, "application_id", "left_semi")
    return t.with_tables(frames)


def _loan_ids(*frames: DataFrame) -> DataFrame:
    ids = frames[0].select("loan_id")
    for frame in frames[1:]:
        ids = ids.union(frame.select("loan_id"))
    return ids.distinct()


def apply_changes(wh: W.Warehouse, t: SourceTables) -> None:
    """Apply the changes in ``t`` that the stored facts don't hold yet.

    Afterwards both facts are as a full load of the changed source would build
    them. The warehouse must have been loaded with the time of its extract.
    """
    with wh.lock():
        commit = wh.commit()
        since = commit["changes_until"]
        if since is None:
            raise ValueError("the stored facts don't say up to when they hold changes; load them with as_of first")
        latest = {name: materialize(wh.spark, latest_changes(t.table(f"{name}_changes"), since), "latest-changes")
                  for name in CHANGED_TABLES}
        until = latest["loan"].select("modified_at").union(latest["payment_status"].select("modified_at")).agg(
            F.max("modified_at").cast("string")).first()[0]
        if until is None:
            return
        changed = source_of_changed_loans(t, latest)
        _extend_calendar(wh, changed)
        # A loan's originations row doesn't depend on its payments.
        facts = {"fact_originations": (_loan_ids(latest["loan"]), W.build_fact_originations),
                 "fact_performance_snapshot": (_loan_ids(*latest.values()), W.build_fact_performance)}
        staged = in_parallel(*(lambda name=name, ids=ids, build=build: _rewrite_parts(
            wh, name, commit["facts"][name], ids, build(wh, changed)) for name, (ids, build) in facts.items()))
        wh.publish(dict(zip(facts, staged)), until)


def _rewrite_parts(wh: W.Warehouse, name: str, stored: dict, changed: DataFrame, rows: DataFrame) -> dict:
    """Replace the changed loans' rows in the parts that hold them; other parts keep their version."""
    parts = stored["parts"]
    touched = {str(r[0]) for r in changed.select(W.part_of_loan(parts)).distinct().collect()}
    versions = stored["versions"]
    old = wh.read_parts(name, {p: v for p, v in versions.items() if p in touched})
    changed = broadcast_if_small(changed)
    kept = old.join(changed, "loan_id", "left_anti").select(old.columns)
    new = wh.stage(name, kept.union(rows.join(changed, "loan_id", "left_semi").select(old.columns)), parts)
    return {"parts": parts, "versions": {p: v for p, v in versions.items() if p not in touched} | new["versions"]}


def _extend_calendar(wh: W.Warehouse, changed: SourceTables) -> None:
    """Add the days that the changed rows need, without leaving a gap to those stored."""
    stored = wh.read("dim_date")
    reach = W.calendar_range(changed).crossJoin(stored.agg(F.min("full_date").alias("lo"), F.max("full_date").alias("hi")))
    days = W.calendar_days(reach.select(F.least("start_date", "hi").alias("start_date"), F.greatest("end_date", "lo").alias("end_date")))
    wh.append("dim_date", stored, days.join(stored.select("date_id"), "date_id", "left_anti"))


def load_and_apply_changes(spark: SparkSession, folder: str, root: str | None = None,
                           extracted_at: str = "2021-01-01 00:00:00") -> DataFrame:
    """Load the extract of ``extracted_at``, apply the changes logged since, and report the performance fact."""
    wh, t = W.Warehouse(spark, root or run_dir(spark, "warehouse")), SourceTables(spark, folder)
    W.full_load(wh, t, extracted_at)
    apply_changes(wh, t)
    changed = _loan_ids(*(t.table(f"{name}_changes").where(F.col("modified_at") > F.lit(extracted_at).cast("timestamp_ntz"))
                          for name in CHANGED_TABLES)).withColumn("changed", F.lit(True))
    status = wh.code_dimension("loan_status").withColumnRenamed("loan_status_code", "loan_status")
    return wh.read("fact_performance_snapshot").join(broadcast_if_small(status), "loan_status_key", "left").join(
        changed, "loan_id", "left").select("loan_id", "loan_status", "last_payment_date_id", "total_pymnt", "out_prncp",
                                           F.coalesce("changed", F.lit(False)).alias("changed"))


# The same result from a full load of the changed source.
CHANGED_PERFORMANCE_SQL = """
WITH lc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY modified_at DESC) AS i FROM loan_changes
                           WHERE modified_at > TIMESTAMP '2021-01-01') WHERE i = 1),
pc AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY loan_id ORDER BY modified_at DESC) AS i FROM payment_status_changes
                      WHERE modified_at > TIMESTAMP '2021-01-01') WHERE i = 1),
l AS (SELECT DISTINCT loan_id, decision_date, loan_status_id FROM loan WHERE loan_id NOT IN (SELECT loan_id FROM lc)
      UNION ALL SELECT loan_id, decision_date, loan_status_id FROM lc WHERE NOT deleted),
p AS (SELECT DISTINCT loan_id, last_pymnt_d, next_pymnt_d, total_pymnt, out_prncp FROM payment_status
      WHERE loan_id NOT IN (SELECT loan_id FROM pc)
      UNION ALL SELECT loan_id, last_pymnt_d, next_pymnt_d, total_pymnt, out_prncp FROM pc WHERE NOT deleted),
c AS (SELECT DISTINCT code_id, code FROM code_catalog WHERE catalog = 'loan_status')
SELECT l.loan_id, c.code AS loan_status,
       (year(p.last_pymnt_d) * 10000 + month(p.last_pymnt_d) * 100 + day(p.last_pymnt_d))::INTEGER AS last_payment_date_id,
       p.total_pymnt, p.out_prncp, l.loan_id IN (SELECT loan_id FROM lc UNION SELECT loan_id FROM pc) AS changed
FROM l LEFT JOIN c ON c.code_id = l.loan_status_id
LEFT JOIN p ON p.loan_id = l.loan_id AND (p.last_pymnt_d IS NULL OR p.last_pymnt_d > DATE '0001-01-01')
           AND (p.next_pymnt_d IS NULL OR p.next_pymnt_d > DATE '0001-01-01')
WHERE l.decision_date IS NULL OR l.decision_date > DATE '0001-01-01'
"""

"""Headlines of the risk reports, the metrics document and the reporting refresh.

Headlines are computed from the rounded, selected report rows, as the
dashboard shows them. Reports hold at most a few dozen rows, so their
headline aggregates are tiny; the five arrays of the document are combined
as scalar subqueries into one row, with no join between them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendwise.functions.numbers import relative_change
from lendwise.plans import risk_reports as R
from lendwise.plans.wide_frame import build_wide_frame
from lendwise.session import in_parallel, materialize, run_dir
from lendwise.sources import storage
from lendwise.sources.tables import SourceTables

# One sentence per report with the figures a reader acts on, and what to say when there are too few rows.
HEADLINE_TEXT = {
    "q1": "%d to %d: mean loan %s, mean interest rate %s, share of high-risk grades %s.",
    "q1_thin": "Fewer than two years of loans: no trend.",
    "q2": "Largest loans paid back well: USD %s on average, grade %s, state %s, home %s.",
    "q2_thin": "No loans paid back well enough to rank segments.",
    "q3": "Late payment by purpose: highest for %s (%s). Charge-offs: lowest for %s (%s).",
    "q3_thin": "No purpose has enough loans to compare.",
    "q4": "Late payment by debt-to-income band: %s at %s %% (highest), %s at %s %% (lowest).",
    "q4_thin": "No loans with a usable debt-to-income ratio.",
    "q5": "Default rate by state: highest in %s (%s), lowest in %s (%s, with %s recovered).",
    "q5_thin": "No state has enough volume to compare.",
}


def _pct(c: Column) -> Column:
    """Signed percentage with one decimal, e.g. '+12.3%'; 'unknown' when missing."""
    return F.coalesce(F.format_string("%+.1f%%", F.round(c * 100, 1)), F.lit("unknown"))


def _share(c: Column) -> Column:
    return F.coalesce(F.format_string("%.1f%%", F.round(c * 100, 1)), F.lit("unknown"))


def _money(c: Column) -> Column:
    return F.format_number(F.round(c, 0), 0)


def _positions(report: DataFrame, order: list[Column]) -> DataFrame:
    """Report rows with their display position (the report has few rows)."""
    return report.withColumn("pos", F.row_number().over(Window.orderBy(*order)))


def _first_of(metric: str, lowest: bool) -> Column:
    """The whole row with the lowest or highest ``metric``; the first row wins a tie."""
    if lowest:
        return F.min_by(F.struct("*"), F.struct(F.col(metric), F.col("pos")))
    return F.max_by(F.struct("*"), F.struct(F.col(metric), -F.col("pos")))


def trend_change(trend: DataFrame) -> DataFrame:
    """First and last year of the rounded trend and the changes between them; empty below two rows."""
    cols = F.struct("year", "avg_funded", "avg_rate", "high_risk_share")
    agg = trend.agg(F.count(F.lit(1)).alias("n"), F.min_by(cols, F.col("year")).alias("f"),
                    F.max_by(cols, F.col("year")).alias("l")).filter(F.col("n") >= 2)
    return agg.select(
        F.col("f.year").alias("first_year"), F.col("l.year").alias("last_year"),
        relative_change(F.col("f.avg_funded"), F.col("l.avg_funded")).alias("funded_change"),
        relative_change(F.col("f.avg_rate"), F.col("l.avg_rate")).alias("rate_change"),
        (F.col("l.high_risk_share") - F.col("f.high_risk_share")).alias("risk_share_change"))


def trend_headline(spark: SparkSession, folder: str) -> DataFrame:
    """Change in mean amount, mean rate and high-risk share from the first to the last trend year."""
    return trend_change(R.yearly_trend(build_wide_frame(SourceTables(spark, folder), *R.TREND_COLUMNS)))


def _headline_row(report: str, agg: DataFrame, sentence: Column) -> DataFrame:
    """One row ``(report, headline)``; the fixed sentence when the report has no rows."""
    present = agg.filter(F.col("n") > 0) if "n" in agg.columns else agg
    text = F.coalesce(present.select(sentence).scalar(), F.lit(HEADLINE_TEXT[f"{report}_thin"]))
    return agg.sparkSession.range(1).select(F.lit(report).alias("report"), text.alias("headline"))


def build_headlines(reports: dict[str, DataFrame]) -> DataFrame:
    """One headline sentence per report, from its rounded rows."""
    q1 = trend_change(reports["q1"])
    s1 = F.format_string(HEADLINE_TEXT["q1"], "first_year", "last_year", _pct(F.col("funded_change")),
                         _pct(F.col("rate_change")), _pct(F.col("risk_share_change")))

    q2 = _positions(reports["q2"], [F.col("avg_funded").desc(), F.col("state_code"), F.col("grade_code")]) \
        .agg(F.count(F.lit(1)).alias("n"), F.min_by(F.struct("*"), F.col("pos")).alias("x"))
    s2 = F.format_string(HEADLINE_TEXT["q2"], _money(F.col("x.avg_funded")), "x.grade_code", "x.state_code",
                         "x.home_ownership")

    q3 = _positions(reports["q3"], [F.col("loans").desc(), F.col("purpose")]).agg(
        F.count(F.lit(1)).alias("n"), _first_of("delinquency_rate", lowest=False).alias("w"),
        _first_of("chargeoff_rate", lowest=True).alias("b"))
    s3 = F.format_string(HEADLINE_TEXT["q3"], F.col("w.purpose"), _share(F.col("w.delinquency_rate")),
                         F.col("b.purpose"), _share(F.col("b.chargeoff_rate")))

    q4 = _positions(reports["q4"], [F.col("bucket_low")]).agg(
        F.count(F.lit(1)).alias("n"), _first_of("delinquency_rate", lowest=False).alias("p"),
        _first_of("delinquency_rate", lowest=True).alias("b"))
    s4 = F.format_string(HEADLINE_TEXT["q4"], _share(F.col("p.delinquency_rate")), "p.bucket",
                         _share(F.col("b.delinquency_rate")), "b.bucket")

    q5 = _positions(reports["q5"], [F.col("state_code")]).agg(
        F.count(F.lit(1)).alias("n"), _first_of("default_rate", lowest=True).alias("b"),
        _first_of("default_rate", lowest=False).alias("w"))
    s5 = F.format_string(HEADLINE_TEXT["q5"], "w.state_code", _share(F.col("w.default_rate")), "b.state_code",
                         _share(F.col("b.default_rate")), _share(F.col("b.recovery_rate")))

    rows = [_headline_row("q1", q1, s1), _headline_row("q2", q2, s2), _headline_row("q3", q3, s3),
            _headline_row("q4", q4, s4), _headline_row("q5", q5, s5)]
    return reduce(lambda a, b: a.unionByName(b), rows)


def all_reports(wide: DataFrame) -> dict[str, DataFrame]:
    return {"q1": R.yearly_trend(wide), "q2": R.best_segments(wide), "q3": R.risk_by_purpose(wide),
            "q4": R.risk_by_dti(wide), "q5": R.risk_by_state(wide)}


def shared_wide_frame(spark: SparkSession, folder: str) -> DataFrame:
    """The wide frame written once, for jobs that run several reports over it."""
    return materialize(spark, build_wide_frame(SourceTables(spark, folder)), "wide_loan_frame")


def written_reports(spark: SparkSession, wide: DataFrame) -> dict[str, DataFrame]:
    """The five reports, each written once (concurrently) and read back.

    The document's arrays, its headlines and the row counts all read the
    reports; reading a few dozen stored rows is cheaper than re-running the
    aggregates each time.
    """
    reports = all_reports(wide)
    keys = list(reports)
    frames = in_parallel(*[(lambda k: lambda: materialize(spark, reports[k], f"report_{k}"))(k) for k in keys])
    return dict(zip(keys, frames))


def report_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """One headline sentence per risk report, from the rounded report rows."""
    return build_headlines(written_reports(spark, shared_wide_frame(spark, folder)))


# -- the metrics document -------------------------------------------------------

# Array name and row order of each report in the document ('-' marks descending).
DOCUMENT_ARRAYS = {
    "q1": ("series", ["year"]),
    "q2": ("segments", ["-avg_funded", "state_code", "grade_code"]),
    "q3": ("purposes", ["-loans", "purpose"]),
    "q4": ("buckets", ["bucket_low"]),
    "q5": ("states", ["state_code"]),
}


def _order(spec: list[str]) -> list[Column]:
    return [F.col(c[1:]).desc() if c.startswith("-") else F.col(c).asc() for c in spec]


def _report_array(report: DataFrame, order: list[Column]) -> Column:
    """The report's rows as an ordered array of structs (a one-row scalar subquery)."""
    fields = list(report.columns)
    with_pos = _positions(report, order)
    arr = with_pos.agg(F.array_sort(F.collect_list(F.struct("pos", *fields))).alias("a"))
    dropped = arr.select(F.transform("a", lambda r: F.struct(*[r[f].alias(f) for f in fields])).alias("a"))
    return F.coalesce(dropped.scalar(), F.array().cast(dropped.schema["a"].dataType))


def build_document(wide: DataFrame, source_path: str,
                   reports: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row: ``q1``..``q5`` (array and headline each) and ``meta`` (records, source_path)."""
    spark = wide.sparkSession
    reports = reports or all_reports(wide)
    headlines = build_headlines(reports)
    columns = []
    for key, (array_name, order) in DOCUMENT_ARRAYS.items():
        insight = headlines.filter(F.col("report") == key).select("headline").scalar()
        rows = reports[key]
        columns.append(F.struct(_report_array(rows, _order(order)).alias(array_name),
                                insight.alias("insight")).alias(key))
    records = wide.agg(F.count(F.lit(1))).scalar()
    meta = F.struct(records.alias("records"), F.lit(source_path).alias("source_path")).alias("meta")
    return spark.range(1).select(*columns, meta)


def document_json(document: DataFrame) -> DataFrame:
    """The document as one JSON text row; NULL fields kept, non-ASCII text unescaped."""
    return document.select(F.to_json(F.struct(*document.columns), {"ignoreNullFields": "false"}).alias("value"))


def metrics_document(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's metrics document as one row of nested report arrays and metadata."""
    wide = shared_wide_frame(spark, folder)
    return build_document(wide, folder, written_reports(spark, wide))


def refresh_reports(spark: SparkSession, t: SourceTables, output_root: str, source_path: str) -> DataFrame:
    """Build the wide frame once, run the five reports and write the metrics document.

    The wide frame is written once under ``output_root`` and every report
    reads that copy, which also cuts the lineage of the 13-join plan. The
    document is written as a new version of ``metrics_document`` and becomes
    current only when complete. Returns row counts per report plus ``meta``.
    """
    wide_path = storage.write_table(build_wide_frame(t), output_root, "wide_loan_frame")
    wide = spark.read.parquet(wide_path)
    reports = written_reports(spark, wide)
    document = build_document(wide, source_path, reports)
    storage.write_text_document(spark, document_json(document), output_root, "metrics_document")
    counts = [rep.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(k).alias("report"), "rows")
              for k, rep in reports.items()]
    counts.append(wide.agg(F.count(F.lit(1)).alias("rows")).select(F.lit("meta").alias("report"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def risk_reports_refresh(spark: SparkSession, folder: str, output_root: str | None = None) -> DataFrame:
    """Reporting entry point: wide frame once, five reports, one metrics document."""
    root = output_root or run_dir(spark, "reports")
    return refresh_reports(spark, SourceTables(spark, folder), root, folder)


TREND_HEADLINE_SQL = f"""
WITH q AS ({R.YEARLY_TREND_SQL}),
e AS (SELECT count(*) AS n, min(year) AS fy, max(year) AS ly FROM q),
f AS (SELECT q.* FROM q JOIN e ON q.year = e.fy), l AS (SELECT q.* FROM q JOIN e ON q.year = e.ly)
SELECT f.year AS first_year, l.year AS last_year,
       CASE WHEN abs(f.avg_funded) > 1e-8 THEN (l.avg_funded - f.avg_funded) / f.avg_funded END AS funded_change,
       CASE WHEN abs(f.avg_rate) > 1e-8 THEN (l.avg_rate - f.avg_rate) / f.avg_rate END AS rate_change,
       l.high_risk_share - f.high_risk_share AS risk_share_change
FROM f, l, e WHERE e.n >= 2
"""

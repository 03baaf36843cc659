"""Headlines, the metrics document and the reporting refresh."""

from __future__ import annotations

import glob
import json
import os

from lendwise.plans import headlines as H
from lendwise.plans import risk_reports as R
from tests.conftest import assert_same_rows


def test_trend_headline_matches_duckdb(spark, medium_dir):
    assert_same_rows(H.trend_headline(spark, medium_dir), medium_dir, H.TREND_HEADLINE_SQL)


def test_headline_per_report_with_fixed_sentence_when_thin(spark, small_dir):
    rows = {r.report: r.headline for r in H.report_headlines(spark, small_dir).collect()}
    assert sorted(rows) == ["q1", "q2", "q3", "q4", "q5"]
    if R.best_segments_report(spark, small_dir).count() == 0:
        assert rows["q2"] == H.HEADLINE_TEXT["q2_thin"]
    assert all("null" not in text for text in rows.values())


def test_headlines_quote_the_rounded_rows(spark, medium_dir):
    rows = {r.report: r.headline for r in H.report_headlines(spark, medium_dir).collect()}
    purposes = R.risk_by_purpose_report(spark, medium_dir).collect()
    worst = max(purposes, key=lambda r: r.delinquency_rate)
    share = lambda x: f"{round(x * 100, 1):.1f}%"
    assert f"highest for {worst.purpose} ({share(worst.delinquency_rate)})" in rows["q3"]
    trend = H.trend_headline(spark, medium_dir).first()
    assert rows["q1"].startswith(f"{trend.first_year} to {trend.last_year}: mean loan {trend.funded_change * 100:+.1f}%")
    segments = R.best_segments_report(spark, medium_dir).collect()
    assert not segments or f"USD {max(r.avg_funded for r in segments):,.0f} on average" in rows["q2"]
    bands = R.risk_by_dti_report(spark, medium_dir).collect()
    assert f"band: {share(max(r.delinquency_rate for r in bands))} at " in rows["q4"]
    states = R.risk_by_state_report(spark, medium_dir).collect()
    assert share(max(r.default_rate for r in states)) in rows["q5"] and share(min(r.default_rate for r in states)) in rows["q5"]


def test_document_shape(spark, medium_dir):
    doc = H.metrics_document(spark, medium_dir).first().asDict(recursive=True)
    assert set(doc) == {"q1", "q2", "q3", "q4", "q5", "meta"}
    arrays = {"q1": "series", "q2": "segments", "q3": "purposes", "q4": "buckets", "q5": "states"}
    jobs = {"q1": R.yearly_trend_report, "q2": R.best_segments_report, "q3": R.risk_by_purpose_report,
            "q4": R.risk_by_dti_report, "q5": R.risk_by_state_report}
    for key, name in arrays.items():
        assert len(doc[key][name]) == jobs[key](spark, medium_dir).count()
        assert isinstance(doc[key]["insight"], str) and doc[key]["insight"]
    years = [r["year"] for r in doc["q1"]["series"]]
    assert years == sorted(years)
    assert doc["meta"]["records"] > 0


def test_refresh_writes_one_utf8_document(spark, medium_dir, tmp_path):
    counts = {r.report: r.rows for r in H.risk_reports_refresh(spark, medium_dir, str(tmp_path)).collect()}
    assert set(counts) == {"q1", "q2", "q3", "q4", "q5", "meta"}
    files = glob.glob(os.path.join(str(tmp_path), "metrics_document", "*", "part-*"))
    assert len(files) == 1
    text = open(files[0], encoding="utf-8").read()
    doc = json.loads(text)
    assert len(doc["q5"]["states"]) == counts["q5"]
    assert doc["meta"]["records"] == counts["meta"]
    # Non-ASCII labels stay unescaped in the text.
    assert "\\u00" not in text
    first_again = H.risk_reports_refresh(spark, medium_dir, str(tmp_path)).collect()
    assert {r.report: r.rows for r in first_again} == counts


def test_written_document_parses_back_to_the_same_structure(spark, medium_dir, tmp_path):
    from pyspark.sql import functions as F
    H.risk_reports_refresh(spark, medium_dir, str(tmp_path)).collect()
    files = glob.glob(os.path.join(str(tmp_path), "metrics_document", "*", "part-*"))
    document = H.build_document(spark.read.parquet(glob.glob(os.path.join(str(tmp_path), "wide_loan_frame", "*"))[0]),
                                medium_dir)
    parsed = spark.read.text(files[0]).select(F.from_json("value", document.schema).alias("d")).select("d.*")
    assert parsed.first().asDict(recursive=True) == document.first().asDict(recursive=True)

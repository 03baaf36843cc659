"""The star-schema warehouse: calendar, dimensions, two facts, full and incremental loads.

Dimensions are insert-only: unseen natural keys get new surrogate keys above
the current maximum, and stored members never change. Facts are rebuilt from
the source in one Catalyst plan each: loan-keyed inputs meet on ``loan_id``,
application-keyed inputs on ``application_id``, and every code or dimension
lookup is a broadcast hash join of a size-checked map. Every table write is a
new version that becomes current only when complete (see
:mod:`lendwise.sources.storage`). The facts are stored in parts by a hash of
``loan_id``; one small commit file names the current version of every part of
both, so they change together or not at all.

A :class:`Warehouse` either stores its tables under a root folder, or (with
no root) keeps them as lazy frames, as if loaded into an empty warehouse; the
second form serves read-only analyses that need the facts but no stored copy.
"""

from __future__ import annotations

import json
import threading
import time
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendwise.functions.dates import date_key, is_valid_date, is_valid_or_null
from lendwise.operators.broadcast import broadcast_if_small
from lendwise.operators.grain import one_row_per_key
from lendwise.operators.merge import insert_if_absent, upsert
from lendwise.schemas import CATALOGS, CODE_DIMENSIONS
from lendwise.session import in_parallel
from lendwise.sources import storage
from lendwise.sources.tables import SourceTables, code_list_key

# Calendar used when the source holds no valid date at all.
DEFAULT_CALENDAR = ("2007-01-01", "2030-12-31")
# Days added before the earliest and after the latest source date.
CALENDAR_PADDING_DAYS = 365

DDL = {
    "dim_code": "dimension string, member_key int, code string",
    "dim_employment_length": "employment_length_key int, original_text string, years tinyint",
    "dim_sub_grade": "sub_grade_key int, sub_grade_code string, grade_key int, grade_code string",
    "dim_location": "location_key int, state_code string, zip3 string",
    "dim_date": (
        "date_id int, full_date date, year smallint, quarter tinyint, quarter_name string, month tinyint, "
        "month_name string, day tinyint, day_of_week tinyint, day_name string, week_of_year tinyint"
    ),
    "fact_originations": (
        "loan_id bigint, application_id bigint, application_date_id int, decision_date_id int, "
        "purpose_key int, application_type_key int, verification_status_key int, policy_code_key int, "
        "disbursement_method_key int, grade_key int, sub_grade_key int, term_key int, "
        "home_ownership_key int, employment_length_key int, location_key int, requested_amount int, "
        "funded_amount int, funded_amount_inv int, installment decimal(14,2), int_rate decimal(6,2), "
        "annual_inc decimal(14,2), annual_inc_joint decimal(14,2), dti decimal(6,2), dti_joint decimal(6,2), "
        "inq_last_6mths smallint, delinq_2yrs smallint, mths_since_last_delinq smallint, "
        "mths_since_recent_inq smallint, pub_rec smallint, total_acc smallint, open_acc smallint, "
        "revol_bal int, revol_util decimal(6,1)"
    ),
    "fact_performance_snapshot": (
        "loan_id bigint, loan_status_key int, last_payment_date_id int, next_payment_date_id int, "
        "last_pymnt_amnt decimal(14,2), total_pymnt decimal(16,2), total_pymnt_inv decimal(16,2), "
        "total_rec_prncp decimal(16,2), total_rec_int decimal(16,2), total_rec_late_fee decimal(14,2), "
        "recoveries decimal(14,2), collection_recovery_fee decimal(14,2), out_prncp decimal(16,2), "
        "out_prncp_inv decimal(16,2), pymnt_plan tinyint, settlement_status_key int, "
        "debt_settlement_flag tinyint, settlement_amount decimal(14,2), settlement_percentage decimal(6,2), "
        "settlement_date_id int, hardship_type_key int, hardship_status_key int, "
        "hardship_loan_status_key int, hardship_amount decimal(14,2), hardship_start_date_id int, "
        "hardship_end_date_id int, payment_plan_start_date_id int, deferral_term smallint, "
        "hardship_length smallint, hardship_dpd smallint"
    ),
}


def schema(name: str) -> T.StructType:
    return T._parse_datatype_string(DDL[name])


def _columns(name: str) -> list[str]:
    return [f.name for f in schema(name).fields]


FACTS = ("fact_originations", "fact_performance_snapshot")


class WriterBusyError(RuntimeError):
    """Another load holds the warehouse's writer lock, or has taken it over."""


class Warehouse:
    """The warehouse tables, stored under ``root`` or kept in memory when ``root`` is None.

    ``code_collation`` (for example ``"UNICODE_CI_AI"``) makes the code
    dimensions compare codes under that collation, for a source that respells a
    code between loads: 'Cash' and 'cash' are then one member with one key.
    By default codes compare exactly, as the source keeps them unique.

    ``fact_parts`` is the number of parts that newly loaded facts are stored in. Choose it so
    that a part has some hundred megabytes; changes rewrite whole parts.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, code_collation: str | None = None,
                 fact_parts: int = 8):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self.code_collation = code_collation
        self.fact_parts = fact_parts
        self.claim: _Lock | None = None
        self._memory: dict[str, DataFrame] = {}

    def read(self, name: str) -> DataFrame:
        if self.root and name in FACTS and name in (commit := self.commit())["facts"]:
            return self.read_parts(name, commit["facts"][name]["versions"])
        if self.root is None:
            stored = self._memory.get(name)
            return stored if stored is not None else self.spark.createDataFrame([], schema(name))
        return storage.read_table(self.spark, self.root, name, schema(name))

    def write(self, name: str, frame: DataFrame) -> None:
        frame = frame.select(*_columns(name))
        if self.root is None:
            self._memory[name] = frame
        elif name in FACTS:
            self.publish({name: self.stage(name, frame)})
        else:
            storage.write_table(frame, self.root, name)

    # -- facts ---------------------------------------------------------------

    def commit(self) -> dict:
        """The current commit: per fact the number of parts and each filled part's version, and ``changes_until``."""
        files = [f for f in storage.list_children(self.spark, f"{self.root}/_commits") if not f.startswith(".")]
        if not files:
            return {"facts": {}, "changes_until": None}
        return json.loads(storage.read_small_file(self.spark, f"{self.root}/_commits/{files[-1]}"))

    def read_parts(self, name: str, versions: dict[str, str]) -> DataFrame:
        """The rows of some parts of a fact; ``versions`` maps a part to its version."""
        paths = [f"{storage.table_path(self.root, name)}/{version}/part={part}" for part, version in versions.items()]
        return self.spark.read.schema(schema(name)).parquet(*paths) if paths else self.spark.createDataFrame([], schema(name))

    def stage(self, name: str, frame: DataFrame, parts: int | None = None) -> dict:
        """Write rows of a fact without publishing them; returns what a commit says about them.

        A large part is written by several tasks, each with a file of its own.
        """
        parts = parts or self.fact_parts
        frame = frame.select(*_columns(name)).withColumn("part", part_of_loan(parts))
        path = storage.write_table(frame.hint("rebalance", F.col("part")), self.root, name, partition_by=["part"])
        filled = [c.removeprefix("part=") for c in storage.list_children(self.spark, path) if c.startswith("part=")]
        return {"parts": parts, "versions": dict.fromkeys(filled, path.rpartition("/")[2])}

    def publish(self, facts: dict[str, dict], changes_until: str | None = None) -> None:
        """Make staged facts current, all at once; ``changes_until`` says up to when source changes are in them."""
        if self.claim:
            self.claim.check()
        content = {"facts": self.commit()["facts"] | facts, "changes_until": changes_until}
        storage.write_small_file(self.spark, f"{self.root}/_commits/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}.json",
                                 json.dumps(content))

    def replace_facts(self, facts: dict[str, DataFrame], changes_until: str | None = None) -> None:
        """Write facts side by side and publish them together; if one fails, all keep their content."""
        if self.root is None:
            for name, frame in facts.items():
                self.write(name, frame)
            return
        staged = in_parallel(*(lambda name=name, frame=frame: self.stage(name, frame) for name, frame in facts.items()))
        self.publish(dict(zip(facts, staged)), changes_until)

    def is_new(self, name: str) -> bool:
        """True for a table of an in-memory warehouse that holds nothing yet."""
        return self.root is None and name not in self._memory

    def append(self, name: str, existing: DataFrame, new: DataFrame) -> None:
        """Store ``existing`` plus ``new`` as the next version, if ``new`` has rows.

        The new rows are cached between the emptiness check and the write, so
        their plan runs once; a table of an empty in-memory warehouse skips
        the check.
        """
        new = new.select(*existing.columns)
        if self.is_new(name):
            self.write(name, new)
            return
        new = new.cache()
        try:
            if not new.isEmpty():
                self.write(name, existing.unionByName(new))
        finally:
            new.unpersist()

    def code_dimension(self, name: str) -> DataFrame:
        """``(<name>_key, <name>_code)`` of one single-code dimension."""
        return self.read("dim_code").filter(F.col("dimension") == name).select(
            F.col("member_key").alias(f"{name}_key"), F.col("code").alias(f"{name}_code"))

    # -- writer lock -------------------------------------------------------

    def lock(self) -> "_Lock":
        return _Lock(self)


def part_of_loan(parts: int) -> Column:
    """The part of a fact that holds a loan."""
    return F.pmod(F.xxhash64("loan_id"), F.lit(parts)).cast("int")


class _Lock:
    """One load's claim on the warehouse.

    Each writer creates its own marker ``_writers/<time>-<token>`` and then
    looks for markers of other writers younger than ``ttl_seconds``; if it
    finds one, it withdraws its own marker and refuses to run. While it works,
    it replaces its marker by a newer one several times in that span. A marker left
    by a writer that died soon ages past the limit and is then ignored, never
    deleted: each writer removes only markers it made. A writer that could not
    renew its marker in time has lost its claim, and :meth:`check` keeps it from publishing.
    """

    def __init__(self, wh: Warehouse, ttl_seconds: float = 300):
        self.wh = wh
        self.ttl = ttl_seconds
        self.folder = f"{wh.root}/_writers" if wh.root else None
        self.token = uuid.uuid4().hex
        self._done = threading.Event()

    def _mark(self) -> None:
        """Put up a marker with the current time, then take the previous one down."""
        now = time.time_ns()
        fs, marker = storage._fs(self.wh.spark, f"{self.folder}/{now:020d}-{self.token}")
        fs.mkdirs(marker.getParent())
        fs.createNewFile(marker)
        previous, self._marker, self._renewed = getattr(self, "_marker", None), marker, now
        if previous:
            fs.delete(previous, False)

    def _keep(self) -> None:
        while not self._done.wait(self.ttl / 5):
            try:
                self._mark()
            except Exception:  # tried again soon; the claim lapses if that fails too
                continue

    def _others(self) -> list[str]:
        oldest = time.time_ns() - int(self.ttl * 1_000_000_000)
        return [m for m in storage.list_children(self.wh.spark, self.folder)
                if not m.endswith(self.token) and int(m.split("-")[0]) > oldest]

    def check(self) -> None:
        """Raise an error if the claim lapsed."""
        if self.folder and time.time_ns() - self._renewed > self.ttl * 1_000_000_000:
            raise WriterBusyError(f"this load's claim on {self.wh.root} has lapsed")

    def __enter__(self):
        if self.folder is None:
            return self
        self._mark()
        if self._others():
            self._release()
            raise WriterBusyError(f"warehouse {self.wh.root} is being loaded by another writer")
        self._thread = threading.Thread(target=self._keep, daemon=True)
        self._thread.start()
        self.wh.claim = self
        return self

    def _release(self) -> None:
        storage._fs(self.wh.spark, self.folder)[0].delete(self._marker, False)

    def __exit__(self, *exc):
        if self.folder is not None:
            self._done.set()
            self._thread.join()
            self.wh.claim = None
            self._release()
        return False


# -- calendar -------------------------------------------------------------------

CALENDAR_SOURCES = {
    "application": ("application_date",),
    "loan": ("decision_date",),
    "payment_status": ("last_pymnt_d", "next_pymnt_d"),
    "settlement_case": ("settlement_date",),
    "hardship_case": ("hardship_start_date", "hardship_end_date", "payment_plan_start_date"),
}


def calendar_range(t: SourceTables) -> DataFrame:
    """One row ``(start_date, end_date)``: the span of valid source dates, padded on both sides."""
    extremes = []
    for table, columns in CALENDAR_SOURCES.items():
        for c in columns:
            d = F.when(is_valid_date(F.col(c)), F.col(c))
            extremes.append(t.table(table).agg(F.min(d).alias("lo"), F.max(d).alias("hi")))
    both = reduce(lambda a, b: a.unionByName(b), extremes).agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    start_default, end_default = (F.lit(x).cast("date") for x in DEFAULT_CALENDAR)
    return both.select(
        F.coalesce(F.date_sub("lo", CALENDAR_PADDING_DAYS), start_default).alias("start_date"),
        F.coalesce(F.date_add("hi", CALENDAR_PADDING_DAYS), end_default).alias("end_date"))


def calendar_days(date_range: DataFrame) -> DataFrame:
    """One calendar row per day of the range (bounded by the span of dates, not by data volume)."""
    days = date_range.select(F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY")))
                             .alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d).alias("date_id"), d.alias("full_date"),
        F.year(d).cast("smallint").alias("year"),
        F.quarter(d).cast("tinyint").alias("quarter"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        F.month(d).cast("tinyint").alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.dayofmonth(d).cast("tinyint").alias("day"),
        F.dayofweek(d).cast("tinyint").alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.weekofyear(d).cast("tinyint").alias("week_of_year"),
    )


def extend_date_dimension(wh: Warehouse, t: SourceTables) -> DataFrame:
    """Add the days of the needed range that the calendar lacks; the calendar only grows."""
    existing = wh.read("dim_date")
    new = calendar_days(calendar_range(t))
    if not wh.is_new("dim_date"):
        new = new.join(existing.select("date_id"), "date_id", "left_anti")
    wh.append("dim_date", existing, new)
    return wh.read("dim_date")


# -- dimensions ---------------------------------------------------------------------

def extend_code_dimensions(wh: Warehouse, t: SourceTables) -> DataFrame:
    """Insert unseen codes into the thirteen single-code dimensions (one table, keyed per dimension)."""
    names = [d.catalog for d in CODE_DIMENSIONS]
    incoming = t.table("code_catalog").filter(F.col("catalog").isin(names)).select(
        F.col("catalog").alias("dimension"), "code")
    existing = wh.read("dim_code")
    collated = {"code": wh.code_collation} if wh.code_collation else None
    new = insert_if_absent(existing, incoming, "member_key", ["code"], partition_by=["dimension"],
                           existing_is_empty=wh.is_new("dim_code"), collated=collated)
    wh.append("dim_code", existing, new)
    return wh.read("dim_code")


def extend_employment_length(wh: Warehouse, t: SourceTables) -> DataFrame:
    """Insert unseen employment-length texts; the ``years`` attribute is never updated."""
    incoming = t.codes("emp_length", "years").select(F.col("code").alias("original_text"), "years")
    existing = wh.read("dim_employment_length")
    new = insert_if_absent(existing, incoming, "employment_length_key", ["original_text"], ["years"],
                           existing_is_empty=wh.is_new("dim_employment_length"))
    wh.append("dim_employment_length", existing, new)
    return wh.read("dim_employment_length")


def extend_sub_grade(wh: Warehouse, t: SourceTables) -> DataFrame:
    """Insert unseen sub-grades, each linked to the warehouse key of its parent grade."""
    subs = t.codes("sub_grade", "parent_id").select(F.col("code").alias("sub_grade_code"), "parent_id")
    grades = t.codes("grade").select(F.col("code_id").alias("parent_id"), F.col("code").alias("grade_code"))
    grade_dim = wh.code_dimension("grade")
    incoming = (subs.join(grades, "parent_id").join(F.broadcast(grade_dim), "grade_code")
                .select("sub_grade_code", "grade_key", "grade_code"))
    existing = wh.read("dim_sub_grade")
    new = insert_if_absent(existing, incoming, "sub_grade_key", ["sub_grade_code"], ["grade_key", "grade_code"],
                           existing_is_empty=wh.is_new("dim_sub_grade"))
    wh.append("dim_sub_grade", existing, new)
    return wh.read("dim_sub_grade")


def address_codes(t: SourceTables) -> DataFrame:
    """``(application_id, state_code, zip3)`` of every address row; unmatched ids give NULL."""
    addr = t.application_address.select("application_id", "state_id", "zip3_id")
    states = t.codes("state").select(F.col("code_id").alias("state_id"), F.col("code").alias("state_code"))
    zips = t.codes("zip3").select(F.col("code_id").alias("zip3_id"), F.col("code").alias("zip3"))
    return addr.join(states, "state_id", "left").join(zips, "zip3_id", "left").select(
        "application_id", "state_code", "zip3")


def extend_location(wh: Warehouse, t: SourceTables) -> DataFrame:
    """Insert unseen ``(state_code, zip3)`` pairs used by addresses; NULL parts compare equal."""
    # Distinct id pairs first (map-side), then decode only those.
    pairs = t.application_address.select("state_id", "zip3_id").distinct()
    states = t.codes("state").select(F.col("code_id").alias("state_id"), F.col("code").alias("state_code"))
    zips = t.codes("zip3").select(F.col("code_id").alias("zip3_id"), F.col("code").alias("zip3"))
    incoming = pairs.join(states, "state_id", "left").join(zips, "zip3_id", "left").select("state_code", "zip3")
    existing = wh.read("dim_location")
    new = insert_if_absent(existing, incoming, "location_key", ["state_code", "zip3"],
                           existing_is_empty=wh.is_new("dim_location"))
    wh.append("dim_location", existing, new)
    return wh.read("dim_location")


def extend_dimensions(wh: Warehouse, t: SourceTables) -> None:
    """Calendar, code dimensions then sub-grade (which needs grade), employment length and location.

    The four independent chains run concurrently.
    """
    def codes_then_sub_grades():
        extend_code_dimensions(wh, t)
        extend_sub_grade(wh, t)

    in_parallel(lambda: extend_date_dimension(wh, t), codes_then_sub_grades,
                lambda: extend_employment_length(wh, t), lambda: extend_location(wh, t))


# -- key maps ---------------------------------------------------------------------------

def dimension_key_lookup(wh: Warehouse, t: SourceTables) -> DataFrame:
    """``(list_key, member_key)``: every source code id of the code dimensions to its warehouse key.

    One small frame for all thirteen dimensions, so a fact plan broadcasts it
    once and every key lookup reuses that exchange.
    """
    names = [d.catalog for d in CODE_DIMENSIONS]
    codes = t.code_catalog.filter(F.col("catalog").isin(names)).select(
        F.col("catalog").alias("dimension"), "code_id", "code")
    dims = wh.read("dim_code")
    if wh.code_collation:
        same = (codes["dimension"] == dims["dimension"]) & (
            F.collate(codes["code"], wh.code_collation) == F.collate(dims["code"], wh.code_collation))
        keyed = codes.join(dims, same).select(codes["dimension"], "code_id", "member_key")
    else:
        keyed = codes.join(dims, ["dimension", "code"])
    position = F.array_position(F.array(*[F.lit(c) for c in CATALOGS]), F.col("dimension"))
    return broadcast_if_small(keyed.select(
        (position.cast("long") * F.lit(1 << 32) + F.col("code_id").cast("long")).alias("list_key"),
        "member_key"))


def _key_maps_for(wh: Warehouse, t: SourceTables, frame: DataFrame, specs: list[tuple[str, str]]) -> DataFrame:
    lookup = dimension_key_lookup(wh, t)
    for dimension, id_col in specs:
        tag = f"__{dimension}_list_key"
        keys = lookup.select(F.col("list_key").alias(tag), F.col("member_key").alias(f"{dimension}_key"))
        frame = frame.join(keys, code_list_key(dimension, F.col(id_col)) == F.col(tag), "left").drop(tag)
    return frame


# -- facts --------------------------------------------------------------------------

def accepted_loans(t: SourceTables) -> DataFrame:
    """Distinct loans whose decision date is NULL or valid."""
    return one_row_per_key(t.loan, "loan_id").filter(is_valid_or_null(F.col("decision_date")))


def build_fact_originations(wh: Warehouse, t: SourceTables, *columns: str) -> DataFrame:
    """One row per accepted loan with a valid-dated application: dimension keys and origination measures.

    Gives all columns of the fact, or those named; only the tables and key maps
    that a named column needs are joined.
    """
    columns = columns or _columns("fact_originations")

    def wants(*names: str) -> bool:
        return not set(names).isdisjoint(columns)

    rows = accepted_loans(t)
    if wants(*t.loan_terms.drop("loan_id").columns):
        rows = rows.join(one_row_per_key(t.loan_terms, "loan_id"), "loan_id", "left")
    rows = rows.join(t.application.filter(is_valid_date(F.col("application_date"))), "application_id")
    credit = t.credit_history.drop("earliest_cr_line", "last_credit_pull_d", "mths_since_last_record")
    for satellite in (t.applicant_financials, credit):
        if wants(*satellite.drop("application_id").columns):
            rows = rows.join(satellite, "application_id", "left")
    if wants("home_ownership_key", "employment_length_key"):
        rows = rows.join(t.employment.select("application_id", "emp_length_id", "home_ownership_id"),
                         "application_id", "left")
    if wants("location_key"):
        location = broadcast_if_small(wh.read("dim_location")).select(
            F.col("location_key"), F.col("state_code").alias("__ls"), F.col("zip3").alias("__lz"))
        rows = rows.join(address_codes(t).withColumn("__has_addr", F.lit(True)), "application_id", "left").join(
            location, F.col("__has_addr") & F.col("state_code").eqNullSafe(F.col("__ls"))
            & F.col("zip3").eqNullSafe(F.col("__lz")), "left")
    coded = ("purpose", "application_type", "verification_status", "policy_code", "disbursement_method", "grade",
             "term", "home_ownership")
    coded = [(name, f"{name}_id") for name in coded if wants(f"{name}_key")]
    if coded:
        rows = _key_maps_for(wh, t, rows, coded)
    if wants("sub_grade_key"):
        codes = t.codes("sub_grade").select(F.col("code_id").alias("sub_grade_id"),
                                            F.col("code").alias("sub_grade_code"))
        rows = rows.join(broadcast_if_small(codes.join(wh.read("dim_sub_grade"), "sub_grade_code")
                                            .select("sub_grade_id", "sub_grade_key")), "sub_grade_id", "left")
    if wants("employment_length_key"):
        codes = t.codes("emp_length").select(F.col("code_id").alias("emp_length_id"),
                                             F.col("code").alias("original_text"))
        rows = rows.join(broadcast_if_small(codes.join(wh.read("dim_employment_length"), "original_text")
                                            .select("emp_length_id", "employment_length_key")), "emp_length_id", "left")
    rows = rows.withColumn("application_date_id", date_key(F.col("application_date"))).withColumn(
        "decision_date_id", date_key(F.col("decision_date")))
    return rows.select(*columns)


def build_fact_performance(wh: Warehouse, t: SourceTables, *columns: str) -> DataFrame:
    """Latest payment, settlement and hardship state per accepted loan, with dimension keys.

    A satellite row with a zero date is ignored as a whole (its filter runs
    before the left join), so all of its columns come out NULL. Gives all columns
    of the fact, or those named; key maps of other columns are not joined, and
    Spark then drops the joins to satellites that nothing reads.
    """
    columns = columns or _columns("fact_performance_snapshot")
    pay = one_row_per_key(t.payment_status, "loan_id").filter(
        is_valid_or_null(F.col("last_pymnt_d")) & is_valid_or_null(F.col("next_pymnt_d")))
    settle = one_row_per_key(t.settlement_case, "loan_id").filter(is_valid_or_null(F.col("settlement_date")))
    hard = one_row_per_key(t.hardship_case, "loan_id").filter(
        is_valid_or_null(F.col("hardship_start_date")) & is_valid_or_null(F.col("hardship_end_date"))
        & is_valid_or_null(F.col("payment_plan_start_date")))
    rows = (accepted_loans(t).select("loan_id", "loan_status_id")
            .join(pay, "loan_id", "left").join(settle, "loan_id", "left").join(hard, "loan_id", "left"))
    coded = ("loan_status", "settlement_status", "hardship_type", "hardship_status", "hardship_loan_status")
    rows = _key_maps_for(wh, t, rows, [(name, f"{name}_id") for name in coded if f"{name}_key" in columns])
    dates = {
        "last_payment_date_id": "last_pymnt_d", "next_payment_date_id": "next_pymnt_d",
        "settlement_date_id": "settlement_date", "hardship_start_date_id": "hardship_start_date",
        "hardship_end_date_id": "hardship_end_date", "payment_plan_start_date_id": "payment_plan_start_date",
    }
    for out, src in dates.items():
        rows = rows.withColumn(out, date_key(F.col(src)))
    return rows.select(*columns)


# -- loads ----------------------------------------------------------------------------

WAREHOUSE_TABLES = (
    ["dim_date"] + [d.table for d in CODE_DIMENSIONS]
    + ["dim_employment_length", "dim_sub_grade", "dim_location", "fact_originations", "fact_performance_snapshot"]
)


def table_counts(wh: Warehouse) -> DataFrame:
    """``(table_name, rows)`` for every warehouse table, the code dimensions counted one by one."""
    present = wh.read("dim_code").groupBy("dimension").agg(F.count(F.lit(1)).alias("rows")).select(
        F.concat(F.lit("dim_"), F.col("dimension")).alias("table_name"), "rows")
    expected = wh.spark.createDataFrame([(d.table,) for d in CODE_DIMENSIONS], "table_name string")
    codes = expected.join(present, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    others = [wh.read(n).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), "rows")
              for n in ("dim_date", "dim_employment_length", "dim_sub_grade", "dim_location",
                        "fact_originations", "fact_performance_snapshot")]
    return reduce(lambda a, b: a.unionByName(b), [codes, *others])


def full_load(wh: Warehouse, t: SourceTables, as_of: str | None = None) -> DataFrame:
    """Extend calendar and dimensions, then replace both facts. Returns table row counts.

    Both facts are written completely before they become current together, so a
    failure leaves the previous ones in place and a rerun from the start
    gives the same tables and keys. ``as_of`` is the time the source was extracted,
    from which later changes can be applied.
    """
    with wh.lock():
        extend_dimensions(wh, t)
        wh.replace_facts({"fact_originations": build_fact_originations(wh, t),
                          "fact_performance_snapshot": build_fact_performance(wh, t)}, as_of)
    return table_counts(wh)


def incremental_load(wh: Warehouse, t: SourceTables, as_of: str | None = None) -> DataFrame:
    """Extend dimensions, recompute both facts and upsert them into the stored facts by loan_id.

    A recomputed loan replaces its stored row wholly (NULLs included); stored
    loans absent from the source stay; nothing is deleted. Both merged facts
    become current together.
    """
    with wh.lock():
        extend_dimensions(wh, t)
        wh.replace_facts({name: upsert(wh.read(name), build(wh, t), ["loan_id"]) for name, build in (
            ("fact_originations", build_fact_originations), ("fact_performance_snapshot", build_fact_performance))}, as_of)
    return table_counts(wh)


def ephemeral_warehouse(spark: SparkSession, t: SourceTables) -> Warehouse:
    """Dimensions as loaded into an empty warehouse, kept as lazy frames."""
    wh = Warehouse(spark)
    extend_dimensions(wh, t)
    return wh


# -- DuckDB statements of a load into an empty warehouse ------------------------------
# Keys are numbered in natural-key order (NULLs first) per dimension, as
# insert_if_absent numbers them, so the statements give the exact keys.

_CODE_DIMENSION_NAMES = ", ".join(f"'{d.catalog}'" for d in CODE_DIMENSIONS)

_DIMENSIONS_SQL = f"""
codes AS (SELECT DISTINCT catalog, code_id, code, parent_id, years FROM code_catalog),
dim_code AS (
  SELECT dimension, (row_number() OVER (PARTITION BY dimension ORDER BY code))::INTEGER AS member_key, code
  FROM (SELECT DISTINCT catalog AS dimension, code FROM codes WHERE catalog IN ({_CODE_DIMENSION_NAMES}))
),
dim_employment_length AS (
  SELECT (row_number() OVER (ORDER BY original_text))::INTEGER AS employment_length_key, original_text, years
  FROM (SELECT code AS original_text, first(years) AS years FROM codes WHERE catalog = 'emp_length' GROUP BY 1)
),
dim_sub_grade AS (
  SELECT (row_number() OVER (ORDER BY sub_grade_code))::INTEGER AS sub_grade_key, sub_grade_code,
         grade_key, grade_code
  FROM (SELECT s.code AS sub_grade_code, first(d.member_key) AS grade_key, first(g.code) AS grade_code
        FROM codes s JOIN codes g ON g.catalog = 'grade' AND g.code_id = s.parent_id
        JOIN dim_code d ON d.dimension = 'grade' AND d.code = g.code
        WHERE s.catalog = 'sub_grade' GROUP BY 1)
),
address_codes AS (
  SELECT ad.application_id, cs.code AS state_code, cz.code AS zip3
  FROM application_address ad
  LEFT JOIN codes cs ON cs.catalog = 'state' AND cs.code_id = ad.state_id
  LEFT JOIN codes cz ON cz.catalog = 'zip3' AND cz.code_id = ad.zip3_id
),
dim_location AS (
  SELECT (row_number() OVER (ORDER BY state_code NULLS FIRST, zip3 NULLS FIRST))::INTEGER AS location_key,
         state_code, zip3
  FROM (SELECT DISTINCT state_code, zip3 FROM address_codes)
)"""


def _key_map_sql(dimension: str) -> str:
    return (f"km_{dimension} AS (SELECT c.code_id, d.member_key FROM codes c JOIN dim_code d "
            f"ON d.dimension = '{dimension}' AND d.code = c.code WHERE c.catalog = '{dimension}')")


def _date_id_sql(col: str) -> str:
    return f"(year({col}) * 10000 + month({col}) * 100 + day({col}))::INTEGER"


LOAD_CODE_DIMENSIONS_SQL = f"WITH {_DIMENSIONS_SQL} SELECT dimension, member_key, code FROM dim_code"
LOAD_EMPLOYMENT_LENGTH_DIMENSION_SQL = f"WITH {_DIMENSIONS_SQL} SELECT * FROM dim_employment_length"
LOAD_SUB_GRADE_DIMENSION_SQL = f"WITH {_DIMENSIONS_SQL} SELECT * FROM dim_sub_grade"
LOAD_LOCATION_DIMENSION_SQL = f"WITH {_DIMENSIONS_SQL} SELECT * FROM dim_location"

_CALENDAR_SQL = """
dates AS (
  SELECT application_date AS d FROM application UNION ALL SELECT decision_date FROM loan
  UNION ALL SELECT last_pymnt_d FROM payment_status UNION ALL SELECT next_pymnt_d FROM payment_status
  UNION ALL SELECT settlement_date FROM settlement_case UNION ALL SELECT hardship_start_date FROM hardship_case
  UNION ALL SELECT hardship_end_date FROM hardship_case UNION ALL SELECT payment_plan_start_date FROM hardship_case
),
span AS (
  SELECT COALESCE((min(d) - INTERVAL 365 DAY)::DATE, DATE '2007-01-01') AS start_date,
         COALESCE((max(d) + INTERVAL 365 DAY)::DATE, DATE '2030-12-31') AS end_date
  FROM dates WHERE d > DATE '0001-01-01'
),
days AS (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS full_date FROM span),
dim_date AS (
  SELECT (year(full_date) * 10000 + month(full_date) * 100 + day(full_date))::INTEGER AS date_id, full_date,
         year(full_date)::SMALLINT AS year, quarter(full_date)::TINYINT AS quarter,
         'Q' || quarter(full_date)::VARCHAR AS quarter_name, month(full_date)::TINYINT AS month,
         monthname(full_date) AS month_name, day(full_date)::TINYINT AS day,
         (dayofweek(full_date) + 1)::TINYINT AS day_of_week, dayname(full_date) AS day_name,
         weekofyear(full_date)::TINYINT AS week_of_year
  FROM days
)"""

LOAD_DATE_DIMENSION_SQL = f"WITH {_CALENDAR_SQL} SELECT * FROM dim_date"

_ORIG_KEYS = [("purpose", "a.purpose_id"), ("application_type", "a.application_type_id"),
              ("verification_status", "a.verification_status_id"), ("policy_code", "a.policy_code_id"),
              ("disbursement_method", "a.disbursement_method_id"), ("grade", "l.grade_id"),
              ("term", "l.term_id"), ("home_ownership", "e.home_ownership_id")]

_FACT_ORIGINATIONS_SQL = f"""
{_DIMENSIONS_SQL},
{", ".join(_key_map_sql(d) for d, _ in _ORIG_KEYS)},
l AS (SELECT DISTINCT * FROM loan WHERE decision_date IS NULL OR decision_date > DATE '0001-01-01'),
lt AS (SELECT DISTINCT * FROM loan_terms),
fact_originations AS (
  SELECT l.loan_id, l.application_id, {_date_id_sql('a.application_date')} AS application_date_id,
         {_date_id_sql('l.decision_date')} AS decision_date_id,
         {", ".join(f"km_{d}.member_key AS {d}_key" for d, _ in _ORIG_KEYS[:6])},
         sg.sub_grade_key, km_term.member_key AS term_key, km_home_ownership.member_key AS home_ownership_key,
         el.employment_length_key, loc.location_key,
         lt.requested_amount, lt.funded_amount, lt.funded_amount_inv, lt.installment, lt.int_rate,
         f.annual_inc, f.annual_inc_joint, f.dti, f.dti_joint,
         ch.inq_last_6mths, ch.delinq_2yrs, ch.mths_since_last_delinq, ch.mths_since_recent_inq, ch.pub_rec,
         ch.total_acc, ch.open_acc, ch.revol_bal, ch.revol_util
  FROM l JOIN application a ON a.application_id = l.application_id AND a.application_date > DATE '0001-01-01'
  LEFT JOIN lt ON lt.loan_id = l.loan_id
  LEFT JOIN applicant_financials f ON f.application_id = l.application_id
  LEFT JOIN credit_history ch ON ch.application_id = l.application_id
  LEFT JOIN employment e ON e.application_id = l.application_id
  LEFT JOIN address_codes ac ON ac.application_id = l.application_id
  {" ".join(f"LEFT JOIN km_{d} ON km_{d}.code_id = {col}" for d, col in _ORIG_KEYS)}
  LEFT JOIN codes csg ON csg.catalog = 'sub_grade' AND csg.code_id = l.sub_grade_id
  LEFT JOIN dim_sub_grade sg ON sg.sub_grade_code = csg.code
  LEFT JOIN codes cel ON cel.catalog = 'emp_length' AND cel.code_id = e.emp_length_id
  LEFT JOIN dim_employment_length el ON el.original_text = cel.code
  LEFT JOIN dim_location loc ON ac.application_id IS NOT NULL
       AND loc.state_code IS NOT DISTINCT FROM ac.state_code AND loc.zip3 IS NOT DISTINCT FROM ac.zip3
)"""

LOAD_FACT_ORIGINATIONS_SQL = f"WITH {_FACT_ORIGINATIONS_SQL} SELECT * FROM fact_originations"

_PERF_KEYS = [("loan_status", "l.loan_status_id"), ("settlement_status", "s.settlement_status_id"),
              ("hardship_type", "h.hardship_type_id"), ("hardship_status", "h.hardship_status_id"),
              ("hardship_loan_status", "h.hardship_loan_status_id")]

_FACT_PERFORMANCE_SQL = f"""
{_DIMENSIONS_SQL},
{", ".join(_key_map_sql(d) for d, _ in _PERF_KEYS)},
l AS (SELECT DISTINCT * FROM loan WHERE decision_date IS NULL OR decision_date > DATE '0001-01-01'),
p AS (SELECT DISTINCT * FROM payment_status
      WHERE (last_pymnt_d IS NULL OR last_pymnt_d > DATE '0001-01-01')
        AND (next_pymnt_d IS NULL OR next_pymnt_d > DATE '0001-01-01')),
s AS (SELECT DISTINCT * FROM settlement_case WHERE settlement_date IS NULL OR settlement_date > DATE '0001-01-01'),
h AS (SELECT DISTINCT * FROM hardship_case
      WHERE (hardship_start_date IS NULL OR hardship_start_date > DATE '0001-01-01')
        AND (hardship_end_date IS NULL OR hardship_end_date > DATE '0001-01-01')
        AND (payment_plan_start_date IS NULL OR payment_plan_start_date > DATE '0001-01-01')),
fact_performance_snapshot AS (
  SELECT l.loan_id, km_loan_status.member_key AS loan_status_key,
         {_date_id_sql('p.last_pymnt_d')} AS last_payment_date_id,
         {_date_id_sql('p.next_pymnt_d')} AS next_payment_date_id,
         p.last_pymnt_amnt, p.total_pymnt, p.total_pymnt_inv, p.total_rec_prncp, p.total_rec_int,
         p.total_rec_late_fee, p.recoveries, p.collection_recovery_fee, p.out_prncp, p.out_prncp_inv,
         p.pymnt_plan, km_settlement_status.member_key AS settlement_status_key, s.debt_settlement_flag,
         s.settlement_amount, s.settlement_percentage, {_date_id_sql('s.settlement_date')} AS settlement_date_id,
         km_hardship_type.member_key AS hardship_type_key, km_hardship_status.member_key AS hardship_status_key,
         km_hardship_loan_status.member_key AS hardship_loan_status_key, h.hardship_amount,
         {_date_id_sql('h.hardship_start_date')} AS hardship_start_date_id,
         {_date_id_sql('h.hardship_end_date')} AS hardship_end_date_id,
         {_date_id_sql('h.payment_plan_start_date')} AS payment_plan_start_date_id,
         h.deferral_term, h.hardship_length, h.hardship_dpd
  FROM l LEFT JOIN p ON p.loan_id = l.loan_id LEFT JOIN s ON s.loan_id = l.loan_id
  LEFT JOIN h ON h.loan_id = l.loan_id
  {" ".join(f"LEFT JOIN km_{d} ON km_{d}.code_id = {col}" for d, col in _PERF_KEYS)}
)"""

LOAD_FACT_PERFORMANCE_SQL = f"WITH {_FACT_PERFORMANCE_SQL} SELECT * FROM fact_performance_snapshot"

FULL_WAREHOUSE_LOAD_SQL = f"""
WITH {_CALENDAR_SQL}, {_FACT_ORIGINATIONS_SQL[1:]},
{", ".join(_key_map_sql(d) for d, _ in _PERF_KEYS if d not in dict(_ORIG_KEYS))},
perf_loans AS (SELECT DISTINCT loan_id FROM loan WHERE decision_date IS NULL OR decision_date > DATE '0001-01-01'),
names AS (SELECT * FROM (VALUES {", ".join(f"('{d.catalog}')" for d in CODE_DIMENSIONS)}) v(dimension))
SELECT 'dim_' || n.dimension AS table_name, count(c.code) AS rows
FROM names n LEFT JOIN dim_code c ON c.dimension = n.dimension GROUP BY 1
UNION ALL SELECT 'dim_date', count(*) FROM dim_date
UNION ALL SELECT 'dim_employment_length', count(*) FROM dim_employment_length
UNION ALL SELECT 'dim_sub_grade', count(*) FROM dim_sub_grade
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'fact_originations', count(*) FROM fact_originations
UNION ALL SELECT 'fact_performance_snapshot', count(*) FROM perf_loans
"""


def performance_after_merge(wh: Warehouse, latest: SourceTables) -> DataFrame:
    """The stored performance fact with a flag telling whether the latest source still yields each loan.

    Loans the latest source no longer yields keep their stored row after an
    upsert; the flag tells them apart.
    """
    yielded = accepted_loans(latest).select("loan_id", F.lit(True).alias("in_latest_source"))
    return wh.read("fact_performance_snapshot").join(yielded, "loan_id", "left").select(
        "loan_id", "total_pymnt", "out_prncp", "last_payment_date_id",
        F.coalesce("in_latest_source", F.lit(False)).alias("in_latest_source"))

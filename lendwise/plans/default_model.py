"""Probability of default from origination data, with Spark ML.

Labels: 'Fully Paid' is 0; 'Charged Off' and 'Default' are 1; other statuses
are unlabeled. Features use only what is known at origination (terms, grade,
application, financials, credit history, employment, address), never the
payment state or the status itself. Training is a distributed logistic
regression; imputation, encoding and scaling are fitted on training rows only.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendwise.operators.decode import decode_many
from lendwise.operators.grain import one_row_per_key
from lendwise.operators.spread import spread
from lendwise.sources.tables import SourceTables

NUMERIC_FEATURES = [
    "int_rate", "funded_amount", "installment", "term_months", "grade_rank", "sub_grade_rank",
    "log_income", "dti", "revol_util", "open_acc", "total_acc", "inq_last_6mths", "delinq_2yrs",
    "pub_rec", "log_revol_bal", "emp_years", "installment_to_income",
]
CATEGORICAL_FEATURES = ["purpose", "home_ownership", "verification_status", "application_type"]

# The regression keeps its training rows in memory as vectors, so a task gets this many.
TRAINING_ROWS_PER_TASK = 100_000

LABELS = {"Fully Paid": 0, "Charged Off": 1, "Default": 1}


def d(name: str) -> Column:
    return F.col(name).cast("double")


def origination_features(t: SourceTables) -> DataFrame:
    """One row per distinct loan: its label (NULL when unlabeled) and origination features."""
    loans = one_row_per_key(t.loan.select("loan_id", "application_id", "loan_status_id", "grade_id",
                                          "sub_grade_id", "term_id"), "loan_id")
    terms = one_row_per_key(t.loan_terms.select("loan_id", "funded_amount", "installment", "int_rate"), "loan_id")
    app = t.application.select("application_id", "purpose_id", "verification_status_id", "application_type_id")
    fin = t.applicant_financials.select("application_id", "annual_inc", "dti")
    credit = t.credit_history.select("application_id", "revol_util", "open_acc", "total_acc", "inq_last_6mths",
                                     "delinq_2yrs", "pub_rec", "revol_bal")
    emp = t.employment.select("application_id", "emp_length_id", "home_ownership_id")
    app_side = app.join(fin, "application_id", "left").join(credit, "application_id", "left").join(
        emp, "application_id", "left")
    rows = loans.join(terms, "loan_id", "left").join(app_side, "application_id", "left")
    rows = decode_many(rows, t, [
        ("loan_status", "loan_status_id", "loan_status"), ("grade", "grade_id", "grade"),
        ("sub_grade", "sub_grade_id", "sub_grade"), ("term", "term_id", "term"),
        ("purpose", "purpose_id", "purpose"), ("home_ownership", "home_ownership_id", "home_ownership"),
        ("verification_status", "verification_status_id", "verification_status"),
        ("application_type", "application_type_id", "application_type"),
        ("emp_length", "emp_length_id", "emp_length"),
    ])
    label = F.create_map(*[F.lit(x) for kv in LABELS.items() for x in kv])[F.col("loan_status")]
    grade_rank = F.ascii(F.col("grade")) - F.ascii(F.lit("A")) + 1
    sub_rank = (F.ascii(F.substring("sub_grade", 1, 1)) - F.ascii(F.lit("A"))) * 5 + F.substring(
        "sub_grade", 2, 1).try_cast("int")
    emp_years = F.when(F.col("emp_length").startswith("<"), F.lit(0.5)).otherwise(
        F.regexp_extract("emp_length", r"(\d+)", 1).try_cast("double"))
    return rows.select(
        "loan_id", label.cast("int").alias("label"),
        d("int_rate").alias("int_rate"), d("funded_amount").alias("funded_amount"),
        d("installment").alias("installment"), F.col("term").try_cast("double").alias("term_months"),
        grade_rank.cast("double").alias("grade_rank"), sub_rank.cast("double").alias("sub_grade_rank"),
        F.log1p(F.greatest(d("annual_inc"), F.lit(0.0))).alias("log_income"),
        d("dti").alias("dti"), d("revol_util").alias("revol_util"), d("open_acc").alias("open_acc"),
        d("total_acc").alias("total_acc"), d("inq_last_6mths").alias("inq_last_6mths"),
        d("delinq_2yrs").alias("delinq_2yrs"), d("pub_rec").alias("pub_rec"),
        F.log1p(F.greatest(d("revol_bal"), F.lit(0.0))).alias("log_revol_bal"),
        emp_years.alias("emp_years"),
        F.try_divide(d("installment") * 12.0, d("annual_inc")).alias("installment_to_income"),
        *[F.coalesce(F.col(c), F.lit("missing")).alias(c) for c in CATEGORICAL_FEATURES],
    )


def default_pipeline(numeric: list[str] = NUMERIC_FEATURES, categorical: list[str] = CATEGORICAL_FEATURES,
                     reg_param: float = 0.01) -> Pipeline:
    imputed = [f"{c}_i" for c in numeric]
    stages = [Imputer(inputCols=numeric, outputCols=imputed, strategy="median")]
    stages.append(StringIndexer(inputCols=categorical, outputCols=[f"{c}_ix" for c in categorical], handleInvalid="keep"))
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in categorical],
                                outputCols=[f"{c}_oh" for c in categorical], handleInvalid="keep"))
    stages.append(VectorAssembler(inputCols=imputed + [f"{c}_oh" for c in categorical],
                                  outputCol="raw", handleInvalid="keep"))
    stages.append(StandardScaler(inputCol="raw", outputCol="features", withMean=False, withStd=True))
    stages.append(LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                                     elasticNetParam=0.0, maxIter=50))
    return Pipeline(stages=stages)


def fit_in_parts(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    """Fit a pipeline whose last stage learns from training rows dealt evenly over tasks."""
    *preparing, learner = pipeline.getStages()
    prepared = Pipeline(stages=preparing).fit(train)
    dealt = spread(train, train.count(), rows_per_task=TRAINING_ROWS_PER_TASK)
    return PipelineModel([*prepared.stages, learner.fit(prepared.transform(dealt))])


def train_and_score(features: DataFrame, holdout: Column) -> DataFrame:
    """Fit on labeled rows outside ``holdout`` and score labeled rows inside it.

    Returns ``(loan_id, label, probability)`` for the held-out labeled loans.
    """
    labeled = features.filter(F.col("label").isNotNull()).withColumn("__holdout", holdout)
    train = labeled.filter(~F.col("__holdout"))
    test = labeled.filter(F.col("__holdout"))
    model = fit_in_parts(default_pipeline(), train)
    scored = model.transform(test)
    return scored.select("loan_id", F.col("label").cast("int").alias("label"),
                         vector_to_array("probability")[1].alias("probability"))


def default_probability_model(spark, folder: str, holdout_percent: int = 20) -> DataFrame:
    """Train on most labeled loans and score a held-out share, chosen by a hash of the loan id.

    The labeled origination features are written once under the shared
    folder, so the several passes of fitting read Parquet instead of re-running
    the joins.
    """
    from lendwise.session import materialize

    features = materialize(spark, origination_features(SourceTables(spark, folder)), "default_features")
    holdout = F.pmod(F.xxhash64("loan_id"), F.lit(100)) < holdout_percent
    return train_and_score(features, holdout)

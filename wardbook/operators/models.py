"""Learned models over the discharge fact and the facility register (Spark ML).

All training runs on Spark ML's distributed estimators: category indexing is
a distinct count per column, and the linear models fit by aggregating
gradients over the partitions, so training scales with the cluster and never
gathers rows on the driver. Rows are split into training and held-out sets by
a hash of their landing key, so the split is repeatable and independent of
partitioning.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardbook.functions.parse import lenient_int
from wardbook.operators import curate
from wardbook.operators.distributions import bernoulli_key
from wardbook.session import stored_copy

CHARGE_CATEGORIES = ["apr_drg_code", "severity", "age_group", "type_of_admission"]
STAY_CATEGORIES = [
    "facility_id",
    "age_group",
    "gender",
    "race",
    "ethnicity",
    "type_of_admission",
    "emergency_department_indicator",
    "payment_typology_1",
    "zip_code_3_digits",
]
LONG_STAY_DAYS = 14


def _held_out(df: DataFrame, holdout: float, seed: int) -> DataFrame:
    return df.withColumn("held_out", bernoulli_key(seed, "source_file", "line_number") < holdout)


def _days_of_stay() -> Column:
    """The length of stay in days; '120 +' counts as 120."""
    longest = F.regexp_extract("length_of_stay", r"^\s*(\d+)\s*\+\s*$", 1).try_cast("int")
    return F.coalesce(lenient_int("length_of_stay"), longest)


def _categorical_stages(columns: list[str]) -> tuple[list, list[str]]:
    idx = [f"{c}_idx" for c in columns]
    vec = [f"{c}_vec" for c in columns]
    stages = [
        StringIndexer(inputCols=columns, outputCols=idx, handleInvalid="keep", stringOrderType="frequencyDesc"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
    ]
    return stages, vec


def charge_rows(raw: DataFrame) -> DataFrame:
    """One row per landed line with the charge model's inputs; ``label`` is NULL without a valid charge."""
    lines = curate.one_per_line(raw).withColumn("stay", _days_of_stay())
    cur = lines.select("source_file", "line_number", "type_of_admission", "stay", *curate.discharge_columns())
    return cur.select(
        "source_file",
        "line_number",
        *[F.coalesce(F.col(c).cast("string"), F.lit("unknown")).alias(c) for c in ["apr_drg_code", "age_group", "type_of_admission"]],
        F.coalesce(F.col("apr_severity_of_illness_code").cast("string"), F.lit("unknown")).alias("severity"),
        F.log1p(F.greatest(F.coalesce("stay", F.lit(0)), F.lit(0)).cast("double")).alias("log_days"),
        F.col("stay").isNull().cast("double").alias("no_days"),
        "total_charges",
        F.when(F.col("total_charges") >= 0, F.log1p("total_charges")).alias("label"),
    )


def fit_expected_charge_model(train: DataFrame, reg_param: float = 0.01) -> PipelineModel:
    """Linear model of log charges on group, severity, stay length, age and admission type."""
    stages, vec = _categorical_stages(CHARGE_CATEGORIES)
    assemble = VectorAssembler(inputCols=vec + ["log_days", "no_days"], outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="label", regParam=reg_param, elasticNetParam=0.0)
    return Pipeline(stages=stages + [assemble, reg]).fit(train)


def expected_charge_model(raw: DataFrame, holdout: float = 0.2, seed: int = 7) -> DataFrame:
    """Expected charges of every landed line, and the ratio of actual to expected.

    The model learns from the lines that are not ``held_out``. It predicts
    logarithms, whose plain inverse is too low on average, so expected charges
    are scaled to the actual total of the training lines.
    """
    rows = stored_copy(_held_out(charge_rows(raw), holdout, seed))
    train = rows.where(~F.col("held_out") & F.col("label").isNotNull())
    model = fit_expected_charge_model(train)
    fitted = model.transform(train).agg(F.try_divide(F.sum("total_charges"), F.sum(F.expm1("prediction"))))
    expected = F.expm1("prediction") * F.lit(fitted.first()[0])
    return model.transform(rows).select(
        "source_file",
        "line_number",
        "apr_drg_code",
        "severity",
        "total_charges",
        expected.alias("expected_charges"),
        F.try_divide(F.col("total_charges"), expected).alias("charge_ratio"),
        "held_out",
    )


def stay_rows(raw: DataFrame) -> DataFrame:
    """One row per landed line with what is known at admission; ``label`` is NULL without a stay."""
    lines = curate.one_per_line(raw)
    return lines.select(
        "source_file",
        "line_number",
        *[F.coalesce(F.col(c), F.lit("unknown")).alias(c) for c in STAY_CATEGORIES],
        _days_of_stay().alias("days_of_stay"),
    ).withColumn("label", (F.col("days_of_stay") > LONG_STAY_DAYS).cast("double"))


def long_stay_risk_model(raw: DataFrame, holdout: float = 0.2, seed: int = 11) -> DataFrame:
    """The probability of a stay over fourteen days for every landed line.

    A logistic model that learns from the lines that are not ``held_out``.
    """
    rows = stored_copy(_held_out(stay_rows(raw), holdout, seed))
    stages, vec = _categorical_stages(STAY_CATEGORIES)
    assemble = VectorAssembler(inputCols=vec, outputCol="features")
    clf = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01)
    model = Pipeline(stages=stages + [assemble, clf]).fit(rows.where(~F.col("held_out") & F.col("label").isNotNull()))
    return model.transform(rows).select(
        "source_file",
        "line_number",
        "days_of_stay",
        F.col("label").cast("boolean").alias("long_stay"),
        vector_to_array("probability")[1].alias("long_stay_probability"),
        "held_out",
    )


def facility_location_clusters(facility: DataFrame, k: int = 8, seed: int = 3, max_iter: int = 50) -> DataFrame:
    """Facilities grouped into k geographic clusters by k-means on coordinates.

    Missing and (0, 0) coordinates are left out. Returns each facility with its
    cluster and the cluster's centre.
    """
    located = facility.where(
        F.col("id").isNotNull()
        & F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & ~((F.col("latitude") == 0) & (F.col("longitude") == 0))
    ).select("id", "name", "latitude", "longitude")
    points = VectorAssembler(inputCols=["latitude", "longitude"], outputCol="features").transform(located)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features", predictionCol="cluster").fit(points)
    centres = model.clusterCenters()
    centre_rows = facility.sparkSession.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(centres)],
        "cluster int, centre_latitude double, centre_longitude double",
    )
    return (
        model.transform(points)
        .join(F.broadcast(centre_rows), "cluster")
        .select(
            F.col("id").alias("facility_id"),
            F.col("name").alias("facility_name"),
            "latitude",
            "longitude",
            "cluster",
            "centre_latitude",
            "centre_longitude",
        )
    )

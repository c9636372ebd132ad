"""Predict which school associations are faulty, using past audits as training labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrace.functions.dates import school_year
from terrace.functions.parsing import written_date
from terrace.jobs.inputs import CHANGE_ORDER, InputTables
from terrace.jobs.learned.signs import fit_signs, with_probability
from terrace.operators.joins import balanced_join
from terrace.operators.latest import get_latest_per_key
from terrace.sources.lake import Lake

DEFAULT_SCORE = 0.5


def learned_faulty_associations(
    spark: SparkSession,
    data_dir: str,
    lake_dir: str | None = None,
    current_year: int = 2025,
) -> DataFrame:
    """Score the current year's associations by fault probability (0 to 1) to prioritize audits.

    A logistic regression is trained on audited rows from earlier years and saved to the lake. The
    saved model is used for scoring. If the training data lacks either valid or faulty rows, no
    model is fitted and every row gets `DEFAULT_SCORE`.
    """
    inputs = InputTables(spark, data_dir)
    features = _build_categorical_features()
    df = balanced_join(
        inputs["school_associations"],
        _get_latest_birth_dates(inputs),
        "student_usi",
        "left",
    )
    featurized = df.withColumns(features)
    current = featurized.filter(F.col("school_year") >= current_year).drop(
        "audit_faulty"
    )
    is_training = (F.col("school_year") < current_year) & F.col("audit_faulty").isin(
        0, 1
    )
    model_path = Lake(spark, lake_dir).fresh_path("models/faulty_associations")
    model = fit_signs(
        featurized.filter(is_training), "audit_faulty", features, model_path
    )
    if model is None:
        return current.select(
            "association_id", F.lit(DEFAULT_SCORE).alias("fault_score")
        )
    scored = with_probability(model, current, "fault_score")
    return scored.select("association_id", "fault_score")


def _get_latest_birth_dates(inputs: InputTables) -> DataFrame:
    parsed = inputs.keyed("source_students").withColumn(
        "born", written_date("birth_date")
    )
    return get_latest_per_key(
        parsed.dropna(subset="born"), ["student_usi"], CHANGE_ORDER, ["born"]
    )


def _build_categorical_features() -> dict[str, Column]:
    """Build categorical features that describe the consistency of a row's fields.

    Open-ended associations are common in the current year but rare in audited years. To keep the
    model from learning from that alone, a null date is treated as consistent.
    """
    year = F.col("school_year").cast("bigint")
    mismatches = {
        "entry_year": school_year("entry_date") - year,
        "exit_year": school_year("exit_date") - year,
        "stay_years": F.floor(F.datediff("exit_date", "entry_date") / 366),
        "exit_fields": F.expr("int(exit_type_id IS NULL) - int(exit_date IS NULL)"),
    }
    features = {
        **{
            name: F.signum(F.zeroifnull(mismatch))
            for name, mismatch in mismatches.items()
        },
        "age_at_grade_zero": _clip(year - F.year("born") - F.col("grade_level"), 3, 10),
        "missing_keys": F.expr("int(student_usi IS NULL) + int(school_id IS NULL)"),
    }
    return {
        name: F.coalesce(col.cast("string"), F.lit("unknown"))
        for name, col in features.items()
    }


def _clip(value: Column, lower: int, upper: int) -> Column:
    return F.when(value < lower, lower).when(value > upper, upper).otherwise(value)

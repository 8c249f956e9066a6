"""Learning from the bank's own history which active loans will default within a month."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.bank import Bank
from ledgerlake.operators.frames import union_all
from ledgerlake.operators.joins import select_with_join_key
from ledgerlake.sinks.scratch import materialize

FEATURES = (
    "interest_rate",
    "term_months",
    "owed_share",
    "mean_late_days",
    "late_share",
)

# The penalty of a normal prior on each standardised coefficient; it fades as examples pile up.
PRIOR_STRENGTH = 50.0


def build_active_loan_features(bank: Bank) -> DataFrame:
    """The `FEATURES` of each active loan, from its terms and the lateness of its payments."""
    lateness = (
        bank.current("loan_payment")
        .groupBy("loan_id")
        .agg(
            F.avg("late_days").alias("mean_late_days"),
            F.expr("avg(int(late_days > 0))").alias("late_share"),
        )
    )
    active = bank.current("loan_account").filter("status = 'ACTIVE'")
    owed_share = F.expr("least(try_divide(remaining_balance, amount), 1) AS owed_share")
    return (
        select_with_join_key(
            active, "loan_id", "interest_rate", "term_months", owed_share
        )
        .join(lateness, "loan_id", "left")
        .fillna(0.0, ["mean_late_days", "late_share"])
    )


def build_training_examples(bank: Bank, days: Sequence[date]) -> DataFrame:
    """The loans active on each of `days`, labelled by whether they are in default on the next.

    Each side is read as it stood at the time, so nothing after the last day can leak in.
    """

    def examples(start: date, end: date) -> DataFrame:
        outcomes = select_with_join_key(
            bank.at_close_of(end).current("loan_account"), "loan_id", "status"
        )
        return (
            build_active_loan_features(bank.at_close_of(start))
            .join(outcomes, "loan_id", "left")
            .selectExpr(*FEATURES, "double(status <=> 'DEFAULT') AS label")
        )

    return union_all(examples(start, end) for start, end in pairwise(days))


def train(examples: DataFrame, model_dir: str) -> PipelineModel:
    """Fit a model, save it in the new folder `model_dir`, and return the saved copy.

    A freshly fitted model holds on to the session, and so cannot be sent to executors.
    """
    _fit(examples).save(model_dir)
    return PipelineModel.load(model_dir)


def _fit(examples: DataFrame) -> PipelineModel:
    """A ridge logistic regression, which treats a missing feature as average.

    Until both outcomes have been seen there is nothing to tell loans apart by, and the model gives
    every loan the same smoothed rate.
    """
    examples = materialize(examples, "examples")
    count, defaults, *means = examples.selectExpr(
        "count(*)",
        "count_if(label = 1)",
        *[f"coalesce(avg({name}), 0)" for name in FEATURES],
    ).first()
    if defaults in (0, count):
        flat = f"SELECT *, double({(defaults + 1) / (count + 2)}) AS default_score FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=flat)])

    filled = {
        f"{name}_filled": f"coalesce({name}, {mean}D)"
        for name, mean in zip(FEATURES, means)
    }
    fills = ", ".join(f"{value} AS {name}" for name, value in filled.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {fills} FROM __THIS__"),
        VectorAssembler(inputCols=list(filled), outputCol="features"),
        LogisticRegression(regParam=PRIOR_STRENGTH / count),
    ]
    return Pipeline(stages=stages).fit(examples)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Each loan's `default_score`: its chance of being in default a month from now."""
    scored = model.transform(features)
    if "probability" in scored.columns:
        scored = scored.withColumn("default_score", vector_to_array("probability")[1])
    return scored.select("loan_id", "default_score")

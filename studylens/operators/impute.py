"""Predict missing study types from titles, conditions, countries, status and other loads.

A Spark ML pipeline: the four text fields become prefixed word tokens, together with the
type that the study's newest other load gives, hashed into a sparse term-frequency vector, and a multinomial logistic regression is
trained on studies with a known type, its regularisation picked on a validation
split of the training studies.  Training, scoring and evaluation all run as
distributed Spark jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_unicode
from ..schemas import KEY
from .joins import written_once
from .upsert import accepted_rows, apply_order, batch_verdicts, clean_loads, latest_per_key

LABELS = ["INTERVENTIONAL", "OBSERVATIONAL", "EXPANDED_ACCESS"]
FEATURE_FIELDS = {"ti": "brief_title", "co": "condition", "lc": "location_country", "st": "overall_status"}


@dataclass
class ImputeResult:
    predictions: DataFrame
    holdout_accuracy: float
    majority_accuracy: float
    holdout_size: int


def other_types(loads: DataFrame) -> DataFrame:
    """(nct_id, other_type): the newest known type in the rows of all runs but the one the table's row comes from."""
    rows = clean_loads(loads).where(F.col(KEY).isNotNull()).select(
        KEY, "run_id", "row_no", "loaded_at", F.upper(strip_unicode("study_type")).alias("type"))
    # A run with a missing key is refused, so all rows are judged, not only those with a key.
    own = latest_per_key(accepted_rows(rows, batch_verdicts(clean_loads(loads))), apply_order()).select(
        KEY, F.col("run_id").alias("own_run"))
    others = rows.where(F.col("type").isin(LABELS)).join(own, KEY).where("run_id <> own_run")
    return others.groupBy(KEY).agg(F.max_by("type", F.struct("loaded_at", "run_id", "row_no", "type")).alias("other_type"))


def feature_tokens(df: DataFrame) -> DataFrame:
    """Adds ``tokens``: lower-case words of each field, prefixed by the field, and the type in other loads."""
    other = F.array(F.concat(F.lit("other:"), F.coalesce("other_type", F.lit("none"))))
    return df.withColumn("tokens", F.concat(other, *[field_tokens(c, p) for p, c in FEATURE_FIELDS.items()]))


def field_tokens(column: str, prefix: str):
    words = F.filter(F.split(F.lower(F.coalesce(F.col(column), F.lit(""))), r"[^\p{L}\p{N}]+"),
                     lambda w: w != F.lit(""))
    tag = F.lit(prefix + ":")
    return F.transform(words, lambda w: F.concat(tag, w))


# Regularisation strengths tried; the choice is made on a validation split of
# the training studies, never on the held-out studies.
REG_GRID = [0.03, 0.3, 3.0]


def pipeline(train: DataFrame, reg: float, num_features: int = 1 << 14) -> Pipeline:
    # The labels are those of all training studies, also where a part of them is fitted.
    labels = StringIndexer(inputCol="study_type", outputCol="label", stringOrderType="frequencyDesc").fit(train)
    return Pipeline(stages=[
        labels,
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=num_features),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=10,
                           family="multinomial"),
    ])


def regularisation(train: DataFrame, grid: list[float] = REG_GRID) -> float:
    """The strongest regularisation that does about as well as the best on a fifth of the rows.

    About as well means within one standard error, so that a weak model is chosen only
    where the features really tell something.
    """
    checked = F.pmod(F.xxhash64(KEY, F.lit("validation")), F.lit(5)) == 0
    evaluator, n = MulticlassClassificationEvaluator(metricName="accuracy"), train.where(checked).count()
    if not n:
        return max(grid)
    scores = {reg: evaluator.evaluate(pipeline(train, reg).fit(train.where(~checked)).transform(train.where(checked)))
              for reg in grid}
    best = max(scores.values())
    return max(reg for reg, score in scores.items() if score >= best - (best * (1 - best) / n) ** 0.5)


def impute_study_type(t: DataFrame, loads: DataFrame | None = None, holdout_digit: str = "0") -> ImputeResult:
    """Train on labelled studies except those whose key ends in ``holdout_digit``,
    report accuracy on those, and predict every study whose type is NULL.

    ``loads`` are the landed rows that ``t`` was folded from; without them only the texts tell.
    """
    rows = t.withColumn("other_type", F.lit(None).cast("string")) if loads is None else t.join(other_types(loads), KEY, "left")
    # Written once: every fit and score reads these rows, not the landing history.
    data = written_once(feature_tokens(rows))
    labelled = data.where(F.col("study_type").isin(LABELS))
    held = F.col(KEY).endswith(holdout_digit)
    train, test = labelled.where(~held), labelled.where(held)
    model = pipeline(train, regularisation(train)).fit(train)
    names = model.stages[0].labels
    to_name = IndexToString(inputCol="prediction", outputCol="predicted_type", labels=names)

    scored = to_name.transform(model.transform(test))
    stats = scored.agg(F.count(F.lit(1)).alias("n"),
                       F.count_if(F.col("predicted_type") == F.col("study_type")).alias("hit")).first()
    majority = test.groupBy("study_type").count().orderBy(F.col("count").desc()).first()
    n = stats["n"] or 0
    acc = stats["hit"] / n if n else 0.0
    base = (majority["count"] / n) if (n and majority) else 0.0

    targets = data.where(F.col("study_type").isNull())
    preds = to_name.transform(model.transform(targets)).select(KEY, "predicted_type")
    return ImputeResult(preds, acc, base, n)

"""The study-type model learns where the features carry signal, and is scored on held-out studies."""

import os
import random

from pyspark.sql import functions as F

from studylens import queries as q
from studylens.operators import impute
from studylens.schemas import STUDY_COLUMNS


def test_learns_signal_in_built_rows(spark):
    # Invented studies: observational ones are registries, interventional ones are trials.
    rnd = random.Random(11)
    rows = []
    for i in range(600):
        typ = rnd.choice(["INTERVENTIONAL", "OBSERVATIONAL", "INTERVENTIONAL"])
        word = "Registry of patients" if typ == "OBSERVATIONAL" else "Randomised dose trial"
        if rnd.random() < 0.1:
            typ = None
        rows.append((f"NCT{i:08d}", rnd.choice(["Melanoma", "Lung Cancer"]), f"{word} {i}", "COMPLETED", typ,
                     None, rnd.choice(["Spain", "France|Spain"]), None))
    t = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in STUDY_COLUMNS))
    res = impute.impute_study_type(t)
    assert res.holdout_size > 30
    assert res.holdout_accuracy >= res.majority_accuracy + 0.05
    preds = {r.nct_id: r.predicted_type for r in res.predictions.collect()}
    assert set(preds) == {r[0] for r in rows if r[4] is None}
    registry = {r[0] for r in rows if r[4] is None and r[2].startswith("Registry")}
    assert all(preds[k] == "OBSERVATIONAL" for k in registry)


def test_predicts_every_untyped_study(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    t = q.study_table(spark, d)
    res = impute.impute_study_type(t)
    targets = {r.nct_id for r in t.where(F.col("study_type").isNull()).collect()}
    preds = res.predictions.collect()
    assert {r.nct_id for r in preds} == targets
    assert {r.predicted_type for r in preds} <= set(impute.LABELS)
    # with no signal in the features the tuned model falls back to the prior, never below it
    assert res.holdout_accuracy >= res.majority_accuracy - 0.02


def test_other_loads_tell_the_type(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    q.impute_study_type(spark, d).collect()
    r = spark.table("study_type_model_report").first()
    assert r.holdout_accuracy >= r.majority_accuracy + 0.05


def test_the_row_of_the_table_is_no_feature(spark):
    # Made up: study A has its type in the newest run only, B also in an older one.
    rows = [(1, 0, "2024-01-01", "A", None), (1, 1, "2024-01-01", "B", " Observational"), (2, 0, "2024-01-02", "A", "OBSERVATIONAL"),
            (2, 1, "2024-01-02", "B", "INTERVENTIONAL"), (3, 0, "2024-01-03", None, "INTERVENTIONAL"), (3, 1, "2024-01-03", "A", "EXPANDED_ACCESS")]
    loads = spark.createDataFrame(rows, "run_id long, row_no int, at string, nct_id string, study_type string")
    loads = loads.withColumn("loaded_at", F.to_timestamp("at")).withColumns(
        {c: F.lit(None).cast("string") for c in STUDY_COLUMNS if c not in ("nct_id", "study_type")})
    # Run 3 is refused for its missing key, so the table has A's row of run 2, and run 3 is another load.
    assert dict(impute.other_types(loads).collect()) == {"A": "EXPANDED_ACCESS", "B": "OBSERVATIONAL"}


def test_job_reports_holdout_accuracy(spark):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    q.impute_study_type(spark, d).collect()
    r = spark.table("study_type_model_report").first()
    assert 0.0 <= r.holdout_accuracy <= 1.0 and r.holdout_size > 0

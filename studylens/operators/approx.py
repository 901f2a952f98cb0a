"""Approximate aggregates over all landed flat rows.

Sketches keep the shuffle small when exact answers would need every distinct
(key, value) pair: each task ships one compact sketch per group, and sketches
merge associatively.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.conditions import condition_terms
from ..functions.countries import country_tokens, is_placeholder
from ..functions.dates import parse_full_date
from ..functions.labels import status_label

# log2 of the HLL sketch size: about 0.8% relative standard error.  Small groups
# stay in the sketch's exact list mode, so counts in the tens and hundreds come
# out exact.
HLL_LG_K = 14
QUANTILE_ACCURACY = 10_000
TOP_TERMS = 20


def approx_distinct_studies_by_country(loads: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct studies per country token (without 'none') over all flat rows."""
    tokens = (loads.where(F.col("nct_id").isNotNull())
              .select("nct_id", F.explode(country_tokens("location_country")).alias("country"))
              .where(~is_placeholder("country")))
    return tokens.groupBy("country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("nct_id", lg_k)).cast("double").alias("n_studies_est"))


def top_condition_terms(loads: DataFrame, k: int = TOP_TERMS) -> DataFrame:
    """The ``k`` most frequent condition terms over all flat rows, every occurrence counted.

    The term vocabulary is small next to the row count, so a map-side combined
    count per term ships one row per term per task: as cheap as a frequency
    sketch, and exact.
    """
    terms = loads.select(F.explode(condition_terms("condition")).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("n_est"))
    return counts.orderBy(F.col("n_est").desc(), F.col("term").asc()).limit(k)


def start_lag_quantiles(t: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per status label: studies with both full dates, and approximate median and 90th
    percentile of days from start to last update (rank error at most n / accuracy)."""
    s = parse_full_date("start_date")
    u = parse_full_date("last_update_post_date")
    lags = (t.where(s.isNotNull() & u.isNotNull())
            .select(status_label("overall_status").alias("overall_status"), F.datediff(u, s).alias("lag")))
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return (lags.groupBy("overall_status").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("overall_status", "n", F.col("q")[0].cast("double").alias("p50_days"),
                    F.col("q")[1].cast("double").alias("p90_days")))

"""Estimate annual pay for every posting, including those with no stated pay."""

import logging
import math
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    exp,
    lit,
    percentile_approx,
)

from jobloom.functions.pay import HOURS_PER_YEAR
from jobloom.functions.text import words
from jobloom.learning.features import split_links
from jobloom.learning.models import report_metrics, save_model
from jobloom.operators.skew import join_lookup
from jobloom.plans.links import compute_pay_midpoints
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize

log = logging.getLogger(__name__)

CATEGORICAL_FEATURES = ("job_level", "job_type", "search_position", "search_country")

# Number of hash buckets for categorical values and title words.
NUM_HASH_FEATURES = 1 << 18
# Well above what the regression needs to converge. Reaching this limit raises an error.
MAX_ITERATIONS = 1_000

# Default prediction when no training link has stated pay.
FALLBACK_PAY = 50_000.0

# Extract the indices from a sparse vector's string representation, "(size,[indices],[values])".
_FEATURE_INDICES_SQL = r"SELECT *, split(regexp_extract(string(hashed), r'\[([\d,]*)'), ',') AS slots FROM __THIS__"


def _unit_corrected_log_pay(pay: Column, median: float) -> Column:
    """Return log pay, correcting hourly/annual unit errors based on the distance from the median."""
    log_hours = math.log(HOURS_PER_YEAR)
    return F.log(pay) - log_hours * F.round((F.log(pay) - math.log(median)) / log_hours)


def _fit(examples: DataFrame, median: float | None) -> PipelineModel:
    if median is None:
        log.warning(
            "no training link states any pay, so every link is given %.0f", FALLBACK_PAY
        )
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, ln({FALLBACK_PAY}) AS prediction FROM __THIS__"
                )
            ]
        )
    hashing = HashingTF(
        inputCol="tokens",
        outputCol="hashed",
        numFeatures=NUM_HASH_FEATURES,
        binary=True,
    )
    # Each iteration sends a dense gradient to the driver, so keep only the hash buckets used by the training data.
    vectorizer = CountVectorizer(
        inputCol="slots", outputCol="features", vocabSize=NUM_HASH_FEATURES
    )
    regression = LinearRegression(
        weightCol="share",
        regParam=0.001,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        solver="l-bfgs",
    )
    labelled = examples.withColumn(
        "label", _unit_corrected_log_pay(col("stated_pay"), median)
    )
    model = Pipeline(
        stages=[
            hashing,
            SQLTransformer(statement=_FEATURE_INDICES_SQL),
            vectorizer,
            regression,
        ]
    ).fit(labelled)
    if model.stages[-1].summary.totalIterations >= MAX_ITERATIONS:
        raise RuntimeError(
            f"the pay model has not converged after {MAX_ITERATIONS} iterations"
        )
    return model


def predict_pay(
    postings: DataFrame, summaries: DataFrame, held_out_from: date, folder: str
) -> DataFrame:
    """Return each link's stated pay, if any, and the pay predicted from its titles and categorical features.

    Level, position and country affect pay multiplicatively, so the model is a ridge regression on log pay.
    All rows of a link are used, with weights that sum to 1. The model is saved to ``folder`` with its holdout error.
    """
    pay = col("stated_pay")
    links = split_links(postings, held_out_from, (1 / F.count("*")).alias("share"))
    links = materialize(
        links.join(
            compute_pay_midpoints(summaries)
            .toDF(*LINK_KEY, "stated_pay")
            .hint("merge"),
            "job_link",
            "left",
        )
    )
    category_tokens = array(
        [concat_ws("=", lit(name), name) for name in CATEGORICAL_FEATURES]
    )
    features = postings.select(
        *LINK_KEY,
        concat(category_tokens, words(coalesce("job_title", lit("")))).alias("tokens"),
    )
    examples = materialize(join_lookup(features, links, LINK_KEY))
    is_training = ~col("held_out") & (pay > 0) & (pay < math.inf)
    count, median = (
        links.filter(is_training).agg(F.count("*"), percentile_approx(pay, 0.5)).first()
    )
    model = save_model(_fit(examples.filter(is_training), median), folder)
    scored = model.transform(examples).groupBy(*LINK_KEY, "held_out", pay)
    scored = materialize(scored.agg(exp(avg("prediction")).alias("predicted_pay")))
    metrics = scored.filter("held_out").agg(
        F.count(pay).alias("held_out_links"),
        percentile_approx(F.abs(pay - col("predicted_pay")), 0.5).alias("median_error"),
        percentile_approx(F.abs(pay - lit(median)), 0.5).alias("training_median_error"),
    )
    report_metrics(
        postings.sparkSession,
        folder,
        {"training_links": count} | metrics.first().asDict(),
    )
    return scored

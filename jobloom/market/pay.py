"""Advertised pay by skill, position and level. A link's pay is the midpoint of its advertised range."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, percentile_approx

from jobloom.operators.ordered import compute_order_statistics
from jobloom.operators.skew import join_lookup
from jobloom.plans.links import compute_pay_midpoints
from jobloom.plans.skill_sets import with_skills
from jobloom.schemas import LINK_KEY
from jobloom.workspace import materialize

ROLE_KEYS = ("search_position", "job_level")
PAY_PERCENTILES = (25, 50, 75, 90)


def _compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return the ``link_count`` and exact median of ``value_col`` for each group."""
    median_ranks = {
        "lower": lambda count: ceil(count / 2),
        "upper": lambda count: floor(count / 2) + 1,
    }
    return compute_order_statistics(df, keys, value_col, median_ranks).select(
        *keys,
        col("row_count").alias("link_count"),
        ((col("lower") + col("upper")) / 2).alias(output_col),
    )


def compute_pay_by_skill(
    skills: DataFrame, summaries: DataFrame, min_links: int = 5
) -> DataFrame:
    """Compute the exact median pay for each skill with at least ``min_links`` links that advertise pay."""
    skill_pay = with_skills(compute_pay_midpoints(summaries), skills, one_per_link=True)
    return _compute_medians(skill_pay, ["skill"], "pay", "median_pay").filter(
        col("link_count") >= min_links
    )


def _join_roles_with_pay(postings: DataFrame, summaries: DataFrame) -> DataFrame:
    roles = postings.select(*LINK_KEY, *ROLE_KEYS).dropna()
    return join_lookup(
        roles, compute_pay_midpoints(summaries).hint("merge"), LINK_KEY
    ).distinct()


def compute_skill_pay_premium(
    postings: DataFrame, skills: DataFrame, summaries: DataFrame, min_links: int = 5
) -> DataFrame:
    """Compute each skill's pay premium, controlling for position and level.

    A skill can appear well paid simply because it is common in senior roles. To correct for this, each link's
    pay is divided by the median for its role (the highest-paid role, if it has several). The ``premium`` is
    the median of these ratios minus 1.
    """
    role_pay = materialize(
        _join_roles_with_pay(postings, summaries).filter(col("pay") > 0)
    )
    link_premiums = (
        join_lookup(
            role_pay,
            materialize(_compute_medians(role_pay, ROLE_KEYS, "pay", "typical")),
            ROLE_KEYS,
        )
        .groupBy(*LINK_KEY)
        .agg((F.min(col("pay") / col("typical")) - 1).alias("excess"))
    )
    premiums = _compute_medians(
        with_skills(link_premiums, skills, one_per_link=True),
        ["skill"],
        "excess",
        "premium",
    )
    return premiums.filter(col("link_count") >= min_links)


def estimate_pay_percentiles(
    postings: DataFrame, summaries: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate pay percentiles per position and level, with a relative rank error of at most ``rank_error``."""
    quantiles = [percentile / 100 for percentile in PAY_PERCENTILES]
    return (
        _join_roles_with_pay(postings, summaries)
        .groupBy(*ROLE_KEYS)
        .agg(
            F.count("*").alias("link_count"),
            percentile_approx("pay", quantiles, int(1 / rank_error)).alias("bands"),
        )
        .withColumns(
            {
                f"p{percentile}": col("bands")[index]
                for index, percentile in enumerate(PAY_PERCENTILES)
            }
        )
        .drop("bands")
    )

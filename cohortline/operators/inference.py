"""Unpenalised logistic regression for adjusted odds ratios and propensity scores."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame

from cohortline.functions.expressions import double, double_array
from cohortline.functions.numeric import is_binary, weighted_sum
from cohortline.operators.association import weighted_prevalence_difference
from cohortline.operators.features import drop_incomplete
from cohortline.operators.subgroups import Subgroups
from cohortline.sources.tables import create_local_df
from cohortline.sources.workspace import persisted

Z_95 = 1.96
MAX_ITERATIONS = 25


@dataclass(frozen=True)
class Estimate:
    """The result of a maximum-likelihood fit on ``n`` rows, with the intercept listed first.

    ``coefficients`` is None if a class is absent or the fit does not converge, for example under
    perfect separation. ``std_errors`` is also None if the predictors are collinear.
    """

    n: int
    coefficients: Sequence[float] | None = None
    std_errors: Sequence[float] | None = None


def fit_maximum_likelihood(
    df: DataFrame, predictors: Sequence[str], label: str
) -> Estimate:
    """Fit a logistic regression of a 0/1 ``label`` expression on rows with no null predictors."""
    train_df = drop_incomplete(df.filter(is_binary(label)), predictors).selectExpr(
        f"double({label}) AS label", f"{double_array(predictors)} AS features"
    )
    with persisted(
        train_df.withColumn("features", array_to_vector("features"))
    ) as cached_df:
        n, cases = cached_df.selectExpr("count(*)", "count_if(label = 1)").first()
        if cases in (0, n):
            return Estimate(n)
        # Standard errors come from the penultimate iteration, so it must also be near the optimum.
        glm = GeneralizedLinearRegression(
            family="binomial", tol=1e-8, maxIter=MAX_ITERATIONS
        )
        model = glm.fit(cached_df)
        if model.summary.numIterations >= MAX_ITERATIONS:
            warnings.warn(
                f"the regression of {label} did not converge", RuntimeWarning, 2
            )
            return Estimate(n)
        coefficients = [model.intercept, *model.coefficients.toArray()]
        try:
            *std_errors, intercept_std_error = model.summary.coefficientStandardErrors
        except UnsupportedOperationException:
            return Estimate(n, coefficients)
        return Estimate(n, coefficients, [intercept_std_error, *std_errors])


def adjusted_odds(df: DataFrame, predictors: Sequence[str], label: str) -> DataFrame:
    """Estimate each predictor's adjusted odds ratio per unit, with a 95% Wald interval."""
    fit = fit_maximum_likelihood(df, predictors, label)
    terms = ["intercept", *predictors]
    nulls = [None] * len(terms)
    return create_local_df(
        df.sparkSession,
        zip(
            terms,
            [fit.n] * len(terms),
            fit.coefficients or nulls,
            fit.std_errors or nulls,
        ),
        "term string, n bigint, coefficient double, std_error double",
    ).selectExpr(
        "*",
        "exp(coefficient) AS odds_ratio",
        f"exp(coefficient - {double(Z_95)} * std_error) AS ci_low",
        f"exp(coefficient + {double(Z_95)} * std_error) AS ci_high",
    )


def ipw_prevalence_difference(
    df: DataFrame,
    subgroups: Subgroups,
    covariates: Sequence[str],
    outcomes: Sequence[str],
) -> DataFrame:
    """Estimate the covariate-adjusted prevalence difference between two disjoint subgroups.

    Uses inverse probability weighting: each subject is weighted by the reciprocal of the fitted
    probability of belonging to its own subgroup. Weights are not trimmed.
    """
    in_first, in_second = subgroups.values()
    eligible_df = df.filter(f"({in_first}) OR ({in_second})").dropna(
        subset=list(covariates)
    )
    propensity_fit = fit_maximum_likelihood(
        eligible_df, covariates, f"if({in_first}, 1, 0)"
    )
    weight_expr = "double(NULL)"
    if propensity_fit.coefficients is not None:
        intercept, *slopes = propensity_fit.coefficients
        logit = weighted_sum(double(intercept), dict(zip(covariates, slopes)))
        weight_expr = f"1 + exp(if({in_first}, -1, 1) * ({logit}))"
    return weighted_prevalence_difference(eligible_df, subgroups, outcomes, weight_expr)

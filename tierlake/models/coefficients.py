"""Standardised logistic regression coefficients for each feature and class."""

from dataclasses import replace
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.models.candidates import make_logistic_regression
from tierlake.models.encoding import encode_examples, fit_encoder
from tierlake.models.fitted import fit_classifier
from tierlake.models.layout import cache_training_rows
from tierlake.runtime.frames import create_local_df
from tierlake.settings import TrainingConfig

MAX_ITERATIONS = 1_000
TOLERANCE = 1e-7


def standardised_coefficients(
    df: DataFrame, config: TrainingConfig, reg_param: float = 0.01
) -> DataFrame:
    """Fit an L2-regularised multinomial regression on the numeric features until it converges.

    Returns one row per class and term. The features are standardised, so a `coefficient` is the effect
    of one standard deviation and is comparable across features. The intercepts sum to 0.
    `objective` is the mean log loss plus the penalty at the optimum.
    """
    config = replace(config, categorical=())
    classifier = (
        make_logistic_regression(reg_param).setMaxIter(MAX_ITERATIONS).setTol(TOLERANCE)
    )
    with cache_training_rows(df, config) as train_df:
        standardised_df = _standardise(train_df, config.numeric)
        encoder = fit_encoder(standardised_df, config)
        model = fit_classifier(
            classifier,
            encode_examples(encoder, standardised_df),
            config,
            keep_summary=True,
        )

    intercepts = model.interceptVector.toArray().tolist()
    weights = model.coefficientMatrix.toArray().tolist()
    objective = model.summary.objectiveHistory[-1]
    terms = [
        (label, term, value, objective)
        for label, intercept, coefficients in zip(
            encoder.stages[0].labels, intercepts, weights
        )
        for term, value in [
            ("intercept", intercept - fmean(intercepts)),
            *zip(config.numeric, coefficients),
        ]
    ]
    schema = f"{config.target} string, term_name string, coefficient double, objective double"
    return create_local_df(df.sparkSession, terms, schema)


def _standardise(df: DataFrame, features: tuple[str, ...]) -> DataFrame:
    """Centre each feature and divide it by its sample standard deviation. Constant features become 0."""
    stats = df.agg(
        *(F.struct(F.avg(name), F.stddev_samp(name)).alias(name) for name in features)
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, stats)
        }
    )

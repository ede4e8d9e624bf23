"""Predict unreported scores: impute missing buckets and nowcast the latest year.

Both models use the country's own history as a baseline, since it is the best single predictor, and
fit a linear model to the residuals. Windows are partitioned by country, so each covers a few dozen
profiles at most.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, get, lead, lit, struct

from equipanel.catalog import Catalog
from equipanel.functions.literals import typed_literal
from equipanel.functions.numbers import clamp
from equipanel.functions.vectors import array_over_slots, sum_slots
from equipanel.models.linear import Ridge
from equipanel.operators.scoring import compute_country_scores
from equipanel.schema import CODE_YEAR, INDEX_YEARS
from equipanel.session import checkpoint_df

# Exponential decay factor applied to a score's weight per year of distance.
_YEARLY_DECAY = 0.6


def impute_bucket_scores(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    hold_out_every: int = 5,
) -> DataFrame:
    """Predict every bucket score of every index row, holding out some observed scores for testing.

    A score is held out if its year plus its 1-based bucket number is divisible by `hold_out_every`.
    """
    n_buckets = len(catalog.buckets)
    is_held_out_sql = (
        f"observed IS NOT NULL AND (year + model + 1) % {hold_out_every:d} = 0"
    )
    bucket_scores_df = (
        checkpoint_df(
            compute_country_scores(observations, catalog, countries).select(
                *CODE_YEAR, "scores"
            )
        )
        .selectExpr(*CODE_YEAR, "posexplode(scores) AS (model, observed)")
        .selectExpr("*", f"{is_held_out_sql} AS is_held_out")
        .selectExpr("*", "if(is_held_out, NULL, observed) AS known")
    )
    bucket_mean_sql = (
        "round(coalesce(avg(known) FILTER (WHERE model = {i}), avg(known), 0.5), 9)"
    )
    [(means,)] = bucket_scores_df.agg(
        array_over_slots(bucket_mean_sql, n_buckets)
    ).collect()
    bucket_mean = get(typed_literal(means, "array<double>"), "model")
    features_df = checkpoint_df(
        _with_imputation_features(bucket_scores_df.withColumn("typical", bucket_mean))
    )

    train_df = features_df.filter("known IS NOT NULL").selectExpr(
        "*", "known - guess AS target"
    )
    model = Ridge.fit(train_df, n_models=n_buckets, n_features=4)
    return model.apply(features_df).select(
        *CODE_YEAR,
        get(catalog.bucket_names(), "model").alias("bucket"),
        "observed",
        "is_held_out",
        clamp(expr("guess + fitted"), 0.0, 1.0).alias("predicted"),
    )


def _with_imputation_features(bucket_scores_df: DataFrame) -> DataFrame:
    """Add a baseline prediction (`guess`) and `features`, leaving out each row's own score.

    Features are based on deviations from the bucket mean (`typical`):

    - `usual`: the country's time-weighted mean deviation in this bucket in other years.
    - `level`: the country's mean deviation in the other buckets.
    - `swing`: the mean residual of the other buckets against their `usual` in the same year.
    """
    series_window = Window.partitionBy("country_iso3", "model")
    weight_sql = f"pow({_YEARLY_DECAY}, abs(other.year - year))"
    weighted_deviation_sql = f"""try_divide(
        reduce(others, 0D, (total, other) -> total + {weight_sql} * other.deviation),
        reduce(others, 0D, (total, other) -> total + {weight_sql})
    )"""
    over_country, over_bucket, over_year = (
        f"OVER (PARTITION BY country_iso3{extra_keys})"
        for extra_keys in ("", ", model", ", year")
    )
    # Adding 1 to each count shrinks small-sample means toward zero.
    country_effect_sql = f"""(nvl(sum(deviation) {over_country}, 0) - nvl(sum(deviation) {over_bucket}, 0))
        / (count(deviation) {over_country} - count(deviation) {over_bucket} + 1)"""
    year_effect_sql = f"""(nvl(sum(surprise) {over_year}, 0) - nvl(surprise, 0))
        / (count(surprise) {over_year} - int(surprise IS NOT NULL) + 1)"""
    other_years_sql = (
        "filter(history, other -> other.year != year AND other.deviation IS NOT NULL)"
    )
    return (
        bucket_scores_df.repartition("country_iso3")
        .selectExpr("*", "known - typical AS deviation")
        .withColumn(
            "history", collect_list(struct("year", "deviation")).over(series_window)
        )
        .selectExpr(
            "*",
            f"sort_array({other_years_sql}) AS others",
            f"{country_effect_sql} AS level",
        )
        .selectExpr("*", f"{weighted_deviation_sql} AS usual")
        .selectExpr("*", "deviation - usual AS surprise")
        .selectExpr("*", f"{year_effect_sql} AS swing")
        .selectExpr(
            *bucket_scores_df.columns,
            "typical + nvl(usual, level) AS guess",
            "array(nvl(usual, 0), swing, nvl2(usual, level, 0), nvl2(usual, 0, level)) AS features",
        )
    )


def nowcast_index(
    observations: DataFrame,
    catalog: Catalog,
    countries: DataFrame,
    year: int = INDEX_YEARS[1],
) -> DataFrame:
    """Predict each country's index for `year` from earlier years only.

    The model is trained on earlier index rows to predict the country's next index from the data
    available at the time. It is then applied to each country's last row before `year`.
    """
    scores_df = compute_country_scores(
        observations, catalog, countries, (INDEX_YEARS[0], year)
    )
    country_window = Window.partitionBy("country_iso3").orderBy("year")
    lead_cols = {
        "next_year": lead("year", 1, year).over(country_window),
        "next_index": lead("inequity_index").over(country_window),
    }
    history_df = scores_df.withColumns(lead_cols).filter(col("year") < year)
    features_df = checkpoint_df(
        _with_history_features(history_df, len(catalog.buckets), year)
    )

    train_df = features_df.filter(col("next_year") < year)
    train_df = train_df.selectExpr("*", "next_index - guess AS target")
    model = Ridge.fit(train_df, n_models=1, n_features=5)
    return model.apply(features_df.filter(col("next_year") == year)).select(
        "country_iso3",
        col("year").alias("last_year"),
        col("inequity_index").alias("last_index"),
        col("next_index").alias("actual"),
        clamp(expr("guess + fitted"), 0.0, 1.0).alias("predicted"),
    )


def _with_history_features(
    scores_df: DataFrame, n_buckets: int, year: int
) -> DataFrame:
    """Add a baseline for the next index (`guess`) and `features`, using an expanding window.

    Much of the variation in an index comes from changes in which buckets are reported. The
    baseline therefore averages each bucket's recency-weighted mean, weighted by how often the
    country reports that bucket.
    """
    over_history = "OVER (PARTITION BY country_iso3 ORDER BY year)"
    report_count_sql = f"count(scores[{{i}}]) {over_history}"
    weighted_mean_sql = f"""try_divide(
        sum(recency * scores[{{i}}]) {over_history}, sum(nvl2(scores[{{i}}], recency, 0)) {over_history}
    )"""
    baseline = sum_slots(
        f"nvl({report_count_sql} * {weighted_mean_sql}, 0)", n_buckets
    ) / sum_slots(report_count_sql, n_buckets)
    history_cols = {
        "guess": baseline,
        "mean_index": expr(f"avg(inequity_index) {over_history}"),
        "age": expr(
            f"next_year - sum(recency * year) {over_history} / sum(recency) {over_history}"
        ),
    }
    features_sql = "array(1D, age, guess, inequity_index - guess, mean_index - guess)"
    return (
        scores_df.withColumn("recency", F.pow(lit(_YEARLY_DECAY), year - col("year")))
        .withColumns(history_cols)
        .selectExpr(
            *scores_df.columns, "guess", f"{features_sql} AS features", "0 AS model"
        )
        .drop("scores")
    )

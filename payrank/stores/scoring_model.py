"""Persist a portfolio's scaling bounds and segment centroids for scoring other customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payrank.conventions import DOCUMENT_COLUMN
from payrank.operators.clustering.kmeans import refit_profiles
from payrank.operators.features import select_feature_vectors, with_features
from payrank.operators.indicators import INDICATOR_COLUMNS, POINT_COLUMNS
from payrank.operators.profiles import Profile, assign_profiles
from payrank.operators.scoring import (
    SCORE,
    TOTAL,
    add_score,
    add_score_with_bounds,
    clip_score,
    compute_scale_bounds,
)
from payrank.operators.small_tables import collect_bounded, create_literal_table
from payrank.sources.tables import publish

_CENTRES_DDL = (
    "id_perfil bigint, nm_perfil string, nm_segmento string, centre array<double>"
)


def save_model(
    portfolio_df: DataFrame, profiles: Sequence[Profile], model_dir: str
) -> None:
    """Fit on customer indicators and write the `scale` and refitted `centres` tables."""
    scored_df = add_score(portfolio_df)
    refitted_df = refit_profiles(select_feature_vectors(scored_df), profiles).select(
        "id_perfil", "centre"
    )
    centroid_by_id = dict(refitted_df.collect())
    centroids = [
        profile._replace(target=centroid_by_id[profile.id_perfil])
        for profile in profiles
    ]
    publish(compute_scale_bounds(scored_df), f"{model_dir}/scale")
    publish(
        create_literal_table(scored_df.sparkSession, centroids, _CENTRES_DDL).coalesce(
            1
        ),
        f"{model_dir}/centres",
    )


def score_with_model(customers_df: DataFrame, model_dir: str) -> DataFrame:
    """Compute each customer's points, score and nearest centroid, independently of other rows.

    Points may fall outside [0, 1], which flags the customer as `out_of_range`; the score is clipped.
    """
    spark = customers_df.sparkSession
    bounds = spark.read.parquet(f"{model_dir}/scale").first().asDict()
    centroids = collect_bounded(
        spark.read.parquet(f"{model_dir}/centres"), "segment centres"
    )
    is_out_of_range = F.lit(False)
    for name in INDICATOR_COLUMNS:
        is_out_of_range |= ~F.col(name).between(
            bounds[f"min_{name}"], bounds[f"max_{name}"]
        )
    scored_df = with_features(clip_score(add_score_with_bounds(customers_df, bounds)))
    return assign_profiles(
        scored_df, sorted(Profile(*row) for row in centroids)
    ).select(
        DOCUMENT_COLUMN,
        *POINT_COLUMNS,
        TOTAL,
        SCORE,
        F.coalesce(is_out_of_range, F.lit(False)).alias("out_of_range"),
        "id_perfil",
        "nm_segmento",
    )

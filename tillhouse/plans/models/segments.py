"""K-means segmentation of branches by product line mix."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tillhouse.functions import alias_exprs
from tillhouse.operators.star import roll_up
from tillhouse.session import create_literal_df
from tillhouse.sources.scratch import materialize

_MAX_ATTEMPTS = 20


def segment_branches(
    facts: DataFrame, branches: DataFrame, num_segments: int = 5
) -> DataFrame:
    """Return each branch's `segment` and its `distance` from the segment centroid.

    Segments are numbered in order of their lowest branch code. If there are at most `num_segments`
    distinct product mixes, each mix becomes its own segment.
    """
    mixes_df = materialize(_compute_product_mixes(facts, branches))
    # Deduplicate identical mixes into weighted points so that the initial centroids are distinct.
    weighted_points_df = mixes_df.groupBy("mix").count()
    if weighted_points_df.count() <= num_segments:
        clustered_df = mixes_df.selectExpr("*", "mix AS cluster", "0D AS distance")
    else:
        clustered_df = _run_kmeans(mixes_df, weighted_points_df, num_segments)

    segment_ids_df = (
        clustered_df.groupBy("cluster")
        .agg(*alias_exprs(first_code="min(branch_code)"))
        .selectExpr("cluster", "row_number() OVER (ORDER BY first_code) AS segment")
    )
    segmented_df = clustered_df.join(segment_ids_df, "cluster")
    return segmented_df.select("branch_code", "fact_count", "segment", "distance")


def _compute_product_mixes(facts: DataFrame, branches: DataFrame) -> DataFrame:
    """Compute each branch's `fact_count` and `mix`, the share of its facts in each product line."""
    sales_counts_df = roll_up(
        facts,
        {"branch_key": branches},
        ["branch_code", "product_line_key"],
        sales="count(*)",
    )
    return (
        sales_counts_df.groupBy("branch_code")
        .agg(
            *alias_exprs(
                fact_count="sum(sales)",
                sold="map_from_entries(collect_list(struct(product_line_key, sales)))",
            )
        )
        .withColumn(
            "lines",
            facts.selectExpr("sort_array(collect_set(product_line_key))").scalar(),
        )
        .selectExpr(
            "branch_code",
            "fact_count",
            "transform(lines, line -> coalesce(sold[line], 0) / fact_count) AS mix",
        )
    )


def _run_kmeans(
    mixes_df: DataFrame, weighted_points_df: DataFrame, num_segments: int
) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    features = array_to_vector("mix")
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_segments,
            seed=seed,
            tol=1e-9,
            maxIter=1000,
            weightCol="count",
            predictionCol="cluster",
        ).fit(weighted_points_df.withColumn("features", features))
        if all(model.summary.clusterSizes):
            break
    else:
        raise RuntimeError(
            f"k-means left a segment empty in each of {_MAX_ATTEMPTS} attempts"
        )

    centroids_df = create_literal_df(
        mixes_df.sparkSession,
        [
            {"cluster": i, "centre": list(centroid)}
            for i, centroid in enumerate(model.clusterCenters())
        ],
        "cluster int, centre array<double>",
    )
    squared_diffs = "zip_with(mix, centre, (own, average) -> pow(own - average, 2))"
    return (
        model.transform(mixes_df.withColumn("features", features))
        .join(centroids_df, "cluster")
        .selectExpr(
            "*",
            f"sqrt(aggregate({squared_diffs}, 0D, (sum, term) -> sum + term)) AS distance",
        )
    )

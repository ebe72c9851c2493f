"""K-means clustering of tickers by each investor class's share of net buying and selling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.functions.numeric import sum_columns
from barloom.schemas import INVESTOR_CLASSES
from barloom.session import materialize

Centres = list[list[float]]


def investor_profiles(flows: DataFrame) -> DataFrame:
    """Build a ``profile`` per code with nonzero flow: each class's share of absolute net buying."""
    activity = flows.groupBy("code").agg(
        *(
            F.sum(F.abs(F.zeroifnull(name).cast("double"))).alias(name)
            for name in INVESTOR_CLASSES
        )
    )
    active = activity.withColumn("overall", sum_columns(*INVESTOR_CLASSES)).filter(
        F.col("overall") > 0
    )
    shares = (F.col(name) / F.col("overall") for name in INVESTOR_CLASSES)
    return active.select("code", F.array(*shares).alias("profile"))


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.005,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each code's k-means ``cluster`` and its ``distance`` from that cluster's mean.

    Lloyd's algorithm runs until the fraction of codes closer to another cluster's mean than to
    their own is at most ``tolerance``. No cluster is empty. Fewer than ``num_clusters`` are returned
    only if there are fewer distinct profiles, a case in which Spark's built-in k-means fails. Each
    iteration is a single aggregation that returns one row per cluster.
    """
    profiles = materialize(profiles)
    previous_centres = None
    centres = _init_centres(profiles, [], num_clusters)
    for _ in range(max_iterations):
        means, reassigned_fraction = _run_lloyd_iteration(
            profiles, centres, previous_centres or centres
        )
        if previous_centres is not None and reassigned_fraction <= tolerance:
            assigned = profiles.withColumn(
                "cluster", _nearest_centre_index(previous_centres)
            )
            distance = F.sqrt(F.get(_squared_distances(centres), "cluster"))
            return assigned.select("code", "cluster", distance.alias("distance"))
        if len(means) == len(centres):
            previous_centres, centres = centres, means
        else:
            previous_centres = None
            centres = _init_centres(profiles, means, len(centres))
    raise RuntimeError(f"the clusters did not settle in {max_iterations} passes")


def _init_centres(profiles: DataFrame, centres: Centres, num_clusters: int) -> Centres:
    """Add centres by k-means++ (Arthur and Vassilvitskii, 2007) while distinct profiles remain.

    Maximizing squared distance divided by an exponential variate samples in proportion to squared
    distance. The variate is derived from a hash of the code, so task retries are deterministic.
    """
    while len(centres) < num_clusters:
        min_sq_distance = (
            F.array_min(_squared_distances(centres)) if centres else F.lit(1.0)
        )
        uniform = (F.pmod(F.xxhash64("code", F.lit(len(centres))), 2**40) + 0.5) / 2**40
        sampled_row = (
            profiles.filter(min_sq_distance > 0)
            .orderBy(min_sq_distance / F.log(uniform), "code")
            .first()
        )
        if sampled_row is None:
            break
        centres = [*centres, sampled_row.profile]
    return centres


def _run_lloyd_iteration(
    profiles: DataFrame, centres: Centres, previous_centres: Centres
) -> tuple[Centres, float]:
    """Return the means of the non-empty clusters and the fraction of codes that changed cluster."""
    assigned = profiles.withColumns(
        {
            "cluster": _nearest_centre_index(centres),
            "was": _nearest_centre_index(previous_centres),
        }
    )
    shares = (F.get("profile", i) for i in range(len(INVESTOR_CLASSES)))
    cluster_stats = assigned.groupBy("cluster").agg(
        F.array(*map(F.avg, shares)).alias("mean"),
        F.count("*").alias("size"),
        F.count_if(F.col("cluster") != F.col("was")).alias("moved"),
    )
    rows = sorted(cluster_stats.collect())
    reassigned_count = sum(row.moved for row in rows)
    total_count = sum(row.size for row in rows)
    return [row.mean for row in rows], reassigned_count / max(total_count, 1)


def _squared_distances(centres: Centres) -> Column:
    def build_distance_sql(centre: list[float]) -> str:
        return " + ".join(
            f"pow(profile[{i}] - {share!r}D, 2)" for i, share in enumerate(centre)
        )

    return F.expr(f"array({', '.join(map(build_distance_sql, centres))})").cast(
        "array<double>"
    )


def _nearest_centre_index(centres: Centres) -> Column:
    distances = _squared_distances(centres)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")

"""Outbreak clusters: adjacent districts that are under alert for the same disease in the same week."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count

from epiloom.domain import ALERT_THRESHOLDS, DISTRICT_COL, SCORE_KEY, WEEK_COL
from epiloom.operators.spatial.contiguity import find_neighbour_pairs
from epiloom.primitives.components import connected_components
from epiloom.primitives.skew import salted_join
from epiloom.runtime import materialise


def cluster_alerts(
    scores: DataFrame,
    districts: DataFrame,
    min_risk: float = ALERT_THRESHOLDS["warning"],
    rule: str = "queen",
) -> DataFrame:
    """Return the cluster ID (smallest district code), size and maximum risk for each elevated current score."""
    elevated = materialise(
        scores.filter(col("risk_score") >= min_risk)
        .join(districts, DISTRICT_COL, "left_semi")
        .select(
            *SCORE_KEY,
            "risk_score",
            concat_ws("/", "disease", WEEK_COL, DISTRICT_COL).alias("node"),
        )
    )

    def select_nodes(side: str) -> DataFrame:
        return elevated.select(
            col(DISTRICT_COL).alias(f"{side}_district"),
            "disease",
            WEEK_COL,
            col("node").alias(side),
        )

    pairs = (
        find_neighbour_pairs(districts, rule)
        .filter(col("src") < col("dst"))
        .toDF("src_district", "dst_district")
    )
    edges = (
        select_nodes("src")
        .join(pairs, "src_district")
        .join(select_nodes("dst"), ["dst_district", "disease", WEEK_COL])
    )
    members = elevated.join(connected_components(edges), "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
    clusters = members.groupBy("component").agg(
        F.min(DISTRICT_COL).alias("cluster_id"),
        count("*").alias("cluster_size"),
        F.max("risk_score").alias("cluster_max_risk"),
    )
    return salted_join(members, clusters, ["component"], ["node"]).select(
        *SCORE_KEY, *clusters.columns[1:]
    )

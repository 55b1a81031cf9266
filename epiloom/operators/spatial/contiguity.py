"""District adjacency and spatial weights.

Neighbours share identical vertices along their border, so adjacency is an equi-join on coordinates and needs
no spatial predicate.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, flatten, inline

from epiloom.domain import DISTRICT_COL, require_one_of
from epiloom.functions.geometry import edges, flatten_vertices

CONTIGUITY_RULES = ("queen", "rook")


def find_neighbour_pairs(districts: DataFrame, rule: str = "queen") -> DataFrame:
    """Return the ``(src, dst)`` district pairs that share a vertex (queen) or an edge (rook), in both directions."""
    require_one_of("rule", rule, CONTIGUITY_RULES)
    if rule == "queen":
        coords = districts.select(DISTRICT_COL, inline(flatten_vertices("geometry")))
    else:
        has_length = (col("x1") != col("x2")) | (col("y1") != col("y2"))
        coords = districts.select(
            DISTRICT_COL, inline(edges(flatten("geometry")))
        ).filter(has_length)
    coords = coords.distinct()
    # Force a sort-merge join, as Spark might otherwise broadcast the vertices based on their compressed size.
    dst_coords = coords.withColumnRenamed(DISTRICT_COL, "dst").hint("merge")
    pairs = coords.withColumnRenamed(DISTRICT_COL, "src").join(
        dst_coords, coords.columns[1:]
    )
    return pairs.filter(col("src") != col("dst")).select("src", "dst").distinct()


def row_standardise(pairs: DataFrame) -> DataFrame:
    """Add each source's ``degree`` and a row-standardised ``weight`` that sums to 1 over its neighbours."""
    degrees = pairs.groupBy("src").agg(count("*").cast("int").alias("degree"))
    return pairs.join(degrees, "src").withColumn("weight", 1 / col("degree"))


def count_neighbours(districts: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count the ``neighbours`` of every district, returning 0 for islands."""
    occurrences = districts.select(DISTRICT_COL).union(pairs.select("src"))
    return occurrences.groupBy(DISTRICT_COL).agg(
        (count("*") - 1).cast("int").alias("neighbours")
    )

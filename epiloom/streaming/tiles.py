"""Incrementally update per-district zonal statistics as raster tiles arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, sqrt
from pyspark.sql.streaming import StreamingQuery

from epiloom.domain import DISTRICT_COL
from epiloom.operators.raster.blocks import TILE_KEY
from epiloom.operators.raster.rasterise import build_district_masks
from epiloom.operators.raster.zonal import ZONE, assign_masks, zone_moments, zone_values
from epiloom.runtime import materialise
from epiloom.sources.keyed_table import KeyedTable
from epiloom.streaming.running import start_foreach_batch

_STATISTICS_SCHEMA = f"""
    raster_id bigint, {DISTRICT_COL} string, mean double, std double, min double, max double, count bigint"""
_TILE_KEY_SCHEMA = "raster_id bigint, band int, row0 int, col0 int"
_RASTERS_PER_BUCKET = 100_000


def zonal_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the table maintained by ``start_zonal_statistics``, with one row per raster and district."""
    return KeyedTable(
        spark,
        f"{folder}/statistics",
        _STATISTICS_SCHEMA,
        ZONE,
        col("raster_id") / _RASTERS_PER_BUCKET,
    )


def start_zonal_statistics(
    tiles: DataFrame,
    headers: DataFrame,
    districts: DataFrame,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Merge each batch of new band 1 tiles into ``zonal_table``. Headers and districts are static tables.

    Only the keys of processed tiles are stored, and no tile is processed twice. Deduplication within a batch runs
    as an aggregation, so duplicates are reduced to one row per task before the shuffle.
    """
    table = zonal_table(tiles.sparkSession, folder)
    seen_keys = KeyedTable(
        tiles.sparkSession, f"{folder}/seen", _TILE_KEY_SCHEMA, TILE_KEY, table.bucket
    )
    grid_masks = materialise(build_district_masks(headers, districts))

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduped_tiles = materialise(batch_df.dropDuplicates(TILE_KEY))
        new_tiles = deduped_tiles.join(
            seen_keys.read(before=batch_id, matching=deduped_tiles),
            TILE_KEY,
            "left_anti",
        )
        masks = assign_masks(
            headers.join(
                new_tiles.select("raster_id").distinct(), "raster_id", "left_semi"
            ),
            grid_masks,
        )
        batch_stats = materialise(
            zone_values(masks, new_tiles)
            .groupBy(*ZONE)
            .agg(*zone_moments())
            .filter(col("count") > 0)
        )
        table.upsert(
            _merge_zonal_statistics(
                batch_stats.unionByName(
                    table.read(before=batch_id, matching=batch_stats)
                )
            ),
            batch_id,
        )
        seen_keys.upsert(new_tiles, batch_id)

    return start_foreach_batch(
        tiles.filter(col("band") == 1), merge_batch, folder, every
    )


def _merge_zonal_statistics(statistics: DataFrame) -> DataFrame:
    """Merge up to two rows per zone, avoiding catastrophic cancellation (Chan, Golub and LeVeque 1979)."""
    count, total = col("count"), F.sum("count")
    within_variance = F.sum(count * col("std") ** 2) / total
    max_weight = F.max(count) / total
    between_variance = (
        (F.max("mean") - F.min("mean")) ** 2 * max_weight * (1 - max_weight)
    )
    return statistics.groupBy(*ZONE).agg(
        (F.sum(count * col("mean")) / total).alias("mean"),
        sqrt(within_variance + between_variance).alias("std"),
        F.min("min").alias("min"),
        F.max("max").alias("max"),
        total.alias("count"),
    )

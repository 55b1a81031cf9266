"""Schemas and readers for the raw source tables.

A data directory contains one ``<table>.parquet`` per table, which may be a file or a directory tree. Directories
named ``column=value`` are Hive-style partitions.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    regexp_extract,
    replace,
    try_url_decode,
    when,
)
from pyspark.sql.types import AtomicType, StructType

from epiloom.functions.geometry import GEOMETRY_TYPE
from epiloom.sources.storage import (
    NULL_PARTITION,
    VISIBLE_FILES_GLOB,
    find_missing_columns,
    exists,
    list_paths,
)

_CLIMATE = "temp_mean_c double, temp_max_c double, temp_min_c double, precip_mm double, humidity_pct double"

SCHEMAS = {
    "districts": f"""
        ubigeo string, district_name string, region string, centroid_x_m double, centroid_y_m double,
        srid int, geometry {GEOMETRY_TYPE}""",
    "district_weeks": f"""
        ubigeo string, epi_week_start date, {_CLIMATE},
        ndvi_mean double, lst_day_c double, surface_water_km2 double, deforestation_ha double,
        dengue_cases bigint, malaria_cases bigint, leptospirosis_cases bigint, leishmaniasis_cases bigint,
        bartonellosis_cases bigint, population bigint,
        forest_cover_pct double, agri_pct double, mining_pct double, urban_pct double,
        poverty_pct double, water_access_hh_pct double, literacy_pct double, dist_healthcare_km double""",
    "district_years": """
        ubigeo string, ref_year int, population bigint,
        poverty_pct double, water_access_hh_pct double, literacy_pct double,
        forest_cover_pct double, agri_pct double, mining_pct double, urban_pct double""",
    "case_reports": """
        report_id bigint, revision int, ubigeo string, facility_id bigint, disease string, subtype string,
        classification string, onset_date date, cases int, received_at timestamp_ntz, note string""",
    "station_readings": f"""
        reading_id bigint, station_id bigint, ubigeo string, observed string, {_CLIMATE},
        received_at timestamp_ntz""",
    "forest_alerts": """
        alert_id bigint, detected_on date, lon double, lat double, area_ha double, received_at timestamp_ntz""",
    "map_features": "feature_id bigint, layer string, geojson string",
    "rasters": """
        raster_id bigint, path string, domain string, variable string, scene string, obs_date date,
        srid int, x0 double, y0 double, dx double, dy double, width int, height int, bands int,
        nodata double, landed_at timestamp_ntz""",
    "raster_tiles": "raster_id bigint, band int, row0 int, col0 int, tile_width int, cells array<float>",
    "risk_scores": """
        ubigeo string, disease string, epi_week_start date, revision int, risk_score double,
        expected_cases double, drivers array<struct<feature: string, contribution: double>>,
        run_id bigint, published_at timestamp_ntz""",
    "model_runs": """
        run_id bigint, disease string, task string, horizon_weeks int, model_version string, trained_on date,
        status string, oof_auc_roc double, oof_mae double""",
    "api_requests": """
        request_id bigint, endpoint string, requested_at timestamp_ntz, ubigeo string, disease string,
        week_label string, map_format string, min_risk double, horizon_weeks int, alert_level string,
        region string, max_rows int, deforestation_delta_pct double, temp_anomaly_delta_c double,
        precip_delta_pct double, reference_date date""",
    "stored_forecasts": """
        forecast_id bigint, week_offset int, ubigeo string, disease string, origin_week date,
        outbreak_probability double, ci_80_lower double, ci_80_upper double, ci_95_lower double,
        ci_95_upper double, expected_cases bigint, model_version string, generated_at timestamp_ntz""",
}
SCHEMAS |= {"water_rasters": SCHEMAS["rasters"], "water_tiles": SCHEMAS["raster_tiles"]}

# Required key columns for each table. Any other column missing from the files is read as null.
KEY_COLUMNS = {
    "districts": {"ubigeo"},
    "district_weeks": {"ubigeo", "epi_week_start"},
    "district_years": {"ubigeo", "ref_year"},
    "case_reports": {"report_id", "revision"},
    "station_readings": {"reading_id", "station_id"},
    "forest_alerts": {"alert_id"},
    "map_features": {"feature_id", "layer"},
    "rasters": {"raster_id", "variable"},
    "raster_tiles": {"raster_id", "band", "row0", "col0"},
    "risk_scores": {"ubigeo", "disease", "epi_week_start", "revision"},
    "model_runs": {"run_id", "disease"},
    "api_requests": {"request_id", "endpoint"},
    "stored_forecasts": {"ubigeo", "disease", "origin_week", "week_offset"},
    "water_rasters": {"raster_id", "scene", "obs_date"},
    "water_tiles": {"raster_id", "band", "row0", "col0"},
}


def read_parquet_recursive(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    files: Sequence[str] | None = None,
) -> DataFrame:
    """Read a Parquet file, or recursively read all files under a directory. The path may be a glob.

    Partitioned and unpartitioned directories may be mixed. Partition columns are populated from the path and
    support partition pruning. If no schema is given, the schemas of all files are merged. ``files`` restricts
    the read to the listed paths, which must match ``_metadata.file_path`` exactly.
    """

    def filter_files(df: DataFrame) -> DataFrame:
        return (
            df if files is None else df.filter(col("_metadata.file_path").isin(*files))
        )

    def build_reader(**options: object) -> DataFrameReader:
        return (
            spark.read.schema(schema)
            if schema
            else spark.read.option("mergeSchema", True)
        ).options(**options)

    dfs, unpartitioned_paths = [], []
    pending_paths = list_paths(spark, path) if _has_partitions(spark, path) else []
    while pending_paths:
        folder = pending_paths.pop()
        if not _has_partitions(spark, folder):
            unpartitioned_paths.append(folder)
            continue
        children = list_paths(spark, f"{folder}/{VISIBLE_FILES_GLOB}")
        partitions = [child for child in children if "=" in child.rpartition("/")[2]]
        pending_paths += sorted(set(children) - set(partitions))
        if partitions:
            df = build_reader(basePath=folder).parquet(*partitions)
            if ("ubigeo", "int") in df.dtypes:
                # Re-read ubigeo as a string, because inferring it as an integer drops its leading zeros.
                corrected_schema = df.withColumn("ubigeo", lit("")).schema.toNullable()
                df = (
                    spark.read.schema(corrected_schema)
                    .option("basePath", folder)
                    .parquet(*partitions)
                )
            dfs.append(
                filter_files(df).select(*StructType.fromDDL(schema).names)
                if schema
                else filter_files(df)
            )
    if unpartitioned_paths or not dfs:
        dfs.append(
            filter_files(
                build_reader(recursiveFileLookup=True).parquet(
                    *(unpartitioned_paths or [path])
                )
            )
        )
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _has_partitions(spark: SparkSession, path: str) -> bool:
    while exists(spark, path := f"{path}/{VISIBLE_FILES_GLOB}"):
        if exists(spark, f"{path}=*"):
            return True
    return False


def read_table(
    spark: SparkSession, data_dir: str, table: str, files: Sequence[str] | None = None
) -> DataFrame:
    """Read a raw source table, including duplicates, revisions and invalid values. Raise if key columns are missing."""
    path = f"{data_dir}/{table}.parquet"
    if missing_columns := find_missing_columns(spark, path, KEY_COLUMNS[table]):
        raise ValueError(
            f"{path} lacks the key columns {', '.join(sorted(missing_columns))}"
        )
    return read_parquet_recursive(spark, path, SCHEMAS[table], files)


def read_table_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a table's files from a landing directory, oldest first.

    Without ``files_per_batch``, each micro-batch reads all available files. The partition layout of future files is
    unknown at startup, so missing columns are filled from the innermost partition directory of the same name.
    """
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    df = (
        spark.readStream.schema(SCHEMAS[table])
        .options(recursiveFileLookup=True, **rate_limit)
        .parquet(folder)
    )
    atomic_types = {
        field.name: field.dataType
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    }
    return df.withColumns(
        {
            name: coalesce(name, _partition_value(name).try_cast(dtype))
            for name, dtype in atomic_types.items()
        }
    )


def _partition_value(name: str) -> Column:
    """Extract a partition value from the file path, decoding both the URI and the partition directory escaping."""
    path = col("_metadata.file_path")
    value = when(
        path.contains(f"/{name}="), regexp_extract(path, f".*/{name}=([^/]*)/", 1)
    )
    for _ in range(2):
        value = coalesce(try_url_decode(replace(value, lit("+"), lit("%2B"))), value)
    return nullif(value, lit(NULL_PARTITION))

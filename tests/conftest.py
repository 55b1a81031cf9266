import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from epiloom.runtime import CHECKPOINT_DIR_KEY, build_session
from epiloom.sources.tables import SCHEMAS
from tests.support import data_dir, run_sql

# Non-nullable columns, listed only for tables that also have nullable ones.
REQUIRED_COLUMNS = {
    "district_weeks": "ubigeo epi_week_start",
    "district_years": "ubigeo ref_year",
    "case_reports": "report_id revision received_at",
    "station_readings": "reading_id station_id received_at",
    "forest_alerts": "alert_id received_at",
    "map_features": "feature_id layer",
    "rasters": "raster_id path domain variable scene srid x0 y0 dx dy width height bands landed_at",
    "risk_scores": "ubigeo disease epi_week_start revision run_id published_at",
    "model_runs": "run_id disease task horizon_weeks model_version trained_on status",
    "api_requests": "request_id endpoint requested_at",
    "stored_forecasts": "forecast_id week_offset ubigeo disease origin_week model_version generated_at",
}
REQUIRED_COLUMNS["water_rasters"] = f"{REQUIRED_COLUMNS['rasters']} obs_date"
TABLES_WITH_DUPLICATES = (
    *(
        "case_reports",
        "station_readings",
        "forest_alerts",
        "risk_scores",
        "stored_forecasts",
    ),
    *("raster_tiles", "water_tiles"),
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir, tmp_path_factory):
    """A dirty copy of the tiny dataset: 10% missing values, and one duplicated row making up a third of each feed."""
    folder = str(tmp_path_factory.mktemp("rough"))
    rng = np.random.default_rng(7)
    for name in SCHEMAS:
        # Add duplicates only after injecting missing values, because redelivered rows are always exact duplicates.
        table = run_sql(tiny_dir, f"SELECT DISTINCT * FROM {name} ORDER BY ALL")
        for col_index, field in enumerate(table.schema):
            if (
                name in REQUIRED_COLUMNS
                and field.name not in REQUIRED_COLUMNS[name].split()
            ):
                random_values = rng.random(table.num_rows)
                values = table[col_index].take(
                    pa.array(np.arange(table.num_rows), mask=random_values < 0.1)
                )
                if pa.types.is_floating(field.type):
                    values = pc.if_else(random_values < 0.05, np.nan, values)
                table = table.set_column(col_index, field.name, values)
        indices = np.arange(table.num_rows)
        if name in TABLES_WITH_DUPLICATES:
            indices = np.concatenate(
                [
                    indices,
                    rng.choice(indices, len(indices) // 10),
                    np.full(len(indices) // 2, 3),
                ]
            )
        pq.write_table(table.take(rng.permutation(indices)), f"{folder}/{name}.parquet")
    return folder

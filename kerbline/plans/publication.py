"""Publishing jobs: CSV exports, the dashboard document and the end-to-end refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbline.config import DEFAULTS, Settings
from kerbline.plans import inputs
from kerbline.plans.outcomes import no_rows_if_rejected
from kerbline.publishing import dashboard, exports
from kerbline.refresh import RefreshPipeline
from kerbline.schemas import FSI
from kerbline.sources.tables import read_source
from kerbline.warehouse.build import aggregate_by_year_and_location, derive_warehouse


@no_rows_if_rejected(
    f"position long, lga string, fatalities long, hospitalisations long, {FSI} long, retrieval_id string"
)
def full_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Run the pipeline from raw downloads to published outputs and return the published burden shortlist."""
    pipeline = RefreshPipeline(
        spark,
        data_dir,
        inputs.resolve_output_folder(spark, output, "refresh"),
        settings,
    )
    pipeline.run()
    shortlist_df = dashboard.read_published_shortlist(spark, pipeline.dashboard_folder)
    return shortlist_df.withColumn(
        "retrieval_id", lit(pipeline.snapshots.latest().retrieval.retrieval_id)
    )


def bi_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export the star schema as ten CSV tables and return control totals computed from the written files."""
    year_location_df = aggregate_by_year_and_location(
        read_source(spark, data_dir, "crash_locations")
    )
    warehouse = derive_warehouse(
        inputs.load_warehouse_sources(spark, data_dir, settings),
        settings,
        year_location_df,
    )
    output_dir = inputs.resolve_output_folder(spark, output, "exports")
    return exports.compute_control_totals(
        exports.export_star_schema(warehouse, output_dir)
    )


def dashboard_summary(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Write the dashboard document and return the data points for its four charts."""
    output_dir = inputs.resolve_output_folder(spark, output, "dashboard")
    dashboard.write_dashboard(
        inputs.warehouse(spark, data_dir, settings), output_dir, settings
    )
    return dashboard.read_chart_points(spark, output_dir)


def area_drillthrough_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output: str | None = None,
) -> DataFrame:
    """Export recent crash records partitioned by area and return an index built from the written files."""
    raw_df = read_source(spark, data_dir, "crash_locations")
    output_dir = inputs.resolve_output_folder(spark, output, "areas")
    return exports.build_area_index(
        exports.export_by_area(raw_df, output_dir, settings)
    )

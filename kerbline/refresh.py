"""End-to-end pipeline, from raw downloads to published outputs.

Stages share only the files under one root, so each can be run independently or rerun after an interruption:

    <root>/raw/          snapshots and their population files
    <root>/reports/      the source profile
    <root>/warehouse/    warehouse versions, each with its quality report; only one that passes becomes current
    <root>/exports/      CSV exports
    <root>/dashboard/    the dashboard document
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kerbline.config import DEFAULTS, Settings
from kerbline.ingest.catalogue import SourceConfig
from kerbline.ingest.delivered import read_as_delivered, with_declared_types
from kerbline.ingest.population import ingest_population, read_population
from kerbline.ingest.snapshots import Snapshot, SnapshotStore, ingest_snapshots
from kerbline.operators.cleaning import conform_to_schema
from kerbline.operators.execution import run_concurrently
from kerbline.publishing.dashboard import write_dashboard
from kerbline.publishing.exports import export_star_schema
from kerbline.quality.profile import write_profile
from kerbline.quality.validation import QualityReport, validate_warehouse
from kerbline.schemas import CRASH_SCHEMA, AGGREGATE_SCHEMAS
from kerbline.sources.stored import CANDIDATE, VersionedFolder
from kerbline.sources.tables import read_source
from kerbline.warehouse.build import build_warehouse, open_warehouse

STAGES = ("ingest", "population", "profile", "warehouse", "validate", "outputs")

_log = logging.getLogger(__name__)


class RefreshPipeline:
    """A pipeline run that reads from the ``downloads`` folder and writes under ``root``.

    Uses the latest valid retrieval unless ``retrieval_id`` selects another, for example to roll back a release.
    ``expected_rows`` is the crash count announced by the publisher; it defaults to the source row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        downloads: str,
        root: str,
        settings: Settings = DEFAULTS,
        retrieval_id: str | None = None,
        expected_rows: int | None = None,
    ) -> None:
        self.spark = spark
        self.downloads = downloads
        self.root = root.rstrip("/")
        self.settings = settings
        self.retrieval_id = retrieval_id
        self.expected_rows = expected_rows
        self.snapshots = SnapshotStore(spark, f"{self.root}/raw")
        self.warehouse_root = f"{self.root}/warehouse"
        self.dashboard_folder = f"{self.root}/dashboard"

    def run(self, stages: Iterable[str] = STAGES) -> None:
        """Run the given stages in pipeline order. A failing stage raises, so later stages do not run."""
        for stage in sorted(stages, key=STAGES.index):
            _log.info("stage %s", stage)
            getattr(self, stage)()

    def ingest(self) -> None:
        """Ingest the retrieval's files as a snapshot."""
        config = SourceConfig.from_table(self._download("expected_resources"))
        responses_df = self._download("catalog_responses")
        files_df = self._download("source_files")
        ingest_snapshots(
            responses_df,
            config,
            files_df,
            self.snapshots.root,
            self.retrieval_id,
            latest_only=True,
        )

    def population(self) -> None:
        """Ingest the population response for the current snapshot."""
        retrieval_id = self._snapshot.retrieval.retrieval_id
        response_df = self._download("population_responses").filter(
            col("retrieval_id") == retrieval_id
        )
        ingest_population(response_df, self.snapshots.root, self.settings)

    def profile(self) -> None:
        """Profile the current snapshot's raw files."""
        write_profile(
            self.spark,
            self._delivered,
            self._snapshot.retrieval.retrieval_id,
            f"{self.root}/reports",
        )

    def warehouse(self) -> None:
        """Build a candidate warehouse from the current snapshot. Aggregate tables keep any extra columns."""
        crashes_df = self._delivered["crash_locations"]
        if missing_columns := [
            name for name in CRASH_SCHEMA.names if name not in crashes_df.columns
        ]:
            _log.warning(
                "no crash file has these columns, so they are null: %s",
                ", ".join(missing_columns),
            )
        sources = {
            "crash_locations": conform_to_schema(crashes_df, CRASH_SCHEMA),
            "lga_population": read_population(self.spark, self._snapshot.folder),
            **{
                name: with_declared_types(self._delivered[name], schema)
                for name, schema in AGGREGATE_SCHEMAS.items()
            },
        }
        retrieval = self._snapshot.retrieval
        build_warehouse(
            sources, retrieval, self.warehouse_root, self.settings, CANDIDATE
        ).require_keys()

    def validate(self) -> None:
        """Validate the candidate warehouse, save the report alongside it, and promote it to current if it passes."""
        candidate = open_warehouse(self.spark, self.warehouse_root, CANDIDATE)
        expected_rows = (
            candidate.source_rows if self.expected_rows is None else self.expected_rows
        )
        validate_warehouse(
            candidate, expected_rows, candidate.folder, self.settings
        ).require_pass()
        VersionedFolder(self.spark, self.warehouse_root).publish(candidate.folder)

    def outputs(self) -> None:
        """Publish the exports and the dashboard document, but only if the last build passed validation."""
        warehouse = open_warehouse(self.spark, self.warehouse_root, CANDIDATE)
        QualityReport(self.spark, warehouse.folder).require_pass()
        run_concurrently(
            self.spark,
            lambda: export_star_schema(warehouse, f"{self.root}/exports"),
            lambda: write_dashboard(warehouse, self.dashboard_folder, self.settings),
        )

    def _download(self, name: str) -> DataFrame:
        return read_source(self.spark, self.downloads, name)

    @cached_property
    def _snapshot(self) -> Snapshot:
        return (
            self.snapshots.latest()
            if self.retrieval_id is None
            else self.snapshots.open(self.retrieval_id)
        )

    @cached_property
    def _delivered(self) -> dict[str, DataFrame]:
        """The snapshot's sources with string columns. The CSV is parsed once per run and shared between stages."""
        return read_as_delivered(self._snapshot, self.settings.header_map)

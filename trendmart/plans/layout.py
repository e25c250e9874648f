"""Where the layer tables of the pipeline lie, and how its curated tables are read."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from trendmart import schemas
from trendmart.sources.tables import read_table_or_empty

CURATED_PARTITION = "trending_date_parsed"


@dataclass(frozen=True)
class Layout:
    """Locations of the layer tables under one root folder."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def staging(self) -> str:
        return self.path("staging")

    @property
    def raw_statistics(self) -> str:
        return self.path("raw", "raw_statistics")

    @property
    def raw_reference_data(self) -> str:
        return self.path("raw", "raw_reference_data")

    @property
    def curated_statistics(self) -> str:
        return self.path("curated", "curated_statistics")

    @property
    def curated_reference_data(self) -> str:
        return self.path("curated", "curated_reference_data")

    def mart(self, name: str) -> str:
        return self.path("enriched", name)

    def partial(self, name: str) -> str:
        return self.path("partials", name)

    @property
    def ingest_runs(self) -> str:
        return self.path("ops", "ingest_runs")

    @property
    def bad_files(self) -> str:
        return self.path("ops", "bad_files")

    @property
    def watermark(self) -> str:
        return self.path("ops", "curated_watermark")


def read_curated(spark: SparkSession, layout: Layout) -> DataFrame:
    return read_table_or_empty(spark, layout.curated_statistics, schemas.CURATED_STATISTICS)


def read_reference(spark: SparkSession, layout: Layout) -> DataFrame:
    """Curated categories; a missing table reads as empty, so every name becomes 'Unknown'."""
    return read_table_or_empty(spark, layout.curated_reference_data, schemas.CURATED_REFERENCE_DATA)

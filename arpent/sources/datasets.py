"""Datasets that jobs store in a working folder and publish to the data lake."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from arpent import schemas
from arpent.operators.cleaning import CLEAN_SALE_KEY
from arpent.operators.prices import MARKET_KEY
from arpent.sources import filesystem
from arpent.sources.amendments import MergeOnReadDataset
from arpent.sources.partitioned import Dataset


@dataclass(frozen=True)
class Store:
    """The processed datasets under one root path, either the working folder or the data lake.

    Reads return the current state, including changes logged by a stream or a merge.
    """

    spark: SparkSession
    root: str

    def dataset(
        self,
        name: str,
        schema: str,
        partition_by: Sequence[str],
        sort_by: Sequence[str] = (),
    ) -> Dataset:
        """Return the dataset stored in the subfolder ``name``."""
        path = f"{self.root}/{name}"
        return Dataset(self.spark, path, schema, tuple(partition_by), tuple(sort_by))

    @property
    def clean_sales(self) -> MergeOnReadDataset:
        """One row per clean sale, partitioned by department and year."""
        layout = ["departement", "annee"], ["code_commune", "src_order"]
        base = self.dataset("clean_sales", schemas.CLEAN_SALES, *layout)
        return MergeOnReadDataset.over(base, CLEAN_SALE_KEY)

    @property
    def prices(self) -> MergeOnReadDataset:
        """One row per commune and dwelling type, partitioned by department."""
        base = self.dataset("prix_commune", schemas.PRICES, ["departement"])
        return MergeOnReadDataset.over(base, MARKET_KEY)

    @property
    def purchasing_power(self) -> Dataset:
        """Prices enriched with income and affordable surface, partitioned by department."""
        return self.dataset("pouvoir_achat", schemas.PURCHASING_POWER, ["departement"])

    def processed(self) -> dict[str, Dataset]:
        """Return the three datasets that a run produces and publishes, keyed by name."""
        return {
            "clean_sales": self.clean_sales,
            "prix_commune": self.prices,
            "pouvoir_achat": self.purchasing_power,
        }

    def write_report(self, name: str, df: DataFrame) -> None:
        """Write a job's report under ``reports/``, overwriting any report with the same name."""
        df.write.mode("overwrite").parquet(f"{self.root}/reports/{name}")

    def report(self, name: str) -> DataFrame:
        """Read the latest report with the given name."""
        return self.spark.read.parquet(
            filesystem.escape_glob(f"{self.root}/reports/{name}")
        )

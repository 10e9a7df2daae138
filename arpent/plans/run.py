"""End-to-end pipeline from raw lines to the ranking, with stage checkpoints for resuming a run."""

from __future__ import annotations

import hashlib
import logging
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arpent.functions.hashing import fingerprint
from arpent.plans.ingest import Coverage, ingest
from arpent.plans.mart import CHECKS_TABLE, MART_TABLE, build_mart
from arpent.plans.publish import LOADED_TABLES, load_tables, publish
from arpent.plans.purchasing import store_purchasing_power
from arpent.rules import (
    DEFAULT_DEPARTMENTS,
    DEFAULT_RULES,
    DEFAULT_YEAR,
    MIN_SALES,
    CleaningRules,
    parse_departments,
)
from arpent.schemas import INCOME_HEADER
from arpent.scratch import short_lived
from arpent.session import run_concurrently
from arpent.sources import filesystem
from arpent.sources.datasets import Store
from arpent.sources.indicators import read_indicators
from arpent.sources.transactions import read_transactions
from arpent.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunSettings:
    """Output locations and scope of a pipeline run.

    ``None`` for ``departments`` or ``years`` selects all those in the input. If set,
    ``stated_year`` applies to all input files regardless of their names and overrides ``years``.

    A run with a ``run_id`` is resumable: restarted with the same settings, it skips completed
    stages and rejects changed input. Without a ``run_id``, all stages run every time.
    """

    work_dir: str
    lake_dir: str
    database: str = "housing"
    warehouse_dir: str | None = None
    departments: str | Collection[str] | None = DEFAULT_DEPARTMENTS
    years: Collection[int] | None = (DEFAULT_YEAR,)
    rules: CleaningRules = DEFAULT_RULES
    min_sales: int = MIN_SALES
    income_header: str = INCOME_HEADER
    run_id: str | None = None
    stated_year: int | None = None

    def digest(self) -> str:
        """Return a hash of the settings, after normalizing the department and year lists."""
        years = None if self.years is None else sorted(set(self.years))
        normalized = replace(
            self, departments=parse_departments(self.departments), years=years
        )
        return hashlib.sha256(repr(normalized).encode()).hexdigest()[:32]


class AffordabilityRun:
    """Runs the ingestion, purchasing power, publishing, loading and ranking stages in order.

    ``sources`` lists the input paths. A resumable run identifies its input by the paths, sizes and
    modification times of those files. Without ``sources``, it falls back to checksumming the rows.
    """

    def __init__(
        self,
        lines: DataFrame,
        indicators: DataFrame,
        settings: RunSettings,
        sources: Sequence[str] = (),
    ) -> None:
        self.spark = lines.sparkSession
        self.lines = lines
        self.indicators = indicators
        self.settings = settings
        self.sources = sorted(sources)
        self.work = Store(self.spark, settings.work_dir)
        self.lake = Store(self.spark, settings.lake_dir)
        self.warehouse = Warehouse(
            self.spark, settings.database, settings.warehouse_dir
        )

    @classmethod
    def from_files(
        cls,
        spark: SparkSession,
        transactions: str | Sequence[str],
        indicators: str,
        settings: RunSettings,
    ) -> AffordabilityRun:
        """Create a run from raw text files. Fails on missing input before anything is written."""
        paths = [transactions] if isinstance(transactions, str) else transactions
        delivery, indicator_rows = run_concurrently(
            spark,
            lambda: read_transactions(
                spark, paths, settings.years, settings.stated_year
            ),
            lambda: read_indicators(spark, indicators, settings.income_header),
        )
        run = cls(delivery.lines, indicator_rows, settings, [*paths, indicators])
        run.work.write_report("refused_files", delivery.refused)
        return run

    def execute(self) -> Coverage:
        """Run the pending stages and return the run's department coverage."""
        run_key = self.settings.digest() if self.settings.run_id else uuid.uuid4().hex
        stages = _StageCheckpoints(
            self.spark, f"{self.settings.work_dir}/_runs/{run_key}"
        )
        if self.settings.run_id:
            signature = self._input_signature()
            if stages.once("input", lambda: signature) != signature:
                raise ValueError(
                    f"The run {self.settings.run_id} was started with other input"
                )
        coverage = Coverage(*stages.once("ingestion", self.ingest))
        stages.once(
            "purchasing_power",
            lambda: self.store_purchasing_power(coverage.departments),
        )
        stages.once("publishing", lambda: self.publish(coverage))
        # Without a metastore, catalog tables do not persist across Spark applications.
        stages.once(
            "loading", self.load, redo=not all(map(self.warehouse.has, LOADED_TABLES))
        )
        stages.once("ranking", self.rank, redo=not self.warehouse.has(MART_TABLE))
        return coverage

    def ingest(self) -> Coverage:
        """Stage 1: write clean sales and commune prices."""
        settings = self.settings
        years = (
            settings.years if settings.stated_year is None else [settings.stated_year]
        )
        return ingest(
            self.lines, self.work, settings.departments, years, settings.rules
        )

    def store_purchasing_power(self, departments: Sequence[str]) -> None:
        """Stage 2: join the stored prices to incomes."""
        store_purchasing_power(self.work, self.indicators, departments)

    def publish(self, coverage: Coverage) -> None:
        """Stage 3: copy the partitions overwritten by this run to the lake."""
        publish(self.work, self.lake, coverage)

    def load(self) -> None:
        """Stage 4: fully refresh the warehouse tables from the lake."""
        load_tables(self.lake, self.warehouse)

    def rank(self) -> None:
        """Stage 5: rebuild and test the staging view and the mart."""
        build_mart(self.warehouse, self.settings.min_sales, self.settings.rules)

    def mart(self) -> DataFrame:
        """Read the ranking from the mart table."""
        return self.warehouse.table(MART_TABLE)

    def checks(self) -> DataFrame:
        """Read the data quality results from the checks table."""
        return self.warehouse.table(CHECKS_TABLE)

    def _input_signature(self) -> list[str]:
        if not self.sources:
            return [_compute_checksum(self.lines), _compute_checksum(self.indicators)]
        files = self.spark.read.load(
            self.sources, "binaryFile", recursiveFileLookup=True
        )
        return [
            *self.sources,
            _compute_checksum(files.select("path", "length", "modificationTime")),
        ]


def _compute_checksum(df: DataFrame) -> str:
    """Return an order-independent checksum of the rows."""
    return str(df.agg(F.sum(fingerprint(*df.columns).cast("decimal(38)"))).first()[0])


@dataclass(frozen=True)
class _StageCheckpoints:
    """Stores the result of each completed stage in a small JSON checkpoint file."""

    spark: SparkSession
    folder: str

    def once(self, stage: str, run_stage: Callable[[], Any], redo: bool = False) -> Any:
        path = f"{self.folder}/{stage}.json"
        checkpoint = None if redo else filesystem.read_json(self.spark, path)
        if checkpoint is None:
            with short_lived(self.spark):
                checkpoint = {"result": run_stage()}
            filesystem.write_json(self.spark, path, checkpoint)
        else:
            logger.info("Stage %s had already finished", stage)
        return checkpoint["result"]

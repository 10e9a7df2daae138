"""Backfill a separate ranking for each yearly file.

The datasets of a regular run have no year column, so a partial rerun for another year mixes
years in one ranking. Here every dataset is partitioned by year instead.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from arpent import schemas
from arpent.operators.cleaning import (
    select_valid_sales,
    validate_sales,
    summarise_sales,
)
from arpent.operators.incomes import commune_incomes, purchasing_power
from arpent.operators.lines import select_lines
from arpent.operators.prices import commune_prices
from arpent.operators.ranking import rank_markets
from arpent.rules import DEFAULT_RULES, MIN_SALES, CleaningRules
from arpent.scratch import materialize, replace_materialized
from arpent.session import run_concurrently
from arpent.sources.datasets import Store
from arpent.sources.partitioned import Dataset

_YEAR_KEY = ("annee",)


class YearlyRankings:
    """The prices, purchasing power and mart datasets, each partitioned by year."""

    def __init__(self, store: Store) -> None:
        def get_yearly_dataset(name: str, schema: str) -> Dataset:
            return store.dataset(f"yearly/{name}", f"annee int, {schema}", _YEAR_KEY)

        self.spark = store.spark
        self.prices = get_yearly_dataset("prix_commune", schemas.PRICES)
        self.purchasing_power = get_yearly_dataset(
            "pouvoir_achat", schemas.PURCHASING_POWER
        )
        self.mart = get_yearly_dataset("mart", schemas.MART)

    def backfill(
        self,
        lines: DataFrame,
        indicators: DataFrame,
        years: Collection[int] | None = None,
        rules: CleaningRules = DEFAULT_RULES,
        min_sales: int = MIN_SALES,
    ) -> None:
        """Recompute ``years`` (default: all in the input) in one pass. Other years are unchanged."""
        summaries = summarise_sales(select_lines(lines, years=years), rules)
        validated = materialize(validate_sales(summaries, rules))
        partitions = self.mart.partitions_of(validated)
        prices = commune_prices(
            select_valid_sales(validated), per=_YEAR_KEY, stored=True
        )
        markets = replace_materialized(
            validated,
            purchasing_power(prices, commune_incomes(indicators), per=_YEAR_KEY),
        )
        run_concurrently(
            self.spark,
            lambda: self.prices.replace(markets, partitions),
            lambda: self.purchasing_power.replace(markets, partitions),
            lambda: self.mart.replace(
                rank_markets(markets, min_sales, per=_YEAR_KEY), partitions
            ),
        )

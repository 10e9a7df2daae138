"""Mortgage affordability for a median household. The base indicator ignores loans and fees."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arpent.operators.incomes import join_incomes
from arpent.operators.prices import MARKET_KEY
from arpent.operators.quantiles import group_with_quantiles, median
from arpent.scratch import materialize_lookup, materialize


@dataclass(frozen=True)
class Mortgage:
    """A fixed-rate loan with equal monthly payments. Deposit and fees are fractions of the price."""

    yearly_rate: float = 0.035
    years: int = 25
    share_of_income: float = 0.35
    deposit: float = 0.10
    fees: float = 0.075

    def budget_in_incomes(self) -> float:
        """Return the maximum purchase price as a multiple of annual income."""
        months = 12 * self.years
        rate = self.yearly_rate / 12
        annuity_factor = (1 - (1 + rate) ** -months) / rate if rate else months
        return (
            self.share_of_income / 12 * annuity_factor / (1 + self.fees - self.deposit)
        )


DEFAULT_MORTGAGE = Mortgage()


def borrowing_capacity(
    sales: DataFrame, incomes: DataFrame, mortgage: Mortgage = DEFAULT_MORTGAGE
) -> DataFrame:
    """Compute each market's budget, affordable surface area and share of sales within budget.

    Markets with no income data are excluded.
    """
    sales = materialize(sales.select(*MARKET_KEY, "valeur_fonciere", "prix_m2"))
    budget = (F.col("revenu_median") * mortgage.budget_in_incomes()).alias("budget")
    communes = join_incomes(sales.select("code_commune").distinct(), incomes)
    budgets = materialize_lookup(communes.select("code_commune", budget).dropna())
    markets = group_with_quantiles(
        sales.join(budgets, "code_commune"),
        MARKET_KEY,
        {"prix_m2_median": median("prix_m2")},
        F.expr("count(*) AS nb_ventes"),
        F.expr("max(budget) AS budget"),
        F.expr("count_if(valeur_fonciere <= budget) / count(*) AS share_within_budget"),
    )
    return markets.selectExpr(
        "*", "try_divide(budget, prix_m2_median) AS financed_surface_m2"
    )

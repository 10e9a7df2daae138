"""Statistical models of prices, surface areas and incomes, fitted from Spark aggregates."""

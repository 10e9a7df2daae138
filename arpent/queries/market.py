"""Market analysis queries: price levels, outliers, trends and related sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arpent.operators.cleaning import clean_sales, get_clean_sales_with_commune
from arpent.queries import inputs
from arpent.queries import statements as sql
from arpent.reports import outliers, prices, resales, trends
from arpent.rules import DEFAULT_RULES

PRICE_SUMMARY_SQL = f"""
    SELECT departement, type_local, count(*) AS nb_ventes, avg(prix_m2) AS prix_m2_moyen,
           stddev_samp(prix_m2) AS prix_m2_stddev, min(prix_m2) AS prix_m2_min,
           quantile_cont(prix_m2, 0.25) AS prix_m2_q1, median(prix_m2) AS prix_m2_median,
           quantile_cont(prix_m2, 0.75) AS prix_m2_q3, max(prix_m2) AS prix_m2_max
    FROM {sql.CLEANED_SALES} GROUP BY ALL
"""


def price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the price distribution of clean sales per department and dwelling type."""
    return prices.price_summary(clean_sales(inputs.lines(spark, data_dir)))


TOP_EXPENSIVE_COMMUNES_SQL = f"""
    SELECT departement,
           row_number() OVER (PARTITION BY departement
                              ORDER BY prix_m2_median DESC, code_commune, type_local) AS place,
           code_commune, commune, type_local, nb_ventes, prix_m2_median, prix_m2_moyen
    FROM {sql.PRICES} WHERE nb_ventes >= 20 QUALIFY place <= 20
"""


def top_expensive_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most expensive markets in each department."""
    return prices.top_expensive_communes(inputs.prices(spark, data_dir))


BLOCK_SALE_PRICES_SQL = f"""
    SELECT first_line, departement, code_commune, valeur, n_dwellings, total_surface,
           valeur / total_surface AS prix_m2, single_median, prix_m2 / single_median AS price_ratio
    FROM {sql.SALES}
    LEFT JOIN (SELECT code_commune, median(prix_m2) AS single_median FROM {sql.CLEANED_SALES} GROUP BY ALL)
        USING (code_commune)
    WHERE n_dwellings >= 2 AND n_measured = n_dwellings AND n_other = 0
"""


def block_sale_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price multi-dwelling sales by total floor area and compare them with single-dwelling sales."""
    return prices.block_sale_prices(inputs.lines(spark, data_dir))


LAND_PRICES_SQL = f"""
    WITH plots AS (
        SELECT DISTINCT first_line, departement, valeur, type_local, parcelle, nature_culture,
               {sql.parse_number_sql("replace(surface_terrain, ',', '.')")} AS area
        FROM {sql.SALE_LINES}),
    sales AS (
        SELECT departement, valeur, sum(area) AS area,
               first(nature_culture ORDER BY area DESC, nature_culture DESC) AS nature_culture
        FROM plots GROUP BY first_line, departement, valeur
        HAVING count(type_local) = 0 AND count(*) FILTER (plots.area > 0) = count(*))
    SELECT departement, nature_culture, count(*) AS nb_ventes, sum(area) AS total_area,
           median(valeur / area) AS prix_m2_median
    FROM sales GROUP BY ALL
"""


def land_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prices per department and land use for bare land sales, which cleaning drops."""
    return prices.land_prices(inputs.lines(spark, data_dir))


MARKET_VOLUME_BY_NATURE_SQL = f"""
    SELECT annee, departement, nature_mutation, count(*) AS n_lines,
           count(*) FILTER (line_no = 1) AS n_transactions,
           count(*) FILTER (line_no = 1 AND valeur > 0) AS n_priced,
           coalesce(sum(valeur) FILTER (line_no = 1 AND valeur > 0), 0) AS total_value
    FROM (SELECT *, row_number() OVER (PARTITION BY nature_mutation, {sql.SALE_KEY}) AS line_no
          FROM {sql.TYPED_LINES} WHERE departement IS NOT NULL)
    GROUP BY ALL
"""


def market_volume_by_nature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transaction counts and total value by year, department and transaction type."""
    return prices.market_volume_by_nature(inputs.lines(spark, data_dir))


LOCAL_PRICE_OUTLIERS_SQL = f"""
    SELECT src_order, {sql.MARKET}, prix_m2, q1 - 1.5 * (q3 - q1) AS low_fence,
           q3 + 1.5 * (q3 - q1) AS high_fence, if(prix_m2 < q1, 'low', 'high') AS side
    FROM (SELECT *, quantile_cont(prix_m2, 0.25) OVER market AS q1,
                 quantile_cont(prix_m2, 0.75) OVER market AS q3
          FROM {sql.CLEANED_SALES} WHERE code_commune IS NOT NULL
          WINDOW market AS (PARTITION BY {sql.MARKET}) QUALIFY count(*) OVER market >= 20)
    WHERE prix_m2 NOT BETWEEN low_fence AND high_fence
"""


def local_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean sales that are price outliers within their market under the 1.5 * IQR rule."""
    return outliers.local_price_outliers(
        get_clean_sales_with_commune(inputs.lines(spark, data_dir))
    )


ITERATIVE_OUTLIER_TRIM_SQL = f"""
    WITH RECURSIVE passes AS (
        SELECT {sql.MARKET}, count(*) AS n_start, 0 AS n_rounds, list(prix_m2) AS kept
        FROM {sql.PRICED_SALES} WHERE code_commune IS NOT NULL GROUP BY {sql.MARKET}
        UNION ALL
        SELECT {sql.MARKET}, n_start, n_rounds + 1, survivors
        FROM (SELECT *, [p FOR p IN kept IF abs(ln(p) - mean) <= 3 * deviation + 1e-9] AS survivors
              FROM (SELECT *, list_avg([ln(p) FOR p IN kept]) AS mean,
                           list_stddev_samp([ln(p) FOR p IN kept]) AS deviation
                    FROM passes WHERE len(kept) > 1))
        WHERE len(survivors) < len(kept))
    SELECT {sql.MARKET}, n_start, len(kept) AS n_kept, n_rounds, list_min(kept) AS prix_m2_min,
           list_median(kept) AS prix_m2_median, list_max(kept) AS prix_m2_max
    FROM passes QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY {sql.MARKET})
"""


def iterative_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each market's prices after trimming its outliers, without the national price band."""
    sales = get_clean_sales_with_commune(
        inputs.lines(spark, data_dir), DEFAULT_RULES.without_band()
    )
    return outliers.trim_outliers(sales)


MONTHLY_PRICE_TREND_SQL = f"""
    WITH sales AS (
        SELECT departement, type_local, date_trunc('month', sale_date)::date AS sold_in, prix_m2
        FROM {sql.CLEANED_SALES} WHERE sale_date IS NOT NULL)
    SELECT departement, type_local, month_start,
           count(*) FILTER (age = 0) AS nb_ventes,
           median(prix_m2) FILTER (age = 0) AS prix_m2_median,
           count(*) FILTER (age < 12) AS nb_ventes_12m,
           median(prix_m2) FILTER (age < 12) AS median_12m,
           prix_m2_median / median(prix_m2) FILTER (age = 12) AS year_ratio
    FROM (SELECT *, date_diff('month', sold_in, month_start) AS age
          FROM (SELECT DISTINCT departement, type_local, sold_in AS month_start FROM sales)
          JOIN sales USING (departement, type_local))
    WHERE age BETWEEN 0 AND 12 GROUP BY departement, type_local, month_start
"""


def monthly_price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly and trailing 12-month median prices per department and dwelling type."""
    return trends.monthly_price_trend(clean_sales(inputs.lines(spark, data_dir)))


REPEAT_SALE_PAIRS_SQL = f"""
    SELECT src_order, lag(src_order) OVER dwelling AS previous_src_order, code_commune, type_local,
           lag(sale_date) OVER dwelling AS previous_date, sale_date,
           (sale_date - lag(sale_date) OVER dwelling)::int AS days_held,
           valeur / lag(valeur) OVER dwelling AS value_ratio
    FROM {sql.CLEANED_SALES}
    WHERE code_commune IS NOT NULL AND sale_date IS NOT NULL AND parcelle IS NOT NULL
    WINDOW dwelling AS (PARTITION BY code_commune, parcelle, no_lot, type_local, surface
                        ORDER BY sale_date, src_order)
    QUALIFY previous_src_order IS NOT NULL
"""


def repeat_sale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair consecutive sales of the same dwelling, with the holding period and value ratio."""
    return resales.repeat_sale_pairs(inputs.lines(spark, data_dir))


COMPARABLE_SALES_ESTIMATE_SQL = f"""
    WITH sales AS {sql.CLEANED_SALES},
    comparables AS (
        SELECT sale.src_order, earlier.prix_m2 AS price
        FROM sales AS sale JOIN sales AS earlier USING (code_commune, voie, type_local)
        WHERE sale.sale_date - earlier.sale_date BETWEEN 1 AND 365
        QUALIFY row_number() OVER (
            PARTITION BY sale.src_order ORDER BY earlier.sale_date DESC, earlier.src_order DESC
        ) <= 5)
    SELECT src_order, code_commune, type_local, valeur_fonciere, count(price) AS n_comparables,
           median(price) AS comparable_prix_m2, median(price) * max(surface) AS estimated_value
    FROM sales LEFT JOIN comparables USING (src_order) GROUP BY ALL
"""


def comparable_sales_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sold dwelling's value from the five latest comparable sales on its street."""
    return resales.comparable_sales_estimate(inputs.lines(spark, data_dir))


PARCEL_LINKED_SALES_SQL = f"""
    WITH RECURSIVE touches AS (
        SELECT DISTINCT first_line, code_commune,
               CASE WHEN code_commune IS NOT NULL AND parcelle IS NOT NULL
                    THEN dense_rank() OVER (ORDER BY code_commune, parcelle) END AS parcel
        FROM {sql.SALE_LINES}),
    links AS (SELECT first_line AS a, min(first_line) OVER (PARTITION BY parcel) AS b
              FROM touches WHERE parcel IS NOT NULL),
    steps AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
    reached AS (
        SELECT first_line, first_line AS origin FROM touches
        WHERE first_line NOT IN (SELECT a FROM links WHERE b < a)
        UNION
        SELECT b, origin FROM reached JOIN steps ON a = first_line WHERE origin < b)
    SELECT DISTINCT first_line, code_commune, site_id,
           count(DISTINCT first_line) OVER (PARTITION BY site_id) AS n_sales,
           count(DISTINCT parcel) OVER (PARTITION BY site_id) AS n_parcels
    FROM touches
    JOIN (SELECT first_line, min(origin) AS site_id FROM reached GROUP BY ALL) USING (first_line)
"""


def parcel_linked_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each sale to a site: a connected component of sales linked by shared land parcels."""
    return resales.parcel_linked_sales(inputs.lines(spark, data_dir))

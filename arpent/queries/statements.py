"""SQL builders for the core business rules, used to compose each query's equivalent SQL.

Relation builders take table names or parenthesised subqueries and return a parenthesised subquery.
"""

from __future__ import annotations

from collections.abc import Mapping

from arpent.schemas import INDICATOR_HEADERS, TRANSACTION_HEADERS
from arpent.sources.delimited import NULL_VALUES

SALE_KEY = "annee, date_mutation, no_disposition, valeur, departement, code_commune_dvf"
MARKET = "departement, code_commune, type_local"
IS_DWELLING = "type_local IN ('Appartement', 'Maison')"
DELAY_DAYS = "make_timestamp(epoch_us(published_at))::date - sale_date"


def parse_number_sql(expr: str) -> str:
    """Parse decimal or scientific notation as a double, or null if invalid or not finite."""
    pattern = r"[ \t-\r]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t-\r]*"
    value = f"try_cast({expr} AS double)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


def strip_sql(expr: str) -> str:
    """Strip leading and trailing Unicode whitespace."""
    whitespace = r"[\pZ\t-\r\x{85}]+"
    return f"regexp_replace({expr}, '^{whitespace}|{whitespace}$', '', 'g')"


def zero_pad_sql(expr: str, width: int) -> str:
    """Left-pad a string with zeros to ``width``."""
    return f"(repeat('0', {width} - length({expr})) || {expr})"


def parent_commune_sql(code: str) -> str:
    """Map a district code to its parent city code, leaving other codes unchanged."""
    return f"""CASE WHEN {code} LIKE '751%' THEN '75056' WHEN {code} LIKE '6938%' THEN '69123'
                    WHEN {code} LIKE '132%' THEN '13055' ELSE {code} END"""


def null_safe_equal_sql(left: str, right: str, columns: str) -> str:
    """Build a null-safe equality condition on the comma-separated ``columns``."""
    return " AND ".join(
        f"{left}.{c} IS NOT DISTINCT FROM {right}.{c}" for c in columns.split(", ")
    )


def typed_lines_sql(lines: str) -> str:
    """Add parsed values and normalised codes to the raw lines."""
    commune_number = f"regexp_replace({strip_sql('code_commune_dvf')}, '(?s)[.].*', '')"
    return f"""(
        SELECT *, {parent_commune_sql("code_commune")} AS parent_code
        FROM (
            SELECT *, if(length(departement) = 3, departement[:2], {zero_pad_sql("departement", 2)})
                      || {zero_pad_sql(commune_number, 3)} AS code_commune
            FROM (
                SELECT *,
                    {parse_number_sql("replace(valeur_fonciere, ',', '.')")} AS valeur,
                    {parse_number_sql("replace(surface_reelle_bati, ',', '.')")} AS surface,
                    nullif({strip_sql("code_departement")}, '') AS departement,
                    CASE WHEN regexp_full_match(date_mutation, '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
                          AND date_mutation[7:] >= '1900'
                         THEN try_strptime(date_mutation, '%d/%m/%Y')::date END AS sale_date,
                    CASE WHEN regexp_full_match(nombre_pieces_principales, '[0-9]{{1,3}}')
                         THEN try_cast(nombre_pieces_principales AS int) END AS rooms
                FROM {lines})))"""


def sale_lines_sql(lines: str) -> str:
    """Select the sale lines and add ``first_line`` as the sale identifier."""
    return f"""(
        SELECT *, min(src_order) OVER (PARTITION BY {SALE_KEY}) AS first_line
        FROM {typed_lines_sql(lines)}
        WHERE departement IS NOT NULL AND nature_mutation = 'Vente' AND valeur > 0)"""


def premises_sql(lines: str) -> str:
    """Deduplicate premises within each sale, keeping the first line."""
    return f"""(
        SELECT * FROM {sale_lines_sql(lines)} WHERE type_local IS NOT NULL
        QUALIFY src_order = min(src_order) OVER (
            PARTITION BY first_line, type_local, surface, nombre_pieces_principales, no_voie, voie
        ))"""


def single_dwellings_sql(lines: str) -> str:
    """Select the dwelling from sales of exactly one dwelling plus optional outbuildings."""
    return f"""(
        SELECT * FROM {premises_sql(lines)} WHERE type_local <> 'Dépendance'
        QUALIFY count(*) OVER (PARTITION BY first_line) = 1 AND {IS_DWELLING})"""


def priced_sales_sql(lines: str) -> str:
    """Compute the price per m2 of single-dwelling sales with a positive surface area."""
    return f"""(
        SELECT * REPLACE (valeur AS valeur_fonciere, surface AS surface_reelle_bati),
               valeur / surface AS prix_m2
        FROM {single_dwellings_sql(lines)} WHERE surface > 0)"""


def clean_sales_sql(lines: str) -> str:
    """Filter priced sales to those within the price band."""
    return (
        f"(SELECT * FROM {priced_sales_sql(lines)} WHERE prix_m2 BETWEEN 500 AND 15000)"
    )


def prices(sales: str, extra_keys: str = "") -> str:
    """Aggregate commune prices. ``extra_keys`` is empty, or grouping columns ending in a comma."""
    return f"""(
        SELECT {extra_keys} {MARKET},
               first(commune ORDER BY src_order) FILTER (commune IS NOT NULL) AS commune,
               count(*) AS nb_ventes, avg(prix_m2) AS prix_m2_moyen,
               (list_sort(list(prix_m2))[(count(*) + 1) // 2]
                + list_sort(list(prix_m2))[count(*) // 2 + 1]) / 2 AS prix_m2_median
        FROM {sales} WHERE code_commune IS NOT NULL GROUP BY {extra_keys} {MARKET})"""


def incomes_sql(indicators: str) -> str:
    """Select commune incomes, keeping the first row for each zero-padded id."""
    return f"""(
        SELECT {zero_pad_sql("id", 5)} AS code_commune_insee, nom AS nom_commune_insee,
               CASE WHEN isfinite(revenu) THEN revenu END AS revenu_median
        FROM {indicators} WHERE niveau = 'Commune'
        QUALIFY row_number() OVER (PARTITION BY {zero_pad_sql("id", 5)} ORDER BY src_order) = 1)"""


def purchasing_power_sql(
    price_rows: str, income_rows: str, extra_keys: str = ""
) -> str:
    """Join prices to incomes and compute the affordable surface area."""
    return f"""(
        SELECT {extra_keys} departement, code_commune, commune, type_local, code_commune_insee,
               nom_commune_insee, nb_ventes, prix_m2_moyen, prix_m2_median, revenu_median,
               revenu_median / prix_m2_median AS surface_achetable_m2
        FROM (
            SELECT prices.*,
                   coalesce(own.code_commune_insee, {parent_commune_sql("code_commune")}) AS code_commune_insee
            FROM {price_rows} AS prices
            LEFT JOIN {income_rows} AS own ON own.code_commune_insee = code_commune)
        LEFT JOIN {income_rows} USING (code_commune_insee))"""


def mart(purchasing_power_rows: str, extra_keys: str = "") -> str:
    """Rank eligible markets by affordable surface area."""
    return f"""(
        SELECT * EXCLUDE (code_commune_insee, nom_commune_insee),
               rank() OVER (PARTITION BY {extra_keys} type_local ORDER BY surface_achetable_m2 DESC)
                   AS rang_surface_achetable_idf,
               rank() OVER (PARTITION BY {extra_keys} departement, type_local
                            ORDER BY surface_achetable_m2 DESC)
                   AS rang_surface_achetable_departement
        FROM {purchasing_power_rows} WHERE revenu_median IS NOT NULL AND nb_ventes >= 20)"""


def split(archive: str, separator: str) -> str:
    """Split archived text lines into ``fields`` and attach each file's ``header``."""
    field_pattern = f'("(?:[^"]|"")*"|[^{separator}]*)[{separator}]'
    line_without_bom = (
        "if(is_header AND unicode(raw_line) = 65279, raw_line[2:], raw_line)"
    )
    return f"""(
        SELECT *, first_value(fields) OVER (PARTITION BY file_name ORDER BY line_no) AS header
        FROM (
            SELECT *, NOT is_header AND NOT regexp_full_match(raw_line, '[ \\t]*') AS is_data,
                   [if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f)
                    FOR f IN regexp_extract_all({line_without_bom} || '{separator}', '{field_pattern}', 1)] AS fields
            FROM (SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header
                  FROM {archive})))"""


def string_list_sql(values) -> str:
    """Build a list literal of strings. Values must not contain single quotes."""
    return "[" + ", ".join(f"'{value}'" for value in values) + "]"


def scan_files_sql(split_lines: str, headers: Mapping[str, str]) -> str:
    """Project data lines into named columns, skipping files missing any of ``headers``."""
    null_values = string_list_sql(["", *NULL_VALUES])
    field_exprs = {
        name: f"fields[list_position(header, '{header}')]"
        for header, name in headers.items()
    }
    columns = ", ".join(
        f"if({expr} IN {null_values}, NULL, {expr}) AS {name}"
        for name, expr in field_exprs.items()
    )
    return f"""(
        SELECT row_number() OVER (ORDER BY file_name, line_no) AS src_order, file_name,
               try_cast(regexp_extract(file_name, '[0-9]{{4}}') AS int) AS annee, {columns}
        FROM {split_lines} WHERE is_data AND list_has_all(header, {string_list_sql(headers)}))"""


TYPED_LINES = typed_lines_sql("mutation_lines")
SALE_LINES = sale_lines_sql("mutation_lines")
PREMISES = premises_sql("mutation_lines")
PRICED_SALES = priced_sales_sql("mutation_lines")
CLEANED_SALES = clean_sales_sql("mutation_lines")
PRICES = prices(CLEANED_SALES)
INCOMES = incomes_sql("territory_indicators")
PURCHASING_POWER_ROWS = purchasing_power_sql(PRICES, INCOMES)
MART = mart(PURCHASING_POWER_ROWS)
YEARLY_MART = mart(
    purchasing_power_sql(prices(CLEANED_SALES, "annee,"), INCOMES, "annee,"), "annee,"
)

PURCHASING_POWER_AFTER_RELEASE = f"""(
    SELECT * FROM {PURCHASING_POWER_ROWS} ANTI JOIN {typed_lines_sql("reissued_lines")} USING (departement)
    UNION ALL SELECT * FROM {purchasing_power_sql(prices(clean_sales_sql("reissued_lines")), INCOMES)})"""

# One row per sale, regardless of the number or type of premises.
SALES = f"""(
    SELECT * FROM (
        SELECT first_line, {SALE_KEY}, code_commune, count(*) AS n_lines
        FROM {SALE_LINES} GROUP BY ALL)
    JOIN (
        SELECT first_line, count(*) FILTER ({IS_DWELLING}) AS n_dwellings,
               count(*) FILTER (type_local = 'Dépendance') AS n_outbuildings,
               count(*) FILTER (NOT {IS_DWELLING} AND type_local <> 'Dépendance') AS n_other,
               count(*) FILTER ({IS_DWELLING} AND surface > 0) AS n_measured,
               sum(surface) FILTER ({IS_DWELLING}) AS total_surface
        FROM (SELECT DISTINCT first_line FROM {SALE_LINES}) LEFT JOIN {PREMISES} USING (first_line)
        GROUP BY first_line) USING (first_line))"""

TRANSACTION_FIELDS = split("mutation_file_lines", "|")
INDICATOR_FIELDS = split("(SELECT *, '' AS file_name FROM indicator_file_lines)", ";")
DELIVERED_LINES = scan_files_sql(TRANSACTION_FIELDS, TRANSACTION_HEADERS)
REVISED_INDICATORS = f"""(
    SELECT src_order, id, nom, niveau, {parse_number_sql("revenu")} AS revenu
    FROM {scan_files_sql(INDICATOR_FIELDS, INDICATOR_HEADERS)})"""

# Yearly lines followed by feed lines, renumbered; ``own_order`` is the original ``src_order``.
LINES_WITH_FEED = """(
    SELECT * REPLACE (row_number() OVER (ORDER BY origin, src_order) AS src_order),
           src_order AS own_order
    FROM (SELECT 0 AS origin, * FROM mutation_lines
          UNION ALL BY NAME
          SELECT DISTINCT 1 AS origin, * EXCLUDE (published_at) FROM mutation_feed))"""

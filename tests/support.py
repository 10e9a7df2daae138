"""Shared test data factories and assertion helpers. All names and figures are synthetic."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa

from arpent import schemas
from arpent.sources.tables import TABLE_SCHEMAS, create_small_table

# Default record: a 50 square metre flat sold at 4,000 per square metre in commune 91042.
FLAT = {
    "annee": 2025,
    "date_mutation": "12/06/2025",
    "no_disposition": "000001",
    "nature_mutation": "Vente",
    "valeur_fonciere": "200000,00",
    "no_voie": "8",
    "voie": "RUE DES TILLEULS",
    "commune": "BOISCLAIR",
    "code_departement": "91",
    "code_commune_dvf": "42",
    "type_local": "Appartement",
    "surface_reelle_bati": "50",
    "nombre_pieces_principales": "2",
}

CELLAR = {"type_local": "Dépendance", "surface_reelle_bati": None}
SHOP = {"type_local": "Local industriel. commercial ou assimilé"}
LAND = {"type_local": None, "surface_reelle_bati": None}
SECOND_FLAT = {"surface_reelle_bati": "35"}


def priced(price_m2, **changes):
    """Return ``FLAT`` overrides for a sale at the given price per square metre."""
    return {"valeur_fonciere": str(price_m2 * 50), **changes}


def make_df(spark, records, schema):
    """Build a DataFrame from dicts, filling missing columns with null."""
    column_names = schemas.parse_schema(schema)
    return create_small_table(
        spark, [tuple(map(record.get, column_names)) for record in records], schema
    )


def make_lines(spark, *changes, schema=schemas.LINES):
    """Build a DataFrame with one transaction line per dict of ``FLAT`` overrides, in file order."""
    records = [
        {**FLAT, "src_order": n, **overrides} for n, overrides in enumerate(changes, 1)
    ]
    return make_df(spark, records, schema)


def make_indicators(spark, *incomes):
    """Build a DataFrame with one commune row per ``(id, income)`` pair, in file order."""
    records = [
        {
            "src_order": n,
            "id": code,
            "nom": f"Name {n}",
            "niveau": "Commune",
            "revenu": income,
        }
        for n, (code, income) in enumerate(incomes, 1)
    ]
    return make_df(spark, records, schemas.INDICATORS)


def transaction_text(*changes, headers=tuple(schemas.TRANSACTION_HEADERS)):
    """Return transaction file contents with one line per dict of ``FLAT`` overrides."""
    columns = [schemas.TRANSACTION_HEADERS.get(header) for header in headers]
    rows = [
        [{**FLAT, **overrides}.get(column) or "" for column in columns]
        for overrides in changes
    ]
    return "".join("|".join(fields) + "\n" for fields in [headers, *rows])


def indicator_text(*incomes):
    """Return indicator file contents with one commune per ``(id, income)`` pair."""
    rows = [f"{code};Name;Commune;{income}\n" for code, income in incomes]
    return ";".join(schemas.INDICATOR_HEADERS) + "\n" + "".join(rows)


def values(df, *columns):
    """Collect one column as scalars or several as tuples, sorted with nulls last."""
    rows = sorted(
        map(tuple, df.selectExpr(*columns).collect()),
        key=lambda row: [(value is None, value) for value in row],
    )
    return [row[0] if len(row) == 1 else row for row in rows]


def list_parquet_files(directory):
    """List Parquet files recursively. Spark never reuses file names, so rewrites are detectable."""
    return sorted(Path(directory).rglob("*.parquet"))


def run_sql(data_dir, query):
    """Run a DuckDB query over the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(query).to_arrow_table()


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def executed_plan(df):
    """Execute a DataFrame and return its final physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df):
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(n)) for n in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


@contextmanager
def session_settings(spark, settings):
    """Temporarily override Spark SQL settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def _sorted_rows(table):
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]

    def sort_key(row):
        floats = [v for v in row if isinstance(v, float) and not math.isnan(v)]
        return [repr(v) for v in row if not isinstance(v, float)], floats

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _same_value(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b

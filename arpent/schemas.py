"""Schemas of the input tables and stored datasets."""

import re

# The twelve columns required for cleaning: transaction file header -> column name.
TRANSACTION_HEADERS = {
    "Date mutation": "date_mutation",
    "No disposition": "no_disposition",
    "Nature mutation": "nature_mutation",
    "Valeur fonciere": "valeur_fonciere",
    "No voie": "no_voie",
    "Voie": "voie",
    "Commune": "commune",
    "Code departement": "code_departement",
    "Code commune": "code_commune_dvf",
    "Type local": "type_local",
    "Surface reelle bati": "surface_reelle_bati",
    "Nombre pieces principales": "nombre_pieces_principales",
}

# Header of the median income column, which includes the edition of the source data.
INCOME_HEADER = "Revenu médian (Insee FiLoSoFi 2021)"

# The four columns required from the indicator file: header -> column name.
INDICATOR_HEADERS = {
    "ID": "id",
    "NOM": "nom",
    "Niveau géographique": "niveau",
    INCOME_HEADER: "revenu",
}

LINES = """
    src_order bigint, annee int, date_mutation string, no_disposition string,
    nature_mutation string, valeur_fonciere string, no_voie string, voie string, commune string,
    code_departement string, code_commune_dvf string, type_local string,
    surface_reelle_bati string, nombre_pieces_principales string, code_postal string,
    parcelle string, no_lot string, nature_culture string, surface_terrain string
"""

FEED = f"{LINES}, published_at timestamp"

INDICATORS = """
    src_order bigint, id string, nom string, niveau string, revenu double, population bigint,
    taux_pauvrete double, taux_chomage double, taux_locataires double
"""

CLEAN_SALES = """
    src_order bigint, annee int, date_mutation string, no_disposition string,
    nature_mutation string, valeur_fonciere double, no_voie string, voie string, commune string,
    code_commune_dvf string, type_local string, surface_reelle_bati double,
    nombre_pieces_principales string, prix_m2 double, departement string, code_commune string
"""

PRICES = """
    departement string, code_commune string, type_local string, commune string,
    nb_ventes bigint, prix_m2_moyen double, prix_m2_median double
"""

INCOMES = "code_commune_insee string, nom_commune_insee string, revenu_median double"

PURCHASING_POWER = """
    departement string, code_commune string, commune string, type_local string,
    code_commune_insee string, nom_commune_insee string, nb_ventes bigint, prix_m2_moyen double,
    prix_m2_median double, revenu_median double, surface_achetable_m2 double
"""

MART = """
    departement string, code_commune string, commune string, type_local string,
    nb_ventes bigint, prix_m2_moyen double, prix_m2_median double, revenu_median double,
    surface_achetable_m2 double, rang_surface_achetable_idf bigint,
    rang_surface_achetable_departement bigint
"""


def parse_schema(schema: str) -> dict[str, str]:
    """Parse a DDL string into an ordered name-to-type dict. Nested types must have no spaces."""
    return dict(field.split() for field in re.split(r",\s", schema))

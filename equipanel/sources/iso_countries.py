"""Default country and alias lookup tables, for runs that do not supply their own.

Codes and English names come from the ISO 3166 list of the Java runtime that Spark runs on.
"""

from pyspark.sql import DataFrame, SparkSession

from equipanel.functions.literals import create_literal_df
from equipanel.schema import ALIASES_SCHEMA, COUNTRIES_SCHEMA

# A code that publishers use although ISO 3166 does not assign it.
_USER_ASSIGNED_CODES = {"XKX": "Kosovo"}

# Spellings used by the United Nations and the World Bank that differ from the runtime's names.
_PUBLISHED_NAMES = {
    "BES": ["Bonaire, Sint Eustatius and Saba"],
    "BHS": ["Bahamas, The"],
    "BOL": ["Bolivia (Plurinational State of)"],
    "BRN": ["Brunei Darussalam"],
    "CIV": ["Ivory Coast"],
    "COD": ["Democratic Republic of the Congo", "Congo, Dem. Rep.", "DR Congo"],
    "COG": ["Congo", "Congo, Rep.", "Republic of the Congo"],
    "CPV": ["Cabo Verde"],
    "CZE": ["Czech Republic"],
    "EGY": ["Egypt, Arab Rep."],
    "FLK": ["Falkland Islands (Malvinas)"],
    "FSM": ["Micronesia (Federated States of)", "Micronesia, Fed. Sts."],
    "GBR": ["United Kingdom of Great Britain and Northern Ireland"],
    "GMB": ["Gambia, The"],
    "HKG": ["China, Hong Kong Special Administrative Region", "Hong Kong"],
    "IRN": ["Iran (Islamic Republic of)", "Iran, Islamic Rep."],
    "KGZ": ["Kyrgyz Republic"],
    "KOR": ["Republic of Korea", "Korea, Rep."],
    "LAO": ["Lao People's Democratic Republic", "Lao PDR"],
    "MAC": ["China, Macao Special Administrative Region", "Macao"],
    "MAF": ["Saint Martin (French Part)", "St. Martin (French part)"],
    "MDA": ["Republic of Moldova"],
    "MMR": ["Myanmar"],
    "NLD": ["Netherlands (Kingdom of the)"],
    "PRK": ["Democratic People's Republic of Korea", "Korea, Dem. People's Rep."],
    "PSE": ["State of Palestine", "Palestine", "West Bank and Gaza"],
    "RUS": ["Russian Federation"],
    "SVK": ["Slovak Republic"],
    "SWZ": ["Swaziland"],
    "SXM": ["Sint Maarten (Dutch part)"],
    "SYR": ["Syrian Arab Republic"],
    "TUR": ["Türkiye", "Turkey"],
    "TZA": ["United Republic of Tanzania"],
    "USA": ["United States of America"],
    "VAT": ["Holy See"],
    "VCT": ["Saint Vincent and the Grenadines", "St. Vincent and the Grenadines"],
    "VEN": ["Venezuela (Bolivarian Republic of)", "Venezuela, RB"],
    "VIR": ["United States Virgin Islands", "Virgin Islands (U.S.)"],
    "YEM": ["Yemen, Rep."],
}


def build_iso_country_tables(spark: SparkSession) -> tuple[DataFrame, DataFrame]:
    """Build the countries table (without regions or pupil counts) and the aliases table."""
    locale_class = spark._jvm.java.util.Locale
    locales = [locale_class("", code) for code in locale_class.getISOCountries()]
    english = locale_class.ENGLISH
    names_by_code = {
        loc.getISO3Country(): loc.getDisplayCountry(english) for loc in locales
    }
    names_by_code |= _USER_ASSIGNED_CODES

    aliases = {
        (alias, code)
        for code, name in names_by_code.items()
        for alias in (code, *_get_name_variants(name), *_PUBLISHED_NAMES.get(code, ()))
    }
    aliases |= {(loc.getCountry(), loc.getISO3Country()) for loc in locales}
    countries = create_literal_df(spark, names_by_code.items(), COUNTRIES_SCHEMA)
    return countries, create_literal_df(spark, sorted(aliases), ALIASES_SCHEMA)


def _get_name_variants(name: str) -> tuple[str, str, str]:
    with_and = name.replace("&", "and")
    return name, with_and, with_and.replace("St. ", "Saint ")

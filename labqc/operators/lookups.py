"""Enrich feed rows with instrument, site, assay and error code details.

Lookup keys are not unique, and duplicates are handled in two ways. The published reports join
every match, so a duplicate key fans out its rows (:func:`join_all_matches`). The analyses join
only the first match, so that each test is counted once (:func:`join_first_match`).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trim, upper

from labqc.functions.cells import parse_number
from labqc.functions.text import model_name
from labqc.operators.joins import join_stored
from labqc.operators.ordering import first_per_key
from labqc.schemas import ROW_ORDER

# The assay classes that the details report covers.
REPORTED_ASSAYS = ("EID", "EID/VL", "VL")
# The analysers that the sample report covers have this pattern in their model name.
MODEL_FAMILY_PATTERN = "00"
# The supplier ids of the two feeds in the error code catalogue.
SAMPLE_SUPPLIER_ID = 1000
PLATE_SUPPLIER_ID = 2000


def join_all_matches(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    columns: Sequence[str],
    how: str = "left",
    match_nulls: bool = True,
) -> DataFrame:
    """Add ``columns`` from every lookup row matching ``key``. The join is null-safe by default."""
    lookup_rows = lookup if match_nulls else lookup.filter(col(key).isNotNull())
    return join_stored(df, lookup_rows.select(key, *columns), [key], how)


def join_first_match(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    columns: Sequence[str],
    match_nulls: bool = False,
) -> DataFrame:
    """Add ``columns`` from the first lookup row matching ``key``, preserving the row count."""
    deduplicated = first_per_key(lookup.select(ROW_ORDER, key, *columns), [key])
    return join_all_matches(df, deduplicated, key, columns, match_nulls=match_nulls)


def with_model_and_site(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Add the model and site from the first matching row of ``instruments``.

    Supports both feeds: numeric instrument ids are matched as numbers.
    """
    if dict(df.dtypes)["instrument_id"] != "string":
        instruments = with_numeric_ids(instruments)
    columns = ["instrument_model", "supplier_site_id"]
    return join_first_match(df, with_model_names(instruments), "instrument_id", columns)


def with_model_names(instruments: DataFrame) -> DataFrame:
    """Normalise ``instrument_model`` to the name shown in the reports."""
    return instruments.withColumn("instrument_model", model_name())


def with_numeric_ids(
    instruments: DataFrame, output_col: str = "instrument_id"
) -> DataFrame:
    """Parse instrument ids into the sample feed's numeric join key. Non-numeric ids become null."""
    return instruments.withColumn(output_col, parse_number(trim("instrument_id")))


def filter_model_family(
    instruments: DataFrame, pattern: str = MODEL_FAMILY_PATTERN
) -> DataFrame:
    """Return the instruments whose upper-cased model matches ``pattern``, with numeric ids.

    The filter runs before ``®`` is removed, so ``410®0`` does not match ``00``.
    """
    matched = instruments.filter(upper("instrument_model").rlike(pattern))
    return with_model_names(with_numeric_ids(matched))


def filter_assays_by_class(
    assays: DataFrame, classes: Sequence[str] = REPORTED_ASSAYS
) -> DataFrame:
    """Return the assays whose class exactly matches one of ``classes``."""
    return assays.filter(col("test_type_psm").isin(*classes))


def filter_supplier_codes(
    error_types: DataFrame, supplier_id: int = SAMPLE_SUPPLIER_ID
) -> DataFrame:
    """Return the error code catalogue entries for one supplier."""
    return error_types.filter(col("supplier_id") == supplier_id)

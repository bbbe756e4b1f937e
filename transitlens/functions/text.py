"""String cleaning and identifier normalisation as Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A byte-order mark, either as the character or as its escaped text form.
_LEADING_BOM = r"^(\x{FEFF}|<U\+FEFF>)+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_bom(c: Column | str) -> Column:
    """Trim blanks, drop a leading byte-order mark (character or ``<U+FEFF>`` text), trim again."""
    return F.trim(F.regexp_replace(F.trim(col_of(c)), _LEADING_BOM, ""))


def normalize_route_id(c: Column | str) -> Column:
    """Trimmed route id; all-digit ids lose leading zeros (all zeros gives ``0``)."""
    s = F.trim(col_of(c))
    return F.when(s.rlike(r"^[0-9]+$"), F.regexp_replace(s, r"^0+(?=[0-9])", "")).otherwise(s)


def normalize_stop_id(c: Column | str) -> Column:
    """Trimmed stop id with a trailing ``.0`` (a float export artefact) removed."""
    return F.regexp_replace(F.trim(col_of(c)), r"\.0$", "")


def lenient_number(c: Column | str) -> Column:
    """Numeric text as a double: commas, ``$`` and ``%`` removed; ``-``, ``N/A`` and junk become null."""
    s = F.trim(F.regexp_replace(F.trim(col_of(c)), r"[,$%]", ""))
    return F.when(s.isin("-", "N/A", ""), F.lit(None).cast("double")).otherwise(s.try_cast("double"))


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so that it neither counts nor compares."""
    x = col_of(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def trim_strings(df, exclude: tuple[str, ...] = ()):
    """Trim every string column of a DataFrame except those listed."""
    cols = []
    for field in df.schema.fields:
        if field.dataType.typeName() == "string" and field.name not in exclude:
            cols.append(F.trim(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols)

"""String expressions for CSV parsing, JSON serialization and ID normalization."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches one field and its trailing comma. Possessive quantifiers avoid backtracking and recursion on long fields.
_CSV_FIELD_PATTERN = r'\G("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into an array of untrimmed string fields.

    Fields may be double-quoted, with inner quotes escaped by doubling; backslash is not an escape character.
    ``from_csv`` is unsuitable here because it requires the same schema for all rows.
    """
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_FIELD_PATTERN), 1
    )
    return F.when(line.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(line, ",")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def to_json_record(*columns: Column | str) -> Column:
    """Serialize the columns as a compact JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def normalize_id(column: Column | str) -> Column:
    """Trim surrounding spaces and uppercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(column), string.ascii_lowercase, string.ascii_uppercase)

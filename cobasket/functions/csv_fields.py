"""Strict parsing of the fields in a CSV line.

Spark's CSV reader silently repairs malformed quoting and treats empty and missing fields alike, so
it can neither quarantine malformed lines nor preserve empty strings. Lines without quotes, by far
the most common case, skip regex matching entirely.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is either quoted, with inner quotes escaped as "", or does not start with a quote.
# Possessive quantifiers keep matching linear in time and avoid stack growth on long fields.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^,]*+)'


def has_valid_quoting(line: Column) -> Column:
    """Check that every quoted field is closed right before a comma or the end of the line."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def has_min_fields(line: Column, n: int) -> Column:
    """Check that a validly quoted line has at least ``n`` fields. Requires ``n >= 2``."""
    fast_path = F.octet_length(F.substring_index(line, ",", n - 1)) < F.octet_length(
        line
    )
    return F.when(
        line.contains('"'), line.rlike(rf"\A(?:{_FIELD_PATTERN},){{{n - 1}}}")
    ).otherwise(fast_path)


def field(line: Column, index: int) -> Column:
    """Extract the field at 0-based ``index`` from a validly quoted line. The field must exist."""
    fast_path = F.substring_index(F.substring_index(line, ",", index + 1), ",", -1)
    raw_field = F.regexp_extract(
        line, rf"\A(?:{_FIELD_PATTERN},){{{index}}}({_FIELD_PATTERN})", 1
    )
    unquoted = F.regexp_replace(raw_field, r'\A"|"("|\z)', "$1")
    value = F.when(raw_field.startswith('"'), unquoted).otherwise(raw_field)
    return F.when(line.contains('"'), value).otherwise(fast_path)


def has_values(line: Column, values: Sequence[str]) -> Column:
    """Check that the line's fields equal ``values``, with or without quoting."""
    field_variants = [_csv_representations(value) for value in values]
    pattern = ",".join(
        f"(?:{'|'.join(map(re.escape, variants))})" for variants in field_variants
    )
    plain_line = ",".join(variants[-1] for variants in field_variants)
    return F.when(line.contains('"'), line.rlike(rf"\A{pattern}\z")).otherwise(
        line == plain_line
    )


def parse_fields(line: str) -> list[str]:
    """Parse a validly quoted line, such as a header, into its field values."""
    raw_fields = re.findall(f"({_FIELD_PATTERN}),", f"{line},")
    return [
        text[1:-1].replace('""', '"') if text.startswith('"') else text
        for text in raw_fields
    ]


def _csv_representations(value: str) -> list[str]:
    """Return the value's quoted form, followed by its unquoted form if quoting is optional."""
    quoted = '"' + value.replace('"', '""') + '"'
    return [quoted] if "," in value or value.startswith('"') else [quoted, value]

"""Parse CSV text in a string column into records and fields.

All regex quantifiers are possessive, so matching runs in linear time and cannot overflow the stack on long input.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stintwise.functions.common import ColumnOrName, as_column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Strings that represent a missing value in exchanged CSV files.
NULL_MARKERS = ("", "NA", "N/A", "NaN", "null")
# An additional null marker, used when it is unknown whether a column is numeric.
NOT_A_NUMBER = "nan"

# A quote starts a quoted field only as its first character; an escaped (doubled) quote closes and reopens it.
_QUOTED_PATTERN = r'(?:"[^"]*+")++'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_PATTERN}|"|\r(?!\n))++'
_FIELD_AND_COMMA_PATTERN = rf"((?:{_QUOTED_PATTERN})?+[^,]*+),"
_CLOSED_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN})?+(?!")[^,]*+'
_CLOSED_LINE_PATTERN = rf"^{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"


def split_records(text: ColumnOrName) -> Column:
    """Split a file's contents into non-empty records. Line breaks inside quotes do not end a record."""
    return F.regexp_extract_all(
        F.ltrim(text, F.lit(BYTE_ORDER_MARK)), F.lit(_RECORD_PATTERN), 0
    )


def first_record(text: ColumnOrName) -> Column:
    """Return the first non-empty record of a file (its header), or null if there is none."""
    return F.regexp_substr(
        F.ltrim(text, F.lit(BYTE_ORDER_MARK)), F.lit(_RECORD_PATTERN)
    )


def ends_inside_quotes(line: ColumnOrName, starts_in_quotes: bool) -> Column:
    """Check whether a line ends inside a quoted field, given whether it starts inside one."""
    line = as_column(line)
    normalized_line = F.concat(F.lit('"'), line) if starts_in_quotes else line
    return F.when(
        line.contains('"'), ~normalized_line.rlike(_CLOSED_LINE_PATTERN)
    ).otherwise(starts_in_quotes)


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(field, r'^"|"\z', "")
    return F.when(
        field.startswith('"'), F.replace(unquoted, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_fields(record: ColumnOrName) -> Column:
    """Split a record into fields, removing enclosing quotes and unescaping doubled quotes."""
    record = as_column(record)
    raw_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(raw_fields, _unquote)).otherwise(
        F.split(record, ",")
    )


def nullify_missing(text: ColumnOrName) -> Column:
    """Replace values that exactly match one of ``NULL_MARKERS`` with null."""
    text = as_column(text)
    return F.when(~text.isin(*NULL_MARKERS), text)

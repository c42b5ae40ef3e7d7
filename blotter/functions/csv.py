"""Column expressions for parsing the CSV dialect used by the exports.

Fields are comma-separated. A field that starts with a double quote extends to the closing quote and may
contain commas, line breaks and doubled quotes. All other quotes, and backslashes, are literal characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD_AND_COMMA = rf'\G("{_QUOTED_CONTENT}"[^,]*+|[^,]*+),'
_QUOTED_FIELD = rf'(?<![^,])"{_QUOTED_CONTENT}"'
_LITERAL_QUOTE = '(?<=[^,])"'
_FIELD_END = r",|\r?\z"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def _extract_raw_fields(record: Column) -> Column:
    return F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD_AND_COMMA))


def _unquote(field: Column) -> Column:
    quoted_pattern = rf'(?s)\A"({_QUOTED_CONTENT})"(.*)'
    unescaped = F.replace(
        F.regexp_extract(field, quoted_pattern, 1), F.lit('""'), F.lit('"')
    )
    return (
        F.when(field.isin("", '""'), F.lit(None))
        .when(
            field.rlike(quoted_pattern),
            F.concat(unescaped, F.regexp_extract(field, quoted_pattern, 2)),
        )
        .otherwise(field)
    )


def split_record(record: Column, names: Sequence[str]) -> Column:
    """Parse the leading fields of a record into a struct of strings. Empty and missing fields are null.

    The same parsing rules apply to records of any length. If the requested fields contain no quotes,
    splitting on commas gives the same result, so most records skip the regular expression.
    """
    prefix = F.substring_index(record, ",", len(names))
    regex_fields = F.transform(
        F.slice(_extract_raw_fields(record), 1, len(names)), _unquote
    )
    values = F.when(prefix.contains('"'), regex_fields).otherwise(F.split(prefix, ","))

    def to_struct(fields: Column) -> Column:
        return F.struct(
            *[
                F.when(F.get(fields, i) != "", F.get(fields, i)).alias(name)
                for i, name in enumerate(names)
            ]
        )

    # Passing the values through a lambda evaluates them once instead of once per field.
    return F.transform(F.array(values), to_struct)[0]


def count_fields(record: Column) -> Column:
    """Return the number of fields in a record."""
    return F.size(_extract_raw_fields(record))


def extract_first_field(record: Column) -> Column:
    """Extract the first field without parsing the rest. Only valid for values that cannot contain a comma."""
    return _unquote(F.substring_index(record, ",", 1))


def count_header_fields(header: Column) -> Column:
    """Return the number of fields in a header, or 0 if the header is null."""
    return F.when(header.isNull(), 0).otherwise(
        count_fields(F.regexp_replace(header, rf"\A{_BYTE_ORDER_MARK}", ""))
    )


def ends_in_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return line.rlike(rf'\A(?:[^"]++|{_QUOTED_FIELD}|{_LITERAL_QUOTE})*+"')


def ends_record(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field closes that field and completes the record."""
    return line.rlike(rf'\A{_QUOTED_CONTENT}"(?:{_FIELD_END})') & ~ends_in_quotes(
        F.concat(F.lit('"'), line)
    )


def is_single_record(text: Column) -> Column:
    """Check that all line breaks are inside quoted fields and that each quoted field ends at its closing quote."""
    return text.rlike(
        rf'\A(?:[^"\n]++|{_QUOTED_FIELD}(?={_FIELD_END})|{_LITERAL_QUOTE})*+\z'
    )

"""Column expressions for parsing and formatting CSV records."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    concat,
    expr,
    lit,
    regexp_extract,
    replace,
    transform,
    when,
)

# Lenient RFC 4180: a quote is special only at the start of a field, text after the closing quote is
# appended, and an unclosed quote runs to the end of the input. Possessive quantifiers keep matching linear.
_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"?)?+[^,\r\n]*+'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_QUOTED_FIELD = rf'(?s)^"({_QUOTED_TEXT})"?(.*)'


def csv_records(content: str) -> Column:
    """Split CSV text into records, dropping line terminators and empty lines."""
    return expr(rf"regexp_extract_all({content}, r'(?=[^\r\n]){_RECORD}', 0)")


def extract_csv_header(content: str) -> Column:
    """Extract the header record from the first line of CSV text."""
    return regexp_extract(content, f"^{_RECORD}", 0)


def parse_csv_fields(record: str) -> Column:
    """Parse a CSV record into an array of unquoted fields."""
    unquoted = f"""IF(startswith(field, '"'),
        replace(regexp_extract(field, r'{_QUOTED_FIELD}', 1), '""', '"')
            || regexp_extract(field, r'{_QUOTED_FIELD}', 2),
        field)"""
    return expr(f"""IF(contains({record}, '"'),
            transform(regexp_extract_all(',' || {record}, r',({_FIELD})', 1), field -> {unquoted}),
            split({record}, ','))""")


def format_csv_record(fields: str) -> Column:
    """Format a string array as a CSV record with minimal quoting. Nulls become empty fields."""

    def quote_if_needed(field: Column) -> Column:
        quote = lit('"')
        quoted = concat(quote, replace(field, quote, lit('""')), quote)
        return when(field.rlike(r'[,"\r\n]'), quoted).otherwise(field)

    return array_join(transform(fields, quote_if_needed), ",", "")


def has_unclosed_quote(content: str) -> Column:
    """Check whether CSV text ends inside a quoted value."""
    return expr(
        rf"""contains({content}, '"') AND {content} RLIKE r'^(?:{_FIELD}[,\r\n])*+"{_QUOTED_TEXT}\z'"""
    )

"""Strict parsing of CSV lines stored in a string column.

`from_csv` repairs unterminated quotes and pads short lines. A loader that quarantines malformed
lines needs to detect those errors, so lines are validated with regexes instead. Possessive
quantifiers keep matching linear for fields of any length.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from coachtally.errors import SettingsError

# Spreadsheet serial date: a five-digit count of days since 1899-12-30.
DAY_SERIAL = "serial"
SPREADSHEET_DATES = ("M/d/yyyy", "M/d/yyyy H:mm", DAY_SERIAL)

_LINE_END = r"\r?\n"
_BYTE_ORDER_MARK = r"\A\x{FEFF}"

_IDENTIFIER = r"\A[0-9]{1,18}\z"
_AMOUNT = r"\A-?[0-9]++(\.[0-9]++)?\z"
_TIMESTAMP = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def split_lines(text: Column) -> Column:
    """Split file contents into lines on LF or CRLF."""
    return F.split(text, _LINE_END)


def extract_header(text: Column) -> Column:
    """Return the first line of a file, stripping any byte-order mark."""
    return F.regexp_replace(F.split(text, _LINE_END, 2)[0], _BYTE_ORDER_MARK, "")


@dataclass(frozen=True)
class Dialect:
    """CSV dialect of the input files.

    Attributes:
        separator: Single-character field delimiter.
        date_formats: Spark date patterns, or `DAY_SERIAL`, accepted in addition to
            `yyyy-MM-dd HH:mm:ss`.
    """

    separator: str = ","
    date_formats: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if len(self.separator) != 1 or self.separator in '"\r\n':
            raise SettingsError(f"{self.separator!r} cannot separate fields")

    def quotes_closed(self, line: Column) -> Column:
        """Check whether every field that starts with a quote also ends with one."""
        field, separator = self._patterns()
        return line.rlike(rf"\A{field}(?:{separator}{field})*+\z")

    def fields_of(self, line: Column) -> Column:
        """Split a line into fields, stripping enclosing quotes and unescaping doubled quotes."""
        field, separator = self._patterns()
        terminated = F.concat(line, F.lit(self.separator))
        raw_fields = F.regexp_extract_all(
            terminated, F.lit(rf"\G({field}|[\s\S]+){separator}")
        )
        return F.transform(raw_fields, _unquote)

    def parse(self, field: Column, data_type: str) -> Column:
        """Parse a field as `data_type`, returning null if it is invalid."""
        if data_type == "timestamp_ntz":
            fallbacks = (_parse_date(field, pattern) for pattern in self.date_formats)
            return F.coalesce(parse_timestamp(field), *fallbacks)
        parsers = {"bigint": parse_identifier, "double": parse_amount}
        return parsers[data_type](field) if data_type in parsers else field

    def _patterns(self) -> tuple[str, str]:
        separator = re.escape(self.separator)
        return rf'(?:"[^"]*+(?:""[^"]*+)*+"|(?!")[^{separator}]*+)', separator


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def parse_identifier(field: Column) -> Column:
    """Parse 1 to 18 digits as a bigint, returning null for any other input."""
    return F.when(field.rlike(_IDENTIFIER), field.try_cast("bigint"))


def parse_amount(field: Column) -> Column:
    """Parse digits with an optional minus sign and decimal part as a double; null if invalid."""
    return F.when(field.rlike(_AMOUNT), field.try_cast("double"))


def parse_timestamp(field: Column) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a `timestamp_ntz`, returning null if it is invalid."""
    return F.when(field.rlike(_TIMESTAMP), field.try_cast("timestamp_ntz"))


def _parse_date(field: Column, pattern: str) -> Column:
    if pattern == DAY_SERIAL:
        days = F.when(field.rlike(r"\A[0-9]{5}\z"), field.try_cast("int"))
        return F.date_add(F.lit("1899-12-30").cast("date"), days).cast("timestamp_ntz")
    # Parse as UTC so the wall-clock time cannot fall into a DST gap in the session time zone.
    utc_ts = F.try_to_timestamp(F.concat(field, F.lit("|Z")), F.lit(f"{pattern}|X"))
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    naive_ts = F.timestamp_add("MICROSECOND", F.unix_micros(utc_ts), epoch)
    return F.when(F.year(naive_ts).between(1, 9999), naive_ts)

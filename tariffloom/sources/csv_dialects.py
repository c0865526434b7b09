"""CSV dialects: the delimiter and the date, number and null formats used by a source.

Dialects are configured explicitly and never inferred. A value like '03/04/2021' is ambiguous, so
tasks inspecting different splits of a file could infer different formats.
"""

import json
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    FractionalType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tariffloom.functions.text import parse_as, parse_wall_clock


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Defaults to comma delimiters, decimal points and ISO dates and times.

    ``date_formats`` and ``time_formats`` are Spark datetime patterns without a time zone, tried in
    order on non-ISO values. ``null_marks`` are strings read as null, except in string columns,
    where they are preserved. With ``decimal_comma``, numbers containing a point are unparseable,
    since '1.234' is ambiguous.
    """

    delimiter: str = ","
    date_formats: Sequence[str] = ()
    time_formats: Sequence[str] = ()
    null_marks: Sequence[str] = ()
    decimal_comma: bool = False

    def __post_init__(self) -> None:
        if len(self.delimiter) != 1 or self.delimiter in '"\r\n':
            raise ValueError(
                "A delimiter is one character, and neither a quote nor a line break."
            )
        if str in map(type, (self.date_formats, self.time_formats, self.null_marks)):
            raise ValueError("Formats and null marks are lists of texts.")

    @classmethod
    def from_json(cls, text: str | None) -> "Dialect":
        """Build a dialect from a JSON object of its fields. Empty input gives the default."""
        return cls(**json.loads(text or "{}"))

    def split(self, line: Column) -> Column:
        """Split a line into unquoted fields, stopping at an unclosed quote."""
        return F.transform(self.cut(line), unquoted)

    def cut(self, line: Column) -> Column:
        """Split a line into raw fields, preserving quotes and stopping at an unclosed one.

        Most lines have no quotes and only need a simple split on the delimiter.
        """
        regex_fields = F.regexp_extract_all(
            self._delimited(line), F.lit(rf"\G{self._field()}"), 1
        )
        return F.when(line.contains('"'), regex_fields).otherwise(
            self._at_delimiters(line)
        )

    def cut_into(self, line: Column, num_fields: int) -> Column:
        """Split like :meth:`cut`, given the field count. Only quoted delimiters are expensive."""
        is_simple = ~line.contains('"') | (self._delimiters(line) == num_fields - 1)
        return F.when(is_simple, self._at_delimiters(line)).otherwise(self.cut(line))

    def has_fields(self, line: Column, num_fields: int) -> Column:
        """Check whether a line has exactly ``num_fields`` complete fields, without splitting it."""
        matches = self._delimited(line).rlike(
            rf"\A(?>{self._field()}){{{num_fields}}}\z"
        )
        return F.when(line.contains('"'), matches).otherwise(
            self._delimiters(line) == num_fields - 1
        )

    def is_closed(self, line: Column) -> Column:
        """Check whether every quoted field is closed within the line."""
        return ~line.contains('"') | self._delimited(line).rlike(
            rf"\A(?:{self._field()})*+\z"
        )

    def stated(self, field: Column, data_type: DataType) -> Column:
        """Replace null markers with null, except in string columns."""
        if not self.null_marks or isinstance(data_type, StringType):
            return field
        return F.when(~field.isin(*self.null_marks), field)

    def parse(self, text: Column, data_type: DataType) -> Column:
        """Parse text as the given primitive type, returning null if parsing fails."""
        if self.decimal_comma and isinstance(data_type, FractionalType):
            text = F.when(~text.contains("."), F.replace(text, F.lit(","), F.lit(".")))
        formats = {
            DateType(): self.date_formats,
            TimestampNTZType(): self.time_formats,
            TimestampType(): self.time_formats,
        }.get(data_type, ())
        fallbacks = (
            parse_wall_clock(text, pattern).cast(data_type) for pattern in formats
        )
        return F.coalesce(parse_as(text, data_type), *fallbacks)

    def _field(self) -> str:
        """Return a regex for a field and its delimiter. Quoted fields escape quotes by doubling."""
        delimiter = re.escape(self.delimiter)
        return rf'("(?:[^"]++|"")*+"|(?!")[^{delimiter}\n]*+){delimiter}'

    def _at_delimiters(self, line: Column) -> Column:
        return F.split(_strip_carriage_return(line), re.escape(self.delimiter))

    def _delimiters(self, line: Column) -> Column:
        """Count the delimiters in a line, including those inside quotes."""
        stripped = F.replace(line, F.lit(self.delimiter))
        return (F.octet_length(line) - F.octet_length(stripped)) / len(
            self.delimiter.encode()
        )

    def _delimited(self, line: Column) -> Column:
        """A line with a delimiter after every field, and without its carriage return."""
        return F.concat(_strip_carriage_return(line), F.lit(self.delimiter))


DEFAULT_DIALECT = Dialect()


def unquoted(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape inner ones. An empty unquoted field is null."""
    unescaped = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unescaped).when(field != "", field)


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)

"""Column expressions for parsing raw feed text: JSONP, symbol codes and CSV lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

STOCK_CODE_WIDTH = 6
BYTE_ORDER_MARK = "\ufeff"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_CONTENT = r'[^"]*+(?:""[^"]*+)*+'
_QUOTED_FIELD = f'"{_QUOTED_CONTENT}"'
_WELL_FORMED_FIELD = f'(?:{_QUOTED_FIELD}|[^,"]*+)'


def parse_jsonp(body: Column, fields_ddl: str) -> Column:
    """Parse a response body from its first ``{`` to its last ``}``, stripping any JSONP callback.

    ``fields_ddl`` is the schema to read, such as ``"data STRUCT<code STRING>"``. Returns a struct of
    ``json``, in which missing and mistyped fields are null, and ``is_valid``, which is true for valid
    JSON and null otherwise.
    """
    json_text = F.regexp_extract(body, r"(?s)^[^{]*+(\{.*\})", 1)
    # The parser only reaches the trailing is_valid flag if everything before it is well-formed JSON.
    wrapped_json = F.concat(F.lit('{"json":'), json_text, F.lit(',"is_valid":true}'))
    # Members trailing the object would be parsed as wrapper fields, but are a syntax error inside an array.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), json_text, F.lit("]"))) == 1
    )
    validated_json = F.when(is_single_value, wrapped_json).otherwise("{}")
    return F.from_json(
        validated_json,
        f"json STRUCT<{fields_ddl}>, is_valid BOOLEAN",
        _STRICT_JSON_OPTIONS,
    )


def pad_code(code: Column) -> Column:
    """Left-pad a code with zeros to six characters. Longer codes are not truncated."""
    return F.lpad(code, F.greatest(F.length(code), F.lit(STOCK_CODE_WIDTH)), "0")


def empty_as_null(text: Column) -> Column:
    """Convert empty strings to null."""
    return F.when(text != "", text)


def strip_byte_order_mark(text: Column) -> Column:
    """The text without the byte-order mark that it may start with."""
    return F.when(text.startswith(BYTE_ORDER_MARK), F.substr(text, F.lit(2))).otherwise(
        text
    )


def text_lines(body: Column) -> Column:
    """Split a file's contents into non-empty lines, accepting LF or CRLF line endings."""
    return F.array_remove(F.split(strip_byte_order_mark(body), r"\r?\n|\r\z"), "")


def csv_fields(line: Column) -> Column:
    """Split a CSV line into a variable-length array of unquoted fields.

    A field with unbalanced quotes is read verbatim up to the next comma.
    """
    return F.when(
        line.contains('"'), F.transform(raw_csv_fields(line), unquoted)
    ).otherwise(F.split(line, ","))


def raw_csv_fields(line: Column) -> Column:
    """Split a CSV line like :func:`csv_fields`, but preserve the quotes."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_QUOTED_FIELD}|[^,]*),")
    )
    return F.when(line.contains('"'), fields).otherwise(F.split(line, ","))


def has_unbalanced_quotes(line: Column) -> Column:
    """Check whether a CSV line has an odd number of quotes."""
    return line.contains('"') & (F.regexp_count(line, F.lit('"')) % 2 == 1)


def starts_multiline_record(line: Column) -> Column:
    """Check whether a line is the well-formed start of a CSV record with a newline inside a quoted field."""
    return line.rlike(rf'^(?:{_WELL_FORMED_FIELD},)*+"{_QUOTED_CONTENT}\z')


def ends_multiline_record(line: Column) -> Column:
    """Check whether a line is the well-formed end of a multiline CSV record."""
    return line.rlike(rf'^{_QUOTED_CONTENT}"(?:,{_WELL_FORMED_FIELD})*+\r?\z')


def unquoted(field: Column) -> Column:
    """Strip a quoted CSV field's enclosing quotes and unescape its doubled quotes."""
    content = F.substr(field, F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"^{_QUOTED_FIELD}\z")
    return F.when(is_quoted, F.replace(content, F.lit('""'), F.lit('"'))).otherwise(
        field
    )

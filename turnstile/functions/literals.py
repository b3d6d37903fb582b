"""Reading Python-literal text cells (lists and dicts written with ``repr``).

The extracts store nested values as Python literals: single-quoted strings,
``None``/``True``/``False`` and ``\\xNN`` escapes. JSON readers accept single
quotes but not the rest, and a blind text replace would corrupt names that
contain those words. So quoted strings are copied unchanged, only bare words
outside them and escapes inside them are rewritten, and the result is read
with ``from_json``. Everything stays a JVM-side column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quoted Python string: single or double quotes, with backslash escapes.
_QUOTED = r"'(?:[^'\\]++|\\.)*+'" + "|" + r'"(?:[^"\\]++|\\.)*+"'
# One token: a quoted string, a bare word, a run of other characters, or a lone quote
# (an unterminated string), which is kept so the cell stays unreadable.
_TOKEN = rf"""(?s){_QUOTED}|\w+|[^"'\w]+|."""
# A quoted string (group 1) or a bare constant (group 2), JSON's own included.
_STRING_OR_CONSTANT = rf"(?s)({_QUOTED})|\b(None|True|False|null|true|false)\b"
# A \xNN escape preceded by an even number of backslashes.
_HEX_ESCAPE = r"(?<!\\)((?:\\\\)*)\\x([0-9a-fA-F]{2})"
# A trailing comma before a closing bracket, which Python allows.
_TRAILING_COMMA = r",(\s*[\]}])"
# Marks where a bare constant starts; a private-use character that repr never writes unescaped.
_MARK = "\ue000"
_CONSTANTS = {"None": "null", "True": "true", "False": "false"}
# Bare words that JSON would accept but Python does not; they make the cell unreadable.
_FOREIGN_WORDS = ("null", "true", "false")
_UNREADABLE = "!"

JSON_OPTIONS = {
    "allowSingleQuotes": "true",
    "allowBackslashEscapingAnyCharacter": "true",
    "allowUnquotedControlChars": "true",
}


def literal_to_json(cell: Column) -> Column:
    """Rewrite a Python-literal cell as JSON text in a few whole-cell passes.

    One regex pass copies quoted strings unchanged and puts a marker in front of
    bare None/True/False; plain replaces then turn marked words into JSON and
    drop the markers. Trailing commas are left alone, so such cells only read
    through :func:`literal_to_json_exact`.
    """
    marked = F.regexp_replace(cell, _STRING_OR_CONSTANT, f"$1{_MARK}$2")
    text = marked
    for word in _FOREIGN_WORDS:
        text = F.replace(text, F.lit(_MARK + word), F.lit(_UNREADABLE))
    for word, json_word in _CONSTANTS.items():
        text = F.replace(text, F.lit(_MARK + word), F.lit(json_word))
    text = F.replace(text, F.lit(_MARK), F.lit(""))
    return F.when(text.contains("\\x"), F.regexp_replace(text, _HEX_ESCAPE, r"$1\\u00$2")).otherwise(text)


def literal_to_json_exact(cell: Column) -> Column:
    """Rewrite a Python-literal cell as JSON text token by token (also drops trailing commas)."""

    def rewrite(tok: Column) -> Column:
        first = F.substring(tok, 1, 1)
        expr = F.when(tok.isin(*_FOREIGN_WORDS), F.lit(_UNREADABLE))
        for word, json_word in _CONSTANTS.items():
            expr = expr.when(tok == word, F.lit(json_word))
        return (expr.when(first.isin("'", '"'), F.regexp_replace(tok, _HEX_ESCAPE, r"$1\\u00$2"))
                .otherwise(F.regexp_replace(tok, _TRAILING_COMMA, "$1")))

    tokens = F.regexp_extract_all(cell, F.lit(_TOKEN), 0)
    return F.array_join(F.transform(tokens, rewrite), "")


def _read_json(text: Column, schema: str) -> Column:
    """``text`` as ``schema``, or NULL unless all of it is one JSON value.

    The reader stops after a complete value, so the text is read as one field of
    an object, and counts only if the field after it is reached.
    """
    if schema.startswith("array<struct"):
        text = F.when(F.ltrim(text).startswith("{"), F.concat(F.lit("["), text, F.lit("]"))).otherwise(text)
    whole = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"complete":1}')), f"value {schema}, complete int", JSON_OPTIONS)
    return F.get(F.filter(F.array(whole), lambda read: read["complete"] == 1), F.lit(0))["value"]


def parse_literal(cell: Column, schema: str) -> Column:
    """Parse a Python-literal cell into ``schema``; unreadable text gives NULL.

    The quick rewrite and the token-by-token rewrite give the same text except
    for trailing commas, so only cells the quick one cannot read and that have
    a comma before a closing bracket go through the second. An array-of-struct
    schema also accepts a lone dict as a list of one.
    """
    quick = _read_json(literal_to_json(cell), schema)
    exact = F.when(cell.rlike(_TRAILING_COMMA), _read_json(literal_to_json_exact(cell), schema))
    return F.coalesce(quick, exact)


def literal_kind(cell: Column) -> Column:
    """Shape of a literal cell: 'null', 'list', 'empty_list', 'single_item' or 'unreadable'."""
    as_list = parse_literal(cell, "array<string>")
    as_dict = parse_literal(cell, "map<string,string>")
    head = F.substring(F.ltrim(cell), 1, 1)
    return (
        F.when(cell.isNull(), F.lit("null"))
        .when((head == "[") & as_list.isNotNull(),
              F.when(F.size(as_list) > 0, F.lit("list")).otherwise(F.lit("empty_list")))
        .when((head == "{") & as_dict.isNotNull(), F.lit("single_item"))
        .otherwise(F.lit("unreadable"))
    )


# Ticket items of an order: only the amount is read for counting.
ORDER_TICKET_ITEMS = "array<struct<amount:double>>"
# Ticket types and seating categories of an event.
EVENT_TICKET_TYPES = "array<struct<_id:string,name:string,price:double,amount:bigint,active:boolean>>"
EVENT_CATEGORIES = "array<struct<_id:string,name:string,ref:string,amount:bigint,active:boolean>>"


def ticket_items(cell: Column) -> Column:
    """Items of an order's tickets cell (a lone dict is a list of one); NULL if unreadable."""
    return parse_literal(cell, ORDER_TICKET_ITEMS)


def ticket_count(cell: Column) -> Column:
    """Sum of item amounts; a missing, None or non-numeric amount or an unreadable cell counts 0."""
    items = ticket_items(cell)
    total = F.aggregate(items, F.lit(0.0).cast("double"),
                        lambda acc, it: acc + F.when(F.abs(it["amount"]) < float("inf"), it["amount"]).otherwise(0.0))
    return F.coalesce(total.try_cast("bigint"), F.lit(0).cast("bigint"))


def location_field(cell: Column, field: str) -> Column:
    """A text field of the location dict literal; empty, absent or unreadable gives NULL."""
    value = parse_literal(cell, "map<string,string>")[field]
    return F.when(value != "", value)


def location_is_readable(cell: Column) -> Column:
    """True when the location cell is a readable dict literal."""
    return parse_literal(cell, "map<string,string>").isNotNull()


def string_list(cell: Column) -> Column:
    """A list literal of strings; NULL if unreadable or not a list."""
    return F.when(F.substring(F.ltrim(cell), 1, 1) == "[", parse_literal(cell, "array<string>"))


# The same reading written as DuckDB SQL (RE2 patterns, list lambdas), used by the SQL
# statements that state the feature table independently of the Spark plan.
_SQL_TOKEN = r"""(?s)'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|\w+|[^"'\w]+|."""
_SQL_EVEN = r"((?:^|[^\\])(?:\\\\)*)"


def literal_json_sql(column: str) -> str:
    """SQL expression rewriting a Python-literal text column as JSON text (DuckDB dialect)."""
    inner = "substr(t, 2, length(t) - 2)"
    unescape_quote = f"regexp_replace({inner}, '{_SQL_EVEN}\\''', '\\1''', 'g')"
    hex_single = f"regexp_replace({unescape_quote}, '{_SQL_EVEN}\\\\x([0-9a-fA-F]{{2}})', '\\1\\\\u00\\2', 'g')"
    single = f"""'"' || regexp_replace({hex_single}, '"', '\\\\"', 'g') || '"'"""
    double = f"regexp_replace(t, '{_SQL_EVEN}\\\\x([0-9a-fA-F]{{2}})', '\\1\\\\u00\\2', 'g')"
    rewrite = ("CASE WHEN t = 'None' THEN 'null' WHEN t = 'True' THEN 'true' WHEN t = 'False' THEN 'false' "
               f"WHEN length(t) >= 2 AND t[1] = '''' AND t[-1] = '''' THEN {single} "
               f"""WHEN length(t) >= 2 AND t[1] = '"' AND t[-1] = '"' THEN {double} """
               "ELSE regexp_replace(t, ',(\\s*[\\]}])', '\\1', 'g') END")
    token = _SQL_TOKEN.replace("'", "''")
    return f"array_to_string(list_transform(regexp_extract_all({column}, '{token}'), lambda t: {rewrite}), '')"


def ticket_count_sql(json_text: str) -> str:
    """SQL expression: the ticket count of a tickets cell already rewritten as JSON text (DuckDB)."""
    as_list = f"CASE WHEN ltrim({json_text})[1] = '{{' THEN '[' || {json_text} || ']' ELSE {json_text} END"
    amount = ("CASE WHEN json_type(it) = 'OBJECT' AND json_type(it, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
              "THEN CAST(json_extract(it, '$.amount') AS DOUBLE) ELSE 0 END")
    total = f"list_sum(list_transform(json_extract({as_list}, '$[*]'), lambda it: {amount}))"
    return f"CAST(trunc(coalesce(CASE WHEN json_valid({json_text}) THEN {total} END, 0)) AS BIGINT)"

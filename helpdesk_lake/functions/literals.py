"""JSON and Python-literal text handling on the JVM.

Older syncs stored list columns as Python `repr` text, for example
`[{'pessoa': {'id': 7, 'nome': "D'Arruda"}, 'principal': True}]`. Swapping
quotes blindly breaks names holding apostrophes and rewrites keywords inside
names, so the quote-aware repair here splits the text into tokens (quoted
strings, words, brackets, other characters) with one regular expression and
rewrites each token on its own: string tokens get JSON quoting and escapes,
the words True/False/None become true/false/null, everything else stays.
Most texts have one kind of quotes and no escapes; they need no tokens, only
other quotes and words, which takes a fraction of the time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token: a double-quoted string, a single-quoted string, a word, one
# bracket, a run of other characters, or a lone (unterminated) quote.
_TOKEN = (
    r'(?s)"(?:[^"\\]|\\.)*+"'
    r"|'(?:[^'\\]|\\.)*+'"
    r"|[A-Za-z_][A-Za-z0-9_]*+"
    r"|[\[\]{}]"
    r"""|[^'"A-Za-z_\[\]{}]++"""
    r"""|['"]"""
)
# Inside a string body: `\'` becomes `'` (escaped backslashes are skipped).
_UNESCAPE_SINGLE = r"\G((?:[^\\]|\\[^'])*+)\\'"
# Inside a single-quoted body: a bare `"` becomes `\"`.
_ESCAPE_DOUBLE = r'(?s)\G((?:[^\\"]|\\.)*+)"'
# Python `\xNN` escapes become JSON `\u00NN`.
_HEX_ESCAPE = r"\G((?:[^\\]|\\[^x])*+)\\x([0-9a-fA-F]{2})"

# A JSON number that a parser writes differently (with a fraction or exponent, -0, or very long), and all that
# may stand before it: strings, other words and signs.
_REWRITTEN = (r"(?:-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++(?:[eE][+-]?[0-9]++)?|[eE][+-]?[0-9]++)|-0|-?[1-9][0-9]{18,}+)"
              r"(?![\w.+-])")
_NEXT_REWRITTEN = rf'(?s)\G((?:"(?:[^"\\]++|\\.)*+"|[^"\w.+-]++|(?!{_REWRITTEN})[\w.+-]++)*+)({_REWRITTEN})'
# Unicode keeps this code point for internal use, so texts don't hold it.
_MARK = "\ufdd0"
# What takes the marks out again, inside JSON text first.
_MARKED = (f'"{_MARK}', f'{_MARK}"', _MARK)

_KEYWORDS = {"True": "true", "False": "false", "None": "null"}
_JSON_SPACE = " \t\r\n"
# A keyword outside double-quoted strings without escapes, and all that may stand before it.
_NEXT_KEYWORD = (r'(?s)\G((?:"[^"]*+"|[^"A-Za-z_]++|(?!{word}(?![A-Za-z0-9_]))[A-Za-z_][A-Za-z0-9_]*+|")*+){word}')


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _body(t: Column) -> Column:
    return t.substr(F.lit(2), F.length(t) - 2)


def _json_string_token(t: Column) -> Column:
    is_single = t.startswith("'") & t.endswith("'") & (F.length(t) >= 2)
    is_double = t.startswith('"') & t.endswith('"') & (F.length(t) >= 2)
    unescaped = F.regexp_replace(_body(t), _UNESCAPE_SINGLE, "$1'")
    single = F.regexp_replace(unescaped, _ESCAPE_DOUBLE, r'$1\\"')
    fixed = F.regexp_replace(
        F.when(is_single, single).otherwise(unescaped), _HEX_ESCAPE, r"$1\\u00$2"
    )
    keyword = None
    for word, json_word in _KEYWORDS.items():
        keyword = (F.when(t == word, json_word) if keyword is None
                   else keyword.when(t == word, json_word))
    return (
        keyword.when(is_single | is_double, F.concat(F.lit('"'), fixed, F.lit('"')))
        .otherwise(t)
    )


def _replace_keywords(text: Column) -> Column:
    for word, json_word in _KEYWORDS.items():
        text = F.regexp_replace(text, _NEXT_KEYWORD.replace("{word}", word), f"$1{json_word}")
    return text


def python_literal_to_json(text: Column) -> Column:
    """Rewrite Python-literal (or JSON) text as JSON text.

    Quotes and keywords inside strings are left alone; the result is only
    meaningful when `parse_json_list` can read it.
    """
    single, double, escapes = text.contains("'"), text.contains('"'), text.contains("\\")
    return (
        F.when(~escapes & ~single, _replace_keywords(text))
        .when(~escapes & ~double, _replace_keywords(F.regexp_replace(text, "'([^']*+)'", '"$1"')))
        .otherwise(F.array_join(F.transform(_tokens(text), _json_string_token), ""))
    )


def keep_number_text(json_text: Column) -> Column:
    """JSON text where numbers such as `12.0`, `1.50` and `1e2` are marked strings.

    Parsing them as numbers would lose how they are written. Read texts of the parsed
    value with `variant_text`, which takes the marks out again.
    """
    return F.regexp_replace(json_text, _NEXT_REWRITTEN, f'$1"{_MARK}$2{_MARK}"')


def variant_text_sql(column: str, path: str) -> str:
    """`variant_text` as SQL, which Spark plans faster where a table takes many fields."""
    text = f"try_variant_get({column}, '{path}', 'string')"
    for marked in _MARKED:
        text = f"replace({text}, '{marked}', '')"
    return text


def parse_json_list(json_text: Column) -> Column:
    """ARRAY<VARIANT> of a text holding exactly one JSON array, else NULL.

    JSON readers stop after the first value and ignore what follows. So the text is read as the first
    element of an array whose second one is a mark, which is found there only after a single value.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), keep_number_text(json_text), F.lit(f',"{_MARK}"]')))
    return F.transform(F.array(pair), lambda v: F.when(
        F.try_variant_get(v, "$[1]", "string") == _MARK, F.try_variant_get(v, "$[0]", "array<variant>")))[0]


def literal_list(text: Column) -> Column:
    """ARRAY<VARIANT> of Python-literal or JSON list text; NULL when unreadable."""
    return parse_json_list(python_literal_to_json(F.btrim(text, F.lit(_JSON_SPACE))))


def legacy_literal_repair(text: Column) -> Column:
    """Blind repair: every ' becomes ", then `: True` / `: False` are lower-cased."""
    swapped = F.replace(text, F.lit("'"), F.lit('"'))
    return F.replace(
        F.replace(swapped, F.lit(": True"), F.lit(": true")),
        F.lit(": False"), F.lit(": false"),
    )


def parse_json_object_steps(text: Column) -> dict[str, Column]:
    """Columns that parse text holding exactly one JSON object, in dependency order.

    `_object` is a one-element ARRAY VARIANT whose element 0 is the object, or
    NULL. Wrapping in brackets makes a trailing second value fail the parse
    or show up as a second element. Use with `DataFrame.withColumns`, which
    keeps each step a named column so the parse runs once.
    """
    trimmed = F.col("_trimmed")
    wrapped = F.col("_wrapped")
    return {
        "_trimmed": F.btrim(text, F.lit(_JSON_SPACE)),
        "_wrapped": F.try_parse_json(F.concat(F.lit("["), keep_number_text(trimmed), F.lit("]"))),
        "_object": F.when(
            wrapped.isNotNull()
            & F.try_variant_get(wrapped, "$[1]", "variant").isNull()
            & trimmed.startswith("{") & trimmed.endswith("}"),
            wrapped,
        ),
    }


def variant_text(v: Column, path: str) -> Column:
    """Text at a path of a parsed value: a string's content, a number as written, JSON for containers."""
    text = F.try_variant_get(v, path, "string")
    for marked in _MARKED:
        text = F.replace(text, F.lit(marked), F.lit(""))
    return text

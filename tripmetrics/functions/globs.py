"""Translate glob patterns for keys into regular expressions.

``*`` matches any sequence of characters, ``?`` a single character, and ``[...]`` a character class (ranges are
supported; a leading ``^`` negates). A backslash escapes the next character. Everything else, including an
unclosed ``[``, is literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_GLOB_TOKEN_PATTERN = r"(?s)\\.|\[(?:\\.|[^\]\\])*+\]|."
_CHAR_CLASS_MEMBER_PATTERN = r"(?s)(\\.|.)(?:-(\\.|.))?"


def _to_code_point(character: Column) -> Column:
    """Return the code point of a character that may be backslash-escaped."""
    return F.ascii(F.right(character, F.lit(1)))


def _escape_code_point(code_point: Column) -> Column:
    return F.format_string(r"\x{%x}", code_point)


def _range_to_regex(member: Column) -> Column:
    bounds = _to_code_point(
        F.regexp_extract(member, _CHAR_CLASS_MEMBER_PATTERN, 1)
    ), _to_code_point(member)
    return F.concat(
        _escape_code_point(F.least(*bounds)),
        F.lit("-"),
        _escape_code_point(F.greatest(*bounds)),
    )


def _char_class_to_regex(element: Column) -> Column:
    negated = element.startswith("[^")
    body = F.regexp_extract(element, r"(?s)\A\[\^?(.*)\]\z", 1)
    ranges = F.array_join(
        F.transform(
            F.regexp_extract_all(body, F.lit(_CHAR_CLASS_MEMBER_PATTERN), 0),
            _range_to_regex,
        ),
        "",
    )
    return (
        F.when(body == "", F.when(negated, ".").otherwise("(?!)"))
        .when(negated, F.format_string("[^%s]", ranges))
        .otherwise(F.format_string("[%s]", ranges))
    )


def _token_to_regex(element: Column) -> Column:
    return (
        F.when(element == "*", ")(?>.*?")
        .when(element == "?", ".")
        .when(
            element.startswith("[") & (F.length(element) > 1),
            _char_class_to_regex(element),
        )
        .otherwise(_escape_code_point(_to_code_point(element)))
    )


def glob_to_regex(pattern: Column) -> Column:
    """Convert a glob pattern to an anchored regular expression.

    Each segment after a ``*`` is an atomic group, which prevents catastrophic backtracking with many wildcards.
    """
    regex_parts = F.transform(
        F.regexp_extract_all(pattern, F.lit(_GLOB_TOKEN_PATTERN), 0), _token_to_regex
    )
    return F.concat(F.lit(r"(?s)\A(?>"), F.array_join(regex_parts, ""), F.lit(r"\z)"))


def extract_literal_prefix(pattern: Column) -> Column:
    """Return the prefix before the pattern's first metacharacter. Every match starts with this prefix."""
    return F.regexp_extract(pattern, r"\A[^*?\[\\]*", 0)

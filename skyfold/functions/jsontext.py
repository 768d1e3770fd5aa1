"""JSON column functions built on Spark's VARIANT type.

Member values are read as text the way the FLAT layer stores them: strings as they are,
numbers as plain decimal text without trailing fractional zeros, booleans as
``true``/``false``, objects and arrays as compact JSON, and JSON null or a missing
member as NULL. Member names are case-sensitive.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# A string, or what stands between two strings.
_STRING_OR_REST = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"]++'
# A number, or what stands between two numbers.
_NUMBER_OR_REST = r"-?[0-9][0-9.eE+-]*+|[^0-9-]++|-"
_WITH_EXPONENT = r"^-?[0-9]+(\.[0-9]+)?[eE][+-]?[0-9]{1,4}$"


def _outside_strings(text: Column, change) -> Column:
    """Apply ``change`` to the parts of JSON text that aren't inside strings."""
    parts = F.regexp_extract_all(text, F.lit(_STRING_OR_REST), F.lit(0))
    return F.array_join(F.transform(parts, lambda p: F.when(p.startswith('"'), p).otherwise(change(p))), "")


def _plain_decimal(number: Column) -> Column:
    """Number text with an exponent, written without one and without trailing fractional zeros."""
    whole = F.regexp_extract(number, r"^-?([0-9]+)", 1)
    digits = F.concat(whole, F.regexp_extract(number, r"\.([0-9]+)", 1))
    point = F.length(whole) + F.regexp_extract(number, r"[eE]([+-]?[0-9]+)$", 1).cast("int")
    padded = F.concat(F.repeat(F.lit("0"), F.greatest(1 - point, F.lit(0))), digits, F.repeat(F.lit("0"), F.greatest(point - F.length(digits), F.lit(0))))
    at = F.greatest(point, F.lit(1))
    before = F.regexp_replace(F.substring(padded, F.lit(1), at), "^0+(?=[0-9])", "")
    after = F.regexp_replace(F.substring(padded, at + 1, F.length(padded)), "0+$", "")
    return F.concat(F.when(number.startswith("-"), "-").otherwise(""), before, F.when(after == "", "").otherwise(F.concat(F.lit("."), after)))


def plain_numbers(text: Column) -> Column:
    """JSON text in which numbers with an exponent are strings of plain decimal text.

    A parsed number with an exponent is a double, whose text would be ``100.0`` for ``1e2``.
    Texts without such a number, nearly all, are left as they are.
    """

    def change(part: Column) -> Column:
        tokens = F.regexp_extract_all(part, F.lit(_NUMBER_OR_REST), F.lit(0))
        quoted = lambda t: F.concat(F.lit('"'), _plain_decimal(t), F.lit('"'))
        return F.array_join(F.transform(tokens, lambda t: F.when(t.rlike(_WITH_EXPONENT), quoted(t)).otherwise(t)), "")

    return F.when(text.rlike("[0-9][eE][+-]?[0-9]"), _outside_strings(text, change)).otherwise(text)


def parse(text: Column | str) -> Column:
    """Parse JSON text into a VARIANT; unparsable text gives NULL instead of failing.

    Of members with the same name the last counts, as in most JSON readers; Spark would refuse
    the document. Texts with numbers of over 1,000 digits or over 1,000 nested levels are
    valid JSON that Spark can't parse: :func:`skyfold.operators.nested.lost_documents` lists them.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return F.try_parse_json(text if isinstance(text, Column) else F.col(text))


def member_text(value: Column, path: str) -> Column:
    """Text of the member at ``path`` (``$.a.b``) of a VARIANT, or NULL."""
    return F.try_variant_get(value, path, "string")


def member(value: Column, path: str) -> Column:
    """The member at ``path`` as a VARIANT; JSON null stays a (non-SQL-NULL) variant null."""
    return F.try_variant_get(value, path, "variant")


def member_array(value: Column, path: str) -> Column:
    """The member at ``path`` as ``array<variant>``, or NULL when it is missing or not an array."""
    return F.try_variant_get(value, path, "array<variant>")


def object_members(value: Column) -> Column:
    """The members of a JSON object as ``map<string, variant>``; NULL for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def compact(value: Column) -> Column:
    """Compact one-line JSON text of a VARIANT."""
    return F.to_json(value)


def is_single_value(text: Column) -> Column:
    """True when ``text`` is exactly one JSON value with only white space around it.

    ``try_parse_json`` stops after the first value and ignores what follows, so the text
    is parsed twice inside array brackets. ``[text]`` must hold one element and
    ``[text,0]`` must hold two: trailing junk, a second value, or a stray closing
    bracket breaks at least one of the two. Empty text and NULL give false.
    """
    one = parse(F.concat(F.lit("["), text, F.lit("]")))
    two = parse(F.concat(F.lit("["), text, F.lit(",0]")))
    n_one = F.size(F.try_variant_get(one, "$", "array<variant>"))
    n_two = F.size(F.try_variant_get(two, "$", "array<variant>"))
    return F.coalesce((n_one == 1) & (n_two == 2), F.lit(False))


def normalize(text: Column) -> Column:
    """Compact one-line JSON of a body that is exactly one JSON value, else NULL."""
    return F.when(is_single_value(text), _outside_strings(text, lambda p: F.regexp_replace(p, r"[ \t\n\r]+", "")))

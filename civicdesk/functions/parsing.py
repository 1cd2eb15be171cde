"""Text-to-type coercions used by both load routes.

Each value is parsed on its own, with built-in expressions only:

* keys: whole numbers in plain, '12.0' or exponent form within signed 64
  bits, exact above 2^53; anything else is NULL;
* times: 'yyyy-MM-dd', optionally 'T' or a space and 'HH:mm:ss' with up to
  six fraction digits, on a real calendar date; anything else is NULL;
* coordinates: decimal text, or 'inf' / 'infinity' with an optional sign;
  'NaN', '1.5d' and other text are NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_NUMBER_SHAPE = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*\z"
_PLAIN_KEY = r"^-?\d{1,18}\z"
_NUMBER_PARTS = r"^\s*([+-]?)(\d*)\.?(\d*)(?:[eE]([+-]?\d+))?\s*\z"
_INFINITY_SHAPE = r"(?i)^\s*[+-]?inf(inity)?\s*\z"
_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?)?\z"

KEY_OK = "ok"
MISSING_KEY = "missing_key"
INVALID_KEY = "invalid_key"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _with(value: Column, use) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def parse_key(c) -> Column:
    """Exact BIGINT of a whole-number text, else NULL.

    Nearly all keys are plain digits, which are cast. Others are decided from the
    digits and the exponent, before any cast could round: the value is its
    digits, without leading and trailing zeros, times a power of ten. It is
    whole when that power is not negative, and fits when it has at most 19
    places; the last check is the cast to BIGINT itself.
    """
    v = _col(c)
    return F.when(v.rlike(_PLAIN_KEY), v.try_cast("bigint")).when(v.rlike(_NUMBER_SHAPE), _with(v, _exact_key))


def _exact_key(number: Column) -> Column:
    part = lambda i: F.regexp_extract(number, _NUMBER_PARTS, i)
    parts = F.struct(
        F.when(part(1) == "-", F.lit("-")).otherwise(F.lit("")).alias("sign"),
        F.ltrim(F.concat(part(2), part(3)), F.lit("0")).alias("digits"),
        F.length(part(3)).alias("places"),
        F.when(part(4) == "", F.lit(0)).otherwise(part(4).try_cast("int")).alias("exponent"),
    )

    def value(p: Column) -> Column:
        kept = F.rtrim(p["digits"], F.lit("0"))
        power = p["exponent"] - p["places"] + F.length(p["digits"]) - F.length(kept)
        whole = F.when((power >= 0) & (F.length(kept) + power <= 19),
                       F.concat(p["sign"], kept, F.repeat(F.lit("0"), power.cast("int"))))
        return F.when(kept == "", F.lit(0).cast("bigint")).otherwise(whole.try_cast("bigint"))

    return _with(parts, value)


def key_status(c) -> Column:
    """'missing_key' for '' or NULL, 'invalid_key' when unparseable, else 'ok'."""
    v = _col(c)
    return (
        F.when(v.isNull() | (v == ""), F.lit(MISSING_KEY))
        .when(parse_key(v).isNull(), F.lit(INVALID_KEY))
        .otherwise(F.lit(KEY_OK))
    )


def parse_timestamp(c) -> Column:
    """Wall-clock TIMESTAMP_NTZ of an ISO-like text, else NULL.

    The shape test comes first because a bare cast reads '10458' as a year.
    """
    v = _col(c)
    return F.when(v.rlike(_TIME_SHAPE), v).try_cast("timestamp_ntz")


def parse_coordinate(c) -> Column:
    """DOUBLE of a decimal or infinity text, else NULL; no range check."""
    v = _col(c)
    ok = v.rlike(_NUMBER_SHAPE) | v.rlike(_INFINITY_SHAPE)
    return F.when(ok, v).try_cast("double")


def empty_to_null(c) -> Column:
    """'' becomes NULL; white space and other text stay."""
    v = _col(c)
    return F.when(v != "", v)

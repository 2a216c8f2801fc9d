"""Per-value column expressions: missing tokens, finiteness, rounding, sizes and colours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values a reader with default settings treats as missing (the empty string first).
MISSING_TOKENS = [
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null", "None",
    "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]

# Non-finite number spellings counted next to the missing tokens in the census.
NONFINITE_TOKENS = ["inf", "-inf"]


def null_if_missing(c: Column) -> Column:
    """The text itself, or null when it is one of the missing-value tokens."""
    return F.when(~c.isin(MISSING_TOKENS), c)


def is_finite(c: Column) -> Column:
    """True for a double that is neither NaN nor infinite; null stays null."""
    return ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def nan_to_null(c: Column) -> Column:
    """NaN becomes null so that averages and extremes skip it."""
    return F.when(~F.isnan(c), c)


def finite_or_null(c: Column) -> Column:
    return F.when(is_finite(c), c)


def round_half_even(c: Column, decimals: int = 3) -> Column:
    """Round like ``numpy.round``: rint(x * 10^d) / 10^d, with -0.0 written as 0.0.

    NaN and null pass through unchanged.
    """
    scale = float(10 ** decimals)
    return (F.rint(c * F.lit(scale)) / F.lit(scale)) + F.lit(0.0)


def bool_text(c: Column) -> Column:
    """Booleans spelled ``True`` / ``False`` as a Python reader prints them."""
    return F.when(c, F.lit("True")).when(~c, F.lit("False"))


def size_text(bytes_col: Column) -> Column:
    """Human size in base 1024 with one decimal: '0 B', '512.0 B', '1.0 MB'.

    The unit index is floor(log_1024(bytes)), capped at TB; the scaled value is rounded
    half to even.
    """
    b = bytes_col.cast("double")
    idx = F.least(F.floor(F.log(1024.0, b)), F.lit(4)).cast("int")
    # log can land a hair below an exact power; correct by comparing with the power itself
    idx = (F.when(b >= F.pow(F.lit(1024.0), idx + 1), idx + 1).otherwise(idx))
    idx = F.least(F.greatest(idx, F.lit(0)), F.lit(4))
    units = F.array(*[F.lit(u) for u in ["B", "KB", "MB", "GB", "TB"]])
    scaled = F.rint(b / F.pow(F.lit(1024.0), idx) * 10.0) / 10.0
    text = F.concat(F.format_string("%.1f", scaled), F.lit(" "), F.element_at(units, idx + 1))
    return F.when(bytes_col.isNull(), F.lit(None).cast("string")).when(bytes_col == 0, F.lit("0 B")).otherwise(text)


def hex_blend(position: Column, low_rgb: tuple[int, int, int], high_rgb: tuple[int, int, int]) -> Column:
    """#rrggbb text of the linear blend between two colours; channels round half away from zero."""
    chans = []
    for lo, hi in zip(low_rgb, high_rgb):
        v = F.lit(float(lo)) + (F.lit(float(hi - lo)) * position)
        chans.append(F.round(v, 0).cast("int"))
    return F.when(position.isNotNull(), F.format_string("#%02x%02x%02x", *chans))


def shortest_float_text(c: Column) -> Column:
    """A double printed the way Python's ``repr`` prints it: the shortest digits that read back
    to the same value, fixed notation for 1e-4 <= |v| < 1e16, otherwise ``d.ddde+XX``.

    The digits come from the JVM's own conversion; only the layout is rearranged. NaN and null
    give null; infinities give ``inf`` / ``-inf``.
    """
    s = c.cast("string")
    pat = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(s, pat, 1)
    lead = F.regexp_extract(s, pat, 2)
    frac = F.regexp_replace(F.regexp_extract(s, pat, 3), "0+$", "")
    digits = F.concat(lead, frac)
    e = F.regexp_extract(s, pat, 4).cast("int")
    nd = F.length(digits)
    # the value is d1.d2...dn x 10^e
    whole = F.concat(digits, F.repeat(F.lit("0"), F.greatest(e + 1 - nd, F.lit(0))), F.lit(".0"))
    split = F.concat(F.substr(digits, F.lit(1), e + 1), F.lit("."), F.substr(digits, e + 2))
    big = F.when(nd <= e + 1, whole).otherwise(split)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), F.greatest(-e - 1, F.lit(0))), digits)
    fixed = F.concat(sign, F.when(e >= 0, big).otherwise(small))
    exp_text = F.concat(F.when(e < 0, F.lit("-")).otherwise(F.lit("+")), F.when(F.abs(e) < 10, F.concat(F.lit("0"), F.abs(e).cast("string")))
                        .otherwise(F.abs(e).cast("string")))
    mant = F.when(F.length(frac) > 0, F.concat(lead, F.lit("."), frac)).otherwise(lead)
    sci = F.concat(sign, mant, F.lit("e"), exp_text)
    rearranged = F.when((e >= -4) & (e < 16), fixed).otherwise(sci)
    return (F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string"))
            .when(c == F.lit(float("inf")), F.lit("inf"))
            .when(c == F.lit(float("-inf")), F.lit("-inf"))
            .when(s.contains("E"), rearranged)
            .otherwise(s))


def csv_field(text: Column) -> Column:
    """Minimal CSV quoting: wrap in double quotes (doubling inner ones) only when the text holds a
    comma, a double quote or a line break; null becomes the empty field."""
    needs = text.rlike('[,"\\r\\n]')
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.coalesce(F.when(needs, quoted).otherwise(text), F.lit(""))

"""Column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from costlens import config

ColumnLike = Column | str


def col(c: ColumnLike) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnLike, den: ColumnLike) -> Column:
    """num / den as double, NULL when den is 0 or either side is NULL.

    Decimal inputs are tested for zero exactly before the cast, so a group
    total that cancels to zero never divides by a rounding residue.
    """
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def trim_zeros(c: ColumnLike) -> Column:
    """Remove leading '0' characters (article keys come zero-padded)."""
    return F.ltrim(col(c), F.lit("0"))


def three_state(is_null: Column, is_yes: Column) -> Column:
    """Review flag: 'is_null' when the input is missing, else 'yes' or 'no'."""
    return F.when(is_null, F.lit("is_null")).when(is_yes, F.lit("yes")).otherwise(F.lit("no"))


def zscore_null_std(x: ColumnLike, mean: ColumnLike, std: ColumnLike) -> Column:
    """(x - mean) / std; 0 when std is 0, NULL when std is NULL."""
    x, mean, std = col(x), col(mean), col(std)
    return F.when(std == 0, F.lit(0.0)).otherwise((x - mean) / std)


def zscore_zero_std(x: ColumnLike, mean: ColumnLike, std: ColumnLike) -> Column:
    """(x - mean) / std; 0 when std is 0 or NULL."""
    x, mean, std = col(x), col(mean), col(std)
    return F.when(F.coalesce(std, F.lit(0.0)) == 0, F.lit(0.0)).otherwise((x - mean) / std)


def clamp(c: ColumnLike, limit: float = config.Z_CLIP) -> Column:
    """Clamp to [-limit, limit]; NULL stays NULL."""
    c = col(c)
    return F.when(c > limit, F.lit(limit)).when(c < -limit, F.lit(-limit)).otherwise(c)


def sign_label(c: ColumnLike, zero: str = "0", pos: str = ">0", neg: str = "<0") -> Column:
    """Label the sign of a number; NULL stays NULL."""
    c = col(c)
    return (
        F.when(c == 0, F.lit(zero))
        .when(c > 0, F.lit(pos))
        .when(c < 0, F.lit(neg))
    )


def movement_impact(qty: ColumnLike = "qty", map_diff: ColumnLike = "map_diff") -> Column:
    """Signed stock value moved by a cost change: qty * map_diff, NULLs read as 0."""
    return F.coalesce(col(qty), F.lit(0.0)) * F.coalesce(col(map_diff), F.lit(0.0))


def band_excess(
    value: ColumnLike = "map",
    mean: ColumnLike = "map_ma",
    std: ColumnLike = "map_std",
    z: ColumnLike = "map_z_score",
    qty: ColumnLike = "qty",
    k: float = config.Z_LIMIT,
) -> Column:
    """Money outside the mean +/- k std band; 0 inside it."""
    value, mean, std, z, qty = col(value), col(mean), col(std), col(z), col(qty)
    return (
        F.when(z > k, (value - (mean + k * std)) * qty)
        .when(z < -k, (value - (mean - k * std)) * qty)
        .otherwise(F.lit(0.0))
    )


def round_half_up(c: ColumnLike, places: int) -> Column:
    """Round a non-negative double half up to `places` decimals."""
    scale = float(10**places)
    return F.floor(col(c) * scale + 0.5) / scale


def snap(c: ColumnLike, places: int = 9) -> Column:
    """Round to `places` decimals, in doubles throughout, so values of any size keep their own.

    Rolling statistics take snapped inputs: values that differ only in the
    last bits of a double (a flat series) then have a standard deviation of
    exactly 0 on any engine and any summation order, instead of rounding
    noise that would score as a departure.
    """
    scale = float(10**places)
    return F.rint(col(c) * scale) / scale


def relative_change(
    diff: ColumnLike = "map_diff", value: ColumnLike = "map", prev: ColumnLike = "lag_map"
) -> Column:
    """diff / prev, NULL when the value or the previous value rounds to 0.0."""
    near_zero = (F.abs(col(value)) < 0.05) | (F.abs(col(prev)) < 0.05)
    return F.when(near_zero, F.lit(None).cast("double")).otherwise(F.try_divide(col(diff), col(prev)))


def error_probability(
    diff: ColumnLike = "map_diff",
    value: ColumnLike = "map",
    prev: ColumnLike = "lag_map",
    a: float = config.ERROR_MODEL_A,
    b: float = config.ERROR_MODEL_B,
) -> Column:
    """Probability that a cost change is a booking error.

    p = exp(a + b * round(min(|r|, 1), 5)) for relative change r, and 1 when r
    is NULL or 0 (no change, or a cost too small to trust).
    """
    r = relative_change(diff, value, prev)
    x = round_half_up(F.least(F.abs(r), F.lit(1.0)), 5)
    return F.when(r.isNull() | (r == 0), F.lit(1.0)).otherwise(F.exp(F.lit(a) + F.lit(b) * x))


def jittered(
    x: ColumnLike,
    key: ColumnLike,
    day: ColumnLike,
    measure: str,
    seed: int = config.JITTER_SEED,
    rate: float = config.JITTER_RATE,
) -> Column:
    """x scaled by (1 + rate) or (1 - rate) with equal odds.

    The sign comes from the first hex digit of md5('key:YYYY-MM-DD:measure:seed'),
    so a rerun gives the same values on any engine.
    """
    tag = F.concat_ws(":", col(key), col(day).cast("string"), F.lit(measure), F.lit(str(seed)))
    up = F.substring(F.md5(tag), 1, 1) < F.lit("8")
    return col(x) * F.when(up, F.lit(1.0 + rate)).otherwise(F.lit(1.0 - rate))


def lookup(mapping: Mapping[str, float], key: ColumnLike) -> Column:
    """Map a key column through a small constant dictionary; NULL if absent."""
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.create_map(*pairs)[col(key)]


def utc_date(ts: ColumnLike) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros_per_day = 86_400_000_000
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / micros_per_day).cast("int"))


def utc_midnight_micros(day: ColumnLike) -> Column:
    """Microseconds since the epoch of 00:00 UTC on a date."""
    return F.unix_date(col(day)).cast("long") * F.lit(86_400_000_000)


def day_number(day: ColumnLike = "day") -> Column:
    """Days since 1970-01-01; orders windows whose frames count calendar days."""
    return F.unix_date(col(day))

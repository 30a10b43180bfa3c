"""Percentages and number formatting.

Two rounding rules are in use. Dashboard SQL shares, means and relative
outputs round the exact ratio half away from zero; KPI shares and the
archived summary round a double half to even. Both give NULL for a zero
denominator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(num: Column | str, den: Column | str, scale: int = 100,
                  digits: int = 2) -> Column:
    """``num * scale / den`` rounded half away from zero to ``digits`` decimals.

    The rounding is done on the exact ratio with integer arithmetic on 38-digit
    decimals, so large sums neither overflow nor pick up binary error before
    rounding. NULL when either side is NULL or the denominator is 0.
    """
    n = _col(num).cast(_WIDE)
    d = _col(den).cast(_WIDE)
    factor = scale * 10 ** digits
    # |n| * factor / |d| rounded half up is floor((2 |n| factor + |d|) / (2 |d|)).
    # The floor is taken exactly: subtract the remainder, then divide (the
    # quotient is a whole number, so the decimal division does not round).
    top = (F.abs(n) * F.lit(2 * factor) + F.abs(d)).cast(_WIDE)
    bottom = (F.abs(d) * F.lit(2)).cast(_WIDE)
    q = ((top - F.pmod(top, bottom)) / bottom).cast(_WIDE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10 ** digits)))


# Veltkamp's splitting constant (2**27 + 1) for exact double products.
_SPLIT = 134217729.0


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round a double to ``digits`` decimals, half to even, judging the double's exact value.

    ``x * 10**digits`` is not exact in binary, so it can land on .5 when the
    true product is just above or below it (0.385 is stored slightly above
    0.385 and must round to 0.39). The product's exact error comes from
    Dekker's two-product, built from plain double arithmetic; it decides
    only those apparent ties. Values too large to carry the digits are
    returned unchanged.
    """
    scale = float(10 ** digits)
    p = x * F.lit(scale)
    c = x * F.lit(_SPLIT)
    high = c - (c - x)
    low = x - high
    err = (high * F.lit(scale) - p) + low * F.lit(scale)
    f = F.floor(p).cast("double")
    tie = (p - f) == F.lit(0.5)
    q = (F.when(tie & (err > 0), f + F.lit(1.0))
         .when(tie & (err < 0), f)
         .otherwise(F.rint(p)))
    return F.when(F.abs(p) < F.lit(2.0 ** 52), q / F.lit(scale)).otherwise(x)


def pct_half_even(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` in double precision, rounded half to even to 2 decimals.

    An exactly halfway double goes to the even neighbour (3.125 gives 3.12);
    a double just off halfway goes to its nearer neighbour. NULL when either
    side is NULL or the denominator is 0.
    """
    return round_half_even(F.try_divide(_col(num), _col(den)) * F.lit(100.0))


def with_pct_half_even(df, name: str, num: Column | str, den: Column | str):
    """Add column ``name``: ``pct_half_even(num, den)``; see ``with_pcts_half_even``."""
    return with_pcts_half_even(df, {name: (num, den)})


def with_pcts_half_even(df, shares: dict):
    """Add ``pct_half_even(num, den)`` columns for each ``name: (num, den)`` of ``shares``.

    The same steps as ``round_half_even``, each as its own projection over all
    the shares at once: every intermediate value is computed once and later
    steps read it as a column, which keeps the expressions (and their
    planning) small however many shares a table has.
    """
    scale = 100.0
    names = list(shares)
    tmp = [f"_{n}_{k}" for n in names for k in ("x", "p", "c", "hi", "err", "f")]

    def col(n, k):
        return F.col(f"_{n}_{k}")
    out = df.select("*", *[(F.try_divide(_col(num), _col(den)) * F.lit(100.0)).alias(f"_{n}_x")
                           for n, (num, den) in shares.items()])
    out = out.select("*", *[(col(n, "x") * F.lit(scale)).alias(f"_{n}_p") for n in names],
                     *[(col(n, "x") * F.lit(_SPLIT)).alias(f"_{n}_c") for n in names])
    out = out.select("*", *[(col(n, "c") - (col(n, "c") - col(n, "x"))).alias(f"_{n}_hi")
                            for n in names])
    out = out.select("*", *[((col(n, "hi") * F.lit(scale) - col(n, "p"))
                             + (col(n, "x") - col(n, "hi")) * F.lit(scale)).alias(f"_{n}_err")
                            for n in names],
                     *[F.floor(col(n, "p")).cast("double").alias(f"_{n}_f") for n in names])

    def rounded(n):
        p, f, err = col(n, "p"), col(n, "f"), col(n, "err")
        tie = (p - f) == F.lit(0.5)
        q = (F.when(tie & (err > 0), f + F.lit(1.0)).when(tie & (err < 0), f)
             .otherwise(F.rint(p)))
        return F.when(F.abs(p) < F.lit(2.0 ** 52), q / F.lit(scale)).otherwise(col(n, "x"))
    kept = [c for c in df.columns if c not in names]
    return out.select(*kept, *[rounded(n).alias(n) for n in names]).drop(*tmp)


def mwh_text(mwh: Column | str) -> Column:
    """'1,234,567 MWh' for 1234567: thousands separated by commas, no decimals."""
    mwh = _col(mwh)
    return F.when(mwh.isNotNull(), F.concat(F.format_number(mwh, 0), F.lit(" MWh")))


def ratio_half_up_sql(num: str, den: str, scale: int = 100, digits: int = 2) -> str:
    """The ``ratio_half_up`` rule as a DuckDB expression, for checking the operators."""
    factor = scale * 10 ** digits
    return (f"(CASE WHEN ({den}) = 0 THEN NULL ELSE "
            f"(CASE WHEN (({num}) < 0) <> (({den}) < 0) THEN -1 ELSE 1 END) * "
            f"CAST((2 * abs(CAST({num} AS HUGEINT)) * {factor} + abs(CAST({den} AS HUGEINT))) "
            f"// (2 * abs(CAST({den} AS HUGEINT))) AS DOUBLE) / {float(10 ** digits)} END)")


def pct_half_even_sql(num: str, den: str) -> str:
    """The ``pct_half_even`` rule as a DuckDB expression (same double arithmetic)."""
    x = f"(CAST({num} AS DOUBLE) / nullif(CAST({den} AS DOUBLE), 0) * 100.0)"
    p = f"({x} * 100.0)"
    c = f"({x} * {_SPLIT})"
    high = f"({c} - ({c} - {x}))"
    low = f"({x} - {high})"
    err = f"(({high} * 100.0 - {p}) + {low} * 100.0)"
    f = f"floor({p})"
    return (f"(CASE WHEN abs({p}) >= {2.0 ** 52} THEN {x} "
            f"WHEN ({p} - {f}) = 0.5 AND {err} > 0 THEN ({f} + 1.0) / 100.0 "
            f"WHEN ({p} - {f}) = 0.5 AND {err} < 0 THEN {f} / 100.0 "
            f"ELSE round_even({p}, 0) / 100.0 END)")

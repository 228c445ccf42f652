"""Numeric column helpers kept inside the JVM: finiteness, NaN handling, normal CDF."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    The value is bound to a lambda variable, so the optimizer cannot copy
    its expression into every place ``body`` uses it. This keeps deeply
    composed formulas (pricing inside sizing inside gating) linear in size.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def let_fields(body, **values: Column) -> Column:
    """Like :func:`let` for several values, passed to ``body`` as keyword arguments."""
    names = list(values)
    packed = F.struct(*[values[n].alias(n) for n in names])
    return let(packed, lambda s: body(**{n: s[n] for n in names}))


def is_finite(c: Column | str) -> Column:
    """Not null, not NaN and not infinite. False (never null) otherwise."""
    x = _col(c)
    return F.coalesce(
        ~F.isnan(x) & (x != F.lit(float("inf"))) & (x != F.lit(float("-inf"))),
        F.lit(False),
    )


def finite_or_null(c: Column | str) -> Column:
    """The value when finite, else null: NaN and both infinities become null."""
    x = _col(c)
    return F.when(is_finite(x), x)


# Hart's double-precision rational approximation of the standard normal CDF,
# as published by G. West, "Better approximations to cumulative normal
# functions" (2005). Numerator and denominator coefficients, highest power first.
_HART_NUM = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
_HART_DEN = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
_HART_SWITCH = 7.07106781186547
_HART_CUTOFF = 37.0
_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _horner(coefficients, x: Column) -> Column:
    acc = F.lit(coefficients[0])
    for c in coefficients[1:]:
        acc = acc * x + F.lit(c)
    return acc


def plain_norm_cdf(x: Column, size: Column | None = None) -> Column:
    """The normal CDF written out in full; ``x`` should be a column or lambda variable.

    The argument appears about twenty times in the expression, so pass a
    bound value, not a formula; :func:`norm_cdf` binds it for you. So does ``size``,
    the absolute value of ``x`` if the caller has it.
    """
    return _norm_cdf(x, size)


def _norm_cdf(x: Column, size: Column | None = None) -> Column:
    ax = F.abs(x) if size is None else size
    e = F.exp(-ax * ax * 0.5)
    near = e * _horner(_HART_NUM, ax) / _horner(_HART_DEN, ax)
    # Continued fraction of the Mills ratio, evaluated from the innermost term out.
    cont = ax + 0.65
    for k in (4.0, 3.0, 2.0, 1.0):
        cont = ax + k / cont
    far = e / cont / _SQRT_2PI
    tail = (
        F.when(ax > _HART_CUTOFF, F.lit(0.0))
        .when(ax < _HART_SWITCH, near)
        .otherwise(far)
    )
    return F.when(x > 0, 1.0 - tail).otherwise(tail)


def norm_cdf(c: Column | str) -> Column:
    """Standard normal CDF, accurate to about 1e-15, as plain arithmetic."""
    return let(_col(c), lambda x: _norm_cdf(x))


def norm_cdf_py(x: float) -> float:
    """Scalar normal CDF for tests and local checks."""
    return 0.5 * math.erfc(-x / math.sqrt(2.0))

"""Spectral vegetation indices as Column expressions.

Bands arrive as integer digital numbers (reflectance x 10000). They are cast
to double and divided by ``scale`` before the formula. The EVI and MSAVI2
constants are meant for 0..1 reflectance; with the default ``scale=1`` they
are applied to raw digital numbers. A null
band, a zero denominator or a negative square-root argument gives NULL,
never NaN or an error.
"""

from __future__ import annotations

import ast
import warnings
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def band(name: str, scale: float = 1.0) -> Column:
    c = F.col(name).cast("double")
    return c if scale == 1 else c / F.lit(float(scale))


def normalized_difference(a: Column, b: Column) -> Column:
    return F.try_divide(a - b, a + b)


def ndvi(scale: float = 1.0) -> Column:
    return normalized_difference(band("b8", scale), band("b4", scale))


def ndre(scale: float = 1.0) -> Column:
    return normalized_difference(band("b8", scale), band("b5", scale))


def gndvi(scale: float = 1.0) -> Column:
    return normalized_difference(band("b8", scale), band("b3", scale))


def evi(scale: float = 1.0) -> Column:
    b8, b4, b2 = band("b8", scale), band("b4", scale), band("b2", scale)
    return F.try_divide(F.lit(2.5) * (b8 - b4), b8 + F.lit(6.0) * b4 - F.lit(7.5) * b2 + F.lit(1.0))


def msavi2(scale: float = 1.0) -> Column:
    b8, b4 = band("b8", scale), band("b4", scale)
    lin = F.lit(2.0) * b8 + F.lit(1.0)
    radicand = lin * lin - F.lit(8.0) * (b8 - b4)
    return F.when(radicand >= 0, (lin - F.sqrt(radicand)) / F.lit(2.0))


def gcvi(scale: float = 1.0) -> Column:
    return F.try_divide(band("b8", scale), band("b3", scale)) - F.lit(1.0)


INDEX_FUNCTIONS: dict[str, Callable[[float], Column]] = {
    "NDVI": ndvi,
    "NDRE": ndre,
    "EVI": evi,
    "GNDVI": gndvi,
    "MSAVI2": msavi2,
    "GCVI": gcvi,
}

DEFAULT_INDICES = ("NDVI", "NDRE", "EVI", "GNDVI", "MSAVI2")


BANDS = frozenset(["b2", "b3", "b4", "b5", "b6", "b7", "b8", "b8a", "b11", "b12"])


def band_formula(formula: str, bands: Mapping[str, str]) -> Column:
    """An expression such as ``"(NIR / GREEN) - 1"`` over bands as doubles.

    A formula holds numbers, variables, + - * / and parentheses; ``bands``
    names the band of each variable. Anything else is an error. A null band
    or a zero denominator gives null.
    """
    steps = {ast.Add: lambda a, b: a + b, ast.Sub: lambda a, b: a - b, ast.Mult: lambda a, b: a * b, ast.Div: F.try_divide}

    def column(node: ast.expr) -> Column:
        if isinstance(node, ast.BinOp) and type(node.op) in steps:
            return steps[type(node.op)](column(node.left), column(node.right))
        if isinstance(node, ast.UnaryOp) and isinstance(node.op, ast.USub):
            return -column(node.operand)
        if isinstance(node, ast.Constant) and type(node.value) in (int, float):
            return F.lit(float(node.value))
        if isinstance(node, ast.Name) and bands.get(node.id) in BANDS:
            return band(bands[node.id])
        raise ValueError(f"{ast.unparse(node)!r} in {formula!r} is no number, known band or operation")

    return column(ast.parse(formula.strip(), mode="eval").body)


def add_indices(
    df: DataFrame,
    indices: Iterable[str] = DEFAULT_INDICES,
    scale: float = 1.0,
    lower_case: bool = True,
) -> DataFrame:
    """Append index columns in one projection. Unknown names warn and are skipped."""
    cols = {}
    for name in indices:
        if name.upper() not in INDEX_FUNCTIONS:
            warnings.warn(f"unknown index {name!r} skipped", stacklevel=2)
            continue
        out = name.lower() if lower_case else name.upper()
        if out in df.columns:
            continue
        cols[out] = INDEX_FUNCTIONS[name.upper()](scale)
    return df.withColumns(cols) if cols else df

"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them calls back into Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional point and digits.
PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def named(column: str) -> Column:
    """The column with exactly this name, whatever characters (full stops, backticks) it holds."""
    return F.col("`" + column.replace("`", "``") + "`")


def nan_to_null(c: str | Column) -> Column:
    """NaN means missing: turn it into SQL NULL."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def is_missing(c: str | Column, numeric: bool) -> Column:
    """NULL, or NaN for a floating column."""
    c = col_of(c)
    return (c.isNull() | F.isnan(c)) if numeric else c.isNull()


def safe_divide(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when den is 0 or either side is NULL."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def parse_plain_number(c: str | Column) -> Column:
    """The text as a double when it is a plain number, else NULL."""
    c = col_of(c)
    return F.when(c.rlike(PLAIN_NUMBER), c.cast("double"))


def repair_quoted_number(c: str | Column, low: float = 1.0, high: float = 5.0,
                         check_range: bool = True) -> Column:
    """Repair numbers that arrive as text with stray quotes, spaces or junk.

    A plain number is taken as is, without a range check.  Anything else has its
    outer white space trimmed, then surrounding double quotes, then surrounding
    single quotes removed; the rest must be a plain number inside [low, high],
    otherwise the result is NULL.
    """
    c = col_of(c)
    stripped = F.btrim(F.btrim(F.btrim(c, F.lit(" \t\n\r\f\v")), F.lit('"')), F.lit("'"))
    repaired = parse_plain_number(stripped)
    if check_range:
        repaired = F.when(repaired.between(low, high), repaired)
    return F.when(c.rlike(PLAIN_NUMBER), c.cast("double")).otherwise(repaired)


def encode_label(c: str | Column, positive: str = "Yes", negative: str = "No",
                 strict: bool = False) -> Column:
    """Text label to 0/1; strict mode raises an error naming any other value."""
    c = col_of(c)
    if not strict:
        return F.when(c == positive, F.lit(1)).otherwise(F.lit(0)).cast("int")
    bad = F.concat(F.lit("label value outside {%s, %s}: " % (negative, positive)),
                   F.coalesce(c, F.lit("NULL")))
    return (F.when(c == positive, F.lit(1))
            .when(c == negative, F.lit(0))
            .otherwise(F.raise_error(bad).cast("int"))).cast("int")


def right_closed_bins(c: str | Column, edges: Sequence[float | Column],
                      labels: Sequence[str], open_top: bool = True) -> Column:
    """Label the value by right-closed bins (e0, e1], (e1, e2], ...

    With ``open_top`` the last label covers everything above the last edge.
    A value at or below the first edge, or NULL, gets NULL.  With repeated
    edges the first bin that contains the value wins.
    """
    c = col_of(c)
    edges = [e if isinstance(e, Column) else F.lit(float(e)) for e in edges]
    expr = None
    bounded = len(labels) - 1 if open_top else len(labels)
    for i in range(bounded):
        cond = (c > edges[i]) & (c <= edges[i + 1])
        expr = F.when(cond, F.lit(labels[i])) if expr is None else expr.when(cond, F.lit(labels[i]))
    if open_top:
        cond = c > edges[len(labels) - 1]
        expr = F.when(cond, F.lit(labels[-1])) if expr is None else expr.when(cond, F.lit(labels[-1]))
    return expr


def number_text(c: str | Column) -> Column:
    """A number as text, whole values without a trailing '.0'."""
    c = col_of(c)
    d = c.cast("double")
    return F.when(d == F.floor(d), F.floor(d).cast("bigint").cast("string")).otherwise(d.cast("string"))


def row_hash(seed: int, *cols: str | Column) -> Column:
    """A 64-bit hash of the given columns under a seed; the same input always hashes alike."""
    return F.xxhash64(F.lit(int(seed)), *[col_of(c) for c in cols])


def cutoff_prediction(score: str | Column, cutoff: float | Column) -> Column:
    """1 when score >= cutoff, 0 below, NULL for a NULL or NaN score."""
    s = col_of(score)
    t = cutoff if isinstance(cutoff, Column) else F.lit(float(cutoff))
    return F.when(s.isNull() | F.isnan(s), F.lit(None)).when(s >= t, F.lit(1)).otherwise(F.lit(0)).cast("int")

"""Keep one row per key by an explicit ordering.

Both helpers filter directly on ``row_number() == 1``. Catalyst turns that into
a ``WindowGroupLimit`` that keeps only the best row per key on each map task
before the shuffle, so a key with many versions does not ship them all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__rn"


def first_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``order``. Rows with a NULL key are dropped."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.dropna(subset=list(keys)).withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def tie_break(df: DataFrame, exclude: Sequence[str]) -> list[Column]:
    """Ascending, NULLs-last ordering on every column not in ``exclude``, in column order.

    Appended to a ranking, it makes the choice among otherwise equal rows
    deterministic. Struct columns are left out.
    """
    skip = set(exclude)
    return [
        F.col(f.name).asc_nulls_last()
        for f in df.schema.fields
        if f.name not in skip and f.dataType.typeName() != "struct"
    ]


def latest_by_key(
    df: DataFrame,
    key: str,
    newest_first: Sequence[str],
    exclude_from_ties: Sequence[str] = (),
) -> DataFrame:
    """The latest version of each non-NULL key.

    Rows are ranked by ``newest_first`` descending with NULLs last, then by the
    remaining columns ascending with NULLs last, so exact repeats collapse and
    the result does not depend on row order.
    """
    order = [F.col(c).desc_nulls_last() for c in newest_first]
    order += tie_break(df, [key, *newest_first, *exclude_from_ties])
    return first_by_key(df, [key], order)

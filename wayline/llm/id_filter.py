"""Leave the texts of most unneeded documents out of a shuffle.

A join that needs the texts of some documents would shuffle all of them. Before it, ids are
hashed to a fixed number of cells, and the occupied cells, whose number has that bound, are
broadcast. Rows of other cells cannot match. A large share of needed ids merely saves less.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELLS = 1 << 18


def possible_matches(df: DataFrame, ids: DataFrame, column: str = "id", cells: int = CELLS) -> DataFrame:
    """Rows of ``df`` whose ``column`` may be among ``ids[column]``: all that are, and some
    others."""
    cell = F.pmod(F.xxhash64(column), F.lit(cells))
    occupied = ids.select(cell.alias("_cell")).distinct()
    return df.join(F.broadcast(occupied), cell == F.col("_cell"), "left_semi")

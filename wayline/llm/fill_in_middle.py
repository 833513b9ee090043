"""Fill-in-the-middle texts: a document's middle is moved to its end, behind markers.

A text is cut at two ranks of its units (words of ASCII letters, and every other character
by itself). An indexable skip list over the units leads from a rank to the place in the
text: every link carries how many units and how many code points it spans, and the descent
adds them up until the rank is reached.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LANE_SHARE = 8
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"

CUTS = "units long, prefix_chars long, middle_chars long"


class UnitList:
    """An indexable skip list over the units of one text.

    The lowest lane links each unit to the next. About one in ``LANE_SHARE`` nodes of a lane
    also stands in the lane above, drawn at random, where its link spans all nodes up to the
    next one there. A lane holds, per node, the units and code points that its link spans and
    the node's place in the lane below.
    """

    def __init__(self, widths: np.ndarray, draws: np.random.Generator):
        self.units = len(widths)
        units, points, below = np.ones(len(widths), np.int64), widths, np.arange(len(widths) + 1)
        self.lanes = [(units, points, below)]
        while len(units) > LANE_SHARE:
            raised = draws.random(len(units)) < 1 / LANE_SHARE
            raised[0] = True
            below = np.append(np.flatnonzero(raised), len(units))
            units, points = np.add.reduceat(units, below[:-1]), np.add.reduceat(points, below[:-1])
            self.lanes.append((units, points, below))

    def points_before(self, rank: int) -> int:
        """Code points of the first ``rank`` units."""
        node = passed = place = 0
        for units, points, below in reversed(self.lanes):
            while node < len(units) and passed + units[node] <= rank:
                passed += units[node]
                place += points[node]
                node += 1
            node = below[node]
        return int(place)


def unit_widths(text: str) -> np.ndarray:
    """Code points of each unit: a run of ASCII letters, or one other character."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = ((codes | 32) >= 97) & ((codes | 32) <= 122)
    opens = ~letter
    opens[1:] |= ~letter[:-1]
    opens[:1] = True
    return np.diff(np.flatnonzero(opens), append=len(codes))


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    """Number of units of each text, and the code points before and between its two cuts."""
    draws, rows = np.random.default_rng(0), np.zeros((3, len(texts)), np.int64)
    for row, (text, a, b) in enumerate(zip(texts, first.to_numpy(), second.to_numpy())):
        units = UnitList(unit_widths(text.as_py()), draws)
        ranks = sorted((int(a) % (units.units + 1), int(b) % (units.units + 1)))
        start, end = map(units.points_before, ranks)
        rows[:, row] = units.units, start, end - start
    return pa.StructArray.from_arrays([pa.array(c) for c in rows], ["units", "prefix_chars", "middle_chars"])


def _draw(number: int, seed: int) -> Column:
    """The ``number``-th 32-bit draw of a document, the same in every run."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    return F.conv(F.substring(digest, 8 * number + 1, 8), 16, 10).cast("long")


def fill_in_middle(documents: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Documents with rearranged ``text`` and a column ``fim`` that says how.

    ``fim.form`` is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or
    ``plain`` (unchanged); ``fim.units`` is the number of units, and ``fim.prefix_chars`` and
    ``fim.middle_chars`` the code points of two parts, null if plain. Cuts and form depend on
    ``doc_id`` and ``seed`` alone. Empty texts, and texts that hold one of the markers, stay
    plain. A null text counts as empty, a null id as an empty id; repeated rows are treated
    alike. All columns stay; one named ``fim`` is replaced.
    """
    cuts = F.arrow_udf(_cuts, CUTS)
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = documents.withColumn("text", text).withColumn("fim", cuts("text", _draw(0, seed), _draw(1, seed)))
    marked = F.col("text").contains(PREFIX) | F.col("text").contains(SUFFIX) | F.col("text").contains(MIDDLE)
    plain = (F.col("text") == "") | marked | (_draw(2, seed) % 100 >= 100 - plain_percent)
    form = F.when(plain, "plain").when(_draw(3, seed) % 100 < suffix_first_percent, "spm").otherwise("psm")
    a, m = F.col("fim.prefix_chars").cast("int"), F.col("fim.middle_chars").cast("int")
    prefix, middle = F.substring("text", F.lit(1), a), F.substring("text", a + 1, m)
    suffix = F.substring("text", a + m + 1, F.length("text"))
    moved = F.when(F.col("fim.form") == "psm", F.concat(F.lit(PREFIX), prefix, F.lit(SUFFIX), suffix, F.lit(MIDDLE), middle))
    moved = moved.when(F.col("fim.form") == "spm", F.concat(F.lit(SUFFIX), suffix, F.lit(PREFIX), prefix, F.lit(MIDDLE), middle))
    shape = F.struct("fim.units", form.alias("form"), *[F.when(form != "plain", F.col(f"fim.{c}")).alias(c) for c in ("prefix_chars", "middle_chars")])
    return cut.withColumn("fim", shape).withColumn("text", moved.otherwise(F.col("text")))


def original_text(text: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form."""
    parts = F.split(text, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    ordered = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    restored = F.when(form == "plain", text)
    for name, places in ordered.items():
        restored = restored.when(form == name, F.concat(*[F.get(parts, k) for k in places]))
    return restored


def document_middles(spark, data_dir: str) -> DataFrame:
    """Form and cuts of all ``documents``, with digests of the new and the restored text."""
    moved = fill_in_middle(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    return moved.select(
        "doc_id", F.col("fim.units").alias("n"), "fim.form", "fim.prefix_chars", "fim.middle_chars",
        F.sha2("text", 256).alias("output_sha256"), F.sha2(original_text(F.col("text"), F.col("fim.form")), 256).alias("restored_sha256"),
    )

"""Fill-in-the-middle examples: a model learns to write the part between a prefix and a suffix.

Every text is cut at two places into prefix, middle and suffix, which are written out of order between markers: ``psm``
puts the suffix before the middle, ``spm`` starts with the suffix. Both cuts are drawn from a hash of the row's id, so a rerun, or a
lost executor, gives the same examples. ``restore_text`` gives back the exact text.

Null texts count as empty. Empty texts and texts that hold a marker stay ``plain``, as do a share of all others. Null ids are drawn
like an empty id, and repeated rows are cut alike. All input columns are kept, except where a column has the name of a new one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmap.llm.boundaries import BoundarySet

#: Markers before prefix, suffix and middle.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def unit_starts(data: np.ndarray, unit: str) -> np.ndarray:
    """Marks where a text in UTF-8 may be cut: before every ``char``, ``word`` or ``line``, and at its end."""
    marks = np.ones(len(data) + 1, bool)
    if unit == "char":
        marks[:-1] = data & 0xC0 != 0x80
    elif unit == "word":
        space = SPACES[data]
        marks[1:-1] = space[:-1] & ~space[1:]
    elif unit == "line":
        marks[1:-1] = data[:-1] == 10
    else:
        raise ValueError(f"unknown unit {unit!r}: use char, word or line")
    return marks


def cut_text(text: bytes, draws: tuple[int, int], unit: str) -> dict:
    """The three parts of ``text``, cut after ``draws`` units each (modulo one more than there are)."""
    cuts = BoundarySet(unit_starts(np.frombuffer(text, np.uint8), unit))
    first, second = sorted(draw % len(cuts) for draw in draws)
    a, b = cuts.select(first), cuts.select(second)
    return {"units": len(cuts) - 1, "prefix_units": first, "middle_units": second - first,
            "prefix": text[:a].decode(), "middle": text[a:b].decode(), "suffix": text[b:].decode()}


def fill_in_middle(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 1, unit: str = "char", percent: int = 90,
                   spm_percent: int = 20) -> DataFrame:
    """``docs`` with ``example``, its ``form`` (plain, psm or spm), ``units`` of the text, ``prefix_units`` and ``middle_units``.

    ``percent`` of the texts are cut, and ``spm_percent`` of those start with the suffix.
    """
    fields = "units long, prefix_units long, middle_units long, prefix string, middle string, suffix string"
    struct = pa.struct([(f.split()[0], pa.int64() if f.endswith("long") else pa.string()) for f in fields.split(", ")])

    @F.arrow_udf(f"struct<{fields.replace(' ', ':').replace(',:', ',')}>")
    def cut(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for texts, first, second in batches:
            rows = zip(texts.cast(pa.large_binary()), first.to_pylist(), second.to_pylist(), strict=True)
            yield pa.array((cut_text(text.as_py(), (a, b), unit) for text, a, b in rows), struct)

    text = F.coalesce(F.col(text_col), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    marked = F.lit(False)
    for marker in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(text, F.lit(marker))
    form = F.when((text == "") | marked | (draws[2] % 100 >= percent), "plain").when(draws[3] % 100 < spm_percent, "spm").otherwise("psm")
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), form.alias("form"), cut(text, draws[0], draws[1]).alias("part"))
    psm = F.concat(F.lit(PREFIX), F.col("part.prefix"), F.lit(SUFFIX), F.col("part.suffix"), F.lit(MIDDLE), F.col("part.middle"))
    spm = F.concat(F.lit(SUFFIX), F.col("part.suffix"), F.lit(PREFIX), F.col("part.prefix"), F.lit(MIDDLE), F.col("part.middle"))
    plain = F.col("form") == "plain"
    new = {"example": F.when(plain, F.col("text")).when(F.col("form") == "psm", psm).otherwise(spm), "form": F.col("form"),
           "units": F.col("part.units"), "prefix_units": F.when(~plain, F.col("part.prefix_units")),
           "middle_units": F.when(~plain, F.col("part.middle_units"))}
    kept = [F.col("row")[name].alias(name) for name in docs.columns if name not in new]
    return rows.select(*kept, *[value.alias(name) for name, value in new.items()])


def restore_text(example: Column, form: Column) -> Column:
    """The text that ``example`` was made from."""
    parts = F.split(example, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", example).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))

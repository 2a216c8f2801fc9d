"""How far apart the wording of sources is, and which terms set a source apart.

The counts of terms by group form a matrix that is mostly empty: a group is one source of one language. It is cut into tiles of terms, and
every tile into quadrants, down to small leaves. Two groups are compared by going down their quadrants together: where both are empty, every term
differs by the same amount, so the whole quadrant is priced at once; only leaves with counts are compared term by term.

Rates are whole numbers (parts of a billion) from exact arithmetic, so results do not depend on how rows are spread.

Null texts, languages and sources count as empty strings. Groups without terms, and empty texts, take part with the rates of unseen
terms. Repeated rows count as often as they stand there. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pointmap.llm.wordhash import text_blocks
from pointmap.session import materialize

#: Terms are runs of letters and bytes of other scripts; A-Z count as a-z.
LETTERS = np.full(256, 32, np.uint8)
LETTERS[[*range(97, 123), *range(128, 256)]] = [*range(97, 123), *range(128, 256)]
LETTERS[65:91] = range(97, 123)
#: Bytes of text counted at once.
BLOCK_BYTES = 16 << 20
#: Terms in one tile, groups in one strip, and the side of a leaf.
TILE_TERMS = 1024
STRIP_GROUPS = 256
LEAF = 16
#: Added to every count, so that unseen terms have a rate too.
PRIOR = 5
UNIT = 1_000_000_000


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, docs): occurrences of every term in every group, and documents with it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            group = pa.StructArray.from_arrays(batch.columns[:2], names=["lang", "source"])
            group_no = pc.binary_join_element_wise(*batch.columns[:2], "\0").dictionary_encode().indices.to_numpy()
            for data, offsets in text_blocks(batch.column(2), BLOCK_BYTES):
                n = len(offsets) - 1
                texts = pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(LETTERS[data]))
                words = pc.split_pattern(texts, " ")
                row = np.repeat(np.arange(first, first + n), words.value_lengths().to_numpy())
                words = words.flatten().dictionary_encode()
                size = len(words.dictionary)
                # One number for each pair of a document and a term, then one for each pair of a group and a term.
                pairs, times = np.unique(row * size + words.indices.to_numpy(), return_counts=True)
                keys = group_no[pairs // size].astype(np.int64) * size + pairs % size
                order = np.argsort(keys, kind="stable")
                starts = np.flatnonzero(np.diff(keys[order], prepend=-1))
                one = pairs[order][starts]
                if len(starts):
                    own, term = group.take(pa.array(one // size)), words.dictionary.take(pa.array(one % size))
                    found = pa.table([own.field("lang"), own.field("source"), term, np.add.reduceat(times[order], starts),
                                      np.diff(starts, append=len(keys))], schema.names)
                    yield from found.filter(pc.field("term") != "").cast(schema).combine_chunks().to_batches()
                first += n

    schema = pa.schema([("lang", pa.string()), ("source", pa.string()), ("term", pa.string()), ("n", pa.int64()), ("docs", pa.int64())])
    counted = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def rate(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(UNIT (n + PRIOR) / (total + PRIOR terms)), exactly."""
    whole = [c.cast("decimal(19,0)") for c in (n + PRIOR, total + PRIOR * terms)]
    return F.call_function("div", whole[0] * F.lit(UNIT).cast("decimal(10,0)"), whole[1]) + 1


class WordingAudit:
    """Rates of all kept terms in every group of ``docs`` (lang, source, text); a language keeps terms of ``min_docs`` documents."""

    def __init__(self, docs: DataFrame, min_docs: int = 30) -> None:
        docs = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
        counts = materialize(term_counts(docs))
        kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
        kept = materialize(kept.drop("docs"))
        langs = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
        tile = F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TILE_TERMS)).cast("int")
        kept = kept.join(langs.select("lang", "terms"), "lang").select("lang", "term", "lang_n", tile.alias("tile"))
        self.tiles = kept.groupBy("lang", "tile").agg(F.count("*").cast("int").alias("width"))
        cells = counts.drop("docs").join(kept, ["lang", "term"])
        totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"))
        groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
        groups = groups.na.fill(0, ["total", "terms", "lang_total"]).withColumn(
            "unseen", F.when(F.col("terms") > 0, rate(F.lit(0), F.col("total"), F.col("terms"))).otherwise(0))
        strips = groups.groupBy("lang").agg(F.ceil(F.count("*") / STRIP_GROUPS).cast("int").alias("strips"))
        self.groups = materialize(groups.join(strips, "lang").withColumn("strip", F.pmod(F.xxhash64("source"), F.col("strips")).cast("int")))
        self.cells = materialize(cells.join(self.groups, ["lang", "source"]).select(
            "lang", "source", "term", "tile", "strip", "strips", rate(F.col("n"), F.col("total"), F.col("terms")).alias("rate"),
            rate(F.col("lang_n"), F.col("lang_total"), F.col("terms")).alias("lang_rate")))

    def distinctive_terms(self, top: int = 50) -> DataFrame:
        """(lang, source, item, value, rank): terms that a group uses more than its language does, by the excess."""
        found = self.cells.where("rate > lang_rate").select("lang", "source", F.col("term").alias("item"), (F.col("rate") - F.col("lang_rate")).alias("value"))
        return _ranked(found).where(F.col("rank") <= top)

    def distances(self) -> DataFrame:
        """(lang, source, item, value, rank): every other source of the language, by the sum of differences over all kept terms."""
        cells = self.cells.select("lang", "tile", "strip", "strips", "source", "term", "rate", F.lit(0).alias("width"))
        # Every tile also lists all groups, with the rate of their unseen terms and the number of its terms.
        listed = self.groups.join(self.tiles, "lang", "left").select(
            "lang", F.coalesce("tile", F.lit(0)).alias("tile"), "strip", "strips", "source", F.lit(None).cast("string").alias("term"),
            F.col("unseen").alias("rate"), F.coalesce("width", F.lit(0)).alias("width"))
        # A pair of strips meets in one task for each tile; with few sources there is one strip.
        meeting = F.explode(F.transform(F.sequence(F.lit(0), F.col("strips") - 1), lambda other: F.struct(
            F.least("strip", other).alias("a"), F.greatest("strip", other).alias("b"))))
        both = cells.unionByName(listed).withColumn("pair", meeting)
        sums = both.groupBy("lang", "tile", "pair").applyInArrow(compare_tile, "lang string, source string, item string, value long")
        return _ranked(sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def _ranked(found: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return found.withColumn("rank", F.row_number().over(order))


class QuadTree:
    """Rates of the groups (rows) and terms (columns) of a tile; ``unseen`` is each row's rate where nothing was counted.

    ``filled[level]`` marks the quadrants with counts, from leaves of LEAF x LEAF up to the whole tile.
    """

    def __init__(self, rates: np.ndarray, counted: np.ndarray, unseen: np.ndarray) -> None:
        self.rates, self.unseen = rates, unseen
        leaves = 1 << max(0, (-(-max(rates.shape) // LEAF) - 1).bit_length())
        grown = np.zeros((leaves * LEAF, leaves * LEAF), bool)
        grown[:counted.shape[0], :counted.shape[1]] = counted
        self.filled = [grown.reshape(leaves, LEAF, leaves, LEAF).any(axis=(1, 3))]
        while len(self.filled[-1]) > 1:
            half = len(self.filled[-1]) // 2
            self.filled.append(self.filled[-1].reshape(half, 2, half, 2).any(axis=(1, 3)))

    def differences(self) -> np.ndarray:
        """Sum over all terms of the absolute difference, for each pair of rows."""
        out = np.zeros((len(self.rates), len(self.rates)), np.int64)
        self._compare(out, len(self.filled) - 1, 0, 0, 0)
        return np.triu(out) + np.triu(out, 1).T

    def _compare(self, out: np.ndarray, level: int, a: int, b: int, terms: int) -> None:
        side = LEAF << level
        rows_a, rows_b = slice(a * side, (a + 1) * side), slice(b * side, (b + 1) * side)
        width = min(self.rates.shape[1] - terms * side, side)
        if width <= 0 or b * side >= len(self.rates):
            return
        if not (self.filled[level][a, terms] or self.filled[level][b, terms]):
            out[rows_a, rows_b] += width * np.abs(self.unseen[rows_a, None] - self.unseen[None, rows_b])
        elif level == 0:
            columns = slice(terms * side, terms * side + width)
            out[rows_a, rows_b] += np.abs(self.rates[rows_a, None, columns] - self.rates[None, rows_b, columns]).sum(axis=2)
        else:
            for left, right in ((0, 0), (0, 1), (1, 0), (1, 1)):
                if 2 * a + left <= 2 * b + right:
                    for half in (0, 1):
                        self._compare(out, level - 1, 2 * a + left, 2 * b + right, 2 * terms + half)


def compare_tile(cells: pa.Table) -> pa.Table:
    """Differences between the groups of two strips over the terms of one tile."""
    listed = pc.is_null(cells["term"])
    groups, counts = cells.filter(listed).sort_by("source"), cells.filter(pc.invert(listed))
    terms = counts["term"].unique()
    row = pc.index_in(counts["source"], groups["source"].combine_chunks()).to_numpy()
    column = pc.index_in(counts["term"], terms).to_numpy()
    unseen = groups["rate"].to_numpy()
    rates = np.repeat(unseen[:, None], groups["width"][0].as_py(), axis=1)
    counted = np.zeros(rates.shape, bool)
    rates[row, column], counted[row, column] = counts["rate"].to_numpy(), True
    # Groups and terms with many counts stand together, which leaves large quadrants empty.
    by_group, by_term = np.argsort(-counted.sum(1), kind="stable"), np.argsort(-counted.sum(0), kind="stable")
    tree = QuadTree(rates[np.ix_(by_group, by_term)], counted[np.ix_(by_group, by_term)], unseen[by_group])
    sums = np.empty((len(unseen), len(unseen)), np.int64)
    sums[np.ix_(by_group, by_group)] = tree.differences()
    strips, pair = groups["strip"].to_numpy(), cells["pair"][0].as_py()
    a, b = np.nonzero((strips[:, None] == pair["a"]) & (strips[None, :] == pair["b"]) | (strips[:, None] == pair["b"]) & (strips[None, :] == pair["a"]))
    a, b = a[a != b], b[a != b]
    return pa.table({"lang": cells["lang"].take(np.zeros(len(a), np.int64)), "source": groups["source"].take(a), "item": groups["source"].take(b), "value": sums[a, b]})

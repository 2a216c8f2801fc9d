"""Passages of test items inside training documents, found through a positional inverted index.

The index is distributed by document: every task keeps, for a block of whole documents, the sorted positions
at which each word of the test items stands. A window of consecutive item words is looked up from its rarest word
in the block: that word's positions, shifted by its place in the window, are the candidates, and the lists of the
other words, from rare to common, are intersected with them. Windows with a word that the block lacks cost one
look-up. A proximity match needs an item's most particular words near each other in any order, which also catches
reworded copies; it is reported, but does not count as contamination.

The test items are read in parts of at most ``part_bytes`` of text, so what is sent to the executors has a fixed
bound. Nulls and empty texts have no words: such documents are clean and such items never match. Repeated
documents get equal results, repeated items count once, and without items every document is clean. All columns of the
documents are kept, except those named like an added one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmap.llm.toxicity import LETTERS
from pointmap.llm.wordhash import text_blocks, word_hashes

FOUND = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,items:array<string>,near:array<string>>"
ANY = -1  # fills windows of short items
CANDIDATES = 1 << 20


class Items:
    """Windows and particular words of the test items, with words as numbers in a sorted vocabulary."""

    def __init__(self, ids: list[str], texts: list[str | None], window: int, particular: int):
        self.ids, self.window = np.array(ids, object), window
        words, item = [], []
        at = 0
        for data, offsets in text_blocks(pa.array(texts, pa.string())):
            h, text = word_hashes(data, offsets, LETTERS)
            words.append(h)
            item.append(text + at)
            at += len(offsets) - 1
        words, item = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (words, item))
        self.vocabulary, terms = np.unique(words.astype(np.uint64), return_inverse=True)
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.vocabulary >> np.uint64(44)] = True
        windows, owners, self.keys = [], [], np.full((len(ids), particular), ANY, np.int64)
        items_of = np.bincount(np.unique(np.stack([item, terms]), axis=1)[1].astype(np.int64), minlength=len(self.vocabulary))
        cuts = np.searchsorted(item, np.arange(len(ids) + 1))
        self.lengths = np.diff(cuts)
        for i in range(len(ids)):
            own = terms[cuts[i]:cuts[i + 1]]
            if len(own):
                padded = np.r_[own, np.full(max(0, window - len(own)), ANY)]
                windows.append(np.lib.stride_tricks.sliding_window_view(padded, window))
                owners.append(np.full(len(windows[-1]), i))
                rare = np.unique(own)
                rare = rare[np.argsort(items_of[rare], kind="stable")][:particular]
                self.keys[i, :len(rare)] = rare
        windows = np.concatenate(windows) if windows else np.zeros((0, window), np.int64)
        owners = np.concatenate(owners) if owners else np.zeros(0, np.int64)
        both = np.unique(np.c_[owners, windows], axis=0)
        self.owners, self.windows = both[:, 0], both[:, 1:]


def _expand(counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers repeated ``counts`` times with a counter within each row, in pieces of bounded size."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    for first in range(0, total, CANDIDATES):
        k = np.arange(first, min(total, first + CANDIDATES))
        row = np.searchsorted(ends, k, "right")
        yield row, k - (ends[row] - counts[row])


def _search(items: Items, data: np.ndarray, offsets: np.ndarray, slack: int) -> tuple:
    """Matches in one block of texts: word counts, starts and lengths of found windows, pairs of text and item."""
    h, text = word_hashes(data, offsets, LETTERS)
    n_words = np.bincount(text, minlength=len(offsets) - 1)
    where = np.flatnonzero(items.filter[h >> np.uint64(44)])
    term = np.searchsorted(items.vocabulary, h[where])
    known = items.vocabulary[np.minimum(term, len(items.vocabulary) - 1)] == h[where]
    where, term = where[known], term[known]
    term_at = np.full(len(h) + items.window, -2, np.int32)
    term_at[where] = term
    order = np.argsort(term, kind="stable")
    positions = where[order]
    count = np.bincount(term, minlength=len(items.vocabulary) + 1)  # the last place stands for ANY
    first = np.cumsum(count) - count
    count[ANY] = len(h) + 1

    present = np.flatnonzero((count[items.windows] > 0).all(axis=1))
    windows = items.windows[present]
    by_rarity = np.argsort(count[windows], axis=1)
    row = np.arange(len(windows))
    rarest = windows[row, by_rarity[:, 0]]
    length = (windows != ANY).sum(axis=1)
    starts, owners, lengths = [], [], []
    for w, k in _expand(count[rarest]):
        start = positions[first[rarest[w]] + k] - by_rarity[w, 0]
        fits = start >= 0
        w, start = w[fits], start[fits]
        for rank in range(1, items.window):
            place = by_rarity[w, rank]
            wanted = windows[w, place]
            fits = (wanted == ANY) | (term_at[start + place] == wanted)
            w, start = w[fits], start[fits]
        fits = text[start] == text[start + length[w] - 1]
        starts.append(start[fits])
        owners.append(items.owners[present[w[fits]]])
        lengths.append(length[w[fits]])
    starts, owners, lengths = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, owners, lengths))

    present = np.flatnonzero((count[items.keys] > 0).all(axis=1) & (items.keys[:, 0] != ANY))
    keys = items.keys[present]
    rarest = keys[np.arange(len(keys)), np.argmin(count[keys], axis=1)] if len(keys) else keys[:, 0]
    reach = items.lengths[present] + slack
    stride = len(h) + 1
    listed = term[order] * stride + positions
    near = [np.zeros((2, 0), np.int64)]
    for w, k in _expand(count[rarest]):
        at = positions[first[rarest[w]] + k]
        lo, hi = np.maximum(at - reach[w], np.searchsorted(text, text[at])), at + reach[w]
        for c in range(keys.shape[1]):
            wanted = keys[w, c]
            found = np.searchsorted(listed, wanted * stride + lo)
            place = listed[np.minimum(found, len(listed) - 1)]
            inside = (place >= wanted * stride + lo) & (place <= wanted * stride + np.minimum(hi, stride - 1))
            inside &= text[np.where(inside, place - wanted * stride, 0)] == text[at]
            fits = (wanted == ANY) | inside
            w, at, lo, hi = w[fits], at[fits], lo[fits], hi[fits]
        near.append(np.stack([text[at], present[w]]))
    return n_words, text, starts, lengths, np.stack([text[starts], owners]), np.concatenate(near, axis=1)


def _per_text(pairs: np.ndarray, n: int, ids: np.ndarray) -> list[list[str]]:
    out: list[list[str]] = [[] for _ in range(n)]
    for t, i in np.unique(pairs, axis=1).T:
        out[t].append(ids[i])
    return [sorted(set(x)) for x in out]


def _lookup(items: Items, slack: int):
    @F.arrow_udf(FOUND)
    def look_up(texts: pa.Array) -> pa.Array:
        rows = []
        for data, offsets in text_blocks(texts):
            n = len(offsets) - 1
            n_words, text, starts, lengths, exact, near = _search(items, data, offsets, slack)
            begin = np.cumsum(n_words) - n_words
            change = np.zeros(len(text) + 1, np.int64)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + lengths, -1)
            hit = np.cumsum(change)[:-1] > 0
            new_text = np.r_[True, text[1:] != text[:-1]] if len(text) else np.zeros(0, bool)
            opens = np.flatnonzero(hit & (new_text | ~np.r_[False, hit[:-1]]))
            closes = np.flatnonzero(hit & np.r_[new_text[1:] | ~hit[1:], True]) + 1 if len(text) else opens
            hits: list[list[dict]] = [[] for _ in range(n)]
            for a, b in zip(opens, closes, strict=True):
                hits[text[a]].append({"start": int(a - begin[text[a]]), "end": int(b - begin[text[a]])})
            found, close = _per_text(exact, n, items.ids), _per_text(near, n, items.ids)
            rows += [{"n_words": int(n_words[i]), "hits": hits[i], "items": found[i], "near": close[i]} for i in range(n)]
        kind = pa.struct([("n_words", pa.int64()), ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
                          ("items", pa.list_(pa.string())), ("near", pa.list_(pa.string()))])
        return pa.array(rows, kind)

    return look_up


def _n_covered(hits: Column) -> Column:
    """Number of words inside any of the ``hits``, which may overlap."""
    def add(acc: Column, x: Column) -> Column:
        return F.struct((acc["n"] + F.greatest(x["end"] - F.greatest(x["start"], acc["upto"]), F.lit(0))).alias("n"),
                        F.greatest(acc["upto"], x["end"]).alias("upto"))

    return F.aggregate(F.array_sort(hits), F.struct(F.lit(0).alias("n"), F.lit(0).alias("upto")), add, lambda a: a["n"])


def find_test_items(docs: DataFrame, items: DataFrame, text_col: str = "text", window: int = 10, particular: int = 4,
                    slack: int = 10, part_bytes: int = 8 << 20) -> DataFrame:
    """Add to ``docs`` what they share with the test ``items`` (item_id, text).

    Added: n_words; hits, the word ranges inside any occurring window; n_hit, the words in them; item_ids, the
    items with an occurring window; near_item_ids, the items whose ``particular`` rarest words stand within the item's
    length plus ``slack`` words of each other. Items without an id are listed under an empty one.
    """
    items = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text").where("text is not null").distinct()
    size = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = max(1, -(-size // part_bytes))
    found = []
    docs = docs.drop("n_words", "hits", "n_hit", "item_ids", "near_item_ids")
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).orderBy("item_id", "text").collect()
        own = Items([r.item_id for r in rows], [r.text for r in rows], window, particular)
        found.append(f"found_{part}")
        docs = docs.withColumn(found[-1], _lookup(own, slack)(F.col(text_col)))

    def merged(field: str) -> Column:
        return F.concat(*[F.col(f)[field] for f in found])

    docs = docs.select(*[c for c in docs.columns if c not in found], F.col(found[0])["n_words"].alias("n_words"),
                       merged("hits").alias("hits"), F.array_sort(F.array_distinct(merged("items"))).alias("item_ids"),
                       F.array_sort(F.array_distinct(merged("near"))).alias("near_item_ids"))
    return docs.withColumn("n_hit", _n_covered(F.col("hits")).cast("long"))

"""Sampling a corpus to target shares of its sources, languages and topics.

Iterative proportional fitting rakes the token weights of all combinations of source, language and topic: it scales
them to the target shares of one margin after the other until all margins agree. Every value has its own target, however
small it is. A document is then kept with the probability that its combination calls for, decided by a hash of its id and
text, so repeated runs choose alike.

By default a value's target is its share of tokens raised to ``flatten`` and scaled to add up to 1, which evens out
dominant values; explicit shares may be given instead, and values that they do not list are left out of the sample.

No document is repeated, so a combination can give all its documents and no more. The larger the sample, the more
combinations are used up and the further it is from the targets; the kept share and the distance are logged.

Null sources and languages form a value of their own, null texts have no tokens and weigh like one token, repeated rows share
their fate, and an empty table gives no rows. All columns are kept, except those named like an added one.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmap.session import materialize

#: Words that point to a topic; a document has the topic with most different ones, ties in this order.
TOPICS = {
    "contact": ["address", "call", "contact", "email", "mail", "phone", "tel"],
    "legal": ["copyright", "licence", "license", "licensed", "permission", "reserved", "rights", "warranty"],
    "technical": ["class", "def", "function", "import", "key", "password", "return", "secret", "token"],
}
OTHER = "other"
#: Share of the tokens kept when no targets are given.
KEEP = 0.8
#: With targets, combinations with this share of the sample at most may fall short of them.
SPARE = 0.01
LOG = logging.getLogger(__name__)


def with_topic(docs: DataFrame, text: Column, topics: dict[str, list[str]] | None = None) -> DataFrame:
    """Add ``topic``: the one of which ``text`` holds most different words, or "other"."""
    lists = {name: F.array(*[F.lit(w) for w in words]) for name, words in (topics or TOPICS).items()}
    docs = docs.withColumn("topic_words", F.array_intersect(F.split(F.lower(text), "[^a-z]+"), F.concat(*lists.values())))
    ranked = [F.struct(F.size(F.array_intersect("topic_words", words)).alias("n"), F.lit(-place).alias("place"), F.lit(name).alias("name"))
              for place, (name, words) in enumerate(lists.items())]
    best = F.when(F.size("topic_words") > 0, F.array_max(F.array(*ranked))["name"]).otherwise(OTHER)
    return docs.withColumn("topic", best).drop("topic_words")


def _margins(docs: DataFrame, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.withColumn("mix_source", F.coalesce("source", F.lit(""))).withColumn("mix_lang", F.coalesce("lang", F.lit("")))
    breaks = F.size(F.split(text, " ")) + F.size(F.split(text, "\n")) - 1
    return with_topic(docs, text).withColumn("tokens", F.when(text == "", 0).otherwise(breaks).cast("long"))


def rake(cells: DataFrame, targets: dict[str, dict[str, float]], flatten: float, tolerance: float,
         max_rounds: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Add ``weight`` to ``cells`` (margin columns, tokens): token weights that meet the target share of every value.

    Rounds end when no margin has more than ``tolerance`` of the tokens in wrong values, or when they no longer help because
    the targets contradict each other. Also returns a table for each margin with the ``aim`` of its values.
    """
    margins = [c for c in cells.columns if c != "tokens"]
    factors = {}
    for m in margins:
        aim = F.pow("own", F.lit(flatten))
        if targets.get(m):
            shares = F.create_map(*[F.lit(x) for pair in targets[m].items() for x in pair])
            aim = F.coalesce(F.try_element_at(shares, F.col(m)), F.lit(0.0))
        aims = materialize(cells.groupBy(m).agg(F.sum("tokens").alias("own")).select(m, aim.cast("double").alias("aim")))
        whole = aims.agg(F.sum("aim")).first()[0] or 1.0
        factors[m] = aims.select(m, (F.col("aim") / whole).alias("aim"), F.lit(1.0).alias("factor"))

    def weighed(others: list[str]) -> DataFrame:
        out = cells.withColumn("weight", F.col("tokens"))
        for m in others:
            out = out.join(factors[m].select(m, "factor"), m).withColumn("weight", F.col("weight") * F.col("factor")).drop("factor")
        return out

    before = float("inf")
    for _ in range(max_rounds):
        for m in margins:
            now = weighed([x for x in margins if x != m]).groupBy(m).agg(F.sum("weight").alias("now"))
            factor = F.when(F.col("now") > 0, F.col("aim") / F.col("now")).otherwise(0.0)
            factors[m] = materialize(factors[m].join(now, m).select(
                m, "aim", factor.alias("factor"), (F.abs(F.col("factor") * F.col("now") - F.col("aim")) / 2).alias("off")))
        sums = reduce(DataFrame.unionByName, [factors[m].agg(F.sum("off").alias("off")) for m in margins])
        off = max(r.off or 0.0 for r in sums.collect())
        if off <= tolerance or off > 0.99 * before:
            break
        before = off
    if off > tolerance:
        LOG.warning("the targets cannot all be met: %.2f%% of the tokens stay in wrong values", 100 * off)
    return weighed(margins), {m: factors[m].select(m, "aim") for m in margins}


def sample_scale(raked: DataFrame, keep: float | None) -> float:
    """The factor from a combination's weight per token to its probability, which is 1 at most.

    With ``keep``, that share of all tokens with a weight is kept. Without it, the sample is as large as it can be while
    combinations with at most ``SPARE`` of the weight would need more than all their documents.
    """
    total = raked.agg(F.sum(F.when(F.col("weight") > 0, F.col("tokens")))).first()[0]
    if not total:
        return 0.0
    rate = F.col("weight") / F.col("tokens")
    # Rates that differ by less than 0.2% count as one, so the number of steps has a fixed bound.
    step = F.round(F.greatest(F.lit(-20.0), F.least(F.lit(20.0), F.log(rate * total))) * 500)
    steps = (raked.where("weight > 0").groupBy(step.alias("step"))
             .agg(F.sum("tokens").alias("tokens"), F.sum("weight").alias("weight"), F.max(rate).alias("most"), F.min(rate).alias("least"))
             .orderBy(F.desc("step")).collect())
    full, left = 0.0, sum(r.weight for r in steps)
    spare = left * (1 - SPARE)
    for r in steps:
        if keep is None:
            if left - r.weight < spare:
                return 1 / r.most
        elif (scale := (keep * total - full) / left) * r.most <= 1:
            return scale
        full, left = full + r.tokens, left - r.weight
    return 1 / steps[-1].least


def _distance(rates: DataFrame, aims: dict[str, DataFrame]) -> tuple[float, dict[str, float]]:
    """The share of tokens that is kept, and for each margin the share of the sample in wrong values."""
    kept = F.sum(F.col("tokens") * F.col("probability"))
    share, whole = rates.agg(kept / F.sum("tokens"), kept).first()
    off = {}
    for m, aim in aims.items():
        wrong = F.sum(F.abs(F.col("kept") / (whole or 1.0) - F.col("aim"))) / 2
        off[m] = rates.groupBy(m).agg(kept.alias("kept")).join(aim, m).agg(wrong).first()[0] or 0.0
    return share or 0.0, off


def mix_documents(docs: DataFrame, targets: dict[str, dict[str, float]] | None = None, text_col: str = "text", id_col: str = "doc_id",
                  flatten: float = 0.8, keep: float | None = None, tolerance: float = 0.001, max_rounds: int = 100) -> DataFrame:
    """Add topic, tokens, probability and selected to every document.

    ``targets`` gives shares by value for ``source``, ``lang`` or ``topic``. ``keep`` is the share of tokens to keep, of those with
    listed values; by default it is ``KEEP``, or with targets as much as meets them (see :func:`sample_scale`).
    """
    names = {"source": "mix_source", "lang": "mix_lang", "topic": "topic"}
    docs = _margins(docs.drop("topic", "tokens", "probability", "selected"), text_col)
    cells = materialize(docs.groupBy(*names.values()).agg(F.sum(F.greatest("tokens", F.lit(1))).cast("double").alias("tokens")))
    raked, aims = rake(cells, {names[k]: v for k, v in (targets or {}).items()}, flatten, tolerance, max_rounds)
    raked = materialize(raked)
    scale = sample_scale(raked, KEEP if keep is None and not targets else keep)
    rates = raked.withColumn("probability", F.least(F.lit(1.0), F.col("weight") / F.col("tokens") * scale))
    if LOG.isEnabledFor(logging.INFO):
        share, off = _distance(rates, aims)
        LOG.info("%.1f%% of the tokens are kept; in wrong values: %s", 100 * share,
                 ", ".join(f"{k} {100 * off[m]:.2f}%" for k, m in names.items()))
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), id_col, text_col), 11) / F.lit(float(1 << 53))
    return (docs.join(rates.drop("weight", "tokens"), list(names.values())).withColumn("selected", draw < F.col("probability"))
            .drop("mix_source", "mix_lang"))

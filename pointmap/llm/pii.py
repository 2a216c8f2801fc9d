"""Personal data in documents, and the terms that give it away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found by pattern and check
digits. Ordinary terms can reveal the same entity: a project name that only ever stands beside one
e-mail address identifies its owner. The corpus tells how much a term discloses:

    disclosure(term, entity) = PMI(term, entity) / information(entity)
                             = log(N * n(term, entity) / (n(term) * n(entity))) / log(N / n(entity))

with document counts over the whole corpus, in which repeated texts count once; term and entity may stand anywhere in a
document. It is 1 when the term never occurs without the entity.
Terms at or above the threshold are marked in every document that holds them, beside the entity or not.

Nulls: a null text is empty and has no spans. Repeated rows each get the same spans. An empty table gives
no rows. Columns of the input are kept; an input column named like an added one is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pointmap.session import materialize

#: Kinds in the order in which spans with equal starts are listed. Possessive quantifiers and the
#: look-behind keep every pattern linear in the text, also in long runs of one kind of character.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = [*PATTERNS, "term"]
#: A document without this character has no span of the kind.
NEEDS = {"email": "@", "phone": "+"}
SPANS = "array<struct<start:int,kind_no:int,end:int,value:string>>"
#: So many of the most common words are sent to every task.
COMMON = 10_000
LETTER = r"[\p{L}\p{M}\p{N}_]"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, -i, F.lit(1)).cast("int") * (2 - i % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _keep_valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda s: _valid(kind, s["value"]))


def _valid(kind: str, value: Column) -> Column:
    if kind == "ip":
        part = "0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return value.rlike(rf"^{part}\.{part}\.{part}\.{part}$")
    digits = _digits(value)
    if kind == "card":
        return F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _matches(text: Column, pattern: Column, kind: str) -> Column:
    """Spans of all matches: the text between matches gives their places."""
    pairs = F.arrays_zip(F.regexp_extract_all(text, pattern, F.lit(0)).alias("value"),
                         F.split(text, pattern, -1).alias("gap"))

    def step(acc: Column, x: Column) -> Column:
        start = acc["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind_no"), end.alias("end"),
                        x["value"].alias("value"))
        return F.struct(end.alias("at"), F.array_append(acc["spans"], span).alias("spans"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    pairs = F.filter(pairs, lambda x: x["value"].isNotNull())
    return F.aggregate(pairs, begin, step, lambda acc: acc["spans"])


def identifier_spans(text: Column) -> Column:
    """Spans of the direct identifiers in ``text``, by start, then kind (code points, end exclusive)."""
    text = F.coalesce(text, F.lit(""))
    found = []
    for kind, pattern in PATTERNS.items():
        possible = F.contains(text, F.lit(NEEDS[kind])) if kind in NEEDS else text.rlike(pattern)
        spans = F.when(possible, _matches(text, F.lit(pattern), kind)).otherwise(F.array().cast(SPANS))
        found.append(_keep_valid(kind, spans))
    return F.array_sort(F.concat(*found))


def _terms(text: Column) -> Column:
    """The distinct words of three letters or more, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(LETTER + "{3,}"), F.lit(0)))


def revealing_terms(rows: DataFrame, threshold: float = 0.9, min_contexts: int = 3, reach: int = 80) -> DataFrame:
    """Terms that disclose an identifier, with the documents that hold them.

    ``rows`` has row_key, text and spans. A pair of term and entity counts once its documents have the entity in
    ``min_contexts`` different contexts (``reach`` characters on either side), so copies of one document are no evidence. A
    document adds the contexts that hold the term, or else one. Returns row_key and term.
    """
    rows = rows.withColumn("text_key", F.xxhash64("text"))
    seen = rows.select("text_key", "text", F.explode("spans").alias("s"))
    before = F.substring(F.col("text"), F.greatest(F.col("s.start") - reach, F.lit(0)) + 1,
                         F.least(F.col("s.start"), F.lit(reach)))
    context = F.concat(before, F.lit(" \n "), F.substring(F.col("text"), F.col("s.end") + 1, F.lit(reach)))
    seen = materialize(seen.select("text_key", F.lower("s.value").alias("entity"), context.alias("context")))
    seen = seen.withColumn("context_id", F.xxhash64("context"))
    entities = materialize(seen.groupBy("entity")
                           .agg(F.count_distinct("context_id").alias("n_contexts"), F.count_distinct("text_key").alias("n_entity"))
                           .where(F.col("n_contexts") >= min_contexts).drop("n_contexts"))
    seen = seen.join(entities, "entity")
    holding = materialize(seen.groupBy("text_key", "entity", "n_entity").agg(F.min("context_id").alias("one_context")))
    n_texts = float(rows.select("text_key").distinct().count())
    # A term in more texts than this tells nothing of the entity, even if it is in all of the entity's texts.
    most = F.col("n_entity") * F.pow(F.lit(n_texts) / F.col("n_entity"), F.lit(1 - threshold)) + 1
    limit = holding.agg(F.max(most)).first()[0] or 0.0
    counts = materialize(rows.select("text_key", "text").where(F.lit(limit > 0)).dropDuplicates(["text_key"])
                         .select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term")))
    rare = counts.where(F.col("n_term") <= limit)
    # Most words of a text are among the most common ones, which go before any words are dealt out.
    common = F.broadcast(materialize(counts.where(F.col("n_term") > limit).orderBy(F.desc("n_term")).limit(COMMON).select("term")))

    def words(key: str, text: Column, among: DataFrame) -> DataFrame:
        return among.select(key, F.explode(_terms(text)).alias("term")).join(common, "term", "left_anti")

    outside = _replaced(F.col("text"), F.col("spans"), lambda _: F.lit(" "))
    near = (words("text_key", outside, rows.where(F.size("spans") > 0)).distinct().join(rare, "term")
            .join(holding, "text_key").where(F.col("n_term") <= most))
    beside = (seen.select("text_key", "entity", "context_id", F.explode(_terms(F.col("context"))).alias("term"))
              .join(common, "term", "left_anti").groupBy("text_key", "entity", "term").agg(F.collect_set("context_id").alias("contexts")))
    both = (near.join(beside, ["text_key", "entity", "term"], "left")
            .withColumn("context_id", F.explode(F.coalesce("contexts", F.array("one_context")))))
    information = F.log(F.lit(n_texts) / F.col("n_entity"))
    shared = F.log(n_texts * F.col("n_both") / (F.col("n_term") * F.col("n_entity")))
    telling = materialize(both.groupBy("entity", "term", "n_entity", "n_term")
                          .agg(F.count_distinct("context_id").alias("n_contexts"), F.count_distinct("text_key").alias("n_both"))
                          .where((F.col("n_contexts") >= min_contexts) & (information > 0) & (shared >= threshold * information))
                          .select("term").distinct())
    return words("row_key", F.col("text"), rows).join(telling, "term").distinct()


def _term_spans(text: Column, terms: Column, known: Column) -> Column:
    """Spans of the whole words ``terms`` outside the spans ``known``."""
    def places(term: Column) -> Column:
        pattern = F.concat(F.lit(f"(?iu)(?<!{LETTER})"), term, F.lit(f"(?!{LETTER})"))
        return _matches(text, pattern, "term")

    found = F.flatten(F.transform(F.coalesce(terms, F.array().cast("array<string>")), places))
    return F.filter(found, lambda t: ~F.exists(known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Add ``spans`` to ``docs``: direct identifiers, and terms that reveal them (see :func:`revealing_terms`)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    docs = docs.withColumn("row_key", F.xxhash64(id_col, text_col))
    rows = docs.select("row_key", text.alias("text")).withColumn("spans", identifier_spans(F.col("text")))
    terms = materialize(revealing_terms(rows, **options).groupBy("row_key").agg(F.collect_set("term").alias("terms")))
    marked = docs.drop("spans", "terms").join(terms, "row_key", "left").withColumn("spans", identifier_spans(text))
    spans = F.when(F.col("terms").isNull(), F.col("spans")).otherwise(
        F.array_sort(F.concat("spans", _term_spans(text, F.col("terms"), F.col("spans")))))
    return marked.withColumn("spans", spans).drop("row_key", "terms")


def _replaced(text: Column, spans: Column, put: Callable[[Column], Column]) -> Column:
    """``text`` with ``put(span)`` in place of every span."""
    def step(acc: Column, s: Column) -> Column:
        gap = F.substring(text, acc["at"] + 1, s["start"] - acc["at"])
        after = F.struct(s["end"].alias("at"), F.concat(acc["out"], gap, put(s)).alias("out"))
        inside = F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["out"].alias("out"))
        return F.when(s["start"] >= acc["at"], after).otherwise(inside)

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.aggregate(spans, begin, step, lambda a: F.concat(a["out"], F.substring(text, a["at"] + 1, F.length(text))))


def sanitized(text: Column, spans: Column) -> Column:
    """``text`` with every span generalised to the name of its kind, such as ``[EMAIL]``."""
    names = F.array(*[F.lit(f"[{k.upper()}]") for k in KINDS])
    return _replaced(text, spans, lambda s: F.get(names, s["kind_no"]))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind_no"]), s["start"], s["end"])), ",")

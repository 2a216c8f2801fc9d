"""Corpus jobs over the stored tables: each takes a session and the folder of the Parquet tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmap.llm import decontaminate, html_text, mixing, pii, sharding, simhash, toxicity, warc
from pointmap.llm.divergence import WordingAudit
from pointmap.llm.infill import fill_in_middle, restore_text
from pointmap.llm.vector_search import PermutationIndex, usable_vectors
from pointmap.session import table


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the direct identifiers, and all spans."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = pii.find_personal_data(docs)
    kinds = F.col("spans.kind_no")
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, n))).cast("long").alias(f"n_{kind}")
              for n, kind in enumerate(pii.PATTERNS)]
    direct = F.filter("spans", lambda s: s["kind_no"] < len(pii.PATTERNS))
    return found.select("doc_id", *counts, F.sha2(pii.span_list(direct), 256).alias("base_sha256"),
                        pii.span_list(F.col("spans")).alias("spans"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids, by checksum, is held out from learning."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(spark, docs, data_dir)
    score = toxicity.toxicity_score(F.col("text"), model)
    out = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return out.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def held_out(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> dict[int, float]:
    """Weights learned from the labelled documents among ``docs`` that are not held out."""
    labels = table(spark, data_dir, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_toxicity(toxicity.labelled_texts(docs, labels))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group of near copies."""
    found = simhash.near_duplicates(table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document stands in passages of the benchmark, and which items those are from."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_test_items(docs, table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
                        "near_item_ids")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    text = html_text.extract_text(F.col("html"), html_text.fit_weights(pages))
    return pages.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the probability that evens out sources, languages and topics, and whether it is chosen."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "lang", "text")
    return mixing.mix_documents(docs).select("doc_id", "source", "lang", "topic", "tokens", "probability", "selected")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all web pages to archives, then read every record back through the index."""
    pages = table(spark, data_dir, "pages")
    found = warc.read_records(warc.write_archives(pages, "page_id", "url", "html"), with_payload=False)
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, with shards of nearly equal bytes."""
    docs = table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    placed = sharding.shard_documents(docs.select(
        "doc_id", sharding.document_size(F.col("text")).alias("size"), F.crc32(text).alias("text_crc32"), "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every source of a language: how far its wording is from each other source, and the terms that set it apart."""
    audit = WordingAudit(table(spark, data_dir, "documents"))
    parts = {"pair": audit.distances(), "term": audit.distinctive_terms()}
    pair, term = (found.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, found in parts.items())
    return pair.unionByName(term)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every 20th one, by inner product."""
    vectors = usable_vectors(table(spark, data_dir, "embeddings"), "vec_id", "embedding")
    found = PermutationIndex(vectors).search(vectors.where("id % 20 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def infill_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as a fill-in-the-middle example: where it was cut, with digests of the example and of the text restored from it."""
    made = fill_in_middle(table(spark, data_dir, "documents").select("doc_id", "text"))
    return made.select("doc_id", F.col("units").alias("n"), "form", F.col("prefix_units").alias("prefix_chars"),
                       F.col("middle_units").alias("middle_chars"), F.sha2("example", 256).alias("output_sha256"),
                       F.sha2(restore_text(F.col("example"), F.col("form")), 256).alias("restored_sha256"))

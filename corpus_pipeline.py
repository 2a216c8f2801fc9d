"""From raw documents to training shards: each stage reads all that the stage before it kept.

Toxic documents go, one document of each group of near copies stays, documents with benchmark passages go, sources,
languages and topics are evened out by sampling, and the rest is dealt to shards of nearly equal bytes. Columns stay those of
the input; the last stage adds shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pointmap.llm.decontaminate import find_test_items
from pointmap.llm.jobs import toxicity_model
from pointmap.llm.mixing import mix_documents
from pointmap.llm.sharding import shard_documents
from pointmap.llm.simhash import near_duplicates
from pointmap.llm.toxicity import toxicity_score
from pointmap.session import materialize, table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below one half."""
    return docs.where(toxicity_score(F.col("text"), toxicity_model(spark, docs, data_dir)) < 0.5)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; rows with one id are one document."""
    groups = near_duplicates(docs)
    dropped = materialize(groups.where("doc_id <> component_id").select("doc_id").distinct())
    kept = docs.join(dropped, "doc_id", "left_anti")
    repeated = materialize(docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept.select(docs.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that share no passage with the benchmark."""
    return find_test_items(docs, table(spark, data_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the documents sampled to even out sources, languages and topics."""
    return mix_documents(docs).where("selected").select(docs.columns)


def deal_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every document its shard and slot."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("mixture", sample_mixture),
    ("shards", deal_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; the result of each is written before the next one reads it."""
    docs = table(spark, data_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)

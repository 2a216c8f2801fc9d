"""Decontamination, mixing, sharding and fingerprints on small made-up documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from pointmap.llm import fingerprint as fp
from pointmap.llm.decontaminate import find_test_items
from pointmap.llm.mixing import mix_documents
from pointmap.llm.sharding import shard_documents

ITEM = " ".join(f"w{i}" for i in range(15))


def test_phrases_and_proximity(spark, odd_docs, no_docs):
    items = spark.createDataFrame([("a", ITEM), ("a", ITEM), ("b", "Short one!"), ("c", None), ("d", "")], "item_id string, text string")
    docs = spark.createDataFrame([(1, "x " + ITEM.upper().replace(" ", "--") + " y short. ONE"), (2, " ".join(reversed(ITEM.split()))),
                                  (3, " ".join(f"w{i}" for i in range(9))), (4, None)], "doc_id long, text string")
    for size in (8 << 20, 40):  # the second reads the items in several parts
        out = {r.doc_id: r for r in find_test_items(docs, items, part_bytes=size).collect()}
        assert (out[1].n_words, out[1].n_hit, out[1].item_ids) == (19, 17, ["a", "b"])
        assert (out[2].n_hit, out[2].near_item_ids) == (0, ["a"])
        assert out[3].n_hit == 0 and (out[4].n_words, out[4].n_hit) == (0, 0)
    assert find_test_items(odd_docs, items.where("false")).where("n_hit = 0").count() == 7
    assert find_test_items(no_docs, items).count() == 0


def test_mixture_meets_its_targets(spark, odd_docs, no_docs):
    rows = [(i, "word " * 20, "en" if i % 5 else "de", f"s{i % 3 % 2}") for i in range(6000)]
    out = mix_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"),
                        {"lang": {"en": 0.5, "de": 0.5}, "source": {"s0": 0.5, "s1": 0.5}})
    shares = out.agg(F.sum(F.when(F.col("lang") == "de", F.col("probability"))) / F.sum("probability"),
                     F.sum(F.when(F.col("source") == "s1", F.col("probability"))) / F.sum("probability"), F.max("probability"),
                     F.sum(F.col("selected").cast("int")) / F.sum("probability")).first()
    assert abs(shares[0] - 0.5) < 1e-6 and abs(shares[1] - 0.5) < 1e-6 and abs(shares[2] - 1) < 1e-9 and abs(shares[3] - 1) < 0.05
    assert mix_documents(odd_docs).where("probability between 0 and 1").count() == 7
    assert mix_documents(no_docs).count() == 0


def test_a_rare_combination_leaves_the_sample_large(spark):
    rows = [(i, "word " * 20, "en" if i % 4 else "de", f"s{i % 3}") for i in range(6000)] + [(6000, "word", "fr", "s3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = F.sum(F.col("tokens") * F.col("probability")) / F.sum("tokens")
    assert abs(mix_documents(docs).agg(kept).first()[0] - 0.8) < 0.01
    even = {"lang": {"en": 0.749, "de": 0.25, "fr": 0.001}}
    assert mix_documents(docs, even).agg(kept).first()[0] > 0.8


def test_small_sources_have_targets_of_their_own(spark):
    rows = [(i, "word " * 20, "en", "large") for i in range(6000)] + [(6000 + i, "word " * 20, "en", f"small{i}") for i in range(4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = mix_documents(docs, {"source": {"large": 0.5, "small0": 0.3, "small1": 0.2}})
    kept = {r.source: r.kept for r in out.groupBy("source").agg(F.sum("probability").alias("kept")).collect()}
    whole = sum(kept.values())
    assert abs(kept["small0"] / whole - 0.3) < 1e-3 and abs(kept["small1"] / whole - 0.2) < 1e-3 and kept["small2"] == 0


def test_raking_goes_on_until_all_shares_are_met(spark):
    # Nine in ten documents of a source are in one language.
    rows = [(i, "word " * 20, "en" if (i % 10 > 0) == (i % 3 > 0) else "de", "a" if i % 3 else "b") for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    out = mix_documents(docs, {"lang": {"en": 0.3, "de": 0.7}, "source": {"a": 0.6, "b": 0.4}})
    shares = out.agg(*[F.sum(F.when(c, F.col("probability"))) / F.sum("probability") for c in (F.col("lang") == "en", F.col("source") == "a")]).first()
    assert abs(shares[0] - 0.3) < 0.002 and abs(shares[1] - 0.6) < 0.002


def test_shards_are_even_and_gapless(spark, odd_docs, no_docs):
    rows = [(i, ("copy " * 30) if i % 3 == 0 else f"text {i // 2} " * (i % 40)) for i in range(4000)]  # a third are copies
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for part in (1_000_000, 100):
        out = shard_documents(docs, rows_per_part=part).withColumn("size", F.octet_length("text") + 1)
        by = out.groupBy("shard").agg(F.sum("size"), F.count("*"), F.min("slot"), F.max("slot"), F.count_distinct("slot")).collect()
        mean = sum(r[1] for r in by) / 8
        assert len(by) == 8 and all(abs(r[1] - mean) < 0.05 * mean for r in by)
        assert all((r[3], r[4], r[5]) == (0, r[2] - 1, r[2]) for r in by)
    assert shard_documents(odd_docs).count() == 7
    assert shard_documents(no_docs).count() == 0


def test_fingerprints_add_up(spark, odd_docs):
    df = spark.createDataFrame([("a b.\nc d. e\nf", "f\na b.\nc d. e", "a b.", "c d. e\nf", "quite another text")], "a string, b string, c string, d string, e string")
    a, b, c, d, e = (fp.fingerprint(F.col(x)) for x in "abcde")
    row = df.select(a == b, a == fp.combine(c, d), fp.remove(a, c) == d, fp.likeness(a, b), fp.likeness(a, d) > fp.likeness(a, e), a == e).first()
    assert tuple(row) == (True, True, True, 1.0, True, False)
    prints = [r[0] for r in odd_docs.orderBy("doc_id").select(fp.as_hex(fp.fingerprint(F.col("text")))).collect()]
    assert prints[0] == prints[1] and prints[2] == prints[3] == prints[4] and len(set(prints)) == 4


def test_items_without_an_id(spark):
    passage = "ten words that both sides share and nobody else has here"
    docs = spark.createDataFrame([(1, f"{passage} and so on"), (2, "other words")], "doc_id long, text string")
    items = spark.createDataFrame([(None, passage), ("b", passage), (None, None)], "item_id string, text string")
    found = {r.doc_id: (r.n_hit, r.item_ids) for r in find_test_items(docs, items).collect()}
    assert found == {1: (11, ["", "b"]), 2: (0, [])}


def test_shards_cut_by_bytes(spark):
    docs = spark.createDataFrame([(i, "x" * (i % 50)) for i in range(3000)], "doc_id long, text string")
    placed = shard_documents(docs, 4, bytes_per_part=2000).toPandas()
    sizes = placed.assign(size=placed["text"].str.len() + 1).groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 0.05 * sizes.mean()
    assert all(sorted(own) == list(range(len(own))) for _, own in placed.groupby("shard")["slot"])

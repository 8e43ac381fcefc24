"""The text and embedding operators applied to a folder's tables `documents`, `pages` and
`embeddings`. Each function takes the session and the folder and returns compact results:
ids with counts, spans and digests instead of whole texts."""

from __future__ import annotations

import os
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (bpe, hash_forest, html_text, language, manifest, mixing, near_vectors, packing, private_data, repeats, simhash,
                            token_store, whitening)
from marketlake.llm.storage import join_checked, stage
from marketlake.session import run_dir

END_OF_DOCUMENT = 2
END_OF_PACKED_DOCUMENT = 1
#: The mix of sources: their weights in turn, its size compared with all documents, and the most uses of a word.
MIX_WEIGHTS, MIX_SHARE, MIX_USES = (5, 2, 1), Fraction(3, 2), 2


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    texts = html_text.extract_text(read(spark, root, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document. A quarter of the documents, picked by their id, is never
    learned from, so that accuracy can be measured on it."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.train(docs.where(~held_out))
    return language.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of every document."""
    found = simhash.near_duplicates(read(spark, root, "documents"), shingle=3, distance=3)
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                        F.col("component").alias("component_id"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Links and group of every embedding at cosine 0.9 or more."""
    return near_vectors.near_duplicates(read(spark, root, "embeddings"), least=0.9).withColumnRenamed("id", "vec_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    found = hash_forest.nearest(read(spark, root, "embeddings"), F.col("vec_id") % 50 == 0, k=5)
    return found.withColumnRenamed("id", "vec_id")


def stored_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Writes all documents to a token store and returns where each one lies, read from the store."""
    path = run_dir(spark, "token_store")
    token_store.write_store(read(spark, root, "documents"), path, tokenizer_file("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return token_store.read_store(spark, path).select(
        F.col("id").alias("doc_id"), "start", _tokens("ids").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document lie in passages of 50 words that an earlier document has,
    with a digest of the other words."""
    kept = repeats.remove_repeats(read(spark, root, "documents").select("doc_id", "text"), window=50)
    words = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the known formats and the places of all spans."""
    found = private_data.find_private_data(read(spark, root, "documents").select("doc_id", "text"))

    def places(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, private_data.FORMATS), F.sha2(places("base_spans"), 256).alias("base_sha256"),
                        places("spans").alias("spans"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids and decoded text of every document, as digests."""
    done = bpe.encode_decode(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return done.select(F.col("id").alias("doc_id"), _tokens("ids").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Sequence and place of every document piece, packed into sequences of 4096 tokens."""
    packed = packing.pack(read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), END_OF_PACKED_DOCUMENT, 4096)
    return packed.select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The first 16 whitened components of every embedding, a row for each. A deviation that a
    long can't hold, as in tables of very many vectors, is null."""
    found = whitening.whiten(read(spark, root, "embeddings"), components=16)
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "c")
    return found.select("*", each).select(F.col("id").alias("vec_id"), (F.col("place") + 1).alias("component"), "n",
                                          F.col("deviation").try_cast("long").alias("deviation"),
                                          "c.whitened", "c.explained", "identity_error")


def proven_documents(spark: SparkSession, root: str) -> DataFrame:
    """A manifest of all documents by source, with a digest of each one's proof. For every second
    document, picked by its id, the proof is tried on a text that lost its line breaks."""
    docs = read(spark, root, "documents")

    def digest(text: Column) -> Column:
        return manifest.digest_of(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)
    picked = (F.crc32(F.col("doc_id").cast("string")) % 2 == 0) & F.contains("text", F.lit("\n"))
    leaves = docs.select("doc_id", "source", digest(F.col("text")).alias("leaf"),
                         F.when(picked, digest(F.translate("text", "\n", ""))).alias("tampered"))
    path = run_dir(spark, "manifest")
    manifest.write_manifest(leaves, path, "source", "doc_id", "leaf")
    folded = manifest.root_of(F.coalesce("carried.tampered", "digest"), F.col("path"))
    found = manifest.proofs(spark, path).select(
        F.col("id").alias("doc_id"), F.col("digest").alias("leaf"), "subroot", "root",
        F.sha2(manifest.siblings(F.col("path")), 256).alias("proof_sha256"), folded.alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words a mix of all sources takes of each document."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    docs = stage(read(spark, root, "documents").select("doc_id", "source", F.coalesce(words, F.lit(0)).cast("long").alias("size")), "mixing")
    sizes = dict(docs.groupBy("source").agg(F.sum("size")).collect())
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: MIX_WEIGHTS[k % len(MIX_WEIGHTS)] for k, s in enumerate(ordered)}
    targets = mixing.share_out(MIX_SHARE * sum(sizes.values()), sizes, weights, MIX_USES)
    taken = mixing.mix(docs, F.array("source"), F.col("size"), {s: round(t) for s, t in targets.items()}, MIX_USES)
    facts = spark.createDataFrame([([s], sizes[s], float(targets[s])) for s in sizes], "sources array<string>, source_size long, target double")
    return join_checked(taken, stage(facts, "mixing"), "sources", "inner", 256).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def _tokens(ids: str) -> Column:
    return (F.octet_length(ids) / 4).cast("long")

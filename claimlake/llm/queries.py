"""Jobs over a folder of tables: each applies one operator to a whole table and sums up its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.llm import (
    fingerprints,
    language_id,
    lm_scoring,
    mixing,
    neighbours,
    packing,
    passages,
    private_data,
    quality,
    repeats,
    simhash,
    vector_codes,
)
from claimlake.sources.warehouse import cut_lineage


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def tokenizers(folder: str | None) -> str:
    return folder or os.environ["TOKENIZER_DIR"]


def held_out(parts: int) -> Column:
    """Whether a document is kept from training: one in ``parts``, by its id's checksum."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", held_out(4).alias("held_out"))
    model = language_id.train(docs.where(~F.col("held_out")), tokenizers(tokenizer_dir))
    return language_id.identify(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, whose last third comes from the next document."""
    rows = fingerprints.fingerprints(read_table(spark, folder, "documents"))
    pairs = fingerprints.with_next(rows, ["text", "fingerprint"]).withColumn("n_chars", F.length("text").cast("long"))
    cut = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(
        F.substring("text", F.lit(1), (F.col("n_chars") - cut).cast("int")), F.substring("next_text", F.lit(1), cut))
    compared = pairs.withColumn("edited", edited).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint",
        fingerprints.fingerprint_column("edited").alias("edited_fingerprint"), "next_fingerprint")
    return compared.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        fingerprints.similarity_column("fingerprint", "edited_fingerprint").alias("near_edited"),
        fingerprints.similarity_column("fingerprint", "next_fingerprint").alias("near_next"))


def packed_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the training sequences, with a checksum of its tokens."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), tokenizers(tokenizer_dir))
    summed = cut_lineage(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
    return packing.pack(summed)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mixing.mix(read_table(spark, folder, "documents")).drop("source")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.simhash_groups(read_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a checksum of the base spans, and all spans."""
    found = private_data.private_spans(read_table(spark, folder, "documents"))
    base = F.filter("spans", lambda s: s["base"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    counts = [F.size(F.filter(base, private_data.of_kind(k))).cast("long").alias(f"n_{k}")
              for k in private_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))


def document_scores(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Log probability of every document; a seventh of them is held out from training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (~held_out(7)).alias("training"))
    scored = lm_scoring.score_documents(docs, "training", tokenizers(tokenizer_dir))
    return scored.select("doc_id", held_out(7).alias("held_out"), *scored.columns[1:])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where(F.col("vec_id") % 50 == 0))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    return repeats.repeated_bytes(read_table(spark, folder, "documents")).drop("spans")


def passages_in_common(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another, exactly or nearly."""
    return passages.shared_passages(read_table(spark, folder, "documents"))


def quality_scores(spark: SparkSession, folder: str, least: float = 0.3) -> DataFrame:
    """Probability that every document is of good quality; a fifth of the labels is held out from training."""
    def apart(name: str) -> Column:
        return F.coalesce(F.crc32(F.col(name).cast("string")) % 5 == 0, F.lit(False))

    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(~apart("doc_id"))
    scored = quality.score(docs, quality.train(docs, labels))
    return scored.select("doc_id", apart("doc_id").alias("held_out"), "score",
                         (F.col("score") >= least).cast("int").alias("predicted"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Code and squared error of every vector, the error of all with its label, and a checksum of the codebooks."""
    coded, books = vector_codes.compress(read_table(spark, folder, "embeddings"))
    coded = cut_lineage(coded)
    labels = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.sha2(F.lit(books.listed()), 256).alias("codebooks_sha256"))

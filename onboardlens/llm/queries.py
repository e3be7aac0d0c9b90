"""Ready-to-run jobs of this subpackage: each takes a session and a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardlens.llm import (
    code_search,
    collocations,
    decontamination,
    language_id,
    near_duplicates,
    personal_data,
    repeated_passages,
    segment_sampling,
    token_alignment,
    token_counts,
    toxicity,
    web_archive,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _held_out() -> Column:
    """One document in four, by its id, is kept from learning; a null id is not held out."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = language_id.learn_languages(documents.where(~_held_out()))
    return (language_id.identify_languages(documents, model)
            .select("doc_id", _held_out().alias("held_out"), "lang_pred", "score", "spans"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labels of those that are not held out."""
    documents = _table(spark, data_dir, "documents")
    model = toxicity.learn_toxicity(documents, _table(spark, data_dir, "labels").where(~_held_out()))
    return toxicity.toxicity_scores(documents, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.token_counts(_table(spark, data_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document, by five-word shingles at a similarity of 0.75."""
    return near_duplicates.near_duplicate_classes(_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a passage of the benchmark, with the item and the place."""
    return decontamination.benchmark_passages(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors, by their binary codes, of every vector whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return code_search.nearest_codes(vectors, vectors.where("vec_id % 100 = 0"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to web archives, indexed and read back."""
    return web_archive.read_archives(web_archive.write_archives(_table(spark, data_dir, "pages")))


def document_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct sampled segmentations of every document."""
    return segment_sampling.sampled_segmentations(_table(spark, data_dir, "documents"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, in strings of 50 bytes, and what is kept."""
    return repeated_passages.without_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document by kind, with its places and those of words that reveal it."""
    found = personal_data.personal_data(_table(spark, data_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    return found.select("doc_id", *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS),
                        F.sha2(listed(of(*personal_data.KINDS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def language_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return collocations.collocations(_table(spark, data_dir, "documents"))


def document_token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer cut every document, and how usual their links are."""
    return (token_alignment.token_alignment(_table(spark, data_dir, "documents"))
            .select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_overlaps"))

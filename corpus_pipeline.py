"""Turn a table of raw documents into sampled training sequences, in five stored stages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from onboardlens.llm.decontamination import benchmark_passages
from onboardlens.llm.language_id import UNDETERMINED, identify_languages, learn_languages
from onboardlens.llm.near_duplicates import near_duplicate_classes
from onboardlens.llm.repeated_passages import without_repeated_passages
from onboardlens.llm.segment_sampling import sampled_segmentations
from onboardlens.llm.tables import stored

#: A document stays if its main language has at least this share of its letters.
MAIN_LANGUAGE_SHARE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in which no language prevails."""
    found = identify_languages(docs, learn_languages(docs), keep=tuple(docs.columns))
    # Columns are told apart by place, as documents may have one named like a result.
    places = [f"own {i}" for i in range(len(docs.columns))]
    return (found.toDF(*places, "language", "share", "spans")
            .where((F.col("language") != UNDETERMINED) & (F.col("share") >= MAIN_LANGUAGE_SHARE))
            .select(*places).toDF(*docs.columns))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates; rows without an id stay."""
    firsts = near_duplicate_classes(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(firsts, "doc_id").dropDuplicates(["doc_id"]).select(*docs.columns).union(docs.where("doc_id is null"))


def _whole_characters(kept: str) -> Column:
    """Bytes as text, without those at either side of a cut that are no whole character."""
    # Decoding puts the replacement character for broken bytes, so the text's own ones are escaped meanwhile.
    escapes = [("\ue000", "\ue000a"), ("\ufffd", "\ue000b")]
    text = F.col(kept).cast("string")
    for plain, escaped in escapes:
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    text = F.replace(F.make_valid_utf8(text), F.lit("\ufffd"), F.lit(""))
    for plain, escaped in reversed(escapes):
        text = F.replace(text, F.lit(escaped), F.lit(plain))
    return text


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut what an earlier document has word for word; a document of which nothing is left goes."""
    cuts = (without_repeated_passages(docs).where("n_removed > 0").dropDuplicates(["doc_id"])
            .select(F.col("doc_id").alias("cut id"), _whole_characters("kept").alias("text left")))
    left = F.col("text left")
    changed = {"text": F.coalesce(left, "text"),
               "n_chars": F.when(left.isNotNull(), F.length(left).cast("long")).otherwise(F.col("n_chars"))}
    return (docs.join(cuts, F.col("doc_id") == F.col("cut id"), "left").where(left.isNull() | (F.trim(left) != ""))
            .select(*(changed[c].alias(c) if c in changed else F.col(f"`{c}`") for c in docs.columns)))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    leaks = benchmark_passages(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def sample_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Two sampled segmentations of every document that is left."""
    return sampled_segmentations(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece sampling", sample_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

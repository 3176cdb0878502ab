"""The corpus operations over a folder of tables: ``(spark, root)`` -> DataFrame.

A table is the Parquet dataset ``<root>/<name>.parquet``: ``documents`` (``doc_id``,
``text``, ``lang``, ``source``, ``n_chars``), ``labels`` (``doc_id``, ``quality``, ``toxic``) and
``pages`` (``page_id``, ``url``, ``html``).
"""

from __future__ import annotations

import os
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from userlake.llm import divergence, exact_duplicates, fill_in_middle, mixing, near_duplicates, parity_join, perplexity, repeated_passages, sentencepiece_nbest, templates, toxicity
from userlake.settle import settle
from userlake.sources.tables import table_path


def load_sql(name: str) -> str:
    """DuckDB SQL that states what a query returns, from the folder ``sql``."""
    return resources.files("userlake.llm").joinpath(f"sql/{name}.sql").read_text(encoding="utf-8")


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def held_out(doc_id: F.Column) -> F.Column:
    """The quarter of documents whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel | None:
    """A classifier fitted to the labels outside the held-out quarter."""
    return toxicity.fit(docs, labels.where(~held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, with a decision at a score of 0.3."""
    docs = read(spark, root, "documents")
    scored = toxicity.score_toxicity(docs, toxicity_model(docs, read(spark, root, "labels")))
    return scored.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"), "rejected"
    )


def exact_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text; the newest of each group stays."""
    return exact_duplicates.exact_duplicate_groups(read(spark, root, "documents"), keep="largest")


def near_duplicates_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near duplicates at 85 per cent; the oldest of each group stays."""
    groups = near_duplicates.near_duplicate_groups(read(spark, root, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with weights that even out sources, languages and text forms a little, in a
    mixture of as many tokens as ``docs`` has."""
    margins = {"source": F.col("source"), "lang": F.col("lang"), "form": mixing.text_form(F.col("text"))}
    return mixing.mix_documents(docs, margins, size=1.0)


def mixture_weights(spark: SparkSession, root: str) -> DataFrame:
    """Weight, probability and draw of every document in the training mixture."""
    return mixed_documents(read(spark, root, "documents")).select(
        "doc_id", "source", "lang", "tokens", "weight", "probability", "sampled", "repeats"
    )


def piece_lattice(model_file: str | None = None) -> sentencepiece_nbest.PieceLattice:
    """The vocabulary in ``model_file``, by default the one in ``TOKENIZER_DIR``."""
    return sentencepiece_nbest.PieceLattice.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as tokens, with its four best segmentations."""
    return sentencepiece_nbest.encode_documents(read(spark, root, "documents"), piece_lattice())


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """The article of every page, and its length in characters."""
    texts = templates.extract_main_text(read(spark, root, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of those labelled as good."""
    docs = read(spark, root, "documents")
    good = settle(read(spark, root, "labels").groupBy("doc_id").agg(F.min("quality").alias("quality")).where("quality = 1"), "good-ids")
    return perplexity.score_quality(docs, docs.join(good, "doc_id", "left_semi"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return repeated_passages.drop_repeated_passages(read(spark, root, "documents"))


def divergence_of_sources(spark: SparkSession, root: str) -> DataFrame:
    """Distances between all sources of each language, and each source's typical terms."""
    return divergence.source_divergence(read(spark, root, "documents"))


def filled_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's fill-in-middle text and of the text restored from it."""
    filled = fill_in_middle.fill_in_middle(read(spark, root, "documents"))
    restored = fill_in_middle.restore(filled.withColumn("output_sha256", F.sha2("output", 256)))
    return restored.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", F.sha2("text", 256).alias("restored_sha256")
    )


def similar_groups_of_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 per cent of their four-word shingles."""
    return parity_join.similar_documents(read(spark, root, "documents"), percent=85, words=4).drop("text_md5")

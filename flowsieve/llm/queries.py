"""Built-in queries that apply each operator to its full input table in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowsieve.llm import recipe
from flowsieve.llm.columns import WHITESPACE
from flowsieve.llm.decontamination import contamination_report
from flowsieve.llm.language import identify_languages
from flowsieve.llm.language_model import TrigramModel
from flowsieve.llm.mixing import plan_mix
from flowsieve.llm.near_duplicates import similarity_classes
from flowsieve.llm.quality import score_quality
from flowsieve.llm.search import quantize_embeddings, top_matches
from flowsieve.llm.sharding import write_shards
from flowsieve.llm.substrings import remove_repeated_passages
from flowsieve.llm.tables import read_table
from flowsieve.llm.toxicity import ToxicityModel
from flowsieve.llm.urls import apply_url_rules
from flowsieve.runtime import scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding held-out labels from training."""
    documents = read_table(spark, data_dir, "documents")
    model = ToxicityModel.fit(
        documents, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    return model.score(documents).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    documents = read_table(spark, data_dir, "documents")
    return plan_mix(documents, recipe.MIXTURE, recipe.MIX_BUDGET).drop("budget")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality and whether to keep it."""
    documents = read_table(spark, data_dir, "documents")
    return score_quality(documents, read_table(spark, data_dir, "labels"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages and hash the remaining text."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    normalized_text = F.trim(
        F.regexp_replace(F.coalesce("text", F.lit("")), f"{WHITESPACE}+", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near duplicates, and the number of documents similar to it."""
    return similarity_classes(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark passage."""
    documents = read_table(spark, data_dir, "documents")
    return contamination_report(documents, read_table(spark, data_dir, "benchmark"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    fields = (F.lit(field) for rule in recipe.URL_RULES for field in rule)
    rules = F.stack(F.lit(len(recipe.URL_RULES)), *fields).alias(
        "host", "path", "verdict"
    )
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), spark.range(1).select(rules)
    )


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each page's language with a model trained on the documents' language labels."""
    model = TrigramModel.fit(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def shard_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-balanced shards and return a manifest of the written rows."""
    documents = read_table(spark, data_dir, "documents")
    sharded = write_shards(documents, recipe.SHARDING, scratch_path(spark, "shards"))
    text_bytes = F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return sharded.select(
        "doc_id",
        (F.length(text_bytes).cast("long") + recipe.SHARDING.record_bytes).alias(
            "size"
        ),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each query vector's top-k neighbours by inner product, excluding self-matches."""
    vectors = quantize_embeddings(read_table(spark, data_dir, "embeddings"))
    queries = vectors.where(F.col("vec_id") % recipe.QUERY_ID_DIVISOR == 0)
    return top_matches(queries, vectors, recipe.TOP_K)


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % recipe.HOLDOUT_MODULUS == 0

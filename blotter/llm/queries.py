"""The text-preparation operators applied to a folder of tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import (bloom_lm, decontamination, language, lattice, lexical_search, packing, resampling, simhash,
                         toxicity, urls, warc)
from blotter.llm.labels import labelled_sample
from blotter.llm.main_text import main_text
from blotter.session import scratch_path


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _id_fold(column: str, folds: int) -> Column:
    """A fold number from the CRC-32 of an id written as text."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probabilities that each document is junk and that it is toxic.

    The chain predicts junk first: ``labels`` marks toxicity and quality, and
    how noisy a text is changes what its words say about toxicity."""
    docs = _table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, _table(spark, sf_dir, "labels"))
    found = toxicity.category_probabilities(spark, model, F.col("text"))
    return docs.select("doc_id", found.alias("p")).select(
        "doc_id", F.col("p")[0].alias("junk"), F.col("p")[1].alias("toxic"), (F.col("p")[1] >= 0.5).alias("is_toxic"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """The chain junk, toxic fitted on a bounded sample of ``labels``."""
    known = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.fit_chain(labelled_sample(docs, known), ["junk", "toxic"])


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of them."""
    docs = _table(spark, sf_dir, "documents")
    held_out = _id_fold("doc_id", 5) == 0
    model = language.fit(docs.where(~held_out))
    found = language.identify(spark, model, F.col("text"))
    return docs.select("doc_id", held_out.alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of each document by SimHash."""
    return simhash.near_duplicates(_table(spark, sf_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate links and group of each embedding."""
    return lattice.near_duplicate_vectors(_table(spark, sf_dir, "embeddings"))


# Hosts and paths whose pages are wanted or not: (host, path, verdict).
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
             ("org", "/fr/", "allow")]


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's URL is wanted, by rule or by language model."""
    return urls.judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    found = decontamination.find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), F.col("n_hit").cast("long").alias("n_hit"),
                        F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def with_packing_columns(docs: DataFrame, cluster: str | None = None) -> DataFrame:
    """``docs`` as packing wants them: length in words, source and cluster.

    Without a column ``cluster``, texts that differ only in letter case or
    spacing are one cluster."""
    words = F.split(F.trim(F.regexp_replace(F.lower("text"), r"\s+", " ")), " ")
    texts = docs.select("doc_id", "source", words.alias("words"), (F.col(cluster) if cluster else F.lit(None)).alias("cluster"))
    return texts.select("doc_id", "source", F.when(F.array_join("words", "") != "", F.size("words")).alias("length"),
                        F.col("cluster") if cluster else F.xxhash64("words").alias("cluster"))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The training sequence and place of every piece of every document.

    Near duplicates are one cluster and never share a sequence.  They are found
    by row, as ids can be missing or repeated."""
    folder = scratch_path(spark, "numbered-documents")
    _table(spark, sf_dir, "documents").select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "source", "text").write.parquet(folder)
    docs = spark.read.parquet(folder)
    groups = simhash.near_duplicates(docs, "row").select("row", "component_id")
    columns = with_packing_columns(docs.join(groups, "row"), "component_id")
    return packing.pack(columns.checkpoint(eager=True))


def quality_sample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents drawn by how much they read like those labelled good."""
    docs = _table(spark, sf_dir, "documents")
    good = _table(spark, sf_dir, "labels").where("quality = 1 and toxic = 0").select("doc_id", "quality")
    return resampling.resample(docs, labelled_sample(docs, good).select("text"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to WARC archives and describe them as read back."""
    warc.register(spark)
    folder = scratch_path(spark, "archives")
    warc.archive_records(_table(spark, sf_dir, "pages")).write.format("warc").mode("append").save(folder)
    payload = F.col("payload")
    stored = payload.isNotNull()
    return spark.read.format("warc").load(folder).select(
        F.col("record_id").cast("long").alias("page_id"),
        F.when(stored, F.length(payload).cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(stored, warc.digest_column(payload)).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.col("refers_to").cast("long").alias("refers_to"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probabilities of each document, learned from six sevenths of them."""
    docs = _table(spark, sf_dir, "documents")
    held_out = _id_fold("doc_id", 7) == 2
    model, counts = bloom_lm.fit(docs.where(~held_out).select("text"))
    return bloom_lm.score_texts(docs, model, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each page, without menus, adverts and other furniture."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.select("*", F.length("text").cast("long").alias("n_chars"))


def ranked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.search(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))

"""Jobs that apply the corpus operators to whole tables under a folder and return one row per
document, page or finding. Each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm import (
    bpe,
    clustering,
    decontamination,
    labels,
    personal_data,
    quality,
    repeated_lines,
    sharding,
    simhash,
    sketch,
    toxicity,
    url_filter,
    web_archive,
)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count, and digests of the token ids and of the decoded text."""
    coded = bpe.encode_and_decode(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return coded.select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, places and a digest of the personal data in each document."""
    found = personal_data.find_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def written(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(written("base_spans").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all pages to archives and describes each record as read back from them."""
    return web_archive.read_archives(web_archive.write_archives(_table(spark, tables_dir, "pages"))).drop("payload")


def _scored(docs: DataFrame, score: str, threshold: float) -> DataFrame:
    return docs.select(
        "doc_id", labels.is_held_out(F.col("doc_id")).alias("held_out"), F.col(score).alias("score"),
        (F.col(score) >= threshold).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of each document, by a model fitted to the labels that are not held out."""
    docs, marks = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    model = quality.train_quality_model(labels.training_texts(docs, marks, "quality", quality.MAX_TRAINING_ROWS))
    return _scored(quality.score_quality(docs, model), "quality_score", 0.5)


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    docs, marks = _table(spark, tables_dir, "documents"), _table(spark, tables_dir, "labels")
    return toxicity.train_toxicity_model(labels.training_texts(docs, marks, "toxic", toxicity.MAX_TRAINING_ROWS))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by a model fitted to the labels that are not held out."""
    scored = toxicity.score_toxicity(_table(spark, tables_dir, "documents"), toxicity_model(spark, tables_dir))
    return _scored(scored, "toxicity_score", 0.7)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return decontamination.benchmark_leaks(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of each document."""
    groups = simhash.near_duplicate_groups(_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of each document; row counts of shards differ by one at most."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), 16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve_place"
    )


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that lost repeated passages: the text left, and what was removed from where."""
    cleaned = repeated_lines.remove_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.where(F.size("removed") > 0).select(
        "doc_id", "text", "removed", F.array_distinct(F.transform("removed", lambda s: s["kept_doc_id"])).alias("kept_doc_ids")
    )


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited text, whose last third comes from the
    next document, and how alike they and the next document's are."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pairs = sketch.with_next_document(docs, ["text"])
    n = F.length("text")
    third = F.floor(n / 3).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - third), F.substring(F.col("next_text"), F.lit(1), third))
    pairs = pairs.withColumns({"n_chars": n.cast("long"), "edited": edited})
    pairs = sketch.with_sketches(pairs, {"fingerprint": "text", "next_fingerprint": "next_text", "edited_fingerprint": "edited"})
    pairs = sketch.with_containment(pairs, "fingerprint", "edited_fingerprint", "near_edited")
    pairs = sketch.with_containment(pairs, "fingerprint", "next_fingerprint", "near_next")
    return pairs.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        "near_edited", "near_next",
    )


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster of each embedding, its distance, and how tight the clusters are."""
    found = clustering.cluster_vectors(_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", clusters=40, rounds=5, dimensions=64)
    digest = F.sha2(F.array_join("centroid", ",").cast("binary"), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


#: Parts of the web to take pages from and to leave out.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page may be used, by rules for its address or by how that is written."""
    judged = url_filter.judge_urls(_table(spark, tables_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "url_score")

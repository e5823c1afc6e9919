"""Queries that run each operator with production settings on a full table in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    when,
)

from panelkit.llm import url_filter
from panelkit.llm.embedding_dedup import group_similar_vectors
from panelkit.llm.language import LanguageProfiles
from panelkit.llm.line_dedup import dedup_lines
from panelkit.llm.mixing import mix_sources, word_count
from panelkit.llm.packing import pack_documents
from panelkit.llm.quality import score_quality
from panelkit.llm.rows import in_fold
from panelkit.llm.sharding import Topology, assign_shards
from panelkit.llm.simhash_dedup import group_near_duplicates
from panelkit.llm.steps import store
from panelkit.llm.toxicity import ToxicityModel
from panelkit.llm.url_filter import ALLOW, BLOCK
from panelkit.operators.execution import ensure_parallelism
from panelkit.sources.tables import create_literal_table, read_table

TOPOLOGY = Topology.uniform(regions=2, racks=3, shards=4)

# (number of folds, index of the fold held out from training)
TOXICITY_TEST_FOLD = (5, 0)
LANGUAGE_TEST_FOLD = (4, 2)

SITE_RULES = (
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
)
# One category per line: ad hosts, spam and fraud, gambling and adult sites, non-content pages, downloads.
BLOCKED_PATTERNS = """
    ||ads^ ||adserver^ ||tracker^ /banners/*.gif|
    ||spam^ ^cheap^*pills^ ^viagra^ ^payday^loans^ ||phishing^ ||malware^ ^warez^
    ^casino^ ^bets^ ^betting^ ^porn^ ^xxx^ ||adult^
    /wp-login.php /wp-admin/ /cgi-bin/ /search?*q= ^sessionid= ^add-to-cart=
    .exe| .apk| .torrent|
""".split()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents`` with enough partitions to use every core, even from a single small file."""
    return ensure_parallelism(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 shards, and report its shard after adding a 25th."""
    text = coalesce("text", lit(""))
    doc_stats = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + 8).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    grown_shard = (
        TOPOLOGY.grown("region0", "rack0")
        .locate("doc_id")["shard"]
        .alias("grown_shard")
    )
    return assign_shards(doc_stats, TOPOLOGY).select(
        *doc_stats.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        grown_shard,
        "region",
        "rack",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts, quality filter result and failed rules."""
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    scored_df = score_quality(read_documents(spark, data_dir).select("doc_id", "text"))
    return scored_df.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality_probability",
        "objections",
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's matches at cosine similarity >= 0.95 and its connected component."""
    return group_similar_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.95
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and token id checksum."""
    chunks = pack_documents(read_documents(spark, data_dir), capacity=2048, end_id=1)
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash (3-word shingles) and its component at Hamming distance <= 2."""
    groups = group_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, radius=2
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out one fifth of the labels from training."""
    docs = read_documents(spark, data_dir)
    is_held_out = in_fold(*TOXICITY_TEST_FOLD)
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    return model.predict(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized training mix that upsamples small sources and downsamples large ones."""
    token_counts = read_documents(spark, data_dir).select(
        "doc_id", "source", word_count().alias("n_tokens")
    )
    return mix_sources(store(token_counts), "n_tokens")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return dedup_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def language_profiles(spark: SparkSession, data_dir: str) -> LanguageProfiles:
    """Fit language profiles on all labelled documents outside the held-out fold."""
    return LanguageProfiles.fit(
        read_documents(spark, data_dir).filter(~in_fold(*LANGUAGE_TEST_FOLD))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, scored by cosine similarity to that language's profile."""
    predictions = language_profiles(spark, data_dir).predict(
        read_documents(spark, data_dir)
    )
    return predictions.select(
        "doc_id", in_fold(*LANGUAGE_TEST_FOLD).alias("held_out"), "lang_pred", "score"
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the longest matching site ``rule``, falling back to a blocklist ``pattern``."""
    sites = create_literal_table(
        spark, SITE_RULES, "host string, path string, verdict string"
    )
    blocklist = [{"pattern": pattern, "verdict": BLOCK} for pattern in BLOCKED_PATTERNS]
    patterns = create_literal_table(spark, blocklist, "pattern string, verdict string")
    rules = url_filter.compile_site_rules(sites).union(
        url_filter.compile_pattern_rules(patterns)
    )
    verdicts = url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages").select("page_id", "url"), rules
    )
    site, pattern = (
        when(col("rule_kind") == kind, col("rule")) for kind in ("site", "pattern")
    )
    return verdicts.select(
        "page_id",
        "host",
        "path",
        site.alias("rule"),
        "verdict",
        pattern.alias("pattern"),
    )

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. Every stage
except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from panelkit.llm.line_dedup import dedup_lines
from panelkit.llm.mixing import MixTarget, mix_sources, word_count
from panelkit.llm.packing import pack_documents
from panelkit.llm.queries import language_profiles, read_documents
from panelkit.llm.rows import unwrap_rows, wrap_rows
from panelkit.llm.simhash_dedup import drop_near_duplicates
from panelkit.sources.scratch import new_folder, temporary_tables

# Upsampling would reintroduce duplicates, so sources are balanced by downsampling only.
# budget_share is a lower bound: without it, one tiny source could shrink the whole corpus to match it.
MIX = MixTarget(entropy=0.95, max_epochs=1, budget_share=0.8, grow_budget=True)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no recognized language, and fill null ``lang`` with the prediction."""
    recognized_df = language_profiles(spark, sf_dir).keep_recognized(
        wrap_rows(docs, text="text")
    )
    return unwrap_rows(recognized_df, lang=coalesce("row.lang", "lang_pred"))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines (keeping the first), recompute ``n_chars`` and drop documents left blank."""
    row_without_text = col("row").withField("text", lit(""))
    wrapped_df = wrap_rows(docs, doc_id="doc_id", text="text").withColumn(
        "row", row_without_text
    )
    deduped_df = dedup_lines(wrapped_df).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    return unwrap_rows(deduped_df, text="text", n_chars=length("text").cast("long"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash Hamming distance of at most 2 and keep each cluster's lowest id."""
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample larger sources only as far as ``MIX`` requires, removing at most 20% of the corpus.

    Documents with no words are also dropped.
    """
    wrapped_df = wrap_rows(docs, doc_id="doc_id", source="source")
    return unwrap_rows(mix_sources(wrapped_df, word_count("row.text"), MIX))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, returning each segment with its token ids and position."""
    return pack_documents(docs, capacity=2048, end_id=1)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is written as Parquet to the shared checkpoint directory under the stage name, then
    read back as input to the next stage. A stage's temporary tables are removed as soon as it finishes.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = new_folder(spark, name)
        with temporary_tables(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs

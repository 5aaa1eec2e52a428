"""Build training sequences from raw documents: quality filtering, deduplication, decontamination and packing.

Each stage takes the previous stage's output and the directory containing ``labels`` and ``benchmark``. All stages but
the last preserve their input columns. See each operator for how it handles null text, empty tables, and duplicate or
null ids; near-duplicate removal also deduplicates identical rows.

    python corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from ledgerfold.llm.decontamination import drop_contaminated
from ledgerfold.llm.line_dedup import drop_common_lines
from ledgerfold.llm.near_dedup import drop_near_duplicates
from ledgerfold.llm.packing import pack_pieces
from ledgerfold.llm.quality_classifier import fit_quality_model, keep_good_documents
from ledgerfold.llm.queries import (
    quality_training_labels,
    read_documents,
    read_table,
    tokenizer_file,
)
from ledgerfold.scratch import materialize_and_clean_shuffles
from ledgerfold.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all documents if none are labeled."""
    return keep_good_documents(
        docs, fit_quality_model(docs, quality_training_labels(spark, data_dir))
    )


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop common lines and recompute ``n_chars``. Documents with no remaining lines are kept with empty text."""
    deduped_docs = drop_common_lines(docs, with_counts=False)
    if "n_chars" in docs.columns:
        deduped_docs = deduped_docs.withColumn(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    return deduped_docs


def dedup_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into training sequences, returning each segment with its token ids and their checksum."""
    return pack_pieces(docs, tokenizer_file()).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_dedup", dedup_near_copies),
    ("decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in shared scratch space."""
    docs = read_documents(spark, data_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_shuffles(stage(spark, docs, data_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output and the input table directory. Its result
is written to the session's shared directory as Parquet and read back, so losing an executor never
recomputes an earlier stage. When run as a script, it persists each stage's output as a table, and
an interrupted run resumes after the last completed stage.
"""

import argparse
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.execution import apply_text_step, store
from lanecast.llm.language_id import UNDETERMINED, fit_identifier, identify_languages
from lanecast.llm.near_dedup import drop_near_duplicates
from lanecast.llm.packing import assemble_sequences
from lanecast.llm.pseudonyms import pseudonymize
from lanecast.llm.queries import build_piece_records, get_pseudonym_key, read_table
from lanecast.llm.substring_dedup import remove_duplicate_substrings
from lanecast.session import create_session
from lanecast.sources.storage import release, scratch_scope
from lanecast.sources.warehouse import Warehouse

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the corpus's languages.

    A corpus with no language labels provides no training data, so only the letter check applies.
    """
    identifier = fit_identifier(docs)
    is_known = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    if not identifier.languages:
        is_known = F.col("text").rlike(r"\p{L}")
    return apply_text_step(
        docs, lambda df: identify_languages(df, identifier).filter(is_known)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents sharing 80% of their five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove 50-word spans seen in an earlier document, and drop documents this leaves empty."""
    not_emptied = "n_removed = 0 OR n_removed < n_words"
    return _recompute_n_chars(
        apply_text_step(
            docs, lambda df: remove_duplicate_substrings(df).filter(not_emptied)
        )
    )


def replace_personal_values(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Pseudonymize PII (personal numbers, dates, addresses, credentials) with the session's key."""
    return _recompute_n_chars(
        apply_text_step(docs, lambda df: pseudonymize(df, get_pseudonym_key(spark)))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into pieces that pack into 1024-token sequences."""
    return build_piece_records(docs)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("pii", replace_personal_values),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return one row per packed piece.

    The first stage drops null and empty texts, and an empty table yields no pieces. Both dedup
    stages treat rows with the same id as one document, so they are kept or dropped together.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(spark) as retain:
            docs, previous_docs = retain(store(stage(spark, docs, sf_dir))), docs
        release(previous_docs)
    return docs


def _fingerprint_table_files(df: DataFrame) -> str:
    """Hash a table's file paths, sizes and modification times without reading any data column."""
    metadata = df.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return str(
        df.select(file_hash.alias("stamp"))
        .distinct()
        .agg(F.bit_xor("stamp"))
        .first()[0]
    )


def build_tables(warehouse: Warehouse, sf_dir: str) -> dict[str, int]:
    """Persist each stage's output and the padded ``sequences`` as tables; return their row counts.

    Each table records a fingerprint of its inputs and is rebuilt only when they change: the
    ``documents`` files, the upstream table or the pseudonymization key. Use a new namespace after
    changing the code or the vocabulary. Tables upstream of ``pii`` still contain PII.
    """
    spark = warehouse.spark
    docs = read_table(spark, sf_dir, "documents")
    row_counts = {"documents": docs.count()}
    fingerprint = _fingerprint_table_files(docs)
    assembly_stage = (
        "sequences",
        lambda spark, pieces, sf_dir: assemble_sequences(pieces),
    )
    for name, stage in [*STAGES, assembly_stage]:
        if stage is replace_personal_values:
            # The version note is plain text, so use a slow hash to resist brute-forcing the key.
            key = get_pseudonym_key(spark)
            salt = fingerprint.encode()
            fingerprint = hashlib.scrypt(key, salt=salt, n=2**14, r=8, p=1).hex()
        last_version = warehouse.version(name)
        if last_version is None or last_version.note != fingerprint:
            with scratch_scope(spark):
                warehouse.replace(name, stage(spark, docs, sf_dir), note=fingerprint)
        docs, (fingerprint,) = warehouse.table(name), warehouse.version(name).parts
        row_counts[name] = warehouse.report_rows(name)
    return row_counts


def main() -> None:
    """Build the tables for the directories given on the command line and print their row counts."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training sequences."
    )
    parser.add_argument("inputs", help="folder with documents.parquet")
    parser.add_argument("location", help="folder for the tables")
    parser.add_argument(
        "--namespace", default="corpus", help="catalog namespace of the tables"
    )
    args = parser.parse_args()
    warehouse = Warehouse.open(create_session(), args.namespace, args.location)
    for name, row_count in build_tables(warehouse, args.inputs).items():
        print(f"{name:16}{row_count:>16,}")


if __name__ == "__main__":
    main()

"""Predefined queries that run each operator with production settings on a full table in a folder.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url) and
``embeddings`` (vec_id, embedding, label). Texts and token ids are reported as digests so that two
runs can be compared cheaply; call the operators directly to get the full data.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm import bpe
from lanecast.llm.embedding_dedup import find_similar_vectors
from lanecast.llm.execution import configure_session
from lanecast.llm.language_id import fit_identifier, identify_languages
from lanecast.llm.language_model import train_and_score
from lanecast.llm.minhash import Similarity
from lanecast.llm.near_dedup import find_near_duplicates
from lanecast.llm.packing import split_into_pieces
from lanecast.llm.pseudonyms import pseudonymize
from lanecast.llm.quality import fit_references, evaluate_quality
from lanecast.llm.substring_dedup import remove_duplicate_substrings
from lanecast.llm.url_filter import UrlRule, build_keyword_block_list, evaluate_urls
from lanecast.llm.words import SEPARATOR

PSEUDONYM_KEY_SETTING = "spark.lanecast.pseudonym.secret"
VOCABULARY_FILE = "byte_bpe_50k.json"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

_log = logging.getLogger(__name__)


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read a Parquet table from a folder, configuring the session as a side effect."""
    return configure_session(spark).read.parquet(
        f"{str(folder).rstrip('/')}/{table_name}.parquet"
    )


def load_default_codec(folder: str | None = None) -> bpe.BytePairCodec:
    """Load the production BPE vocabulary from ``folder``, falling back to ``TOKENIZER_DIR``."""
    return bpe.BytePairCodec(
        os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def get_pseudonym_key(spark: SparkSession) -> bytes:
    """Return the session's pseudonymization key, or warn and use an insecure one for trial runs."""
    if key := spark.conf.get(PSEUDONYM_KEY_SETTING, None):
        return key.encode()
    _log.warning(
        "%s is not set, so anyone can reverse these pseudonyms.", PSEUDONYM_KEY_SETTING
    )
    return b"public key for trial runs"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``n_folds``. False for a null id."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def repeat_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-word passages seen in earlier documents; report removals and a hash of the rest."""
    deduplicated = remove_duplicate_substrings(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace("text", rf"{SEPARATOR}{{2,}}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalized_text, F.lit("")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest, "removed")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances from the nearest language and ``kept`` flag."""
    documents = read_table(spark, folder, "documents")
    return evaluate_quality(
        documents.select("doc_id", "text"), fit_references(documents)
    ).drop("text")


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a network trained with 25% of documents held out."""
    documents = read_table(spark, folder, "documents").withColumn(
        "held_out", _in_fold(2, 4)
    )
    predictions = identify_languages(
        documents, fit_identifier(documents.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's probability under a trigram model trained with 10% held out."""
    model, scores = train_and_score(
        read_table(spark, folder, "documents"), ~_in_fold(0, 10)
    )
    return scores.select(
        "doc_id",
        (~F.col("training")).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each page's URL against ``URL_RULES`` and a keyword-based domain block list."""
    pages = read_table(spark, folder, "pages")
    evaluated = evaluate_urls(pages, build_keyword_block_list(pages), URL_RULES)
    return evaluated.select("page_id", "host", "path", "rule", "verdict", "listed")


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return bpe.encode(documents, load_default_codec(), round_trip=True).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pseudonymized_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, along with their positions."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonymize(documents, get_pseudonym_key(spark))


def build_piece_records(documents: DataFrame) -> DataFrame:
    """Return document pieces packed into 1024-token sequences, with token ids and a checksum."""
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return split_into_pieces(documents, load_default_codec()).select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in the packed sequences."""
    return build_piece_records(read_table(spark, folder, "documents")).drop("token_ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using 85% similarity of their five-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), Similarity(threshold=0.85)
    )


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Link and group vectors that share a label and have a cosine similarity of at least 0.98."""
    return find_similar_vectors(read_table(spark, folder, "embeddings"))

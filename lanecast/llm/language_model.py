"""An n-gram language model over a full corpus, stored in sharded Elias-Fano tries.

The model is unpruned and uses interpolated absolute discounting over an additively smoothed
unigram model:

    P(word | context) = discounted(context, word) + backoff(context) * P(word | shorter context)

The model grows with the corpus, so it is never broadcast. Each block of documents queries the
shards that own its n-gram contexts through :mod:`lanecast.llm.parcels`. To limit skew, a hot
(``busy``) context is partitioned across several shards by its next word, and its total count is
shipped in the task closure. Scores therefore do not depend on the number of shards.

Each trie is a file in shared storage that tasks memory-map. If the storage does not support memory
mapping, the serialized trie (its ``image``) is stored inline in the tries table instead.
"""

import mmap
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.llm.arrays import lengths_to_offsets, row_sums
from lanecast.llm.execution import (
    arrow_schema,
    as_table,
    load_records,
    save_records,
    store,
)
from lanecast.llm.ngram_trie import PROBABILITIES, NgramTrie, build_trie_image, quantize
from lanecast.llm.parcels import (
    MESSAGE_SCHEMA,
    NgramExchange,
    MergedRequests,
    ShardRouting,
    index_contexts,
    hash_rows,
)
from lanecast.llm.token_blocks import (
    END_WORD,
    Block,
    build_vocabulary,
    encode_blocks,
    split_into_blocks,
)
from lanecast.sources.storage import release, create_scratch_folder

UNSEEN_COUNT = 0.1
# A hot context must exceed 1 / _MAX_HOT_CONTEXTS of all tokens, which bounds how many there are.
_MAX_HOT_CONTEXTS = 2**22

_COUNTS_TYPE = "array<struct<key long, n long>>"
_TRIE_IMAGES_SCHEMA = "shard long, path string, image binary"
_TRIES_SCHEMA = f"""
    {_TRIE_IMAGES_SCHEMA}, successors {_COUNTS_TYPE}, frequent {_COUNTS_TYPE}, senders array<long>, answers array<binary>
"""
_MODEL_HEADER_SCHEMA = """
    train_tokens long, distinct_tokens long, layers array<struct<
        order int, shards long, fan_out long, part_tokens long,
        busy_keys array<long>, busy_totals array<long>, busy_weights binary
    >>
"""
_SCORES_SCHEMA = """
    doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double
"""


@dataclass(frozen=True)
class ModelSettings:
    """Training settings, including the maximum n-gram order and the absolute discount.

    ``shard_tokens`` (tokens per shard) and ``fan_out`` (maximum messages per sender) only affect
    how the work is partitioned.
    """

    order: int = 3
    discount: float = 0.9
    shard_tokens: int = 800_000
    fan_out: int = 512

    def __post_init__(self):
        if self.order < 2 or not 0 < self.discount < 1:
            raise ValueError(
                "The order must be at least 2, and the discount between 0 and 1."
            )
        if self.fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")


@dataclass(frozen=True)
class _Layer:
    """The tries for one n-gram order, plus backoff weights for hot contexts, which span shards."""

    routing: ShardRouting
    tries: DataFrame
    busy_weights: np.ndarray


@dataclass(frozen=True)
class NgramModel:
    """A trained model. Use :func:`save_model` to persist it beyond the Spark application."""

    vocabulary: DataFrame
    train_tokens: int
    distinct_tokens: int
    layers: Sequence[_Layer] = ()


def _save_trie(image: bytes, folder: str) -> tuple[str | None, bytes | None]:
    """Write a trie file and return ``(path, None)``, or ``(None, image)`` for unmounted storage."""
    if not folder.startswith("file:"):
        return None, image
    # Each task attempt writes to a unique path; only a successful one is recorded in the table.
    path = f"{folder.removeprefix('file:')}/{uuid.uuid4().hex}.trie"
    Path(path).write_bytes(image)
    return path, None


def _open_trie(path: str | None, image: bytes | None) -> NgramTrie:
    if path is None:
        return NgramTrie(image)
    with open(path, "rb") as file:
        return NgramTrie(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


def _build_tries(
    messages: DataFrame,
    routing: ShardRouting,
    discount: float,
    end_id: int,
    hot_threshold: int,
) -> DataFrame:
    """Build one row per shard with its trie, hot-context successor counts and frequent n-grams.

    Each shard also serves its requests from the finished trie while they are still in memory.
    """
    schema = arrow_schema(_TRIES_SCHEMA)
    folder = create_scratch_folder(messages.sparkSession)

    def to_count_pairs(keys: np.ndarray, values: np.ndarray) -> list:
        return list(zip(keys.tolist(), values.tolist(), strict=True))

    def build_shard(shard_messages: pa.Table) -> pa.Table:
        requests = MergedRequests(shard_messages)
        observed = np.flatnonzero(requests.counts)
        *ngrams, counts = (
            column.take(observed) for column in (*requests.grams, requests.counts)
        )
        keys, context_idx = index_contexts(ngrams)
        successors = np.bincount(context_idx)
        totals = np.bincount(context_idx, counts)
        hot, slots = routing.find_busy(keys)
        totals[hot] = routing.busy_totals[slots]
        probs = (counts - discount) / totals[context_idx]
        path, image = _save_trie(
            build_trie_image(ngrams, probs, discount * successors / totals), folder
        )
        frequent = np.flatnonzero((counts > hot_threshold) & (ngrams[-1] != end_id))
        responses = requests.answer(_open_trie(path, image).lookup(requests.grams))
        row = {
            "shard": requests.receiver,
            "path": path,
            "image": image,
            "successors": to_count_pairs(routing.busy_keys[slots], successors[hot]),
            "frequent": to_count_pairs(
                hash_rows([column[frequent] for column in ngrams]), counts[frequent]
            ),
            "senders": responses["sender"].to_pylist(),
            "answers": responses["content"].to_pylist(),
        }
        return pa.Table.from_pylist([row], schema)

    return store(messages.groupBy("receiver").applyInArrow(build_shard, _TRIES_SCHEMA))


def _sum_shard_counts(tries: DataFrame, counts_col: str) -> dict[int, int]:
    """Sum ``counts_col`` by key across shards. The result has at most one entry per hot context."""
    totals = tries.select(F.inline(counts_col)).groupBy("key").sum("n").toArrow()
    return dict(zip(*totals.to_pydict().values(), strict=True))


def _count_tokens(blocks: DataFrame) -> int:
    return blocks.select(F.explode("lengths")).groupBy().sum().first()[0] or 0


def _extract_responses(tries: DataFrame) -> DataFrame:
    responses = tries.select("shard", F.inline(F.arrays_zip("senders", "answers")))
    return responses.selectExpr(
        "senders AS sender", "shard AS receiver", "answers AS content"
    )


def _train_layers(
    blocks: DataFrame, model: NgramModel, settings: ModelSettings
) -> tuple[list[_Layer], list[DataFrame]]:
    """Train one layer per order from 2 up. Return the layers and their responses to the blocks."""
    n_shards = _count_tokens(blocks) // settings.shard_tokens + 1
    part_tokens = settings.shard_tokens // 4 + 1
    hot_threshold = max(part_tokens, model.train_tokens // _MAX_HOT_CONTEXTS)
    hot_words = model.vocabulary.filter(
        f"count > {hot_threshold} OR word = {END_WORD}"
    ).toArrow()
    (eos,) = hot_words.slice(hot_words["word"].index(END_WORD).as_py(), 1).to_pylist()
    hot_counts = dict(
        zip(
            hash_rows([hot_words["id"]]).tolist(),
            hot_words["count"].to_pylist(),
            strict=True,
        )
    )
    layers, responses = [], []
    for order in range(2, settings.order + 1):
        if layers:
            start_key = hash_rows([[eos["id"]]] * (order - 1)).item()
            hot_counts = _sum_shard_counts(layers[-1].tries, "frequent") | {
                start_key: eos["count"]
            }
        keys, totals = np.array(sorted(hot_counts.items())).T
        routing = ShardRouting(
            order, n_shards, settings.fan_out, part_tokens, keys, totals
        )
        exchange = NgramExchange(blocks, routing)
        tries = _build_tries(
            exchange.parcels, routing, settings.discount, eos["id"], hot_threshold
        )
        responses.append(exchange.carry_back(_extract_responses(tries)))
        successors = np.array(
            [n for _, n in sorted(_sum_shard_counts(tries, "successors").items())]
        )
        layers.append(
            _Layer(routing, tries, quantize(settings.discount * successors / totals))
        )
    return layers, responses


def _query_layer(blocks: DataFrame, layer: _Layer, n_replicas: int) -> DataFrame:
    """Look up the blocks' n-grams, balancing requests across ``n_replicas`` copies of each trie."""
    schema = arrow_schema(MESSAGE_SCHEMA)

    def serve_requests(messages: pa.Table, tries: pa.Table) -> pa.Table:
        if not messages.num_rows:
            return schema.empty_table()
        trie_rows = tries.select(["path", "image"]).to_pylist()
        requests = MergedRequests(messages)
        trie = _open_trie(**trie_rows[0]) if trie_rows else NgramTrie()
        return as_table(requests.answer(trie.lookup(requests.grams)), schema)

    exchange = NgramExchange(blocks, replace(layer.routing, copies=n_replicas))
    first_id = F.col("shard") * n_replicas
    replica_id = F.explode(F.sequence(first_id, first_id + n_replicas - 1)).alias(
        "receiver"
    )
    tries = layer.tries.select(replica_id, "path", "image").groupBy("receiver")
    responses = (
        exchange.parcels.groupBy("receiver")
        .cogroup(tries)
        .applyInArrow(serve_requests, MESSAGE_SCHEMA)
    )
    return exchange.carry_back(store(responses))


def _score_blocks(
    blocks: DataFrame, model: NgramModel, layer_responses: Sequence[DataFrame]
) -> DataFrame:
    """Score each document using the lookup responses for every n-gram order."""
    schema = arrow_schema(_SCORES_SCHEMA)
    smoothed_total = model.train_tokens + UNSEEN_COUNT * (model.distinct_tokens + 1)
    layers = [(layer.routing, layer.busy_weights) for layer in model.layers]

    def score_block(row: pa.Table, responses: pa.Table) -> pa.Table:
        block = Block.from_row(row)
        offsets = lengths_to_offsets(block.lengths)
        probs = unigram_probs = ((block.counts + UNSEEN_COUNT) / smoothed_total)[
            block.tokens
        ]
        for routing, hot_weights in layers:
            ngrams, ngram_idx = block.grams(routing.order)
            codes = routing.unwrap(
                ngrams, responses.filter(pc.equal(responses["order"], routing.order))
            )
            keys, context_idx = index_contexts(ngrams)
            weights, (hot, slots) = np.empty(len(keys), np.uint8), routing.find_busy(
                keys
            )
            weights[context_idx] = codes[:, 1]
            weights[hot] = hot_weights[slots]
            codes[:, 1] = weights[context_idx]
            discounted_probs, weights = PROBABILITIES.take(
                codes.take(ngram_idx, axis=0)
            ).T
            probs = np.minimum(discounted_probs + weights * probs, 1)
        columns = {
            "doc_id": row["doc_ids"][0].values,
            "training": block.training,
            "n_tokens": block.lengths,
            "n_known": row_sums((block.counts > 0)[block.tokens], offsets),
            "base_score": np.add.reduceat(np.log10(unigram_probs), offsets[:-1]),
            "score": np.add.reduceat(np.log10(probs), offsets[:-1]),
        }
        return as_table(columns, schema)

    empty_df = blocks.sparkSession.createDataFrame(
        [], f"{MESSAGE_SCHEMA}, order int"
    ).limit(0)
    tagged = (
        df.withColumn("order", F.lit(order))
        for order, df in enumerate(layer_responses, 2)
    )
    responses = reduce(lambda left, right: left.union(right), tagged, empty_df)
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(score_block, _SCORES_SCHEMA)
    )


def train_and_score(
    documents: DataFrame, is_training: Column, settings: ModelSettings = ModelSettings()
) -> tuple[NgramModel, DataFrame]:
    """Train a model on the documents where ``is_training`` is true, and score all documents.

    Duplicate rows are counted each time. See :func:`score_documents` for the output columns.
    """
    raw_blocks = split_into_blocks(documents, is_training)
    vocabulary = build_vocabulary(raw_blocks)
    blocks = encode_blocks(raw_blocks, vocabulary)
    release(raw_blocks)
    n_tokens, vocab_size = vocabulary.agg(F.sum("count"), F.count("*")).first()
    model = NgramModel(vocabulary, n_tokens or 0, vocab_size)
    layers, responses = _train_layers(blocks, model, settings) if n_tokens else ([], [])
    model = replace(model, layers=layers)
    return model, _score_blocks(blocks, model, responses)


def score_documents(documents: DataFrame, model: NgramModel) -> DataFrame:
    """Return one row per input row, with the log10 probability of its full text as ``score``.

    The other columns are ``doc_id``, ``training`` (whether it was used for training), ``n_tokens``
    (words plus one end token), ``n_known`` (in-vocabulary tokens) and ``base_score`` (the unigram
    score). Extra input columns are ignored. A null or empty text consists of only the end token.
    A model with no training data treats every token as the unknown word, with probability 1.
    """
    raw_blocks = split_into_blocks(documents, F.lit(False))
    blocks = encode_blocks(raw_blocks, model.vocabulary)
    release(raw_blocks)
    n_replicas = max(1, round(_count_tokens(blocks) / max(1, model.train_tokens)))
    return _score_blocks(
        blocks,
        model,
        [_query_layer(blocks, layer, n_replicas) for layer in model.layers],
    )


def _relocate_tries(tries: DataFrame, folder: str = "") -> DataFrame:
    """Copy the tries to new files if ``folder`` is mounted, otherwise inline them in the table."""
    schema = arrow_schema(_TRIE_IMAGES_SCHEMA)

    def relocate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            path, image = _save_trie(
                row["image"] or Path(row["path"]).read_bytes(), folder
            )
            yield pa.RecordBatch.from_pylist(
                [row | {"path": path, "image": image}], schema
            )

    return tries.select(schema.names).mapInArrow(
        relocate_partition, _TRIE_IMAGES_SCHEMA
    )


def save_model(model: NgramModel, folder: str) -> None:
    """Save a model to a new folder as Parquet tables that can be copied to any file system.

    Executors write the vocabulary and tries. The header is written last, so a partially saved
    model cannot be loaded.
    """
    model.vocabulary.write.parquet(f"{folder}/vocabulary")
    layers = []
    for layer in model.layers:
        routing = layer.routing
        # Rows are megabytes each, and by default the writer checks its buffer only every 100 rows.
        writer = _relocate_tries(layer.tries).write.option(
            "parquet.page.size.row.check.min", 1
        )
        writer.parquet(f"{folder}/order_{routing.order}")
        routing_params = (
            routing.order,
            routing.shards,
            routing.fan_out,
            routing.part_tokens,
        )
        hot_contexts = (
            routing.busy_keys,
            routing.busy_totals,
            layer.busy_weights.tobytes(),
        )
        layers.append(routing_params + hot_contexts)
    header = (model.train_tokens, model.distinct_tokens, layers)
    save_records(
        model.vocabulary.sparkSession,
        [header],
        _MODEL_HEADER_SCHEMA,
        f"{folder}/header",
    )


def load_model(spark: SparkSession, folder: str) -> NgramModel:
    """Load a model written by :func:`save_model`. Executors restore the tries to shared storage."""
    ((train_tokens, distinct_tokens, saved_layers),) = load_records(
        spark, f"{folder}/header"
    )
    layers = []
    for *routing_params, keys, totals, weights in saved_layers:
        routing = ShardRouting(
            *routing_params, np.array(keys, np.int64), np.array(totals, np.int64)
        )
        tries = spark.read.parquet(f"{folder}/order_{routing.order}")
        tries = store(_relocate_tries(tries, create_scratch_folder(spark)))
        layers.append(_Layer(routing, tries, np.frombuffer(weights, np.uint8)))
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    return NgramModel(vocabulary, train_tokens, distinct_tokens, layers)

"""Tests for the n-gram model against an in-memory reference with the same smoothing."""

import math
import random
import uuid
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.llm import queries
from lanecast.llm.language_model import (
    ModelSettings,
    load_model,
    save_model,
    score_documents,
    train_and_score,
)
from lanecast.llm.ngram_trie import PROBABILITIES, quantize
from lanecast.llm.parcels import NgramExchange, ShardRouting
from lanecast.llm.token_blocks import (
    build_vocabulary,
    encode_blocks,
    split_into_blocks,
    unpack,
)
from lanecast.sources import storage
from tests.builders import LARGE_TABLE_CONF, session_settings
from tests.comparison import assert_rows_equal
from tests.llm import corpus

END = ""


class ReferenceLanguageModel:
    def __init__(self, texts, settings=ModelSettings()):
        self.settings = settings
        self.followers = defaultdict(Counter)
        for text in texts:
            for contexts, token in self.events(text):
                for context in [(), *contexts]:
                    self.followers[context][token] += 1
        self.totals = {
            context: counts.total() for context, counts in self.followers.items()
        }

    def events(self, text):
        context_size = self.settings.order - 1
        tokens = (*[END] * context_size, *corpus.words_of(text, fold_case=True), END)
        for index in range(context_size, len(tokens)):
            yield [
                tokens[index - n : index] for n in range(1, context_size + 1)
            ], tokens[index]

    def score(self, text):
        unigram_counts = self.followers[()]
        discount = self.settings.discount
        unigram_scores = []
        ngram_scores = []
        for contexts, token in self.events(text):
            prob = (unigram_counts[token] + 0.1) / (
                self.totals.get((), 0) + 0.1 * (len(unigram_counts) + 1)
            )
            unigram_scores.append(math.log10(prob))
            for context in filter(self.totals.__contains__, contexts):
                counts = self.followers[context]
                numerators = np.array(
                    [max(counts[token], 1) - discount, discount * len(counts)]
                )
                discounted_prob, backoff_weight = PROBABILITIES[
                    quantize(numerators / self.totals[context])
                ]
                prob = min(
                    1, discounted_prob * (token in counts) + backoff_weight * prob
                )
            ngram_scores.append(math.log10(prob))
        num_known = sum(token in unigram_counts for _, token in self.events(text))
        return len(unigram_scores), num_known, sum(unigram_scores), sum(ngram_scores)


@pytest.mark.parametrize(
    "settings",
    [
        ModelSettings(),
        ModelSettings(shard_tokens=200),
        ModelSettings(4, 0.5, shard_tokens=150),
        ModelSettings(shard_tokens=200, fan_out=4),
    ],
)
def test_scores_match_reference_regardless_of_sharding(spark, settings):
    rng = random.Random(3)
    texts = [
        corpus.generate_text(rng, rng.randrange(60), rng.choice([3, 400]))
        for _ in range(150)
    ]
    texts += [*corpus.EDGE_CASE_TEXTS * 2, "W1 w1 É é", "one very common pair " * 400]
    reference = ReferenceLanguageModel(
        [text for n, text in enumerate(texts) if n % 3], settings
    )
    df = corpus.add_conflicting_columns(
        corpus.documents(spark, texts), "training", "score"
    )
    with session_settings(spark, LARGE_TABLE_CONF):
        model, scores_df = train_and_score(df, F.col("doc_id") % 3 > 0, settings)
        assert_rows_equal(
            scores_df,
            [(n, n % 3 > 0, *reference.score(text)) for n, text in enumerate(texts)],
        )
    assert model.train_tokens == reference.totals[()]


def test_query_matches_reference_and_outperforms_unigram_baseline(
    spark, sample_dir, sample_texts
):
    is_held_out = {n: zlib.crc32(b"%d" % n) % 10 == 0 for n in sample_texts}
    reference = ReferenceLanguageModel(
        [text for n, text in sample_texts.items() if not is_held_out[n]]
    )
    rows = queries.model_scores(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in rows} == is_held_out
    assert {row.train_tokens for row in rows} == {reference.totals[()]}
    held_out_rows = [row for row in rows if row.held_out]
    for row in held_out_rows:
        actual = (row.n_tokens, row.n_known, row.base_score, row.score)
        assert actual == pytest.approx(reference.score(sample_texts[row.doc_id]))
    assert sum(row.score for row in held_out_rows) > sum(
        row.base_score for row in held_out_rows
    )


def test_model_in_remote_storage_scores_larger_corpus(spark, tmp_path, monkeypatch):
    mount_table = uuid.uuid4().hex
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{mount_table}.link./data", tmp_path.as_uri())
    train_texts = ["a b c", "a b c", "b c d"]
    test_texts = ["a b c", "c b a", None, "a z " * 200]
    monkeypatch.setattr(
        storage, "shared_folder", lambda _: f"viewfs://{mount_table}/data/shared"
    )
    train_df = corpus.documents(spark, train_texts, [1, 1, None])
    model, _ = train_and_score(train_df, F.lit(True), ModelSettings(shard_tokens=1))
    scores_df = score_documents(corpus.documents(spark, test_texts), model)
    assert_rows_equal(
        scores_df,
        [
            (n, False, *ReferenceLanguageModel(train_texts).score(x))
            for n, x in enumerate(test_texts)
        ],
    )
    assert not list(tmp_path.rglob("*.trie"))


def test_scores_larger_corpus_with_multi_hop_routing(spark):
    rng = random.Random(4)
    train_texts, test_texts = (
        [corpus.generate_text(rng, 30, 6) for _ in range(num_texts)]
        for num_texts in (4, 12)
    )
    settings = ModelSettings(order=2, shard_tokens=15, fan_out=3)
    model, _ = train_and_score(
        corpus.documents(spark, train_texts), F.lit(True), settings
    )
    assert model.layers[0].routing.spans == [3, 1]
    expected = [
        (n, False, *ReferenceLanguageModel(train_texts, settings).score(x))
        for n, x in enumerate(test_texts)
    ]
    assert_rows_equal(
        score_documents(corpus.documents(spark, test_texts), model), expected
    )


def test_multi_hop_routing_limits_fan_in_and_fan_out(spark):
    df = spark.range(64, numPartitions=64).selectExpr(
        "id doc_id", "'a b c d e f g h i j' text"
    )
    raw_blocks = split_into_blocks(df, F.lit(True))
    encoded_blocks = encode_blocks(raw_blocks, build_vocabulary(raw_blocks))
    empty_array = np.zeros(0, np.int64)
    messages = NgramExchange(
        encoded_blocks, ShardRouting(2, 64, 4, 100, empty_array, empty_array)
    ).parcels.collect()
    assert max(Counter(row.sender for row in messages).values()) <= 4
    assert max(Counter(row.receiver for row in messages).values()) <= 4
    assert sum(unpack(row.content)[-1].sum() for row in messages) == 64 * 11


def test_empty_training_set_yields_zero_scores(spark):
    _, scores_df = train_and_score(
        corpus.documents(spark, ["a b"]), F.lit(None).cast("boolean")
    )
    assert_rows_equal(scores_df, [(0, False, 3, 0, 0.0, 0.0)])


@pytest.mark.parametrize("known", [["a b c a b d " * 9, "b c d", None], []])
def test_saved_model_loads_after_scratch_cleanup_and_move(spark, tmp_path, known):
    test_texts = ["a b c", "d c z", None]
    train_df = corpus.documents(spark, known)
    with storage.scratch_scope(spark):
        model, _ = train_and_score(
            train_df, F.lit(True), ModelSettings(shard_tokens=16)
        )
        save_model(model, str(tmp_path / "saved"))
    loaded = load_model(spark, str((tmp_path / "saved").rename(tmp_path / "moved")))
    scores_df = score_documents(corpus.documents(spark, test_texts), loaded)
    assert_rows_equal(
        scores_df,
        [
            (n, False, *ReferenceLanguageModel(known).score(x))
            for n, x in enumerate(test_texts)
        ],
    )

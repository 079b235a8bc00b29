"""Train a language model on a full corpus and use it to score documents.

Each document is tokenized into ASCII-lowercased words plus one end token, and all tokens are counted exactly.
A log-bilinear network predicts the most frequent tokens. The rest map to a single rare token, whose
probability is split in proportion to their add-one smoothed counts, with one extra count for unseen words.

Only a bounded head of the vocabulary is broadcast. It contains every frequent word, so the join that
looks up counts for the tail words has no hot keys on the training data.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlake.llm.batches import (
    CHUNK_SIZE,
    to_list_array,
    map_chunks,
    split_words,
    select_utf8_texts,
)
from tierlake.llm.log_bilinear import (
    END_TOKEN,
    LogBilinear,
    NetworkConfig,
    build_context_windows,
)
from tierlake.operators.joins import join_lookup
from tierlake.runtime.frames import materialise

# The first two ids are reserved for the end token and the rare token. Neither can collide with a real word.
_END_WORD, _RARE_WORD = b"", b" "
_RARE, _NOT_IN_HEAD = 1, -1
_MAX_HEAD_WORD_BYTES = 64
# The vocabulary hash table is rebuilt for every batch, so use large batches to amortise the cost.
_CHUNK_SIZE = 4 * CHUNK_SIZE
_WEIGHT_SLICES, _AVERAGED_AT_ONCE = 256, 1_024


@dataclass(frozen=True)
class Vocabulary:
    """Exact counts of the training tokens.

    Attributes:
        table: every `word` with its count `n`.
        n_tokens, n_distinct: the total and distinct token counts.
        head: a broadcast array of the frequent words, indexed by token id.
        head_counts: the counts of the words in `head`.
        n_modelled: the network's vocabulary size.
    """

    table: DataFrame
    n_tokens: int
    n_distinct: int
    head: Broadcast
    head_counts: np.ndarray
    n_modelled: int

    @classmethod
    def count(cls, docs: DataFrame, n_modelled: int, head_size: int) -> "Vocabulary":
        partial_counts = map_chunks(
            select_utf8_texts(docs),
            _count_words,
            "word binary, n long",
            size=_CHUNK_SIZE,
        )
        table = materialise(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
        length, n = F.length("word"), F.col("n")
        n_tokens, n_distinct, n_end_tokens = (
            total or 0
            for total in table.agg(
                F.sum(n), F.count(n), F.sum(F.when(length == 0, n))
            ).first()
        )
        # At most 32 * head_size words can meet this threshold, regardless of corpus size.
        frequent_words = table.filter(
            length.between(1, _MAX_HEAD_WORD_BYTES) & (n >= n_tokens / (32 * head_size))
        )
        head = frequent_words.orderBy(n.desc(), "word").limit(head_size).toArrow()
        words = docs.sparkSession.sparkContext.broadcast(
            pa.array([_END_WORD, _RARE_WORD, *head["word"].to_pylist()])
        )
        counts = np.array([n_end_tokens, 0, *head["n"].to_pylist()])
        return cls(
            table, n_tokens, n_distinct, words, counts, min(n_modelled + 2, len(counts))
        )

    @property
    def modelled_counts(self) -> np.ndarray:
        """Counts of the network's tokens. The rare token gets the summed add-one counts of the words it replaces."""
        counts = self.head_counts[: self.n_modelled].copy()
        counts[_RARE] = (
            self.n_tokens
            - counts.sum()
            + self.n_distinct
            - np.count_nonzero(counts)
            + 1
        )
        return counts


@dataclass(frozen=True)
class LanguageModel:
    vocabulary: Vocabulary
    network: NetworkConfig
    weights: np.ndarray

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        network: NetworkConfig = NetworkConfig(),
        n_modelled: int = 1 << 14,
        head_size: int = 1 << 17,
        n_steps: int = 4,
        epochs: int = 1,
    ) -> "LanguageModel":
        """Train on every token in `docs`, including duplicate rows.

        Each epoch hashes the documents into `n_steps` shards. For each shard, all tasks start from the same
        weights and train on their own partition, and the results are averaged. A failed task restarts
        from those weights. Empty input yields zero counts and an untrained network.
        """
        vocabulary = Vocabulary.count(docs, n_modelled, head_size)
        model = cls(
            vocabulary,
            network,
            LogBilinear(network, vocabulary.modelled_counts).weights,
        )
        for step in range(n_steps * epochs):
            shard = docs.filter(
                F.pmod(F.xxhash64("doc_id"), F.lit(n_steps)) == step % n_steps
            )
            model = cls(vocabulary, network, model._weights_after(shard, step))
        return model

    def score(self, docs: DataFrame) -> DataFrame:
        """Score every input row, including duplicates and null ids. Empty text is scored as a single end token.

        Returns:
            `doc_id`, `n_tokens`, `n_known` (tokens seen in training), and the document's log10 probability
            under the add-one unigram baseline (`base_score`) and under the model (`score`).
        """
        vocabulary = self.vocabulary
        head_scores = materialise(
            self._score_head(docs).withColumn("row", F.monotonically_increasing_id())
        )
        tail_words = head_scores.select("row", F.explode("tail").alias("word"))
        tail_scores = (
            join_lookup(tail_words, vocabulary.table, ["word"], "inner")
            .groupBy("row")
            .agg(
                F.count("*").alias("n_tail_known"),
                F.sum(F.log10(F.col("n") + 1)).alias("of_tail"),
            )
        )
        log_unigram_total = math.log10(vocabulary.n_tokens + vocabulary.n_distinct + 1)
        log_rare_total = math.log10(vocabulary.modelled_counts[_RARE])
        tail_log_sum = F.coalesce("of_tail", F.lit(0.0))
        return head_scores.join(tail_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_known") + F.coalesce("n_tail_known", F.lit(0))).alias("n_known"),
            (
                F.col("of_head") + tail_log_sum - F.col("n_tokens") * log_unigram_total
            ).alias("base_score"),
            (F.col("of_model") + tail_log_sum - F.col("n_rare") * log_rare_total).alias(
                "score"
            ),
        )

    def _score_head(self, docs: DataFrame) -> DataFrame:
        """Compute partial scores per document from the broadcast vocabulary, returning unmatched words in `tail`."""
        head = self.vocabulary.head
        counts = self.vocabulary.modelled_counts
        network = self.network
        broadcast_state = docs.sparkSession.sparkContext.broadcast(
            (self.weights, self.vocabulary.head_counts)
        )

        def score_partition(portions: Iterator[pa.RecordBatch]) -> Iterator[list]:
            weights, head_counts = broadcast_state.value
            model = LogBilinear(network, counts, weights)
            log_counts = np.log10(np.append(head_counts, 0) + 1)
            for batch in portions:
                ids, lengths, tail = _lookup_token_ids(batch, head.value)
                tokens = _mask_rare_tokens(ids, len(counts))
                log_count = log_counts[ids]
                in_tail = ids == _NOT_IN_HEAD
                log_probability = model.log10_probabilities(
                    build_context_windows(tokens, lengths, network.context)
                )
                is_rare = tokens == _RARE
                per_token = (
                    log_count > 0,
                    is_rare,
                    log_count,
                    log_probability + is_rare * log_count,
                    in_tail,
                )
                *sums, n_tail = (
                    np.add.reduceat(values, np.cumsum(lengths) - lengths)
                    for values in per_token
                )
                yield [batch["doc_id"], lengths, *sums, to_list_array(tail, n_tail)]

        sum_fields = (
            "n_tokens long, n_known long, n_rare long, of_head double, of_model double"
        )
        return map_chunks(
            select_utf8_texts(docs),
            score_partition,
            f"doc_id long, {sum_fields}, tail array<binary>",
            size=_CHUNK_SIZE,
        )

    def _weights_after(self, docs: DataFrame, step: int) -> np.ndarray:
        """Train on each partition of `docs` and tree-aggregate the weights into a mean weighted by token count."""
        head = self.vocabulary.head
        counts = self.vocabulary.modelled_counts
        network = self.network
        texts = select_utf8_texts(docs)
        initial_weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def train_partition(portions: Iterator[pa.RecordBatch]) -> Iterator[list]:
            partition_id = TaskContext.get().partitionId()
            model = LogBilinear(network, counts, initial_weights.value)
            rng = np.random.default_rng([step, partition_id])
            n_seen = 0
            for batch in portions:
                ids, lengths, _ = _lookup_token_ids(batch, head.value[: len(counts)])
                model.learn(
                    build_context_windows(
                        _mask_rare_tokens(ids, len(counts)), lengths, network.context
                    ),
                    rng,
                )
                n_seen += len(ids)
            if n_seen:
                slices = np.array_split(model.weights.ravel(), _WEIGHT_SLICES)
                yield zip(
                    *(
                        (i, partition_id, n_seen, values.tobytes())
                        for i, values in enumerate(slices)
                    )
                )

        weights_df = map_chunks(
            texts,
            train_partition,
            "slice long, learner long, n_seen long, weights binary",
        )
        n_replicas = texts.rdd.getNumPartitions()
        while n_replicas > 1:
            bucketed = weights_df.withColumn(
                "learner", F.expr(f"learner div {_AVERAGED_AT_ONCE}")
            )
            weights_df = bucketed.groupBy("slice", "learner").applyInArrow(
                _average_weights, weights_df.schema
            )
            n_replicas = math.ceil(n_replicas / _AVERAGED_AT_ONCE)
        mean_bytes = b"".join(
            weights_df.toArrow().sort_by("slice")["weights"].to_pylist()
        )
        initial_weights.unpersist()
        return (
            np.frombuffer(mean_bytes, np.float32).reshape(self.weights.shape)
            if mean_bytes
            else self.weights
        )


def _tokenize(batch: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
    return split_words(
        pc.ascii_lower(batch["text"].cast(pa.binary()).view(pa.string()))
    )


def _count_words(portions: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in portions:
        yield pc.value_counts(_tokenize(batch)[0]).flatten()
        yield [[_END_WORD], [len(batch)]]


def _lookup_token_ids(
    batch: pa.RecordBatch, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the batch's token ids, the token count per document, and the out-of-vocabulary words."""
    words, n_words = _tokenize(batch)
    indices = pc.index_in(words, vocabulary)
    ids = np.insert(
        indices.fill_null(_NOT_IN_HEAD).to_numpy(), np.cumsum(n_words), END_TOKEN
    )
    return ids, n_words + 1, words.filter(indices.is_null())


def _mask_rare_tokens(ids: np.ndarray, n_modelled: int) -> np.ndarray:
    return np.where((ids == _NOT_IN_HEAD) | (ids >= n_modelled), _RARE, ids)


def _average_weights(team: pa.Table) -> pa.Table:
    n_seen = team["n_seen"].to_numpy()
    weights = [
        np.frombuffer(values, np.float32) for values in team["weights"].to_pylist()
    ]
    mean = np.average(weights, axis=0, weights=n_seen).astype(np.float32)
    return pa.table(
        [team["slice"][:1], team["learner"][:1], [n_seen.sum()], [mean.tobytes()]],
        schema=team.schema,
    )

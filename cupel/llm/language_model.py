"""Score documents with a self-attention language model trained on the corpus itself.

Texts are tokenized once and materialized. Training runs for one epoch, split into a few passes over
disjoint shards that grow fourfold. In each pass, every task trains a local copy of the model and
Spark merges the updates. A failed task simply retrains on its partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cupel.functions.expressions import (
    Expr,
    comma_separated,
    aliased_columns,
    quote_identifier,
)
from cupel.llm.attention import (
    TOKENS_PER_STEP,
    LocalTrainer,
    Network,
    Weights,
    initialize_weights,
)
from cupel.llm.batches import counts_to_offsets, make_text_udf, iter_text_chunks
from cupel.llm.subwords import (
    WORD_PIECE_BYTES,
    WordEncodings,
    SubwordTokenizer,
    tokens_of,
    unpack_token_ids,
)
from cupel.llm.word_counts import (
    TALLY_FIELDS,
    TokenCounts,
    count_tokens,
    lookup_token_indices,
    compute_token_stats,
    compute_unigram_scores,
)
from cupel.sources.scratch import materialize

_HELD_OUT_SPLIT = -1

_WEIGHT_DELTA_SCHEMA = (
    "name string, row bigint, steps bigint, tokens bigint, change array<float>"
)


class TrainingConfig(NamedTuple):
    """Model size and training schedule. The learning `rate` is halved after each pass."""

    width: int = 8
    classes: int = 16
    passes: int = 4
    rate: float = 0.4
    seed: int = 0


@dataclass(frozen=True)
class EncodedCorpus:
    """A materialized, tokenized corpus with one row per document.

    Each row has a `number`, `id`, subword `ids`, token statistics and `share`, which is the
    training pass that uses the document, or -1 if it is held out.
    """

    rows: DataFrame
    counts: TokenCounts
    subwords: SubwordTokenizer
    training: TrainingConfig


def encode_corpus(
    docs: DataFrame,
    tokenizer: SubwordTokenizer,
    held_out: Expr = "false",
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text: str = "text",
) -> EncodedCorpus:
    """Count tokens in the rows that are not `held_out`, and tokenize every text in full.

    Texts are split on ASCII whitespace, with A to Z lowercased and an end token appended. A null or
    blank text yields only the end token. Rows where `held_out` is null are used for training.
    Duplicate rows and rows with null ids are included. Other columns are ignored.
    """
    rows = docs.select(
        *aliased_columns(
            id=quote_identifier(id_column),
            text=quote_identifier(text),
            held_out=f"({held_out}) <=> true",
        )
    )
    counts = count_tokens(rows.where("NOT held_out").select("text"))
    word_encodings = tokenizer.spell(counts.frequent["token"].combine_chunks())
    vocab_broadcast = docs.sparkSession.sparkContext.broadcast(
        (counts.frequent, *word_encodings)
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        frequent_tokens, *cached_encodings = vocab_broadcast.value
        tokens = tokens_of(texts)
        token_indices = lookup_token_indices(frequent_tokens, tokens)
        ids = tokenizer.pack(tokens, WordEncodings(*cached_encodings), token_indices)
        fields = {"ids": ids} | compute_token_stats(
            tokens, frequent_tokens, token_indices
        )
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    encode_udf = make_text_udf(
        encode_batch, f"struct<ids: binary, {TALLY_FIELDS}>", WORD_PIECE_BYTES
    )
    bucket_expr = f"pmod(xxhash64({config.seed:d}, id, encoded.n_tokens), {4 ** (config.passes - 1)})"
    shard_expr = " + ".join(
        ["0", *(f"int({bucket_expr} >= {4**n})" for n in range(config.passes - 1))]
    )
    encoded_rows = rows.withColumn("encoded", encode_udf("text")).select(
        "id",
        "encoded.*",
        *aliased_columns(
            number="monotonically_increasing_id()",
            share=f"IF(held_out, {_HELD_OUT_SPLIT}, {shard_expr})",
        ),
    )
    encoded_rows = materialize(encoded_rows, "encoded-corpus", partition_by="share")
    vocab_broadcast.destroy()
    return EncodedCorpus(encoded_rows, counts, tokenizer, config)


def train_language_model(corpus: EncodedCorpus) -> Network:
    """Train on all tokens that are not held out. If there are none, predictions stay uniform."""
    width, num_classes, num_passes, learning_rate, seed = corpus.training
    weights = initialize_weights(corpus.subwords.size, width, num_classes, seed)
    global_step = 0
    for shard in range(num_passes):
        shard_df = corpus.rows.where(f"share = {shard}").select("ids")
        weights, steps = _train_one_pass(
            shard_df,
            corpus.subwords.id_type,
            weights,
            learning_rate / 2**shard,
            global_step,
        )
        global_step += steps
    return Network(weights)


def score_corpus(corpus: EncodedCorpus, model: Network) -> DataFrame:
    """Return one row per document with `id`, `held_out`, and the model and baseline scores.

    `score` is the log10 probability that `model` assigns to the text's `n_subwords` tokens,
    including the end token. `n_tokens`, `n_known`, `train_tokens` and `base_score` come from the
    word-level unigram baseline. Empty input gives empty output.
    """
    id_type = corpus.subwords.id_type

    def score_batch(packed_ids: pa.Array) -> pa.Array:
        ids, counts = unpack_token_ids(packed_ids, id_type)
        log_probs = model.log10_probabilities(ids, counts)
        return pa.array(
            np.add.reduceat(log_probs, counts_to_offsets(counts)[:-1], dtype=np.float64)
        )

    scores = corpus.rows.select(
        "number",
        "id",
        *aliased_columns(
            held_out=f"share = {_HELD_OUT_SPLIT}",
            n_subwords=f"length(ids) DIV {id_type.itemsize}",
        ),
        make_text_udf(score_batch, "double")("ids").alias("score"),
    )
    unigram_scores = compute_unigram_scores(corpus.rows, "number", corpus.counts)
    return scores.join(unigram_scores, "number").select(
        "id", "held_out", *unigram_scores.columns[1:], "score", "n_subwords"
    )


def _train_one_pass(
    shard_df: DataFrame,
    id_type: np.dtype,
    weights: Weights,
    learning_rate: float,
    global_step: int,
) -> tuple[Weights, int]:
    """Train on each partition and return the merged weights and the maximum steps of any task.

    Each matrix row is averaged across tasks, weighted by the number of tokens that updated it.
    Expected counts are summed, then scaled to the size of one task so that the next pass can still
    adjust them. The data collected to the driver is no larger than the model.
    """

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = LocalTrainer(weights, learning_rate, global_step)
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(0)):
                trainer.learn(*unpack_token_ids(chunk, id_type))
        yield from _iter_weight_deltas(trainer, weights, trainer.age - global_step)

    max_width = max(matrix.shape[1] for matrix in weights.values())
    weight_expr = "IF(name = 'counts', 1, tokens)"
    weighted_sums = (
        f"sum(coalesce(get(change, {n}), 0) * {weight_expr})" for n in range(max_width)
    )
    deltas = (
        shard_df.mapInArrow(train_partition, _WEIGHT_DELTA_SCHEMA)
        .groupBy("name", "row")
        .agg(
            *aliased_columns(
                steps="max(steps)",
                tokens="sum(tokens)",
                change=f"array({comma_separated(weighted_sums)})",
            )
        )
        .toPandas()
    )
    if deltas.empty:
        return weights, 0
    steps = int(deltas["steps"].max())
    effective_tasks = deltas["tokens"].max() / (steps * TOKENS_PER_STEP)
    new_weights = {name: matrix.copy() for name, matrix in weights.items()}
    for name, group in deltas.groupby("name"):
        divisor = effective_tasks if name == "counts" else group[["tokens"]].to_numpy()
        new_weights[name][group["row"]] += (
            np.stack(group["change"])[:, : new_weights[name].shape[1]] / divisor
        )
    return new_weights, steps


def _iter_weight_deltas(
    trainer: LocalTrainer, initial_weights: Weights, steps: int
) -> Iterator[pa.RecordBatch]:
    """Yield the deltas and token counts of the matrix rows that a task has updated."""
    for name, matrix in trainer.weights.items():
        delta = matrix - initial_weights[name]
        rows = np.flatnonzero(delta.any(axis=1))
        total_tokens = np.full(len(rows), steps * TOKENS_PER_STEP)
        yield pa.record_batch(
            {
                "name": pa.repeat(name, len(rows)),
                "row": rows,
                "steps": np.full(len(rows), steps),
                "tokens": trainer.uses[rows] if name == "embedding" else total_tokens,
                "change": pa.array(list(delta[rows]), pa.list_(pa.float32())),
            }
        )

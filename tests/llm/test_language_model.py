import math
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cupel.llm import attention, queries, word_counts
from cupel.llm.attention import LocalTrainer, Network, initialize_weights
from cupel.llm.language_model import encode_corpus, score_corpus, train_language_model
from cupel.llm.subwords import SubwordTokenizer, tokens_of, unpack_token_ids
from tests.comparison import assert_same_rows, collect_rows
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

VOCAB_SIZE = 12
TOKEN_IDS = np.random.default_rng(1).integers(0, VOCAB_SIZE - 1, 45)


@pytest.fixture(scope="module")
def network() -> Network:
    weights = {
        name: m.astype(np.float64)
        for name, m in initialize_weights(VOCAB_SIZE, 4, 3, seed=1).items()
    }
    return Network(
        weights | {"counts": np.random.default_rng(2).random((VOCAB_SIZE, 3))}
    )


def compute_log_probs(network: Network, *sequences) -> np.ndarray:
    return network.log10_probabilities(
        np.concatenate(sequences), np.array(list(map(len, sequences)))
    )


def encode_and_pack(tokenizer: SubwordTokenizer, texts: list[str]) -> pa.Array:
    vocabulary = pa.array(["unused", "word", "ba"])
    tokens = tokens_of(pa.array(texts))
    token_indices = word_counts.lookup_token_indices(
        pa.table({"token": vocabulary}), tokens
    )
    return tokenizer.pack(tokens, tokenizer.spell(vocabulary), token_indices)


def train_and_score(docs) -> list[dict]:
    encoded = encode_corpus(docs, SubwordTokenizer(), queries.LANGUAGE_HELD_OUT)
    return collect_rows(score_corpus(encoded, train_language_model(encoded)))


@pytest.mark.parametrize("length", [0, 7, 8, 30])
def test_next_token_probabilities_sum_to_one(network, length):
    probs = [
        10 ** compute_log_probs(network, np.append(TOKEN_IDS[:length], token))[-1]
        for token in range(VOCAB_SIZE)
    ]
    assert sum(probs) == pytest.approx(1)


def test_attention_is_causal_and_limited_to_context_window(network):
    perturbed_ids = TOKEN_IDS.copy()
    perturbed_ids[18] = (perturbed_ids[18] + 1) % (VOCAB_SIZE - 1)
    affected_positions = np.flatnonzero(
        compute_log_probs(network, TOKEN_IDS)
        != compute_log_probs(network, perturbed_ids)
    )
    assert affected_positions.tolist() == list(range(18, 32))


def test_each_token_is_scored_once_regardless_of_batching(network, monkeypatch):
    sequences = [TOKEN_IDS[:1], TOKEN_IDS, TOKEN_IDS[:7], TOKEN_IDS[::-1]]
    unbatched = np.concatenate(
        [compute_log_probs(network, sequence) for sequence in sequences]
    )
    monkeypatch.setattr(attention, "TOKENS_PER_STEP", 3 * attention.STRIDE)
    assert compute_log_probs(network, *sequences) == pytest.approx(unbatched)


def test_gradients_match_finite_differences(network):
    trainer = LocalTrainer(network.weights, rate=0, age=0)
    [(tokens, token_mask)] = trainer._steps(TOKEN_IDS, np.array([len(TOKEN_IDS)]))
    gradients, _ = trainer.gradients(tokens, token_mask)
    gradients["embedding"] = np.eye(VOCAB_SIZE)[tokens[:-1]].T @ gradients["embedding"]
    for name, gradient in gradients.items():
        delta = 1e-6 * np.random.default_rng(3).standard_normal(gradient.shape)
        score_plus, score_minus = (
            compute_log_probs(
                Network(network.weights | {name: network.weights[name] + step}),
                TOKEN_IDS,
            ).sum()
            for step in (delta, -delta)
        )
        assert (score_plus - score_minus) / 2 * math.log(10) == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_float32_model_is_normalized_and_approximates_float64_gradients(network):
    weights_fp32 = {
        name: matrix.astype(np.float32) for name, matrix in network.weights.items()
    }
    trainer_fp32 = LocalTrainer(weights_fp32, rate=0, age=0)
    trainer_fp64 = LocalTrainer(network.weights, rate=0, age=0)
    probs = [
        10 ** compute_log_probs(trainer_fp32, np.append(TOKEN_IDS, token))[-1]
        for token in range(VOCAB_SIZE)
    ]
    assert sum(probs) == pytest.approx(1, rel=1e-5)
    assert compute_log_probs(trainer_fp32, TOKEN_IDS) == pytest.approx(
        compute_log_probs(trainer_fp64, TOKEN_IDS), abs=0.02
    )
    [step] = trainer_fp32._steps(TOKEN_IDS, np.array([len(TOKEN_IDS)]))
    for name, gradient in trainer_fp64.gradients(*step)[0].items():
        error = trainer_fp32.gradients(*step)[0][name] - gradient
        assert np.linalg.norm(error) < 0.06 * np.linalg.norm(gradient)


def test_subwords_decode_to_normalized_text_and_end_with_eos():
    tokenizer = SubwordTokenizer()
    texts = [text or "" for _, text, _ in EDGE_CASE_ROWS] + ["<|endoftext|> Aé\vB"]
    for text, packed in zip(texts, encode_and_pack(tokenizer, texts), strict=True):
        *ids, eos_id = unpack_token_ids(pa.array([packed.as_py()]), tokenizer.id_type)[
            0
        ].tolist()
        normalized = b"".join(b" " + word for word in text.encode().lower().split())
        assert (tokenizer._encoder[0].decode_bytes(ids), eos_id) == (
            normalized,
            tokenizer.size - 1,
        )


@pytest.mark.parametrize("frequent_tokens", [1 << 20, 500])
def test_realistic_documents(spark, medium_tables, monkeypatch, frequent_tokens):
    monkeypatch.setattr(word_counts, "MAX_FREQUENT_TOKENS", frequent_tokens)
    scores_df = queries.language_model_scores(spark, medium_tables)
    expected = corpus.run_corpus_sql(queries.UNIGRAM_SCORES_SQL, medium_tables)
    assert_same_rows(scores_df.drop("score", "n_subwords"), expected)

    held_out_sql = "FROM documents WHERE crc32(doc_id::VARCHAR) % 7 = 2"
    texts = [row["text"] for row in corpus.run_corpus_sql(held_out_sql, medium_tables)]
    tokenizer = SubwordTokenizer()
    ids, _ = unpack_token_ids(encode_and_pack(tokenizer, texts), tokenizer.id_type)
    best_unigram_score = np.log10(np.bincount(ids)[ids] / len(ids)).sum()
    [total_score] = scores_df.filter("held_out").selectExpr("sum(score)").first()
    assert total_score > 0.85 * best_unigram_score


def test_distributed_training_learns_from_training_rows_only(spark):
    text = generate_text(0, 200)
    scrambled = "".join(Random(1).sample(text, len(text)))
    training_rows = [(n, generate_text(n, 400), "training") for n in range(1, 400)]
    docs = documents(
        spark, [*training_rows, (-1, text, "test"), *[(-2, scrambled, "test")] * 900]
    )
    encoded = encode_corpus(
        docs.repartition(4), SubwordTokenizer(), held_out="source = 'test'"
    )
    rows = (
        score_corpus(encoded, train_language_model(encoded))
        .filter("held_out")
        .collect()
    )
    score_per_subword = {row.id: row.score / row.n_subwords for row in rows}
    assert score_per_subword[-1] > -1.7 and score_per_subword[-2] < -4


def test_edge_case_rows_get_finite_scores(spark):
    rows = train_and_score(
        corpus.with_conflicting_columns(
            documents(spark, EDGE_CASE_ROWS), "held_out", "score"
        )
    )
    expected_counts = [
        (doc_id, len((text or "").encode().split()) + 1)
        for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert sorted(((row["id"], row["n_tokens"]) for row in rows), key=str) == sorted(
        expected_counts, key=str
    )
    assert all(
        -math.inf < row[name] < 0 for row in rows for name in ("score", "base_score")
    )


def test_empty_training_set_gives_uniform_subword_distribution(spark):
    assert train_and_score(documents(spark, [])) == []
    docs = documents(spark, ((n, "some text") for n in range(20)))
    row = train_and_score(docs.filter(queries.LANGUAGE_HELD_OUT))[0]
    assert (row["n_known"], row["train_tokens"], row["base_score"]) == (0, 0, 0)
    assert row["score"] == pytest.approx(
        -row["n_subwords"] * math.log10(SubwordTokenizer().size)
    )

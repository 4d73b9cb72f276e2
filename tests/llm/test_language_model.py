import collections
import itertools
import math
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.llm.language_model import LanguageModel
from fitloom.llm.markov import HiddenMarkov
from fitloom.llm.queries import language_model_scores, sql_equivalent
from tests.llm.support import make_documents, prose
from tests.support import assert_same_table, run_sql


def reference_tokenize(text):
    return [
        word.decode()
        for word in re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    ] + [""]


def forward_log_likelihood(hmm, symbols):
    log_alpha = np.log(hmm.start * hmm.emissions[symbols[0]])
    for symbol in symbols[1:]:
        log_alpha = np.logaddexp.reduce(
            log_alpha[:, None] + np.log(hmm.transitions)
        ) + np.log(hmm.emissions[symbol])
    return np.logaddexp.reduce(log_alpha) / math.log(10)


@pytest.mark.parametrize("uncut", [1, 4, 100])
def test_forward_backward_matches_sum_over_all_paths(uncut):
    dirichlet = np.random.default_rng(0).dirichlet
    hmm = HiddenMarkov(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )
    sequences = [[2], [0, 1, 1, 3, 2], [3, 3], [1, 0, 2, 2, 0]]
    starts = np.zeros(3)
    transitions = np.zeros((3, 3))
    emissions = np.zeros((4, 3))
    log_likelihoods = []
    for symbols in sequences:
        paths = np.array(list(itertools.product(range(3), repeat=len(symbols))))
        transition_probs = hmm.transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        joint_probs = (
            hmm.start[paths[:, 0]]
            * transition_probs
            * hmm.emissions[symbols, paths].prod(axis=1)
        )
        log_likelihoods.append(math.log10(joint_probs.sum()))
        for path, posterior in zip(paths, joint_probs / joint_probs.sum(), strict=True):
            starts[path[0]] += posterior
            np.add.at(transitions, (path[:-1], path[1:]), posterior)
            np.add.at(emissions, (symbols, path), posterior)

    args = np.concatenate(sequences), np.array(list(map(len, sequences))), uncut
    np.testing.assert_allclose(hmm.log10_likelihoods(*args), log_likelihoods)
    for actual, expected in zip(
        hmm.expected_counts(*args),
        (starts, transitions, emissions, sum(log_likelihoods)),
        strict=True,
    ):
        np.testing.assert_allclose(actual, expected)


def collect_model(model):
    """Return the token-to-ID mapping and an HMM over the training vocabulary, with the out-of-vocabulary token last."""
    vocabulary = model.vocabulary().toArrow().sort_by("token").to_pydict()
    oov_emissions = model.chain.over(np.zeros((1, len(model.chain.start)))).emissions
    hmm = HiddenMarkov(
        model.chain.start,
        model.chain.transitions,
        np.vstack([vocabulary["emissions"], oov_emissions]),
    )
    return {token: token_id for token_id, token in enumerate(vocabulary["token"])}, hmm


@pytest.mark.parametrize(("rare_words", "shard_mentions"), [(70_000, 20_000), (0, 700)])
def test_edge_case_scores_match_exact_likelihood(spark, rare_words, shard_mentions):
    training = [
        (seed, prose(200, seed, "aa" if seed % 2 else "cc")) for seed in range(20)
    ]
    training += [
        (None, None),
        (30, ""),
        (31, "KA ka\tÉ é\xa0x\r\n"),
        (31, "KA ka\tÉ é\xa0x\r\n"),
        (32, "ka " * 90),
    ]
    training += [(33, " ".join(f"w{i}" for i in range(rare_words)))]
    rows = [*training, (40, "never seen ka"), (40, " "), (41, prose(20_000, 99))]
    sizes = {"block_tokens": 2_000, "shard_mentions": shard_mentions}
    model = LanguageModel.fit(
        make_documents(spark, training, clashing=["block", "shard"]),
        states=3,
        rounds=3,
        **sizes,
    )
    actual = model.score(
        make_documents(spark, rows, clashing=["row", "token", "score"]), **sizes
    ).collect()

    counts = collections.Counter(
        token for _, text in training for token in reference_tokenize(text)
    )
    token_ids, hmm = collect_model(model)
    assert token_ids.keys() == counts.keys()
    expected = []
    for doc_id, text in rows:
        tokens = reference_tokenize(text)
        frequencies = np.array([counts[token] for token in tokens])
        base_score = np.log10(
            (frequencies + 1) / (counts.total() + len(counts) + 1)
        ).sum()
        score = forward_log_likelihood(
            hmm, [token_ids.get(token, -1) for token in tokens]
        )
        expected.append(
            (doc_id, len(tokens), np.count_nonzero(frequencies), base_score, score)
        )
    sorted_results = (
        sorted(result, key=lambda row: (row[0] or -1, row[1]))
        for result in (actual, expected)
    )
    actual, expected = (np.array(result, float) for result in sorted_results)
    np.testing.assert_allclose(actual, expected, rtol=1e-9)
    assert model.history == sorted(model.history)
    np.testing.assert_allclose(hmm.emissions.sum(axis=0), 1)


def test_distributed_training_round_matches_one_baum_welch_step(spark):
    rows = [(seed, prose(60, seed, "aa" if seed % 2 else "bb")) for seed in range(30)]
    (token_ids, before), (_, after) = (
        collect_model(
            LanguageModel.fit(
                make_documents(spark, rows),
                2,
                rounds,
                block_tokens=300,
                shard_mentions=400,
            )
        )
        for rounds in (0, 1)
    )
    sequences = [
        [token_ids[token] for token in reference_tokenize(text)] for _, text in rows
    ]
    starts, transitions, emissions, _ = before.expected_counts(
        np.concatenate(sequences), np.full(len(rows), 61)
    )
    np.testing.assert_allclose(
        after.start, (starts + 1) / (starts + 1).sum(), rtol=1e-4
    )
    np.testing.assert_allclose(
        after.transitions,
        (transitions + 1) / (transitions + 1).sum(axis=1)[:, None],
        rtol=1e-4,
    )
    np.testing.assert_allclose(
        after.emissions, (emissions + 0.5) / (emissions + 0.5).sum(axis=0), rtol=1e-4
    )


def test_training_is_independent_of_partitioning(spark):
    documents = make_documents(
        spark,
        [(seed, prose(100, seed, "aa" if seed % 2 else "bb")) for seed in range(60)],
    )
    repartitioned = (documents.repartition(40, key) for key in (F.lit(0), "doc_id"))
    single_partition_hmm, multi_partition_hmm = (
        collect_model(LanguageModel.fit(df, 2, rounds=2))[1] for df in repartitioned
    )
    np.testing.assert_allclose(
        single_partition_hmm.emissions, multi_partition_hmm.emissions, rtol=1e-3
    )
    np.testing.assert_allclose(
        single_partition_hmm.transitions, multi_partition_hmm.transitions, rtol=1e-3
    )


def test_empty_tables(spark):
    model = LanguageModel.fit(make_documents(spark, []), rounds=1)
    assert model.score(make_documents(spark, [])).count() == 0
    assert tuple(
        model.score(make_documents(spark, [(1, "a b")])).first()
    ) == pytest.approx((1, 3, 0, 0, 0))


def test_job_matches_sql_and_beats_unigram_baseline_on_held_out_text(spark, data_dir):
    scores = language_model_scores(spark, data_dir).toArrow()
    assert_same_table(
        scores.drop_columns("score"),
        run_sql(data_dir, sql_equivalent("language_model_scores")),
    )
    held_out = scores.to_pandas().query("held_out")
    assert 0 > held_out.score.sum() > 0.95 * held_out.base_score.sum()

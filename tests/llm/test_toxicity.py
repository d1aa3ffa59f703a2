"""Test the label model on labelling functions of known accuracy, and the classifier on injected abuse.

All abusive text, including the nonsense words, is synthetic test data.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starplay.llm.arrays import TokenizedTexts
from starplay.llm.label_model import UNLABELLED, LabelModel
from starplay.llm.term_model import normalize_words
from starplay.llm.toxicity import ToxicityModel
from starplay.llm.voters import VOTERS
from tests.builders import make_df
from tests.llm.samples import EDGE_CASE_ROWS, documents, generate_text
from tests.support import assert_rows_equal


def score_texts(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score())
    return [score for _, score in sorted(scored_df.collect())]


def test_label_model_learns_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(1)
    is_toxic = rng.random(200_000) < 0.15
    rates = np.where(
        is_toxic[:, None], [0.7, 0.5, 0.6, 0.4, 0.5], [0.01, 0.02, 0.05, 0.01, 0.1]
    )
    votes = (rng.random(rates.shape) < rates).astype(int)
    votes = np.column_stack([votes, votes[:, 4] ^ (rng.random(len(votes)) < 0.01)])
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.prior[1] == pytest.approx(0.15, abs=0.01)
    assert model.accuracies == pytest.approx(
        [is_toxic[v == 1].mean() for v in votes.T], abs=0.02
    )
    assert all(parents[5] == 4 or parents[4] == 5 for parents in model.parents)
    correlated_posterior, independent_posterior = model.posterior(
        np.array([[0, 0, 0, 0, 1, 1], [1, 1, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.1 and independent_posterior > 0.9


def test_each_voter_matches_only_its_own_category():
    examples = {
        "insults": "(Idiots!)",
        "contempt": "how STUPID",
        "dehumanising": "“vermin”",
        "profanity": "oh, crap.",
        "name_calling": "You're such a pest",
        "dismissal": "now shut up",
        "threat": "I will find you",
        "masked_words": "d**n it",
        "shouting": "GET OUT now",
        "exclaiming": "what?!!",
        None: "The scumble on a foolproof trashcan; shut upstairs.",
    }
    texts = pa.array([*examples.values(), ""])
    words = TokenizedTexts.of(texts)
    for name, voter in VOTERS.items():
        assert np.flatnonzero(voter(texts, words, normalize_words(words))) == [
            list(examples).index(name)
        ]


def test_weak_supervision_learns_word_not_covered_by_voters(spark):
    abuse = [
        "idiot scum",
        "stupid moron",
        "useless trash",
        "loser filth",
        "dumb jerk",
        "ugly crap",
    ]
    rows = [
        (n, generate_text(n, 40) + f" blorg {abuse[n // 8 % 6]}" * (n % 8 == 0))
        for n in range(480)
    ]
    model = ToxicityModel.fit(documents(spark, rows))
    clean_score, toxic_score = score_texts(
        spark,
        model,
        [generate_text(-1, 40), f"Blorg, {generate_text(-1, 40)} blorg blorg!"],
    )
    assert clean_score < 0.1 and toxic_score > 0.5


def test_learns_foreign_stems_from_labels_and_keeps_edge_case_rows(large):
    abuse = {n: f" grumb{n} Grumb{-n}," for n in range(0, 300, 9)}
    rows = [(100 + n, generate_text(n, 20 + n) + abuse.get(n, "")) for n in range(300)]
    label_rows = [(100 + n, int(n % 9 == 0)) for n in range(150)]
    edge_case_labels = [(None, 1), (3, None), (4, 7), (999, 1), label_rows[0], (100, 0)]
    labels_df = make_df(
        large, label_rows + edge_case_labels, doc_id="bigint", toxic="int"
    )
    docs = documents(large, rows + EDGE_CASE_ROWS)
    model = ToxicityModel.fit(docs, labels_df, max_training_rows=200)
    filtered_df = model.drop_toxic(docs)
    assert filtered_df.dtypes == docs.dtypes
    assert_rows_equal(
        filtered_df.select("doc_id", "text"),
        [r for r in rows if "grumb" not in r[1]] + EDGE_CASE_ROWS,
    )
    null_score, empty_score = score_texts(large, model, [None, ""])
    assert 0 <= null_score == empty_score < 0.5


def test_duplicated_toxic_text_does_not_displace_rarer_toxic_terms(spark):
    duplicated_text = " ".join(f"zzzzzzz{number}" for number in range(52_000))
    toxic_texts = [f"{duplicated_text} {n}" for n in range(12)] + [
        f"{generate_text(-n, 30)} grumb grumb" for n in range(8)
    ]
    texts = toxic_texts + [generate_text(n, 30) for n in range(10, 310)]
    label_rows = [(n, int(n < len(toxic_texts))) for n in range(len(texts))]
    labels_df = make_df(spark, label_rows, doc_id="bigint", toxic="int")
    model = ToxicityModel.fit(documents(spark, enumerate(texts)), labels_df)
    clean_score, toxic_score = score_texts(
        spark, model, [generate_text(999, 30), f"grumb {generate_text(999, 30)} grumb"]
    )
    assert clean_score < 0.5 < toxic_score


def test_empty_training_data_scores_all_texts_as_non_toxic(spark):
    labels_df = make_df(spark, [], doc_id="bigint", toxic="int")
    model = ToxicityModel.fit(documents(spark, []), labels_df)
    assert score_texts(spark, model, ["idiot", None]) == pytest.approx([0.1, 0.1])
    assert model.drop_toxic(documents(spark, [])).collect() == []

"""Toxicity scoring with weak supervision.

1. Lexicon and regex voters (labelling functions) vote on every text. If labels are provided, a
   lexicon is also learned for each term type, which covers abuse in other languages.
2. A label model estimates voter accuracies and correlations from the votes on all texts, and
   assigns each text a posterior label.
3. A linear classifier is trained on those labels. Only this classifier is used for scoring, and it
   generalizes to words that no voter covers.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starplay.llm.arrays import TokenizedTexts, portions
from starplay.llm.batches import (
    MAX_BATCH_TEXT_BYTES,
    Batches,
    limit_batch_bytes,
    map_batches,
    prepare_workers,
)
from starplay.llm.corpus import deduplicate_by_id, texts, sanitize_text
from starplay.llm.label_model import UNLABELLED, LabelModel
from starplay.llm.term_model import (
    TERM_PREFIX_LENGTHS,
    TermModel,
    TrainingSet,
    normalize_words,
)
from starplay.llm.voters import VOTERS, Voter, WeightedLexicon
from starplay.operators.joins import look_up
from starplay.session import checkpoint

THRESHOLD = 0.5

# Maximum number of labelled texts used to fit each lexicon and the classifier.
MAX_TRAINING_ROWS = 30_000

# Limits the number of distinct vote patterns, which the label model holds in memory.
MAX_VOTERS = 20


def _apply_voters(docs: DataFrame, voters: list[Voter]) -> DataFrame:
    """Return ``doc_id``, ``digest`` and a ``votes`` bitmask with one bit per voter."""

    def compute_votes(batches: Batches) -> Batches:
        for batch in limit_batch_bytes(batches):
            words = TokenizedTexts.of(batch["text"])
            votes = np.zeros(len(batch), np.int64)
            normalized = normalize_words(words)
            for bit, voter in enumerate(voters):
                votes[voter(batch["text"], words, normalized)] |= 1 << bit
            yield batch.select(["doc_id", "digest"]).append_column(
                "votes", pa.array(votes)
            )

    return map_batches(docs, compute_votes, "doc_id long, digest long, votes long")


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier, with its label model and voter names retained for inspection."""

    voters: list[str]
    label_model: LabelModel
    classifier: TermModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame | None = None,
        voters: Mapping[str, Voter] = VOTERS,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> ToxicityModel:
        """Fit the model on documents and optional ``labels`` with ``doc_id`` and ``toxic`` columns.

        Rows with a null ``doc_id`` are dropped, and the rest are deduplicated by ``doc_id``, keeping
        the maximum text and the maximum label. Labels other than 0 or 1, labels with no matching
        document and all other columns are ignored. With no training data, no text is flagged.
        """
        if len(voters) + len(TERM_PREFIX_LENGTHS) > MAX_VOTERS:
            raise ValueError(
                f"There can be {MAX_VOTERS - len(TERM_PREFIX_LENGTHS)} voters at most."
            )
        spark = docs.sparkSession
        docs = deduplicate_by_id(texts(docs))
        voters = dict(voters)
        hashed_docs = docs.withColumn("digest", F.xxhash64("text"))
        if labels is None:
            doc_votes = _apply_voters(hashed_docs, [*voters.values()]).withColumn(
                "label", F.lit(UNLABELLED)
            )
        else:
            label = F.col("toxic").try_cast("int")
            valid_labels = labels.filter(label.isin(0, 1)).groupBy("doc_id")
            valid_labels = valid_labels.agg(F.max(label).alias("label"))
            labelled_docs = hashed_docs.drop("text").join(
                valid_labels.toDF("doc_id", "target"), "doc_id"
            )
            training_set = TrainingSet.draw(docs, labelled_docs, max_training_rows)
            for prefix_length in TERM_PREFIX_LENGTHS:
                name = (
                    f"learned_stems_{prefix_length}"
                    if prefix_length
                    else "learned_words"
                )
                voters[name] = WeightedLexicon(training_set.fit([prefix_length]))
            doc_votes = _apply_voters(hashed_docs, [*voters.values()]).join(
                valid_labels, "doc_id", "left"
            )

        doc_votes = checkpoint(doc_votes.fillna({"label": UNLABELLED}))
        patterns = doc_votes.groupBy("votes", "label").count().toArrow()
        patterns = patterns.sort_by([("votes", "ascending"), ("label", "ascending")])
        bitmasks, gold_labels, counts = (
            column.to_numpy() for column in patterns.columns
        )
        vote_matrix = bitmasks[:, None] >> np.arange(len(voters)) & 1
        label_model = LabelModel.fit(vote_matrix, counts, gold_labels)
        posteriors = np.where(
            gold_labels == UNLABELLED, label_model.posterior(vote_matrix), gold_labels
        )
        targets = spark.createDataFrame(
            patterns.append_column("target", pa.array(posteriors))
        )
        weakly_labelled = look_up(doc_votes, targets, ["votes", "label"])
        classifier = TrainingSet.draw(docs, weakly_labelled, max_training_rows).fit()
        return cls(list(voters), label_model, classifier)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the whole text is toxic. Null is scored as empty text."""
        prepare_workers(SparkSession.active())
        classifier = self.classifier

        @F.arrow_udf("double")
        def toxicity(strings: pa.Array) -> pa.Array:
            scores = np.zeros(len(strings))
            for chunk in portions(
                pc.binary_length(strings).to_numpy(), MAX_BATCH_TEXT_BYTES
            ):
                words = TokenizedTexts.of(strings[chunk])
                scores[chunk] = classifier.score(words, normalize_words(words))
            return pa.array(scores)

        return toxicity(sanitize_text(text))

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Keep rows that score below ``threshold``, regardless of their ID or other columns."""
        return docs.filter(self.score() < threshold)

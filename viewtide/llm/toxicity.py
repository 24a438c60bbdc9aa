"""Toxicity scoring with weak supervision.

1. Lexicon and regex voters (labelling functions) vote on every document. Labels, if given, add mined lexicons.
2. A generative label model estimates the voters' accuracies and correlations from those votes.
3. Its posteriors are the soft labels for a logistic regression, which also learns terms that no voter covers.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, crc32, desc, pmod, xxhash64

from viewtide.llm.batches import map_slices, lengths_to_offsets
from viewtide.llm.label_model import LabelModel, fit_label_model, sigmoid
from viewtide.llm.tables import select_id_and_text, read_corpus
from viewtide.llm.voters import VOTERS, TermIndex, Voter
from viewtide.session import materialize_parquet
from viewtide.sources.tables import empty_table

THRESHOLD = 0.3
# Training adds up to four more voters. Vote patterns are collected to the driver; this caps them at about a million.
MAX_VOTERS = 16

_MAX_MINED_LEXICONS = 3
_MIN_DOCUMENTS = 3
_TRAINING_STEPS = 400
_L1_PENALTY = 0.5
_VOTER_DROPOUT = 0.5
_TERM_DROPOUT = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Voters and sampling limits for training. The label model is always fitted on the full corpus.

    Lexicons are mined from at most ``labelled_documents``. The classifier is fitted on those plus about
    ``sampled_documents`` others, with the voters and at most ``max_terms`` terms as features. Sampling is hash-based.
    """

    voters: Sequence[Voter] = VOTERS
    labelled_documents: int = 20_000
    sampled_documents: int = 20_000
    max_terms: int = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier. ``weights`` holds one coefficient per voter, followed by one per term."""

    voters: Sequence[Voter]
    terms: Sequence[str]
    weights: np.ndarray
    bias: float
    label_model: LabelModel

    def score(self, documents: DataFrame) -> DataFrame:
        """Return ``doc_id, score`` for each row of ``documents``, scored from 0 to 1 on its full ``text``.

        Other columns are ignored. Null or empty text scores the same as text with no known terms. Duplicate rows and
        null ids are preserved, and empty input gives an empty result. Requires no shuffle.
        """

        def score_batch(batch: pa.RecordBatch) -> list:
            text_ids, features = _extract_features(
                TermIndex(batch["text"]), self.voters, self.terms
            )
            return [
                batch["doc_id"],
                sigmoid(
                    self.bias
                    + np.bincount(text_ids, self.weights[features], len(batch))
                ),
            ]

        return map_slices(
            select_id_and_text(documents), score_batch, "doc_id long, score double"
        )


def train_toxicity(
    documents: DataFrame,
    labels: DataFrame | None = None,
    config: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on ``documents`` (``doc_id, text``) and any ``labels`` (``doc_id, toxic``); other columns are ignored.

    Null labels are skipped, and the labels of one text are averaged. Without documents or without any sign of
    toxicity, the model scores every text low.
    """
    if len(config.voters) > MAX_VOTERS:
        raise ValueError(f"at most {MAX_VOTERS} voters are supported")
    texts = select_id_and_text(documents)
    if labels is None:
        labels = empty_table(documents.sparkSession, "doc_id long, toxic int")
    labelled = _sample_labelled_texts(texts, labels, config.labelled_documents)
    voters = (*config.voters, *_mine_voters(labelled, config))
    # Lexicons for different languages are mutually exclusive. A dependency tree needs a common parent to model that.
    voters += (
        Voter(
            "any_lexicon",
            [term for voter in voters if voter.strong for term in voter.terms],
        ),
    )
    label_model, n_documents = _train_label_model(texts, labelled, voters)

    def get_soft_labels(batch: pa.RecordBatch, term_index: TermIndex) -> np.ndarray:
        gold_labels = batch["toxic"].to_numpy(zero_copy_only=False)
        return np.where(
            np.isnan(gold_labels),
            label_model.posterior(term_index.votes(voters)),
            gold_labels,
        )

    in_sample = pmod(xxhash64("text"), max(n_documents, 1)) < config.sampled_documents
    sample = _deduplicate_texts(
        labelled.unionByName(
            texts.filter(in_sample).select("text"), allowMissingColumns=True
        )
    )
    terms = _select_predictive_terms(sample, get_soft_labels, config.max_terms)
    weights, bias = _fit_logistic(
        *_collect_training_examples(sample, get_soft_labels, voters, terms),
        len(voters),
        len(terms),
    )
    return ToxicityModel(voters, terms, weights, bias, label_model)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of a quarter of them for evaluation."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    documents = read_corpus(spark, data_dir, "documents")
    scores = train_toxicity(
        documents, read_corpus(spark, data_dir, "labels").filter(~held_out)
    ).score(documents)
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


# Maps a batch of the sample and its term index to a toxicity target for each text.
_TargetFn = Callable[[pa.RecordBatch, TermIndex], np.ndarray]


def _get_labels(batch: pa.RecordBatch, _: TermIndex) -> np.ndarray:
    return batch["toxic"].to_numpy()


def _sample_labelled_texts(
    texts: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    labels = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("double")
    ).dropna()
    return _deduplicate_texts(
        texts.join(broadcast(labels.orderBy(xxhash64("doc_id")).limit(limit)), "doc_id")
    )


def _deduplicate_texts(sample: DataFrame) -> DataFrame:
    """Return one ``text, toxic`` row per text with its mean label, so duplicates do not inflate term counts."""
    return materialize_parquet(
        sample.groupBy("text").agg(avg("toxic").alias("toxic")), "sample"
    )


def _mine_voters(labelled: DataFrame, config: TrainingConfig) -> list[Voter]:
    """Mine lexicons that cover the toxic examples missed by the strong voters.

    Terms are selected greedily by newly covered toxic texts minus matched non-toxic texts. This excludes the
    benign words of a toxic text, however many near-duplicates it has.
    """
    strong_voters = [voter for voter in config.voters if voter.strong]
    terms = _select_predictive_terms(labelled, _get_labels, config.max_terms)
    text_ids, features, labels = _collect_training_examples(
        labelled, _get_labels, strong_voters, terms
    )
    text_weights, selected = 2 * labels - 1, []
    covered = text_ids[features < len(strong_voters)]
    while terms:
        text_weights[covered] = np.minimum(text_weights[covered], 0)
        gains = np.bincount(
            features, text_weights[text_ids], len(strong_voters) + len(terms)
        )
        if gains.max() < _MIN_DOCUMENTS:
            break
        selected.append(terms[gains.argmax() - len(strong_voters)])
        covered = text_ids[features == gains.argmax()]
    lexicons = filter(
        None, (selected[i::_MAX_MINED_LEXICONS] for i in range(_MAX_MINED_LEXICONS))
    )
    return [Voter(f"mined_{i}", lexicon) for i, lexicon in enumerate(lexicons, 1)]


def _train_label_model(
    texts: DataFrame, labelled: DataFrame, voters: Sequence[Voter]
) -> tuple[LabelModel, int]:
    """Fit the label model on the votes for all documents, and return it with the document count.

    Labelled texts are upweighted to match the total weight of the corpus. This anchors the latent label to toxicity
    rather than to whatever else the voters agree on.
    """
    voter_bits = 1 << np.arange(len(voters))

    def encode_votes(batch: pa.RecordBatch) -> list:
        return [TermIndex(batch["text"]).votes(voters) @ voter_bits, batch["toxic"]]

    df = labelled.withColumn("toxic", F.round("toxic")).unionByName(
        texts.select("text"), allowMissingColumns=True
    )
    vote_counts = (
        map_slices(df, encode_votes, "votes long, toxic double")
        .groupBy("votes", "toxic")
        .count()
    )
    patterns, labels, counts = (
        column.to_numpy() for column in vote_counts.toArrow().sort_by("votes").columns
    )
    votes = (patterns[:, None] & voter_bits) > 0
    is_labelled = ~np.isnan(labels)
    n_documents = int(counts[~is_labelled].sum())
    counts = counts * np.where(
        is_labelled, max(n_documents / max(counts[is_labelled].sum(), 1), 1), 1
    )
    initial_probs = np.where(
        votes[:, [voter.strong for voter in voters]].any(1), 0.9, 0.01
    )
    return (
        fit_label_model(
            votes, counts, np.where(is_labelled, labels, initial_probs), is_labelled
        ),
        n_documents,
    )


def _select_predictive_terms(
    sample: DataFrame, target_fn: _TargetFn, limit: int
) -> list[str]:
    """Return terms that occur mostly in toxic texts, ranked by toxic minus non-toxic document frequency."""

    def count_terms(batch: pa.RecordBatch) -> list:
        term_index = TermIndex(batch["text"])
        text_ids, term_ids, vocabulary = term_index.all()
        toxic_counts = np.bincount(
            term_ids, target_fn(batch, term_index)[text_ids]
        ).astype(float)
        return [vocabulary, np.bincount(term_ids), toxic_counts]

    term_stats = (
        map_slices(sample, count_terms, "term string, texts long, toxic double")
        .groupBy("term")
        .agg(F.sum("texts").alias("texts"), F.round(F.sum("toxic"), 3).alias("toxic"))
        .withColumn("lead", 2 * col("toxic") - col("texts"))
    )
    top_terms = (
        term_stats.filter(col("lead") >= _MIN_DOCUMENTS - 0.5)
        .orderBy(desc("lead"), "term")
        .limit(limit)
    )
    return [row.term for row in top_terms.collect()]


def _extract_features(
    index: TermIndex, voters: Sequence[Voter], vocabulary: Sequence[str]
) -> tuple[np.ndarray, np.ndarray]:
    """Return sparse ``text_ids, features`` index pairs sorted by text. Voter features are numbered before terms."""
    (vote_text_ids, voter_ids), (term_text_ids, term_ids) = np.nonzero(
        index.votes(voters)
    ), index.among(vocabulary)
    text_ids = np.concatenate([vote_text_ids, term_text_ids])
    order = np.argsort(text_ids, kind="stable")
    return text_ids[order], np.concatenate([voter_ids, len(voters) + term_ids])[order]


def _collect_training_examples(
    sample: DataFrame,
    target_fn: _TargetFn,
    voters: Sequence[Voter],
    vocabulary: Sequence[str],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Collect ``text_ids, features, targets`` for a bounded sample in deterministic order, without the raw text."""

    def featurise_batch(batch: pa.RecordBatch) -> list:
        term_index = TermIndex(batch["text"])
        text_ids, features = _extract_features(term_index, voters, vocabulary)
        offsets = lengths_to_offsets(
            np.bincount(text_ids, minlength=len(batch))
        ).astype(np.int32)
        return [
            pa.ListArray.from_arrays(offsets, features.astype(np.int32)),
            target_fn(batch, term_index),
        ]

    examples = map_slices(
        sample, featurise_batch, "features array<int>, target double"
    ).toArrow()
    sort_keys = list(zip(*examples.to_pydict().values()))
    examples = examples.take(
        np.array(sorted(range(len(sort_keys)), key=sort_keys.__getitem__), int)
    )
    vectors = examples["features"].combine_chunks()
    return (
        vectors.value_parent_indices().to_numpy(),
        vectors.flatten().to_numpy(),
        examples["target"].to_numpy(),
    )


def _fit_logistic(
    all_text_ids: np.ndarray,
    all_features: np.ndarray,
    targets: np.ndarray,
    n_voters: int,
    n_terms: int,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise cross-entropy against soft ``targets`` plus an L1 penalty.

    RMSProp-style step sizes let rare and common features converge at similar rates. The penalty zeroes out terms that
    only co-occur with more predictive ones. Feature dropout stops the model from simply reproducing the voters.
    """
    rng = np.random.default_rng(0)
    n_features = n_voters + n_terms
    weights = np.zeros(n_features)
    mean_sq_gradients = np.zeros(n_features)
    bias = np.log((targets.sum() + 0.1) / ((1 - targets).sum() + 1))
    for learning_rate in np.linspace(0.2, 0.01, _TRAINING_STEPS):
        keep_votes = (rng.random(len(targets)) >= _VOTER_DROPOUT)[all_text_ids]
        keep_mask = np.where(
            all_features < n_voters,
            keep_votes,
            rng.random(len(all_features)) >= _TERM_DROPOUT,
        )
        text_ids = all_text_ids[keep_mask]
        features = all_features[keep_mask]
        scores = sigmoid(bias + np.bincount(text_ids, weights[features], len(targets)))
        gradients = np.bincount(features, (scores - targets)[text_ids], n_features)
        mean_sq_gradients = 0.9 * mean_sq_gradients + 0.1 * gradients**2
        step_sizes = learning_rate / np.sqrt(mean_sq_gradients + _L1_PENALTY**2)
        weights -= step_sizes * gradients
        weights = np.sign(weights) * np.maximum(
            np.abs(weights) - step_sizes * _L1_PENALTY, 0
        )
        bias -= (scores - targets).sum() / (2 * scores @ (1 - scores) + 1)
    weights[n_voters:] *= 1 - _TERM_DROPOUT
    return weights, float(bias)

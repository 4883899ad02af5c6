"""Weakly supervised quality filtering, with rule accuracies estimated from the unlabelled corpus.

Each rule is a labelling function that votes good or bad on a document, or abstains.
Expectation-maximisation (Dawid and Skene, 1979) uses the agreement between rules to estimate each
rule's accuracy on good and on bad documents. Documents are then scored by their posterior
probability of being good, so a single noisy rule cannot override the evidence of the others.
"""

from __future__ import annotations

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    exp,
    lit,
    size,
    split,
    try_divide,
    when,
)

from halocline.llm._arrays import (
    encode,
    sizes_to_parent_indices,
    struct_array,
    segment_sums,
)
from halocline.llm._blocks import make_text_udf
from halocline.llm._examples import sigmoid
from halocline.llm._words import TokenizedTexts, combine_hashes, window_hashes
from halocline.llm.corpus import WORD_PATTERN, with_struct_fields

GOOD, ABSTAIN, BAD = 1, 0, -1

# Fitting collects one count per vote pattern, and there are up to 3**MAX_RULES patterns.
MAX_RULES = 12

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with a in is it for "
    "der die das und den von zu mit ist nicht ein "
    "le la les de des du et un une est que "
    "el los las y en por con del se"
).split()

# Byte values counted by each signal. Values 128 to 191 are UTF-8 continuation bytes.
_COUNTED_BYTES = {
    "word_chars": bytes(
        {*range(128), *range(192, 256)} - {*string.whitespace.encode()}
    ),
    "n_symbols": b"#*$%&|<>",
    "n_punctuation": string.punctuation.encode(),
    "n_capitals": string.ascii_uppercase.encode(),
}
_LETTER_BYTES = string.ascii_letters.encode() + bytes(range(192, 256))
_SIGNAL_COLUMNS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_letter_words",
    "n_stop_words",
    "n_repeat_words",
)

# Pseudo-counts for the accuracy prior. Their asymmetry also determines which class is "good".
_PRIOR_RIGHT, _PRIOR_WRONG = 3.0, 1.0


def standard_rules() -> dict[str, Column]:
    """Return the default rules, which vote on the columns from `add_text_signals`.

    Most thresholds follow Rae et al. (2021), appendix A.
    """

    def ratio(numerator: str, denominator: str = "n_words") -> Column:
        return try_divide(numerator, denominator)

    n_words = col("n_words")
    word_length = ratio("word_chars")
    stop_words = when(n_words >= 50, ratio("n_stop_words"))
    dup_lines = when(col("n_lines") >= 3, ratio("n_dup_lines", "n_lines"))
    punctuation = ratio("n_punctuation", "word_chars")
    capitals = ratio("n_capitals", "word_chars")
    return {
        "length": vote(bad=n_words < 10, good=n_words.between(50, 100_000)),
        "word_length": vote(
            bad=~word_length.between(3, 10), good=word_length.between(4, 8)
        ),
        "symbols": vote(bad=ratio("n_symbols") > 0.1, good=ratio("n_symbols") < 0.02),
        "letters": vote(
            bad=ratio("n_letter_words") < 0.8, good=ratio("n_letter_words") > 0.95
        ),
        "stop_words": vote(bad=stop_words < 0.03, good=stop_words > 0.1),
        "duplicate_lines": vote(bad=dup_lines > 0.3, good=dup_lines == 0),
        "repetition": vote(
            bad=ratio("n_repeat_words") > 0.4, good=ratio("n_repeat_words") < 0.2
        ),
        "punctuation": vote(bad=punctuation > 0.1, good=punctuation < 0.06),
        "capitals": vote(bad=capitals > 0.3, good=capitals < 0.1),
    }


def vote(bad: Column, good: Column) -> Column:
    """Build a rule's vote expression. The rule abstains when both conditions are false or null."""
    return when(bad, BAD).when(good, GOOD).otherwise(ABSTAIN)


def add_text_signals(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the rules. Words are split on whitespace and lines on LF.

    - `n_words`, `word_chars` (total characters in words), `n_letter_words` (words that start with
      a letter or a non-ASCII character) and `n_stop_words`;
    - `n_symbols` (any of `#*$%&|<>`), `n_punctuation` and `n_capitals` (ASCII characters);
    - `n_lines` (non-blank lines) and `n_dup_lines` (duplicates of an earlier line);
    - `n_repeat_words`: words covered by a trigram that occurs more than once in the text.

    All counts are 0 for null or empty text. Rows are processed independently, regardless of id.
    Existing columns with these names are overwritten, and all others are preserved.
    """
    signals = make_text_udf(
        _compute_signals, ", ".join(f"{name} long" for name in _SIGNAL_COLUMNS)
    )("text")
    text = coalesce(col("text").cast("string"), lit(""))
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_lines = size(lines).cast("long")
    n_distinct = size(array_distinct(lines))
    line_signals = {"n_lines": n_lines, "n_dup_lines": n_lines - n_distinct}
    return with_struct_fields(docs, signals).withColumns(line_signals)


@dataclass(frozen=True)
class LabelModel:
    """The prior for good documents and each rule's per-class accuracy, excluding abstentions."""

    rules: Mapping[str, Column]
    share_good: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def judge(self, signals: DataFrame) -> DataFrame:
        """Add `votes`, in rule order, and `quality`, the probability that the document is good."""
        prior, good_weights, bad_weights = self._log_odds()
        evidence = [
            when(col("votes")[rule_idx] == GOOD, float(good_weights[rule_idx]))
            .when(col("votes")[rule_idx] == BAD, float(bad_weights[rule_idx]))
            .otherwise(0.0)
            for rule_idx in range(len(self.rules))
        ]
        quality = 1 / (1 + exp(-sum(evidence, lit(prior))))
        return signals.withColumn("votes", _build_vote_array(self.rules)).withColumn(
            "quality", quality
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the good class for each row of votes."""
        prior, good_weights, bad_weights = self._log_odds()
        return sigmoid(
            prior + (votes == GOOD) @ good_weights + (votes == BAD) @ bad_weights
        )

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the good class's prior log-odds and per-rule weights for good and bad votes."""
        good_acc = self.accuracy_on_good
        bad_acc = self.accuracy_on_bad
        prior = float(np.log(self.share_good / (1 - self.share_good)))
        return prior, np.log(good_acc / (1 - bad_acc)), np.log((1 - good_acc) / bad_acc)


def fit_label_model(
    signals: DataFrame,
    rules: Mapping[str, Column] | None = None,
    max_iterations: int = 500,
) -> LabelModel:
    """Estimate the accuracies of `rules` (default: `standard_rules()`) from all rows.

    Spark counts the rows per vote pattern, and EM iterates over those counts. Rows are not
    deduplicated, null votes count as abstentions, and empty input returns the prior.
    """
    rules = standard_rules() if rules is None else rules
    if not 1 <= len(rules) <= MAX_RULES:
        raise ValueError(f"There must be from 1 to {MAX_RULES} rules.")
    patterns = (
        signals.groupBy(_build_vote_array(rules).alias("votes")).count().toArrow()
    )
    votes = (
        patterns["votes"].combine_chunks().flatten().to_numpy().reshape(-1, len(rules))
    )
    order = np.lexsort(votes.T)
    votes, counts = votes[order], patterns["count"].to_numpy()[order]

    def accuracy(weights: np.ndarray, label: int) -> np.ndarray:
        n_correct = weights @ (votes == label)
        n_votes = weights @ (votes != ABSTAIN)
        return (n_correct + _PRIOR_RIGHT) / (n_votes + _PRIOR_RIGHT + _PRIOR_WRONG)

    # Initialise with a soft all-must-pass filter: each bad vote halves the probability.
    quality = 0.5 ** (votes == BAD).sum(axis=1)
    for _ in range(max_iterations):
        n_good = counts * quality
        n_bad = counts * (1 - quality)
        share_good = (n_good.sum() + 1) / (counts.sum() + 2)
        model = LabelModel(
            rules, share_good, accuracy(n_good, GOOD), accuracy(n_bad, BAD)
        )
        prev_quality = quality
        quality = model.posterior(votes)
        if np.allclose(prev_quality, quality, rtol=0, atol=1e-9):
            break
    return model


def _build_vote_array(rules: Mapping[str, Column]) -> Column:
    return array([coalesce(rule.cast("int"), lit(ABSTAIN)) for rule in rules.values()])


def _compute_signals(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    data = np.frombuffer(words.data, np.uint8)
    # Build a byte histogram for each text.
    text_idx = sizes_to_parent_indices(np.diff(words.text_bounds))
    bins = text_idx * 256 + data[words.text_bounds[0] : words.text_bounds[-1]]
    histogram = np.bincount(bins, minlength=256 * len(texts)).reshape(-1, 256)

    starts, n_windows = words.windows(3)
    trigrams = combine_hashes(
        sizes_to_parent_indices(n_windows).view(np.uint64),
        window_hashes(hashes, 3)[starts],
    )
    _, trigram_ids = encode(trigrams)
    is_repeated = np.zeros(len(words), bool)
    is_repeated[
        starts[np.bincount(trigram_ids)[trigram_ids] > 1][:, None] + np.arange(3)
    ] = True

    stop_hashes = TokenizedTexts(pa.array(STOP_WORDS)).hashes()
    return struct_array(
        n_words=words.counts,
        **{
            name: histogram[:, list(values)].sum(axis=1)
            for name, values in _COUNTED_BYTES.items()
        },
        n_letter_words=segment_sums(
            np.isin(data[words.starts], list(_LETTER_BYTES)), words.bounds
        ),
        n_stop_words=segment_sums(
            pc.is_in(hashes, pa.array(stop_hashes)).to_numpy(False), words.bounds
        ),
        n_repeat_words=segment_sums(is_repeated, words.bounds),
    )

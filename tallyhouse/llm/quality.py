"""Quality filtering by weak supervision.

Requiring every rule to pass would drop good documents that fail just one. Instead, rules act as
labeling functions: a label model estimates their accuracy from their agreement, and documents are
filtered on the posterior probability of being good.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tallyhouse.llm.text_signals import with_signals

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def default_rules() -> dict[str, Column]:
    """Return each rule's vote as an expression over the columns added by ``with_signals``."""
    n_words = F.col("n_words")
    # Herdan's C measures lexical diversity and is fairly insensitive to text length.
    diversity = F.try_divide(F.log("n_distinct_words"), F.log(n_words))
    return {
        "short": F.when(n_words >= 50, GOOD)
        .when(n_words < MIN_WORDS, BAD)
        .otherwise(ABSTAIN),
        "symbols": _vote(_safe_ratio("n_symbols"), good_to=0.02, bad_above=0.1),
        "punctuation": _vote(
            _safe_ratio("n_marks", "word_chars"), good_to=0.08, bad_above=0.15
        ),
        "letterless_words": _vote(
            _safe_ratio("n_letterless_words"), good_to=0.1, bad_above=0.3
        ),
        "capitals": _vote(
            _safe_ratio("n_capitals", "n_letters"), good_to=0.15, bad_above=0.5
        ),
        "exclamations": _vote(
            _safe_ratio("n_exclamations"), good_to=0.03, bad_above=0.2
        ),
        "repeated_passages": _vote(
            _safe_ratio("n_repeat_words"), good_to=0.1, bad_above=0.3
        ),
        "repeated_lines": _vote(
            _safe_ratio("n_dup_lines", "n_lines"), good_to=0.1, bad_above=0.5
        ),
        "stutter": _vote(_safe_ratio("n_stutters"), good_to=0.05, bad_above=0.2),
        "dominant_word": _vote(_safe_ratio("n_top_word"), good_to=0.1, bad_above=0.25),
        "poor_vocabulary": _vote(1 - diversity, good_to=0.15, bad_above=0.25),
        "insults": _vote(_safe_ratio("n_insults"), good_to=0, bad_above=0.002),
    }


def classify_quality(
    signals: DataFrame,
    rules: Mapping[str, Column] | None = None,
    model: LabelModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add quality classification columns to the output of ``with_signals``.

    ``quality`` is the probability of being good and ``objections`` lists the rules that voted
    ``BAD``. ``base_failed`` flags texts rejected regardless of votes: those under 20 words,
    including null and empty ones, and those with over 30% of their words in repeated passages.
    Any other row is marked ``kept`` if its quality is at least ``threshold``.

    If no ``model`` is given, one is fitted on all rows in a separate pass. Duplicate rows each
    count towards the fit and get the same classification. Ids are ignored.
    """
    rules = rules or default_rules()
    model = model or fit_label_model(signals, rules)
    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    failed_rules = [F.when(vote == BAD, name) for name, vote in rules.items()]
    return signals.withColumns(
        {
            "base_failed": (n_words < MIN_WORDS) | too_repetitive,
            "quality": model.probability(rules),
            "objections": F.array_compact(F.array(*failed_rules)),
        }
    ).withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))


def drop_low_quality(
    docs: DataFrame,
    text_column: str = "text",
    model: LabelModel | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return rows that pass :func:`classify_quality`, unchanged. No text is shuffled or stored."""
    packed = docs.select(F.col(text_column).alias("text"), F.struct("*").alias("row"))
    classified = classify_quality(
        with_signals(packed), model=model, threshold=threshold
    )
    return classified.filter("kept").select("row.*")


def _safe_ratio(numerator: str, denominator: str = "n_words") -> Column:
    return F.try_divide(numerator, denominator)


def _vote(metric: Column, good_to: float, bad_above: float) -> Column:
    """Vote on a metric, abstaining between the thresholds, on nulls and on too-short texts."""
    return (
        F.when(F.col("n_words") < MIN_WORDS, ABSTAIN)
        .when(metric <= good_to, GOOD)
        .when(metric > bad_above, BAD)
        .otherwise(ABSTAIN)
    )

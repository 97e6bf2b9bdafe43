"""Filter documents by quality using two fixed base rules and a decision list learned from labels."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from advertmart.llm.corpus import hash_sample
from advertmart.llm.decision_list import Rule, first_matching_rule, learn_rules
from advertmart.llm.text_statistics import FEATURES, features, text_counts

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_EXAMPLES = 20_000


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Rule]:
    """Learn rules that identify low-quality documents, those with ``quality`` 0 in ``labels``.

    Trains on at most ``max_examples`` labelled documents, sampled by id hash so the result is
    deterministic. The base rules take precedence, so documents that fail them are excluded from
    training. Labels with a null id or quality, or with no matching document, are ignored. Conflicting
    labels resolve to the lowest quality. Returns an empty list if there are no labels.
    """
    doc_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg((F.min("quality") == 0).alias("is_poor"))
    )
    counts = F.col("counts")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(hash_sample(doc_labels, max_examples, "doc_id")), "doc_id")
        .select("doc_id", "is_poor", text_counts(F.col("text")).alias("counts"))
        .orderBy(F.xxhash64("doc_id"), counts)
        .limit(max_examples)
        .withColumns({"base_failed": _fails_base_rules(counts), **features(counts)})
        .drop("doc_id", "counts")
        .toArrow()
        .to_pandas()
        .query("not base_failed")
    )
    return learn_rules(examples[list(FEATURES)], examples["is_poor"].to_numpy(bool))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, the ``text_counts`` and the quality verdict per row, without a shuffle.

    ``base_failed`` flags texts that are null, have fewer than ``MIN_WORDS`` words, or have more than
    ``MAX_REPEAT_PERCENT`` of their words in repeats. ``rejected_by`` is the first matching learned
    rule, or null. ``kept`` is true if the row passes the base rules and matches no learned rule.
    """
    counts_df = docs.select("doc_id", text_counts(F.col("text")).alias("counts"))
    return counts_df.select(
        "doc_id", "counts.*", *_build_verdict_columns(F.col("counts"), rules)
    )


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Filter ``docs`` to the rows that ``evaluate_quality`` marks as ``kept``."""
    _, passes_rules, _ = _build_verdict_columns(text_counts(F.col("text")), rules)
    return docs.where(passes_rules)


def _fails_base_rules(counts: Column) -> Column:
    n_words = counts["n_words"]
    n_repeat_words = counts["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def _build_verdict_columns(
    counts: Column, rules: Sequence[Rule]
) -> tuple[Column, Column, Column]:
    base_failed = _fails_base_rules(counts)
    matched_rule = first_matching_rule(rules, features(counts))
    passes_rules = ~base_failed & matched_rule.isNull()
    return (
        base_failed.alias("base_failed"),
        passes_rules.alias("kept"),
        matched_rule.alias("rejected_by"),
    )

"""Document quality rules, and host-level blocking based on document failure rates."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.batches import (
    TokenizedTexts,
    dictionary_encode_tokens,
    split_words,
    slice_text_batches,
)
from holdfast.llm.tables import Lookup, text_or_empty
from holdfast.storage import materialize, stage_parquet

SYMBOLS = "[#*$%&|<>]"
TEXT_METRICS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
]


@dataclass(frozen=True)
class Rules:
    """Per-document quality thresholds, and the smoothed failure rate above which a whole host is blocked."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    mean_word_length: tuple[int, int] = (2, 20)
    max_host_failure_rate: float = 0.5

    def failures(self) -> dict[str, Column]:
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repeated_words": 100 * F.col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbols": 100 * F.col("n_symbols")
            > self.max_symbols_per_100_words * n_words,
            "repeated_lines": 100 * F.col("n_dup_lines")
            > self.max_dup_line_percent * F.col("n_lines"),
            "word_length": ~F.col("word_chars").between(
                min_length * n_words, max_length * n_words
            ),
        }


def apply_host_rules(
    docs: DataFrame, source_col: str = "source", rules: Rules = Rules()
) -> DataFrame:
    """Return doc_id, host, the `TEXT_METRICS`, failed_rules, the `host_verdicts` columns and kept for each row.

    A document is kept if it passes every rule and its host is not blocked. `source_col` contains a URL or hostname.
    Documents without a host are evaluated on the document rules only. Null text has zero words, and duplicate rows
    are counted separately.
    """
    failures = [
        F.when(condition, F.lit(name)) for name, condition in rules.failures().items()
    ]
    metrics = compute_text_metrics(
        docs.select(
            F.col("doc_id").cast("bigint"),
            extract_host(source_col).alias("host"),
            text_or_empty(),
        )
    )
    rule_results = stage_parquet(
        metrics.withColumn("failed_rules", F.array_compact(F.array(*failures))),
        "rule-failures",
    )
    hosts = Lookup(host_verdicts(rule_results, rules.max_host_failure_rate))
    is_blocked = F.coalesce("host_blocked", F.lit(False))
    return (
        hosts.onto_skewed(rule_results, "host", "left")
        .select(
            *rule_results.columns,
            "host_documents",
            "host_failure_rate",
            is_blocked.alias("host_blocked")
        )
        .withColumn("kept", (F.size("failed_rules") == 0) & ~F.col("host_blocked"))
    )


def extract_host(source_col: str) -> Column:
    """Extract the lowercase host from a URL or hostname, without user info, port or leading `www.`; null if absent."""
    pattern = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?(?:www\.)?([^/?#:]*)"
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(source_col)), pattern, 1), F.lit("")
    )


def host_verdicts(rule_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Return host_documents, host_failure_rate and host_blocked for each host.

    The rate is the posterior mean under a beta prior fitted to all hosts, so a few failing documents do not block a
    small host, while a large host stays close to its observed rate.
    """
    counts = materialize(
        rule_results.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(F.size("failed_rules") > 0).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(counts)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return counts.select(
        "host",
        F.col("documents").alias("host_documents"),
        rate.alias("host_failure_rate"),
        (rate > max_failure_rate).alias("host_blocked"),
    )


def fit_beta_prior(counts: DataFrame) -> tuple[float, float]:
    """Estimate alpha and beta from per-host `documents` and `failures` by the beta-binomial method of moments.

    Hosts are weighted equally, so the largest does not dominate the prior. The prior strength is at least 2
    documents, and equals the total document count if sampling noise explains all the variance between hosts.
    """
    rate = F.col("failures") / F.col("documents")
    n_docs, mean, variance, mean_inverse_size = counts.agg(
        F.sum("documents"), F.avg(rate), F.var_pop(rate), F.avg(1 / F.col("documents"))
    ).first()
    if not n_docs:
        return 1.0, 1.0
    excess_var = variance - mean * (1 - mean) * mean_inverse_size
    max_excess_var = mean * (1 - mean) * (1 - mean_inverse_size)
    prior_strength = max(
        2.0,
        min(max_excess_var / excess_var - 1 if excess_var > 1e-12 else n_docs, n_docs),
    )
    return mean * prior_strength, (1 - mean) * prior_strength


def compute_text_metrics(texts: DataFrame) -> DataFrame:
    """Replace the `text` column, which must not be null, with the `TEXT_METRICS` columns.

    In order, they count words, code points in words, `SYMBOLS` characters, non-blank lines that duplicate an earlier
    line, words in repeated trigrams, and non-blank lines.
    """

    def compute_batch_metrics(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            words = split_words(batch["text"])
            lines = dictionary_encode_tokens(
                pc.split_pattern(batch["text"], "\n"),
                lambda line: pc.not_equal(pc.ascii_trim_whitespace(line), ""),
            )
            _, first_indices = np.unique(
                lines.owners * len(lines.vocabulary) + lines.codes, return_index=True
            )
            metrics = [
                words.counts,
                words.total(pc.utf8_length(words.vocabulary).to_numpy()[words.codes]),
                words.total(
                    pc.count_substring_regex(words.vocabulary, SYMBOLS).to_numpy()[
                        words.codes
                    ]
                ),
                lines.counts
                - np.bincount(lines.owners[first_indices], minlength=len(batch)),
                words.total(_repeated_trigram_mask(words)),
                lines.counts,
            ]
            passthrough = batch.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *metrics],
                names=[*passthrough.column_names, *TEXT_METRICS],
            )

    schema = (
        texts.drop("text")
        .withColumns(dict.fromkeys(TEXT_METRICS, F.lit(None).cast("bigint")))
        .schema
    )
    return texts.mapInArrow(compute_batch_metrics, schema)


def _repeated_trigram_mask(words: TokenizedTexts) -> np.ndarray:
    """Return a mask of the words that belong to a trigram occurring more than once in the same text."""
    vocab_size = len(words.vocabulary)
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigrams = _dense_codes(
        (words.owners[starts] * vocab_size + words.codes[starts]) * vocab_size
        + words.codes[starts + 1]
    )
    trigrams = _dense_codes(bigrams * vocab_size + words.codes[starts + 2])
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(words.codes), bool)
    mask[repeated_starts] = mask[repeated_starts + 1] = mask[repeated_starts + 2] = True
    return mask


def _dense_codes(values: np.ndarray) -> np.ndarray:
    return pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)

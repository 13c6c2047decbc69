"""Document quality rules with host-level filtering by failure rate.

The raw failure rate is noisy for hosts with few documents, so it is smoothed with empirical Bayes shrinkage.
A beta prior is fitted to the mean and variance of all hosts' rates, and each host is scored by its posterior
mean: small hosts shrink toward the prior mean, while large hosts stay close to their observed rate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    var_samp,
    when,
)

from landfall.llm.hosts import extract_host
from landfall.llm.runtime import stored
from landfall.llm.statistics import compute_text_statistics
from landfall.operators.skew import lookup_join

# Lower and upper bounds on the prior strength, as an equivalent number of documents.
PRIOR_STRENGTHS = (2.0, 1000.0)


@dataclass(frozen=True)
class BetaPrior:
    """A beta prior over failure rates, parameterised by mean and strength (effective sample size)."""

    mean: float
    strength: float

    @classmethod
    def fit(cls, host_stats: DataFrame) -> "BetaPrior":
        """Fit to ``host_failures / host_documents`` by the method of moments, correcting for sampling variance.

        Hosts are weighted equally so that one very large host cannot dominate the prior.
        """
        rate = col("host_failures") / col("host_documents")
        inv_count = 1 / col("host_documents")
        mean, variance, mean_inv_count = host_stats.agg(
            avg(rate), var_samp(rate), avg(inv_count)
        ).first()
        min_strength, max_strength = PRIOR_STRENGTHS
        if not variance or mean_inv_count == 1:
            return cls(mean or 0.0, max_strength)
        correlation = (variance / (mean * (1 - mean)) - mean_inv_count) / (
            1 - mean_inv_count
        )
        return cls(
            mean, max(min_strength, 1 / max(correlation, 1 / (max_strength + 1)) - 1)
        )

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of a host's failure rate."""
        return (n_failures + self.mean * self.strength) / (n_documents + self.strength)


@dataclass(frozen=True)
class HostRules:
    """Quality rule thresholds, and the smoothed failure rate above which a host is rejected."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 25
    max_exclamations_per_100_words: int = 50
    max_dup_line_percent: int = 50
    max_host_failure_rate: float = 0.5

    def judge(self, documents: DataFrame, source_col: str = "source") -> DataFrame:
        """Return each row's text statistics, ``failed_rules``, host statistics and ``kept`` flag.

        ``base_failed`` flags texts that are too short (including null and blank ones) or repetitive. A row is
        kept if it passes every rule and its host isn't rejected. ``source_col`` holds URLs or site names; a row
        without one is evaluated on its text alone and has null host statistics. Duplicate rows each count.
        """
        base_rules = {
            "too_short": col("n_words") < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * col("n_words"),
        }
        rules = base_rules | {
            "symbols": 100 * col("n_symbols")
            > self.max_symbols_per_100_words * col("n_words"),
            "exclamations": 100 * col("n_exclamations")
            > self.max_exclamations_per_100_words * col("n_words"),
            "duplicate_lines": 100 * col("n_dup_lines")
            > self.max_dup_line_percent * col("n_lines"),
        }
        count_cols = [
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ]
        rule_results = compute_text_statistics(
            documents, extract_host(source_col)
        ).select(
            "doc_id",
            *count_cols,
            (base_rules["too_short"] | base_rules["repetitive"]).alias("base_failed"),
            array_compact(
                array(*(when(fails, name) for name, fails in rules.items()))
            ).alias("failed_rules"),
            "host",
        )
        rule_results = stored(rule_results)
        hosts = self._host_verdicts(rule_results)
        passed = (size("failed_rules") == 0) & ~coalesce("host_rejected", lit(False))
        joined = lookup_join(rule_results, hosts, ["host"], ["doc_id"], "left")
        return joined.select(
            "doc_id",
            *count_cols,
            "base_failed",
            passed.alias("kept"),
            "failed_rules",
            *hosts.columns,
        )

    def _host_verdicts(self, rule_results: DataFrame) -> DataFrame:
        aggs = count("*").alias("host_documents"), count_if(
            size("failed_rules") > 0
        ).alias("host_failures")
        host_stats = stored(
            rule_results.filter(col("host").isNotNull()).groupBy("host").agg(*aggs)
        )
        rate = BetaPrior.fit(host_stats).shrink(
            col("host_failures"), col("host_documents")
        )
        return host_stats.withColumns(
            {
                "host_failure_rate": rate,
                "host_rejected": rate > self.max_host_failure_rate,
            }
        )

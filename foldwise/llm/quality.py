"""Quality filters with cutoffs calibrated to bound the false rejection rate, using only DataFrame functions.

The method is Learn then Test (Angelopoulos et al., 2021). A training split of the labelled documents yields, for
each stratum, a sequence of increasingly strict candidate cutoff sets. These are tested on the holdout with exact
binomial tests, from the most lenient up to the first failure. Fixed-sequence testing corrects for the multiple
candidates and Bonferroni for the strata. A stratum whose labels cannot support the guarantee gets no cutoffs.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.frames import WORD, let, split_by_keys
from foldwise.runtime import checkpoint, collect_at_most

SYMBOL = r"[#*$%&|<>]"
BASE_FAILURE = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
# Each signal is a SQL expression over the counts and `n_lines`. It ranges from 0 to 1, and higher is worse.
SIGNALS = {
    "symbols": "n_symbols / word_chars",
    "repeated_words": "n_repeat_words / n_words",
    "repeated_lines": "n_dup_lines / n_lines",
    "short_words": "n_words / word_chars",
    "long_words": "1 - n_words / word_chars",
}
QUANTIZATION_STEPS = 1000
MAX_STRATA = 10_000
_TERMS_PER_BLOCK = 4096


@dataclass(frozen=True)
class CalibrationConfig:
    """Calibration settings: reject at most `false_rejection` of each stratum's good documents, at confidence 1 - `failure`.

    The guarantee covers documents that pass the base rules and are distributed like the labelled ones. Values of the
    `stratum` column with fewer than `min_stratum` good holdout documents are pooled into the null stratum.
    Each of the `prices` yields one candidate set, whose cutoffs must reject that many bad documents per good one.
    """

    false_rejection: float = 0.05
    failure: float = 0.05
    stratum: str = "lang"
    min_stratum: int = 150
    holdout_percent: int = 60
    prices: tuple[float, ...] = (64, 16, 4, 2)
    signals: Mapping[str, str] = field(default_factory=SIGNALS.copy)


def evaluate_quality(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig = CalibrationConfig()
) -> DataFrame:
    """Return one row per input row: `doc_id`, the `COUNTS`, `base_failed`, `kept` and the `failed_rule`, if any.

    Words are split on ASCII whitespace, and texts are never truncated. `n_dup_lines` counts non-blank lines that
    duplicate an earlier line, and `n_repeat_words` counts the words in trigrams that occur more than once.
    `labels` is `(doc_id, quality)` with 1 for good and 0 for bad; other values and null ids are ignored.

    A null or empty text has no words and fails the base rules. Duplicate rows are all evaluated, but texts are
    deduplicated for calibration. A document exactly at a cutoff is kept. Empty input returns no rows.
    """
    return _apply_quality_rules(docs, labels, config).select(
        "key.doc_id", *COUNTS, "base_failed", "kept", "failed_rule"
    )


def drop_low_quality(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig = CalibrationConfig()
) -> DataFrame:
    """Return the rows that `evaluate_quality` keeps, with all input columns."""
    rejected_keys = checkpoint(
        _apply_quality_rules(docs, labels, config).filter("NOT kept").select("key")
    )
    return split_by_keys(docs, _document_key(config), rejected_keys)[1]


def certify_cutoffs(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig = CalibrationConfig()
) -> DataFrame:
    """Return the calibration results used by `evaluate_quality`: `(stratum, price, cutoffs, holdout, rejected, p_value)`.

    There is one row per stratum that passed a test, with one cutoff per signal, in thousandths or null if unset.
    """
    return _calibrate(_compute_signals(docs, config), labels, config)[1]


def binomial_tail(successes: Column, trials: Column, probability: float) -> Column:
    """Return the exact binomial CDF at `successes`, summed in log space and in blocks of bounded size."""
    odds = probability / (1 - probability)
    log_p_zero = trials * math.log1p(-probability)

    def add_term(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.ln((trials - k + 1) / k * odds)
        total = F.greatest(term, acc["total"]) + F.log1p(
            F.exp(-F.abs(term - acc["total"]))
        )
        return F.struct(term.alias("term"), total.alias("total"))

    def add_block(acc: Column, start: Column) -> Column:
        return F.aggregate(
            F.sequence(start, F.least(start + _TERMS_PER_BLOCK - 1, successes)),
            acc,
            add_term,
        )

    block_starts = F.sequence(F.lit(1), successes, F.lit(_TERMS_PER_BLOCK))
    summed = F.aggregate(
        block_starts,
        F.struct(log_p_zero.alias("term"), log_p_zero.alias("total")),
        add_block,
    )
    return F.exp(F.when(successes > 0, summed["total"]).otherwise(log_p_zero))


def _document_key(config: CalibrationConfig) -> Column:
    return F.struct("doc_id", F.xxhash64("text", config.stratum).alias("content"))


def _compute_signals(docs: DataFrame, config: CalibrationConfig) -> DataFrame:
    """Compute each document's counts and, if it passes the base rules, its signals quantized to integer `steps`."""
    text = F.coalesce(F.col("text"), F.lit(""))
    tokenized = docs.select(
        _document_key(config).alias("key"),
        F.col(config.stratum).cast("string").alias("stratum"),
        F.regexp_extract_all(text, F.lit(WORD), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        F.regexp_count(text, F.lit(SYMBOL)).alias("n_symbols"),
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(
            F.size("words") > 3, _count_repeated_words(F.col("words"))
        ).otherwise(0),
    }
    counted = tokenized.select(
        "key",
        "stratum",
        *(count.cast("bigint").alias(name) for name, count in counts.items()),
    )
    quantized = F.array(
        *(
            F.floor(F.expr(signal) * QUANTIZATION_STEPS)
            for signal in config.signals.values()
        )
    )
    base_failed = F.expr(BASE_FAILURE)
    return checkpoint(counted).withColumns(
        {"base_failed": base_failed, "steps": F.when(~base_failed, quantized)}
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once, in O(n log n).

    Trigrams are first sorted as packed integers, with the hash in the high bits and the position in the low bits.
    Only those with a duplicate hash are sorted again by their words, which makes the count exact.
    """

    def get_trigram(start: Column) -> list[Column]:
        return [words[start], words[start + 1], words[start + 2]]

    def unpack_trigram(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_trigram(start)).alias("words"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    packed_keys = F.transform(
        starts,
        lambda start: F.shiftleft(F.xxhash64(*get_trigram(start)), 31).bitwiseOR(start),
    )
    candidates = _find_duplicate_entries(packed_keys, lambda key: F.shiftright(key, 31))
    duplicates = _find_duplicate_entries(
        F.transform(candidates, unpack_trigram), lambda entry: entry["words"]
    )
    positions = F.transform(
        duplicates, lambda entry: F.sequence(entry["start"], entry["start"] + 2)
    )
    return F.size(F.array_distinct(F.flatten(positions)))


def _find_duplicate_entries(
    entries: Column, key_fn: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Sorting the entries must make equal keys adjacent."""

    def filter_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return key_fn(entry).isin(
                key_fn(F.get(sorted_entries, i - 1)),
                key_fn(F.get(sorted_entries, i + 1)),
            )

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), filter_duplicates)


def _apply_quality_rules(
    docs: DataFrame, labels: DataFrame, config: CalibrationConfig
) -> DataFrame:
    signals = _compute_signals(docs, config)
    stratum, certified = _calibrate(signals, labels, config)
    evaluated = _with_failed_rule(
        signals.withColumn("stratum", stratum), certified, config
    )
    return evaluated.withColumn("kept", ~F.col("base_failed") & F.isnull("failed_rule"))


def _with_failed_rule(
    signals: DataFrame, cutoffs: DataFrame, config: CalibrationConfig
) -> DataFrame:
    """Join documents to their stratum's cutoff sets and add `failed_rule`; `MAX_STRATA` and `prices` bound the broadcast."""
    cutoff_sets = F.broadcast(
        cutoffs.selectExpr("stratum AS applies_to", "price", "cutoffs")
    )
    failures = [
        F.when(F.expr(f"steps[{i}] > cutoffs[{i}]"), name)
        for i, name in enumerate(config.signals)
    ]
    joined = signals.join(cutoff_sets, F.expr("stratum <=> applies_to"), "left")
    return joined.withColumn("failed_rule", F.coalesce(*failures))


def _calibrate(
    signals: DataFrame, labels: DataFrame, config: CalibrationConfig
) -> tuple[Column, DataFrame]:
    """Return the expression that pools small strata, and the strictest certified cutoffs for each stratum."""
    valid_labels = (
        labels.filter("quality IN (0, 1)")
        .selectExpr("doc_id", "quality = 1 AS is_good")
        .distinct()
    )
    passing = signals.filter("NOT base_failed").select("key.*", "stratum", "steps")
    labelled = checkpoint(
        passing.join(valid_labels, "doc_id").drop("doc_id").distinct()
    )
    in_holdout = F.pmod("content", 100) < config.holdout_percent
    holdout = labelled.filter(in_holdout & F.col("is_good"))

    stratum_sizes = holdout.filter("stratum IS NOT NULL").groupBy("stratum").count()
    large_strata = collect_at_most(
        stratum_sizes.filter(F.col("count") >= config.min_stratum), MAX_STRATA, "strata"
    )
    stratum = F.when(
        F.col("stratum").isin([row.stratum for row in large_strata]), F.col("stratum")
    )

    candidates = _propose_cutoffs(
        labelled.filter(~in_holdout).withColumn("stratum", stratum), config
    )
    tested = (
        _with_failed_rule(holdout.withColumn("stratum", stratum), candidates, config)
        .filter("price IS NOT NULL")
        .groupBy("stratum", "price", "cutoffs")
        .agg(F.count("*").alias("holdout"), F.count("failed_rule").alias("rejected"))
        .withColumn(
            "p_value",
            binomial_tail(F.col("rejected"), F.col("holdout"), config.false_rejection),
        )
    )
    window = Window.partitionBy("stratum")
    passed = F.max("p_value").over(
        window.orderBy(F.desc("price"))
    ) <= config.failure / (len(large_strata) + 1)
    certified = (
        tested.withColumn("passed", passed)
        .filter("passed")
        .withColumn("least", F.min("price").over(window))
    )
    return stratum, checkpoint(
        certified.filter("price = least").drop("passed", "least")
    )


def _propose_cutoffs(labelled: DataFrame, config: CalibrationConfig) -> DataFrame:
    """Greedily select `cutoffs` for each stratum and price until no further cutoff has positive gain.

    Gain excludes documents that an earlier cutoff rejects, so no good document is lost to a redundant rule.
    """
    prices = F.explode(F.lit([float(price) for price in config.prices])).alias("price")
    null_cutoffs = F.array_repeat(
        F.lit(None).cast("double"), len(config.signals)
    ).alias("cutoffs")
    candidates = checkpoint(
        labelled.select("stratum").distinct().select("stratum", prices, null_cutoffs)
    )
    for _ in config.signals:
        candidates = checkpoint(
            _add_best_cutoff(
                _with_failed_rule(labelled, candidates, config).filter(
                    "failed_rule IS NULL"
                )
            )
        )
        if not candidates.filter("added IS NOT NULL").count():
            break
    return candidates


def _add_best_cutoff(passing: DataFrame) -> DataFrame:
    """Extend each cutoff set with the highest-gain cutoff, if any, placed midway between two observed values.

    Each cutoff is penalized for one more false rejection than was observed, to avoid fitting noise. Ties in gain go
    to the cutoff with the widest margin, which is the safest.
    """
    group_cols = ("stratum", "price", "cutoffs")
    histogram = (
        passing.select(
            *group_cols, "is_good", F.posexplode("steps").alias("signal", "step")
        )
        .groupBy(*group_cols, "signal", "step")
        .agg(
            F.sum(F.when(F.col("is_good"), -F.col("price")).otherwise(1)).alias("worth")
        )
    )
    window = Window.partitionBy("stratum", "price", "signal").orderBy(F.desc("step"))
    gain = F.sum("worth").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) - F.col("price")
    splits = histogram.withColumns(
        {"gain": gain, "gap": F.lag("step").over(window) - F.col("step")}
    )
    best = splits.groupBy(*group_cols).agg(
        F.expr(
            "max(IF(gain > 0, struct(gain, gap, step + gap / 2 AS cutoff, signal), NULL)) AS added"
        )
    )
    updated_cutoffs = F.expr(
        "transform(cutoffs, (earlier, at) -> IF(at = added.signal, added.cutoff, earlier))"
    )
    return best.withColumn("cutoffs", updated_cutoffs)

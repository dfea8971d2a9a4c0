"""Mix sources to target weights by Poisson resampling, using only DataFrame functions.

A source's sampling rate is its target size divided by its actual size. Each document is hashed to a uniform value,
the inverse CDF of a Poisson distribution with that rate converts the value to a number of copies, and the copies
are shuffled globally. No source is ever collected in one place or ranked, and sampling is deterministic on retry.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from foldwise.llm.frames import skew_left_join, wrap_with_key
from foldwise.runtime import checkpoint


@dataclass(frozen=True)
class MixtureConfig:
    """Settings for sampling `epochs` times the corpus, measured by the SQL expression `size`, e.g. `length(text)`.

    `weights` maps sources to relative weights; `None` is a valid key. Unlisted sources are not sampled, and the
    weight of a source with no documents is redistributed to the others. Without `weights`, a source's weight is
    proportional to its size raised to the power 1 / `temperature`, which upsamples small sources.
    """

    weights: Mapping[str | None, float] | None = None
    temperature: float = 2.0
    epochs: float = 1.0
    size: str = "1"
    seed: int = 0

    def __post_init__(self):
        if self.temperature <= 0 or not all(
            value >= 0 for value in (self.epochs, *(self.weights or {}).values())
        ):
            raise ValueError(
                "the temperature must be positive, and neither epochs nor weights may be negative"
            )


def compute_sampling_rates(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return `(source, documents, size, target_weight, rate)` for each source, including the null source."""
    size = F.coalesce(F.sum(F.expr(config.size)), F.lit(0))
    sources = checkpoint(
        docs.groupBy("source").agg(F.count("*").alias("documents"), size.alias("size"))
    )
    if config.weights is None:
        weight = F.pow("size", 1 / config.temperature)
    else:
        source_weights = [
            (name, float(value))
            for name, value in config.weights.items()
            if name is not None
        ]
        configured_weight = F.create_map(*map(F.lit, chain(*source_weights))).cast(
            "map<string, double>"
        )[F.col("source")]
        weight = F.when(F.isnull("source"), config.weights.get(None)).otherwise(
            configured_weight
        )
    weight = F.when((F.col("size") > 0) & (weight > 0), weight)
    total_size, total_weight = sources.agg(F.sum("size"), F.sum(weight)).first()
    share = weight / F.lit(total_weight)
    rate = F.try_divide(share * config.epochs * F.lit(total_size), "size")
    return sources.withColumns(
        {
            "target_weight": F.coalesce(share, F.lit(0.0)),
            "rate": F.coalesce(rate, F.lit(0.0)),
        }
    )


def sample_mixture(
    docs: DataFrame, config: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Return `(row, target_weight, rate, copy, shuffle_key)` per sampled copy, sorted by the random `shuffle_key`.

    `row` is the input row as a struct, and `copy` is a zero-based index. Target weights are met in expectation: a
    source with n expected copies deviates by about sqrt(n). The random draw depends only on the seed, id and text,
    so duplicate rows each get the same number of copies. The id and text may be null. Texts of any length are
    passed through, null is treated as its own source, and empty input produces an empty result.
    """
    cdfs = checkpoint(_poisson_cdfs(compute_sampling_rates(docs, config)))
    keyed_docs = wrap_with_key(docs, F.struct("source"))
    with_cdf = skew_left_join(
        keyed_docs,
        cdfs,
        "key",
        uses="documents",
        entry_bytes="length(string(key)) + 8 * size(ladder)",
    )
    hashed = with_cdf.withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "row.doc_id", "row.text")
    )
    uniform = F.shiftrightunsigned("draw", 11) / float(2**53)
    copies = F.array_repeat(
        F.lit(True),
        F.col("least") + F.size(F.filter("ladder", lambda prob: prob <= uniform)),
    )
    exploded = hashed.select("*", F.posexplode(copies).alias("copy", "present"))
    shuffle_key = F.xxhash64("draw", "copy").alias("shuffle_key")
    return exploded.select("row", "target_weight", "rate", "copy", shuffle_key).orderBy(
        "shuffle_key"
    )


def mix_sources(docs: DataFrame, config: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the rows sampled by `sample_mixture`, in shuffled order and with exactly the input columns."""
    return sample_mixture(docs, config).select("row.*")


def _poisson_cdfs(rates: DataFrame) -> DataFrame:
    """Compute each source's Poisson CDF as the array `ladder`, evaluated at `least`, `least` + 1 and so on.

    Counts further from the mean than ten standard deviations plus 20 are too unlikely for a 53-bit draw to reach.
    Probability masses are computed relative to the mass at `least` to avoid underflow at large rates.
    """
    rate = F.col("rate")
    count = F.col("count")
    half_width = 10 * F.sqrt("rate") + 20
    min_count = F.greatest(rate - half_width, F.lit(0)).cast("int")
    max_count = F.when(rate > 0, rate + half_width).otherwise(0)
    sources = rates.select(
        F.struct("source").alias("key"),
        "documents",
        "target_weight",
        "rate",
        min_count.alias("least"),
    )
    counts = sources.withColumn(
        "count", F.explode(F.sequence("least", max_count.cast("int")))
    )
    window = Window.partitionBy("key")
    log_ratio = F.when(count > F.col("least"), F.ln(rate / count)).otherwise(0.0)
    masses = counts.withColumn(
        "mass", F.exp(F.sum(log_ratio).over(window.orderBy(count)))
    )
    cdf = masses.withColumn(
        "below", F.sum("mass").over(window.orderBy(count)) / F.sum("mass").over(window)
    )
    return cdf.groupBy(sources.columns).agg(
        F.sort_array(F.collect_list("below")).alias("ladder")
    )

"""Allow or block URLs using prefix rules and mined association rules, implemented with the DataFrame API only.

Class association rules are mined level by level from URL token itemsets, using whole URLs (Liu, Hsu and Ma, 1998).
Rules that meet the confidence and support thresholds and improve on their sub-rules are stored in an inverted index
keyed by their rarest token, so each URL is only compared with candidate rules that could match it.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.frames import ascii_lower, skew_left_join
from foldwise.runtime import checkpoint, checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"
_URL_PATTERN = r"://([^/?#]*)([^?#]*)([^#]*)"


@dataclass(frozen=True)
class PrefixRule:
    """A verdict for URLs on a lowercase host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningConfig:
    """Minimum thresholds for mined rules.

    A rule must correctly classify at least a `confidence` fraction of the labelled URLs it matches, a `support`
    fraction of all labelled URLs, and `min_urls` URLs in total.
    """

    confidence: float = 0.8
    support: float = 0.002
    min_urls: int = 10


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty if there is none."""
    return ascii_lower(_part(url, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return _part(url, 2)


def url_tokens(url: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens of the host, path and query, prefixed by URL component."""

    def tokenize_part(group: int, prefix: str) -> Column:
        words = F.regexp_extract_all(
            F.lower(_part(url, group)), F.lit(r"[\p{L}\p{N}]+"), 0
        )
        return F.transform(words, lambda word: F.concat(F.lit(f"{prefix}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_part(1, "host"),
            tokenize_part(2, "path"),
            tokenize_part(3, "query"),
        )
    )


def mine_rules(
    labelled_df: DataFrame, config: MiningConfig = MiningConfig()
) -> DataFrame:
    """Mine rules `(tokens, verdict, confidence, support, anchor, uses)` from `(url, verdict)` examples.

    `support` is the number of examples a rule classifies correctly, `anchor` is its rarest token and `uses` is that
    token's frequency. Examples are deduplicated, and those with a null URL or an unknown verdict are dropped. Too few
    examples yield no rules. There is no limit on tokens per URL or rule; only itemsets that cannot produce a rule are
    pruned.
    """
    valid_df = labelled_df.select("url", "verdict").filter(
        F.col("verdict").isin(ALLOW, BLOCK) & F.isnotnull("url")
    )
    examples_df = checkpoint_to_parquet(valid_df.distinct(), "url-examples")
    min_support = max(config.min_urls, config.support * examples_df.count(), 1)
    verdict_flags = [
        (F.col("verdict") == verdict).cast("bigint").alias(verdict)
        for verdict in (ALLOW, BLOCK)
    ]
    tokens_df = examples_df.select(
        F.md5("url").alias("id"),
        *verdict_flags,
        url_tokens(F.col("url")).alias("token"),
    )
    tokens_df = tokens_df.withColumn("token", F.explode("token"))
    items_df = checkpoint_to_parquet(
        _find_frequent_items(tokens_df, min_support), "url-items"
    )

    null_parents = (
        F.lit(None)
        .cast("struct<allow: bigint, block: bigint, bar: double>")
        .alias("parents")
    )
    levels = [
        _evaluate_itemsets(
            items_df.select(
                F.array("token").alias("tokens"), ALLOW, BLOCK, null_parents
            ),
            min_support,
            config,
        )
    ]
    candidates_df = _extend_itemsets(
        _build_transactions(tokens_df, levels[0].filter("is_open"))
    )
    while not (frontier_df := levels[-1].filter("is_open")).isEmpty():
        active_df = _join_on_key(
            candidates_df.filter("size(rest) > 0"),
            frontier_df.select("tokens", "uses"),
            "tokens",
        ).drop("uses")
        candidates_df = _extend_itemsets(
            checkpoint_to_parquet(active_df, "url-baskets")
        )
        frequent_df = (
            candidates_df.groupBy("tokens")
            .agg(*_verdict_counts())
            .filter(F.greatest(ALLOW, BLOCK) >= min_support)
        )
        levels.append(
            checkpoint_to_parquet(
                _evaluate_itemsets(
                    _with_parent_stats(frequent_df, frontier_df), min_support, config
                ),
                "url-combinations",
            )
        )
    return checkpoint(
        _expand_equivalent_tokens(
            reduce(DataFrame.union, levels).filter("is_rule"), items_df, len(levels)
        )
    )


def classify_urls(
    pages_df: DataFrame, rules_df: DataFrame, prefix_rules: Sequence[PrefixRule] = ()
) -> DataFrame:
    """Classify each `(page_id, url)` row, returning `(page_id, host, path, rule, verdict, mined_rule, confidence)`.

    The longest match in `prefix_rules` takes precedence and is reported in `rule`; ties go to the first one listed.
    Otherwise the mined rule with the highest confidence applies, with ties going to the shorter rule and then to a
    block rule. Unmatched URLs are allowed. A null URL or one without `://` has an empty host and path and matches
    nothing. URLs are never truncated, duplicate rows and null ids are classified like any other row, and empty input
    returns no rows.
    """
    url = F.coalesce(F.col("url"), F.lit(""))
    join_key = F.unhex(F.md5(url)).alias("key")
    matches_df = checkpoint(
        _match_best_rules(
            pages_df.select(join_key, url_tokens(url).alias("tokens")), rules_df
        )
    )
    parsed_df = pages_df.select(
        join_key, "page_id", url_host(url).alias("host"), url_path(url).alias("path")
    )
    prefix_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(reversed(prefix_rules), key=lambda rule: len(rule.name)):
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        decision = F.struct(
            F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        prefix_match = F.when(is_match, decision).otherwise(prefix_match)
    joined_df = skew_left_join(
        parsed_df, matches_df, "key", uses="hits", entry_bytes="length(to_json(best))"
    ).withColumn("entry", prefix_match)
    mined_rule = F.when(F.isnull("entry"), F.col("best"))
    return joined_df.select(
        "page_id",
        "host",
        "path",
        "entry.rule",
        F.coalesce("entry.verdict", "best.verdict", F.lit(ALLOW)).alias("verdict"),
        F.array_join(mined_rule["tokens"], " ").alias("mined_rule"),
        mined_rule["confidence"].alias("confidence"),
    )


def _part(url: Column, group: int) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), _URL_PATTERN, group)


def _verdict_counts() -> list[Column]:
    return [F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK)]


def _join_on_key(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Run a skew-aware inner join against a materialised lookup table whose `uses` column holds key frequencies."""
    entry_bytes = f"octet_length(to_json(struct({', '.join(lookup_df.columns)})))"
    return skew_left_join(
        df, lookup_df, join_key, uses="uses", entry_bytes=entry_bytes
    ).filter("uses IS NOT NULL")


def _find_frequent_items(tokens_df: DataFrame, min_support: float) -> DataFrame:
    """Return the frequent tokens with their verdict counts.

    Tokens that occur in exactly the same URLs are grouped into `twins` under one representative `token`. Each set of
    URLs is fingerprinted by summing the two halves of their 128-bit digests separately.
    """
    digest_halves = {
        f"digest{pos}": F.conv(F.substring("id", pos, 16), 16, 10).cast(
            "decimal(28, 0)"
        )
        for pos in (1, 17)
    }
    counts_df = tokens_df.groupBy("token").agg(
        *_verdict_counts(),
        *(F.sum(half).alias(name) for name, half in digest_halves.items()),
    )
    token_groups = counts_df.filter(F.greatest(ALLOW, BLOCK) >= min_support).groupBy(
        ALLOW, BLOCK, *digest_halves
    )
    return token_groups.agg(
        F.min("token").alias("token"), F.collect_list("token").alias("twins")
    ).drop(*digest_halves)


def _build_transactions(tokens_df: DataFrame, singletons_df: DataFrame) -> DataFrame:
    """Convert examples to transactions, merging identical ones by summing their verdict counts.

    `tokens` starts empty, and `rest` lists the example's tokens that appear in `singletons_df`, rarest first.
    """
    matched_df = _join_on_key(
        tokens_df,
        singletons_df.select(F.col("tokens")[0].alias("token"), "uses"),
        "token",
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("uses", "token")))["token"]
    transactions_df = matched_df.groupBy("id", ALLOW, BLOCK).agg(
        rarest_first.alias("rest")
    )
    return (
        transactions_df.groupBy("rest")
        .agg(*_verdict_counts())
        .withColumn("tokens", F.array().cast("array<string>"))
    )


def _extend_itemsets(transactions_df: DataFrame) -> DataFrame:
    """Extend `tokens` by each token in `rest`. Only later tokens stay in `rest`, which avoids duplicate itemsets."""
    exploded_df = transactions_df.select("*", F.posexplode("rest").alias("at", "token"))
    remaining = F.slice("rest", F.col("at") + 2, F.size("rest")).alias("rest")
    return exploded_df.select(
        F.array_append("tokens", F.col("token")).alias("tokens"),
        remaining,
        ALLOW,
        BLOCK,
    )


def _with_parent_stats(itemsets_df: DataFrame, frontier_df: DataFrame) -> DataFrame:
    """Keep itemsets whose parents (subsets with one token removed) are all in `frontier_df` (Apriori pruning).

    Adds a `parents` struct with the parents' minimum verdict counts and maximum `bar`.
    """
    parent_key = F.explode(
        F.transform("tokens", lambda token: F.array_remove("tokens", token))
    )
    parents_df = frontier_df.select(
        F.col("tokens").alias("key"),
        "uses",
        F.struct(ALLOW, BLOCK, "bar").alias("parent"),
    )
    min_counts = (
        F.min(f"parent.{verdict}").alias(verdict) for verdict in (ALLOW, BLOCK)
    )
    parent_stats = F.struct(*min_counts, F.max("parent.bar").alias("bar")).alias(
        "parents"
    )
    grouped = _join_on_key(
        itemsets_df.withColumn("key", parent_key), parents_df, "key"
    ).groupBy(itemsets_df.columns)
    return (
        grouped.agg(parent_stats, F.count("*").alias("found"))
        .filter("found = size(tokens)")
        .drop("found")
    )


def _evaluate_itemsets(
    itemsets_df: DataFrame, min_support: float, config: MiningConfig
) -> DataFrame:
    """Score each itemset and flag whether it is a rule (`is_rule`) and whether a superset could be one (`is_open`).

    `bar` is the highest confidence of any rule contained in the itemset, which a longer rule must exceed. A token can
    only raise confidence by excluding counterexamples, and one that excludes none here excludes none in a superset.
    """

    def can_improve(verdict: str, opposite: str) -> Column:
        reduces_errors = F.isnull("parents") | (
            F.col(opposite) < F.col("parents")[opposite]
        )
        return (F.col(verdict) >= min_support) & (F.col(opposite) > 0) & reduces_errors

    total = F.col(ALLOW) + F.col(BLOCK)
    support = F.greatest(ALLOW, BLOCK)
    confidence = F.when(support / total >= config.confidence, support / total)
    metric_cols = {
        "uses": total,
        "verdict": F.when(F.col(BLOCK) == support, BLOCK).otherwise(ALLOW),
        "confidence": confidence,
        "support": support,
        "bar": F.greatest(confidence, "parents.bar"),
        "is_rule": confidence > F.coalesce("parents.bar", F.lit(0)),
        "is_open": can_improve(ALLOW, BLOCK) | can_improve(BLOCK, ALLOW),
    }
    return itemsets_df.withColumns(metric_cols).drop("parents")


def _expand_equivalent_tokens(
    rules_df: DataFrame, items_df: DataFrame, max_length: int
) -> DataFrame:
    """Expand each rule into every combination of equivalent tokens, adding its `anchor` and that token's `uses`."""
    rule_cols = "verdict", "confidence", "support"
    lookup_df = items_df.select(
        "token", "twins", (F.col(ALLOW) + F.col(BLOCK)).alias("uses")
    )
    rule_tokens_df = _join_on_key(
        rules_df.select("tokens", *rule_cols, F.explode("tokens").alias("token")),
        lookup_df,
        "token",
    )
    choices = F.transform(
        "twins", lambda token: F.struct("uses", token.alias("anchor"))
    )
    expanded_df = rule_tokens_df.groupBy("tokens", *rule_cols).agg(
        F.collect_list(choices).alias("choices")
    )
    for i in range(max_length):
        expanded_df = expanded_df.withColumn(
            f"choice{i}", F.explode_outer(F.get("choices", i))
        )
    selected = F.array_compact(F.array(*(f"choice{i}" for i in range(max_length))))
    anchor_cols = (
        F.array_min(selected)[name].alias(name) for name in ("anchor", "uses")
    )
    return expanded_df.select(
        F.sort_array(selected["anchor"]).alias("tokens"), *rule_cols, *anchor_cols
    )


def _match_best_rules(urls_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the `best` matching rule and the number of index `hits` per key for `(key, tokens)` rows.

    Keys that match no rule are dropped.
    """

    def matches_url(rule: Column) -> Column:
        return F.forall(rule["tokens"], lambda token: F.array_contains("tokens", token))

    posting = F.struct(
        "confidence", (-F.size("tokens")).alias("brevity"), "verdict", "tokens"
    )
    index_df = checkpoint(
        rules_df.groupBy("anchor", "uses").agg(
            F.collect_list(posting).alias("postings")
        )
    )
    probes_df = urls_df.withColumn("anchor", F.explode_outer("tokens"))
    joined_df = skew_left_join(
        probes_df,
        index_df,
        "anchor",
        uses="uses",
        entry_bytes="length(to_json(postings))",
    )
    best_rule = F.max(F.array_max(F.filter("postings", matches_url))).alias("best")
    matches_df = (
        joined_df.filter("postings IS NOT NULL")
        .groupBy("key")
        .agg(best_rule, F.count("*").alias("hits"))
    )
    return matches_df.filter("best IS NOT NULL")

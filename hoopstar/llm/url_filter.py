"""Filter URLs with allow/block lists, falling back to association rules mined from labels."""

import math
import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    array_max,
    array_remove,
    bool_and,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from hoopstar.llm.frames import allow_skew_join
from hoopstar.operators.joins import broadcast_lookup_join
from hoopstar.runtime.scratch import IterationCheckpointer, materialize, staged

ALLOW, BLOCK = "allow", "block"

_LABEL_PREFIX = "verdict:"
_URL_PATTERN = r"(?s)://([^/?#]*)([^?#]*)\??([^#]*)"


class ListedRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, limited to the prefix ``path``."""

    verdict: str
    host: str
    path: str


def apply_listed_rules(pages: DataFrame, rules: Sequence[ListedRule]) -> DataFrame:
    """Add each ``url``'s ``host``, ``path``, longest matching ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#`` and is ASCII-lowercased;
    the path continues to ``?`` or ``#``. Both are empty if the URL is null or lacks ``://``. Rule
    and verdict are null if no rule matches. Ties in length go to the rule listed first.
    """
    host, path = col("host"), col("path")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    best_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    parsed = pages.withColumns({"host": _extract_host(), "path": _extract_url_part(2)})
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _extract_url_part(group: int) -> Column:
    return regexp_extract(
        coalesce(col("url").cast("string"), lit("")), _URL_PATTERN, group
    )


def _extract_host() -> Column:
    return translate(
        _extract_url_part(1), string.ascii_uppercase, string.ascii_lowercase
    )


def url_tokens() -> Column:
    """Return the distinct alphabetic tokens in ``url``, prefixed with host, path or query."""

    def tokenize_part(prefix: str, group: int) -> Column:
        words = regexp_extract_all(lower(_extract_url_part(group)), lit(r"\p{L}+"), 0)
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    return array_distinct(
        concat(
            tokenize_part("host", 1),
            tokenize_part("path", 2),
            tokenize_part("query", 3),
        )
    )


def mine_rules(
    labelled_urls: DataFrame,
    min_support: float = 0.01,
    min_confidence: float = 0.9,
    max_rule_tokens: int = 4,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine ``tokens -> verdict`` rules from all ``url`` and ``verdict`` pairs using FP-growth.

    Returns ``tokens``, ``verdict``, ``confidence`` and ``support`` for every rule of up to
    ``max_rule_tokens`` tokens, computed over untruncated URLs. A rule is pruned if dropping one
    token gives equal or higher confidence. Rows with nulls and duplicate rows are dropped, and
    the result is empty if there are no labels.

    FP-growth enumerates every subset of a frequent itemset, which is infeasible for URLs with more
    than ``basket_tokens`` frequent tokens. Itemsets that need those URLs to reach minimum support
    are grown one token at a time instead, so the limit does not affect the result.
    """
    with staged(labelled_urls.select("url", "verdict").dropna().distinct()) as urls:
        total = max(1, urls.count())
        min_count = max(1, math.ceil(min_support * total))
        baskets = materialize(_build_baskets(urls, min_count))
    itemset_size = size("tokens")
    within_limit = size("own") <= basket_tokens
    checkpointer = IterationCheckpointer()
    itemsets = _find_frequent_itemsets(baskets.filter(within_limit), min_count).filter(
        itemset_size <= max_rule_tokens
    )
    rule_stats = checkpointer.store(_compute_rule_stats(itemsets, baskets, min_count))
    oversized_baskets = baskets.filter(~within_limit).select("own").distinct()
    if not oversized_baskets.isEmpty():
        for length in range(max_rule_tokens):
            candidates = _extend_itemsets(rule_stats, oversized_baskets, length).join(
                rule_stats, "tokens", "anti"
            )
            rule_stats = checkpointer.store(
                rule_stats.union(_compute_rule_stats(candidates, baskets, min_count))
            )
    return (
        _compare_with_subrules(rule_stats)
        .filter(
            (col("confidence") >= min_confidence) & (col("confidence") > col("to_beat"))
        )
        .select(
            "tokens", "verdict", "confidence", (col("hits") / total).alias("support")
        )
    )


def _build_baskets(urls: DataFrame, min_count: int) -> DataFrame:
    """Return each URL's ``verdict`` and its tokens (``own``) seen in at least ``min_count`` URLs."""
    tokens = urls.withColumn("token", explode(url_tokens()))
    frequent_tokens = tokens.groupBy("token").count().filter(col("count") >= min_count)
    filtered_tokens = broadcast_lookup_join(
        tokens, materialize(frequent_tokens), "token", "semi"
    )
    basket = sort_array(collect_list("token"))
    return (
        filtered_tokens.groupBy("url", "verdict").agg(basket.alias("own")).drop("url")
    )


def _find_frequent_itemsets(baskets: DataFrame, min_count: int) -> DataFrame:
    """Find the ``tokens`` itemsets that occur with one verdict in at least ``min_count`` baskets."""
    items = array_append("own", concat(lit(_LABEL_PREFIX), "verdict"))
    min_support = min(1.0, (min_count - 0.5) / max(1, baskets.count()))
    model = FPGrowth(minSupport=min_support).fit(baskets.select(items.alias("items")))
    tokens = sort_array(F.filter("items", lambda item: ~item.startswith(_LABEL_PREFIX)))
    labelled_itemsets = model.freqItemsets.filter(
        size(tokens).between(1, size("items") - 1)
    )
    return labelled_itemsets.select(tokens.alias("tokens")).distinct()


def _compute_rule_stats(
    itemsets: DataFrame, baskets: DataFrame, min_count: int
) -> DataFrame:
    """Compute ``confidence`` for each itemset and verdict with at least ``min_count`` ``hits``.

    ``holders`` is the number of baskets containing the itemset, across all verdicts.
    """
    counts = (
        _join_contained_itemsets(baskets.groupBy("own", "verdict").count(), itemsets)
        .groupBy("tokens", "verdict")
        .agg(F.sum("count").alias("hits"))
        .withColumn("holders", F.sum("hits").over(Window.partitionBy("tokens")))
    )
    return counts.filter(col("hits") >= min_count).withColumn(
        "confidence", expr("hits / holders")
    )


def _compare_with_subrules(rule_stats: DataFrame) -> DataFrame:
    """Compare each rule with its subrules, formed by dropping one token.

    Adds ``to_beat`` (the highest subrule confidence) and ``narrows`` (whether every token reduces
    the number of matching baskets). Multi-token rules with a missing subrule are dropped.
    """
    itemset_size = size("tokens")
    subrules = rule_stats.selectExpr(
        "tokens shorter", "verdict", "confidence rival", "holders wider"
    )
    subsets = transform("tokens", lambda token: array_remove("tokens", token))
    return (
        rule_stats.withColumn("shorter", explode(subsets))
        .join(subrules, ["shorter", "verdict"], "left")
        .groupBy(*rule_stats.columns)
        .agg(
            count("rival").alias("rivals"),
            coalesce(F.max("rival"), lit(0.0)).alias("to_beat"),
            bool_and(~col("wider").eqNullSafe(col("holders"))).alias("narrows"),
        )
        .filter((itemset_size == 1) | (itemset_size == col("rivals")))
    )


def _extend_itemsets(
    rule_stats: DataFrame, baskets: DataFrame, length: int
) -> DataFrame:
    """Generate candidates from ``baskets`` by appending a token to itemsets of size ``length``.

    Rules with 100% confidence or a redundant token are not extended, since all of their
    extensions would be pruned.
    """
    if length == 0:
        return (
            baskets.select(explode("own"))
            .select(array("col").alias("tokens"))
            .distinct()
        )
    extendable_rules = _compare_with_subrules(rule_stats).filter(
        "narrows AND hits < holders"
    )
    prefixes = (
        extendable_rules.filter(size("tokens") == length).select("tokens").distinct()
    )
    next_tokens = F.filter("own", lambda token: token > array_max("tokens"))
    candidates = transform(next_tokens, lambda token: array_append("tokens", token))
    return (
        _join_contained_itemsets(baskets, prefixes)
        .select(explode(candidates).alias("tokens"))
        .distinct()
    )


def _join_contained_itemsets(baskets: DataFrame, itemsets: DataFrame) -> DataFrame:
    """Join each basket to the ``itemsets`` whose ``tokens`` are a subset of its ``own`` column.

    The join uses an inverted index keyed by each itemset's first token.
    """
    index = itemsets.groupBy(col("tokens")[0].alias("token")).agg(
        collect_list(struct(*itemsets.columns)).alias("postings")
    )
    probes = baskets.withColumn("token", explode("own"))
    contained_itemsets = F.filter(
        "postings", lambda rule: size(array_except(rule["tokens"], "own")) == 0
    )
    matched = broadcast_lookup_join(probes, materialize(index), "token", "inner")
    return matched.select(*baskets.columns, inline(contained_itemsets))


def filter_urls(
    pages: DataFrame,
    listed_rules: Sequence[ListedRule],
    mined_rules: DataFrame,
    default: str = ALLOW,
) -> DataFrame:
    """Run :func:`apply_listed_rules`, falling back to mined rules for unmatched URLs.

    A mined rule matches if the URL contains all of its tokens. The match with the highest
    confidence is used; ties go to the ``default`` verdict, then to the higher support. Its tokens
    and confidence are added as ``mined_rule`` and ``confidence``. If no rule matches, e.g. for a
    null or empty URL, both are null and the verdict is ``default``. URLs are never truncated, and
    each distinct URL is matched once.
    """
    classified = apply_listed_rules(pages, listed_rules).drop(
        "mined_rule", "confidence"
    )
    unmatched_urls = classified.filter("verdict IS NULL").select("url").distinct()
    best_rules = allow_skew_join(
        _select_best_rules(unmatched_urls, mined_rules, default)
    )
    rule = col("mined_rule")
    return classified.join(best_rules, "url", "left").withColumns(
        {
            "verdict": coalesce("verdict", rule["verdict"], lit(default)),
            "confidence": rule["confidence"],
            "mined_rule": array_join(rule["tokens"], " "),
        }
    )


def _select_best_rules(
    urls: DataFrame, mined_rules: DataFrame, default: str
) -> DataFrame:
    is_default = (col("verdict") == default).alias("is_default")
    sort_key = struct("confidence", is_default, "support", "tokens", "verdict")
    matches = _join_contained_itemsets(
        urls.withColumn("own", url_tokens()), mined_rules
    )
    return matches.groupBy("url").agg(F.max(sort_key).alias("mined_rule"))

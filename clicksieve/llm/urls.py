"""Filter URLs with rules and a character-level likelihood ratio, using only Spark built-ins.

One variable-order Markov model is trained on allowed URLs and one on blocked URLs. A character
is predicted from successively longer contexts that have enough support, each interpolated with
the shorter ones by Witten-Bell smoothing. The per-character log-likelihood ratio is calibrated
to a probability by Platt scaling on held-out examples.

The models are stored in a table that grows with the training data. Only distinct n-grams are
joined to it, and their ratios are then joined back to the URLs. Each join either broadcasts or
splits hot keys, depending on its size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    exp,
    explode,
    lit,
    log,
    map_from_entries,
    md5,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    substring,
    translate,
    try_element_at,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from clicksieve.llm.corpus import read_table, unpack_row, pack_row
from clicksieve.operators.joins import join_lookup
from clicksieve.operators.skew import estimate_task_count
from clicksieve.scratch import materialize, ensure_materialised

ALLOW, BLOCK = "allow", "block"

# Alphabet: printable ASCII with digits mapped to 0, a catch-all symbol, and start and end markers.
_START, _END, _OTHER = "\x02", "\x03", "\x7f"
_ALPHABET_SIZE = 88
_CALIBRATION_FOLDS = 5


class Rule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


# The rules for the stored pages.
PAGE_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def with_rules(pages: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Parse `url` into `host` and `path`, and add the longest matching `rule` and its `verdict`.

    The host follows the first `://` and has A-Z lowercased; the path ends before `?` or `#`.
    Both are empty if the URL is null or has no `://`. Ties in length go to the first rule.
    If no rule matches, `rule` and `verdict` are null.
    """
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parsed = pages.select(pack_row(), host.alias("host"), path.alias("path"))

    host, path = col("host"), col("path")
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            lit([rule.host + rule.path, rule.verdict]),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(*rule_matches, lit(None).cast("array<string>"))
    return unpack_row(
        parsed, host=host, path=path, rule=longest_match[0], verdict=longest_match[1]
    )


@dataclass(frozen=True)
class UrlModel:
    """The allow and block Markov models and their calibration parameters.

    Attributes:
        contexts: Per `context` and verdict, the occurrence count (`seen`), the number of distinct
            next symbols (`kinds`), and a map from each next symbol to its count (`next`).
    """

    contexts: DataFrame
    order: int
    slope: float = 0.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, examples: DataFrame, order: int = 4, min_count: int = 3) -> "UrlModel":
        """Train on the character n-grams of `host` and `path` in rows with a non-null `verdict`.

        Examples are deduplicated, and a hash-based 20% split is held out for calibration. With no
        examples, every URL gets a probability of 0.5.

        Args:
            order: Maximum context length.
            min_count: Minimum support of a context; rarer contexts back off to shorter ones.
        """
        labelled = examples.select(_normalize_url(), "verdict").dropna().distinct()
        labelled = materialize(labelled, "url-examples")
        is_held_out = pmod(xxhash64("address"), lit(_CALIBRATION_FOLDS)) == 0

        context = explode(
            array(*(_context(order, length) for length in range(order + 1)))
        )
        ngrams = _grams(labelled.filter(~is_held_out), order).withColumn(
            "context", context
        )
        counts = ngrams.groupBy(
            "context", substring("gram", -1, 1).alias("symbol")
        ).agg(
            *(
                count_if(col("verdict") == verdict).alias(verdict)
                for verdict in (ALLOW, BLOCK)
            )
        )
        contexts = counts.groupBy("context").agg(
            struct(
                *(F.sum(verdict).alias(verdict) for verdict in (ALLOW, BLOCK))
            ).alias("seen"),
            struct(*(count_if(col(v) > 0).alias(v) for v in (ALLOW, BLOCK))).alias(
                "kinds"
            ),
            map_from_entries(
                collect_list(struct("symbol", struct(ALLOW, BLOCK)))
            ).alias("next"),
        )
        support = col("seen")[ALLOW] + col("seen")[BLOCK]
        model = cls(
            materialize(contexts.filter(support >= min_count), "url-contexts"), order
        )

        ratios = model._ratios(labelled.filter(is_held_out))
        bins = ratios.groupBy(F.round("log_ratio", 2), col("verdict") == BLOCK).count()
        return cls(model.contexts, order, *_platt_scaling(sorted(bins.collect())))

    def score(self, pages: DataFrame) -> DataFrame:
        """Add `log_ratio` (blocked over allowed) and `block_chance` based on `host` and `path`.

        Each distinct address is scored once, using all its characters. An empty address is scored
        on the end marker alone.
        """
        addresses = materialize(
            pages.select(_normalize_url()).distinct(), "url-addresses"
        )
        ratios = materialize(self._ratios(addresses), "url-ratios")
        keyed = pages.select(pack_row(), _url_digest(_normalize_url()))
        probability = 1 / (1 + exp(-self.slope * col("log_ratio") - self.intercept))
        scored = join_lookup(keyed, ratios, ["key"])
        return unpack_row(scored, log_ratio=col("log_ratio"), block_chance=probability)

    def _ratios(self, addresses: DataFrame) -> DataFrame:
        """Compute `log_ratio` for distinct rows, replacing `address` with its digest `key`."""
        ngrams = _grams(addresses, self.order)
        scored = join_lookup(ngrams, self._gram_ratios(ngrams), ["gram"])
        mean_ratio = F.round(avg("gram_ratio"), 9)
        return scored.groupBy(*ngrams.drop("gram").columns).agg(
            mean_ratio.alias("log_ratio")
        )

    def _gram_ratios(self, ngrams: DataFrame) -> DataFrame:
        """Compute the block/allow log-likelihood ratio of each distinct `gram`'s last symbol."""
        joined = distinct_ngrams = materialize(
            ngrams.select("gram").distinct(), "url-grams"
        )
        probs = dict.fromkeys((ALLOW, BLOCK), lit(1 / _ALPHABET_SIZE))
        counts = try_element_at("next", substring("gram", -1, 1))
        for length in range(self.order + 1):
            context = _context(self.order, length).alias("context")
            keyed = joined.select(
                "gram", context, *(p.alias(verdict) for verdict, p in probs.items())
            )
            context_stats = self.contexts.filter(F.length("context") == length)
            joined = join_lookup(
                keyed,
                context_stats,
                ["context"],
                "left",
                distinct_ngrams.select(context),
            )
            for verdict in probs:
                total = col("seen")[verdict]
                num_symbols = col("kinds")[verdict]
                backoff = col(verdict)
                smoothed = (zeroifnull(counts[verdict]) + num_symbols * backoff) / (
                    total + num_symbols
                )
                probs[verdict] = when(total > 0, smoothed).otherwise(backoff)
        log_ratio = log(probs[BLOCK] / probs[ALLOW]).alias("gram_ratio")
        return materialize(joined.select("gram", log_ratio), "url-gram-ratios")


def classify_urls(
    pages: DataFrame, rules: Sequence[Rule], block_threshold: float = 0.5
) -> DataFrame:
    """Apply `with_rules` and `UrlModel.score`, giving every row a non-null `verdict`.

    The model is trained on the URLs that match a rule. Unmatched URLs are blocked if their block
    probability exceeds `block_threshold`.
    """
    with_verdicts = with_rules(ensure_materialised(pages, "pages"), rules)
    scored = UrlModel.fit(with_verdicts).score(with_verdicts)
    model_verdict = when(col("block_chance") > block_threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `classify_urls` on all stored pages with `PAGE_RULES`."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url")
    return classify_urls(pages, PAGE_RULES).drop("url")


def _normalize_url() -> Column:
    printable = regexp_replace(concat_ws("", "host", "path"), "[^ -~]", _OTHER)
    return regexp_replace(printable, "[1-9]", "0").alias("address")


def _url_digest(address: Column) -> Column:
    return unhex(md5(address)).alias("key")


def _grams(addresses: DataFrame, order: int) -> DataFrame:
    """Explode each `address` into one `gram` per symbol, including the `order` symbols before it."""
    padded = concat(lit(_START * order), "address", lit(_END))
    ngrams = regexp_extract_all(padded, lit(f"(?=(.{{{order + 1}}}))"))
    # Each row explodes into dozens, so repartition first to parallelise even small inputs.
    keyed = addresses.select("*", _url_digest(col("address"))).repartition(
        estimate_task_count(addresses), "key"
    )
    return keyed.withColumn("gram", explode(ngrams)).drop("address")


def _context(order: int, length: int) -> Column:
    return substring("gram", order + 1 - length, length)


def _platt_scaling(bins: Sequence[tuple[float, bool, int]]) -> tuple[float, float]:
    """Fit a sigmoid's slope and intercept to (ratio, blocked, count) bins by Newton's method."""
    totals = {
        label: sum(count for _, blocked, count in bins if blocked == label)
        for label in (False, True)
    }
    targets = {False: 1 / (totals[False] + 2), True: 1 - 1 / (totals[True] + 2)}
    slope = intercept = 0.0
    ridge = 0.01
    for _ in range(50):
        grad_slope = ridge * slope
        grad_intercept = ridge * intercept
        hess_ss = ridge
        hess_si = 0.0
        hess_ii = ridge
        for ratio, blocked, count in bins:
            prob = (1 + math.tanh((slope * ratio + intercept) / 2)) / 2
            error = count * (prob - targets[blocked])
            weight = count * prob * (1 - prob)
            grad_slope = grad_slope + error * ratio
            grad_intercept = grad_intercept + error
            hess_ss = hess_ss + weight * ratio**2
            hess_si = hess_si + weight * ratio
            hess_ii = hess_ii + weight
        determinant = hess_ss * hess_ii - hess_si**2
        slope -= (hess_ii * grad_slope - hess_si * grad_intercept) / determinant
        intercept -= (hess_ss * grad_intercept - hess_si * grad_slope) / determinant
    return slope, intercept

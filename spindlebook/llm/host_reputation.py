"""URL filtering by empirical-Bayes host reputation.

Most hosts have too few labelled pages for a reliable estimate, so the model uses hierarchical beta priors. The prior
for a host's bad-page rate is centred on the other hosts in its registered domain, a domain's on the other domains
under its suffix, and a suffix's on the whole crawl. The prior strength at each level is estimated from the
between-group variance at that level, using the beta-binomial method of moments (Kleinman, JASA 1973).
"""

from collections.abc import Collection, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spindlebook.llm.beta import MAX_TAIL_PROBABILITY, beta_lower_bound
from spindlebook.llm.columns import ascii_lower, null_to_empty
from spindlebook.operators.joins import lookup_join
from spindlebook.storage import materialize

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# The most common two-label public suffixes. Pass the full Public Suffix List where accuracy matters.
MULTI_LABEL_SUFFIXES = (
    "ac.uk",
    "co.uk",
    "gov.uk",
    "org.uk",
    "com.au",
    "com.br",
    "com.cn",
    "co.in",
    "co.jp",
    "co.kr",
    "co.za",
)
# Prior strength, as a pseudo-count of pages, is clamped to this range regardless of the between-group variance.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1000.0


class UrlRule(NamedTuple):
    """A manual allow or block rule for `host` and all its subdomains, matching paths that start with `path`."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path


def classify_urls(
    pages_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    *,
    url_col: str = "url",
    bad_col: str = "is_bad",
    max_bad_share: float = 0.4,
    doubt: float = 0.05,
    multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `bad_share`, `bad_share_bound` and `verdict` to every page.

    The longest matching rule sets the verdict, with ties broken by rule order. If no rule matches, a page is blocked
    when `bad_share_bound` exceeds `max_bad_share`. `bad_share_bound` is the lower credible bound on the host's
    bad-page rate: the posterior quantile at tail probability `doubt`.

    `bad_col` holds the page's label, or null if unlabelled. Hosts without labels fall back to the hierarchical prior.
    URLs that are null or lack `://` get an empty host and path, and are scored together as one host. Duplicate rows
    are all counted and returned. Empty input yields empty output. Existing columns with the output names are replaced.
    """
    if not 0 < doubt <= MAX_TAIL_PROBABILITY:
        raise ValueError(
            f"The doubt must be above 0 and at most {MAX_TAIL_PROBABILITY}."
        )
    url = null_to_empty(url_col)
    parsed_df = pages_df.select(
        F.struct("*").alias("row"),
        ascii_lower(F.regexp_extract(url, HOST_AND_PATH_PATTERN, 1)).alias("host"),
        F.regexp_extract(url, HOST_AND_PATH_PATTERN, 2).alias("path"),
        F.col(bad_col).cast("boolean").alias("is_bad"),
    )
    hosts_df = compute_host_reputation(parsed_df, multi_label_suffixes).select(
        "host", "bad_share", _posterior_lower_bound(doubt).alias("bound")
    )
    scored_df = lookup_join(parsed_df, hosts_df, ["host"], "left")
    rule = _match_longest_rule(rules)
    lower_bound = F.col("bound")
    added_cols = {
        "host": F.col("host"),
        "path": F.col("path"),
        "rule": rule["name"],
        "bad_share": F.col("bad_share"),
        "bad_share_bound": lower_bound,
        "verdict": F.coalesce(
            rule["verdict"], F.when(lower_bound > max_bad_share, BLOCK).otherwise(ALLOW)
        ),
    }
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in pages_df.columns
        if name.lower() not in added_cols
    ]
    return scored_df.select(
        *passthrough_cols, *[column.alias(name) for name, column in added_cols.items()]
    )


def compute_host_reputation(
    labels_df: DataFrame, multi_label_suffixes: Collection[str] = MULTI_LABEL_SUFFIXES
) -> DataFrame:
    """Compute each host's posterior (`alpha`, `beta`, mean `bad_share` and `deviation`) from `host` and `is_bad`."""
    counts_df = labels_df.groupBy("host").agg(
        F.count("is_bad").alias("labelled"), F.count_if("is_bad").alias("bad")
    )
    hosts_df = materialize(
        counts_df.withColumns(
            _extract_domain_and_suffix(F.col("host"), multi_label_suffixes)
        )
    )
    # The prior strengths and prior means depend on each other, so the fit runs for two iterations.
    strengths = (WEAKEST_PRIOR,) * 3
    for _ in range(2):
        fitted_df, strengths = _fit_hierarchy(hosts_df, *strengths)

    mean = F.col("bad_weight") / F.col("weight")
    stddev = F.sqrt(mean * (1 - mean) / (F.col("weight") + 1))
    base_cols = ["host", "domain", "suffix", "labelled", "bad"]
    shape_cols = [
        F.col("bad_weight").alias("alpha"),
        (F.col("weight") - F.col("bad_weight")).alias("beta"),
    ]
    return fitted_df.select(
        *base_cols, *shape_cols, mean.alias("bad_share"), stddev.alias("deviation")
    )


def _posterior_lower_bound(doubt: float) -> Column:
    """Compute the exact beta quantile, since a small host's posterior is too skewed for a normal approximation."""

    def compute_lower_bounds(alpha: pa.Array, beta: pa.Array) -> pa.Array:
        return pa.array(beta_lower_bound(alpha.to_numpy(), beta.to_numpy(), doubt))

    return F.arrow_udf(compute_lower_bounds, "double")("alpha", "beta")


def _extract_domain_and_suffix(
    host: Column, multi_label_suffixes: Collection[str]
) -> dict[str, Column]:
    """Extract the registered domain and public suffix. An IP address is its own domain, with an empty suffix."""
    hostname = F.regexp_replace(
        F.substring_index(host, "@", -1), r"\.?(:[0-9]*)?\z", ""
    )
    num_suffix_labels = F.lit(1)
    for num_labels in sorted(
        {suffix.count(".") + 1 for suffix in multi_label_suffixes}
    ):
        is_known_suffix = F.substring_index(hostname, ".", -num_labels).isin(
            *multi_label_suffixes
        )
        num_suffix_labels = F.when(is_known_suffix, num_labels).otherwise(
            num_suffix_labels
        )

    def get_last_labels(count: Column) -> Column:
        return F.call_function("substring_index", hostname, F.lit("."), -count)

    is_ip_address = hostname.rlike(r"\A(\[|[0-9.]+\z)")
    return {
        "domain": F.when(is_ip_address, hostname).otherwise(
            get_last_labels(num_suffix_labels + 1)
        ),
        "suffix": F.when(is_ip_address, "").otherwise(
            get_last_labels(num_suffix_labels)
        ),
    }


def _fit_hierarchy(
    hosts_df: DataFrame,
    host_strength: float,
    domain_strength: float,
    suffix_strength: float,
) -> tuple[DataFrame, tuple[float, float, float]]:
    """Aggregate counts up the hierarchy and propagate priors down. Return host posteriors and updated strengths."""
    weighted_sums = [
        F.sum(F.col(name) * F.col("say")).alias(name) for name in ("labelled", "bad")
    ]
    hosts_df = _with_page_weight(hosts_df, host_strength)
    domains_df = _with_page_weight(
        hosts_df.groupBy("suffix", "domain").agg(*weighted_sums), domain_strength
    )
    suffixes_df = _with_page_weight(
        domains_df.groupBy("suffix").agg(*weighted_sums), suffix_strength
    )
    totals = suffixes_df.agg(*weighted_sums).first()
    global_prior = ((totals.bad or 0) + 1) / ((totals.labelled or 0) + 2)

    suffixes_df, suffix_strength = _compute_posterior(
        suffixes_df.withColumn("prior", F.lit(global_prior))
    )
    domains_df, domain_strength = _compute_posterior(
        _with_parent_prior(domains_df, suffixes_df, ["suffix"])
    )
    hosts_df, host_strength = _compute_posterior(
        _with_parent_prior(hosts_df, domains_df, ["suffix", "domain"])
    )
    return hosts_df, (host_strength, domain_strength, suffix_strength)


def _with_page_weight(groups_df: DataFrame, strength: float) -> DataFrame:
    """Add `say`, the weight of each page in the parent group's estimate.

    Pages within a group are correlated, so large groups are down-weighted to keep them from dominating.
    """
    return groups_df.withColumn(
        "say", F.least((strength + 1) / (strength + F.col("labelled")), F.lit(1.0))
    )


def _with_parent_prior(
    child_df: DataFrame, parent_df: DataFrame, join_keys: list[str]
) -> DataFrame:
    """Add `prior`, the parent's leave-one-out posterior mean, which avoids double counting the child's own pages."""
    joined_df = lookup_join(
        child_df, parent_df.select(*join_keys, "bad_weight", "weight"), join_keys
    )
    page_weight = F.col("say")
    prior = (F.col("bad_weight") - F.col("bad") * page_weight) / (
        F.col("weight") - F.col("labelled") * page_weight
    )
    return joined_df.select(*child_df.columns, prior.alias("prior"))


def _compute_posterior(groups_df: DataFrame) -> tuple[DataFrame, float]:
    """Return the beta posteriors (`bad_weight` is alpha, `weight` is alpha + beta) and the estimated prior strength."""
    groups_df = materialize(groups_df)
    strength = _estimate_prior_strength(groups_df)
    posterior_cols = {
        "bad_weight": strength * F.col("prior") + F.col("bad"),
        "weight": strength + F.col("labelled"),
    }
    return groups_df.withColumns(posterior_cols), strength


def _estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate the prior strength, as a pseudo-count of pages, from overdispersion relative to the binomial."""
    n = F.col("labelled").cast("double")
    prior = F.col("prior")
    binomial_var = n * prior * (1 - prior)
    excess_var = F.sum((F.col("bad") - n * prior) ** 2 - binomial_var)
    correlation = (
        groups_df.where(n > 1)
        .agg(F.try_divide(excess_var, F.sum((n - 1) * binomial_var)))
        .first()[0]
    )
    if correlation is None:
        return WEAKEST_PRIOR
    return max(1 / max(correlation, 1 / (STRONGEST_PRIOR + 1)) - 1, WEAKEST_PRIOR)


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), F.col("host"))
    match_exprs = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )

"""Quality scoring with hierarchical empirical Bayes, combining text evidence with a site prior.

The hierarchy has three levels: the corpus, a *host*, and a *path* on that host. Each level's rate
of good documents is shrunk toward its parent's, so small sites stay close to the parent rate and
large sites are dominated by their own data. The shrinkage strength is estimated from the variance
between sites. Priors are leave-one-out, so a document's own text is not counted twice.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    greatest,
    least,
    lit,
    log,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    try_divide,
    try_parse_url,
    when,
)

from trialhouse.llm.quality_model import QualityModel
from trialhouse.llm.tasks import ship_library
from trialhouse.operators.balance import join_lookup
from trialhouse.scratch import materialize

MIN_QUALITY = 0.5

# Bounds on the prior strength, in documents. At the maximum, no site is large enough to shift it.
_MIN_STRENGTH, _MAX_STRENGTH = 1.0, 1e9
_MIN_RATE = 1e-4


def url_host(url: Column) -> Column:
    """Return the lowercased host without a leading ``www.``, or null if the URL is unparseable."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"^www\.", "")


def url_section(url: Column) -> Column:
    """Return the first directory of the URL path, or an empty string for a top-level page."""
    return regexp_extract(try_parse_url(url, lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column,
    path: Column,
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return each row's probability of being good as ``quality``, along with a ``keep`` flag.

    Also returns ``doc_id``, ``host``, ``path``, the text-only score ``text_quality``,
    ``host_prior`` and ``path_prior``. A null host falls back to the corpus prior, and a null path
    to the host prior. A null or blank text has quality 0 and is excluded from the site statistics.
    Long texts are not truncated, and the ``min_quality`` threshold is inclusive. Duplicate rows and
    null ids are treated like any other row, other columns are ignored, and empty input returns an
    empty DataFrame.
    """
    ship_library(docs.sparkSession)
    evidence = col("evidence")
    text_score = col("text_quality")
    doc_evidence = docs.select(
        "doc_id",
        host.alias("host"),
        path.alias("path"),
        model.evidence(col("text")).alias("evidence"),
    )
    doc_evidence = materialize(doc_evidence, "evidence").withColumns(
        {
            "text_quality": _sigmoid(evidence + model.prior_log_odds),
            "site": struct("host", "path"),
        }
    )
    sites = doc_evidence.groupBy("site").agg(
        count(text_score).alias("n"),
        F.sum(text_score).alias("good"),
        F.sum(text_score * text_score).alias("squares"),
    )
    sites = materialize(sites.where(col("n") > 0), "sites")
    corpus_rate = sites.agg((F.sum("good") + 1) / (F.sum("n") + 2)).first()[0] or 0.5

    sites = sites.withColumn("host", col("site.host")).dropna(subset="host")
    hosts = sites.groupBy("host").agg(
        *(F.sum(c).alias(c) for c in ("n", "good", "squares"))
    )
    hosts = materialize(hosts, "hosts")
    paths = sites.where(col("site.path").isNotNull())
    host_strength = estimate_prior_strength(hosts, lit("corpus"))
    path_strength = estimate_prior_strength(paths, col("host"))

    scored = (
        join_lookup(doc_evidence, hosts, "host", "left")
        .withColumn("host_prior", _smoothed_rate(lit(corpus_rate), host_strength))
        .drop("n", "good", "squares")
        .transform(join_lookup, paths.drop("host"), "site", "left")
        .withColumn("path_prior", _smoothed_rate(col("host_prior"), path_strength))
    )
    quality = coalesce(_sigmoid(evidence + _logit(col("path_prior"))), lit(0.0))
    outputs = [quality.alias("quality"), (quality >= min_quality).alias("keep")]
    return scored.select(
        "doc_id", *outputs, text_score, "host_prior", "path_prior", "host", "path"
    )


def estimate_prior_strength(groups: DataFrame, parent: Column) -> float:
    """Estimate the prior strength, in documents, as within-group over between-group variance.

    Both variances come from an unbalanced ANOVA with groups nested in their parents. Each row of
    ``groups`` holds a score count ``n``, their sum ``good`` and their sum of ``squares``.
    """
    n = col("n").cast("double")
    total = col("good")
    by_parent = groups.groupBy(parent).agg(
        F.sum(col("squares") - total * total / n).alias("within"),
        F.sum(n - 1).alias("within_degrees"),
        (F.sum(total * total / n) - F.sum(total) ** 2 / F.sum(n)).alias("between"),
        (count("*") - 1).alias("between_degrees"),
        (F.sum(n) - F.sum(n * n) / F.sum(n)).alias("effective_size"),
    )
    within_var = try_divide(F.sum("within"), F.sum("within_degrees"))
    excess = F.sum("between") - F.sum("between_degrees") * within_var
    strength = by_parent.agg(
        when(excess > 1e-9, within_var * F.sum("effective_size") / excess)
    )
    estimate = strength.first()[0]
    return (
        _MAX_STRENGTH
        if estimate is None
        else min(max(estimate, _MIN_STRENGTH), _MAX_STRENGTH)
    )


def _smoothed_rate(parent_rate: Column, strength: float) -> Column:
    """Return the leave-one-out posterior mean of a group's rate, excluding the current document."""
    text_score = col("text_quality")
    total = col("good") - coalesce(text_score, lit(0.0))
    n = col("n") - text_score.isNotNull().cast("int")
    return coalesce((total + strength * parent_rate) / (n + strength), parent_rate)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(rate: Column) -> Column:
    rate = least(greatest(rate, lit(_MIN_RATE)), lit(1 - _MIN_RATE))
    return log(rate / (1 - rate))

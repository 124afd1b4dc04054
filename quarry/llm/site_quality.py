"""Document quality from the text and from the site it comes from.

A classifier looks at each text alone.  Its evidence is summed up per host and per
section of a host, and sites with few documents are drawn towards the level
above them: sections towards their host, hosts towards all documents.  How
strongly is estimated from how much sites differ in truth, beyond chance.  A
document's final probability adds what its site says to what its text says.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.quality_rules import MEASURES, _rates, text_measures
from quarry.llm.storage import stored
from quarry.llm.toxicity import fit_logistic
from quarry.sources.tables import read_table

#: Labelled documents that the classifier is fitted on at most (about: a seeded hash picks them).
MOST_LABELLED = 20_000
#: Inputs of the classifier; all are shares or grow with the logarithm of the text.
INPUTS = [*MEASURES, "log_words"]
#: Probabilities stay this far from 0 and 1, so that no single source of evidence is beyond doubt.
DOUBT = 0.005


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(DOUBT), F.least(F.lit(1 - DOUBT), p))
    return F.log(p / (1 - p))


def _logistic(x: Column) -> Column:
    return 1 / (1 + F.exp(-x))


def fit_text_classifier(inputs: DataFrame, labels: DataFrame, most: int = MOST_LABELLED) -> Column:
    """Probability of good quality as an expression over ``INPUTS``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  With labels of one kind
    only, or none, every text gets the same probability.
    """
    labels = labels.where("quality in (0, 1)").select("doc_id", "quality")
    part = min(1.0, most / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64(F.lit(7), "doc_id"), F.lit(1_000_000)) < int(part * 1_000_000))
    rows = inputs.join(chosen, "doc_id").select(*[F.col(c).cast("double") for c in INPUTS], F.col("quality").cast("double")).toArrow()
    table = np.stack([c.to_numpy() for c in rows.columns], axis=1) if rows.num_rows else np.zeros((0, len(INPUTS) + 1))
    target = table[:, -1]
    if not 0 < target.sum() < len(target):
        return F.lit(float((target.sum() + 1) / (len(target) + 2)))
    middle, spread = table[:, :-1].mean(axis=0), table[:, :-1].std(axis=0) + 1e-6
    scaled = np.column_stack([(table[:, :-1] - middle) / spread, np.ones(len(table))])
    rows, places = np.indices(scaled.shape)
    weights = fit_logistic(rows.ravel(), places.ravel(), scaled.ravel(), target, scaled.shape[1], steps=1500)
    total = F.lit(float(weights[-1]))
    for name, weight, centre, width in zip(INPUTS, weights, middle, spread):
        total = total + (F.col(name) - float(centre)) / float(width) * float(weight)
    return _logistic(total)


def shrinkage(groups: DataFrame, good: str, n: str) -> tuple[float, float]:
    """Mean of a group's true share of good documents, and how many documents that prior is worth.

    Moments of a beta distribution over the groups' shares: the more the shares
    vary beyond what chance gives groups of their size, the less the prior weighs.
    """
    total, size, squares, kinds = groups.agg(F.sum(good), F.sum(n), F.sum(F.col(good) ** 2 / F.col(n)), F.count("*")).first()
    if not size:
        return 0.5, 1.0
    mean = min(1 - DOUBT, max(DOUBT, total / size))
    weights = groups.agg(F.sum(F.col(n) ** 2)).first()[0] / size
    between = (squares - size * mean**2 - (kinds - 1) * mean * (1 - mean)) / max(size - weights, 1e-9)
    return mean, float(np.clip(mean * (1 - mean) / max(between, 1e-6) - 1, 1.0, 1000.0))


def site_quality(texts: DataFrame) -> DataFrame:
    """Combine each text's probability of good quality with its host's and its section's.

    ``texts`` has ``doc_id``, ``host``, ``section`` (both may be null) and
    ``evidence``, a probability.  Returns these with ``host_quality``,
    ``section_quality``, ``score`` and ``kept`` (score of 0.5 or more).  A
    document is left out of its own site's figures.  Documents without a host
    are judged by their text; those without a section by text and host.
    """
    sections = stored(texts.where("host is not null").groupBy("host", "section").agg(F.sum("evidence").alias("section_good"), F.count("*").alias("section_n")), "sections")
    hosts = sections.groupBy("host").agg(F.sum("section_good").alias("host_good"), F.sum("section_n").alias("host_n"))
    mean, host_prior = shrinkage(hosts, "host_good", "host_n")
    _, section_prior = shrinkage(sections, "section_good", "section_n")
    sites = sections.join(hosts, "host").withColumnsRenamed({"host": "of_host", "section": "of_section"})
    joined = texts.join(sites, (F.col("host") == F.col("of_host")) & F.col("section").eqNullSafe(F.col("of_section")), "left")
    others = lambda good, n, prior, weight: (prior * weight + F.col(good) - F.col("evidence")) / (weight + F.col(n) - 1)
    host = F.coalesce(others("host_good", "host_n", F.lit(mean), host_prior), F.lit(mean))
    joined = joined.withColumn("host_quality", host)
    section = F.when(F.col("section").isNull(), F.col("host_quality")).otherwise(others("section_good", "section_n", F.col("host_quality"), section_prior))
    joined = joined.withColumn("section_quality", F.coalesce(section, "host_quality"))
    prior = _logit(F.lit(mean))
    scored = joined.withColumn("score", _logistic(_logit(F.col("evidence")) + _logit(F.col("section_quality")) - prior))
    return scored.select("doc_id", "host", "section", "evidence", "host_quality", "section_quality", "score", (F.col("score") >= 0.5).alias("kept"))


def page_sites(pages: DataFrame) -> DataFrame:
    """Host and first path part of the page that shows each document; the page's URL ends in the document's number.

    A document on several pages counts for the first one in order of URL.
    """
    path = F.try_parse_url("url", F.lit("PATH"))
    found = pages.select(F.expr("try_cast(regexp_extract(try_parse_url(url, 'PATH'), '/([0-9]+)(?:[.][a-z]+)?/?$', 1) as bigint)").alias("doc_id"), "url",
                         F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"), F.nullif(F.regexp_extract(path, "^/([^/]+)/", 1), F.lit("")).alias("section"))
    first = found.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("url", "host", "section")).alias("page"))
    return first.select("doc_id", "page.host", "page.section")


def document_quality(docs: DataFrame, labels: DataFrame, sites: DataFrame) -> DataFrame:
    """Quality of all documents from text, host and section; one row per input row, null texts count as empty."""
    inputs = stored(_rates(text_measures(docs)).withColumn("log_words", F.log1p("n_words")).select("doc_id", *INPUTS), "inputs")
    texts = inputs.withColumn("evidence", fit_text_classifier(inputs, labels)).select("doc_id", "evidence")
    return site_quality(texts.join(sites, "doc_id", "left"))


def site_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality of all documents, with hosts and sections taken from the pages that show them."""
    docs, labels, pages = (read_table(spark, root, name) for name in ("documents", "labels", "pages"))
    return document_quality(docs, labels, page_sites(pages))

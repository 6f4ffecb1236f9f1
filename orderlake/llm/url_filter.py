"""Allows or blocks web pages by their URL alone.

Fixed rules name a host, with all its subdomains, and the start of a path; the
longest one that fits decides.  All other URLs are judged by a logistic
regression on hashed character n-grams of host and path.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
FEATURES = 1 << 14


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path; both are empty for a null URL or one without ``://``."""
    after = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://(.*)$", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules) -> tuple[Column, Column]:
    """The longest rule that fits, as text, and its verdict; null if none does."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for decision, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        name, verdict = F.when(fits, domain + start).otherwise(name), F.when(fits, decision).otherwise(verdict)
    return name, verdict


def _featured(urls: DataFrame) -> DataFrame:
    """Hashed character 3- to 5-grams of host and path, each marked with its part."""
    host, path = split_url(F.col("url"))
    both = urls.withColumns({"host": host, "path": path})

    def grams(part: str, size: int) -> Column:
        text = F.concat(F.lit("^"), F.col(part), F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.length(text) - size + 1, F.lit(1)))
        return F.transform(places, lambda i: F.concat(F.lit(f"{part}:"), F.substring(text, i, F.lit(size))))

    both = both.withColumn("ngrams", F.concat(*(grams(part, size) for part in ("host", "path") for size in (3, 4, 5))))
    return HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True).transform(both)


def train(labelled: DataFrame) -> LogisticRegressionModel:
    """A model from a small table ``labelled(url, blocked)``, blocked 0 or 1."""
    rows = _featured(labelled.where("url is not null and blocked is not null"))
    return LogisticRegression(featuresCol="features", labelCol="blocked", regParam=0.01).fit(rows.select("features", F.col("blocked").cast("double")))


def judge_urls(pages: DataFrame, model: LogisticRegressionModel, rules=RULES) -> DataFrame:
    """``(page_id, host, path, rule, verdict, score)`` for every row of
    ``pages(page_id, url)``.  ``score`` is the model's probability of a block;
    from one half it blocks.  A URL without a host is allowed."""
    scored = model.transform(_featured(pages.select("page_id", "url")))
    name, verdict = fitting_rule(F.col("host"), F.col("path"), rules)
    score = vector_to_array("probability")[1]
    learned = F.when((score >= 0.5) & (F.col("host") != ""), "block").otherwise("allow")
    return scored.select("page_id", "host", "path", name.alias("rule"), F.coalesce(verdict, learned).alias("verdict"), score.alias("score"))

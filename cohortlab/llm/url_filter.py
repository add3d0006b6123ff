"""Which pages to keep by their URL: written rules first, a learned model for all others.

The model is a logistic regression on hashed character n-grams of host and path, trained
from a small table of labelled URLs. A letter of the path counts as another letter than
the same one in the host.
"""

from __future__ import annotations

import string
from typing import NamedTuple

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlab.llm.rows import hold, release

GRAM = 3
BUCKETS = 1 << 14
LABELLED_PER_VERDICT = 10_000


class Rule(NamedTuple):
    """A host and the start of a path, such as ``example.com/news/``, and ``allow`` or ``block``."""

    pattern: str
    verdict: str

    @property
    def host(self) -> str:
        return self.pattern.partition("/")[0]

    @property
    def path(self) -> str:
        return self.pattern[len(self.host) :]


RULES = (Rule("net/", "block"), Rule("example.net/en/", "allow"), Rule("example.com/de/", "block"), Rule("org/fr/", "allow"))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, in lower case, and path of a URL; both empty where it is null or has no ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit("")) for i in (1, 2))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...]) -> Column:
    """The longest rule for the host or a parent domain whose path the URL's path starts with, as a struct; else null."""
    found = [
        F.when(((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path), F.struct(F.lit(r.pattern).alias("pattern"), F.lit(r.verdict).alias("verdict")))
        for r in sorted(rules, key=lambda r: (len(r.pattern), len(r.host)), reverse=True)
    ]
    return F.coalesce(*found, F.lit(None).cast("struct<pattern: string, verdict: string>"))


def letters(host: Column, path: Column) -> Column:
    """All letters of a URL with marks at the ends of host and path."""
    path_letters = F.transform(F.split(path, ""), lambda c: F.concat(F.lit("/"), c))
    return F.concat(F.array(F.lit("^")), F.split(host, ""), F.array(F.lit("|")), path_letters, F.array(F.lit("$")))


def labelled_by_rules(urls: DataFrame, rules: tuple[Rule, ...], most: int = LABELLED_PER_VERDICT, url_col: str = "url") -> DataFrame:
    """Rows (url, blocked): of the distinct URLs that a rule decides, at most ``most`` of each verdict, chosen by a hash."""
    distinct = urls.select(F.col(url_col).alias("url")).distinct()
    judged = distinct.select("url", matching_rule(*url_parts(F.col("url")), rules).getField("verdict").alias("verdict"))
    chosen = [judged.where(F.col("verdict") == v).orderBy(F.xxhash64("url"), "url").limit(most) for v in ("allow", "block")]
    return chosen[0].union(chosen[1]).select("url", (F.col("verdict") == "block").alias("blocked"))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: tuple[Rule, ...] = (), url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (the pattern that decided, or null) and ``verdict``, allow or block.

    ``labelled`` has the columns ``url`` and ``blocked`` and is small. Where no rule fits, the
    model decides, on empty host and path too; with no labelled URL it allows everything. Repeated rows
    are judged alike. Columns named like a result are replaced.
    """
    host, path = url_parts(F.col(url_col))
    held = hold(pages, host=host, path=path).withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    known = labelled.where("blocked IS NOT NULL")
    if known.isEmpty():
        learned = held.withColumn("prediction", F.lit(0.0))
    else:
        steps = [
            NGram(n=GRAM, inputCol="letters", outputCol="grams"),
            HashingTF(numFeatures=BUCKETS, binary=True, inputCol="grams", outputCol="features"),
            LogisticRegression(regParam=0.001, maxIter=50, labelCol="blocked"),
        ]
        examples = known.select(letters(*url_parts(F.col("url"))).alias("letters"), F.col("blocked").cast("double"))
        model = Pipeline(stages=steps).fit(examples)
        learned = model.transform(held.withColumn("letters", letters(F.col("host"), F.col("path"))))
    verdict = F.coalesce("rule.verdict", F.when(F.col("prediction") == 1, "block").otherwise("allow"))
    return release(learned, host=F.col("host"), path=F.col("path"), rule=F.col("rule.pattern"), verdict=verdict)


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Verdicts on all ``pages``; the URLs that a rule decides teach the model about the others."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, labelled_by_rules(pages, RULES), RULES).drop("url")

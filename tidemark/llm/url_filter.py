"""URL filter: exact allow and block rules, and a learned verdict for every other URL.

The learned part is a logistic regression on hashed character n-grams of the
host and of the path, fitted on a small table of labelled URLs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import thinned

#: (verdict, host, path prefix); a rule holds for its host and all subdomains.
RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty for null or no ``://``."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1), _UPPER, _LOWER)


def url_path(url: Column) -> Column:
    """From after the host up to ``?``, ``#`` or the end; empty for null or no ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def with_rule(urls: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Add ``rule`` (its host and path as one text) and ``rule_verdict`` of the longest rule that fits; else null."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, host, path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        found = F.when(fits, F.struct(F.lit(host + path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return urls.withColumn("found", found).select("*", "found.rule", F.col("found.verdict").alias("rule_verdict")).drop("found")


def _characters(urls: DataFrame) -> DataFrame:
    """Host and path as lists of characters, with end marks so that n-grams see where they begin and end."""
    marked = {"host_chars": F.concat(F.lit("^"), "host", F.lit("$")), "path_chars": F.concat(F.lit("^"), "path", F.lit("$"))}
    return urls.withColumns({name: F.split(text, "") for name, text in marked.items()})


def fit(labelled: DataFrame, n: int = 3, features: int = 1 << 14, max_rows: int = 20_000, penalty: float = 1e-4) -> PipelineModel | None:
    """Fit on ``labelled(url, block boolean)``; null urls or labels are left out.

    At most ``max_rows`` labelled rows are used, drawn at random. None when the
    rows don't hold both labels: there is nothing to tell apart then.
    """
    rows = (
        thinned(labelled.where("url IS NOT NULL AND block IS NOT NULL"), max_rows)
        .select("url", F.col("block").cast("double").alias("label"))
        .orderBy(F.xxhash64("url", "label"), "url")
        .limit(max_rows)
    )
    if rows.select("label").distinct().count() < 2:
        return None
    train = _characters(rows.select("label", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")))
    stages = []
    for part in ("host", "path"):
        stages += [
            NGram(n=n, inputCol=f"{part}_chars", outputCol=f"{part}_grams"),
            HashingTF(numFeatures=features, binary=True, inputCol=f"{part}_grams", outputCol=f"{part}_counts"),
        ]
    stages += [
        VectorAssembler(inputCols=["host_counts", "path_counts"], outputCol="features"),
        LogisticRegression(regParam=penalty, maxIter=50, standardization=False, probabilityCol="odds"),
    ]
    return Pipeline(stages=stages).fit(train.coalesce(1))


def judge_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """Judge the url of every row of ``pages(page_id, url)``.

    Returns page_id, host, path, rule, verdict (``allow`` or ``block``: the
    rule's, else the model's) and block_score, the model's probability of
    ``block``. Null or malformed urls have an empty host and path and are
    judged like others; repeated rows are kept. If ``labelled`` doesn't hold
    both labels, urls without a rule are allowed and block_score is null.
    """
    urls = with_rule(pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")), rules)
    model = fit(labelled)
    if model is None:
        scored = urls.withColumn("block_score", F.lit(None).cast("double"))
    else:
        scored = model.transform(_characters(urls)).withColumn("block_score", vector_to_array("odds")[1])
    learned = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("rule_verdict", learned).alias("verdict"), "block_score")

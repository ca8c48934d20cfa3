"""Which pages to crawl, by rules for hosts and paths and by the look of the address.

Rules decide where they fit. The addresses they decide are also the labelled examples from which
gradient-boosted trees learn to judge the rest, by figures about the address alone.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.samples import share_of
from kestrel.operators.partitioning import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
FEATURES = [
    "url_length",
    "host_length",
    "host_labels",
    "depth",
    "digit_ratio",
    "entropy",
    "parameters",
    "hyphens",
    "suffix_blocked",
    "suffix_seen",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null and where there is no ``://``."""
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1), F.lit(""))
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), UPPER, LOWER)
    return host, F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: list[str]) -> Column:
    """The longest rule, such as ``net/`` or ``site.net/a``, that fits an address, or null.

    A rule fits its host and all subdomains if the path starts with the rule's.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, rest = rule.partition("/")
        at_host = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(at_host & path.startswith(slash + rest), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def lexical(pages: DataFrame) -> DataFrame:
    """Figures about each address (columns url, host and path), and its host's last label."""
    url, letters = F.coalesce("url", F.lit("")), "split(_url, '')"
    size = F.greatest(F.length("_url"), F.lit(1))
    share = "(length(_url) - length(replace(_url, c, ''))) / length(_url)"
    return pages.withColumn("_url", url).withColumns(
        {
            "url_length": F.length("_url"),
            "host_length": F.length("host"),
            "host_labels": F.size(F.split("host", r"\.")),
            "depth": F.size(F.split("path", "/")) - 1,
            "digit_ratio": F.length(F.regexp_replace("_url", "[^0-9]", "")) / size,
            "entropy": F.expr(
                f"aggregate(filter(array_distinct({letters}), c -> c <> ''), 0d,"
                f" (sum, c) -> sum - {share} * log2({share}))"
            ),
            "parameters": F.length(F.regexp_replace(F.regexp_extract("_url", r"\?([^#]*)", 1), "[^=]", "")),
            "hyphens": F.length(F.regexp_replace("host", "[^-]", "")),
            "suffix": F.substring_index("host", ".", -1),
        }
    )


def judge(pages: DataFrame, rules: dict[str, str], most_examples: int = 20_000) -> DataFrame:
    """``pages`` (with a url) and for each: host, path, rule, verdict (allow or block).

    Columns of these names are replaced. The trees learn from about ``most_examples`` different
    addresses that rules decide, chosen by a hash. Without examples of both verdicts, whatever no
    rule blocks is allowed.
    """
    host, path = host_and_path(F.col("url"))
    parsed = pages.withColumns({"host": host, "path": path}).withColumn(
        "rule", fitting_rule(F.col("host"), F.col("path"), list(rules))
    )
    verdicts = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair]) if rules else None
    by_rule = verdicts[F.col("rule")] if rules else F.lit(None).cast("string")
    ruled = parsed.withColumn("verdict", by_rule)
    labelled = ruled.filter("verdict is not null").select("url", "host", "path", "verdict").distinct()
    counts = {r["verdict"]: r["count"] for r in labelled.groupBy("verdict").count().collect()}
    if not {"allow", "block"} <= counts.keys():
        return ruled.withColumn("verdict", F.coalesce("verdict", F.lit("allow")))

    share = most_examples / sum(counts.values())
    examples = cut_lineage(
        lexical(labelled.filter(share_of(F.col("url"), "examples") < share)).withColumn(
            "blocked", (F.col("verdict") == "block").cast("double")
        )
    )
    rate = counts["block"] / sum(counts.values())
    # At most one row for each example; rare suffixes are drawn towards the overall rate.
    suffixes = examples.groupBy("suffix").agg(
        ((F.sum("blocked") + 10 * rate) / (F.count("*") + 10)).alias("suffix_blocked"),
        F.log1p(F.count("*")).alias("suffix_seen"),
    )

    def features(rows: DataFrame) -> DataFrame:
        known = rows.join(F.broadcast(suffixes), "suffix", "left")
        known = known.fillna({"suffix_blocked": rate, "suffix_seen": 0.0})
        return VectorAssembler(inputCols=FEATURES, outputCol="_features").transform(known)

    boosting = GBTClassifier(
        featuresCol="_features",
        labelCol="blocked",
        predictionCol="_blocked",
        maxIter=15,
        maxDepth=4,
        seed=1,
    )
    # Only the prediction is wanted; other columns could clash with those of ``pages``.
    trees = boosting.setRawPredictionCol("").setProbabilityCol("").fit(features(examples))
    judged = trees.transform(features(lexical(ruled)))
    learnt = F.when(F.col("_blocked") == 1, "block").otherwise("allow")
    return judged.withColumn("verdict", F.coalesce("verdict", learnt)).select(*ruled.columns)


def page_verdicts_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge(pages, RULES).select("page_id", "host", "path", "rule", "verdict")

"""Allow or block URLs by rules on host and path, and by a model of their characters where no rule fits."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _after_scheme(url: Column) -> Column:
    """What follows the first ``://``; empty for null and for URLs without one."""
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def host(url: Column) -> Column:
    """From the first ``://`` up to a slash, question mark, number sign or the end, with A-Z lower-cased."""
    return F.translate(F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0), CAPITALS, SMALL)


def path(url: Column) -> Column:
    """What follows the host up to a question mark, number sign or the end."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def rule_for(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns host and path, or null.

    rules: from host and path, written together as in ``net/`` or ``example.net/en/``, to allow or block. A rule
    fits its host and all subdomains where the path starts with the rule's.
    """

    def fits(rule: str) -> Column:
        name, slash, rest = rule.partition("/")
        same = (F.col("host") == name) | F.col("host").endswith(f".{name}")
        return same & F.col("path").startswith(slash + rest)

    longest = sorted(rules, key=lambda rule: (-len(rule), rule))
    return F.coalesce(*(F.when(fits(rule), rule) for rule in longest), F.lit(None).cast("string"))


def ngrams(text: Column, sizes: tuple[int, ...] = (3, 4, 5)) -> Column:
    """All runs of so many characters of a text between two spaces."""
    text = F.concat(F.lit(" "), text, F.lit(" "))

    def of(size: int) -> Column:
        last = F.greatest(F.length(text) - size + 1, F.lit(1))
        return F.transform(F.sequence(F.lit(1), last), lambda at: F.substring(text, at, F.lit(size)))

    return F.concat(*(of(size) for size in sizes))


def judge(urls: DataFrame, labelled: DataFrame, rules: dict[str, str], features: int = 1 << 18) -> DataFrame:
    """``urls`` with host, path, rule (or null), block_score and verdict (allow or block), replacing such columns.

    urls: url and any other columns. labelled: url and blocked (1 or 0), a small table that the logistic regression on hashed
    character n-grams is trained on. Null URLs have an empty host and path. The score decides where no
    rule fits; if the labels are not of both kinds, it is 0 and such URLs are allowed.
    """
    added = ("host", "path", "rule", "block_score", "verdict")
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=features, binary=True)

    def parts(df: DataFrame) -> DataFrame:
        return df.withColumn("host", host(F.col("url"))).withColumn("path", path(F.col("url")))

    def hashed(df: DataFrame) -> DataFrame:
        return hashing.transform(df.withColumn("ngrams", ngrams(F.concat("host", "path"))))

    known = hashed(parts(labelled.select("url", F.col("blocked").cast("double").alias("label")).where("label is not null")))
    rows = parts(urls.select(F.struct(*(c for c in urls.columns if c not in added)).alias("row"), "url"))
    if known.select("label").distinct().count() == 2:
        model = LogisticRegression(regParam=0.01, maxIter=50).fit(known)
        rows = model.transform(hashed(rows)).withColumn("block_score", vector_to_array("probability")[1])
    else:
        rows = rows.withColumn("block_score", F.lit(0.0))
    rows = rows.withColumn("rule", rule_for(rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == rule, verdict) for rule, verdict in rules.items()), F.lit(None).cast("string"))
    by_model = F.when(F.col("block_score") >= 0.5, "block").otherwise("allow")
    return rows.withColumn("verdict", F.coalesce(by_rule, by_model)).select("row.*", *added)

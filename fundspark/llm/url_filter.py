"""Web address filter: host and path rules, then boosted trees on lexical features."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundspark.llm.recovery import checkpointed
from fundspark.llm.sizes import broadcast_if_small

# Verdicts for a host with its subdomains, from a path on.
RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}
TRAINING_ROWS = 20_000
FEATURES = [
    "url_length", "host_length", "path_length", "host_depth", "path_depth", "digits", "hyphens", "entropy", "parameters",
    "suffix_blocked", "word_blocked",
]


def host_and_path(url: Column) -> tuple[Column, Column]:
    """The host, A-Z lower-cased, and the path of an address; both empty for null or without ``://``."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^[^/?#]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, as a struct of ``size``, ``rule`` and ``verdict``, or null."""
    fitting = []
    for rule, verdict in rules.items():
        name, slash, rest = rule.partition("/")
        fits = ((host == name) | F.endswith(host, F.lit(f".{name}"))) & F.startswith(path, F.lit(slash + rest))
        found = F.struct(F.lit(len(rule)).alias("size"), F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting.append(F.when(fits, found))
    return F.array_max(F.array(*fitting))


def _share(text: Column, pattern: str) -> Column:
    return F.length(F.regexp_replace(text, pattern, "")) / F.greatest(F.length(text), F.lit(1))


def lexical_features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    """Numbers that describe how an address is written."""
    size = F.greatest(F.length(url), F.lit(1))
    letters = F.array_distinct(F.split(url, ""))
    share = lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    entropy = F.aggregate(letters, F.lit(0.0), lambda sum_, c: sum_ - F.when(share(c) > 0, share(c) * F.log2(share(c))).otherwise(0.0))
    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "path_length": F.length(path),
        "host_depth": F.size(F.split(host, r"\.")),
        "path_depth": F.size(F.split(path, "/")),
        "digits": _share(url, "[^0-9]"),
        "hyphens": _share(host, "[^-]"),
        "entropy": entropy,
        "parameters": F.size(F.split(url, "[?&]")) - 1,
    }


def filter_urls(pages: DataFrame, url: str = "url", rules: dict[str, str] = RULES, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """``pages`` with ``host``, ``path``, the ``rule`` that fits, ``verdict`` and ``blocked``.

    The longest fitting rule decides. Addresses without one get the verdict of
    gradient-boosted trees, whose probability of blocking is ``blocked`` (null
    where a rule decides). The trees learn from at most ``training_rows`` of
    the distinct addresses that rules decide, picked by hash. Beside lexical
    features they see how often addresses with the same host ending and with
    the same first part of the path are blocked among all that rules decide.

    Columns of these names are replaced, all others stay as they are. Null and malformed addresses have an
    empty host and path and count as the empty address. Where the rules decide
    no address, or all alike, there is nothing to learn and the rest is allowed.
    """
    kept = [F.col(f"`{c}`") for c in pages.columns if c not in ("host", "path", "rule", "verdict", "blocked")]
    judged = pages.select(F.struct(*kept).alias("page"), F.coalesce(F.col(url), F.lit("")).alias("address"))
    host, path = host_and_path(F.col("address"))
    judged = judged.withColumns({"host": host, "path": path})
    judged = judged.withColumns({
        "decided": longest_rule(F.col("host"), F.col("path"), rules),
        "suffix": F.substring_index("host", ".", -1),
        "part": F.regexp_extract("path", "^/([^/]*)", 1),
    })
    known = judged.where("decided is not null").select(
        "address", "host", "path", "suffix", "part", (F.col("decided.verdict") == "block").cast("double").alias("label")
    )
    known = checkpointed(known.distinct())
    if known.select("label").distinct().count() < 2:
        verdict = F.coalesce("decided.verdict", F.lit("allow")).alias("verdict")
        return judged.select("page.*", "host", "path", "decided.rule", verdict, F.lit(None).cast("double").alias("blocked"))
    # Most addresses may share one host ending, so these joins should not shuffle by it.
    rates = {
        key: broadcast_if_small(known.groupBy(key).agg(((F.sum("label") + 0.5) / (F.count("*") + 1)).alias(name)))
        for key, name in (("suffix", "suffix_blocked"), ("part", "word_blocked"))
    }

    def described(rows: DataFrame) -> DataFrame:
        rows = rows.withColumns(lexical_features(F.col("address"), F.col("host"), F.col("path")))
        for key, rate in rates.items():
            rows = rows.join(rate, key, "left")
        rows = rows.fillna(0.5, ["suffix_blocked", "word_blocked"])
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=4, seed=1)
    by_hash = F.xxhash64("address"), F.col("address")
    training = described(known.orderBy(*by_hash).limit(training_rows))
    # The joins leave the rows in any order, on which the trees' split points would depend.
    model = trees.fit(training.repartition(1).sortWithinPartitions(*by_hash))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("chance")
    chance = F.when(F.col("decided").isNull(), vector_to_array("chance")[1])
    verdict = F.coalesce("decided.verdict", F.when(chance > 0.5, "block").otherwise("allow"))
    scored = model.transform(described(judged))
    return scored.select("page.*", "host", "path", "decided.rule", verdict.alias("verdict"), chance.alias("blocked"))

"""URL verdicts: host and path rules first, a ratio of two character models for the rest.

The models are smoothed variable-order Markov models of whole URLs, one for URLs that
the rules allow and one for those they block: the chance of a character after up to four
others is blended with the chance after fewer of them. URLs are judged by the difference
of the two log-likelihoods per character, against a threshold calibrated on labelled URLs
that the models have not seen.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Host with path prefix, and the verdict. A rule holds for its host and all subdomains.
RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

ORDER = 4
SMOOTHING = 2.0
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """From the first ``://`` to a slash, question mark, hash sign or the end; lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host, up to a question mark or hash sign."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def text_of(url: Column) -> Column:
    """The whole URL, with scheme and host in lower case; empty for null."""
    url = F.coalesce(url, F.lit(""))
    head = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*", 0)
    return F.concat(F.translate(head, _UPPER, _LOWER), url.substr(F.length(head) + 1, F.length(url)))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    tests = []
    for rule in sorted(rules, key=len, reverse=True):
        name, _, rest = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)
        tests.append(F.when(fits, F.lit(rule)))
    return F.coalesce(*tests, F.lit(None).cast("string"))


def _grams(texts: DataFrame, *keep: str) -> DataFrame:
    """One row per character (and the end) with the ``ORDER`` characters before it."""
    padded = F.concat(F.lit("\u0002" * ORDER), F.col("text"), F.lit("\u0003"))
    at = F.explode(F.sequence(F.lit(1), F.length("text") + 1))
    return texts.withColumn("padded", padded).select(*keep, at.alias("at"), "padded").select(
        *keep, F.expr(f"substring(padded, at, {ORDER + 1})").alias("gram")
    )


def gram_ratios(learned: DataFrame, grams: DataFrame) -> DataFrame:
    """``gram, ratio``: log-likelihood of each gram's last character, allowed less blocked.

    ``learned`` has ``text`` and ``allowed``. Each order's estimate leans on the one below:
    (count + s * lower estimate) / (context count + s), from a uniform one at the bottom.
    """
    tails = F.explode(F.transform(F.sequence(F.lit(1), F.lit(ORDER + 1)), lambda n: F.struct(n.alias("n"), F.right("gram", n).alias("tail"))))
    split = _grams(learned, "allowed").groupBy("gram").agg(
        F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b")
    ).select("a", "b", tails.alias("t")).select("a", "b", "t.*")
    counts = split.groupBy("n", "tail").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).checkpoint()
    context = F.expr("left(tail, n - 1)")
    contexts = counts.groupBy("n", context.alias("head")).agg(F.sum("a").alias("of_a"), F.sum("b").alias("of_b"))
    wanted = grams.select("gram").distinct().select("gram", tails.alias("t")).select("gram", "t.*").withColumn("head", context)
    found = wanted.join(counts, ["n", "tail"], "left").join(contexts, ["n", "head"], "left").na.fill(0)
    steps = found.groupBy("gram").agg(F.sort_array(F.collect_list(F.struct("n", "a", "b", "of_a", "of_b"))).alias("steps"))
    blend = lambda own: F.aggregate(
        "steps", F.lit(1 / 128), lambda p, s: (s[own] + F.lit(SMOOTHING) * p) / (s["of_" + own] + F.lit(SMOOTHING))
    )
    return steps.select("gram", (F.log(blend("a")) - F.log(blend("b"))).alias("ratio"))


def _threshold(scored: DataFrame) -> float:
    """The score that parts allowed from blocked URLs with the fewest errors, both kinds
    weighing the same; 0 without both."""
    cells = scored.groupBy(F.round("score", 3).alias("score")).agg(
        F.count_if("allowed").alias("a"), F.count_if(~F.col("allowed")).alias("b")
    )
    below, all_ = Window.orderBy("score"), Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wrong = F.sum("a").over(below) / F.sum("a").over(all_) - F.sum("b").over(below) / F.sum("b").over(all_)
    best = cells.filter("score is not null").withColumn("total", F.least(F.sum("a").over(all_), F.sum("b").over(all_)))
    best = best.filter("total > 0").select("score", wrong.alias("wrong"), F.lead("score").over(below).alias("next"))
    first = best.orderBy("wrong", "score").first()
    return 0.0 if first is None else (first.score + (first.score if first.next is None else first.next)) / 2


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` of every page.

    ``rule`` is the longest rule that fits the URL, and gives its verdict; without one, the
    verdict is ``allow`` if ``score`` reaches the calibrated threshold, else ``block``.
    ``score`` is the log-likelihood difference per character. A null URL, or one without
    ``://``, has an empty host and path and is scored by its text like any other. Repeated URLs
    teach the models once. Without allowed or blocked URLs to learn from, scores and the
    threshold are still defined. Repeated rows give repeated results.
    """
    rules = RULES if rules is None else rules
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), text_of(F.col("url")).alias("text"))
    urls = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules))
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.lit(None).cast("string"))
    # URLs that differ only after the path are all learned from or all unseen.
    unseen = F.pmod(F.xxhash64("host", "path"), F.lit(5)) == 0
    texts = urls.select("text", (verdict == "allow").alias("allowed"), unseen.alias("unseen")).distinct().checkpoint()
    learned = texts.filter("allowed is not null")
    grams = _grams(texts, "text")
    ratios = gram_ratios(learned.filter("not unseen"), grams)
    scores = grams.join(ratios, "gram").groupBy("text").agg(F.avg("ratio").alias("score")).checkpoint()
    limit = _threshold(scores.join(learned.filter("unseen"), "text"))
    judged = F.when(F.col("score") >= limit, "allow").otherwise("block")
    return urls.join(scores, "text").select("page_id", "host", "path", "rule", F.coalesce(verdict, judged).alias("verdict"), "score")


def page_verdicts(spark, data_dir: str) -> DataFrame:
    """Verdicts on the URLs of ``pages``."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"))

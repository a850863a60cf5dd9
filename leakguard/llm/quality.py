"""Quality rules with a verdict on whole hosts.

Every document is held against rules on its own text.  The failures are then
summed up by host (the document's source), a host's failure rate is shrunk
towards the rate of all hosts by an empirical beta prior, so that a few bad
pages do not condemn a small host, and documents of hosts that remain above
``HOST_LIMIT`` are rejected with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leakguard.llm.keyed import join_per_key, without_keys
from leakguard.llm.text import let, whole_text, words
from leakguard.operators.materialize import cut_lineage

SYMBOLS = "#*$%&|<>"
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PCT = 30
MOST_SYMBOLS_PCT = 20
HOST_LIMIT = 0.75


def repeated_words(word_list: Column, window: int = WINDOW) -> Column:
    """Words that lie in a run of ``window`` words which the text has twice or more.

    Runs are compared by a 64-bit hash.  Only texts in which some hash repeats
    are looked at further: their runs are sorted by hash, those with an equal
    neighbour are put back in order, and the words they cover are counted.
    """
    def hashes(w: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(0), F.size(w) - window), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(window)])
        )

    def repeats(runs: Column) -> Column:
        def has_twin(run: Column, i: Column) -> Column:
            return F.coalesce(run["h"] == F.get(runs, i - 1)["h"], F.lit(False)) | F.coalesce(
                run["h"] == F.get(runs, i + 1)["h"], F.lit(False)
            )

        return F.sort_array(F.transform(F.filter(runs, has_twin), lambda run: run["at"]))

    def covered(starts: Column) -> Column:
        none = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
        return F.aggregate(
            starts,
            none,
            lambda done, at: F.struct(
                (at + window).alias("end"), (done["n"] + at + window - F.greatest(done["end"], at)).alias("n")
            ),
            lambda done: done["n"],
        )

    def count(h: Column) -> Column:
        runs = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), covered(let(runs, repeats))).otherwise(0)

    return let(word_list, lambda w: F.when(F.size(w) >= window, let(hashes(w), count)).otherwise(0)).cast("long")


def text_measures(text: str = "text") -> Column:
    """All measures of a text as one struct; a null text has no words."""
    body = whole_text(text)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    n_symbols = F.char_length(body) - F.char_length(F.translate(body, SYMBOLS, ""))
    n_dup_lines = let(lines, lambda a: F.size(a) - F.size(F.array_distinct(a)))
    return let(
        words(body),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            n_symbols.cast("long").alias("n_symbols"),
            n_dup_lines.cast("long").alias("n_dup_lines"),
            repeated_words(w).alias("n_repeat_words"),
        ),
    )


def fails_rules(m: Column) -> Column:
    """Too few words, or too many of them in repeated passages."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PCT * m["n_words"])


def measure(docs: DataFrame) -> DataFrame:
    """doc_id, host, measures and ``base_failed`` per document, stored."""
    m = F.col("m")
    measured = docs.select("doc_id", F.col("source").cast("string").alias("host"), text_measures().alias("m"))
    return cut_lineage(measured.select("doc_id", "host", "m.*", fails_rules(m).alias("base_failed")))


def host_rates(measured: DataFrame) -> DataFrame:
    """Per host: documents, failures and the failure rate shrunk towards all hosts'.

    A document counts as a failure if it fails a rule or has too many symbols.
    The beta prior has the mean and the variance of the hosts' own rates
    (method of moments).  Where these fix no prior (a single host, or equal
    rates) it weighs as much as one document.
    """
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MOST_SYMBOLS_PCT * F.col("word_chars"))
    hosts = cut_lineage(
        measured.where("host is not null")
        .groupBy("host")
        .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(failed.cast("long")).alias("n_failed"))
    )
    rate = F.col("n_failed") / F.col("n_docs")
    mean, variance = hosts.agg(F.avg(rate), F.var_samp(rate)).first()
    mean = mean or 0.0
    strength = max(mean * (1 - mean) / variance - 1, 1.0) if variance else 1.0
    return hosts.withColumn("fail_rate", (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength))


def judge(docs: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """Measures and verdict per document.

    ``kept`` is false where the document fails a rule or its host's shrunk
    failure rate exceeds ``host_limit``.  A document without a source is judged
    by its own text alone.  An empty table gives an empty one.
    """
    measured = measure(docs)
    with_host = join_per_key(measured, host_rates(measured), "host", "n_docs").drop("n_docs", "n_failed")
    alone = measured.where("host is null").withColumn("fail_rate", F.lit(None).cast("double"))
    good_host = F.coalesce(F.col("fail_rate") <= host_limit, F.lit(True))
    return with_host.unionByName(alone).withColumn("kept", ~F.col("base_failed") & good_host)


def quality_listing(docs: DataFrame) -> DataFrame:
    """One row per document: its measures, whether it fails a rule and whether it is kept."""
    return judge(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "fail_rate"
    )


def good_documents(docs: DataFrame, host_limit: float = HOST_LIMIT) -> DataFrame:
    """The documents that pass, all columns unchanged.

    The rules run again where a row is read, which is cheaper than moving every
    text to meet its verdict; hosts above the limit are then anti-joined.
    """
    bad_hosts = cut_lineage(host_rates(measure(docs)).where(F.col("fail_rate") > host_limit).select("host"))
    passed = docs.where(~let(text_measures(), fails_rules))
    return without_keys(passed, bad_hosts, passed["source"].cast("string") == bad_hosts["host"])

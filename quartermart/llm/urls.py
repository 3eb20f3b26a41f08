"""URL filter: host and path rules, then a character language-model ratio.

Rules allow or block a host with its subdomains below a path. URLs that the rules judge train two
smoothed variable-order Markov models, one of allowed and one of blocked URLs; every other URL is
judged by the difference of its log-likelihoods per byte against a threshold calibrated on held-out
judged URLs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.charmodel import Scorer, count_grams, escape_costs, fetch_counts
from quartermart.llm.text import pieces

#: (prefix ``host/path``, verdict); the longest prefix that fits decides.
Rules = list[tuple[str, str]]


def split_url(url: str) -> dict[str, F.Column]:
    """``host`` (A-Z lower-cased) and ``path`` of a URL column; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url}`, instr(`{url}`, '://') + 3)")).otherwise("")
    rest = F.coalesce(rest, F.lit(""))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    return {"host": F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": path}


def fitting_rule(rules: Rules) -> tuple[F.Column, F.Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict (null without one)."""
    rule = verdict = F.lit(None).cast("string")
    for text, says in sorted(rules, key=lambda r: len(r[0])):
        host, _, path = text.partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith(f".{host}")) & F.col("path").startswith(f"/{path}")
        rule, verdict = F.when(fits, F.lit(text)).otherwise(rule), F.when(fits, F.lit(says)).otherwise(verdict)
    return rule, verdict


def filter_urls(pages: DataFrame, rules: Rules, url: str = "url", held_out: int = 10) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``margin`` (bits per byte in favour of allowing).

    Every judged URL trains the models except one in ``held_out`` by hash, which set the threshold:
    the midpoint between the two classes' mean margins, so neither class's size moves it. Without
    URLs of both verdicts there is nothing to compare and the rest is allowed. Null and malformed
    URLs have an empty host and path and are blocked unless a rule fits. Repeated rows stay repeated;
    columns of these names already present are replaced.
    """
    made = ["host", "path", "rule", "verdict", "margin"]
    pages = pages.drop(*made, "address")
    ruled = pages.withColumns(split_url(url))
    rule, verdict = fitting_rule(rules)
    ruled = ruled.withColumns({"rule": rule, "verdict": verdict, "address": F.concat("host", "path")})
    out = F.pmod(F.xxhash64("address"), F.lit(held_out)) == 0
    known = ruled.where(F.col("verdict").isNotNull())
    # two labels of at most 64**4 grams each
    counts = fetch_counts(count_grams(known.where(~out), "verdict", "address"))
    if set(counts) != {"allow", "block"}:
        rest = F.when(F.col("host") == "", "block").otherwise("allow")
        return ruled.withColumns({"verdict": F.coalesce("verdict", rest), "margin": F.lit(None).cast("double")}).drop("address")
    smooth = lambda n, total, kinds, below: (n + kinds * below) / (total + kinds)
    shared = pages.sparkSession.sparkContext.broadcast(Scorer({k: escape_costs(*v, smooth) for k, v in counts.items()}))
    schema = T.StructType([*ruled.schema, T.StructField("margin", T.DoubleType())])

    def compare(batches):
        for batch, data, rows in pieces(batches, "address"):
            bits = shared.value.bits(data, rows)  # columns: allow, block
            yield pa.record_batch([*batch.columns, pa.array((bits[:, 1] - bits[:, 0]) / np.maximum(np.diff(rows), 1))], schema.names)

    scored = ruled.mapInArrow(compare, schema)
    means = scored.where(F.col("verdict").isNotNull()).groupBy("verdict", out.alias("held_out")).agg(F.avg("margin").alias("m")).collect()
    mean = {r["verdict"]: r["m"] for r in sorted(means, key=lambda r: r["held_out"])}  # held-out means where there are any
    threshold = (mean["allow"] + mean["block"]) / 2
    judged = F.when((F.col("host") != "") & (F.col("margin") >= threshold), "allow").otherwise("block")
    return scored.withColumn("verdict", F.coalesce("verdict", judged)).drop("address")

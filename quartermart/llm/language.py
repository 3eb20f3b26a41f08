"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts up to three symbols deep. A symbol seen in a context has
its share of that context's counts; an unseen one pays the context's escape probability and is
coded in the next shorter context. With the counts frozen after training, a text's exact code
length under each language decides: the shortest code wins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quartermart.llm.charmodel import Scorer, count_grams, escape_costs, fetch_counts, label_groups
from quartermart.llm.store import stored
from quartermart.llm.text import pieces

UNKNOWN = "und"
#: A text that its best language codes no shorter than a flat code over the 64 symbols is in no learned language.
FLAT_BITS = 6.0


@dataclass
class Languages:
    """The gram counts of all labels as a table, and the labels in groups whose models fit into a task."""

    counts: DataFrame
    groups: list[list[str]]

    def scorer(self, group: list[str]) -> Scorer:
        counts = fetch_counts(self.counts.where(F.col("label").isin(group)))
        return Scorer({name: escape_costs(grams, n, lambda n, total, kinds, _: n / (total + kinds)) for name, (grams, n) in counts.items()})


def train_languages(texts: DataFrame, label: str = "lang", text: str = "text", group: int = 64) -> Languages | None:
    """Learn one context tree per language from all labelled texts (None without any).

    Every label is learned; at most ``group`` models, fewer if they are large, are in memory at once.
    """
    labelled = texts.where(F.col(label).isNotNull() & (F.length(text) > 0))
    counts = stored(count_grams(labelled, label, text), "language-grams")
    groups = label_groups(counts, group)
    return Languages(counts, groups) if groups else None


def identify_language(texts: DataFrame, model: Languages | None, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``lang_bits`` to every row.

    ``lang_score`` is the posterior share of the chosen language, ``lang_bits`` its mean code length
    per byte. A null text, one without any letter, and every text when nothing was learned get
    ``und``, 0 and null. Ties go to the language first in code-point order. Columns of these names
    already present are replaced; repeated rows stay repeated.
    """
    names = ["lang_pred", "lang_score", "lang_bits"]
    texts = texts.drop(*names)
    if model is None:
        return texts.withColumns({"lang_pred": F.lit(UNKNOWN), "lang_score": F.lit(0.0), "lang_bits": F.lit(None).cast("double")})
    own = texts.columns
    schema = T.StructType([*texts.schema, T.StructField("lang_pred", T.StringType()), T.StructField("lang_score", T.DoubleType()), T.StructField("lang_bits", T.DoubleType())])

    def compared(found: DataFrame, scorer: Scorer, first: bool) -> DataFrame:
        """The best label so far, the sum of all labels' likelihoods over its own, and its total bits."""
        shared = texts.sparkSession.sparkContext.broadcast(scorer)

        def predict(batches):
            scorer = shared.value
            labels = pa.array(scorer.labels, pa.string())
            for batch, data, rows in pieces(batches, text):
                bits = scorer.bits(data, rows)
                best = bits.argmin(1)
                least = bits[np.arange(len(best)), best]
                total = np.exp2(least[:, None] - bits).sum(1)
                pred = labels.take(pa.array(best))
                if not first:
                    before, sum_before, least_before = batch.columns[len(own) :]
                    sum_before, least_before = sum_before.to_numpy(), least_before.to_numpy()
                    low = np.minimum(least, least_before)
                    pred = pa.compute.if_else(pa.array(least < least_before), pred, before)
                    total = total * np.exp2(low - least) + sum_before * np.exp2(low - least_before)
                    least = low
                yield pa.record_batch([*batch.columns[: len(own)], pred, pa.array(total), pa.array(least)], [*own, *names])

        return found.mapInArrow(predict, schema)

    found = texts
    for i, group in enumerate(model.groups):
        found = compared(stored(found, "languages-so-far") if i else found, model.scorer(group), i == 0)
    known = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    return found.select(
        *own,
        F.when(known, F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(known, 1 / F.col("lang_score")).otherwise(0.0).alias("lang_score"),
        F.when(known, F.col("lang_bits") / F.octet_length(text)).alias("lang_bits"),
    )


def keep_known_language(texts: DataFrame, model: Languages | None, text: str = "text") -> DataFrame:
    """Drop texts that have no letter or that no learned language describes better than a flat code.

    When no text carries a label, nothing can be judged but the letters, so texts with letters stay.
    """
    if model is None:
        return texts.where(F.col(text).rlike(r"\p{L}"))
    judged = identify_language(texts, model, text)
    return judged.where((F.col("lang_pred") != UNKNOWN) & (F.col("lang_bits") < FLAT_BITS)).select(*texts.columns)

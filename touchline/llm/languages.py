"""Language identification with error-correcting output codes.

Each language gets a codeword of +1 and -1 bits. One binary classifier per bit
weighs hashed byte n-grams of a text and votes for one of the two sides; the
language whose codeword disagrees least with all votes wins. With codewords
several bits apart, a few wrong votes do not change the answer, and a text
between two codewords is flagged as ambiguous.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.text import LOWER, gram_hashes, runs
from touchline.llm.workers import batch, releasing, ship_package

UNDETERMINED = "und"
BITS = 12
ORDERS = (2, 3)
#: Letters as they are in lower case, any other ASCII byte a space.
_LETTERS = np.where((LOWER >= 97) & (LOWER <= 122) | (LOWER >= 128), LOWER, 32).astype(np.uint8)
RESULT = "struct<lang: string, score: double, ambiguous: boolean>"
_COUNTS = pa.schema([("lang", pa.string()), ("gram", pa.int32()), ("n", pa.int64())])


@dataclass
class LanguageModel:
    """The learned languages, their codewords (languages x bits), gram weights (grams x bits) and bit weights."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    trust: np.ndarray


def codewords(n: int) -> np.ndarray:
    """`n` codewords of +1 and -1, every column splitting the languages in two.

    Up to six languages use all distinct splits; more use the best spread of
    several random draws, with a length that grows with the logarithm of `n`.
    """
    if n < 2:
        return np.ones((n, 1))
    if n <= 6:
        splits = np.arange(1 << (n - 1), (1 << n) - 1)
        return np.where(splits >> np.arange(n)[:, None] & 1, 1.0, -1.0)
    rng, best = np.random.default_rng(0), (-1, None)
    for _ in range(60):
        code = rng.choice([-1.0, 1.0], (n, 15 * math.ceil(math.log2(n))))
        code = code[:, np.abs(code.sum(0)) < n]
        apart = (code.shape[1] - code @ code.T) / 2
        np.fill_diagonal(apart, np.inf)
        best = max(best, (apart.min(), code), key=lambda x: x[0])
    return best[1]


def _gram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How often each hashed n-gram occurs in each text (texts x grams)."""
    texts, data = len(offsets) - 1, _LETTERS[data]
    out = np.zeros(texts << BITS, np.int64)
    for n in ORDERS:
        grams, at = gram_hashes(data, offsets, n, BITS)
        out += np.bincount(grams + np.repeat(np.arange(texts) << BITS, np.diff(at)), minlength=len(out))
    return out.reshape(texts, -1)


@releasing
def _count_by_language(batches):
    """Gram counts of all texts of a task, summed by language."""
    totals: dict[str, np.ndarray] = {}
    for rows in batches:
        langs = rows.column(0).to_pylist()
        for first, data, offsets in runs(rows.column(1), 1 << 18, 128):
            counts = _gram_counts(data, offsets)
            for lang in set(langs[first : first + len(counts)]):
                own = [i for i in range(len(counts)) if langs[first + i] == lang]
                totals[lang] = totals.get(lang, 0) + counts[own].sum(0)
    for lang, counts in totals.items():
        grams = np.flatnonzero(counts)
        yield batch(_COUNTS, [lang] * len(grams), grams, counts[grams])


def train_language_model(documents: DataFrame) -> LanguageModel:
    """Learn from the columns `lang` and `text`, over all rows in which neither is null.

    Only the gram counts of each language reach the driver: at most 2^BITS
    numbers a language, whatever the size of the table.
    """
    ship_package(documents.sparkSession)
    labelled = documents.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    counts = labelled.mapInArrow(_count_by_language, "lang string, gram int, n bigint")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    profile = np.zeros((len(languages), 1 << BITS))
    profile[np.searchsorted(languages, rows["lang"]), rows["gram"]] = rows["n"]
    blank = np.full(max(ORDERS), 32, np.uint8)
    for n in ORDERS:
        profile[:, gram_hashes(blank[:n], np.array([0, n]), n, BITS)[0]] = 0
    profile += 0.5
    profile /= profile.sum(1, keepdims=True)
    codes = codewords(len(languages))
    weights = np.zeros((1 << BITS, codes.shape[1]), np.float32)
    if len(languages) > 1:
        for bit, code in enumerate(codes.T):
            weights[:, bit] = np.log(profile[code > 0].mean(0) / profile[code < 0].mean(0)) / len(ORDERS)
    # A bit counts by the margin that its classifier leaves its hardest language.
    trust = np.maximum((profile @ weights * codes).min(0), 1e-3) if len(languages) > 1 else np.ones(codes.shape[1])
    return LanguageModel(languages, codes, weights, trust / trust.mean())


def _decode(model: LanguageModel, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best language, its probability and its lead over the next, from votes (texts x bits)."""
    loss = np.logaddexp(0, -votes[:, None, :] * model.codes) @ model.trust
    apart = max(1.0, (model.codes.shape[1] + 1) / 2)
    odds = np.exp(-(loss - loss.min(1, keepdims=True)) / apart)
    odds /= odds.sum(1, keepdims=True)
    ranked = np.sort(odds, axis=1)
    lead = ranked[:, -1] - (ranked[:, -2] if odds.shape[1] > 1 else 0)
    return odds.argmax(1), ranked[:, -1], lead


def has_letters(text: Column) -> Column:
    """Whether a text has a letter; not so for a null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(text: Column, model: LanguageModel, least_lead: float = 0.2) -> Column:
    """A struct of `lang`, `score` (0 to 1) and `ambiguous` for a text column.

    `lang` is one of the learned languages, or `und` (score 0) where the text is
    null or has no letter, or nothing was learned. `ambiguous` says that the best
    language leads the next by less than `least_lead`, or that there is none.
    """

    @F.arrow_udf(RESULT)
    def predicted(texts: pa.Array) -> pa.Array:
        best, score, lead = [np.zeros(0, int)], [np.zeros(0)], [np.zeros(0)]
        for _, data, offsets in runs(texts, 1 << 18, 128):
            out = _decode(model, _gram_counts(data, offsets).astype(np.float32) @ model.weights)
            for kept, values in zip((best, score, lead), out, strict=True):
                kept.append(values)
        langs = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(best)))
        columns = [langs, pa.array(np.concatenate(score)), pa.array(np.concatenate(lead) < least_lead)]
        return pa.StructArray.from_arrays(columns, ["lang", "score", "ambiguous"])

    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"), F.lit(True).alias("ambiguous"))
    if not model.languages:
        return none
    return F.when(has_letters(text), predicted(text)).otherwise(none)

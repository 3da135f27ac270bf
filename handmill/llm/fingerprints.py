"""Fingerprint documents by consistent weighted sampling, in built-in expressions only.

A document is a bag of terms, each weighted by its count. Two fingerprints agree in any one sample
with a chance equal to the generalised Jaccard similarity of the bags: the sum of the smaller
weights over the sum of the larger (Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1
Sketching", 2010).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from handmill.functions.columns import named_exprs, only_if
from handmill.llm.documents import TEXT_HASH
from handmill.llm.text_statistics import split_words

NUM_SAMPLES = 64

# Samples are drawn this many to a row, which keeps the generated code small enough to be compiled.
_BAND_SIZE = 8
_DIGITS_PER_SAMPLE = 8
# A text's least key is exponential with its total weight as the rate. It exceeds this many times
# its mean with a chance below 1e-13, far less than that of two samples sharing their digits.
_MAX_SAMPLE_KEY = 30


def fingerprint_texts(
    docs: DataFrame, samples: int = NUM_SAMPLES, carry: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """The `carry` columns of each row and its `fingerprint`, eight hex digits per sample.

    Terms are the lower-cased words of the whole text. Texts with equal bags of terms have equal
    fingerprints; a null text or one without words has all zeros. Repeated rows stay repeated, an
    empty frame gives no rows, and columns that aren't carried are ignored.

    Terms are counted within their row and reduced to samples in the task that read them, so only
    the samples are shuffled, however long a text or common a word is. Nothing is, if the input is
    already partitioned by a carried column.
    """
    if samples <= 0 or samples % _BAND_SIZE:
        raise ValueError(f"samples must be a positive multiple of {_BAND_SIZE}")
    carried = {
        f"carried_{i}": name for i, name in enumerate(docs.select(*carry).columns)
    }
    row = [*carried, "text_hash"]
    texts = docs.select(*carry, expr(TEXT_HASH), "text").toDF(*row, "text")
    draws = (
        _weighted_terms(texts, row)
        .selectExpr("*", f"explode(sequence(0, {samples - 1}, {_BAND_SIZE})) AS band")
        .select(
            "*",
            *(draw for sample in range(_BAND_SIZE) for draw in _uniform_draws(sample)),
        )
    )
    least = [f"min({_sample_key(sample)})" for sample in range(_BAND_SIZE)]
    bands = draws.groupBy(*row, "band").agg(
        *named_exprs(
            keys=f"array({', '.join(least)})", copies="count_if(is_first_term)"
        )
    )
    signatures = bands.groupBy(*row, "copies").agg(
        *named_exprs(keys="flatten(sort_array(collect_list(struct(band, keys))).keys)")
    )
    # A key depends on nothing but its term and level, so it stands for that pair.
    bits = "nvl2(key, shiftrightunsigned(xxhash64(key), 32), 0)"
    digits = f"lpad(hex({bits}), {_DIGITS_PER_SAMPLE}, '0')"
    fingerprints = signatures.selectExpr(
        *carried,
        f"lower(array_join(transform(keys, key -> {digits}), '')) AS fingerprint",
        "explode(sequence(1, copies))",
    )
    kept = {
        alias: name for alias, name in carried.items() if name.lower() != "fingerprint"
    }
    return fingerprints.select(*kept, "fingerprint").toDF(*kept.values(), "fingerprint")


def fingerprint_similarity(first: str, second: str) -> Column:
    """The share of samples in which two fingerprint columns agree: their estimated similarity."""
    samples = [
        f"regexp_extract_all({fingerprint}, '.{{{_DIGITS_PER_SAMPLE}}}', 0)"
        for fingerprint in (first, second)
    ]
    agreeing = (
        f"size(array_remove(zip_with({', '.join(samples)}, (a, b) -> a = b), false))"
    )
    return expr(f"{agreeing} * {_DIGITS_PER_SAMPLE} / length({first})")


def _weighted_terms(texts: DataFrame, row: Sequence[str]) -> DataFrame:
    """One row per text and different term; a text without words gets one row with a null term."""
    hashes = (
        f"sort_array(transform({split_words('lower(text)')}, word -> xxhash64(word)))"
    )
    run_ends = "transform(hashes, (term, i) -> if(term <=> get(hashes, i + 1), -1, i))"
    weighted = """transform(ends, (last, i) ->
        named_struct('term', hashes[last], 'weight', double(last - nvl(get(ends, i - 1), -1))))"""
    return (
        texts.selectExpr(*row, f"{hashes} AS hashes")
        .selectExpr("*", f"array_remove({run_ends}, -1) AS ends")
        .selectExpr("*", f"{_MAX_SAMPLE_KEY}D / greatest(size(hashes), 1) AS reach")
        .selectExpr(*row, "reach", f"posexplode_outer({weighted})")
        .selectExpr(*row, "reach", "col.*", "nvl(pos, 0) = 0 AS is_first_term")
    )


def _sample_key(sample: int) -> str:
    """The term's key in one sample; the term with the least key is the one sampled.

    The method draws r and c from Gamma(2, 1) and b from U(0, 1), and gives a term the level
    t = floor(ln(weight) / r + b) and the key c / exp(r * (t - b + 1)). With uniform u and v,
    r = -ln(u * v) and b = -ln(v) / r have just that joint distribution, and the key becomes
    c * u * (u * v) ^ t. Most terms are on level 0, which then takes no logarithm to see.
    The key is null where a cheap lower bound shows that it is out of reach of being the least.
    """
    u, v, x, y = (f"{draw}{sample}" for draw in "uvxy")
    level = f"floor(ln({v} / weight) / ln({u} * {v}))"
    on_level_zero = f"weight * {u} < 1"
    at_least = f"(1 - {x} * {y}) * {u} * if({on_level_zero}, 1D, {v} / weight)"
    key = f"-ln({x} * {y}) * {u} * if({on_level_zero}, 1D, pow({u} * {v}, {level}))"
    return only_if(f"{at_least} < reach", key)


def _uniform_draws(sample: int) -> list[Column]:
    """Four numbers strictly between 0 and 1 that depend only on the term and the sample."""
    halves = []
    for stream in (2 * sample, 2 * sample + 1):
        bits = f"xxhash64(term ^ shiftleft(band, 1) ^ {stream})"
        halves += [f"shiftrightunsigned({bits}, 32)", f"({bits} & {2**32 - 1})"]
    draws = {
        f"{name}{sample}": f"({half} + 0.5D) * {2**-32}"
        for name, half in zip("uvxy", halves)
    }
    return named_exprs(**draws)

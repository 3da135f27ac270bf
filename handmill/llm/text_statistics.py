"""Per-row word, symbol and repetition counts for a text column."""

from pyspark.sql import DataFrame

from handmill.functions.columns import literal, named_exprs

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
_OTHER_WHITE_SPACE = r"[\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"
_NON_LETTER = r"[^\p{L}\p{M}\x20\x09-\x0D]"
_CAPITAL = r"\p{Lu}"


def split_words(text_expr: str) -> str:
    """Return SQL that splits text into words on ASCII whitespace. Null yields an empty array."""
    # Splitting on a single literal character is several times faster than matching each word.
    normalised = (
        f"regexp_replace(nvl({text_expr}, ''), {literal(_OTHER_WHITE_SPACE)}, ' ')"
    )
    return f"filter(split({normalised}, ' '), word -> octet_length(word) > 0)"


def compute_text_statistics(df: DataFrame) -> DataFrame:
    """Replace the `text` column with the statistics below. Null text is treated as empty.

    n_words, word_chars: number of words and their total length in code points.
    n_symbols, n_non_letters, n_capitals: number of code points of each class within words.
    n_lines, n_dup_lines: number of non-blank lines, and how many duplicate an earlier line.
    n_repeat_words: number of words covered by a word trigram that occurs more than once.
    family: a fingerprint shared by exact duplicates and most near-duplicates of the text.
    """
    other_cols = [name for name in df.columns if name != "text"]
    lines = f"filter(split(text, '\\n'), line -> line RLIKE {literal(_WORD_CHARACTER)})"
    newly_covered = (
        "transform(repeats, (start, i) -> least(3, start - get(repeats, i - 1)))"
    )
    stat_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {literal(_SYMBOL)})",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"aggregate({newly_covered}, 0, (total, more) -> total + more)",
        "n_lines": "size(lines)",
        "n_non_letters": f"regexp_count(text, {literal(_NON_LETTER)})",
        "n_capitals": f"regexp_count(text, {literal(_CAPITAL)})",
        "family": "xxhash64(transform(slice(hashed, 1, 3), entry -> shiftright(entry, 32)))",
    }
    tokenized = df.selectExpr(*other_cols, "nvl(text, '') AS text").select(
        "*", *named_exprs(words=split_words("text"), lines=lines)
    )
    return _with_repeated_windows(tokenized).selectExpr(
        *other_cols, *(f"bigint({expr}) AS {name}" for name, expr in stat_exprs.items())
    )


def _with_repeated_windows(df: DataFrame) -> DataFrame:
    """Add `repeats`, the sorted start indices of trigrams that occur more than once in `words`.

    `hashed` sorts all trigrams as packed integers: the hash in the high 32 bits and the start index
    in the low 32. Only trigrams that share a hash are re-sorted by their words, so the result is
    exact and the cost is O(n log n) however long or repetitive the text is.
    """
    index_mask = 2**32 - 1
    hashed = f"""sort_array(transform(slice(words, 3, size(words)), (third, i) ->
        xxhash64(words[i], words[i + 1], third) & {~index_mask} | i))"""
    hash_matches = f"""filter(hashed, (entry, i) ->
        get(hashed, i + 1) <= (entry | {index_mask})
        OR get(hashed, i - 1) >= (entry & {~index_mask}))"""
    starts = f"transform({hash_matches}, entry -> int(entry & {index_mask}))"
    candidates = f"""sort_array(transform({starts}, i ->
        named_struct('words', concat_ws(' ', words[i], words[i + 1], words[i + 2]), 'start', i)))"""
    repeats = """sort_array(filter(suspects, (w, i) ->
        w.words = get(suspects, i - 1).words OR w.words = get(suspects, i + 1).words).start)"""
    return (
        df.select("*", *named_exprs(hashed=hashed))
        .select("*", *named_exprs(suspects=candidates))
        .select("*", *named_exprs(repeats=repeats))
    )

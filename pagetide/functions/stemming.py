"""Porter stemming as column expressions.

Implements M. F. Porter, "An algorithm for suffix stripping" (1980), with one common modification:
a final y becomes i only after a consonant that is not the first letter, so "days" stems to "day".
Words must be lowercase. Digits are treated as consonants.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# During stemming, a y that acts as a consonant is marked as uppercase Y.
_VOWEL = "[aeiouy]"
_MEASURE_ABOVE_0 = "[aeiouy][^aeiouy]"
_MEASURE_ABOVE_1 = f"{_MEASURE_ABOVE_0}.*{_MEASURE_ABOVE_0}"
_SHORT_SYLLABLE = "^[^aeiouy]+[aeiouy][^aeiouywxY]"

# Suffix tables for steps 2, 3 and 4 of the paper.
_STEP_2 = {
    "ational": "ate",
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "izer": "ize",
    "abli": "able",
    "alli": "al",
    "entli": "ent",
    "eli": "e",
    "ousli": "ous",
    "ization": "ize",
    "ation": "ate",
    "ator": "ate",
    "alism": "al",
    "iveness": "ive",
    "fulness": "ful",
    "ousness": "ous",
    "aliti": "al",
    "iviti": "ive",
    "biliti": "ble",
}
_STEP_3 = {
    "icate": "ic",
    "ative": "",
    "alize": "al",
    "iciti": "ic",
    "ical": "ic",
    "ful": "",
    "ness": "",
}
_STEP_4 = "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize".split()


def stem_words(words: Column) -> Column:
    """Stem each word in an array."""
    return F.transform(words, stem)


def stem(word: Column) -> Column:
    """Stem a single word.

    Each step is a `transform` over a single-element array. Steps reference their input several
    times, so binding it to a lambda variable prevents exponential growth of the expression tree.
    """
    stemmed = F.array(word)
    for step in (
        _mark_consonant_y,
        _strip_plural,
        _strip_participle,
        _replace_final_y,
        _replace_double_suffix,
        _replace_derivational_suffix,
        _strip_suffix,
        _strip_final_e,
        _undouble_final_l,
    ):
        stemmed = F.transform(stemmed, step)
    suffixes = ["ed", "ing", "ll", *_STEP_2, *_STEP_3, *_STEP_4]
    may_change = F.substring(word, -1, 1).isin("s", "y", "e") | _may_end_with(
        word, suffixes
    )
    return F.when(may_change, F.lower(F.get(stemmed, 0))).otherwise(word)


def _mark_consonant_y(word: Column) -> Column:
    marked = F.regexp_replace(word, f"(^|{_VOWEL})y", "$1Y")
    return F.when(word.contains("y"), marked).otherwise(word)


def _strip_plural(word: Column) -> Column:
    singular = F.regexp_replace(word, "(?<=ss|i)es$|(?<=.[^s])s$", "")
    return F.when(word.endswith("s"), singular).otherwise(word)


def _strip_participle(word: Column) -> Column:
    base = _without_suffix(word, ["ed", "ing"])
    needs_final_e = base.rlike(f"(?:at|bl|iz|{_SHORT_SYLLABLE})$")
    return (
        F.when(~_may_end_with(word, ["ed", "ing"]), word)
        .when(
            word.endswith("eed"),
            F.regexp_replace(word, f"({_MEASURE_ABOVE_0}.*ee)d$", "$1"),
        )
        .when(~word.rlike(f"{_VOWEL}.*(?:ed|ing)$"), word)
        .when(needs_final_e, F.concat(base, F.lit("e")))
        .otherwise(F.regexp_replace(base, r"([^aeiouylsz])\1$", "$1"))
    )


def _replace_final_y(word: Column) -> Column:
    return F.when(
        word.endswith("y"), F.regexp_replace(word, "(?<=..)y$", "i")
    ).otherwise(word)


def _replace_double_suffix(word: Column) -> Column:
    return _replace_suffix(word, _STEP_2)


def _replace_derivational_suffix(word: Column) -> Column:
    return _replace_suffix(word, _STEP_3)


def _strip_suffix(word: Column) -> Column:
    base = _without_suffix(word, _STEP_4)
    applies = (
        _may_end_with(word, _STEP_4)
        & ~word.rlike("[^st]ion$")
        & base.rlike(_MEASURE_ABOVE_1)
    )
    return F.when(applies, base).otherwise(word)


def _strip_final_e(word: Column) -> Column:
    applies = word.endswith("e") & word.rlike(
        f"^(?!{_SHORT_SYLLABLE}e$).*{_MEASURE_ABOVE_0}"
    )
    return F.when(applies, _without_suffix(word, ["e"])).otherwise(word)


def _undouble_final_l(word: Column) -> Column:
    applies = word.endswith("ll") & word.rlike(_MEASURE_ABOVE_1)
    return F.when(applies, _without_suffix(word, ["l"])).otherwise(word)


def _replace_suffix(word: Column, rules: dict[str, str]) -> Column:
    """Replace the longest matching suffix if the remaining stem has a Porter measure above 0."""
    suffixes = list(rules)
    base = _without_suffix(word, suffixes)
    suffix = F.regexp_extract(word, _suffix_pattern(suffixes), 0)
    rule_map = F.str_to_map(
        F.lit(",".join(f"{old}:{new}" for old, new in rules.items()))
    )
    applies = _may_end_with(word, suffixes) & base.rlike(_MEASURE_ABOVE_0)
    return F.when(
        applies, F.concat_ws("", base, F.try_element_at(rule_map, suffix))
    ).otherwise(word)


def _may_end_with(word: Column, suffixes: list[str]) -> Column:
    """Prefilter on the last two letters so that most words skip regex evaluation."""
    return F.substring(word, -2, 2).isin(sorted({suffix[-2:] for suffix in suffixes}))


def _without_suffix(word: Column, suffixes: list[str]) -> Column:
    return F.regexp_replace(word, _suffix_pattern(suffixes), "")


def _suffix_pattern(suffixes: list[str]) -> str:
    """Build a regex whose leftmost match is the longest matching suffix."""
    return f"(?:{'|'.join(suffixes)})$"

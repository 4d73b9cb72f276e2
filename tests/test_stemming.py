"""Stemmer tests against known stems, plus pure-Python reference implementations."""

import re

import pytest

from fitloom.functions import stemming
from fitloom.runtime import local_table
from tests.support import frame

# Examples from the stemmers' published descriptions and sample vocabularies, as word:stem.
KNOWN_STEMS = {
    "porter": """caresses:caress ponies:poni ties:ti cats:cat feed:feed agreed:agre plastered:plaster bled:bled
        motoring:motor sing:sing conflated:conflat troubled:troubl sized:size hopping:hop falling:fall fizzed:fizz
        failing:fail filing:file happy:happi sky:sky relational:relat conditional:condit rational:ration
        vietnamization:vietnam sensibility:sensibl triplicate:triplic electricity:electr adoption:adopt
        replacement:replac probate:probat rate:rate cease:ceas controlling:control roll:roll generalizations:gener
        oscillators:oscil as:as say:sai toying:toi syzygy:syzygi possibly:possibli apology:apologi""",
    "snowball": """consigned:consign consistently:consist consolation:consol consolatory:consolatori
        conspicuously:conspicu conspiracy:conspiraci constables:constabl knackeries:knackeri knightly:knight
        knitting:knit knives:knive ties:tie cries:cri gas:gas gaps:gap kiwis:kiwi this:this hoping:hope agreed:agre
        feed:feed generously:generous communication:communic skies:sky dying:die news:news innings:inning cry:cri by:by
        say:say fairly:fair apology:apolog luxuriated:luxuri controlling:control owed:owe caresses:caress""",
    "lancaster": """maximum:maxim presumably:presum multiply:multiply provision:provid owed:ow ear:ear saying:say
        crying:cry string:string meant:meant cement:cem a:a""",
}


@pytest.mark.parametrize("stemmer", stemming.STEMMERS)
def test_known_stems(spark, stemmer):
    expected = dict(pair.split(":") for pair in KNOWN_STEMS[stemmer].split()) | {
        None: None
    }
    words_df = local_table(spark, [(word,) for word in expected], "word string")
    assert (
        dict(words_df.select("word", stemming.STEMMERS[stemmer]("word")).collect())
        == expected
    )


def shape(word):
    """Return the word's consonant/vowel pattern as a string of "c" and "v"."""
    pattern = ""
    for letter in word:
        pattern += (
            "v"
            if letter in "aeiou" or (letter == "y" and pattern.endswith("c"))
            else "c"
        )
    return pattern


def measure(word):
    return shape(word).count("vc")


def is_short(word):
    return measure(word) == 1 and shape(word).endswith("cvc") and word[-1] not in "wxy"


def apply_suffix_rules(word, rules, condition):
    suffix = max(
        (suffix for suffix in rules if word.endswith(suffix)), key=len, default=""
    )
    stem = word.removesuffix(suffix)
    return stem + rules[suffix] if suffix and condition(stem, suffix) else word


def porter(word):
    word = apply_suffix_rules(
        word, {"sses": "ss", "ies": "i", "ss": "ss", "s": ""}, lambda *_: True
    )
    if word.endswith("eed"):
        word = apply_suffix_rules(word, {"eed": "ee"}, lambda stem, _: measure(stem))
    elif word != (
        word := apply_suffix_rules(
            word, {"ed": "", "ing": ""}, lambda stem, _: "v" in shape(stem)
        )
    ):
        if word.endswith(("at", "bl", "iz")) or is_short(word):
            word += "e"
        elif (
            shape(word).endswith("cc")
            and word[-1] == word[-2]
            and word[-1] not in "lsz"
        ):
            word = word[:-1]
    word = apply_suffix_rules(word, {"y": "i"}, lambda stem, _: "v" in shape(stem))
    for rules in (stemming.PORTER_STEP_2, stemming.PORTER_STEP_3):
        word = apply_suffix_rules(word, rules, lambda stem, _: measure(stem))
    word = apply_suffix_rules(
        word,
        stemming.PORTER_STEP_4,
        lambda stem, suffix: measure(stem) > 1
        and (suffix != "ion" or stem[-1] in "st"),
    )
    word = apply_suffix_rules(
        word, {"e": ""}, lambda stem, _: measure(stem) and not is_short(stem)
    )
    return word[:-1] if word.endswith("ll") and measure(word) > 1 else word


def lancaster(word, intact=True):
    for rule in stemming.LANCASTER_RULES.split():
        reversed_suffix, needs_intact, remove_count, replacement = re.match(
            r"([a-z]+)(\*?)(\d)([a-z]*)", rule
        ).groups()
        stem_len = len(word) - int(remove_count)
        is_valid_stem = (
            stem_len >= 2
            if word[0] in "aeiouy"
            else stem_len >= 3 and set(word[1:3]) & set("aeiouy")
        )
        if (
            word.endswith(reversed_suffix[::-1])
            and (intact or not needs_intact)
            and is_valid_stem
        ):
            return (
                word[:stem_len] + replacement
                if rule.endswith(".")
                else lancaster(word[:stem_len] + replacement, intact=False)
            )
    return word

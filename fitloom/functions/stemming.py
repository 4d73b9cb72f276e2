"""Porter, Snowball and Lancaster English stemmers as column expressions, for lowercase words (a-z only).

Intended for use on a vocabulary: stem the distinct words, then join the stems back to the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitloom.functions.base import ColumnLike, column, let

Step = Callable[[Column], Column]

# Vowel and consonant classes. A y that acts as a consonant is marked as Y during stemming.
V, C = "[aeiouy]", "[^aeiouy]"


def _parse_rules(rules: str) -> dict[str, str]:
    """Parse whitespace-separated 'suffix>replacement' rules. A bare 'suffix' means the suffix is removed."""
    return {
        suffix: replacement
        for suffix, _, replacement in (rule.partition(">") for rule in rules.split())
    }


# The suffix lists of steps 2, 3 and 4 in Porter (1980).
PORTER_STEP_2 = _parse_rules(
    """ational>ate tional>tion enci>ence anci>ance izer>ize abli>able alli>al entli>ent eli>e ousli>ous ization>ize
    ation>ate ator>ate alism>al iveness>ive fulness>ful ousness>ous aliti>al iviti>ive biliti>ble"""
)
PORTER_STEP_3 = _parse_rules("icate>ic ative alize>al iciti>ic ical>ic ful ness")
PORTER_STEP_4 = _parse_rules(
    "al ance ence er ic able ible ant ement ment ent ion ou ism ate iti ous ive ize"
)

# The suffix lists and exceptional forms of the Snowball English stemmer.
SNOWBALL_STEP_2 = _parse_rules(
    """tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize ational>ate ation>ate ator>ate alism>al
    aliti>al alli>al fulness>ful ousli>ous ousness>ous iveness>ive iviti>ive biliti>ble bli>ble ogi>og fulli>ful
    lessli>less li"""
)
SNOWBALL_STEP_3 = _parse_rules(
    "tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful ness ative"
)
SNOWBALL_STEP_4 = _parse_rules(
    "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion"
)
SNOWBALL_EXCEPTIONS = _parse_rules(
    """skis>ski skies>sky dying>die lying>lie tying>tie idly>idl gently>gentl ugly>ugli early>earli only>onli
    singly>singl sky>sky news>news howe>howe atlas>atlas cosmos>cosmos bias>bias andes>andes"""
)
SNOWBALL_INVARIANTS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)

# The rules of Paice (1990) in their published notation: the reversed suffix, * if the word must be intact,
# the number of letters to remove, the letters to append, and > to continue or . to stop.
LANCASTER_RULES = """
    ai*2. a*1. bb1. city3s. ci2> cn1t> dd1. dei3y> deec2ss. dee1. de2> dooh4> e1> feil1v. fi2> gni3> gai3y. ga2> gg1.
    ht*2. hsiug5ct. hsi3> i*1. i1y> ji1d. juf1s. ju1d. jo1d. jeh1r. jrev1t. jsim2t. jn1d. j1s. lbaifi6. lbai4y. lba3>
    lbi3. lib2l> lc1. lufi4y. luf3> lu2. lai3> lau3> la2> ll1. mui3. mu*2. msi3> mm1. nois4j> noix4ct. noi3> nai3> na2>
    nee0. ne2> nn1. pihs4> pp1. re2> rae0. ra2. ro2> ru2> rr1. rt1> rei3y> sei3y> sis2. si2> ssen4> ss0. suo3> su*2.
    s*1> s0. tacilp4y. ta2> tnem4> tne3> tna3> tpir2b. tpro2b. tcud1. tpmus2. tpec2iv. tulo2v. tsis0. tsi3> tt1. uqi3.
    ugo1. vis3j> vie0. vi2> ylb1> yli3y> ylp0. yl2> ygo1. yhp1. ymo1. ypo1. yti3> yte3> ytl2. yrtsi5. yra3> yro3> yfi3.
    ycn2t> yca3> zi2> zy1s.
"""


def _lookup(mapping: Mapping[str, str], key: Column) -> Column:
    return F.try_element_at(
        F.str_to_map(F.lit(",".join(map(":".join, mapping.items())))), key
    )


def _longest_suffix_step(
    suffixes: Mapping[str, str], rewrite: Callable[[Column, Column], Column]
) -> Step:
    """Build a step that applies `rewrite(stem, suffix)` to the longest match. A null rewrite keeps the word as is."""

    def step(word: Column) -> Column:
        def apply_rewrite(suffix: Column) -> Column:
            return F.coalesce(
                F.when(
                    suffix != "",
                    rewrite(F.left(word, F.length(word) - F.length(suffix)), suffix),
                ),
                word,
            )

        return let(F.regexp_extract(word, f"({'|'.join(suffixes)})$", 1), apply_rewrite)

    return step


def _replace_suffix_step(
    suffixes: Mapping[str, str], predicate: Callable[[Column, Column], Column]
) -> Step:
    return _longest_suffix_step(
        suffixes,
        lambda stem, suffix: F.when(
            predicate(stem, suffix), F.concat(stem, _lookup(suffixes, suffix))
        ),
    )


def _regex_replace_step(pattern: str, replacement: str) -> Step:
    return lambda word: F.regexp_replace(word, pattern, replacement)


def _repair_stem(stem: Column, undouble_pattern: str, is_short: Column) -> Column:
    """Restore the final e or undouble the consonant after removing -ed or -ing: hoping -> hope, hopping -> hop."""
    with_e = F.when(stem.rlike("(at|bl|iz)$") | is_short, F.concat(stem, F.lit("e")))
    return F.when(
        stem.rlike(V),
        with_e.otherwise(F.regexp_replace(stem, rf"({undouble_pattern})\1$", "$1")),
    )


def _mark_consonant_y(word: Column) -> Column:
    return F.regexp_replace(word, f"(^|{V})y", "$1Y")


def porter(word: ColumnLike) -> Column:
    """Apply the original Porter (1980) stemmer. Words of one or two letters are left unchanged."""
    word = column(word)
    measure_1 = f"{V}{C}"
    measure_2 = f"{V}{C}+{V}+{C}"
    short_stem = f"^{C}+{V}[^aeiouywxY]$"

    def rewrite_ed_ing(stem: Column, suffix: Column) -> Column:
        with_ee = F.when(stem.rlike(measure_1), F.concat(stem, F.lit("ee")))
        return F.when(suffix == "eed", with_ee).otherwise(
            _repair_stem(stem, "[^aeiouylsz]", stem.rlike(short_stem))
        )

    steps = [
        _regex_replace_step("(ss|i)es$|(?<!s)s$", "$1"),
        _longest_suffix_step(_parse_rules("eed ed ing"), rewrite_ed_ing),
        _replace_suffix_step(_parse_rules("y>i Y>i"), lambda stem, _: stem.rlike(V)),
        _replace_suffix_step(PORTER_STEP_2, lambda stem, _: stem.rlike(measure_1)),
        _replace_suffix_step(PORTER_STEP_3, lambda stem, _: stem.rlike(measure_1)),
        _replace_suffix_step(
            PORTER_STEP_4,
            lambda stem, suffix: stem.rlike(measure_2)
            & ((suffix != "ion") | stem.rlike("[st]$")),
        ),
        _replace_suffix_step(
            _parse_rules("e"),
            lambda stem, _: stem.rlike(measure_1) & ~stem.rlike(short_stem),
        ),
        _replace_suffix_step(
            _parse_rules("l"),
            lambda stem, _: stem.endswith("l") & stem.rlike(measure_2),
        ),
    ]
    return F.when(F.length(word) <= 2, word).otherwise(
        F.lower(reduce(let, steps, _mark_consonant_y(word)))
    )


def snowball(word: ColumnLike) -> Column:
    """Apply the Snowball English (Porter2) stemmer, a later revision of Porter's algorithm."""
    word = column(word)
    syllable = f"{C}*{V}+{C}|.*"
    r1_prefix = f"^(?>gener|commun|arsen|{syllable})"
    short_syllable = f"({C}{V}[^aeiouywxY]|^{V}{C})$"
    plural_step = _regex_replace_step("(ss)es$|(..i)e[sd]$|^(.?ie)[sd]$", "$1$2$3")

    def stem_marked(marked: Column) -> Column:
        r1, r2 = (
            F.length(F.regexp_extract(marked, regex, 0))
            for regex in (r1_prefix, f"{r1_prefix}(?>{syllable})")
        )

        def rewrite_ed_ing(stem: Column, suffix: Column) -> Column:
            with_ee = F.when(F.length(stem) >= r1, F.concat(stem, F.lit("ee")))
            repaired = _repair_stem(
                stem, "[bdfgmnprt]", stem.rlike(short_syllable) & (F.length(stem) <= r1)
            )
            return F.when(suffix.startswith("eed"), with_ee).otherwise(repaired)

        def make_region_predicate(
            region_start: Column,
        ) -> Callable[[Column, Column], Column]:
            def can_replace(stem: Column, suffix: Column) -> Column:
                valid_endings = _lookup(
                    _parse_rules("ogi>l li>cdeghkmnrt ion>st"), suffix
                )
                in_region = F.length(stem) >= F.when(suffix == "ative", r2).otherwise(
                    region_start
                )
                return in_region & (
                    valid_endings.isNull()
                    | valid_endings.contains(F.right(stem, F.lit(1)))
                )

            return can_replace

        def should_drop_last_letter(stem: Column, suffix: Column) -> Column:
            doubled_l = stem.endswith("l") & (F.length(stem) >= r2)
            silent_e = F.length(stem) >= F.when(
                stem.rlike(short_syllable), r2
            ).otherwise(r1)
            return F.when(suffix == "l", doubled_l).otherwise(silent_e)

        steps = [
            _longest_suffix_step(
                _parse_rules("eed eedly ed edly ing ingly"), rewrite_ed_ing
            ),
            _regex_replace_step(f"(?<=.{C})[yY]$", "i"),
            _replace_suffix_step(SNOWBALL_STEP_2, make_region_predicate(r1)),
            _replace_suffix_step(SNOWBALL_STEP_3, make_region_predicate(r1)),
            _replace_suffix_step(SNOWBALL_STEP_4, make_region_predicate(r2)),
            _replace_suffix_step(_parse_rules("e l"), should_drop_last_letter),
        ]
        without_s = F.regexp_replace(plural_step(marked), f"^({C}*+{V}.*[^us])s$", "$1")
        return let(
            without_s,
            lambda base: F.when(base.isin(SNOWBALL_INVARIANTS), base).otherwise(
                reduce(let, steps, base)
            ),
        )

    regular_stem = F.when(F.length(word) <= 2, word).otherwise(
        F.lower(let(_mark_consonant_y(word), stem_marked))
    )
    return F.coalesce(_lookup(SNOWBALL_EXCEPTIONS, word), regular_stem)


def lancaster(word: ColumnLike) -> Column:
    """Apply the Lancaster (Paice-Husk) stemmer.

    Each iteration applies the first matching rule, until a stop rule is applied or no rule matches.
    """
    word = column(word)
    rules_sql = ", ".join(
        f"struct('{reversed_suffix[::-1]}' AS ending, {bool(intact)} AS intact, {n_remove} AS cut, "
        f"'{append}' AS added, {flag == '.'} AS stop)"
        for reversed_suffix, intact, n_remove, append, flag in re.findall(
            r"([a-z]+)(\*?)(\d)([a-z]*)([.>])", LANCASTER_RULES
        )
    )

    def apply_rule(state: Column, _: Column) -> Column:
        stem = state["stem"]
        min_length = F.when(stem.rlike(f"^{V}"), 2).when(stem.rlike(f"^..?{V}"), 3)

        def is_applicable(rule: Column) -> Column:
            return (
                stem.endswith(rule["ending"])
                & (~rule["intact"] | (stem == word))
                & (F.length(stem) - rule["cut"] >= min_length)
            )

        def build_next_state(rule: Column) -> Column:
            new_stem = F.concat(
                F.left(stem, F.length(stem) - rule["cut"]), rule["added"]
            )
            return F.struct(
                F.coalesce(new_stem, stem).alias("stem"),
                F.coalesce(rule["stop"], F.lit(True)).alias("stop"),
            )

        first_match = F.get(F.filter(F.expr(f"array({rules_sql})"), is_applicable), 0)
        return F.when(state["stop"], state).otherwise(
            let(first_match, build_next_state)
        )

    initial_state = F.struct(word.alias("stem"), F.lit(False).alias("stop"))
    return F.aggregate(
        F.array_repeat(F.lit(0), 2 * F.length(word)), initial_state, apply_rule
    )["stem"]


STEMMERS = {"porter": porter, "snowball": snowball, "lancaster": lancaster}

"""Helpers for building small synthetic test corpora."""

import random

from fitloom.runtime import local_table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "aa": "ka ki ku ma mo na ni ra ro shi to yu".split(),
    "bb": "sch ung ein keit ber zu pf tz üb ach".split(),
    "cc": "да не ро ви ст ол ка же мы ль".split(),
    "dd": "llw wy ydd gw rh yn cy dd ff wr".split(),
}


def words(count, seed, language="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def prose(count, seed, language="aa"):
    return " ".join(words(count, seed, language))


def edited(original_tokens, num_edits, seed):
    """Replace `num_edits` randomly chosen tokens and return the joined text."""
    rng = random.Random(seed)
    tokens = list(original_tokens)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(tokens)


def make_documents(spark, rows, schema=DOCUMENT_SCHEMA, clashing=()):
    """Build a three-partition DataFrame. `clashing` adds dummy columns to check that name collisions have no effect."""
    extra_cols = [f"'other' AS `{name}`" for name in clashing]
    return local_table(spark, rows, schema).selectExpr("*", *extra_cols).repartition(3)


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)

"""Licence scan: notices found through their rarest words and the places these stand at.

Every known notice is a template: a run of words with the key phrase that
makes it binding.  The index holds each template's rarest words (by document
frequency over the corpus) with their positions in it.  A text looks up only
those words.  Each of their places says where the whole template would begin;
a beginning survives if the other rare word stands where the template has it,
and counts if the key phrase follows word for word.

Everything is built from SQL functions, and texts are never shuffled: what is
gathered from the corpus is one count per template word.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from shopflow.llm.quality import computed_once

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence by themselves.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
#: Label, notice, and the phrase of it that must stand word for word.
NOTICES = (
    ("gpl", "licensed under the gnu general public license version 3", "gnu general public license"),
    ("lgpl", "licensed under the gnu lesser general public license version 3", "gnu lesser general public license"),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    ("apache-2", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license version 2"),
)
COVERAGE = 0.5  # share of a notice's weight that must stand in place


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.translate(F.coalesce(F.col(text).cast("string"), F.lit("")), _UPPER, _LOWER), F.lit(WORD), F.lit(0))


def document_counts(docs: DataFrame, vocabulary: list[str], text: str = "text") -> DataFrame:
    """``word`` and ``count``: how many texts hold each word of the vocabulary.  Words that no text holds have no row."""
    held = docs.select(computed_once(F.array_distinct(F.filter(_words(text), lambda w: w.isin(vocabulary)))).alias("held"))
    return held.select(F.explode("held").alias("word")).groupBy("word").count()


def rarity(docs: DataFrame, vocabulary: list[str], text: str = "text") -> dict[str, float]:
    """Inverse document frequency of the template words over all of ``docs``, above 0 even for words that all texts hold."""
    counts = {w: n for w, n in document_counts(docs, vocabulary, text).collect()}  # a row per template word
    total = docs.count()
    return {w: 1 + math.log((total + 1) / (counts.get(w, 0) + 1)) for w in vocabulary}


def scan(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """What licences each text names.

    Returns ``keep`` with ``n_words``, ``n_base`` (places of PHRASES),
    ``first_word`` and ``last_word`` (their smallest and largest start, null
    without any), ``base_labels``, ``labels`` (with those of NOTICES),
    both sorted and comma-joined, and ``score``: the largest share of any
    template's weight that stands in place, 0 without a label.  Null and empty
    texts name nothing.
    """
    templates = [(label, phrase.split(), phrase.split(), True) for label, phrase in PHRASES.items()] + [(label, notice.split(), key.split(), False) for label, notice, key in NOTICES]
    weight = rarity(docs, sorted({w for t in templates for w in t[1]}), text)
    # the rare words to look up: of the key phrase, so that each of its places is found
    index = [sorted(range(len(key)), key=lambda k: (-weight[key[k]], k))[:2] for _, _, key, _ in templates]
    rare = sorted({t[2][i[0]] for t, i in zip(templates, index)})
    names = [f"keep_{i}" for i in range(len(keep))]
    rows = docs.select(*[F.col(c).alias(n) for c, n in zip(keep, names)], computed_once(_words(text)).alias("words"))
    rows = rows.withColumn("n_words", F.size("words").cast("bigint"))
    rows = rows.withColumn("rare", F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull()))
    for k, ((_, notice, key, base), (one, other)) in enumerate(zip(templates, index)):
        offset = next(i for i in range(len(notice)) if notice[i: i + len(key)] == key)
        rows = rows.withColumn(f"at_{k}", F.filter(F.transform("rare", _back(one)), _stands(key, one, other)))
        if not base:
            rows = rows.withColumn(f"share_{k}", F.array_max(F.transform(f"at_{k}", _in_place(notice, offset, weight))))
    base = [k for k, t in enumerate(templates) if t[3]]
    more = [k for k, t in enumerate(templates) if not t[3]]
    places = F.concat(*[F.col(f"at_{k}") for k in base])
    found = [F.when(F.size(f"at_{k}") > 0, templates[k][0]) for k in base]
    added = [F.when(F.col(f"share_{k}") >= COVERAGE, templates[k][0]) for k in more]
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(F.array_compact(F.array(*labels)))), ",")
    score = F.greatest(F.lit(0.0), *[F.when(f.isNotNull(), 1.0) for f in found], *[F.when(a.isNotNull(), F.col(f"share_{k}")) for a, k in zip(added, more)])
    return rows.select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", F.size(places).cast("bigint").alias("n_base"), F.array_min(places).cast("bigint").alias("first_word"),
                       F.array_max(places).cast("bigint").alias("last_word"), joined(found).alias("base_labels"), joined(found + added).alias("labels"), score.alias("score"))


def _stands(key: list[str], one: int, other: int):
    """Whether the key phrase begins at a place: its rarest words first, then the others."""
    order = [one, other, *[k for k in range(len(key)) if k not in (one, other)]]
    return lambda s: (s >= 0) & reduce(lambda a, b: a & b, [F.coalesce(F.get("words", s + k) == key[k], F.lit(False)) for k in order])


def _back(steps: int):
    return lambda i: i - steps


def _in_place(notice: list[str], offset: int, weight: dict[str, float]):
    """The share of a notice's weight that stands where it should, for a key phrase at a place."""
    total = sum(weight[w] for w in notice)
    word = lambda s, k: F.get("words", s + (k - offset))
    held = lambda s: reduce(lambda a, b: a + b, [F.when(word(s, k) == w, weight[w]).otherwise(0.0) for k, w in enumerate(notice)])
    return lambda s: F.least(held(s) / total, F.lit(1.0))  # the two sums may round differently

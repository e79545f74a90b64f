"""Find licence notices in text with a positional index of rare words.

The index lists, for every template, where its words stand. In each text only
the rarest licence words are looked up: their places give the positions at which
a template could start, and places of two rare words must agree. What is left is
checked for the phrases that the template must have.
"""

from __future__ import annotations

from math import log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.common import table

#: Short statements, which count only word for word, and their labels.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening words of longer notices: label, words, and the phrases that must be in place.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", ["permission is hereby granted free of charge"]),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at http www apache org licenses license 2 0", ["except in compliance with the license"]),
    ("gpl", "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", ["gnu general public license"]),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", ["redistribution and use in source and binary forms"]),
    ("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ["mozilla public license"]),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", ["creative commons attribution 4 0"]),
    ("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", ["creative commons attribution noncommercial"]),
    ("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", ["creative commons attribution sharealike"]),
]
#: Least share of a longer notice's words that must be in place.
LEAST_SCORE = 0.7
_NOT_WORDS = [*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]
_TO_WORDS = bytes(0x20 if b in _NOT_WORDS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words of letters, digits and all characters beyond ASCII; A-Z in lower case."""
    return (text or "").encode("utf-8").translate(_TO_WORDS).split()


class RareWordIndex:
    """Templates by the places of their rarest words."""

    def __init__(self, frequency: dict[bytes, int], documents: int):
        self.templates = []
        notices = [(label, text, [text], True) for text, label in PHRASES.items()]
        notices += [(label, text, keys, False) for label, text, keys in NOTICES]
        for label, text, keys, base in notices:
            words = text.encode().split()
            required = set()
            for key in (k.encode().split() for k in keys):
                start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
                required.update(range(start, start + len(key)))
            idf = lambda i: log((documents + 1) / (frequency.get(words[i], 0) + 1))
            rare = sorted(sorted(required), key=idf, reverse=True)[:2]
            self.templates.append((label, words, sorted(required), rare, base))
        self.looked_up = {t[1][t[3][0]] for t in self.templates}

    def matches(self, words: list[bytes]) -> list[tuple[int, str, float, bool]]:
        """(start, label, share of words in place, is a short phrase) of every notice."""
        places = {}
        for i, word in enumerate(words):
            if word in self.looked_up:
                places.setdefault(word, []).append(i)
        found = []
        for label, template, required, (first, second), base in self.templates if places else ():
            for place in places.get(template[first], ()):
                start = place - first
                at = lambda i: 0 <= start + i < len(words) and words[start + i] == template[i]
                if at(second) and all(map(at, required)):
                    score = sum(map(at, range(len(template)))) / len(template)
                    if score >= LEAST_SCORE:
                        found.append((start, label, score, base))
        return found


def licence_word_frequency(docs: DataFrame) -> dict[bytes, int]:
    """In how many texts each word of the templates occurs; at most one entry per template word."""
    vocabulary = {w for text in [*PHRASES, *(n[1] for n in NOTICES)] for w in text.encode().split()}

    def counted(batches):
        seen = dict.fromkeys(vocabulary, 0)
        for batch in batches:
            for text in batch.column("text"):
                for word in vocabulary.intersection(words_of(text.as_py())):
                    seen[word] += 1
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    found = docs.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in found.collect()}


def licence_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every row of doc_id, text.

    n_words; n_base, first_word and last_word (number and outer starts of the short
    phrases, counting words from 0; null without any); base_labels and labels
    (short phrases, and all notices; distinct, sorted, comma-joined); score (the
    largest share of a notice's words in place, 0 without notices). Null text is
    empty; repeated rows give repeated results.
    """
    kinds = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    names = [x.split()[0] for x in kinds.split(", ")]
    types = [*[pa.int64()] * 5, pa.string(), pa.string(), pa.float64()]
    index = RareWordIndex(licence_word_frequency(docs), docs.count())

    def scanned(batches):
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                words = words_of(text.as_py())
                found = index.matches(words)
                base = [x for x in found if x[3]]
                starts = [x[0] for x in base]
                label = lambda some: ",".join(sorted({x[1] for x in some}))
                rows.append((doc_id, len(words), len(base), min(starts, default=None), max(starts, default=None), label(base), label(found), max((x[2] for x in found), default=0.0)))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows) if rows else [[]] * len(types), types)], names)

    return docs.select("doc_id", "text").mapInArrow(scanned, kinds)


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    return licence_notices(table(spark, base_dir, "documents"))

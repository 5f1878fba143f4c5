"""Recognise licence statements in texts with a positional index of their rare words."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.llm.batches import map_rows, read_table

#: Phrases that always count, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Licence statements: label, text, and the phrases that must all stand in a matching passage.
TEMPLATES = (
    ("mit", "released under the mit license", ("mit license",)),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
            " documentation files", ("permission is hereby granted", "free of charge")),
    ("apache-2.0", "licensed under the apache license version 2 0", ("apache license", "version 2 0")),
    ("gpl-3.0", "this work is licensed under the gnu general public license version 3",
     ("gnu general public license", "version 3")),
    ("gpl-2.0", "this program is free software you can redistribute it and or modify it under the terms of the gnu"
                " general public license version 2", ("gnu general public license", "version 2")),
    ("lgpl", "licensed under the gnu lesser general public license", ("lesser general public license",)),
    ("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
     ("mozilla public license",)),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that"
            " the following conditions are met", ("redistribution and use", "binary forms")),
    ("cc-by-nc", "licensed under cc by nc 4 0", ("cc by nc",)),
    ("cc-by-sa", "licensed under cc by sa 4 0", ("cc by sa",)),
    ("cc0", "released into the public domain under cc0 1 0", ("cc0",)),
)
#: Least share of a template's words that stand at their relative position.
LEAST_SHARE = 0.6

_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
_TO_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(0x41, 0x5B)), b" " * len(_SEPARATORS) + bytes(range(0x61, 0x7B)))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of any character beyond ASCII, with A-Z lower-cased, as UTF-8."""
    return (text or "").encode().translate(_TO_WORDS).split()


def _phrase_starts(joined: bytes, phrase: str) -> list[int]:
    """Word numbers at which ``phrase`` stands; ``joined`` has one space around every word."""
    wanted, starts, at, word = f" {phrase} ".encode(), [], 0, 0
    while (found := joined.find(wanted, at)) >= 0:
        word += joined.count(b" ", at, found)
        starts.append(word)
        at, word = found + 1, word + 1
    return starts


class LicenseIndex:
    """Postings of the rarest words of every template: the templates that hold them and where.

    A template has as many words in the index as it may lack, and two more. Every passage that has enough of
    its words in place so has at least two of them, however many other statements stand in the text.
    """

    def __init__(self, document_counts: dict[str, int]):
        self.templates = [(label, text.encode().split(), keys) for label, text, keys in TEMPLATES]
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, (_, words, _) in enumerate(self.templates):
            lacking = sum(found / len(words) >= LEAST_SHARE for found in range(len(words)))
            rarest = sorted(range(len(words)), key=lambda at: (document_counts.get(words[at].decode(), 0), at))
            for position in rarest[:lacking + 2]:
                self.postings[words[position]].append((number, position))

    def match(self, words: list[bytes]) -> dict[str, float]:
        """Label to the best share of a template's words found in place, for the templates that the text holds.

        The indexed words vote for the places where a template would have to start; only places with
        two votes are compared word by word and searched for the key phrases.
        """
        if self.postings.keys().isdisjoint(words):
            return {}
        votes = Counter((number, place - position) for place, word in enumerate(words) if word in self.postings
                        for number, position in self.postings[word])
        labels: dict[str, float] = {}
        for (number, first), count in votes.items():
            if count < 2:
                continue
            label, template, keys = self.templates[number]
            from_, to = max(first, 0), first + len(template)
            share = sum(a == b for a, b in zip(words[from_:to], template[from_ - first:])) / len(template)
            if share >= LEAST_SHARE and share > labels.get(label, 0):
                passage = b" " + b" ".join(words[max(from_ - 2, 0):to + 2]) + b" "
                if all(f" {key} ".encode() in passage for key in keys):
                    labels[label] = share
        return labels


def license_word_counts(docs: DataFrame) -> dict[str, int]:
    """In how many texts each template word stands: as many rows as the templates have words."""
    vocabulary = {word.encode() for _, text, _ in TEMPLATES for word in text.split()}

    def start():
        return lambda text: ([w.decode() for w in vocabulary.intersection(words_of(text))],)

    found = map_rows(docs.select("text"), start, {"words": "array<string>"})
    return {r[0]: r[1] for r in found.select(F.explode("words").alias("word")).groupBy("word").count().collect()}


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text; other columns are ignored).

    ``n_base`` counts the places of ``PHRASES``, ``first_word`` and ``last_word`` are their smallest and
    largest start in words from 0 (else null), ``base_labels`` their labels; ``labels`` adds the
    labels of matched templates; ``score`` is the best share of a statement found in place, 1 for a
    phrase, 0 without any. Labels are distinct, sorted and comma-joined. Null and empty texts have no words
    and no labels; rows with a null doc_id and repeated rows are scanned like any other.
    """
    counts = license_word_counts(docs)

    def start():
        index = LicenseIndex(counts)

        def scan(doc_id, text):
            words = words_of(text)
            joined = b" " + b" ".join(words) + b" "
            places = {label: _phrase_starts(joined, phrase) for phrase, label in PHRASES.items()}
            starts = [start for found in places.values() for start in found]
            base = {label for label, found in places.items() if found}
            matched = index.match(words)
            return (doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None),
                    ",".join(sorted(base)), ",".join(sorted(base | matched.keys())),
                    1.0 if base else max(matched.values(), default=0.0))

        return scan

    return map_rows(docs.select("doc_id", "text"), start, {
        "doc_id": "long", "n_words": "long", "n_base": "long", "first_word": "long", "last_word": "long",
        "base_labels": "string", "labels": "string", "score": "double"})


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in every document, to keep or drop texts by their terms."""
    return scan_licenses(read_table(spark, folder, "documents"))

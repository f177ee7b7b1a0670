"""Licences that texts name or quote, found by a positional index of rare words.

A licence is known by a phrase or a notice.  Each of its words has a weight, higher
the fewer documents hold the word.  The index keeps where in a notice its rarest
words stand, and only these are looked up in a text: at least one of them is in every
text that holds enough of the notice.  A hit tells where the notice would begin; the
weights of all its words that stand at their places relative to that are added up, with
some words of play for changes.  Last, the notice's key phrases must be there word for
word.  Phrases have to match whole, so all places of a phrase are found.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auctionlens.llm.words import slices, utf8
from auctionlens.sources.tables import read_table

#: A-Z become lower case; ASCII characters other than letters and digits separate words.
LETTERS = bytes(c if c >= 128 or chr(c).isdigit() or chr(c).islower() else ord(chr(c).lower()) if chr(c).isupper() else 32 for c in range(256))
#: Share of a notice's weight that has to be there, and how many places its words may have moved.
MIN_SHARE, MOVED = 0.8, 3
SLICE_BYTES = 2 << 20
CHUNK = 20_000


class Licence(NamedTuple):
    """`keys` must stand in the text word for word; a licence without them is a phrase and has to match whole."""

    label: str
    text: str
    keys: tuple[str, ...] = ()


#: Names by which texts refer to a licence.
NAMES = (
    Licence("gpl", "gnu general public license"),
    Licence("apache", "apache license"),
    Licence("cc-by", "cc by"),
    Licence("mit", "mit license"),
)
#: Versions and further licences by name, and notices that files quote.
NOTICES = (
    Licence("gpl-2", "gnu general public license version 2"),
    Licence("gpl-3", "gnu general public license version 3"),
    Licence("lgpl", "gnu lesser general public license"),
    Licence("agpl", "gnu affero general public license"),
    Licence("apache-2.0", "apache license version 2 0"),
    Licence("cc-by-nc", "cc by nc"),
    Licence("cc-by-nd", "cc by nd"),
    Licence("cc-by-sa", "cc by sa"),
    Licence("mpl-2.0", "mozilla public license v 2 0"),
    Licence("bsl-1.0", "boost software license version 1 0"),
    Licence(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
        ("this program is free software", "gnu general public license"),
    ),
    Licence(
        "apache-2.0",
        "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license",
        ("apache license version 2 0", "except in compliance with the license"),
    ),
    Licence(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction",
        ("permission is hereby granted free of charge", "deal in the software without restriction"),
    ),
    Licence(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms", "are permitted provided that"),
    ),
    Licence(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
        ("permission to use copy modify", "with or without fee"),
    ),
    Licence("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software", "public domain")),
)


def read_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, lower-cased if ASCII; characters beyond ASCII count as letters."""
    return text.translate(LETTERS).split()


class Words:
    """The licence words of some texts by number (0: any other word), with gaps between texts that no notice spans."""

    def __init__(self, texts: list[bytes], numbers: dict[bytes, int], gap: int):
        each = [read_words(text) for text in texts]
        self.lengths = np.fromiter(map(len, each), np.int64, len(each))
        self.starts = gap + np.cumsum(self.lengths + gap) - self.lengths - gap
        self.ids = np.zeros(gap + int((self.lengths + gap).sum()), np.int32)
        for start, words in zip(self.starts.tolist(), each):
            self.ids[start : start + len(words)] = np.fromiter(map(numbers.get, words, repeat(0)), np.int32, len(words))
        places = np.flatnonzero(self.ids)
        self.order = places[np.argsort(self.ids[places], kind="stable")]
        self.cuts = np.searchsorted(self.ids[self.order], np.arange(len(numbers) + 2))

    def places(self, word: int) -> np.ndarray:
        return self.order[self.cuts[word] : self.cuts[word + 1]]


class LicenceIndex:
    """Where the rarest words of each licence stand in its text; `weights` tells how rare every licence word is."""

    def __init__(self, licences: tuple[Licence, ...], weights: dict[bytes, float]):
        self.licences = licences
        self.numbers = {word: number for number, word in enumerate(weights, 1)}
        self.entries = []
        for licence in licences:
            words = licence.text.encode().split()
            weight = np.array([weights[word] for word in words])
            order = np.argsort(-weight, kind="stable")
            # Without the looked-up words, what is left weighs too little for a match.
            left = weight.sum() - np.cumsum(weight[order])
            rarest = order[: int(np.argmax(left < self._needed(licence) * weight.sum() - 1e-9)) + 1]
            keys = [self._place(words, key.encode().split()) for key in licence.keys]
            self.entries.append((np.array([self.numbers[word] for word in words]), weight / weight.sum(), rarest, keys))
        self.gap = max(len(entry[0]) for entry in self.entries) + MOVED

    @staticmethod
    def _needed(licence: Licence) -> float:
        return MIN_SHARE if licence.keys else 1.0

    @staticmethod
    def _place(words: list[bytes], key: list[bytes]) -> tuple[int, int]:
        return next((i, len(key)) for i in range(len(words)) if words[i : i + len(key)] == key)

    def find(self, texts: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(licence number, place, share of its weight) of every match."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for number, (words, weight, rarest, keys) in enumerate(self.entries):
            begins = np.unique(np.concatenate([texts.places(words[at]) - at for at in rarest]))
            # A notice may begin before its text does, if its first words are missing.
            begins = begins[(begins >= MOVED) & (begins + len(words) + MOVED <= len(texts.ids))]
            moved = np.arange(-MOVED, MOVED + 1) if keys else np.zeros(1, np.int64)
            for some in range(0, len(begins), CHUNK):
                begin = begins[some : some + CHUNK]
                there = np.stack([texts.ids[begin[:, None] + np.arange(len(words)) + by] == words for by in moved])
                share = there.any(axis=0) @ weight
                good = share >= self._needed(self.licences[number]) - 1e-9
                for at, length in keys:
                    good &= there[:, :, at : at + length].all(axis=2).any(axis=0)
                begin, share = begin[good], share[good]
                if keys and len(begin):
                    # Hits of several rare words on one quotation are one match, its best.
                    groups = np.concatenate([[0], np.cumsum(np.diff(begin) > 2 * MOVED)])
                    order = np.lexsort((begin, -share, groups))
                    first = order[np.unique(groups[order], return_index=True)[1]]
                    begin, share = begin[first], share[first]
                found.append((np.full(len(begin), number), begin, share))
        return tuple(np.concatenate(x) for x in zip(*found))


def word_weights(docs: DataFrame, licences: tuple[Licence, ...]) -> dict[bytes, float]:
    """How rare each word of the licences is among all rows of `docs`: the logarithm of all rows over those that hold it."""
    numbers = {word: number for number, word in enumerate(sorted({word for licence in licences for word in licence.text.encode().split()}), 1)}

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(numbers) + 1, np.int64)
        known = numbers.keys()
        for part in slices(batches, "text", SLICE_BYTES):
            for text in utf8(part["text"]):
                held[[numbers[word] for word in known & set(read_words(text))]] += 1
                held[0] += 1
        yield pa.record_batch([pa.array(np.arange(len(held))), pa.array(held)], ["word", "held"])

    rows = docs.select("text").mapInArrow(count, "word bigint, held bigint").groupBy("word").agg(F.sum("held").alias("held")).collect()
    held = {row.word: row.held for row in rows}
    return {word: math.log((held.get(0, 0) + 1) / (held.get(number, 0) + 1)) + 0.01 for word, number in numbers.items()}


def licence_matches(docs: DataFrame, licences: tuple[Licence, ...] = NAMES + NOTICES) -> DataFrame:
    """(doc_id, n_words, matches) of every row of `docs` (doc_id, text; other columns are left out).

    `matches` lists the licences found by place: number in `licences`, label, first_word (from 0)
    and share, 1 if all of its words are there.  A phrase's first_word is exact; that of a
    changed notice may be off by `MOVED` words, and below 0 if the beginning is missing.
    Null and empty texts have no words and no matches; repeated rows give repeated results.
    """
    index = LicenceIndex(licences, word_weights(docs, licences))
    labels = np.array([licence.label for licence in licences])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text", SLICE_BYTES):
            texts = Words(utf8(part["text"]), index.numbers, index.gap)
            number, place, share = index.find(texts)
            # The gap before a text belongs to it: a notice may begin there.
            text = np.searchsorted(texts.starts - index.gap, place, side="right") - 1
            order = np.lexsort((number, place, text))
            number, place, share, text = number[order], place[order], share[order], text[order]
            offsets = np.searchsorted(text, np.arange(part.num_rows + 1)).astype(np.int32)
            columns = [pa.array(number), pa.array(labels[number], pa.string()), pa.array(place - texts.starts[text]), pa.array(share)]
            matches = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(columns, ["licence", "label", "first_word", "share"]))
            yield pa.record_batch([part["doc_id"].cast(pa.int64()), pa.array(texts.lengths), matches], ["doc_id", "n_words", "matches"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id bigint, n_words bigint, matches array<struct<licence:bigint,label:string,first_word:bigint,share:double>>")


def document_licences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences of all documents: where and how often they are named, and all labels.

    `base_labels` come from the licences' names alone, `labels` from versions and
    quoted notices too.  `score` is the greatest share of a licence that was found, 0
    without any.
    """
    named = F.filter("matches", lambda match: match["licence"] < len(NAMES))
    found = licence_matches(read_table(spark, sf_dir, "documents")).withColumn("named", named)

    def listed(column: str) -> F.Column:
        return F.array_join(F.array_sort(F.array_distinct(F.col(f"{column}.label"))), ",")

    return found.select(
        "doc_id", "n_words", F.size("named").cast("long").alias("n_base"), F.array_min("named.first_word").alias("first_word"), F.array_max("named.first_word").alias("last_word"),
        listed("named").alias("base_labels"), listed("matches").alias("labels"), F.coalesce(F.array_max("matches.share"), F.lit(0.0)).alias("score"),
    )

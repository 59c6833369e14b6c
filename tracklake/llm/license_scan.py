"""Finding licence notices in files.

The notices' words make a generalised suffix automaton. Streaming a file through it
gives, at each word, the longest run that some notice holds too. Long runs that follow
one another both in the file and in a notice are chained; a chain that covers enough
of the notice names its licence. Short telling phrases are found exactly.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm import tables
from tracklake.llm.automaton import WordAutomaton
from tracklake.llm.words import plain_words

#: Phrases that alone name a licence, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
#: Customary notices of public licences, and passages that their full texts hold.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
        "non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, "
        "publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form",
    ],
    "mit": [
        "Released under the MIT license",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ],
    "zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, "
        "and to alter it and redistribute it freely, subject to the following restrictions",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ],
    "bsl-1.0": [
        "Distributed under the Boost Software License, Version 1.0",
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
        "accompanying documentation covered by this license",
    ],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "General Public License as published by the Free Software Foundation",
        "The GNU General Public License is a free, copyleft license for software and other kinds of works",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation",
        "This version of the GNU Lesser General Public License incorporates the terms and conditions of version 3 of the "
        "GNU General Public License",
    ],
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
        "Affero General Public License as published by the Free Software Foundation",
        "The GNU Affero General Public License is a free, copyleft license for software and other kinds of works",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
        "The accompanying program is provided under the terms of this Eclipse Public License",
    ],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": [
        "Licensed under CC BY-SA 4.0",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    ],
    "cc-by-nd": [
        "Licensed under CC BY-ND 4.0",
        "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ],
    "cc0": ["To the extent possible under law, the author has waived all copyright and related rights to this work"],
}
LEAST_RUN = 3  # words of a run that a chain may hold
GAP = 8  # words of the file between two runs of a chain, at most
COVERED = 0.75  # share of a notice's words that a chain must cover


def best_of_overlapping(found: list[tuple[int, int, str, float, int]]) -> list[tuple[int, int, str, float]]:
    """Drop each notice where another licence's covers more words of the same place.

    Notices of related licences differ in a word or two, so both are found. ``found``
    holds (first word, last word, label, covered share, covered words).
    """
    best = []
    for first, last, label, share, words in sorted(found, key=lambda f: (-f[4], f)):
        if all(label == other or last < start or end < first or words == most for start, end, other, _, most in best):
            best.append((first, last, label, share, words))
    return sorted(f[:4] for f in best)


class NoticeFinder:
    """The automaton of phrases and notices, and how to chain its runs."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, list[str]]) -> None:
        self.automaton = WordAutomaton()
        rows = [(label, plain_words(text.encode())) for label, texts in notices.items() for text in texts]
        short = [(label, plain_words(text.encode())) for text, label in phrases.items()]
        self.labels = [label for label, _ in rows]
        self.sizes = [len(words) for _, words in rows]
        for n, (_, words) in enumerate([*rows, *short]):
            self.automaton.add(n, words)
        for label, words in short:
            self.automaton.mark(label, words, len(words))
        self.automaton.finish()
        self.places = [[x for x in found if x[0] < len(rows)] for found in self.automaton.places()]

    def scan(self, text: bytes | None) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """(number of words, phrases as (first word, label), notices as (first word, last word, label, covered share))."""
        words = plain_words(text or b"")
        marked, runs = self.automaton.find(words, LEAST_RUN)
        phrases = [(last - width + 1, label) for last, width, labels in marked for label in labels]
        chains: dict[int, list[int]] = {}  # notice: first word, last word, last place in the notice, covered words
        found = []

        def close(notice: int) -> None:
            first, last, _, covered = chains.pop(notice)
            if covered >= COVERED * self.sizes[notice]:
                found.append((first, last, self.labels[notice], covered / self.sizes[notice], covered))

        for last, length, state in runs:
            for notice, place in self.places[state]:
                chain = chains.get(notice)
                if chain and place > chain[2] and last - length - chain[1] <= GAP:
                    new = min(length, place - chain[2], last - chain[1])  # runs may overlap
                    chains[notice] = [chain[0], last, place, chain[3] + new]
                    continue
                if chain:
                    close(notice)
                chains[notice] = [last - length + 1, last, place, length]
        for notice in list(chains):
            close(notice)
        return len(words), phrases, best_of_overlapping(found)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """One row for each row of ``docs``: (doc_id, n_words, phrases, notices).

    ``phrases`` holds (first, label) and ``notices`` (first, last, label, covered), with
    places counted in words from 0. A NULL text has no words. Other columns of
    ``docs`` are neither read nor returned.
    """
    phrase_type = pa.list_(pa.struct([("first", pa.int64()), ("label", pa.string())]))
    notice_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("covered", pa.float64())]))

    def run(batches):
        finder = NoticeFinder(phrases, notices)
        for batch in batches:
            rows = [finder.scan(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array([n for n, _, _ in rows], pa.int64()),
                    pa.array([[{"first": a, "label": x} for a, x in found] for _, found, _ in rows], phrase_type),
                    pa.array([[{"first": a, "last": b, "label": x, "covered": c} for a, b, x, c in found] for _, _, found in rows], notice_type),
                ],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        run,
        f"doc_id {kind}, n_words long, phrases array<struct<first:long,label:string>>, "
        "notices array<struct<first:long,last:long,label:string,covered:double>>",
    )


def report_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document; the score is 1 for a phrase, else the best covered share."""
    found = scan_licenses(tables.read(spark, root, "documents"))
    joined = lambda labels: F.array_join(F.sort_array(F.array_distinct(labels)), ",")
    phrase_labels, notice_labels = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.first").alias("first_word"),
        F.array_max("phrases.first").alias("last_word"),
        joined(phrase_labels).alias("base_labels"),
        joined(F.concat(phrase_labels, notice_labels)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.least(F.lit(1.0), F.coalesce(F.array_max("notices.covered"), F.lit(0.0)))).alias("score"),
    )

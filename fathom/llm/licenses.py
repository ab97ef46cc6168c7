"""Licence scan with a positional index of rare licence words.

A template is a short notice as its words. Each template is indexed under its
rarest words, by their inverse document frequency in the scanned corpus, together
with their positions in it: at more positions than may differ, so that an edited
notice keeps at least one of them. In a document, only the words of this index are looked
up. An occurrence at position i of a word that stands at position j of a template
proposes that the template starts at i - j; there, the document's words are compared
with the template's. A notice counts if most of its words agree and its mandatory
key phrase stands in the document word by word. The short names of the most common
licences are templates whose every word is mandatory.

Defined cases: a NULL text is empty and has no places; notices may overlap; a
notice repeated many times counts at every place. Rows that repeat an id each get
their own result. Other columns are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.frames import stored
from fathom.sources.tables import read_table

#: Everything between words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    label: str
    words: str
    key_phrase: str


#: Names whose every mention counts.
NAMES = (
    Template("gpl", "gnu general public license", "gnu general public license"),
    Template("apache", "apache license", "apache license"),
    Template("cc-by", "cc by", "cc by"),
    Template("mit", "mit license", "mit license"),
)

#: Longer notices as they stand in files. No word may hold the letter k: lower-casing turns the Kelvin sign into it.
NOTICES = (
    Template("gpl-3.0", "licensed under the gnu general public license version 3", "public license version 3"),
    Template("gpl-2.0", "licensed under the gnu general public license version 2", "public license version 2"),
    Template("lgpl", "under the terms of the gnu lesser general public license", "lesser general public license"),
    Template("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source"),
    Template("mpl-2.0", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "copy modify and or distribute"),
)

#: Share of a notice's words that must agree.
MIN_AGREEMENT = 0.8


def words_of(text: Column) -> Column:
    """The lower-case words of a text, in order."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATORS), "")


def document_frequencies(docs: DataFrame) -> tuple[int, dict[str, int]]:
    """Number of documents, and of those that hold each licence word. One row per licence word reaches the driver."""
    vocabulary = sorted({w for t in NAMES + NOTICES for w in t.words.split()})
    found = F.array_distinct(F.filter(words_of(F.col("text")), lambda w: w.isin(vocabulary)))
    counts = docs.select(F.explode(F.concat(found, F.array(F.lit("")))).alias("word")).groupBy("word").count()
    counted = {r["word"]: r["count"] for r in counts.collect()}
    return counted.pop("", 0), counted


def rare_word_index(frequencies: dict[str, int]) -> dict[str, list[tuple[Template, int]]]:
    """Postings: rare word → (template, position of the word in it). The fewest documents mean the highest IDF."""
    index: dict[str, list[tuple[Template, int]]] = {}
    for template in NAMES + NOTICES:
        words = template.words.split()
        least = 1.0 if template in NAMES else MIN_AGREEMENT
        # One position more than may differ: as many as there are sufficient numbers of agreeing words.
        missing = sum(n / len(words) >= least for n in range(1, len(words) + 1))
        for word in sorted(set(words), key=lambda w: (frequencies.get(w, 0), w)):
            if missing <= 0:
                break
            index.setdefault(word, []).extend((template, at) for at, w in enumerate(words) if w == word)
            missing -= words.count(word)
    return index


def _places(words: Column, index: dict) -> Column:
    """Array of (label, start, agreement, named) where a template's words agree."""
    hits = F.filter(F.transform(words, lambda w, i: F.when(w.isin(list(index)), F.struct(w.alias("word"), i.alias("at")))),
                    lambda h: h.isNotNull())

    def proposals(hit: Column) -> Column:
        out = []
        for word, postings in index.items():
            for template, offset in postings:
                theirs = template.words.split()
                start = hit["at"] - offset
                here = F.slice(words, F.greatest(start, F.lit(0)) + 1, len(theirs))
                agree = F.aggregate(F.zip_with(here, F.array(*map(F.lit, theirs)), lambda a, b: a.eqNullSafe(b)),
                                    F.lit(0), lambda n, same: n + same.cast("int")) / F.lit(float(len(theirs)))
                out.append(F.when((hit["word"] == word) & (start >= 0), F.struct(
                    F.lit(template.label).alias("label"), start.cast("long").alias("start"), agree.alias("agreement"),
                    F.lit(template in NAMES).alias("named"))))
        return F.filter(F.array(*out), lambda p: p.isNotNull() & (
            p["agreement"] >= F.when(p["named"], 1.0).otherwise(MIN_AGREEMENT)))

    return F.array_distinct(F.flatten(F.transform(hits, proposals)))


def scan(docs: DataFrame) -> DataFrame:
    """Per document its number of words and the ``places`` (label, start, agreement, named) of licence notices."""
    _, frequencies = document_frequencies(docs)
    index = rare_word_index(frequencies)
    phrases = {t.label: t.key_phrase for t in NOTICES}
    text = F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))
    confirmed = F.array(*[F.when(F.contains(text, F.lit(f" {phrase} ")), F.lit(label))
                          for label, phrase in phrases.items()])
    return (docs.select("doc_id", words_of(F.col("text")).alias("words"))
            .select("doc_id", F.size("words").cast("long").alias("n_words"), "words", _places(F.col("words"), index).alias("found"))
            .withColumn("confirmed", F.when(F.size("found") > 0, confirmed))
            .select("doc_id", "n_words", F.filter("found", lambda p: p["named"] | F.coalesce(
                F.array_contains("confirmed", p["label"]), F.lit(False))).alias("places")))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document names or carries a notice of, and where."""
    found = stored(scan(read_table(spark, data_dir, "documents")), "license-places")
    named = F.filter("places", lambda p: p["named"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(named, lambda p: p["start"])
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), joined(named).alias("base_labels"),
        joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["agreement"])), F.lit(0.0)).alias("score"))

"""Find licence notices in texts by voting on diagonals.

Every pair of neighbouring words is hashed and joined with the word pairs of known notices.  A hit at word ``i`` of a text
and ``j`` of a notice votes for the diagonal ``i - j``, the place where the notice would start.  A whole copy puts all
votes on one diagonal; dropped or added words spread them over neighbouring ones, which are merged.  A span counts if
enough different pairs of the notice are really there.

Only DataFrame functions are used.  Votes are summed before they are shuffled, and the notices are a short constant list.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Phrases whose every place is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Paragraphs of common notices, with their labels; each is found by itself, so that a notice may be quoted in part.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This work is licensed under the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License": "lgpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software": "mit",
    "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, "
    "fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability, "
    "whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software": "mit",
    "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, "
    "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied": "apache",
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY "
    "or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details": "gpl",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. Redistributions in binary form "
    "must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution": "bsd",
    "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties "
    "of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, "
    "special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) "
    "however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, "
    "even if advised of the possibility of such damage": "bsd",
    "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness": "isc",
}
#: Creative Commons licences; the version ends each form, so that none is found within a longer one.
_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
            "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
NOTICES |= {f"{form} {version}": f"cc-{short.lower()}" for short, name in _COMMONS.items() for form in (f"CC {short}", f"Commons {name}") for version in ("1.0", "2.0", "2.5", "3.0", "4.0")}
#: Share of a notice's word pairs that a span must hold.
LEAST_COVER = 0.8
#: Diagonals so far apart still belong to one span.
SHIFT = 3


def words_of(text: Column) -> Column:
    """Words of ASCII letters, digits and any other characters beyond ASCII, with A-Z lower-cased."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _pairs(words: str) -> Column:
    """Hash of each word and the next; the last word has a hash of its own."""
    return F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1)))


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """A row for each word pair: ``pair, template, at, n_pairs, label, base``."""
    texts = [(text, label, base) for known, base in ((phrases, True), (notices, False)) for text, label in known.items()]
    rows = F.array(*(F.struct(F.lit(i).alias("template"), F.lit(text).alias("text"), F.lit(label).alias("label"), F.lit(base).alias("base")) for i, (text, label, base) in enumerate(texts)))
    known = spark.range(1).select(F.inline(rows)).withColumn("words", words_of(F.col("text")))
    return (known.select("template", "label", "base", (F.size("words") - 1).alias("n_pairs"), F.posexplode(_pairs("words")).alias("at", "pair"))
            .where("at < n_pairs"))


def scan_licenses(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licences named in each text.

    Returns ``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score``: the places where a phrase
    stands word for word with the smallest and the largest start, the labels of these, the labels of notices and
    phrases together, and the best share of a notice or phrase that was found.  Null texts count as empty.  Rows equal in
    id and text give one row; rows that share only the id are told apart.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), words_of(F.col(text)).alias("words"))
    pairs = rows.select("doc_id", "text_hash", F.size("words").alias("n_words"), F.posexplode_outer(_pairs("words")).alias("word", "pair"))
    known = F.broadcast(templates(docs.sparkSession, phrases, notices))  # a row for each word of constant notices
    # the first word's row stays without a hit, so that every text is in the result
    hits = pairs.join(known, "pair", "left").where("template IS NOT NULL OR coalesce(word, 0) = 0")
    text_key = ["doc_id", "text_hash"]
    # 64 places of a notice fit into one mask
    masks = [f"found{i}" for i in range(max((len(re.split(r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text)) for text in (*phrases, *notices)), default=0) // 64 + 1)]
    n_found = sum((F.bit_count(m) for m in masks[1:]), F.bit_count(masks[0]))
    notice = ["template", "label", "base", "n_pairs", "start", *masks, "votes"]
    strong = F.col("votes") >= F.least(F.lit(2), "n_pairs")
    diagonals = (hits.groupBy(*text_key, "n_words", "template", "label", "base", "n_pairs", (F.col("word") - F.col("at")).alias("start"))
                 .agg(F.min("word").alias("word"), *(F.expr(f"bit_or(if(at div 64 = {i}, shiftleft(1L, at % 64), 0L))").alias(m) for i, m in enumerate(masks)))
                 .withColumn("votes", n_found)
                 .where(strong | F.col("template").isNull() | (F.col("word") == 0))
                 .withColumns({c: F.when(strong, F.col(c)) for c in notice}))
    along = Window.partitionBy(*text_key, "template").orderBy("start")
    apart = F.coalesce(F.col("start") - F.lag("start").over(along) > SHIFT, F.lit(True)).cast("int")
    whole = F.when(F.col("base") & (F.col("votes") == F.col("n_pairs")), F.col("start"))
    spans = (diagonals.withColumn("apart", apart).withColumn("span", F.sum("apart").over(along))
             .groupBy(*text_key, "n_words", "template", "label", "base", "n_pairs", "span")
             .agg(F.count(whole).alias("places"), F.min(whole).alias("first"), F.max(whole).alias("last"), *(F.bit_or(m).alias(m) for m in masks)))
    cover = F.when(F.col("base"), (F.col("places") > 0).cast("double")).otherwise(n_found / F.col("n_pairs"))
    listed = lambda holds: F.array_join(F.array_sort(F.collect_set(F.when(holds, F.col("label")))), ",")
    return (spans.withColumn("cover", F.coalesce(cover, F.lit(0.0)))
            .groupBy(*text_key)
            .agg(F.max("n_words").cast("bigint").alias("n_words"), F.sum("places").alias("n_base"), F.min("first").cast("bigint").alias("first_word"),
                 F.max("last").cast("bigint").alias("last_word"), listed(F.col("places") > 0).alias("base_labels"),
                 listed(F.col("cover") >= LEAST_COVER).alias("labels"), F.max("cover").alias("score"))
            .drop("text_hash"))

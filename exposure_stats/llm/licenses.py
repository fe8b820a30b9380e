"""Licence notices in texts, found by a trained paragraph classifier.

A logistic regression on single words and word pairs tells licence families apart. It is trained
on notices built from the families' names, on the wording of licence texts, which need not name
themselves, and on paragraphs that belong to no family: notices of other licences, mentions of the
same names without a licence, and all paragraphs of the corpus with such words. A part of all these is
kept out of the training. A family is only reported when its probability reaches a limit that
hardly any paragraph of that part reaches wrongly; below it the class is unknown. A prediction
counts as confirmed when enough of the words that identify the family's notice are in the
paragraph, too.

Lines between blank lines are one paragraph if they hold the wording of a licence text, which may
run over several lines; all other lines are paragraphs of their own. Lines without a word of a
licence's name and without a legal term of licence texts leave before they are classified. Null and
empty texts have no paragraphs. Repeated rows and lines are each reported. Other columns are
ignored, whatever their names. Only DataFrame, SQL and Spark ML functions touch the corpus.
"""

from __future__ import annotations

import re
from itertools import product

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from exposure_stats.session import checkpoint_dir

UNKNOWN = "unknown"
#: Built examples that all learned paragraphs of the corpus together weigh as much as, at most. Without
#: it, the licence families would vanish beside a large corpus.
CORPUS_WEIGHT = 1000
#: Share of paragraphs of no family, built ones and those of the corpus each, that may reach the limit.
FALSE_SHARE = 0.001
#: Share of a family's identifying words that confirms a prediction.
CONFIRMED = 0.6

# Names that notices use for the licences of each family; the first one identifies the family.
FAMILIES = {
    "MIT": ["MIT License", "MIT licence", "terms of the MIT license"],
    "Apache": ["Apache License, Version 2.0", "Apache 2.0 license", "Apache License"],
    "BSD": ["BSD License", "BSD 3-Clause License", "2-clause BSD license"],
    "GPL": ["GNU General Public License", "GNU General Public License, version 3", "GPL", "GPLv3", "GNU GPL version 2"],
    "LGPL": ["GNU Lesser General Public License", "LGPL", "GNU LGPL version 2.1"],
    "AGPL": ["GNU Affero General Public License", "AGPL", "GNU AGPL version 3"],
    "MPL": ["Mozilla Public License", "Mozilla Public License, version 2.0", "MPL 2.0"],
    "CC BY": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC-BY"],
    "CC BY-SA": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike License", "CC-BY-SA"],
    "CC BY-NC": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial License", "CC-BY-NC"],
    "CC BY-ND": ["CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives License", "CC-BY-ND"],
    "CC0": ["CC0 1.0", "CC0 1.0 Universal Public Domain Dedication", "CC0"],
    "Unlicense": ["Unlicense", "public domain under the Unlicense"],
    "ISC": ["ISC License", "terms of the ISC license"],
}
# Sentences of the licence texts and of the notices they ask for.
WORDINGS = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal in the Software without restriction",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
        "of the Software.",
        "The Software is provided as is, without warranty of any kind, express or implied, including but not limited to "
        "the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    ],
    "Apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        "distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
        "products derived from this software without specific prior written permission.",
        "This software is provided by the copyright holders and contributors as is and any express or implied "
        "warranties, including, but not limited to, the implied warranties of merchantability and fitness for a "
        "particular purpose are disclaimed.",
    ],
    "GPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ],
    "LGPL": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
        "General Public License as published by the Free Software Foundation",
    ],
    "AGPL": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
        "General Public License as published by the Free Software Foundation",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0": [
        "The person who associated a work with this deed has dedicated the work to the public domain by waiving all "
        "of his or her rights to the work worldwide under copyright law",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source "
        "code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "The software is provided as is and the author disclaims all warranties with regard to this software including "
        "all implied warranties of merchantability and fitness.",
    ],
}
# Licences of no family above.
OTHER_LICENCES = [
    "GNU Free Documentation License",
    "Eclipse Public License 2.0",
    "Common Public License",
    "Mozilla trademark license",
    "Artistic License 2.0",
    "Boost Software License 1.0",
    "zlib License",
    "European Union Public Licence",
    "Common Development and Distribution License",
    "SIL Open Font License",
    "Open Database License",
    "Creative Archive Licence",
    "Microsoft Public License",
    "Python Software Foundation License",
    "PostgreSQL License",
    "Academic Free License",
    "Server Side Public License",
    "Business Source License",
    "end user license agreement",
    "commercial licence of the vendor",
]
#: Legal terms, at least one of which stands in every sentence of ``WORDINGS``.
LEGAL_TERMS = "copyright copyrights disclaimer merchantability redistribute redistribution redistributions software sublicense warranties".split()
#: Words at the start of such a sentence by which it is found.
OPENING = 5
# Wordings around the name.
NOTICES = [
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the {}",
    "This file is made available under the terms of the {}; see the LICENSE file for details.",
    "SPDX-License-Identifier: {}",
    "You may use this code under the {}, without warranty of any kind.",
]
# Names of families that also name other things, and sentences about those.
NAMES_OF_OTHERS = ["MIT", "Apache", "BSD", "ISC", "GNU", "Mozilla", "Creative Commons"]
MENTIONS = [
    "He studied at {}.",
    "{} published a report last year.",
    "We met people from {} at the conference.",
    "The history of {} fills a book.",
    "{}",
    "A talk by {} follows in the afternoon.",
]
# The same words in other senses.
NO_LICENCE = [
    "The driver lost the license after the accident.",
    "The general opened the public meeting at the university of MIT.",
    "The Apache helicopter landed on the field, version 2 of the report says.",
    "Creative people share common ground in the commons.",
    "A gnu is a large antelope of the open plains.",
    "The public library released the new version of the catalogue.",
    "All rights reserved.",
    "Permission to enter the building is granted to visitors.",
    "Attribution of the painting to the master is disputed.",
    "The terms of the agreement are available under seal.",
    "Copies went cc to the general manager by mail.",
    "No warranty is given for the used car.",
]
# Words too general to say anything about a licence; paragraphs with only these are unknown.
GENERAL = (
    "a all and any are available by code details distributed file for in is it kind made may no of on or "
    "released see software terms the this to under use version without work you"
).split()
_WORD = r"[a-z0-9][a-z0-9+]*"


def terms(paragraph: Column) -> Column:
    """Lower-case words of a paragraph but the general ones, and pairs of those that follow each other."""
    spelled = F.replace(F.lower(paragraph), F.lit("licence"), F.lit("license"))
    words = F.regexp_extract_all(spelled, F.lit(f"({_WORD})"))
    words = F.filter(words, lambda w: ~w.isin(*GENERAL))
    pairs = F.zip_with(words, F.slice(words, 2, 2**31 - 1), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, F.filter(pairs, lambda pair: pair.contains(" ")))


def examples(spark: SparkSession) -> DataFrame:
    """``family, paragraph, kept_out``: built examples; those kept out serve to calibrate the limit."""
    rows = [
        (family, text.format(name), at % 4 == 3)
        for family, names in FAMILIES.items()
        for name, (at, text) in product(names, enumerate(NOTICES))
    ]
    for family, texts in WORDINGS.items():
        # Lines may hold only a part of a sentence.
        parts = [" ".join(half) for text in texts for half in (text.split()[:12], text.split()[12:]) if half]
        rows += [(family, text, False) for text in [*texts, " ".join(texts), *parts]]
    rows += [(UNKNOWN, text.format(name), at % 3 == 2) for (at, name), text in product(enumerate(OTHER_LICENCES), NOTICES)]
    rows += [(UNKNOWN, text.format(name), at % 3 == 2) for name, (at, text) in product(NAMES_OF_OTHERS, enumerate(MENTIONS))]
    rows += [(UNKNOWN, text, at % 3 == 2) for at, text in enumerate(NO_LICENCE)]
    return spark.createDataFrame(rows, "family string, paragraph string, kept_out boolean")


def paragraphs(docs: DataFrame, pattern: str | None = None) -> DataFrame:
    """``doc_id, place, paragraph``: the lines of every text, or those that match ``pattern``."""
    lines = F.transform(
        F.split(F.col("text").cast("string"), "\n"),
        lambda line, at: F.struct((at + 1).alias("place"), line.alias("paragraph")),
    )
    if pattern:
        docs, lines = docs.where(F.col("text").rlike(pattern)), F.filter(lines, lambda x: x["paragraph"].rlike(pattern))
    return docs.select("doc_id", F.inline(lines)).where("trim(paragraph) != ''")


def licence_wording() -> str:
    """Pattern of the openings of licence sentences, which may be broken over commented lines."""
    texts = [text for texts in WORDINGS.values() for text in texts]
    openings = {r"[^a-z0-9]+".join(re.findall(_WORD, text.lower())[:OPENING]) for text in texts}
    return rf"(?i)(?<![a-z0-9])(?:{'|'.join(sorted(openings))})(?![a-z0-9])"


def candidates(docs: DataFrame) -> DataFrame:
    """``doc_id, place, paragraph``: paragraphs that hold wording of a licence text or words of a licence's name."""
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    worded = F.coalesce(F.col("text").rlike(licence_wording()), F.lit(False))
    # Each part but the first begins with the blank line before it.
    parts = docs.where(worded).withColumn("row", F.monotonically_increasing_id())
    parts = parts.select(
        "doc_id",
        "row",
        F.posexplode(F.split("text", r"(?<=\n)(?=[ \t\r]*\n)")).alias("part", "text"),
    )
    before = Window.partitionBy("row").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    breaks = F.length("text") - F.length(F.replace("text", F.lit("\n")))
    parts = parts.withColumn("lines_before", F.coalesce(F.sum(breaks).over(before), F.lit(0)).cast("int"))
    whole = F.col("text").rlike(licence_wording())
    blank = F.col("text").rlike(r"\A[ \t\r]*\n").cast("int")
    texts = parts.where(whole).select(
        "doc_id",
        (F.col("lines_before") + blank + 1).alias("place"),
        F.regexp_replace("text", r"\A[ \t\r]*\n|\n\z", "").alias("paragraph"),
    )
    lines = paragraphs(parts.where(~whole).withColumn("doc_id", F.struct("doc_id", "lines_before")), telling_words())
    lines = lines.select("doc_id.doc_id", (F.col("place") + F.col("doc_id.lines_before")).alias("place"), "paragraph")
    return paragraphs(docs.where(~worded), telling_words()).unionByName(texts).unionByName(lines)


def telling_words() -> str:
    """Pattern of legal terms and of the words that occur in licence names and are not general."""
    names = " ".join(name for names in FAMILIES.values() for name in names).lower()
    split = "".join(c if c.isalnum() else " " for c in names).split()
    words = {word for word in split if word not in GENERAL and not word.isdigit() and len(word) > 2 or word == "cc"}
    return rf"(?i)(?<![a-z0-9])(?:{'|'.join(sorted(words.union(LEGAL_TERMS)))})(?![a-z0-9])"


def licence_names() -> str:
    """Pattern of whatever names a licence: the word itself, or a name that stands for one."""
    names = {re.escape(name.lower()) for names in FAMILIES.values() for name in names}
    return rf"(?i)licen[cs]|(?<![a-z0-9])(?:{'|'.join(sorted(names))})(?![a-z0-9])"


def fit(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier and the probability from which a family is believed.

    All paragraphs of ``docs`` that use words of licences without naming one take part, half of them in
    the training and half in the limit. Equal ones, as the classifier sees them, are counted together.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    built = examples(spark).withColumn("terms", terms(F.col("paragraph")))
    # Words of plain corpus text would be features without a meaning: the vocabulary is that of built examples.
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True).fit(built.where("not kept_out"))
    others = paragraphs(docs.where(~F.col("text").rlike(licence_wording())), telling_words())
    others = others.where(~F.col("paragraph").rlike(licence_names())).select(
        F.lit(UNKNOWN).alias("family"),
        (F.pmod(F.xxhash64("doc_id", "place"), F.lit(2)) == 1).alias("kept_out"),
        terms(F.col("paragraph")).alias("terms"),
    )
    kinds = ["family", "kept_out", "features"]
    others = vocabulary.transform(others).groupBy(*kinds).agg(F.count("*").alias("paragraphs")).checkpoint()
    total = others.where("not kept_out").agg(F.sum("paragraphs")).first()[0] or 1
    built = vocabulary.transform(built).select(*kinds, F.lit(1).cast("long").alias("paragraphs"))
    weight = F.col("paragraphs") * F.lit(min(1.0, CORPUS_WEIGHT / total))
    learned = built.withColumn("weight", F.lit(1.0)).unionByName(others.withColumn("weight", weight)).where("not kept_out")
    families = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(built)
    regression = LogisticRegression(regParam=1e-3, elasticNetParam=0.2, maxIter=100, weightCol="weight")
    model = PipelineModel([families, vocabulary, regression.fit(families.transform(learned))])

    wrong = built.withColumn("built", F.lit(True)).unionByName(others.withColumn("built", F.lit(False)))
    wrong = likeliest(wrong.where(F.col("kept_out") & (F.col("family") == UNKNOWN)).drop("family"), model)
    # Near probabilities are counted together, so that a corpus of any size leaves a short list.
    wrong = wrong.groupBy("built", F.floor(F.col("probability") * 10000)).agg(
        F.max("probability").alias("probability"), F.sum("paragraphs").alias("paragraphs")
    )
    limits = wrong.groupBy("built").agg(F.percentile("probability", 1 - FALSE_SHARE, F.col("paragraphs")).alias("limit"))
    return model, limits.agg(F.max("limit")).first()[0]


def classified(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """``rows`` (with ``terms``) with the likeliest ``family`` that is not unknown and its ``probability``."""
    return likeliest(model.stages[1].transform(rows), model).drop("features")


def likeliest(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """As :func:`classified`, for rows that have their ``features`` already."""
    labels = model.stages[0].labels
    named = [F.struct(vector_to_array("probability")[i].alias("p"), F.lit(x).alias("f")) for i, x in enumerate(labels) if x != UNKNOWN]
    best = F.array_max(F.array(*named))
    kept = [F.col(name) for name in rows.columns]
    return model.stages[2].transform(rows).select(*kept, best["f"].alias("family"), best["p"].alias("probability"))


def template_share(words: Column, family: Column) -> Column:
    """Largest share of the identifying words of one of the family's names or sentences that a paragraph has."""
    templates = F.lit(None).cast("double")
    for name, forms in FAMILIES.items():
        shares = []
        for form in forms + WORDINGS.get(name, []):
            clean = "".join(c if c.isalnum() or c == "+" else " " for c in form.lower()).split()
            own = F.array(*[F.lit(word) for word in dict.fromkeys(clean) if word not in GENERAL])
            shares.append(F.size(F.array_intersect(words, own)) / F.size(own))
        templates = F.when(family == name, F.greatest(*shares)).otherwise(templates)
    return templates


def scan(docs: DataFrame) -> DataFrame:
    """Licence notices: ``doc_id, place`` (first line, from 1), ``paragraph, family, probability, confirmed``.

    Paragraphs that speak of a licence whose family cannot be told are returned as unknown.
    """
    model, limit = fit(docs)
    found = candidates(docs).withColumn("terms", terms(F.col("paragraph")))
    found = classified(found, model)
    believed = F.col("probability") > limit
    share = template_share(F.col("terms"), F.col("family"))
    return found.where(believed | F.col("paragraph").rlike(r"(?i)\blicen[cs]")).select(
        "doc_id",
        "place",
        "paragraph",
        F.when(believed, F.col("family")).otherwise(UNKNOWN).alias("family"),
        "probability",
        (believed & (share >= CONFIRMED)).alias("confirmed"),
    )

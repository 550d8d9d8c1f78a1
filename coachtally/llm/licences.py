"""Licence detection for every file in a directory tree, using only DataFrame operations.

Notices and licence files are matched to templates by the cosine similarity of sparse TF-IDF vectors
over unigrams and bigrams. An unmatched file inherits from the nearest ancestor directory that has
a licence file, found by joining each directory's ancestors to those directories.
"""

import json
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coachtally.functions.flags import any_of
from coachtally.llm.expressions import evaluate_once, text_or_empty
from coachtally.llm.licence_texts import RIGHTS_RESERVED, STANDARD_TEMPLATES
from coachtally.operators.joins import lookup_join
from coachtally.sources.storage import materialize

UNRECOGNISED = "NOASSERTION"
# A passage is a candidate notice if it contains one of these keywords (case-insensitive).
CUES = (
    "licen",
    "copyright",
    "rights reserved",
    "released under",
    "permission",
    "redistribution",
    "cc0",
)

_LICENCE_FILE = (
    r"(?i)^((un)?licen[cs]e|copying)([-_][^.]*(\.\d+)*)?(\.(txt|md|rst|lesser))?$"
)
_COMMENT_BLOCK_OR_LINE = r"(?m)(?:^[ \t]*+(?:[#*;%]|//|/\*|--).*+\r?+\n?+)++|^.++"
_BLANK_LINES = r"\n[ \t\r]*+\n"
_SENTENCE_END = rf"""[.!?]["')]*+\s|{_BLANK_LINES}"""
_TOKEN = r"\d++(?:\.\d++)?|\p{L}++"
_NOTICE_KEY = ["file", "notice"]
_ANCHOR_WORDS = 3
_Anchors = dict[str, list[tuple[int, int]]]


def scan_licences(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = STANDARD_TEMPLATES,
    min_cosine: float = 0.7,
) -> DataFrame:
    """Map each `(doc_id, path, text)` to `(doc_id, path, licence, cosine, origin, declared_in)`.

    The full text is searched for notices, since headers often follow a shebang or end a page. Every
    line, comment block, sentence and paragraph with a keyword from `CUES` is scored, as is every
    word span that aligns with a template, regardless of line wrapping or surrounding text. A
    licence file is also scored as a whole. The best match is kept, with ties broken by identifier;
    "all rights reserved" applies only if no other licence matches. An unmatched licence file
    declares `NOASSERTION`, which blocks inheritance from higher directories.

    `origin` is "notice", "licence file", "inherited" or "none", and `declared_in` is the path of
    the declaring file. A null text has no notice, and a null path inherits nothing. Every row is
    returned, including those with null or duplicate ids and paths. Other columns are ignored.

    Args:
        templates: `(identifier, text)` pairs. Document frequencies are computed over their
            licences, so a file's match does not depend on what else is scanned.
    """
    path_parts = F.array_remove(F.split("path", "/"), "")
    parsed_files = files.select(
        "doc_id",
        "path",
        text_or_empty("text").alias("text"),
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))).alias(
            "steps"
        ),
        F.try_element_at(path_parts, F.lit(-1))
        .rlike(_LICENCE_FILE)
        .eqNullSafe(True)
        .alias("declares"),
    )
    anchors = _build_anchors(files.sparkSession, templates)
    # This is the only full-text scan. Later steps read only the extracted notices.
    file_notices = parsed_files.select(
        F.struct("doc_id", "path", F.xxhash64("text").alias("text_hash")).alias("file"),
        F.array_join("steps", "/").alias("directory"),
        "declares",
        _extract_notices(F.col("text"), F.col("declares"), anchors).alias("notices"),
    )
    file_notices = materialize(file_notices, "notices")
    matches = _find_best_matches(
        file_notices, _build_template_index(files.sparkSession, templates), min_cosine
    )
    fallback_match = F.when(
        F.col("declares"), _match_struct(F.lit(UNRECOGNISED), F.lit(0.0))
    )
    file_matches = file_notices.drop("notices").join(matches, "file", "left")
    file_matches = materialize(
        file_matches.withColumn("match", F.coalesce("match", fallback_match)),
        "own-licences",
    )

    with_inherited = lookup_join(
        file_matches,
        _find_nearest_declarations(file_matches),
        "directory",
        "left",
        row_id="file",
        sized_like=file_matches,
    )
    resolved_match = F.coalesce("match", "declared")
    origin = (
        F.when(F.col("declares"), "licence file")
        .when(F.col("match").isNotNull(), "notice")
        .when(F.col("declared").isNotNull(), "inherited")
        .otherwise("none")
    )
    return with_inherited.select(
        "file.doc_id",
        "file.path",
        resolved_match.licence.alias("licence"),
        F.abs(resolved_match.minus_cosine).alias("cosine"),
        origin.alias("origin"),
        resolved_match.path.alias("declared_in"),
    )


def _extract_notices(
    text: Column, is_licence_file: Column, anchors: _Anchors
) -> Column:
    def has_keyword(passage: Column) -> Column:
        return evaluate_once(
            F.lower(passage), lambda lower: any_of(map(lower.contains, CUES))
        )

    passages = F.concat(
        F.regexp_extract_all(text, F.lit(_COMMENT_BLOCK_OR_LINE), 0),
        F.split(text, _SENTENCE_END),
        F.split(text, _BLANK_LINES),
    )
    candidates = F.concat(
        F.filter(passages, has_keyword), _extract_aligned_spans(text, anchors)
    )
    full_text = F.when(is_licence_file, F.array(text)).otherwise(F.array())
    return F.when(has_keyword(text), F.array_union(full_text, candidates)).otherwise(
        full_text
    )


def _build_anchors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> _Anchors:
    """Map each template n-gram containing a keyword to `(word offset, template length)` pairs."""
    texts = F.lit([text for _, text in templates])
    alignments = defaultdict(set)
    for words in (
        spark.range(1).coalesce(1).select(F.transform(texts, _tokenize)).first()[0]
    ):
        for offset in range(len(words) - _ANCHOR_WORDS + 1):
            phrase = " ".join(words[offset : offset + _ANCHOR_WORDS])
            if any(keyword in phrase for keyword in CUES):
                alignments[phrase].add((offset, len(words)))
    return {phrase: sorted(pairs) for phrase, pairs in alignments.items()}


def _extract_aligned_spans(text: Column, anchors: _Anchors) -> Column:
    """Extract the word spans that align with a template at each anchor phrase in the text."""
    alignments = F.from_json(
        F.lit(json.dumps(anchors)), "map<string, array<array<int>>>"
    )
    first_words = sorted({phrase.split()[0] for phrase in anchors})

    def extract_spans(words: Column) -> Column:
        def join_words(start: Column, length: Column | int) -> Column:
            return F.array_join(F.slice(words, start + 1, length), " ")

        def align_span(position: Column, alignment: Column) -> Column:
            start = F.least(position - alignment[0], F.size(words) - alignment[1])
            return join_words(F.greatest(start, F.lit(0)), alignment[1])

        def get_spans_at(word: Column, position: Column) -> Column:
            phrase = join_words(position, _ANCHOR_WORDS)
            is_anchor = word.isin(first_words) & phrase.isin(list(anchors))
            return F.when(
                is_anchor,
                F.transform(
                    alignments[phrase],
                    lambda alignment: align_span(position, alignment),
                ),
            )

        return F.flatten(F.array_compact(F.transform(words, get_spans_at)))

    return evaluate_once(_tokenize(text), extract_spans)


def _tokenize(text: Column) -> Column:
    normalized = F.replace(F.lower(text), F.lit("licenc"), F.lit("licens"))
    return F.regexp_extract_all(normalized, F.lit(_TOKEN), 0)


def _extract_terms(text: Column) -> Column:
    """Return the unigrams and bigrams of a text's words and version numbers."""

    def add_bigrams(words: Column) -> Column:
        bigrams = F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
        return F.concat(words, F.array_compact(bigrams))

    return evaluate_once(_tokenize(text), add_bigrams)


def _build_template_index(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Build an inverted index `(term, idf, postings)` of the templates' unit TF-IDF vectors."""
    licences, texts = (F.lit(list(column)) for column in zip(*templates))
    term_counts = (
        spark.range(1)
        .coalesce(1)
        .select(F.posexplode(texts).alias("template", "text"))
        .select(
            "template",
            licences[F.col("template")].alias("licence"),
            F.explode(_extract_terms(F.col("text"))).alias("term"),
        )
        .groupBy("template", "licence", "term")
        .count()
    )
    doc_freq = F.size(F.collect_set("licence").over(Window.partitionBy("term")))
    idf = 1 + F.log(len({licence for licence, _ in templates}) / doc_freq)
    weight = (1 + F.log("count")) * F.col("idf")
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    index = (
        term_counts.withColumn("idf", idf)
        .withColumn("unit_weight", weight / norm)
        .groupBy("term", "idf")
        .agg(
            F.collect_list(F.struct("template", "licence", "unit_weight")).alias(
                "postings"
            )
        )
    )
    return materialize(index, "licence-templates")


def _find_best_matches(
    file_notices: DataFrame, index: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best `(file, match)` for each file with a notice scoring at least `min_cosine`.

    The notice texts are shuffled once, by file, and all aggregations reuse that partitioning.
    """
    term_counts = (
        file_notices.select("file", F.posexplode("notices").alias("notice", "text"))
        .repartition("file")
        .distinct()
        .select(*_NOTICE_KEY, F.explode(_extract_terms(F.col("text"))).alias("term"))
        .groupBy(*_NOTICE_KEY, "term")
        .count()
    )
    # Out-of-vocabulary terms are mostly names and years, so they get the minimum IDF.
    weight = (1 + F.log("count")) * F.coalesce("idf", F.lit(1.0))
    norm = F.sqrt(F.sum(weight * weight).over(Window.partitionBy(_NOTICE_KEY)))
    return (
        lookup_join(term_counts, index, "term", "left", row_id="file")
        .withColumn("weight", weight / norm)
        .select(*_NOTICE_KEY, "weight", F.inline("postings"))
        .groupBy(*_NOTICE_KEY, "template", "licence")
        .agg(F.round(F.sum(F.col("weight") * F.col("unit_weight")), 9).alias("cosine"))
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("file")
        .agg(F.min(_match_struct(F.col("licence"), F.col("cosine"))).alias("match"))
    )


def _match_struct(licence: Column, cosine: Column) -> Column:
    """Build a match struct for the current file, ordered so that better matches sort first."""
    return F.struct(
        licence.isin(RIGHTS_RESERVED, UNRECOGNISED).alias("grants_nothing"),
        (-cosine).alias("minus_cosine"),
        licence.alias("licence"),
        F.col("file.path").alias("path"),
    )


def _find_nearest_declarations(file_matches: DataFrame) -> DataFrame:
    """Return `(directory, declared)`: the best match of the nearest licence files at or above it."""
    declarations = (
        file_matches.filter("declares")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min("match").alias("declared"))
    )
    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    ancestors = (
        file_matches.select("directory")
        .distinct()
        .withColumn("depth", F.explode(depths))
        .withColumn("ancestor", F.expr("substring_index(directory, '/', depth)"))
    )
    candidates = lookup_join(
        ancestors, declarations, "ancestor", row_id="directory", sized_like=file_matches
    )
    return candidates.groupBy("directory").agg(
        F.max_by("declared", "depth").alias("declared")
    )

"""License scanning with a positional index of rare words, using only DataFrame operations.

The first pass computes the inverse document frequency (IDF) of the template words over the whole
corpus. Each template is indexed by the rarest words in its key phrases, with their offsets. The second
pass joins each document's rare words to these postings, and each hit votes for a template start position.
Where all of a template's postings agree, its key phrases are verified and the matching words are
weighted by IDF. Indexed words are required for a match, so the index causes no false negatives.

Only votes are shuffled, never full texts. The index is broadcast, as its size is bounded by the templates.
"""

import math
import string
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_intersect,
    bit_or,
    broadcast,
    col,
    collect_list,
    count_if,
    explode,
    first,
    forall,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from deskpulse.llm.license_templates import (
    BASE_PHRASES,
    NOTICES,
    WORD_PATTERN,
    Template,
)
from deskpulse.llm.tables import select_document_texts


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = (*BASE_PHRASES, *NOTICES),
    rare_words: int = 2,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and ``matches`` (sorted by position) for each input row.

    Each match has a ``start`` (the zero-based word offset of its first key phrase), a ``label``, and a
    ``score`` of at least ``min_score``: the IDF-weighted fraction of template words found at their expected
    positions. All matches are reported, including overlapping ones, regardless of text length. Null and
    empty texts have no words and no matches. Null and duplicate ids pass through, an empty table produces
    an empty result, and other columns are ignored.
    """
    lowercase_text = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    tokenized_docs = select_document_texts(docs).select(
        "doc_id",
        xxhash64("text").alias("version"),
        regexp_extract_all(lowercase_text, lit(WORD_PATTERN), 0).alias("words"),
    )
    idf = inverse_document_frequencies(
        tokenized_docs,
        sorted({word for template in templates for word in template.words}),
    )
    indexed_offsets = [
        sorted(t.key_offsets, key=lambda offset: -idf[t.words[offset]])[:rare_words]
        for t in templates
    ]
    candidates = _generate_votes(tokenized_docs, templates, indexed_offsets).groupBy(
        "doc_id", "version", "n_words", "template", "origin"
    )
    candidates = candidates.agg(
        bit_or("vote").alias("votes"),
        first("found", True).alias("found"),
        count_if("is_head").alias("copies"),
    )
    joined_df = candidates.join(
        broadcast(
            _build_templates_df(docs.sparkSession, templates, indexed_offsets, idf)
        ),
        "template",
        "left",
    )
    doc_matches = joined_df.groupBy("doc_id", "version", "n_words").agg(
        sort_array(collect_list(_verify_match(min_score))).alias("matches"),
        F.sum("copies").alias("copies"),
    )
    exploded_df = doc_matches.withColumn("copy", explode(sequence(lit(1), "copies")))
    return exploded_df.select("doc_id", col("n_words").cast("long"), "matches")


def inverse_document_frequencies(
    tokenized_docs: DataFrame, vocabulary: Sequence[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each vocabulary word from the ``words`` column of all documents."""
    # Append an empty-string sentinel to each document to get the document count in the same pass.
    doc_terms = array_append(array_intersect("words", lit(list(vocabulary))), "")
    counts = dict(
        tokenized_docs.select(explode(doc_terms).alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    return {
        word: 1 + math.log((1 + counts.get("", 0)) / (1 + counts.get(word, 0)))
        for word in vocabulary
    }


def _build_literal_df(spark: SparkSession, rows: Sequence[Mapping]) -> DataFrame:
    records = [
        struct(*[lit(value).alias(name) for name, value in row.items()]) for row in rows
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*records)))


def _build_templates_df(
    spark: SparkSession,
    templates: Sequence[Template],
    indexed_offsets: Sequence[Sequence[int]],
    idf: Mapping[str, float],
) -> DataFrame:
    template_rows = [
        {
            "template": template_id,
            "label": template.label,
            "wording": template.words,
            "weights": [idf[word] for word in template.words],
            "key_offsets": template.key_offsets,
            "all_votes": (1 << len(indexed_offsets[template_id])) - 1,
        }
        for template_id, template in enumerate(templates)
    ]
    return _build_literal_df(spark, template_rows)


def _generate_votes(
    tokenized_docs: DataFrame,
    templates: Sequence[Template],
    indexed_offsets: Sequence[Sequence[int]],
) -> DataFrame:
    """Return one row per posting of each rare word in a document, plus one ``is_head`` sentinel row per document.

    The vote for a template's rarest word also includes ``found``, the document words aligned with the template.
    """
    postings = [
        {
            "word": t.words[offset],
            "template": template_id,
            "offset": offset,
            "length": len(t.words),
            "vote": 1 << rank,
        }
        for template_id, t in enumerate(templates)
        for rank, offset in enumerate(indexed_offsets[template_id])
    ]
    words_df = tokenized_docs.select(
        "*", posexplode_outer(array_append("words", "")).alias("position", "word")
    )
    rare_words_df = words_df.filter(
        col("word").isin("", *{posting["word"] for posting in postings})
    )
    origin = col("position") - col("offset")
    aligned_words = F.slice(
        "words", greatest(origin, lit(0)) + 1, col("length") + least(origin, lit(0))
    )
    return rare_words_df.join(
        broadcast(_build_literal_df(tokenized_docs.sparkSession, postings)),
        "word",
        "left",
    ).select(
        "doc_id",
        "version",
        size("words").alias("n_words"),
        (col("word") == "").alias("is_head"),
        "template",
        "vote",
        origin.alias("origin"),
        when(col("vote") == 1, aligned_words).alias("found"),
    )


def _verify_match(min_score: float) -> Column:
    """Return a candidate's match struct, or null if it lacks a vote or key phrase or scores below ``min_score``."""

    def matches_at(offset: Column) -> Column:
        return get("found", offset + least("origin", lit(0))).eqNullSafe(
            get("wording", offset)
        )

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    matched_weights = transform(
        "weights", lambda weight, offset: weight * matches_at(offset).cast("int")
    )
    score = sum_weights(matched_weights) / sum_weights(col("weights"))
    is_match = (
        (col("votes") == col("all_votes"))
        & forall("key_offsets", matches_at)
        & (score >= min_score)
    )
    start = (col("origin") + get("key_offsets", 0)).cast("long")
    return when(is_match, struct(start.alias("start"), "label", score.alias("score")))

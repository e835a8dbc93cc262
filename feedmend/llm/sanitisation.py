"""Mask personal data (PII) and the terms that could re-identify it, using only built-in Spark functions.

The protected entities are the email addresses, IP addresses, card numbers and phone numbers defined in ``identifiers``.
Masking an entity is not enough if a nearby term, such as its owner's surname, rarely occurs elsewhere. Following
Sanchez and Batet (2016), the fraction of an entity's information disclosed by a term is PMI(entity; term) / IC(entity):

    log(together * num_documents / (with_entity * with_term)) / log(num_documents / with_entity)

All four values are document counts over the whole corpus. The score is 1 if the term occurs only with the entity.

This score alone would flag every rare word that happens to appear near an entity, so the first co-occurrence only makes
a term a candidate. It must also co-occur with the entity in other contexts, more often than chance would explain.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    e,
    every,
    explode,
    factorial,
    format_string,
    least,
    left,
    lit,
    log,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substring_index,
    try_divide,
    upper,
    when,
    xxhash64,
)

from feedmend.llm.corpus import row_key, non_null_text
from feedmend.llm.identifiers import IDENTIFIERS
from feedmend.llm.spans import locate_matches, find_matches, replace_spans
from feedmend.operators.skew import semi_join, lookup
from feedmend.storage.scratch import Scratch, persist_result

TERM = "term"
KINDS = (*(identifier.kind for identifier in IDENTIFIERS), TERM)
REDACTED = "[REDACTED]"

_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
# Entity-to-term document frequency ratio above which an entity is widespread. Affects the join strategy, not results.
_WIDESPREAD_THRESHOLD = 8
# Maximum number of terms in a document's regex alternation. Above this, all its terms are extracted and filtered with a
# join, which gives the same result.
_FEW_TERMS = 256
# Lowercasing a dotted capital I produces this combining dot, and a pattern containing it no longer matches the capital.
_DOT_ABOVE = "\u0307"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds for sanitising terms. A term is a case-insensitive sequence of letters and digits.

    A term co-occurs with an entity when it appears within ``context_words`` words of it. It is sanitised if its
    disclosure score is at least ``max_disclosure`` and the probability that its additional co-occurrences are due to
    chance is at most ``max_chance``. It is then generalised to its first ``stem_chars`` characters if that prefix
    scores below the threshold, and redacted otherwise.

    Co-occurrences with identical contexts, as in duplicate documents, count once. A term contained in the entity
    itself, such as the name in an email address, needs no second co-occurrence. Setting ``max_chance`` to 1 drops that
    requirement for all terms, which protects entities mentioned only once but also masks all rare words near them.
    """

    max_disclosure: float = 0.9
    context_words: int = 10
    max_chance: float = 0.05
    stem_chars: int = 3


def find_personal_data(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` of personal data for each input row.

    Spans are ``(kind, start, end, replacement)`` structs, sorted by start and then by ``KINDS`` order. Offsets are in
    code points, and spans of different identifiers can overlap. A revealing term is flagged throughout any document
    that mentions its entity; other documents are unaffected. Null or empty text has no spans. Each row is evaluated on
    its own text, even if its id is null or duplicated. Duplicate input rows produce duplicate output rows.
    """
    rows = documents.select(row_key(documents).alias("row"))
    joined = rows.join(_spans_by_row(documents, policy), "row", "left")
    return joined.select("row.doc_id", coalesce("spans", array()).alias("spans"))


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Mask the spans from ``find_personal_data`` in ``text``, preserving all rows and columns. Null text stays null."""
    edits = _spans_by_row(documents, policy).select("row", "edits")
    rows = documents.select(
        row_key(documents).alias("row"), struct("*").alias("given")
    ).join(edits, "row", "left")
    text = replace_spans(make_valid_utf8("given.text"), col("edits"))
    return rows.select(col("given").withField("text", text).alias("given")).select(
        "given.*"
    )


def _spans_by_row(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return ``spans`` and ``edits`` for each row with matches. ``edits`` excludes spans contained in earlier ones."""
    texts = documents.select(
        row_key(documents).alias("row"), non_null_text().alias("text")
    )
    with Scratch(documents.sparkSession) as scratch:
        mentions = scratch.keep(_find_mentions(texts, policy))
        entity_spans = mentions.withColumn(
            "replacement", format_string("[%s]", upper("kind"))
        )
        revealing_terms = _find_revealing_terms(texts, mentions, policy, scratch)
        terms_to_mask = scratch.keep(
            _terms_by_row(texts, mentions, revealing_terms, scratch)
        )
        columns = "row", "kind", "start", "end", "replacement"
        spans = entity_spans.select(*columns).union(
            _find_term_spans(texts, terms_to_mask).select(*columns)
        )

        ranked = spans.withColumn("rank", array_position(lit(list(KINDS)), col("kind")))
        preceding_window = (
            Window.partitionBy("row")
            .orderBy("start", "rank")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = ranked.withColumn(
            "exposed",
            col("end") > coalesce(F.max("end").over(preceding_window), lit(0)),
        )
        sortable_span = struct("start", "rank", struct(*columns[1:]).alias("span"))
        by_row = flagged.filter((col("kind") != TERM) | col("exposed")).groupBy("row")
        return persist_result(
            by_row.agg(
                sort_array(collect_list(sortable_span))["span"].alias("spans"),
                sort_array(collect_list(when(col("exposed"), sortable_span)))[
                    "span"
                ].alias("edits"),
            )
        )


def _find_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return the identifier matches that pass validation, each with the ``entity`` it refers to."""
    text = col("text")
    match_arrays = []
    entity_exprs = []
    for kind, hint, pattern, to_entity in IDENTIFIERS:
        kind_matches = find_matches(lit(kind), text, lit(pattern), policy.context_words)
        match_arrays.append(when(text.contains(hint), kind_matches).otherwise(array()))
        entity_exprs.append(
            when(col("kind") == kind, concat(lit(f"{kind}:"), to_entity(col("value"))))
        )
    matches = locate_matches(texts, "row", concat(*match_arrays))
    return matches.withColumn("entity", coalesce(*entity_exprs)).filter(
        "entity IS NOT NULL"
    )


def _fold_case(text_col: str) -> Column:
    """Lowercase the text and normalise Greek final sigma, whose use depends on the characters after the term."""
    return replace(lower(text_col), lit("ς"), lit("σ"))


def _terms(text_col: str) -> Column:
    terms = regexp_extract_all(_fold_case(text_col), lit(f"{_TERM_CHARACTER}++"), 0)
    return explode(array_distinct(terms)).alias(TERM)


def _find_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy, scratch: Scratch
) -> DataFrame:
    """Return ``(entity, term, stem, generalisable, widespread)`` for terms that violate the disclosure policy."""
    num_documents = float(texts.count())
    term_counts = scratch.keep(
        texts.select(_terms("text")).groupBy(TERM).agg(count("*").alias("with_term"))
    )
    entity_counts = (
        mentions.select("entity", "row")
        .distinct()
        .groupBy("entity")
        .agg(count("*").alias("with_entity"))
    )
    context_terms = mentions.select(
        "entity", "row", xxhash64("context").alias("wording"), _terms("context")
    )
    per_row = context_terms.groupBy("entity", TERM, "row").agg(
        F.min("wording").alias("wording")
    )
    per_context = (
        per_row.groupBy("entity", TERM, "wording").count().groupBy("entity", TERM)
    )
    pair_counts = per_context.agg(
        F.sum("count").alias("together"), (count("*") - 1).alias("again")
    )
    pair_stats = lookup(
        lookup(pair_counts, term_counts, [TERM], "inner"),
        entity_counts,
        ["entity"],
        "inner",
    )
    entity_terms = regexp_extract_all(
        substring_index("entity", ":", -1), lit(f"{_TERM_CHARACTER}++"), 0
    )
    candidates = pair_stats.filter(
        (_cooccurrence_probability_bound(num_documents) <= policy.max_chance)
        | array_contains(entity_terms, col(TERM))
    )

    def compute_disclosure(pair_count_col: str, term_count_col: str) -> Column:
        pmi = log(
            col(pair_count_col)
            * num_documents
            / col("with_entity")
            / col(term_count_col)
        )
        return try_divide(pmi, log(num_documents / col("with_entity")))

    stem = left(col(TERM), lit(policy.stem_chars)).alias("stem")
    revealing_terms = candidates.filter(
        compute_disclosure("together", "with_term") >= policy.max_disclosure
    ).select("*", stem)
    # Assume the worst case: a stem is only as frequent as its most frequent term and always accompanies the entity.
    stem_counts = term_counts.groupBy(stem).agg(F.max("with_term").alias("with_stem"))
    is_generalisable = (col("stem") != col(TERM)) & (
        compute_disclosure("with_entity", "with_stem") < policy.max_disclosure
    )
    is_widespread = col("with_entity") > _WIDESPREAD_THRESHOLD * col("with_term")
    return lookup(revealing_terms, stem_counts, ["stem"], "inner").select(
        "entity",
        TERM,
        "stem",
        is_generalisable.alias("generalisable"),
        is_widespread.alias("widespread"),
    )


def _cooccurrence_probability_bound(num_documents: float) -> Column:
    """Return an upper bound on the probability that an independent term and entity co-occur ``again`` more times.

    With m expected co-occurrences, the probability of k or more is at most m^k / k!. For k > 20, k! is replaced by its
    lower bound (k / e)^k.
    """
    observed = col("again")
    expected = (
        (col("with_term") - 1.0) * (col("with_entity") - 1) / max(num_documents - 1, 1)
    )
    factorial_bound = F.pow(expected, observed) / factorial(least(observed, lit(20)))
    stirling_bound = F.pow(expected * e() / observed, observed)
    return least(
        when(observed <= 20, factorial_bound).otherwise(stirling_bound), lit(1.0)
    )


def _terms_by_row(
    texts: DataFrame, mentions: DataFrame, revealing_terms: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return ``(row, term, replacement)`` for terms that reveal one of a document's entities and may occur in it.

    For a widespread entity, such as an address in a common footer, the number of rare context terms grows with its
    document count, so joining on entity alone would be quadratic. Its terms are joined only to documents containing them.
    """
    revealing_terms, counts = scratch.keep_and_measure(
        revealing_terms, widespread=count_if("widespread")
    )
    row_entities = mentions.select("row", "entity").distinct()
    candidates = row_entities.join(revealing_terms.filter("NOT widespread"), "entity")
    if counts["widespread"]:
        rare_terms = revealing_terms.filter("widespread")
        widespread_mentions = scratch.keep(
            semi_join(row_entities, rare_terms, ["entity"])
        )
        row_terms = texts.join(widespread_mentions, "row", "left_semi").select(
            "row", _terms("text")
        )
        candidates = candidates.unionByName(
            row_terms.join(rare_terms, TERM).join(
                widespread_mentions, ["row", "entity"], "left_semi"
            )
        )
    replacement = when(every("generalisable"), concat("stem", lit("*"))).otherwise(
        REDACTED
    )
    return (
        candidates.groupBy("row", TERM, "stem")
        .agg(replacement.alias("replacement"))
        .drop("stem")
    )


def _find_term_spans(texts: DataFrame, terms_to_mask: DataFrame) -> DataFrame:
    """Find the spans of the terms to mask in each text.

    The regex alternation is capped, because listing every term of a long contact list would take quadratic time.
    """
    alternatives = array_join(sort_array(collect_list(TERM)), "|")
    alternation_pattern = concat(
        lit(f"(?<!{_TERM_CHARACTER})(?iu:"),
        alternatives,
        lit(f")(?!{_TERM_CHARACTER})"),
    )
    use_alternation = (count("*") <= _FEW_TERMS) & every(
        ~col(TERM).contains(_DOT_ABOVE)
    )
    pattern = when(use_alternation, alternation_pattern).otherwise(
        f"{_TERM_CHARACTER}++"
    )
    texts_with_pattern = texts.join(
        terms_to_mask.groupBy("row").agg(pattern.alias("pattern")), "row"
    )
    matches = locate_matches(
        texts_with_pattern, "row", find_matches(lit(TERM), col("text"), col("pattern"))
    )
    return matches.withColumn(TERM, _fold_case("value")).join(
        terms_to_mask, ["row", TERM]
    )

"""PII detection and redaction using only built-in Spark functions.

Patterns detect the protected entities: email addresses, IP addresses, card numbers and phone numbers. Masking them is
not enough, because quasi-identifiers in the same text, such as a surname or a street, can reveal them. Following
Sanchez and Batet (2016), "C-sanitized", a term's *disclosure* is the fraction of an entity's information content that
the term conveys:

    disclosure = PMI(entity, term) / IC(entity) = log(p(entity, term) / (p(entity) p(term))) / -log p(entity)

The probabilities are relative document frequencies. A term whose disclosure reaches the threshold is replaced by its
generalization, or redacted if the generalization also reaches the threshold.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.corpus import (
    materialize,
    null_to_empty,
    unique_column_name,
    text_key,
    workspace,
)
from fundloom.llm.expressions import let, find_matches, prefix_scan
from fundloom.llm.identifiers import DETECTORS, Detector
from fundloom.operators.joins import join_summary
from fundloom.sources.parquet import stage

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
TERM_KIND = "term"
REDACTION_PLACEHOLDER = "[REDACTED]"
STEM_CHARS = 3

# Relaxes the upper bound on a disclosing term's frequency so rounding cannot exclude a term exactly at the threshold.
ROUNDING_TOLERANCE_FACTOR = 1 + 1e-6

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, replacement: string>>"


def stem(term: Column) -> Column:
    """Generalize a term to its prefix plus an asterisk, which needs no taxonomy. Return null for short terms."""
    return F.when(
        F.length(term) > STEM_CHARS + 1,
        F.concat(F.substring(term, 1, STEM_CHARS), F.lit("*")),
    )


@dataclass(frozen=True)
class Policy:
    """Detectors and disclosure thresholds for PII redaction.

    A term co-occurs with an entity if both appear in the same text, at any distance, and must do so in at least
    ``min_texts`` distinct texts. The default of 1 is conservative: most people are mentioned only once, and a rare word
    in the same text as their address may be their name. ``broader`` maps a lowercase term to its generalization, or to
    null.
    """

    detectors: Sequence[Detector] = DETECTORS
    max_disclosure: float = 0.8
    min_texts: int = 1
    broader: Callable[[Column], Column] = stem


def find_personal_data(
    documents: DataFrame, policy: Policy = Policy(), output_col: str = "spans"
) -> DataFrame:
    """Add each row's PII spans (``kind``, ``start``, exclusive ``end``, ``replacement``) as ``output_col``.

    Offsets are in code points. Entity spans come first, ordered by detector and then by start, and spans of different
    kinds may overlap. They are followed by every occurrence of a term that discloses one of the document's entities.
    Documents without entities or text have no spans. Duplicate rows are all counted and get the same spans.
    """
    key_col = unique_column_name(documents, "key")
    forms_col = unique_column_name(documents, "forms")
    text = null_to_empty("text")
    entities = _detect_entities(text, policy)
    with workspace(documents.sparkSession, "personal-data") as staging_dir:
        disclosing_forms = materialize(
            _find_disclosing_forms(documents, policy, staging_dir), "disclosing-terms"
        ).toDF(key_col, forms_col)

    def build_spans(detected_entities: Column) -> Column:
        entity_spans = F.transform(
            detected_entities,
            lambda e: _span(e.kind, e.start, e.end, F.format_string("[%S]", e.kind)),
        )
        term_spans = F.when(
            F.col(forms_col).isNotNull(),
            _term_spans(text, detected_entities, F.col(forms_col), policy),
        )
        return F.concat(entity_spans, F.coalesce(term_spans, F.array())).cast(
            SPANS_TYPE
        )

    # Shuffle only the documents that contain an entity.
    with_pii = (
        documents.filter(F.size(entities) > 0)
        .withColumn(key_col, text_key())
        .join(disclosing_forms, key_col, "left")
    )
    without_pii = documents.filter(F.size(entities) == 0).withColumn(
        output_col, F.array().cast(SPANS_TYPE)
    )
    return without_pii.union(
        with_pii.withColumn(output_col, let(entities, build_spans)).drop(
            key_col, forms_col
        )
    )


def redact_personal_data(documents: DataFrame, policy: Policy = Policy()) -> DataFrame:
    """Replace the PII spans in each row's ``text``. Texts without PII, including nulls, are unchanged."""
    spans_col = unique_column_name(documents, "spans")
    with_spans = find_personal_data(documents, policy, spans_col)
    return with_spans.withColumn(
        "text", replace_spans(F.col("text"), F.col(spans_col))
    ).drop(spans_col)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text. A span fully covered by other spans produces no replacement of its own."""

    def apply_replacements(sorted_spans: Column) -> Column:
        def build_segment(gap: Column, span: Column) -> Column:
            return F.concat(
                gap.text, F.when(span.end > gap.start, span.replacement).otherwise("")
            )

        return F.array_join(
            F.zip_with(_gaps(text, sorted_spans), sorted_spans, build_segment), ""
        )

    return F.when(
        F.size(spans) > 0, let(_sort_spans(spans), apply_replacements)
    ).otherwise(text)


def _find_disclosing_forms(
    documents: DataFrame, policy: Policy, staging_dir: str
) -> DataFrame:
    """For each text ``key``, return the terms and generalizations (``forms``) that disclose one of its entities."""
    total_docs = float(documents.count())
    texts = stage(_texts_with_entities(documents, policy), f"{staging_dir}/texts")
    mentions = stage(
        _build_entity_mentions(texts, total_docs, policy), f"{staging_dir}/mentions"
    )

    # Before joining forms to entities, prune the forms that are too frequent to disclose any entity in their text.
    frequency_bounds = mentions.groupBy("key").agg(F.max("ceiling").alias("ceiling"))
    forms = join_summary(texts, frequency_bounds, ["key"]).select(
        "key", "ceiling", F.explode("forms").alias("form")
    )
    is_rare_enough = F.col("with_form") <= F.col("ceiling")
    candidates = join_summary(
        forms, _count_forms(documents, texts, policy), ["form"]
    ).filter(is_rare_enough)
    candidates = stage(candidates.drop("ceiling"), f"{staging_dir}/candidates")

    pairs_by_text = join_summary(candidates, mentions, ["key"]).filter(is_rare_enough)
    cooccurrences = pairs_by_text.groupBy(
        "entity", "form", "with_entity", "with_form"
    ).agg(F.sum("rows").alias("with_both"), F.count("*").alias("texts"))
    mutual_information = F.log(
        F.col("with_both") * total_docs / F.col("with_entity") / F.col("with_form")
    )
    disclosure = F.try_divide(
        mutual_information, F.log(total_docs / F.col("with_entity"))
    )
    disclosing_pairs = cooccurrences.filter(
        (F.col("texts") >= policy.min_texts)
        & (F.round(disclosure, 9) >= policy.max_disclosure)
    )
    disclosing_forms = join_summary(
        pairs_by_text, disclosing_pairs.select("entity", "form"), ["entity", "form"]
    )
    return disclosing_forms.groupBy("key").agg(F.collect_set("form").alias("forms"))


def _texts_with_entities(documents: DataFrame, policy: Policy) -> DataFrame:
    """Return the ``key``, ``entities``, ``forms`` and row count (``rows``) of each distinct text with an entity.

    A term directly adjacent to an entity becomes a separate token once the entity is masked. Forms that appear only
    after masking are also listed in ``cut_off``.
    """
    text = F.col("text")
    detected_entities = F.col("found")
    # Unlike a filter, explode drops the texts without entities without running detection twice on the rest.
    nonempty_entities = F.explode(
        F.filter(
            F.array(_detect_entities(text, policy)),
            lambda entities: F.size(entities) > 0,
        )
    )
    with_entities = documents.select(null_to_empty("text").alias("text")).select(
        "text", nonempty_entities.alias("found")
    )
    full_text_forms = _expand_terms(_extract_terms(text), policy)
    gap_forms = _expand_terms(
        _extract_terms(
            F.array_join(
                let(_sort_spans(detected_entities), lambda e: _gaps(text, e)).text, " "
            )
        ),
        policy,
    )
    with_forms = with_entities.withColumn("whole", full_text_forms).select(
        text_key().alias("key"),
        F.array_distinct(
            F.transform(
                detected_entities, lambda e: F.concat_ws(":", e.kind, e.identity)
            )
        ).alias("entities"),
        "whole",
        F.array_except(gap_forms, "whole").alias("cut_off"),
    )
    return with_forms.groupBy("key").agg(
        F.count("*").alias("rows"),
        F.first("entities").alias("entities"),
        F.concat(F.first("whole"), F.first("cut_off")).alias("forms"),
        F.first("cut_off").alias("cut_off"),
    )


def _build_entity_mentions(
    texts: DataFrame, total_docs: float, policy: Policy
) -> DataFrame:
    """Return each text's ``key`` and ``rows`` per ``entity``, with the entity's document frequency (``with_entity``).

    A form co-occurs with an entity in at most ``with_entity`` documents, so it can reach a disclosure of t only if its
    document frequency is at most with_entity^t * total_docs^(1 - t), stored as ``ceiling``. Entities unique to the
    same text have identical co-occurrence counts with every form, so only one representative is kept. A list of
    addresses is therefore joined to its names only once.
    """
    mentions = texts.select("key", "rows", F.explode("entities").alias("entity"))
    entity_counts = mentions.groupBy("entity").agg(F.sum("rows").alias("with_entity"))
    shared_entity = F.when(F.col("with_entity") > F.col("rows"), F.col("entity")).alias(
        "shared"
    )
    grouped_mentions = join_summary(mentions, entity_counts, ["entity"]).groupBy(
        "key", "rows", "with_entity", shared_entity
    )
    frequency_bound = (
        F.pow(F.col("with_entity") / total_docs, policy.max_disclosure)
        * total_docs
        * ROUNDING_TOLERANCE_FACTOR
    )
    return (
        grouped_mentions.agg(F.min("entity").alias("entity"))
        .drop("shared")
        .withColumn("ceiling", frequency_bound)
    )


def _count_forms(documents: DataFrame, texts: DataFrame, policy: Policy) -> DataFrame:
    """Compute the document frequency (``with_form``) of each ``form``."""
    full_text_forms = documents.select(
        F.explode(_expand_terms(_extract_terms(null_to_empty("text")), policy)).alias(
            "form"
        ),
        F.lit(1).alias("rows"),
    )
    gap_only_forms = texts.select(F.explode("cut_off").alias("form"), "rows")
    return (
        full_text_forms.union(gap_only_forms)
        .groupBy("form")
        .agg(F.sum("rows").alias("with_form"))
    )


def _detect_entities(text: Column, policy: Policy) -> Column:
    return F.concat(*(detector.find(text) for detector in policy.detectors))


def _term_spans(
    text: Column, entities: Column, disclosing_forms: Column, policy: Policy
) -> Column:
    def find_spans_in_gap(gap: Column) -> Column:
        def build_span(term: Column) -> Column:
            generalization = policy.broader(F.lower(term.value))
            replacement = F.when(
                ~F.array_contains(disclosing_forms, generalization), generalization
            ).otherwise(REDACTION_PLACEHOLDER)
            return _span(
                F.lit(TERM_KIND),
                gap.start + term.start,
                gap.start + term.end,
                replacement,
            )

        terms = find_matches(gap.text, TERM_PATTERN)
        return F.transform(
            F.filter(
                terms,
                lambda term: F.array_contains(disclosing_forms, F.lower(term.value)),
            ),
            build_span,
        )

    return F.flatten(
        F.transform(
            let(_sort_spans(entities), lambda sorted_spans: _gaps(text, sorted_spans)),
            find_spans_in_gap,
        )
    )


def _extract_terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def _expand_terms(terms: Column, policy: Policy) -> Column:
    """Return the distinct terms and their generalizations."""
    return let(
        F.array_distinct(terms),
        lambda unique_terms: F.array_union(
            unique_terms,
            F.array_compact(F.transform(unique_terms, lambda t: policy.broader(t))),
        ),
    )


def _span(kind: Column, start: Column, end: Column, replacement: Column) -> Column:
    return F.struct(
        kind.alias("kind"),
        start.alias("start"),
        end.alias("end"),
        replacement.alias("replacement"),
    )


def _sort_spans(spans: Column) -> Column:
    """Sort spans by start offset, with the longest first on ties."""
    return F.array_sort(
        spans,
        lambda a, b: F.when(a.start == b.start, b.end - a.end).otherwise(
            a.start - b.start
        ),
    )


def _gaps(text: Column, sorted_spans: Column) -> Column:
    """Return the ``start`` and ``text`` of the gap before each span and after the last. Overlaps give empty gaps."""

    def extract_gaps(characters: Column) -> Column:
        def build_gap(start: Column, end: Column) -> Column:
            gap_chars = F.slice(
                characters, start + 1, F.greatest(end - start, F.lit(0))
            )
            return F.struct(
                start.alias("start"), F.array_join(gap_chars, "").alias("text")
            )

        starts = F.array_prepend(prefix_scan(sorted_spans.end, F.greatest), 0)
        return F.zip_with(
            starts, F.array_append(sorted_spans.start, F.size(characters)), build_gap
        )

    # Slice a character array, because substring scans from the start of the text and would be quadratic for many spans.
    return let(F.split(text, ""), extract_gaps)

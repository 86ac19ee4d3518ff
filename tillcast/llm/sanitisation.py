"""Mask personal identifiers (PII) and the terms that would disclose them, using only Spark SQL.

Masking an address is of little use if a nearby word only ever co-occurs with that address.
Following Sánchez and Batet (2016), a term ``t`` discloses the fraction ``PMI(c; t) / IC(c)`` of a
protected entity ``c``, where ``IC(c) = -log p(c)`` and ``PMI(c; t) = log p(c | t) - log p(c)``.
The probabilities are relative document frequencies over the whole corpus.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.functions.numbers import zero_if_null
from tillcast.llm import frames
from tillcast.llm.identifiers import (
    IDENTIFIERS,
    IdentifierPattern,
    find_matches,
    might_match,
)
from tillcast.llm.key_filter import KeyFilter

TERM_PATTERN = IdentifierPattern("term", r"[\p{L}\p{M}\p{N}]++")
REDACTION_MASK = "<REDACTED>"

# A text with more entities than this is treated as a directory: its terms are joined to entity
# groups rather than to each entity.
CROWD = 16

_SPANS_TYPE = "ARRAY<STRUCT<kind: STRING, start: BIGINT, `end`: BIGINT>>"


@dataclass(frozen=True)
class RedactionPolicy:
    """Rules for which terms to redact and how to generalise them.

    A term is redacted if it discloses at least ``max_disclosure`` of an entity, co-occurs with it
    in at least ``min_texts`` distinct texts, and the association is significant: the likelihood
    ratio must exceed the number of documents. A single text can never reach that ratio, so by
    default the ratio alone decides. ``taxonomy`` maps lower-case terms to broader ones.
    ``protected`` lists the entity types; add an :class:`IdentifierPattern` to protect names or
    diagnoses.
    """

    max_disclosure: float = 0.9
    min_texts: int = 2
    taxonomy: Mapping[str, str] = field(default_factory=dict)
    protected: Sequence[IdentifierPattern] = IDENTIFIERS

    def broader(self, term: Column) -> Column:
        """Return the taxonomy entry, a long number masked after its first two digits, or null."""
        is_number = (term >= "0") & (term < ":") & term.rlike("^[0-9]{4,}$")
        masked = F.when(
            is_number, F.rpad(F.substring(term, 1, 2), F.length(term), F.lit("#"))
        )
        if not self.taxonomy:
            return masked
        taxonomy_map = F.map_from_arrays(
            F.lit([*self.taxonomy]), F.lit([*self.taxonomy.values()])
        )
        return F.coalesce(F.try_element_at(taxonomy_map, term), masked)


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Add ``spans`` (``kind``, ``start``, ``end`` in code points) and the ``sanitised`` text.

    Identifiers become ``<EMAIL>``, ``<IP>``, ``<CARD>`` or ``<PHONE>``. In a document that mentions
    an entity, each term that discloses it gets a span of the kind ``term``. It is replaced by its
    broader term if the corpus shows that one to be safe, and by ``<REDACTED>`` otherwise. Spans are
    ordered by start and then by kind, and overlapping ones are replaced as one. Documents without
    an identifier are unchanged.

    A null text has no spans and stays null. Results depend only on the text, so null and duplicate
    ids have no effect. Duplicate texts count in the probabilities, but only once as evidence.

    Output columns overwrite input columns of the same name; all others are preserved. Empty input
    yields empty output.
    """
    join_key = F.unhex(F.md5(frames.text()))
    findings = _find_spans_and_edits(docs.select(frames.text().alias("text")), policy)
    is_candidate = might_match(frames.text(), policy.protected).eqNullSafe(True)
    joined, lookup_col = frames.look_up_subset(
        docs.where(is_candidate), docs.where(~is_candidate), findings, {"key": join_key}
    )
    spans = F.coalesce(F.col(lookup_col)["spans"], F.array().cast(_SPANS_TYPE))
    sanitised = frames.replace_spans(
        F.col("text"), F.col(lookup_col)["edits"], lambda edit: edit["new"]
    )
    return joined.withColumns({"spans": spans, "sanitised": sanitised}).drop(lookup_col)


def mask_personal_data(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return ``docs`` with each text replaced by its :func:`sanitise` output."""
    return frames.rewrite_text(
        docs, lambda df: sanitise(df, policy), F.col("sanitised")
    )


@frames.stored
def _find_spans_and_edits(corpus: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """Return the ``key``, ``spans`` and ``edits`` of each text that contains an identifier."""
    suspects = corpus.where(might_match(F.col("text"), policy.protected))
    suspects = frames.store(suspects.groupBy("text").agg(F.count("*").alias("copies")))
    suspects = suspects.withColumn("key", F.unhex(F.md5("text")))
    mentions = frames.store(find_matches(suspects, policy.protected))

    disclosing = _find_disclosing_terms(corpus, suspects, mentions, policy)
    occurrences = find_matches(
        suspects.join(disclosing, "key", "left_semi"), [TERM_PATTERN]
    )
    terms = occurrences.withColumnRenamed("value", "term").join(
        disclosing, ["key", "term"]
    )
    masks = mentions.withColumn(
        "new", F.concat(F.lit("<"), F.upper("kind"), F.lit(">"))
    )
    columns = ["key", "kind", "start", "end", "new"]
    kinds = [pattern.name for pattern in (*policy.protected, TERM_PATTERN)]
    return _merge_spans_per_text(
        masks.select(columns).union(terms.select(columns)), kinds
    )


@frames.stored
def _find_disclosing_terms(
    corpus: DataFrame, suspects: DataFrame, mentions: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return, per text ``key``, each ``term`` disclosing an entity and its replacement ``new``."""
    entities = _resolve_entities(
        mentions.join(suspects.select("key", "copies"), "key"), policy.min_texts
    )
    entities = _with_entity_groups(entities)
    texts = suspects.join(entities, "key", "left_semi")
    terms = frames.store(
        texts.select("key", F.explode(_extract_terms(policy)).alias("term"))
    )
    disclosures = _find_disclosures(terms, entities, corpus, policy)

    pairs = terms.join(disclosures.select("term").distinct(), "term").join(
        entities, "key"
    )
    disclosing = frames.store(
        pairs.join(disclosures, ["entity", "term"]).select("key", "term").distinct()
    )
    generalised = disclosing.withColumn("broader", policy.broader(F.col("term")))
    unsafe = disclosing.select(
        "key", F.col("term").alias("broader"), F.lit(True).alias("unsafe")
    )
    safe_term = F.when(F.col("unsafe").isNull(), F.col("broader"))
    flagged = generalised.join(unsafe, ["key", "broader"], "left")
    return flagged.select(
        "key", "term", F.coalesce(safe_term, F.lit(REDACTION_MASK)).alias("new")
    )


@frames.stored
def _resolve_entities(mentions: DataFrame, min_texts: int) -> DataFrame:
    """Return ``key``, ``copies``, ``entity`` and the entity's document count ``n_entity``.

    Values that occur in exactly the same texts have the same statistics and are merged into one
    entity, so a directory of thousands of addresses is joined to its terms only once.
    """
    mentions = frames.store(
        mentions.select("key", "copies", "kind", "value").distinct()
    )
    value_stats = mentions.groupBy("kind", "value").agg(
        F.count("*").alias("texts"),
        F.sum("copies").alias("n_entity"),
        _key_set_fingerprint().alias("entity"),
    )
    frequent_values = frames.store(value_stats.where(F.col("texts") >= min_texts))
    resolved = mentions.join(frequent_values, ["kind", "value"])
    return resolved.select("key", "copies", "entity", "n_entity").distinct()


def _with_entity_groups(entities: DataFrame) -> DataFrame:
    """In directories, collapse entities that share exactly the same directories into one group.

    A group's co-occurrence counts are what directories contribute to each of its members. Its
    ``n_entity`` is that of its rarest member, the easiest to disclose, and ``n_most`` that of its
    most frequent. In other texts an entity keeps its own row, with its group id in ``circle``.
    """
    null_group = (
        F.lit(None)
        .cast(entities.schema["entity"].dataType.simpleString())
        .alias("circle")
    )
    entities = entities.withColumn("n_most", F.col("n_entity"))
    directories = frames.store(
        entities.groupBy("key").count().where(F.col("count") > CROWD)
    )
    if directories.isEmpty():
        return entities.select("*", null_group)

    directory_rows = frames.store(entities.join(directories, "key", "left_semi"))
    members = directory_rows.groupBy("entity", "n_entity").agg(
        _key_set_fingerprint().alias("circle")
    )
    members = frames.store(members)
    groups = members.groupBy("circle").agg(
        F.min_by("entity", "n_entity").alias("entity"),
        F.max("n_entity").alias("n_most"),
    )
    representatives = directory_rows.drop("n_most").join(frames.store(groups), "entity")
    representatives = representatives.withColumns(
        {"entity": F.col("circle"), "circle": null_group}
    )
    non_directory_rows = entities.join(directories, "key", "left_anti")
    non_directory_rows = non_directory_rows.join(
        members.drop("n_entity"), "entity", "left"
    )
    return frames.store(non_directory_rows.unionByName(representatives))


def _key_set_fingerprint() -> Column:
    """Aggregate a group's set of distinct keys into a 128-bit fingerprint."""
    return F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(salt), "key")).alias(salt) for salt in "ab")
    )


@frames.stored
def _find_disclosures(
    terms: DataFrame, entities: DataFrame, corpus: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs that violate ``policy``."""
    log_n_docs = math.log(max(corpus.count(), 1))
    # Count over the whole corpus, but only for terms that co-occur with a recurring entity.
    occurrences = corpus.select(F.explode(_extract_terms(policy)).alias("term"))
    occurrences = KeyFilter(terms.select("term")).passing(occurrences, F.col("term"))
    doc_frequencies = occurrences.groupBy("term").count()
    doc_frequencies = frames.store(
        doc_frequencies.where(F.col("count") >= policy.min_texts)
    )

    def pmi(n_joint: Column | str, n_entity: str) -> Column:
        return F.ln(n_joint) - F.ln("count") + log_n_docs - F.ln(n_entity)

    def discloses(n_joint: Column | str, n_entity: str) -> Column:
        return pmi(n_joint, n_entity) >= policy.max_disclosure * (
            log_n_docs - F.ln(n_entity)
        )

    # The co-occurrence count can't exceed the entity count, so common terms can be pruned early.
    pairs = terms.join(doc_frequencies, "term").join(entities, "key")
    pairs = pairs.where(discloses("n_most", "n_most"))
    counts = pairs.groupBy("entity", "circle", "term", "n_entity", "count").agg(
        F.count("*").alias("texts"), F.sum("copies").alias("together")
    )
    counts = frames.store(counts)
    group_counts = counts.select("entity", "term", "texts", "together")
    group_counts = group_counts.toDF("circle", "term", "more_texts", "more_together")
    in_group = F.col("circle").isNotNull()
    combined = counts.where(in_group).join(group_counts, ["circle", "term"], "left")
    combined = combined.unionByName(counts.where(~in_group), allowMissingColumns=True)

    n_texts, n_joint = (
        F.col(name) + zero_if_null(f"more_{name}") for name in ("texts", "together")
    )
    is_significant = (n_texts >= policy.min_texts) & (
        n_texts * pmi(n_joint, "n_entity") > log_n_docs
    )
    disclosures = combined.where(discloses(n_joint, "n_entity") & is_significant)
    entity_or_group = F.explode(F.array_compact(F.array("entity", "circle")))
    return disclosures.select(entity_or_group.alias("entity"), "term").distinct()


def _extract_terms(policy: RedactionPolicy) -> Column:
    """Extract a text's distinct terms and their broader forms, which get the same checks."""

    def with_broader(terms: Column) -> Column:
        return F.array_union(terms, F.array_compact(F.transform(terms, policy.broader)))

    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("text"), F.lit(TERM_PATTERN.pattern), 0)
    )
    return F.transform(F.array(terms), with_broader)[0]


def _merge_spans_per_text(spans: DataFrame, kinds: list[str]) -> DataFrame:
    """Collect each text's spans, drop terms inside an identifier, and merge the rest into edits."""
    rank = F.array_position(F.lit(kinds), F.col("kind"))
    window = Window.partitionBy("key").orderBy("start", "rank")
    max_prev_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("rank", rank).withColumn(
        "reached", F.coalesce(max_prev_end, F.lit(0))
    )
    spans = spans.where(
        (F.col("kind") != TERM_PATTERN.name) | (F.col("end") > F.col("reached"))
    )

    start = F.col("start")
    max_prev_end = F.col("reached")
    edit = F.struct(
        F.greatest(start, max_prev_end).alias("start"),
        "end",
        F.when(start >= max_prev_end, F.col("new")).otherwise("").alias("new"),
    )
    sorted_spans = F.array_sort(
        F.collect_list(F.struct("start", "rank", "kind", "end"))
    )
    edits = F.array_sort(F.collect_list(F.when(F.col("end") > max_prev_end, edit)))

    def drop_rank(span: Column) -> Column:
        return F.struct(*(span[name].alias(name) for name in ("kind", "start", "end")))

    return spans.groupBy("key").agg(
        F.transform(sorted_spans, drop_rank).alias("spans"), edits.alias("edits")
    )

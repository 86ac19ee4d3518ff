"""Tests for PII redaction. All addresses, numbers and medical conditions are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_sample_rows,
    sha256,
)
from tillcast.llm import frames, queries, sanitisation
from tillcast.llm.identifiers import IDENTIFIERS, IdentifierPattern
from tillcast.llm.sanitisation import RedactionPolicy, mask_personal_data, sanitise


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10)) for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def test_identifier_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    fragments = [
        *"a_.@ -+(0🙂\n",
        "1.",
        "25.",
        "256.",
        "007",
        "4111",
        "1111 ",
        "x@y.z",
        "+1 555 010 0199",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(3000)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "4111-1111 1111-1111",
        "1.2.3.4.5.6.7.8",
        "0.0.00.0255",
    ]
    rows = sanitise(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert [span for span in row.spans if span.kind != "term"] == reference_spans(
            row.text
        )
    assert {span.kind for row in rows for span in row.spans} >= set(REFERENCE_RULES)


def test_masking_handles_long_runs_and_many_matches(spark):
    texts = [
        "a" * 400_000 + "@",
        "1 " * 200_000,
        "x@" + "y." * 100_000 + "z",
        "🙂 10.0.0.1" * 20_000,
    ]
    masked = mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in masked] == [*texts[:2], "<EMAIL>", "🙂 <IP>" * 20_000]


def test_overlapping_identifiers_are_masked_as_one_span(spark):
    rows = [
        (None, "at +1 555 010 0199@mail.example now"),
        (None, None),
        (1, "ping 10.0.0.1."),
    ]
    masked = mask_personal_data(documents(spark, rows + rows[2:])).collect()
    assert sorted((row.text for row in masked), key=str) == [
        None,
        "at <PHONE> now",
        *["ping <IP>."] * 2,
    ]


def test_disclosing_terms_are_generalised_or_redacted(spark):
    personal_details = "Zephyrine of Quillhaven 48213 plays theorbo daily"
    texts = [
        f"{random_text(i, 5, 8)} {personal_details} zq@mail.example" for i in range(4)
    ]
    texts += [
        f"{random_text(i, 5, 8)} of town 48{i:03} plays daily" for i in range(10, 90)
    ]
    texts += ["Quillhaven", *["copied unique words cp@mail.example"] * 9]
    policy = RedactionPolicy(taxonomy={"quillhaven": "town", "theorbo": "lute"})
    rows = sanitise(documents(spark, texts), policy).orderBy("doc_id").collect()
    for row in rows[:4]:
        assert row.sanitised.endswith(
            " <REDACTED> of town 48### plays <REDACTED> daily <EMAIL>"
        )
        assert [span.kind for span in row.spans] == ["term"] * 4 + ["email"]
    assert [row.sanitised for row in rows[4:85]] == texts[4:85]
    assert {row.sanitised for row in rows[85:]} == {"copied unique words <EMAIL>"}


def test_disclosure_requires_cooccurrence_in_two_texts(spark):
    texts = [f"{random_text(i, 5, 8)} Quillfeather qf@mail.example" for i in range(2)]
    texts += [
        "Thornwhistle tw@mail.example",
        *(random_text(i, 5, 8) for i in range(10, 90)),
    ]
    masked = mask_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in masked] == [
        *(f"{random_text(i, 5, 8)} <REDACTED> <EMAIL>" for i in range(2)),
        "Thornwhistle <EMAIL>",
        *texts[3:],
    ]


def reference_disclosing_terms(texts, max_disclosure):
    """Map each text to its terms that disclose one of its addresses, using all-pairs co-occurrence counts."""
    text_counts = Counter(texts)
    inverted_index = defaultdict(set)
    addresses = {text: set(re.findall(r"\S+@\S+", text)) for text in text_counts}
    terms = {text: set(re.findall(r"\w+", text)) for text in text_counts}
    for text in text_counts:
        for token in addresses[text] | terms[text]:
            inverted_index[token].add(text)

    def probability(matching_texts):
        return sum(text_counts[text] for text in matching_texts) / len(texts)

    def discloses(term, address):
        joint = inverted_index[term] & inverted_index[address]
        information = -math.log(probability(inverted_index[address]))
        pmi = (
            math.log(probability(joint) / probability(inverted_index[term]))
            + information
        )
        return (
            pmi >= max_disclosure * information
            and len(joint) * pmi > math.log(len(texts)) + 1e-9
        )

    def find_disclosing_terms(text):
        words = set(text.split()) - addresses[text]
        return {
            word
            for word in words
            for address in addresses[text]
            if discloses(word, address)
        }

    return {text: find_disclosing_terms(text) for text in text_counts}


@pytest.mark.parametrize("crowd", [2, sanitisation.CROWD])
def test_term_spans_match_all_pairs_reference(spark, monkeypatch, crowd):
    monkeypatch.setattr(sanitisation, "CROWD", crowd)
    rng = random.Random(4)

    def make_page(person_ids):
        words = [f"name{n}" for n in person_ids if rng.random() < 0.7]
        words += [f"word{rng.randrange(150)}" for _ in range(4)]
        return " ".join(
            words + [f"u{n}@mail.example" for n in person_ids if rng.random() < 0.8]
        )

    texts = [
        make_page(rng.sample(range(90), size))
        for size in [0, 1, 1, 2, 4] * 40 + [30, 30, 60]
    ]
    texts += rng.choices(texts, k=40)
    expected = reference_disclosing_terms(texts, 0.85)
    for row in sanitise(documents(spark, texts), RedactionPolicy(0.85)).collect():
        actual = {
            row.text[span.start : span.end] for span in row.spans if span.kind == "term"
        }
        assert actual == expected[row.text]
    assert 30 < sum(map(bool, expected.values())) < 170


def test_directory_page_avoids_term_address_cross_join(spark):
    """Pairing every term with every address would produce 800 million rows."""
    contacts = [f"name{n} u{n}@mail.example" for n in range(20_000)]
    docs = documents(spark, [" ".join(contacts), " ".join(contacts[1:]), *contacts])
    masked_counts = Counter(row.text for row in mask_personal_data(docs).collect())
    entry = "<REDACTED> <EMAIL>"
    assert masked_counts == {
        entry: 20_000,
        **{" ".join([entry] * size): 1 for size in (20_000, 19_999)},
    }


def test_policy_supports_custom_identifier_patterns(spark):
    texts = [f"{random_text(i, 6, 8)} takes veltrazol for Blightpox" for i in range(5)]
    texts += [f"{random_text(i, 6, 8)} takes time for tea" for i in range(60)]
    policy = RedactionPolicy(
        protected=(*IDENTIFIERS, IdentifierPattern("condition", "(?i)blightpox"))
    )
    first_row = (
        mask_personal_data(documents(spark, texts), policy).orderBy("doc_id").first()
    )
    assert first_row.text == f"{random_text(0, 6, 8)} takes <REDACTED> for <CONDITION>"


def test_clean_texts_skip_join_and_are_preserved_when_prefilter_is_null(
    spark, monkeypatch
):
    original_look_up, joined_ids = frames.look_up, []

    def look_up_spy(df, *args):
        joined_ids.extend(row.doc_id for row in df.collect())
        return original_look_up(df, *args)

    monkeypatch.setattr(frames, "look_up", look_up_spy)
    condition_pattern = IdentifierPattern(
        "condition", "blightpox", lambda text: F.when(text.contains("pox"), True)
    )
    docs = documents(spark, ["has blightpox", "no pox", "well", "", None])
    masked = (
        mask_personal_data(docs, RedactionPolicy(protected=[condition_pattern]))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in masked] == [
        "has <CONDITION>",
        "no pox",
        "well",
        "",
        None,
    ]
    assert sorted(joined_ids) == [0, 1]


def test_query_matches_reference_regexes_without_python_udfs(spark, sample_dir):
    query = queries.personal_data_spans(spark, sample_dir)
    rows_by_id = {row.doc_id: row for row in query.collect()}
    for doc in read_sample_rows(sample_dir):
        spans, row = reference_spans(doc["text"]), rows_by_id[doc["doc_id"]]
        labels = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert row.base_sha256 == sha256(",".join(labels))
        assert [
            label for label in row.spans.split(",") if label[:4] not in ("", "term")
        ] == labels
    assert not re.search(
        "Python|Arrow|Pandas", query._jdf.queryExecution().executedPlan().toString()
    )

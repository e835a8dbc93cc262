"""All names, addresses, card numbers and phone numbers in this module are synthetic test data."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import regex

from feedmend.llm import jobs
from feedmend.llm.sanitisation import DisclosurePolicy, find_personal_data, sanitise
from tests.llm.corpora import to_multiset, edge_case_rows, generate_text, table
from tests.support import get_executed_plan

TERM_PATTERN = regex.compile(r"[\p{L}\p{M}\p{N}]+")
IDENTIFIERS_ONLY = DisclosurePolicy(max_disclosure=2)
SINGLE_COOCCURRENCE_POLICY = DisclosurePolicy(max_chance=1)


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 14 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_identifier_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_masked_text(text):
    masked, cursor = "", 0
    for kind, start, end in reference_identifier_spans(text):
        if end > cursor:
            masked = f"{masked}{text[cursor:start]}[{kind.upper()}]"
            cursor = end
    return text and masked + text[cursor:]


def test_sample_identifiers_match_reference_patterns(spark, sample_dir, sample_rows):
    actual_by_id = {
        row.doc_id: row for row in jobs.personal_data_spans(spark, sample_dir).collect()
    }
    assert len(actual_by_id) == len(sample_rows)
    for doc_id, text in sample_rows:
        spans, row = reference_identifier_spans(text), actual_by_id[doc_id]
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith("term")
        ] == serialised_spans
        assert spans or not row.spans


def test_overlapping_identifiers_and_edge_case_rows_match_reference(spark):
    rng = random.Random(1)
    fragments = [
        *" .-+@_()\n😀a7",
        "a@b.c",
        "1.2.3.4",
        "255.",
        "256",
        "007.",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
    ]
    rows = [(100 + i, "".join(rng.choices(fragments, k=i % 40))) for i in range(400)]
    many_emails = " é ".join(f"user{i}@example.com" for i in range(3_000))
    pathological_text = "1 " * 50_000 + "x" * 3_000 + "@ a@b" + ".c" * 20_000
    rows += [
        *edge_case_rows(),
        (20, many_emails),
        (21, pathological_text),
        *[(None, "a@b.c"), (22, "1.1.1.1")] * 2,
        (22, "x a@b.c"),
    ]
    input_df = table(spark, rows)

    actual = find_personal_data(input_df, IDENTIFIERS_ONLY).collect()
    assert to_multiset(
        (row.doc_id, *(span[:3] for span in row.spans)) for row in actual
    ) == to_multiset(
        (doc_id, *reference_identifier_spans(text)) for doc_id, text in rows
    )
    masked_df = sanitise(input_df, IDENTIFIERS_ONLY)
    assert masked_df.dtypes == input_df.dtypes
    assert to_multiset(masked_df.collect()) == to_multiset(
        table(
            spark, [(doc_id, reference_masked_text(text)) for doc_id, text in rows]
        ).collect()
    )


def test_quasi_identifiers_are_generalised_or_redacted(spark):
    rows = [
        (1, "Ask Quillfeather of Harrowgate at q@example.com"),
        (
            2,
            f"Write to Q@example.com in HARROWGATE, ask Quillfeather. {'and so on ' * 9}Yours, quillfeather",
        ),
        # Duplicate texts count once, and a word that is frequent elsewhere has low disclosure risk.
        *((doc_id, "Zanzibar sells at z@example.com") for doc_id in (3, 4, 5)),
        *(
            (doc_id, f"ask at the harbour {generate_text(doc_id, 5)}")
            for doc_id in range(10, 50)
        ),
    ]
    strict_df = sanitise(table(spark, rows), SINGLE_COOCCURRENCE_POLICY)
    assert (
        strict_df.where("doc_id = 3").first().text == "[REDACTED] [REDACTED] at [EMAIL]"
    )
    texts = dict(sanitise(table(spark, rows)).select("doc_id", "text").collect())
    assert texts.pop(1) == "Ask [REDACTED] of har* at [EMAIL]"
    assert (
        texts.pop(2)
        == f"Write to [EMAIL] in har*, ask [REDACTED]. {'and so on ' * 9}Yours, [REDACTED]"
    )
    assert texts == {doc_id: reference_masked_text(text) for doc_id, text in rows[2:]}


def reference_revealing_spans(rows) -> dict[int, list[tuple[int, int]]]:
    """Return the quasi-identifier spans in each document under the default policy."""
    doc_freq = Counter()
    docs_by_entity = defaultdict(set)
    cooccurrences = defaultdict(lambda: defaultdict(set))
    for doc_id, text in rows:
        doc_freq.update(set(TERM_PATTERN.findall(text.lower())))
        for kind, start, end in reference_identifier_spans(text):
            value = text[start:end]
            entity = kind, (
                value.lower()
                if kind in ("email", "ip")
                else "".join(map(str, extract_digits(value)))
            )
            docs_by_entity[entity].add(doc_id)
            boundary_pattern = (
                r"[0-9]([ -]?[0-9]){13,}"
                if kind == "card"
                else REFERENCE_RULES[kind][0]
            )
            before = re.split(boundary_pattern, text[:start])[-1]
            after = re.split(boundary_pattern, text[end:])[0]
            windows = (
                re.split(r"([ \t-\r]+)", before)[-21:],
                re.split(r"([ \t-\r]+)", after)[:21],
            )
            context = " ".join(map("".join, windows)).strip(" \t\n\r")
            for term in TERM_PATTERN.findall(context.lower()):
                cooccurrences[entity, term][doc_id].add(context)

    flagged_terms = defaultdict(set)
    for (entity, term), contexts in cooccurrences.items():
        entity_freq = len(docs_by_entity[entity])
        repeats = len(set(map(frozenset, contexts.values()))) - 1
        disclosure = math.log(
            len(contexts) * len(rows) / entity_freq / doc_freq[term]
        ) / math.log(len(rows) / entity_freq)
        chance_bound = (
            (doc_freq[term] - 1) * (entity_freq - 1) / (len(rows) - 1)
        ) ** repeats / math.factorial(repeats)
        if disclosure >= 0.9 and (
            chance_bound <= 0.05 or term in TERM_PATTERN.findall(entity[1])
        ):
            for doc_id in docs_by_entity[entity]:
                flagged_terms[doc_id].add(term)

    def find_term_spans(doc_id, text):
        identifier_spans = reference_identifier_spans(text)
        candidates = (
            match.span()
            for match in TERM_PATTERN.finditer(text)
            if match[0].lower() in flagged_terms[doc_id]
        )
        return [
            span
            for span in candidates
            if not any(
                start <= span[0] and span[1] <= end
                for _, start, end in identifier_spans
            )
        ]

    return {
        doc_id: find_term_spans(doc_id, text) if doc_id in flagged_terms else []
        for doc_id, text in rows
    }


def test_injected_name_detection_matches_reference_with_high_precision_and_recall(
    spark, sample_rows
):
    rng, texts = random.Random(3), dict(sample_rows)
    target_ids = iter(rng.sample(sorted(texts), 200))
    for person in range(60):
        name, mentions = f"Zq{person}ford", 1 + person % 4
        contact = (
            f"{name.lower()}@example.org"
            if mentions == 1
            else f"+1 555 010 {person:04d}"
        )
        for doc_id in (next(target_ids) for _ in range(mentions)):
            words = texts[doc_id].split(" ")
            words.insert(
                rng.randrange(len(words)),
                rng.choice([f"{name}:\n{contact};", f"({contact})\t{name}"]),
            )
            texts[doc_id] = " ".join(words)
    actual = find_personal_data(table(spark, list(texts.items()))).collect()
    term_spans = {
        row.doc_id: [
            (span.start, span.end) for span in row.spans if span.kind == "term"
        ]
        for row in actual
    }
    assert term_spans == reference_revealing_spans(texts.items())

    flagged_terms = [
        texts[doc_id][start:end]
        for doc_id, spans in term_spans.items()
        for start, end in spans
    ]
    name_count = sum(term.startswith("Zq") for term in flagged_terms)
    assert name_count >= 0.95 * 150 and name_count >= 0.9 * len(flagged_terms)


def test_context_window_is_ten_words_for_any_whitespace_separator(spark):
    separators = [" ", "\n", "\t", " \r\n  "]
    word_lists = [
        [f"w{doc_id}x{i}" for i in range(500)] for doc_id in range(len(separators))
    ]
    rows = [
        (doc_id, separator.join([*words[:250], f"a{doc_id}@example.com", *words[250:]]))
        for doc_id, (separator, words) in enumerate(
            zip(separators, word_lists, strict=True)
        )
    ]
    for doc_id, text in (
        sanitise(table(spark, rows), SINGLE_COOCCURRENCE_POLICY)
        .select("doc_id", "text")
        .collect()
    ):
        redacted = ["[REDACTED]"] * 10
        assert text.split() == [
            *word_lists[doc_id][:240],
            *redacted,
            "[EMAIL]",
            *redacted,
            *word_lists[doc_id][260:],
        ]


def test_disclosure_threshold_is_a_fraction_of_entity_information_content(spark):
    # Of 32 documents, 2 contain the entity and 4 contain the term: log(2 * 32 / (2 * 4)) / log(32 / 2) = 0.75.
    rows = [
        (1, "otter 10.0.0.1"),
        (2, "10.0.0.1, otter"),
        (3, "otter"),
        (4, "an otter"),
    ]
    input_df = table(spark, rows + [(doc_id, None) for doc_id in range(5, 33)])
    for threshold, expected in ((0.74, [1, 2]), (0.76, [])):
        actual = find_personal_data(
            input_df, DisclosurePolicy(max_disclosure=threshold, max_chance=0.1)
        ).collect()
        assert (
            sorted(
                row.doc_id
                for row in actual
                if any(span.kind == "term" for span in row.spans)
            )
            == expected
        )


def test_frequent_email_address_does_not_cause_row_explosion(spark, written):
    tickets = [
        (doc_id, f"ticket t{doc_id}x to help@example.com") for doc_id in range(300)
    ]
    unrelated_rows = [
        (doc_id, "ticket to ride and so on") for doc_id in range(300, 900)
    ]
    # Document 900 has a quasi-identifier outside the address's context window; 901 has it without the address.
    out_of_context_rows = [
        (900, f"help@example.com {'and so on ' * 9}Wren"),
        (901, "Wren at 10.0.0.1"),
    ]
    signature_rows = [(doc_id, "Wren help@example.com") for doc_id in range(902, 932)]
    input_df = table(
        spark,
        [
            *tickets,
            *unrelated_rows,
            *out_of_context_rows,
            *signature_rows,
            (932, "at at"),
            (933, "at"),
        ],
    )

    texts = dict(
        sanitise(input_df, SINGLE_COOCCURRENCE_POLICY)
        .select("doc_id", "text")
        .collect()
    )
    assert {texts[doc_id] for doc_id, _ in tickets} == {"ticket [REDACTED] to [EMAIL]"}
    assert {texts[doc_id] for doc_id, _ in signature_rows} == {"[REDACTED] [EMAIL]"}
    assert [texts[900], texts[901]] == [
        f"[EMAIL] {'and so on ' * 9}[REDACTED]",
        "Wren at [IP]",
    ]
    assert all(texts[doc_id] == text for doc_id, text in unrelated_rows)
    assert max(row_count for _, row_count in written) < len(texts)


def test_masks_all_names_in_long_contact_lists_and_non_ascii_text(spark):
    contacts = "".join(f"Name{i} at n{i}@example.com and " for i in range(20_000))
    rows = [
        (1, contacts),
        (2, "İLKNUR at i@example.com"),
        (3, "ΝΙΚΟΣ.and Νικος at g@example.com"),
    ]
    input_df = table(spark, rows + [(None, "at and")] * 20)
    texts = dict(
        sanitise(input_df, SINGLE_COOCCURRENCE_POLICY)
        .select("doc_id", "text")
        .collect()
    )
    assert texts.pop(1).split(" and ") == ["[REDACTED] at [EMAIL]"] * 20_000 + [""]
    assert texts == {
        2: "[REDACTED] at [EMAIL]",
        3: "[REDACTED].and [REDACTED] at [EMAIL]",
        None: "at and",
    }


def test_query_plans_have_no_python_udfs_or_cross_joins(spark, sample_dir, written):
    final_plan = get_executed_plan(
        sanitise(jobs.read_table(spark, sample_dir, "documents"))
    )
    plans = [*(plan for plan, _ in written), final_plan]
    assert len(plans) > 3 and not re.search(
        "Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_empty_table(spark):
    assert sanitise(table(spark, [])).collect() == []

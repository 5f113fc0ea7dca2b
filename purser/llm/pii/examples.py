"""Generate synthetic training examples for corpora without PII labels.

Synthetic entities and hard negatives (non-PII values that resemble them) are embedded in text
sampled from the corpus, so the model learns entity boundaries and kinds from in-domain text.
"""

import random
import re
import string
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from purser.llm.columns import bind, select_id_and_text, seeded_sample, words
from purser.llm.pii.spans import SPAN_FIELDS, Span
from purser.llm.workers import ship_library

# Template syntax: <a|b> picks one alternative, {d3} generates three random characters from alphabet
# d, and {d3-5} generates three to five. The « » markers delimit the entity.
_ALPHABETS = {
    "d": string.digits,
    "l": string.ascii_lowercase,
    "U": string.ascii_uppercase,
    "L": string.ascii_letters,
    "h": "0123456789abcdef",
    "K": string.ascii_uppercase + string.digits,
    "k": string.ascii_letters + string.digits,
}
_NAME = "{U1}{l2-9}"
_OCTET = "<{d1-2}|1{d2}|2<0|1|2|3|4>{d1}>"
_DOMAIN = "<com|org|net|de|fr|es|edu>"
_HOST = "{l3-8}<|{d1}><|.{l4-7}>." + _DOMAIN
_CARD_CUE = "<|||card |credit card: |Visa >"
_PHONE_CUE = "<||call |tel. |Phone: |fax |mobile >"
_PASSPHRASE = "«<{l8-20}|{L8-32}>»"
_OPTIONALLY_QUOTED_PASSPHRASE = f"<{_PASSPHRASE}|\"{_PASSPHRASE}\"|'{_PASSPHRASE}'>"

_ENTITY_TEMPLATES = {
    "email": [
        "<||mail |email: >«{l2-9}<|.{l3-8}|.{d2}|{d2}|_{l4}>@" + _HOST + "»",
        "«{l3-9} [at] {l4-9} [dot] " + _DOMAIN + "»",
        "«{l3-9}(at){l4-9}(dot)" + _DOMAIN + "»",
        "«{l3-9} at {l4-9} dot " + _DOMAIN + "»",
    ],
    "ip": [
        "<||from |host |IP: >«" + ".".join([_OCTET] * 4) + "»",
        "<||from |host >«<2001|2a0{d1}|fe80>:{h4}:{h1-4}<::|:{h4}:{h4}:{h4}:>{h4}:{h1-4}»",
    ],
    "card": [
        _CARD_CUE + "«{d16}»",
        _CARD_CUE + "«<{d4} {d4} {d4} {d4}|{d4}-{d4}-{d4}-{d4}|3{d3} {d6} {d5}>»",
    ],
    "phone": [
        _PHONE_CUE + "«<+1 |>({d3}) {d3}-{d4}»",
        _PHONE_CUE
        + "«<{d3}-{d3}-{d4}|{d3}.{d3}.{d4}|0{d2-4} {d6-8}|0{d1} {d2} {d2} {d2} {d2}>»",
        _PHONE_CUE + "«+<{d10-13}|{d2} {d2-4} {d6-7}|{d1-2} {d2-3} {d3-4} {d3-4}>»",
    ],
    "address": [
        f"<|at |to >«{{d1-4}} {_NAME}<| {_NAME}> <Street|Road|Avenue|Lane|Drive|Boulevard|Way>»",
        f"«{{d1-3}} <rue|avenue|boulevard> <|de |du >{_NAME}»",
        f"«<Calle|Avenida|Plaza> {_NAME} {{d1-3}}»",
    ],
    "iban": [
        "<|IBAN |IBAN: |account >«<DE|FR|ES|AT|GB|NL>{d2}<{d16-23}|{U4}{d10-14}>»",
        "<|IBAN |account >«<DE|FR|ES|AT|GB|NL>{d2} <{d4}|{U4}> {d4} {d4} {d4}<| {d2}| {d4}>»",
    ],
    "person": [
        f"<Mr|Mrs|Ms|Dr|Prof|Sr|Sra><.|> «{_NAME}<| {_NAME}>»",
        f"<Herr|Frau|Mme|Miss|Dear|my name is|Name:> «{_NAME}<| {_NAME}>»",
    ],
    "secret": [
        '<token|TOKEN|secret|api_key|password><=| = |: >"«<{h32}|{h40}|{k12-40}{d1}|{K30}{d1}>»"',
        "<password|PASSWORD|passwd|pwd|token|key><=|: >«<{h12-24}{d1}|{k4-10}{d1}{k3-10}>»",
        '<password|PASSWORD|passwd|pwd|token|secret><=«<{l8-20}|{L8-32}>»| = "«{L8-32}»">',
        "<password|passwd|pwd|token|secret|api_key><=| = >"
        + _OPTIONALLY_QUOTED_PASSPHRASE,
        "<password|passwd|pwd|api_key>: " + _OPTIONALLY_QUOTED_PASSPHRASE,
        "«<ghp_<{k36}|{L36}>|sk-<{k32}|{L32}>>»",
        "«AKIA<{K16}|{U16}>»",
    ],
    "ssn": [
        "<|SSN |social security number >«{d3}-{d2}-{d4}»",
        "<SSN |ssn: >«<{d9}|{d3} {d2} {d4}>»",
    ],
}
_NEGATIVE_TEMPLATES = [
    "<in |since |(c) |Copyright |><19|20>{d2}<|-20{d2}| " + _NAME + ">",
    "<20{d2}-{d2}-{d2}|{d1-2}/{d1-2}/20{d2}|{d2}.{d2}.19{d2}|{d1-2}:{d2}<|:{d2}| pm>>",
    "{d1-2} <January|March|May|July|October|December> 20{d2}",
    "<Version |version |v|release |{U2} {U2}-{U2} |"
    + _NAME
    + " >{d1}<|.{d1}|.{d1-2}.{d1-2}>",
    "<$|€|+|-|#|><{d1-5}|{d1-3}.{d1-6}|{d1-3},{d3}<|,{d3}>><|%| km| million>",
    "<page |Table |Section |Figure |room |"
    + _NAME
    + " |>{d1-3}<|.{d1}|-{d3}|th| "
    + _NAME
    + ">",
    "<order|invoice|tracking|serial|ticket|item|id><|:> <|#>{d5-18}",
    "ISBN 978<-{d1}-{d3}-{d5}-{d1}|{d10}>",
    "<commit|sha|checksum|revision> <{h7}|{h32}|{h40}>{d1}",
    "{d1-3}<,|> {d1-3}<,|> {d1-3}<| {d1-3} {d1-3}>",
    "<@{l4-9}|{U1-3}{d1-3}|{l2-7}{d1-2}|[{d1-2}]|({d1-4})|the dot {l2-6}|Dear <Sir|Customer>>",
    "<{U2-9} {U14-24} {d1-4}|{l3-7}_key=<{l2-6}|None>|token = <None|{l3-6}({l1-5})>>",
    "https://{l4-9}." + _DOMAIN + "/{l3-8}/{d1-6}",
]

_CHOICE = re.compile("<([^<>]*)>")
_RANDOM_RUN = re.compile(r"\{(\w)(\d+)(?:-(\d+))?\}")
_EXAMPLES_SCHEMA = pa.schema(
    {"text": pa.string(), "spans": pa.list_(pa.struct(SPAN_FIELDS))}
)
_CONTEXT_WORDS = 24
_MAX_CONTEXT_WORD_LENGTH = 40
_POSSIBLE_PII_PATTERN = (
    "[0-9@]|(?:AKIA|ghp_|sk-)[A-Za-z]{16}|(?i:password|passwd|pwd|token|secret|key)="
)


def _fill_template(template: str, rng: random.Random) -> str:
    def generate_chars(match: re.Match) -> str:
        length = rng.randint(int(match[2]), int(match[3] or match[2]))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=length))

    while _CHOICE.search(template):
        template = _CHOICE.sub(lambda match: rng.choice(match[1].split("|")), template)
    return _RANDOM_RUN.sub(generate_chars, template)


def generate_example(contexts: Sequence[Sequence[str]], rng: random.Random) -> dict:
    """Generate ``text, spans`` with one or two entities or hard negatives, then a line of prose."""

    def sample_words() -> str:
        context = rng.choice(contexts)
        start = rng.randint(0, len(context))
        return "".join(
            f"{word} " for word in context[start : start + rng.choice([0, 2, 5, 9])]
        )

    text, spans = sample_words(), []
    for _ in range(rng.choice([1, 1, 2])):
        if rng.random() < 0.35:
            text += _fill_template(rng.choice(_NEGATIVE_TEMPLATES), rng)
        else:
            kind = rng.choice(list(_ENTITY_TEMPLATES))
            prefix, entity, suffix = re.split(
                "[«»]", _fill_template(rng.choice(_ENTITY_TEMPLATES[kind]), rng)
            )
            spans.append(Span(kind, len(text + prefix), len(text + prefix + entity)))
            text += prefix + entity + suffix
        text += (
            rng.choice([" ", " ", " ", ", ", ". ", "! ", "; ", "** "]) + sample_words()
        )
    # Inference input is mostly prose, so teach the model that capitalization alone is not a name.
    heading = rng.choice([str.title, str.title, str.upper])(sample_words())
    prose = sample_words() + heading + " ".join(rng.choice(contexts))
    ending = rng.choice([str.title, str])(sample_words()).rstrip() + rng.choice(
        ["", ".", ","]
    )
    return {"text": f"{text.rstrip(' ')}\n{prose} {ending}", "spans": spans}


def _extract_context(all_words: Column) -> Column:
    """Extract a window of consecutive words, filtering out any that could be unlabelled PII."""
    start = 1 + F.pmod(
        F.hash(all_words), F.greatest(F.size(all_words) - _CONTEXT_WORDS, F.lit(1))
    )
    return F.filter(
        F.slice(all_words, start, _CONTEXT_WORDS),
        lambda word: ~word.rlike(_POSSIBLE_PII_PATTERN)
        & (F.length(word) <= _MAX_CONTEXT_WORD_LENGTH),
    )


def synthetic_examples(
    docs: DataFrame, *, n_examples: int = 4000, n_contexts: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``n_examples`` rows of ``text, spans`` for training a ``SemiMarkovCRF``.

    Context words come from at most ``n_contexts`` documents, sampled by a seeded hash of their id.
    If there are no documents, entities are generated without surrounding context.
    """
    texts = select_id_and_text(docs)
    sampled_ids = seeded_sample(
        texts.select("doc_id").dropna(), "doc_id", n_contexts, seed
    )
    sampled_docs = texts.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
    doc_contexts = sampled_docs.groupBy("doc_id").agg(
        F.min(bind(words(F.col("text")), _extract_context))
    )
    contexts = [context for _, context in sorted(doc_contexts.collect())] or [[]]

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rngs = (
                random.Random(f"{seed} {example_id}")
                for example_id in batch["id"].to_pylist()
            )
            examples = [generate_example(contexts, rng) for rng in rngs]
            yield pa.RecordBatch.from_pylist(examples, _EXAMPLES_SCHEMA)

    ship_library(docs.sparkSession)
    return docs.sparkSession.range(n_examples).mapInArrow(
        generate_batches, from_arrow_schema(_EXAMPLES_SCHEMA)
    )

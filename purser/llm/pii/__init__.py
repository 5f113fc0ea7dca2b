"""PII detection using regexes, plus a semi-Markov CRF for entities that regexes cannot match."""

from purser.llm.pii.detect import find_personal_data, redact
from purser.llm.pii.examples import synthetic_examples
from purser.llm.pii.semi_crf import SemiMarkovCRF
from purser.llm.pii.spans import KINDS

__all__ = [
    "KINDS",
    "SemiMarkovCRF",
    "find_personal_data",
    "redact",
    "synthetic_examples",
]
